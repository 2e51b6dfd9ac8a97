"""Physical plans: no cartesian products or nested-loop joins, no
row-at-a-time Python, pruned scans, and no Python at all where native
functions suffice."""

from __future__ import annotations

import pytest

from pubsentry import queries as q


def _plan(df) -> str:
    qe = df._jdf.queryExecution()
    return qe.sparkPlan().toString() + "\n" + qe.executedPlan().toString()


@pytest.mark.parametrize("name", ["sdg_publications", "sdg_rejects", "sdg_title_keywords", "sdg_keyword_counts", "current_publications"])
def test_native_jobs_run_no_python(spark, sf0001, name):
    plan = _plan(getattr(q, name)(spark, sf0001))
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_audit_scan_reads_only_needed_bib_fields(spark, sf0001):
    plan = _plan(q.audit_with_exclusions(spark, sf0001))
    scans = [line for line in plan.splitlines() if "publications.parquet" in line and "ReadSchema" in line]
    assert scans
    for line in scans:
        schema = line.split("ReadSchema:")[1]
        assert "abstract" not in schema and "publisher" not in schema


def test_hits_filter_pushed_to_scan(spark, sf0001):
    plan = _plan(q.screen_candidates(spark, sf0001))
    hits = [line for line in plan.splitlines() if "search_hits.parquet" in line]
    assert any("PushedFilters" in line and "In(query" in line for line in hits)
