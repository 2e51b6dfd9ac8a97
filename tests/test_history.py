"""The audit history against audits of single moments."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest

from pubsentry import queries as q
from pubsentry.plans import audit


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    return q.Tables(spark, base), q.build_audit_history(spark, base).collect()


@pytest.mark.parametrize("moment", ["2024-09-01", "2025-06-15 12:00:00", "2030-01-01"])
def test_spans_give_the_report_of_a_moment(spark, tables, moment):
    t, spans = tables
    at = spark.sql(f"select timestamp '{moment}'").first()[0]
    inp = audit.AuditInputs.from_frames(
        targets=t.targets,
        profiles=t.profiles.where(t.profiles.captured_at <= at),
        pub_stubs=t.pub_stubs,
        publications=t.publications.where(t.publications.fetched_at <= at),
        exclusions=t.exclusions,
    )
    then = [s for s in spans if s.valid_from <= at and (s.valid_to is None or at < s.valid_to)]
    columns = ("scholar_id", "pub_id", "name_match", "venue_match", "status")
    expected = sorted(map(tuple, audit.audit_all(inp).select(*columns).collect()))
    assert sorted(tuple(s[c] for c in columns) for s in then) == expected
    if moment > "2030":
        assert all(s.valid_to is None for s in then)


def test_spans_are_longest_and_never_overlap(tables):
    papers = defaultdict(list)
    for s in tables[1]:
        papers[s.scholar_id, s.pub_id].append(s)
    for spans in papers.values():
        spans.sort(key=lambda s: s.valid_from)
        for a, b in zip(spans, spans[1:]):
            assert a.valid_to <= b.valid_from
            assert a.valid_to < b.valid_from or (a.name_match, a.venue_match) != (b.name_match, b.venue_match)
