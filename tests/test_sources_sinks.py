"""Sources and sinks: round trips, headings, empty and corrupt input."""

from __future__ import annotations

import json
import os
import tempfile

import fixture_tables as fx
from pubsentry.plans import reports
from pubsentry.plans import audit as A
from pubsentry.sources import lists, sinks
from pubsentry.sources.tables import read_snapshot_json


def test_audit_run_writes_sorted_report_with_headings(spark):
    import dataclasses

    out = tempfile.mkdtemp(prefix="audit-run-")
    opts = dataclasses.replace(A.FLAGSHIP, student_marker=fx.STUDENT_MARKER)
    run = reports.run_audit(spark, fx.tables(spark), out, opts, fmt="csv")
    assert run.summary == {"total": 8, "valid": 3, "doubtful": 5, "profiles": 2}
    back = sinks.read_report(spark, run.report_path, "csv")
    assert back.columns == list(A.REPORT_HEADINGS.values())
    rows = back.collect()
    assert [r["Status"] for r in rows] == ["MERAGUKAN"] * 5 + ["VALID"] * 3
    rejects = sinks.read_report(spark, run.rejects_path, "csv").collect()
    assert len(rejects) == 6


def test_sdg_run_counts_rows(spark):
    out = tempfile.mkdtemp(prefix="sdg-run-")
    n = reports.run_sdg(spark, fx.tables(spark), out)
    assert n == 2
    back = sinks.read_current(spark, f"{out}/report")
    assert back.columns == ["Author", "Title", "Year", "Citations", "Affiliation", "Scholar URL"]


def test_publish_switches_atomically(spark):
    root = tempfile.mkdtemp(prefix="publish-")
    assert sinks.read_current(spark, root) is None
    sinks.publish(spark, spark.createDataFrame([(1,)], "x int"), root)
    sinks.publish(spark, spark.createDataFrame([(2,), (3,)], "x int"), root)
    assert sorted(r.x for r in sinks.read_current(spark, root).collect()) == [2, 3]


def test_roster_csv_by_header_name(spark):
    d = tempfile.mkdtemp(prefix="roster-")
    path = os.path.join(d, "roster.csv")
    # Made-up roster rows: reordered columns, padding, a quoted comma, a blank id.
    with open(path, "w", encoding="utf-8") as f:
        f.write('name,scholar_id\n" Dr. Andi Budi ", u1 \n"Aminah, Siti",007\n"Nobody",\n')
    rows, rejects = lists.load_roster(lists.read_roster_csv(spark, path))
    assert sorted((r.scholar_id, r.name) for r in rows.collect()) == [("007", "Aminah, Siti"), ("u1", "Dr. Andi Budi")]
    assert [r.reason for r in rejects.collect()] == ["blank_id"]


def test_missing_exclusion_list_excludes_nobody(spark):
    keys = lists.load_exclusions(spark, "/nonexistent/exclusions.parquet")
    assert keys.count() == 0 and keys.columns == ["name_key"]


def test_corrupt_json_capture_is_quarantined(spark):
    d = tempfile.mkdtemp(prefix="json-")
    path = os.path.join(d, "profiles.json")
    # Made-up captures; the second line is deliberately broken.
    good = {"scholar_id": "u1", "name": "Andi Budi", "affiliation": fx.T, "email": None,
            "interests": None, "citedby": 3, "captured_at": "2025-01-01T00:00:00Z"}
    with open(path, "w", encoding="utf-8") as f:
        f.write(json.dumps(good) + "\n{not json\n")
    rows, corrupt = read_snapshot_json(spark, path, "profiles")
    assert [r.scholar_id for r in rows.collect()] == ["u1"]
    assert [r._corrupt_record for r in corrupt.collect()] == ["{not json"]


def test_merge_snapshot_is_order_free_and_idempotent(spark, sf001):
    from pubsentry import queries as q
    from pubsentry.plans import maintenance
    from pubsentry.sources.tables import Tables

    pubs = Tables(spark, sf001).publications
    parts = pubs.randomSplit([0.4, 0.3, 0.3], seed=3)
    want = sorted(map(repr, q.current_publications(spark, sf001).collect()))
    for order in ([0, 1, 2], [2, 0, 1]):
        root = tempfile.mkdtemp(prefix="merge-")
        for i in order:
            out = maintenance.merge_snapshot(spark, parts[i], root, "pub_id", "fetched_at")
        again = maintenance.merge_snapshot(spark, parts[order[0]], root, "pub_id", "fetched_at")
        assert sorted(map(repr, out.select(*pubs.columns).collect())) == want
        assert sorted(map(repr, again.select(*pubs.columns).collect())) == want


def test_quarantine_orphans(spark, sf001):
    from pubsentry import queries as q
    from pubsentry.plans import maintenance
    from pubsentry.sources.tables import Tables

    t = Tables(spark, sf001)
    listed, orphans = maintenance.quarantine_orphans(spark, t.publications, t.pub_stubs, tempfile.mkdtemp(prefix="orph-"))
    assert listed.count() + orphans.count() == t.publications.count()
    want = {r.pub_id for r in q.orphan_publications(spark, sf001).collect()}
    assert {r.pub_id for r in orphans.collect()} == want
