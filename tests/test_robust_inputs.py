"""Missing lists, odd entries, long chains, large accounts, time zones."""

from __future__ import annotations

from pathlib import Path

import pytest

from pubsentry import queries as q
from pubsentry.operators import authorship, components
from pubsentry.plans import audit as A
from pubsentry.sources import lists
from pubsentry.sources.tables import SCHEMAS


@pytest.mark.parametrize("kept", [None, "other"])
def test_audits_run_without_an_exclusion_list(spark, sf0001, tmp_path, kept):
    for table in Path(sf0001).glob("*.parquet"):
        if table.name != "exclusions.parquet":
            (tmp_path / table.name).symlink_to(table)
    if kept:
        spark.createDataFrame([("x",)], "other string").write.parquet(str(tmp_path / "exclusions.parquet"))
    folder = str(tmp_path)
    assert q.unused_exclusions(spark, folder).count() == 0
    assert q.exclude_names(spark, folder).count() > 0
    assert q.screen_candidates(spark, folder).count() >= q.screen_candidates(spark, sf0001).count()
    assert q.audit_with_exclusions(spark, folder).count() > 0


def test_only_urls_are_taken_apart(spark):
    entries = ["abc?user=xyz", "https://s.example/c?user=A_1&hl=id", "http://s.example/c?q=a b|c&user=B-2#x", "https://s.example/c?hl=id"]
    roster = spark.createDataFrame([(e, "n") for e in entries], SCHEMAS["roster"])
    got = {r.raw_id: r.scholar_id for r in lists.roster_from_urls(roster).collect()}
    assert [got[e] for e in entries] == ["abc?user=xyz", "A_1", "B-2", "https://s.example/c?hl=id"]


def test_new_profiles_do_not_depend_on_the_session_time_zone(spark, sf001):
    found = {}
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Pacific/Auckland"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            found[zone] = {r.scholar_id for r in q.detect_new_profiles(spark, sf001).select("scholar_id").collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert found["UTC"] == found["Pacific/Auckland"]


def test_components_of_odd_edges(spark):
    edges = [(1, 2), (2, 1), (3, 3), (None, 4), (5, 4), (6, 5), (9, 8), (8, 7)]
    df = spark.createDataFrame(edges, "a long, b long")
    got = {r.node: r.component for r in components.connected_components(df, "a", "b").collect()}
    assert got == {1: 1, 2: 1, 4: 4, 5: 4, 6: 4, 7: 7, 8: 7, 9: 7}
    assert components.connected_components(df.limit(0), "a", "b").count() == 0


def test_a_large_account_is_split_over_tasks(spark, sf001):
    small = {
        # A stage of one task has written nothing that could be split.
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    inp = A.AuditInputs.from_tables(q.Tables(spark, sf001))
    inp.pub_stubs = inp.pub_stubs.repartition(8)
    before = {k: spark.conf.get(k, None) for k in small}
    try:
        for k, v in small.items():
            spark.conf.set(k, v)
        profiles, papers = q._owner_papers(spark, sf001)
        for df in (
            authorship.verify_authorship(profiles, papers),
            A.listed_rows(inp, A.full_population(inp), A.AuditOptions(pub_cap=None)),
        ):
            df.collect()
            assert "skew=true" in df._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
