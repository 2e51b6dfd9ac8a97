"""Work that must stay in step with the tables.  All rows are made up for the
test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pubsentry.operators import classifier, dims, namesakes
from pubsentry.plans import audit, maintenance, sdg
from pubsentry.sources import sinks
from pubsentry.sources.tables import SCHEMAS, Tables


@pytest.fixture
def plans(spark):
    """Plans of a session whose tables are all too large to broadcast."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.maxMetadataStringLength": "10000"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield lambda df: df._jdf.queryExecution().executedPlan().toString()
    for k, v in before.items():
        spark.conf.set(k, v)


def test_sdg_report_leaves_abstracts_unread(spark, sf0001, plans, monkeypatch):
    monkeypatch.setattr(dims, "bounded_count", lambda *_: None)
    assert "abstract" not in plans(sdg.sdg_report(Tables(spark, sf0001)))


def test_audit_leaves_abstracts_unread(spark, sf0001, plans, monkeypatch):
    monkeypatch.setattr(dims, "bounded_count", lambda *_: None)
    inp = audit.AuditInputs.from_tables(Tables(spark, sf0001))
    assert "abstract" not in plans(audit.audit_all(inp))


def test_fetched_rows_stay_where_they_are_read(spark, plans, monkeypatch, tmp_path):
    rows = [("s", k, None, 1, None) for k in ("listed", "orphan", None)]
    publications = spark.createDataFrame(rows, SCHEMAS["publications"])
    stubs = spark.createDataFrame([("s", 1, "listed"), ("s", 2, None)], SCHEMAS["pub_stubs"])
    seen, publish = [], sinks.publish
    monkeypatch.setattr(sinks, "publish", lambda s, df, root: (seen.append(plans(df)), publish(s, df, root)))
    listed, orphans = maintenance.quarantine_orphans(spark, publications, stubs, str(tmp_path))
    assert [r.pub_id for r in listed.collect()] == ["listed"]
    assert {r.pub_id for r in orphans.collect()} == {"orphan", None}
    assert len(seen) == 2 and not any("hashpartitioning" in p for p in seen)


def test_single_coauthors_make_no_links(spark, monkeypatch):
    from pubsentry.sources.tables import empty_table

    seen, connect = [], namesakes.connected_components
    monkeypatch.setattr(namesakes, "connected_components", lambda e, a, b: (seen.append(e.count()), connect(e, a, b))[1])
    names = {"a": "Andi Budi, Siti Aminah", "b": "Andi Budi, Priya Nair", "c": "Andi Budi, P Nair, Eka Fajar"}
    profiles = spark.createDataFrame([("p", "Andi Budi")], "scholar_id string, name string")
    stubs = spark.createDataFrame([("p", 1, k) for k in names], SCHEMAS["pub_stubs"])
    papers = spark.createDataFrame([("p", k, (k, a, None)) for k, a in names.items()], "scholar_id string, pub_id string, bib struct<title: string, author: string, year: string>")
    found = namesakes.separate_namesakes(profiles, stubs, papers, empty_table(spark, "biblio_records"), empty_table(spark, "reviews"))
    assert {r.pub_id: r.person_id for r in found.collect()} == {"a": "a", "b": "b", "c": "b"}
    assert seen == [1]


def test_credits_are_gathered_by_name(spark, sf0001, plans):
    from pubsentry import queries

    assert "hashpartitioning(scholar_id#" not in plans(queries.find_unlisted_works(spark, sf0001)).split("biblio_records")[0]


def test_classifier_merges_papers_once(spark, sf0001):
    t = Tables(spark, sf0001)
    features = classifier.paper_features(t.profiles, t.publications, t.biblio_records)
    assert not [f for f in features.inputFiles() if "publications.parquet" in f]
    assert features.where(F.col("has_record") == 1).count() > 0
