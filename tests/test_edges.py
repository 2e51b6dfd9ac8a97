"""Edge cases of the list and domain rules, on made-up rows."""

from __future__ import annotations

from datetime import datetime

from pubsentry.operators import screening
from pubsentry.sources import lists
from pubsentry.sources.tables import SCHEMAS

TS = datetime(2025, 1, 1)


def test_email_domains_and_look_alikes(spark):
    # Made-up profiles and institution domains.
    targets = spark.createDataFrame(
        [("Institut A", "uin-a.ac.example"), ("Institut B", "a.ac.example")], SCHEMAS["targets"]
    )
    rows = [
        ("p1", "X", "", "@uin-a.ac.example", None, 0, TS),
        ("p2", "X", "", "@student.uin-a.ac.example", None, 0, TS),
        ("p3", "X", "", "@xuin-a.ac.example", None, 0, TS),
        ("p4", "X", "", "  @UIN-A.AC.EXAMPLE ", None, 0, TS),
        ("p5", "X", "", "", None, 0, TS),
        ("p6", "X", "", None, None, 0, TS),
        ("p7", "X", "", "uin-a.ac.example", None, 0, TS),
    ]
    prof = spark.createDataFrame(rows, SCHEMAS["profiles"])
    got = {r.scholar_id: (r.domain, r.matched_domain, r.verified) for r in screening.verify_email_domain(prof, targets).collect()}
    assert got["p1"] == ("uin-a.ac.example", "uin-a.ac.example", True)
    assert got["p2"] == ("student.uin-a.ac.example", "uin-a.ac.example", True)
    # A look-alike domain ends with a target's text, but not after a dot.
    assert got["p3"] == ("xuin-a.ac.example", None, False)
    assert got["p4"] == ("uin-a.ac.example", "uin-a.ac.example", True)
    assert got["p5"] == (None, None, False) and got["p6"] == (None, None, False)
    assert got["p7"] == ("uin-a.ac.example", "uin-a.ac.example", True)


def test_look_alike_without_shorter_target_does_not_verify(spark):
    targets = spark.createDataFrame([("Institut A", "uin-a.ac.example")], SCHEMAS["targets"])
    prof = spark.createDataFrame([("p3", "X", "", "@xuin-a.ac.example", None, 0, TS)], SCHEMAS["profiles"])
    r = screening.verify_email_domain(prof, targets).collect()[0]
    assert (r.matched_domain, r.verified) == (None, False)


def test_roster_urls(spark):
    # Made-up roster entries.
    rows = [
        ("https://scholar.example.org/citations?user=AbC123&hl=id", "A"),
        (" https://scholar.example.org/citations?hl=id&user=XyZ ", " B "),
        ("plainid", None),
        ("   ", "C"),
        (None, "D"),
    ]
    roster = spark.createDataFrame(rows, SCHEMAS["roster"])
    got = sorted((r.scholar_id, r.name) for r in lists.roster_from_urls(roster).collect())
    assert got == [("AbC123", "A"), ("XyZ", "B"), ("plainid", "")]
    _, rejects = lists.load_roster(roster)
    assert sorted(r.roster_id or "<null>" for r in rejects.collect()) == ["   ", "<null>"]


def test_exclusion_list_without_name_column(spark, tmp_path):
    path = str(tmp_path / "excl.parquet")
    spark.createDataFrame([("x",)], "other string").write.parquet(path)
    keys = lists.load_exclusions(spark, path)
    assert keys.columns == ["name_key"] and keys.count() == 0


def test_year_range_contains_single_year(spark, sf001):
    from collections import Counter

    from pubsentry import queries as q

    one = Counter(map(tuple, q.sdg_publications(spark, sf001).collect()))
    many = Counter(map(tuple, q.sdg_by_year_range(spark, sf001).collect()))
    assert all(many[k] >= n for k, n in one.items())
    assert sum(many.values()) >= sum(one.values())


def test_classifier_scores_exactly_the_unreviewed_papers(spark, sf001):
    from pubsentry import queries as q
    from pubsentry.sources.tables import Tables

    scored = q.train_foreign_paper_classifier(spark, sf001).collect()
    reviewed = {(r.scholar_id, r.pub_id) for r in Tables(spark, sf001).reviews.collect()}
    papers = {(r.scholar_id, r.pub_id) for r in q.verify_authorship(spark, sf001).collect()}
    keys = [(r.scholar_id, r.pub_id) for r in scored]
    assert len(keys) == len(set(keys))
    assert set(keys) == papers - reviewed
    assert all(0.0 <= r.p_foreign <= 1.0 for r in scored)
    assert all(r.predicted_foreign == (r.p_foreign > 0.5) for r in scored if abs(r.p_foreign - 0.5) > 1e-9)
