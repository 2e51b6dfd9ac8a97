"""Committee verdicts in the stored report, the register of works, corrected
figures and the roster check, on small rows made up for these tests."""

from __future__ import annotations

import itertools
from datetime import datetime, timezone

import pytest

from pubsentry import queries as q
from pubsentry.operators import reviews, roster, works
from pubsentry.plans import maintenance
from pubsentry.session import new_work_dir
from pubsentry.sources import lists, sinks

REVIEWS = "review_id long, scholar_id string, pub_id string, verdict string, reviewed_at timestamp"
REPORT = "scholar_id string, pub_id string, title string, name_match string, venue_match string, status string"
PROFILES = "scholar_id string, name string, affiliation string, email string"
PAPERS = "scholar_id string, pub_id string, bib struct<title: string, author: string, year: string>, num_citations long"


def _day(d: int) -> datetime:
    return datetime(2025, 1, d, tzinfo=timezone.utc)


def test_verdicts_come_in_any_order_and_twice(spark):
    report = spark.createDataFrame(
        [("a", "1", "T", "YA", "YA", "VALID"), ("a", "2", "U", "TIDAK", "YA", "MERAGUKAN")], REPORT
    )
    batches = [
        spark.createDataFrame([(1, "a", "1", " Foreign ", _day(1)), (2, "a", "9", "own", _day(1))], REVIEWS),
        spark.createDataFrame([(3, "a", "1", "own", _day(3)), (4, "a", "1", "unsure", _day(3))], REVIEWS),
        spark.createDataFrame([(5, "a", "2", "own", _day(2))], REVIEWS),
    ]
    for order in itertools.permutations(range(3)):
        root = new_work_dir(spark, "verdict-test")
        sinks.publish(spark, reviews.reviewable(report), root)
        for i in (*order, order[0]):
            stored = maintenance.write_verdicts(spark, batches[i], root)
        got = {r.pub_id: (r.verdict, r.status) for r in reviews.final_status(stored).collect()}
        assert got == {"1": ("unsure", "VALID"), "2": ("own", "VALID")}


def test_final_report_does_not_depend_on_the_cut(spark, sf0001):
    early, late = (q.finalize_audit_report(spark, sf0001, f"{y}-01-01 00:00:00+00:00") for y in (2000, 2100))
    assert sorted(early.collect()) == sorted(late.collect())


@pytest.fixture(scope="module")
def people(spark):
    rows = [
        ("p1", "Dr. Andi Budi", "Test University", None),
        ("p2", "ANDI  BUDI, M.Pd.", "Test University", "x@student.uin-tirtakencana.ac.example"),
        ("p3", "Citra Dewi", "Elsewhere Institute", None),
        ("p4", None, None, None),
        ("p5", "Eka Fajar", "Test University", None),
    ]
    return spark.createDataFrame(rows, PROFILES)


def test_roster_findings(spark, people):
    rows = [
        (" p1 ", "Budi Andi"), ("https://x.example/c?hl=en&user=p1", None), ("p1", "Someone Else"),
        ("p2", None), ("p3", "Citra Dewi"), ("p4", "Nobody"), ("gone", "Gone"), ("", "Blank"), (None, None),
        ("https://x.example/c?user=&hl=en", "Empty user"),
    ]
    listed = spark.createDataFrame(rows, "scholar_id string, name string")
    targets = spark.createDataFrame([("Test University", "test.example")], "target string, email_domain string")
    findings, rejects = roster.reconcile_roster(listed, people, targets)
    assert {r.scholar_id: (r.roster_rows, r.finding) for r in findings.collect()} == {
        "p1": (3, "ok"),
        "p2": (1, "student_email"),
        "p3": (1, "affiliation_mismatch"),
        "p4": (1, "affiliation_mismatch"),
        "p5": (0, "not_on_roster"),
        "gone": (1, "profile_not_found"),
    }
    assert [r.reason for r in rejects.collect()] == ["blank_id", "blank_id"]
    renamed = spark.createDataFrame([("p5", "Gita Hadi")], "scholar_id string, name string")
    findings, _ = roster.reconcile_roster(renamed, people, targets)
    assert {r.scholar_id: r.finding for r in findings.collect()}["p5"] == "name_mismatch"


def test_user_parameter_only_in_the_query_of_a_url(spark):
    entries = ["abc?user=xyz", "https://x.example/c?user=a b|c#user=no", "https://x.example/#?user=no", "plain"]
    df = spark.createDataFrame([(e, None) for e in entries], "scholar_id string, name string")
    got = {r.raw_id: r.scholar_id for r in lists.roster_from_urls(df).collect()}
    assert got == dict(zip(entries, ["abc?user=xyz", "a b|c", entries[2], "plain"]))


def test_corrected_metrics(spark, people):
    rows = [
        ("p1", "1", ("One", "Andi Budi", "2020"), 5),
        ("p1", "2", (" ONE ", "Andi Budi", "2021"), 4),
        ("p1", "3", ("Two", "Stranger Person", "2020"), 9),
        ("p1", "4", ("Three", "Stranger Person", "2020"), 3),
        ("p1", "5", (None, "Andi Budi", None), None),
        ("p1", "6", ("", "Andi Budi", None), 1),
        ("p3", "7", None, 2),
    ]
    papers = spark.createDataFrame(rows, PAPERS)
    verdicts = spark.createDataFrame([(1, "p1", "4", "own", _day(1))], REVIEWS)
    got = works.corrected_metrics(people, papers.select("scholar_id", "pub_id"), papers, verdicts).collect()
    assert {tuple(r) for r in got} == {("p1", 6, 22, 3, 4, 9, 2), ("p3", 1, 2, 1, 0, 0, 0)}


def test_owners_of_misplaced_papers(spark, people):
    rows = [
        ("p3", "1", ("Shared", "Prof. Andi Budi, ANDI BUDI and Someone", "2020"), 0),
        ("p1", "2", ("shared ", "Andi Budi", " 2020"), 0),
        ("p4", "3", (None, "Eka Fajar", None), 0),
        ("p5", "4", None, 0),
    ]
    got = works.find_paper_owners(people, spark.createDataFrame(rows, PAPERS)).collect()
    assert {tuple(r) for r in got} == {
        ("1", "p3", "p1", 2, True),
        ("1", "p3", "p2", 2, False),
        ("3", "p4", "p5", 1, False),
    }
    assert len(got) == 3


def test_register_counts_every_paper_once(spark, sf001):
    from pubsentry.plans import audit

    rows = q.build_work_register(spark, sf001).collect()
    report = audit.audit_all(audit.AuditInputs.from_tables(q.Tables(spark, sf001)), extra=("title_raw",))
    own = report.where("name_match = 'YA' and trim(title_raw) <> ''").count()
    assert rows and sum(r.n_papers for r in rows) == own


def test_long_keyword_list_gives_the_same_matches(spark, sf0001):
    """The real keywords among 10,001 made-up ones that no title holds."""
    from pubsentry.operators import current, dims
    from pubsentry.plans import sdg

    t = q.Tables(spark, sf0001)
    filler = spark.range(dims.MAX_SHIPPED_ROWS + 1).selectExpr("concat('~', id) keyword", "'en' lang")
    long = sdg.keyword_list(t.keywords.select("keyword", "lang").unionByName(filler))
    assert not isinstance(long, list)
    papers = current.current_papers(t.publications, ("pub_id", "bib"), bib_fields=("title",))

    def found(keywords):
        rows = sdg.with_keywords(papers, "bib.title", keywords).collect()
        return {r.pub_id: sorted((k.keyword, k.lang) for k in r.found) for r in rows}

    short = found(sdg.keyword_list(t.keywords))
    assert any(short.values()) and found(long) == short
