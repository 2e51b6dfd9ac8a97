"""Target lists longer than what is shipped to the executors whole."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from pubsentry import queries as q
from pubsentry.functions import fuzzy
from pubsentry.operators import authorship, current, dims, screening, venue

WORDS = ["institut", "islam", "kencana", "laut", "negeri", "nusa", "selatan", "teknologi", "tirta", "universitas", "kenari", "timur"]


@pytest.fixture(scope="module")
def names():
    """10,001 institution names made up for the test."""
    rng = random.Random(1)
    found = set()
    while len(found) < dims.MAX_SHIPPED_ROWS + 1:
        found.add(" ".join(rng.choices(WORDS, k=rng.randrange(2, 5))).title() + f" {rng.randrange(100)}")
    return sorted(found)


@pytest.fixture(scope="module")
def targets(spark, names):
    return spark.createDataFrame([(n, None) for n in names], "target string, email_domain string")


def best_of_all(value, names, scorer):
    score, name = min((-scorer(n.lower(), value.lower()), n) for n in names)
    return -score, name


def test_affiliations_against_every_target(spark, names, targets, monkeypatch):
    monkeypatch.setattr(dims, "VALUES_PER_SLICE", 5)
    texts = ["", "Fakultas Sains Universitas Nusa Kenari 7", names[5], names[5].upper() + " Kota", "laut", "xyz", None]
    people = spark.createDataFrame([(str(i), t) for i, t in enumerate([*texts, "laut"])], "scholar_id string, affiliation string")
    got = {r.affiliation: r for r in screening.match_affiliation(people, targets).collect()}
    assert set(got) == {t or "" for t in texts}
    assert got["laut"].n_profiles == got[""].n_profiles == 2
    for text, row in got.items():
        assert (row.best_score, row.best_target) == best_of_all(text, names, fuzzy.token_sort)
        assert row.passes == (row.best_score >= 75)


def test_journals_against_every_target(spark, names, targets):
    journals = ["Jurnal " + names[9], "Nature", "Tirta", None]
    papers = spark.createDataFrame([(j,) for j in journals], "journal string").select(F.struct("journal").alias("bib"))
    got = {r.journal: r for r in venue.match_venue(papers, targets).collect()}
    for text, row in got.items():
        assert row.best_score == best_of_all(text, names, fuzzy.partial)[0]
        assert row.venue_match == (row.best_score > 75)
    flat = papers.select(F.coalesce("bib.journal", F.lit("")).alias("journal"))
    assert {r.journal: r.venue_ok for r in venue.venue_flags(flat, targets).collect()} == {
        j: r.venue_match for j, r in got.items()
    }


def test_hits_of_a_long_target_list(spark, names, targets):
    hits = spark.createDataFrame([(names[0], 1, "a"), ("other", 1, "b"), (names[1], 2, "c")], "query string, hit_rank int, scholar_id string")
    assert {r.scholar_id for r in screening.searched_hits(hits, targets, 5).collect()} == {"a", "c"}


def test_names_are_made_vectors_once_and_compared_exactly(spark):
    people = spark.createDataFrame([("p", "Dr. Andi Budi"), ("q", None)], "scholar_id string, name string")
    rows = [("p", "1", "A Budi, Andi Budi, andi budi"), ("p", "2", "Budi Andi and X"), ("p", "3", None), ("q", "4", "Andi Budi")]
    papers = spark.createDataFrame(rows, "scholar_id string, pub_id string, author string").select(
        "scholar_id", "pub_id", F.struct("author").alias("bib")
    )
    got = {r.pub_id: r for r in authorship.match_names_by_embedding(people, papers).collect()}

    def cosine(a, b):
        grams = [[f" {s} "[i : i + 3] for i in range(len(s))] for s in (a, b)]
        count = lambda g, h: sum(x == y for x in g for y in h)
        return count(*grams) / (count(grams[0], grams[0]) ** 0.5 * count(grams[1], grams[1]) ** 0.5)

    assert (got["1"].best_similarity, got["1"].closest_author) == (pytest.approx(1.0), "Andi Budi")
    assert got["2"].best_similarity == pytest.approx(cosine("andi budi", "budi andi"))
    assert (got["3"].best_similarity, got["3"].closest_author) == (0.0, None)
    assert (got["4"].best_similarity, got["4"].embedding_match) == (0.0, False)
    keys = spark.createDataFrame([("andi",), ("andi",), ("",)], "name_key string")
    assert authorship.name_vectors(keys).count() == 2


@pytest.mark.parametrize("name", ["audit_rejects", "sdg_rejects"])
def test_rejects_shuffle_only_listed_papers(spark, sf0001, name):
    """The scan of fetched papers meets the id list before any exchange."""
    lines = getattr(q, name)(spark, sf0001)._jdf.queryExecution().sparkPlan().toString().splitlines()
    scans = [i for i, line in enumerate(lines) if "publications.parquet" in line]
    assert scans
    for i in scans:
        above = next(line for line in reversed(lines[:i]) if "Join" in line or "Aggregate" in line or "Exchange" in line)
        assert "BroadcastHashJoin" in above and "LeftSemi" in above
