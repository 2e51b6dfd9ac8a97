"""People who share a name, told apart by their co-authors.  All people and
papers are made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from pubsentry.operators.namesakes import separate_namesakes
from pubsentry.sources.tables import SCHEMAS, empty_table

PAPERS = {
    "a1": "Andi Budi, Siti Aminah",
    "a2": "A Budi and S. Aminah and John Smith",
    "a3": "Budi Andi, Smith John, Dewi Lestari",
    "a4": "Andi Budi, J Smith",
    "b1": "Andi Budi and Priya Nair",
    "b2": "Andi Budi, P Nair",
    "c1": "Andi Budi",
    "d1": "Andi Budi, Eka Fajar",
    "e1": "Priya Nair",
}


def found(spark, verdicts=()):
    profiles = spark.createDataFrame([("p", "Dr. Andi Budi"), ("q", None)], "scholar_id string, name string")
    stubs = spark.createDataFrame([("p", i, k) for i, k in enumerate([*PAPERS, "gone"])], SCHEMAS["pub_stubs"])
    rows = [("p", k, a, k, None) for k, a in PAPERS.items()]
    papers = spark.createDataFrame(rows, "scholar_id string, pub_id string, author string, title string, year string").select(
        "scholar_id", "pub_id", F.struct("title", "author", "year").alias("bib")
    )
    rows = [(i, "p", k, v, "r", None, None) for i, (k, v) in enumerate(verdicts)]
    reviews = spark.createDataFrame(rows, SCHEMAS["reviews"]).withColumn("reviewed_at", F.current_timestamp())
    out = separate_namesakes(profiles, stubs, papers, empty_table(spark, "biblio_records"), reviews).collect()
    return {r.pub_id: (r.person_id, r.person_papers, r.finding) for r in out}


def test_coauthors_tell_people_apart(spark):
    # "J Smith" and "John Smith" are one link; "Smith John" is another name.
    assert found(spark) == {
        "a1": ("a1", 3, "owner"), "a2": ("a1", 3, "owner"), "a4": ("a1", 3, "owner"),
        "b1": ("b1", 2, "namesake"), "b2": ("b1", 2, "namesake"),
        "a3": ("a3", 1, "unclear"), "c1": ("c1", 1, "unclear"), "d1": ("d1", 1, "unclear"),
    }


def test_the_committee_decides_who_is_the_owner(spark):
    got = found(spark, [("b1", "own"), ("c1", "own"), ("d1", "foreign")])
    assert got["b2"] == got["c1"] == ("b1", 3, "owner")
    assert got["a1"] == ("a1", 3, "namesake")
    assert got["d1"] == ("d1", 1, "namesake")
