"""Telling apart people who share an author name.

A profile can list a namesake's paper: the author test passes, yet the paper
is someone else's.  People tend to write with the same co-authors.  So the
papers of a profile that name its owner are linked through their other
authors, and papers linked directly or through others are taken as one
person's.  Papers that the committee called the owner's are linked too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import text
from ..session import materialize
from . import authorship
from .components import connected_components
from .reviews import latest_reviews


def short_name(key: Column) -> Column:
    """Last name and first initial of a name key, which most spellings of one
    name share; NULL for a single word."""
    words = text.name_tokens(key)
    return F.when(F.size(words) > 1, F.concat_ws(" ", F.element_at(words, -1), F.substring(F.element_at(words, 1), 1, 1)))


def separate_namesakes(
    current_profiles: DataFrame,
    pub_stubs: DataFrame,
    current_papers: DataFrame,
    biblio_records: DataFrame,
    reviews: DataFrame,
    threshold: float = authorship.AUTHOR_THRESHOLD,
) -> DataFrame:
    """One row per listed paper that names its profile's owner.

    ``person_id`` is the smallest pub_id of the papers taken as one person's,
    ``person_papers`` their number.  ``finding`` is ``owner`` for the person
    with papers that the committee confirmed, or else with most papers;
    ``namesake`` for other people with several papers or one that the
    committee called foreign; ``unclear`` for papers that nothing links.

    Author lists are the fuller ones of the second source where it has them.
    A co-author links each paper to the first one they share with the owner,
    not to all others, so the work grows with the length of the author lists."""
    listed = pub_stubs.select("scholar_id", "pub_id").distinct().join(current_papers.drop("scholar_id"), "pub_id")
    lists = authorship.enrich_author_lists(listed, biblio_records).select("scholar_id", "pub_id", "pieces")
    papers = authorship.papers_with_owner(current_profiles, lists)
    papers = papers.withColumn("best", authorship.best_of(authorship.score_authors("owner_name", "pieces")))
    verdicts = latest_reviews(reviews).select("scholar_id", "pub_id", "verdict")
    owner = short_name(text.person_name_key("owner_name"))
    others = F.array_distinct(F.transform("pieces", lambda p: short_name(text.person_name_key(p))))
    papers = materialize(
        papers.where(F.col("best") >= threshold)
        .join(verdicts, ["scholar_id", "pub_id"], "left")
        .select("scholar_id", "pub_id", "verdict", F.filter(others, lambda o: o.isNotNull() & (o != F.coalesce(owner, F.lit("")))).alias("others")),
        "namesake-papers",
    )
    # The committee's word links papers like a co-author without a name does.
    confirmed = F.when(F.col("verdict") == "own", F.array(F.lit(""))).otherwise(F.array().cast("array<string>"))
    place = lambda last: F.to_json(F.struct("scholar_id", F.col(last).alias("pub_id")))
    links = papers.select("scholar_id", "pub_id", F.explode(F.concat("others", confirmed)).alias("with"))
    # Most co-authors wrote one paper with the owner and link nothing.
    shared = links.groupBy("scholar_id", "with").agg(F.min("pub_id").alias("first"), F.max("pub_id").alias("last"))
    links = links.join(shared.where("first < last").drop("last"), ["scholar_id", "with"]).where("pub_id <> first")
    people = connected_components(links.select(place("pub_id").alias("paper"), place("first").alias("link")), "paper", "link")
    found = (
        papers.withColumn("node", place("pub_id"))
        .join(people, "node", "left")
        .select("scholar_id", "pub_id", "verdict", F.coalesce("component", "node").alias("person"))
    )
    found = materialize(found, "namesake-people")
    persons = found.groupBy("scholar_id", "person").agg(
        F.min("pub_id").alias("person_id"),
        F.count("*").alias("person_papers"),
        F.count_if(F.col("verdict") == "own").alias("own"),
        F.count_if(F.col("verdict") == "foreign").alias("foreign"),
    )
    likely = Window.partitionBy("scholar_id").orderBy(F.desc("own"), F.desc("person_papers"), "person_id")
    several = F.col("person_papers") > 1
    finding = (
        F.when((F.col("rank") == 1) & (several | (F.col("own") > 0)), "owner")
        .when(several | (F.col("foreign") > 0), "namesake")
        .otherwise("unclear")
    )
    persons = persons.withColumn("rank", F.row_number().over(likely)).withColumn("finding", finding)
    return found.join(persons, ["scholar_id", "person"]).select("scholar_id", "pub_id", "person_id", "person_papers", "finding")
