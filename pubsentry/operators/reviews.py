"""Committee review: verdicts on audited papers and what they teach.

Reviewers label papers ``own``, ``foreign`` or ``unsure``.  The latest
review of a paper (greatest reviewed_at, ties to the greatest review_id)
counts; verdicts are lower-cased and stripped first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import text
from .topn import first_n_per_group

VALID = "VALID"
DOUBTFUL = "MERAGUKAN"


def latest_reviews(reviews: DataFrame) -> DataFrame:
    """One row per (scholar_id, pub_id): verdict, reviewed_at and review_id of
    the latest review."""
    agg = reviews.groupBy("scholar_id", "pub_id").agg(
        F.max_by(
            F.struct("verdict", "reviewed_at", "review_id"), F.struct("reviewed_at", "review_id")
        ).alias("r")
    )
    return agg.select(
        "scholar_id",
        "pub_id",
        text.strip(F.lower(F.col("r.verdict"))).alias("verdict"),
        F.col("r.reviewed_at").alias("reviewed_at"),
        F.col("r.review_id").alias("review_id"),
    )


VERDICT_COLUMNS = {"verdict": "string", "reviewed_at": "timestamp", "review_id": "long"}


def reviewable(report: DataFrame) -> DataFrame:
    """An audit report as the committee's table: the audit's findings, and
    empty columns for the latest verdict on each paper."""
    return report.select(
        "scholar_id",
        "pub_id",
        "title",
        "name_match",
        "venue_match",
        F.col("status").alias("audit_status"),
        *[F.lit(None).cast(t).alias(c) for c, t in VERDICT_COLUMNS.items()],
    )


def upsert_verdicts(stored: DataFrame, reviews: DataFrame) -> DataFrame:
    """The committee's table with a batch of reviews written in.

    A review replaces an older one of the same paper and never a newer one,
    so batches can come in any order and more than once.  Reviews of papers
    outside the report add no row."""
    latest = latest_reviews(reviews).select(
        "scholar_id", "pub_id", F.struct("reviewed_at", "review_id", "verdict").alias("new")
    )
    old = F.struct("reviewed_at", "review_id")
    newer = F.col("new").isNotNull() & (
        F.col("reviewed_at").isNull() | (F.struct("new.reviewed_at", "new.review_id") > old)
    )
    kept = [c for c in stored.columns if c not in VERDICT_COLUMNS]
    return stored.join(latest, ["scholar_id", "pub_id"], "left").select(
        *kept, *[F.when(newer, F.col(f"new.{c}")).otherwise(F.col(c)).alias(c) for c in VERDICT_COLUMNS]
    )


def agreement(stored: DataFrame) -> DataFrame:
    """Each row of the committee's table and whether the audit agreed with
    the verdict (NULL for ``unsure`` or no review)."""
    agrees = (
        F.when(F.col("verdict") == "own", F.col("audit_status") == VALID)
        .when(F.col("verdict") == "foreign", F.col("audit_status") == DOUBTFUL)
    )
    return stored.select(
        "scholar_id",
        "pub_id",
        F.col("audit_status").alias("status"),
        "name_match",
        "venue_match",
        "verdict",
        "reviewed_at",
        agrees.alias("agrees"),
    )


def final_status(stored: DataFrame) -> DataFrame:
    """The final report: the committee's decision where there is one, else
    the audit's status."""
    decided = (
        F.when(F.col("verdict") == "own", F.lit(VALID))
        .when(F.col("verdict") == "foreign", F.lit(DOUBTFUL))
        .otherwise(F.col("audit_status"))
    )
    return stored.select(
        "scholar_id", "pub_id", "title", "audit_status", "verdict", "reviewed_at", decided.alias("status")
    )


def flag_precision(merged: DataFrame) -> DataFrame:
    """Share of reviewed rows confirmed foreign, per flag combination."""
    labelled = merged.where(F.col("verdict").isin("own", "foreign"))
    agg = labelled.groupBy("name_match", "venue_match").agg(
        F.count("*").alias("reviewed"), F.count_if(F.col("verdict") == "foreign").alias("foreign")
    )
    return agg.withColumn("foreign_pct", F.lit(100.0) * F.col("foreign") / F.col("reviewed"))


def review_queue(report: DataFrame, reviews: DataFrame) -> DataFrame:
    """Doubtful rows never reviewed, most-cited first (a global sort: Spark
    range-partitions it, so no task holds the whole queue).  The report
    carries ``num_citations``."""
    reviewed = reviews.select("scholar_id", "pub_id").distinct()
    rows = (
        report.where(F.col("status") == DOUBTFUL)
        .select("scholar_id", "pub_id", "title", "name_match", "venue_match", "num_citations")
        .join(reviewed, ["scholar_id", "pub_id"], "left_anti")
    )
    return rows.select(
        "scholar_id",
        "pub_id",
        "title",
        "name_match",
        "venue_match",
        F.coalesce(F.col("num_citations"), F.lit(0)).cast("long").alias("priority"),
    ).orderBy(F.col("priority").desc(), "scholar_id", "pub_id")


def review_sample(report: DataFrame, k: int = 5, seed: int = 17) -> DataFrame:
    """Up to ``k`` doubtful rows per profile, drawn uniformly at random.

    Each row gets a seeded hash of its key as a random sort key; the first k
    per profile are taken with the salted top-N, so a profile with very many
    doubtful rows is sampled without gathering them in one task."""
    doubtful = report.where(F.col("status") == DOUBTFUL).withColumn(
        "_u", F.xxhash64(F.lit(seed), F.col("scholar_id"), F.col("pub_id"))
    )
    chosen = first_n_per_group(doubtful, ["scholar_id"], [F.col("_u"), F.col("pub_id")], k)
    return chosen.select("scholar_id", "pub_id", "title", "name_match", "venue_match")


def learn_author_threshold(scores: DataFrame, reviews: DataFrame) -> DataFrame:
    """The whole-number author-score threshold that best separates own from
    foreign papers.

    Labelled papers are reduced to a 101-bucket histogram (floor of the
    score, so ``score >= t`` iff ``bucket >= t`` for whole t) in one
    aggregation; the accuracy of every threshold then follows from running
    sums over those 101 rows."""
    labels = latest_reviews(reviews).where(F.col("verdict").isin("own", "foreign"))
    lab = scores.select("scholar_id", "pub_id", "best_score").join(labels, ["scholar_id", "pub_id"], "inner")
    bucket = F.least(F.greatest(F.floor("best_score"), F.lit(0)), F.lit(100)).cast("int")
    hist = lab.groupBy(bucket.alias("t")).agg(
        F.count_if(F.col("verdict") == "own").alias("own"),
        F.count_if(F.col("verdict") == "foreign").alias("foreign"),
    )
    spark = scores.sparkSession
    grid = spark.range(0, 101).select(F.col("id").cast("int").alias("t")).join(hist, "t", "left").fillna(0)
    w = Window.orderBy("t").rowsBetween(Window.unboundedPreceding, -1)
    totals = Window.partitionBy(F.lit(1))
    acc = grid.select(
        "t",
        F.coalesce(F.sum("own").over(w), F.lit(0)).alias("own_below"),
        F.coalesce(F.sum("foreign").over(w), F.lit(0)).alias("foreign_below"),
        F.sum("own").over(totals).alias("own_total"),
        F.sum("foreign").over(totals).alias("foreign_total"),
    )
    n = F.col("own_total") + F.col("foreign_total")
    right = (F.col("own_total") - F.col("own_below")) + F.col("foreign_below")
    scored = acc.select(
        F.col("t").alias("threshold"),
        F.when(n > 0, right / n).alias("accuracy"),
        n.cast("long").alias("n_labelled"),
    )
    return scored.orderBy(F.col("accuracy").desc_nulls_last(), F.col("threshold").asc()).limit(1)
