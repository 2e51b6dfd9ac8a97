"""Approximate statistics with bounded per-group state.

Both use Spark's sketch aggregates, whose buffers have a fixed size per
group and merge map-side, so neither the busiest profile nor the busiest
year is ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import text

# HyperLogLog++ relative standard deviation: 2% keeps ~99% of estimates
# within 5% of the exact count.
COAUTHOR_RSD = 0.02
# Rank error of the quantile sketch is at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct_coauthors(mentions: DataFrame, rsd: float = COAUTHOR_RSD) -> DataFrame:
    """Estimated distinct author names per profile with at least one
    listed author (lower-cased, stripped; ``''`` is not a name, so a
    profile whose pieces are all empty counts 0)."""
    key = text.strip(F.lower(F.col("author")))
    named = mentions.select("scholar_id", F.when(key != "", key).alias("k"))
    return named.groupBy("scholar_id").agg(
        F.approx_count_distinct("k", rsd=rsd).cast("double").alias("distinct_authors")
    )


def citation_quantiles(current_papers: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per publication year: exact count and approximate 50th, 90th and 99th
    citation percentiles."""
    rows = current_papers.where(F.col("num_citations").isNotNull()).select(
        text.parse_int(F.col("bib.pub_year")).alias("year"), "num_citations"
    ).where(F.col("year").isNotNull())
    q = F.percentile_approx("num_citations", [0.5, 0.9, 0.99], accuracy)
    agg = rows.groupBy("year").agg(F.count("*").alias("n_papers"), q.alias("q"))
    return agg.select(
        "year",
        "n_papers",
        F.col("q")[0].cast("long").alias("p50"),
        F.col("q")[1].cast("long").alias("p90"),
        F.col("q")[2].cast("long").alias("p99"),
    )
