"""Does a paper's journal name look like a target institution's name?

The test compares the *journal* name with the institution name (a journal
named after the institution passes, a genuine paper in an outside journal
does not); the audit keeps this rule and lets callers switch it off.

Scores are computed once per distinct journal: a grouped count (combined
map-side) followed by a bounded search for the most similar target.  The
per-paper flag is then a join on the journal text.  The empty journal, which
alone can hold a large share of papers, scores 0 by definition and is not
scored; the flag table holds one row per distinct journal, so adaptive
execution broadcasts it when small and splits skewed partitions otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .screening import with_best_target

VENUE_THRESHOLD = 75.0


def journal_of(papers: DataFrame):
    """The journal of a paper, ``''`` when missing."""
    return F.coalesce(F.col("bib.journal"), F.lit(""))


def match_venue(current_papers: DataFrame, targets: DataFrame, threshold: float = VENUE_THRESHOLD) -> DataFrame:
    """One row per distinct journal (NULL as ``''``): best partial score
    over targets, the strict flag ``> threshold`` and the number of papers."""
    per_journal = current_papers.groupBy(journal_of(current_papers).alias("journal")).agg(
        F.count("*").alias("n_papers")
    )
    return with_best_target(per_journal, "journal", targets, "partial").select(
        "journal",
        "best_score",
        (F.col("best_score") > F.lit(threshold)).alias("venue_match"),
        "n_papers",
    )


def venue_flags(papers: DataFrame, targets: DataFrame, threshold: float = VENUE_THRESHOLD) -> DataFrame:
    """``papers`` (with a ``journal`` column, ``''`` for none) plus a boolean
    ``venue_ok``.  Only distinct non-empty journals are scored."""
    journals = papers.where(F.col("journal") != "").select("journal").distinct()
    flags = with_best_target(journals, "journal", targets, "partial", above=threshold).select(
        "journal", F.col("best_target").isNotNull().alias("venue_ok")
    )
    return papers.join(flags, "journal", "left").withColumn(
        "venue_ok", F.coalesce(F.col("venue_ok"), F.lit(False))
    )
