"""When did each paper enter the audit report, change its flags or leave it?

The report of any moment follows from the captures and fetches made until
then.  Each capture holds until the next one of its profile, each fetch until
the next one of its paper.  A listed paper is judged once for each capture
and fetch that hold together, and neighbouring spans with equal flags are
joined to one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import text
from ..operators import authorship, screening, venue
from ..session import materialize
from ..sources.lists import exclusion_keys
from ..sources.tables import Tables
from .audit import AUDIT_BIB_FIELDS, DOUBTFUL, VALID


def versions(rows: DataFrame, key: str, at: str) -> DataFrame:
    """Each row with the time span in which it is the latest of its key:
    ``since`` and ``until`` (NULL: still)."""
    later = Window.partitionBy(key).orderBy(at)
    return rows.dropDuplicates([key, at]).withColumn("until", F.lead(at).over(later)).withColumnRenamed(at, "since")


def audit_history(t: Tables) -> DataFrame:
    """One row per profile, paper and longest span of time in which the paper
    is in the report on all profiles with the same flags.

    Columns: scholar_id, pub_id, valid_from, valid_to (NULL: still), name_match,
    venue_match, status."""
    captures = versions(t.profiles.select("scholar_id", "name", "affiliation", "email", "captured_at"), "scholar_id", "captured_at")
    # The screening looks at one row at a time, so it also serves old captures.
    owners = screening.screen_profiles(
        captures.withColumn("scholar_id", F.struct("scholar_id", "since", "until")), t.targets, exclusion_keys(t.exclusions)
    )
    owners = materialize(owners.select("scholar_id.*", F.col("name").alias("owner_name")), "history-owners")
    bib = [F.col(f"bib.{f}").alias(f) for f in AUDIT_BIB_FIELDS if f in ("author", "journal")]
    fetches = versions(t.publications.select("pub_id", *bib, "fetched_at"), "pub_id", "fetched_at")
    listed = t.pub_stubs.select("scholar_id", "pub_id").join(owners.select("scholar_id").distinct(), "scholar_id", "left_semi")
    papers = materialize(
        listed.join(fetches, "pub_id").select(
            "scholar_id", "pub_id", "author", F.coalesce("journal", F.lit("")).alias("journal"),
            F.col("since").alias("fetched"), F.col("until").alias("refetched"),
        ),
        "history-papers",
    )
    together = (
        papers.join(owners, "scholar_id")
        .withColumn("valid_from", F.greatest("since", "fetched"))
        .withColumn("valid_to", F.least("until", "refetched"))
        .where("valid_to is null or valid_from < valid_to")
    )
    scores = authorship.score_authors("owner_name", authorship.author_pieces("author"))
    judged = venue.venue_flags(
        together.select(
            "scholar_id", "pub_id", "valid_from", "valid_to", "journal",
            (authorship.best_of(scores) >= F.lit(authorship.AUTHOR_THRESHOLD)).alias("name_ok"),
        ),
        t.targets,
    )
    in_time = Window.partitionBy("scholar_id", "pub_id").orderBy("valid_from")
    before = [F.lag(c).over(in_time) for c in ("valid_to", "name_ok", "venue_ok")]
    goes_on = (before[0] == F.col("valid_from")) & (before[1] == F.col("name_ok")) & (before[2] == F.col("venue_ok"))
    spans = judged.withColumn("new", F.when(goes_on, 0).otherwise(1)).withColumn("span", F.sum("new").over(in_time))
    valid = F.col("name_ok") & F.col("venue_ok")
    return (
        spans.groupBy("scholar_id", "pub_id", "span", "name_ok", "venue_ok")
        .agg(F.min("valid_from").alias("valid_from"), F.max_by("valid_to", "valid_from").alias("valid_to"))
        .select(
            "scholar_id", "pub_id", "valid_from", "valid_to",
            text.yes_no("name_ok").alias("name_match"), text.yes_no("venue_ok").alias("venue_match"),
            F.when(valid, VALID).otherwise(DOUBTFUL).alias("status"),
        )
    )
