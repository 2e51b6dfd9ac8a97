"""Checking the staff roster against the current profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import text, udfs
from ..sources.lists import load_roster, roster_from_urls
from .authorship import AUTHOR_THRESHOLD
from .screening import AFFILIATION_THRESHOLD, STUDENT_MARKER, match_affiliation


def reconcile_roster(
    roster: DataFrame,
    current_profiles: DataFrame,
    targets: DataFrame,
    threshold: float = AUTHOR_THRESHOLD,
    affiliation_threshold: float = AFFILIATION_THRESHOLD,
    student_marker: str = STUDENT_MARKER,
) -> tuple[DataFrame, DataFrame]:
    """``(findings, rejects)``: one finding per profile id that is on the
    roster or belongs to a target institution's staff, and the roster rows
    without an id.

    The finding is the first that applies: ``not_on_roster``,
    ``profile_not_found``, ``affiliation_mismatch``, ``student_email``,
    ``name_mismatch`` (the roster has names for the id and none is close to
    the profile's) or ``ok``.  ``roster_rows`` counts repeats."""
    _, rejects = load_roster(roster)
    entries = roster_from_urls(roster).where("scholar_id <> ''")
    listed = entries.groupBy("scholar_id").agg(F.count("*").alias("roster_rows"))

    affiliations = match_affiliation(current_profiles, targets, affiliation_threshold).select(
        F.col("affiliation").alias("aff_key"), F.col("passes").alias("at_target")
    )
    profiles = (
        current_profiles.withColumn("aff_key", F.coalesce("affiliation", F.lit("")))
        .join(affiliations, "aff_key")
        .select(
            "scholar_id",
            F.lit(True).alias("found"),
            "at_target",
            F.lower(F.coalesce("email", F.lit(""))).contains(student_marker).alias("student"),
        )
    )

    roster_names = entries.where("name <> ''").select("scholar_id", text.person_name_key("name").alias("key")).distinct()
    owners = current_profiles.select(
        "scholar_id", F.coalesce(text.person_name_key("name"), F.lit("")).alias("owner_key")
    )
    score = F.element_at(udfs.token_set_scores(F.col("owner_key"), F.array("key")), 1)
    names = (
        roster_names.join(owners, "scholar_id")
        .select("scholar_id", score.alias("score"))
        .groupBy("scholar_id")
        .agg(F.max("score").alias("name_score"))
    )

    finding = (
        F.when(F.col("roster_rows").isNull(), "not_on_roster")
        .when(F.col("found").isNull(), "profile_not_found")
        .when(~F.col("at_target"), "affiliation_mismatch")
        .when(F.col("student"), "student_email")
        .when(F.col("name_score") < F.lit(threshold), "name_mismatch")
        .otherwise("ok")
    )
    findings = (
        profiles.join(listed, "scholar_id", "full_outer")
        .where(F.col("roster_rows").isNotNull() | (F.col("at_target") & ~F.col("student")))
        .join(names, "scholar_id", "left")
        .select("scholar_id", F.coalesce("roster_rows", F.lit(0)).alias("roster_rows"), finding.alias("finding"))
    )
    return findings, rejects
