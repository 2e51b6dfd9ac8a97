"""Candidate screening: which searched profiles does the audit look at?

A hit is a (query, rank, profile) row captured from a search by institution
name.  The first N hits of each target's query are tested against the
profile's current capture; the first test that fails names the reason:

1. ``profile_not_found``    -- no current profile for the id
2. ``missing_name``         -- NULL name (only when an exclusion list is used)
3. ``excluded_name``        -- name, lower-cased and stripped, is excluded
4. ``affiliation_mismatch`` -- best token-sort score against targets < 75
5. ``student_email``        -- the e-mail contains the student marker

Affiliations are scored once per distinct value (a grouped aggregation, so
partial counts are combined map-side), never once per hit or profile.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import text, udfs
from ..session import materialize
from . import dims
from .topn import first_n_per_group

AFFILIATION_THRESHOLD = 75.0
DEFAULT_CANDIDATE_LIMIT = 1000
# Mail sub-domain of student accounts at the audited institution.
STUDENT_MARKER = "student.uin-tirtakencana.ac.example"

REASONS = (
    "profile_not_found",
    "missing_name",
    "excluded_name",
    "affiliation_mismatch",
    "student_email",
)


def with_best_target(
    df: DataFrame, column: str, targets: DataFrame, scorer: str, above: float = -1.0
) -> DataFrame:
    """``df``, which has each value of ``column`` once, with ``best_score``,
    the highest score of the lower-cased value over the target institutions,
    and ``best_target``, the lowest target text reaching it.

    Only scores over ``above`` are sought; without one the result is 0 and
    NULL.  Targets that cannot be the best are not scored.  A long target list
    meets the values in blocks."""
    short = dims.targets_lowered(targets)
    if short is not None:
        best = udfs.best_target_udf(short, scorer, above)(F.lower(F.col(column)))
        return df.withColumn("_best", best).select(*df.columns, "_best.*")
    name = F.col("target")
    items = targets.where(name.isNotNull()).select("target", F.lower(name).alias("lowered")).distinct()
    values = materialize(df, "best-target-values")
    found = dims.in_blocks(
        values.select(F.col(column).alias("value"), F.lower(F.col(column)).alias("lowered")),
        materialize(items, "best-target-items"),
        udfs.best_targets_of(scorer, above),
        "value string, best_score double, best_target string",
    )
    highest = F.struct(-F.col("best_score"), F.col("best_target").isNull(), "best_target")
    best = found.groupBy("value").agg(F.min_by(F.struct("best_score", "best_target"), highest).alias("_best"))
    return values.join(best.withColumnRenamed("value", column), column).select(*df.columns, "_best.*")


def match_affiliation(
    current_profiles: DataFrame,
    targets: DataFrame,
    threshold: float = AFFILIATION_THRESHOLD,
) -> DataFrame:
    """Score every distinct affiliation (NULL as ``''``) against all targets.

    Columns: affiliation, best_score, best_target, passes, n_profiles."""
    per_value = current_profiles.groupBy(
        F.coalesce(F.col("affiliation"), F.lit("")).alias("affiliation")
    ).agg(F.count("*").alias("n_profiles"))
    return with_best_target(per_value, "affiliation", targets, "token_sort").select(
        "affiliation",
        "best_score",
        "best_target",
        (F.col("best_score") >= F.lit(threshold)).alias("passes"),
        "n_profiles",
    )


def hits_of_targets(hits: DataFrame, targets: DataFrame) -> DataFrame:
    """The hits whose query is a target's text.  A short target list becomes a
    literal that the scan can filter by, a long one a semi join."""
    short = dims.targets_lowered(targets)
    if short is not None:
        return hits.where(F.col("query").isin([t for t, _ in short]))
    return hits.join(targets.select(F.col("target").alias("query")).distinct(), "query", "left_semi")


def searched_hits(hits: DataFrame, targets: DataFrame, limit: int | None) -> DataFrame:
    """The first ``limit`` hits (by hit_rank) of the query of each target,
    or all of them without a limit.  Other queries are ignored."""
    wanted = hits_of_targets(hits, targets).select("query", "hit_rank", "scholar_id")
    if limit is None:
        return wanted
    return first_n_per_group(wanted, ["query"], [F.col("hit_rank")], limit)


def screen_hits(
    hits: DataFrame,
    targets: DataFrame,
    current_profiles: DataFrame,
    exclusion_keys: DataFrame | None,
    limit: int | None = DEFAULT_CANDIDATE_LIMIT,
    threshold: float = AFFILIATION_THRESHOLD,
    student_marker: str = STUDENT_MARKER,
) -> DataFrame:
    """Every searched hit with the reason it fails, NULL if it passes.

    Columns: query, hit_rank, scholar_id, reason.  Without an exclusion list
    (``exclusion_keys=None``) a NULL name is not a failure."""
    use_exclusions = exclusion_keys is not None
    first = searched_hits(hits, targets, limit)
    prof = current_profiles.select(
        "scholar_id",
        "name",
        F.coalesce(F.col("affiliation"), F.lit("")).alias("aff_key"),
        F.lower(F.coalesce(F.col("email"), F.lit(""))).alias("email_lc"),
        F.lit(True).alias("_found"),
    )
    aff = match_affiliation(current_profiles, targets, threshold).select(
        F.col("affiliation").alias("aff_key"), F.col("passes").alias("aff_ok")
    )
    prof = prof.join(aff, "aff_key", "left")
    if use_exclusions:
        keys = dims.broadcast_if_bounded(
            exclusion_keys.select("name_key", F.lit(True).alias("_excluded")),
            dims.bounded_count(exclusion_keys),
        )
        prof = prof.withColumn("name_key", text.strip(F.lower(F.col("name")))).join(
            keys, "name_key", "left"
        )
        missing_name = F.col("name").isNull()
        excluded = F.coalesce(F.col("_excluded"), F.lit(False))
    else:
        missing_name = F.lit(False)
        excluded = F.lit(False)
    reason = (
        F.when(F.col("_found").isNull(), F.lit("profile_not_found"))
        .when(missing_name, F.lit("missing_name"))
        .when(excluded, F.lit("excluded_name"))
        .when(~F.coalesce(F.col("aff_ok"), F.lit(False)), F.lit("affiliation_mismatch"))
        .when(F.col("email_lc").contains(student_marker), F.lit("student_email"))
    )
    return first.join(prof, "scholar_id", "left").select(
        "query", "hit_rank", "scholar_id", reason.alias("reason")
    )


def passing_ids(screened: DataFrame) -> DataFrame:
    """Distinct scholar_ids with at least one passing hit."""
    return screened.where(F.col("reason").isNull()).select("scholar_id").distinct()


def screening_funnel(screened: DataFrame) -> DataFrame:
    """Per query: hits per outcome (a reason, or ``passed``)."""
    return screened.groupBy(
        "query", F.coalesce(F.col("reason"), F.lit("passed")).alias("outcome")
    ).agg(F.count("*").alias("n_hits"))


def screen_profiles(
    current_profiles: DataFrame,
    targets: DataFrame,
    exclusion_keys: DataFrame,
    threshold: float = AFFILIATION_THRESHOLD,
    student_marker: str = STUDENT_MARKER,
) -> DataFrame:
    """Current profiles passing every test from ``missing_name`` on, without
    a search step: the population of a full audit.  Returns the profile
    columns scholar_id, name, affiliation, email."""
    aff = match_affiliation(current_profiles, targets, threshold).where("passes").select(
        F.col("affiliation").alias("aff_key")
    )
    keys = dims.broadcast_if_bounded(
        exclusion_keys.select("name_key"), dims.bounded_count(exclusion_keys)
    )
    prof = current_profiles.where(F.col("name").isNotNull()).withColumn(
        "name_key", text.strip(F.lower(F.col("name")))
    )
    prof = prof.join(keys, "name_key", "left_anti")
    prof = prof.withColumn("aff_key", F.coalesce(F.col("affiliation"), F.lit(""))).join(
        aff, "aff_key", "left_semi"
    )
    return prof.where(
        ~F.lower(F.coalesce(F.col("email"), F.lit(""))).contains(student_marker)
    ).select("scholar_id", "name", "affiliation", "email")


def staff_profiles(
    current_profiles: DataFrame,
    targets: DataFrame,
    threshold: float = AFFILIATION_THRESHOLD,
    student_marker: str = STUDENT_MARKER,
) -> DataFrame:
    """Current profiles at a target institution and without a student mail,
    with the ``institution`` their affiliation is closest to."""
    at_target = match_affiliation(current_profiles, targets, threshold).where("passes").select(
        F.col("affiliation").alias("_affiliation"), F.col("best_target").alias("institution")
    )
    staff = current_profiles.where(~F.lower(F.coalesce("email", F.lit(""))).contains(student_marker))
    return staff.withColumn("_affiliation", F.coalesce("affiliation", F.lit(""))).join(at_target, "_affiliation").drop("_affiliation")


def verify_email_domain(current_profiles: DataFrame, targets: DataFrame) -> DataFrame:
    """Is the profile's verified mail domain a target domain or a subdomain?

    The domain is the text after the last ``@`` of the lower-cased, stripped
    e-mail.  Each distinct domain is looked up with all its parent domains;
    the longest that is a target's counts."""
    e = text.strip(F.lower(F.col("email")))
    domain = F.when(e.isNotNull() & (e != ""), F.substring_index(e, "@", -1))
    profiles = current_profiles.select("scholar_id", domain.alias("domain"))
    labels = F.split("domain", r"\.")
    parents = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    wanted = targets.select(F.lower("email_domain").alias("parent")).distinct()
    matched = (
        profiles.where(F.col("domain").isNotNull())
        .select("domain")
        .distinct()
        .select("domain", F.posexplode(parents).alias("pos", "parent"))
        .join(wanted, "parent")
        .groupBy("domain")
        .agg(F.min_by("parent", "pos").alias("matched_domain"))
    )
    return profiles.join(matched, "domain", "left").select(
        "scholar_id", "domain", "matched_domain", F.col("matched_domain").isNotNull().alias("verified")
    )


def unused_exclusions(exclusion_keys: DataFrame, current_profiles: DataFrame) -> DataFrame:
    """Exclusion keys that equal no current profile's normalised name."""
    names = current_profiles.where(F.col("name").isNotNull()).select(
        text.strip(F.lower(F.col("name"))).alias("name_key")
    )
    return exclusion_keys.join(names, "name_key", "left_anti")
