"""Snapshot merges: one current row per profile and per paper.

The scraper captures a profile or fetches a paper again from time to time,
and repeats rows.  The current row of a key is the one with the greatest
capture (fetch) time; rows equal in key and time are exact copies, so the
choice is deterministic.

The merge is a single hash-partitioned aggregation (``max_by`` over a struct
of the wanted columns), so Spark combines partial results map-side before
the shuffle and no key needs all of its rows in one place.  Callers pass the
columns they need; only those are read from Parquet and carried through the
shuffle (nested ``bib`` fields included).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import text
from . import dims

PROFILE_COLUMNS = ("scholar_id", "name", "affiliation", "email", "interests", "citedby", "captured_at")
PAPER_COLUMNS = ("scholar_id", "pub_id", "bib", "num_citations", "fetched_at")


def latest_per_key(
    df: DataFrame,
    key: str,
    order: str,
    columns: Sequence[str] | Mapping[str, Column],
) -> DataFrame:
    """One row per ``key``: the ``columns`` of the row with the greatest
    ``order``.  ``columns`` holds names, or maps output names to
    expressions; the key and the order column are always kept."""
    if not isinstance(columns, Mapping):
        columns = {c: F.col(c) for c in columns}
    named = {n: e for n, e in columns.items() if n not in (key, order)}
    latest = F.max_by(
        F.struct(F.col(order).alias(order), *[e.alias(n) for n, e in named.items()]),
        F.col(order),
    ).alias("_latest")
    return df.groupBy(key).agg(latest).select(
        key, *[F.col(f"_latest.{n}").alias(n) for n in [order, *named]]
    )


def current_profiles(profiles: DataFrame, columns: Sequence[str] = PROFILE_COLUMNS) -> DataFrame:
    """The latest capture of every profile, all values copied unchanged.

    An older non-NULL value is never carried into a newer NULL: the whole
    row of the latest capture wins.  Idempotent: merging the result with its
    own input again gives the same rows."""
    out = latest_per_key(profiles, "scholar_id", "captured_at", list(columns))
    return out.select(*[c for c in PROFILE_COLUMNS if c in columns or c in ("scholar_id", "captured_at")])


def current_papers(
    publications: DataFrame,
    columns: Sequence[str] = PAPER_COLUMNS,
    bib_fields: Sequence[str] | None = None,
) -> DataFrame:
    """The latest fetch of every paper (``pub_id``), NULLs kept.

    ``bib_fields`` narrows the nested ``bib`` struct to the fields a job
    reads, so the rest is neither read nor shuffled; the struct stays NULL
    where the fetched ``bib`` was NULL."""
    out = latest_per_key(publications, "pub_id", "fetched_at", _paper_values(columns, bib_fields))
    return out.select(*[c for c in PAPER_COLUMNS if c in columns or c in ("pub_id", "fetched_at")])


def _paper_values(columns: Sequence[str], bib_fields: Sequence[str] | None) -> dict[str, Column]:
    """The wanted columns, with only the wanted fields of ``bib``."""
    cols = {c: F.col(c) for c in columns}
    if "bib" in cols and bib_fields is not None:
        fields = F.struct(*[F.col(f"bib.{f}").alias(f) for f in bib_fields])
        cols["bib"] = F.when(F.col("bib").isNotNull(), fields)
    return cols


def current_papers_of(
    publications: DataFrame, listed: DataFrame, columns: Sequence[str], bib_fields: Sequence[str]
) -> DataFrame:
    """:func:`current_papers` of the pub_ids in the written table ``listed``.

    Rows are cut to the wanted columns and ``bib`` fields before they meet the
    ids: a long list of ids is joined by a shuffle, which would otherwise carry
    whole ``bib`` structs, abstracts included."""
    wanted = {**_paper_values(columns, bib_fields), "pub_id": F.col("pub_id"), "fetched_at": F.col("fetched_at")}
    rows = publications.select(*[value.alias(name) for name, value in wanted.items()])
    return current_papers(dims.rows_with_ids(rows, listed, "pub_id"), columns, bib_fields)


# ---------------------------------------------------------------------------
# Change history of the snapshots


def citation_growth(publications: DataFrame) -> DataFrame:
    """Citation change of each paper fetched at two or more distinct times.

    One aggregation per paper: the earliest and latest fetch come from
    ``min_by`` / ``max_by`` (exact repeats share their fetch time and values,
    so they do not change the result)."""
    agg = publications.groupBy("pub_id").agg(
        F.count_distinct("fetched_at").alias("n_fetches"),
        F.min_by(F.struct("fetched_at", "num_citations"), "fetched_at").alias("first"),
        F.max_by(F.struct("fetched_at", "num_citations", "scholar_id"), "fetched_at").alias("last"),
    )
    return agg.where(F.col("n_fetches") >= 2).select(
        "pub_id",
        F.col("last.scholar_id").alias("scholar_id"),
        "n_fetches",
        F.col("first.fetched_at").alias("first_fetched_at"),
        F.col("last.fetched_at").alias("last_fetched_at"),
        F.col("first.num_citations").alias("first_citations"),
        F.col("last.num_citations").alias("last_citations"),
        (F.col("last.num_citations") - F.col("first.num_citations")).alias("growth"),
    )


# A profile with more captures than this is split into time chunks before
# its captures are paired, so it is never sorted whole in one task.
HOT_PROFILE_CAPTURES = 1_000_000
CHUNKS_PER_HOT_PROFILE = 64
CHANGE_FIELDS = ("name", "affiliation", "email")


def _capture_chunks(caps: DataFrame, hot_rows: int, chunks: int) -> DataFrame:
    """``caps`` plus a ``chunk`` column: 0 for ordinary profiles; for a
    profile with more than ``hot_rows`` captures, the index of its capture
    time among approximate quantile boundaries (equal times share a chunk).
    The boundaries are written once, so a recomputed task sees the same."""
    from ..session import materialize

    t = F.unix_micros("captured_at")
    hot = caps.groupBy("scholar_id").agg(F.count("*").alias("n")).where(F.col("n") > hot_rows)
    qs = [i / chunks for i in range(1, chunks)]
    bounds = (
        caps.join(hot.select("scholar_id"), "scholar_id", "left_semi")
        .groupBy("scholar_id")
        .agg(F.percentile_approx(t, qs, 10_000).alias("bounds"))
    )
    bounds = materialize(bounds, "capture-chunks")
    # One row per hot profile; there are at most (all rows / hot_rows) of them.
    bounds = dims.broadcast_if_bounded(bounds, dims.bounded_count(bounds))
    joined = caps.join(bounds, "scholar_id", "left")
    chunk = F.coalesce(F.size(F.filter("bounds", lambda b: b <= t)), F.lit(0))
    return joined.withColumn("chunk", F.when(F.col("bounds").isNull(), F.lit(0)).otherwise(chunk)).drop("bounds")


def profile_change_log(
    profiles: DataFrame,
    hot_rows: int = HOT_PROFILE_CAPTURES,
    chunks: int = CHUNKS_PER_HOT_PROFILE,
) -> DataFrame:
    """One row per field that differs between consecutive captures.

    Captures are paired by ``lag`` within (profile, time chunk); ordinary
    profiles are one chunk.  The first capture of a later chunk is paired
    with the last capture of the nearest earlier chunk of its profile.
    NULL equals only NULL (``<=>``)."""
    from pyspark.sql import Window

    caps = profiles.select("scholar_id", "captured_at", *CHANGE_FIELDS).distinct()
    caps = _capture_chunks(caps, hot_rows, chunks)
    w = Window.partitionBy("scholar_id", "chunk").orderBy("captured_at")
    paired = caps.select(
        "scholar_id",
        "chunk",
        "captured_at",
        F.row_number().over(w).alias("_n"),
        *[F.lag(f).over(w).alias(f"_old_{f}") for f in CHANGE_FIELDS],
        *CHANGE_FIELDS,
    )
    # Last capture of every later chunk's predecessor chunk (hot profiles only).
    last = (
        caps.where(F.col("chunk") > 0)
        .select("scholar_id")
        .distinct()
        .join(caps, "scholar_id")
        .groupBy("scholar_id", "chunk")
        .agg(F.max_by(F.struct(*CHANGE_FIELDS), "captured_at").alias("last"))
    )
    a, b = last.alias("a"), last.alias("b")
    prev = (
        a.join(b, (F.col("a.scholar_id") == F.col("b.scholar_id")) & (F.col("b.chunk") < F.col("a.chunk")))
        .groupBy(F.col("a.scholar_id").alias("scholar_id"), F.col("a.chunk").alias("chunk"))
        .agg(F.max_by(F.col("b.last"), F.col("b.chunk")).alias("prev"))
    )
    firsts = paired.where(F.col("_n") == 1).join(prev, ["scholar_id", "chunk"], "inner").select(
        "scholar_id",
        "captured_at",
        *[F.col(f"prev.{f}").alias(f"_old_{f}") for f in CHANGE_FIELDS],
        *CHANGE_FIELDS,
    )
    inner = paired.where(F.col("_n") > 1).select(
        "scholar_id", "captured_at", *[f"_old_{f}" for f in CHANGE_FIELDS], *CHANGE_FIELDS
    )
    pairs = inner.unionByName(firsts)
    changes = F.array(
        *[
            F.when(
                ~F.col(f"_old_{f}").eqNullSafe(F.col(f)),
                F.struct(F.lit(f).alias("field"), F.col(f"_old_{f}").alias("old_value"), F.col(f).alias("new_value")),
            )
            for f in CHANGE_FIELDS
        ]
    )
    return pairs.select(
        "scholar_id", "captured_at", F.explode(F.filter(changes, lambda c: c.isNotNull())).alias("c")
    ).select(
        "scholar_id",
        F.col("c.field").alias("field"),
        F.col("c.old_value").alias("old_value"),
        F.col("c.new_value").alias("new_value"),
        F.col("captured_at").alias("changed_at"),
    )


def detect_new_profiles(profiles: DataFrame, as_of) -> DataFrame:
    """Profiles first captured at or after ``as_of``, with their current
    name, affiliation and email."""
    agg = profiles.groupBy("scholar_id").agg(
        F.min("captured_at").alias("first_seen"),
        F.max_by(F.struct("name", "affiliation", "email"), "captured_at").alias("cur"),
    )
    return agg.where(F.col("first_seen") >= F.lit(as_of).cast("timestamp")).select(
        "scholar_id",
        F.col("cur.name").alias("name"),
        F.col("cur.affiliation").alias("affiliation"),
        F.col("cur.email").alias("email"),
        "first_seen",
    )


def orphan_publications(publications: DataFrame, pub_stubs: DataFrame) -> DataFrame:
    """Fetched papers whose pub_id is on no profile's list, aggregated per
    pub_id before the anti join so the join carries one row per paper."""
    return fetched_rows(publications).join(pub_stubs.select("pub_id"), "pub_id", "left_anti")


def fetched_rows(publications: DataFrame) -> DataFrame:
    """Per paper: the profile of its latest fetch and its number of rows."""
    return publications.groupBy("pub_id").agg(
        F.max_by("scholar_id", "fetched_at").alias("scholar_id"),
        F.count("*").alias("n_rows"),
    )


def fetch_coverage(pub_stubs: DataFrame, publications: DataFrame) -> DataFrame:
    """Per profile with stubs: listed, fetched, missing and with-bib counts.

    Publications are first reduced to one row per pub_id (a flag for a
    non-NULL bib in the latest fetch), so repeats cannot inflate counts."""
    per_paper = publications.groupBy("pub_id").agg(
        F.max_by(F.col("bib").isNotNull(), "fetched_at").alias("has_bib")
    )
    joined = pub_stubs.select("scholar_id", "pub_id").join(per_paper, "pub_id", "left")
    return joined.groupBy("scholar_id").agg(
        F.count("*").alias("listed"),
        F.count("has_bib").alias("fetched"),
        (F.count("*") - F.count("has_bib")).alias("missing"),
        F.count_if(F.col("has_bib")).alias("with_bib"),
    )


def year_field_conflicts(current: DataFrame) -> DataFrame:
    """Current papers whose ``year`` and ``pub_year`` differ after stripping
    (NULL read as ``''``); both returned as stored."""
    y = F.coalesce(text.strip("bib.year"), F.lit(""))
    py = F.coalesce(text.strip("bib.pub_year"), F.lit(""))
    return current.where(F.col("bib").isNotNull() & (y != py)).select(
        "scholar_id",
        "pub_id",
        F.col("bib.year").alias("year"),
        F.col("bib.pub_year").alias("pub_year"),
    )
