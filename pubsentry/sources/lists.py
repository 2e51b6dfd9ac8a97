"""The lists an audit office keeps: the staff roster and the exclusion list.

Both are typed by hand into sheets, so they arrive padded, repeated and with
blank cells.  These readers normalise them into the keys the jobs join on.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import text
from ..session import path_exists
from .tables import empty_table

log = logging.getLogger(__name__)


def exclusion_keys(exclusions: DataFrame) -> DataFrame:
    """Distinct lower-cased, stripped names to exclude.  NULL and ``''`` are
    dropped because they match no name."""
    key = text.strip(F.lower(F.col("nama")))
    return (
        exclusions.select(key.alias("name_key"))
        .where(F.col("name_key").isNotNull() & (F.col("name_key") != ""))
        .distinct()
    )


def read_exclusions(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read an exclusion list (column ``nama``) as typed.

    A missing file or a file without ``nama`` excludes nobody: the result is
    empty and a warning is logged, so the audit still runs."""
    if not path_exists(spark, path):
        log.warning("exclusion list %s not found; excluding nobody", path)
        return empty_table(spark, "exclusions")
    df = spark.read.format(fmt).option("header", "true").load(path)
    if "nama" not in df.columns:
        log.warning("exclusion list %s has no column 'nama'; excluding nobody", path)
        return empty_table(spark, "exclusions")
    return df.select(F.col("nama").cast("string"))


def load_exclusions(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The keys of an exclusion list; a missing list has none."""
    return exclusion_keys(read_exclusions(spark, path, fmt))


def read_roster_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a roster sheet saved as CSV, binding columns by header name.

    Every value is read as text, so ids such as ``007`` keep their zeros; a
    column missing from the header becomes NULL."""
    df = (
        spark.read.option("header", "true")
        .option("escape", '"')
        .option("multiLine", "true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
    cols = {c.strip(): c for c in df.columns}
    return df.select(
        *[
            (F.col(f"`{cols[c]}`") if c in cols else F.lit(None)).cast("string").alias(c)
            for c in ("scholar_id", "name")
        ]
    )


def _stripped(roster: DataFrame) -> DataFrame:
    return roster.select(
        F.col("scholar_id").alias("roster_id"),
        text.strip("scholar_id").alias("sid"),
        F.coalesce(text.strip("name"), F.lit("")).alias("name"),
    )


def load_roster(roster: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Strip both roster fields and set aside rows without a usable id.

    Returns ``(rows, rejects)``: rows ``(scholar_id, name)`` keep repeats;
    rejects ``(roster_id, scholar_id, pub_id, reason)`` hold the rows whose
    id is NULL or blank, with reason ``blank_id``."""
    s = _stripped(roster)
    usable = F.col("sid").isNotNull() & (F.col("sid") != "")
    rows = s.where(usable).select(F.col("sid").alias("scholar_id"), "name")
    rejects = s.where(~usable | F.col("sid").isNull()).select(
        "roster_id",
        F.lit(None).cast("string").alias("scholar_id"),
        F.lit(None).cast("string").alias("pub_id"),
        F.lit("blank_id").alias("reason"),
    )
    return rows, rejects


def profile_id_from_entry(entry) -> F.Column:
    """The ``user`` query parameter of a profile URL (``''`` if it is empty),
    else the value itself."""
    has_user = entry.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://[^?#]*[?]([^#]*&)?user=")
    return F.when(has_user, F.regexp_extract(entry, r"[?&]user=([^&#]*)", 1)).otherwise(entry)


def roster_from_urls(roster: DataFrame) -> DataFrame:
    """Roster rows with URL entries turned into plain profile ids.

    ``raw_id`` keeps the id as stored; values that are not URLs change only by
    stripping.  Rows with a blank id are left out; repeats stay."""
    s = _stripped(roster).where(F.col("sid").isNotNull() & (F.col("sid") != ""))
    return s.select(
        profile_id_from_entry(F.col("sid")).alias("scholar_id"),
        "name",
        F.col("roster_id").alias("raw_id"),
    )


__all__ = [
    "exclusion_keys",
    "load_exclusions",
    "read_roster_csv",
    "load_roster",
    "roster_from_urls",
    "empty_table",
]
