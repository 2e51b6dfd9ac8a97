"""Readers for the snapshot tables the audit works on.

Each table is one Parquet dataset named ``<name>.parquet`` under a base
folder.  Readers return lazy DataFrames, so Catalyst prunes columns and
pushes filters into the scan.  Explicit schemas are used for streams and for
the typed empty frames that stand in for a missing optional list.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

log = logging.getLogger(__name__)

BIB = T.StructType(
    [
        T.StructField(n, T.StringType())
        for n in ("title", "author", "journal", "year", "pub_year", "publisher", "abstract")
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "targets": T.StructType(
        [T.StructField("target", T.StringType()), T.StructField("email_domain", T.StringType())]
    ),
    "keywords": T.StructType(
        [T.StructField("keyword", T.StringType()), T.StructField("lang", T.StringType())]
    ),
    "search_hits": T.StructType(
        [
            T.StructField("query", T.StringType()),
            T.StructField("hit_rank", T.IntegerType()),
            T.StructField("scholar_id", T.StringType()),
            T.StructField("searched_at", T.TimestampType()),
        ]
    ),
    "profiles": T.StructType(
        [
            T.StructField("scholar_id", T.StringType()),
            T.StructField("name", T.StringType()),
            T.StructField("affiliation", T.StringType()),
            T.StructField("email", T.StringType()),
            T.StructField("interests", T.ArrayType(T.StringType())),
            T.StructField("citedby", T.LongType()),
            T.StructField("captured_at", T.TimestampType()),
        ]
    ),
    "pub_stubs": T.StructType(
        [
            T.StructField("scholar_id", T.StringType()),
            T.StructField("pub_pos", T.IntegerType()),
            T.StructField("pub_id", T.StringType()),
        ]
    ),
    "publications": T.StructType(
        [
            T.StructField("scholar_id", T.StringType()),
            T.StructField("pub_id", T.StringType()),
            T.StructField("bib", BIB),
            T.StructField("num_citations", T.LongType()),
            T.StructField("fetched_at", T.TimestampType()),
        ]
    ),
    "roster": T.StructType(
        [T.StructField("scholar_id", T.StringType()), T.StructField("name", T.StringType())]
    ),
    "exclusions": T.StructType([T.StructField("nama", T.StringType())]),
    "biblio_records": T.StructType(
        [
            T.StructField("record_id", T.LongType()),
            T.StructField("doi", T.StringType()),
            T.StructField("title", T.StringType()),
            T.StructField("year", T.IntegerType()),
            T.StructField("authors", T.ArrayType(T.StringType())),
            T.StructField("venue", T.StringType()),
            T.StructField("retrieved_at", T.TimestampType()),
        ]
    ),
    "reviews": T.StructType(
        [
            T.StructField("review_id", T.LongType()),
            T.StructField("scholar_id", T.StringType()),
            T.StructField("pub_id", T.StringType()),
            T.StructField("verdict", T.StringType()),
            T.StructField("reviewer", T.StringType()),
            T.StructField("reviewed_at", T.TimestampType()),
            T.StructField("note", T.StringType()),
        ]
    ),
}


def table_path(base_dir: str, name: str) -> str:
    """Path of table ``name`` under ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A lazy DataFrame over table ``name`` under ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))


def read_snapshot_json(spark: SparkSession, path: str, name: str) -> tuple[DataFrame, DataFrame]:
    """Read a snapshot saved as JSON lines with the table's schema.

    Returns ``(rows, corrupt)``: lines that do not parse are kept out of
    the rows and returned whole in ``corrupt`` (column ``_corrupt_record``),
    so one broken capture never stops a run."""
    schema = T.StructType([*SCHEMAS[name].fields, T.StructField("_corrupt_record", T.StringType())])
    df = (
        spark.read.schema(schema)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "_corrupt_record")
        .json(path)
    )
    # Spark refuses queries that read only the corrupt-record column of a
    # raw JSON scan; written once, both outputs are plain scans.
    from ..session import materialize

    df = materialize(df, f"json-{name}")
    rows = df.where(df["_corrupt_record"].isNull()).drop("_corrupt_record")
    corrupt = df.where(df["_corrupt_record"].isNotNull()).select("_corrupt_record")
    return rows, corrupt


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """A typed empty frame standing in for a missing optional table."""
    return spark.createDataFrame([], SCHEMAS[name])


@dataclass
class Tables:
    """Lazy handles on the snapshot tables under ``base_dir``."""

    spark: SparkSession
    base_dir: str
    _cache: dict = field(default_factory=dict, repr=False)

    @classmethod
    def from_frames(cls, spark: SparkSession, **frames: DataFrame) -> Tables:
        """Tables given as DataFrames (missing ones read as typed empty)."""
        t = cls(spark, "")
        for name in SCHEMAS:
            t._cache[name] = frames.get(name, empty_table(spark, name))
        return t

    def get(self, name: str) -> DataFrame:
        if name not in self._cache:
            if name == "exclusions":
                from .lists import read_exclusions

                # The one list an audit can do without.
                self._cache[name] = read_exclusions(self.spark, table_path(self.base_dir, name))
            else:
                self._cache[name] = read_table(self.spark, self.base_dir, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self.get(name)
