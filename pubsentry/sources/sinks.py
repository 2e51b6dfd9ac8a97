"""Report sinks: Parquet (default) or CSV tables with the reports' headings.

Reports are written whole to folders this library names.  A report that
replaces an older one is written to a new folder first and then made
current by adding a small pointer file, so readers never see a
half-written report and nothing already written is deleted.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def with_headings(df: DataFrame, headings: Mapping[str, str]) -> DataFrame:
    """Rename the report's columns to their headings, in heading order."""
    return df.select(*[F.col(c).alias(h) for c, h in headings.items()])


def write_report(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write ``df`` to the new folder ``path`` (an existing one is an
    error, never replaced).  CSV keeps leading and trailing spaces and
    writes a header row."""
    writer = df.write
    if fmt == "csv":
        writer = (
            writer.option("header", "true")
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .option("escape", '"')
        )
    writer.format(fmt).save(path)


def read_report(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a report folder written by :func:`write_report`."""
    reader = spark.read
    if fmt == "csv":
        reader = (
            reader.option("header", "true")
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .option("escape", '"')
        )
    return reader.format(fmt).load(path)


POINTER_PREFIX = "_CURRENT_"


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark._jsc.hadoopConfiguration())


def current_location(spark: SparkSession, root: str) -> str | None:
    """The folder named by the newest pointer file under ``root``, if any.

    Pointers are never rewritten or removed: each switch adds a new one
    whose name sorts after the older ones."""
    root = root.rstrip("/")
    p, fs = _fs(spark, root)
    if not fs.exists(p):
        return None
    names = sorted(
        st.getPath().getName() for st in fs.listStatus(p) if st.getPath().getName().startswith(POINTER_PREFIX)
    )
    if not names:
        return None
    return f"{root}/{names[-1].split('__', 1)[1]}"


def publish(spark: SparkSession, df: DataFrame, root: str, fmt: str = "parquet") -> str:
    """Write ``df`` to a new folder under ``root``, then switch to it by
    adding a pointer file (an atomic create).  Returns the new folder.
    Older folders and pointers are left in place."""
    root = root.rstrip("/")
    target = f"{root}/report-{uuid.uuid4().hex}"
    write_report(df, target, fmt)
    switch_to(spark, root, target)
    return target


def switch_to(spark: SparkSession, root: str, folder: str) -> None:
    """Make ``folder`` (directly under ``root``) the current one by adding
    a pointer file; creating a file is atomic, and older pointers stay."""
    root = root.rstrip("/")
    name = folder.rstrip("/").rsplit("/", 1)[1]
    stamp = f"{time.time_ns():020d}"
    p, fs = _fs(spark, f"{root}/{POINTER_PREFIX}{stamp}__{name}")
    fs.create(p, False).close()


def read_current(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame | None:
    """The current report under ``root``, or ``None`` before the first
    publication."""
    loc = current_location(spark, root)
    return None if loc is None else read_report(spark, loc, fmt)
