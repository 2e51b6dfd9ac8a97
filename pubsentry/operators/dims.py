"""Size-checked access to small dimension lists and bounded broadcasts.

Target institutions and keywords are short lists as a rule.  Up to a hard row
bound such a list is fetched and shipped with the work.  A longer one stays a
table: it is cut into parts, the values into slices, and every slice meets
every part in a task of its own (:func:`in_blocks`).
"""

from __future__ import annotations

import math
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest list shipped whole to the executors (rows).
MAX_SHIPPED_ROWS = 10_000


def small_list(df: DataFrame, max_rows: int = MAX_SHIPPED_ROWS) -> list | None:
    """Rows of ``df`` if there are at most ``max_rows``, else ``None``."""
    rows = df.limit(max_rows + 1).collect()
    return None if len(rows) > max_rows else rows


def broadcast_if_bounded(df: DataFrame, row_bound: int | None, max_rows: int = 1_000_000) -> DataFrame:
    """Mark ``df`` for broadcast only when a proven row bound is small enough;
    otherwise leave the join strategy to the adaptive planner."""
    if row_bound is not None and row_bound <= max_rows:
        return F.broadcast(df)
    return df


def targets_lowered(targets: DataFrame, column: str = "target") -> list[tuple[str, str]] | None:
    """(original, lower-cased) target texts, sorted, or ``None`` if too many."""
    rows = small_list(
        targets.select(F.col(column).alias("t"), F.lower(F.col(column)).alias("l"))
        .where(F.col("t").isNotNull())
        .distinct()
    )
    if rows is None:
        return None
    return sorted((r["t"], r["l"]) for r in rows)


def bounded_count(df: DataFrame, max_rows: int = 1_000_000) -> int | None:
    """Row count of ``df`` if it has at most ``max_rows`` rows, else ``None``.

    Reads at most ``max_rows + 1`` rows of a plain scan.  Behind a ``distinct``
    or a join that whole step runs first, so pass a table already written."""
    n = df.limit(max_rows + 1).count()
    return n if n <= max_rows else None


def rows_with_ids(df: DataFrame, listed: DataFrame, column: str) -> DataFrame:
    """The rows of ``df`` whose ``column`` is in the written table ``listed``.

    A list that is provably short is broadcast, so only the rows it names leave
    the scan.  Otherwise the semi join is a shuffle on ``column``, which a
    grouping by it that follows reuses."""
    ids = listed.select(column)
    n = bounded_count(ids)
    return df.join(broadcast_if_bounded(ids.distinct(), n), column, "left_semi")


# Values that meet one part of a long list in one task.
VALUES_PER_SLICE = 50_000


def in_blocks(
    values: DataFrame,
    items: DataFrame,
    match: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    items_per_part: int = MAX_SHIPPED_ROWS,
    values_per_slice: int = VALUES_PER_SLICE,
) -> DataFrame:
    """Match a table of distinct values with a list of any length.

    ``match`` gets a slice of the values and a part of the items, both of
    bounded length, and returns rows of ``schema``.  Each value meets each
    item once; the caller combines what the parts found for it."""
    parts = max(1, math.ceil(items.count() / items_per_part))
    slices = max(1, math.ceil(values.count() / values_per_slice))

    def dealt(df: DataFrame, own: str, n: int, other: str, copies: int) -> DataFrame:
        at = F.pmod(F.xxhash64(*df.columns), F.lit(n)).cast("int")
        return df.withColumn(own, at).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))

    left = dealt(values, "_slice", slices, "_part", parts).groupBy("_part", "_slice")
    right = dealt(items, "_part", parts, "_slice", slices).groupBy("_part", "_slice")
    return left.cogroup(right).applyInArrow(match, schema)
