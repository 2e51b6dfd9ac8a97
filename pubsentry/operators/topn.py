"""First N rows per group without funnelling a hot group through one task.

One search query can hold most of the hits and one account most of the
listed papers.  For ``row_number() <= N`` with N up to
``spark.sql.optimizer.windowGroupLimitThreshold`` Spark plans a
``WindowGroupLimit`` on both sides of the shuffle: every map task sends at
most N rows per group, so a hot group reaches its task already cut down.
Above that threshold the group is first split into salt buckets that each
keep their own first N, and the final window sees at most ``N x buckets``
rows of any group.  Both are exact: a row among the group's first N is
always among the first N of any subset holding it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_SALT_BUCKETS = 64


def first_n_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    n: int,
    salt_buckets: int = DEFAULT_SALT_BUCKETS,
    rank_col: str | None = None,
) -> DataFrame:
    """Rows of ``df`` among the first ``n`` of their ``group`` in ``order``.

    ``order`` must be a total order within a group (ties broken by the
    caller), so the result does not depend on partitioning.  With
    ``rank_col`` the 1-based position in the group is kept."""
    group = list(group)
    threshold = int(df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold", "1000"))
    if n <= threshold:
        w = Window.partitionBy(*group).orderBy(*order)
        out = df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n)
        return out.withColumnRenamed("_rn", rank_col) if rank_col else out.drop("_rn")
    salt = F.pmod(F.xxhash64(*order), F.lit(salt_buckets))
    w_bucket = Window.partitionBy(*group, "_salt").orderBy(*order)
    bucketed = (
        df.withColumn("_salt", salt)
        .withColumn("_rn", F.row_number().over(w_bucket))
        .where(F.col("_rn") <= n)
        .drop("_rn", "_salt")
    )
    w = Window.partitionBy(*group).orderBy(*order)
    out = bucketed.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n)
    if rank_col:
        return out.withColumnRenamed("_rn", rank_col)
    return out.drop("_rn")
