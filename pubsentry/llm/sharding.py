"""Shards of bounded size by extendible hashing.

Rows are addressed by the bits of a hash of their key.  A directory maps
hash prefixes to shards: it starts with one shard for everything, and only
a shard over the byte limit is split on its next bit.  All steps are Spark
SQL; the directory is made from hashes and sizes alone, and the rows
themselves are moved once, to their shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..session import materialize
from .rows import boxed, unboxed

# Bits that one look at the sizes can decide, and the bits of one hash.
STEP, BITS = 8, 64

# Tasks that rows are sent to; with more shards, a task writes several.
MAX_TASKS = 20_000


def _bits(value: Column) -> Column:
    return F.lpad(F.bin(value), BITS, "0")


def _directories(cells: DataFrame, start: int, max_bytes: int) -> tuple[list[tuple[int, DataFrame]], int, DataFrame | None]:
    """Split ``cells`` (address, size) on the bits of one hash after ``start``.

    Returns directories from prefixes to shards, each with its prefixes'
    length, the number of shards, and the addresses that these bits left in
    a shard over the limit (none: None)."""
    found, shards = [], 0
    for depth in range(start + STEP, start + BITS + 1, STEP):
        prefix = F.substring("address", 1, depth)
        sizes = materialize(
            cells.groupBy(prefix.alias("prefix")).agg(F.sum("size").alias("size"), F.count("*").alias("n")),
            "shard-sizes",
        )
        levels = sizes.withColumn("level", F.explode(F.sequence(F.lit(depth - STEP), F.lit(depth)))).withColumn(
            "shard", F.expr("substring(prefix, 1, level)")
        )
        totals = levels.groupBy("shard").agg(F.sum("size").alias("shard_bytes"), F.sum("n").alias("n"))
        fitting = totals.where((F.col("shard_bytes") <= max_bytes) | (F.col("n") == 1))
        # The shortest prefix that fits is the shard; longer ones were not split off.
        directory = materialize(
            levels.select("prefix", "shard", "level")
            .join(fitting, "shard", "left")
            .groupBy("prefix")
            .agg(F.min_by(F.struct("shard", "shard_bytes"), F.when(F.col("n").isNotNull(), F.col("level"))).alias("found")),
            "shard-directory",
        )
        found.append((depth, directory.where("found is not null")))
        too_large = directory.where("found is null").select("prefix")
        fit, left = directory.agg(F.count_distinct("found.shard"), F.count_if(F.col("found").isNull())).first()
        shards += fit
        if not left:
            return found, shards, None
        cells = cells.withColumn("prefix", prefix).join(too_large, "prefix", "left_semi").drop("prefix")
    return found, shards, too_large


def _placed(rows: DataFrame, directories: list[tuple[int, DataFrame]]) -> DataFrame:
    """Look up the shard of every row by its ``address``.

    The first two directories have at most 2^16 prefixes."""
    rows = rows.withColumn("found", F.lit(None).cast("struct<shard:string,shard_bytes:bigint>"))
    for depth, directory in directories:
        rows = (
            rows.withColumn("prefix", F.substring("address", 1, depth))
            .join(directory.withColumnRenamed("found", "here"), "prefix", "left")
            .withColumn("found", F.coalesce("found", "here"))
            .drop("prefix", "here")
        )
    return rows.where("found is not null").select("row", "size", "found.*")


def assign_shards(
    rows: DataFrame, *, key: list[str], n_bytes: Column, max_bytes: int
) -> DataFrame:
    """Give every row a shard of at most ``max_bytes``.

    ``n_bytes`` is a row's size (null: 0).  Rows are addressed by the hash
    of the ``key`` columns.  Where one key alone overfills a shard, its rows
    are numbered, and the bits of the numbers' hash separate them, so one key
    may hold any part of the rows.  A single row over the limit gets a shard
    to itself.  ``rows`` is read twice and must be the same each time.

    Returns the columns of ``rows``, ``n_bytes``, ``shard`` (the hash prefix
    as a string of bits; empty if everything fits one shard) and
    ``shard_bytes``, with the rows of a shard in one partition.  An empty
    table gives an empty result."""
    size = F.coalesce(n_bytes, F.lit(0)).cast("long").alias("size")
    hashed = rows.select(boxed(rows), size, F.xxhash64(*key).alias("hash"))
    sizes = materialize(hashed.select("hash", "size"), "shard-addresses")
    address = _bits(F.col("hash"))
    found, shards, hot = _directories(sizes.select(address.alias("address"), "size"), 0, max_bytes)
    addressed = hashed.withColumn("address", address)
    out = _placed(addressed, found)
    if hot is not None:
        numbered = materialize(
            addressed.join(hot.withColumnRenamed("prefix", "address"), "address", "left_semi").withColumn(
                "number", F.monotonically_increasing_id()
            ),
            "shard-hot-keys",
        ).withColumn("address", F.concat("address", _bits(F.xxhash64("number"))))
        found, more, _ = _directories(numbered.select("address", "size"), BITS, max_bytes)
        out, shards = out.unionAll(_placed(numbered, found)), shards + more
    return unboxed(
        out, rows.columns, n_bytes=F.col("size"), shard=F.col("shard"), shard_bytes=F.col("shard_bytes")
    ).repartition(min(max(shards, 1), MAX_TASKS), "shard")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write each shard to a folder ``shard=<bits>`` of its own under ``path``.

    Shards are kept and sent on, so they are packed more tightly than usual."""
    sharded.drop("shard_bytes").write.partitionBy("shard").parquet(path, compression="zstd")


def read_shards(spark: SparkSession, path: str, schema: StructType, *, n_bytes: Column) -> DataFrame:
    """All rows that :func:`write_shards` has written to ``path``.

    ``schema`` is that of the sharded rows.  ``n_bytes`` (a row's size, null:
    0) and ``shard_bytes`` are taken anew from the rows as they were read."""
    stored = StructType([f for f in schema if f.name != "shard_bytes"])
    # The folder of an empty prefix reads as null.
    rows = spark.read.schema(stored).parquet(path).fillna("", "shard")
    rows = rows.withColumn("n_bytes", F.coalesce(n_bytes, F.lit(0)).cast("long"))
    return rows.join(rows.groupBy("shard").agg(F.sum("n_bytes").alias("shard_bytes")), "shard").select(schema.names)
