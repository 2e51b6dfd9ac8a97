"""Keyed upserts from a stream of snapshot rows.

:func:`latest_changes` is a streaming aggregation that keeps, per key, the row
with the greatest order value (Spark's state store holds one row per key; no
watermark, so late rows of any age are still merged).  In ``update`` mode each
micro-batch emits only the keys whose latest row could have changed.

Each micro-batch appends the keys that it changed, with the rows they now have,
to a Parquet folder.  The current table is one aggregation over that folder:
of every key, the rows of its latest batch.  A batch that runs again after a
crash appends the same content again, which changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.current import latest_per_key
from ..session import materialize


def latest_changes(stream: DataFrame, key: str, order: str, columns: Sequence[str]) -> DataFrame:
    """Streaming latest-row-per-key aggregation (use ``update`` output)."""
    return latest_per_key(stream, key, order, list(columns))


@dataclass
class ChangedKeys:
    """Changes of a table with columns ``schema``, by ``keys``, in ``folder``."""

    spark: SparkSession
    folder: str
    keys: list[str]
    schema: T.StructType

    def append(self, batch_id: int, rows: DataFrame, changed: DataFrame | None = None) -> None:
        """From this batch on, the keys of ``rows`` have exactly these rows,
        and those of ``changed`` that are not among them have none."""
        now = rows.groupBy(*self.keys).agg(F.collect_list(F.struct(*self.schema.names)).alias("rows"))
        if changed is not None:
            now = changed.select(*self.keys).distinct().join(now, self.keys, "left")
        now.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("append").parquet(self.folder)

    def read(self) -> DataFrame:
        """The current table."""
        fields = [self.schema[k] for k in self.keys]
        stored = T.StructType([*fields, T.StructField("rows", T.ArrayType(self.schema)), T.StructField("batch", T.LongType())])
        # An empty append, so that a stream without a batch has a folder too.
        self.spark.createDataFrame([], stored).write.mode("append").parquet(self.folder)
        changes = self.spark.read.schema(stored).parquet(self.folder)
        # A key without rows has a NULL here, which must win over older rows.
        latest = F.max_by(F.struct("rows"), "batch").alias("latest")
        return changes.groupBy(*self.keys).agg(latest).select(F.explode("latest.rows").alias("row")).select("row.*")


def run_upsert_stream(
    changes: DataFrame,
    apply_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    trigger_available_now: bool = True,
) -> None:
    """Run ``changes`` (an ``update``-mode aggregation) through
    ``apply_batch`` until the available input is consumed.

    A batch is written before it is applied, as every use of it would
    otherwise update the state again."""

    def apply_once(batch: DataFrame, batch_id: int) -> None:
        apply_batch(materialize(batch, "stream-batch"), batch_id)

    writer = (
        changes.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(apply_once)
    )
    if trigger_available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_source(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files under ``path`` read as a stream with a fixed schema.

    A single file is read as its folder filtered to that file name, since
    a file stream source watches folders."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return reader.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())
    return reader.parquet(path)
