"""Running the audit over time: refreshing a stored report, running a long
audit in restartable batches, merging new captures into stored current
tables and keeping orphaned fetches apart.

All keep their state as tables in a folder the caller names (on a cluster,
under the shared checkpoint folder), never on a machine-local disk.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import dims
from ..operators.reviews import upsert_verdicts
from ..session import materialize
from ..sources import sinks
from . import audit as audit_plan

log = logging.getLogger(__name__)


def refreshed_ids(profiles: DataFrame, publications: DataFrame, cut) -> DataFrame:
    """Profiles with a capture, or a fetched paper, at or after ``cut``."""
    ts = F.lit(cut).cast("timestamp")
    a = profiles.where(F.col("captured_at") >= ts).select("scholar_id")
    b = publications.where(F.col("fetched_at") >= ts).select("scholar_id")
    return a.unionByName(b).distinct()


def refresh_audit_report(
    spark: SparkSession,
    inp: audit_plan.AuditInputs,
    raw_profiles: DataFrame,
    report_root: str,
    cut,
) -> DataFrame:
    """Replace every row of a refreshed profile in the stored report.

    Reads the current report under ``report_root``, audits only the
    refreshed profiles (on all rows), keeps the other profiles' rows as they
    were, writes the merged report to a new folder and switches to it.  A
    refreshed profile that now fails screening or has no papers keeps no
    rows."""
    old = sinks.read_current(spark, report_root)
    ids = refreshed_ids(raw_profiles, inp.publications, cut)
    fresh = audit_plan.audit_all(inp, only_ids=ids).select(*audit_plan.REPORT_COLUMNS)
    if old is None:
        merged = fresh
    else:
        merged = old.join(ids, "scholar_id", "left_anti").select(*audit_plan.REPORT_COLUMNS).unionByName(fresh)
    sinks.publish(spark, merged, report_root)
    return sinks.read_current(spark, report_root)


class AuditStopped(RuntimeError):
    """Raised when a batched run is told to stop early (used to rehearse
    restarts)."""


def resume_audit(
    spark: SparkSession,
    inp: audit_plan.AuditInputs,
    work_dir: str,
    opts: audit_plan.AuditOptions = audit_plan.FLAGSHIP,
    n_batches: int = 8,
    stop_after: int | None = None,
) -> DataFrame:
    """The flagship audit in restartable batches of profiles.

    1. The passing profiles are dealt into ``n_batches`` batches, and the
       papers to judge (their capped stubs x current papers) are written
       once, partitioned by batch.  The dealing is stored with them: a
       restart keeps it, whatever ``n_batches`` it is given.
    2. Each batch reads only its partition, is judged, written to its own
       part folder and then recorded as finished, with all its scholar_ids,
       also of profiles without papers.
    3. When every batch is finished, the parts are published as the report.

    A restart on the same inputs and folder skips finished batches, and a
    batch that stopped half-way is rewritten whole, so no (scholar_id,
    pub_id) is lost or repeated."""
    work_dir = work_dir.rstrip("/")
    staged_root = f"{work_dir}/to_judge"
    profiles_root = f"{work_dir}/profiles"
    staged = sinks.current_location(spark, staged_root)
    if staged is None:
        batch = F.pmod(F.xxhash64("scholar_id"), F.lit(n_batches)).cast("int")
        population = materialize(audit_plan.searched_population(inp, opts), "audit-population")
        dealt = population.select("scholar_id", batch.alias("batch"), F.lit(n_batches).alias("n_batches"))
        sinks.publish(spark, dealt, profiles_root)
        rows = audit_plan.papers_to_judge(inp, population, opts).withColumn("batch", batch)
        staged = f"{staged_root}/rows-{uuid.uuid4().hex}"
        # Without any row there is no file to read the columns from.
        rows.limit(0).write.parquet(f"{staged}-columns")
        rows.write.partitionBy("batch").parquet(staged)
        sinks.switch_to(spark, staged_root, staged)
    to_judge = spark.read.schema(spark.read.parquet(f"{staged}-columns").schema).parquet(staged)
    profiles = sinks.read_current(spark, profiles_root)
    first = profiles.select("n_batches").first()
    n_batches = first.n_batches if first else 0
    done = 0
    for b in range(n_batches):
        record_root = f"{work_dir}/finished/batch={b}"
        if sinks.current_location(spark, record_root) is not None:
            continue
        if stop_after is not None and done >= stop_after:
            raise AuditStopped(f"stopped after {done} batches")
        rows = to_judge.where(F.col("batch") == b).drop("batch")
        # Each attempt writes its own folder; the record names the one that
        # finished, so an interrupted attempt is simply never read.
        part = f"{work_dir}/parts/batch={b}-{uuid.uuid4().hex}"
        audit_plan.report(audit_plan.judge(inp, rows, opts)).write.parquet(part)
        ids = profiles.where(F.col("batch") == b).select("scholar_id", F.lit(part).alias("part"))
        sinks.publish(spark, ids, record_root)
        done += 1
    report_root = f"{work_dir}/report"
    published = sinks.read_current(spark, report_root)
    if published is None:
        parts = [sinks.current_location(spark, f"{work_dir}/finished/batch={b}") for b in range(n_batches)]
        part_paths = sorted({r.part for p in parts for r in spark.read.parquet(p).select("part").distinct().collect()})
        report = spark.read.schema(_report_schema()).parquet(*part_paths) if part_paths else None
        if report is None:
            report = spark.createDataFrame([], _report_schema())
        sinks.publish(spark, report.select(*audit_plan.REPORT_COLUMNS), report_root)
        published = sinks.read_current(spark, report_root)
    return published


def _report_schema():
    from pyspark.sql import types as T

    return T.StructType(
        [T.StructField(c, T.IntegerType() if c == "pub_pos" else T.StringType()) for c in audit_plan.REPORT_COLUMNS]
    )


def write_verdicts(spark: SparkSession, reviews: DataFrame, report_root: str) -> DataFrame:
    """Write a batch of committee reviews into the stored report under
    ``report_root`` (see :func:`..operators.reviews.upsert_verdicts`)."""
    stored = sinks.read_current(spark, report_root)
    sinks.publish(spark, upsert_verdicts(stored, reviews), report_root)
    return sinks.read_current(spark, report_root)


def merge_snapshot(
    spark: SparkSession,
    new_rows: DataFrame,
    table_root: str,
    key: str,
    order: str,
) -> DataFrame:
    """Merge a batch of captures (or fetches) into the stored current table
    under ``table_root``, keyed by ``key``, the greatest ``order`` winning.

    The stored table and the batch are merged with the same latest-row
    aggregation as the batch job, written to a new folder and switched to,
    so merging batches one after another in any order gives the table that
    merging all rows at once gives, exact repeats collapse, and merging a
    batch again changes nothing."""
    from ..operators.current import latest_per_key

    old = sinks.read_current(spark, table_root)
    rows = new_rows if old is None else old.select(*new_rows.columns).unionByName(new_rows)
    merged = latest_per_key(rows, key, order, list(new_rows.columns)).select(*new_rows.columns)
    sinks.publish(spark, merged, table_root)
    return sinks.read_current(spark, table_root)


def quarantine_orphans(
    spark: SparkSession, publications: DataFrame, pub_stubs: DataFrame, out_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Split fetched rows into those on some profile's list and orphans,
    publishing each under its own folder of ``out_dir`` (``listed`` and
    ``quarantine``) so orphans never reach the paper table unnoticed.

    Only pub_ids are compared with the lists.  The few that are orphans are then
    sent to the fetched rows, which are written where they are read."""
    out_dir = out_dir.rstrip("/")
    fetched = publications.select("pub_id").distinct()
    found = materialize(fetched.join(pub_stubs.select("pub_id"), "pub_id", "left_anti"), "orphan-ids")
    ids = dims.broadcast_if_bounded(found.select(F.col("pub_id").alias("_orphan")), dims.bounded_count(found))
    # A row without a pub_id is on no list either.
    same = F.col("pub_id").eqNullSafe(F.col("_orphan"))
    listed, orphans = publications.join(ids, same, "left_anti"), publications.join(ids, same, "left_semi")
    sinks.publish(spark, listed, f"{out_dir}/listed")
    sinks.publish(spark, orphans, f"{out_dir}/quarantine")
    return sinks.read_current(spark, f"{out_dir}/listed"), sinks.read_current(spark, f"{out_dir}/quarantine")
