"""Streaming jobs: keep the current tables and reports up to date as
captures and fetched papers arrive, in any order and with repeats.

Every job has the same shape: a stateful latest-row-per-key aggregation over
the stream (``update`` output), then a ``foreachBatch`` that turns the
changed keys into report rows with the batch operators and appends them to a
Parquet folder (:class:`~pubsentry.streaming.upsert.ChangedKeys`), whose current
rows are one aggregation when the table is read.  The static side (screened population, listed stubs, roster) is computed once and
written to the job's folder before the stream starts, so every micro-batch
joins against the same fixed rows and a restart reuses them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import text
from ..operators import current
from ..plans import audit as audit_plan
from ..plans import sdg as sdg_plan
from ..sources import sinks
from ..sources.lists import load_roster
from ..sources.tables import SCHEMAS, Tables
from .upsert import ChangedKeys, latest_changes, run_upsert_stream, stream_source


def _static(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write the static side once (kept across restarts) and read it back."""
    written = sinks.read_current(spark, path)
    if written is None:
        sinks.publish(spark, df, path)
        written = sinks.read_current(spark, path)
    return written


def stream_current_profiles(spark: SparkSession, source: str, work_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Upsert profile captures into a table keyed by scholar_id; the table
    ends up equal to :func:`pubsentry.operators.current.current_profiles`."""
    cols = current.PROFILE_COLUMNS
    stream = stream_source(spark, source, SCHEMAS["profiles"], max_files_per_trigger)
    changes = latest_changes(stream, "scholar_id", "captured_at", cols)
    table = ChangedKeys(spark, f"{work_dir}/table", ["scholar_id"], SCHEMAS["profiles"])

    def apply(batch: DataFrame, batch_id: int) -> None:
        table.append(batch_id, batch.select(*cols))

    run_upsert_stream(changes, apply, f"{work_dir}/checkpoint")
    return table.read()


def _paper_changes(spark: SparkSession, source: str, max_files_per_trigger: int | None) -> DataFrame:
    stream = stream_source(spark, source, SCHEMAS["publications"], max_files_per_trigger)
    return latest_changes(stream, "pub_id", "fetched_at", current.PAPER_COLUMNS)


REPORT_SCHEMA = T.StructType(
    [T.StructField(c, T.IntegerType() if c == "pub_pos" else T.StringType()) for c in audit_plan.REPORT_COLUMNS]
)


def stream_audit_new_papers(
    spark: SparkSession,
    tables: Tables,
    source: str,
    work_dir: str,
    opts: audit_plan.AuditOptions = audit_plan.FLAGSHIP,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Audit rows upserted by (scholar_id, pub_id) as paper fetches arrive;
    after the whole stream the table equals the batch audit."""
    inp = audit_plan.AuditInputs.from_tables(tables)
    population = audit_plan.searched_population(inp, opts)
    listed = _static(spark, audit_plan.listed_rows(inp, population, opts), f"{work_dir}/listed")
    table = ChangedKeys(spark, f"{work_dir}/table", ["scholar_id", "pub_id"], REPORT_SCHEMA)

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = audit_plan.attach_papers(listed, batch, opts)
        rep = audit_plan.report(audit_plan.judge(inp, rows, opts))
        # A paper now outside the year range loses its row too.
        keys = listed.join(batch.select("pub_id"), "pub_id", "left_semi").select("scholar_id", "pub_id")
        table.append(batch_id, rep, changed=keys)

    run_upsert_stream(_paper_changes(spark, source, max_files_per_trigger), apply, f"{work_dir}/checkpoint")
    return table.read()


def stream_doubtful_by_day(
    spark: SparkSession,
    tables: Tables,
    source: str,
    work_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Audited papers per UTC fetch day and status.  Each micro-batch
    records, per changed paper, its status and the day of its latest fetch
    (or its removal); the counts are taken over the current rows, so a late
    or repeated fetch moves a paper between days instead of counting it
    twice."""
    opts = audit_plan.AuditOptions(pub_cap=None)
    inp = audit_plan.AuditInputs.from_tables(tables)
    population = audit_plan.full_population(inp, opts)
    listed = _static(spark, audit_plan.listed_rows(inp, population, opts), f"{work_dir}/listed")
    paper_schema = T.StructType(
        [T.StructField("pub_id", T.StringType()), T.StructField("day", T.DateType()), T.StructField("status", T.StringType())]
    )
    papers_table = ChangedKeys(spark, f"{work_dir}/papers", ["pub_id"], paper_schema)

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = audit_plan.attach_papers(listed, batch.select("pub_id", "bib"), opts)
        judged = audit_plan.judge(inp, rows, opts).select("pub_id", "status")
        new = judged.join(batch.select("pub_id", text.utc_day("fetched_at").alias("day")), "pub_id").select(
            "pub_id", "day", "status"
        )
        papers_table.append(batch_id, new, changed=batch.select("pub_id"))

    run_upsert_stream(_paper_changes(spark, source, max_files_per_trigger), apply, f"{work_dir}/checkpoint")
    return (
        papers_table.read()
        .groupBy("day", "status")
        .agg(F.count("*").alias("n_papers"))
        .select("day", "status", "n_papers")
    )


SDG_SCHEMA = T.StructType(
    [
        T.StructField("scholar_id", T.StringType()),
        T.StructField("pub_id", T.StringType()),
        T.StructField("author", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("year", T.StringType()),
        T.StructField("citations", T.LongType()),
        T.StructField("affiliation", T.StringType()),
        T.StructField("scholar_url", T.StringType()),
    ]
)


def stream_sdg_screening(
    spark: SparkSession,
    tables: Tables,
    source: str,
    work_dir: str,
    year: int = sdg_plan.SDG_YEAR,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """SDG report rows replaced per paper as fetches arrive: a changed paper
    loses all its rows and gains those its latest fetch qualifies for."""
    kws = sdg_plan.keyword_list(tables.keywords)
    roster, _ = load_roster(tables.roster)
    profiles = current.current_profiles(tables.profiles, ("scholar_id", "affiliation"))
    roster = roster.join(profiles, "scholar_id", "inner")
    listed = tables.pub_stubs.select("scholar_id", "pub_id").join(roster, "scholar_id", "inner")
    listed = _static(spark, listed, f"{work_dir}/listed")
    table = ChangedKeys(spark, f"{work_dir}/table", ["pub_id"], SDG_SCHEMA)

    def apply(batch: DataFrame, batch_id: int) -> None:
        hits = sdg_plan.sdg_papers(batch, kws, year, year).select("pub_id", "bib", "num_citations")
        rows = listed.join(hits, "pub_id", "inner").select(
            "scholar_id",
            "pub_id",
            F.col("name").alias("author"),
            F.col("bib.title").alias("title"),
            F.col("bib.pub_year").alias("year"),
            F.coalesce(F.col("num_citations"), F.lit(0)).cast("long").alias("citations"),
            F.coalesce(F.col("affiliation"), F.lit(sdg_plan.NO_AFFILIATION)).alias("affiliation"),
            text.scholar_search_url(F.col("bib.title")).alias("scholar_url"),
        )
        table.append(batch_id, rows, changed=batch.select("pub_id"))

    run_upsert_stream(_paper_changes(spark, source, max_files_per_trigger), apply, f"{work_dir}/checkpoint")
    return table.read()
