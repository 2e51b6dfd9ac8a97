"""End-to-end runs that write their reports: the audit (sorted report with
its headings, rejects and summary) and the SDG screening (report with its
headings, rejects and row count).

The report is written once and everything else is read from the written
files, so the fuzzy scoring runs once per run and a lost executor never
forces it again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import screening
from ..session import materialize
from ..sources import sinks
from ..sources.tables import Tables
from . import audit as audit_plan
from . import sdg as sdg_plan


@dataclass
class AuditRun:
    report_path: str
    rejects_path: str
    summary: dict


def write_audit_report(spark: SparkSession, report: DataFrame, root: str, fmt: str = "parquet") -> str:
    """Sorted report with the workbook headings, published under ``root``
    (replacing the current report there); returns its folder."""
    headed = sinks.with_headings(audit_plan.sort_report(report), audit_plan.REPORT_HEADINGS)
    return sinks.publish(spark, headed, root, fmt)


def run_audit(
    spark: SparkSession,
    tables: Tables,
    out_dir: str,
    opts: audit_plan.AuditOptions = audit_plan.FLAGSHIP,
    fmt: str = "parquet",
) -> AuditRun:
    """Run an audit and publish ``report`` and ``rejects`` under
    ``out_dir`` (each replacing the current one there); return their
    folders and the counts."""
    out_dir = out_dir.rstrip("/")
    inp = audit_plan.AuditInputs.from_tables(tables)
    rows = materialize(audit_plan.audit(inp, opts), "audit-rows")
    report = write_audit_report(spark, rows, f"{out_dir}/report", fmt)
    rejects = sinks.publish(spark, audit_plan.audit_rejects(inp, opts), f"{out_dir}/rejects", fmt)
    passing = screening.passing_ids(audit_plan.screened_hits(inp, opts))
    summary = audit_plan.audit_summary(rows, passing).collect()[0].asDict()
    return AuditRun(report, rejects, summary)


def run_sdg(
    spark: SparkSession,
    tables: Tables,
    out_dir: str,
    year_from: int = sdg_plan.SDG_YEAR,
    year_to: int | None = None,
    fmt: str = "parquet",
) -> int:
    """Publish the SDG report with its headings and the rejects under
    ``out_dir`` (each replacing the current one there); return the number
    of report rows."""
    out_dir = out_dir.rstrip("/")
    report = sdg_plan.sdg_report(tables, year_from, year_to)
    sinks.publish(spark, sinks.with_headings(report, sdg_plan.SDG_HEADINGS), f"{out_dir}/report", fmt)
    sinks.publish(spark, sdg_plan.sdg_rejects(tables), f"{out_dir}/rejects", fmt)
    written = sinks.read_current(spark, f"{out_dir}/report", fmt)
    return written.agg(F.count("*")).collect()[0][0]
