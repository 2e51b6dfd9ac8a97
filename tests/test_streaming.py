"""Streams replayed from files that arrive newest-first, with repeats and
a restart in the middle, must end equal to the batch jobs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pubsentry import queries as q
from pubsentry.session import new_work_dir
from pubsentry.sources.tables import Tables
from pubsentry.streaming import jobs


def _rows(df, key=None):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple(str(x) for x in r))


def _write_late_first(spark, df, ts_col, folder):
    """Two files: the newer half of the rows first, then the older half
    (late rows), then a file of repeats of the newest rows."""
    cut = df.select(F.unix_micros(ts_col).alias("t")).approxQuantile("t", [0.5], 0.0)
    newer = df.where(F.unix_micros(ts_col) >= F.lit(int(cut[0]))) if cut else df
    older = df.exceptAll(newer)
    newer.coalesce(1).write.mode("append").parquet(folder)
    older.coalesce(1).write.mode("append").parquet(folder)
    newer.limit(50).coalesce(1).write.mode("append").parquet(folder)


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return Tables(spark, sf001)


def test_stream_current_profiles(spark, sf001, tables):
    src = new_work_dir(spark, "src-profiles")
    _write_late_first(spark, tables.profiles, "captured_at", src)
    got = jobs.stream_current_profiles(spark, src, new_work_dir(spark, "st-prof"), max_files_per_trigger=1)
    assert _rows(got, "scholar_id") == _rows(q.current_profiles(spark, sf001), "scholar_id")


def test_stream_audit_with_restart(spark, sf001, tables):
    src = new_work_dir(spark, "src-pubs")
    pubs = tables.publications
    half = pubs.orderBy(F.xxhash64("pub_id", "fetched_at")).limit(3000)
    rest = pubs.exceptAll(half)
    half.coalesce(1).write.mode("append").parquet(src)
    work = new_work_dir(spark, "st-audit")
    first = jobs.stream_audit_new_papers(spark, tables, src, work, max_files_per_trigger=1)
    assert first.count() > 0
    # Restart on the same folder after more (older and repeated) files arrive.
    rest.coalesce(2).write.mode("append").parquet(src)
    half.limit(100).coalesce(1).write.mode("append").parquet(src)
    got = jobs.stream_audit_new_papers(spark, tables, src, work, max_files_per_trigger=1)
    want = q.audit_with_exclusions(spark, sf001)
    assert _rows(got, None) == _rows(want.select(*got.columns), None)


def test_stream_sdg_and_days(spark, sf001, tables):
    src = new_work_dir(spark, "src-pubs2")
    _write_late_first(spark, tables.publications, "fetched_at", src)
    got = jobs.stream_sdg_screening(spark, tables, src, new_work_dir(spark, "st-sdg"), max_files_per_trigger=1)
    assert _rows(got, None) == _rows(q.sdg_publications(spark, sf001), None)
    days = jobs.stream_doubtful_by_day(spark, tables, src, new_work_dir(spark, "st-days"), max_files_per_trigger=1)
    from pubsentry.functions import text
    from pubsentry.operators import current

    cur = current.current_papers(tables.publications).select("pub_id", text.utc_day("fetched_at").alias("day"))
    want = (
        q.audit_all_profiles(spark, sf001)
        .join(cur, "pub_id")
        .groupBy("day", "status")
        .agg(F.count("*").alias("n_papers"))
    )
    assert _rows(days, None) == _rows(want.select("day", "status", "n_papers"), None)


def test_changed_keys_give_the_current_rows(spark):
    """Also when a batch runs again after a crash."""
    from pyspark.sql import types as T

    from pubsentry.streaming.upsert import ChangedKeys

    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])
    table = ChangedKeys(spark, new_work_dir(spark, "keyed"), ["k"], schema)
    assert table.read().count() == 0
    want = {}
    batches = [
        ({"a": 1, "b": 1}, []),
        ({"a": 2}, ["c"]),
        ({"c": 3}, []),
        ({}, ["a"]),
        ({"b": 5, "d": 5}, []),
    ]
    for i, (rows, deleted) in enumerate(batches):
        df = spark.createDataFrame(list(rows.items()), schema)
        keys = spark.createDataFrame([(k,) for k in list(rows) + deleted], "k string")
        for _ in range(1 + i % 2):
            table.append(i, df, changed=keys)
        want.update(rows)
        for k in deleted:
            want.pop(k, None)
        got = {r.k: r.v for r in table.read().collect()}
        assert got == want
