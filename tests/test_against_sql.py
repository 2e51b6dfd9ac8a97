"""Spark jobs against the DuckDB statements of what they return, on the
sf0.01 tables and on the small table set with nulls and repeated keys."""

from __future__ import annotations

import math
import os
from datetime import datetime, timezone

import duckdb
import pytest

from pubsentry import queries
from pubsentry.reference_sql import ALL

TABLES = ["targets", "keywords", "search_hits", "profiles", "pub_stubs", "publications",
          "roster", "exclusions", "biblio_records", "reviews"]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _duck(base: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _spark_rows(spark, base, name):
    df = getattr(queries, name)(spark, base)
    return df.columns, df.collect()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ALL))
def test_matches_sql(spark, name, scale):
    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    s_cols, s_rows = _spark_rows(spark, base, name)
    d_cols, d_rows = _duck(base, ALL[name])
    assert s_cols == d_cols
    got = sorted((_norm(tuple(r)) for r in s_rows), key=repr)
    want = sorted((_norm(tuple(r)) for r in d_rows), key=repr)
    assert len(got) == len(want)
    assert got == want
