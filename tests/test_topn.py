"""First N per group: the salted path (above Spark's window-limit
threshold) and the direct path agree with a plain sort."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from pubsentry.operators.topn import first_n_per_group


def test_salted_and_direct_paths_agree(spark):
    # One hot group holding most rows, as the search hits of the first query do.
    rows = [("hot", i, f"s{i}") for i in range(500)] + [(f"g{i % 7}", i, f"t{i}") for i in range(60)]
    df = spark.createDataFrame(rows, "g string, r int, v string")
    want = defaultdict(list)
    for g, r, v in sorted(rows, key=lambda x: (x[0], x[1])):
        if len(want[g]) < 5:
            want[g].append(v)
    direct = first_n_per_group(df, ["g"], [F.col("r")], 5, rank_col="rank")
    key = "spark.sql.optimizer.windowGroupLimitThreshold"
    old = spark.conf.get(key)
    spark.conf.set(key, "2")
    try:
        salted = first_n_per_group(df, ["g"], [F.col("r")], 5, salt_buckets=8, rank_col="rank").collect()
    finally:
        spark.conf.set(key, old)
    for got in (direct.collect(), salted):
        by = defaultdict(list)
        for r in sorted(got, key=lambda x: (x.g, x["rank"])):
            by[r.g].append(r.v)
        assert dict(by) == dict(want)
