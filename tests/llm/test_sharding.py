import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from pubsentry.llm import queries
from pubsentry.llm.sharding import assign_shards, write_shards
from pubsentry.session import new_work_dir

def shards(spark, rows, max_bytes):
    df = spark.createDataFrame(rows, "doc_id long, text string, shard_bytes string, row int")
    got = assign_shards(df, key=["doc_id", "text"], n_bytes=F.octet_length("text"), max_bytes=max_bytes)
    assert got.columns == ["doc_id", "text", "shard_bytes", "row", "n_bytes", "shard"]
    return got


def check(rows, got, max_bytes):
    assert Counter(r[:2] for r in rows) == Counter((r.doc_id, r.text) for r in got)
    held = defaultdict(list)
    for r in got:
        held[r.shard].append(r.n_bytes)
        assert r.n_bytes == len((r.text or "").encode())
    for shard, sizes in held.items():
        assert sum(sizes) <= max_bytes or len(sizes) == 1
        assert not any(other != shard and other.startswith(shard) for other in held)
        # Only a bucket over the limit was split: its parent did not fit.
        if shard:
            parent = [n for s, ns in held.items() if s.startswith(shard[:-1]) for n in ns]
            assert sum(parent) > max_bytes
    return held


def test_every_shard_fits_also_with_a_hot_key(spark):
    rng = random.Random(6)
    rows = [(i, "x" * rng.randrange(200), "", 0) for i in range(400)]
    rows += [(7, "the same row", "", 0)] * 300 + [(None, None, "", 0)] * 5 + [(8, "é" * 900, "", 0)]
    held = check(rows, shards(spark, rows, 1000).collect(), 1000)
    assert len(held) > 20


def test_small_tables_stay_whole(spark):
    rows = [(1, "a", "", 0), (2, "b", "", 0)]
    assert {r.shard for r in shards(spark, rows, 1000).collect()} == {""}
    assert shards(spark, rows, 1000).limit(0).count() == 0
    assert assign_shards(spark.createDataFrame([], "text string"), key=["text"], n_bytes=F.octet_length("text"), max_bytes=9).count() == 0


def test_written_shards_hold_all_rows(spark):
    rows = [(i, "x" * 50, "", 0) for i in range(60)]
    path = new_work_dir(spark, "shards")
    write_shards(shards(spark, rows, 500).drop("row"), path)
    assert spark.read.parquet(path).count() == 60


def test_query_returns_what_its_shards_hold(spark, tmp_path, monkeypatch):
    texts = [None, "", *("é" * i for i in range(60))]
    docs = spark.createDataFrame([*enumerate(texts), (None, "x")], "doc_id long, text string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    paths = []
    monkeypatch.setattr(queries, "new_work_dir", lambda s, purpose: paths.append(new_work_dir(s, purpose)) or paths[-1])
    for limit in (500, 1 << 20):
        monkeypatch.setattr(queries, "SHARD_BYTES", limit)
        got = queries.shard_documents(spark, str(tmp_path)).collect()
        written = spark.read.parquet(paths[-1]).select("doc_id", "text").collect()
        assert Counter(map(tuple, written)) == Counter(map(tuple, docs.collect()))
        assert Counter((r.doc_id, r.n_bytes) for r in got) == Counter((i, len((t or "").encode())) for i, t in written)
        held = Counter()
        for r in got:
            held[r.shard] += r.n_bytes
        assert all(r.shard_bytes == held[r.shard] <= limit for r in got)
        assert (len(held) > 1) == (limit == 500)
