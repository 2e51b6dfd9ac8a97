import base64
import hashlib

from pubsentry.llm import warc
from pubsentry.session import new_work_dir

# Made-up pages; some hold text that looks like an archive record.
FAKE = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:999>\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
PAGES = [
    (1, "http://a.example/1", "<p>one é 漢</p>"),
    (2, "http://a.example/2", "<p>one é 漢</p>"),
    (3, None, "<p>one é 漢</p>"),
    (4, "http://a.example/4", None),
    (5, "http://a.example/5\r\nX: y", ""),
    (6, "http://a.example/6", f"before {FAKE} between {FAKE}{FAKE} after"),
    (7, "http://a.example/7", FAKE),
    (8, "http://a.example/8", "WARC/1.1\r\n"),
    (9, "http://a.example/9", f"x{FAKE}" * 40),
    (9, "http://a.example/9", f"x{FAKE}" * 40),
    (10, "http://a.example/10", "\r\n\r\n" * 5 + "long " * 50_000),
    (None, "http://a.example/none", "no id"),
]


def expected(pages, least=0):
    out = []
    for i, _, html in pages:
        data = (html or "").encode()
        same = [j for j, _, h in pages if (h or "") == (html or "") and j is not None]
        first = max(same) if same and len(data) >= least else i
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        out.append((i, len(data), digest, "response" if i == first else "revisit", None if i == first else first))
    return sorted(out, key=str)


def round_trip(spark, pages, **options):
    df = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2)
    path = new_work_dir(spark, "archive")
    warc.write_archive(df, path, **options)
    got = warc.read_archive(spark, path)
    return sorted(map(tuple, got.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").collect()), key=str)


def test_round_trip_rejects_records_inside_payloads(spark):
    assert round_trip(spark, PAGES) == expected(PAGES)
    assert round_trip(spark, PAGES, min_revisit_bytes=10) == expected(PAGES, 10)


def test_round_trip_over_many_small_splits(spark):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    try:
        assert round_trip(spark, PAGES) == expected(PAGES)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
        spark.conf.unset("spark.sql.files.openCostInBytes")


def test_one_long_file_is_followed_by_many_tasks(spark, tmp_path):
    """An archive as others write it: one file, with pages longer than a split,
    and beside it a file that ends in a broken record and one of other text."""
    pages = [(i, f"http://a.example/{i}", f"{i} {FAKE * (i % 7)}" + "x" * (i * 37 % 3000)) for i in range(200)]
    head = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:{}>\r\nContent-Length: {}\r\n\r\n{}\r\n\r\n"
    records = [head.format(i, len(html), html) for i, _, html in pages]
    (tmp_path / "long.warc").write_text("".join(records), newline="")
    (tmp_path / "broken.warc").write_text(head.format(900, 2, "ab") + "WARC/1.1\r\nno length\r\n\r\n" + records[3], newline="")
    (tmp_path / "other.warc").write_text("no record\r\n" + records[4], newline="")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    try:
        assert warc._pieces(spark, str(tmp_path)).rdd.getNumPartitions() > 50
        got = warc.read_archive(spark, str(tmp_path)).select("page_id", "payload_bytes", "payload_digest").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
        spark.conf.unset("spark.sql.files.openCostInBytes")
    want = [(i, len(html), warc.digest(html.encode())) for i, _, html in pages]
    assert sorted(map(tuple, got)) == [*want, (900, 2, warc.digest(b"ab"))]


def test_no_pages(spark):
    assert round_trip(spark, []) == []
