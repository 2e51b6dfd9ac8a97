"""WARC archives written and read with Spark.

Archives are plain text files whose records end in a blank line, so any
storage Spark reaches can hold them.  Reading cuts the files at the record
magic, in splits; a page may hold that magic too, so every piece is only a
candidate that names its successor's offset, and just the candidates on the
chain that starts at the first byte of a file are records.
"""

from __future__ import annotations

import base64
import hashlib
import re
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..session import materialize
from .rows import NO_ID, doc_key

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAGIC, END = "WARC/1.1\r\n", "\r\n\r\n"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

PIECE = (
    "file string, block long, offset long, size long, successor long, page_id long, url string, "
    "record_type string, refers_to long, digest string, payload_bytes long"
)


def sha1_base32(payload: Column) -> Column:
    """SHA-1 in upper-case base32, as WARC digests are written."""
    # Five hex digits are four base32 digits; conv writes those as 0-9A-V.
    digits = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digits, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archive(
    pages: DataFrame,
    path: str,
    *,
    min_revisit_bytes: int = 0,
    date: str = "1970-01-01T00:00:00Z",
    records_per_file: int = 50_000,
) -> None:
    """Write a record for every row of ``pages`` (page_id, url, html).

    Of pages with equal html of at least ``min_revisit_bytes``, the one with
    the largest id is written whole, as a response; the others are revisits
    without a payload that refer to it.  Null html is an empty payload.  Rows
    that share id and html are all responses."""
    payload = F.coalesce("html", F.lit(""))
    source = pages.select(
        doc_key("page_id").alias("id"), F.col("url").alias("url"), payload.alias("html"), sha1_base32(payload).alias("digest")
    )
    repeats = materialize(
        source.where(F.octet_length("html") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("id").alias("first"), F.min("id").alias("last"))
        .where("first <> last")
        .select("digest", "first"),
        "repeated-payloads",
    )
    revisit = F.col("first").isNotNull() & (F.col("id") != F.col("first"))
    name = lambda c: F.concat(F.lit("<urn:page:"), F.when(F.col(c) != NO_ID, F.col(c)).cast("string"), F.lit(">"))
    head = F.concat_ws(
        "\r\n",
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), F.coalesce(name("id"), F.lit("<urn:page:>"))),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", "[\\x00-\\x1F]", " ")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), name("first"))),
        F.when(revisit, F.lit(f"WARC-Profile: {IDENTICAL}")),
        F.lit("Content-Type: text/html; charset=utf-8"),
        F.concat(F.lit("Content-Length: "), F.when(revisit, 0).otherwise(F.octet_length("html")).cast("string")),
    )
    record = F.concat(F.lit(MAGIC), head, F.lit(END), F.when(revisit, "").otherwise(F.col("html")))
    records = source.join(repeats, "digest", "left").select(record.alias("value"))
    records.write.option("lineSep", END).option("maxRecordsPerFile", records_per_file).text(path)


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """The archive's files cut at every record magic, in file order."""
    lines = spark.read.option("lineSep", MAGIC).text(path)
    return lines.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("value").cast("binary").alias("value"),
    )


def _offsets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[int]]]:
    """Batches of pieces with each piece's offset within its split."""
    at, end = None, 0
    for batch in batches:
        offsets = []
        lengths = pc.binary_length(batch.column("value")).to_pylist()
        splits = zip(batch.column("file").to_pylist(), batch.column("block").to_pylist(), strict=True)
        for split, length in zip(splits, lengths, strict=True):
            if split != at:
                at, end = split, 0
            offsets.append(end)
            end += length + len(MAGIC)
        yield batch, offsets


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _number(name: str | None) -> int | None:
    found = re.fullmatch(r"<urn:page:(-?\d+)>", name or "")
    return int(found[1]) if found else None


def parse_piece(value: bytes) -> tuple | None:
    """Header length, content length and named fields of a candidate."""
    head, blank, _ = value.partition(END.encode())
    lines = [line.partition(b":") for line in head.split(b"\r\n")]
    fields = {k.strip().lower().decode("latin-1"): v.strip().decode("utf-8", "replace") for k, _, v in lines}
    if not blank or not fields.get("content-length", "").isdecimal():
        return None
    return len(head) + len(blank), int(fields["content-length"]), fields


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each piece; ``successor`` is relative, like ``offset``."""
    names, types = zip(*(c.split() for c in PIECE.split(", ")), strict=True)
    types = [pa.string() if t == "string" else pa.int64() for t in types]
    for batch, offsets in _offsets(batches):
        rows = []
        for offset, value in zip(offsets, batch.column("value").to_pylist(), strict=True):
            row = (None,) * 7
            if parsed := parse_piece(value):
                head, length, fields = parsed
                kind = fields.get("warc-type")
                known = fields.get("warc-payload-digest", "").removeprefix("sha1:")
                if kind != "revisit":
                    # A payload that holds the magic goes on in later pieces.
                    known = digest(value[head : head + length]) if head + length <= len(value) else None
                row = (
                    offset + head + length + len(END) + len(MAGIC),
                    _number(fields.get("warc-record-id")),
                    fields.get("warc-target-uri"),
                    kind,
                    _number(fields.get("warc-refers-to")),
                    known,
                    None if kind == "revisit" else length,
                )
            rows.append((offset, len(value) + len(MAGIC), *row))
        columns = list(zip(*rows, strict=True)) or [()] * (len(names) - 2)
        own = [pa.array(c, t) for c, t in zip(columns, types[2:], strict=True)]
        yield pa.record_batch([batch.column("file"), batch.column("block"), *own], list(names))


def reachable(successor: np.ndarray, start: int) -> np.ndarray:
    """Nodes on the chain from ``start``, by pointer jumping.

    ``successor`` holds each node's next node; ends point to themselves."""
    reached = np.zeros(len(successor), bool)
    reached[start] = True
    jump = successor
    while True:
        more = reached.copy()
        more[jump[reached]] = True
        if np.array_equal(more, reached):
            return reached
        reached, jump = more, jump[jump]


def _onward(place: np.ndarray, to: np.ndarray) -> np.ndarray:
    """Each candidate's successor among the split's ``place``, by index; the
    number of places stands for a chain that leaves the split or breaks off."""
    n = len(place)
    at = np.minimum(np.searchsorted(place, to), n - 1)
    return np.append(np.where(place[at] == to, at, n), n)


def _exits(pieces: pa.Table) -> pa.Table:
    """For every candidate of a split, the last one on its chain here and
    the offset that this one names as its successor."""
    pieces = pieces.sort_by("place")
    place, to = pieces.column("place").to_numpy(), pieces.column("successor").fill_null(-1).to_numpy()
    following = _onward(place, to)
    jump = np.where(following < len(place), following, np.arange(len(following)))
    while not np.array_equal(jump[jump], jump):
        jump = jump[jump]
    end = jump[:-1]
    found = pieces.select(["file", "block", "place"]).append_column("last", pa.array(place[end]))
    return found.append_column("leaves", pa.array(to[end])).filter(pa.array(to >= 0))


def _entries(doors: pa.Table, splits: pa.Table) -> pa.Table:
    """Where the chain from a file's first byte enters each split (null: not
    at all), and the last record before that (-1: none).

    ``doors`` holds the candidates at which a chain could enter a split."""
    doors, splits = doors.sort_by("place"), splits.sort_by("start")
    place, leaves = doors.column("place").to_numpy(), doors.column("leaves").to_numpy()
    real = np.zeros(len(place), bool)
    # The piece before the first magic is empty; the first record follows.
    if len(place) and place[0] == len(MAGIC):
        real = reachable(_onward(place, leaves), 0)[:-1]
    entered = doors.filter(pa.array(real))
    place, last = entered.column("place").to_numpy(), entered.column("last").to_numpy()
    start = splits.column("start").to_numpy()
    end = start + splits.column("size").to_numpy()
    first = np.searchsorted(place, start)
    inside = first < np.searchsorted(place, end)
    entry = np.append(place, 0)[first]
    before = np.append(-1, last)[first]
    columns = [splits.column("file"), splits.column("block"), pa.array(entry, mask=~inside), pa.array(before)]
    return pa.table(columns, ["file", "block", "entry", "before"])


def _records(pieces: pa.Table, entries: pa.Table) -> pa.Table:
    """Of one split's candidates, those on the file's chain of records, and
    the pieces that may continue a record with the magic in its payload."""
    pieces = pieces.sort_by("place")
    place, to = pieces.column("place").to_numpy(), pieces.column("successor").fill_null(-1).to_numpy()
    entry, before = entries.column("entry")[0].as_py(), entries.column("before")[0].as_py()
    real = np.zeros(len(place), bool)
    if entry is not None:
        real = reachable(_onward(place, to), int(np.searchsorted(place, entry)))[:-1] & (to >= 0)
    owner = np.maximum.accumulate(np.where(real, place, before))
    added = pieces.append_column("owner", pa.array(owner)).append_column("real", pa.array(real))
    # A record whose payload was read whole owns no other piece.
    whole = place[real & pieces.column("digest").is_valid().to_numpy()]
    return added.filter(pa.array(real | ((owner >= 0) & ~np.isin(owner, whole))))


def _joined(parts: pa.Table) -> pa.Table:
    """The digest of one payload that the magic had cut into pieces."""
    value = MAGIC.encode().join(parts.sort_by("place").column("value").to_pylist())
    head, length, _ = parse_piece(value)
    whole = pa.array([digest(value[head : head + length])])
    return parts.select(["file", "owner"]).slice(0, 1).append_column("whole", whole)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archive files under ``path``.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to``,
    ``payload_bytes`` and ``payload_digest``, the last two of the full
    payload: computed from the bytes read for responses, and taken from the
    response with the same digest for revisits.  Text that only looks like
    a record inside a page gives no row; what follows a broken record in
    its file is not read, nor is a file that does not begin with a record."""
    found = materialize(_pieces(spark, path).mapInArrow(_candidates, PIECE), "warc-candidates")
    # Offsets count from a split's first piece; make them the file's.
    order = Window.partitionBy("file").orderBy("block")
    splits = materialize(
        found.groupBy("file", "block")
        .agg(F.sum("size").alias("size"))
        .withColumn("start", F.sum("size").over(order) - F.col("size")),
        "warc-splits",
    )
    placed = found.join(splits.select("file", "block", "start"), ["file", "block"]).select(
        *[c for c in found.columns if c not in ("offset", "successor")],
        "offset",
        (F.col("offset") + F.col("start")).alias("place"),
        (F.col("successor") + F.col("start")).alias("successor"),
    )
    # Each split's chains are followed on their own.  Only the candidates where
    # one may enter a split, about one for each, are then joined by file.
    exits = materialize(
        placed.select("file", "block", "place", "successor")
        .groupBy("file", "block")
        .applyInArrow(_exits, "file string, block long, place long, last long, leaves long"),
        "warc-exits",
    )
    firsts = splits.select("file", F.lit(len(MAGIC)).cast("long").alias("place"))
    doors = exits.join(exits.select("file", F.col("leaves").alias("place")).union(firsts).distinct(), ["file", "place"])
    entries = (
        doors.groupBy("file")
        .cogroup(splits.groupBy("file"))
        .applyInArrow(_entries, "file string, block long, entry long, before long")
    )
    chained = materialize(
        placed.groupBy("file", "block")
        .cogroup(entries.groupBy("file", "block"))
        .applyInArrow(_records, StructType([*placed.schema]).add("owner", "long").add("real", "boolean")),
        "warc-records",
    )
    records = chained.where("real").drop("owner")
    unread = records.where("digest is null").select("file", F.col("place").alias("owner"), F.col("successor").alias("until"))
    cut = chained.join(unread, ["file", "owner"]).where("place < until").select("file", "block", "offset", "owner", "place")
    if not cut.isEmpty():

        def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch, offsets in _offsets(batches):
                yield pa.record_batch([*batch.columns, pa.array(offsets, pa.int64())], [*batch.schema.names, "offset"])

        parts = _pieces(spark, path).mapInArrow(pick, "file string, block long, value binary, offset long")
        whole = (
            parts.join(cut, ["file", "block", "offset"])
            .groupBy("file", "owner")
            .applyInArrow(_joined, "file string, owner long, whole string")
            .withColumnRenamed("owner", "place")
        )
        records = records.join(whole, ["file", "place"], "left").withColumn("digest", F.coalesce("digest", "whole"))
    sizes = materialize(
        records.where("record_type <> 'revisit'").groupBy("digest").agg(F.max("payload_bytes").alias("full")), "payload-sizes"
    )
    return records.join(sizes, "digest", "left").select(
        "page_id",
        "url",
        "record_type",
        "refers_to",
        F.coalesce("payload_bytes", "full").alias("payload_bytes"),
        F.col("digest").alias("payload_digest"),
    )
