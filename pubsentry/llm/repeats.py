"""Text that repeats across documents: shared parts of the exact finders.

A repeat is found in two exchanges.  The first gathers hashes of short
anchors and keeps those seen more than once in a filter of fixed size; the
second exchanges only what the filter lets through, dealt into slices by
hash.  On a corpus far beyond the filter's capacity it lets more through,
so the second exchange grows, but no repeat is ever missed.

Copies compete before they travel: within a block of documents only the
first holder of a piece goes on, and the others are marked removed at once.
So a passage that a third of all documents share reaches its slice once for
each block, not once for each document.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .rows import boxed, doc_key, text_blocks, text_version

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_BYTES = 6 << 20
SPANS = pa.schema([(c, pa.int64()) for c in ("doc", "version", "start", "stop")])
SENT_TYPES = (pa.int64(), pa.binary(), pa.binary())


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values, one to one."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


# Odd bases of the window hashes, by seed.
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93)


def window_hashes(hashes: np.ndarray, size: int, seed: int = 0) -> np.ndarray:
    """Hash of every run of ``size`` consecutive values.

    The values are the digits of a number to a large base, put together by
    doubling the length of the runs."""
    base, out, done, power, width = BASES[seed], None, 0, hashes, 1
    while True:
        shift = np.uint64(pow(base, width, 1 << 64))
        if size & width:
            part = power[done:]
            out = part if out is None else out[: len(part)] * shift + part
            done += width
        if done == size:
            return mix(out[: max(0, len(hashes) - size + 1)])
        power, width = power[: max(0, len(power) - width)] * shift + power[width:], 2 * width


def short(hashes: np.ndarray) -> np.ndarray:
    return hashes & np.uint64((1 << 48) - 1)


def scaled(values: np.ndarray, n: int) -> np.ndarray:
    """Map the upper half of each hash evenly to 0 .. n-1."""
    return ((values >> np.uint64(32)) * np.uint64(n) >> np.uint64(32)).astype(np.int64)


class HashFilter:
    """A Bloom filter in slices, each made by one task."""

    PROBES = (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

    def __init__(self, slices: int, bits: int):
        self.slices, self.width = slices, max(64, bits // slices // 8 * 8)

    def slice_of(self, hashes: np.ndarray) -> bytes:
        """The bits of one slice that holds ``hashes``."""
        bits = np.zeros(self.width, bool)
        for probe in self.PROBES:
            bits[scaled(mix(hashes * np.uint64(probe)), self.width)] = True
        return np.packbits(bits, bitorder="little").tobytes()

    def has(self, data: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Whether each hash may be in the filter whose slices ``data`` holds
        one after another (never wrongly False)."""
        hashes = short(hashes)
        found = np.arange(len(hashes))
        for probe in self.PROBES:
            left = hashes[found]
            place = scaled(mix(left), self.slices) * self.width + scaled(mix(left * np.uint64(probe)), self.width)
            found = found[(data[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)]
        out = np.zeros(len(hashes), bool)
        out[found] = True
        return out


# Rows that a packet needs to be worth compressing.
COMPRESSED_ROWS = 16


def packed(columns: list[np.ndarray], data: bytes = b"") -> bytes:
    """Columns of 64-bit numbers, and the bytes of a column of strings whose
    lengths come last among them, in one value.

    A corpus cut into very many slices gives packets of a row or two, so
    nothing but the numbers is sent: no names, no types."""
    n = len(columns[0])
    held = b"".join([*(c.tobytes() for c in columns), data])
    if n < COMPRESSED_ROWS:
        return n.to_bytes(4, "little") + held
    return n.to_bytes(4, "little") + len(held).to_bytes(8, "little") + pa.compress(held, "zstd", asbytes=True)


def unpacked(parts: Iterable[pa.BinaryScalar], schema: pa.Schema) -> pa.Table:
    """Undo :func:`packed`; ``schema`` names and types the columns, with the
    byte strings last."""
    numbers, texts = [np.empty((len(schema), 0), np.int64)], []
    for part in parts:
        data = part.as_py()
        n, data = int.from_bytes(data[:4], "little"), data[4:]
        if n >= COMPRESSED_ROWS:
            data = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)
        numbers.append(np.frombuffer(data, np.int64, n * len(schema)).reshape(len(schema), n))
        texts.append(memoryview(data)[8 * n * len(schema) :])
    arrays = []
    for column, kind in zip(np.concatenate(numbers, axis=1), schema.types, strict=True):
        if pa.types.is_large_binary(kind):
            ends = np.concatenate(([0], np.cumsum(column)))
            arrays.append(pa.Array.from_buffers(kind, len(column), [None, pa.py_buffer(ends), pa.py_buffer(b"".join(texts))]))
        else:
            arrays.append(pa.array(column.view(kind.to_pandas_dtype()), kind))
    return pa.table(arrays, schema=schema)


def dealt(table: pa.Table, slice_: np.ndarray) -> pa.RecordBatch:
    """The rows of ``table`` in one packed row for each slice."""
    if not len(slice_):
        return pa.record_batch([pa.array([], pa.int64()), pa.array([], pa.binary())], ["slice", "blob"])
    order = np.argsort(slice_, kind="stable")
    present, first = np.unique(slice_[order], return_index=True)
    bounds = np.append(first, len(order)).tolist()
    columns = [c.combine_chunks() for c in table.take(pa.array(order)).columns]
    if pa.types.is_large_binary(columns[-1].type):
        _, places, text = columns[-1].buffers()
        at = np.frombuffer(places, np.int64, len(order) + 1, 8 * columns[-1].offset)
        numbers, text = [*(c.to_numpy() for c in columns[:-1]), np.diff(at)], memoryview(text or b"")
        texts = [text[at[a] : at[b]] for a, b in zip(bounds, bounds[1:], strict=False)]
    else:
        numbers, texts = [c.to_numpy() for c in columns], [b""] * len(present)
    blobs = [packed([c[a:b] for c in numbers], t) for a, b, t in zip(bounds, bounds[1:], texts, strict=False)]
    return pa.record_batch([pa.array(present, pa.int64()), pa.array(blobs, pa.binary())], ["slice", "blob"])


def sources(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Rows as ``(row, doc, version, text)``; rows that repeat an id and
    text have the same ``doc`` and ``version`` and the same repeats."""
    return docs.select(
        boxed(docs.drop(text_col)), doc_key(id_col).alias("doc"), text_version(text_col).alias("version"), F.col(text_col).alias("text")
    )


def slice_count(docs: DataFrame, bytes_each: int = 8 << 20) -> int:
    """Slices in proportion to the text, so that each fits a task."""
    return (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // bytes_each + 1


def squeezed(hashes: np.ndarray) -> bytes:
    """Sorted hashes in few bytes: their steps, by bytes of equal weight."""
    steps = np.diff(hashes, prepend=np.uint64(0)).astype("<u8")
    planes = steps.view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def unsqueezed(data: bytes) -> np.ndarray:
    planes = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)
    steps = np.frombuffer(planes, np.uint8).reshape(8, -1).T
    return np.cumsum(np.ascontiguousarray(steps).view("<u8")[:, 0], dtype=np.uint64)


def anchor_filters(
    docs: DataFrame,
    anchors: Callable[[list[bytes]], np.ndarray],
    shape: HashFilter,
    least: tuple[int, ...],
    block_bytes: int = BLOCK_BYTES,
) -> Broadcast:
    """Send every task a filter of the anchor hashes that occur at least
    once or twice, for each number in ``least``.

    The filters are of fixed size, whatever the size of the corpus."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in text_blocks(batches, "text", block_bytes):
            # 48 bits tell anchors apart well enough for a filter.
            hashes, times = np.unique(short(anchors(texts)), return_counts=True)
            # Two of a kind are enough to tell that a hash repeats.
            hashes = np.sort(np.concatenate([hashes, hashes[times > 1]]))
            slice_ = scaled(mix(hashes), shape.slices)
            order = np.argsort(slice_, kind="stable")
            present, first = np.unique(slice_[order], return_index=True)
            blobs = [squeezed(part) for part in np.split(hashes[order], first[1:])] if len(present) else []
            yield pa.record_batch([pa.array(present, pa.int64()), pa.array(blobs, pa.binary())], ["slice", "blob"])

    def gather(key: tuple, parts: pa.Table) -> pa.Table:
        hashes = np.concatenate([unsqueezed(p.as_py()) for p in parts.column("blob")])
        hashes, times = np.unique(hashes, return_counts=True)
        bits = [shape.slice_of(hashes[times >= n]) for n in least]
        return pa.table({"slice": [key[0].as_py()], "bits": pa.array([bits], pa.list_(pa.binary()))})

    exchanged = docs.select("text").mapInArrow(send, "slice long, blob binary")
    made = exchanged.groupBy("slice").applyInArrow(gather, "slice long, bits array<binary>")
    filters = [np.zeros(shape.slices * shape.width // 8, np.uint8) for _ in least]
    for slice_, bits in made.collect():
        at = slice_ * shape.width // 8
        for data, part in zip(filters, bits, strict=True):
            data[at : at + len(part)] = np.frombuffer(part, np.uint8)
    return docs.sparkSession.sparkContext.broadcast(filters)


def runs(doc: np.ndarray, version: np.ndarray, start: np.ndarray, stop: np.ndarray) -> pa.RecordBatch:
    """Merge touching spans of the same text."""
    order = np.lexsort((start, version, doc))
    doc, version, start, stop = doc[order], version[order], start[order], stop[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (version[1:] != version[:-1]) | (start[1:] > stop[:-1])
    first = np.flatnonzero(new)
    stop = np.maximum.reduceat(stop, first) if len(first) else stop
    columns = [doc[first], version[first], start[first], stop]
    return pa.record_batch([pa.array(c, pa.int64()) for c in columns], ["doc", "version", "start", "stop"])


def sent(entries: pa.Table, hashes: np.ndarray, local: pa.RecordBatch, slices: int) -> pa.RecordBatch:
    """What a block of documents sends: its entries dealt into slices, and
    the spans it has already settled, in any slice."""
    out = dealt(entries, scaled(mix(hashes), slices))
    settled = packed([c.to_numpy() for c in local.columns])
    columns = {
        "slice": [*out.column("slice").to_pylist(), crc32(settled) % slices],
        "blob": [*out.column("blob").to_pylist(), None],
        "spans": [None] * len(out) + [settled],
    }
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns.values(), SENT_TYPES, strict=True)], list(columns))


def settle(
    docs: DataFrame,
    send: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    judge: Callable[[pa.Table], pa.RecordBatch],
    slices: int,
    entry: pa.Schema,
) -> DataFrame:
    """Spans to remove: those each block has settled, and those that
    ``judge`` finds among the entries (of schema ``entry``) that all blocks
    sent to a slice.

    The spans come packed, in one row for each slice and bucket of
    documents, for :func:`cut_out`."""

    def gather(parts: pa.Table) -> pa.Table:
        found = [unpacked([p for p in parts.column("spans") if p.is_valid], SPANS)]
        entries = [p for p in parts.column("blob") if p.is_valid]
        if entries:
            found.append(pa.Table.from_batches([judge(unpacked(entries, entry))]))
        spans = pa.concat_tables(found)
        bucket = np.mod(spans.column("version").to_numpy() ^ spans.column("doc").to_numpy(), slices)
        return pa.Table.from_batches([dealt(spans, bucket).rename_columns(["bucket", "blob"])])

    exchanged = docs.select("doc", "version", "text").mapInArrow(send, "slice long, blob binary, spans binary")
    return exchanged.groupBy("slice").applyInArrow(gather, "bucket long, blob binary")


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Disjoint spans with gaps between them, in order."""
    out: list[tuple[int, int]] = []
    for start, stop in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(stop, out[-1][1]))
        else:
            out.append((start, stop))
    return out


def cut_out(
    source: DataFrame,
    spans: DataFrame,
    cut: Callable[[bytes, list[tuple[int, int]]], tuple],
    slices: int,
    text_type: str,
    counts: list[str],
) -> DataFrame:
    """Cut the spans out of the texts.

    ``cut`` takes a text and its disjoint spans and returns the new text and
    the values of ``counts``.  Texts and spans meet by bucket, a few MB of
    text each, so a third of all documents being copies fills no bucket."""

    def run(docs: pa.Table, parts: pa.Table) -> pa.Table:
        found: dict[tuple[int, int], list[tuple[int, int]]] = {}
        if len(parts):
            for doc, version, start, stop in zip(*(c.to_pylist() for c in unpacked(parts.column("blob"), SPANS).columns), strict=True):
                found.setdefault((doc, version), []).append((start, stop))
        keys = zip(docs.column("doc").to_pylist(), docs.column("version").to_pylist(), strict=True)
        texts = docs.column("text").cast(pa.large_binary()).to_pylist()
        rows = [cut(t or b"", merged(found.get(k, []))) for t, k in zip(texts, keys, strict=True)]
        text, *numbers = zip(*rows, strict=True) if rows else [()] * (len(counts) + 1)
        new = [pa.array(text, getattr(pa, text_type)()), *(pa.array(n, pa.int64()) for n in numbers)]
        return pa.table([docs.column("row"), *new], ["row", "text", *counts])

    bucket = F.pmod(F.col("version").bitwiseXOR(F.col("doc")), F.lit(slices)).alias("bucket")
    keyed = source.select("row", "doc", "version", "text", bucket)
    kinds = [F.lit(None).cast(text_type).alias("text"), *(F.lit(0).cast("long").alias(c) for c in counts)]
    schema = source.select("row", *kinds).schema
    return keyed.groupBy("bucket").cogroup(spans.groupBy("bucket")).applyInArrow(run, schema)
