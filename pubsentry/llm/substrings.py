"""Removal of byte strings that repeat across documents, by suffix arrays.

Equal windows of bytes have the same least anchor hash, so documents are cut
into pieces of windows that share theirs, and only pieces whose anchor
occurs more than once are exchanged.  Pieces equal as a whole are settled
by their first document.  The others, at the edges of repeats, are sorted
into suffix arrays, where equal windows stand side by side.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from . import repeats
from .rows import text_blocks, unboxed
from .suffixes import suffix_array

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Working arrays take some 60 times a block's bytes.
BLOCK_BYTES = 2 << 20

# Bytes sorted at a time, few enough for the processor's cache; pieces that
# share an anchor stay together.
SORTED_BYTES = 1 << 13


PIECES = pa.schema(
    [("hash", pa.uint64()), *((c, pa.int64()) for c in ("doc", "version", "start", "stop")), ("piece", pa.large_binary())]
)


def least_of(values: np.ndarray, size: int) -> np.ndarray:
    """The least of every ``size`` consecutive values."""
    width = 1
    while 2 * width <= size:
        values, width = np.minimum(values[:-width], values[width:]), 2 * width
    rest = size - width
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def pieces(texts: list[bytes], window: int, anchor: int) -> tuple[np.ndarray, ...]:
    """Cut texts into pieces whose windows share their least anchor hash.

    Returns each piece's hash, text, and first and last window start,
    counted over all texts put together."""
    sizes = np.array([len(t) for t in texts], np.int64)
    data = np.frombuffer(b"".join(texts), np.uint8)
    if len(data) < window:
        return tuple(np.empty(0, t) for t in (np.uint64, np.int64, np.int64, np.int64))
    letters = repeats.mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    least = least_of(repeats.window_hashes(letters[data], anchor), window - anchor + 1)
    ends = np.cumsum(sizes)
    text = np.repeat(np.arange(len(texts)), sizes)[: len(least)]
    whole = np.arange(len(least)) + window <= ends[text]
    new = np.ones(len(least), bool)
    new[1:] = (least[1:] != least[:-1]) | (text[1:] != text[:-1])
    # A text's last windows reach into the next text and belong to no piece.
    first = np.flatnonzero(new & whole)
    last = np.flatnonzero(whole & np.append(new[1:] | ~whole[1:], True))
    return least[first], text[first], first, last


def first_documents(found: pa.Table) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Pieces and documents of a table, and each piece's least document."""
    texts, doc = found.column("piece").to_pylist(), found.column("doc").to_numpy()
    least: dict[bytes, int] = {}
    for text, d in zip(texts, doc.tolist(), strict=True):
        if least.get(text, d) >= d:
            least[text] = d
    return texts, doc, np.fromiter(map(least.__getitem__, texts), np.int64, len(texts))


def shared_parts(texts: list[bytes], doc: np.ndarray, window: int) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The parts of texts whose windows may stand in several documents, by
    their hashes; each part's text, and where it starts there."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum([len(t) for t in texts])
    text = np.repeat(np.arange(len(texts)), np.diff(ends, prepend=0))
    at = np.flatnonzero(np.arange(len(data)) + window <= ends[text])
    hashes = repeats.window_hashes(data.astype(np.uint64), window)[at]
    order = np.argsort(hashes, kind="stable")
    first = np.flatnonzero(np.diff(hashes[order], prepend=~hashes[order[:1]]) != 0)
    owner = doc[text[at[order]]]
    several = np.minimum.reduceat(owner, first) < np.maximum.reduceat(owner, first) if len(first) else first > 0
    at = np.sort(at[order[np.repeat(several, np.diff(np.append(first, len(order))))]])
    new = np.diff(at, prepend=-2) != 1
    new[1:] |= text[at[1:]] != text[at[:-1]]
    start, stop = at[new], at[np.append(new[1:], True)[: len(at)]] + window
    whole = data.tobytes()
    parts = [whole[a:b] for a, b in zip(start.tolist(), stop.tolist(), strict=True)]
    return parts, text[start], start - np.append(0, ends)[text[start]]


def earlier_windows(texts: list[bytes], doc: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows that a text of a smaller document also holds.

    Returns the text's number and the window's start for each.  Only parts
    that may repeat are sorted."""
    texts, source, offset = shared_parts(texts, doc, window)
    if not texts:
        return source, offset
    doc = doc[source]
    lengths = np.array([len(t) for t in texts], np.int64)
    data = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8).astype(np.int16) + 1
    ends = np.cumsum(lengths + 1) - 1
    data[ends] = 0
    text = np.repeat(np.arange(len(texts)), lengths + 1)
    whole = np.arange(len(data)) + window <= ends[text]
    order = suffix_array(data)
    order = order[whole[order]]
    # Neighbours in order are compared symbol by symbol, while still equal.
    same = np.arange(max(0, len(order) - 1))
    for depth in range(window):
        same = same[data[order[same] + depth] == data[order[same + 1] + depth]]
    new = np.ones(len(order), bool)
    new[same + 1] = False
    first = np.flatnonzero(new)
    owner = doc[text[order]]
    least = np.minimum.reduceat(owner, first) if len(first) else owner
    order = order[owner > np.repeat(least, np.diff(np.append(first, len(order))))]
    part = text[order]
    return source[part], order - (ends - lengths)[part] + offset[part]


def drop_repeated_substrings(
    docs: DataFrame,
    *,
    window: int = 50,
    anchor: int = 24,
    filter_bits: int = 1 << 28,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every byte covered by a string of ``window`` bytes that also
    starts in a document with a smaller id.

    Texts are read as UTF-8; strings never cross documents, may overlap, and
    are judged on the input, not on what is left.  Pieces are found by the
    hashes of ``anchor`` bytes; ``filter_bits`` bounds the anchor filter sent
    to the tasks.  Neither changes the result.

    Returns the columns of ``docs`` with the text replaced by its remaining
    bytes (binary, as a cut may fall inside a character), and ``n_bytes``
    (before), ``n_removed`` and ``n_spans`` (maximal removed runs).  A null
    text is empty; a null id sorts first; rows that repeat an id are the
    same document."""
    source = repeats.sources(docs, id_col, text_col)
    slices = repeats.slice_count(source)
    shape = repeats.HashFilter(slices, filter_bits)
    again = repeats.anchor_filters(
        source, lambda texts: pieces(texts, window, anchor)[0], shape, (2,), BLOCK_BYTES
    )

    def spans(found: pa.Table, later: np.ndarray) -> pa.RecordBatch:
        rows = found.select(["doc", "version", "start", "stop"]).filter(pa.array(later))
        return repeats.runs(*(c.to_numpy() for c in rows.columns))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, texts in text_blocks(batches, "text", BLOCK_BYTES):
            hashes, text, first, last = pieces(texts, window, anchor)
            shared = shape.has(again.value[0], hashes)
            hashes, text, first, last = (x[shared] for x in (hashes, text, first, last))
            data = b"".join(texts)
            base = np.cumsum([0, *map(len, texts)])[text]
            found = pa.table(
                {
                    "hash": hashes,
                    "doc": block.column("doc").to_numpy()[text],
                    "version": block.column("version").to_numpy()[text],
                    "start": first - base,
                    "stop": last + window - base,
                    "piece": pa.array([data[a:b] for a, b in zip(first.tolist(), (last + window).tolist(), strict=True)], pa.large_binary()),
                }
            )
            _, doc, least = first_documents(found)
            later = doc > least
            yield repeats.sent(found.filter(pa.array(~later)), hashes[~later], spans(found, later), slices)

    def judge(found: pa.Table) -> pa.RecordBatch:
        texts, doc, least = first_documents(found)
        later = doc > least
        settled = [spans(found, later)]
        left = found.filter(pa.array(~later)).sort_by([("hash", "ascending"), ("piece", "ascending")])
        texts, hashes = left.column("piece").to_pylist(), left.column("hash").to_numpy()
        doc, version, start = (left.column(c).to_numpy() for c in ("doc", "version", "start"))
        # One row for each distinct piece; a document may hold it repeatedly.
        new = np.array([i == 0 or texts[i] != texts[i - 1] for i in range(len(texts))], bool)
        piece, first = np.cumsum(new) - 1, np.flatnonzero(new)
        groups = np.flatnonzero(np.diff(hashes[first], prepend=~hashes[:1]) != 0)
        bounds = np.append(groups, len(first)).tolist()
        held: list[int] = []
        size = 0
        for a, b in zip(bounds, bounds[1:], strict=False):
            if b - a > 1:
                held.extend(range(a, b))
                size += sum(len(texts[first[i]]) for i in range(a, b))
            if held and (size >= SORTED_BYTES or b == len(first)):
                number, at = earlier_windows([texts[first[i]] for i in held], doc[first[held]], window)
                number = np.array(held)[number]
                # Each row that holds the piece loses the window.
                low, high = (np.searchsorted(piece, number, side) for side in ("left", "right"))
                count = high - low
                row = np.repeat(low, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                begin = start[row] + np.repeat(at, count)
                settled.append(repeats.runs(doc[row], version[row], begin, begin + window))
                held, size = [], 0
        return pa.Table.from_batches(settled).combine_chunks().to_batches()[0] if any(map(len, settled)) else settled[0]

    found = materialize(repeats.settle(source, send, judge, slices, PIECES), "repeated-substrings")

    def cut(text: bytes, removed: list[tuple[int, int]]) -> tuple[bytes, int, int, int]:
        edges = [0, *(x for span in removed for x in span), len(text)]
        kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
        return kept, len(text), len(text) - len(kept), len(removed)

    names = ["n_bytes", "n_removed", "n_spans"]
    kept = repeats.cut_out(source, found, cut, slices, "binary", names)
    return unboxed(kept, docs.columns, **{text_col: F.col("text")}, **{c: F.col(c) for c in names})
