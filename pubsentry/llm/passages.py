"""Removal of word sequences that repeat, found by fixed-block anchors.

Every document is cut into non-overlapping reference blocks of half a
window, which are indexed by hash.  Any repeated window holds a whole
reference block of its other copy, so probing the index with every rolling
half-window finds all places where a repeat can be.  Around these hits,
whole windows are compared, and neighbouring repeated windows join into
maximal exact repeats.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from . import repeats
from .repeats import HashFilter
from .rows import text_blocks, unboxed

cloudpickle.register_pickle_by_value(sys.modules[__name__])


WINDOWS = pa.schema(
    [("first", pa.uint64()), ("second", pa.uint64()), ("doc", pa.int64()), ("version", pa.int64()), ("place", pa.int64())]
)


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all texts' words, and the number of words of each text."""
    split = [t.split() for t in texts]
    sizes = np.array([len(w) for w in split], np.int64)
    digest = xxhash.xxh3_64_intdigest
    return np.fromiter((digest(w) for ws in split for w in ws), np.uint64, int(sizes.sum())), sizes


def room(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each word its place in its text, and the words from it to the end."""
    place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return place, np.repeat(sizes, sizes) - place


def reference_blocks(texts: list[bytes], size: int) -> np.ndarray:
    """Hashes of the non-overlapping blocks of ``size`` words."""
    words, sizes = word_hashes(texts)
    place, left = room(sizes)
    hashes = repeats.window_hashes(words, size)
    whole = ((place % size == 0) & (left >= size))[: len(hashes)]
    return hashes[whole]


def repeated_windows(
    texts: list[bytes], window: int, shape: HashFilter, every: np.ndarray, again: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Windows around anchor hits: text, place, and two hashes of each."""
    size = window // 2
    words, sizes = word_hashes(texts)
    place, left = room(sizes)
    hashes = repeats.window_hashes(words, size)
    n = len(hashes)
    # A text's own reference blocks are in the index, so at their places
    # only a block that was indexed twice is a hit.
    own = place[:n] % size == 0
    hit = np.zeros(len(words) + 1, np.int64)
    hit[:n] = np.where(own, shape.has(again, hashes), shape.has(every, hashes)) & (left[:n] >= size)
    before = np.concatenate(([0], np.cumsum(hit)))
    start = np.flatnonzero(left >= window)
    start = start[before[start + window - size + 1] > before[start]]
    first, second = (repeats.window_hashes(words, window, seed)[start] for seed in (1, 2))
    return np.repeat(np.arange(len(texts)), sizes)[start], place[start], first, second


def later_copies(hashes: list[np.ndarray], doc: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Whether an equal window starts earlier: in a smaller document, or in
    the same one at an earlier place."""
    order = np.lexsort((place, doc, *hashes))
    new = np.zeros(len(order), bool)
    new[:1] = True
    for h in hashes:
        new[1:] |= h[order][1:] != h[order][:-1]
    first = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    later = np.zeros(len(order), bool)
    later[order] = (doc[order] != doc[first]) | (place[order] != place[first])
    return later


def drop_repeated_passages(
    docs: DataFrame,
    *,
    window: int = 20,
    filter_bits: int = 1 << 28,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every word covered by a window of ``window`` consecutive words
    that also starts earlier, in a document with a smaller id or earlier in
    the same document.

    Words are split at ASCII white space; windows never cross documents and
    are judged on the input, not on what is left.  ``window`` is even.
    ``filter_bits`` bounds the anchor index sent to the tasks; a corpus that
    outgrows it costs more exchange and loses no repeat.

    Returns the columns of ``docs`` with the text replaced by the kept words
    joined by single spaces, and ``n_words`` (before) and ``n_removed``.  A
    null text has no words; a null id sorts first; rows that repeat an id
    are the same document, so equal places in them are not repeats."""
    source = repeats.sources(docs, id_col, text_col)
    slices = repeats.slice_count(source)
    shape = HashFilter(slices, filter_bits)
    index = repeats.anchor_filters(source, lambda texts: reference_blocks(texts, window // 2), shape, (1, 2))

    def removed(t: pa.Table, later: np.ndarray) -> pa.RecordBatch:
        doc, version, place = (t.column(c).to_numpy()[later] for c in ("doc", "version", "place"))
        return repeats.runs(doc, version, place, place + window)

    def judge(t: pa.Table) -> np.ndarray:
        first, second, doc, place = (t.column(c).to_numpy() for c in ("first", "second", "doc", "place"))
        return later_copies([first, second], doc, place)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, texts in text_blocks(batches, "text", repeats.BLOCK_BYTES):
            text, place, first, second = repeated_windows(texts, window, shape, *index.value)
            doc, version = (block.column(c).to_numpy()[text] for c in ("doc", "version"))
            found = pa.table({"first": first, "second": second, "doc": doc, "version": version, "place": place})
            later = judge(found)
            yield repeats.sent(found.filter(pa.array(~later)), first[~later], removed(found, later), slices)

    spans = repeats.settle(source, send, lambda t: removed(t, judge(t)), slices, WINDOWS)

    def cut(text: bytes, found: list[tuple[int, int]]) -> tuple[str, int, int]:
        words = text.split()
        before = len(words)
        for start, stop in reversed(found):
            del words[start:stop]
        return b" ".join(words).decode(), before, before - len(words)

    names = ["n_words", "n_removed"]
    kept = repeats.cut_out(source, materialize(spans, "repeated-passages"), cut, slices, "string", names)
    return unboxed(kept, docs.columns, **{text_col: F.col("text")}, **{c: F.col(c) for c in names})
