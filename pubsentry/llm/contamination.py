"""Benchmark passages in training documents, found by suffix arrays.

Every task builds suffix arrays over shards of its documents' words and
binary-searches all suffixes of the benchmark texts in them.  That gives
each benchmark passage's longest verbatim match, and every place where a
window of benchmark words occurs.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .rows import boxed, text_blocks, unboxed

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Words are runs of digits, letters and anything beyond ASCII; A-Z count as
# a-z, and every other byte parts words.
WORD_BYTES = bytes(
    ord(chr(b).lower()) if b < 0x80 and chr(b).isalnum() else b if b >= 0x80 else 0x20 for b in range(256)
)


def words_of(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


MATCH = pa.struct([("item", pa.string()), ("start", pa.int64()), ("words", pa.int64())])


class Passages:
    """Benchmark texts as numbered words, with the windows to look for.

    A window is ``size`` consecutive words of an item; an item of fewer
    words, but not none, is one window."""

    def __init__(self, items: list[tuple[object, bytes]], size: int):
        self.number: dict[bytes, int] = {}
        tokens, self.items, self.starts, lengths = [], [], [], []
        for item, text in items:
            ids = [self.number.setdefault(w, len(self.number) + 1) for w in words_of(text)]
            for i in range(max(1, len(ids) - size + 1) if ids else 0):
                self.starts.append(len(tokens) + i)
                self.items.append(item)
                lengths.append(min(size, len(ids)))
            tokens += [*ids, 0]
        self.tokens = np.array([*tokens, 0], np.int64)
        self.starts, self.lengths = np.array(self.starts, np.int64), np.array(lengths, np.int64)
        self.least = min(lengths, default=0)


def suffix_array(tokens: np.ndarray, longest: int) -> np.ndarray:
    """Starts of all suffixes in order, by prefix doubling.

    ``longest`` is the length of the longest stretch without a zero; order
    beyond a zero does not matter."""
    n = len(tokens)
    rank, width = tokens.astype(np.int64), 1
    order = np.argsort(rank, kind="stable")
    while True:
        following = np.zeros(n, np.int64)
        following[: max(0, n - width)] = rank[width:]
        key = rank * (int(rank.max()) + 1) + following
        order = np.argsort(key, kind="stable")
        new = np.concatenate(([0], np.cumsum(np.diff(key[order]) != 0)))
        rank = np.empty(n, np.int64)
        rank[order] = new
        width *= 2
        if width > longest or new[-1] == n - 1:
            return order


def narrow(
    tokens: np.ndarray, order: np.ndarray, low: np.ndarray, high: np.ndarray, depth: int, word: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Cut each range of suffixes to those whose word at ``depth`` is ``word``."""
    bounds = []
    for after in (False, True):
        a, b = low.copy(), high.copy()
        while (open_ := a < b).any():
            middle = (a + b) // 2
            at = tokens[np.minimum(order[np.minimum(middle, len(order) - 1)] + depth, len(tokens) - 1)]
            right = open_ & ((at <= word) if after else (at < word))
            a, b = np.where(right, middle + 1, a), np.where(open_ & ~right, middle, b)
        bounds.append(a)
    return bounds[0], bounds[1]


def search(passages: Passages, tokens: np.ndarray, longest: int) -> tuple[np.ndarray, ...]:
    """Find every benchmark suffix in ``tokens``.

    Returns the places where windows occur as (window, start), and for each
    benchmark suffix with a match its longest match as (length, start)."""
    order = suffix_array(tokens, longest)
    m = len(passages.tokens) - 1
    window = np.full(m, -1)
    window[passages.starts] = np.arange(len(passages.starts))
    size = np.zeros(m, np.int64)
    size[passages.starts] = passages.lengths
    active = np.flatnonzero(passages.tokens[:-1])
    low, high = np.zeros(len(active), np.int64), np.full(len(active), len(order))
    matched, place = np.zeros(m, np.int64), np.zeros(m, np.int64)
    found, starts, depth = [], [], 0
    while len(active):
        word = passages.tokens[active + depth]
        low, high = narrow(tokens, order, low, high, depth, word)
        left = (low < high) & (word > 0)
        active, low, high = active[left], low[left], high[left]
        depth += 1
        matched[active], place[active] = depth, order[low]
        whole = size[active] == depth
        count = (high - low)[whole]
        offset = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        starts.append(order[np.repeat(low[whole], count) + offset])
        found.append(np.repeat(window[active[whole]], count))
    hit = matched > 0
    empty = np.empty(0, np.int64)
    return (np.concatenate([empty, *found]), np.concatenate([empty, *starts]), matched[hit], place[hit])


def spans(found: list[tuple[object, int, int]]) -> list[dict]:
    """Join touching windows of an item, given as (item, start, words)."""
    out: list[dict] = []
    for item, start, words in sorted(found, key=lambda f: (f[0] is not None, str(f[0]), f[1])):
        name = None if item is None else str(item)
        if out and out[-1]["item"] == name and start <= out[-1]["start"] + out[-1]["words"]:
            out[-1]["words"] = max(out[-1]["words"], start + words - out[-1]["start"])
        else:
            out.append({"item": name, "start": start, "words": words})
    return out


def find_passages(
    passages: Passages, texts: list[bytes], least_match: int
) -> list[tuple[int, np.ndarray, list[dict], int]]:
    """For each text: its number of words, which of them lie in a window,
    where windows of which items occur, and the longest match in words, from
    ``least_match`` on."""
    number = passages.number.get
    split = [np.fromiter(map(number, w, repeat(0)), np.int64, len(w)) for w in map(words_of, texts)]
    lengths = np.array([len(s) for s in split], np.int64)
    # A zero parts texts, and stands for words that no benchmark text has.
    tokens = np.concatenate([np.append(s, 0) for s in split] or [np.zeros(1, np.int64)])
    base = np.cumsum(lengths + 1) - lengths - 1
    hits = np.zeros(len(tokens) + 1, np.int64)
    places: list[list] = [[] for _ in texts]
    longest = np.zeros(len(texts), np.int64)
    # Only stretches of benchmark words as long as the shortest window, or the
    # shortest match told, can match, so the suffix array holds those alone.
    zeros = np.flatnonzero(tokens == 0)
    runs = np.diff(np.concatenate(([-1], zeros))) - 1
    able = runs >= max(1, min(passages.least, least_match))
    if passages.least and able.any():
        kept = np.repeat(able, runs + 1)
        where = np.flatnonzero(kept)
        window, start, length, place = search(passages, tokens[where], int(runs.max()))
        start, place = where[start], where[place]
        size = passages.lengths[window]
        np.add.at(hits, start, 1)
        np.add.at(hits, start + size, -1)
        text = np.searchsorted(base, start, "right") - 1
        for t, w, at, n in zip(text.tolist(), window.tolist(), (start - base[text]).tolist(), size.tolist(), strict=True):
            places[t].append((passages.items[w], at, n))
        np.maximum.at(longest, np.searchsorted(base, place, "right") - 1, length)
    covered = np.cumsum(hits) > 0
    return [
        (int(n), covered[b : b + n], spans(found), int(top) if top >= least_match else 0)
        for n, b, found, top in zip(lengths, base, places, longest, strict=True)
    ]


def benchmark_parts(benchmark: DataFrame, max_bytes: int) -> Iterator[list[tuple[object, bytes]]]:
    """The benchmark's items in parts of about ``max_bytes`` of text each,
    fetched one after another."""
    items = benchmark.select("item_id", F.coalesce("text", F.lit("")).alias("text")).distinct()
    total = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    n = total // max_bytes + 1
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(n))
    for i in range(n):
        yield [(r[0], r[1].encode()) for r in items.where(part == i).collect()]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 10,
    least_match: int = 5,
    max_part_bytes: int = 16 << 20,
    text_col: str = "text",
) -> DataFrame:
    """Mark documents that hold passages of ``benchmark`` (item_id, text).

    Adds to the columns of ``docs``: ``n_words``, ``n_hit`` (words inside
    any occurrence of a benchmark window), ``items`` (ids of the items whose
    windows occur, sorted as strings), ``matches`` (where: the item, the first
    word's place from 0 and the words of each stretch that its windows cover),
    ``longest_match`` (words of the longest verbatim match with any item; 0 if
    under ``least_match``) and ``contaminated`` (``n_hit`` > 0).

    The benchmark is sent to the tasks in parts of at most about
    ``max_part_bytes`` of text, each searched in a pass of its own over the
    same rows; the driver holds one part at a time.  Null texts have no words; an item with a null id marks words
    but is not listed.  An empty benchmark leaves every document clean."""
    def search_with(part: list[tuple[object, bytes]]):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            passages = Passages(part, window)
            for block, texts in text_blocks(batches, "text", 12 << 20):
                found = find_passages(passages, texts, least_match)
                before = zip(block.column("hit").to_pylist(), block.column("matches").to_pylist(), strict=True)
                hit, matches = [], []
                for (_, new, places, _), (bits, known) in zip(found, before, strict=True):
                    packed = np.packbits(new)
                    hit.append(packed | np.frombuffer(bits, np.uint8) if bits else packed)
                    matches.append(known + places)
                longest = np.maximum([f[3] for f in found], block.column("longest_match").to_numpy())
                columns = [
                    block.column("row"),
                    block.column("text"),
                    pa.array([f[0] for f in found], pa.int64()),
                    pa.array([int(np.bitwise_count(h).sum()) for h in hit], pa.int64()),
                    pa.array(matches, pa.list_(MATCH)),
                    pa.array(longest, pa.int64()),
                    pa.array([h.tobytes() for h in hit], pa.binary()),
                ]
                yield pa.record_batch(columns, block.schema.names)

        return run

    none = F.lit(0).cast("long")
    found = docs.select(
        boxed(docs.drop(text_col)),
        F.col(text_col).alias("text"),
        none.alias("n_words"),
        none.alias("n_hit"),
        F.array().cast("array<struct<item:string,start:bigint,words:bigint>>").alias("matches"),
        none.alias("longest_match"),
        F.lit(b"").alias("hit"),
    )
    for i, part in enumerate(benchmark_parts(benchmark, max_part_bytes)):
        # Written between passes, so that no pass keeps the parts before it.
        found = (materialize(found, "contamination") if i else found).mapInArrow(search_with(part), found.schema)
    items = F.array_sort(F.array_distinct(F.filter("matches.item", lambda i: i.isNotNull())))
    new = {c: F.col(c) for c in ("n_words", "n_hit")} | {"items": items} | {c: F.col(c) for c in ("matches", "longest_match")}
    return unboxed(found, docs.columns, **{text_col: F.col("text")}, **new, contaminated=F.col("n_hit") > 0)
