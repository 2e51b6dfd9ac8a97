"""Near-duplicate documents by SimHash fingerprints.

Fingerprints within a few bits of each other link their documents; linked
documents form groups.  Distinct fingerprints are dealt into buckets that
any linked pair must share (bit positions cut into chunks, some of which
must agree), and each bucket is compared in bit-sliced form: bit k of 64
fingerprints lies in one machine word, so one exclusive-or and a few
carry-save additions move 64 distances on by a bit, and words whose 64
distances all exceed the radius are abandoned early.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..session import materialize
from .rows import NO_ID, boxed, doc_key, id_or_null, text_blocks, text_version, unboxed

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BITS = 64
ALL = np.uint64(2**64 - 1)
SEED = 42


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of a UTF-8 text over word shingles, repeats included.

    A bit is 1 if it is set in over half of the shingles' XXH64 hashes.  A
    text of fewer words than a shingle counts as one shingle; a text
    without words has fingerprint zero."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle + 1)
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(joined[a:b], SEED) for a, b in zip(starts[:n].tolist(), ends[-n:].tolist(), strict=True)],
        dtype="<u8",
    )
    ones = np.zeros(BITS, np.int64)
    for i in range(0, n, 1 << 16):
        part = hashes[i : i + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Transpose words of 64 fingerprints, shape (words, 64), to bit planes,
    shape (64, words): lane i of plane k is bit k of fingerprint i."""
    octets = np.ascontiguousarray(values, "<u8").view(np.uint8).reshape(len(values), 64, 8)
    lanes = np.unpackbits(octets, axis=2, bitorder="little").transpose(2, 0, 1)
    packed = np.ascontiguousarray(np.packbits(lanes, axis=2, bitorder="little"))
    return packed.view("<u8")[..., 0]


def above(counter: list[np.ndarray], limit: int) -> np.ndarray:
    """Lanes whose bit-sliced count exceeds ``limit``."""
    more, same = np.zeros_like(counter[0]), np.full_like(counter[0], ALL)
    for k in reversed(range(len(counter))):
        if limit >> k & 1:
            same &= counter[k]
        else:
            more |= same & counter[k]
            same &= ~counter[k]
    return more


def lanes_within(
    planes: np.ndarray, queries: np.ndarray, words: np.ndarray, lanes: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """For each (query fingerprint, word) pair, the lanes in ``lanes`` whose
    fingerprints differ from the query in at most ``radius`` bits.

    Returns the indices of pairs with such lanes, and those lanes."""
    alive, over = np.arange(len(queries)), ~lanes
    counter = [np.zeros_like(over) for _ in range(max(1, radius.bit_length()))]
    one = np.uint64(1)
    for k in range(0, BITS, 2):
        x = planes[k][words] ^ (np.uint64(0) - (queries >> np.uint64(k) & one))
        y = planes[k + 1][words] ^ (np.uint64(0) - (queries >> np.uint64(k + 1) & one))
        # Full adder: two planes and the lowest counter bit give its new
        # value and one carry, which ripples through the higher bits.
        half = x ^ y
        carry = (x & y) | (half & counter[0])
        counter[0] = counter[0] ^ half
        for b in range(1, len(counter)):
            counter[b], carry = counter[b] ^ carry, counter[b] & carry
        over |= carry
        if k % 8 == 6:
            over |= above(counter, radius)
            left = over != ALL
            if np.count_nonzero(left) < 0.75 * len(left):
                alive, over, queries, words = alive[left], over[left], queries[left], words[left]
                counter = [c[left] for c in counter]
    left = over != ALL
    return alive[left], ~over[left]


def join_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the sets of each pair; every label becomes its set's least."""
    while True:
        x, y = labels[a], labels[b]
        open_ = x != y
        if not open_.any():
            return
        a, b, x, y = a[open_], b[open_], x[open_], y[open_]
        least = np.minimum(x, y)
        np.minimum.at(labels, np.maximum(x, y), least)
        while True:
            up = labels[labels]
            if np.array_equal(up, labels):
                break
            labels[:] = up


def bucket_links(values: np.ndarray, groups: np.ndarray, radius: int, chunk: int = 1 << 17) -> np.ndarray:
    """Labels joining linked fingerprints within each group.

    ``groups`` holds the group of each value, equal ones adjacent.  Returns
    for each value the index of the first value of its linked set."""
    n = len(values)
    first = np.flatnonzero(np.concatenate(([True], groups[1:] != groups[:-1])))
    sizes = np.diff(np.append(first, n))
    n_words = (sizes + 63) // 64
    word_base = np.cumsum(n_words) - n_words
    group = np.repeat(np.arange(len(first)), sizes)
    rank = np.arange(n) - first[group]
    word, lane = word_base[group] + rank // 64, rank % 64
    padded = np.zeros((int(n_words.sum()), 64), np.uint64)
    padded[word, lane] = values
    member = np.zeros(padded.shape, np.int64)
    member[word, lane] = np.arange(n)
    filled = np.bincount(word, minlength=len(padded)).astype(np.uint64)
    full = np.where(filled == 64, ALL, (np.uint64(1) << (filled % np.uint64(64))) - np.uint64(1))
    planes = bit_planes(padded)
    labels = np.arange(n)
    # Each value is compared with its own word (later lanes) and later ones.
    spans = word_base[group] + n_words[group] - word
    edges = np.concatenate(([0], np.cumsum(spans)))
    at = 0
    while at < n:
        to = max(at + 1, int(np.searchsorted(edges, edges[at] + chunk, "right")) - 1)
        q = np.repeat(np.arange(at, to), spans[at:to])
        w = word[q] + np.arange(len(q)) - (edges[q] - edges[at])
        later = ALL << lane[q].astype(np.uint64) << np.uint64(1)
        later = np.where(lane[q] == 63, np.uint64(0), later)
        lanes = np.where(w == word[q], full[w] & later, full[w])
        hit, found = lanes_within(planes, values[q], w, lanes, radius)
        bits = np.unpackbits(np.ascontiguousarray(found, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        row, col = np.nonzero(bits)
        join_labels(labels, q[hit[row]], member[w[hit[row]], col])
        at = to
    return labels


def chunk_masks(n: int, radius: int, bucket: int = 256) -> list[int]:
    """Masks of bit positions such that two fingerprints within ``radius``
    bits agree on all bits of at least one mask.

    The positions are cut into c > radius chunks; differing bits touch at
    most ``radius`` of them, so some c - radius chunks agree.  c is the
    least that gives ``n`` random fingerprints buckets of about ``bucket``."""
    need = math.log2(max(n, 1) / bucket) if n > bucket else 0
    for c in range(radius + 1, BITS + 1):
        cuts = [BITS * i // c for i in range(c + 1)]
        chunks = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:], strict=False)]
        if (BITS // c) * (c - radius) >= need or c >= radius + 4:
            return [sum(pick) for pick in combinations(chunks, c - radius)]
    return [0]


def fingerprints(docs: DataFrame, shingle: int, id_col: str, text_col: str) -> DataFrame:
    """``(doc, version, fingerprint)`` of every row; ``version`` hashes the
    text, to tell rows that repeat an id apart."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, texts in text_blocks(batches, "text"):
            prints = np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64)
            yield pa.record_batch([*block.columns[:2], pa.array(prints)], ["doc", "version", "fingerprint"])

    narrow = docs.select(doc_key(id_col).alias("doc"), text_version(text_col).alias("version"), F.col(text_col).alias("text"))
    return narrow.mapInArrow(run, "doc long, version long, fingerprint long")


def fingerprint_links(prints: DataFrame, max_bits: int, max_bucket: int = 4096) -> DataFrame:
    """Pairs ``(a, b)`` of distinct fingerprints whose links join the same
    sets as all pairs within ``max_bits`` do.

    A bucket of more than ``max_bucket`` fingerprints is cut into blocks and
    every pair of blocks is compared by a task of its own, so no group of
    near copies has to fit one task; each comparison returns a spanning
    forest, never all pairs."""
    masks = chunk_masks(prints.count(), max_bits)
    keyed = prints.select(
        "fingerprint",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m - (m >> 63 << 64))).alias("key"))
                    for i, m in enumerate(masks)
                ]
            )
        ).alias("k"),
    ).select("fingerprint", "k.*")
    large = materialize(
        keyed.groupBy("mask", "key").count().where(F.col("count") > max_bucket), "simhash-buckets"
    )
    blocks = F.coalesce(F.ceil(F.col("count") / max_bucket), F.lit(1)).cast("int")
    own = F.pmod(F.xxhash64("fingerprint", F.lit(1)), "blocks").cast("int")
    dealt = (
        keyed.join(large, ["mask", "key"], "left")
        .withColumn("blocks", blocks)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            "fingerprint",
            F.xxhash64("mask", "key", F.least("own", "other"), F.greatest("own", "other")).alias("bucket"),
        )
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def linked(bucket: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
            values = values.view(np.uint64)
            labels = bucket_links(values, bucket, max_bits)
            moved = labels != np.arange(len(labels))
            a, b = values[moved].view(np.int64), values[labels[moved]].view(np.int64)
            return pa.record_batch([pa.array(a), pa.array(b)], ["a", "b"])

        held = [np.empty(0, np.int64)] * 2
        for batch in batches:
            new = [batch.column(c).to_numpy(zero_copy_only=False) for c in ("bucket", "fingerprint")]
            held = [np.concatenate(x) for x in zip(held, new, strict=True)]
            # The last bucket may go on in the next batch.
            cut = int(np.searchsorted(held[0], held[0][-1])) if len(held[0]) else 0
            if cut:
                yield linked(held[0][:cut], held[1][:cut])
                held = [x[cut:] for x in held]
        if len(held[0]):
            yield linked(*held)

    together = dealt.repartition("bucket").sortWithinPartitions("bucket")
    return together.select("bucket", "fingerprint").mapInArrow(compare, "a long, b long")


def fingerprint_groups(
    docs: DataFrame, shingle: int, max_bits: int, id_col: str, text_col: str
) -> tuple[DataFrame, DataFrame]:
    """The fingerprint of every row, and for each fingerprint its group's
    ``first`` row: that with the smallest id, one without an id coming last."""
    prints = materialize(fingerprints(docs, shingle, id_col, text_col), "simhash-prints")
    row = F.struct((F.col("doc") == NO_ID).alias("nameless"), "doc", "version")
    # Exact copies are one row from here on, however many there are.
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min(row).alias("first")), "simhash-distinct")
    links = fingerprint_links(distinct.select("fingerprint"), max_bits)
    sets = connected_components(links, "a", "b").withColumnRenamed("node", "fingerprint")
    member = materialize(
        distinct.join(sets, "fingerprint", "left").select(
            "fingerprint", "first", F.coalesce("component", "fingerprint").alias("set")
        ),
        "simhash-sets",
    )
    least = materialize(member.groupBy("set").agg(F.min("first").alias("first")), "simhash-least")
    return prints, materialize(member.select("fingerprint", "set").join(least, "set").drop("set"), "simhash-groups")


def near_duplicates(
    docs: DataFrame,
    *,
    shingle: int = 4,
    max_bits: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through
    others, by at most ``max_bits`` differing bits.

    Returns one row per row of ``docs``: the id, ``fingerprint`` (16 hex
    digits) and ``component_id``, the smallest id in the group.  Texts that
    are null or without words have fingerprint zero and link like any
    other.  Null ids are ignored when the smallest id is sought; a group of
    only null ids has a null ``component_id``.  An empty table gives an
    empty result."""
    prints, groups = fingerprint_groups(docs, shingle, max_bits, id_col, text_col)
    return prints.join(groups, "fingerprint").select(
        id_or_null("doc").alias(id_col),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        id_or_null("first.doc").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle: int = 4,
    max_bits: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row of each group of :func:`near_duplicates`, with all columns:
    that with the smallest id, or any one where no row of a group has an id.
    Of rows that repeat both id and text one stays."""
    _, groups = fingerprint_groups(docs, shingle, max_bits, id_col, text_col)
    first = materialize(groups.select("first.doc", "first.version").distinct(), "simhash-first")
    rows = docs.select(
        boxed(docs.drop(text_col)), F.col(text_col).alias("text"), doc_key(id_col).alias("doc"), text_version(text_col).alias("version")
    )
    # The join deals rows by the same columns that single out repeated rows.
    kept = rows.join(first, ["doc", "version"], "left_semi").dropDuplicates(["doc", "version"])
    return unboxed(kept, docs.columns, **{text_col: F.col("text")})
