"""Near-duplicate documents by the overlap of their word shingles.

Every distinct set of shingles gets a MinHash signature.  Two sets as alike
as asked for agree in most coordinates of it, so an inverted index from
(coordinate, value) to sets finds them: a pair that agrees in at least
``MATCHES`` of ``COORDINATES`` must meet in the lists of the rarest
``COORDINATES - MATCHES + 1`` values of either set.  Widespread values, as a
passage of very many documents gives, sort last and are hardly ever listed.
Within a list the agreeing coordinates are counted, and pairs that can no
longer reach the threshold are skipped.  The groups so found are then linked
on the full sets.

A pair at exactly 85 % overlap has a chance of about one in a million to
agree in fewer coordinates; the chance falls fast with the overlap.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..session import materialize
from .rows import NO_ID, doc_key, id_or_null, text_blocks, text_version

cloudpickle.register_pickle_by_value(sys.modules[__name__])

COORDINATES, MATCHES = 32, 16
LISTED = COORDINATES - MATCHES + 1
KEYS = np.array([xxhash.xxh64_intdigest(b"coordinate", k) for k in range(COORDINATES)], np.uint64)
MIX = np.uint64(0x9E3779B97F4A7C15)

# Longest list compared as one, and most shingles of a group compared as one;
# beyond them, every two parts are compared by a task of their own.
MAX_LIST = 1 << 14
MAX_SHINGLES = 1 << 22


class WordHashes(dict):
    """Remembers the hashes of words."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 1_000_000:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def shingle_set(text: bytes, size: int, words: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of a text's word shingles; a text of fewer
    words is one shingle, one without words has none."""
    found = text.lower().split()
    if not found:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(words.__getitem__, found), np.uint64, len(found))
    width = min(size, len(found))
    mixed = np.full(len(found) - width + 1, width, np.uint64)
    for i in range(width):
        mixed = (mixed ^ hashes[i : i + len(mixed)]) * MIX
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def signature(shingles: np.ndarray) -> np.ndarray:
    """For each coordinate the least of the shingles' hashes under its key."""
    least = np.full(COORDINATES, 2**32 - 1, np.uint64)
    for i in range(0, len(shingles), 1 << 12):
        mixed = (shingles[i : i + (1 << 12), None] ^ KEYS) * MIX
        mixed ^= mixed >> np.uint64(32)
        mixed *= MIX
        least = np.minimum(least, (mixed >> np.uint64(32)).min(axis=0))
    return least.astype(np.uint32)


def spanning_links(n: int, close: Callable[[int, np.ndarray], np.ndarray]) -> tuple[list[int], list[int]]:
    """Links that join what all pairs of ``n`` items with ``close`` join.

    ``close(i, others)`` says which of ``others`` item i is linked with.
    Items once reached are not compared with each other again, so a large
    group of copies costs little more than one pass over it."""
    a, b = [], []
    left = np.arange(n)
    while len(left):
        reached, left = [int(left[0])], left[1:]
        while reached and len(left):
            at = reached.pop()
            hit = close(at, left)
            if hit.any():
                new = left[hit].tolist()
                a += [at] * len(new)
                b += new
                reached += new
                left = left[~hit]
    return a, b


def alike(signatures: np.ndarray) -> Callable[[int, np.ndarray], np.ndarray]:
    """Agreement in at least ``MATCHES`` coordinates, skipping the last ones
    where they cannot decide."""
    early = COORDINATES * 3 // 4

    def close(at: int, others: np.ndarray) -> np.ndarray:
        count = np.count_nonzero(signatures[others, :early] == signatures[at, :early], axis=1)
        open_ = np.flatnonzero(count >= MATCHES - (COORDINATES - early))
        count[open_] += np.count_nonzero(signatures[others[open_], early:] == signatures[at, early:], axis=1)
        return count >= MATCHES

    return close


def overlapping(sets: list[np.ndarray], percent: int) -> Callable[[int, np.ndarray], np.ndarray]:
    """Overlap of the full sets: ``100 * shared >= percent * all``."""
    sizes = np.array([len(s) for s in sets])
    numbers = np.unique(np.concatenate(sets), return_inverse=True)[1]
    starts = np.cumsum(sizes) - sizes
    state = {"owner": np.repeat(np.arange(len(sets)), sizes), "number": numbers, "held": len(sets)}
    member = np.zeros(int(numbers.max(initial=0)) + 1, bool)

    def close(at: int, others: np.ndarray) -> np.ndarray:
        if len(others) < 0.75 * state["held"]:
            keep = np.zeros(len(sets), bool)
            keep[others] = True
            keep = keep[state["owner"]]
            state.update(owner=state["owner"][keep], number=state["number"][keep], held=len(others))
        own = numbers[starts[at] : starts[at] + sizes[at]]
        member[own] = True
        shared = np.bincount(state["owner"][member[state["number"]]], minlength=len(sets))[others]
        member[own] = False
        return 100 * shared >= percent * (sizes[others] + sizes[at] - shared)

    return close


def links_in_buckets(value: str, closeness: Callable) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task that links the nodes of each bucket; rows come bucket by
    bucket, with the packed numbers that ``closeness`` reads in ``value``."""

    def linked(nodes: list[int], values: list[bytes]) -> pa.RecordBatch:
        a, b = spanning_links(len(nodes), closeness(values))
        return pa.record_batch([pa.array([nodes[i] for i in x], pa.int64()) for x in (a, b)], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, nodes, values = None, [], []
        for batch in batches:
            for here, node, held in zip(*(batch[c].to_pylist() for c in ("bucket", "node", value)), strict=True):
                if here != bucket:
                    if len(nodes) > 1:
                        yield linked(nodes, values)
                    bucket, nodes, values = here, [], []
                nodes.append(node)
                values.append(held)
        if len(nodes) > 1:
            yield linked(nodes, values)

    return run


def in_parts(rows: DataFrame, key: str, parts: str) -> DataFrame:
    """``rows`` with the ``bucket`` in which each is compared.  The rows of a
    key cut in parts meet those of every other part in a bucket of their own."""
    own = F.pmod(F.xxhash64("node", F.lit(1)), F.col(parts)).cast("int")
    return (
        rows.withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col(parts).cast("int") - 1)))
        .withColumn("bucket", F.xxhash64(key, F.least("own", "other"), F.greatest("own", "other")))
        .drop("own", "other")
    )


def coordinate_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One number for each coordinate of a signature and its value."""
    place = np.arange(COORDINATES, dtype=np.int64) << 32
    for batch in batches:
        found = np.frombuffer(b"".join(batch["signature"].to_pylist()), np.uint32).reshape(-1, COORDINATES)
        nodes = np.repeat(batch["node"].to_numpy(), COORDINATES)
        yield pa.record_batch([pa.array(nodes), pa.array((found + place).ravel())], ["node", "value"])


def candidate_links(sets: DataFrame) -> DataFrame:
    """Links ``(a, b)`` that join all sets with enough equal coordinates.

    ``sets`` holds ``node`` and ``signature``, packed."""
    values = sets.select("node", "signature").mapInArrow(coordinate_values, "node long, value long")
    # A value that a single set has cannot be met; it still counts as rarest.
    common = materialize(values.groupBy("value").agg(F.count("*").alias("n")).where("n > 1"), "minhash-values")
    met = F.array_sort(F.collect_list(F.struct("n", "value")))
    listed = F.size("met") - F.lit(COORDINATES - LISTED)
    lists = (
        values.join(common, "value").groupBy("node").agg(met.alias("met"))
        .where(listed > 0)
        .select("node", F.slice("met", F.lit(1), listed).alias("met"))
        .join(sets.select("node", "signature"), "node")
        .select("node", "signature", F.explode("met").alias("met"))
        .select("node", "signature", "met.value", F.ceil(F.col("met.n") / MAX_LIST).alias("parts"))
    )
    together = in_parts(lists, "value", "parts").select("bucket", "node", "signature")

    def closeness(values: list[bytes]) -> Callable:
        return alike(np.frombuffer(b"".join(values), np.uint32).reshape(-1, COORDINATES))

    task = links_in_buckets("signature", closeness)
    return together.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(task, "a long, b long")


def confirmed_links(texts: DataFrame, groups: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Links ``(a, b)`` that join all sets of a candidate group whose overlap
    is large enough."""
    members = materialize(groups, "minhash-candidates")
    sizes = members.groupBy("component").agg(F.ceil(F.sum("n_shingles") / MAX_SHINGLES).alias("parts"))
    members = materialize(members.join(sizes, "component").select("doc", "version", "node", "component", "parts"), "minhash-members")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordHashes()
        for block, found in text_blocks(batches, "text"):
            packed = [shingle_set(t, shingle, words).tobytes() for t in found]
            columns = [block["node"], block["component"], block["parts"], pa.array(packed, pa.binary())]
            yield pa.record_batch(columns, ["node", "component", "parts", "shingles"])

    # Members grow with the corpus: never a broadcast, whatever their size here.
    sets = (
        texts.join(members.hint("merge"), ["doc", "version"])
        .select("node", "component", "parts", "text")
        .mapInArrow(run, "node long, component long, parts long, shingles binary")
    )
    together = in_parts(sets, "component", "parts").select("bucket", "node", "shingles")

    def closeness(values: list[bytes]) -> Callable:
        return overlapping([np.frombuffer(v, np.uint64) for v in values], percent)

    task = links_in_buckets("shingles", closeness)
    return together.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(task, "a long, b long")


def group_by_overlap(
    docs: DataFrame,
    *,
    shingle: int = 5,
    percent: int = 85,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group documents linked, directly or through others, by an overlap of
    at least ``percent`` % (80 or more) of their distinct word shingles.

    Returns one row per row of ``docs``: the id, ``n_shingles``,
    ``component_id`` (the smallest id in the group) and ``kept``, which is
    true for the rows with that id.  Case of A-Z does not matter.  Texts that
    are null or without words are linked with nothing.  Null ids are ignored
    when the smallest id is sought; rows of a group without any id have a null
    ``component_id`` and are kept.  Other columns are not read.  An empty
    table gives an empty result."""
    if not 80 <= percent <= 100:
        raise ValueError("percent must be from 80 to 100: lower overlaps need more coordinates")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordHashes()
        for block, texts in text_blocks(batches, "text"):
            sets = [shingle_set(t, shingle, words) for t in texts]
            digests = [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets]
            packed = [signature(s).tobytes() if len(s) else None for s in sets]
            columns = [
                block["doc"], block["version"], pa.array([len(s) for s in sets], pa.int64()),
                pa.array(digests, pa.binary()), pa.array(packed, pa.binary()),
            ]
            yield pa.record_batch(columns, ["doc", "version", "n_shingles", "digest", "signature"])

    texts = docs.select(doc_key(id_col).alias("doc"), text_version(text_col).alias("version"), F.col(text_col).alias("text"))
    prints = materialize(
        texts.mapInArrow(run, "doc long, version long, n_shingles long, digest binary, signature binary"), "minhash-prints"
    )
    row = F.struct((F.col("doc") == NO_ID).alias("nameless"), "doc", "version")
    # Equal sets are one node from here on, however many documents have them.
    sets = materialize(
        prints.where(F.col("digest").isNotNull())
        .groupBy("digest")
        .agg(F.min(row).alias("first"), F.min("n_shingles").alias("n_shingles"), F.min("signature").alias("signature"))
        .withColumn("node", F.monotonically_increasing_id()),
        "minhash-sets",
    )
    found = connected_components(candidate_links(sets), "a", "b")
    candidates = found.join(sets, "node").select("first.doc", "first.version", "node", "component", "n_shingles")
    links = confirmed_links(texts, candidates, shingle, percent)
    linked = connected_components(links, "a", "b")
    member = materialize(
        sets.join(linked, "node", "left").select("digest", "first", F.coalesce("component", "node").alias("set")), "minhash-linked"
    )
    least = materialize(member.groupBy("set").agg(F.min("first").alias("first")), "minhash-least")
    groups = materialize(member.select("digest", "set").join(least, "set").select("digest", "first.doc"), "minhash-groups")
    groups = groups.withColumnRenamed("doc", "least")
    joined = prints.select("doc", "n_shingles", "digest").join(groups, "digest", "left")
    component = F.when(F.col("digest").isNull(), F.col("doc")).otherwise(F.col("least"))
    return joined.withColumn("component", component).select(
        id_or_null("doc").alias(id_col),
        "n_shingles",
        id_or_null("component").alias("component_id"),
        (F.col("doc") == F.col("component")).alias("kept"),
    )
