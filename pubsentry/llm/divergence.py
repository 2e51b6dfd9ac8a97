"""How far do the sources of a language differ in the words they use?

Each source's share of every term is compared with that of every other
source, and with the language's own.  Most terms are held by few sources, or
by many with the same small counts.  So the terms of a language, each a row
of its sources in order with their shares, form a prefix tree: rows with a
common beginning share a path, and a node is compared with each node above it
once for all terms that pass through both.  A term that only one of two
sources has is settled by that source's shares alone.

All arithmetic is exact, in whole numbers.
"""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from .rows import text_blocks

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Terms are runs of ASCII letters and of characters beyond ASCII.
TERM_BYTES = bytes(b if b >= 128 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))

# Counted terms that a task holds before it hands them on.
HELD_TERMS = 500_000
# Pairs of tree nodes that a task compares at once.
HELD_PAIRS = 500_000


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents with, and occurrences of, each term by language and source."""
    found: dict[tuple, tuple[Counter, Counter]] = {}

    def counted() -> Iterator[pa.RecordBatch]:
        for (lang, source), (docs, uses) in found.items():
            terms = list(uses)
            for i in range(0, len(terms), 1 << 16):
                part = terms[i : i + (1 << 16)]
                yield pa.record_batch(
                    [
                        pa.array([lang] * len(part), pa.string()),
                        pa.array([source] * len(part), pa.string()),
                        pa.array(part, pa.binary()).cast(pa.string()),
                        pa.array([docs[t] for t in part], pa.int64()),
                        pa.array([uses[t] for t in part], pa.int64()),
                    ],
                    ["lang", "source", "term", "docs", "uses"],
                )

    for block, texts in text_blocks(batches, "text"):
        for lang, source, text in zip(block["lang"].to_pylist(), block["source"].to_pylist(), texts, strict=True):
            docs, uses = found.setdefault((lang, source), (Counter(), Counter()))
            terms = text.translate(TERM_BYTES).split()
            uses.update(terms)
            docs.update(set(terms))
        if sum(len(uses) for _, uses in found.values()) > HELD_TERMS:
            yield from counted()
            found.clear()
    yield from counted()


def _div(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def share(count: Column, total: Column, terms: Column) -> Column:
    """``1 + floor(10**9 * (count + 2) / (total + 2 * terms))``, by long
    division in steps of three digits, so that no product leaves 64 bits."""
    whole = total + 2 * terms
    rest, digits = count + 2, F.lit(0).cast("long")
    for _ in range(3):
        digits = digits * 1000 + _div(rest * 1000, whole)
        rest = (rest * 1000) % whole
    return digits + 1


def gap(p: str, q: str) -> Column:
    """``floor((p - q)**2 / (p + q))``."""
    a, b = F.col(p), F.col(q)
    return _div((a - b) * (a - b), a + b)


def tree_gaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What two sources' shared terms add to their distance beyond what each
    source's own shares say.

    Rows come sorted, so the tree is walked depth first and only the path to
    the current node is held.  ``path`` has a node per entry: (source, share,
    share of an unseen term, terms through it)."""
    names: dict[str, int] = {}
    totals: dict[tuple[str, int, int], int] = {}
    above: tuple[list, list, list] = ([], [], [])  # source, share, unseen share of upper nodes
    below: list[tuple[int, int, int, int, int]] = []  # the lower node and its number of upper ones
    path: tuple[list, list, list, list] = ([], [], [], [])
    lang = None

    def settle() -> None:
        if not above[0]:
            return
        source, p, unseen = (np.array(x, np.int64) for x in above)
        low = np.array(below, np.int64)
        at, q, q_unseen, terms, _ = np.repeat(low, low[:, 4], axis=0).T
        gaps = lambda a, b: (a - b) ** 2 // (a + b)
        both = (gaps(p, q) - gaps(p, q_unseen) - gaps(unseen, q) + gaps(unseen, q_unseen)) * terms
        pairs, which = np.unique(source << 32 | at, return_inverse=True)
        sums = np.zeros(len(pairs), np.int64)
        np.add.at(sums, which, both)
        for pair, value in zip(pairs.tolist(), sums.tolist(), strict=True):
            key = (lang, pair >> 32, pair & 0xFFFFFFFF)
            totals[key] = totals.get(key, 0) + value
        for x in (*above, below):
            x.clear()

    def leave(depth: int) -> None:
        while len(path[0]) > depth:
            source, p, unseen, terms = (x.pop() for x in path)
            if path[0]:
                path[3][-1] += terms
                for held, upper in zip(above, path[:3], strict=True):
                    held.extend(upper)
                below.append((source, p, unseen, terms, len(path[0])))
        if len(above[0]) > HELD_PAIRS:
            settle()

    for batch in batches:
        for row_lang, entries, terms in zip(*(batch[c].to_pylist() for c in ("lang", "entries", "terms")), strict=True):
            if row_lang != lang:
                leave(0)
                settle()
                lang = row_lang
            new = [(names.setdefault(e["source"], len(names)), e["p"], e["unseen"]) for e in entries]
            same = 0
            while same < min(len(new), len(path[0])) and (path[0][same], path[1][same]) == new[same][:2]:
                same += 1
            leave(same)
            for node in new[same:]:
                for x, value in zip(path, (*node, 0), strict=True):
                    x.append(value)
            path[3][-1] += terms
    leave(0)
    settle()
    by_number = list(names)
    rows = [{"lang": k, "source": by_number[a], "item": by_number[b], "value": v} for (k, a, b), v in totals.items()]
    schema = pa.schema([("lang", pa.string()), ("source", pa.string()), ("item", pa.string()), ("value", pa.int64())])
    for i in range(0, len(rows), 1 << 16):
        yield pa.RecordBatch.from_pylist(rows[i : i + (1 << 16)], schema)


def compare_sources(
    docs: DataFrame,
    *,
    min_docs: int = 10,
    top: int = 10,
    lang_col: str = "lang",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """Distances between the sources of each language, and their own terms.

    Terms are runs of ASCII letters (lower-cased) and characters beyond
    ASCII; a language keeps those in at least ``min_docs`` of its documents.
    A source's share of a term is smoothed and counted in billionths.

    Returns for each language and source, with ``rank`` from 1 by falling
    ``value``: in part ``pair`` every other source of the language with the
    sum of ``(p - q)**2 / (p + q)`` over all kept terms; in part ``term`` the
    ``top`` terms that the source uses more than the language does.

    Null texts, languages and sources count as empty, repeated rows as
    documents of their own; other columns are not read.  A source without
    kept terms is compared all the same.  An empty table gives no rows."""
    lang, source = (F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")) for c in (lang_col, source_col))
    texts = docs.select(lang.alias("lang"), source.alias("source"), F.col(f"`{text_col}`").alias("text"))
    counted = texts.mapInArrow(count_terms, "lang string, source string, term string, docs long, uses long")
    # One row per term, from one exchange: both groupings keep its placement.
    terms = materialize(
        counted.repartition("lang", "term")
        .groupBy("lang", "term", "source")
        .agg(F.sum("docs").alias("docs"), F.sum("uses").alias("uses"))
        .groupBy("lang", "term")
        .agg(F.sum("docs").alias("docs"), F.sum("uses").alias("all_uses"), F.collect_list(F.struct("source", "uses")).alias("by"))
        .where(F.col("docs") >= min_docs)
        .select("lang", "term", "all_uses", "by"),
        "source-terms",
    )
    used = terms.select("lang", "term", "all_uses", F.explode("by").alias("by")).select("lang", "term", "all_uses", "by.*")
    languages = terms.groupBy("lang").agg(F.count("*").alias("kept"), F.sum("all_uses").alias("lang_uses"))
    sums = used.groupBy("lang", "source").agg(F.sum("uses").alias("source_uses"))
    none = F.lit(0).cast("long")
    sources = materialize(
        texts.select("lang", "source").distinct()
        .join(languages, "lang", "left")
        .join(sums, ["lang", "source"], "left")
        .select("lang", "source", F.coalesce("kept", none).alias("kept"), "lang_uses", F.coalesce("source_uses", none).alias("source_uses"))
        .withColumn("unseen", F.when(F.col("kept") > 0, share(none, F.col("source_uses"), F.col("kept")))),
        "sources",
    )
    shares = materialize(
        used.join(sources, ["lang", "source"]).select(
            "lang", "source", "term", "unseen",
            share(F.col("uses"), F.col("source_uses"), F.col("kept")).alias("p"),
            share(F.col("all_uses"), F.col("lang_uses"), F.col("kept")).alias("q"),
        ),
        "source-shares",
    )

    others = sources.select("lang", F.col("source").alias("item"), F.col("unseen").alias("other"))
    apart = F.col("source") != F.col("item")
    # As if no source had any term, ...
    pairs = sources.join(others, "lang").where(apart).select(
        "lang", "source", "item", F.coalesce(F.col("kept") * gap("unseen", "other"), none).alias("value")
    )
    # ... then what each source's own terms change, ...
    alone = (
        shares.groupBy("lang", "source", "unseen", "p").agg(F.count("*").alias("terms"))
        .join(others, "lang").where(apart)
        .groupBy("lang", "source", "item")
        .agg(F.sum(F.col("terms") * (gap("p", "other") - gap("unseen", "other"))).alias("value"))
    )
    # ... and what the terms that two sources share change besides.
    entries = F.array_sort(F.collect_list(F.struct("source", "p", "unseen"))).alias("entries")
    shared = (
        shares.groupBy("lang", "term").agg(entries)
        .groupBy("lang", "entries").agg(F.count("*").alias("terms"))
        .repartitionByRange("lang", "entries")
        .sortWithinPartitions("lang", "entries")
        .mapInArrow(tree_gaps, "lang string, source string, item string, value long")
    )
    changes = materialize(alone.union(shared), "source-gaps")
    mirrored = changes.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value")
    pairs = pairs.union(changes).union(mirrored).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    own = shares.where("p > q").select("lang", "source", F.col("term").alias("item"), gap("p", "q").alias("value"))
    ranked = [
        ("pair", pairs.withColumn("rank", F.row_number().over(best))),
        ("term", own.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)),
    ]
    both = [df.select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank") for part, df in ranked]
    return both[0].union(both[1])
