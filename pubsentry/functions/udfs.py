"""Arrow-batched pandas UDFs around the exact scorers of :mod:`.fuzzy`.

Spark has no LCS-based similarity (``levenshtein`` counts a substitution as
one edit where these scores count two), so the scores run in Python.  Every
UDF de-duplicates its batch before scoring, and callers apply the target
scores to distinct values, so repeated strings are scored once per batch.

Short target lists are shipped with the UDF after a check of their size; long
ones meet the values in blocks (see :mod:`pubsentry.operators.dims`).
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

from . import fuzzy, nearest

# Ship the scorers with the UDFs themselves, so executors need no copy of
# this package on their Python path.
cloudpickle.register_pickle_by_value(fuzzy)
cloudpickle.register_pickle_by_value(nearest)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BEST_SCHEMA = T.StructType(
    [T.StructField("best_score", T.DoubleType()), T.StructField("best_target", T.StringType())]
)


def best_target_udf(targets: list[tuple[str, str]], scorer: str, above: float = -1.0):
    """UDF: lower-cased value -> struct(best_score, best_target) over the
    (original, lower-cased) ``targets`` (see :meth:`.nearest.Targets.best`)."""

    @F.pandas_udf(BEST_SCHEMA)
    def best(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = nearest.Targets(targets, scorer)
        for values in batches:
            values = values.fillna("")
            found = {v: known.best(v, above) for v in values.unique()}
            yield pd.DataFrame([found[v] for v in values], columns=["best_score", "best_target"])

    return best


def best_targets_of(scorer: str, above: float = -1.0):
    """The same for a table of values (``value``, ``lowered``) and one of
    targets (``target``, ``lowered``), as :func:`..operators.dims.in_blocks`
    hands them over."""

    def best(values: pa.Table, targets: pa.Table) -> pa.Table:
        pairs = list(zip(targets["target"].to_pylist(), targets["lowered"].to_pylist(), strict=True))
        known = nearest.Targets(pairs, scorer)
        found = [known.best(v, above) if pairs else (0.0, None) for v in values["lowered"].to_pylist()]
        return pa.table(
            {
                "value": values["value"],
                "best_score": pa.array([f[0] for f in found], pa.float64()),
                "best_target": pa.array([f[1] for f in found], pa.string()),
            }
        )

    return best


def keywords_in_titles(titles: pa.Table, keywords: pa.Table) -> pa.Table:
    """Every (keyword, lang) of ``keywords`` that a lower-cased title contains.

    All keywords form one automaton, which reads each title once, however
    many keywords there are."""
    import ahocorasick

    langs: dict[str, list] = {}
    for keyword, lang in zip(keywords["keyword"].to_pylist(), keywords["lang"].to_pylist(), strict=True):
        langs.setdefault(keyword, []).append(lang)
    automaton = ahocorasick.Automaton()
    for keyword in langs:
        if keyword:
            automaton.add_word(keyword, keyword)
    automaton.make_automaton()
    everywhere = {""} & langs.keys()
    rows = []
    for title in titles["title"].to_pylist():
        found = {k for _, k in automaton.iter(title)} if len(automaton) else set()
        rows += [(title, k, lang) for k in found | everywhere for lang in langs[k]]
    columns = zip(*rows, strict=True) if rows else ([], [], [])
    return pa.table([pa.array(c, pa.string()) for c in columns], ["title", "keyword", "lang"])


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def token_set_scores(owner: pd.Series, pieces: pd.Series) -> pd.Series:
    """UDF: (lower-cased owner name, lower-cased author pieces) -> the
    token-set score of every piece, in list order."""
    cache: dict[tuple[str, str], float] = {}
    out = []
    for o, ps in zip(owner.fillna(""), pieces):
        if ps is None:
            out.append([])
            continue
        row = []
        for p in ps:
            key = (o, p)
            score = cache.get(key)
            if score is None:
                score = fuzzy.token_set(o, p)
                cache[key] = score
            row.append(score)
        out.append(row)
    return pd.Series(out)


@F.pandas_udf(T.DoubleType())
def ratio_udf(a: pd.Series, b: pd.Series) -> pd.Series:
    """UDF: plain LCS ratio of two string columns."""
    return pd.Series(
        [fuzzy.ratio(x or "", y or "") for x, y in zip(a, b)], dtype="float64"
    )


VECTOR_SCHEMA = T.StructType(
    [
        T.StructField("grams", T.ArrayType(T.LongType())),
        T.StructField("counts", T.ArrayType(T.LongType())),
        T.StructField("length", T.DoubleType()),
    ]
)


@F.pandas_udf(VECTOR_SCHEMA)
def trigram_vector(names: pd.Series) -> pd.DataFrame:
    """UDF: name -> its character trigrams in ascending order (each packed in
    one number), how often it has them, and the length of that vector.  Names
    are padded with one space at both ends; ``''`` has no trigrams."""
    rows = []
    for name in names:
        codes = np.array([32, *map(ord, name), 32], np.int64) if name else np.empty(0, np.int64)
        grams, counts = np.unique((codes[:-2] << 42) | (codes[1:-1] << 21) | codes[2:], return_counts=True)
        rows.append((grams, counts, float(int((counts * counts).sum()) ** 0.5)))
    return pd.DataFrame(rows, columns=["grams", "counts", "length"])


def _flat(vectors: pa.StructArray, field: str) -> tuple[np.ndarray, np.ndarray]:
    """The elements of a list field, and the row of each."""
    lists = vectors.field(field)
    sizes = np.diff(lists.offsets.to_numpy())
    return lists.flatten().to_numpy(), np.repeat(np.arange(len(lists)), sizes)


def vector_cosines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cosine similarity of the vectors ``a`` and ``b`` of every row.

    A batch is one sparse matrix product: trigrams are numbered within it, and
    the elements that both vectors of a row have are multiplied and summed."""
    for batch in batches:
        n = batch.num_rows
        (grams_a, row_a), (grams_b, row_b) = (_flat(batch[c], "grams") for c in "ab")
        numbers = np.unique(np.concatenate((grams_a, grams_b)), return_inverse=True)[1]
        width = int(numbers.max(initial=0)) + 1
        place_a, place_b = row_a * width + numbers[: len(grams_a)], row_b * width + numbers[len(grams_a) :]
        _, at_a, at_b = np.intersect1d(place_a, place_b, assume_unique=True, return_indices=True)
        products = _flat(batch["a"], "counts")[0][at_a] * _flat(batch["b"], "counts")[0][at_b]
        dots = np.bincount(row_a[at_a], weights=products, minlength=n)
        lengths = [batch[c].field("length").to_numpy() for c in "ab"]
        both = lengths[0] * lengths[1]
        cosines = np.divide(dots, both, out=np.zeros(n), where=both > 0)
        yield pa.record_batch([batch["owner_key"], batch["piece_key"], pa.array(cosines)], ["owner_key", "piece_key", "similarity"])
