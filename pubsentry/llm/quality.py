"""Document quality: plain counts, and classifiers learnt from labels.

The classifiers, one for quality and one for toxicity, are logistic
regressions over hashed word and character n-grams.  They are trained on the
driver from a bounded sample of labelled documents, calibrated on the part of
the sample they have not seen, and then score every document in Arrow batches
against fixed thresholds.
"""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .rows import ASCII_SPACE, boxed, doc_key, text_blocks, unboxed

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SYMBOLS = b"#*$%&|<>"
# White space and the continuation bytes of UTF-8: what remains of a text
# without them has one byte for each code point in words.
NOT_COUNTED = ASCII_SPACE.encode() + bytes(range(0x80, 0xC0))

# Feature slots: words and word pairs in the first half, characters after.
SLOTS = 1 << 18
CHARS = 4

# A few words make a text toxic.  They show in longer character n-grams, and
# only in those much commoner (in standard deviations) with one label.
TOXIC_CHARS = 7
TELLING = 4

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
CHANCES = ("probability", "toxicity")


def repeated_words(words: list[bytes], size: int = 3) -> int:
    """Words inside a window of ``size`` words that the text holds twice."""
    windows = list(zip(*(words[i:] for i in range(size)), strict=False))
    if len(set(windows)) == len(windows):
        return 0
    times = Counter(windows)
    count = end = 0
    for i, window in enumerate(windows):
        if times[window] > 1:
            count += i + size - max(i, end)
            end = i + size
    return count


def base_counts(text: bytes, words: list[bytes]) -> tuple[int, ...]:
    """The values of :data:`COUNTS` for a UTF-8 text and its words."""
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return (
        len(words),
        len(text.translate(None, NOT_COUNTED)),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


def features(text: bytes, words: list[bytes]) -> list[np.ndarray]:
    """Slots of the text's words and word pairs, and of its characters."""
    single = np.fromiter(map(crc32, words), np.uint32, len(words))
    pairs = single[1:] * np.uint32(31) + single[:-1]
    spread = np.uint32(2654435761)
    half = np.uint32(33 - SLOTS.bit_length() + 1)
    found = [(np.concatenate((single, pairs)) * spread) >> half]
    octets = np.frombuffer(text, np.uint8)
    if len(octets) >= CHARS:
        grams = np.zeros(len(octets) - CHARS + 1, np.uint32)
        for i in range(CHARS):
            grams |= octets[i : i + len(grams)].astype(np.uint32) << np.uint32(8 * i)
        found.append(((grams * spread) >> half) + np.uint32(SLOTS // 2))
    return [f for f in found if len(f)]


def toxic_features(text: bytes, words: list[bytes]) -> list[np.ndarray]:
    """Slots of the text's words, and of its characters, in lower case."""
    single = np.fromiter((crc32(w.lower()) for w in words), np.uint32, len(words))
    half = 33 - SLOTS.bit_length() + 1
    found = [(single * np.uint32(2654435761)) >> np.uint32(half)]
    octets = np.frombuffer(b" " + text.lower(), np.uint8)
    if len(octets) >= TOXIC_CHARS:
        grams = np.zeros(len(octets) - TOXIC_CHARS + 1, np.uint64)
        for i in range(TOXIC_CHARS):
            grams |= octets[i : i + len(grams)].astype(np.uint64) << np.uint64(8 * i)
        spread = (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(half + 32)
        found.append(spread.astype(np.uint32) + np.uint32(SLOTS // 2))
    return [f for f in found if len(f)]


@dataclass
class TextModel:
    """Weights per slot, and the line that turns scores into log odds."""

    weights: np.ndarray
    slope: float
    offset: float
    slots: Callable[[bytes, list[bytes]], list[np.ndarray]] = features

    def probability(self, text: bytes, words: list[bytes]) -> float:
        """Calibrated probability that a text has the label."""
        score = sum(float(self.weights[f].mean(dtype=np.float64)) for f in self.slots(text, words))
        return float(1 / (1 + np.exp(-np.clip(self.slope * score + self.offset, -30, 30))))


def _fit_line(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Logistic regression on one value by Newton's method (Platt scaling)."""
    # Targets short of 0 and 1 keep a separable sample's slope finite.
    good, bad = y.sum(), len(y) - y.sum()
    target = np.where(y > 0, (good + 1) / (good + 2), 1 / (bad + 2))
    design = np.stack([x, np.ones_like(x)], 1)
    line = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ line, -30, 30)))
        hessian = design.T @ (design * (p * (1 - p) + 1e-9)[:, None]) + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, design.T @ (target - p) - 1e-6 * line)
        line += step
        if np.abs(step).max() < 1e-8:
            break
    return float(line[0]), float(line[1])


def _shares(
    texts: list[bytes], slots: Callable[[bytes, list[bytes]], list[np.ndarray]], used: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, slot and share of the text, for the ``used`` slots."""
    rows, found, shares = [np.empty(0, np.int32)], [np.empty(0, np.uint32)], [np.empty(0, np.float32)]
    for i, text in enumerate(texts):
        for all_slots in slots(text, text.split()):
            slot, times = np.unique(all_slots, return_counts=True)
            if used is not None:
                slot, times = slot[used[slot]], times[used[slot]]
            rows.append(np.full(len(slot), i, np.int32))
            found.append(slot)
            shares.append((times / len(all_slots)).astype(np.float32))
    return tuple(np.concatenate(x) for x in (rows, found, shares))


def _fit(
    row: np.ndarray, slot: np.ndarray, share: np.ndarray, label: np.ndarray, held: np.ndarray, epochs: int = 80
) -> tuple[np.ndarray, float, float]:
    """Weights from the rows not ``held`` back, and the line from those."""
    # Both classes weigh the same, however rare one is in the sample.
    weight = np.where(label > 0, 0.5 / label[~held].mean(), 0.5 / (1 - label[~held].mean()))
    weight[held] = 0
    weights, offset = np.zeros(SLOTS, np.float32), 0.0
    speed, spread = np.zeros(SLOTS), np.zeros(SLOTS)
    for step in range(1, epochs + 1):
        score = np.bincount(row, share * weights[slot], len(label))
        error = weight * (1 / (1 + np.exp(-np.clip(score + offset, -30, 30))) - label)
        slope = np.bincount(slot, share * error[row], SLOTS) / len(label) + 1e-7 * weights
        # Adam: rare n-grams get steps as large as common ones.
        speed += 0.1 * (slope - speed)
        spread += 0.01 * (slope**2 - spread)
        weights -= (2.0 * speed / (1 - 0.9**step) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-9)).astype(np.float32)
        offset -= 0.5 * error.mean()
    score = np.bincount(row, share * weights[slot], len(label))
    return weights, *_fit_line(score[held], label[held])


def _held_back(label: np.ndarray) -> np.ndarray | None:
    """Every fourth row, or None when either part lacks one of the labels."""
    held = np.arange(len(label)) % 4 == 3
    return None if any(len(set(label[part].tolist())) < 2 for part in (held, ~held)) else held


def train(texts: list[bytes], good: np.ndarray) -> TextModel | None:
    """Fit quality on three quarters of the rows and calibrate on the rest.

    Returns None when either part lacks good or bad rows."""
    held = _held_back(good)
    return None if held is None else TextModel(*_fit(*_shares(texts, features), good, held))


def train_toxic(texts: list[bytes], toxic: np.ndarray, share: float) -> TextModel | None:
    """Fit toxicity like :func:`train`, on the telling n-grams alone.

    ``share`` is the part of all labelled documents that is toxic: the
    sample may hold more of them, which the probability makes up for."""
    held = _held_back(toxic)
    if held is None:
        return None
    seen, hits = np.zeros(SLOTS), np.zeros(SLOTS)
    for i in np.flatnonzero(~held):
        for found in toxic_features(texts[i], texts[i].split()):
            slot = np.unique(found)
            seen[slot] += 1
            hits[slot] += toxic[i]
    usual = toxic[~held].mean()
    telling = np.abs(hits - seen * usual) > TELLING * np.sqrt(seen * usual * (1 - usual))
    weights, slope, offset = _fit(*_shares(texts, toxic_features, telling), toxic, held)
    sampled = toxic[held].mean()
    offset += float(np.log(share / (1 - share)) - np.log(sampled / (1 - sampled)))
    return TextModel(weights, slope, offset, toxic_features)


@dataclass
class Sample:
    """Texts with their labels (nan: not to be used), and the part of all
    labelled documents that is toxic."""

    texts: list[bytes]
    good: np.ndarray
    toxic: np.ndarray
    toxic_share: float | None

    def models(self) -> tuple[TextModel | None, TextModel | None]:
        """The classifiers of quality and of toxicity."""
        rated, judged = (np.flatnonzero(~np.isnan(x)) for x in (self.good, self.toxic))
        return (
            train([self.texts[i] for i in rated], self.good[rated]),
            train_toxic([self.texts[i] for i in judged], self.toxic[judged], self.toxic_share),
        )


def labelled_sample(
    docs: DataFrame, labels: DataFrame, max_rows: int, *, id_col: str = "doc_id", text_col: str = "text"
) -> Sample:
    """Texts and labels of at most ``max_rows`` documents with a quality
    label, and as many toxic and as many harmless ones.

    The rows are those of the lowest hashes of the id, so the sample is the
    same on every run and spread over all documents."""
    toxic = F.col("toxic") if "toxic" in labels.columns else F.lit(None).cast("int")
    known = (
        labels.where("doc_id is not null")
        .groupBy(F.col("doc_id").alias("doc"))
        .agg((F.max("quality") > 0).cast("double").alias("good"), (F.max(toxic) > 0).cast("double").alias("toxic"))
    )

    def lowest(rows: DataFrame, good: Column) -> DataFrame:
        return rows.select("doc", good.alias("good"), "toxic").orderBy(F.xxhash64("doc"), "doc").limit(max_rows)

    unrated = F.lit(None).cast("double")
    picked = lowest(known.where("good is not null"), F.col("good"))
    for value in (0, 1):
        picked = picked.unionAll(lowest(known.where(F.col("toxic") == value), unrated))
    picked = picked.groupBy("doc").agg(F.max("good").alias("good"), F.max("toxic").alias("toxic"))
    texts = docs.select(doc_key(id_col).alias("doc"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    # At most 3 * max_rows short rows: small enough to send everywhere.
    # An id that rows repeat gives one text.
    rows = texts.join(F.broadcast(picked), "doc").groupBy("doc").agg(F.min("text"), F.max("good"), F.max("toxic"))
    found = rows.orderBy(F.xxhash64("doc"), "doc").collect()
    good, bad = (np.array([r[i] for r in found], float) for i in (2, 3))
    return Sample([r[1].encode() for r in found], good, bad, known.agg(F.avg("toxic")).first()[0])


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    min_probability: float = 0.5,
    max_toxicity: float = 0.5,
    max_labelled: int = 2500,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Count, score and judge every document.

    Adds to the columns of ``docs``: ``n_words`` (split at ASCII white
    space), ``word_chars`` (code points in words), ``n_symbols`` (characters
    of ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that equal an
    earlier line), ``n_repeat_words`` (words in three-word windows the text
    holds twice or more), ``base_failed`` (fewer than ``min_words`` words, or
    more than ``max_repeat_percent`` of them repeated), ``probability`` (of
    good quality, by the classifier), ``toxicity`` (probability of being
    toxic, likewise) and ``kept``.

    A document is kept if it passes the base rules, its probability is at
    least ``min_probability`` and its toxicity below ``max_toxicity``.
    ``labels`` holds ``doc_id``, ``quality`` (1 good, 0 bad) and, if known,
    ``toxic`` (1 toxic, 0 harmless); the classifiers learn from at most
    ``max_labelled`` documents rated for quality, as many toxic and as many
    harmless ones.  Where one of the two values of a label is missing there is
    no classifier for it: its column is null and the other rules decide.  A
    null text is read as empty."""
    quality, toxicity = labelled_sample(docs, labels, max_labelled, id_col=id_col, text_col=text_col).models()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, texts in text_blocks(batches, "text"):
            split = [t.split() for t in texts]
            counts = zip(*map(base_counts, texts, split), strict=True)
            chances = [
                pa.array([model and model.probability(t, w) for t, w in zip(texts, split, strict=True)], pa.float64())
                for model in (quality, toxicity)
            ]
            columns = [block.column("row"), *(pa.array(c, pa.int64()) for c in counts), *chances]
            yield pa.record_batch(columns, ["row", *COUNTS, *CHANCES])

    boxes = docs.select(boxed(docs), F.col(text_col).alias("text"))
    counted = [F.lit(0).cast("long").alias(c) for c in COUNTS]
    schema = boxes.select("row", *counted, *[F.lit(None).cast("double").alias(c) for c in CHANCES]).schema
    scored = boxes.mapInArrow(run, schema)
    failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")
    )
    trusted = F.col("probability").isNull() | (F.col("probability") >= min_probability)
    harmless = F.col("toxicity").isNull() | (F.col("toxicity") < max_toxicity)
    counts, chances = ({c: F.col(c) for c in names} for names in (COUNTS, CHANCES))
    return unboxed(scored, docs.columns, **counts, base_failed=failed, **chances, kept=~failed & trusted & harmless)
