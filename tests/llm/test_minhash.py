"""Near-duplicate groups by shingle overlap against all pairs."""

import random

import numpy as np
import pytest
from documents import ODD, frame, words

from pubsentry.llm import minhash
from pubsentry.llm.minhash import group_by_overlap


def shingles(text, size=5):
    found = (text or "").encode().lower().split()
    return {tuple(found[i : i + size]) for i in range(max(1, len(found) - size + 1))} if found else set()


def all_pairs(texts, percent=85):
    """Smallest index reachable over pairs that overlap enough."""
    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return [len(s) for s in sets], group


def edited(rng, text, edits):
    out = list(text)
    for _ in range(edits):
        out[rng.randrange(len(out))] = f"edit{rng.randrange(1000)}"
    return out


def corpus(rng):
    """Copies with few and many edits, chains of edits, and a passage that
    many unlike documents share."""
    texts = []
    for _ in range(12):
        base = words(rng, rng.choice([30, 120, 400]), 5000)
        for _ in range(6):
            texts.append(edited(rng, base, rng.randrange(max(2, len(base) // 25))))
    chain = words(rng, 150, 5000)
    for _ in range(12):
        chain = edited(rng, chain, 2)
        texts.append(chain)
    passage = words(rng, 60, 5000)
    texts += [passage + words(rng, rng.randrange(5, 80), 5000) for _ in range(40)]
    texts = [" ".join(t) for t in texts]
    texts += [texts[0].upper(), texts[0].replace(" ", "\n "), *texts[-5:], *ODD]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("size", [1 << 14, 8])
def test_against_all_pairs(spark, monkeypatch, size):
    """Also with lists and groups cut into small parts."""
    monkeypatch.setattr(minhash, "MAX_LIST", size)
    monkeypatch.setattr(minhash, "MAX_SHINGLES", size * 200)
    texts = corpus(random.Random(size))
    got = group_by_overlap(frame(spark, texts)).orderBy("doc_id").collect()
    sizes, groups = all_pairs(texts)
    assert [r.n_shingles for r in got] == sizes
    assert [r.component_id for r in got] == groups
    assert [r.kept for r in got] == [i == g for i, g in enumerate(groups)]


def test_overlap_at_the_limit():
    """17 of 20 shared shingles are 85 %, 16 of 19 are not."""
    a, b, c = np.arange(20), np.arange(17), np.arange(1, 19)
    close = minhash.overlapping([x.astype(np.uint64) for x in (a, b, c)], 85)
    assert close(0, np.array([1, 2])).tolist() == [True, True]
    assert close(1, np.array([2])).tolist() == [16 * 100 >= 85 * 19]


def test_null_and_repeated_ids_and_no_rows(spark):
    rows = [(None, "a b c"), (7, "A b c"), (7, "a b c"), (None, "x y z"), (None, None), (3, None), (2, " ")]
    docs = frame(spark, rows).selectExpr("*", "1 node", "2 digest", "3 `a.b`")
    got = sorted((str(r.doc_id), r.n_shingles, str(r.component_id), r.kept) for r in group_by_overlap(docs).collect())
    assert got == [
        ("2", 0, "2", True), ("3", 0, "3", True), ("7", 1, "7", True), ("7", 1, "7", True),
        ("None", 0, "None", True), ("None", 1, "7", False), ("None", 1, "None", True),
    ]
    assert group_by_overlap(docs.limit(0)).count() == 0
