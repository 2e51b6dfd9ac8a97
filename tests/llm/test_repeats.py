import random
import re

import numpy as np
import pyarrow as pa
from documents import ODD, frame, words

from pubsentry.llm import repeats
from pubsentry.llm.passages import WINDOWS, drop_repeated_passages
from pubsentry.llm.substrings import drop_repeated_substrings

SPACE = re.compile("[^\x20\x09-\x0d]+")


def shared_texts(seed, n=60):
    """Invented documents that share passages, whole texts and edited copies."""
    rng = random.Random(seed)
    passages = [" ".join(words(rng, rng.choice([4, 12, 25, 60]), 40)) for _ in range(12)]
    texts = list(ODD)
    for _ in range(n):
        parts = [rng.choice([" ".join(words(rng, rng.randrange(25), 500)), rng.choice(passages)]) for _ in range(5)]
        texts.append(rng.choice([" ", "\n", " é漢 "]).join(parts))
    texts += [texts[-1], texts[-2].replace("w1", "w9"), passages[3] * 3]
    rng.shuffle(texts)
    return texts


def covered(windows, size):
    return sorted({i for s in windows for i in range(s, s + size)})


def without_passages(rows, size):
    seen, out = set(), []
    for i, text in sorted(rows):
        w = SPACE.findall(text or "")
        grams = [tuple(w[s : s + size]) for s in range(len(w) - size + 1)]
        gone = set()
        for s, g in enumerate(grams):
            gone |= set(range(s, s + size)) if g in seen else set()
            seen.add(g)
        out.append((i, len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone)))
    return out


def without_substrings(rows, size):
    seen, out = set(), []
    for i, text in sorted(rows):
        data = (text or "").encode()
        grams = [data[s : s + size] for s in range(len(data) - size + 1)]
        gone = np.zeros(len(data) + 2, bool)
        for s, g in enumerate(grams):
            if g in seen:
                gone[s + 1 : s + 1 + size] = True
        seen.update(grams)
        spans = int((gone[1:] & ~gone[:-1]).sum())
        out.append((i, len(data), int(gone.sum()), spans, bytes(b for b, g in zip(data, gone[1:], strict=False) if not g)))
    return out


def test_passages_against_brute_force(spark, monkeypatch):
    monkeypatch.setattr(repeats, "BLOCK_BYTES", 3000)
    for seed in (1, 2):
        rows = list(enumerate(shared_texts(seed)))
        got = drop_repeated_passages(frame(spark, rows)).orderBy("doc_id")
        assert list(map(tuple, got.select("doc_id", "n_words", "n_removed", "text").collect())) == without_passages(rows, 20)


def test_substrings_against_brute_force(spark, monkeypatch):
    from pubsentry.llm import substrings

    monkeypatch.setattr(substrings, "BLOCK_BYTES", 3000)
    for seed in (3, 4):
        rows = list(enumerate(shared_texts(seed)))
        got = drop_repeated_substrings(frame(spark, rows)).orderBy("doc_id")
        columns = ["doc_id", "n_bytes", "n_removed", "n_spans", "text"]
        assert [tuple(r) for r in got.select(columns).collect()] == without_substrings(rows, 50)


def test_a_tiny_filter_changes_no_result(spark):
    rows = list(enumerate(shared_texts(5, 30)))
    docs = frame(spark, rows)
    words_ = drop_repeated_passages(docs, filter_bits=64).orderBy("doc_id").select("doc_id", "n_words", "n_removed", "text")
    assert list(map(tuple, words_.collect())) == without_passages(rows, 20)
    bytes_ = drop_repeated_substrings(docs, filter_bits=64).orderBy("doc_id").select("n_removed")
    assert [r[0] for r in bytes_.collect()] == [r[2] for r in without_substrings(rows, 50)]


def test_null_and_repeated_ids_clashing_columns_and_no_rows(spark):
    text = " ".join(f"w{i}" for i in range(30))
    docs = frame(spark, [(1, text), (1, text), (2, text), (None, text)]).withColumnRenamed("lang", "spans")
    for drop, removed in ((drop_repeated_passages, 30), (drop_repeated_substrings, len(text))):
        got = drop(docs.where("doc_id is not null")).select("doc_id", "spans", "n_removed").collect()
        assert sorted(map(tuple, got)) == [(1, "en", 0), (1, "en", 0), (2, "en", removed)]
        assert {r.doc_id: r.n_removed for r in drop(docs).collect()} == {None: 0, 1: removed, 2: removed}
        assert drop(docs.limit(0)).count() == 0


def test_what_a_block_sends_hardly_grows_with_the_slices():
    """A larger corpus has more slices; a block's packets only get smaller."""
    rng = np.random.default_rng(1)
    n = 60_000
    columns = [rng.integers(0, 2**63, n, np.int64) for _ in range(4)] + [rng.integers(0, 500, n)]
    table = pa.table([columns[0].view(np.uint64), columns[1].view(np.uint64), *columns[2:]], schema=WINDOWS)
    sizes = []
    for slices in (64, 4_000, 100_000):
        sent = repeats.dealt(table, repeats.scaled(repeats.mix(columns[0].view(np.uint64)), slices))
        sizes.append(sent.column("blob").nbytes)
        assert repeats.unpacked(sent.column("blob"), WINDOWS).num_rows == n
    assert sizes[1] < 1.15 * sizes[0] and sizes[2] < 1.4 * sizes[0]
