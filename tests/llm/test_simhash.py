import random

import numpy as np
import pytest
import xxhash
from documents import ODD, frame, words

from pubsentry.llm import simhash


def naive_fingerprint(text):
    found = (text or "").encode().lower().split()
    grams = [b" ".join(found[i : i + 4]) for i in range(max(1, len(found) - 3))] if found else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def naive_groups(prints, radius):
    """Smallest index reachable over links of at most ``radius`` bits."""
    group = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= radius and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


def near_prints(rng, centres, copies, flips):
    """Fingerprints scattered around a few centres, made up for the test."""
    out = []
    for _ in range(centres):
        x = rng.getrandbits(64)
        for _ in range(copies):
            out.append(x ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(flips))))
    return sorted(set(out))


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 8])
def test_bucket_links_match_all_pairs(radius):
    rng = random.Random(radius)
    prints = near_prints(rng, 12, 25, 8)
    labels = simhash.bucket_links(np.array(prints, np.uint64), np.zeros(len(prints), np.int64), radius, chunk=300)
    assert labels.tolist() == naive_groups(prints, radius)


def test_links_find_all_groups_also_with_split_buckets(spark):
    rng = random.Random(5)
    prints = near_prints(rng, 30, 20, 7)
    signed = [p - (p >> 63 << 64) for p in prints]
    df = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    links = simhash.fingerprint_links(df, 4, max_bucket=16).collect()
    group = {p: p for p in signed}
    for a, b in links:
        old, new = group[a], group[b]
        group = {k: new if v == old else v for k, v in group.items()}
    by_label = lambda labels: {frozenset(i for i, x in enumerate(labels) if x == y) for y in set(labels)}
    assert by_label([group[p] for p in signed]) == by_label(naive_groups(prints, 4))


def test_agreeing_chunks_cover_the_radius():
    rng = random.Random(2)
    for n in (10, 10**6, 10**8, 10**11):
        masks = simhash.chunk_masks(n, 4)
        for _ in range(200):
            diff = sum(1 << b for b in rng.sample(range(64), 4))
            assert any(diff & m == 0 for m in masks)


def test_documents_against_brute_force(spark):
    rng = random.Random(3)
    base = [words(rng, 150, 1000) for _ in range(12)]
    texts = list(ODD)
    for w in base:
        for _ in range(5):
            edited = list(w)
            edited[rng.randrange(150)] = "edit"
            texts.append(rng.choice([" ", "\n "]).join(edited))
    texts += texts[-3:]
    got = simhash.near_duplicates(frame(spark, texts)).orderBy("doc_id").collect()
    prints = [naive_fingerprint(t) for t in texts]
    assert [r.fingerprint for r in got] == [f"{p:016x}" for p in prints]
    assert [r.component_id for r in got] == naive_groups(prints, 4)


def test_null_and_repeated_ids_and_no_rows(spark):
    docs = frame(spark, [(None, "a b c d e"), (7, "a b c d e"), (7, "a b c d e"), (None, "q r s t u v w")])
    got = sorted((str(r.doc_id), str(r.component_id)) for r in simhash.near_duplicates(docs).collect())
    assert got == [("7", "7"), ("7", "7"), ("None", "7"), ("None", "None")]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_one_row_of_each_group_stays(spark):
    a, b, c = "a b c d e f", "q r s t u v w", "k l m n o p"
    rows = [(5, a), (3, a), (3, a), (None, a), (None, b), (None, b), (9, c), (9, "other words that stay here")]
    got = simhash.drop_near_duplicates(frame(spark, rows).withColumnRenamed("lang", "doc"))
    assert got.columns == ["doc_id", "text", "doc", "source", "n_chars"]
    assert sorted((str(r.doc_id), r.text) for r in got.collect()) == [
        ("3", a), ("9", c), ("9", "other words that stay here"), ("None", b)
    ]
