import random
import re

import numpy as np
from documents import ODD, frame, words

from pubsentry.llm import quality

SPACE = re.compile("[^\x20\x09-\x0d]+")


def expected(text):
    text = text or ""
    w = SPACE.findall(text)
    triples = [tuple(w[i : i + 3]) for i in range(len(w) - 2)]
    repeated = {j for i, t in enumerate(triples) if triples.count(t) > 1 for j in range(i, i + 3)}
    lines = [x for x in text.split("\n") if SPACE.search(x)]
    return (
        len(w),
        sum(map(len, w)),
        sum(c in "#*$%&|<>" for c in text),
        sum(x in lines[:i] for i, x in enumerate(lines)),
        len(repeated),
    )


def test_base_counts_match_their_definition():
    rng = random.Random(8)
    texts = [*ODD[:-1], *("".join(rng.choice(["a ", "b ", "é ", "\n", "#", "漢\t", "c\x85 "]) for _ in range(rng.randrange(90))) for _ in range(200))]
    for text in texts:
        data = (text or "").encode()
        assert quality.base_counts(data, data.split()) == expected(text)


def labelled(spark, n=400):
    """Good rows of plain words and bad ones of symbols, invented."""
    rng = random.Random(9)
    texts, labels = [], []
    for i in range(n):
        good = i % 5 != 0
        w = words(rng, 80, 300)
        texts.append(" ".join(w if good else [x + "%%$$"[rng.randrange(3) :] for x in w]))
        labels.append((i, int(good), 0))
    return texts, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_classifier_on_rows_it_has_not_seen(spark):
    texts, labels = labelled(spark)
    got = quality.score_quality(frame(spark, texts), labels.where("doc_id < 200")).where("doc_id >= 200")
    rows = got.collect()
    right = np.mean([r.kept == (r.doc_id % 5 != 0) for r in rows])
    assert right > 0.97
    # Calibrated: mean probability is near the share of good rows.
    assert abs(np.mean([r.probability for r in rows]) - 0.8) < 0.08


def test_toxic_documents_of_good_quality_are_not_kept(spark):
    # Made up for the test: a few rude words in otherwise plain texts.
    rng = random.Random(10)
    texts, labels = [], []
    for i in range(600):
        w = words(rng, 100, 300)
        if i % 6 == 1:
            w[5::40] = rng.choices(["Rudeword", "nastyword"], k=3)
        if i % 6 == 2:
            w = [x + "%%$$" for x in w]
        texts.append(" ".join(w))
        labels.append((i, int(i % 6 != 2), int(i % 6 == 1)))
    labels = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    rows = quality.score_quality(frame(spark, texts), labels.where("doc_id < 300")).where("doc_id >= 300").collect()
    assert np.mean([r.kept for r in rows if r.doc_id % 6 == 1]) < 0.05
    assert np.mean([r.kept for r in rows if r.doc_id % 6 not in (1, 2)]) > 0.95


def test_odd_rows_and_base_rules(spark):
    texts, labels = labelled(spark, 100)
    rows = [*enumerate(texts), *((1000 + i, t) for i, t in enumerate(ODD)), (None, "x"), (3, "again")]
    odd_labels = labels.union(spark.createDataFrame([(None, 1, 0), (5, None, None), (5, 1, 0)], labels.schema))
    got = quality.score_quality(frame(spark, rows), odd_labels).where("doc_id is null or doc_id >= 1000").collect()
    assert len(got) == len(ODD) + 1
    assert all(r.base_failed and not r.kept for r in got)


def test_without_labels_the_base_rules_decide(spark):
    none = spark.createDataFrame([], "doc_id long, quality int")
    docs = frame(spark, [" ".join(f"w{i}" for i in range(60)), "few words"])
    got = quality.score_quality(docs, none).orderBy("doc_id").collect()
    assert [(r.kept, r.probability) for r in got] == [(True, None), (False, None)]
    assert quality.score_quality(docs.limit(0), none).count() == 0
