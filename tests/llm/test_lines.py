import random
from collections import defaultdict

from documents import ODD, frame, words

from pubsentry.llm.lines import dedup_lines

SPACE = " \t\n\x0b\x0c\r"
LOWER = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})


def expected(rows, min_chars, min_docs):
    key = lambda line: line.strip(SPACE).translate(LOWER)
    held = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= min_chars:
                held[key(line)].add(i)
    out = {}
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(held[key(x)]) < min_docs or i == max(held[key(x)])]
        out[i] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    return out


def test_against_brute_force(spark):
    rng = random.Random(1)
    pool = [" ".join(words(rng, rng.randrange(1, 6))) for _ in range(30)]
    texts = ["\n".join(rng.choice(["", " ", "\t"]) + rng.choice([str.upper, str])(rng.choice(pool)) + rng.choice(["", "\r"]) for _ in range(rng.randrange(0, 9))) for _ in range(60)]
    rows = list(enumerate(texts + ODD + ["É" * 9, "é" * 9] * 3))
    got = dedup_lines(frame(spark, rows), min_chars=8, min_docs=3)
    assert got.columns == ["doc_id", "text", "lang", "source", "n_chars", "n_lines", "n_dropped"]
    assert {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in got.collect()} == expected(rows, 8, 3)


def test_repeated_rows_null_ids_clashing_columns_and_no_rows(spark):
    line = "a shared line that is long enough to count"
    rows = [(1, line), (1, line), (2, line), (None, line), (3, line + "\nown")]
    docs = frame(spark, rows).withColumnRenamed("lang", "doc").withColumnRenamed("source", "n_lines")
    got = dedup_lines(docs, min_docs=4).select("doc_id", "text", "n_dropped").collect()
    assert sorted(got, key=str) == sorted(
        [(1, "", 1), (1, "", 1), (2, "", 1), (None, "", 1), (3, line + "\nown", 0)], key=str
    )
    assert dedup_lines(docs.limit(0)).count() == 0
