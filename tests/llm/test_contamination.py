import random
import re

from documents import ODD, frame, words

from pubsentry.llm.contamination import find_contamination

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
LOWER = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})


def split(text):
    return WORD.findall((text or "").translate(LOWER))


def expected(text, items, size):
    own, hit, found = split(text), set(), set()
    for item, passage in items:
        w = split(passage)
        for i in range(max(1, len(w) - size + 1) if w else 0):
            window = w[i : i + size]
            for j in range(len(own) - len(window) + 1):
                if own[j : j + len(window)] == window:
                    hit |= set(range(j, j + len(window)))
                    found.add(item)
    return len(own), len(hit), sorted(str(i) for i in found if i is not None), bool(hit)


def made(seed):
    rng = random.Random(seed)
    items = [(i, " ".join(words(rng, rng.choice([2, 9, 10, 11, 25]), 12))) for i in range(12)]
    items += [(12, None), (13, "!?"), (3, "É漢 second text of an item"), (None, "w1 w2 w3 no id"), items[0]]
    texts = list(ODD)
    for _ in range(80):
        part = rng.choice(items)[1] or ""
        cut = part.split()[rng.randrange(3) :]
        texts.append(" ".join(words(rng, rng.randrange(30), 14) + cut + words(rng, rng.randrange(30), 14)).upper())
    return items, [*texts, "w3", "É漢, second-text OF an item!"]


def test_against_brute_force_in_one_and_several_parts(spark):
    for seed, part in ((1, 1 << 20), (2, 200)):
        items, texts = made(seed)
        benchmark = spark.createDataFrame(items, "item_id long, text string")
        got = find_contamination(frame(spark, texts), benchmark, max_part_bytes=part).orderBy("doc_id").collect()
        assert [(r.n_words, r.n_hit, r["items"], r.contaminated) for r in got] == [expected(t, items, 10) for t in texts]
        assert [r.text for r in got] == texts


def test_longest_match(spark):
    passage = " ".join(f"p{i}" for i in range(30))
    benchmark = spark.createDataFrame([(1, passage)], "item_id long, text string")
    docs = frame(spark, ["x " + passage + " y", "x " + " ".join(passage.split()[5:17]) + " p3 y", "x y"])
    assert [r.longest_match for r in find_contamination(docs, benchmark).orderBy("doc_id").collect()] == [30, 12, 0]


def test_empty_tables_and_clashing_columns(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    docs = frame(spark, ["a b"]).withColumnRenamed("lang", "hit").withColumnRenamed("source", "n_hit")
    row = find_contamination(docs, none).first()
    assert (row.hit, row.n_hit, row.n_words, row.contaminated) == ("en", 0, 2, False)
    assert find_contamination(docs.limit(0), none).count() == 0


def test_unrelated_items_change_nothing(spark):
    """Matches and their places do not depend on what else is looked for."""
    passage = " ".join(f"p{i}" for i in range(30))
    items = [(1, passage)]
    part = passage.split()
    docs = frame(spark, ["x y " + passage + " " + " ".join(part[:12]), " ".join(part[3:11]), " ".join(part[3:7]), "q r"])
    out = []
    for more in ([], [(2, "q r")], [(2, "q r"), (3, "zz " * 12)]):
        benchmark = spark.createDataFrame(items + more, "item_id long, text string")
        for size in (1 << 20, 50):
            rows = find_contamination(docs, benchmark, max_part_bytes=size).orderBy("doc_id").collect()
            out.append([(r.n_hit, [tuple(m) for m in r.matches], r.longest_match) for r in rows[:3]])
    assert out[0] == [(42, [("1", 2, 42)], 30), (0, [], 8), (0, [], 0)]
    assert all(o == out[0] for o in out)
