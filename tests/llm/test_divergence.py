"""Distances between sources against a plain count over all terms."""

import random
import re
from collections import Counter, defaultdict

import pytest
from documents import ODD, SCHEMA

from pubsentry.llm import divergence
from pubsentry.llm.divergence import compare_sources


def plain(rows, min_docs, top):
    """(lang, source, part, item) -> (value, rank), pair by pair."""
    uses, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        uses[lang or "", source or ""].update(found)
        docs[lang or ""].update(set(found))
    gap = lambda p, q: (p - q) ** 2 // (p + q)
    out = {}
    for lang, in_docs in docs.items():
        kept = [t for t, n in in_docs.items() if n >= min_docs]
        share = lambda c: {t: 1 + 10**9 * (c[t] + 2) // (sum(c[t] for t in kept) + 2 * len(kept)) for t in kept}
        by = {s: share(c) for (x, s), c in uses.items() if x == lang}
        whole = share(sum((c for (x, _), c in uses.items() if x == lang), Counter()))
        for s, p in by.items():
            pairs = [(-sum(gap(p[t], q[t]) for t in kept), o) for o, q in by.items() if o != s]
            terms = [(-gap(p[t], whole[t]), t) for t in kept if uses[lang, s][t] and p[t] > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms, key=lambda x: (x[0], x[1].encode()))[:top])):
                out |= {(lang, s, part, item): (-value, i + 1) for i, (value, item) in enumerate(found)}
    return out


def as_dict(df):
    rows = df.collect()
    found = {(r.lang, r.source, r.part, r.item): (r.value, r.rank) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("held", [500_000, 3])
def test_against_plain_counts(spark, monkeypatch, held):
    """Also when tasks hand on after every few terms and tree nodes."""
    monkeypatch.setattr(divergence, "HELD_TERMS", held)
    monkeypatch.setattr(divergence, "HELD_PAIRS", held)
    rng = random.Random(held)
    rows = []
    for _ in range(300):
        lang, source = rng.choice(["en", "en", "id", None]), rng.choice([None, "", "a", "a", "b", "ü", "z"])
        # A third of the words are common, the others rare; words are made up.
        words = [rng.choice([f"w{chr(97 + rng.randrange(5))}", f"Éx{chr(97 + rng.randrange(26))}{source}", "THE"]) for _ in range(rng.randrange(40))]
        rows.append((" 1,".join(words), lang, source))
    rows += [(t, "en", "odd") for t in ODD] + [("one two", "xx", "s"), (None, "xx", "t"), ("", "xx", "t")]
    df = spark.createDataFrame([(i, t, lang, s, 0) for i, (t, lang, s) in enumerate(rows)], SCHEMA).repartition(3)
    expected = plain(rows, 5, 4)
    assert as_dict(compare_sources(df, min_docs=5, top=4)) == expected
    assert expected["xx", "s", "pair", "t"] == (0, 1)


def test_shares_of_huge_counts_are_exact(spark):
    count, total, terms = 7 * 10**14 + 1, 9 * 10**14 + 7, 10**8 + 3
    df = spark.createDataFrame([(count, total, terms)], "c long, t long, v long")
    got = df.select(divergence.share(df.c, df.t, df.v)).first()[0]
    assert got == 1 + 10**9 * (count + 2) // (total + 2 * terms)


def test_no_rows_and_clashing_columns(spark):
    df = spark.createDataFrame([("a b", "en", "s", 1, 2)], "text string, lang string, source string, value int, `a.b` int")
    assert as_dict(compare_sources(df, min_docs=1)) == {}
    assert compare_sources(df.limit(0)).count() == 0
