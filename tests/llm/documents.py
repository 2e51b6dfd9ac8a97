"""Small document rows that the tests build: invented words only."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def frame(spark, texts, schema: str = SCHEMA):
    """Documents numbered from 0, or given as (doc_id, text) pairs."""
    rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
    return spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], schema)


def words(rng: random.Random, n: int, vocabulary: int = 50) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


# Odd texts every operator must take: null, empty, white space, other
# scripts, control characters, the special token's name, a long text.
ODD = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "\n\n",
    "é ß Ω 漢字 😀     á",
    "x\x00y \x7f <|endoftext|> <|endoftext|>",
    "one",
    "one",
    "It's they'll  we   n't 12345 $$$",
    "long " * 30_000,
]
