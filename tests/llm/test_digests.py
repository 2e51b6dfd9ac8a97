"""The digests that the corpus queries return, against brute force."""

import hashlib
import os

import numpy as np
import pytest
from documents import frame
from test_contamination import expected as benchmark_words
from test_lines import expected as without_lines
from test_repeats import shared_texts, without_passages, without_substrings
from tokenizers import Tokenizer

from pubsentry.llm import queries

LINE = "  A line of Footer text that most of these pages share \t"
ITEMS = [("b10", "w1 w2"), ("b9", "é漢"), ("b1", "long " * 12), ("c", None), ("d", "nowhere to be found")]


def sha256(data):
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


@pytest.fixture(scope="module")
def texts():
    made = [*shared_texts(11), "x é漢, W1 w2 and é漢"]
    return [t if t is None or i % 4 else f"{t}\n{LINE}\n{i}" for i, t in enumerate(made)]


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    frame(spark, texts).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(ITEMS, "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def rows(df, *columns):
    return [tuple(r) for r in df.orderBy("doc_id").select("doc_id", *columns).collect()]


def test_passages(spark, folder, texts):
    want = [(*r[:3], sha256(r[3])) for r in without_passages(list(enumerate(texts)), 20)]
    assert rows(queries.drop_passages(spark, folder), "n_words", "n_removed", "kept_sha256") == want


def test_substrings(spark, folder, texts):
    want = [(*r[:4], sha256(r[4])) for r in without_substrings(list(enumerate(texts)), 50)]
    got = queries.drop_substrings(spark, folder)
    assert rows(got, "n_bytes", "n_removed", "n_spans", "kept_sha256") == want


def test_lines(spark, folder, texts):
    want = [(i, n, gone, sha256(kept)) for i, (kept, n, gone) in without_lines(list(enumerate(texts)), 40, 5).items()]
    assert sum(gone for _, _, gone, _ in want) > 10
    assert rows(queries.drop_common_lines(spark, folder), "n_lines", "n_dropped", "kept_sha256") == want


def test_benchmark_items(spark, folder, texts):
    want = []
    for i, text in enumerate(texts):
        n, hit, items, found = benchmark_words(text, ITEMS, 10)
        want.append((i, n, hit, len(items), sha256(",".join(items)), found))
    assert max(r[3] for r in want) > 1
    got = queries.decontaminate(spark, folder)
    assert rows(got, "n_words", "n_hit", "n_items", "items_sha256", "contaminated") == want


def test_token_ids(spark, folder, texts):
    theirs = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER))
    want = []
    for i, text in enumerate(texts):
        ids = theirs.encode(text or "", add_special_tokens=False).ids
        decoded = theirs.decode(ids, skip_special_tokens=False)
        want.append((i, len(ids), sha256(np.array(ids, "<u4").tobytes()), sha256(decoded)))
    assert rows(queries.encode_corpus(spark, folder), "n_tokens", "ids_sha256", "decoded_sha256") == want
