import os
import random

import numpy as np
import pytest
from documents import ODD, frame
from tokenizers import Tokenizer

from pubsentry.llm import bpe

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    letters = "aeinst  \n\t'.,!0123é ßΩ漢😀  ́‍\x00\x1c\x85"
    made = ["".join(rng.choice(letters) for _ in range(rng.randrange(200))) for _ in range(300)]
    return [*ODD, *made, "the " * 50, "a" * 3000, "<|endoftext|>x <|endoftext|", "   \n  lead", "tail   "]


def test_ids_and_decoded_text_match_the_tokenizers_library(spark, texts):
    theirs = Tokenizer.from_file(PATH)
    encoded = bpe.encode_texts(frame(spark, texts), PATH)
    assert encoded.columns == ["doc_id", "lang", "source", "n_chars", "n_tokens", "token_ids"]
    rows = bpe.decode_ids(encoded, PATH).orderBy("doc_id").collect()
    for text, row in zip(texts, rows, strict=True):
        ids = theirs.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.token_ids, "<u4").tolist() == ids
        assert row.n_tokens == len(ids)
        assert row.text == theirs.decode(ids, skip_special_tokens=False) == (text or "")


def test_partial_characters_decode_like_the_library():
    ours, theirs = bpe.Tokenizer(open(PATH, encoding="utf-8").read()), Tokenizer.from_file(PATH)
    rng = random.Random(7)
    for _ in range(500):
        ids = [rng.randrange(50257) if rng.random() < 0.5 else rng.randrange(256) for _ in range(8)]
        assert ours.decode(np.array(ids, "<u4").tobytes()) == theirs.decode(ids, skip_special_tokens=False)


def test_clashing_columns_and_no_rows(spark):
    docs = frame(spark, ["a b"]).withColumnRenamed("lang", "row").withColumnRenamed("source", "ids")
    assert bpe.encode_texts(docs, PATH).select("row", "ids", "n_tokens").first() == ("en", "s", 2)
    assert bpe.decode_ids(bpe.encode_texts(docs.limit(0), PATH), PATH).count() == 0
