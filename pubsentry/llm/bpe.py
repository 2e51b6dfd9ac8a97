"""Byte-level BPE encoding and decoding of whole texts.

Reads the vocabulary and merge ranks of a tokenizer file and applies them
here: a text is split into words, a word's symbols form a doubly linked
list, and a priority queue of merge ranks joins neighbours until no ranked
pair is left.  Words repeat, so each Python worker keeps the ids of the
words it has seen lately.
"""

from __future__ import annotations

import heapq
import json
import sys
from array import array
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .rows import boxed, text_blocks, unboxed

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# How byte-level vocabularies split a text into words.
WORD = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# Words whose ids a worker keeps; beyond it, it starts afresh.
KEPT_WORDS = 400_000


def byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in the vocabulary:
    visible Latin-1 characters for themselves, the others from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    letters = {b: chr(b) for b in shown}
    hidden = (b for b in range(256) if b not in letters)
    return letters | {b: chr(0x100 + i) for i, b in enumerate(hidden)}


class Tokenizer:
    """Encoder and decoder for the JSON text of a byte-level BPE file."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        vocabulary = spec["model"]["vocab"]
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        pre = spec["pre_tokenizer"]
        if spec["normalizer"] or pre["type"] != "ByteLevel" or pre["add_prefix_space"] or not pre["use_regex"]:
            raise ValueError("only plain byte-level BPE files are supported")
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]):
            raise ValueError("special tokens that take in white space are not supported")
        letters = byte_letters()
        self.first = [vocabulary[letters[b]] for b in range(256)]
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            a, b = pair if isinstance(pair, list) else pair.split(" ")
            self.merges.setdefault((vocabulary[a], vocabulary[b]), (rank, vocabulary[a + b]))
        octets = {c: b for b, c in letters.items()}
        self.pieces = {i: bytes(octets[c] for c in token) for token, i in vocabulary.items() if octets.keys() >= set(token)}
        self.pieces |= {i: content.encode() for content, i in special.items()}
        self.words = regex.compile(WORD).findall
        self.special = special
        by_length = sorted(special, key=len, reverse=True)
        self.cut = regex.compile(f"({'|'.join(map(regex.escape, by_length))})").split if special else None
        self.kept: dict[str, bytes] = {}

    def merge(self, ids: list[int]) -> list[int]:
        """Join neighbouring symbols in order of merge rank, then position."""
        end = len(ids)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        queue: list[tuple[int, int, int, int, int]] = []

        def offer(i: int, j: int) -> None:
            if found := self.merges.get((ids[i], ids[j])):
                heapq.heappush(queue, (found[0], i, ids[i], ids[j], found[1]))

        for i in range(end - 1):
            offer(i, i + 1)
        while queue:
            _, i, left, right, joined = heapq.heappop(queue)
            j = after[i]
            if ids[i] != left or j == end or ids[j] != right:
                continue  # one of the two has been merged since
            ids[i], ids[j] = joined, -1
            after[i] = k = after[j]
            if k != end:
                before[k] = i
                offer(i, k)
            if before[i] >= 0:
                offer(before[i], i)
        return [i for i in ids if i >= 0]

    def encode_word(self, word: str) -> bytes:
        if (packed := self.kept.get(word)) is None:
            ids = array("I", self.merge([self.first[b] for b in word.encode()]))
            if sys.byteorder == "big":
                ids.byteswap()
            if len(self.kept) >= KEPT_WORDS:
                self.kept.clear()
            packed = self.kept[word] = ids.tobytes()
        return packed

    def encode(self, text: str) -> bytes:
        """Ids of the text as little-endian unsigned 32-bit integers."""
        parts = self.cut(text) if self.cut and any(s in text for s in self.special) else [text]
        out = []
        for part in parts:
            if part in self.special:
                out.append(self.special[part].to_bytes(4, "little"))
            else:
                out.extend(map(self.encode_word, self.words(part)))
        return b"".join(out)

    def decode(self, packed: bytes) -> str:
        """The vocabulary strings of the ids, put together."""
        ids = memoryview(packed).cast("I") if sys.byteorder == "little" else array("I", packed)
        if sys.byteorder == "big":
            ids.byteswap()
        return b"".join(map(self.pieces.__getitem__, ids)).decode("utf-8", "replace")


def _read(tokenizer_file: str) -> str:
    with open(tokenizer_file, encoding="utf-8") as f:
        return f.read()


def encode_texts(
    docs: DataFrame, tokenizer_file: str, *, text_col: str = "text", ids_col: str = "token_ids"
) -> DataFrame:
    """Replace each row's text by its token ids.

    ``token_ids`` holds little-endian unsigned 32-bit integers; ``n_tokens``
    counts them.  Special tokens named in a text become their ids; none are
    added.  A null text is read as empty and has no tokens.  The other
    columns stay.  The tokenizer file is read once, here."""
    definition = _read(tokenizer_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer(definition)
        for block, texts in text_blocks(batches, "text"):
            ids = [tokenizer.encode(t.decode()) for t in texts]
            yield pa.record_batch([block.column("row"), pa.array(ids, pa.binary())], ["row", "ids"])

    names = [c for c in docs.columns if c != text_col]
    rest = docs.select(boxed(docs.drop(text_col)), F.col(text_col).alias("text"))
    schema = rest.select("row", F.lit(b"").alias("ids")).schema
    encoded = rest.mapInArrow(run, schema)
    n_tokens = (F.octet_length("ids") / 4).cast("long")
    return unboxed(encoded, names, **{"n_tokens": n_tokens, ids_col: F.col("ids")})


def decode_ids(
    encoded: DataFrame, tokenizer_file: str, *, ids_col: str = "token_ids", text_col: str = "text"
) -> DataFrame:
    """Add the text that each row's token ids stand for.

    Null ids give an empty text; bytes that are not UTF-8 become U+FFFD."""
    definition = _read(tokenizer_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer(definition)
        for block, ids in text_blocks(batches, "ids", 8 << 20):
            texts = pa.array([tokenizer.decode(i) for i in ids], pa.string())
            yield pa.record_batch([block.column("row"), texts], ["row", "text"])

    boxes = encoded.select(boxed(encoded), F.col(ids_col).alias("ids"))
    decoded = boxes.mapInArrow(run, boxes.select("row", F.lit("").alias("text")).schema)
    return unboxed(decoded, encoded.columns, **{text_col: F.col("text")})
