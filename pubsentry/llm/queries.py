"""The corpus operators applied to whole tables, with standing parameters.

Each function takes a session and the folder holding ``documents``,
``pages``, ``benchmark`` and ``labels``, and returns one row per document or
page.  Texts, ids and payloads are given as digests, so results stay small
next to the tables; the operators themselves return the real ones.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_work_dir
from ..sources.tables import read_table
from .bpe import decode_ids, encode_texts
from .contamination import find_contamination
from .divergence import compare_sources
from .lines import dedup_lines
from .main_text import extract_main_text
from .minhash import group_by_overlap
from .passages import drop_repeated_passages
from .quality import score_quality
from .sharding import assign_shards, read_shards, write_shards
from .simhash import near_duplicates
from .substrings import drop_repeated_substrings
from .warc import read_archive, write_archive

TOKENIZER = "byte_bpe_50k.json"

# Bytes of text in a shard: a few row groups, and little enough to resend.
SHARD_BYTES = 64 << 20


def _sha256(column: str) -> Column:
    return F.sha2(F.col(column), 256)


def _texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")


def extract_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(read_table(spark, folder, "pages")).select("page_id", "url", "text", "n_chars")


def drop_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without passages of 20 words that start earlier."""
    return drop_repeated_passages(_texts(spark, folder)).select(
        "doc_id", "n_words", "n_removed", _sha256("text").alias("kept_sha256")
    )


def drop_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without 50-byte strings that smaller ids also hold."""
    return drop_repeated_substrings(_texts(spark, folder)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", _sha256("text").alias("kept_sha256")
    )


def encode_corpus(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Encode every text to token ids and decode them again.

    ``tokenizers`` is the folder of the tokenizer file (default: the
    environment variable TOKENIZER_DIR)."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], TOKENIZER)
    decoded = decode_ids(encode_texts(_texts(spark, folder), path), path)
    return decoded.select(
        "doc_id", "n_tokens", _sha256("token_ids").alias("ids_sha256"), _sha256("text").alias("decoded_sha256")
    )


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts, the classifiers' probabilities and the verdict."""
    return score_quality(_texts(spark, folder), read_table(spark, folder, "labels")).drop("text")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to shards of at most 64 MB of text and read those back."""
    docs = read_table(spark, folder, "documents").withColumn("version", F.xxhash64("text"))
    size = F.octet_length("text")
    placed = assign_shards(docs, key=["doc_id", "version"], n_bytes=size, max_bytes=SHARD_BYTES).drop("version")
    path = new_work_dir(spark, "shards")
    write_shards(placed, path)
    return read_shards(spark, path, placed.schema, n_bytes=size).select("doc_id", "n_bytes", "shard", "shard_bytes")


def decontaminate(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold benchmark passages, and which items."""
    found = find_contamination(_texts(spark, folder), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
        "longest_match",
    )


def group_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return near_duplicates(_texts(spark, folder))


def drop_common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that many of them share."""
    return dedup_lines(_texts(spark, folder)).select(
        "doc_id", "n_lines", "n_dropped", _sha256("text").alias("kept_sha256")
    )


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives and read those back."""
    path = new_work_dir(spark, "archive")
    write_archive(read_table(spark, folder, "pages"), path)
    return read_archive(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def audit_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How the sources of each language differ in their words."""
    return compare_sources(read_table(spark, folder, "documents"))


def group_overlapping(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document by shared word shingles."""
    return group_by_overlap(_texts(spark, folder))
