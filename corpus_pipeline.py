"""Prepare a document corpus for language-model training.

Each stage reads what the one before it has written and hands on the
documents it keeps: quality rules, line deduplication, near-duplicate
removal, benchmark decontamination, and encoding to token ids.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pubsentry.llm.bpe import encode_texts
from pubsentry.llm.contamination import find_contamination
from pubsentry.llm.lines import dedup_lines
from pubsentry.llm.quality import score_quality
from pubsentry.llm.queries import TOKENIZER
from pubsentry.llm.rows import boxed, unboxed
from pubsentry.llm.simhash import drop_near_duplicates
from pubsentry.session import materialize
from pubsentry.sources.tables import read_table


def apart(docs: DataFrame) -> DataFrame:
    """Ids and texts, with all other columns in one, so that what an operator
    adds never takes the place of a column that the documents had."""
    return docs.select(boxed(docs.drop("text")), "doc_id", "text")


def restored(kept: DataFrame, docs: DataFrame, **new: Column) -> DataFrame:
    """The columns of ``docs`` again, after :func:`apart`."""
    return unboxed(kept, docs.columns, text=F.col("text"), **new)


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules and the classifier."""
    judged = score_quality(apart(docs), read_table(spark, folder, "labels"))
    return restored(judged.where("kept"), docs)


def without_common_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that many share; ones left blank go."""
    kept = dedup_lines(apart(docs)).where(F.btrim("text", F.lit(" \t\n\x0b\x0c\r")) != "")
    return restored(kept, docs, n_chars=F.char_length("text").cast("long"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group."""
    return drop_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    marked = find_contamination(apart(docs), read_table(spark, folder, "benchmark"))
    return restored(marked.where("not contaminated"), docs)


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document's token ids in place of its text."""
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", good_documents),
    ("line dedup", without_common_lines),
    ("near-duplicate removal", one_of_each_group),
    ("benchmark decontamination", without_benchmark),
    ("encoding", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
