"""Shared handling of document rows: carrying a caller's columns through a
plan without name clashes, and feeding texts to Python in bounded blocks."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ASCII_SPACE = " \t\n\x0b\x0c\r"

# Documents without an id sort before all others.
NO_ID = -(2**63)


def boxed(docs: DataFrame) -> Column:
    """All columns of ``docs`` as one struct, so that a plan's own column
    names never clash with the caller's."""
    return F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row")


def unboxed(df: DataFrame, names: list[str], **new: Column) -> DataFrame:
    """The caller's columns ``names`` from the struct ``row``; columns given
    in ``new`` replace those of the same name or follow at the end."""
    kept = [new.pop(c).alias(c) if c in new else F.col("row").getField(c).alias(c) for c in names]
    return df.select(*kept, *[v.alias(k) for k, v in new.items()])


def doc_key(id_col: str) -> Column:
    """The document id with null as the smallest value."""
    return F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID))


def text_version(text_col: str) -> Column:
    """Tells texts of rows that repeat an id apart (null like empty)."""
    return F.xxhash64(F.coalesce(F.col(text_col), F.lit("")))


def id_or_null(key: str) -> Column:
    """Undo :func:`doc_key`."""
    return F.when(F.col(key) != NO_ID, F.col(key))


def text_blocks(
    batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 4 << 20
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Cut Arrow batches into slices of about ``max_bytes`` of text.

    Yields each slice with the UTF-8 bytes of its texts (null: empty).  A
    text is never cut, so a slice exceeds the bound only by its last text."""
    for batch in batches:
        texts = batch.column(column).cast(pa.large_binary())
        start = size = 0
        for end in range(1, len(texts) + 1):
            size += len(texts[end - 1].as_buffer() or b"") if texts[end - 1].is_valid else 0
            if size >= max_bytes or end == len(texts):
                yield batch.slice(start, end - start), [t or b"" for t in texts[start:end].to_pylist()]
                start, size = end, 0
