"""Line deduplication across documents.

Menus, licence lines and signatures repeat over a corpus.  Lines are
normalised and hashed, the documents holding each hash are counted, and
lines held by too many documents are dropped everywhere but in the last
document that holds them.  Everything runs as Spark SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .rows import ASCII_SPACE, ASCII_UPPER, boxed, doc_key, text_version, unboxed


def dedup_lines(
    docs: DataFrame,
    *,
    min_chars: int = 40,
    min_docs: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    r"""Drop lines that ``min_docs`` or more documents share.

    Texts are split at ``\n``; a null or empty text is one empty line.  A
    line's key is the line stripped of ASCII white space with A-Z
    lower-cased.  Keys of at least ``min_chars`` code points found in at
    least ``min_docs`` documents lose all their lines except in the document
    with the largest id holding them.  Rows that repeat an id count as one
    document; a null id sorts before all others.

    Returns the columns of ``docs`` with the text replaced by its remaining
    lines, and ``n_lines`` (before dropping) and ``n_dropped``.  An empty
    table gives an empty result."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    source = docs.select(
        boxed(docs.drop(text_col)),
        doc_key(id_col).alias("doc"),
        text_version(text_col).alias("version"),
        F.split(text, "\n", -1).alias("lines"),
    )
    key = F.translate(F.btrim("line", F.lit(ASCII_SPACE)), ASCII_UPPER, ASCII_UPPER.lower())
    hashed = materialize(
        source.select("doc", "version", F.posexplode("lines").alias("pos", "line"))
        .select("doc", "version", "pos", key.alias("key"))
        .where(F.char_length("key") >= min_chars)
        .select("doc", "version", "pos", F.unhex(F.md5("key")).alias("hash")),
        "line-hashes",
    )
    # A hot line holds one row per document here and is counted map-side.
    common = materialize(
        hashed.select("hash", "doc")
        .distinct()
        .groupBy("hash")
        .agg(F.count("*").alias("n_docs"), F.max("doc").alias("keeper"))
        .where(F.col("n_docs") >= min_docs),
        "common-lines",
    )
    dropped = (
        hashed.join(common, "hash")
        .where("doc <> keeper")
        .groupBy("doc", "version")
        .agg(F.collect_set("pos").alias("dropped"))
    )
    # The line array crosses the join, so picking lines by position below
    # does not split the text again for each of them.
    joined = source.join(dropped, ["doc", "version"], "left")
    n_lines = F.size("lines")
    kept = F.array_except(F.sequence(F.lit(0), n_lines - 1), "dropped")
    rebuilt = F.array_join(F.transform(kept, lambda i: F.get("lines", i)), "\n")
    return unboxed(
        joined,
        docs.columns,
        **{
            text_col: F.when(F.col("dropped").isNull(), F.array_join("lines", "\n")).otherwise(rebuilt),
            "n_lines": n_lines.cast("long"),
            "n_dropped": F.coalesce(F.size("dropped"), F.lit(0)).cast("long"),
        },
    )
