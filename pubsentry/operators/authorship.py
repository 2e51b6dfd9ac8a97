"""Does a paper's author list name the profile's owner?

Every test here runs per paper on arrays, without a shuffle: the author
string is split into pieces (see :func:`pubsentry.functions.text.split_authors`)
and each piece is compared with the owner's name.

* :func:`score_authors` -- token-set scores (exact, LCS based) of every
  piece, from one Arrow-batched pandas UDF per batch of papers.
* :func:`variant_match_of_keys` -- "A. Budi" for "Andi Budi": native
  array functions on normalised name keys.
* :func:`match_names_by_embedding` -- cosine similarity of character-trigram
  vectors, from a table with one vector per distinct name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import text, udfs
from ..session import materialize

AUTHOR_THRESHOLD = 80.0


def author_pieces(author) -> Column:
    """Author pieces of an author string (see ``text.split_authors``)."""
    return text.split_authors(author)


def score_authors(owner_name, pieces) -> Column:
    """Token-set score of every piece against the owner, in list order.

    Both sides are lower-cased; a NULL owner counts as ``''``."""
    owner = F.lower(F.coalesce(text.col_(owner_name), F.lit("")))
    lowered = F.transform(text.col_(pieces), lambda p: F.lower(p))
    return udfs.token_set_scores(owner, lowered)


def best_of(scores) -> Column:
    """Highest score, 0 without pieces."""
    return F.coalesce(F.array_max(text.col_(scores)), F.lit(0.0))


def closest_piece(pieces, scores, best) -> Column:
    """The first piece whose score equals ``best``; NULL without pieces."""
    pos = F.array_position(text.col_(scores), text.col_(best))
    return F.when(F.size(text.col_(pieces)) > 0, F.element_at(text.col_(pieces), pos.cast("int")))


def papers_with_owner(current_profiles: DataFrame, current_papers: DataFrame) -> DataFrame:
    """Current papers that have a current profile, with the owner's name.

    The owners are written first, so both sides of the join are plain
    exchanges and Spark can split the papers of a very large account."""
    owners = materialize(current_profiles.select("scholar_id", F.col("name").alias("owner_name")), "owners")
    return current_papers.join(owners, "scholar_id", "inner")


def verify_authorship(
    current_profiles: DataFrame,
    current_papers: DataFrame,
    threshold: float = AUTHOR_THRESHOLD,
) -> DataFrame:
    """Per current paper with a current profile: number of author pieces,
    the best token-set score against the owner and the flag at 80."""
    papers = papers_with_owner(current_profiles, current_papers).select(
        "scholar_id", "pub_id", "owner_name", author_pieces("bib.author").alias("pieces")
    )
    scored = papers.withColumn("scores", score_authors("owner_name", "pieces"))
    return scored.select(
        "scholar_id",
        "pub_id",
        F.size("pieces").cast("int").alias("n_authors"),
        best_of("scores").alias("best_score"),
    ).withColumn("name_match", F.col("best_score") >= F.lit(threshold))


def author_mentions(current_papers: DataFrame) -> DataFrame:
    """One row per listed author of every current paper, in list order.

    Pieces are kept unchanged (they may keep a leading space or be ``''``)."""
    return current_papers.select(
        "scholar_id",
        "pub_id",
        F.posexplode(author_pieces("bib.author")).alias("pos", "author"),
    ).select("scholar_id", "pub_id", (F.col("pos") + 1).cast("int").alias("position"), "author")


# ---------------------------------------------------------------------------
# Name keys and variants


def normalize_person_names(current_profiles: DataFrame) -> DataFrame:
    """Comparable name key of every current profile."""
    return current_profiles.select(
        "scholar_id", "name", text.person_name_key(F.col("name")).alias("name_key")
    )


def name_collisions(current_profiles: DataFrame) -> DataFrame:
    """Name keys (not ``''``) held by two or more distinct profiles."""
    keys = normalize_person_names(current_profiles).where(
        F.col("name_key").isNotNull() & (F.col("name_key") != "")
    )
    return (
        keys.groupBy("name_key")
        .agg(F.array_sort(F.collect_set("scholar_id")).alias("scholar_ids"))
        .where(F.size("scholar_ids") >= 2)
        .select("name_key", F.size("scholar_ids").cast("long").alias("n_profiles"), "scholar_ids")
    )


def _is_variant(owner_tokens: Column, piece_tokens: Column) -> Column:
    o_first, o_last = F.element_at(owner_tokens, 1), F.element_at(owner_tokens, -1)
    p_first, p_last = F.element_at(piece_tokens, 1), F.element_at(piece_tokens, -1)
    initial = ((F.length(p_first) == 1) & (p_first == F.substring(o_first, 1, 1))) | (
        (F.length(o_first) == 1) & (o_first == F.substring(p_first, 1, 1))
    )
    return (
        (F.size(owner_tokens) >= 2)
        & (F.size(piece_tokens) >= 2)
        & (o_last == p_last)
        & ((o_first == p_first) | initial)
    )


def with_name_keys(df: DataFrame, owner_name: str, pieces: str) -> DataFrame:
    """Add ``_owner_tokens`` and ``_piece_tokens`` (key tokens of the owner
    and of every piece) as columns, so later tests read them instead of
    re-deriving them inside each lambda."""
    return df.withColumn(
        "_owner_tokens", text.name_tokens(text.person_name_key(F.col(owner_name)))
    ).withColumn(
        "_piece_tokens",
        F.transform(F.col(pieces), lambda p: text.name_tokens(text.person_name_key(p))),
    )


def variant_match_of_keys(owner_name: str) -> Column:
    """Some piece and the owner both have two or more key tokens, equal last
    tokens, and equal first tokens or a first initial standing for the
    other's first token.  NULL owner or no pieces gives false.  Reads the
    columns added by :func:`with_name_keys`."""
    owner_tokens = F.col("_owner_tokens")
    found = F.exists(F.col("_piece_tokens"), lambda t: _is_variant(owner_tokens, t))
    return F.coalesce(found & F.col(owner_name).isNotNull(), F.lit(False))


def match_name_variants(current_profiles: DataFrame, current_papers: DataFrame) -> DataFrame:
    """Per current paper with a current profile: does an author piece name a
    variant of the owner?"""
    papers = papers_with_owner(current_profiles, current_papers).withColumn(
        "pieces", author_pieces("bib.author")
    )
    keyed = with_name_keys(papers, "owner_name", "pieces")
    return keyed.select("scholar_id", "pub_id", variant_match_of_keys("owner_name").alias("variant_match"))


# ---------------------------------------------------------------------------
# Name vectors: character trigrams


def name_vectors(keys: DataFrame) -> DataFrame:
    """The table of name vectors: one row for each distinct ``name_key`` with
    its character-trigram ``vector``.  It is written, so that every comparison
    reads the same vectors."""
    return materialize(keys.distinct().select("name_key", udfs.trigram_vector("name_key").alias("vector")), "name-vectors")


EMBEDDING_THRESHOLD = 0.75


def match_names_by_embedding(
    current_profiles: DataFrame,
    current_papers: DataFrame,
    threshold: float = EMBEDDING_THRESHOLD,
) -> DataFrame:
    """Alternative matcher: cosine similarity of character-trigram vectors of
    the owner's and each author's name key (titles, punctuation and case
    removed).  Per paper: the best similarity, the closest author and the
    flag ``best_similarity >= threshold``."""
    owner = F.coalesce(text.person_name_key(F.col("owner_name")), F.lit("")).alias("owner_key")
    papers = materialize(
        papers_with_owner(current_profiles, current_papers).select(
            "scholar_id", "pub_id", owner, author_pieces("bib.author").alias("pieces")
        ),
        "embedding-papers",
    )
    authors = papers.select("pub_id", "owner_key", F.posexplode("pieces").alias("pos", "piece")).withColumn(
        "piece_key", F.coalesce(text.person_name_key(F.col("piece")), F.lit(""))
    )
    authors = materialize(authors, "embedding-authors")
    # Each pair of names is compared once, however many papers have it.
    pairs = materialize(authors.select("owner_key", "piece_key").distinct(), "embedding-pairs")
    names = pairs.select(F.explode(F.array("owner_key", "piece_key")).alias("name_key"))
    vectors = name_vectors(names)
    sides = [vectors.select(F.col("name_key").alias(key), F.col("vector").alias(side)) for key, side in (("owner_key", "a"), ("piece_key", "b"))]
    similar = (
        pairs.join(sides[0], "owner_key")
        .join(sides[1], "piece_key")
        .select("owner_key", "piece_key", "a", "b")
        .mapInArrow(udfs.vector_cosines, "owner_key string, piece_key string, similarity double")
    )
    closest = F.struct("similarity", -F.col("pos"))
    best = (
        authors.join(materialize(similar, "embedding-similarities"), ["owner_key", "piece_key"])
        .groupBy("pub_id")
        .agg(F.max("similarity").alias("best_similarity"), F.max_by("piece", closest).alias("closest_author"))
    )
    score = F.coalesce("best_similarity", F.lit(0.0))
    return papers.join(best, "pub_id", "left").select(
        "scholar_id",
        "pub_id",
        score.alias("best_similarity"),
        "closest_author",
        (score >= F.lit(threshold)).alias("embedding_match"),
    )


# ---------------------------------------------------------------------------
# Fuller author lists from the second bibliographic source


def enrich_author_lists(current_papers: DataFrame, biblio_records: DataFrame) -> DataFrame:
    """Attach the fullest matching record of the second source to each paper.

    Records are reduced to one per (title key, year) -- most authors, ties to
    the smallest record_id -- before the join, so the join is one-to-one on
    the paper side and no hot title multiplies rows."""
    best = biblio_records.select(
        text.title_key(F.col("title")).alias("tk"),
        F.col("year").alias("yk"),
        "record_id",
        "authors",
    ).groupBy("tk", "yk").agg(
        F.max_by(
            F.struct("record_id", "authors"),
            F.struct(F.size("authors"), -F.col("record_id")),
        ).alias("rec")
    )
    papers = current_papers.select(
        "scholar_id",
        "pub_id",
        author_pieces("bib.author").alias("pieces"),
        text.title_key(F.col("bib.title")).alias("tk"),
        text.digits_int("bib.year").alias("yk"),
    )
    joined = papers.join(best, ["tk", "yk"], "left")
    n_rec = F.size("rec.authors")
    longer = F.col("rec").isNotNull() & (n_rec > F.size("pieces"))
    return joined.select(
        "scholar_id",
        "pub_id",
        F.col("rec.record_id").alias("record_id"),
        F.when(F.col("rec").isNotNull(), n_rec).cast("int").alias("n_record_authors"),
        F.when(longer, F.col("rec.authors")).otherwise(F.col("pieces")).alias("pieces"),
    ).withColumn("authors", text.join_authors("pieces"))
