"""A learned foreign-paper score from committee verdicts.

Features per current paper (owner = the current profile's name):

* best token-set score of the paper's author pieces against the owner;
* whether some piece is an initial-and-surname variant of the owner;
* best character-trigram similarity of a piece to the owner;
* number of author pieces (log scale) and citations (log scale);
* whether the second bibliographic source has a record of the paper, and
  the best token-set score of the owner against that record's authors.

Labels are the latest ``own`` / ``foreign`` verdict per paper.  A logistic
regression (Spark ML, trained on the executors) scores every paper that no
reviewer has labelled.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from . import authorship, current
from .reviews import latest_reviews

FEATURES = (
    "author_score",
    "variant",
    "trigram",
    "log_authors",
    "log_citations",
    "has_record",
    "record_score",
)


def paper_features(profiles: DataFrame, publications: DataFrame, biblio_records: DataFrame) -> DataFrame:
    """(scholar_id, pub_id, features...) for every current paper with a
    current profile."""
    prof = current.current_profiles(profiles, ("scholar_id", "name"))
    papers = current.current_papers(
        publications,
        ("scholar_id", "pub_id", "bib", "num_citations"),
        bib_fields=("title", "author", "year"),
    )
    # Three steps read the papers; they are merged once.
    papers = materialize(papers, "classifier-papers")
    enriched = authorship.enrich_author_lists(papers, biblio_records).select(
        "pub_id", "record_id", F.col("pieces").alias("record_pieces")
    )
    rows = (
        authorship.papers_with_owner(prof, papers)
        .join(enriched, "pub_id", "left")
        .withColumn("pieces", authorship.author_pieces("bib.author"))
    )
    owner = F.coalesce(F.col("owner_name"), F.lit(""))
    similar = authorship.match_names_by_embedding(prof, papers).select("pub_id", "best_similarity")
    rows = authorship.with_name_keys(rows, "owner_name", "pieces").join(similar, "pub_id", "left")
    # The authors are scored again only where a record lists others.
    has_record = F.col("record_id").isNotNull()
    others = F.when(has_record & (F.col("record_pieces") != F.col("pieces")), F.col("record_pieces"))
    rows = rows.withColumn("_best", authorship.best_of(authorship.score_authors(owner, F.col("pieces"))))
    rows = rows.withColumn("_others", F.coalesce(others, F.array().cast("array<string>")))
    rec_best = authorship.best_of(authorship.score_authors(owner, F.col("_others")))
    record_score = F.when(others.isNotNull(), rec_best).when(has_record, F.col("_best")).otherwise(0.0)
    return rows.select(
        "scholar_id",
        "pub_id",
        (F.col("_best") / 100.0).alias("author_score"),
        authorship.variant_match_of_keys("owner_name").cast("double").alias("variant"),
        F.col("best_similarity").alias("trigram"),
        F.log1p(F.size("pieces").cast("double")).alias("log_authors"),
        F.log1p(F.coalesce(F.col("num_citations"), F.lit(0)).cast("double")).alias("log_citations"),
        has_record.cast("double").alias("has_record"),
        (record_score / 100.0).alias("record_score"),
    )


def labelled(features: DataFrame, reviews: DataFrame) -> DataFrame:
    """Features with label 1.0 for ``foreign`` and 0.0 for ``own``."""
    labels = latest_reviews(reviews).where(F.col("verdict").isin("own", "foreign")).select(
        "scholar_id", "pub_id", (F.col("verdict") == "foreign").cast("double").alias("label")
    )
    return features.join(labels, ["scholar_id", "pub_id"], "inner")


def fit(train: DataFrame, reg: float = 0.01):
    """Fit the logistic regression on labelled feature rows; returns
    (assembler, model)."""
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=50).fit(
        assembler.transform(train)
    )
    return assembler, model


def predict(assembler, model, rows: DataFrame) -> DataFrame:
    """Foreign-paper probability and predicted flag for feature rows."""
    scored = model.transform(assembler.transform(rows))
    return scored.select(
        "scholar_id",
        "pub_id",
        vector_to_array("probability")[1].alias("p_foreign"),
        (F.col("prediction") == 1.0).alias("predicted_foreign"),
    )


def score_unreviewed(
    profiles: DataFrame, publications: DataFrame, biblio_records: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Train on every labelled paper and score the papers never reviewed.

    The feature table feeds both training and scoring, so it is written once
    to the checkpoint folder (the UDF scores are not computed twice)."""
    feats = materialize(paper_features(profiles, publications, biblio_records), "classifier-features")
    train = labelled(feats, reviews)
    assembler, model = fit(train)
    reviewed = reviews.select("scholar_id", "pub_id").distinct()
    return predict(assembler, model, feats.join(reviewed, ["scholar_id", "pub_id"], "left_anti"))
