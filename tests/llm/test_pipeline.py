import os

import pytest
from documents import ODD, frame
from pyspark.sql import functions as F

import corpus_pipeline
from pubsentry.sources.tables import read_table


def test_stages_pass_on_documents_and_drop_what_they_should(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = read_table(spark, folder, "documents")
    before = docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        assert 0 < kept.count() <= before
    last = corpus_pipeline.run(spark, folder)
    assert {"doc_id", "n_tokens", "token_ids"} <= set(last.columns)
    assert 0.3 * before < last.count() < before


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_a_callers_columns_come_out_unchanged(spark, name):
    """Columns named like an operator's own, odd texts, repeated rows, no rows."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    stage = dict(corpus_pipeline.STAGES)[name]
    given = read_table(spark, folder, "documents").limit(60)
    odd = frame(spark, [(-1 - i, t) for i, t in enumerate([*ODD, ODD[-1]])] + [(-100, "one two"), (-100, "one two")])
    docs = given.select(odd.columns).union(odd)
    mark = lambda c: F.concat(F.lit(c), F.col("doc_id").cast("string"))
    names = ["n_words", "kept", "items", "row", "a.b"]
    docs = docs.select("*", *[mark(c).alias(c) for c in names])
    out = stage(spark, docs, folder)
    assert out.columns == docs.columns
    rows = out.collect()
    assert rows
    for r in rows:
        assert [r[c] for c in names] == [f"{c}{r.doc_id}" for c in names]
        assert (r.lang, r.source) != (None, None)
    assert stage(spark, docs.limit(0), folder).count() == 0
