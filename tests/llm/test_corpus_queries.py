"""Every corpus query over a small table set, and the pipeline's stages."""

import os

import pytest

from pubsentry.llm import queries
from pubsentry.sources.tables import read_table

PER_PAGE = ["extract_articles", "archive_pages"]
PER_DOCUMENT = [
    "drop_passages", "encode_corpus", "judge_quality", "drop_substrings", "shard_documents",
    "decontaminate", "group_near_copies", "drop_common_lines", "group_overlapping",
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", PER_PAGE + PER_DOCUMENT)
def test_one_row_for_every_row_of_the_table(spark, name, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    if not os.path.isdir(path):
        pytest.skip("table set not there")
    table = "pages" if name in PER_PAGE else "documents"
    assert getattr(queries, name)(spark, path).count() == read_table(spark, path, table).count()
