"""Tests for excluding documents by id."""

import pytest

from tests.support import assert_rows_equal, shuffles_at_most
from tillmark.llm.corpus import MAX_BLOOM_FILTER_WORDS, exclude_documents
from tillmark.session import session_setting


@pytest.mark.parametrize(
    "max_filter_words",
    [MAX_BLOOM_FILTER_WORDS, 8, 1],
    ids=["roomy", "crowded", "saturated"],
)
def test_removes_exactly_the_excluded_ids(spark, max_filter_words):
    rows = [(doc_id, "w", "b", "u") for doc_id in (*range(-300, 300), 1, 3, None)]
    docs = spark.createDataFrame(
        rows, "doc_id int, word string, bits string, unwanted_id string"
    )
    excluded_df = spark.createDataFrame(
        [(doc_id,) for doc_id in (*range(-300, 330, 3), 3, None)], "doc_id long"
    )
    result_df = exclude_documents(docs, excluded_df, max_filter_words)
    assert result_df.dtypes == docs.dtypes
    assert_rows_equal(result_df, [row for row in rows if row[0] is None or row[0] % 3])


def test_empty_exclusion_list_keeps_all_documents(spark):
    docs = spark.range(10).toDF("doc_id")
    assert exclude_documents(docs, spark.range(0).toDF("doc_id")).count() == 10


def test_most_retained_documents_are_not_shuffled(spark):
    docs = spark.range(20_000).toDF("doc_id")
    excluded_df = spark.range(0, 20_000, 50).toDF("doc_id")
    with session_setting(
        spark, "spark.sql.autoBroadcastJoinThreshold", "-1"
    ), shuffles_at_most(spark, 2_000):
        assert len(exclude_documents(docs, excluded_df).collect()) == 19_600
