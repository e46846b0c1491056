"""Test block-based exact deduplication against grouping by the full text."""

from collections import Counter
from itertools import product

from pyspark.sql import functions as F

from tests.llm.support import assert_matches_corpus_sql, create_documents_df
from tests.support import assert_rows_equal
from tillmark.llm.exact_dedup import find_exact_duplicates
from tillmark.llm.jobs import exact_duplicate_groups
from tillmark.llm.sql import EXACT_DUPLICATE_GROUPS
from tillmark.session import session_setting


def test_groups_match_sql(spark, corpus_dir):
    result_df = exact_duplicate_groups(spark, corpus_dir)
    assert_matches_corpus_sql(
        result_df, corpus_dir, "documents", EXACT_DUPLICATE_GROUPS
    )


def test_groups_are_exact_across_partitions_and_batches_despite_hash_collisions(
    spark, many_tasks, monkeypatch
):
    monkeypatch.setattr(F, "xxhash64", lambda *columns: F.hash(*columns) % 2)
    texts = [
        "".join(letters)
        for length in range(6)
        for letters in product("aé", repeat=length)
    ] * 2 + ["aaaa"] * 70
    with session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "7"):
        result_df = find_exact_duplicates(
            create_documents_df(spark, texts), block_bytes=3
        )
    group_sizes = Counter(texts)
    assert_rows_equal(
        result_df,
        [
            (i, texts.index(text), group_sizes[text], i == texts.index(text))
            for i, text in enumerate(texts)
        ],
    )
