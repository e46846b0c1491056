"""Test embedding similarity links and connected components against a brute-force all-pairs comparison."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tests.llm.support import assert_matches_corpus_sql
from tests.support import assert_rows_equal, stages_run
from tillmark.llm.embedding_dedup import IndexConfig, find_embedding_duplicates
from tillmark.llm.jobs import embedding_components
from tillmark.llm.sql import EMBEDDING_COMPONENTS


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_embeddings_table(vectors):
    return pa.table(
        {
            "vec_id": range(len(vectors)),
            "embedding": pa.array(vectors, pa.list_(pa.float32())),
        }
    )


def test_components_match_sql_for_edge_cases_duplicates_and_chains(spark, tmp_path):
    rng = np.random.default_rng(0)
    chain = [
        [math.cos(0.3 * step), math.sin(0.3 * step), 0] for step in rng.permutation(12)
    ]
    cluster = (np.ones(20) + rng.normal(scale=0.24, size=(80, 20))).tolist()
    invalid_vectors = [
        None,
        [],
        [0, -0.0, 0],
        [1, None, 0],
        [1, math.nan, 0],
        [math.inf, 0, 0],
    ]
    edge_cases = [*invalid_vectors, [3e38, 0, 0], [1e-40, 0, 0], [1]] * 2
    table = make_embeddings_table(chain + cluster + edge_cases + [cluster[3]] * 50)
    pq.write_table(
        table.append_column("node", pa.nulls(len(table), pa.int32())),
        tmp_path / "embeddings.parquet",
    )
    input_dir = str(tmp_path)
    assert_matches_corpus_sql(
        embedding_components(spark, input_dir),
        input_dir,
        "embeddings",
        EMBEDDING_COMPONENTS,
    )


def test_recall_near_threshold_with_tiled_inverted_lists(spark, many_tasks):
    rng = np.random.default_rng(0)
    originals = l2_normalize(rng.normal(size=(1500, 64)))
    cluster = originals[0] + rng.normal(scale=0.01, size=(150, 64))
    vectors = np.vstack(
        [originals, originals + rng.normal(scale=0.04, size=(1500, 64)), cluster]
    ).astype(np.float32)
    df = spark.createDataFrame(make_embeddings_table(list(vectors)))
    result_df = find_embedding_duplicates(
        df, 0.95, IndexConfig(sample_size=1000, block_size=100)
    )
    actual = np.array([row.n_links for row in sorted(result_df.collect())])

    normalized = l2_normalize(vectors.astype(np.float64))
    expected = (normalized @ normalized.T >= 0.95).sum(axis=1) - 1
    assert (actual <= expected).all() and (actual[3000:] == expected[3000:]).all()
    assert (
        500 < expected[1:1500].sum() < 1300
        and actual[1:1500].sum() >= 0.99 * expected[1:1500].sum()
    )


def test_handles_empty_input_and_duplicate_rows(spark):
    df = spark.createDataFrame(
        [(1, [1.0]), (1, [1.0]), (None, [1.0])], "vec_id long, embedding array<double>"
    )
    assert_rows_equal(find_embedding_duplicates(df), [(1, 0, 1, True)])
    assert_rows_equal(find_embedding_duplicates(df.limit(0)), [])


def test_recall_for_unsampled_vectors_with_small_training_sample(spark):
    rng = np.random.default_rng(0)
    originals = l2_normalize(rng.normal(size=(8000, 64)))
    directions = rng.normal(size=(8000, 64))
    orthogonal = l2_normalize(
        directions - originals * (originals * directions).sum(axis=1, keepdims=True)
    )
    vectors = np.vstack(
        [originals, 0.9501 * originals + math.sqrt(1 - 0.9501**2) * orthogonal]
    ).astype(np.float32)
    result_df = find_embedding_duplicates(
        spark.createDataFrame(make_embeddings_table(list(vectors))),
        0.95,
        IndexConfig(sample_size=400),
    )
    actual = np.array([row.n_links for row in sorted(result_df.collect())])

    normalized = l2_normalize(vectors.astype(np.float64))
    expected = np.concatenate(
        [
            (chunk @ normalized.T >= 0.95).sum(axis=1) - 1
            for chunk in np.array_split(normalized, 16)
        ]
    )
    assert (actual <= expected).all() and expected.sum() == len(vectors)
    assert int(actual.sum()) / len(vectors) >= 0.997


def test_multi_pass_matches_single_pass_and_threshold_is_inclusive(spark):
    random_vectors = np.random.default_rng(0).normal(size=(300, 16)).tolist()
    df = spark.createDataFrame(
        make_embeddings_table([[1, 0, 0, 0], [1, 1, 1, 1], *random_vectors])
    )
    single_pass_rows = sorted(find_embedding_duplicates(df, 0.5).collect())
    assert single_pass_rows[:2] == [(0, 1, 0, True), (1, 1, 0, False)]
    assert_rows_equal(
        find_embedding_duplicates(df, 0.5, IndexConfig(wave_visits=1)), single_pass_rows
    )


def test_empty_blocks_do_not_double_count_links(spark):
    cluster = np.ones(8) + np.random.default_rng(0).normal(scale=0.01, size=(12, 8))
    result_df = find_embedding_duplicates(
        spark.createDataFrame(make_embeddings_table(cluster.tolist())),
        0.95,
        IndexConfig(block_size=1),
    )
    assert_rows_equal(result_df, [(vec_id, 11, 0, vec_id == 0) for vec_id in range(12)])


def test_vectors_are_shuffled_to_probed_lists_only_once(spark, no_broadcasts):
    df = spark.createDataFrame(
        make_embeddings_table(np.random.default_rng(0).normal(size=(2000, 64)).tolist())
    )
    with stages_run(spark) as stages:
        assert find_embedding_duplicates(df).filter("n_links > 0").isEmpty()
    assert (
        len(
            {
                stage.stageId()
                for stage in stages
                if stage.shuffleWriteRecords() > 2 * 2000
            }
        )
        == 1
    )
