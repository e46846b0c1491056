"""Test token store round trips and the properties of its minimal perfect hash."""

import zlib

import numpy as np
import pytest

from tests.llm.support import create_documents_df, read_texts_by_id
from tests.support import assert_rows_equal
from tillmark.llm.corpus import read_documents
from tillmark.llm.files import to_arrow_uri
from tillmark.llm.jobs import stored_token_ids
from tillmark.llm.perfect_hash import PerfectHash
from tillmark.llm.token_store import TokenStore, write_token_store
from tillmark.llm.tokens import Vocabulary


def expected_index_entries(texts, tokenize):
    offset = 0
    for doc_id, text in sorted(texts.items()):
        token_ids = np.array([*tokenize(text), 2], "<u4")
        yield doc_id, offset, len(token_ids), zlib.crc32(token_ids)
        offset += len(token_ids)


@pytest.mark.parametrize("count", [0, 1, 2, 63, 50_000])
def test_hash_is_perfect_minimal_and_compact(count):
    keys = (np.arange(count) * 2**40 - 5).view(np.uint64)
    serialized = PerfectHash.build(keys).to_bytes()
    assert sorted(PerfectHash.from_bytes(serialized + b"rest").slots(keys)) == list(
        range(count)
    )
    assert 8 * len(serialized) <= 4 * count + 1024


def test_documents_round_trip_at_expected_offsets(spark, sample_dir, plain_ids):
    assert_rows_equal(
        stored_token_ids(spark, sample_dir),
        expected_index_entries(read_texts_by_id(sample_dir), plain_ids),
    )


def test_sharded_store_with_partitioned_index_holds_raw_ids_in_key_order(
    spark, odd_corpus, plain_ids, tmp_path
):
    texts = read_texts_by_id(odd_corpus)
    docs = read_documents(spark, odd_corpus)
    store_dir = tmp_path / "a store"
    write_token_store(
        docs, Vocabulary.load(2), str(store_dir), shard_bytes=60_000, keys_per_part=25
    )
    store = TokenStore.open(store_dir.as_uri())

    shards = sorted(store_dir.glob("*.ids"))
    raw_ids = np.concatenate([np.fromfile(shard, "<u2") for shard in shards]).tolist()
    assert len(shards) > 3 and raw_ids == [
        token for key in sorted(texts) for token in (*plain_ids(texts[key]), 2)
    ]
    assert all(
        store.get(doc_id).tolist() == [*plain_ids(text), 2]
        for doc_id, text in texts.items()
    )
    assert all(store.get(missing_id) is None for missing_id in range(1000, 1500))
    keys = docs.select("doc_id").union(
        spark.createDataFrame([(None,), (1000,)], "doc_id long")
    )
    assert_rows_equal(
        store.fetch(keys).selectExpr("doc_id", "start", "n_tokens", "crc32(ids)"),
        expected_index_entries(texts, plain_ids),
    )


def test_preserves_ids_above_uint16_and_rejects_existing_store(spark, tmp_path):
    docs = create_documents_df(spark, [None])
    vocabulary = Vocabulary.load(70_000)
    assert write_token_store(docs, vocabulary, str(tmp_path)).get(0).tolist() == [
        70_000
    ]
    with pytest.raises(FileExistsError):
        write_token_store(docs, vocabulary, str(tmp_path))


def test_manifest_lists_shards_actually_written(spark, tmp_path, monkeypatch):
    docs = create_documents_df(spark, ["a", "b c", "d e f"])
    original_repartition = type(docs).repartitionByRange
    monkeypatch.setattr(
        type(docs),
        "repartitionByRange",
        lambda df, _, key: original_repartition(df, 3, key),
    )
    store = write_token_store(docs, Vocabulary.load(2), str(tmp_path))
    assert store.shard_tokens == [2, 3, 4]
    assert_rows_equal(
        store.fetch(docs).select("doc_id", "start"), [(0, 0), (1, 2), (2, 5)]
    )


def test_upsampled_documents_are_stored_once_with_copy_count(spark, tmp_path):
    docs = create_documents_df(spark, ["a", "b c"])
    store = write_token_store(
        docs.union(docs.filter("doc_id = 1")), Vocabulary.load(2), str(tmp_path)
    )
    assert store.shard_tokens == [5]
    assert_rows_equal(store.fetch(docs).select("doc_id", "copies"), [(0, 1), (1, 2)])


def test_converts_hadoop_uri_schemes_for_arrow():
    assert [to_arrow_uri(f"{scheme}://bucket/a") for scheme in ("s3a", "hdfs")] == [
        "s3://bucket/a",
        "hdfs://bucket/a",
    ]
