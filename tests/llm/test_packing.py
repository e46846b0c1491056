"""Tests for sequence packing: lossless round trip of token ids, contiguous offsets and packing efficiency."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np

from tests.llm.support import create_documents_df, read_texts_by_id
from tests.support import assert_rows_equal
from tillmark.llm import packing as packing_module
from tillmark.llm.jobs import packed_pieces
from tillmark.llm.packing import (
    PackingConfig,
    assemble_sequences,
    best_fit_decreasing,
    pack_documents,
)
from tillmark.llm.tokens import Vocabulary


def get_sequence_lengths(pieces, capacity):
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    assert max(lengths.values()) <= capacity
    return list(lengths.values())


def reference_best_fit_bin_count(sizes, capacity):
    """Return the number of bins used by a brute-force, single-machine best-fit decreasing packing."""
    free_space = []
    for size in sorted(sizes, reverse=True):
        best_fit = min((space for space in free_space if space >= size), default=None)
        if best_fit is None:
            free_space.append(capacity - size)
        else:
            free_space[free_space.index(best_fit)] -= size
    return len(free_space)


def test_packs_each_token_once_with_no_more_sequences_than_reference(
    spark, corpus_dir, plain_ids
):
    expected = []
    for doc_id, text in read_texts_by_id(corpus_dir).items():
        token_ids = np.array([*plain_ids(text), 0], "<u4")
        starts = sorted({0, *range(len(token_ids) % 2048, len(token_ids), 2048)})
        for piece_index, piece_tokens in enumerate(np.split(token_ids, starts[1:])):
            expected.append(
                (
                    doc_id,
                    piece_index,
                    starts[piece_index],
                    len(piece_tokens),
                    zlib.crc32(piece_tokens),
                )
            )
    result_df = packed_pieces(spark, corpus_dir)

    assert_rows_equal(result_df.drop("sequence_id", "offset"), expected)
    assert len(
        get_sequence_lengths(result_df.collect(), 2048)
    ) <= reference_best_fit_bin_count([piece[3] for piece in expected], 2048)


def test_best_fit_selects_bin_with_least_free_space():
    bin_ids, offsets, bin_loads = best_fit_decreasing(np.array([3, 6, 7, 4, 1]), 10)
    assert (bin_ids.tolist(), offsets.tolist(), bin_loads.tolist()) == (
        [2, 1, 2, 1, 4],
        [7, 0, 0, 6, 0],
        [10, 10, 10, 10, 1],
    )


def test_tree_merge_combines_underfilled_bins_across_partitions(spark, plain_ids):
    rng = random.Random(0)
    texts = [" a" * rng.randrange(12) for _ in range(40)]
    docs = create_documents_df(spark, texts).repartition(16)
    pieces_df = pack_documents(
        docs, Vocabulary.load(0), PackingConfig(capacity=64, bins_per_task=8, fan_in=4)
    )
    rows = pieces_df.collect()

    lengths = get_sequence_lengths(rows, 64)
    assert (
        len(lengths) <= sum(lengths) // 64 + 2
        and sum(length <= 32 for length in lengths) <= 1
    )
    for sequence in assemble_sequences(pieces_df).collect():
        expected = [
            token
            for doc_id in sequence.doc_ids
            for token in (*plain_ids(texts[doc_id]), 0)
        ]
        assert np.frombuffer(sequence.ids, "<u4").tolist() == expected
    assert sorted(row.doc_id for row in rows) == list(range(40))


def test_packs_all_duplicate_rows_when_each_needs_its_own_sequence(spark):
    docs = spark.createDataFrame(
        [(1, " a" * 5)] * 20 + [(None, " a" * 5)], "doc_id long, text string"
    ).coalesce(2)
    rows = pack_documents(
        docs, Vocabulary.load(0), PackingConfig(capacity=10, bins_per_task=4)
    ).collect()
    assert Counter(row.doc_id for row in rows) == {1: 20, None: 1}
    assert get_sequence_lengths(rows, 10) == [6] * 21


def test_task_packs_large_texts_in_multiple_passes(spark):
    word_counts = [1_100_000, 700, 1_100_500, 300]
    docs = create_documents_df(
        spark, [" a" * count for count in word_counts], partitions=1
    )
    rows = (
        pack_documents(docs, Vocabulary.load(0), PackingConfig(tokens_per_round=1000))
        .drop("ids")
        .collect()
    )
    assert [
        sum(row.length for row in rows if row.doc_id == doc_id) for doc_id in range(4)
    ] == [n + 1 for n in word_counts]
    assert len(get_sequence_lengths(rows, 2048)) <= (sum(word_counts) + 4) // 2048 + 2


def test_input_batch_size_is_bounded(spark, monkeypatch):
    original_map_batches = packing_module.map_batches

    def check_batch_size(batch):
        if batch.nbytes > 4 << 20:
            raise MemoryError(f"A batch of {batch.nbytes} bytes")
        return batch

    def map_batches_with_size_check(df, transform, schema):
        return original_map_batches(
            df, lambda batches: transform(map(check_batch_size, batches)), schema
        )

    monkeypatch.setattr(packing_module, "map_batches", map_batches_with_size_check)
    docs = spark.range(0, 800, numPartitions=1).selectExpr(
        "id AS doc_id", "repeat('word ', 2000) AS text"
    )
    assert pack_documents(docs, Vocabulary.load(0)).filter("piece = 0").count() == 800
