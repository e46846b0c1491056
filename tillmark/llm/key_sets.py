"""Counting and filtering of large sets of 64-bit keys without creating a Spark row per key."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillmark.functions.columns import aliased_columns
from tillmark.llm.arrays import (
    ColumnArrays,
    to_binary_array,
    to_bytes_and_offsets,
    map_batches,
    splitmix64,
)
from tillmark.llm.corpus import MAX_BLOOM_FILTER_WORDS

_KEYS_PER_BUCKET = 250_000
_KEYS_PER_WORD = 2
_BIT_SHIFTS = (0, 6, 12)
_WORD_SHIFT = 18


@dataclass(frozen=True)
class BloomFilter:
    """A size-capped Bloom filter over hashes. It has no false negatives; false positives increase as it fills."""

    words: np.ndarray

    @classmethod
    def of(cls, df: DataFrame) -> BloomFilter:
        """Build a filter from the values in the ``key`` column."""
        words = np.zeros(
            min(
                1 << (df.count() // _KEYS_PER_WORD).bit_length(), MAX_BLOOM_FILTER_WORDS
            ),
            np.int64,
        )
        bits = " | ".join(
            f"shiftleft(1L, int(shiftright(key, {shift}) & 63))"
            for shift in _BIT_SHIFTS
        )
        key_masks = df.selectExpr(
            f"shiftright(key, {_WORD_SHIFT}) & {len(words) - 1} AS word",
            f"{bits} AS bits",
        )
        word_masks = (
            key_masks.repartition("word")
            .groupBy("word")
            .agg(*aliased_columns(bits="bit_or(bits)"))
            .toArrow()
        )
        words[word_masks["word"].to_numpy()] = word_masks["bits"].to_numpy()
        return cls(words)

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        bits = reduce(
            np.bitwise_or, (1 << ((keys >> shift) & 63) for shift in _BIT_SHIFTS)
        )
        return self.words[(keys >> _WORD_SHIFT) & (len(self.words) - 1)] & bits == bits


def pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine each ordered pair of hashes into a single hash."""
    return splitmix64(first).view(np.int64) + second


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order and the sorted hashes, several times faster than ``argsort`` and ``sort``.

    Each hash's low bits are replaced with its index, so a plain sort gives a nearly correct order.
    A second sort fixes the rare hashes that are left out of order.
    """
    index_bits = len(hashes).bit_length()
    order = np.sort(hashes >> index_bits << index_bits | np.arange(len(hashes))) & (
        (1 << index_bits) - 1
    )
    sorted_hashes = hashes[order]
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        correction = sorted_hashes.argsort(kind="stable")
        return order[correction], sorted_hashes[correction]
    return order, sorted_hashes


def find_frequent_keys(
    df: DataFrame,
    extract: Callable[[Iterator[pa.RecordBatch]], Iterable[np.ndarray]],
    hash_cols: Sequence[str],
    min_count: int,
    expected_tuples: int,
) -> DataFrame:
    """Return the ``key``, ``hash_cols`` and exact ``count`` of each hash tuple occurring at least ``min_count`` times.

    ``extract`` yields matrices with one column per entry in ``hash_cols``, about ``expected_tuples`` rows in total.
    The key combines a tuple's hashes with ``pair_keys``. Tuples are pre-aggregated map-side to avoid hot keys, then
    packed into binary values by key range for the shuffle.
    """
    num_buckets = expected_tuples // _KEYS_PER_BUCKET + 1
    output_cols = ["key", *hash_cols, "count"]

    def pack_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[ColumnArrays]:
        for tuples in filter(len, extract(batches)):
            keys, tuple_counts = _sum_counts_by_key(
                tuples, np.ones(len(tuples), np.int64)
            )
            bucket_ids = ((keys >> 32) * num_buckets) >> 32
            starts = _run_start_indices(bucket_ids)
            yield bucket_ids[starts], to_binary_array(
                tuple_counts.ravel(), np.r_[starts, len(keys)] * tuple_counts.shape[1]
            )

    def merge_counts(bucket: pa.Table) -> pa.Table:
        packed = np.concatenate(
            [to_bytes_and_offsets(chunk)[0] for chunk in bucket["packed"].chunks]
        )
        tuple_counts = packed.view(np.int64).reshape(-1, len(hash_cols) + 1)
        keys, tuple_counts = _sum_counts_by_key(
            tuple_counts[:, :-1], tuple_counts[:, -1]
        )
        is_frequent = tuple_counts[:, -1] >= min_count
        return pa.table(
            [keys[is_frequent], *tuple_counts[is_frequent].T], names=output_cols
        )

    grouped = map_batches(
        df, pack_partial_counts, "bucket long, packed binary"
    ).groupBy("bucket")
    return grouped.applyInArrow(
        merge_counts, ", ".join(f"{name} long" for name in output_cols)
    )


def _sum_counts_by_key(
    tuples: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and a matrix with each key's tuple followed by its total count."""
    order, keys = sort_hashes(reduce(pair_keys, tuples.T))
    starts = _run_start_indices(keys)
    return keys[starts], np.column_stack(
        [tuples.take(order[starts], axis=0), np.add.reduceat(counts[order], starts)]
    )


def _run_start_indices(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.r_[True, values[1:] != values[:-1]])
