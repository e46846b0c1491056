"""Bulk lookup of 64-bit keys in a table of any size, without creating a Spark row per key.

The table is sharded by key range. Each block of work sends a shard its distinct keys in that range as one binary
value, which avoids hot keys, and receives the values of the keys that exist.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.llm.arrays import ColumnArrays, map_batches
from tillmark.llm.key_sets import sort_hashes
from tillmark.workspace import materialize

LOOKUP_REQUEST_SCHEMA = "bucket int, block long, keys binary"

_LOOKUP_RESPONSE_SCHEMA = "bucket int, block long, found binary, values binary"
_KEYS_PER_BUCKET = 500_000
_KEYS_PER_ROW = 512


@dataclass(frozen=True)
class ShardedLookupTable:
    """A key-value table sharded by key range into ``buckets`` buckets.

    ``shards`` holds each bucket's sorted ``keys`` and their ``values`` in rows with negative ``block`` ids,
    so they sort ahead of the lookup requests.
    """

    shards: DataFrame
    buckets: int

    @classmethod
    def of(cls, df: DataFrame) -> ShardedLookupTable:
        """Build a table of the summed ``value`` per ``key``. Keys must be hashes."""
        shuffle_partitions = int(
            df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        num_buckets = max(df.count() // _KEYS_PER_BUCKET + 1, shuffle_partitions)

        def pack_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnArrays]:
            if shard := list(batches):
                keys, values = (
                    column.to_numpy() for column in pa.Table.from_batches(shard)
                )
                order, sorted_keys = sort_hashes(keys)
                starts = np.flatnonzero(_first_occurrence_mask(sorted_keys))
                unique_keys = sorted_keys[starts]
                sums = np.add.reduceat(values[order], starts)
                offsets = range(0, len(unique_keys) + _KEYS_PER_ROW, _KEYS_PER_ROW)
                packed = [
                    _serialize_chunks(column, offsets) for column in (unique_keys, sums)
                ]
                yield _assign_buckets(
                    unique_keys[offsets[:-1]], num_buckets
                ), np.arange(1 - len(offsets), 0), *packed

        bucket = F.expr(
            f"int(shiftright((shiftright(key, 32) + {1 << 31}) * {num_buckets:d}, 32))"
        )
        partitioned = df.select("key", "value").repartitionById(num_buckets, bucket)
        return cls(
            materialize(
                map_batches(
                    partitioned, pack_shard, f"{LOOKUP_REQUEST_SCHEMA}, values binary"
                )
            ),
            num_buckets,
        )

    def answer(self, requests: DataFrame) -> DataFrame:
        """Return one response per request from ``build_lookup_requests``, to decode with ``values_from_responses``.

        Each task holds one shard in memory and streams its requests.
        """
        combined = self.shards.unionByName(
            requests, allowMissingColumns=True
        ).repartitionById(self.buckets, "bucket")
        return map_batches(
            combined.sortWithinPartitions("block"),
            _serve_lookup_requests,
            _LOOKUP_RESPONSE_SCHEMA,
        )


def build_lookup_requests(
    block_id: int, keys: np.ndarray, num_buckets: int
) -> pa.Table:
    """Build a block's per-shard lookup requests. ``block_id`` must be non-negative and ``keys`` non-empty."""
    sorted_keys = np.sort(keys)
    unique_keys = sorted_keys[_first_occurrence_mask(sorted_keys)]
    bucket_ids = _assign_buckets(unique_keys, num_buckets)
    starts = np.flatnonzero(_first_occurrence_mask(bucket_ids))
    packed = _serialize_chunks(unique_keys, [*starts, len(unique_keys)])
    return pa.table(
        {
            "bucket": bucket_ids[starts],
            "block": np.full(len(starts), block_id),
            "keys": packed,
        }
    )


def values_from_responses(keys: np.ndarray, responses: pa.Table) -> np.ndarray:
    """Return the value of each key that a block requested, given all its ``responses``. Missing keys get 0."""
    responses, (order, sorted_keys) = responses.sort_by("bucket"), sort_hashes(keys)
    found = np.frombuffer(b"".join(responses["found"].to_pylist()), bool)
    unique_key_values = np.zeros(len(found))
    values = np.empty(len(keys))
    unique_key_values[found] = np.frombuffer(b"".join(responses["values"].to_pylist()))
    values[order] = unique_key_values[
        np.cumsum(_first_occurrence_mask(sorted_keys)) - 1
    ]
    return values


def _serve_lookup_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnArrays]:
    keys, values = bytearray(), bytearray()
    for row in (row for batch in batches for row in batch.to_pylist()):
        if row["block"] < 0:
            keys += row["keys"]
            values += row["values"]
            continue
        shard_keys = np.frombuffer(keys, np.int64)
        requested_keys = np.frombuffer(row["keys"], np.int64)
        indices = np.searchsorted(shard_keys, requested_keys)
        found = indices < len(shard_keys)
        found[found] = shard_keys[indices[found]] == requested_keys[found]
        yield [row["bucket"]], [row["block"]], [found.tobytes()], [
            np.frombuffer(values)[indices[found]].tobytes()
        ]


def _assign_buckets(keys: np.ndarray, num_buckets: int) -> np.ndarray:
    return ((((keys >> 32) + (1 << 31)) * num_buckets) >> 32).astype(np.int32)


def _serialize_chunks(values: np.ndarray, offsets: range | list[int]) -> list[bytes]:
    return [values[start:end].tobytes() for start, end in pairwise(offsets)]


def _first_occurrence_mask(sorted_values: np.ndarray) -> np.ndarray:
    return np.r_[True, sorted_values[1:] != sorted_values[:-1]]
