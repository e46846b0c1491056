"""Vectorised helpers for processing Arrow batches inside a Spark task."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillmark.session import session_setting

ColumnArrays = Sequence[pa.Array | np.ndarray | list]

# Intermediate arrays are many times larger than the input text, so batches are processed in slices.
_SLICE_BYTES = 2 << 20
_TEXTS_PER_READ = 256


@contextmanager
def small_text_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily reduce the Parquet reader and Arrow batch sizes to limit memory use.

    Spark's default batches hold thousands of rows, and the JVM and the Python worker each keep several copies.
    """
    with (
        session_setting(
            spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(_SLICE_BYTES)
        ),
        session_setting(
            spark, "spark.sql.parquet.columnarReaderBatchSize", str(_TEXTS_PER_READ)
        ),
    ):
        yield


def slice_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about 2 MB of ``text``. A single longer text is never split."""
    for batch in batches:
        slice_ids = (
            np.cumsum(pc.binary_length(batch["text"]).fill_null(0).to_numpy())
            // _SLICE_BYTES
        )
        for start, end in pairwise(
            [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), len(batch)]
        ):
            yield batch.slice(start, end - start)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split non-null texts into a flat array of ASCII-lowercased words, and return it with the word count per text."""
    parts = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.greater(pc.binary_length(parts.flatten()), 0)
    text_indices = pc.list_parent_indices(parts).filter(is_word).to_numpy()
    return parts.flatten().filter(is_word), np.bincount(
        text_indices, minlength=len(texts)
    )


def split_and_hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like ``split_words``, but return a 64-bit hash in place of each word."""
    words, counts = split_words(texts)
    return hash_words(words), counts


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    encoded = words.cast(pa.large_binary()).dictionary_encode()
    unique_words = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
    )
    return hashes[encoded.indices.to_numpy()]


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Return one hash per window of ``n`` consecutive hashes, indexed by the window's start position."""
    window_size = 1
    while window_size < n:
        step = min(window_size, n - window_size)
        hashes = splitmix64(hashes[:-step]) + hashes[step:]
        window_size += step
    return hashes


def splitmix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on 64-bit integers that differs for each seed."""
    mixed = values.view(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)


def start_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments with the given lengths (an exclusive prefix sum)."""
    return np.cumsum(counts) - counts


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + count)`` for each pair of ``starts`` and ``counts``."""
    return np.repeat(starts - start_offsets(counts), counts) + np.arange(counts.sum())


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null string or binary values, and the offsets that delimit each value."""
    _, offset_buffer, data_buffer = (binary := values.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(binary) + 1, binary.offset * 8)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a binary array by splitting ``data`` at ``offsets``, which are in elements rather than bytes."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def map_batches(
    rows: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterable[ColumnArrays]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields column arrays in ``schema`` order."""
    spark_schema = StructType.fromDDL(schema)
    use_large_types = (
        rows.sparkSession.conf.get("spark.sql.execution.arrow.useLargeVarTypes")
        == "true"
    )
    arrow_schema = to_arrow_schema(spark_schema, prefers_large_types=use_large_types)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in transform(filter(len, batches)):
            yield pa.record_batch(list(columns), schema=arrow_schema)
        _release_memory()

    return rows.mapInArrow(process_partition, spark_schema)


def _release_memory() -> None:
    """Return freed memory to the OS. Workers are reused across tasks and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)
