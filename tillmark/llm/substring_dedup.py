"""Substring deduplication: remove long passages that already appear in an earlier document.

Identical or similar paragraphs are clustered by MinHash banding, and each cluster is kept only in its
earliest document. This misses passages embedded in otherwise unrelated paragraphs, since those paragraphs
are not similar overall. To catch them, every sliding window of words is treated as a paragraph with a single
MinHash. Consecutive windows usually share a MinHash, so few keys are shuffled, and only windows whose MinHash
occurs in multiple documents are compared. Texts with no candidates are never shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.functions.columns import aliased_columns
from tillmark.llm.arrays import (
    ColumnArrays,
    map_batches,
    concat_ranges,
    ngram_hashes,
    start_offsets,
    slice_text_batches,
    split_and_hash_words,
)
from tillmark.llm.corpus import WORD_PATTERN, get_document_texts, join_texts
from tillmark.llm.paragraphs import SimilarityConfig, cluster_paragraphs
from tillmark.operators.joins import aggregate_for_skew_join, split_by_bloom_filter
from tillmark.workspace import IntermediateTables, materialize

MIN_WORDS = 50

_RESULT_SCHEMA = "doc_id long, text string, removed_words long, removed array<struct<start: long, end: long>>"
_COLLECT_CUTS_EXPR = "collect_list(struct(first, words))"


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    similarity: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Return each document's remaining ``text``, its ``removed_words`` count and the ``removed`` spans in code points.

    A paragraph is a duplicate if its cluster has a member in a document with a smaller id. Adjacent duplicate
    paragraphs are removed if they total at least ``min_words`` words. Any run of that many words that appears
    verbatim in such a document, ignoring whitespace and ASCII case, is also removed, unless its only earlier copies
    were in removed paragraphs. Shorter repeats, repeats within one document and the whitespace around a
    removed span are preserved. A null text is returned as an empty string.
    """
    texts = get_document_texts(docs)
    with IntermediateTables() as scratch:
        duplicate_paragraphs = _find_later_duplicates(
            cluster_paragraphs(texts, min_words, similarity), "cluster"
        )
        paragraph_cuts = scratch.store(
            _merge_into_long_runs(duplicate_paragraphs, min_words)
        )
        windows = scratch.store(
            _find_candidate_windows(texts, paragraph_cuts, min_words, scratch)
        )
        window_cuts = _find_later_duplicates(windows, "minhash", "content").withColumn(
            "words", F.lit(min_words).cast("long")
        )
        cuts = materialize(
            paragraph_cuts.unionByName(window_cuts)
            .groupBy("doc_id")
            .agg(*aliased_columns(cuts=_COLLECT_CUTS_EXPR))
        )
    candidate_texts, unchanged_texts = split_by_bloom_filter(texts, cuts, ["doc_id"])
    deduplicated = map_batches(
        candidate_texts.join(cuts, "doc_id", "left"),
        _remove_spans_in_partition,
        _RESULT_SCHEMA,
    )
    return deduplicated.union(
        unchanged_texts.selectExpr("doc_id", "text", "0L", "array()")
    )


def _find_later_duplicates(spans: DataFrame, *key_columns: str) -> DataFrame:
    shared_keys = aggregate_for_skew_join(
        spans, key_columns, earliest="min(doc_id)", latest="max(doc_id)"
    ).filter("earliest < latest")
    return (
        spans.join(shared_keys, list(key_columns))
        .filter("doc_id > earliest")
        .drop(*key_columns, "earliest", "latest")
    )


def _merge_into_long_runs(paragraphs: DataFrame, min_words: int) -> DataFrame:
    """Merge adjacent or overlapping paragraphs within each document and keep runs of at least ``min_words`` words."""
    window_prefix = (
        "PARTITION BY doc_id ORDER BY first, words ROWS BETWEEN UNBOUNDED PRECEDING AND"
    )
    return (
        paragraphs.selectExpr(
            "*",
            f"first > max(first + words) OVER ({window_prefix} 1 PRECEDING) AS after_gap",
        )
        .selectExpr(
            "*", f"count_if(after_gap) OVER ({window_prefix} CURRENT ROW) AS run"
        )
        .groupBy("doc_id", "run")
        .agg(*aliased_columns(start="min(first)", end="max(first + words)"))
        .selectExpr("doc_id", "start AS first", "end - start AS words")
        .filter(F.col("words") >= min_words)
    )


def _find_candidate_windows(
    texts: DataFrame, paragraph_cuts: DataFrame, width: int, scratch: IntermediateTables
) -> DataFrame:
    """Return the windows whose MinHash occurs in multiple documents, excluding those entirely within removed paragraphs."""

    def compute_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnArrays]:
        for batch in slice_text_batches(batches):
            hashes, lengths = split_and_hash_words(batch["text"])
            doc_indices, _, minhashes = _minhash_windows(hashes, lengths, width)
            run_starts = np.flatnonzero(
                (np.diff(doc_indices, prepend=-1) != 0)
                | (minhashes != np.roll(minhashes, 1))
            )
            yield batch["doc_id"].take(doc_indices[run_starts]), minhashes[run_starts]

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnArrays]:
        for batch in slice_text_batches(batches):
            hashes, lengths = split_and_hash_words(batch["text"])
            doc_indices, starts, minhashes = _minhash_windows(hashes, lengths, width)
            kept_prefix_sums = np.r_[
                0, np.cumsum(~_removal_mask(batch["cuts"], lengths))
            ]
            is_shared = pc.is_in(
                minhashes, value_set=batch["shared"].flatten()
            ).to_numpy(zero_copy_only=False)
            is_candidate = is_shared & (
                kept_prefix_sums[starts + width] > kept_prefix_sums[starts]
            )
            doc_indices = doc_indices[is_candidate]
            starts = starts[is_candidate]
            word_offsets = starts - start_offsets(lengths)[doc_indices]
            content_hashes = ngram_hashes(hashes, width)[starts].view(np.int64)
            yield batch["doc_id"].take(doc_indices), word_offsets, minhashes[
                is_candidate
            ], content_hashes

    signatures = scratch.store(
        map_batches(texts, compute_signatures, "doc_id long, minhash long")
    )
    shared_minhashes = aggregate_for_skew_join(
        signatures, ["minhash"], is_shared="min(doc_id) < max(doc_id)"
    ).filter("is_shared")
    candidate_docs = scratch.store(
        signatures.join(shared_minhashes, "minhash")
        .groupBy("doc_id")
        .agg(*aliased_columns(shared="collect_list(minhash)"))
        .join(
            paragraph_cuts.groupBy("doc_id").agg(
                *aliased_columns(cuts=_COLLECT_CUTS_EXPR)
            ),
            "doc_id",
            "left",
        ),
        replacing=signatures,
    )
    return map_batches(
        join_texts(candidate_docs, texts),
        extract_windows,
        "doc_id long, first long, minhash long, content long",
    )


def _minhash_windows(
    hashes: np.ndarray, lengths: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, start offset and MinHash of every window.

    Shingles are a third of the window width, which is too long to repeat by chance.
    """
    covered_words = max(1, width // 3)
    minhashes = ngram_hashes(hashes, covered_words).view(np.int64)
    while covered_words < width:
        step = min(covered_words - max(1, width // 3) + 1, width - covered_words)
        minhashes = np.minimum(minhashes[:-step], minhashes[step:])
        covered_words = covered_words + step
    window_counts = np.maximum(lengths - width + 1, 0)
    starts = concat_ranges(start_offsets(lengths), window_counts)
    return np.repeat(np.arange(len(lengths)), window_counts), starts, minhashes[starts]


def _removal_mask(cuts: pa.ListArray, lengths: np.ndarray) -> np.ndarray:
    """Return a boolean mask over the words of the concatenated texts, true where a word is covered by ``cuts``."""
    word_offsets, word_counts = (
        column.to_numpy() for column in cuts.flatten().flatten()
    )
    starts = (
        np.repeat(start_offsets(lengths), pc.list_value_length(cuts).fill_null(0))
        + word_offsets
    )
    start_counts, end_counts = (
        np.bincount(positions, minlength=lengths.sum() + 1)
        for positions in (starts, starts + word_counts)
    )
    return np.cumsum(start_counts - end_counts)[:-1] > 0


def _remove_spans_in_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[ColumnArrays]:
    for batch in slice_text_batches(batches):
        rows = [
            _remove_spans_from_text(text, batch["cuts"].slice(i, 1))
            for i, text in enumerate(batch["text"].to_pylist())
        ]
        yield batch["doc_id"], *map(list, zip(*rows, strict=True))


def _remove_spans_from_text(
    text: str, cuts: pa.ListArray
) -> tuple[str, int, list[tuple[int, int]]]:
    if cuts.null_count:
        return text, 0, []
    word_spans = [match.span() for match in re.finditer(WORD_PATTERN, text)]
    is_removed = _removal_mask(cuts, np.array([len(word_spans)]))
    word_ranges = np.flatnonzero(
        np.diff(is_removed, prepend=False, append=False)
    ).reshape(-1, 2)
    removed_spans = [
        (word_spans[start][0], word_spans[stop - 1][1]) for start, stop in word_ranges
    ]
    bounds = [0, *(offset for span in removed_spans for offset in span), len(text)]
    remaining = "".join(
        text[start:end] for start, end in zip(bounds[::2], bounds[1::2], strict=True)
    )
    return remaining, int(is_removed.sum()), removed_spans
