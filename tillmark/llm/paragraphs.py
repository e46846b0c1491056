"""Cluster near-duplicate paragraphs using MinHash LSH and exact Jaccard similarity.

Exact duplicates are collapsed first. Each member of an LSH bucket is then verified against the bucket's
leader, its most frequent paragraph, which resolves a large group of variants in linear time. Members left
unlinked are compared with the rest of their bucket, so every band collision is accounted for.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from tillmark.functions.columns import aliased_columns
from tillmark.llm.arrays import (
    ColumnArrays,
    to_bytes_and_offsets,
    map_batches,
    concat_ranges,
    ngram_hashes,
    splitmix64,
    start_offsets,
    slice_text_batches,
    split_and_hash_words,
)
from tillmark.llm.corpus import join_texts
from tillmark.llm.key_sets import BloomFilter, find_frequent_keys
from tillmark.llm.tiles import LINK_SCHEMA, compare_tiles, assign_tiles, spanning_forest
from tillmark.operators.graphs import connected_components
from tillmark.operators.joins import aggregate_for_skew_join
from tillmark.workspace import IntermediateTables, materialize

# Unique id per distinct paragraph. Paragraphs with more copies (on a log2 scale) get smaller ids.
_NODE_ID_EXPR = (
    "shiftleft(63L - floor(log2(copies)), 57) + monotonically_increasing_id() AS node"
)
_SHINGLES_PER_BATCH = 4096


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Two paragraphs are near-duplicates if their word shingle sets have a Jaccard similarity of at least
    ``threshold``. The LSH bands are tuned so that a pair exactly at the threshold collides with probability
    ``recall``, using at most ``max_hashes`` hash functions. A task compares two blocks of about
    ``block_size`` paragraphs each.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.995
    max_hashes: int = 128
    block_size: int = 256

    def banding(self) -> tuple[int, int]:
        """Return the number of bands and rows per band that meet the target recall with the fewest false positives."""
        for rows_per_band in range(self.max_hashes, 0, -1):
            band_match_prob = self.threshold**rows_per_band
            num_bands = (
                1
                if band_match_prob >= self.recall
                else math.ceil(math.log1p(-self.recall) / math.log1p(-band_match_prob))
            )
            if num_bands * rows_per_band <= self.max_hashes:
                return num_bands, rows_per_band
        raise ValueError(
            f"{self.max_hashes} hash functions cannot reach a recall of {self.recall}"
        )


def cluster_paragraphs(
    texts: DataFrame, min_words: int, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each paragraph that has an exact or near duplicate, with its ``cluster`` id.

    ``texts`` is the output of ``get_document_texts``. A paragraph is a line with at least one word, identified
    by its ``doc_id``, the index of its ``first`` word in the document and its length in ``words``. Paragraphs
    shorter than a shingle can only match exactly. A run of consecutive lines that are each shorter than
    ``min_words`` also counts as a paragraph if it totals at least that many words, because a single edit can
    push a short line below the similarity threshold. ASCII case and whitespace differences are ignored.
    """
    if min_words < similarity.shingle_words:
        raise ValueError("A paragraph must be at least as long as a shingle")
    compute_signatures = partial(_minhash_partition, min_words, similarity)
    with IntermediateTables() as intermediates:
        schema = "doc_id long, first long, words long, digest binary, bands array<long>"
        signatures = intermediates.store(map_batches(texts, compute_signatures, schema))
        distinct_paragraphs = intermediates.store(
            signatures.groupBy("digest")
            .agg(
                *aliased_columns(
                    copies="count(*)",
                    earliest="min(struct(doc_id, first, words, bands))",
                )
            )
            .selectExpr("digest", "copies", "earliest.*", _NODE_ID_EXPR)
        )
        members = intermediates.store(
            _find_candidate_buckets(distinct_paragraphs, similarity, intermediates)
        )
        shingles = _build_shingle_sets(
            texts,
            distinct_paragraphs.join(members, "node", "left_semi"),
            similarity,
            intermediates,
        )
        leader_links = intermediates.store(
            _link_to_leaders(members, shingles, similarity.threshold)
        )
        remaining_links = _link_remaining_members(
            members, leader_links, shingles, similarity, intermediates
        )
        labels = connected_components(leader_links.union(remaining_links))
        duplicates = distinct_paragraphs.join(labels, "node", "left").filter(
            "copies > 1 OR label IS NOT NULL"
        )
        clusters = duplicates.selectExpr("digest", "coalesce(label, node) AS cluster")
        return materialize(
            signatures.join(clusters, "digest").select(
                "doc_id", "first", "words", "cluster"
            )
        )


def _minhash_partition(
    min_words: int, similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[ColumnArrays]:
    num_bands, rows_per_band = similarity.banding()
    multipliers = (
        splitmix64(np.arange(num_bands * rows_per_band)).astype(np.uint32) | 1
    ).reshape(num_bands, rows_per_band)
    for texts in slice_text_batches(batches):
        lines = pc.split_pattern(texts["text"], "\n")
        word_hashes, line_lengths = split_and_hash_words(lines.flatten())
        doc_indices, starts, word_counts = _extract_paragraphs(
            pc.list_parent_indices(lines).to_numpy(), line_lengths, min_words
        )
        doc_starts = start_offsets(line_lengths)[
            start_offsets(pc.list_value_length(lines).to_numpy())
        ]
        has_shingle = word_counts >= similarity.shingle_words
        shingle_counts = word_counts[has_shingle] - similarity.shingle_words + 1
        positions = concat_ranges(starts[has_shingle], shingle_counts)
        shingles = (
            ngram_hashes(word_hashes, similarity.shingle_words)[positions] >> 32
        ).astype(np.uint32)
        band_keys = np.empty((len(shingle_counts), num_bands), np.uint64)
        for band, band_multipliers in enumerate(multipliers):
            key = np.full(len(shingle_counts), band, np.uint64)
            for multiplier in band_multipliers:
                key = splitmix64(key) + np.minimum.reduceat(
                    shingles * multiplier, start_offsets(shingle_counts)
                )
            band_keys[:, band] = key
        digests = [
            xxhash.xxh3_128_digest(word_hashes[start : start + n])
            for start, n in zip(starts, word_counts, strict=True)
        ]
        band_key_lists = pa.ListArray.from_arrays(
            np.r_[0, np.cumsum(has_shingle)] * num_bands,
            band_keys.ravel().view(np.int64),
        )
        yield texts["doc_id"].take(doc_indices), starts - doc_starts[
            doc_indices
        ], word_counts, digests, band_key_lists


def _extract_paragraphs(
    doc_indices: np.ndarray, line_lengths: np.ndarray, min_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each paragraph's document index, start offset and word count, given each line's document and word count."""
    doc_indices = doc_indices[line_lengths > 0]
    line_lengths = line_lengths[line_lengths > 0]
    starts = start_offsets(line_lengths)
    is_long = line_lengths >= min_words
    run_first_lines = np.flatnonzero(
        (np.diff(doc_indices, prepend=-1) != 0) | is_long | np.roll(is_long, 1)
    )
    run_lengths = np.diff(starts[run_first_lines], append=line_lengths.sum())
    is_paragraph_run = ~is_long[run_first_lines] & (run_lengths >= min_words)
    run_first_lines = run_first_lines[is_paragraph_run]
    return (
        np.r_[doc_indices, doc_indices[run_first_lines]],
        np.r_[starts, starts[run_first_lines]],
        np.r_[line_lengths, run_lengths[is_paragraph_run]],
    )


def _find_candidate_buckets(
    distinct_paragraphs: DataFrame,
    similarity: SimilarityConfig,
    intermediates: IntermediateTables,
) -> DataFrame:
    """Return the members of each LSH ``bucket`` with more than one member, along with its ``size`` and ``leader``.

    The bucket id is a hash of its members, which deduplicates buckets that recur across bands. Most band
    keys occur only once, so keys are counted in bulk and filtered before they are exploded into rows.
    """

    def extract_band_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        return (batch["bands"].flatten().to_numpy()[:, None] for batch in batches)

    def explode_candidate_keys(
        bloom_filter: BloomFilter, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[ColumnArrays]:
        for batch in batches:
            keys = batch["bands"].flatten().to_numpy()
            is_candidate = bloom_filter.may_hold(keys)
            yield batch["node"].take(
                pc.list_parent_indices(batch["bands"]).filter(is_candidate)
            ), keys[is_candidate]

    expected_key_count = distinct_paragraphs.count() * similarity.banding()[0]
    duplicate_keys = intermediates.store(
        find_frequent_keys(
            distinct_paragraphs.select("bands"),
            extract_band_keys,
            ["band"],
            2,
            expected_key_count,
        ).select("key")
    )
    explode_fn = partial(explode_candidate_keys, BloomFilter.of(duplicate_keys))
    node_bands = intermediates.store(
        map_batches(
            distinct_paragraphs.select("node", "bands"),
            explode_fn,
            "node long, band long",
        ),
        duplicate_keys,
    )
    buckets = aggregate_for_skew_join(
        node_bands,
        ["band"],
        size="count(*)",
        leader="min(node)",
        bucket="bit_xor(xxhash64(node))",
    )
    return node_bands.join(buckets.filter("size > 1"), "band").drop("band").distinct()


def _build_shingle_sets(
    texts: DataFrame,
    paragraphs: DataFrame,
    similarity: SimilarityConfig,
    intermediates: IntermediateTables,
) -> DataFrame:
    """Return the sorted, distinct 64-bit ``shingles`` of each ``node`` in ``paragraphs``."""

    def extract_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnArrays]:
        for batch in slice_text_batches(batches):
            word_hashes, doc_lengths = split_and_hash_words(batch["text"])
            shingles = ngram_hashes(word_hashes, similarity.shingle_words)
            nodes, word_offsets, word_counts = batch["wanted"].flatten().flatten()
            starts = (
                np.repeat(
                    start_offsets(doc_lengths), pc.list_value_length(batch["wanted"])
                )
                + word_offsets.to_numpy()
            )
            ends = starts + word_counts.to_numpy() - similarity.shingle_words + 1
            yield nodes, [
                np.unique(shingles[start:end]).tobytes()
                for start, end in zip(starts, ends, strict=True)
            ]

    paragraphs_by_doc = intermediates.store(
        paragraphs.groupBy("doc_id").agg(
            *aliased_columns(wanted="collect_list(struct(node, first, words))")
        )
    )
    return intermediates.store(
        map_batches(
            join_texts(paragraphs_by_doc, texts),
            extract_shingles,
            "node long, shingles binary",
        ),
        paragraphs_by_doc,
    )


def _link_to_leaders(
    members: DataFrame, shingles: DataFrame, threshold: float
) -> DataFrame:
    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnArrays]:
        for batch in batches:
            set_pairs = zip(
                _unpack_shingle_sets(batch["shingles"]),
                _unpack_shingle_sets(batch["leader_shingles"]),
                strict=True,
            )
            sizes = np.array(
                [
                    (len(np.intersect1d(a, b, assume_unique=True)), len(a), len(b))
                    for a, b in set_pairs
                ]
            )
            is_similar = _meets_jaccard_threshold(*sizes.T, threshold)
            yield batch["node"].filter(is_similar), batch["leader"].filter(is_similar)

    pairs = members.filter("node <> leader").select("node", "leader").distinct()
    pairs_with_shingles = pairs.join(shingles, "node").join(
        shingles.toDF("leader", "leader_shingles"), "leader"
    )
    return map_batches(pairs_with_shingles, verify_pairs, LINK_SCHEMA)


def _link_remaining_members(
    members: DataFrame,
    leader_links: DataFrame,
    shingles: DataFrame,
    similarity: SimilarityConfig,
    intermediates: IntermediateTables,
) -> DataFrame:
    """Return links between similar bucket members that are not already linked to the same leader."""
    leader_by_node = leader_links.groupBy("node").agg(
        *aliased_columns(family="min(other)")
    )
    non_leaders = (
        members.filter("size > 2 AND node <> leader")
        .join(leader_by_node, "node", "left")
        .selectExpr("bucket", "node", "coalesce(family, node) AS family")
    )
    flagged = non_leaders.join(
        aggregate_for_skew_join(non_leaders, ["bucket"], settled="min(family)"),
        "bucket",
    )
    # Materialize here: Spark does not split a skewed partition in a join whose partitioning the next join would reuse.
    flagged = intermediates.store(
        flagged.selectExpr("bucket", "node", "family <> settled AS active")
    )
    tiled = assign_tiles(flagged, similarity.block_size)
    return compare_tiles(
        tiled.join(shingles, "node"), partial(_link_tile, similarity.threshold)
    )


def _link_tile(
    threshold: float, tile: pa.RecordBatch, first: slice, second: slice
) -> ColumnArrays:
    """Link the similar paragraphs in a tile, counting shared shingles per pair as a product of incidence matrices."""
    data, byte_offsets = to_bytes_and_offsets(tile["shingles"])
    sizes = np.diff(byte_offsets) // 8
    _, shingle_ids, frequencies = np.unique(
        data.view(np.uint64), return_inverse=True, return_counts=True
    )
    is_shared = (frequencies > 1)[shingle_ids]
    rows = np.repeat(np.arange(len(tile)), sizes)[is_shared]
    columns = (np.cumsum(frequencies > 1) - 1)[shingle_ids[is_shared]]
    intersection_sizes = np.zeros((len(sizes[first]), len(sizes[second])))
    for start in range(
        0, num_shared := np.count_nonzero(frequencies > 1), _SHINGLES_PER_BATCH
    ):
        incidence = np.zeros(
            (len(tile), min(_SHINGLES_PER_BATCH, num_shared - start)), np.float32
        )
        in_batch = (columns >= start) & (columns < start + _SHINGLES_PER_BATCH)
        incidence[rows[in_batch], columns[in_batch] - start] = 1
        intersection_sizes += incidence[first] @ incidence[second].T
    left, right = np.nonzero(
        _meets_jaccard_threshold(
            intersection_sizes, sizes[first, None], sizes[None, second], threshold
        )
    )
    linked, roots = spanning_forest(len(tile), left, right + second.start)
    return tile["node"].to_numpy()[linked], tile["node"].to_numpy()[roots]


def _meets_jaccard_threshold(
    intersection_size: np.ndarray,
    size: np.ndarray,
    other_size: np.ndarray,
    threshold: float,
) -> np.ndarray:
    return intersection_size / (size + other_size - intersection_size) >= threshold


def _unpack_shingle_sets(packed: pa.Array) -> Iterator[np.ndarray]:
    data, byte_offsets = to_bytes_and_offsets(packed)
    return (
        data[start:end].view(np.uint64)
        for start, end in pairwise(byte_offsets.tolist())
    )
