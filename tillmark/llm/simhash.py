"""Near-duplicate document detection with SimHash, using the pigeonring principle (Qin and Xiao, 2018).

The bits of a fingerprint are arranged as a ring of ``m`` segments. If two fingerprints differ in at most ``d``
bits, some chain of consecutive segments has, for every length ``l``, at most ``l * d / m`` differing
bits in its first ``l`` segments. That leaves only a few segment patterns on which the two must match
exactly, and these serve as bucket keys. At distance 2 the keys are 38 bits long, versus 21 with the pigeonhole
principle, so unrelated fingerprints collide over ten thousand times less often. The search has no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import batched, combinations, islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.llm.arrays import ColumnArrays, map_batches, slice_text_batches
from tillmark.llm.corpus import get_document_texts, deduplicate_by_id, exclude_documents
from tillmark.llm.tiles import (
    compare_tiles,
    assign_tiles,
    assign_component_ids,
    spanning_forest,
)
from tillmark.workspace import IntermediateTables, materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_SEED = 42
_SHINGLES_PER_BATCH = 50_000


class PigeonringIndex:
    """Segment masks, chain error budgets and bucket keys for a given maximum Hamming distance.

    With ``2 * max_distance + 1`` segments, a chain of all but one segment has a budget below the distance. Each
    probe holds the start segment of such a chain and a mask of the bits that must match exactly.
    """

    def __init__(self, max_distance: int) -> None:
        if not 0 <= max_distance <= 5:
            raise ValueError("The distance must be between 0 and 5 bits")
        num_segments = 2 * max_distance + 1
        self.max_distance = max_distance
        bounds = (64 * segment // num_segments for segment in range(num_segments + 1))
        self.segments = [(1 << end) - (1 << start) for start, end in pairwise(bounds)]
        self.budgets = [
            length * max_distance // num_segments
            for length in range(1, max(num_segments, 2))
        ]
        self.probes = [
            (
                start,
                sum(
                    segment
                    for offset, segment in enumerate(self.chain(start))
                    if offset not in mismatch_offsets
                ),
            )
            for start in range(num_segments)
            for mismatch_offsets in combinations(
                range(len(self.budgets)), self.budgets[-1]
            )
            if all(
                self.budgets[offset] > prior_mismatches
                for prior_mismatches, offset in enumerate(mismatch_offsets)
            )
        ]

    def chain(self, start: int) -> list[int]:
        return (self.segments[start:] + self.segments[:start])[: len(self.budgets)]

    def viable(self, differences: np.ndarray, start: int) -> np.ndarray:
        """Return the indices of the XORed fingerprints whose chain from ``start`` stays within every budget."""
        candidates = np.arange(len(differences))
        prefix_mask = 0
        for segment, budget in zip(self.chain(start), self.budgets, strict=True):
            prefix_mask |= segment
            candidates = candidates[
                np.bitwise_count(differences[candidates] & np.uint64(prefix_mask))
                <= budget
            ]
        return candidates


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each document's ``fingerprint`` and ``component_id``, the smallest ``doc_id`` in its connected component.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits. A text with fewer than
    ``shingle_words`` words is treated as a single shingle. A null text or one with no words has fingerprint 0.
    """
    fingerprint_fn = partial(_fingerprint_partition, shingle_words)
    with IntermediateTables() as scratch:
        fingerprints = scratch.store(
            map_batches(
                get_document_texts(docs),
                fingerprint_fn,
                "doc_id long, fingerprint long",
            )
        )
        return group_fingerprints(fingerprints, max_distance)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest id in each ``simhash_groups`` component, preserving all columns."""
    docs = deduplicate_by_id(docs)
    return exclude_documents(
        docs,
        simhash_groups(docs, shingle_words, max_distance).filter(
            "doc_id <> component_id"
        ),
    )


def group_fingerprints(
    fingerprints: DataFrame, max_distance: int, block_size: int = 1024
) -> DataFrame:
    """Add ``component_id`` to ``doc_id`` and ``fingerprint`` rows, comparing one representative per distinct fingerprint."""
    ring = PigeonringIndex(max_distance)
    probes = [
        F.struct(
            F.xxhash64(
                F.lit(probe_id), F.col("fingerprint").bitwiseAND(_to_signed_int64(mask))
            ).alias("bucket"),
            F.lit(start).alias("chain_start"),
        )
        for probe_id, (start, mask) in enumerate(ring.probes)
    ]
    with IntermediateTables() as scratch:
        representatives = scratch.store(
            fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
        )
        members = representatives.select(
            "node",
            "fingerprint",
            F.lit(True).alias("active"),
            F.inline(F.array(*probes)),
        )
        components = assign_component_ids(
            compare_tiles(assign_tiles(members, block_size), partial(_link_tile, ring))
        )
        grouped = fingerprints.join(
            representatives.join(components, "node", "left"), "fingerprint"
        )
        return materialize(
            grouped.selectExpr(
                "doc_id", "fingerprint", "coalesce(component_id, node) AS component_id"
            )
        )


def compute_fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the signed 64-bit SimHash of the text. A bit is set if it is set in more than half of the shingle hashes."""
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        ),
        strict=False,
    )
    hashes = map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for batch in batched(hashes, _SHINGLES_PER_BATCH):
        bit_counts += (
            np.unpackbits(np.frombuffer(b"".join(batch), np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "big", signed=True
    )


def _fingerprint_partition(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[ColumnArrays]:
    for batch in slice_text_batches(batches):
        texts = batch["text"].cast(pa.large_binary()).to_pylist()
        yield batch["doc_id"], [
            compute_fingerprint(text, shingle_words) for text in texts
        ]


def _link_tile(
    ring: PigeonringIndex, tile: pa.RecordBatch, first: slice, second: slice
) -> ColumnArrays:
    nodes = tile["node"].to_numpy()
    fingerprints = tile["fingerprint"].to_numpy().view(np.uint64)
    differences = np.bitwise_xor.outer(
        fingerprints[first], fingerprints[second]
    ).ravel()
    # A bucket has a single chain start unless the hashes of two keys collide.
    candidates = np.concatenate(
        [
            ring.viable(differences, start)
            for start in set(tile["chain_start"].to_numpy())
        ]
    )
    matches = candidates[np.bitwise_count(differences[candidates]) <= ring.max_distance]
    src, dst = np.divmod(matches, second.stop - second.start)
    linked, roots = spanning_forest(len(tile), src, dst + second.start)
    return nodes[linked], nodes[roots]


def _to_signed_int64(mask: int) -> int:
    return mask - (mask >> 63 << 64)
