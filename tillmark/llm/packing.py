"""Pack documents into fixed-length training sequences using hierarchical best-fit bin packing.

Each task tokenizes and packs its documents locally, so token ids are never shuffled. Nearly full bins
are final. The remaining open bins are treated as items and repacked in progressively larger groups,
as in a tree reduction.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.functions.columns import aliased_columns
from tillmark.llm.arrays import (
    ColumnArrays,
    to_binary_array,
    to_bytes_and_offsets,
    map_batches,
    concat_ranges,
    small_text_batches,
    slice_text_batches,
)
from tillmark.llm.tokens import TOKEN_ID_DTYPE, Encoder, Vocabulary
from tillmark.workspace import IntermediateTables, materialize

PIECE_COLUMNS = ["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"]

_LOCAL_PACKING_SCHEMA = "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long, fill long"
_PIECES_PER_BATCH = 1_000
_PARTITION_ID_SHIFT = 33


@dataclass(frozen=True)
class PackingConfig:
    """Settings for sequence packing.

    ``capacity`` is the sequence length, and ``nearly_full`` is the fill ratio at which a bin is final.
    A task packs ``tokens_per_round`` tokens or about ``bins_per_task`` open bins at a time, which bounds
    its memory use. Each node of the merge tree combines up to ``fan_in`` groups (a power of two).
    """

    capacity: int = 2048
    nearly_full: float = 0.99
    tokens_per_round: int = 12_000_000
    bins_per_task: int = 100_000
    fan_in: int = 16


def pack_documents(
    docs: DataFrame, vocabulary: Vocabulary, packing: PackingConfig = PackingConfig()
) -> DataFrame:
    """Return one row per document piece, with its token ``ids``, ``sequence_id`` and ``offset`` in that sequence.

    A document is encoded as its tokens plus the end token, so a null or empty text yields one token. Only
    documents longer than a sequence are split: the first piece holds the remainder and the rest are full.
    ``start`` is the piece's token offset within its document. Rows are not deduplicated, so a document
    repeated by a data mix is packed once per occurrence, and a null ``doc_id`` is passed through. Pieces of
    equal length are placed in input order.
    """
    texts = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(string(text), '') AS text"
    )
    with small_text_batches(docs.sparkSession):
        pieces = materialize(
            map_batches(
                texts,
                partial(_pack_partition, vocabulary, packing),
                _LOCAL_PACKING_SCHEMA,
            )
        )
    is_open = F.col("fill") < int(packing.nearly_full * packing.capacity)
    moves = _merge_open_bins(
        pieces.where(is_open & (F.col("offset") == 0)).select("sequence_id", "fill"),
        packing,
    )
    merged = _apply_bin_moves(pieces.where(is_open), moves)
    return (
        pieces.where(~is_open)
        .select(*PIECE_COLUMNS)
        .unionByName(merged.select(*PIECE_COLUMNS))
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence, with its token ``ids`` and the ``doc_ids`` and ``lengths`` for attention masking."""
    sorted_pieces = pieces.groupBy("sequence_id").agg(
        *aliased_columns(
            parts="sort_array(collect_list(struct(offset, doc_id, length, ids)))"
        )
    )
    ids_expr = "aggregate(parts.ids, X'', (head, tail) -> concat(head, tail)) AS ids"
    return sorted_pieces.selectExpr(
        "sequence_id", ids_expr, "parts.doc_id AS doc_ids", "parts.length AS lengths"
    )


def best_fit_decreasing(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Assign each item, largest first, to the fullest bin that has room for it.

    Returns, for each item, its bin id (the index of the bin's first item), its offset in the bin, and the
    bin's final fill.
    """
    bin_ids = np.zeros(len(sizes), np.int64)
    offsets = np.zeros(len(sizes), np.int64)
    open_bins: list[tuple[int, int]] = []
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist(), strict=True):
        best_fit_index = bisect_left(open_bins, (size, 0))
        free_space, bin_id = (
            open_bins.pop(best_fit_index)
            if best_fit_index < len(open_bins)
            else (capacity, item)
        )
        bin_ids[item], offsets[item] = bin_id, capacity - free_space
        if free_space > size:
            insort(open_bins, (free_space - size, bin_id))
    return bin_ids, offsets, np.bincount(bin_ids, sizes).astype(np.int64)[bin_ids]


def _pack_partition(
    vocabulary: Vocabulary, packing: PackingConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[ColumnArrays]:
    next_id = TaskContext.get().partitionId() << _PARTITION_ID_SHIFT
    for pieces in _iter_packing_rounds(vocabulary, packing, batches):
        bin_ids, offsets, fills = best_fit_decreasing(
            pieces["length"].to_numpy(), packing.capacity
        )
        packed = pa.table(
            [*pieces.columns, next_id + bin_ids, offsets, fills],
            [*PIECE_COLUMNS, "fill"],
        )
        yield from (batch.columns for batch in packed.to_batches(_PIECES_PER_BATCH))
        next_id += len(pieces)
        del pieces, packed


def _iter_packing_rounds(
    vocabulary: Vocabulary, packing: PackingConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.Table]:
    """Tokenize a partition's documents and yield their pieces, one table per packing round."""
    encoder, buffer, buffered_tokens = None, [], 0
    for texts in slice_text_batches(batches):
        encoder = encoder or Encoder(vocabulary)
        buffer.append(
            _split_into_pieces(
                texts["doc_id"], encoder.encode(texts["text"]), packing.capacity
            )
        )
        buffered_tokens += buffer[-1]["length"].sum().as_py()
        if buffered_tokens >= packing.tokens_per_round:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_tokens = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _split_into_pieces(
    doc_ids: pa.Array, encoded: pa.Array, capacity: int
) -> pa.RecordBatch:
    data, byte_offsets = to_bytes_and_offsets(encoded)
    token_counts = np.diff(byte_offsets) // TOKEN_ID_DTYPE.itemsize
    piece_counts = -(-token_counts // capacity)
    doc_indices = np.repeat(np.arange(len(piece_counts)), piece_counts)
    piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    ends = (
        token_counts[doc_indices]
        - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
    )
    lengths = np.minimum(ends, capacity)
    token_ids = to_binary_array(data.view(TOKEN_ID_DTYPE), np.r_[0, np.cumsum(lengths)])
    return pa.record_batch(
        [doc_ids.take(doc_indices), piece_indices, ends - lengths, lengths, token_ids],
        PIECE_COLUMNS[:5],
    )


def _merge_open_bins(bins: DataFrame, packing: PackingConfig) -> DataFrame:
    """Merge open bins and return the final ``sequence_id`` and ``offset`` of each ``bin`` that moved.

    Bins are grouped by hash modulo a decreasing power of two, so each group is a union of groups from the
    previous round. Merging stops at the root of the tree, or when the remaining open bins would exceed the
    per-task limit. At that point each group has at most one bin that is half full or less.
    """
    with IntermediateTables() as intermediates:
        bins = intermediates.store(bins)
        moves = bins.limit(0).selectExpr(
            "sequence_id AS bin", "sequence_id", "fill AS offset"
        )
        num_partitions = bins.selectExpr(
            f"coalesce(max(shiftright(sequence_id, {_PARTITION_ID_SHIFT})), 0) + 1"
        ).first()[0]
        num_groups = None
        while num_groups != 1:
            num_open_bins, min_fill = bins.selectExpr("count(*)", "min(fill)").first()
            min_groups = _next_power_of_two(-(-num_open_bins // packing.bins_per_task))
            if num_open_bins < 2 or num_groups and min_groups >= num_groups:
                break
            num_groups = max(
                min_groups,
                (num_groups or _next_power_of_two(num_partitions)) // packing.fan_in,
            )
            packed = intermediates.store(
                bins.where(F.col("fill") + min_fill <= packing.capacity)
                .groupBy(F.pmod(F.xxhash64("sequence_id"), F.lit(num_groups)))
                .applyInPandas(
                    lambda group: _pack_bins(group, packing.capacity),
                    "bin long, sequence_id long, offset long, fill long",
                )
            )
            new_moves = packed.where("offset > 0").drop("fill")
            moves = _apply_bin_moves(moves, new_moves).unionByName(new_moves)
            is_open = F.col("fill") < int(packing.nearly_full * packing.capacity)
            bins = packed.where(is_open & (F.col("offset") == 0)).select(
                "sequence_id", "fill"
            )
        return materialize(moves)


def _pack_bins(bins: pd.DataFrame, capacity: int) -> pd.DataFrame:
    sequence_ids, fills = (
        bins.sort_values("sequence_id")[["sequence_id", "fill"]].to_numpy().T
    )
    target_indices, offsets, merged_fills = best_fit_decreasing(fills, capacity)
    return pd.DataFrame(
        {
            "bin": sequence_ids,
            "sequence_id": sequence_ids[target_indices],
            "offset": offsets,
            "fill": merged_fills,
        }
    )


def _apply_bin_moves(placements: DataFrame, moves: DataFrame) -> DataFrame:
    """Update the ``sequence_id`` and ``offset`` of rows whose bin was merged into another."""
    targets = moves.selectExpr(
        "bin AS sequence_id", "sequence_id AS target", "offset AS shift"
    )
    updated = placements.join(targets, "sequence_id", "left").withColumns(
        {
            "sequence_id": F.coalesce("target", "sequence_id"),
            "offset": F.expr("offset + coalesce(shift, 0)"),
        }
    )
    return updated.select(*placements.columns)


def _next_power_of_two(minimum: int) -> int:
    return 1 << max(minimum - 1, 0).bit_length()
