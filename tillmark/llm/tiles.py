"""Pairwise comparison within buckets of any size, processing a bounded number of members at a time.

A bucket's members are hash-partitioned into blocks, and each pair of blocks forms a tile that one task compares
in memory. This spreads a large bucket across many tasks without dropping members or materializing a table of
candidate pairs: each tile returns only enough links to connect its matches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.llm.arrays import ColumnArrays, map_batches
from tillmark.operators.graphs import connected_components
from tillmark.operators.joins import aggregate_for_skew_join

LINK_SCHEMA = "node long, other long"

# Takes a tile's rows and the slices of its two blocks, which are equal when a block is compared with itself.
TileComparator = Callable[[pa.RecordBatch, slice, slice], Sequence[np.ndarray]]

_TILE_KEY = ["bucket", "first_block", "second_block"]
_TILES_PER_BATCH = 200


def assign_tiles(
    members: DataFrame, block_size: int, few_buckets: bool = False
) -> DataFrame:
    """Replicate each member (a ``node`` in a ``bucket``) to every tile that needs it.

    Members that are not ``active`` need not be compared with each other. They go into separate blocks, which
    only appear as a tile's second block. Buckets with nothing to compare are dropped. If the number of buckets
    is bounded, set ``few_buckets`` to broadcast their sizes and avoid shuffling the members here.
    """
    bucket_sizes = aggregate_for_skew_join(
        members, ["bucket"], actives="count_if(active)", passives="count_if(NOT active)"
    )
    block_counts = bucket_sizes.filter(
        "actives > 0 AND actives + passives > 1"
    ).selectExpr(
        "bucket",
        f"ceil(actives / {block_size:d}) AS active_blocks",
        f"ceil(passives / {block_size:d}) AS passive_blocks",
    )
    block_expr = "if(active, pmod(xxhash64(node), active_blocks), active_blocks + pmod(xxhash64(node), passive_blocks))"
    partner_expr = (
        "explode(sequence(0L, active_blocks + if(active, passive_blocks, 0) - 1))"
    )
    joined = members.join(
        F.broadcast(block_counts) if few_buckets else block_counts, "bucket"
    )
    replicated = joined.selectExpr(
        "*", f"{block_expr} AS block", f"{partner_expr} AS partner"
    )
    return replicated.selectExpr(
        *members.columns,
        "least(block, partner) AS first_block",
        "greatest(block, partner) AS second_block",
        "block > partner AS in_second",
    )


def compare_tiles(
    tiles: DataFrame, compare: TileComparator, schema: str = LINK_SCHEMA
) -> DataFrame:
    """Apply ``compare`` to each tile from ``assign_tiles`` and combine the column arrays it returns into a DataFrame."""
    sorted_tiles = tiles.repartition(*_TILE_KEY).sortWithinPartitions(
        *_TILE_KEY, "in_second"
    )
    return map_batches(sorted_tiles, partial(_compare_partition, compare), schema)


def spanning_forest(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the links from ``src`` to ``dst`` to fewer than ``num_nodes`` links with the same connected components."""
    roots = np.arange(num_nodes)
    while (is_unmerged := roots[src] != roots[dst]).any():
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    non_roots = np.flatnonzero(roots != np.arange(num_nodes))
    return non_roots, roots[non_roots]


def assign_component_ids(links: DataFrame) -> DataFrame:
    """Return each linked ``node`` with its ``component_id``, the smallest node in its connected component."""
    labels = connected_components(links)
    return labels.join(
        aggregate_for_skew_join(labels, ["label"], component_id="min(node)"), "label"
    ).drop("label")


def _compare_partition(
    compare: TileComparator, batches: Iterator[pa.RecordBatch]
) -> Iterator[ColumnArrays]:
    def compare_tile(tile: pa.RecordBatch) -> Sequence[np.ndarray]:
        first_block = slice(0, tile["in_second"].false_count)
        return compare(
            tile,
            first_block,
            (
                first_block
                if first_block.stop == len(tile)
                else slice(first_block.stop, len(tile))
            ),
        )

    for results in batched(
        map(compare_tile, filter(_has_both_blocks, _iter_tiles(batches))),
        _TILES_PER_BATCH,
    ):
        yield [np.concatenate(column) for column in zip(*results, strict=True)]


def _has_both_blocks(tile: pa.RecordBatch) -> bool:
    """Return whether both of the tile's blocks are non-empty.

    Hash partitioning can leave a block empty, and the other block must not then be compared with itself again.
    """
    return tile["first_block"][0] == tile["second_block"][0] or 0 < tile[
        "in_second"
    ].true_count < len(tile)


def _iter_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        keys = np.stack([rows[name].to_numpy() for name in _TILE_KEY])
        starts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1)]
        yield from (rows.slice(start, end - start) for start, end in pairwise(starts))
        pending = [rows.slice(starts[-1])]
    yield from pending
