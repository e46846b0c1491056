"""Subtree aggregation over a very large tree using time-forward processing (Chiang et al., 1995).

Nodes are sorted by descending depth, so every node is processed after its children and a single pass is enough:
each node pops its children's totals from a priority queue and pushes its own, keyed by its parent's sort key.
Spark handles the external sort and the queue spills to disk, so neither is limited by task memory.
"""

from __future__ import annotations

import heapq
import struct
import uuid
from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.functions.columns import aliased_columns
from tillmark.llm.arrays import ColumnArrays, map_batches
from tillmark.llm.files import resolve_filesystem
from tillmark.workspace import IntermediateTables, ScratchFolder

QUEUE_CAPACITY = 250_000

QueueEntry = tuple[int, ...]

# A node is keyed by its depth and a 128-bit id. "time" is the negated depth, so deeper nodes sort first.
_NODE_KEY = ["time", "high", "low"]
_PARENT_KEY = ["parent_high", "parent_low"]
_ENTRIES_PER_READ = 1024


class SpillingQueue:
    """A priority queue of fixed-length tuples of 64-bit integers that keeps about ``capacity`` entries in memory.

    A full heap is spilled to ``folder`` as a sorted run. Runs are read back one block at a time and merged.
    """

    def __init__(self, folder: str, capacity: int = QUEUE_CAPACITY) -> None:
        self._folder, self._capacity = folder, capacity
        self._heap: list[QueueEntry] = []
        self._run_heads: list[tuple[QueueEntry, int, Iterator[QueueEntry]]] = []
        self.spilled_runs = 0

    def push(self, entry: QueueEntry) -> None:
        heapq.heappush(self._heap, entry)
        if len(self._heap) >= self._capacity:
            self.spilled_runs += 1
            self._advance(self.spilled_runs, self._spill(sorted(self._heap)))
            self._heap = []

    def pop_before(self, bound: QueueEntry) -> QueueEntry | None:
        """Pop the smallest entry if it is less than ``bound``; otherwise return None."""
        if self._run_heads and self._run_heads[0][0] < min([bound, *self._heap[:1]]):
            entry, run_id, run = heapq.heappop(self._run_heads)
            self._advance(run_id, run)
            return entry
        return (
            heapq.heappop(self._heap) if self._heap and self._heap[0] < bound else None
        )

    def _advance(self, run_id: int, run: Iterator[QueueEntry]) -> None:
        if head := next(run, None):
            heapq.heappush(self._run_heads, (head, run_id, run))

    def _spill(self, entries: Sequence[QueueEntry]) -> Iterator[QueueEntry]:
        file_system, path = resolve_filesystem(f"{self._folder}/run-{uuid.uuid4().hex}")
        entry_struct = struct.Struct(f"<{len(entries[0])}q")
        block_size = entry_struct.size * _ENTRIES_PER_READ
        with file_system.open_output_stream(path) as file:
            file_size = file.write(np.array(entries, "<i8").tobytes())

        def read_block(offset: int) -> Iterator[QueueEntry]:
            with file_system.open_input_file(path) as file:
                return entry_struct.iter_unpack(
                    file.read_at(min(block_size, file_size - offset), offset)
                )

        return chain.from_iterable(map(read_block, range(0, file_size, block_size)))


def subtree_totals(
    nodes: DataFrame,
    amounts: Sequence[str],
    tiers: int,
    scratch: IntermediateTables,
    capacity: int = QUEUE_CAPACITY,
) -> DataFrame:
    """Sum each ``amounts`` column over every node's subtree and add the node's child count to ``n_children``.

    All columns must be non-null integers. Each node has a ``depth``, an id in ``high`` and ``low``, and a parent id in
    ``parent_high`` and ``parent_low``. The tree must already be sharded: a node's parent is either in the same
    ``shard`` and ``tier`` or in a higher tier, with ``tiers`` tiers in total. Shards within a tier run in parallel.
    Messages from shard roots are pre-aggregated per parent, so a node with high fan-in receives only one, and are
    joined into the sweep of the parent's tier. Messages to a parent that is not in ``nodes`` are dropped.
    """
    sum_cols = ["n_children", *amounts]
    output_cols = [name for name in nodes.columns if name not in ("tier", "shard")]
    leading_cols = [*_NODE_KEY, *_PARENT_KEY, *sum_cols]
    sweep_cols = [
        *leading_cols,
        *(name for name in output_cols if name not in leading_cols),
    ]
    schema = ", ".join([*(f"{name} long" for name in sweep_cols), "is_message boolean"])
    spill_dir = ScratchFolder(nodes.sparkSession)
    tier_results = []
    try:
        for tier in range(tiers):
            tier_df = nodes.filter(F.col("tier") == tier).withColumn(
                "time", -F.col("depth")
            )
            if tier_results:
                messages_df = reduce(DataFrame.union, tier_results).filter("is_message")
                incoming_df = messages_df.groupBy(*_NODE_KEY).agg(
                    *aliased_columns(
                        **{f"sent_{name}": f"sum({name})" for name in sum_cols}
                    )
                )
                updated_sums = {
                    name: F.expr(f"{name} + coalesce(sent_{name}, 0)")
                    for name in sum_cols
                }
                tier_df = tier_df.join(incoming_df, _NODE_KEY, "left").withColumns(
                    updated_sums
                )
            sorted_df = (
                tier_df.repartition("shard")
                .sortWithinPartitions(*_NODE_KEY)
                .select(*sweep_cols)
            )
            tier_results.append(
                scratch.store(
                    map_batches(
                        sorted_df,
                        partial(_sweep, spill_dir.uri, capacity, len(sum_cols)),
                        schema,
                    )
                )
            )
    finally:
        spill_dir.remove()
    return (
        reduce(DataFrame.union, tier_results)
        .filter("NOT is_message")
        .select(*output_cols)
    )


def _sweep(
    folder: str, capacity: int, n_sums: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[ColumnArrays]:
    """Yield each node with its subtree totals, plus one row per message whose parent is not in this partition."""
    queue, sum_start, n_columns = (
        SpillingQueue(folder, capacity),
        len(_NODE_KEY) + len(_PARENT_KEY),
        0,
    )
    sum_slice = slice(sum_start, sum_start + n_sums)
    undelivered: list[QueueEntry] = []

    def flush_undelivered() -> ColumnArrays:
        columns = np.zeros((n_columns, len(undelivered)), np.int64)
        messages = np.array(undelivered, np.int64).T
        columns[: len(_NODE_KEY)], columns[sum_slice] = (
            messages[: len(_NODE_KEY)],
            messages[len(_NODE_KEY) :],
        )
        undelivered.clear()
        return *columns, np.ones(columns.shape[1], bool)

    for batch in batches:
        rows, n_columns = (
            np.column_stack([column.to_numpy() for column in batch.columns]).tolist(),
            batch.num_columns,
        )
        for row in rows:
            time, high, low, parent_high, parent_low = row[:sum_start]
            while message := queue.pop_before((time, high, low + 1)):
                if message[: len(_NODE_KEY)] == (time, high, low):
                    row[sum_slice] = map(
                        sum, zip(row[sum_slice], message[len(_NODE_KEY) :], strict=True)
                    )
                else:
                    undelivered.append(message)
                    if len(undelivered) >= capacity:
                        yield flush_undelivered()
            queue.push((time + 1, parent_high, parent_low, 1, *row[sum_slice][1:]))
        yield *np.array(rows, np.int64).T, np.zeros(len(rows), bool)
    while message := queue.pop_before((1,)):
        undelivered.append(message)
        if len(undelivered) >= capacity:
            yield flush_undelivered()
    if undelivered:
        yield flush_undelivered()
