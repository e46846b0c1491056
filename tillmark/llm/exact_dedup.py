"""Exact deduplication by deterministic naming (Karp, Miller and Rosenberg, 1972).

Texts are split into fixed-size blocks, which are sorted to give equal blocks the same integer id (the ``name``
column). Adjacent ids are then paired and the pairs assigned ids in the same way, until each document has a single id.
Ids are based on byte comparison rather than hashing, so different texts can never collide.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.functions.columns import aliased_columns
from tillmark.llm.arrays import ColumnArrays, map_batches
from tillmark.llm.corpus import (
    get_document_texts,
    deduplicate_by_id,
    collapse_whitespace,
    exclude_documents,
)
from tillmark.operators.joins import aggregate_for_skew_join
from tillmark.workspace import IntermediateTables, materialize

BLOCK_BYTES = 2048

_RANGE_SHIFT = 36


def find_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Group documents by identical text and return each document's ``keep_id``, ``group_size`` and ``kept`` flag.

    Runs of whitespace are collapsed to a single space before comparison. Texts are not trimmed, and null
    equals empty. The smallest ``doc_id`` in each group is kept.
    """
    with IntermediateTables() as scratch:
        block_ids, resolved = (
            _assign_ids_by_sorting(
                _split_into_blocks(get_document_texts(docs), block_bytes), scratch
            ),
            [],
        )
        while True:
            resolved.append(
                block_ids.filter("width = 1").select(
                    "doc_id", F.lit(len(resolved)).alias("level"), "name"
                )
            )
            unresolved = block_ids.filter("width > 1")
            if unresolved.isEmpty():
                break
            block_ids = _assign_ids_by_sorting(
                _pair_adjacent_blocks(unresolved), scratch
            )
        text_ids = reduce(DataFrame.unionByName, resolved)
        groups = aggregate_for_skew_join(
            text_ids, ["level", "name"], keep_id="min(doc_id)", group_size="count(*)"
        )
        members = text_ids.join(groups, ["level", "name"])
        return materialize(
            members.selectExpr(
                "doc_id", "keep_id", "group_size", "doc_id = keep_id AS kept"
            )
        )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` that ``find_exact_duplicates`` marks as kept, with all their columns."""
    docs = deduplicate_by_id(docs)
    return exclude_documents(docs, find_exact_duplicates(docs).filter("NOT kept"))


def _split_into_blocks(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Return one row per block with its ``value``, its ``position`` and the document's block count as ``width``."""
    return (
        texts.select(
            "doc_id", collapse_whitespace("text").cast("binary").alias("bytes")
        )
        .selectExpr(
            "*", f"int(greatest(1, ceil(length(bytes) / {block_bytes:d}))) AS width"
        )
        .selectExpr(
            "doc_id",
            "width",
            f"posexplode(transform(sequence(0, width - 1), n -> substring(bytes, n * {block_bytes:d} + 1, {block_bytes:d})))"
            " AS (position, value)",
        )
    )


def _pair_adjacent_blocks(block_ids: DataFrame) -> DataFrame:
    pairs = block_ids.groupBy(
        "doc_id",
        *aliased_columns(
            width="int((width + 1) div 2)", position="int(position div 2)"
        ),
    )
    left, right = (
        F.max(F.when(F.col("position") % 2 == side, F.col("name"))) for side in (0, 1)
    )
    return pairs.agg(F.concat_ws(",", left, right).cast("binary").alias("value"))


def _assign_ids_by_sorting(blocks: DataFrame, scratch: IntermediateTables) -> DataFrame:
    """Replace each ``value`` with an integer id, ``name``, that two rows share if and only if their values are equal.

    Values are sorted by hash and then by bytes; the hash only balances the range partitions. Equal values may span
    partitions, which spreads a hot value over several tasks. Each task emits the values at its partition
    boundaries, and a value found in several partitions takes the smallest of its ids.
    """
    sorted_blocks = (
        blocks.withColumn("hash", F.xxhash64("value"))
        .repartitionByRange("hash", "doc_id", "position")
        .sortWithinPartitions("hash", "value")
    )
    schema = "doc_id long, width int, position int, name long, border_value binary"
    run_ids = scratch.store(map_batches(sorted_blocks, _assign_run_ids, schema))
    id_mapping = (
        run_ids.filter("doc_id IS NULL")
        .selectExpr("name", "min(name) OVER (PARTITION BY border_value) AS shared_name")
        .filter("name <> shared_name")
    )
    joined = run_ids.filter("doc_id IS NOT NULL").join(
        F.broadcast(id_mapping), "name", "left"
    )
    return joined.selectExpr(
        "doc_id", "width", "position", "coalesce(shared_name, name) AS name"
    )


def _assign_run_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnArrays]:
    """Number the runs of equal values in a sorted partition, then emit a null-``doc_id`` row per boundary value."""
    last_id = TaskContext.get().partitionId() << _RANGE_SHIFT
    last_value = None
    first_hash = None
    boundary_runs: list[tuple[int, int, bytes]] = []
    for batch in batches:
        values, hashes = batch["value"], batch["hash"].to_numpy()
        value_changed = pc.not_equal(values[1:], values[:-1]).to_numpy(
            zero_copy_only=False
        )
        is_run_start = np.r_[values[0].as_py() != last_value, value_changed]
        run_ids = last_id + np.cumsum(is_run_start)
        yield batch["doc_id"], batch["width"], batch["position"], run_ids, pa.nulls(
            len(batch)
        )
        first_hash = hashes[0] if first_hash is None else first_hash
        boundary_hashes = (first_hash, hashes[-1])
        boundary_rows = np.flatnonzero(is_run_start & np.isin(hashes, boundary_hashes))
        boundary_runs = [run for run in boundary_runs if run[0] in boundary_hashes]
        boundary_runs += [
            (hashes[row], run_ids[row], values[row].as_py()) for row in boundary_rows
        ]
        last_id = run_ids[-1]
        last_value = values[-1].as_py()
    if boundary_runs:
        nulls = pa.nulls(len(boundary_runs))
        yield nulls, nulls, nulls, [run_id for _, run_id, _ in boundary_runs], [
            value for _, _, value in boundary_runs
        ]
