"""Crash-safe partition replacement.

Spark overwrites a partition by deleting it and then moving the new files in, so a crash between the two loses
rows that may exist nowhere else. A swap therefore has three steps:

1. Stage: write the new rows next to the table. A crash here leaves the table unchanged.
2. Commit: write one record listing the replaced partitions. Readers now get those partitions from the staged data.
3. Apply: overwrite the table from the staged data and mark the record as applied. If this step is interrupted,
   the next writer retries it using only the record and the staged data.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

from tillmark.sources.records import RecordStore
from tillmark.workspace import ManagedFolder, list_folder, read_managed_folder

_PENDING, _APPLIED = "pending", "applied"


@dataclass(frozen=True, eq=False)
class PartitionSwap:
    """A change that overwrites the ``filled`` partitions with ``rows`` staged in ``folder`` and drops the ``emptied`` ones.

    If ``is_whole`` is true, the staged rows replace the entire table.
    """

    folder: str
    rows: DataFrame
    filled: Sequence[Row]
    emptied: Sequence[Row]
    is_whole: bool


@dataclass(frozen=True, eq=False)
class PartitionSwapLog:
    """The commit log of a table's swaps, each stored in its own subfolder of ``folder``."""

    spark: SparkSession
    folder: str

    def new_folder(self) -> ManagedFolder:
        return ManagedFolder(self.spark, self.folder, prefix=f"{time.time_ns()}-")

    def commit(self, swap: PartitionSwap) -> None:
        """Commit the swap, making its staged rows visible to readers."""
        schema = swap.rows.schema

        def serialize(partitions: Sequence[Row]) -> list[dict[str, object]]:
            return [
                {name: schema[name].toInternal(row[name]) for name in row.asDict()}
                for row in partitions
            ]

        metadata = {
            "filled": serialize(swap.filled),
            "emptied": serialize(swap.emptied),
            "is_whole": swap.is_whole,
        }
        RecordStore(self.spark, swap.folder).add(
            _PENDING, {"schema": schema.jsonValue(), **metadata}
        )

    def mark_applied(self, swap: PartitionSwap) -> None:
        RecordStore(self.spark, swap.folder).rename(_PENDING, _APPLIED)

    def pending(self) -> list[PartitionSwap]:
        """Return the swaps that are committed but not yet applied, oldest first."""
        return [
            self._read(record_store)
            for record_store in self._records()
            if _PENDING in record_store
        ]

    def leftovers(self) -> list[str]:
        """Return orphaned folders from swaps that were never committed or that another writer applied. They are never read."""
        return [
            record_store.folder
            for record_store in self._records()
            if _PENDING not in record_store
        ]

    def _records(self) -> list[RecordStore]:
        return [
            RecordStore(self.spark, f"{self.folder}/{name}")
            for name in list_folder(self.spark, self.folder)
        ]

    def _read(self, record_store: RecordStore) -> PartitionSwap:
        record = record_store.read(_PENDING)
        schema = StructType.fromJson(record["schema"])
        filled, emptied = (
            [
                Row(
                    **{name: schema[name].fromInternal(values[name]) for name in values}
                )
                for values in record[key]
            ]
            for key in ("filled", "emptied")
        )
        staged_df = read_managed_folder(self.spark, record_store.folder, schema)
        return PartitionSwap(
            record_store.folder, staged_df, filled, emptied, record["is_whole"]
        )
