"""Small ``foreachBatch`` state that survives failed or replayed batches. Use ``BucketedStateStore`` for large state."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.sources.tables import Table


@dataclass(frozen=True, eq=False)
class SnapshotStateStore:
    """Store for small state that each batch derives from the previous snapshot, exposed as the view ``name``.

    Batches alternate between two table partitions. A replayed batch therefore starts from the same intact
    snapshot and never double-counts, storage does not grow with the number of batches, and the view only
    points to fully written partitions. With a ``location``, a new process can recover the state even if
    the catalog entry is missing.
    """

    spark: SparkSession
    name: str
    location: str | None = None

    def previous(self, batch_id: int, template_df: DataFrame) -> DataFrame:
        """Return the state before a batch, with the columns of ``template_df``. It is empty for the first batch."""
        snapshots = self._open(self._tagged(batch_id, template_df)).read()
        return snapshots.filter(self._in_force(batch_id - 1)).select(
            *template_df.columns
        )

    def store(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write a batch's snapshot and return the new state. Must be called for every batch."""
        snapshot = self._tagged(batch_id, df)
        self._open(snapshot).overwrite_partitions(snapshot.hint("rebalance", "slot"))
        self._publish(batch_id)
        return self.read()

    def fold(
        self,
        batch_id: int,
        changes: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Apply ``combine`` to the union of the previous state and a batch's ``changes``, and store the result."""
        return self.store(
            batch_id, combine(self.previous(batch_id, changes).unionByName(changes))
        )

    def read(self) -> DataFrame:
        if self.location and not self.spark.catalog.tableExists(self.name):
            snapshots = self._open(self.spark.read.parquet(self.location)).read()
            self._publish(snapshots.agg(F.max("batch_id")).first()[0])
        self.spark.catalog.refreshTable(self._table.name)
        return self.spark.table(self.name)

    @cached_property
    def _table(self) -> Table:
        return Table(
            self.spark,
            f"{self.name}_batches",
            partition_by=("slot",),
            location=self.location,
        )

    def _open(self, snapshot: DataFrame) -> Table:
        if not self._table.exists():
            self._table.create(snapshot.schema)
        return self._table

    def _tagged(self, batch_id: int, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            "*", f"{batch_id:d}L AS batch_id", f"{batch_id % 2:d} AS slot"
        )

    def _in_force(self, batch_id: int) -> str:
        """Build a snapshot's predicate. It also checks the batch id, as an empty batch leaves stale rows in its slot."""
        return f"slot = {batch_id % 2:d} AND batch_id = {batch_id:d}"

    def _publish(self, batch_id: int) -> None:
        snapshot_query = f"SELECT * EXCEPT (batch_id, slot) FROM {self._table.name} WHERE {self._in_force(batch_id)}"
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name} AS {snapshot_query}")
