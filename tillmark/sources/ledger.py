"""Exactly-once batch appends that tolerate redelivery and writer crashes at any point.

Identical rows may be legitimate, so deduplication is by batch ID rather than by content. Each write attempt goes
to a new directory, which becomes visible only once a ledger entry references it. Small batches are later compacted
the same way: they are rewritten to a new directory, and a single merge record atomically replaces the originals.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillmark.sources.records import RecordStore
from tillmark.workspace import ManagedFolder, list_folder, path_exists

SMALL_FOLDER_MAX_ROWS = 10_000_000

_COMMIT_ENTRY_SCHEMA = "batch_id string, run int, rows long, attempt string"
_MERGE_ENTRY_SCHEMA = "attempt string, rows long, replaces array<string>"

logger = logging.getLogger(__name__)


@dataclass(frozen=True, eq=False)
class AppendOnlyTable:
    """An append-only table written in atomic batches. All data and metadata are stored under ``location``."""

    spark: SparkSession
    location: str
    schema: StructType
    partition_by: Sequence[str] = ()

    def begin_run(self) -> int:
        """Allocate the next run number, starting at 1. A run that fails without committing still consumes its number."""
        runs = RecordStore(self.spark, f"{self.location}/runs")
        run_number = max(map(int, runs.names()), default=0) + 1
        runs.add(
            str(run_number), {"application": self.spark.sparkContext.applicationId}
        )
        return run_number

    def append(self, batch_id: str, df: DataFrame, run_number: int) -> bool:
        """Append a batch, keeping duplicate rows, unless its ID is already committed. Return whether it was appended.

        A redelivered batch is skipped without reading its rows.
        """
        if _hash_batch_id(batch_id) in self._entries:
            logger.info("Batch %s is in %s already", batch_id, self.location)
            return False
        attempt, rows_written = self._attempt(
            df.withColumn("batch_id", F.lit(batch_id)).to(self._stored_schema)
        )
        try:
            self.commit(batch_id, run_number, rows_written, attempt.name)
        except FileExistsError:
            logger.warning(
                "Another run committed batch %s to %s meanwhile",
                batch_id,
                self.location,
            )
            attempt.remove()
            return False
        return True

    def commit(
        self, batch_id: str, run_number: int, row_count: int, attempt: str
    ) -> None:
        """Atomically commit a completed write attempt, making its rows visible to readers."""
        self._entries.add(
            _hash_batch_id(batch_id),
            {
                "batch_id": batch_id,
                "run": run_number,
                "rows": row_count,
                "attempt": attempt,
            },
        )

    def merge_small_batches(self, row_threshold: int = SMALL_FOLDER_MAX_ROWS) -> int:
        """Compact directories with fewer than ``row_threshold`` rows, so readers of streamed data open fewer files.

        Returns the number of directories replaced. Rows keep their ``batch_id`` and the ledger is unchanged, so
        concurrent appends and reads are safe. The replaced directories are then listed by ``leftovers``.
        """
        merge_number = max(map(int, self._merges.names()), default=0) + 1
        small_attempts = {
            attempt: row_count
            for attempt, row_count in self._current().items()
            if 0 < row_count < row_threshold
        }
        if len(small_attempts) < 2:
            return 0
        attempt, rows_written = self._attempt(self._read(list(small_attempts)))
        if rows_written != sum(small_attempts.values()):
            attempt.remove()
            raise OSError(
                f"{sum(small_attempts.values())} rows of {self.location} were to be merged, but {rows_written} were found"
            )
        try:
            self._merges.add(
                str(merge_number),
                {
                    "attempt": attempt.name,
                    "rows": rows_written,
                    "replaces": list(small_attempts),
                },
            )
        except FileExistsError:
            logger.warning("Another run merged batches of %s meanwhile", self.location)
            attempt.remove()
            return 0
        return len(small_attempts)

    def ledger(self) -> DataFrame:
        """Return the commit log: each ``batch_id`` with its committing ``run``, ``rows`` count and ``attempt``."""
        return self._as_table(self._entries, _COMMIT_ENTRY_SCHEMA)

    def read(self) -> DataFrame:
        """Return the rows of all currently committed batches, with their ``batch_id``."""
        return self._read(
            [attempt for attempt, row_count in self._current().items() if row_count]
        )

    def leftovers(self) -> list[str]:
        """List directories that are uncommitted or replaced by compaction. No run or read started later needs them."""
        active_attempts = self._current()
        attempts = list_folder(self.spark, self._rows_folder)
        return [
            f"{self._rows_folder}/{attempt}"
            for attempt in attempts
            if attempt not in active_attempts
        ]

    def _current(self) -> dict[str, int]:
        """Map each directory in the table's current snapshot to its row count."""
        merges = self._as_table(self._merges, _MERGE_ENTRY_SCHEMA).collect()
        replaced = {attempt for merge in merges for attempt in merge.replaces}
        committed = [*self.ledger().collect(), *merges]
        return {
            entry.attempt: entry.rows
            for entry in committed
            if entry.attempt not in replaced
        }

    def _attempt(self, df: DataFrame) -> tuple[ManagedFolder, int]:
        """Write ``df`` to a new attempt directory. Return the directory and the row count read back from it."""
        attempt = ManagedFolder(self.spark, self._rows_folder, prefix="attempt=")
        with attempt.removed_on_error():
            df.hint("rebalance", *self.partition_by).write.parquet(
                attempt.path, "append", self.partition_by
            )
            return attempt, self._read([attempt.name]).count()

    def _as_table(self, records: RecordStore, schema: str) -> DataFrame:
        if not path_exists(self.spark, records.folder):
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.json(records.folder, schema, mode="FAILFAST")

    def _read(self, attempts: Sequence[str]) -> DataFrame:
        if not attempts:
            return self.spark.createDataFrame([], self._stored_schema).limit(0)
        reader = self.spark.read.schema(self._stored_schema).option(
            "basePath", self._rows_folder
        )
        df = reader.parquet(*(f"{self._rows_folder}/{attempt}" for attempt in attempts))
        return df.select(*self._stored_schema.names)

    @property
    def _entries(self) -> RecordStore:
        return RecordStore(self.spark, f"{self.location}/ledger")

    @property
    def _merges(self) -> RecordStore:
        return RecordStore(self.spark, f"{self.location}/merges")

    @property
    def _rows_folder(self) -> str:
        return f"{self.location}/rows"

    @property
    def _stored_schema(self) -> StructType:
        return StructType(
            [*self.schema.toNullable(), StructField("batch_id", StringType())]
        )


def _hash_batch_id(batch_id: str) -> str:
    return hashlib.sha256(batch_id.encode()).hexdigest()
