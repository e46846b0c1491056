"""Staging tables for computed slices awaiting publication, and cleanup of orphaned tables.

Each staging table is a folder ``temp_data_<label>_job_<run id>_<suffix>`` in the staging area, registered under the
same name in the report's database. The folder holds the data and metadata records describing its contents and expiry.
It persists independently of the application and the catalog, and the metadata has the same lifetime as the data files.

An application deletes only the folders it created. A table owned by another application is marked as dropped
(tombstoned) so it can no longer be published, and every cleanup reports its folder until it is deleted externally.
"""

from __future__ import annotations

import logging
import threading
from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import date, datetime, timedelta
from enum import StrEnum
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tillmark.plans.slices import Slice
from tillmark.sources.records import RecordStore
from tillmark.sources.tables import Table
from tillmark.workspace import ManagedFolder, list_folder

logger = logging.getLogger(__name__)

_STAGED = "staged"
_EXPIRY = "expiry"
_REVIEW = "review"
_DROPPED = "dropped"

# Staging folders created by this application and not yet deleted, keyed by table name.
_own_folders: dict[str, ManagedFolder] = {}


@dataclass(frozen=True)
class ReviewMetadata:
    """Describes a fully staged slice: its ``key``, the country's report ``label`` and the row count (``rows``)."""

    key: Slice
    label: str
    rows: int


@dataclass(frozen=True)
class StagedTable:
    """Metadata for a staging table. Only tables with a ``review`` are meant to persist after their run."""

    name: str
    location: str
    description: str
    created_at: datetime
    expires_at: datetime | None
    review: ReviewMetadata | None
    is_dropped: bool

    def has_expired(self, now: datetime) -> bool:
        return self.expires_at is not None and self.expires_at < now


@dataclass(frozen=True, eq=False)
class StagingArea:
    """Manages the staging tables in ``folder``, including those created by other applications."""

    spark: SparkSession
    database: str
    folder: str

    def tables(self) -> list[StagedTable]:
        """List every staging table whose folder still exists, reading only metadata."""
        return [
            table
            for name in list_folder(self.spark, self.folder)
            if (table := self.find(name))
        ]

    def find(self, name: str) -> StagedTable | None:
        """Return a table's metadata, or ``None`` if its folder is missing or is not a staging table."""
        records = self._records(name)
        metadata = {
            record_name: records.read(record_name) for record_name in records.names()
        }
        if _STAGED not in metadata:
            return None
        staged = metadata[_STAGED]
        expiry = metadata.get(_EXPIRY)
        review = metadata.get(_REVIEW)
        key = review and Slice(date.fromisoformat(review["month"]), review["country"])
        return StagedTable(
            name,
            staged["location"],
            staged["description"],
            datetime.fromisoformat(staged["created_at"]),
            expiry and datetime.fromisoformat(expiry["expires_at"]),
            review and ReviewMetadata(key, review["label"], review["rows"]),
            _DROPPED in metadata,
        )

    def create(self, prefix: str, description: str, now: datetime) -> Table:
        """Write a new table's metadata before any data, so that partially written tables are still tracked."""
        folder = ManagedFolder(self.spark, self.folder, prefix.lower())
        _own_folders[folder.name] = folder
        table = Table(
            self.spark,
            f"{self.database}.{folder.name}",
            description=description,
            location=folder / "rows",
        )
        self._records(folder.name).add(
            _STAGED,
            {"location": table.location, "description": description, "created_at": now},
        )
        return table

    def set_expiry(self, name: str, expires_at: datetime) -> None:
        self._records(name).add(_EXPIRY, {"expires_at": expires_at})

    def offer_for_review(self, name: str, review: ReviewMetadata) -> None:
        self._records(name).add(
            _REVIEW,
            {**review.key._asdict(), "label": review.label, "rows": review.rows},
        )

    def drop(self, name: str) -> str | None:
        """Drop a table from the catalog and delete its folder, or tombstone it and return its path if not owned."""
        name, records = name.rpartition(".")[2], self._records(name)
        if name not in _own_folders and _STAGED not in records:
            raise FileNotFoundError(f"{records.folder} is gone")
        if name not in _own_folders and _DROPPED not in records:
            records.add(
                _DROPPED, {"application": self.spark.sparkContext.applicationId}
            )
        try:
            self.spark.sql(
                "DROP TABLE IF EXISTS IDENTIFIER(:name)",
                {"name": f"{self.database}.{name}"},
            )
        finally:
            if folder := _own_folders.pop(name, None):
                records.discard(_REVIEW)
                folder.remove()
        return None if folder else records.folder

    def _records(self, name: str) -> RecordStore:
        return RecordStore(self.spark, f"{self.folder}/{name.rpartition('.')[2]}")


class StagingSession:
    """Tracks a run's staging tables. As a context manager, it drops them and deletes their files on exit."""

    def __init__(
        self,
        area: StagingArea,
        run_id: str,
        clock: Callable[[], datetime],
        ttl: timedelta,
    ) -> None:
        self._area = area
        self._run_id = run_id
        self._clock = clock
        self._lifetime = ttl
        self._tables: list[str] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        for name in _own_folders.keys() & set(self._tables):
            self._area.drop(name)

    def stage(
        self,
        rows: DataFrame,
        label: str,
        content_description: str,
        expires_at: datetime | None = None,
    ) -> Table:
        """Write ``rows`` to a new staging table that expires at ``expires_at``, or after the session's TTL by default."""
        now = self._clock()
        description = f"{content_description}, staged by run {self._run_id}"
        table = self._area.create(
            f"temp_data_{label}_job_{self._run_id}_", description, now
        )
        self._tables.append(table.name.rpartition(".")[2])
        try:
            self._area.set_expiry(table.name, expires_at or now + self._lifetime)
        except Exception as error:
            logger.warning("%s has no expiry: %s", table.name, error)
        table.create(rows.schema)
        table.append(rows)
        return table


class CleanupStatus(StrEnum):
    SKIPPED = "skipped"
    DONE = "done"
    PARTIAL = "partial"
    FAILED = "failed"


@dataclass
class CleanupResult:
    """Outcome of a cleanup. It is partial while any ``left_over_folders`` (other applications' dropped tables) remain."""

    status: CleanupStatus = CleanupStatus.SKIPPED
    dropped_tables: list[str] = field(default_factory=list)
    left_over_folders: list[str] = field(default_factory=list)


class StagingCleaner:
    """Best-effort cleanup of a staging area, with no limit on the number of tables. Errors are logged as warnings."""

    def __init__(self, area: StagingArea) -> None:
        self.area = area

    def drop_stale(
        self, now: datetime, max_age: timedelta, wait_seconds: float | None = None
    ) -> CleanupResult:
        """Drop expired tables and orphaned ones older than ``max_age``. Tables awaiting review are kept until they expire.

        After ``wait_seconds``, this returns and the cleanup continues in the background.
        """
        progress = CleanupResult(CleanupStatus.PARTIAL)

        def is_stale(table: StagedTable) -> bool:
            return table.has_expired(now) or (
                not (table.review and table.expires_at)
                and table.created_at < now - max_age
            )

        worker = threading.Thread(
            target=self._sweep, args=(is_stale, progress), daemon=True
        )
        worker.start()
        worker.join(wait_seconds)
        if worker.is_alive():
            logger.warning(
                "The cleanup of %s is still running after %s seconds",
                self.area.folder,
                wait_seconds,
            )
        return CleanupResult(
            progress.status,
            list(progress.dropped_tables),
            list(progress.left_over_folders),
        )

    def drop_expired(self, now: datetime) -> CleanupResult:
        """Drop tables whose expiry time has passed, based only on their stored metadata."""
        result = CleanupResult()
        self._sweep(lambda table: table.has_expired(now), result)
        return result

    def list_tables(self) -> list[str]:
        """List the folder names in the staging area."""
        return list_folder(self.area.spark, self.area.folder)

    def remove(self, table: StagedTable, result: CleanupResult) -> None:
        if folder := self.area.drop(table.name):
            logger.warning(
                "%s is dropped, but another application wrote its files, which remain",
                folder,
            )
            result.left_over_folders.append(folder)
        if not table.is_dropped:
            result.dropped_tables.append(f"{self.area.database}.{table.name}")

    def _sweep(
        self, should_drop: Callable[[StagedTable], bool], result: CleanupResult
    ) -> None:
        status, names = CleanupStatus.DONE, []
        try:
            names = self.list_tables()
        except Exception as error:
            logger.warning(
                "The staging tables in %s cannot be listed: %s", self.area.folder, error
            )
            status = CleanupStatus.FAILED
        for name in names:
            try:
                if (table := self.area.find(name)) and (
                    table.is_dropped or should_drop(table)
                ):
                    self.remove(table, result)
            except Exception as error:
                logger.warning("%s cannot be removed: %s", name, error)
                status = CleanupStatus.PARTIAL
        result.status = CleanupStatus.PARTIAL if result.left_over_folders else status
