"""Storage for large ``foreachBatch`` state, where a batch reads only affected buckets and writes only changed keys.

Keys are hashed into buckets. Each bucket has its own log of a few segments, each written by one batch, and
the newest segment containing a key holds that key's current rows. A batch writes to slots that no current segment
uses, then atomically commits a manifest of all buckets' segments. A failed batch therefore changes nothing, and
a retried batch sees the same starting state.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import KW_ONLY, dataclass
from functools import cached_property
from itertools import count, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillmark.operators.joins import split_by_keys
from tillmark.sources.records import RecordStore
from tillmark.sources.tables import Table

# Each key hashes to one of these cells. A bucket is a contiguous range of cells, identified by its first cell.
CELLS = 4096

_PARTITION_SCHEMA = "batch_id long, bucket int, slot int"


class Segment(NamedTuple):
    slot: int
    rows: int


# The segments of each bucket, oldest first.
SegmentsByBucket = Mapping[int, Sequence[Segment]]


@dataclass(frozen=True, eq=False)
class BucketedStateStore:
    """State keyed by ``keys`` and exposed as the view ``name``. Set ``location`` to recover it in a new catalog.

    Attributes:
        bucket_by: The subset of ``keys`` used for bucketing, by default all of them. Columns whose values tend
            to be shared within a batch, such as the date, reduce the number of buckets it touches.
        bucket_rows: Target row count per bucket. Buckets split as the state grows.
        span: Maximum segments per bucket. At this limit a batch also compacts the newest segments. Older, larger
            ones are compacted only once the newer ones reach their size, which limits write amplification.
        live: A SQL predicate that may only become stricter over time. Rows that fail it are expired or
            deleted: they are hidden from reads and physically removed at their bucket's next full compaction.
    """

    spark: SparkSession
    name: str
    location: str | None = None
    _: KW_ONLY
    keys: Sequence[str]
    bucket_by: Sequence[str] = ()
    bucket_rows: int = 250_000
    span: int = 8
    live: str = "true"

    def __post_init__(self) -> None:
        if (
            not set(self.bucket_by) <= set(self.keys)
            or min(self.bucket_rows, self.span) < 1
        ):
            raise ValueError(
                "bucket_by must be among the keys, and bucket_rows and span must be positive"
            )

    def update(
        self,
        batch_id: int,
        changes: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Upsert the changed keys and return their previous rows.

        ``combine`` receives the union of those rows and ``changes``. It must return at least one row per key, even
        if only a tombstone (a row that is not ``live``). Retrying the last batch is allowed and writes nothing.
        """
        committed_ids = sorted(map(int, self._versions.names()))
        if committed_ids and committed_ids[-1] > batch_id:
            raise ValueError(
                f"{self.name} is at batch {committed_ids[-1]}, so it does not go with batch {batch_id}"
            )
        prior_ids = [
            committed_id for committed_id in committed_ids if committed_id < batch_id
        ]
        manifest = self._version(prior_ids[-1]) if prior_ids else {0: []}
        if not self._table.exists():
            self._table.create(
                StructType([*changes.schema, *StructType.fromDDL(_PARTITION_SCHEMA)])
            )
        change_counts = dict(
            changes.groupBy(self._per_bucket({bucket: bucket for bucket in manifest}))
            .count()
            .collect()
        )
        affected_rows, _ = split_by_keys(
            self._rows({bucket: manifest[bucket] for bucket in change_counts}),
            changes,
            self.keys,
        )
        previous_rows = self._latest(affected_rows)
        if batch_id in committed_ids:
            manifest = self._version(batch_id)
        else:
            manifest = self._write(
                batch_id,
                manifest,
                change_counts,
                changes,
                combine(previous_rows.unionByName(changes)),
            )
            self._versions.add(str(batch_id), {"buckets": manifest})
        self._publish(manifest)
        for prior_id in prior_ids[:-1]:
            self._versions.discard(str(prior_id))
        return previous_rows

    def read(self) -> DataFrame:
        """Return the state as of the last committed batch."""
        last_batch_id = max(map(int, self._versions.names()), default=None)
        return self._latest(
            self._rows({} if last_batch_id is None else self._version(last_batch_id))
        )

    def _write(
        self,
        batch_id: int,
        prior_manifest: SegmentsByBucket,
        change_counts: Mapping[int, int],
        changes: DataFrame,
        df: DataFrame,
    ) -> SegmentsByBucket:
        """Write a segment to each bucket in ``change_counts`` and return the updated manifest of all buckets."""
        manifest = dict(prior_manifest)
        to_compact = {}
        slots = {}
        bucket_ends = dict(pairwise([*sorted(prior_manifest), CELLS]))
        for bucket, new_row_count in change_counts.items():
            segments = prior_manifest[bucket]
            retained_count = self._staying(segments, new_row_count)
            to_compact[bucket] = segments[retained_count:]
            max_segment_rows = max(
                [new_row_count, *(segment.rows for segment in segments)]
            )
            split_count = (
                1 if retained_count else math.ceil(max_segment_rows / self.bucket_rows)
            )
            free_slot = next(
                slot
                for slot in count()
                if all(slot != segment.slot for segment in segments)
            )
            for sub_bucket in range(
                bucket,
                bucket_ends[bucket],
                math.ceil((bucket_ends[bucket] - bucket) / split_count),
            ):
                manifest[sub_bucket], slots[sub_bucket] = (
                    segments[:retained_count],
                    free_slot,
                )
        if any(to_compact.values()):
            # Keep tombstones while an older segment is retained, or their keys' older rows would reappear.
            tombstone_filter = _build_segment_filter(
                {
                    bucket: to_compact[bucket]
                    for bucket in to_compact
                    if manifest[bucket]
                }
            )
            _, unchanged_rows = split_by_keys(
                self._rows(to_compact), changes, self.keys
            )
            df = df.unionByName(
                self._latest(unchanged_rows, also_dead=tombstone_filter)
            )
        metadata_cols = {
            "batch_id": F.lit(batch_id),
            "bucket": self._per_bucket({bucket: bucket for bucket in manifest}),
            "slot": self._per_bucket(
                {bucket: slots.get(bucket, -1) for bucket in manifest}
            ),
        }
        self._table.overwrite_partitions(
            df.withColumns(metadata_cols).hint("rebalance", "bucket")
        )
        written_rows = self._rows(
            {bucket: [Segment(slot, 0)] for bucket, slot in slots.items()}
        )
        for bucket, row_count in (
            written_rows.filter(F.col("batch_id") == batch_id)
            .groupBy("bucket")
            .count()
            .collect()
        ):
            manifest[bucket] = [*manifest[bucket], Segment(slots[bucket], row_count)]
        return manifest

    def _staying(self, segments: Sequence[Segment], new_row_count: int) -> int:
        """Return how many of a bucket's oldest segments to exclude from compaction."""
        sizes = [*(segment.rows for segment in segments), new_row_count]
        if new_row_count > 2 * max(self.bucket_rows, sum(sizes[:-1])):
            return 0
        if len(segments) < self.span:
            return len(segments)
        return next(
            (i for i in range(self.span) if sizes[i] <= sum(sizes[i + 1 :])),
            self.span - 1,
        )

    def _per_bucket(self, values: Mapping[int, int]) -> Column:
        """Build a column that looks up each row's bucket in ``values``."""
        cell_values = [
            str(values[start])
            for start, end in pairwise([*sorted(values), CELLS])
            for _ in range(start, end)
        ]
        cell_index = F.pmod(
            F.xxhash64(*(self.bucket_by or self.keys)), F.lit(CELLS)
        ).cast("int")
        return F.get(
            F.split(F.lit(",".join(cell_values)), ",").cast("array<int>"), cell_index
        )

    def _rows(self, manifest: SegmentsByBucket) -> DataFrame:
        return self._table.read().filter(_build_segment_filter(manifest))

    def _latest(self, df: DataFrame, also_dead: str = "false") -> DataFrame:
        latest_rows = df.selectExpr("*", self._is_latest).filter(
            f"is_latest AND (({self.live}) OR {also_dead})"
        )
        return latest_rows.drop("batch_id", "bucket", "slot", "is_latest")

    def _publish(self, manifest: SegmentsByBucket) -> None:
        flagged_sql = f"SELECT *, {self._is_latest} FROM {self._table.name} WHERE {_build_segment_filter(manifest)}"
        latest_sql = f"SELECT * EXCEPT (batch_id, bucket, slot, is_latest) FROM ({flagged_sql}) WHERE is_latest"
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.name} AS {latest_sql} AND ({self.live})"
        )

    def _version(self, batch_id: int) -> SegmentsByBucket:
        buckets = self._versions.read(str(batch_id))["buckets"]
        return {
            int(bucket): [Segment(*segment) for segment in buckets[bucket]]
            for bucket in buckets
        }

    @property
    def _is_latest(self) -> str:
        return f"batch_id = max(batch_id) OVER (PARTITION BY {', '.join(self.keys)}) AS is_latest"

    @cached_property
    def _table(self) -> Table:
        return Table(
            self.spark,
            f"{self.name}_batches",
            partition_by=("bucket", "slot"),
            location=self.location,
        )

    @cached_property
    def _versions(self) -> RecordStore:
        return RecordStore(self.spark, self._table.beside("versions"))


def _build_segment_filter(manifest: SegmentsByBucket) -> str:
    """Build a filter on partition columns only, so partition pruning skips all other segments' files."""
    slot_buckets: dict[int, list[str]] = {}
    for bucket, segments in manifest.items():
        for segment in segments:
            slot_buckets.setdefault(segment.slot, []).append(str(bucket))
    return (
        " OR ".join(
            f"(slot = {slot} AND bucket IN ({', '.join(slot_buckets[slot])}))"
            for slot in slot_buckets
        )
        or "false"
    )
