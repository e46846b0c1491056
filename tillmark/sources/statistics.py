"""Table statistics for join planning: broadcast eligibility and hot key detection.

Statistics affect only the join strategy, never the result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_TASK = 250_000
MAX_HOT_KEYS = 10_000

_BYTES_PER_FIELD = 16
_SAMPLES_PER_TASK = 64


class TableStatistics:
    """Lazily computed, cached statistics for the DataFrame returned by ``loader``."""

    def __init__(
        self, loader: Callable[[], DataFrame], rows_per_task: int = ROWS_PER_TASK
    ) -> None:
        self._read = loader
        self._rows_per_task = rows_per_task
        self._hot_keys: dict[tuple[str, ...], dict[int, int]] = {}
        self._repeated: dict[tuple[str, ...], TableStatistics] = {}

    @cached_property
    def rows(self) -> DataFrame:
        return self._read()

    @cached_property
    def row_count(self) -> int:
        return self.rows.count()

    def assume_row_count(self, count: int) -> None:
        """Use a row count from the caller's own scan instead of running a count."""
        self.row_count = count

    def fits_broadcast(self) -> bool:
        """Whether the rows are within ``spark.sql.autoBroadcastJoinThreshold``.

        The planner's estimate settles it when that is small enough. The estimate is far too high after joins and
        aggregations, so otherwise the rows are measured.
        """
        threshold = self.rows.sparkSession._jconf.autoBroadcastJoinThreshold()
        return threshold > 0 and (
            self._estimated_bytes <= threshold or self._measured_bytes <= threshold
        )

    def repeated(self, keys: Sequence[str]) -> TableStatistics:
        """Return statistics for the duplicate keys: one row per key, with its row count in ``copies``."""

        def find_duplicate_keys() -> DataFrame:
            return (
                self.rows.groupBy(*keys)
                .agg(F.count("*").alias("copies"))
                .filter("copies > 1")
            )

        return self._repeated.setdefault(
            tuple(keys), TableStatistics(find_duplicate_keys, self._rows_per_task)
        )

    def hot_keys(self, keys: Sequence[str]) -> dict[int, int]:
        """Map the ``xxhash64`` of each key with too many rows for one task to the number of tasks it needs.

        Scans the key columns once and shuffles only a sample, which almost certainly detects any key that fills a task.
        Only the ``MAX_HOT_KEYS`` most frequent keys are returned, so a key beyond that cap has at most 0.01% of the rows.
        """
        if tuple(keys) not in self._hot_keys:
            samples_per_task = min(_SAMPLES_PER_TASK, self._rows_per_task)
            sample_df = self.rows.select(*keys).sample(
                samples_per_task / self._rows_per_task, seed=0
            )
            hot_keys_df = (
                sample_df.groupBy(F.xxhash64(*keys))
                .count()
                .filter(F.col("count") > samples_per_task / 2)
            )
            key_counts = hot_keys_df.orderBy(F.desc("count")).take(MAX_HOT_KEYS)
            self._hot_keys[tuple(keys)] = {
                key_hash: math.ceil(2 * count / samples_per_task)
                for key_hash, count in key_counts
            }
        return self._hot_keys[tuple(keys)]

    @cached_property
    def _estimated_bytes(self) -> int:
        return int(
            str(self.rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        )

    @cached_property
    def _measured_bytes(self) -> int:
        size_exprs = (
            f"coalesce(octet_length(string(`{name}`)), 0) + {_BYTES_PER_FIELD}"
            for name in self.rows.columns
        )
        return self.rows.selectExpr(
            f"coalesce(sum({' + '.join(size_exprs)}), 0)"
        ).first()[0]
