"""Tables whose partitions are split into key ranges, so that a change rewrites only the affected files.

Each range is stored in its own directory, named after its lower bound, and extends to the next range's lower bound.
The table's partition list therefore serves as the range metadata and cannot get out of sync with the files. An
oversized range is split using a recoverable swap, without rewriting any other range.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import chain
from typing import Any

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillmark.sources.tables import Combine, Table, Transform, build_partition_filter
from tillmark.workspace import cached

KEY_RANGE_COLUMN = "key_range"

_MIN_KEY_RANGE = "from_"
_MAX_KEY_LENGTH = 60
_SAMPLES_PER_RANGE = 100

# Maps each partition value to the lower bounds of its key ranges.
RangeBounds = Mapping[Any, set[str]]


@dataclass(frozen=True, eq=False)
class ClusteredTable:
    """A catalog table that is partitioned by one column and then by ranges of a key.

    Attributes:
        cluster_by: The key, starting with the columns in which the rows of a batch are most alike, such as the day.
        range_rows: The rows of a newly cut range. It is cut again at twice that, unless all of its rows have one
            key. Every range is a partition of the catalog, so a very large table needs larger ones.
    """

    spark: SparkSession
    name: str
    partition: str
    cluster_by: Sequence[str]
    description: str = ""
    location: str | None = None
    range_rows: int = 500_000

    def __post_init__(self) -> None:
        if self.range_rows < 1 or not self.cluster_by:
            raise ValueError(
                "A clustered table needs a key, and range_rows must be positive"
            )

    @cached_property
    def files(self) -> Table:
        """The underlying catalog table, including the ``key_range`` partition column."""
        return Table(
            self.spark,
            self.name,
            (self.partition, KEY_RANGE_COLUMN),
            self.cluster_by,
            self.description,
            self.location,
        )

    def create(self, schema: StructType) -> None:
        self.files.create(
            StructType([*schema, StructField(KEY_RANGE_COLUMN, StringType())])
        )

    def read(self) -> DataFrame:
        return self.files.read().drop(KEY_RANGE_COLUMN)

    def merge(self, changes: DataFrame, combine: Combine, keys: Sequence[str]) -> None:
        """Merge like ``Table.merge``, reading and rewriting only the key ranges affected by ``changes``."""
        if not set(self.cluster_by) <= set(keys):
            raise ValueError(
                f"Rows with the same {list(keys)} may lie in different ranges of {self.name}"
            )
        with self._placing(changes) as (assign_ranges, affected_ranges):

            def combine_and_assign_ranges(
                existing_df: DataFrame, incoming_df: DataFrame
            ) -> DataFrame:
                return assign_ranges(
                    combine(
                        existing_df.drop(KEY_RANGE_COLUMN),
                        incoming_df.drop(KEY_RANGE_COLUMN),
                    )
                )

            self.files.merge_into(
                affected_ranges, assign_ranges(changes), combine_and_assign_ranges, keys
            )

    def append_new(self, df: DataFrame) -> None:
        """Append like ``Table.append_new``, reading only the key ranges affected by ``df``."""
        with self._placing(df) as (assign_ranges, affected_ranges):
            if affected_ranges:
                catalog_partitions = set(self.files.partitions())
                existing_ranges = [
                    row for row in affected_ranges if row[:2] in catalog_partitions
                ]
                # The range is derived from the other columns, so omit it from the lookup keys to avoid recomputing it.
                self.files.append_new(
                    assign_ranges(df), existing_ranges, keys=df.columns
                )

    def delete(self, condition: Column) -> int:
        """Delete like ``Table.delete``, rewriting only affected ranges. An emptied range merges into the previous one."""
        return self.files.delete(condition)

    def join_small_ranges(self) -> int:
        """Compact adjacent ranges whose combined row count is at most ``range_rows`` after deletes.

        Returns the number of ranges removed. Other ranges are not rewritten, and a crash at any step loses no data.
        """
        self.files.recover()
        partition_columns = self.files.partition_by
        existing_df = self.files.read()
        range_groups = defaultdict(list)
        for range_stats in sorted(
            self._sizes(existing_df), key=lambda row: row[KEY_RANGE_COLUMN]
        ):
            partition_groups = range_groups[range_stats[0]]
            if (
                partition_groups
                and sum(row["count"] for row in (*partition_groups[-1], range_stats))
                <= self.range_rows
            ):
                partition_groups[-1].append(range_stats)
            else:
                partition_groups.append([range_stats])
        bounds = {
            partition: {
                _MIN_KEY_RANGE,
                *(group[0][KEY_RANGE_COLUMN] for group in range_groups[partition]),
            }
            for partition in range_groups
        }
        groups_to_merge = [
            group
            for group in chain.from_iterable(range_groups.values())
            if len(group) > 1
        ]
        self._place_anew(
            existing_df.filter(
                build_partition_filter(
                    list(chain.from_iterable(groups_to_merge)), partition_columns
                )
            ),
            bounds,
        )
        return sum(len(group) - 1 for group in groups_to_merge)

    @contextmanager
    def _placing(self, df: DataFrame) -> Iterator[tuple[Transform, list[Row]]]:
        """Split ranges that ``df`` would overflow, then yield a range-assignment transform and the affected ranges."""
        if not self.files.exists():
            self.create(df.schema)
        self.files.recover()
        bounds: RangeBounds = defaultdict(lambda: {_MIN_KEY_RANGE})
        for partition, lower_bound in self.files.partitions():
            bounds[partition].add(lower_bound)
        assign_ranges = partial(self._placed, bounds)
        with cached(df):
            affected_ranges = self._sizes(incoming_df := assign_ranges(df))
            if self._cut_overfull(incoming_df, affected_ranges, bounds):
                affected_ranges = self._sizes(assign_ranges(df))
            yield assign_ranges, affected_ranges

    def _sizes(self, df: DataFrame) -> list[Row]:
        return df.groupBy(self.partition, KEY_RANGE_COLUMN).count().collect()

    def _cut_overfull(
        self,
        incoming_df: DataFrame,
        affected_ranges: Sequence[Row],
        bounds: RangeBounds,
    ) -> bool:
        """Split ranges that would become oversized at sampled quantiles. Return whether ``bounds`` was extended."""
        partition_columns = self.files.partition_by
        existing_df = self.files.read().filter(
            build_partition_filter(affected_ranges, partition_columns)
        )
        existing_counts = Counter(
            {row[:2]: row["count"] for row in self._sizes(existing_df)}
        )
        oversized_ranges = [
            row
            for row in affected_ranges
            if existing_counts[row[:2]] + row["count"] > 2 * self.range_rows
        ]
        if not oversized_ranges:
            return False
        samples_per_range = min(self.range_rows, _SAMPLES_PER_RANGE)
        split_points = (
            existing_df.unionByName(incoming_df)
            .filter(build_partition_filter(oversized_ranges, partition_columns))
            .sample(samples_per_range / self.range_rows, seed=0)
            .select(*partition_columns, self._key.alias("_key"))
            .withColumn(
                "_rank",
                F.row_number().over(
                    Window.partitionBy(*partition_columns).orderBy("_key")
                )
                - 1,
            )
            .filter(f"_rank > 0 AND _rank % {samples_per_range} = 0")
            .collect()
        )
        new_split_points = [
            point for point in split_points if point["_key"] not in bounds[point[0]]
        ]
        for point in new_split_points:
            bounds[point[0]].add(point["_key"])
        self._place_anew(
            existing_df.filter(
                build_partition_filter(new_split_points, partition_columns)
            ),
            bounds,
        )
        return bool(new_split_points)

    def _place_anew(self, existing_df: DataFrame, bounds: RangeBounds) -> None:
        self.files.rewrite(
            existing_df,
            lambda df: self._placed(bounds, df).hint(
                "rebalance", *self.files.partition_by
            ),
        )

    def _placed(self, bounds: RangeBounds, df: DataFrame) -> DataFrame:
        key = F.col("_key")
        partition = F.col(self.partition)
        range_lookups = [
            F.when(
                partition.eqNullSafe(value) & (key >= sorted_bounds[1]),
                _binary_search_floor(sorted_bounds, key),
            )
            for value, lower_bounds in bounds.items()
            if len(sorted_bounds := sorted(lower_bounds)) > 1
        ]
        assigned_df = df.withColumn("_key", self._key).withColumn(
            KEY_RANGE_COLUMN, F.coalesce(*range_lookups, F.lit(_MIN_KEY_RANGE))
        )
        return assigned_df.drop("_key")

    @cached_property
    def _key(self) -> Column:
        """The clustering key encoded as a path-safe string. Keys with the same encoding share a range."""
        concatenated_key = F.lower(
            F.concat_ws("_", *(F.col(name).cast("string") for name in self.cluster_by))
        )
        return F.concat(
            F.lit(_MIN_KEY_RANGE),
            F.regexp_replace(
                F.left(concatenated_key, F.lit(_MAX_KEY_LENGTH)), "[^a-z0-9-]", "_"
            ),
        )


def _binary_search_floor(sorted_bounds: Sequence[str], key: Column) -> Column:
    """Return the greatest bound that is less than or equal to ``key``, using binary search."""
    bounds_array = F.split(F.lit(" ".join(sorted_bounds)), " ")
    steps = F.lit(
        [1 << bit for bit in reversed(range(len(sorted_bounds).bit_length()))]
    )

    def advance(index: Column, step: Column) -> Column:
        return F.when(F.get(bounds_array, index + step) <= key, index + step).otherwise(
            index
        )

    return F.get(bounds_array, F.aggregate(steps, F.lit(0), advance))
