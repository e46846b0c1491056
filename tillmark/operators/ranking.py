"""Top-k, exact ranks and exact quantiles without sorting a large group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillmark.functions.columns import aliased_columns
from tillmark.operators.joins import lookup
from tillmark.workspace import materialize

# Each log-scale bucket spans about 0.1% of its value, so a few thousand buckets cover any realistic range.
_BUCKETS_PER_LOG_UNIT = 1000


def top_k(
    df: DataFrame, group: Sequence[str], order_by: Sequence[str | Column], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based ``rank``.

    For ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` Spark also applies the limit in
    each input partition, so even a very large group shuffles only ``k`` rows per task.
    """
    rank = F.row_number().over(Window.partitionBy(*group).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def with_positions(
    histogram: DataFrame, group: Sequence[str], value: str, count: str
) -> DataFrame:
    """Add per-group observation counts: ``below`` for smaller values and ``total`` for all values.

    ``histogram`` has one row per group and value. Each group is sorted in one task, which suits
    low-cardinality values such as days; otherwise use ``with_positions_spread``.
    """
    partition_clause = f"PARTITION BY {', '.join(group)}"
    return histogram.selectExpr(
        "*",
        f"sum({count}) OVER ({partition_clause} ORDER BY {value}) - {count} AS below",
        f"sum({count}) OVER ({partition_clause}) AS total",
    )


def with_positions_spread(
    histogram: DataFrame, group: Sequence[str], value: str, count: str
) -> DataFrame:
    """Compute ``with_positions`` for high-cardinality values. Group keys must be non-null.

    Values are assigned to narrow, order-preserving buckets that are sorted in parallel. Only the
    bucket sizes are processed in a single task, to compute each bucket's offset.
    """
    bucket_expr = (
        f"floor(signum({value}) * log1p(abs({value})) * {_BUCKETS_PER_LOG_UNIT})"
    )
    bucketed = materialize(histogram.selectExpr("*", f"{bucket_expr} AS _bucket"))
    keys = [*group, "_bucket"]
    bucket_sizes = bucketed.groupBy(*keys).agg(*aliased_columns(_size=f"sum({count})"))
    offsets = with_positions(bucket_sizes, group, "_bucket", "_size").selectExpr(
        *keys, "below AS _offset", "total"
    )
    bucket_positions = with_positions(bucketed, keys, value, count).drop("total")
    group_positions = lookup(bucket_positions, offsets, keys).withColumn(
        "below", F.expr("below + _offset")
    )
    return group_positions.drop("_bucket", "_offset")


def with_running_total(
    df: DataFrame, group: Sequence[str], order_by: Sequence[str], amount: str
) -> DataFrame:
    """Add ``before``, the sum of ``amount`` over the group's preceding rows. Group keys must be non-null.

    Rows are evenly range-partitioned and the partitions are summed in parallel. At most one group continues
    into each partition from an earlier one, so there is at most one offset per shuffle partition.
    """
    partitioned = materialize(
        df.repartitionByRange(*group, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    keys = [*group, "_range"]
    preceding_ranges = (
        Window.partitionBy(*group)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy(*keys)
        .agg(F.sum(F.sum(amount)).over(preceding_ranges).alias("_carried"))
        .filter("_carried IS NOT NULL")
    )
    running_sum = F.sum(amount).over(
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    preceding_sum = running_sum - F.col(amount) + F.coalesce("_carried", F.lit(0))
    return partitioned.join(F.broadcast(offsets), keys, "left").select(
        *df.columns, preceding_sum.alias("before")
    )


def percentile(value: str, count: str, percent: int) -> Column:
    """Aggregate ``with_positions`` output to the smallest value with at least ``percent``% of data at or below it."""
    return F.expr(
        f"min(CASE WHEN (below + {count}) * 100 >= total * {percent:d} THEN {value} END)"
    )
