"""Aggregate receipt lines to receipts.

Jobs aggregate lines to one row per receipt before joining headers. Partial aggregation runs in the scan
tasks, so a receipt of any size shuffles one row per task. The output is partitioned by receipt key,
so the join needs no second shuffle of the largest table.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.functions.columns import aliased_columns, all_not_null
from tillmark.functions.periods import truncate_to_month
from tillmark.functions.retail import amount_in_euros
from tillmark.session import session_setting
from tillmark.sources.readers import RECEIPT_TABLES, Sources
from tillmark.sources.schemas import RECEIPT_KEY
from tillmark.workspace import materialize

# Rows are aggregated before being held in memory, so a task can read this many times the rows it could join.
_REDUCTION_FACTOR = 8


def drop_null_receipt_keys(df: DataFrame) -> DataFrame:
    """Drop lines or headers with a null in any receipt key column."""
    return df.filter(all_not_null(*RECEIPT_KEY))


def with_month_and_eur(lines: DataFrame) -> DataFrame:
    """Add ``sale_month`` and ``eur``, treating a null amount or exchange rate as zero."""
    return lines.withColumns(
        {
            "sale_month": truncate_to_month(),
            "eur": F.coalesce(amount_in_euros(), F.lit(0)),
        }
    )


def receipt_totals(lines: DataFrame) -> DataFrame:
    """Aggregate lines to one row per receipt key, including keys with nulls. Spark prunes unused measures."""
    return (
        with_month_and_eur(lines)
        .groupBy(*RECEIPT_KEY)
        .agg(
            *aliased_columns(
                line_count="count(*)",
                revenue="sum(eur)",
                promo_lines="count_if(promo_flag = '1')",
                promo_revenue="sum(IF(promo_flag = '1', eur, 0))",
                quantity="coalesce(sum(sal_unit_qty), 0)",
                any_card="bool_or(card_flag <=> '1')",
            )
        )
    )


def estimate_task_count(count: int, sources: Sources) -> int:
    """Estimate the task count for ``count`` lines and headers, rounded up to full waves so no core is left idle."""
    cores = sources.spark.sparkContext.defaultParallelism
    return cores * max(
        math.ceil(count / (cores * _REDUCTION_FACTOR * sources.rows_per_task)), 1
    )


def materialize_partitioned(df: DataFrame, sources: Sources) -> DataFrame:
    """Materialize an aggregate over the receipts of ``sources``, scaling the task count with their row count."""
    with in_parts(df.sparkSession, sources):
        return materialize(df)


@contextmanager
def in_parts(
    spark: SparkSession, sources: Sources, count: int | None = None
) -> Iterator[None]:
    """Temporarily scale partition counts to the number of lines and headers in ``sources``, or ``count`` if given.

    Spark sizes tasks by compressed bytes. A receipt takes a few bytes compressed, but hundreds in the hash tables
    and sorts that join its lines to its headers. Scans and shuffles are therefore sized by row count.
    """
    if count is None:
        count = sum(sources.statistics(table).row_count for table in RECEIPT_TABLES)
    num_tasks = estimate_task_count(count, sources)
    if num_tasks <= spark.sparkContext.defaultParallelism:
        yield
        return
    with (
        session_setting(spark, "spark.sql.files.minPartitionNum", str(num_tasks)),
        session_setting(spark, "spark.sql.shuffle.partitions", str(num_tasks)),
        session_setting(
            spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
        ),
    ):
        yield
