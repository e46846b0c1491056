"""Helpers for splitting a stored feed into batches by load time."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmark.functions.periods import (
    AS_OF,
    truncate_to_month,
    month_start,
    timestamp_literal,
)
from tillmark.session import concurrent_partition_writes
from tillmark.workspace import ScratchFolder, list_folder

# By default, earlier years form one initial load and the current year is loaded in monthly batches.
MERGE_FROM = date(AS_OF.year, 1, 1)


def split_initial_and_monthly_batches(
    rows: DataFrame, merge_from: date = MERGE_FROM
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the rows loaded before ``merge_from``, and the rest split by calendar month of ``loaded_at``."""
    is_recent = _is_loaded_since(merge_from)
    return rows.filter(~is_recent), split_by_load_period(
        rows.filter(is_recent), months=1
    )


def get_named_batches(
    rows: DataFrame, merge_from: date = MERGE_FROM
) -> list[tuple[str, DataFrame]]:
    """Return the non-empty initial and monthly batches, paired with their ids ('initial' or yyyy-MM)."""
    history = rows.filter(~_is_loaded_since(merge_from))
    monthly_batches = _group_by_period_start(
        rows.filter(_is_loaded_since(merge_from)), months=1
    )
    initial_batches = [] if history.isEmpty() else [("initial", history)]
    return initial_batches + [
        (f"{start:%Y-%m}", batch) for start, batch in monthly_batches.items()
    ]


def split_by_load_period(rows: DataFrame, months: int) -> list[DataFrame]:
    """Split rows by ``loaded_at`` into calendar periods of ``months`` months (e.g. 3 for quarters), oldest first."""
    return list(_group_by_period_start(rows, months).values())


@contextmanager
def stored_batches_by(rows: DataFrame, months: int) -> Iterator[list[DataFrame]]:
    """Split rows like ``split_by_load_period``, but materialize the batches to avoid a full scan for each.

    A single pass writes the rows to partitioned scratch folders, which are removed when the context exits.
    """
    spark = rows.sparkSession
    folder = ScratchFolder(rows.sparkSession)
    batch_start = F.add_months(
        truncate_to_month("loaded_at"), -((F.month("loaded_at") - 1) % months)
    )
    try:
        with concurrent_partition_writes(spark):
            rows.withColumn("batch_start", batch_start).write.parquet(
                folder / "batches", partitionBy="batch_start"
            )
        partition_dirs = [
            name
            for name in list_folder(spark, folder / "batches")
            if name.startswith("batch_start=")
        ]
        yield [
            spark.read.schema(rows.schema).parquet(folder / f"batches/{name}")
            for name in partition_dirs
        ]
    finally:
        folder.remove()


def _group_by_period_start(rows: DataFrame, months: int) -> dict[date, DataFrame]:
    load_months = [
        row[0]
        for row in rows.select(truncate_to_month("loaded_at")).distinct().collect()
    ]
    period_starts = sorted(
        {month_start(month, -((month.month - 1) % months)) for month in load_months}
    )
    return {
        start: rows.filter(
            _is_loaded_since(start) & ~_is_loaded_since(month_start(start, months))
        )
        for start in period_starts
    }


def _is_loaded_since(cutoff: date) -> Column:
    return F.expr(f"loaded_at >= {timestamp_literal(cutoff)}")
