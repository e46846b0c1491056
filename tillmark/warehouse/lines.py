"""Exactly-once ingestion and cleanup for receipt line tables partitioned by sale month.

The stored lines may be the only copy. Each cleanup therefore reads only the table itself, and is safe to rerun
after a crash at any step.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DateType, StructField, StructType

from tillmark.functions.columns import aliased_columns
from tillmark.functions.periods import before, truncate_to_month, month_start
from tillmark.operators.receipts import with_month_and_eur
from tillmark.sources.ledger import AppendOnlyTable
from tillmark.sources.schemas import SCHEMAS, validate_schema
from tillmark.sources.tables import Table

STORED_LINES_SCHEMA = StructType(
    [*SCHEMAS["receipt_lines"], StructField("sale_month", DateType())]
)


def get_append_only_line_table(spark: SparkSession, location: str) -> AppendOnlyTable:
    return AppendOnlyTable(
        spark, location, STORED_LINES_SCHEMA, partition_by=["sale_month"]
    )


def append_batches(
    table: AppendOnlyTable, batches: Iterable[tuple[str, DataFrame]]
) -> list[str]:
    """Append batches in order as one run, skipping those already committed, and return the appended ids."""
    run, appended_ids = table.begin_run(), []
    for batch_id, lines in batches:
        validate_schema("receipt_lines", lines.schema)
        if table.append(batch_id, with_sale_month(lines), run):
            appended_ids.append(batch_id)
    return appended_ids


def append_feed(
    lines: DataFrame, table: AppendOnlyTable, feed: str
) -> DataStreamWriter:
    """Begin a streaming run that appends each micro-batch exactly once, even if Spark replays it after a crash.

    Batches are committed as ``<feed>/<batch_id>``. Spark assigns batch ids per checkpoint, so a stream that starts
    from a new checkpoint needs its own ``feed`` name.
    """
    validate_schema("receipt_lines", lines.schema)
    run = table.begin_run()

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        table.append(f"{feed}/{batch_id}", batch, run)

    return with_sale_month(lines).writeStream.foreachBatch(append_batch)


def get_or_create_line_table(
    spark: SparkSession, name: str, location: str | None = None
) -> Table:
    """Return the line table, registering it in the catalog if needed and preserving any data at ``location``."""
    table = Table(
        spark,
        name,
        ("sale_month",),
        description="Receipt lines by month of sale",
        location=location,
    )
    table.create(STORED_LINES_SCHEMA)
    return table


def with_sale_month(lines: DataFrame) -> DataFrame:
    return lines.withColumn("sale_month", truncate_to_month())


def purge_lines(table: Table, cutoff: date) -> int:
    """Delete lines dated before ``cutoff`` or with a zero sale amount. Rows where the predicate is null are kept."""
    return table.delete(before(cutoff) | (F.col("sal_amt_wtax") == 0))


def deduplicate_lines(table: Table, first_month: date) -> None:
    """Remove exact duplicates from ``first_month`` onwards, for use when a feed has been resending lines."""
    lines_in_scope = table.read().filter(
        F.col("sale_month") >= month_start(first_month)
    )
    table.rewrite(
        lines_in_scope, lambda lines: lines.distinct().hint("rebalance", "sale_month")
    )


def drop_lines_without_rate(table: Table) -> None:
    """Atomically overwrite the table with only the lines that have a euro rate.

    The rewrite is skipped if no rate is null, e.g. after recovery completes a crashed writer's overwrite. This
    check uses the null counts in the file statistics, so it does not scan the rows.
    """
    table.recover()
    lines = table.read()
    if not lines.filter("euro_rate IS NULL").isEmpty():
        table.save(lines.filter("euro_rate IS NOT NULL"), is_arranged=True)


def aggregate_line_totals(lines: DataFrame, *group_keys: str) -> DataFrame:
    """Aggregate ``line_count`` and ``revenue`` by ``group_keys`` and sale month."""
    return (
        with_month_and_eur(lines)
        .groupBy(*group_keys, "sale_month")
        .agg(*aliased_columns(line_count="count(*)", revenue="double(sum(eur))"))
    )
