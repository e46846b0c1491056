"""Streaming aggregation of receipt lines into daily sales per site."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillmark.functions.columns import aliased_columns, all_not_null
from tillmark.operators.receipts import with_month_and_eur
from tillmark.sources.readers import Sources
from tillmark.sources.schemas import SITE_KEY
from tillmark.sources.tables import Table
from tillmark.streaming.feeds import (
    get_table_location,
    replay,
    override_state_partitions,
)
from tillmark.workspace import create_scratch_database

SITE_DAY_KEY = ["date_key", *SITE_KEY]
STATE_PARTITIONS = 8


def get_site_sales_table(
    spark: SparkSession, name: str, location: str | None = None
) -> Table:
    return Table(spark, name, partition_by=("sale_year",), location=location)


def maintain_site_sales(lines: DataFrame, table: Table) -> DataStreamWriter:
    """Upsert the daily site totals changed by each micro-batch.

    Lines can arrive months late, so there is no watermark. The state is one row per site and day. Batches
    emit cumulative totals, so the upsert is idempotent.
    """
    totals = (
        with_month_and_eur(lines.filter(all_not_null(*SITE_DAY_KEY)))
        .groupBy(*SITE_DAY_KEY)
        .agg(
            *aliased_columns(
                line_count="count(*)",
                revenue="double(sum(eur))",
                card_revenue="coalesce(double(sum(eur) FILTER (WHERE card_flag = '1')), 0)",
                promo_revenue="coalesce(double(sum(eur) FILTER (WHERE promo_flag = '1')), 0)",
                last_loaded_at="max(loaded_at)",
            )
        )
        .withColumn("sale_year", F.year("date_key"))
    )
    table.create(totals.schema)
    return totals.writeStream.outputMode("update").foreachBatch(
        lambda updates, _: table.upsert(updates, SITE_DAY_KEY)
    )


def stream_daily_site_sales(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Stream all lines, including late arrivals, into daily totals per site."""
    table_name = f"{database or create_scratch_database(spark)}.daily_site_sales"
    table = get_site_sales_table(spark, table_name, get_table_location(folder, "sales"))
    sources = Sources.in_folder(spark, data_dir)
    with override_state_partitions(spark, STATE_PARTITIONS):
        replay(
            sources,
            ["receipt_lines"],
            lambda lines: maintain_site_sales(lines, table),
            folder,
        )
    return table.read().drop("sale_year")
