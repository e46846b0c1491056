"""Streaming deduplication of receipt header versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tillmark.functions.periods import truncate_to_month
from tillmark.operators.receipts import drop_null_receipt_keys
from tillmark.sources.clustered import ClusteredTable
from tillmark.sources.readers import Sources
from tillmark.sources.tables import Table
from tillmark.streaming.feeds import get_table_location, replay
from tillmark.warehouse.headers import get_clustered_header_table
from tillmark.workspace import create_scratch_database


def append_new_versions(
    headers: DataFrame, table: Table | ClusteredTable
) -> DataStreamWriter:
    """Append headers to a table partitioned by month, deduplicating on all columns except ``loaded_at``.

    A duplicate may arrive years later, so no watermark could bound a state store. The output table serves as
    the state instead: each batch is checked against the key ranges it touches, so a retried or
    partially written batch also appends only the missing rows.
    """
    versions = (
        drop_null_receipt_keys(headers)
        .drop("loaded_at")
        .withColumn("sale_month", truncate_to_month())
    )
    table.create(versions.schema)
    return versions.writeStream.foreachBatch(
        lambda batch_df, _: table.append_new(batch_df)
    )


def stream_header_dedup(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Stream all headers, dropping duplicates and resends but keeping corrections."""
    table_name = f"{database or create_scratch_database(spark)}.header_versions"
    table = get_clustered_header_table(
        spark, table_name, get_table_location(folder, "versions")
    )
    sources = Sources.in_folder(spark, data_dir)
    replay(
        sources,
        ["receipt_headers"],
        lambda headers: append_new_versions(headers, table),
        folder,
    )
    return table.read().drop("sale_month")
