"""Upserts and deletes for receipt header tables partitioned by sale month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.functions.columns import all_not_null
from tillmark.functions.periods import truncate_to_month
from tillmark.operators.ranking import top_k
from tillmark.operators.receipts import drop_null_receipt_keys
from tillmark.sources.clustered import ClusteredTable
from tillmark.sources.readers import read_table
from tillmark.sources.schemas import HEADER_DETAIL_COLUMNS, RECEIPT_KEY
from tillmark.sources.tables import Table
from tillmark.warehouse.batches import split_initial_and_monthly_batches
from tillmark.workspace import create_scratch_database

# The default purge: headers past their retention period, and one year of a brand that is not reported.
PURGE_CONDITION = "date_key < DATE '2021-01-01' OR (year(date_key) = 2024 AND lower(business_brand) = 'supeco')"


def get_header_table(
    spark: SparkSession, name: str, location: str | None = None
) -> Table:
    return Table(
        spark,
        name,
        ("sale_month",),
        description="Receipt headers by month of sale",
        location=location,
    )


def get_clustered_header_table(
    spark: SparkSession, name: str, location: str | None = None
) -> ClusteredTable:
    """Return a header table for frequent updates: correcting a day or site-day touches few of a month's key ranges."""
    return ClusteredTable(
        spark,
        name,
        "sale_month",
        RECEIPT_KEY,
        "Receipt headers by month and key range",
        location,
    )


def get_latest_headers(headers: DataFrame) -> DataFrame:
    """Return the latest loaded header per receipt. Detail columns break ties, so arrival order does not matter."""
    newest_first = [
        F.desc_nulls_last(name) for name in ("loaded_at", *HEADER_DETAIL_COLUMNS)
    ]
    return top_k(headers, RECEIPT_KEY, newest_first, 1).drop("rank")


def upsert_headers(table: Table | ClusteredTable, batch: DataFrame) -> None:
    """Idempotently upsert a batch of headers by receipt key.

    Headers with an incomplete key are skipped; the caller decides where to store them.
    """
    changes = drop_null_receipt_keys(batch).withColumn(
        "sale_month", truncate_to_month()
    )
    table.merge(
        changes,
        lambda existing, incoming: get_latest_headers(existing.unionByName(incoming)),
        RECEIPT_KEY,
    )


def header_upsert(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Upsert all headers, batch by batch, into a table with one current row per receipt.

    Batches may be delivered more than once; the first monthly batch is replayed here. Headers with an
    incomplete key cannot identify a receipt and go to a quarantine table.
    """
    database = database or create_scratch_database(spark)
    headers = read_table(spark, data_dir, "receipt_headers")
    Table(spark, f"{database}.current_headers_quarantine").save(
        headers.filter(~all_not_null(*RECEIPT_KEY))
    )
    table = get_clustered_header_table(spark, f"{database}.current_headers")
    initial_batch, monthly_batches = split_initial_and_monthly_batches(headers)
    for batch in (initial_batch, *monthly_batches, *monthly_batches[:1]):
        upsert_headers(table, batch)
    return table.read().drop("sale_month")


def delete_header_rows(
    spark: SparkSession,
    data_dir: str,
    condition: str = PURGE_CONDITION,
    database: str | None = None,
) -> DataFrame:
    """Store all headers, delete those matching the SQL ``condition``, and return the rest."""
    table = get_header_table(
        spark, f"{database or create_scratch_database(spark)}.header_history"
    )
    table.save(
        read_table(spark, data_dir, "receipt_headers").withColumn(
            "sale_month", truncate_to_month()
        )
    )
    table.delete(F.expr(condition))
    return table.read().drop("sale_month")
