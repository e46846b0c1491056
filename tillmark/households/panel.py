"""A deterministic sample of households with their full purchase history, for low-cost loyalty analysis."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.functions.columns import aliased_columns
from tillmark.operators.households import HOUSEHOLD_KEY, resolve_header_households
from tillmark.operators.joins import split_by_bloom_filter
from tillmark.operators.receipts import with_month_and_eur, drop_null_receipt_keys
from tillmark.sources.readers import Sources
from tillmark.sources.schemas import RECEIPT_KEY
from tillmark.sources.tables import Table
from tillmark.workspace import materialize, create_scratch_database


def in_panel(fraction: float, panel_name: str) -> Column:
    """Return a predicate that samples ``fraction`` of households by hashing the panel name and household key.

    Membership is deterministic across runs, and a larger panel with the same name is a superset of
    a smaller one.
    """
    return F.xxhash64(F.lit(panel_name), *HOUSEHOLD_KEY) / 2.0**64 + 0.5 < fraction


def panel_purchases(
    sources: Sources, fraction: float = 0.1, panel_name: str = "loyalty"
) -> DataFrame:
    """Return every receipt line of the panel households, once per matching header and card row.

    A Bloom filter is applied to the lines at scan time, so few non-panel lines are shuffled for the exact join.
    """
    panel_headers = (
        resolve_header_households(drop_null_receipt_keys(sources.headers), sources)
        .filter(F.col("household").isNotNull() & in_panel(fraction, panel_name))
        .selectExpr(
            *RECEIPT_KEY,
            "household",
            "activity_type",
            "explode(sequence(1, copies)) AS copy",
        )
    )
    # Materializing gives Spark size statistics, so it can broadcast a small panel instead of shuffling the lines.
    materialized_headers = materialize(panel_headers.drop("copy"))
    candidate_lines, _ = split_by_bloom_filter(
        sources.lines, materialized_headers, RECEIPT_KEY
    )
    return with_month_and_eur(candidate_lines.join(materialized_headers, RECEIPT_KEY))


def household_panel_sample(
    spark: SparkSession,
    data_dir: str,
    fraction: float = 0.1,
    database: str | None = None,
) -> DataFrame:
    """Save the panel's purchases to a table and return one row of totals per panel household."""
    table = Table(
        spark, f"{database or create_scratch_database(spark)}.panel_purchases"
    )
    table.save(panel_purchases(Sources.in_folder(spark, data_dir), fraction))
    return (
        table.read()
        .groupBy(*HOUSEHOLD_KEY)
        .agg(
            *aliased_columns(
                receipts=f"count(DISTINCT {', '.join(RECEIPT_KEY)})",
                revenue="double(sum(eur))",
                first_date="min(date_key)",
                last_date="max(date_key)",
            )
        )
    )
