"""Checks for loyalty card usage that distorts the cardholder KPIs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.functions.columns import aliased_columns
from tillmark.functions.numbers import safe_divide
from tillmark.functions.periods import truncate_to_month
from tillmark.functions.retail import NO_CARD_KEY
from tillmark.operators.households import resolve_header_households
from tillmark.operators.receipts import (
    materialize_partitioned,
    receipt_totals,
    drop_null_receipt_keys,
)
from tillmark.sources.readers import Sources, read_table
from tillmark.sources.schemas import RECEIPT_KEY, SITE_KEY


def flag_mismatches(sources: Sources) -> DataFrame:
    """Count receipts per site that have a card flag on a line but no household on the header, or vice versa."""
    headers = (
        resolve_header_households(drop_null_receipt_keys(sources.headers), sources)
        .groupBy(*RECEIPT_KEY)
        .agg(*aliased_columns(identified="bool_or(household IS NOT NULL)"))
    )
    site_mismatches = (
        receipt_totals(drop_null_receipt_keys(sources.lines))
        .join(headers, RECEIPT_KEY)
        .groupBy(*SITE_KEY)
        .agg(
            *aliased_columns(
                receipts="count(*)",
                flagged_only="count_if(any_card AND NOT identified)",
                identified_only="count_if(identified AND NOT any_card)",
            )
        )
        .withColumn(
            "mismatch_rate", safe_divide("flagged_only + identified_only", "receipts")
        )
    )
    return materialize_partitioned(site_mismatches, sources)


def find_heavily_used_cards(
    headers: DataFrame, min_sites: int = 5, min_daily_receipts: int = 5
) -> DataFrame:
    """Return the months in which a card reached ``min_sites`` sites, or ``min_daily_receipts`` receipts in one day."""
    card_month_key = ["card_key", "sale_month"]
    by_day = [*card_month_key, "date_key"]
    by_site = [*card_month_key, *SITE_KEY]
    receipts = (
        drop_null_receipt_keys(headers)
        .filter(f"card_key <> '{NO_CARD_KEY}'")
        .select("card_key", *RECEIPT_KEY)
        .distinct()
        .withColumn("sale_month", truncate_to_month())
    )
    return (
        receipts.groupingSets([by_day, by_site], *by_day, *SITE_KEY)
        .count()
        .groupBy(*card_month_key)
        .agg(
            *aliased_columns(
                receipts="sum(count) FILTER (WHERE date_key IS NOT NULL)",
                site_count="count(site_key)",
                max_daily_receipts="max(count) FILTER (WHERE date_key IS NOT NULL)",
            )
        )
        .filter(
            (F.col("site_count") >= min_sites)
            | (F.col("max_daily_receipts") >= min_daily_receipts)
        )
    )


def card_flag_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mismatches between the lines' card flag and the header's household, per site."""
    return flag_mismatches(Sources.in_folder(spark, data_dir))


def overused_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report loyalty cards whose usage suggests a cashier's card or a shared card."""
    return find_heavily_used_cards(read_table(spark, data_dir, "receipt_headers"))
