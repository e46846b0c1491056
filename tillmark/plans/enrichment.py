"""Enriched sales lines, for analysts who need to drill down from a report metric."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.functions.columns import aliased_columns
from tillmark.functions.periods import truncate_to_month
from tillmark.functions.retail import (
    NO_CARD_KEY,
    sale_banner,
    amount_in_euros,
    is_online,
)
from tillmark.operators.households import join_cards
from tillmark.operators.joins import lookup
from tillmark.operators.receipts import drop_null_receipt_keys
from tillmark.operators.sites import site_stores
from tillmark.plans.profiles import Rules
from tillmark.sources.readers import Sources
from tillmark.sources.schemas import RECEIPT_KEY, SITE_KEY


def enrich_sales(
    sources: Sources, rules: Rules, date_filter: Column | None = None
) -> DataFrame:
    """Return the reported lines with their labels, with one row per matching header, card, site and store.

    Rules are applied to each table before the large join. Both sides of that join come directly from
    a shuffle, which lets adaptive query execution split a partition skewed by a very large receipt.
    """
    sources.check(*rules.tables)
    lines = rules.scope(sources.lines, date_filter).withColumns(
        {
            "flagged": F.expr("card_flag <=> '1'"),
            "is_promo": F.expr("promo_flag <=> '1'"),
        }
    )
    return (
        lookup(lines, site_stores(sources).filter(rules.keeps_store), SITE_KEY)
        .join(_labelled_headers(sources, rules, date_filter), RECEIPT_KEY, "left")
        .filter(F.expr("online IS NOT NULL") | ~rules.needs_header)
        .withColumn("by_card", rules.by_card)
        .select(
            *RECEIPT_KEY,
            "store_key",
            *aliased_columns(
                country=rules.label,
                sale_month=truncate_to_month(),
                banner=sale_banner(F.col("online")),
                eur=amount_in_euros().cast("double"),
                sal_unit_qty="sal_unit_qty",
                is_cardholder="IF(by_card, flagged, household IS NOT NULL)",
                household="household",
                is_promo="is_promo",
                has_header="online IS NOT NULL",
            ),
        )
    )


def _labelled_headers(
    sources: Sources, rules: Rules, date_filter: Column | None
) -> DataFrame:
    headers = (
        drop_null_receipt_keys(rules.scope(sources.headers, date_filter))
        .filter(rules.keeps_header)
        .select(
            *RECEIPT_KEY,
            *aliased_columns(
                online=is_online(),
                card_key=F.when(rules.by_card, F.col("card_key")),
                household=F.when(~rules.by_card, F.col("cust_id")),
            ),
        )
    )
    if rules.reads_cards:
        household = F.expr(f"IF(card_key <> '{NO_CARD_KEY}', account_key, household)")
        headers = join_cards(headers, sources.cards, sources).withColumn(
            "household", household
        )
    return headers.select(*RECEIPT_KEY, "online", "household")


def enriched_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the joined, filtered and labelled Italian and Spanish sales lines for all dates."""
    return enrich_sales(Sources.in_folder(spark, data_dir), Rules())
