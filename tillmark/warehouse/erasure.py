"""Erasure of cards and customer ids for long-inactive households, preserving all sales records."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.functions.periods import AS_OF, Period, truncate_to_month, month_start
from tillmark.functions.retail import NO_CARD_KEY
from tillmark.jobs.settings import Settings
from tillmark.operators.joins import lookup
from tillmark.sources.readers import Sources
from tillmark.sources.tables import Table
from tillmark.warehouse.headers import get_header_table
from tillmark.workspace import IntermediateTables, create_scratch_database

# The first day that the scheduled report reads, so that erasing up to it cannot change the report.
DEFAULT_CUTOFF = Period.before(AS_OF, Settings.last_n_months).with_history().first

logger = logging.getLogger(__name__)


def erase_inactive(headers: Table, cards: Table, cutoff: date) -> list[str]:
    """Null the ids in a header table (see ``get_header_table``) unused since ``cutoff``, and delete their cards.

    A card is also retained if it shares an account with an active card. Only months containing an id to erase are
    rewritten, and erased ids are never copied to scratch space. The operation is idempotent, and rerunning it
    completes an interrupted erasure. Returns, and logs a warning for, any orphaned folders that crashed writers
    left next to the two tables, since those may contain erased ids until they are removed.
    """
    headers.recover()
    cards.recover()
    recent_headers = headers.read().filter(
        (F.col("sale_month") >= month_start(cutoff)) & (F.col("date_key") >= cutoff)
    )
    with IntermediateTables() as scratch:
        active_customers = scratch.store(
            recent_headers.selectExpr("cust_id", "cust_id AS kept_customer")
            .dropna()
            .distinct()
        )
        active_cards = scratch.store(
            recent_headers.filter(F.col("card_key") != NO_CARD_KEY)
            .select("card_key")
            .distinct()
        )
        active_accounts = scratch.store(
            lookup(cards.read(), active_cards, ["card_key"])
            .select("account_key")
            .distinct()
        )
        linked_cards = lookup(cards.read(), active_accounts, ["account_key"]).select(
            "card_key"
        )
        no_card_sentinel = headers.spark.range(1).select(F.lit(NO_CARD_KEY))
        retained_card_keys = (
            active_cards.union(linked_cards).union(no_card_sentinel).distinct()
        )
        card_allowlist = scratch.store(
            retained_card_keys.selectExpr("card_key", "card_key AS kept_card")
        )

        def join_retained_ids(df: DataFrame) -> DataFrame:
            return lookup(
                lookup(df, card_allowlist, ["card_key"], "left"),
                active_customers,
                ["cust_id"],
                "left",
            )

        def nullify_inactive_ids(df: DataFrame) -> DataFrame:
            redacted_df = join_retained_ids(df).withColumns(
                {"card_key": F.col("kept_card"), "cust_id": F.col("kept_customer")}
            )
            return redacted_df.hint("rebalance", "sale_month")

        headers_to_redact = join_retained_ids(headers.read()).filter(
            "NOT (card_key <=> kept_card AND cust_id <=> kept_customer)"
        )
        headers.rewrite(headers_to_redact, nullify_inactive_ids)
        retained_cards = scratch.store(
            lookup(cards.read(), card_allowlist, ["card_key"]).select(
                *cards.read().columns
            )
        )
        if retained_cards.count() < cards.read().count():
            cards.save(retained_cards)
    if orphaned_folders := headers.leftovers() + cards.leftovers():
        logger.warning("Erased ids may remain in %s", ", ".join(orphaned_folders))
    return orphaned_folders


def inactive_household_erasure(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = DEFAULT_CUTOFF,
    database: str | None = None,
) -> DataFrame:
    """Store all headers and cards, erase the inactive households from both, and return the headers."""
    sources = Sources.in_folder(spark, data_dir)
    database = database or create_scratch_database(spark)
    sources.check("receipt_headers", "cards")
    headers = get_header_table(spark, f"{database}.header_history")
    cards = Table(spark, f"{database}.card_history")
    headers.save(sources.headers.withColumn("sale_month", truncate_to_month()))
    cards.save(sources.cards)
    erase_inactive(headers, cards, cutoff)
    return headers.read().drop("sale_month")
