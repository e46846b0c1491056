"""Resolve receipts to households.

Most countries identify a household by its loyalty card account; some use the header's customer id
directly. Households are always compared within one country.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmark.functions.columns import aliased_columns, all_not_null
from tillmark.functions.numbers import weighted_amount
from tillmark.functions.periods import DateRange, truncate_to_month
from tillmark.functions.retail import NO_CARD_KEY, is_online
from tillmark.operators.headers import join_header_versions
from tillmark.operators.joins import lookup
from tillmark.operators.receipts import receipt_totals, drop_null_receipt_keys
from tillmark.operators.sites import (
    join_banners,
    join_sites,
    count_site_matches,
    site_stores,
    with_banners,
)
from tillmark.sources.readers import Sources
from tillmark.sources.schemas import RECEIPT_KEY

HOUSEHOLD_KEY = ["country_key", "household"]


def uses_loyalty_cards(sources: Sources) -> Column:
    """Return whether a row's country identifies households by loyalty card."""
    return ~F.col("country_key").isin(list(sources.customer_id_countries))


def card_accounts(cards: DataFrame) -> DataFrame:
    """Count rows per card and nullable account as ``card_copies``, excluding the no-card placeholder."""
    valid_cards = cards.filter(f"card_key <> '{NO_CARD_KEY}'")
    return valid_cards.groupBy("card_key", "account_key").agg(
        *aliased_columns(card_copies="count(*)")
    )


def join_cards(headers: DataFrame, cards: DataFrame, sources: Sources) -> DataFrame:
    """Left join header-derived rows to ``cards`` on ``card_key``. ``cards`` must be no larger than the card table.

    The join strategy is chosen from the source statistics, so the inputs are not measured here.
    """
    cards_fit_broadcast = sources.statistics("cards").fits_broadcast
    return lookup(
        headers,
        cards,
        ["card_key"],
        "left",
        cards_fit_broadcast,
        sources.statistics("receipt_headers"),
    )


def with_card_copies(
    headers: DataFrame, sources: Sources, uses_cards: Column
) -> DataFrame:
    """Add ``copies``: the row count a left join to cards would produce for each header where ``uses_cards`` is true.

    Only duplicate card keys affect the count, and they are usually few enough to broadcast.
    """
    duplicates = sources.statistics("cards").repeated(["card_key"])
    header_stats = sources.statistics("receipt_headers")
    keyed_headers = headers.withColumn(
        "card_key", F.when(uses_cards, F.col("card_key"))
    )
    joined = lookup(
        keyed_headers,
        duplicates.rows,
        ["card_key"],
        "left",
        duplicates.fits_broadcast,
        header_stats,
    )
    return joined.withColumn("copies", F.expr("coalesce(copies, 1)"))


def resolve_header_households(headers: DataFrame, sources: Sources) -> DataFrame:
    """Return one row per header and matching ``household``, or one with a null household if none matches.

    ``copies`` is the number of rows in the card table that link the header to the household.
    """
    uses_cards = uses_loyalty_cards(sources)
    shoppers = headers.withColumns(
        {
            "card_key": F.when(
                uses_cards, F.expr(f"nullif(card_key, '{NO_CARD_KEY}')")
            ),
            "cust_id": F.when(~uses_cards, F.col("cust_id")),
        }
    )
    return join_cards(shoppers, card_accounts(sources.cards), sources).selectExpr(
        *RECEIPT_KEY,
        "activity_type",
        "coalesce(account_key, cust_id) AS household",
        "coalesce(card_copies, 1) AS copies",
    )


def visits(sources: Sources, dates: DateRange | None = None) -> DataFrame:
    """Return the ``resolve_header_households`` rows that have a household, a country and a date within ``dates``.

    Adds ``sale_month`` and ``online``. Partitions for other months are pruned.
    """
    sources = _prune_header_dates(sources, dates)
    headers = sources.headers.filter(all_not_null("country_key", "date_key"))
    if dates is not None:
        headers = headers.filter(dates.contains())
    identified_headers = resolve_header_households(headers, sources).filter(
        "household IS NOT NULL"
    )
    return identified_headers.withColumns(
        {"sale_month": truncate_to_month(), "online": is_online()}
    )


def store_visits(sources: Sources, dates: DateRange | None = None) -> DataFrame:
    """Return ``visits`` with one row for each ``store_key`` that the visit's site belongs to."""
    sources = _prune_header_dates(sources, dates)
    return join_sites(
        visits(sources, dates),
        count_site_matches(site_stores(sources), "store_key"),
        sources,
    )


def banner_visits(sources: Sources, dates: DateRange | None = None) -> DataFrame:
    """Return ``visits`` with one row for each non-null ``banner`` that the visit is attributed to."""
    banners = count_site_matches(
        with_banners(site_stores(sources)), "online", "banner"
    ).filter("banner IS NOT NULL")
    return join_banners(
        visits(sources, dates), banners, _prune_header_dates(sources, dates)
    )


def purchases(sources: Sources, dates: DateRange | None = None) -> DataFrame:
    """Return one row per receipt and household, for receipts within ``dates`` that have lines.

    Line counts and revenues equal those from joining every line to every matching header and card
    row, but both sides are pre-aggregated, so a duplicated receipt produces only one joined row.
    ``first_of_receipt`` flags one row per receipt, so receipts can be counted without a distinct.
    """
    lines = drop_null_receipt_keys(
        sources.pruned(dates=dates, tables=["receipt_lines"]).lines
    )
    sources = _prune_header_dates(sources, dates)
    if dates is not None:
        lines = lines.filter(dates.contains())
    valid_visits = drop_null_receipt_keys(visits(sources, dates))
    sum_exprs = {"copies": "copies", "online": "IF(online, copies, 0)"}
    return join_header_versions(
        receipt_totals(lines), valid_visits, sources, ["household"], sum_exprs
    ).select(
        *HOUSEHOLD_KEY,
        "date_key",
        *aliased_columns(
            sale_month=truncate_to_month(),
            line_count="line_count * copies",
            promo_lines="promo_lines * copies",
            online_lines="line_count * online",
            revenue=weighted_amount("revenue", "copies"),
            promo_revenue=weighted_amount("promo_revenue", "copies"),
            online_revenue=weighted_amount("revenue", "online"),
            first_of_receipt="is_first",
        ),
    )


def _prune_header_dates(sources: Sources, dates: DateRange | None) -> Sources:
    return sources.pruned(dates=dates, tables=["receipt_headers"])
