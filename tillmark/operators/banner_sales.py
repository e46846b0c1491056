"""Monthly sales per banner and per country, with exact receipt counts and no distinct aggregate.

The results are equivalent to joining each line to every matching header, card, site and store. The plan
avoids that join fan-out by weighting rows by their match counts:

1. Aggregate lines and headers to one row per receipt each, and join them one-to-one.
2. Aggregate receipts by site, month and header match counts. The output size scales only with the
   number of sites and months.
3. Attribute each group to its site's banners, weighted by the match count. Each receipt belongs to
   exactly one group, so receipt counts are additive.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tillmark.functions.columns import aliased_columns
from tillmark.functions.numbers import (
    from_limbs,
    split_into_limbs,
    product_limbs,
    to_unscaled_long,
    weighted_sum,
)
from tillmark.functions.periods import truncate_to_month
from tillmark.functions.retail import is_online
from tillmark.operators.headers import join_header_versions
from tillmark.operators.receipts import drop_null_receipt_keys
from tillmark.operators.sites import with_banners
from tillmark.sources.readers import Sources
from tillmark.sources.schemas import RECEIPT_KEY, SITE_KEY

LEVEL_KEY = ["country_key", "is_total", "banner"]

_LIMBS = {
    "eur": product_limbs("cents", "rate"),
    "units": split_into_limbs("thousandths"),
}
_SUM_TYPES = {"eur": DecimalType(38, 8), "units": DecimalType(28, 3)}

# Measure name -> (value to sum, line filter).
_LINE_MEASURES = {
    "revenue": ("eur", "true"),
    "flagged_revenue": ("eur", "is_flagged"),
    "promo_revenue": ("eur", "is_promo"),
    "quantity": ("units", "true"),
    "flagged_quantity": ("units", "is_flagged"),
}
_COUNTS = ["flagged_lines", "receipts", "flagged_receipts"]
_HEADER_COUNT_EXPRS = {
    "store_headers": "IF(online, 0, copies)",
    "online_headers": "IF(online, copies, 0)",
    "store_customers": "IF(NOT online AND cust_id IS NOT NULL, copies, 0)",
    "online_customers": "IF(online AND cust_id IS NOT NULL, copies, 0)",
}


def aggregate_receipt_measures(lines: DataFrame) -> DataFrame:
    """Sum revenue and quantities per receipt, as integer limbs for ``measure_total_sql``. Empty sums are null.

    Callers should set ``is_new`` to false for receipts already counted in an earlier batch, and
    ``is_newly_flagged`` to false for those already counted as flagged.
    """
    input_cols = aliased_columns(
        cents=to_unscaled_long("sal_amt_wtax", 2),
        rate=to_unscaled_long("euro_rate", 6),
        thousandths=to_unscaled_long("sal_unit_qty", 3),
        is_flagged="card_flag <=> '1'",
        is_promo="promo_flag <=> '1'",
    )
    limb_exprs = {
        f"{value}_{index}": limb
        for value in _LIMBS
        for index, limb in enumerate(_LIMBS[value])
    }
    sum_exprs = {
        f"{name}_{index}": f"sum(IF({condition}, {value}_{index}, NULL))"
        for name, (value, condition) in _LINE_MEASURES.items()
        for index in range(len(_LIMBS[value]))
    }
    line_measures = lines.select(*RECEIPT_KEY, *input_cols).select(
        "*", *aliased_columns(**limb_exprs)
    )
    counts = aliased_columns(
        flagged_lines="count_if(is_flagged)", line_count="count(*)"
    )
    totals = line_measures.groupBy(*RECEIPT_KEY).agg(
        *aliased_columns(**sum_exprs), *counts
    )
    return totals.selectExpr(
        "*", "true AS is_new", "flagged_lines > 0 AS is_newly_flagged"
    )


def measure_total_sql(name: str) -> str:
    """Return SQL for the decimal sum of a measure from ``aggregate_receipt_measures`` over a group of receipts."""
    value, _ = _LINE_MEASURES[name]
    total = from_limbs(
        [f"sum({name}_{index})" for index in range(len(_LIMBS[value]))],
        _SUM_TYPES[value].scale,
    )
    return f"CAST({total} AS {_SUM_TYPES[value].simpleString()})"


def aggregate_with_country_total(
    df: DataFrame, keys: list[str], measures: list[Column]
) -> DataFrame:
    """Aggregate by ``keys`` and banner, adding total rows across all banners with ``is_total`` set.

    A null banner forms its own group, separate from the total row.
    """
    grouped = df.groupingSets([[*keys, "banner"], keys], *keys, "banner")
    return grouped.agg(*aliased_columns(is_total="grouping(banner) = 1"), *measures)


def build_receipt_groups(
    receipts: DataFrame, headers: DataFrame, needs_header: Column
) -> DataFrame:
    """Aggregate receipts by site, month and header match counts.

    Args:
        receipts: Output of ``aggregate_receipt_measures`` for the lines to include.
        headers: Headers to include, each representing ``copies`` matches.
        needs_header: True for countries that drop lines without a header. Elsewhere, those lines
            contribute to revenue and quantity, but not to the transaction count.
    """
    valid_headers = drop_null_receipt_keys(headers).withColumn("online", is_online())
    header_counts = valid_headers.groupBy(*RECEIPT_KEY).agg(
        *aliased_columns(
            **{name: f"sum({expr})" for name, expr in _HEADER_COUNT_EXPRS.items()}
        )
    )
    return group_receipts(
        _to_single_receipt_groups(
            receipts.join(header_counts, RECEIPT_KEY, "left"), needs_header
        )
    )


def build_receipt_versions(
    receipts: DataFrame,
    headers: DataFrame,
    sources: Sources,
    needs_header: Column,
    by: Sequence[str],
) -> DataFrame:
    """Build the input to ``group_receipts``, with one row per receipt and distinct value of header columns ``by``.

    ``by`` may include ``online``. Only each receipt's ``is_first`` row should be counted towards sales.
    """
    valid_headers = drop_null_receipt_keys(headers).withColumn("online", is_online())
    joined = join_header_versions(
        receipts, valid_headers, sources, by, _HEADER_COUNT_EXPRS, "left"
    )
    with_header_counts = joined.withColumns(
        {name: F.col(f"all_{name}") for name in _HEADER_COUNT_EXPRS}
    )
    return _to_single_receipt_groups(
        with_header_counts, needs_header, *by, "is_first IS NOT FALSE AS is_first"
    )


def group_receipts(receipts: DataFrame) -> DataFrame:
    """Aggregate receipts that already have header counts to the grain of ``build_receipt_groups``."""
    sum_exprs = {name: measure_total_sql(name) for name in _LINE_MEASURES} | {
        name: f"sum({name})" for name in _COUNTS
    }
    return receipts.groupBy("sale_month", *SITE_KEY, *_HEADER_COUNT_EXPRS).agg(
        *aliased_columns(**sum_exprs)
    )


def merge_receipt_groups(partial_groups: DataFrame) -> DataFrame:
    """Merge partial ``build_receipt_groups`` results computed over separate batches of lines."""
    sum_exprs = {name: f"sum({name})" for name in (*_LINE_MEASURES, *_COUNTS)}
    return partial_groups.groupBy("sale_month", *SITE_KEY, *_HEADER_COUNT_EXPRS).agg(
        *aliased_columns(**sum_exprs)
    )


def banner_sales(
    receipt_groups: DataFrame, stores: DataFrame, by_card: Column
) -> DataFrame:
    """Aggregate sales by ``sale_month``, country and banner, including country totals.

    Args:
        receipt_groups: Output of ``build_receipt_groups``.
        stores: The ``site_stores`` rows to include.
        by_card: True for countries that identify cardholder lines by the card flag. Elsewhere,
            they are identified by a customer id on the header.
    """
    weighted_groups = (
        receipt_groups.join(_site_level_weights(stores), SITE_KEY)
        .withColumn("by_card", by_card)
        .selectExpr(
            "*",
            "coalesce(store_headers * store_matches + online_headers * online_matches, store_matches) AS copies",
            "store_customers * store_matches + online_customers * online_matches AS customer_copies",
        )
        .filter("copies > 0")
    )
    cardholder_weight = "IF(by_card, copies, customer_copies)"
    cardholder_receipts = "CASE WHEN by_card THEN flagged_receipts WHEN customer_copies > 0 THEN receipts ELSE 0 END"
    return weighted_groups.groupBy("sale_month", *LEVEL_KEY).agg(
        *aliased_columns(
            revenue=weighted_sum("revenue", "copies"),
            cardholder_revenue=weighted_sum(
                "IF(by_card, flagged_revenue, revenue)", cardholder_weight
            ),
            promo_revenue=weighted_sum("promo_revenue", "copies"),
            transactions="sum(receipts)",
            cardholder_transactions=f"sum({cardholder_receipts})",
            quantity=weighted_sum("quantity", "copies"),
            cardholder_quantity=weighted_sum(
                "IF(by_card, flagged_quantity, quantity)", cardholder_weight
            ),
        )
    )


def _to_single_receipt_groups(
    receipts: DataFrame, needs_header: Column, *extra_exprs: str
) -> DataFrame:
    """Project each receipt and its header counts as a one-receipt group, dropping any missing a required header."""
    return (
        receipts.filter(F.col("store_headers").isNotNull() | ~needs_header)
        .withColumn("sale_month", truncate_to_month())
        .selectExpr(
            "sale_month",
            *SITE_KEY,
            *_HEADER_COUNT_EXPRS,
            *(
                f"{name}_{index}"
                for name, (value, _) in _LINE_MEASURES.items()
                for index in range(len(_LIMBS[value]))
            ),
            "flagged_lines",
            "bigint(store_headers IS NOT NULL AND is_new) AS receipts",
            "bigint(store_headers IS NOT NULL AND is_newly_flagged) AS flagged_receipts",
            *extra_exprs,
        )
    )


def _site_level_weights(stores: DataFrame) -> DataFrame:
    """Count each site's in-store and online join matches, per banner and in total."""
    match_counts = aliased_columns(
        store_matches="count_if(NOT online)", online_matches="count_if(online)"
    )
    return aggregate_with_country_total(with_banners(stores), SITE_KEY, match_counts)
