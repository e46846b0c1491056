"""Monthly sales KPIs, computed with each country's reporting rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.functions.columns import aliased_columns
from tillmark.functions.numbers import (
    cast_to_doubles,
    safe_divide,
    round_to_whole_units,
)
from tillmark.operators.banner_sales import (
    LEVEL_KEY,
    banner_sales,
    group_receipts,
    build_receipt_groups,
    aggregate_receipt_measures,
    build_receipt_versions,
    aggregate_with_country_total,
)
from tillmark.operators.households import with_card_copies
from tillmark.operators.receipts import materialize_partitioned
from tillmark.operators.sites import site_stores
from tillmark.plans.profiles import Rules
from tillmark.plans.retention import (
    SHOPPER_KEY,
    join_reported_banners,
    with_household,
    with_shopper,
)
from tillmark.sources.readers import Sources


def filter_reported_headers(
    sources: Sources, rules: Rules, date_filter: Column | None
) -> DataFrame:
    """Filter headers by the rules and add ``copies``, the row count a join to cards would produce for each."""
    headers = rules.scope(sources.headers, date_filter).filter(rules.keeps_header)
    if rules.reads_cards:
        return with_card_copies(headers, sources, rules.by_card)
    return headers.withColumn("copies", F.lit(1))


def aggregate_site_months(
    sources: Sources, rules: Rules, date_filter: Column | None
) -> DataFrame:
    """Aggregate the reported sales that match ``date_filter`` using ``build_receipt_groups``."""
    receipts = aggregate_receipt_measures(rules.scope(sources.lines, date_filter))
    return build_receipt_groups(
        receipts,
        filter_reported_headers(sources, rules, date_filter),
        rules.needs_header,
    )


def build_shopper_receipts(
    sources: Sources, rules: Rules, date_filter: Column | None
) -> DataFrame:
    """Build receipt versions by shopper, so that sales and household metrics share one join of lines to headers."""
    receipts = aggregate_receipt_measures(rules.scope(sources.lines, date_filter))
    headers = with_shopper(filter_reported_headers(sources, rules, date_filter), rules)
    return build_receipt_versions(
        receipts,
        headers,
        sources,
        rules.needs_header,
        by=["online", "shopper", "is_visit"],
    )


def sales_kpis(receipt_groups: DataFrame, sources: Sources, rules: Rules) -> DataFrame:
    """Compute monthly revenue, transactions and quantities per banner and country from ``aggregate_site_months``."""
    return banner_sales(
        receipt_groups, site_stores(sources).filter(rules.keeps_store), rules.by_card
    )


def with_household_counts(kpis: DataFrame, household_counts: DataFrame) -> DataFrame:
    """Left join ``household_counts`` to the KPIs on ``report_month``, country and banner.

    Only sales determine the output rows: a banner with no sales in a month has no row.
    """
    level_condition = " AND ".join(f"kpis.{key} <=> counts.{key}" for key in LEVEL_KEY)
    return (
        kpis.alias("kpis")
        .join(
            household_counts.alias("counts"),
            F.expr(f"sale_month = report_month AND {level_condition}"),
            "left",
        )
        .selectExpr("kpis.*", f"counts.* EXCEPT (report_month, {', '.join(LEVEL_KEY)})")
        .fillna(0, ["households"])
    )


def monthly_kpis(
    sources: Sources, rules: Rules, date_filter: Column | None = None
) -> DataFrame:
    """Compute ``sales_kpis`` and the distinct count of ``households``, for any number of months."""
    sources.check(*rules.tables)
    pruned_sources = sources.pruned(rules.codes)
    receipts = materialize_partitioned(
        build_shopper_receipts(pruned_sources, rules, date_filter), pruned_sources
    )
    kpis = sales_kpis(group_receipts(receipts.filter("is_first")), sources, rules)
    shoppers = (
        join_reported_banners(receipts, sources, rules)
        .selectExpr("sale_month AS report_month", *SHOPPER_KEY)
        .distinct()
    )
    household_counts = aggregate_with_country_total(
        with_household(shoppers, sources, rules),
        ["report_month", "country_key"],
        aliased_columns(households="count(DISTINCT household)"),
    )
    return with_household_counts(kpis, household_counts)


def roll_up_to_group(kpis: DataFrame, rules: Rules) -> DataFrame:
    """Roll up ``monthly_kpis`` to the 'banner', 'country' and 'group' grains.

    Receipts and households belong to one country, so the group total is the sum of the country totals.
    """
    amount_cols = ["revenue", "cardholder_revenue", "promo_revenue"]
    count_cols = ["transactions", "cardholder_transactions", "households"]
    return (
        kpis.selectExpr(
            "*",
            "explode(IF(is_total, array('country', 'group'), array('banner'))) AS grain",
        )
        .withColumn("country", F.when(F.col("grain") != "group", rules.label))
        .groupBy("grain", "sale_month", "country", "banner")
        .agg(
            *aliased_columns(
                **{
                    name: f"sum({name})"
                    for name in (*amount_cols, *count_cols, "quantity")
                }
            )
        )
        .select(
            "grain",
            "sale_month",
            "country",
            "banner",
            *cast_to_doubles(*amount_cols),
            *count_cols,
            *aliased_columns(
                articles=round_to_whole_units("quantity"),
                card_share=safe_divide("cardholder_revenue", "revenue"),
            ),
        )
    )


def group_kpi_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales KPIs for every month per banner, per country and for the whole group."""
    rules = Rules()
    return roll_up_to_group(
        monthly_kpis(Sources.in_folder(spark, data_dir), rules), rules
    )
