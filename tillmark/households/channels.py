"""Household channel analytics: banner migration and overlap, home stores and e-commerce adoption."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.functions.columns import aliased_columns
from tillmark.functions.numbers import exact_sum, safe_divide
from tillmark.functions.periods import (
    AS_OF,
    WINDOW_MONTHS,
    Period,
    DatesBefore,
    date_literal,
    truncate_to_month,
)
from tillmark.operators.households import (
    HOUSEHOLD_KEY,
    banner_visits,
    purchases,
    store_visits,
)
from tillmark.operators.overlaps import count_shared_members
from tillmark.operators.receipts import materialize_partitioned
from tillmark.sources.readers import Sources


def main_banner_flows(sources: Sources, as_of: date) -> DataFrame:
    """Count households by their main banner in the previous and current 12-month windows.

    The main banner is the one with the most visit days; it is null for a window without visits.
    """
    in_previous = f"date_key < {date_literal(Period.before(as_of).first)}"

    def main_banner_sql(days_column: str) -> str:
        return f"min_by(banner, struct(-{days_column}, banner)) FILTER (WHERE {days_column} > 0)"

    return (
        banner_visits(sources, Period.before(as_of, 2 * WINDOW_MONTHS))
        .select(*HOUSEHOLD_KEY, "banner", "date_key")
        .distinct()
        .groupBy(*HOUSEHOLD_KEY, "banner")
        .agg(
            *aliased_columns(
                previous_days=f"count_if({in_previous})",
                current_days=f"count_if(NOT {in_previous})",
            )
        )
        .groupBy(*HOUSEHOLD_KEY)
        .agg(
            *aliased_columns(
                from_banner=main_banner_sql("previous_days"),
                to_banner=main_banner_sql("current_days"),
            )
        )
        .groupBy("country_key", "from_banner", "to_banner")
        .agg(*aliased_columns(households="count(*)"))
        .withColumn(
            "share",
            safe_divide(
                "households",
                "sum(households) OVER (PARTITION BY country_key, from_banner)",
            ),
        )
    )


def cross_shopping(sources: Sources) -> DataFrame:
    """Compute shared households and Jaccard similarity for banner pairs, per country and calendar year."""
    visits = banner_visits(sources).withColumn("sale_year", F.year("date_key"))
    overlaps = count_shared_members(
        visits, ["country_key", "sale_year"], member="household", item="banner"
    )

    def household_count_sql(banner_column: str) -> str:
        return f"max(IF(item_a = item_b, members, NULL)) OVER (PARTITION BY country_key, sale_year, {banner_column})"

    return (
        overlaps.selectExpr(
            "country_key",
            "sale_year",
            "item_a AS banner_a",
            "item_b AS banner_b",
            f"{household_count_sql('item_a')} AS households_a",
            f"{household_count_sql('item_b')} AS households_b",
            "members AS shared_households",
        )
        .filter("banner_a <> banner_b")
        .withColumn(
            "jaccard",
            safe_divide(
                "shared_households", "households_a + households_b - shared_households"
            ),
        )
    )


def home_stores(sources: Sources, as_of: date) -> DataFrame:
    """Return the store with the most visit days for each household over the last 12 complete months.

    Ties are broken by the most recent visit, then by the smallest store key.
    """
    return (
        store_visits(sources, Period.before(as_of))
        .groupBy(*HOUSEHOLD_KEY, "store_key")
        .agg(
            *aliased_columns(
                days="count(DISTINCT date_key)", last_day="max(unix_date(date_key))"
            )
        )
        .groupBy(*HOUSEHOLD_KEY)
        .agg(
            *aliased_columns(
                store_key="min_by(store_key, struct(-days, -last_day, store_key))",
                home_days="max(days)",
                store_count="count(*)",
                home_share="max(days) / sum(days)",
            )
        )
    )


def spend_around_adoption(sources: Sources, as_of: date, days: int = 180) -> DataFrame:
    """Compare spend in the ``days`` before and after each household's first online order, by adoption month.

    The post-adoption window includes the order date. Only households with a purchase in the
    pre-adoption window and a complete post-adoption window are included.
    """
    end = Period.before(as_of).end
    adoption_date_sql = (
        "min(IF(online, date_key, NULL)) OVER (PARTITION BY country_key, household)"
    )
    adopters = materialize_partitioned(
        purchases(sources, DatesBefore(end))
        .groupBy(*HOUSEHOLD_KEY, "date_key")
        .agg(
            *aliased_columns(
                online="bool_or(online_lines > 0)",
                in_store="bool_or(online_lines < line_count)",
                revenue=exact_sum("revenue"),
                online_revenue=exact_sum("online_revenue"),
            )
        )
        .selectExpr("*", f"{adoption_date_sql} AS adopted_on")
        .selectExpr("*", "datediff(date_key, adopted_on) AS day")
        .filter(
            f"day >= -{days:d} AND day < {days:d} AND adopted_on + {days:d} <= {date_literal(end)}"
        )
        .groupBy(*HOUSEHOLD_KEY, "adopted_on")
        .agg(
            *aliased_columns(
                store_before="sum(revenue) FILTER (WHERE day < 0)",
                store_after="sum(revenue - online_revenue) FILTER (WHERE day >= 0)",
                online_after="sum(online_revenue)",
                back_in_store="bool_or(in_store AND day >= 0)",
            )
        )
        .filter("store_before IS NOT NULL"),
        sources,
    )
    return adopters.groupBy(
        "country_key", truncate_to_month("adopted_on").alias("adoption_month")
    ).agg(
        *aliased_columns(
            households="count(*)",
            store_before="double(sum(store_before))",
            store_after="double(sum(store_after))",
            online_after="double(sum(online_after))",
            online_only_households="count_if(NOT back_in_store)",
        )
    )


def banner_migration(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Report household migration between main banners from one 12-month window to the next."""
    return main_banner_flows(Sources.in_folder(spark, data_dir), as_of)


def banner_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cross-shopping between banners, including e-commerce."""
    return cross_shopping(Sources.in_folder(spark, data_dir))


def household_home_store(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each active household's most visited store, for store-level loyalty metrics and mailings."""
    return home_stores(Sources.in_folder(spark, data_dir), as_of)


def ecommerce_adoption_spend(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Measure whether spend after a household's first online order is incremental or cannibalizes store spend."""
    return spend_around_adoption(Sources.in_folder(spark, data_dir), as_of)
