"""Household value analyses: RFM scores, spend concentration and year-over-year change."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.functions.columns import aliased_columns
from tillmark.functions.numbers import (
    cast_to_doubles,
    exact_sum,
    safe_divide,
    weighted_sum,
)
from tillmark.functions.periods import AS_OF, WINDOW_MONTHS, Period, date_literal
from tillmark.operators.households import HOUSEHOLD_KEY, purchases
from tillmark.operators.joins import lookup
from tillmark.operators.ranking import with_positions, with_positions_spread
from tillmark.operators.receipts import materialize_partitioned
from tillmark.sources.readers import Sources


def rfm_scores(sources: Sources, as_of: date, num_buckets: int = 5) -> DataFrame:
    """Score households active in the last 12 complete months on recency, frequency and spend.

    Each score is based on the exact fraction of the country's households that rank strictly lower, so
    ties get the same score.
    """
    period = Period.before(as_of)
    households = materialize_partitioned(
        purchases(sources, period)
        .groupBy(*HOUSEHOLD_KEY)
        .agg(
            *aliased_columns(
                last_day=f"datediff(max(date_key), {date_literal(period.end)})",
                receipts="count(*)",
                revenue=exact_sum("revenue"),
            )
        ),
        sources,
    )
    scored = households
    for score_col, value_col, rank_fn in (
        ("recency_score", "last_day", with_positions),
        ("frequency_score", "receipts", with_positions),
        ("spend_score", "revenue", with_positions_spread),
    ):
        keys = ["country_key", value_col]
        ranked = rank_fn(
            households.groupBy(*keys).count(), ["country_key"], value_col, "count"
        )
        scored = lookup(
            scored,
            ranked.selectExpr(
                *keys, f"int(1 + {num_buckets:d} * below DIV total) AS {score_col}"
            ),
            keys,
        )
    return scored.selectExpr(
        *HOUSEHOLD_KEY,
        "-last_day AS recency_days",
        "receipts",
        "double(revenue) AS revenue",
        "recency_score",
        "frequency_score",
        "spend_score",
    )


def spend_deciles(sources: Sources) -> DataFrame:
    """Aggregate households into spend deciles per country and calendar year, with the top spenders in decile 1.

    Households with the same spend share one histogram row, whose rank range is split across the deciles
    it spans.
    """
    group_keys = ["country_key", "sale_year"]
    histogram = materialize_partitioned(
        purchases(sources)
        .groupBy(*HOUSEHOLD_KEY, F.year("date_key").alias("sale_year"))
        .agg(exact_sum("revenue").alias("spend"))
        .groupBy(*group_keys, "spend")
        .count(),
        sources,
    )

    def decile_boundary(decile: str) -> str:
        return f"(({decile}) * total + 9) DIV 10"

    year_partition = "PARTITION BY country_key, sale_year"
    cumulative_revenue = f"sum(revenue) OVER ({year_partition} ORDER BY decile)"
    return (
        with_positions_spread(histogram, group_keys, "spend", "count")
        .selectExpr(
            "*", "total - below - count AS run_start", "total - below AS run_end"
        )
        .selectExpr(
            "*",
            "explode(sequence(1 + 10 * run_start DIV total, 1 + 10 * (run_end - 1) DIV total)) AS decile",
        )
        .selectExpr("*", f"{decile_boundary('decile - 1')} AS decile_start")
        .selectExpr(
            "*",
            f"least(run_end, {decile_boundary('decile')}) - greatest(run_start, decile_start) AS members",
        )
        .filter("members > 0")
        .groupBy(*group_keys, *aliased_columns(decile="int(decile)"))
        .agg(
            *aliased_columns(
                households="sum(members)",
                revenue=weighted_sum("spend", "members"),
                min_spend="min(spend)",
            )
        )
        .withColumn(
            "cumulative_share",
            safe_divide(cumulative_revenue, f"sum(revenue) OVER ({year_partition})"),
        )
        .select(
            *group_keys,
            "decile",
            "households",
            *cast_to_doubles("revenue", "min_spend"),
            "cumulative_share",
        )
    )


def revenue_bridge(sources: Sources, as_of: date) -> DataFrame:
    """Break down the revenue change between the last two 12-month windows by household movement category."""
    movement_expr = """CASE
        WHEN previous IS NULL THEN 'gained'
        WHEN current IS NULL THEN 'lost'
        WHEN current > previous THEN 'grew'
        WHEN current < previous THEN 'shrank'
        ELSE 'flat'
    END"""
    return (
        _spend_by_window(sources, as_of)
        .groupBy("country_key", *aliased_columns(movement=movement_expr))
        .agg(
            *aliased_columns(
                households="count(*)",
                previous_revenue="double(sum(coalesce(previous, 0)))",
                current_revenue="double(sum(coalesce(current, 0)))",
                revenue_change="double(sum(coalesce(current, 0) - coalesce(previous, 0)))",
            )
        )
    )


def retention_by_promo_share(
    sources: Sources, as_of: date, low_percent: int = 10, high_percent: int = 40
) -> DataFrame:
    """Compute retention and spend by promo share band, for households with positive spend in the previous window."""
    band_expr = f"""CASE
        WHEN previous_promo * 100 < previous * {low_percent:d} THEN 'low'
        WHEN previous_promo * 100 < previous * {high_percent:d} THEN 'medium'
        ELSE 'high'
    END"""
    return (
        _spend_by_window(sources, as_of)
        .filter("previous > 0")
        .groupBy("country_key", *aliased_columns(promo_band=band_expr))
        .agg(
            *aliased_columns(
                households="count(*)",
                retained="count(current)",
                retention_rate="count(current) / count(*)",
                previous_revenue="double(sum(previous))",
                current_revenue="double(sum(coalesce(current, 0)))",
            )
        )
    )


def household_rfm_scores(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Score every active household from 1 to 5 on recency, frequency and spend within its country."""
    return rfm_scores(Sources.in_folder(spark, data_dir), as_of)


def household_spend_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's identified revenue by household spend decile, to show its concentration."""
    return spend_deciles(Sources.in_folder(spark, data_dir))


def retention_revenue_bridge(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the year-over-year change in identified revenue for gained, lost, growing, shrinking and flat households."""
    return revenue_bridge(Sources.in_folder(spark, data_dir), as_of)


def promo_reliance_retention(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return retention and next-year spend for households with a low, medium or high share of promotional spend."""
    return retention_by_promo_share(Sources.in_folder(spark, data_dir), as_of)


def _spend_by_window(sources: Sources, as_of: date) -> DataFrame:
    """Return each household's ``previous`` and ``current`` 12-month spend, null for a window without purchases."""
    in_previous_window = f"date_key < {date_literal(Period.before(as_of).first)}"
    spend = (
        purchases(sources, Period.before(as_of, 2 * WINDOW_MONTHS))
        .groupBy(*HOUSEHOLD_KEY)
        .agg(
            *aliased_columns(
                previous=exact_sum(f"IF({in_previous_window}, revenue, NULL)"),
                previous_promo=exact_sum(
                    f"IF({in_previous_window}, promo_revenue, NULL)"
                ),
                current=exact_sum(f"IF({in_previous_window}, NULL, revenue)"),
            )
        )
    )
    return materialize_partitioned(spend, sources)
