"""Household lifecycle analyses: acquisition, retention and churn."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillmark.functions.columns import aliased_columns
from tillmark.functions.numbers import safe_divide
from tillmark.functions.periods import (
    AS_OF,
    WINDOW_MONTHS,
    Period,
    DatesBefore,
    date_literal,
    month_index,
    truncate_to_month,
    calendar_months_between,
)
from tillmark.operators.households import HOUSEHOLD_KEY, purchases, visits
from tillmark.operators.ranking import percentile, with_positions
from tillmark.operators.receipts import materialize_partitioned
from tillmark.sources.readers import Sources

_HOUSEHOLD_PARTITION = "PARTITION BY country_key, household"


def compute_cohort_retention(sources: Sources) -> DataFrame:
    """Aggregate households and revenue by country, first-purchase month and months since that month."""
    cohort_window = (
        "OVER (PARTITION BY country_key, cohort_month ORDER BY months_since)"
    )
    return materialize_partitioned(
        purchases(sources)
        .groupBy(*HOUSEHOLD_KEY, "sale_month")
        .agg(*aliased_columns(revenue="sum(revenue)"))
        .selectExpr(
            "*", f"min(sale_month) OVER ({_HOUSEHOLD_PARTITION}) AS cohort_month"
        )
        .groupBy("country_key", "cohort_month", "sale_month")
        .agg(*aliased_columns(households="count(*)", revenue="sum(revenue)"))
        .withColumn(
            "months_since", calendar_months_between("cohort_month", "sale_month")
        )
        .selectExpr(
            "*",
            f"first(households) {cohort_window} AS cohort_size",
            f"sum(revenue) {cohort_window} AS so_far",
        )
        .select(
            "country_key",
            "cohort_month",
            "months_since",
            "households",
            "cohort_size",
            *aliased_columns(
                active_share=safe_divide("households", "cohort_size"),
                revenue="double(revenue)",
                cumulative_value=safe_divide("so_far", "cohort_size"),
            ),
        ),
        sources,
    )


def classify_active_households(sources: Sources) -> DataFrame:
    """Count each month's active households, classified by the months since they were last active."""
    return (
        visits(sources)
        .select(*HOUSEHOLD_KEY, "sale_month")
        .distinct()
        .selectExpr(
            "*",
            f"lag(sale_month) OVER ({_HOUSEHOLD_PARTITION} ORDER BY sale_month) AS previous_month",
        )
        .withColumn("away", calendar_months_between("previous_month", "sale_month"))
        .groupBy("country_key", "sale_month")
        .agg(
            *aliased_columns(
                active_households="count(*)",
                new_households="count_if(away IS NULL)",
                continuing_households="count_if(away = 1)",
                returning_households=f"count_if(away BETWEEN 2 AND {WINDOW_MONTHS})",
                won_back_households=f"count_if(away > {WINDOW_MONTHS})",
            )
        )
    )


def survival_curve(sources: Sources, as_of: date) -> DataFrame:
    """Compute the Kaplan-Meier survival estimate of household tenure in months, per country.

    A household with a visit in the last 12 complete months has not churned yet and is treated as censored.
    """
    last_year = Period.before(as_of)
    has_churned = f"last_month < {date_literal(last_year.first)}"
    tenure_window = Window.partitionBy("country_key").orderBy("tenure_months")
    return (
        visits(sources, DatesBefore(last_year.end))
        .groupBy(*HOUSEHOLD_KEY)
        .agg(
            *aliased_columns(
                first_month="min(sale_month)", last_month="max(sale_month)"
            )
        )
        .groupBy(
            "country_key",
            calendar_months_between("first_month", "last_month").alias("tenure_months"),
        )
        .agg(
            *aliased_columns(
                lost=f"count_if({has_churned})", censored=f"count_if(NOT {has_churned})"
            )
        )
        .selectExpr(
            "country_key",
            "tenure_months",
            "sum(lost + censored) OVER (PARTITION BY country_key ORDER BY tenure_months DESC) AS at_risk",
            "lost",
            "censored",
        )
        .withColumn(
            "survival", F.product(F.expr("1 - lost / at_risk")).over(tenure_window)
        )
    )


def visit_intervals(sources: Sources) -> DataFrame:
    """Summarize the days between a household's consecutive visit dates, by country and month of the later visit."""
    group_keys = ["country_key", "sale_month"]
    histogram = (
        visits(sources)
        .select(*HOUSEHOLD_KEY, "date_key")
        .distinct()
        .selectExpr(
            "*",
            f"datediff(date_key, lag(date_key) OVER ({_HOUSEHOLD_PARTITION} ORDER BY date_key)) AS days",
        )
        .filter("days IS NOT NULL")
        .groupBy("country_key", truncate_to_month().alias("sale_month"), "days")
        .count()
    )
    return (
        with_positions(histogram, group_keys, "days", "count")
        .groupBy(*group_keys)
        .agg(
            *aliased_columns(
                intervals="sum(count)",
                mean_days="sum(days * count) / sum(count)",
                median_days=percentile("days", "count", 50),
                p90_days=percentile("days", "count", 90),
                over_year="sum(IF(days > 365, count, 0))",
            )
        )
    )


def compute_rolling_year_kpis(sources: Sources) -> DataFrame:
    """Compute exact rolling 12-month households, receipts and revenue for each month with a purchase.

    A household enters the rolling count on its first purchase or after a gap of more than a year, and
    leaves it after a year without another purchase. The distinct count is the running sum of these deltas.
    """
    household_window = f"OVER ({_HOUSEHOLD_PARTITION} ORDER BY sale_month)"
    monthly_deltas = materialize_partitioned(
        purchases(sources)
        .groupBy(*HOUSEHOLD_KEY, "sale_month")
        .agg(
            *aliased_columns(
                receipts="count_if(first_of_receipt)", revenue="sum(revenue)"
            )
        )
        .selectExpr("*", f"add_months(sale_month, {WINDOW_MONTHS}) AS expiry")
        .selectExpr(
            "*",
            f"coalesce(lag(expiry) {household_window} < sale_month, true) AS enters",
            f"coalesce(lead(sale_month) {household_window} > expiry, true) AS leaves",
        )
        .groupBy("country_key", "sale_month")
        .agg(
            *aliased_columns(
                entering="count_if(enters)",
                leaving="count_if(leaves)",
                receipts="sum(receipts)",
                sold="sum(revenue)",
            )
        )
        .withColumn("month", month_index("sale_month")),
        sources,
    )

    def sum_over(column: str, frame: str) -> str:
        return f"sum({column}) OVER (PARTITION BY country_key ORDER BY month RANGE {frame})"

    rolling_frame = f"{WINDOW_MONTHS - 1} PRECEDING"
    prior_frame = f"BETWEEN UNBOUNDED PRECEDING AND {WINDOW_MONTHS} PRECEDING"
    rolling_totals = monthly_deltas.selectExpr(
        "country_key",
        "sale_month AS end_month",
        f"{sum_over('entering', 'UNBOUNDED PRECEDING')} - coalesce({sum_over('leaving', prior_frame)}, 0) AS households",
        f"{sum_over('receipts', rolling_frame)} AS transactions",
        f"double({sum_over('sold', rolling_frame)}) AS revenue",
    )
    return rolling_totals.withColumns(
        {
            "frequency": safe_divide("transactions", "households"),
            "average_basket": safe_divide("revenue", "transactions"),
        }
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention and spend for each monthly cohort of new households."""
    return compute_cohort_retention(Sources.in_folder(spark, data_dir))


def household_lifecycle_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly counts of new, continuing, returning and won-back households."""
    return classify_active_households(Sources.in_folder(spark, data_dir))


def household_survival_curve(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the household survival curve, treating households that are still active as censored."""
    return survival_curve(Sources.in_folder(spark, data_dir), as_of)


def repurchase_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of days between visits, to help choose an inactivity threshold for churn."""
    return visit_intervals(Sources.in_folder(spark, data_dir))


def rolling_year_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rolling 12-month active households, frequency and average basket, which are not additive by month."""
    return compute_rolling_year_kpis(Sources.in_folder(spark, data_dir))
