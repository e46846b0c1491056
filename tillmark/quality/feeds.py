"""Quality checks for the receipt line feed: exchange rate outliers, late arrivals, gaps and revenue anomalies.

Each check first aggregates the lines to a histogram or to one row per site and day, so that window
partition sizes are bounded by the number of dates or distinct rates, not by sales volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillmark.functions.columns import aliased_columns, all_not_null
from tillmark.functions.numbers import cast_to_doubles, exact_sum
from tillmark.functions.periods import truncate_to_month
from tillmark.operators.ranking import percentile, with_positions
from tillmark.operators.receipts import with_month_and_eur
from tillmark.sources.readers import read_table
from tillmark.sources.schemas import SITE_KEY


def find_rate_outliers(lines: DataFrame, tolerance_percent: int = 10) -> DataFrame:
    """Return rates outside the tolerance of the site's monthly median, with the revenue error in euros."""
    site_month_key = [*SITE_KEY, "sale_month"]
    rate_histogram = (
        with_month_and_eur(
            lines.filter(all_not_null(*SITE_KEY, "date_key", "euro_rate"))
        )
        .groupBy(*site_month_key, "euro_rate")
        .agg(
            *aliased_columns(
                line_count="count(*)",
                amount="CAST(coalesce(sum(sal_amt_wtax), 0) AS DECIMAL(26, 2))",
            )
        )
    )
    median_rate = percentile("euro_rate", "line_count", 50).over(
        Window.partitionBy(*site_month_key)
    )
    return (
        with_positions(rate_histogram, site_month_key, "euro_rate", "line_count")
        .withColumn("usual_rate", median_rate)
        .filter(
            f"abs(euro_rate - usual_rate) * 100 > abs(usual_rate) * {tolerance_percent:d}"
        )
        .selectExpr(
            *site_month_key,
            "euro_rate",
            "usual_rate",
            "line_count",
            "double(amount * (euro_rate - usual_rate)) AS revenue_error",
        )
    )


def profile_arrival_delays(lines: DataFrame, restated_months: int = 3) -> DataFrame:
    """Summarize arrival delays in days and sales loaded after the last restatement, per country and month."""
    country_month_key = ["country_key", "sale_month"]
    missed_restatement = f"loaded_on >= add_months(sale_month, {restated_months + 1:d})"
    delay_histogram = (
        with_month_and_eur(lines.filter(all_not_null("country_key", "date_key")))
        .groupBy(
            "country_key", "date_key", *aliased_columns(loaded_on="date(loaded_at)")
        )
        .agg(*aliased_columns(lines="count(*)", revenue="sum(eur)"))
        .withColumns(
            {
                "sale_month": truncate_to_month(),
                "delay": F.datediff("loaded_on", "date_key"),
            }
        )
        .groupBy(*country_month_key, "delay")
        .agg(
            *aliased_columns(
                lines="sum(lines)",
                missed_lines=f"sum(IF({missed_restatement}, lines, 0))",
                missed_revenue=f"sum(IF({missed_restatement}, revenue, 0))",
            )
        )
    )
    return (
        with_positions(delay_histogram, country_month_key, "delay", "lines")
        .groupBy(*country_month_key)
        .agg(
            *aliased_columns(
                line_count="sum(lines)",
                late_lines="sum(IF(delay > 1, lines, 0))",
                p99_delay=percentile("delay", "lines", 99),
                max_delay="max(delay)",
                missed_lines="sum(missed_lines)",
                missed_revenue="double(sum(missed_revenue))",
            )
        )
    )


def find_feed_gaps(lines: DataFrame, min_days: int = 3) -> DataFrame:
    """Return gaps of at least ``min_days`` without lines between two trading days of a site."""
    previous_date = (
        "lag(date_key) OVER (PARTITION BY country_key, site_key ORDER BY date_key)"
    )
    return (
        lines.filter(all_not_null(*SITE_KEY, "date_key"))
        .select(*SITE_KEY, "date_key")
        .distinct()
        .selectExpr(
            *SITE_KEY,
            f"{previous_date} + 1 AS gap_start",
            "date_key - 1 AS gap_end",
            f"datediff(date_key, {previous_date}) - 1 AS missing_days",
        )
        .filter(F.col("missing_days") >= min_days)
    )


def find_revenue_anomalies(
    lines: DataFrame, lookback_weeks: int = 8, min_history: int = 4, factor: int = 3
) -> DataFrame:
    """Return daily site revenues more than ``factor`` times above or below the same weekday's trailing median."""
    weekday_window = f"""PARTITION BY country_key, site_key, dayofweek(date_key) ORDER BY unix_date(date_key)
        RANGE BETWEEN {7 * lookback_weeks:d} PRECEDING AND 1 PRECEDING"""
    direction_expr = f"""CASE
        WHEN revenue > baseline * {factor:d} THEN 'high'
        WHEN revenue * {factor:d} < baseline THEN 'low'
    END"""
    return (
        with_month_and_eur(lines.filter(all_not_null(*SITE_KEY, "date_key")))
        .groupBy(*SITE_KEY, "date_key")
        .agg(exact_sum("eur").alias("revenue"))
        .selectExpr(
            "*", f"sort_array(collect_list(revenue) OVER ({weekday_window})) AS history"
        )
        .selectExpr(
            "*",
            "size(history) AS history_days",
            "get(history, int((size(history) - 1) DIV 2)) AS baseline",
        )
        .withColumn("direction", F.expr(direction_expr))
        .filter(
            f"history_days >= {min_history:d} AND baseline > 0 AND direction IS NOT NULL"
        )
        .select(
            *SITE_KEY,
            "date_key",
            *cast_to_doubles("revenue", "baseline"),
            "history_days",
            "direction",
        )
    )


def euro_rate_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exchange rates far from a site's monthly median, and the revenue error they cause."""
    return find_rate_outliers(read_table(spark, data_dir, "receipt_lines"))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report line arrival delays and the revenue loaded too late for the three-month restatement."""
    return profile_arrival_delays(read_table(spark, data_dir, "receipt_lines"))


def site_feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gaps of three or more days in which a site sent no lines."""
    return find_feed_gaps(read_table(spark, data_dir, "receipt_lines"))


def daily_revenue_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report days on which a site's revenue is far from its recent baseline for that weekday."""
    return find_revenue_anomalies(read_table(spark, data_dir, "receipt_lines"))
