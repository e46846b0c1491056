"""Point-in-time features for active households, with labels from the following year."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.functions.columns import aliased_columns
from tillmark.functions.periods import (
    AS_OF,
    WINDOW_MONTHS,
    Period,
    DatesBefore,
    date_literal,
    month_start,
)
from tillmark.operators.households import HOUSEHOLD_KEY, purchases
from tillmark.operators.receipts import materialize_partitioned
from tillmark.sources.readers import Sources

# By default, models predict the last complete year from earlier data so that they can be backtested.
BACKTEST_CUTOFF = Period.before(AS_OF).first

FEATURES = {
    "log_recency": "log1p(recency_days)",
    "recency": "recency_days / 365",
    "overdue": "log1p(recency_days * (visit_days + earlier_visit_days) / (tenure_days - recency_days + 30))",
    "log_visits": "log(visit_days)",
    "log_recent_visits": "log1p(recent_visit_days)",
    "log_earlier_visits": "log1p(earlier_visit_days)",
    "tenure": "tenure_days / 730",
    "log_lines": "log(line_count)",
    "log_daily_spend": "log1p(greatest(past_revenue, 0) / visit_days)",
    "promo_share": "promo_lines / line_count",
    "online_share": "online_lines / line_count",
    "short_record": "double(is_first_year)",
}


def build_yearly_snapshots(
    sources: Sources, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    """Return the training snapshots and a scoring snapshot of households active in the 12 months before ``cutoff``.

    The training set has one snapshot for each earlier anniversary of ``cutoff`` that is followed by a year of sales data.
    ``FEATURES`` use a two-year lookback (one year at the start of the data), and the ``next_*`` columns cover the
    following year. Data from the month of ``cutoff`` onward is never read, which prevents target leakage.
    """
    cutoff_sql = date_literal(month_start(cutoff))
    daily_df = (
        purchases(sources, DatesBefore(month_start(cutoff)))
        .groupBy(*HOUSEHOLD_KEY, "date_key")
        .agg(
            *aliased_columns(
                **{
                    name: f"sum({name})"
                    for name in ("revenue", "line_count", "promo_lines", "online_lines")
                }
            )
        )
        .selectExpr("*", "explode(array(-2, -1, 0)) AS year")
        .withColumn(
            "years_back",
            F.expr(
                f"int(year - floor(months_between(date_key, {cutoff_sql}) / {WINDOW_MONTHS}))"
            ),
        )
        .withColumn(
            "age",
            F.expr(
                f"datediff(add_months({cutoff_sql}, -{WINDOW_MONTHS} * years_back), date_key)"
            ),
        )
        .filter("years_back >= 0")
    )
    earlier_year_filter, past_year_filter, next_year_filter = (
        f"FILTER (WHERE year = {year})" for year in (-2, -1, 0)
    )
    recent_filter = "FILTER (WHERE age BETWEEN 1 AND 91)"
    snapshots_df = materialize_partitioned(
        daily_df.groupBy(*HOUSEHOLD_KEY, "years_back")
        .agg(
            *aliased_columns(
                recency_days=f"min(age) {past_year_filter}",
                tenure_days="max(age)",
                visit_days=f"count(*) {past_year_filter}",
                recent_visit_days=f"count(*) {recent_filter}",
                earlier_visit_days=f"count(*) {earlier_year_filter}",
                past_revenue=f"double(sum(revenue) {past_year_filter})",
                recent_revenue=f"coalesce(double(sum(revenue) {recent_filter}), 0)",
                earlier_revenue=f"coalesce(double(sum(revenue) {earlier_year_filter}), 0)",
                line_count=f"sum(line_count) {past_year_filter}",
                promo_lines=f"sum(promo_lines) {past_year_filter}",
                online_lines=f"sum(online_lines) {past_year_filter}",
                next_visit_days=f"count(*) {next_year_filter}",
                next_revenue=f"coalesce(double(sum(revenue) {next_year_filter}), 0)",
            )
        )
        .filter("visit_days > 0"),
        sources,
    )
    available_years = [
        row.years_back for row in snapshots_df.select("years_back").distinct().collect()
    ]
    years_back = F.col("years_back")
    features_df = snapshots_df.withColumn(
        "is_first_year", ~(years_back + 1).isin(available_years)
    ).select("*", *aliased_columns(**FEATURES))
    return features_df.filter(
        (years_back - 1).isin(available_years)
    ), features_df.filter(years_back == 0)
