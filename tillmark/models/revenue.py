"""Monthly revenue forecasts per banner, based on trend and seasonality.

A small banner's series is too noisy to estimate either, so both are fitted per country, as a log-linear
trend with a level for each calendar month. A banner's forecast is the country curve scaled by the banner's
recency-weighted share of it. Every step is an aggregation, so all series are fitted at once.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.functions.columns import aliased_columns
from tillmark.functions.numbers import safe_divide, weighted_sum
from tillmark.functions.periods import (
    AS_OF,
    Period,
    before,
    date_literal,
    month_start,
    calendar_months_between,
)
from tillmark.operators.receipts import with_month_and_eur
from tillmark.operators.sites import count_site_chain_matches
from tillmark.sources.readers import Sources
from tillmark.sources.schemas import SITE_KEY
from tillmark.workspace import materialize

BANNER_KEY = ["country_key", "banner"]
# Monthly exponential decay factors for a banner's share and for its country's curve.
# All history is used, but an outlier dated decades ago has too little weight to skew the trend.
SHARE_DECAY = 0.8
CURVE_DECAY = 0.97
# A banner with a sales gap longer than this is treated as newly opened.
REOPENING_MONTHS = 24


def monthly_banner_revenue(sources: Sources, end: date) -> DataFrame:
    """Aggregate revenue by country, banner (chain name) and ``sale_month`` for all sales before ``end``."""
    return (
        with_month_and_eur(sources.lines.filter(before(end)))
        .groupBy(*SITE_KEY, "sale_month")
        .agg(*aliased_columns(revenue="sum(eur)"))
        .join(count_site_chain_matches(sources), SITE_KEY)
        .groupBy(*BANNER_KEY, "sale_month")
        .agg(weighted_sum("revenue", "matches").cast("double").alias("revenue"))
    )


def forecast_revenue(monthly_df: DataFrame, horizon: Period) -> DataFrame:
    """Forecast ``horizon`` for banners with sales in the prior month, using only earlier ``monthly_banner_revenue`` rows."""
    start_sql = date_literal(horizon.first)
    steps_df = monthly_df.withColumn(
        "step", calendar_months_between(start_sql, "sale_month")
    )
    history_df = steps_df.filter("step < 0")
    gap_months = (
        "step - lag(step) OVER (PARTITION BY country_key, banner ORDER BY step)"
    )
    decay_weight = f"pow({SHARE_DECAY}, -step)"
    active_banners_df = (
        history_df.selectExpr(
            "*", f"IF({gap_months} <= {REOPENING_MONTHS}, NULL, step) AS opening"
        )
        .groupBy(*BANNER_KEY)
        .agg(
            *aliased_columns(
                opened="max(opening)",
                last_sale="max(step)",
                earned=f"greatest(sum(revenue * {decay_weight}), 0)",
            )
        )
        .filter("last_sale = -1")
    )
    weighted_curve_sum = f"sum(IF(step BETWEEN opened AND -1, curve * {decay_weight}, 0)) OVER (PARTITION BY country_key, banner)"
    return (
        active_banners_df.join(
            _fit_country_trend_and_seasonality(history_df), "country_key", "left"
        )
        .selectExpr("*", f"explode(sequence(opened, {len(horizon) - 1})) AS step")
        .withColumn(
            "curve",
            F.expr(
                "exp(coalesce(levels[pmod(step, 12)], level, 0) + coalesce(growth, 0) * step)"
            ),
        )
        .selectExpr(
            *BANNER_KEY,
            f"add_months({start_sql}, step) AS forecast_month",
            f"curve * earned / {weighted_curve_sum} AS predicted_revenue",
        )
        .filter(f"forecast_month >= {start_sql}")
    )


def banner_revenue_forecast(
    spark: SparkSession, data_dir: str, first_month: date | None = None, months: int = 6
) -> DataFrame:
    """Return forecasts alongside actual revenue to date. Defaults to a backtest of the latest complete months."""
    first_month = first_month or month_start(AS_OF, -months)
    horizon = Period(month_start(first_month), month_start(first_month, months - 1))
    monthly_df = materialize(
        monthly_banner_revenue(Sources.in_folder(spark, data_dir), horizon.end)
    )
    join_keys = [*BANNER_KEY, "forecast_month"]
    return (
        forecast_revenue(monthly_df, horizon)
        .join(
            monthly_df.withColumnRenamed("sale_month", "forecast_month"),
            join_keys,
            "left",
        )
        .selectExpr(
            *join_keys, "coalesce(revenue, 0) AS actual_revenue", "predicted_revenue"
        )
    )


def _fit_country_trend_and_seasonality(history_df: DataFrame) -> DataFrame:
    """Estimate each country's monthly log ``growth`` and its log ``levels`` by calendar month.

    Growth is estimated within calendar months, so seasonality does not bias it. The cross-country average is
    added to each country's revenue, which shrinks small countries toward the overall pattern.
    """

    def weighted_mean(column: str) -> str:
        return f"sum(weight * {column}) / sum(weight)"

    country_window = "OVER (PARTITION BY country_key)"
    return (
        history_df.groupBy("country_key", "step")
        .agg(*aliased_columns(revenue="sum(revenue)"))
        .filter("revenue > 0")
        .withColumn(
            "size", F.expr("log(revenue + avg(revenue) OVER (PARTITION BY step))")
        )
        .withColumn("weight", F.pow(F.lit(CURVE_DECAY), -F.col("step")))
        .filter("weight > 0")
        .groupBy("country_key", *aliased_columns(season="pmod(step, 12)"))
        .agg(
            *aliased_columns(
                size=weighted_mean("size"),
                step=weighted_mean("step"),
                covariation=f"sum(weight * size * step) - sum(weight * size) * {weighted_mean('step')}",
                variation=f"IF(count(*) > 1, sum(weight * step * step) - sum(weight * step) * {weighted_mean('step')}, 0)",
            )
        )
        .withColumn(
            "growth",
            safe_divide(
                f"sum(covariation) {country_window}", f"sum(variation) {country_window}"
            ),
        )
        .fillna(0, ["growth"])
        .withColumn("level", F.expr("size - growth * step"))
        .groupBy("country_key", "growth")
        .agg(
            *aliased_columns(
                levels="map_from_entries(collect_list(struct(season, level)))",
                level="avg(level)",
            )
        )
    )
