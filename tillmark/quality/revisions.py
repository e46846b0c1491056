"""Measure how late-arriving receipts change published KPIs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.functions.columns import aliased_columns
from tillmark.functions.numbers import cast_to_doubles, safe_divide
from tillmark.functions.periods import EARLIER_RUN_DATE, Period
from tillmark.operators.banner_sales import LEVEL_KEY
from tillmark.plans.kpis import monthly_kpis
from tillmark.plans.profiles import Rules
from tillmark.sources.readers import Sources

KPI_COLUMNS = [
    "revenue",
    "cardholder_revenue",
    "promo_revenue",
    "transactions",
    "cardholder_transactions",
    "households",
]


def diff_monthly_kpis(previous_kpis: DataFrame, current_kpis: DataFrame) -> DataFrame:
    """Compare two ``monthly_kpis`` results, returning a row per changed month, level and KPI. Missing KPIs count as 0."""
    key_columns = ["sale_month", *LEVEL_KEY]
    return (
        previous_kpis.withColumn("is_now", F.lit(False))
        .unionByName(current_kpis.withColumn("is_now", F.lit(True)))
        .select(*key_columns, "is_now", *cast_to_doubles(*KPI_COLUMNS))
        .unpivot([*key_columns, "is_now"], KPI_COLUMNS, "figure", "value")
        .groupBy(*key_columns, "figure")
        .agg(
            *aliased_columns(
                value_then="coalesce(max(value) FILTER (WHERE NOT is_now), 0)",
                value_now="coalesce(max(value) FILTER (WHERE is_now), 0)",
            )
        )
        .filter("value_then <> value_now")
        .withColumn(
            "relative_change", safe_divide("value_now - value_then", "abs(value_then)")
        )
    )


def kpi_revisions(
    spark: SparkSession,
    data_dir: str,
    run_date: date = EARLIER_RUN_DATE,
    months: int = 3,
) -> DataFrame:
    """Return an earlier run's monthly KPIs that would change if recomputed, to help decide whether to backfill."""
    sources = Sources.in_folder(spark, data_dir)
    rules = Rules()
    period_filter = Period.before(run_date, months).contains()
    previous_kpis = monthly_kpis(sources.loaded_before(run_date), rules, period_filter)
    return diff_monthly_kpis(previous_kpis, monthly_kpis(sources, rules, period_filter))
