"""Approximate distinct household counts from mergeable sketches. Only sketches are shuffled, never household lists.

Household IDs are hashed before they are added to a sketch, because sketches ignore empty strings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillmark.functions.columns import aliased_columns
from tillmark.functions.periods import WINDOW_MONTHS
from tillmark.operators.households import visits
from tillmark.sources.readers import Sources
from tillmark.sources.schemas import SITE_KEY
from tillmark.sources.tables import Table
from tillmark.workspace import create_scratch_database

# HyperLogLog with 2^14 registers: at most 16 KiB, standard error 0.8%.
HLL_LOG_SIZE = 14
# Theta sketches also support intersection and difference. With 2^15 entries: at most 512 KiB, standard error 0.55%.
THETA_LOG_SIZE = 15


def build_site_month_sketches(sources: Sources) -> DataFrame:
    """Build one HyperLogLog ``sketch`` of households per site and month."""
    return (
        visits(sources)
        .filter("site_key IS NOT NULL")
        .groupBy(*SITE_KEY, "sale_month")
        .agg(
            *aliased_columns(
                sketch=f"hll_sketch_agg(xxhash64(household), {HLL_LOG_SIZE})"
            )
        )
    )


def estimate_rolling_households(sketches: DataFrame) -> DataFrame:
    """Estimate monthly and rolling 12-month households per site from ``build_site_month_sketches`` output."""
    return (
        _explode_rolling_windows(sketches, WINDOW_MONTHS, "end_month")
        .groupBy(*SITE_KEY, "end_month")
        .agg(
            *aliased_columns(
                month_households="max(IF(age = 0, hll_sketch_estimate(sketch), NULL))",
                year_households="hll_sketch_estimate(hll_union_agg(sketch))",
            )
        )
        .filter("month_households IS NOT NULL")
    )


def estimate_retention(sources: Sources) -> DataFrame:
    """Estimate retained, gained and lost households per country for every month with a visit."""
    sketches = (
        visits(sources)
        .groupBy("country_key", "sale_month")
        .agg(
            *aliased_columns(
                sketch=f"theta_sketch_agg(xxhash64(household), {THETA_LOG_SIZE})"
            )
        )
    )
    return (
        _explode_rolling_windows(sketches, 2 * WINDOW_MONTHS, "report_month")
        .groupBy("country_key", "report_month")
        .agg(
            *aliased_columns(
                visited="min(age) = 0",
                current=f"theta_union_agg(sketch, {THETA_LOG_SIZE}) FILTER (WHERE age < {WINDOW_MONTHS})",
                previous=f"theta_union_agg(sketch, {THETA_LOG_SIZE}) FILTER (WHERE age >= {WINDOW_MONTHS})",
            )
        )
        .filter("visited")
        .selectExpr(
            "country_key",
            "report_month",
            "theta_sketch_estimate(theta_intersection(current, previous)) AS retained",
            "theta_sketch_estimate(theta_difference(current, previous)) AS gained",
            "theta_sketch_estimate(theta_difference(previous, current)) AS lost",
        )
    )


def approx_rolling_households(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Store a sketch per site and month, and estimate rolling 12-month households from that table."""
    table = Table(
        spark, f"{database or create_scratch_database(spark)}.site_month_sketches"
    )
    table.save(build_site_month_sketches(Sources.in_folder(spark, data_dir)))
    return estimate_rolling_households(table.read())


def approx_household_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate retention for every month without materializing household lists."""
    return estimate_retention(Sources.in_folder(spark, data_dir))


def _explode_rolling_windows(
    sketches: DataFrame, window_months: int, window_end_column: str
) -> DataFrame:
    """Explode each monthly sketch into one row per rolling window of ``window_months`` that contains it."""
    exploded = sketches.selectExpr(
        "*", f"explode(sequence(0, {window_months - 1})) AS age"
    )
    return exploded.selectExpr(
        "*", f"add_months(sale_month, age) AS {window_end_column}"
    )
