"""A household-by-month presence table, used to compute retention without scanning the receipts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillmark.functions.columns import aliased_columns
from tillmark.functions.periods import (
    AS_OF,
    Period,
    date_literal,
    calendar_months_between,
)
from tillmark.operators.households import HOUSEHOLD_KEY, visits
from tillmark.plans.retention import retention_counts
from tillmark.sources.clustered import ClusteredTable
from tillmark.sources.readers import Sources
from tillmark.warehouse.batches import split_initial_and_monthly_batches
from tillmark.workspace import create_scratch_database


def get_presence_table(
    spark: SparkSession, name: str, location: str | None = None
) -> ClusteredTable:
    return ClusteredTable(
        spark,
        name,
        "sale_month",
        HOUSEHOLD_KEY,
        "Days visited per household and month",
        location,
    )


def merge_visits(table: ClusteredTable, new_visits: DataFrame) -> None:
    """Upsert ``new_visits``, including late arrivals, into their months and leave other months untouched.

    Each row stores its visit days in the ``day_bits`` bitmask. This keeps distinct day counts exact without
    rereading earlier headers, and makes the merge idempotent for duplicate visits or batches. Existing rows
    are shuffled only for the households in ``new_visits``.
    """
    updates = new_visits.selectExpr(
        *HOUSEHOLD_KEY,
        "sale_month",
        "shiftleft(1, day(date_key) - 1) AS day_bits",
        "1L AS visit_days",
        "date_key AS first_date",
        "date_key AS last_date",
    )
    merge_keys = [*HOUSEHOLD_KEY, "sale_month"]
    table.merge(
        _aggregate_by_household_month(updates),
        lambda existing, incoming: _aggregate_by_household_month(
            existing.unionByName(incoming)
        ),
        merge_keys,
    )


def compute_retention_from_presence(
    household_months: DataFrame, period: Period
) -> DataFrame:
    """Count active, retained, gained and lost households per country and month, using only the presence table."""
    presence = (
        household_months.filter(period.with_history().contains("sale_month"))
        .withColumn(
            "age", calendar_months_between("sale_month", date_literal(period.last))
        )
        .selectExpr(
            *HOUSEHOLD_KEY, "string(NULL) AS banner", "shiftleft(1L, age) AS month_bits"
        )
    )
    counts = retention_counts(presence, period).filter("is_total")
    return counts.select(
        "report_month", "country_key", "households", "retained", "gained", "lost"
    ).fillna(0)


def household_month_merge(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Build and return the presence table incrementally, replaying the last batch to exercise idempotency."""
    sources = Sources.in_folder(spark, data_dir)
    table = get_presence_table(
        spark, f"{database or create_scratch_database(spark)}.household_months"
    )
    initial_batch, monthly_batches = split_initial_and_monthly_batches(sources.headers)
    for batch in (initial_batch, *monthly_batches, *monthly_batches[-1:]):
        merge_visits(table, visits(sources.replacing(receipt_headers=batch)))
    return table.read().select(
        *HOUSEHOLD_KEY, "sale_month", "visit_days", "first_date", "last_date"
    )


def presence_table_retention(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, months: int = 12
) -> DataFrame:
    """Load a presence table and use it to compute retention per country over the last complete ``months``."""
    table = get_presence_table(
        spark, f"{create_scratch_database(spark)}.household_months"
    )
    merge_visits(table, visits(Sources.in_folder(spark, data_dir)))
    return compute_retention_from_presence(table.read(), Period.before(as_of, months))


def _aggregate_by_household_month(partial_aggregates: DataFrame) -> DataFrame:
    return partial_aggregates.groupBy(*HOUSEHOLD_KEY, "sale_month").agg(
        *aliased_columns(
            day_bits="bit_or(day_bits)",
            visit_days="bigint(bit_count(bit_or(day_bits)))",
            first_date="min(first_date)",
            last_date="max(last_date)",
        )
    )
