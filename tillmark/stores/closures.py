"""Household transfers to other stores after a store closure."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillmark.functions.columns import aliased_columns
from tillmark.functions.periods import AS_OF, Period, before
from tillmark.operators.households import HOUSEHOLD_KEY, store_visits
from tillmark.operators.joins import lookup
from tillmark.sources.readers import Sources
from tillmark.sources.schemas import STORE_KEY
from tillmark.workspace import materialize


def compute_closure_transfers(
    sources: Sources, closed_before: date, window_days: int = 90
) -> DataFrame:
    """Count households by destination store for each store last visited before ``closed_before``.

    A store's base is the households that visited in its final ``window_days``. Each is counted under every
    ``next_store`` it visited in the following ``window_days``, or under null if it visited none.

    Visits are aggregated to their first and last date in fixed buckets of ``window_days``. A window of that length
    covers the end of one bucket and the start of the next, so those two dates determine exactly whether it
    contains a visit. Each closure therefore joins to two buckets per household instead of its full history.
    """

    def build_bucket_expr(date_expr: str) -> str:
        return f"floor(unix_date({date_expr}) / {window_days:d})"

    visit_buckets_df = materialize(
        store_visits(sources)
        .groupBy(
            *HOUSEHOLD_KEY,
            "store_key",
            *aliased_columns(span=build_bucket_expr("date_key")),
        )
        .agg(*aliased_columns(first_visit="min(date_key)", last_visit="max(date_key)"))
    )
    last_visits_df = visit_buckets_df.groupBy(*STORE_KEY).agg(
        *aliased_columns(last_date="max(last_visit)")
    )
    closures_df = last_visits_df.filter(before(closed_before, "last_date"))
    base_households_df = (
        lookup(visit_buckets_df, closures_df, STORE_KEY)
        .filter(f"last_visit > last_date - {window_days:d}")
        .selectExpr(*HOUSEHOLD_KEY, "store_key AS closed_store", "last_date")
        .distinct()
    )
    next_buckets_expr = f"sequence({build_bucket_expr('last_date + 1')}, {build_bucket_expr(f'last_date + {window_days:d}')})"
    transfers_df = (
        base_households_df.selectExpr("*", f"explode({next_buckets_expr}) AS span")
        .join(visit_buckets_df, [*HOUSEHOLD_KEY, "span"])
        .filter(
            f"last_visit > last_date AND first_visit <= last_date + {window_days:d}"
        )
        .selectExpr(*base_households_df.columns, "store_key AS next_store")
        .distinct()
    )
    closure_key = ["country_key", "closed_store"]
    return (
        base_households_df.join(transfers_df, base_households_df.columns, "left")
        .groupBy(*closure_key, "next_store", "last_date")
        .agg(*aliased_columns(households="count(*)"))
        .join(
            base_households_df.groupBy(*closure_key).agg(
                *aliased_columns(base_households="count(*)")
            ),
            closure_key,
        )
    )


def store_closure_transfer(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute household transfers from stores that have had no visits for three complete months."""
    return compute_closure_transfers(
        Sources.in_folder(spark, data_dir), Period.before(as_of, 3).first
    )
