"""Request counts and query costs per report slice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillmark.functions.columns import aliased_columns
from tillmark.monitoring.statements import GIB
from tillmark.plans.slices import plan_slices
from tillmark.sources.readers import read_table


def allocate_slice_costs(requests: DataFrame, statements: DataFrame) -> DataFrame:
    """Aggregate valid runs by month and country, allocating each run's cost evenly across its slices."""
    run_costs = statements.groupBy("run_id").agg(
        *aliased_columns(seconds="sum(seconds)", gib=f"sum(bytes / {GIB})")
    )
    return (
        plan_slices(requests)
        .filter("error IS NULL")
        .selectExpr("*", "count(*) OVER (PARTITION BY run_id) AS slices")
        .join(run_costs, "run_id", "left")
        .groupBy("report_month", "country_key")
        .agg(
            *aliased_columns(
                runs="count(*)",
                last_requested_at="max(requested_at)",
                seconds="coalesce(sum(seconds / slices), 0)",
                gib_processed="coalesce(sum(gib / slices), 0)",
            )
        )
    )


def slice_restatement_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each slice's run count, last request time, and allocated query time and GiB processed."""
    return allocate_slice_costs(
        read_table(spark, data_dir, "run_requests"),
        read_table(spark, data_dir, "query_log"),
    )
