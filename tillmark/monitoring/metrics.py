"""Metric log summaries. Counters report only a sum; series also report count, mean, min and max."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.functions.columns import aliased_columns
from tillmark.operators.ranking import top_k
from tillmark.sources.readers import read_table
from tillmark.workspace import ScratchFolder, materialize

RECENT_WINDOW_SIZE = 100


def summarise_recent(
    metrics: DataFrame, window_size: int = RECENT_WINDOW_SIZE
) -> DataFrame:
    """Aggregate by metric name, using the last ``window_size`` values of a series and all values of a counter.

    If a name was recorded with multiple kinds, only the earliest kind is used.
    """
    values = metrics.filter("value IS NOT NULL").select("name", "kind", "seq", "value")
    first_seen = values.groupBy("name", "kind").agg(*aliased_columns(seq="min(seq)"))
    recent = top_k(
        values.filter("kind <> 'counter'"),
        ["name", "kind"],
        [F.desc("seq")],
        window_size,
    ).drop("rank")
    return (
        recent.unionByName(values.filter("kind = 'counter'"))
        .groupBy("name", "kind")
        .agg(*_summary_aggregates())
        .join(
            first_seen.groupBy("name").agg(*aliased_columns(kind="min_by(kind, seq)")),
            ["name", "kind"],
        )
    )


def summarise_runs(metrics: DataFrame) -> DataFrame:
    """Aggregate all non-null metric values by run, name and kind."""
    return (
        metrics.filter("value IS NOT NULL")
        .groupBy("run_id", "name", "kind")
        .agg(*_summary_aggregates())
    )


def write_run_records(summary: DataFrame, output: str) -> None:
    """Write the output of ``summarise_runs`` as JSON Lines, with one record per run and one entry per metric."""
    metric_struct = F.struct(*(name for name in summary.columns if name != "run_id"))
    records = summary.groupBy("run_id").agg(
        F.sort_array(F.collect_list(metric_struct)).alias("metrics")
    )
    records.write.json(output)


def metric_summary_recent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the last 100 values of each series and the total of each counter."""
    return summarise_recent(read_table(spark, data_dir, "metric_log"))


def metric_summary_by_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each run's final metrics and write them as JSON records to the new directory ``output``."""
    summary = materialize(summarise_runs(read_table(spark, data_dir, "metric_log")))
    write_run_records(summary, output or ScratchFolder(spark) / "run_metrics")
    return summary


def _summary_aggregates() -> list[Column]:
    def null_if_counter(agg_sql: str) -> str:
        return f"IF(kind = 'counter', NULL, {agg_sql})"

    return aliased_columns(
        value_count=null_if_counter("count(*)"),
        value_sum="sum(value)",
        value_mean=null_if_counter("avg(value)"),
        value_min=null_if_counter("min(value)"),
        value_max=null_if_counter("max(value)"),
    )
