"""Identify slow or large SQL statements and their bottleneck stages."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.functions.columns import aliased_columns
from tillmark.operators.ranking import top_k
from tillmark.sources.readers import read_table

GIB = 1024**3
QUERY_HEAD_LENGTH = 2000


@dataclass(frozen=True)
class CostLimits:
    """Thresholds for duration and bytes processed. A statement that reaches either is flagged as costly."""

    slow_seconds: float = 420
    large_bytes: int = 20 * GIB


DEFAULT_LIMITS = CostLimits()


def with_cost_flags(
    statements: DataFrame, limits: CostLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Add ``bytes_processed`` (0 if unknown), ``is_slow`` and ``is_large``."""
    bytes_processed = F.expr("coalesce(bytes, 0)")
    return statements.withColumns(
        {
            "bytes_processed": bytes_processed,
            "is_slow": F.col("seconds") >= limits.slow_seconds,
            "is_large": bytes_processed >= limits.large_bytes,
        }
    )


def cost_count_aggregates() -> list[Column]:
    """Return the count aggregates to apply to the output of ``with_cost_flags``."""
    return aliased_columns(
        statements="count(*)",
        costly_count="count_if(is_slow OR is_large)",
        slow_count="count_if(is_slow)",
        large_count="count_if(is_large)",
    )


def longest_stages(stages: DataFrame, k: int = 3) -> DataFrame:
    """Return the ``k`` longest stages per statement, skipping those with a null or zero start or end time."""
    timed_stages = stages.filter("start_ms <> 0 AND end_ms <> 0").withColumn(
        "duration_ms", F.expr("end_ms - start_ms")
    )
    ranked = top_k(timed_stages, ["job_id"], [F.desc("duration_ms"), "stage_id"], k)
    return ranked.selectExpr(
        "job_id", "rank AS stage_rank", "stage_id", "stage_name", "duration_ms"
    )


def profile_costly_statements(
    statements: DataFrame, stages: DataFrame, limits: CostLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return each costly statement with its longest stage, where stage timings are available."""
    return (
        with_cost_flags(statements, limits)
        .filter("is_slow OR is_large")
        .withColumn("query_head", F.substring("query_text", 1, QUERY_HEAD_LENGTH))
        .join(longest_stages(stages, 1), "job_id", "left")
        .selectExpr(
            "job_id",
            "finished_at",
            "query_head",
            "params",
            "seconds",
            "bytes_processed",
            "bytes_billed",
            f"bytes_processed / {GIB} AS gib_processed",
            "is_slow",
            "is_large",
            "cache_hit",
            "slot_ms",
            "stage_id AS bottleneck_stage_id",
            "stage_name AS bottleneck_stage_name",
            "duration_ms AS bottleneck_ms",
        )
    )


def summarise_costs(
    statements: DataFrame, limits: CostLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Count costly statements per run. Statements with a null ``run_id`` are grouped into a separate row."""
    slow_and_large_count = aliased_columns(both_count="count_if(is_slow AND is_large)")
    return (
        with_cost_flags(statements, limits)
        .groupBy("run_id")
        .agg(*cost_count_aggregates(), *slow_and_large_count)
    )


def costly_query_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every slow or large statement with its bottleneck stage."""
    return profile_costly_statements(
        read_table(spark, data_dir, "query_log"),
        read_table(spark, data_dir, "stage_log"),
    )


def costly_query_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the statements in each run that were slow, large or both."""
    return summarise_costs(read_table(spark, data_dir, "query_log"))


def query_top_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three longest stages of every statement."""
    return longest_stages(read_table(spark, data_dir, "stage_log"))
