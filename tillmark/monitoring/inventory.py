"""Find leftover staging tables in a database's table inventory.

Patterns use SQL ``LIKE`` syntax, so an underscore matches any single character.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.functions.columns import aliased_columns
from tillmark.functions.periods import AS_OF, hours_since, timestamp_literal
from tillmark.operators.ranking import top_k
from tillmark.sources.readers import read_table
from tillmark.workspace import ScratchFolder, materialize

STAGING_PREFIX = "temp_data_"
STAGING_PATTERN = f"{STAGING_PREFIX}%"
ORPHANED_AFTER_HOURS = 1
EXPIRED_AFTER_HOURS = 24
MAX_TABLES_PER_CLEANUP = 20


def find_orphaned_tables(
    inventory: DataFrame,
    now: datetime,
    pattern: str = STAGING_PATTERN,
    max_age_hours: float | None = ORPHANED_AFTER_HOURS,
    limit: int = MAX_TABLES_PER_CLEANUP,
) -> DataFrame:
    """Return the ``limit`` oldest matching tables older than ``max_age_hours`` (None disables the age filter)."""
    matching = inventory.filter(F.col("table_id").like(pattern))
    if max_age_hours is not None:
        matching = matching.filter(_older_than(max_age_hours, now))
    oldest = matching.orderBy("creation_time", "table_id").limit(limit)
    return oldest.withColumn("age_hours", hours_since("creation_time", now))


def find_tables_by_run(
    inventory: DataFrame,
    runs: DataFrame,
    now: datetime,
    limit: int = MAX_TABLES_PER_CLEANUP,
) -> DataFrame:
    """Return each run's ``limit`` oldest tables matching ``temp_data_%job_<run_id>%``, regardless of age.

    Candidate run ids are extracted from each table name and equi-joined to the runs, which avoids
    evaluating every run's pattern against every table.
    """
    id_lengths = [
        row[0] for row in runs.selectExpr("length(run_id)").distinct().collect()
    ]
    suffix_sql = f"substring(table_id, {len(STAGING_PREFIX) + 1})"
    run_id_exprs = [
        f"regexp_extract_all({suffix_sql}, '(?s)(?=job.(.{{{length}}}))')"
        for length in id_lengths or [0]
    ]
    candidates = inventory.filter(F.col("table_id").like(STAGING_PATTERN)).selectExpr(
        f"explode(array_distinct(concat({', '.join(run_id_exprs)}))) AS run_id",
        "table_id",
        "creation_time",
    )
    return (
        top_k(candidates, ["run_id"], ["creation_time", "table_id"], limit)
        .join(runs, "run_id", "left_semi")
        .select(
            "run_id",
            "table_id",
            "creation_time",
            hours_since("creation_time", now).alias("age_hours"),
        )
    )


def count_staging_tables(
    inventory: DataFrame, now: datetime, pattern: str = STAGING_PATTERN
) -> DataFrame:
    """Return one row with the total, orphaned and expired counts of tables matching ``pattern``."""
    return inventory.filter(F.col("table_id").like(pattern)).agg(
        *aliased_columns(
            staging_tables="count(*)",
            orphaned_tables=F.count_if(_older_than(ORPHANED_AFTER_HOURS, now)),
            expired_tables=F.count_if(_older_than(EXPIRED_AFTER_HOURS, now)),
        )
    )


def remove_from_inventory(
    inventory: DataFrame, tables: DataFrame, output: str | None = None
) -> DataFrame:
    """Write the inventory without ``tables`` to the new directory ``output``, and return ``tables``."""
    tables = materialize(tables)
    remaining = inventory.join(tables, "table_id", "left_anti")
    remaining.write.parquet(
        output or ScratchFolder(inventory.sparkSession) / "table_inventory"
    )
    return tables


def staging_cleanup_orphans(
    spark: SparkSession,
    data_dir: str,
    now: datetime = AS_OF,
    pattern: str = STAGING_PATTERN,
    max_age_hours: float | None = ORPHANED_AFTER_HOURS,
    limit: int = MAX_TABLES_PER_CLEANUP,
    output: str | None = None,
) -> DataFrame:
    """Remove the oldest orphaned staging tables from the inventory (start-of-run cleanup)."""
    inventory = read_table(spark, data_dir, "table_inventory")
    return remove_from_inventory(
        inventory,
        find_orphaned_tables(inventory, now, pattern, max_age_hours, limit),
        output,
    )


def staging_cleanup_by_run(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF, output: str | None = None
) -> DataFrame:
    """Remove each run's staging tables from the inventory (end-of-run cleanup)."""
    inventory = read_table(spark, data_dir, "table_inventory")
    return remove_from_inventory(
        inventory,
        find_tables_by_run(inventory, read_table(spark, data_dir, "run_requests"), now),
        output,
    )


def staging_table_count(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return the total, orphaned and expired staging table counts."""
    return count_staging_tables(read_table(spark, data_dir, "table_inventory"), now)


def _older_than(hours: float, now: datetime) -> Column:
    return F.expr(f"creation_time < {timestamp_literal(now - timedelta(hours=hours))}")
