"""Compaction of the small files that repeated loads and late-arriving lines leave in a partitioned Parquet table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.functions.columns import aliased_columns
from tillmark.functions.periods import truncate_to_month
from tillmark.operators.joins import lookup
from tillmark.operators.receipts import with_month_and_eur
from tillmark.session import session_setting
from tillmark.sources.readers import read_table
from tillmark.sources.tables import Table
from tillmark.warehouse.batches import stored_batches_by
from tillmark.workspace import IntermediateTables, materialize, create_scratch_database


@dataclass(frozen=True)
class FileLimits:
    """Compaction thresholds: a partition may have up to ``ceil(rows / target_rows)`` files, none above ``max_rows``."""

    target_rows: int = 500_000
    max_rows: int = 1_000_000

    def __post_init__(self) -> None:
        if not 0 < self.target_rows <= self.max_rows:
            raise ValueError("target_rows must be positive and at most max_rows")


class CompactionError(RuntimeError):
    """Raised when the rewritten row counts do not match the originals. The table is left unchanged."""


def list_data_files(table: Table) -> DataFrame:
    """Return each non-empty data ``file`` with its ``rows`` count, ``partition`` key and partition columns."""
    by_file = table.read().groupBy(
        *table.partition_by, *aliased_columns(file="_metadata.file_path")
    )
    return by_file.agg(*aliased_columns(rows="count(*)")).select(
        *table.partition_by, _build_partition_key(table), "file", "rows"
    )


def compact(table: Table, limits: FileLimits = FileLimits()) -> None:
    """Rewrite the partitions that exceed ``limits`` into target-sized files, leaving the others untouched.

    Rows are assigned to output files by their source file position, so a partition of any size is split evenly
    across tasks. Row counts are validated before any file is replaced, and a crash at any step loses no data.
    """
    table.recover()
    partition_window = "OVER (PARTITION BY partition)"
    has_too_many_files = f"count(*) {partition_window} > ceil(sum(rows) {partition_window} / {limits.target_rows:d})"
    file_stats = list_data_files(table).selectExpr(
        "*",
        "sum(rows) OVER (PARTITION BY partition ORDER BY file) - rows AS rows_before",
        f"{has_too_many_files} OR max(rows) {partition_window} > {limits.max_rows:d} AS is_due",
    )
    row_limit = session_setting(
        table.spark, "spark.sql.files.maxRecordsPerFile", str(limits.target_rows)
    )
    with IntermediateTables() as scratch, row_limit:
        files_to_compact = scratch.store(file_stats.filter("is_due"))

        def assign_output_files(df: DataFrame) -> DataFrame:
            with_positions = df.selectExpr(
                "*", "_metadata.file_path AS file", "_metadata.row_index AS position"
            )
            with_offsets = lookup(
                with_positions,
                files_to_compact.select("file", "rows_before"),
                ["file"],
                "left",
            )
            new_file_expr = (
                f"(rows_before + position) DIV {limits.target_rows:d} AS new_file"
            )
            return with_offsets.selectExpr(*df.columns, new_file_expr)

        def validate_and_repartition(staged_df: DataFrame) -> DataFrame:
            negated_counts = staged_df.groupBy(*table.partition_by).agg(
                *aliased_columns(rows="-count(*)")
            )
            signed_counts = negated_counts.select(
                _build_partition_key(table), "rows"
            ).union(files_to_compact.select("partition", "rows"))
            count_diffs = signed_counts.groupBy("partition").agg(
                *aliased_columns(missing="sum(rows)")
            )
            if mismatch := count_diffs.filter("missing <> 0").first():
                raise CompactionError(
                    f"{mismatch.partition} of {table.name} is off by {mismatch.missing} rows"
                )
            return staged_df.repartition(*table.partition_by, "new_file")

        table.rewrite(files_to_compact, assign_output_files, validate_and_repartition)


def line_table_compaction(
    spark: SparkSession,
    data_dir: str,
    limits: FileLimits = FileLimits(),
    database: str | None = None,
) -> DataFrame:
    """Load all lines in quarterly batches by load time, compact the table, and return per-partition statistics.

    The partition column ``country_part`` is prefixed because partition values treat an empty string as null.
    """
    table_name = f"{database or create_scratch_database(spark)}.line_history"
    group_keys = ["sale_month", "country_key"]
    table = Table(
        spark,
        table_name,
        partition_by=("sale_month", "country_part"),
        description="Receipt lines as loaded",
    )
    lines = read_table(spark, data_dir, "receipt_lines").withColumns(
        {
            "sale_month": truncate_to_month(),
            "country_part": F.expr("'in-' || country_key"),
        }
    )
    table.create(lines.schema)
    with stored_batches_by(lines, months=3) as batches:
        for batch in batches:
            table.append(batch)
    stats_before = materialize(
        list_data_files(table)
        .groupBy("partition")
        .agg(*aliased_columns(files_before="count(*)"))
    )
    compact(table, limits)
    metrics = {
        "batches": "count(DISTINCT trunc(loaded_at, 'quarter'))",
        "line_count": "count(*)",
        "revenue": "double(sum(eur))",
        "files_after": "count_if(opens_file)",
    }
    compacted_lines = with_month_and_eur(
        table.read().selectExpr("*", "_metadata.row_index = 0 AS opens_file")
    )
    stats_after = (
        compacted_lines.groupBy(*group_keys, "country_part")
        .agg(*aliased_columns(**metrics))
        .select("*", _build_partition_key(table))
    )
    partition_stats = stats_after.join(stats_before, "partition")
    return partition_stats.select(
        *group_keys, "batches", "line_count", "revenue", "files_before", "files_after"
    )


def _build_partition_key(table: Table) -> Column:
    """Serialize the partition columns into one non-null join key. This is slow, so aggregate first."""
    return F.to_json(F.struct(*table.partition_by)).alias("partition")
