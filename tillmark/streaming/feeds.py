"""Helpers for reading file streams and replaying stored tables through a streaming job."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Sequence
from contextlib import AbstractContextManager
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tillmark.functions.periods import timestamp_literal
from tillmark.operators.receipts import estimate_task_count
from tillmark.session import session_setting
from tillmark.sources.readers import Sources
from tillmark.sources.schemas import SCHEMAS
from tillmark.workspace import ScratchFolder, path_exists, resolve_path

DELIVERIES = 3

logger = logging.getLogger(__name__)


def get_table_location(folder: str | None, table: str) -> str | None:
    """Return a table's location under the job's folder, if a folder is set."""
    return folder and f"{folder}/tables/{table}"


def read_feed_stream(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Stream the Parquet files arriving in ``folder`` using the declared schema of ``table``."""
    return spark.readStream.schema(SCHEMAS[table]).parquet(folder)


def override_state_partitions(
    spark: SparkSession, partitions: int
) -> AbstractContextManager[None]:
    """Set the number of state store partitions for streaming aggregations first started in this context.

    The default is one state store per shuffle partition, and every batch writes files for each. A cluster sized
    for the receipt data has thousands, far more than state bounded by sites and days needs.
    """
    return session_setting(spark, "spark.sql.shuffle.partitions", str(partitions))


def catch_up(writer: DataStreamWriter, checkpoint: str) -> int:
    """Resume a job from its checkpoint, process all available data, and stop it.

    Returns the number of late updates dropped by the watermark, and logs a warning if there are any.
    """
    query = (
        writer.option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    dropped_count = sum(
        op.numRowsDroppedByWatermark
        for progress in query.recentProgress
        for op in progress.stateOperators
    )
    if dropped_count:
        logger.warning(
            "The job at %s dropped %d update(s) that came after its watermark",
            checkpoint,
            dropped_count,
        )
    return dropped_count


def replay(
    sources: Sources,
    tables: Sequence[str],
    job: Callable[..., DataStreamWriter],
    folder: str | None = None,
    time_column: str = "loaded_at",
    cuts: Sequence[date] = (),
) -> None:
    """Replay stored tables through ``job`` in arrival order, with one stream per table.

    History is split into deliveries at the ascending cutoffs in ``cuts``, or into equal time intervals by default.
    Like a scheduled job, the query stops after each delivery and resumes from its checkpoint for the next.
    Deliveries and the checkpoint are stored in ``folder`` (scratch space by default); no delivery is written twice.

    The first delivery may hold years of backlog, so it is streamed directly from the table's files where possible.
    If ``folder`` is set, it is copied like the others, as the table may be rewritten before a later call resumes the job.
    """
    spark = sources.spark
    source_dfs = {table: sources.read(table) for table in tables}
    direct_streams = {
        table: None if folder else _read_table_as_stream(sources, table)
        for table in tables
    }
    folder = folder or ScratchFolder(spark).path
    cutoffs = [
        timestamp_literal(cutoff)
        for cutoff in cuts or _compute_even_cutoffs(source_dfs.values(), time_column)
    ]
    start_filters = ["true", *(f"{time_column} >= {cutoff}" for cutoff in cutoffs)]
    end_filters = [*(f"{time_column} < {cutoff}" for cutoff in cutoffs), "true"]

    def build_input_stream(table: str) -> DataFrame:
        staged = read_feed_stream(spark, f"{folder}/{table}/*", table)
        return (
            staged
            if direct_streams[table] is None
            else direct_streams[table].filter(end_filters[0]).unionByName(staged)
        )

    scan_tasks = estimate_task_count(
        max(sources.statistics(table).row_count for table in tables), sources
    )
    with session_setting(spark, "spark.sql.files.minPartitionNum", str(scan_tasks)):
        for delivery, (start_filter, end_filter) in enumerate(
            zip(start_filters, end_filters, strict=True)
        ):
            for table, df in source_dfs.items():
                needs_copy = delivery > 0 or direct_streams[table] is None
                if needs_copy and not path_exists(
                    spark, f"{folder}/{table}/{delivery}/_SUCCESS"
                ):
                    df.filter(f"{start_filter} AND {end_filter}").write.parquet(
                        f"{folder}/{table}/{delivery}", mode="append"
                    )
            catch_up(job(*map(build_input_stream, tables)), f"{folder}/checkpoint")


def _read_table_as_stream(sources: Sources, table: str) -> DataFrame | None:
    """Read a stored table as a stream, or return None if it is not a Parquet file or directory."""
    spark = sources.spark
    location = sources.locations[table]
    if (
        sources.source_format != "parquet"
        or not isinstance(location, str)
        or not path_exists(spark, location)
    ):
        return None
    file_system, path = resolve_path(spark, location)
    if file_system.getFileStatus(path).isFile():
        # The file stream source accepts a single file only as a glob pattern.
        location = f"{location[:-1]}[{location[-1]}]"
    return read_feed_stream(spark, location, table).select(*SCHEMAS[table].names)


def _compute_even_cutoffs(tables: Iterable[DataFrame], column: str) -> list[datetime]:
    timestamps = reduce(DataFrame.union, (df.select(column) for df in tables))
    min_ts, max_ts = timestamps.selectExpr(f"min({column})", f"max({column})").first()
    return (
        [
            min_ts + (max_ts - min_ts) * step / DELIVERIES
            for step in range(1, DELIVERIES)
        ]
        if min_ts
        else []
    )
