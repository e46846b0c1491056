"""Alert on bursts of costly statements within one-hour sliding windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillmark.functions.columns import aliased_columns
from tillmark.monitoring.statements import (
    DEFAULT_LIMITS,
    CostLimits,
    cost_count_aggregates,
    with_cost_flags,
)
from tillmark.sources.readers import Sources
from tillmark.sources.tables import Table
from tillmark.streaming.feeds import (
    get_table_location,
    replay,
    override_state_partitions,
)
from tillmark.workspace import create_scratch_database

# State holds about 100 windows per day of allowed lateness, regardless of statement volume.
STATE_PARTITIONS = 2

_EPOCH = "TIMESTAMP_NTZ '1970-01-01'"


def get_alert_table(
    spark: SparkSession, name: str, location: str | None = None
) -> Table:
    return Table(
        spark,
        name,
        ("alert_year",),
        sort_by=("window_start",),
        location=location,
        small_partitions=True,
    )


def raise_alerts(
    statements: DataFrame,
    table: Table,
    min_costly: int = 2,
    limits: CostLimits = DEFAULT_LIMITS,
    watermark_delay: str = "1 day",
) -> DataStreamWriter:
    """Upsert an alert for each one-hour window with at least ``min_costly`` costly statements.

    Windows slide by 15 minutes. An alert is emitted as soon as its window reaches the threshold and is then
    updated in place. The watermark only bounds the state: statements may be out of order by up to
    ``watermark_delay``. ``catch_up`` reports data that arrives later than that.
    """
    # Watermarks require a TIMESTAMP. Converting via epoch seconds avoids depending on the session time zone.
    event_time_expr = (
        f"timestamp_seconds(CAST(finished_at - {_EPOCH} AS DECIMAL(18, 6)))"
    )
    alerts = (
        with_cost_flags(statements, limits)
        .withColumn("instant", F.expr(event_time_expr))
        .withWatermark("instant", watermark_delay)
        .groupBy(F.window("instant", "1 hour", "15 minutes"))
        .agg(*cost_count_aggregates(), *aliased_columns(max_seconds="max(seconds)"))
        .filter(F.col("costly_count") >= min_costly)
        .selectExpr(
            f"{_EPOCH} + unix_seconds(window.start) * INTERVAL 1 SECOND AS window_start",
            "* EXCEPT (window)",
        )
        .withColumn("alert_year", F.year("window_start"))
    )
    table.create(alerts.schema)
    writer = alerts.writeStream.outputMode("update")
    return writer.foreachBatch(
        lambda batch_df, _: table.upsert(batch_df, ["window_start"])
    )


def stream_costly_query_alerts(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Stream the statement log and return every alert raised."""
    table = get_alert_table(
        spark,
        f"{database or create_scratch_database(spark)}.costly_query_alerts",
        get_table_location(folder, "alerts"),
    )
    sources = Sources.in_folder(spark, data_dir)
    with override_state_partitions(spark, STATE_PARTITIONS):
        replay(
            sources,
            ["query_log"],
            lambda statements: raise_alerts(statements, table),
            folder,
            "finished_at",
        )
    return table.read().drop("alert_year")
