"""Spark session configuration for the library's jobs."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

# These settings do not change results; they only affect performance and what the session exposes.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Above 2,000 partitions Spark averages block sizes, which would hide skew from the planner.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Use a shuffled hash join to avoid sorting when every partition of the smaller side fits in memory.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # A report run generates more classes than the default codegen cache holds, so each run would recompile them.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of each column expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_MAX_OPEN_FILES_PER_TASK = 16


def build_session(
    app_name: str = "tillmark", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Master and resources come from ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver process and can therefore access its local filesystem."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting and restore it on exit."""
    previous = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


def concurrent_partition_writes(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily enable concurrent output writers so that partitioned writes avoid sorting and spilling.

    Open files use memory, so a task that reaches the writer limit falls back to sorting its remaining rows.
    """
    return session_setting(
        spark, "spark.sql.maxConcurrentOutputFileWriters", str(_MAX_OPEN_FILES_PER_TASK)
    )


@contextmanager
def cancelled_by(stop: threading.Event, spark: SparkSession) -> Iterator[None]:
    """Cancel Spark jobs started in the ``with`` block once ``stop`` is set, causing the block to raise."""
    sc = spark.sparkContext
    job_tag = uuid.uuid4().hex
    finished = threading.Event()

    def poll_for_cancellation() -> None:
        # Cancel repeatedly: an adaptive query runs as several jobs, and a single call could land between two of them.
        while not finished.wait(0.5):
            if stop.is_set():
                sc.cancelJobsWithTag(job_tag)

    sc.addJobTag(job_tag)
    threading.Thread(target=poll_for_cancellation, daemon=True).start()
    try:
        yield
    finally:
        finished.set()
        sc.removeJobTag(job_tag)
