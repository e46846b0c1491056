"""Helpers for building small test tables and comparing results with expected rows or DuckDB queries."""

from __future__ import annotations

import contextlib
import io
import math
import uuid
from collections.abc import Iterable, Iterator, Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tillmark.sources.schemas import SCHEMAS

Record = dict[str, Any]

SINGLE_STORE_TABLES = {
    "sites": [(country, "S1", "T1") for country in ("ITA", "ESP")],
    "stores": [(country, "T1", "HYP", "Hyper") for country in ("ITA", "ESP")],
}


def line(
    day: str | None, ticket: str | None = "t1", amount: Any = 10, **changes: Any
) -> Record:
    values = {
        "sal_amt_wtax": amount,
        "euro_rate": 1,
        "card_flag": "1",
        "promo_flag": "0",
        "sal_unit_qty": 1,
    }
    return _make_receipt_record(day, ticket) | values | changes


def header(
    day: str | None,
    ticket: str | None = "t1",
    customer: str | None = "K1",
    **changes: Any,
) -> Record:
    values = {"activity_type": "STORE", "cust_id": customer, "business_brand": "main"}
    return _make_receipt_record(day, ticket) | values | changes


def write_table(path: Path, table: str, rows: Iterable[Record | Sequence[Any]]) -> None:
    """Write dict or positional rows to a single Parquet file. Dates, timestamps and decimals may be strings."""
    schema = to_arrow_schema(SCHEMAS[table])
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    columns = {
        field.name: [
            _cast_value(record.get(field.name), field.type) for record in records
        ]
        for field in schema
    }
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns, schema), path)


def write_tables(folder: Path, **tables: Iterable[Record | Sequence[Any]]) -> str:
    for table in SCHEMAS:
        write_table(folder / f"{table}.parquet", table, tables.get(table, ()))
    return str(folder)


def run_sql(folder: str, query: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the Parquet files in ``folder`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        result = connection.sql(query)
        return result.columns, result.fetchall()


def fetch_sql_rows(folder: str, query: str) -> list[tuple]:
    return run_sql(folder, query)[1]


def assert_matches_sql(df: DataFrame, folder: str, query: str) -> None:
    columns, rows = run_sql(folder, query)
    assert df.columns == columns, f"{df.columns} != {columns}"
    assert_rows_equal(df, rows)


def assert_rows_equal(df: DataFrame, expected: Iterable[Sequence[Any]]) -> None:
    """Assert that the rows match in any order, including duplicates. Doubles are compared with a rounding tolerance."""
    actual = sorted(map(tuple, df.collect()), key=_row_sort_key)
    expected = sorted(map(tuple, expected), key=_row_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows, not {len(expected)}: {actual[:5]} != {expected[:5]}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert all(
            _values_close(a, b) for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"


def get_query_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@contextlib.contextmanager
def stages_run(spark: SparkSession) -> Iterator[list[Any]]:
    """Yield a list that is populated on exit with the metrics of every Spark stage that ran inside the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    stages = []
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()

    def run_marker_job() -> int:
        sc.setJobGroup(job_group, "Marks a place in the series of jobs")
        spark.range(1).collect()
        sc._jsc.clearJobGroup()
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        return max(tracker.getJobIdsForGroup(job_group))

    start_job_id = run_marker_job()
    yield stages
    for job_id in range(start_job_id + 1, run_marker_job()):
        # Long sessions evict skipped stages immediately. The job's stage count confirms no completed stage was evicted.
        retained = map(
            status_store.lastStageAttempt,
            filter(tracker.getStageInfo, tracker.getJobInfo(job_id).stageIds),
        )
        completed = [stage for stage in retained if stage.status().name() == "COMPLETE"]
        assert (
            len(completed) >= status_store.job(job_id).numCompletedStages()
        ), f"A stage of job {job_id} is no longer known"
        stages += completed


@contextlib.contextmanager
def shuffles_at_most(spark: SparkSession, rows: int) -> Iterator[None]:
    """Assert that the block shuffles data and that no stage writes more than ``rows`` shuffle records."""
    with stages_run(spark) as stages:
        yield
    max_shuffle_rows = max(stage.shuffleWriteRecords() for stage in stages)
    assert 0 < max_shuffle_rows <= rows, f"A stage shuffled {max_shuffle_rows} rows"


def max_task_shuffle_rows(spark: SparkSession, stages: Iterable[Any]) -> int:
    """Return the maximum number of shuffle records read by any task in the stages captured by ``stages_run``."""
    status_store = spark.sparkContext._jsc.sc().statusStore()
    row_counts = [0]
    for stage in (stage for stage in stages if stage.shuffleReadRecords()):
        tasks = status_store.taskList(
            stage.stageId(), stage.attemptId(), stage.numTasks()
        )
        row_counts += [
            tasks.apply(n).taskMetrics().get().shuffleReadMetrics().recordsRead()
            for n in range(tasks.size())
        ]
    return max(row_counts)


class SimulatedCrash(BaseException):
    """Simulates a process crash. None of the library's exception handlers catch it."""


def die(*_: Any) -> None:
    raise SimulatedCrash


def _make_receipt_record(day: str | None, ticket: str | None) -> Record:
    base_keys = {"date_key": day, "country_key": "ESP", "site_key": "S1"}
    return base_keys | {
        "trx_key": ticket,
        "trx_type": "S",
        "rec_src": "POS",
        "loaded_at": day or "2025-01-01",
    }


def _cast_value(value: Any, data_type: pa.DataType) -> Any:
    if value is not None and pa.types.is_decimal(data_type):
        return Decimal(str(value))
    if isinstance(value, str) and pa.types.is_date(data_type):
        return date.fromisoformat(value)
    if isinstance(value, str) and pa.types.is_timestamp(data_type):
        return datetime.fromisoformat(value)
    return value


def _row_sort_key(row: tuple) -> tuple:
    numeric_mask = [
        isinstance(value, int | float) and not isinstance(value, bool) for value in row
    ]
    non_numeric_key = [
        repr(None if is_numeric else value) + str(is_numeric)
        for value, is_numeric in zip(row, numeric_mask, strict=True)
    ]
    return non_numeric_key, [
        round(value, 6)
        for value, is_numeric in zip(row, numeric_mask, strict=True)
        if is_numeric
    ]


def _values_close(a: Any, b: Any) -> bool:
    if isinstance(a, float) and isinstance(b, int | float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b
