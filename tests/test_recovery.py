"""Crash recovery tests: simulate a writer crash at each step of a write, then verify later reads and writes."""

import shutil
from contextlib import contextmanager
from dataclasses import replace
from datetime import date
from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import (
    SINGLE_STORE_TABLES,
    SimulatedCrash,
    assert_rows_equal,
    die,
    header,
    line,
    shuffles_at_most,
    stages_run,
)
from tillmark import ReportRun, Settings, Sources, Table
from tillmark.functions.periods import truncate_to_month
from tillmark.sources.records import RecordStore
from tillmark.sources.swaps import PartitionSwapLog
from tillmark.sources.tables import WriteMode
from tillmark.warehouse.compaction import compact
from tillmark.warehouse.erasure import erase_inactive
from tillmark.warehouse.headers import get_header_table
from tillmark.warehouse.lines import (
    drop_lines_without_rate,
    get_or_create_line_table,
    purge_lines,
    with_sale_month,
)
from tillmark.workspace import ManagedFolder, create_scratch_database

JANUARY, FEBRUARY, MARCH = (date(2025, month, 1) for month in (1, 2, 3))
TABLE_SCHEMA = "amount int, month date"
ROWS_BEFORE = [
    (1, JANUARY),
    (2, FEBRUARY),
    (9, FEBRUARY),
    (9, MARCH),
    (3, None),
    (9, None),
]
ROWS_AFTER = [(1, JANUARY), (2, FEBRUARY), (3, None)]

WRITE_OPERATIONS = {
    "delete": lambda table: table.delete(F.col("amount") == 9),
    "replace": lambda table: table.save(table.read().filter("amount < 9")),
}


def uri_to_path(uri):
    return Path(unquote(urlparse(uri).path))


def tear(table, swap):
    """Simulate a crash during a Spark overwrite, after some old files are deleted but before new ones are in place."""
    overwritten_df = table.spark.table(table.name)
    if not swap.is_whole:
        overwritten_df = overwritten_df.filter(
            F.col(table.partition_by[0]).eqNullSafe(swap.filled[0][0])
        )
    for row in overwritten_df.select("_metadata.file_path").distinct().collect():
        uri_to_path(row[0]).unlink()
    raise SimulatedCrash


CRASH_POINTS = {
    "before the commit": (PartitionSwapLog, "commit", die),
    "after the commit": (Table, "_apply", die),
    "amid the overwrite": (Table, "_apply", tear),
    "before emptied partitions go": (Table, "_drop_partition", die),
    "after the overwrite": (PartitionSwapLog, "mark_applied", die),
    "before tidying up": (ManagedFolder, "remove", die),
}


@contextmanager
def dying(step):
    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(*CRASH_POINTS[step])
        yield


@pytest.mark.parametrize("change", WRITE_OPERATIONS)
@pytest.mark.parametrize("step", CRASH_POINTS)
def test_write_is_atomic_and_rerun_completes_it(spark, tmp_path, change, step):
    initial_df = spark.createDataFrame(ROWS_BEFORE, TABLE_SCHEMA).coalesce(1)

    def open_in_new_database():
        table = Table(
            spark,
            f"{create_scratch_database(spark)}.amounts",
            ["month"],
            location=str(tmp_path / "amounts"),
        )
        table.create(initial_df.schema)
        return table

    open_in_new_database().append(initial_df)
    january_files = set((tmp_path / "amounts" / "month=2025-01-01").iterdir())
    with dying(step):
        WRITE_OPERATIONS[change](open_in_new_database())
    assert_rows_equal(
        open_in_new_database().read(),
        ROWS_BEFORE if step == "before the commit" else ROWS_AFTER,
    )

    WRITE_OPERATIONS[change](open_in_new_database())
    table = open_in_new_database()
    assert_rows_equal(spark.table(table.name), ROWS_AFTER)
    assert {month for (month,) in table.partitions()} == {JANUARY, FEBRUARY, None}
    assert change == "replace" or january_files == set(
        (tmp_path / "amounts" / "month=2025-01-01").iterdir()
    )
    (orphaned_dir,) = table.leftovers()
    shutil.rmtree(orphaned_dir)
    assert_rows_equal(table.read(), ROWS_AFTER)


@pytest.mark.parametrize("partition_by", [[], ["month"]])
def test_failed_or_interrupted_replace_loses_no_data(
    spark, database, partition_by, monkeypatch
):
    table = Table(spark, f"{database}.amounts", partition_by)
    table.save(spark.createDataFrame(ROWS_BEFORE, TABLE_SCHEMA).coalesce(1))
    with pytest.raises(PySparkException, match="bad block"):
        table.save(
            table.read().filter("IF(amount = 9, raise_error('bad block'), true)")
        )
    assert_rows_equal(table.read(), ROWS_BEFORE)
    assert table.leftovers() == []

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Table, "create", die)
        WRITE_OPERATIONS["replace"](table)
    assert not table.exists()
    assert_rows_equal(table.read(), ROWS_AFTER)
    table.save(
        spark.createDataFrame([(4, MARCH)], TABLE_SCHEMA).coalesce(1), WriteMode.APPEND
    )
    assert_rows_equal(spark.table(table.name), [*ROWS_AFTER, (4, MARCH)])


@pytest.mark.parametrize(
    "misfit",
    ["amount AS misspelt", "array(amount) AS amount", "amount * 3000000000 AS amount"],
)
def test_rows_incompatible_with_schema_are_not_committed(spark, database, misfit):
    table = Table(spark, f"{database}.amounts", ["month"])
    table.save(spark.createDataFrame(ROWS_BEFORE, TABLE_SCHEMA).coalesce(1))
    with pytest.raises(PySparkException):
        table.replace_partitions(table.read().selectExpr(misfit, "month"))
    assert_rows_equal(table.read(), ROWS_BEFORE)
    WRITE_OPERATIONS["delete"](table)
    assert_rows_equal(table.read(), ROWS_AFTER)
    assert table.leftovers() == []


@pytest.mark.parametrize("mode", WriteMode)
def test_initial_save_can_be_retried_after_failure_or_crash(
    spark, database, mode, monkeypatch
):
    table = Table(spark, f"{database}.amounts", ["month"])
    df = spark.createDataFrame(ROWS_BEFORE, TABLE_SCHEMA).coalesce(1)
    with pytest.raises(PySparkException, match="bad block"):
        table.save(df.filter("IF(amount = 9, raise_error('bad block'), true)"), mode)
    assert not table.exists()

    def insert_half_then_crash(self, df, overwrite, original_insert=Table._insert):
        original_insert(self, df.filter("amount < 9"), overwrite)
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Table, "_insert", insert_half_then_crash)
        table.save(df, mode)
    if mode is WriteMode.REPLACE:
        table.save(df, mode)
    assert_rows_equal(table.read(), ROWS_BEFORE)
    table.recover()
    assert_rows_equal(spark.table(table.name), ROWS_BEFORE)


def test_interrupted_report_publish_recovers_without_sources(
    spark, folder_of, database
):
    def make_settings(amount):
        source_dir = folder_of(
            receipt_lines=[line("2025-03-10", amount=amount, country_key="ITA")],
            **SINGLE_STORE_TABLES,
        )
        return Settings(
            source_dir,
            destination=f"{database}.report",
            last_n_months=1,
            run_date=date(2025, 4, 2),
        )

    ReportRun(spark, make_settings(1)).run()
    with dying("amid the overwrite"):
        ReportRun(spark, second_settings := make_settings(2)).run()
    table = replace(second_settings, source_dir=None).report_table(spark)
    assert_rows_equal(table.read().select("CA_Tous_Clients"), [(2,), (2,)])
    table.recover()
    assert_rows_equal(spark.table(table.name).select("CA_Tous_Clients"), [(2,), (2,)])


def test_interrupted_erasure_preserves_sales_and_reports_orphaned_files(
    spark, folder_of, database
):
    header_rows = [
        header("2020-05-01", "idle", "K1", card_key="C1"),
        header("2025-01-05", "active", "K2", card_key="C2"),
    ]
    sources = Sources.in_folder(
        spark,
        folder_of(receipt_headers=header_rows, cards=[("C1", "A1"), ("C2", "A2")]),
    )
    headers = get_header_table(spark, f"{database}.headers")
    cards = Table(spark, f"{database}.cards")
    headers.save(sources.headers.withColumn("sale_month", truncate_to_month()))
    cards.save(sources.cards)
    expected_headers = [("idle", None, None), ("active", "C2", "K2")]
    for table in (headers, cards):
        with dying("amid the overwrite"):
            erase_inactive(headers, cards, JANUARY)
        assert_rows_equal(
            headers.read().select("trx_key", "card_key", "cust_id"), expected_headers
        )
        assert_rows_equal(
            cards.read(),
            [("C1", "A1"), ("C2", "A2")] if table is headers else [("C2", "A2")],
        )
        table.recover()
    assert len(erase_inactive(headers, cards, JANUARY)) == 2
    assert_rows_equal(
        spark.table(headers.name).select("trx_key", "card_key", "cust_id"),
        expected_headers,
    )
    assert_rows_equal(spark.table(cards.name), [("C2", "A2")])


def test_interrupted_compaction_preserves_all_rows(spark, database):
    table = Table(spark, f"{database}.amounts", ["month"])
    for _ in range(2):
        table.save(
            spark.createDataFrame(ROWS_BEFORE, TABLE_SCHEMA).coalesce(1),
            WriteMode.APPEND,
        )
    with dying("amid the overwrite"):
        compact(table)
    assert_rows_equal(table.read(), ROWS_BEFORE * 2)
    compact(table)
    assert_rows_equal(spark.table(table.name), ROWS_BEFORE * 2)
    assert len(table.read().inputFiles()) == 4


def test_record_is_write_once_and_deleted_only_by_its_writer(spark, tmp_path):
    store = RecordStore(spark, str(tmp_path))
    store.add("ours", {"day": JANUARY})
    (tmp_path / "theirs.json").write_text("{}")
    with pytest.raises(FileExistsError):
        store.add("ours", {})
    assert (store.names(), store.read("ours")) == (
        ["ours", "theirs"],
        {"day": "2025-01-01"},
    )
    for name in store.names():
        store.discard(name)
    assert [path.name for path in tmp_path.iterdir()] == ["theirs.json"]


def test_line_cleanup_does_not_shuffle_stored_lines(spark, folder_of, database):
    lines = [
        line(f"2025-0{i % 3 + 1}-05", str(i), i % 10, euro_rate=i % 4 or None)
        for i in range(1000)
    ]
    table = get_or_create_line_table(spark, f"{database}.lines")
    table.append(
        with_sale_month(Sources.in_folder(spark, folder_of(receipt_lines=lines)).lines)
    )
    with shuffles_at_most(spark, 100):
        assert purge_lines(table, JANUARY) == 100
        drop_lines_without_rate(table)
    assert_rows_equal(
        table.read().select("trx_key"),
        [(str(i),) for i in range(1000) if i % 10 and i % 4],
    )


def test_writing_few_partitions_does_not_sort(spark, database):
    df = spark.range(1000).selectExpr("id", "id % 3 AS part")
    table = Table(spark, f"{database}.parts", ["part"])
    table.create(df.schema)
    with stages_run(spark) as stages:
        table.overwrite_partitions(df)
    assert max(stage.peakExecutionMemory() for stage in stages) == 0
    assert_rows_equal(table.read(), df.collect())


@pytest.mark.parametrize("step", ["before the commit", "amid the overwrite"])
def test_drop_lines_without_rate_reuses_committed_data_on_rerun(
    spark, folder_of, tmp_path, step
):
    lines_with_rate = [
        line("2025-01-10"),
        line("2025-01-10"),
        line("2025-02-10", None, amount=None),
        line(None),
    ]
    lines_without_rate = [
        line(day, euro_rate=None) for day in ("2025-01-10", "2025-03-10", None)
    ]
    lines_df = with_sale_month(
        Sources.in_folder(
            spark, folder_of(receipt_lines=[*lines_with_rate, *lines_without_rate])
        ).lines
    )

    def open_in_new_database():
        return get_or_create_line_table(
            spark, f"{create_scratch_database(spark)}.lines", str(tmp_path / "lines")
        )

    drop_lines_without_rate(open_in_new_database())
    assert open_in_new_database().read().isEmpty()
    open_in_new_database().append(lines_df)
    with dying(step):
        drop_lines_without_rate(open_in_new_database())
    with stages_run(spark) as stages:
        drop_lines_without_rate(open_in_new_database())
    table = open_in_new_database()
    assert_rows_equal(
        spark.table(table.name), lines_df.filter("euro_rate IS NOT NULL").collect()
    )
    assert {month for (month,) in table.partitions()} == {JANUARY, FEBRUARY, None}
    assert sum(stage.outputRecords() for stage in stages) == len(lines_with_rate) * (
        2 if step == "before the commit" else 1
    )

    with stages_run(spark) as stages:
        drop_lines_without_rate(table)
    assert sum(stage.inputRecords() + stage.outputRecords() for stage in stages) == 0
