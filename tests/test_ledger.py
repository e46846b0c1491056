"""Tests for append-only tables: replayed batches, failed writes, writer crashes and compaction."""

import shutil

import pytest
from pyspark.errors import PySparkException

from tests.support import SimulatedCrash, assert_rows_equal, die, line, write_table
from tillmark.sources.ledger import AppendOnlyTable
from tillmark.sources.readers import read_table
from tillmark.sources.records import RecordStore
from tillmark.sources.schemas import SourceError
from tillmark.streaming.feeds import catch_up, read_feed_stream
from tillmark.warehouse.lines import (
    append_batches,
    append_feed,
    get_append_only_line_table,
    with_sale_month,
)


@pytest.fixture
def lines(spark, folder_of):
    return read_table(
        spark,
        folder_of(receipt_lines=[line("2025-01-05")] * 2 + [line(None)]),
        "receipt_lines",
    )


@pytest.fixture
def table(spark, tmp_path):
    return get_append_only_line_table(spark, str(tmp_path))


def inject_read_failure(lines_df):
    return lines_df.filter("IF(trx_key = 't1', raise_error('bad block'), true)")


def test_append_deduplicates_by_batch_id_not_by_content(table, lines, tmp_path):
    assert table.read().isEmpty()
    assert append_batches(
        table, [("a/1", lines), ("a/1", lines), ("", lines.limit(0))]
    ) == ["a/1", ""]
    file_mtimes = {
        path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.parquet")
    }
    assert append_batches(
        table, [("a/1", inject_read_failure(lines)), ("", lines), ("A/1", lines)]
    ) == ["A/1"]

    assert_rows_equal(table.read().select(*lines.columns), lines.collect() * 2)
    assert_rows_equal(
        table.ledger().drop("attempt"), [("a/1", 1, 3), ("", 1, 0), ("A/1", 2, 3)]
    )
    assert file_mtimes == {path: path.stat().st_mtime_ns for path in file_mtimes}


def test_uncommitted_rows_are_not_visible(table, lines, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(AppendOnlyTable, "commit", die)
        append_batches(table, [("first", lines)])
    assert table.read().isEmpty()
    append_batches(table, [("first", lines.filter("date_key IS NULL"))])
    assert_rows_equal(table.read().select("batch_id", "sale_month"), [("first", None)])
    assert_rows_equal(table.ledger().select("run"), [(2,)])
    assert len(table.leftovers()) == 1


def test_failed_or_invalid_batch_leaves_no_commit_or_orphan_files(table, lines):
    with pytest.raises(PySparkException, match="bad block"):
        append_batches(table, [("first", inject_read_failure(lines))])
    with pytest.raises(SourceError, match="euro_rate"):
        append_batches(table, [("first", lines.drop("euro_rate"))])
    assert table.ledger().isEmpty() and table.leftovers() == []


def test_first_commit_wins_for_concurrent_writes_of_same_batch(table, lines):
    class CommitConflictTable(AppendOnlyTable):
        def commit(self, *args):
            append_batches(table, [("first", lines)])
            super().commit(*args)

    assert not CommitConflictTable(**vars(table)).append(
        "first", with_sale_month(lines), table.begin_run()
    )
    assert (table.read().count(), table.leftovers()) == (3, [])


def test_micro_batch_replay_after_commit_is_idempotent(spark, table, tmp_path):
    class FailAfterCommitTable(AppendOnlyTable):
        def commit(self, *args):
            super().commit(*args)
            raise OSError("connection lost")

    def run_stream(target_table, day):
        write_table(
            tmp_path / "inbox" / f"{day}.parquet", "receipt_lines", [line(day)] * 2
        )
        stream_df = read_feed_stream(spark, str(tmp_path / "inbox"), "receipt_lines")
        catch_up(
            append_feed(stream_df, target_table, "tills"), str(tmp_path / "checkpoint")
        )

    with pytest.raises(PySparkException, match="connection lost"):
        run_stream(FailAfterCommitTable(**vars(table)), "2025-01-05")
    run_stream(table, "2025-02-05")
    assert_rows_equal(
        table.ledger().drop("attempt"), [("tills/0", 1, 2), ("tills/1", 2, 2)]
    )
    assert_rows_equal(
        table.read().selectExpr("month(sale_month)"), [(1,), (1,), (2,), (2,)]
    )


def test_compaction_reduces_file_count_and_preserves_rows_and_batch_ids(
    table, lines, monkeypatch
):
    append_batches(
        table,
        [
            ("a", lines),
            ("b", lines),
            ("none", lines.limit(0)),
            ("large", lines.union(lines)),
        ],
    )
    original_rows = table.read().collect()
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(RecordStore, "add", die)
        table.merge_small_batches()
    assert_rows_equal(table.read(), original_rows)

    assert [
        table.merge_small_batches(row_threshold) for row_threshold in (6, 6, 7)
    ] == [2, 0, 2]
    assert len(table.leftovers()) == 5
    for orphan_dir in table.leftovers():
        shutil.rmtree(orphan_dir)
    assert append_batches(table, [("a", lines)]) == []
    assert_rows_equal(table.read(), original_rows)
    assert len(table.read().inputFiles()) == 2


def test_compaction_aborts_on_conflict_or_missing_rows(table, lines, tmp_path):
    class CompactionConflictTable(AppendOnlyTable):
        def _attempt(self, df):
            table.merge_small_batches()
            append_batches(table, [("c", lines)])
            return super()._attempt(df)

    append_batches(table, [("a", lines), ("b", lines)])
    assert CompactionConflictTable(**vars(table)).merge_small_batches() == 0
    assert_rows_equal(
        table.read().groupBy("batch_id").count(), [("a", 3), ("b", 3), ("c", 3)]
    )

    shutil.rmtree(
        tmp_path
        / "rows"
        / table.ledger().filter("batch_id = 'c'").first().attempt
        / "sale_month=2025-01-01"
    )
    with pytest.raises(OSError, match="but 7 were found"):
        table.merge_small_batches()
    assert len(table.leftovers()) == 2
