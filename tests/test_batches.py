"""Tests for replaying a stored feed in batches by load time."""

from tests.support import assert_rows_equal, line, stages_run
from tillmark.sources.readers import read_table
from tillmark.warehouse.batches import split_by_load_period, stored_batches_by
from tillmark.warehouse.compaction import line_table_compaction

LOAD_TIMES = [
    f"{year}-{month:02d}-01"
    for year in (2021, 2022, 2023, 2024)
    for month in range(1, 13)
]
LINES = [
    line("2020-12-05", str(number), loaded_at=load_time)
    for load_time in LOAD_TIMES
    for number in range(50)
]


def test_stored_batches_match_load_period_splits(spark, folder_of):
    lines = read_table(spark, folder_of(receipt_lines=LINES[:400]), "receipt_lines")
    with stored_batches_by(lines, months=3) as batches:
        for batch, expected in zip(
            batches, split_by_load_period(lines, months=3), strict=True
        ):
            assert_rows_equal(batch, expected.collect())


def test_quarterly_load_avoids_full_scan_per_batch(spark, folder_of):
    with stages_run(spark) as stages:
        result = line_table_compaction(spark, folder_of(receipt_lines=LINES))
    assert sum(stage.inputRecords() for stage in stages) < 12 * len(LINES)
    assert_rows_equal(
        result.select("batches", "line_count", "files_before", "files_after"),
        [(16, len(LINES), 16, 1)],
    )
