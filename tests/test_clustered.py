"""Tests for tables clustered by key range: which files are rewritten and how ranges split as they grow."""

import random
from datetime import date
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import SimulatedCrash, assert_rows_equal, die, stages_run
from tillmark import Table
from tillmark.sources.clustered import ClusteredTable
from tillmark.workspace import create_scratch_database

KEY = ["day", "ticket"]


@pytest.fixture
def opened(spark, tmp_path):
    """Return a factory that opens the same table location in a new scratch database on each call."""
    location = str(tmp_path / "tickets")
    return lambda range_rows: ClusteredTable(
        spark,
        f"{create_scratch_database(spark)}.tickets",
        "month",
        KEY,
        "",
        location,
        range_rows,
    )


def make_january_tickets(spark, days, version):
    """Generate 100 tickets per day for the given consecutive days of January 2025."""
    return spark.range(100 * days[0], 100 * days[-1] + 100).selectExpr(
        "make_date(2025, 1, id DIV 100) AS day",
        "string(id % 100) AS ticket",
        f"{version} AS version",
        "DATE '2025-01-01' AS month",
    )


def newest(stored, changes):
    return (
        stored.unionByName(changes)
        .groupBy(*KEY, "month")
        .agg(F.max("version").alias("version"))
    )


def test_single_day_upsert_rewrites_only_overlapping_files(
    spark, opened, no_broadcasts
):
    opened(200).merge(make_january_tickets(spark, range(1, 32), version=1), newest, KEY)
    table = opened(200)
    range_bounds = (
        table.files.read()
        .groupBy("key_range")
        .agg(F.min("day"), F.max("day"))
        .sort("key_range")
        .collect()
    )
    assert len(range_bounds) > 10 and all(
        earlier[2] <= later[1] for earlier, later in pairwise(range_bounds)
    )
    files_before = set(table.read().inputFiles())
    overlapping_files = (
        table.files.read()
        .filter("day = DATE '2025-01-15'")
        .select("_metadata.file_name")
        .distinct()
        .collect()
    )

    with stages_run(spark) as stages:
        table.merge(make_january_tickets(spark, [15], version=2), newest, KEY)
    replaced_files = files_before - set(table.read().inputFiles())
    assert len(replaced_files) <= 2 and {
        (file.rpartition("/")[2],) for file in replaced_files
    } == set(overlapping_files)
    assert max(stage.outputRecords() for stage in stages) <= 500
    assert_rows_equal(table.read().groupBy("version").count(), [(1, 3000), (2, 100)])


def test_delete_preserves_other_ranges_and_allows_reinserting_keys(spark, opened):
    table = opened(40)
    table.merge(make_january_tickets(spark, range(1, 5), version=1), newest, KEY)
    range_count = len(table.files.partitions())
    files_before = set(table.read().inputFiles())
    assert table.delete(F.col("day") == date(2025, 1, 2)) == 100
    assert (
        len(table.files.partitions()) < range_count
        and len(files_before - set(table.read().inputFiles())) <= 4
    )

    table.merge(make_january_tickets(spark, [2, 3], version=2), newest, KEY)
    assert_rows_equal(table.read().groupBy("version").count(), [(1, 200), (2, 200)])


def test_small_ranges_are_compacted_and_upserts_still_match_their_keys(spark, opened):
    table = opened(50)
    table.merge(make_january_tickets(spark, range(1, 5), version=1), newest, KEY)
    table.delete(F.expr("day(day) IN (2, 3) AND int(ticket) % 10 > 0"))
    full_range_files = {
        path
        for (path,) in table.files.read()
        .filter("day(day) IN (1, 4)")
        .select("_metadata.file_name")
        .collect()
    }
    assert [
        table.join_small_ranges(),
        table.join_small_ranges(),
        len(table.files.partitions()),
    ] == [3, 0, 5]
    assert full_range_files < {
        path.rpartition("/")[2] for path in table.read().inputFiles()
    }

    table.merge(make_january_tickets(spark, [3], version=2), newest, KEY)
    assert_rows_equal(table.read().groupBy("version").count(), [(1, 210), (2, 100)])


def test_arbitrary_keys_stay_unique_across_range_splits(spark, opened):
    # Synthetic keys that would be invalid or ambiguous as partition directory names.
    rng, expected_versions = random.Random(0), {}
    tickets = [
        None,
        "",
        "A",
        "a",
        "a/b",
        "a b",
        "%2F",
        "é",
        "🛒",
        "x" * 300 + "1",
        "x" * 300 + "2",
    ]
    tickets += map(str, range(40))
    days = [None, date(2025, 1, 1), date(2025, 1, 2), date(2025, 2, 1)]
    for version in range(4):
        keys = [(rng.choice(days), rng.choice(tickets)) for _ in range(70)]
        expected_versions |= dict.fromkeys(keys, version)
        rows = [
            (day, ticket, version, day and day.replace(day=1)) for day, ticket in keys
        ]
        batch = spark.createDataFrame(
            rows, "day date, ticket string, version int, month date"
        ).coalesce(2)
        opened(8).merge(batch, newest, KEY)
    table = opened(8)
    assert_rows_equal(
        table.read().drop("month"),
        [(*key, version) for key, version in expected_versions.items()],
    )
    assert (
        table.files.read()
        .groupBy("month", "key_range")
        .count()
        .agg(F.max("count"))
        .first()[0]
        <= 16
    )


def test_crash_during_range_split_does_not_lose_or_duplicate_rows(
    spark, opened, monkeypatch
):
    opened(100).append_new(make_january_tickets(spark, [2, 3], version=1))
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Table, "overwrite_partitions", die)
        opened(100).append_new(make_january_tickets(spark, range(1, 6), version=1))
    assert_rows_equal(
        opened(100).read(), make_january_tickets(spark, [2, 3], version=1).collect()
    )
    opened(100).append_new(make_january_tickets(spark, range(1, 6), version=1))
    assert_rows_equal(
        opened(100).read(),
        make_january_tickets(spark, range(1, 6), version=1).collect(),
    )


def test_rejects_merge_keys_that_do_not_determine_the_range(spark, opened):
    with pytest.raises(ValueError, match="different ranges"):
        opened(100).merge(
            make_january_tickets(spark, [1], version=1), newest, ["ticket"]
        )


def test_append_looks_up_only_rows_in_existing_month_partitions(
    spark, opened, no_broadcasts, tmp_path
):
    def count_full_batch_shuffles(batch):
        with stages_run(spark) as stages:
            opened(10_000).append_new(batch)
        return sum(stage.shuffleWriteRecords() >= 1000 for stage in stages)

    january = (
        make_january_tickets(spark, range(1, 11), version=1)
        .sort(F.xxhash64(*KEY))
        .coalesce(1)
    )
    january = spark.createDataFrame(january.collect(), january.schema)
    february = january.withColumns(
        {name: F.add_months(name, 1) for name in ("day", "month")}
    )
    # One shuffle deduplicates the batch and one repartitions it for the write.
    assert count_full_batch_shuffles(january) == 2
    assert (
        count_full_batch_shuffles(
            february.union(make_january_tickets(spark, [1], version=1))
        )
        == 2
    )
    assert_rows_equal(opened(10_000).read(), january.union(february).collect())
    for file in (tmp_path / "tickets").rglob("*.parquet"):
        keys = [
            tuple(row.values()) for row in pq.ParquetFile(file).read(KEY).to_pylist()
        ]
        assert keys == sorted(keys)


@pytest.mark.parametrize("range_rows", [2, 100])
def test_append_deduplicates_edge_case_rows_within_and_across_batches(
    spark, opened, range_rows
):
    days = [None, date(2025, 1, 1), date(2025, 2, 1)]
    rows = [
        (day, ticket, version, day)
        for day in days
        for ticket in (None, "", "a", "A")
        for version in (None, 1)
    ]
    for batch in ([], rows[:12:2] * 2, [], rows * 2, rows):
        batch_df = spark.createDataFrame(
            batch, "day date, ticket string, version int, month date"
        ).coalesce(2)
        opened(range_rows).append_new(batch_df)
    assert_rows_equal(opened(range_rows).read(), rows)
