"""Tests for the bucketed streaming state store: per-batch I/O, compaction and failure recovery."""

import random
from collections import Counter

import pytest

from tests.support import SimulatedCrash, assert_rows_equal, die, stages_run
from tillmark.sources.records import RecordStore
from tillmark.streaming.journal import BucketedStateStore
from tillmark.workspace import create_scratch_database


def add_up(parts):
    return parts.groupBy("key").sum("amount").toDF("key", "amount")


def make_unit_amounts_df(spark, *bounds):
    return spark.range(*bounds).selectExpr("id AS key", "1L AS amount")


def test_state_is_correct_after_compactions_replays_and_empty_batches(spark, database):
    store = BucketedStateStore(spark, f"{database}.totals", keys=["key"], span=2)
    for batch_id, keys in [
        (0, "abc"),
        (1, "a"),
        (2, "ab"),
        (2, "ab"),
        (3, "d"),
        (4, "a"),
        (5, ""),
    ]:
        changes_df = spark.range(1).selectExpr(
            f"explode(regexp_extract_all('{keys}', '.', 0)) AS key", "1L AS amount"
        )
        store.update(batch_id, changes_df, add_up)
    for state_df in (store.read(), spark.table(store.name)):
        assert_rows_equal(state_df, [("a", 4), ("b", 2), ("c", 1), ("d", 1)])
    assert spark.sql(f"SHOW PARTITIONS {database}.totals_batches").count() == 3


def test_update_without_broadcast_writes_only_changed_keys_and_prunes_buckets(
    spark, database, no_broadcasts
):
    store = BucketedStateStore(
        spark, f"{database}.totals", keys=["key"], bucket_rows=1000
    )
    store.update(0, make_unit_amounts_df(spark, 16_000), add_up)
    with stages_run(spark) as small_batch_stages:
        store.update(1, make_unit_amounts_df(spark, 7, 9), add_up)
    with stages_run(spark) as large_batch_stages:
        store.update(2, make_unit_amounts_df(spark, 14_000, 18_000), add_up)

    assert sum(stage.outputRecords() for stage in small_batch_stages) == 2
    assert max(stage.inputRecords() for stage in small_batch_stages) < 2300
    assert sum(stage.outputRecords() for stage in large_batch_stages) == 4000
    assert max(stage.shuffleWriteRecords() for stage in large_batch_stages) <= 6000
    assert_rows_equal(store.read().groupBy("amount").count(), [(1, 15_998), (2, 2002)])


def test_buckets_split_as_state_grows_and_compact_independently(spark, database):
    store = BucketedStateStore(
        spark, f"{database}.totals", keys=["key"], bucket_rows=10, span=2
    )
    rng, totals = random.Random(0), Counter()
    for batch_id, batch_size in enumerate([8, 15, 15, 2, 30, 1, 30, 3]):
        keys = rng.choices([None, *range(90)], k=batch_size)
        changes_df = (
            spark.createDataFrame([(key, 1) for key in keys], "key long, amount long")
            .coalesce(1)
            .cache()
        )
        assert_rows_equal(
            store.update(batch_id, changes_df, add_up),
            [(key, totals[key]) for key in totals if key in keys],
        )
        totals.update(keys)
        changes_df.unpersist()
    assert_rows_equal(store.read(), totals.items())
    partitions = spark.sql(f"SHOW PARTITIONS {store.name}_batches").collect()
    partitions_per_bucket = Counter(path.partition("/")[0] for (path,) in partitions)
    assert len(partitions_per_bucket) > 2 and max(partitions_per_bucket.values()) <= 3


def test_failed_batch_leaves_state_unchanged_and_store_recovers_in_new_catalog(
    spark, tmp_path, monkeypatch
):
    def open_store():
        name = f"{create_scratch_database(spark)}.totals"
        return BucketedStateStore(
            spark, name, str(tmp_path / "totals"), keys=["key"], bucket_rows=10, span=1
        )

    open_store().update(0, make_unit_amounts_df(spark, 5), add_up)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(RecordStore, "add", die)
        open_store().update(1, make_unit_amounts_df(spark, 3, 40), add_up)
    assert_rows_equal(open_store().read(), make_unit_amounts_df(spark, 5).collect())
    open_store().update(1, make_unit_amounts_df(spark, 3, 40), add_up)
    assert_rows_equal(
        open_store().read(), [(key, 2 if key in (3, 4) else 1) for key in range(40)]
    )
    with pytest.raises(ValueError, match="is at batch 1"):
        open_store().update(0, make_unit_amounts_df(spark, 5), add_up)


def test_tombstones_hide_deleted_state_and_are_purged_by_full_compaction(
    spark, database
):
    store = BucketedStateStore(
        spark, f"{database}.totals", keys=["key"], span=2, live="amount > 0"
    )
    store.update(0, make_unit_amounts_df(spark, 20), add_up)
    store.update(
        1, make_unit_amounts_df(spark, 2).selectExpr("key", "-amount AS amount"), add_up
    )
    assert store.update(2, make_unit_amounts_df(spark, 1, 2), add_up).isEmpty()
    for state_df in (store.read(), spark.table(store.name)):
        assert_rows_equal(state_df, make_unit_amounts_df(spark, 1, 20).collect())

    store.update(3, make_unit_amounts_df(spark, 20, 60), add_up)
    assert_rows_equal(store.read(), make_unit_amounts_df(spark, 1, 60).collect())
    assert spark.table(f"{store.name}_batches").filter("batch_id = 3").count() == 59
