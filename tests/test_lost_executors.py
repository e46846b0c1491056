"""Tests that jobs recover from executor loss, which drops both shuffle output and cached blocks."""

from datetime import date

from tests.support import assert_matches_sql, assert_rows_equal
from tillmark import Table
from tillmark.households.sql import HOUSEHOLD_SPEND_DECILES
from tillmark.households.value import household_spend_deciles
from tillmark.session import session_setting


def evict_persisted_rdds(spark):
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark.sparkContext._jsc.getPersistentRDDs()):
        spark_env.blockManager().removeRdd(rdd_id)


def test_result_with_truncated_lineage_survives_executor_loss(spark, tangled_dir):
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        deciles_df = household_spend_deciles(spark, tangled_dir)
        deciles_df.collect()
        evict_persisted_rdds(spark)
        assert_matches_sql(deciles_df, tangled_dir, HOUSEHOLD_SPEND_DECILES)


def test_merge_recomputes_cached_changes_after_executor_loss(spark, database):
    def make_df(start, end):
        return (
            spark.range(start, end)
            .distinct()
            .selectExpr("id", "DATE '2025-01-01' AS month")
        )

    def union_after_executor_loss(existing_df, changes_df):
        evict_persisted_rdds(spark)
        return existing_df.unionByName(changes_df)

    table = Table(spark, f"{database}.numbers", partition_by=["month"])
    table.save(make_df(0, 3))
    table.merge(make_df(3, 6).repartition(2), union_after_executor_loss)
    assert_rows_equal(table.read(), [(number, date(2025, 1, 1)) for number in range(6)])
