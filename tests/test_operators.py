"""Tests for joins, ranking, scratch storage and the query plan properties required at scale."""

import random
import re
from bisect import bisect_left
from collections import Counter
from dataclasses import replace
from datetime import date
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import (
    SINGLE_STORE_TABLES,
    assert_rows_equal,
    header,
    line,
    get_query_plan,
)
from tillmark import Period, Rules, Sources, loyalty_report
from tillmark.monitoring.metrics import metric_summary_recent
from tillmark.operators.households import purchases, visits
from tillmark.operators.joins import (
    fits_broadcast,
    aggregate_for_skew_join,
    lookup,
    salted_join,
)
from tillmark.operators.ranking import with_positions_spread, with_running_total
from tillmark.plans.enrichment import enrich_sales
from tillmark.session import session_setting
from tillmark.sources.readers import RECEIPT_TABLES
from tillmark.warehouse.feeds import load_feeds
from tillmark.workspace import ScratchFolder, materialize, get_shared_folder

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture
def facts(spark):
    """Return 900 fact rows, a third of which are duplicates with the same hot key."""
    return spark.range(0, 900, numPartitions=6).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 10 > 0 THEN string(id) END AS key",
        "IF(id % 3 = 0, 0, id) AS fact",
    )


@pytest.fixture
def dimension(spark):
    return spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("1", 3), ("unused", 4), (None, 5)],
        "key string, detail int",
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_and_lookup_match_plain_join(spark, facts, dimension, how):
    expected = facts.join(dimension, "key", how).collect()
    assert_rows_equal(
        salted_join(facts, dimension, ["key"], how, rows_per_task=50), expected
    )
    assert_rows_equal(lookup(facts, dimension, ["key"], how), expected)
    with session_setting(spark, BROADCAST_THRESHOLD_KEY, "10"):
        assert_rows_equal(lookup(facts, dimension, ["key"], how), expected)


def test_salting_distributes_duplicate_rows_across_partitions(spark, facts, dimension):
    with session_setting(spark, BROADCAST_THRESHOLD_KEY, "-1"), session_setting(
        spark, "spark.sql.adaptive.enabled", "false"
    ):
        joined_df = salted_join(facts, dimension, ["key"], rows_per_task=50)
        key_partitions = joined_df.select("key", F.spark_partition_id()).collect()
    hot_rows_per_partition = Counter(
        partition_id for key, partition_id in key_partitions if key == "hot"
    )
    assert max(hot_rows_per_partition.values()) <= hot_rows_per_partition.total() / 2


def test_fits_broadcast_respects_threshold(spark):
    large_df = spark.range(100_000)
    with session_setting(spark, BROADCAST_THRESHOLD_KEY, "10000"):
        assert not fits_broadcast(large_df)
        assert fits_broadcast(large_df.selectExpr("id % 10 AS digit").distinct())


def test_distributed_ranking_matches_full_sort(spark):
    rng = random.Random(0)
    scales = [Decimal("0.00000001"), Decimal("0.01"), Decimal(10**9)]
    values = {
        group: sorted(rng.randint(-300, 300) * rng.choice(scales) for _ in range(800))
        for group in "ab"
    }
    histogram = [
        (group, value, count)
        for group in values
        for value, count in Counter(values[group]).items()
    ]
    histogram_df = spark.createDataFrame(
        histogram, "g string, v decimal(26, 8), n long"
    )
    assert_rows_equal(
        with_positions_spread(histogram_df, ["g"], "v", "n").select(
            "g", "n", "below", "total"
        ),
        [
            (group, count, bisect_left(values[group], value), 800)
            for group, value, count in histogram
        ],
    )


def test_customer_id_is_household_key_in_configured_countries(spark, folder_of):
    polish_header = header("2025-03-05", country_key="POL", card_key="C1")
    sources = Sources.in_folder(
        spark, folder_of(receipt_headers=[polish_header], cards=[("C1", "A1")])
    )
    assert_rows_equal(visits(sources).select("household"), [("A1",)])
    assert_rows_equal(
        visits(replace(sources, customer_id_countries=["POL"])).select("household"),
        [("K1",)],
    )


def test_scratch_storage_uses_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )
    removed_folder = ScratchFolder(spark)
    retained_folder = ScratchFolder(spark)
    removed_folder.remove()
    assert (
        Path(removed_folder.path).exists(),
        Path(retained_folder.path).exists(),
    ) == (False, True)


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


@pytest.mark.parametrize(
    ("months", "first_days"), [(3, ["2023-02-01", "2025-01-01"]), (37, ["2020-04-01"])]
)
def test_report_pushes_down_filters_prunes_columns_and_avoids_python_udfs(
    spark, sample_dir, months, first_days
):
    plans = []

    def capture_plan_and_materialize(df):
        plans.append(get_query_plan(df))
        return materialize(df)

    with session_setting(spark, "spark.sql.maxMetadataStringLength", "5000"):
        period = Period.before(date(2025, 4, 1), months)
        report_df = loyalty_report(
            Sources.in_folder(spark, sample_dir),
            Rules(),
            period,
            capture_plan_and_materialize,
        )
        plan = "".join([*plans, get_query_plan(report_df)])
    scans = re.findall(
        r"Location: .*receipt_(?:lines|headers).*\nPushedFilters: (.*)\nReadSchema: (.*)",
        plan,
    )

    start_dates = [
        re.search(r"GreaterThanOrEqual\(date_key,(.*?)\)", pushed_filters)[1]
        for pushed_filters, _ in scans
    ]
    assert sorted(start_dates) == sorted(first_days * 2)
    for pushed_filters, read_schema in scans:
        assert (
            "LessThan(date_key,2025-04-01)" in pushed_filters
            and "In(country_key" in pushed_filters
        )
        assert "loaded_at" not in read_schema and "business_service" not in read_schema
    assert not re.search(r"Python|Pandas|Cartesian|NestedLoop|count\(distinct", plan)


def test_partitioned_sources_are_pruned(spark, folder_of, tmp_path):
    sources = Sources.in_folder(
        spark, folder_of(receipt_lines=[line("2019-01-05"), line("2025-03-05")])
    )
    sources.lines.write.partitionBy("date_key", "country_key").parquet(
        str(tmp_path / "lines")
    )
    partitioned_sources = sources.replacing(receipt_lines=str(tmp_path / "lines"))
    partitioned_sources.check("receipt_lines")
    plan = get_query_plan(
        loyalty_report(partitioned_sources, Rules(), Period.before(date(2025, 4, 1), 1))
    )
    partition_filters = re.findall(r"PartitionFilters: (.*)", plan)
    assert len(partition_filters) == 2 and all(
        "< 2025-04-01" in predicate and "ITA" in predicate
        for predicate in partition_filters
    )


def test_report_prunes_partitions_in_every_scan_of_loaded_feeds(
    spark, folder_of, database
):
    days = ["2019-01-05", "2025-03-05"]
    folder = folder_of(
        receipt_lines=map(line, days),
        receipt_headers=map(header, days),
        **SINGLE_STORE_TABLES,
    )
    sources = Sources.in_folder(spark, folder)
    march = Period.before(date(2025, 4, 1), 1)
    load_feeds(sources, database)
    loaded_sources = sources.replacing(
        **{feed: spark.table(f"{database}.{feed}") for feed in RECEIPT_TABLES}
    )
    report_df = loyalty_report(
        loaded_sources.loaded_before(date(2025, 4, 1)), Rules(), march
    )

    partition_filters = re.findall(r"PartitionFilters: (.*)", get_query_plan(report_df))
    assert len(partition_filters) == 4 and all(
        "sale_month" in predicate and "ITA" in predicate
        for predicate in partition_filters
    )
    assert_rows_equal(report_df, loyalty_report(sources, Rules(), march).collect())


def test_headers_are_scanned_once_when_cards_cannot_be_broadcast(spark, tangled_dir):
    with session_setting(spark, BROADCAST_THRESHOLD_KEY, "-1"), session_setting(
        spark, "spark.sql.maxMetadataStringLength", "5000"
    ):
        plan = get_query_plan(visits(Sources.in_folder(spark, tangled_dir)))
    assert len(re.findall("Location: .*receipt_headers", plan)) == 1


def test_running_totals_accumulate_across_range_partitions(spark, skew_in_small):
    df = spark.range(300).selectExpr(
        "IF(id % 10 = 0, id % 3, 7) AS g", "id", "id % 4 AS amount"
    )
    expected_df = df.selectExpr(
        "*", "sum(amount) OVER (PARTITION BY g ORDER BY id) - amount"
    )
    assert_rows_equal(
        with_running_total(df, ["g"], ["id"], "amount"), expected_df.collect()
    )


def test_join_to_group_aggregates_uses_skew_join_for_hot_key(spark, skew_in_small):
    df = spark.range(0, 3000, numPartitions=4).selectExpr(
        "IF(id % 10 = 0, id, 0) AS key", "id"
    )
    joined_df = df.join(aggregate_for_skew_join(df, ["key"], first="min(id)"), "key")
    joined_df.collect()
    assert "skew=true" in get_query_plan(joined_df)


def test_lines_are_pre_aggregated_by_receipt_and_shuffled_once(spark, sample_dir):
    plan = get_query_plan(
        purchases(Sources.in_folder(spark, sample_dir)).select("household", "revenue")
    )
    exchange_inputs = re.findall(r"\) Exchange\nInput [^\n]*", plan)
    assert not any(
        "sal_amt_wtax" in columns or "eur#" in columns for columns in exchange_inputs
    )
    assert (
        sum(
            "isEmpty#" in columns or "revenue#" in columns
            for columns in exchange_inputs
        )
        == 1
    )


def test_line_level_join_uses_skew_join_for_oversized_receipt(
    spark, tangled_dir, skew_in_small
):
    sources = Sources.in_folder(spark, tangled_dir)
    multi_file_sources = sources.replacing(
        receipt_lines=materialize(sources.lines.repartition(8))
    )
    enriched_df = enrich_sales(multi_file_sources, Rules())
    enriched_df.collect()
    assert "skew=true" in get_query_plan(enriched_df)


def test_top_k_is_applied_before_shuffle(spark, sample_dir):
    assert re.search(
        r"WindowGroupLimit\n.*\n.*100, Partial",
        get_query_plan(metric_summary_recent(spark, sample_dir)),
    )
