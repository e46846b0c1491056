"""Tests for receipt keys skewed in both lines and headers, and for the statistics that detect hot keys."""

from dataclasses import replace
from datetime import date

import pytest

from tests.support import (
    SINGLE_STORE_TABLES,
    assert_matches_sql,
    assert_rows_equal,
    header,
    line,
    max_task_shuffle_rows,
    stages_run,
)
from tillmark import SPAIN, SPAIN_BY_CHANNEL, Period, Rules, Sources, loyalty_report
from tillmark.operators.households import purchases, visits
from tillmark.plans.enrichment import enrich_sales
from tillmark.plans.kpis import (
    monthly_kpis,
    filter_reported_headers,
    roll_up_to_group,
    build_shopper_receipts,
)
from tillmark.plans.sql import ENRICHED_SALES_LINES, GROUP_KPI_ROLLUP, report_sql
from tillmark.quality.exclusions import compare_online_rules
from tillmark.session import session_setting
from tillmark.sources.schemas import RECEIPT_KEY
from tillmark.workspace import materialize

HOT_KEY_ROWS = 6000
MARCH = Period.before(date(2025, 4, 1), 1)

JOBS = {
    "rollup": lambda sources: roll_up_to_group(monthly_kpis(sources, Rules()), Rules()),
    "report": lambda sources: loyalty_report(sources, Rules(), MARCH),
    "purchases": purchases,
    "rule comparison": lambda sources: compare_online_rules(
        sources, brand=SPAIN, channel=SPAIN_BY_CHANNEL
    ),
}
REFERENCE_QUERIES = {
    "rollup": GROUP_KPI_ROLLUP,
    "report": report_sql("2025-03-01", "2025-03-01"),
}


@pytest.mark.parametrize("job", JOBS)
def test_hot_receipt_key_with_many_distinct_headers_is_spread_across_tasks(
    spark, folder_of, no_broadcasts, job
):
    tickets = ["stuck"] * HOT_KEY_ROWS + [str(number) for number in range(60)]
    headers = [
        header("2025-03-05", ticket, f"K{number}")
        for number, ticket in enumerate(tickets)
    ]
    lines = [line("2025-03-05", ticket) for ticket in tickets[HOT_KEY_ROWS - 30 :]]
    folder = folder_of(
        receipt_lines=lines, receipt_headers=headers, **SINGLE_STORE_TABLES
    )
    sources = Sources.in_folder(spark, folder)
    repartitioned_sources = sources.replacing(
        receipt_headers=materialize(sources.headers.repartition(16))
    )
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ), stages_run(spark) as stages:
        result = materialize(
            JOBS[job](replace(repartitioned_sources, rows_per_task=500))
        )
    assert max_task_shuffle_rows(spark, stages) < HOT_KEY_ROWS * 0.7
    if job in REFERENCE_QUERIES:
        assert_matches_sql(result, folder, REFERENCE_QUERIES[job])
    else:
        assert_rows_equal(result, JOBS[job](sources).collect())


@pytest.mark.parametrize("job", JOBS)
def test_results_do_not_depend_on_hot_key_threshold(spark, tangled_dir, job):
    sources = Sources.in_folder(spark, tangled_dir)
    low_threshold_sources = replace(sources, rows_per_task=2)
    assert (
        0
        < len(low_threshold_sources.statistics("receipt_headers").hot_keys(RECEIPT_KEY))
        < sources.headers.count()
    )
    assert_rows_equal(JOBS[job](low_threshold_sources), JOBS[job](sources).collect())


def test_sales_and_households_share_one_header_shuffle(spark, folder_of):
    headers = [header("2025-03-05", str(number), f"K{number}") for number in range(777)]
    sources = Sources.in_folder(
        spark,
        folder_of(receipt_lines=[line("2025-03-05", "7")], receipt_headers=headers),
    )
    with stages_run(spark) as stages:
        materialize(build_shopper_receipts(sources, Rules(), None))
    assert [
        stage.shuffleWriteRecords()
        for stage in stages
        if stage.shuffleWriteRecords() > 100
    ] == [777]


@pytest.mark.parametrize("threshold", ["-1", "10"])
def test_card_statistics_and_hot_keys_are_computed_once_per_sources(
    spark, tangled_dir, threshold
):
    sources = replace(Sources.in_folder(spark, tangled_dir), rows_per_task=20)
    sources.check("receipt_lines", "receipt_headers", "cards")

    def count_planning_stages():
        batch = sources.replacing(receipt_lines=sources.lines.limit(1))
        with stages_run(spark) as stages:
            visits(batch)
            filter_reported_headers(batch, Rules(), None)
        return len(stages)

    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", threshold):
        assert count_planning_stages() > 0 == count_planning_stages()
        assert sources.statistics("receipt_headers").hot_keys(["card_key"])
        assert_matches_sql(
            enrich_sales(sources, Rules()), tangled_dir, ENRICHED_SALES_LINES
        )
