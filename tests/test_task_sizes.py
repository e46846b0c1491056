"""Tests that receipt aggregations scale by adding tasks, keeping task size bounded as the input grows."""

from dataclasses import replace
from datetime import date

import pytest

from tests.support import (
    SINGLE_STORE_TABLES,
    assert_rows_equal,
    header,
    line,
    max_task_shuffle_rows,
    stages_run,
)
from tillmark import Settings, Sources
from tillmark.households.value import retention_by_promo_share
from tillmark.jobs.incremental import IncrementalRun
from tillmark.models.features import build_yearly_snapshots
from tillmark.plans.kpis import monthly_kpis
from tillmark.plans.profiles import Rules
from tillmark.quality.cards import flag_mismatches
from tillmark.quality.exclusions import revenue_by_exclusion
from tillmark.workspace import create_scratch_database

RECEIPT_COUNT = 4000
DAY = date(2024, 3, 5)


def refreshed_report(sources):
    destination = f"{create_scratch_database(sources.spark)}.report"
    settings = Settings(
        destination=destination, run_date=date(2024, 4, 9), last_n_months=12
    )
    run = IncrementalRun(sources.spark, settings, sources)
    assert run.run().exit_code == 0
    return run.read_with_marks()


JOBS = {
    "card flags": flag_mismatches,
    "promotions": lambda sources: retention_by_promo_share(sources, date(2025, 4, 15)),
    "exclusions": lambda sources: revenue_by_exclusion(sources, Rules()),
    "snapshots": lambda sources: build_yearly_snapshots(sources, date(2024, 4, 1))[1],
    "monthly kpis": lambda sources: monthly_kpis(sources, Rules()),
    "report": refreshed_report,
}


@pytest.mark.parametrize("job", JOBS)
def test_shuffle_rows_per_task_are_bounded(spark, folder_of, no_broadcasts, job):
    lines = [line(str(DAY), str(i)) for i in range(RECEIPT_COUNT)]
    headers = [
        header(str(DAY), str(i), f"K{i % 50}") for i in range(0, RECEIPT_COUNT, 20)
    ]
    sources = Sources.in_folder(
        spark,
        folder_of(receipt_lines=lines, receipt_headers=headers, **SINGLE_STORE_TABLES),
    )
    rows_per_task = max(
        RECEIPT_COUNT // (16 * max(spark.sparkContext.defaultParallelism, 8)), 1
    )
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    with stages_run(spark) as stages:
        rows = JOBS[job](replace(sources, rows_per_task=rows_per_task)).collect()
    assert max_task_shuffle_rows(spark, stages) < RECEIPT_COUNT / 10
    assert spark.conf.get("spark.sql.shuffle.partitions") == original_partitions
    assert_rows_equal(JOBS[job](sources), rows)
