"""Tests for the outputs and parameters of the monitoring jobs."""

import json
from datetime import datetime

from tests.support import assert_rows_equal
from tillmark.monitoring.inventory import (
    staging_cleanup_by_run,
    staging_cleanup_orphans,
    staging_table_count,
)
from tillmark.monitoring.metrics import metric_summary_by_run

NOON = datetime(2025, 1, 1, 12)


def test_orphan_cleanup_respects_parameters_and_keeps_other_tables(
    spark, folder_of, tmp_path
):
    stale_timestamp = "2025-01-01 08:30"
    tables = [
        ("tmp_b", stale_timestamp),
        ("tmp_a", stale_timestamp),
        ("tmp_new", "2025-01-01 10:00"),
        ("report", "2020-01-01"),
    ]
    folder = folder_of(table_inventory=tables)
    output = str(tmp_path / "inventory")

    removed_df = staging_cleanup_orphans(
        spark, folder, NOON, pattern="tmp%", max_age_hours=2, limit=1, output=output
    )
    assert_rows_equal(removed_df.select("table_id", "age_hours"), [("tmp_a", 3)])
    assert_rows_equal(
        spark.read.parquet(output).select("table_id"),
        [("tmp_b",), ("tmp_new",), ("report",)],
    )
    assert (
        staging_cleanup_orphans(
            spark, folder, NOON, pattern="tmp%", max_age_hours=2
        ).count()
        == 2
    )
    assert (
        staging_cleanup_orphans(
            spark, folder, NOON, pattern="tmp%", max_age_hours=None
        ).count()
        == 3
    )


def test_cleanup_by_run_matches_table_to_multiple_run_ids_of_any_length(
    spark, folder_of, tmp_path
):
    folder = folder_of(
        table_inventory=[
            ("temp_data_job_abc_job_0123456789", NOON),
            ("temp_data_job_xyz", NOON),
        ],
        run_requests=[
            {"run_id": run_id, "requested_at": NOON}
            for run_id in ("ab", "0123456789", "unused")
        ],
    )
    output = str(tmp_path / "inventory")
    assert_rows_equal(
        staging_cleanup_by_run(spark, folder, output=output).select("run_id"),
        [("ab",), ("0123456789",)],
    )
    assert_rows_equal(
        spark.read.parquet(output).select("table_id"), [("temp_data_job_xyz",)]
    )


def test_table_counts_are_zero_for_empty_inventory(spark, folder_of):
    assert_rows_equal(staging_table_count(spark, folder_of()), [(0, 0, 0)])


def test_metric_summary_writes_one_json_record_per_run(spark, folder_of, tmp_path):
    log_rows = [
        (1, "r1", "rows", "series", 2.0),
        (2, "r1", "rows", "series", 4.0),
        (3, "r1", "retries", "counter", 1.0),
    ]
    folder = folder_of(metric_log=[*log_rows, (4, "r2", "rows", "series", None)])
    output = tmp_path / "runs"
    metric_summary_by_run(spark, folder, str(output))
    records = [
        json.loads(json_line)
        for path in output.glob("*.json")
        for json_line in path.read_text().splitlines()
    ]
    expected_stats = {
        "value_count": 2,
        "value_sum": 6,
        "value_mean": 3,
        "value_min": 2,
        "value_max": 4,
    }
    rows_metric = {"name": "rows", "kind": "series", **expected_stats}
    assert records == [
        {
            "run_id": "r1",
            "metrics": [
                {"name": "retries", "kind": "counter", "value_sum": 1},
                rows_metric,
            ],
        }
    ]
