"""Tests for write-audit-publish, where one application stages slices and another audits them."""

import json
import subprocess
import sys
from dataclasses import replace
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest

from tests.support import SINGLE_STORE_TABLES, assert_rows_equal, header, line
from tillmark import ReportRun, Settings
from tillmark.jobs.audit import publish_staged
from tillmark.jobs.cli import main
from tillmark.jobs.reports import publish_report

NOW = datetime(2025, 4, 2, 6)


@pytest.fixture
def selling(folder_of, database, tmp_path):
    """Return a factory that builds Settings for Spain's first quarter from monthly receipt counts."""

    def make_settings(*receipt_counts, **overrides):
        sales = [
            (f"2025-{month:02}-10", str(n))
            for month, count in enumerate(receipt_counts, 1)
            for n in range(count)
        ]
        tables = {
            "receipt_lines": [line(*sale) for sale in sales],
            "receipt_headers": [header(*sale) for sale in sales],
        }
        destination = {
            "destination": f"{database}.report",
            "destination_path": str(tmp_path / "report"),
        }
        return replace(
            Settings(
                folder_of(**tables, **SINGLE_STORE_TABLES),
                **destination,
                countries=["ESP"],
                now=NOW,
            ),
            **overrides,
        )

    return make_settings


def test_publishes_valid_slice_and_holds_shrunken_or_empty_slices_until_expiry(
    spark, selling, caplog
):
    publish_report(spark, selling(1, 2, 1))
    january, february, _ = ReportRun(spark, selling(3, 1, 0)).stage_only().values()
    publish_settings = selling(source_dir=None, now=NOW + timedelta(hours=24))
    assert (
        ReportRun(spark, selling(countries=[], now=publish_settings.now))
        .run()
        .cleanup.dropped_tables
        == []
    )

    audit_results = [
        tuple(vars(audit).values())[2:]
        for audit in publish_staged(spark, publish_settings)
    ]
    assert audit_results == [
        (2, 6, "published", 2, 60),
        (4, 2, "held", 2, 40),
        (2, 0, "held", 2, 20),
    ]
    assert "fell from 4 to 2" in caplog.text and "it is empty" in caplog.text
    assert (
        january.exists(),
        Path(january.location).exists(),
        february.read().count(),
    ) == (False, False, 2)
    after_expiry = replace(
        publish_settings, now=publish_settings.now + timedelta(seconds=1)
    )
    assert [audit.decision for audit in publish_staged(spark, after_expiry)] == [
        "expired",
        "expired",
    ]


def test_publishes_only_latest_slice_version_and_only_if_complete(spark, selling):
    ReportRun(spark, selling(0, 5, 5, last_n_months=2)).stage_only()
    latest_settings = selling(0, 1, 1, last_n_months=2, now=NOW + timedelta(hours=1))
    _, march = ReportRun(spark, latest_settings).stage_only().values()
    for file in Path(march.location).glob("*.parquet"):
        file.unlink()
    assert [audit.decision for audit in publish_staged(spark, latest_settings)] == [
        "published",
        "held",
    ]
    assert [audit.report_month for audit in publish_staged(spark, latest_settings)] == [
        date(2025, 3, 1)
    ]
    assert_rows_equal(
        latest_settings.report_table(spark)
        .read()
        .select("Nb_transactions_Tous_Clients"),
        [(1,), (1,)],
    )


def test_publishes_slices_staged_by_exited_process_and_reports_leftover_folders(
    spark, selling, tmp_path, capsys
):
    settings = selling(0, 0, 2)
    common_args = [
        f"--destination={settings.destination}",
        f"--destination-path={settings.destination_path}",
    ]
    common_args.append(f"--now={NOW}")
    spark_conf = {"spark.master": "local[2]", "spark.sql.shuffle.partitions": "2"}
    spark_conf |= {
        "spark.sql.warehouse.dir": str(tmp_path / "tables"),
        "spark.checkpoint.dir": str(tmp_path / "shared"),
    }
    stage_args = [
        f"--source-dir={settings.source_dir}",
        "--countries=ESP",
        "--last-n-months=1",
        "--stage-only",
    ]
    command = [
        sys.executable,
        "-m",
        "tillmark",
        *common_args,
        *stage_args,
        f"--spark-settings={json.dumps(spark_conf)}",
    ]
    staged_paths = json.loads(
        subprocess.check_output(command, cwd=Path(__file__).parents[1], timeout=300)
    )

    assert main([*common_args, "--publish-staged"], spark) == 0
    (audit,) = json.loads(capsys.readouterr().out)
    assert (audit["decision"], audit["final_rows"], audit["final_revenue"]) == (
        "published",
        2,
        40,
    )
    assert publish_staged(spark, settings) == []
    assert main([*common_args, "--expire"], spark) == 1
    assert json.loads(capsys.readouterr().out)["left_over_folders"] == [
        str(Path(staged_paths["ESP 2025-03"]).parent)
    ]
