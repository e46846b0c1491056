"""Tests for the report job: settings, publishing, failure handling, cancellation and the CLI."""

import json
import os
import shutil
import signal
import threading
from dataclasses import replace
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest

from tests.support import SINGLE_STORE_TABLES, assert_rows_equal, header, line
from tillmark import ReportRun, Settings, Table, load_settings
from tillmark.jobs import staging
from tillmark.jobs.cli import main
from tillmark.jobs.report_run import read_report
from tillmark.jobs.reports import (
    IncompleteReportError,
    publish_report,
    scheduled_report_refresh,
)
from tillmark.jobs.staging import StagingCleaner, StagingSession, StagingArea
from tillmark.jobs.summary import Status
from tillmark.plans.report import REPORT_SCHEMA
from tillmark.plans.slices import Slice
from tillmark.sources.tables import WriteMode
from tillmark.workspace import get_shared_folder

FEBRUARY = date(2025, 2, 1)
MARCH = date(2025, 3, 1)
SALES = [
    (day, country) for day in ("2025-02-10", "2025-03-10") for country in ("ITA", "ESP")
]


@pytest.fixture
def settings(folder_of, database):
    source_dir = folder_of(
        receipt_lines=[line(day, country_key=country) for day, country in SALES],
        receipt_headers=[header(day, country_key=country) for day, country in SALES],
        **SINGLE_STORE_TABLES,
    )
    destination = f"{database}.report"
    return Settings(
        source_dir,
        destination=destination,
        last_n_months=2,
        run_date=date(2025, 4, 2),
        retry_seconds=0,
    )


def list_table_names(spark, database):
    return sorted(
        table.name
        for table in spark.catalog.listTables(database)
        if not table.isTemporary
    )


def published_slices(run):
    return {tuple(row) for row in run.table.read().select("Mois", "Country").collect()}


def build_cli_args(settings):
    return [
        "--source-dir",
        settings.source_dir,
        "--destination",
        settings.destination,
        "--run-date",
        "2025-04-02",
    ]


def test_publish_is_idempotent_and_cleans_up_staged_data(spark, settings, database):
    initial_folders = set(Path(get_shared_folder(spark)).iterdir())
    first_run_rows = publish_report(spark, settings).collect()
    assert len(first_run_rows) == 8
    assert_rows_equal(publish_report(spark, settings), first_run_rows)
    assert list_table_names(spark, database) == ["report"]
    assert set(Path(get_shared_folder(spark)).iterdir()) == initial_folders
    assert (
        settings.staging_area(spark).tables()
        == settings.report_table(spark).leftovers()
        == []
    )

    columns = spark.catalog.listColumns(settings.destination)
    assert [column.name for column in columns if column.isPartition] == [
        "Mois",
        "Country",
    ]
    assert all(column.description for column in columns)
    assert read_report(settings.report_table(spark)).columns == REPORT_SCHEMA.names


def test_slices_are_fully_overwritten_unless_new_slice_is_empty(
    spark, settings, folder_of, caplog
):
    publish_report(spark, settings)
    italy_online_dir = folder_of(
        receipt_lines=[line("2025-03-10", amount=7, country_key="ITA")],
        receipt_headers=[header("2025-03-10", country_key="ITA", activity_type="ECM")],
        **SINGLE_STORE_TABLES,
    )
    run = ReportRun(
        spark, replace(settings, source_dir=italy_online_dir, last_n_months=1)
    )
    summary = run.run()

    assert_rows_equal(
        run.table.read()
        .filter("Enseigne <> 'Total Group'")
        .select("Mois", "Country", "Enseigne", "CA_Tous_Clients"),
        [
            (FEBRUARY, "IT", "Hyper", 10),
            (FEBRUARY, "SP", "Hyper", 10),
            (MARCH, "IT", "E-commerce", 7),
            (MARCH, "SP", "Hyper", 10),
        ],
    )
    spain_result = summary.slices[Slice(MARCH, "ESP")]
    assert (summary.status, spain_result.staged_rows, spain_result.published_rows) == (
        Status.SUCCESS,
        0,
        2,
    )
    assert "ESP 2025-03 is empty" in caplog.text


def test_write_failure_is_isolated_to_its_slice(
    spark, settings, database, monkeypatch, capsys
):
    original_publish = ReportRun.publish

    def fail_on_spain_february(run, slices, staged):
        if Slice(FEBRUARY, "ESP") in slices:
            raise OSError("disk full")
        original_publish(run, slices, staged)

    monkeypatch.setattr(ReportRun, "publish", fail_on_spain_february)
    assert (
        main(
            [*build_cli_args(settings), "--retry-seconds", "0", "--max-attempts", "3"],
            spark,
        )
        == 1
    )

    summary = json.loads(capsys.readouterr().out)
    assert (summary["status"], summary["retries"]) == ("partial_success", 2)
    assert (summary["successful_months"], summary["failed_months"]) == (
        ["2025-01-01", "2025-03-01"],
        ["2025-02-01"],
    )
    assert [
        entry["error"] for entry in summary["slices"] if entry["status"] == "failed"
    ] == ["OSError: disk full"]
    assert published_slices(ReportRun(spark, settings)) == {
        (FEBRUARY, "IT"),
        (MARCH, "IT"),
        (MARCH, "SP"),
    }
    assert list_table_names(spark, database) == ["report"]


def test_compute_failure_is_isolated_to_its_country(spark, settings, database):
    unreadable_cards_df = spark.range(1).selectExpr(
        "string(id) AS card_key", "string(raise_error('bad block')) AS account_key"
    )
    sources = settings.sources(spark).replacing(cards=unreadable_cards_df)
    with pytest.raises(IncompleteReportError, match="partial_success"):
        publish_report(
            spark, replace(settings, last_n_months=1, max_attempts=1), sources
        )
    assert published_slices(ReportRun(spark, settings)) == {(MARCH, "SP")}
    assert list_table_names(spark, database) == ["report"]


def test_transient_error_is_retried_and_run_is_logged(spark, settings, database):
    errors = [OSError("throttled")] * 2

    class FlakyReportRun(ReportRun):
        def publish(self, slices, staged):
            if errors:
                raise errors.pop()
            super().publish(slices, staged)

    log_table = f"{database}.runs"
    summary = FlakyReportRun(
        spark,
        replace(
            settings, countries=["ESP"], last_n_months=1, run_id="r1", run_log=log_table
        ),
    ).run()
    assert (summary.status, summary.retries) == (Status.SUCCESS, 2)
    assert_rows_equal(
        spark.table(log_table),
        [("r1", MARCH, "ESP", "success", 2, 2, None, True, "success")],
    )


def test_sigterm_stops_run_and_restart_completes_it(
    spark, settings, database, monkeypatch, capsys
):
    original_publish = ReportRun.publish

    def publish_with_sigterm(run, slices, staged):
        os.kill(os.getpid(), signal.SIGTERM)
        original_publish(run, slices, staged)

    args = [
        *build_cli_args(settings),
        "--last-n-months",
        "2",
        "--months-per-commit",
        "1",
    ]
    with monkeypatch.context() as patch:
        patch.setattr(ReportRun, "publish", publish_with_sigterm)
        assert main(args, spark) == 130
    summary = json.loads(capsys.readouterr().out)
    assert (summary["status"], summary["successful_months"]) == (
        "unfinished",
        ["2025-02-01"],
    )
    assert published_slices(ReportRun(spark, settings)) == {
        (FEBRUARY, "IT"),
        (FEBRUARY, "SP"),
    }
    assert list_table_names(spark, database) == ["report"]

    assert main(args, spark) == 0
    assert len(published_slices(ReportRun(spark, settings))) == 4


def test_cli_reregisters_table_dropped_from_catalog(spark, settings):
    assert (
        main(
            [*build_cli_args(settings), "--countries", "ITA", "--last-n-months", "1"],
            spark,
        )
        == 0
    )
    spark.sql(f"DROP TABLE {settings.destination}")
    assert (
        main(
            [*build_cli_args(settings), "--countries", "ESP", "--last-n-months", "1"],
            spark,
        )
        == 0
    )
    assert published_slices(ReportRun(spark, settings)) == {
        (MARCH, "IT"),
        (MARCH, "SP"),
    }


def test_stop_request_cancels_long_running_computation(spark, settings, database):
    class LongRunningReportRun(ReportRun):
        def compute(self, slices):
            self.request_stop()
            return spark.range(10**13).selectExpr("max(xxhash64(id)) AS never")

    summary = LongRunningReportRun(spark, settings).run()
    assert (summary.status, summary.failed_months) == (Status.UNFINISHED, [])
    assert list_table_names(spark, database) == ["report"]


def test_timeout_applies_outside_cli(spark, settings, monkeypatch):
    monkeypatch.setattr(
        ReportRun,
        "compute",
        lambda *_: spark.range(10**13).selectExpr("max(xxhash64(id)) AS never"),
    )
    with pytest.raises(IncompleteReportError, match="unfinished"):
        scheduled_report_refresh(spark, settings.source_dir, timeout_seconds=1)


def test_scheduled_refresh_uses_file_and_env_settings_and_tolerates_cleanup_failure(
    spark, settings, tmp_path, monkeypatch, caplog
):
    (tmp_path / "run.toml").write_text(
        f'destination = "{settings.destination}"\nrun_date = 2020-01-01'
    )
    monkeypatch.setenv("TILLMARK_SETTINGS", str(tmp_path / "run.toml"))
    monkeypatch.setenv("TILLMARK_RUN_DATE", "2025-03-10")
    monkeypatch.setattr(StagingCleaner, "list_tables", lambda _: 1 / 0)
    scheduled_report_refresh(spark, settings.source_dir)
    assert published_slices(ReportRun(spark, settings)) == {
        (FEBRUARY, "IT"),
        (FEBRUARY, "SP"),
    }
    assert "cannot be listed" in caplog.text


def test_hanging_cleanup_does_not_block_run_and_can_be_skipped(
    spark, settings, monkeypatch
):
    release_event = threading.Event()
    noop_settings = replace(settings, countries=[], cleanup_wait_seconds=0.1)
    monkeypatch.setattr(
        StagingCleaner, "list_tables", lambda _: release_event.wait() and []
    )
    summaries = [
        ReportRun(spark, replace(noop_settings, skip_cleanup=skip)).run()
        for skip in (False, True)
    ]
    release_event.set()
    assert [(summary.exit_code, summary.cleanup.status) for summary in summaries] == [
        (0, "partial"),
        (0, "skipped"),
    ]


def test_persistent_error_causes_bounded_history_scans_per_country(spark, settings):
    slice_counts = []

    class FailingReportRun(ReportRun):
        def compute(self, slices):
            slice_counts.append(len(slices))
            raise OSError("bad block")

    summary = FailingReportRun(spark, replace(settings, last_n_months=37)).run()
    assert slice_counts == [74] + [37] * 2 * settings.max_attempts
    assert len(summary.failed_months) == 37


def test_cleanup_drops_all_stale_staging_tables_and_reports_orphaned_folders_until_deleted(
    spark, settings, database, tmp_path, monkeypatch
):
    settings = replace(
        settings,
        countries=[],
        staging_path=str(tmp_path / "staging"),
        now=datetime(2025, 4, 2, 12),
    )

    def stage_table_at(hour):
        clock = lambda: datetime(2025, 4, 2, hour)
        ttl = timedelta(days=1)
        return StagingSession(settings.staging_area(spark), "dead", clock, ttl).stage(
            spark.range(0), "ita", "Filler"
        )

    def run_cleanup():
        return json.loads(ReportRun(spark, settings).run().to_json())["cleanup"]

    with monkeypatch.context() as other_app_patch:
        other_app_patch.setattr(staging, "_own_folders", {})
        stale_tables = [stage_table_at(10) for _ in range(25)]
        active_table = stage_table_at(11)
    unrelated_path = tmp_path / "staging" / "temp_data_ita_202001_job_else_0"
    Table(
        spark, f"{database}.{unrelated_path.name}", location=str(unrelated_path)
    ).save(spark.range(1), WriteMode.REFUSE)
    orphaned_folders = sorted(
        str(Path(table.location).parent) for table in stale_tables
    )

    expected_dropped = sorted(table.name for table in stale_tables)
    assert run_cleanup() == {
        "status": "partial",
        "dropped_tables": expected_dropped,
        "left_over_folders": orphaned_folders,
    }
    assert list_table_names(spark, database) == [
        "report",
        unrelated_path.name,
        active_table.name.partition(".")[2],
    ]
    assert run_cleanup() == {
        "status": "partial",
        "dropped_tables": [],
        "left_over_folders": orphaned_folders,
    }
    for folder in orphaned_folders:
        shutil.rmtree(folder)
    assert run_cleanup() == {
        "status": "done",
        "dropped_tables": [],
        "left_over_folders": [],
    }


def test_expire_flag_deletes_expired_staging_tables_and_files_without_report_run(
    spark, settings, database, tmp_path, capsys
):
    settings = replace(settings, staging_path=str(tmp_path))
    run = ReportRun(
        spark, replace(settings, last_n_months=1, now=datetime(2025, 4, 2), run_id="r1")
    )
    italy_table, spain_table = run.stage_only(
        {Slice(MARCH, "ESP"): datetime(2025, 5, 1)}
    ).values()
    assert (
        spark.catalog.getTable(spain_table.name).description
        == "ESP 2025-03, staged by run r1"
    )

    for now, expected_dropped in (
        ("2025-04-03", []),
        ("2025-04-03 00:00:01", [italy_table.name]),
        ("2025-04-03 00:00:01", []),
    ):
        assert (
            main(
                [
                    *build_cli_args(settings),
                    "--staging-path",
                    str(tmp_path),
                    "--expire",
                    "--now",
                    now,
                ],
                spark,
            )
            == 0
        )
        result = json.loads(capsys.readouterr().out)
        assert result == {
            "status": "done",
            "dropped_tables": expected_dropped,
            "left_over_folders": [],
        }
    assert (
        Path(italy_table.location).exists(),
        spain_table.read().count(),
        len(list_table_names(spark, database)),
    ) == (False, 2, 1)


def test_set_expiry_failure_only_logs_warning(spark, settings, monkeypatch, caplog):
    monkeypatch.setattr(StagingArea, "set_expiry", lambda *_: 1 / 0)
    assert (
        publish_report(
            spark, replace(settings, countries=["ESP"], last_n_months=1)
        ).count()
        == 2
    )
    assert "has no expiry" in caplog.text


@pytest.mark.parametrize(
    "mistake",
    [
        ["--countries", "ITA,POL"],
        ["--start-month", "2025-03-01", "--end-month", "2025-02-01"],
        ["--start-month", "2022-02-01", "--end-month", "2025-03-01"],
        ["--source-tables", '{"cards": "/nowhere/cards.parquet"}'],
        ["--country-rules", '{"ITA": {"excluded_shops": []}}'],
        ["--last-n-months", "three"],
        ["--settings", "/nowhere/settings.toml"],
    ],
)
def test_invalid_cli_args_are_rejected_before_creating_tables(
    spark, settings, database, mistake
):
    assert main([*build_cli_args(settings), *mistake], spark) == 2
    assert list_table_names(spark, database) == []


@pytest.mark.parametrize(
    ("name", "text"),
    [
        (
            "run.toml",
            'last_n_months = 6\nstart_month = 2024-01-01\nmax_attempts = 2\n[country_rules.POL]\nlabel = "PL"',
        ),
        (
            "run.json",
            '{"last_n_months": 6, "start_month": "2024-01-01", "max_attempts": 2,'
            ' "country_rules": {"POL": {"label": "PL"}}}',
        ),
    ],
)
def test_later_settings_layers_take_precedence(tmp_path, name, text):
    (tmp_path / name).write_text(text)
    environment = {
        "TILLMARK_SETTINGS": str(tmp_path / name),
        "TILLMARK_LAST_N_MONTHS": "9",
        "TILLMARK_COUNTRIES": "POL, ITA",
        "TILLMARK_COUNTRY_RULES": '{"POL": {"excluded_chains": ["Cash"]}, "FRA": null}',
        "TILLMARK_RUN_DATE": "2020-01-01",
    }
    settings = load_settings(environment=environment, run_date="2025-01-15")

    assert (
        settings.months_per_commit,
        settings.max_attempts,
        settings.start_month,
    ) == (12, 2, "2024-01-01")
    assert settings.period().first == date(2024, 4, 1)
    poland, italy = settings.rules()
    assert (poland.label, poland.excluded_chains, italy.label) == ("PL", ["Cash"], "IT")


def test_example_settings_match_default_rules():
    example_settings = load_settings(
        str(Path(__file__).parent.parent / "settings.example.toml"), environment={}
    )
    assert json.dumps(list(example_settings.rules()), default=vars) == json.dumps(
        list(Settings().rules()), default=vars
    )
