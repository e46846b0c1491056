"""Tests for incremental runs: which slices are recomputed, and whether the result matches a full run."""

import json
from dataclasses import replace
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.support import SINGLE_STORE_TABLES, assert_rows_equal, header, line
from tillmark import ITALY, Period, Rules, Settings, Sources, loyalty_report
from tillmark.jobs.cli import main
from tillmark.jobs.incremental import (
    IncrementalRun,
    WatermarkLog,
    compute_slice_fingerprints,
)
from tillmark.jobs.report_run import read_report
from tillmark.plans.slices import Slice
from tillmark.sources.statistics import TableStatistics

JANUARY, FEBRUARY, MARCH = (date(2025, month, 1) for month in (1, 2, 3))
DAYS = ["2025-01-10", "2025-02-10", "2025-03-10"]
LATE_ARRIVAL = {"loaded_at": "2025-04-05"}


class SpyIncrementalRun(IncrementalRun):
    def __init__(self, *args):
        super().__init__(*args)
        self.computed = []

    def compute(self, slices):
        self.computed.append([str(key) for key in slices])
        return super().compute(slices)


@pytest.fixture
def settings_with(folder_of, database, tmp_path):
    """Return a Settings factory. Spain has three months of sales plus one line with no header; Italy has no sales."""

    def make_settings(lines=(), headers=()):
        all_lines = [*map(line, ["2023-02-28", *DAYS]), *lines]
        folder = folder_of(
            receipt_lines=all_lines,
            receipt_headers=[*map(header, DAYS), *headers],
            **SINGLE_STORE_TABLES,
        )
        destination = {
            "destination": f"{database}.report",
            "destination_path": str(tmp_path / "report"),
        }
        return Settings(
            folder, **destination, run_date=date(2025, 4, 9), max_attempts=1
        )

    return make_settings


def get_computed_slices(run):
    run.run()
    return run.computed


def test_recomputes_only_slices_with_new_rows_and_matches_full_run(
    spark, settings_with
):
    first_run = SpyIncrementalRun(spark, settings_with())
    assert [len(group) for group in get_computed_slices(first_run)] == [6]
    assert (
        WatermarkLog(first_run.table).read()[1][Slice(MARCH, "ITA")].loaded_through
        is None
    )
    february_files = {
        path for path in first_run.table.read().inputFiles() if "2025-02" in path
    }

    late_lines = [
        line("2025-03-31", **LATE_ARRIVAL),
        line("2023-01-31", **LATE_ARRIVAL),
        line("2025-04-01", **LATE_ARRIVAL),
    ]
    late_settings = settings_with(
        [*late_lines, line("2025-02-10", country_key="esp", **LATE_ARRIVAL)],
        [header("2023-02-28", **LATE_ARRIVAL)],
    )
    second_run = SpyIncrementalRun(spark, late_settings)
    assert get_computed_slices(second_run) == [["ESP 2025-01"], ["ESP 2025-03"]]
    assert get_computed_slices(SpyIncrementalRun(spark, late_settings)) == []

    assert_rows_equal(
        read_report(second_run.table),
        loyalty_report(
            second_run.sources, second_run.rules, late_settings.period()
        ).collect(),
    )
    assert february_files and february_files <= set(
        second_run.table.read().inputFiles()
    )
    assert_rows_equal(
        second_run.read_with_marks()
        .select("Mois", "loaded_through", "computed_in")
        .distinct(),
        [
            (JANUARY, datetime(2025, 4, 5), 2),
            (FEBRUARY, datetime(2025, 2, 10), 1),
            (MARCH, datetime(2025, 4, 5), 2),
        ],
    )


def test_recomputes_slices_after_failure_deletion_or_rule_change(
    spark, settings_with, capsys
):
    class FailingFebruaryRun(IncrementalRun):
        def publish(self, slices, staged):
            if Slice(FEBRUARY, "ESP") in slices:
                raise OSError("disk full")
            super().publish(slices, staged)

    settings = settings_with()
    assert FailingFebruaryRun(spark, settings).run().exit_code == 1
    settings.report_table(spark).delete(F.col("Mois") == MARCH)
    stricter_settings = replace(
        settings, country_rules={"ITA": {"excluded_chains": ["Hyper"]}}
    )
    expected_slices = [
        ["ITA 2025-01", "ITA 2025-02", "ITA 2025-03"],
        ["ESP 2025-02", "ESP 2025-03"],
    ]
    assert (
        get_computed_slices(SpyIncrementalRun(spark, stricter_settings))
        == expected_slices
    )

    options = {
        name: getattr(settings, name)
        for name in ("source_dir", "destination", "destination_path", "run_date")
    }
    cli_args = [
        f"--{name.replace('_', '-')}={value}" for name, value in options.items()
    ]
    assert main([*cli_args, "--countries=ESP", "--incremental"], spark) == 0
    assert [
        entry["status"] for entry in json.loads(capsys.readouterr().out)["slices"]
    ] == ["current"] * 3


def test_changes_without_watermark_advance_invalidate_only_affected_slices(
    spark, folder_of
):
    def make_italian_row(row_factory, day, **overrides):
        return row_factory(day, country_key="ITA", **overrides)

    def make_store(key, banner):
        return {
            "country_key": "ITA",
            "store_key": key,
            "chain_type_key": "HYP",
            "chain_type_desc": banner,
        }

    def make_card(key, account):
        return {"card_key": key, "account_key": account}

    tables = {
        "receipt_lines": [
            *(make_italian_row(line, day) for day in DAYS),
            make_italian_row(line, DAYS[2], site_key="S2"),
        ],
        "receipt_headers": [
            make_italian_row(header, DAYS[0], card_key="old"),
            make_italian_row(header, DAYS[1], card_key="new"),
        ],
        "sites": [
            {"country_key": "ITA", "site_key": key, "main_site_key": key}
            for key in ("S1", "S2", "S3")
        ],
        "stores": [make_store("S1", "Hyper"), make_store("S2", "Market")],
        "cards": [make_card("old", "A"), make_card("new", "B")],
    }

    def get_fingerprints(**overrides):
        sources = Sources.in_folder(spark, folder_of(**tables | overrides))
        return compute_slice_fingerprints(
            sources, Rules([ITALY]), Period(JANUARY, MARCH)
        )

    def get_stale_months(**overrides):
        current = get_fingerprints(**overrides)
        assert all(
            current[key].loaded_through == baseline[key].loaded_through
            for key in baseline
        )
        return [key.month for key in baseline if current[key] != baseline[key]]

    baseline, (lines, headers, _, stores, cards) = get_fingerprints(), tables.values()
    assert (
        get_stale_months(
            stores=[*stores, make_store("S3", "Express")],
            cards=[make_card("unused", "C"), *cards[::-1]],
        )
        == []
    )
    assert get_stale_months(stores=[stores[0], make_store("S2", "Express")]) == [MARCH]
    assert get_stale_months(stores=[*stores, stores[1], stores[1]]) == [MARCH]
    assert get_stale_months(cards=[cards[0], make_card("new", "A")]) == [
        FEBRUARY,
        MARCH,
    ]
    assert get_stale_months(receipt_lines=lines[1:]) == [JANUARY, FEBRUARY, MARCH]
    assert get_stale_months(
        receipt_lines=[*lines, make_italian_row(line, "2025-02-01")]
    ) == [FEBRUARY, MARCH]
    for edit in (
        {"activity_type": "ECM"},
        {"cust_id": None},
        {"business_brand": None, "delivery_channel": "main"},
    ):
        assert get_stale_months(receipt_headers=[headers[0], headers[1] | edit]) == [
            FEBRUARY,
            MARCH,
        ]


def test_banner_rename_updates_report_without_backfill(spark, settings_with):
    settings = settings_with()
    IncrementalRun(spark, settings).run()
    sources = settings.sources(spark)
    renamed_sources = sources.replacing(
        stores=sources.stores.withColumn("chain_type_desc", F.lit("Renamed"))
    )
    run = IncrementalRun(spark, settings, renamed_sources)
    run.run()
    assert_rows_equal(
        read_report(run.table),
        loyalty_report(renamed_sources, run.rules, settings.period()).collect(),
    )


def test_watch_line_edits_detects_in_place_rate_correction(spark, settings_with):
    settings = replace(settings_with(), countries=["ESP"], watch_line_edits=True)
    IncrementalRun(spark, settings).run()
    sources = settings.sources(spark)
    corrected_rate = F.expr(
        "CAST(IF(date_key = '2025-02-10', 2, euro_rate) AS DECIMAL(9, 6))"
    )
    corrected_sources = sources.replacing(
        receipt_lines=sources.lines.withColumn("euro_rate", corrected_rate)
    )
    run = SpyIncrementalRun(spark, settings, corrected_sources)
    assert get_computed_slices(run) == [["ESP 2025-02", "ESP 2025-03"]]
    assert_rows_equal(
        read_report(run.table),
        loyalty_report(corrected_sources, run.rules, settings.period()).collect(),
    )


@pytest.mark.parametrize("has_headers", [True, False])
def test_recounts_lines_only_when_headers_are_missing(
    spark, folder_of, database, monkeypatch, has_headers
):
    receipts = [
        {"day": DAYS[2], "country_key": "ITA"},
        {"day": DAYS[2], "country_key": "ITA"},
        {"day": DAYS[2], "country_key": "ITA", "ticket": None, "site_key": None},
        {"day": DAYS[2], "country_key": "POL"},
        {"day": DAYS[2], "country_key": None},
        {"day": "2019-01-10", "country_key": "ITA"},
        {"day": None, "country_key": "ITA"},
    ]
    lines = [line(**receipt) for receipt in receipts] * 3
    headers = [header(**receipt) for receipt in receipts if has_headers]
    folder = folder_of(
        receipt_lines=lines, receipt_headers=headers, **SINGLE_STORE_TABLES
    )
    settings = Settings(
        folder,
        destination=f"{database}.report",
        countries=["ITA"],
        last_n_months=1,
        run_date=date(2025, 4, 9),
    )
    row_count_calls = []
    original_row_count = TableStatistics.row_count.func
    monkeypatch.setattr(
        TableStatistics.row_count,
        "func",
        lambda stats: row_count_calls.append(stats) or original_row_count(stats),
    )

    run = IncrementalRun(spark, settings)
    assert run.run().exit_code == 0
    statistics = run.sources.statistics("receipt_lines")
    assert (statistics in row_count_calls) is not has_headers
    assert statistics.row_count == len(lines)
    expected = loyalty_report(run.sources, run.rules, settings.period()).collect()
    assert expected
    assert_rows_equal(read_report(run.table), expected)
