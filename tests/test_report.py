"""Tests for the report metrics, using hand-calculated examples and invariants that hold for any input."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests import worked_example as example
from tests.support import SINGLE_STORE_TABLES, assert_rows_equal, header, line
from tillmark import (
    ITALY,
    SPAIN,
    SPAIN_BY_CHANNEL,
    CountryProfile,
    Period,
    Rules,
    Sources,
    loyalty_report,
)
from tillmark.plans.report import REPORT_SCHEMA
from tillmark.plans.slices import resolve_period

MARCH = Period(date(2024, 3, 1), date(2024, 3, 1))


@pytest.mark.parametrize(
    ("name", "profile"),
    [("ITA", ITALY), ("ESP-brand", SPAIN), ("ESP-channel", SPAIN_BY_CHANNEL)],
)
def test_report_matches_worked_example(spark, folder_of, name, profile):
    source_dir = folder_of(
        receipt_lines=example.RECEIPT_LINES,
        receipt_headers=example.RECEIPT_HEADERS,
        cards=example.CARDS,
        sites=example.SITES,
        stores=example.STORES,
    )
    report_df = loyalty_report(
        Sources.in_folder(spark, source_dir), Rules([profile]), MARCH
    )

    metric_columns = list(example.EXPECTED[0])[3:]
    expected = [
        (
            row["Country"],
            row["Enseigne"],
            *(row[column] and int(row[column]) for column in metric_columns),
        )
        for row in example.EXPECTED
        if row["profile"] == name
    ]
    assert report_df.schema.simpleString() == REPORT_SCHEMA.simpleString()
    assert_rows_equal(
        report_df.select("Country", "Enseigne", *metric_columns), expected
    )


def test_duplicate_join_keys_multiply_sums_but_not_distinct_counts(spark, folder_of):
    italy_fields = {"country_key": "ITA"}
    source_dir = folder_of(
        receipt_lines=[line("2024-03-05", sal_unit_qty="-0.125", **italy_fields)],
        receipt_headers=[header("2024-03-05", card_key="C1", **italy_fields)] * 2,
        cards=[("C1", "A1"), ("C1", "A1"), ("C1", "A2")],
        sites=SINGLE_STORE_TABLES["sites"] * 2,
        stores=SINGLE_STORE_TABLES["stores"],
    )
    report_df = loyalty_report(
        Sources.in_folder(spark, source_dir), Rules([ITALY]), MARCH
    )
    metrics_df = report_df.select(
        "Enseigne",
        "CA_Tous_Clients",
        "nb_articles",
        "Nb_transactions_Tous_Clients",
        "Nb_foyers",
    )
    assert_rows_equal(
        metrics_df, [("Hyper", 120, -2, 1, 2), ("Total Group", 120, -2, 1, 2)]
    )


def test_empty_lists_and_rules_exclude_nothing(spark, folder_of):
    source_dir = folder_of(
        receipt_lines=[
            line("2024-03-05", "brandless"),
            line("2024-03-05", "headerless"),
        ],
        receipt_headers=[
            header("2024-03-05", "brandless", business_brand=None, activity_type=None)
        ],
        sites=SINGLE_STORE_TABLES["sites"],
        stores=[("ESP", "T1", None, "Hyper")],
    )
    profile = replace(
        SPAIN, excluded_chain_keys=[], excluded_brands=[], excluded_online_orders=[{}]
    )
    report_df = loyalty_report(
        Sources.in_folder(spark, source_dir), Rules([profile]), MARCH
    )
    assert_rows_equal(
        report_df.select("CA_Tous_Clients", "Nb_transactions_Tous_Clients"),
        [(20, 1), (20, 1)],
    )


def test_exclusions_are_safe_from_sql_injection(spark, folder_of):
    payload = "x') OR ('1' = '1"
    source_dir = folder_of(
        receipt_lines=[line("2024-03-05"), line("2024-03-05", site_key="S2")],
        sites=[("ESP", "S1", "T1"), ("ESP", "S2", "T2")],
        stores=[("ESP", "T1", "HYP", "Hyper"), ("ESP", "T2", "HYP", payload)],
    )
    profile = CountryProfile("ESP", label=payload, excluded_chains=[payload])
    report_df = loyalty_report(
        Sources.in_folder(spark, source_dir), Rules([profile]), MARCH
    )
    assert_rows_equal(
        report_df.select("Country", "Enseigne"),
        [(payload, "Hyper"), (payload, "Total Group")],
    )


def test_first_month_of_max_period_matches_single_month_run(spark, tangled_dir):
    sources = Sources.in_folder(spark, tangled_dir)
    max_period = Period(date(2022, 3, 1), date(2025, 3, 1))
    lines_df = sources.lines.repartition(5)
    headers_df = sources.headers.repartition(3)
    repartitioned_sources = sources.replacing(
        receipt_lines=lines_df, receipt_headers=headers_df
    )
    single_month_rows = loyalty_report(
        repartitioned_sources, Rules(), Period(max_period.first, max_period.first)
    ).collect()
    assert single_month_rows
    assert_rows_equal(
        loyalty_report(sources, Rules(), max_period).filter(
            F.col("Mois") == max_period.first
        ),
        single_month_rows,
    )


@pytest.mark.parametrize(
    ("start", "end", "last_n", "first", "last"),
    [
        (None, None, 3, "2024-10-01", "2024-12-01"),
        (None, None, 0, "2024-12-01", "2024-12-01"),
        ("2020-01-01", "", None, "2024-12-01", "2024-12-01"),
        ("2021-05-17", "2024-05-02", 3, "2021-05-01", "2024-05-01"),
    ],
)
def test_resolve_period_returns_expected_months(start, end, last_n, first, last):
    period = resolve_period(start, end, last_n, run_date=date(2025, 1, 31))
    assert (period.first.isoformat(), period.last.isoformat()) == (first, last)


@pytest.mark.parametrize(
    ("start", "end", "last_n", "complaint"),
    [
        ("2024-03-20", "2024-03-01", 3, "after its end"),
        (None, None, -1, "after its end"),
        ("2021-04-30", "2024-05-01", 3, "longer than 37"),
        (None, None, 38, "longer than 37"),
        ("20240301", "2024-03-01", 3, "yyyy-MM-dd"),
        ("2023-02-30", "2024-03-01", 3, "day"),
    ],
)
def test_invalid_date_ranges_are_rejected(start, end, last_n, complaint):
    with pytest.raises(ValueError, match=complaint):
        resolve_period(start, end, last_n, run_date=date(2025, 1, 31))


def test_inconsistent_profiles_are_rejected():
    with pytest.raises(ValueError, match="no column colour"):
        CountryProfile("POL", excluded_online_orders=[{"colour": "red"}])
    with pytest.raises(ValueError, match="must be lists"):
        CountryProfile("POL", excluded_chains="Super")
    with pytest.raises(ValueError, match="must differ"):
        Rules([ITALY, CountryProfile("POL", label="IT")])
