"""Compare sketch estimates and the panel sample with exact results."""

import math
from collections import Counter

import pytest

from tests.support import (
    assert_rows_equal,
    header,
    line,
    shuffles_at_most,
    fetch_sql_rows,
)
from tillmark import Sources
from tillmark.households.panel import household_panel_sample, panel_purchases
from tillmark.households.sql import HOUSEHOLD_TOTALS
from tillmark.sketches import sql
from tillmark.sketches.households import (
    approx_household_retention,
    approx_rolling_households,
    estimate_retention,
    estimate_rolling_households,
    build_site_month_sketches,
)
from tillmark.sketches.receipts import approx_basket_quantiles, approx_heavy_keys


def index_by_key(rows, key_length):
    values_by_key = {tuple(row[:key_length]): tuple(row[key_length:]) for row in rows}
    assert len(values_by_key) == len(rows)
    return values_by_key


def test_rolling_households(spark, data_dir):
    estimates = index_by_key(approx_rolling_households(spark, data_dir).collect(), 3)
    exact = index_by_key(fetch_sql_rows(data_dir, sql.EXACT_ROLLING_HOUSEHOLDS), 3)
    assert estimates.keys() == exact.keys()
    assert all(
        estimates[key] == pytest.approx(counts, rel=0.05, abs=2)
        for key, counts in exact.items()
    )


def test_approx_household_retention(spark, data_dir):
    estimates = index_by_key(approx_household_retention(spark, data_dir).collect(), 2)
    exact = index_by_key(fetch_sql_rows(data_dir, sql.EXACT_HOUSEHOLD_RETENTION), 2)
    assert estimates.keys() == exact.keys()
    assert all(
        estimates[key] == pytest.approx(counts, abs=max(2, 0.03 * sum(counts)))
        for key, counts in exact.items()
    )


def test_sketches_stay_accurate_and_small_at_high_cardinality(spark, folder_of):
    sources = Sources.in_folder(spark, folder_of())
    synthetic_headers = spark.range(600_000).selectExpr(
        "IF(id < 250000, DATE '2023-06-15', DATE '2024-06-15') AS date_key",
        "string(IF(id < 250000, id, id - 100000)) AS cust_id",
        "'ESP' AS country_key",
        "'S1' AS site_key",
    )
    sources = sources.replacing(
        receipt_headers=sources.headers.unionByName(
            synthetic_headers, allowMissingColumns=True
        )
    )

    latest = estimate_retention(sources).orderBy("report_month").collect()[-1]
    assert latest[2:] == pytest.approx((100_000, 250_000, 150_000), abs=0.03 * 500_000)
    sketches = build_site_month_sketches(sources)
    assert sketches.selectExpr("max(length(sketch))").first()[0] < 17_000
    yearly_counts = sorted(
        row.year_households for row in estimate_rolling_households(sketches).collect()
    )
    assert yearly_counts == pytest.approx([250_000, 350_000], rel=0.05)


def test_basket_quantiles(spark, data_dir):
    estimates = index_by_key(approx_basket_quantiles(spark, data_dir).collect(), 3)
    exact = index_by_key(fetch_sql_rows(data_dir, sql.SORTED_BASKETS), 3)
    assert estimates.keys() == exact.keys()
    for key, (values,) in exact.items():
        basket_count, *quantiles = estimates[key]
        assert basket_count == len(values) and quantiles == sorted(quantiles)
        for probability, estimate in zip(
            (0.25, 0.5, 0.75, 0.99), quantiles, strict=True
        ):
            min_rank = max(1, math.floor((probability - 0.005) * basket_count))
            max_rank = min(
                basket_count, math.ceil((probability + 0.005) * basket_count)
            )
            assert (
                float(values[min_rank - 1]) <= estimate <= float(values[max_rank - 1])
            )


def test_heavy_keys(spark, data_dir):
    assert_rows_equal(
        approx_heavy_keys(spark, data_dir),
        fetch_sql_rows(data_dir, sql.EXACT_HEAVY_KEYS),
    )


def test_panel_samples_ten_percent_of_households_with_all_their_purchases(
    spark, data_dir
):
    panel = household_panel_sample(spark, data_dir)
    members = index_by_key(panel.collect(), 2)
    population = fetch_sql_rows(data_dir, HOUSEHOLD_TOTALS)

    assert_rows_equal(panel, [row for row in population if row[:2] in members])
    sample_sizes = Counter(country for country, _ in members)
    for country, household_count in Counter(row[0] for row in population).items():
        assert abs(sample_sizes[country] - household_count / 10) <= 1 + 1.5 * math.sqrt(
            household_count
        )


def test_panel_membership_does_not_depend_on_other_rows(spark, sample_dir):
    sources = Sources.in_folder(spark, sample_dir)
    spain_sources = sources.replacing(
        receipt_headers=sources.headers.filter("country_key = 'ESP'").repartition(7)
    )
    expected = (
        panel_purchases(sources)
        .filter("country_key = 'ESP'")
        .select("household")
        .distinct()
        .collect()
    )
    assert_rows_equal(
        panel_purchases(spain_sources).select("household").distinct(), expected
    )


def test_lines_outside_the_panel_are_not_shuffled(spark, folder_of, no_broadcasts):
    headers = [
        header("2025-03-05", str(number), f"K{number}") for number in range(1000)
    ]
    lines = [line("2025-03-05", str(number % 1000)) for number in range(3000)]
    sources = Sources.in_folder(
        spark, folder_of(receipt_lines=lines, receipt_headers=headers)
    )
    panel = panel_purchases(sources)
    with shuffles_at_most(spark, 600):
        purchase_counts = Counter(row.household for row in panel.collect())
    assert 50 < len(purchase_counts) < 150 and set(purchase_counts.values()) == {3}
