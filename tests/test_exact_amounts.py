"""Tests for monetary comparisons that would be wrong with doubles or decimals of insufficient scale."""

from pyspark.sql import functions as F

from tests.support import assert_rows_equal, header, line
from tillmark import Sources
from tillmark.households.value import promo_reliance_retention, retention_revenue_bridge
from tillmark.operators.banner_sales import (
    build_receipt_groups,
    aggregate_receipt_measures,
)
from tillmark.quality.feeds import daily_revenue_anomalies, euro_rate_outliers

PREVIOUS, CURRENT = "2024-03-31", "2024-04-01"
MAX_AMOUNT = "9999999999999999.99"


def test_spend_is_compared_at_full_precision(spark, folder_of):
    lines = [
        line(PREVIOUS, "same", "0.10"),
        line(PREVIOUS, "same", "0.20"),
        line(CURRENT, "same", "0.30"),
        *[
            line(day, "huge", MAX_AMOUNT, euro_rate="999.999999")
            for day in (PREVIOUS, CURRENT)
        ],
        line(CURRENT, "huge", "0.01", euro_rate="0.000001"),
        line(PREVIOUS, "resent", "0.01", euro_rate="0.000001"),
        line(CURRENT, "resent", "0.01", euro_rate="0.000001"),
    ]
    headers = [
        header(day, name, name)
        for day in (PREVIOUS, CURRENT)
        for name in ("same", "huge", "resent")
    ]
    folder = folder_of(
        receipt_lines=lines,
        receipt_headers=[*headers, header(PREVIOUS, "resent", "resent")],
    )
    bridge = retention_revenue_bridge(spark, folder)
    assert_rows_equal(
        bridge.select("movement", "households"),
        [("flat", 1), ("grew", 1), ("shrank", 1)],
    )


def test_receipts_summed_as_longs_match_decimal_totals_exactly(spark, folder_of):
    amounts = [
        None,
        "0",
        "0.07",
        "-0.29",
        "10000000.01",
        "999999999999.99",
        "-90071992547409.93",
        MAX_AMOUNT,
    ]
    rates = [None, "0.000001", "0.232558", "1", "-999.999999"]
    quantities = [
        None,
        "0.825",
        "-1000000.001",
        "99999999999.999",
        "999999999999999.999",
    ]
    lines = [
        line(
            CURRENT,
            str(i % 2),
            amount,
            euro_rate=rate,
            sal_unit_qty=quantity,
            site_key=site,
        )
        for amount in amounts
        for rate, quantity in zip(rates, quantities, strict=True)
        for site in (f"{amount} at {rate}", "all")
        for i in range(30)
    ]
    sources = Sources.in_folder(spark, folder_of(receipt_lines=lines))
    receipts = aggregate_receipt_measures(sources.lines)
    assert not any(dtype.startswith("decimal") for _, dtype in receipts.dtypes)
    groups = build_receipt_groups(
        receipts, sources.headers.withColumn("copies", F.lit(1)), F.lit(False)
    )
    actual = groups.select("site_key", "revenue", "quantity")
    agg_exprs = F.expr("sum(sal_amt_wtax * euro_rate) AS revenue"), F.expr(
        "sum(sal_unit_qty) AS quantity"
    )
    expected = sources.lines.groupBy("site_key").agg(*agg_exprs)
    assert actual.dtypes == expected.dtypes
    assert_rows_equal(actual, expected.collect())


def test_promo_share_on_boundary_falls_in_upper_band(spark, folder_of):
    baskets = {"tenth": ("0.07", "0.63"), "two fifths": ("0.14", "0.21")}
    lines = [
        line(PREVIOUS, name, promo, promo_flag="1")
        for name, (promo, _) in baskets.items()
    ]
    lines += [line(PREVIOUS, name, regular) for name, (_, regular) in baskets.items()]
    folder = folder_of(
        receipt_lines=lines,
        receipt_headers=[header(PREVIOUS, name, name) for name in baskets],
    )
    assert_rows_equal(
        promo_reliance_retention(spark, folder).select("promo_band"),
        [("medium",), ("high",)],
    )


def test_rate_deviating_exactly_ten_percent_is_not_an_outlier(spark, folder_of):
    rates = ["0.3"] * 4 + ["0.33", "0.27", "0.330001"]
    folder = folder_of(
        receipt_lines=[line(CURRENT, amount=100, euro_rate=rate) for rate in rates]
    )
    assert_rows_equal(
        euro_rate_outliers(spark, folder).select("revenue_error"), [(3.0001,)]
    )


def test_daily_revenue_at_exactly_three_times_baseline_is_not_an_anomaly(
    spark, folder_of
):
    history = [
        line(f"2024-04-{day:02}", amount="0.70", site_key=site)
        for day in (1, 8, 15, 22)
        for site in "AB"
    ]
    today = [
        line("2024-04-29", amount="2.10", site_key="A"),
        line("2024-04-29", amount="2.11", site_key="B"),
    ]
    anomalies = daily_revenue_anomalies(spark, folder_of(receipt_lines=history + today))
    assert_rows_equal(
        anomalies.select("site_key", "history_days", "direction"), [("B", 4, "high")]
    )
