"""Tests for the models, using out-of-time holdouts and synthetic data with known ground truth."""

import math
from datetime import date

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import (
    SINGLE_STORE_TABLES,
    assert_rows_equal,
    header,
    line,
    fetch_sql_rows,
)
from tillmark import Period, Sources
from tillmark.models.features import build_yearly_snapshots
from tillmark.models.loss import household_loss_model
from tillmark.models.revenue import banner_revenue_forecast, forecast_revenue
from tillmark.models.segments import household_segments
from tillmark.models.spend import household_spend_forecast
from tillmark.models.sql import BANNER_MONTHS, HOUSEHOLD_OUTCOMES, SHOPPING_HABITS
from tillmark.models.uplift import estimate_uplift, promo_retention_uplift


def copy_data_before(folder, cutoff_date, target_dir):
    """Copy a data folder, keeping only receipts dated before ``cutoff_date``, and return the new path."""
    for table in ("receipt_lines", "receipt_headers", "cards", "sites", "stores"):
        date_filter = (
            [("date_key", "<", cutoff_date)] if table.startswith("receipt") else None
        )
        pq.write_table(
            pq.read_table(f"{folder}/{table}.parquet", filters=date_filter),
            target_dir / f"{table}.parquet",
        )
    return str(target_dir)


@pytest.fixture(scope="module")
def outcomes(sample_dir):
    columns = [
        "country_key",
        "household",
        "recency_days",
        "visit_days",
        "past_revenue",
        "next_revenue",
        "lost",
    ]
    return pd.DataFrame(fetch_sql_rows(sample_dir, HOUSEHOLD_OUTCOMES), columns=columns)


def check_and_add_outcomes(result_df, outcomes):
    """Assert that the non-prediction columns match exactly, then join the predictions to the actual outcomes."""
    exact_columns = result_df.columns[:-1]
    assert_rows_equal(
        result_df.select(*exact_columns),
        outcomes[exact_columns].itertuples(index=False),
    )
    return (
        result_df.select("country_key", "household", result_df.columns[-1])
        .toPandas()
        .merge(outcomes)
    )


def test_loss_model_meets_auc_and_calibration_targets_without_leakage(
    spark, sample_dir, outcomes, tmp_path
):
    result_df = household_loss_model(
        spark, sample_dir, model_path=str(tmp_path / "model")
    )
    scored_pdf = check_and_add_outcomes(result_df, outcomes)
    churned_scores, retained_scores = (
        scored_pdf.loss_probability[mask].to_numpy()
        for mask in (scored_pdf.lost, ~scored_pdf.lost)
    )

    assert (churned_scores[:, None] > retained_scores).mean() >= 0.74
    assert scored_pdf.loss_probability.mean() == pytest.approx(
        scored_pdf.lost.mean(), abs=0.08
    )
    assert (tmp_path / "model" / "metadata").exists()
    assert_rows_equal(
        household_loss_model(
            spark, copy_data_before(sample_dir, date(2024, 4, 1), tmp_path)
        ),
        result_df.collect(),
    )


def test_spend_forecast_beats_prior_year_baseline_without_leakage(
    spark, sample_dir, outcomes, tmp_path
):
    result_df = household_spend_forecast(spark, sample_dir)
    scored_pdf = check_and_add_outcomes(result_df, outcomes)
    assert (scored_pdf.predicted_revenue >= 0).all()
    mae = (
        scored_pdf[["predicted_revenue", "past_revenue"]]
        .sub(scored_pdf.next_revenue, axis=0)
        .abs()
        .mean()
    )
    assert mae.predicted_revenue < mae.past_revenue
    assert_rows_equal(
        household_spend_forecast(
            spark, copy_data_before(sample_dir, date(2024, 4, 1), tmp_path)
        ),
        result_df.collect(),
    )


def test_training_snapshots_include_every_year_with_observed_outcomes(spark, folder_of):
    days = ["2000-01-01", *(f"{year}-03-31" for year in range(2018, 2026))]
    sources = Sources.in_folder(
        spark,
        folder_of(receipt_lines=map(line, days), receipt_headers=map(header, days)),
    )
    history_df, active_df = build_yearly_snapshots(sources, date(2024, 4, 1))
    assert_rows_equal(
        history_df.select("years_back", "short_record", "next_visit_days"),
        [(n, n // 6, 1) for n in range(1, 7)],
    )
    assert_rows_equal(active_df.select("recency_days", "next_visit_days"), [(1, 0)])


def test_household_models_handle_empty_history(spark, folder_of):
    folder = folder_of(
        receipt_lines=[line("2024-03-05", amount=-5)],
        receipt_headers=[header("2024-03-05")],
    )
    assert_rows_equal(household_loss_model(spark, folder), [("ESP", "K1", 27, 1, 0.5)])
    assert_rows_equal(household_spend_forecast(spark, folder), [("ESP", "K1", -5, 0)])
    assert_rows_equal(household_segments(spark, folder), [])


def test_segments_have_low_within_cluster_variance(spark, sample_dir):
    result_df = household_segments(spark, sample_dir)
    assert_rows_equal(
        result_df.drop("segment"), fetch_sql_rows(sample_dir, SHOPPING_HABITS)
    )

    habits_pdf = result_df.toPandas()
    shares_pdf = habits_pdf[["promo_share", "online_share"]]
    features = np.column_stack(
        [np.log(habits_pdf.visit_days), np.log1p(habits_pdf.daily_spend), shares_pdf]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(habits_pdf.segment) == set(range(5))
    centroids = np.array(
        [features[habits_pdf.segment == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (
        squared_distances[np.arange(len(features)), habits_pdf.segment].sum()
        <= 0.55 * (features**2).sum()
    )
    assert (squared_distances.argmin(axis=1) == habits_pdf.segment).mean() >= 0.9


def test_revenue_forecast_beats_last_month_baseline_without_leakage(
    spark, sample_dir, tmp_path
):
    revenue = {row[:3]: row[3] for row in fetch_sql_rows(sample_dir, BANNER_MONTHS)}
    september_revenue = {
        key[:2]: value for key, value in revenue.items() if key[2] == date(2024, 9, 1)
    }
    months = Period(date(2024, 10, 1), date(2025, 3, 1)).months
    result_df = banner_revenue_forecast(spark, sample_dir)
    rows = result_df.collect()

    actuals = [
        (*banner, month, revenue.get((*banner, month), 0))
        for banner in september_revenue
        for month in months
    ]
    assert_rows_equal(result_df.drop("predicted_revenue"), actuals)
    total_abs_error = sum(
        abs(row.predicted_revenue - row.actual_revenue) for row in rows
    )
    assert total_abs_error < sum(
        abs(september_revenue[row[:2]] - row.actual_revenue) for row in rows
    )
    history_only_df = banner_revenue_forecast(
        spark, copy_data_before(sample_dir, date(2024, 10, 1), tmp_path)
    )
    assert_rows_equal(
        history_only_df.drop("actual_revenue"),
        [(*row[:3], row.predicted_revenue) for row in rows],
    )


def test_revenue_forecast_recovers_exact_trend_and_seasonality(spark):
    def true_revenue(month):
        return (
            100
            * math.exp(0.01 * (month.year * 12 + month.month - 24_250))
            * (1.5 if month.month == 12 else 1)
        )

    train_period = Period(date(2021, 10, 1), date(2024, 9, 1))
    horizon = Period(date(2024, 10, 1), date(2025, 3, 1))
    history = [
        ("ITA", "Hyper", month, true_revenue(month)) for month in train_period.months
    ] + [("POL", "Refunds", train_period.last, -3.0)]
    monthly_df = spark.createDataFrame(
        history, "country_key string, banner string, sale_month date, revenue double"
    )
    expected = [
        ("ITA", "Hyper", month, true_revenue(month)) for month in horizon.months
    ]
    expected += [("POL", "Refunds", month, 0) for month in horizon.months]
    assert_rows_equal(forecast_revenue(monthly_df, horizon), expected)


def test_revenue_forecast_uses_full_history_and_is_robust_to_outlier_dates(
    spark, folder_of
):
    def forecast(*extra_lines):
        baseline_lines = [
            line(month.isoformat(), amount=1000)
            for month in Period(date(2020, 4, 1), date(2024, 9, 1)).months
        ]
        folder = folder_of(
            receipt_lines=[*baseline_lines, *extra_lines], **SINGLE_STORE_TABLES
        )
        return (
            banner_revenue_forecast(spark, folder, date(2024, 10, 1), months=1)
            .first()
            .predicted_revenue
        )

    assert forecast(line("2000-01-01", amount=1)) == pytest.approx(1000, rel=0.002)
    assert forecast(line("2020-04-01", amount=50_000)) != pytest.approx(1000, rel=0.01)


def test_uplift_recovers_known_effect_under_confounding(spark):
    rng = np.random.default_rng(0)
    confounder = rng.normal(size=30_000)
    responsive = rng.integers(2, size=30_000).astype(float)
    treated = rng.random(30_000) < 1 / (1 + np.exp(-1.2 * confounder))
    retained = (
        rng.random(30_000)
        < 0.8 / (1 + np.exp(1.5 * confounder)) + 0.2 * responsive * treated
    )
    training_data = {
        "fickle": confounder,
        "responsive": responsive,
        "promo_share": 1.0 * treated,
        "stayed": retained,
    }
    households_df = spark.createDataFrame(
        [("ITA", "indifferent", 0.0, 0.0), ("ITA", "responsive", 0.0, 1.0)],
        ["country_key", "household", "fickle", "responsive"],
    )
    scores_df = estimate_uplift(
        spark.createDataFrame(pa.table(training_data)),
        households_df,
        ["fickle", "responsive"],
    )

    assert retained[treated].mean() < retained[~treated].mean()
    full_treatment_effects = dict(
        scores_df.selectExpr("household", "uplift / promo_propensity").collect()
    )
    assert full_treatment_effects == pytest.approx(
        {"indifferent": 0, "responsive": 0.2}, abs=0.04
    )


@pytest.mark.parametrize("rate", [0.1, 0.16, 0.3])
def test_random_promo_flags_show_no_uplift(spark, sample_dir, tmp_path, rate):
    folder = copy_data_before(sample_dir, date(2030, 1, 1), tmp_path)
    lines = pq.read_table(f"{folder}/receipt_lines.parquet")
    promo_flags = np.where(np.random.default_rng(0).random(len(lines)) < rate, "1", "0")
    randomized_lines = lines.drop_columns("promo_flag").append_column(
        "promo_flag", [promo_flags]
    )
    pq.write_table(randomized_lines, f"{folder}/receipt_lines.parquet")
    assert promo_retention_uplift(spark, folder).selectExpr("avg(uplift)").first()[
        0
    ] == pytest.approx(0, abs=0.02)


def test_uplift_recovers_known_effect_from_synthetic_receipts(spark, folder_of):
    rng = np.random.default_rng(0)
    lines = []
    headers = []
    effects = []
    for household_id in map(str, range(12_000)):
        # Basket size is a confounder: small baskets have both a higher promo rate and higher churn.
        basket_size = rng.integers(1, 6)
        promo_flags = rng.random(basket_size) < 0.6 - 0.08 * basket_size
        retained = rng.random() < 0.1 * basket_size + 0.4 * promo_flags.mean()
        for day in ["2024-01-10", "2025-01-10"][: 1 + retained]:
            headers.append(header(day, household_id, household_id))
            lines += [
                line(day, household_id, promo_flag=str(int(flag)))
                for flag in promo_flags
            ]
        effects += [0.4 * (0.6 - 0.08 * basket_size)] * int(retained)
    scores_df = promo_retention_uplift(
        spark, folder_of(receipt_lines=lines, receipt_headers=headers)
    )
    assert scores_df.selectExpr("avg(uplift)").first()[0] == pytest.approx(
        np.mean(effects), abs=0.02
    )


def test_uplift_scores_every_active_household(spark, sample_dir):
    scores_df = promo_retention_uplift(spark, sample_dir)
    assert_rows_equal(
        scores_df.select("country_key", "household"),
        [row[:2] for row in fetch_sql_rows(sample_dir, SHOPPING_HABITS)],
    )
    probabilities_pdf = scores_df.toPandas()[
        ["promo_propensity", "stay_without_promo", "stay_with_promo"]
    ]
    assert ((probabilities_pdf >= 0) & (probabilities_pdf <= 1)).all(axis=None)
