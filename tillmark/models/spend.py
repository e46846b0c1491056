"""12-month spend forecast for active households."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.functions.columns import aliased_columns
from tillmark.models.features import BACKTEST_CUTOFF, build_yearly_snapshots
from tillmark.models.loss import train_churn_model
from tillmark.models.regression import fit_linear, linear_score, probability
from tillmark.operators.households import HOUSEHOLD_KEY
from tillmark.sources.readers import Sources

_ANNUALIZED_SPEND_SQL = (
    "greatest(past_revenue + earlier_revenue, 0) * 365 / (tenure_days + 60)"
)

# Historical spend features, each weighted by the household's retention probability.
SPEND_FEATURES = {
    "kept_spend": "stay * greatest(past_revenue, 0)",
    "safe_spend": "stay * stay * greatest(past_revenue, 0)",
    "kept_rate": f"stay * {_ANNUALIZED_SPEND_SQL}",
    "safe_rate": f"stay * stay * {_ANNUALIZED_SPEND_SQL}",
    "kept_recent_spend": "stay * greatest(recent_revenue, 0)",
}


def forecast_spend(
    history_df: DataFrame, active_df: DataFrame, num_refits: int = 3
) -> DataFrame:
    """Train on the labelled ``history_df`` snapshot and predict next year's spend for ``active_df``.

    Spend is heavily skewed, so the fit minimises absolute rather than squared error, using iteratively
    reweighted least squares: each refit weights a household by the inverse of its previous absolute error.
    """
    retention_prob = 1 - probability(train_churn_model(history_df))
    history_df = history_df.withColumn("stay", retention_prob).select(
        "*", *aliased_columns(**SPEND_FEATURES)
    )
    active_df = active_df.withColumn("stay", retention_prob).select(
        "*", *aliased_columns(**SPEND_FEATURES)
    )
    abs_error = F.expr("abs(past_revenue) + 50")
    for _ in range(1 + num_refits):
        model = fit_linear(
            history_df,
            SPEND_FEATURES,
            "next_revenue",
            1 / abs_error,
            ridge=1e-3,
            intercept=False,
        )
        forecast = linear_score(model)
        abs_error = F.greatest(F.abs(forecast - F.col("next_revenue")), F.lit(1.0))
    return active_df.select(
        *HOUSEHOLD_KEY,
        "past_revenue",
        F.greatest(forecast, F.lit(0.0)).alias("predicted_revenue"),
    )


def household_spend_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = BACKTEST_CUTOFF
) -> DataFrame:
    """Forecast next year's spend for each household active at ``cutoff``, for valuing retention efforts."""
    return forecast_spend(
        *build_yearly_snapshots(Sources.in_folder(spark, data_dir), cutoff)
    )
