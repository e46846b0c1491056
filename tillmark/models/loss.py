"""Churn model: the probability that an active household makes no purchases in the next 12 months."""

from __future__ import annotations

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from tillmark.models.features import BACKTEST_CUTOFF, FEATURES, build_yearly_snapshots
from tillmark.models.regression import fit_logistic, probability
from tillmark.operators.households import HOUSEHOLD_KEY
from tillmark.sources.readers import Sources
from tillmark.workspace import ScratchFolder


def train_churn_model(training_df: DataFrame) -> PipelineModel:
    """Train the churn model on snapshots whose next-year outcome is known."""
    return fit_logistic(training_df, FEATURES, "next_visit_days = 0")


def score_churn(households_df: DataFrame, model_path: str) -> DataFrame:
    """Score a snapshot with a saved model."""
    churn_probability = probability(PipelineModel.load(model_path))
    return households_df.select(
        *HOUSEHOLD_KEY,
        "recency_days",
        "visit_days",
        churn_probability.alias("loss_probability"),
    )


def household_loss_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = BACKTEST_CUTOFF,
    model_path: str | None = None,
) -> DataFrame:
    """Train on all years before ``cutoff``, save the model, and score the households active as of that date."""
    training_df, active_df = build_yearly_snapshots(
        Sources.in_folder(spark, data_dir), cutoff
    )
    model_path = model_path or ScratchFolder(spark) / "loss_model"
    train_churn_model(training_df).save(model_path)
    return score_churn(active_df, model_path)
