"""Uplift model for the effect of promotional purchases on household retention.

Promotions are not randomly assigned, so comparing buyers with non-buyers would mostly measure selection
bias. This module uses an R-learner (Nie and Wager, 2021). The treatment is the share of a household's lines
in a year that were on promotion, and the outcome is whether it purchased again the next year. Both are
predicted from that year's other features, including volume and recency. The treatment effect is the slope
of the outcome residual on the treatment residual. A continuous treatment has no threshold that households
with few lines could cross by chance, so randomly assigned promotion flags show no effect.

The estimate is causal only to the extent that the features capture all confounders. For randomised offers,
``households.offers`` measures the effect directly from the trial.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.functions.columns import aliased_columns
from tillmark.functions.periods import AS_OF
from tillmark.models.features import FEATURES, build_yearly_snapshots
from tillmark.models.regression import (
    fit_linear,
    fit_logistic,
    linear_score,
    probability,
)
from tillmark.operators.households import HOUSEHOLD_KEY
from tillmark.sources.readers import Sources

CONFOUNDERS = [name for name in FEATURES if name != "promo_share"]
# Differences in treatment effect between households are far noisier than the average effect. Shrink them
# with a prior equivalent to this many additional households with no effect heterogeneity.
_PRIOR_HOUSEHOLDS = 3_000
_MIN_TREATMENT_RESIDUAL = 1e-6


def estimate_uplift(
    train_df: DataFrame, households: DataFrame, features: Iterable[str] = CONFOUNDERS
) -> DataFrame:
    """Fit on ``train_df``, with treatment ``promo_share`` and boolean outcome ``stayed``, and score ``households``.

    Returns each household's expected promotion share (``promo_propensity``), its retention probability at
    that share (``stay_with_promo``) and at zero (``stay_without_promo``), and their difference (``uplift``).
    """
    propensity = _clip_to_unit_interval(
        linear_score(
            fit_linear(train_df, features, "promo_share", F.lit(1.0), ridge=1e-4)
        )
    )
    retention_prob = probability(fit_logistic(train_df, features, "stayed"))
    residuals = train_df.withColumns(
        {
            "extra_dose": F.col("promo_share") - propensity,
            "extra_stay": F.col("stayed").cast("double") - retention_prob,
        }
    ).filter(F.abs("extra_dose") > _MIN_TREATMENT_RESIDUAL)
    # Spark divides the ridge penalty by the label's standard deviation, so multiply by it to compensate.
    label_std_sql = (
        "sqrt(try_divide(sum(extra_stay * extra_stay), sum(extra_dose * extra_dose)))"
    )
    ridge = (
        residuals.selectExpr(
            f"{label_std_sql} * try_divide({_PRIOR_HOUSEHOLDS}, count(*))"
        ).first()[0]
        or 1.0
    )
    effect = linear_score(
        fit_linear(
            residuals,
            features,
            "extra_stay / extra_dose",
            F.pow("extra_dose", 2),
            ridge,
        )
    )
    return households.select(
        *HOUSEHOLD_KEY,
        propensity.alias("promo_propensity"),
        *aliased_columns(
            stay_without_promo=_clip_to_unit_interval(
                retention_prob - effect * propensity
            ),
            stay_with_promo=retention_prob,
        ),
    ).withColumn("uplift", F.expr("stay_with_promo - stay_without_promo"))


def promo_retention_uplift(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Train on all prior years and score active households by retention uplift, for offer targeting."""
    history_df, active_df = build_yearly_snapshots(
        Sources.in_folder(spark, data_dir), as_of
    )
    return estimate_uplift(
        history_df.withColumn("stayed", F.expr("next_visit_days > 0")), active_df
    )


def _clip_to_unit_interval(value: Column) -> Column:
    return F.least(F.greatest(value, F.lit(0.0)), F.lit(1.0))
