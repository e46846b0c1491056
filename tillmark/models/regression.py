"""Logistic and linear regression on named columns.

Both objectives are convex, so results do not depend on partitioning. Two synthetic rows with negligible
weight are added to keep the fit well defined when the training data is empty or has only one label value.
Features that are constant in the training data carry no information and get a zero coefficient.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.base import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmark.functions.columns import aliased_columns

_PRIOR_WEIGHT = 1e-9


def fit_logistic(df: DataFrame, features: Iterable[str], label: str) -> PipelineModel:
    """Fit a logistic regression for the probability that the SQL predicate ``label`` is true."""
    return _fit_pipeline(
        LogisticRegression(regParam=1e-3, tol=1e-5, weightCol="weight"),
        df,
        features,
        label,
        F.lit(1.0),
    )


def fit_linear(
    df: DataFrame,
    features: Iterable[str],
    target: str,
    weight: Column,
    ridge: float,
    intercept: bool = True,
) -> PipelineModel:
    """Fit a linear regression for the SQL expression ``target`` by weighted least squares, in one pass over the data."""
    regression = LinearRegression(
        solver="normal", regParam=ridge, fitIntercept=intercept, weightCol="weight"
    )
    return _fit_pipeline(regression, df, features, target, weight)


def linear_score(model: PipelineModel) -> Column:
    """Return the model's linear predictor as a native SQL expression, so scoring stays in whole-stage codegen."""
    assembler, regression = model.stages
    terms = zip(
        assembler.getInputCols(),
        regression.coefficients.toArray().tolist(),
        strict=True,
    )
    return F.expr(
        " + ".join(
            [
                f"{regression.intercept!r}D",
                *(f"{weight!r}D * {name}" for name, weight in terms),
            ]
        )
    )


def probability(model: PipelineModel) -> Column:
    """Return a logistic model's predicted probability for the positive class."""
    return 1 / (1 + F.exp(-linear_score(model)))


def _fit_pipeline(
    estimator: Estimator,
    df: DataFrame,
    features: Iterable[str],
    label: str,
    weight: Column,
) -> PipelineModel:
    features = list(features)
    variance_flags = df.selectExpr(
        *(f"min({name}) < max({name})" for name in features)
    ).first()
    feature_exprs = {
        name: name if has_variance else "0D"
        for name, has_variance in zip(features, variance_flags, strict=True)
    }
    training_df = df.select(
        *aliased_columns(**feature_exprs),
        *aliased_columns(label=f"double({label})", weight=weight),
    )
    prior_labels_df = df.sparkSession.range(0, 2, numPartitions=1)
    prior_df = prior_labels_df.selectExpr(
        *["0D"] * len(features), "double(id)", f"{_PRIOR_WEIGHT}D"
    )
    assembler = VectorAssembler(inputCols=features, outputCol="features")
    return Pipeline(stages=[assembler, estimator]).fit(training_df.union(prior_df))
