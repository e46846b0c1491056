"""K-means household segmentation on visit frequency, spend, promotion share and online share."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.functions.columns import aliased_columns
from tillmark.functions.periods import AS_OF, Period
from tillmark.operators.households import HOUSEHOLD_KEY, purchases
from tillmark.operators.receipts import materialize_partitioned
from tillmark.sources.readers import Sources
from tillmark.workspace import cached, materialize


def build_shopping_features(sources: Sources, as_of: date) -> DataFrame:
    """Compute household visit days, daily spend, and promo and online line shares for the last 12 complete months."""
    return materialize_partitioned(
        purchases(sources, Period.before(as_of))
        .groupBy(*HOUSEHOLD_KEY)
        .agg(
            *aliased_columns(
                visit_days="count(DISTINCT date_key)",
                daily_spend="double(greatest(sum(revenue), 0)) / count(DISTINCT date_key)",
                promo_share="sum(promo_lines) / sum(line_count)",
                online_share="sum(online_lines) / sum(line_count)",
            )
        ),
        sources,
    )


def segment(
    features_df: DataFrame, num_segments: int = 5, seeds: Sequence[int] = (1, 2)
) -> DataFrame:
    """Add a k-means ``segment`` column to the output of ``build_shopping_features``.

    Skewed features are log-transformed, then all features are standardised. K-means can converge to a poor
    local optimum, so one model is fitted per seed and the one with the lowest training cost is used.
    """
    features_df = materialize(features_df)
    if features_df.isEmpty():
        return features_df.withColumn("segment", F.lit(0))
    feature_vector = array_to_vector(
        F.expr("array(log(visit_days), log1p(daily_spend), promo_share, online_share)")
    )
    vectors_df = features_df.withColumn("point", feature_vector)
    scaler = StandardScaler(inputCol="point", outputCol="features", withMean=True).fit(
        vectors_df
    )
    with cached(scaler.transform(vectors_df)) as scaled_df:
        models = [
            KMeans(k=num_segments, seed=seed, tol=0.01, predictionCol="segment").fit(
                scaled_df
            )
            for seed in seeds
        ]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(scaled_df).select(*features_df.columns, "segment")


def household_segments(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Cluster active households from all countries into five segments."""
    return segment(build_shopping_features(Sources.in_folder(spark, data_dir), as_of))
