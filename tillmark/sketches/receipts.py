"""Approximate basket value quantiles and heavy-hitter detection for receipt header keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.functions.columns import aliased_columns
from tillmark.functions.periods import truncate_to_month
from tillmark.operators.receipts import receipt_totals, drop_null_receipt_keys
from tillmark.sources.readers import read_table


def estimate_basket_quantiles(
    lines: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 99),
    accuracy: int = 2000,
) -> DataFrame:
    """Estimate basket value percentiles per country and month, with and without a loyalty card.

    The relative rank error of each estimate is at most ``1 / accuracy``.
    """
    quantiles = F.percentile_approx(
        F.col("revenue").cast("double"),
        [percentile / 100 for percentile in percentiles],
        accuracy,
    )
    return (
        receipt_totals(drop_null_receipt_keys(lines))
        .groupBy(
            "country_key",
            *aliased_columns(sale_month=truncate_to_month(), carded="any_card"),
        )
        .agg(*aliased_columns(baskets="count(*)", quantiles=quantiles))
        .selectExpr(
            "*",
            *(
                f"quantiles[{index}] AS p{percentile:d}"
                for index, percentile in enumerate(percentiles)
            ),
        )
        .drop("quantiles")
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.005
) -> DataFrame:
    """Return the values of each string column that account for at least ``min_share`` of its non-null rows.

    A Misra-Gries pass finds a bounded set of candidates that includes every heavy hitter. A second pass
    counts only those, so the long tail of rare values is never shuffled and the counts are exact.
    """
    candidates = df.freqItems(list(columns), min_share / 2).first()
    key_structs = [
        F.struct(
            *aliased_columns(
                key_name=F.lit(name),
                key_value=F.when(
                    F.col(name).isin([value for value in values if value is not None]),
                    F.col(name),
                ),
                filled=F.col(name).isNotNull(),
            )
        )
        for name, values in zip(columns, candidates, strict=True)
    ]
    return (
        df.select(F.inline(F.array(*key_structs)))
        .filter("filled")
        .groupBy("key_name", "key_value")
        .agg(*aliased_columns(estimated_rows="count(*)"))
        .selectExpr(
            "*", "sum(estimated_rows) OVER (PARTITION BY key_name) AS total_rows"
        )
        .filter(
            F.col("key_value").isNotNull()
            & (F.expr("estimated_rows / total_rows") >= min_share)
        )
    )


def approx_basket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distribution of basket values underlying the report's average basket."""
    return estimate_basket_quantiles(read_table(spark, data_dir, "receipt_lines"))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cards, customer IDs and sites with an outsized share of receipts, such as placeholder or shared keys."""
    return find_heavy_hitters(
        read_table(spark, data_dir, "receipt_headers"),
        ["card_key", "cust_id", "site_key"],
    )
