"""Lift measurement for offer campaigns, each a randomised trial with a holdout control group."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.functions.columns import aliased_columns
from tillmark.functions.periods import AS_OF, WINDOW_MONTHS, Period
from tillmark.operators.households import HOUSEHOLD_KEY, purchases
from tillmark.operators.receipts import materialize_partitioned
from tillmark.sources.readers import Sources

_CAMPAIGN_KEYS = ["campaign_date", "country_key"]
_MEASURES = ["stay", "revenue", "prior_revenue"]


def campaign_outcomes(sources: Sources, as_of: date) -> DataFrame:
    """Return each household's ``offered`` flag and outcomes for campaigns with a complete follow-up year.

    ``stay`` is 1 if the household made a purchase in that year, and ``prior_revenue`` is its spend in the year before.
    Purchases are pre-aggregated by day, which limits each household to one row per date in the join.
    """
    is_complete = F.col("campaign_date") <= Period.before(as_of).first
    assignments = (
        sources.read("offer_assignments")
        .filter(F.col("offered").isNotNull() & is_complete)
        .distinct()
    )
    daily_spend = (
        purchases(sources)
        .groupBy(*HOUSEHOLD_KEY, "date_key")
        .agg(*aliased_columns(eur="sum(revenue)"))
    )
    in_post_period = f"date_key >= campaign_date AND date_key < add_months(campaign_date, {WINDOW_MONTHS})"
    in_pre_period = f"date_key < campaign_date AND date_key >= add_months(campaign_date, -{WINDOW_MONTHS})"
    return materialize_partitioned(
        assignments.join(daily_spend, HOUSEHOLD_KEY, "left")
        .groupBy(*assignments.columns)
        .agg(
            *aliased_columns(
                stay=f"double(count_if({in_post_period}) > 0)",
                revenue=f"double(sum(IF({in_post_period}, eur, 0)))",
                prior_revenue=f"double(sum(IF({in_pre_period}, eur, 0)))",
            )
        ),
        sources,
    )


def compute_campaign_lift(outcomes: DataFrame) -> DataFrame:
    """Compute the ``lift`` of treatment over control and its standard error, per campaign, country and measure.

    The offer cannot affect ``prior_revenue``, so a lift in that measure indicates imbalanced groups.
    """
    treatment = "IF(offered, value, NULL)"
    control = "IF(offered, NULL, value)"
    variances = (
        f"try_divide(var_samp({group}), count({group}))"
        for group in (treatment, control)
    )
    return (
        outcomes.unpivot([*_CAMPAIGN_KEYS, "offered"], _MEASURES, "measure", "value")
        .groupBy(*_CAMPAIGN_KEYS, "measure")
        .agg(
            *aliased_columns(
                offered_households=f"count({treatment})",
                control_households=f"count({control})",
                offered_mean=f"avg({treatment})",
                control_mean=f"avg({control})",
                lift=f"avg({treatment}) - avg({control})",
                standard_error=f"sqrt({' + '.join(variances)})",
            )
        )
    )


def offer_campaign_results(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each completed campaign's lift in retention and spend, with standard errors."""
    return compute_campaign_lift(
        campaign_outcomes(Sources.in_folder(spark, data_dir), as_of)
    )
