"""Resolve which months and countries a run computes. A slice is one month of one country."""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.functions.columns import aliased_columns
from tillmark.functions.periods import Period, calendar_months_between
from tillmark.plans.profiles import BUILT_IN_PROFILES, CountryProfile
from tillmark.sources.readers import read_table

# Maximum period per run. Together with retention's 23-month lookback, it fits in a 64-bit bitmask.
MAX_REPORT_MONTHS = 37

_ISO_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


class Slice(NamedTuple):
    month: date
    country: str

    def __str__(self) -> str:
        return f"{self.country} {self.month:%Y-%m}"


def validate_period_length(period: Period) -> None:
    if len(period) > MAX_REPORT_MONTHS:
        raise ValueError(
            f"{period.first} to {period.last} is longer than {MAX_REPORT_MONTHS} months"
        )


def resolve_period(
    start: str | None, end: str | None, last_n_months: int | None, run_date: date
) -> Period:
    """Return the explicit range if both bounds are given, otherwise the most recent complete months."""
    if start and end:
        first_day = _parse_date(start)
        last_day = _parse_date(end)
        if first_day > last_day:
            raise ValueError(f"The range starts on {start}, after its end on {end}")
        period = Period(first_day, last_day)
    else:
        period = Period.before(run_date, last_n_months or 1)
    validate_period_length(period)
    return period


def plan_slices(
    requests: DataFrame, profiles: Sequence[CountryProfile] = BUILT_IN_PROFILES
) -> DataFrame:
    """Expand a table of run requests into slices, using the same rules as ``resolve_period``.

    A valid request produces one row per month and distinct country. An invalid one produces a single
    row with its ``error`` and does not block the others.
    """
    supported_codes = [profile.code for profile in profiles]
    parsed = requests.select(
        "*",
        *aliased_columns(
            explicit="coalesce(start_month <> '' AND end_month <> '', false)",
            start_date=_parse_date_column("start_month"),
            end_date=_parse_date_column("end_month"),
            unsupported=F.exists(
                "countries", lambda code: code.isNull() | ~code.isin(supported_codes)
            ),
        ),
    )
    explicit_length = calendar_months_between("start_date", "end_date") + 1
    recent_length = F.expr("coalesce(nullif(last_n_months, 0), 1)")
    ranges = parsed.select(
        "*",
        *aliased_columns(
            months=F.when(F.col("explicit"), explicit_length).otherwise(recent_length),
            last_month="trunc(IF(explicit, end_date, add_months(date(requested_at), -1)), 'month')",
        ),
    )
    error_expr = f"""CASE
        WHEN explicit AND (start_date IS NULL OR end_date IS NULL) THEN 'bad_date'
        WHEN IF(explicit, start_date > end_date, months < 1) THEN 'reversed'
        WHEN months > {MAX_REPORT_MONTHS} THEN 'too_long'
        WHEN unsupported THEN 'unsupported_country'
    END"""
    return (
        ranges.withColumn("error", F.expr(error_expr))
        .filter("error IS NOT NULL OR array_size(countries) > 0")
        .withColumn(
            "age",
            F.expr("explode_outer(IF(error IS NULL, sequence(0, months - 1), NULL))"),
        )
        .selectExpr(
            "run_id",
            "requested_at",
            "add_months(last_month, -age) AS report_month",
            "explode_outer(IF(error IS NULL, array_distinct(countries), NULL)) AS country_key",
            "error",
        )
    )


def run_slice_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all run requests and expand each valid one into its slices."""
    return plan_slices(read_table(spark, data_dir, "run_requests")).drop("requested_at")


def _parse_date(text: str) -> date:
    if not re.fullmatch(_ISO_DATE_PATTERN, text):
        raise ValueError(f"{text!r} is not a date written as yyyy-MM-dd")
    return date.fromisoformat(text)


def _parse_date_column(name: str) -> Column:
    text = F.col(name)
    return F.when(text.rlike(rf"\A{_ISO_DATE_PATTERN}\z"), text.try_cast("date"))
