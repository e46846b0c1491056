"""Entry points for common report runs over a directory of input tables. Each returns the published report.

Keyword arguments are ``Settings`` fields and override the settings file and environment variables. If no
``destination`` is configured, the run publishes to a new scratch table that exists for the lifetime of the
Spark application.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillmark.functions.periods import AS_OF, EARLIER_RUN_DATE
from tillmark.jobs.report_run import ReportRun, read_report
from tillmark.jobs.settings import Settings, load_settings
from tillmark.plans.profiles import CHANNEL_RULES
from tillmark.plans.slices import MAX_REPORT_MONTHS
from tillmark.sources.readers import Sources
from tillmark.workspace import create_scratch_database

_PLACEHOLDER_DESTINATION = "."


class IncompleteReportError(RuntimeError):
    """Raised when a run leaves slices unpublished. The message is the run summary as JSON."""


def load_settings_for_dir(
    spark: SparkSession, data_dir: str, **settings: Any
) -> Settings:
    """Load settings for a run over ``data_dir``, defaulting to the ``AS_OF`` run date and a scratch destination."""
    config = load_settings(
        defaults={"destination": _PLACEHOLDER_DESTINATION},
        source_dir=data_dir,
        **settings,
    )
    if config.destination == _PLACEHOLDER_DESTINATION:
        config = replace(
            config, destination=f"{create_scratch_database(spark)}.monthly_report"
        )
    return (
        config
        if config.run_date or config.now
        else replace(config, run_date=AS_OF.date())
    )


def publish_report(
    spark: SparkSession, settings: Settings, sources: Sources | None = None
) -> DataFrame:
    """Run the report job and return the full table, or raise if any slice was not published."""
    run = ReportRun(spark, settings, sources)
    summary = run.run()
    if summary.exit_code:
        raise IncompleteReportError(summary.to_json())
    return read_report(run.table)


def refresh_report(spark: SparkSession, data_dir: str, **settings: Any) -> DataFrame:
    """Run the report once, by default restating the last three complete months for every enabled country."""
    return publish_report(spark, load_settings_for_dir(spark, data_dir, **settings))


def scheduled_report_refresh(
    spark: SparkSession, data_dir: str, **settings: Any
) -> DataFrame:
    """Simulate two scheduled runs: the first creates and populates the table, the second restates the same months."""
    run_settings = load_settings_for_dir(spark, data_dir, **settings)
    publish_report(spark, run_settings)
    return publish_report(spark, run_settings)


def monthly_report(spark: SparkSession, data_dir: str, **settings: Any) -> DataFrame:
    """Publish the last complete month only."""
    return refresh_report(spark, data_dir, last_n_months=1, **settings)


def italy_monthly_report(
    spark: SparkSession, data_dir: str, **settings: Any
) -> DataFrame:
    """Publish last month's loyalty KPIs and household retention for Italy."""
    return monthly_report(spark, data_dir, countries=["ITA"], **settings)


def spain_monthly_report(
    spark: SparkSession, data_dir: str, **settings: Any
) -> DataFrame:
    """Publish last month's report for Spain, which excludes e-commerce by brand by default."""
    return monthly_report(spark, data_dir, countries=["ESP"], **settings)


def spain_monthly_report_channel_rules(
    spark: SparkSession, data_dir: str, **settings: Any
) -> DataFrame:
    """Publish last month's report for Spain, excluding store pickups and non-food home deliveries."""
    rules = {"ESP": {"excluded_online_orders": CHANNEL_RULES}}
    return spain_monthly_report(spark, data_dir, country_rules=rules, **settings)


def report_added_country(
    spark: SparkSession, data_dir: str, country: str = "POL", **settings: Any
) -> DataFrame:
    """Register an additional country with default rules and publish last month for it and the default countries."""
    countries = [*Settings.countries, country]
    return monthly_report(
        spark, data_dir, countries=countries, country_rules={country: {}}, **settings
    )


def report_backfill(spark: SparkSession, data_dir: str, **settings: Any) -> DataFrame:
    """Backfill a range of months, defaulting to the longest allowed range ending last month."""
    return refresh_report(
        spark, data_dir, **{"last_n_months": MAX_REPORT_MONTHS, **settings}
    )


def report_restate_late_rows(
    spark: SparkSession,
    data_dir: str,
    earlier_runs: Sequence[date] = (EARLIER_RUN_DATE,),
    **settings: Any,
) -> DataFrame:
    """Replay each earlier run on the data loaded before its date, then execute the current run.

    Months outside the three-month window keep their last restatement and do not pick up late-arriving rows.
    """
    current_settings = load_settings_for_dir(spark, data_dir, **settings)
    for run_date in sorted(earlier_runs):
        publish_report(
            spark,
            replace(current_settings, run_date=run_date),
            current_settings.sources(spark).loaded_before(run_date),
        )
    return publish_report(spark, current_settings)
