"""Retail loyalty analytics on Apache Spark: KPIs and household retention from point-of-sale receipts."""

import sys

from pyspark import cloudpickle

from tillmark.functions.periods import Period
from tillmark.jobs.report_run import ReportRun
from tillmark.jobs.settings import Settings, load_settings
from tillmark.plans.profiles import (
    ITALY,
    SPAIN,
    SPAIN_BY_CHANNEL,
    CountryProfile,
    Identity,
    Rules,
)
from tillmark.plans.report import loyalty_report
from tillmark.session import build_session
from tillmark.sources.readers import Sources
from tillmark.sources.tables import Table

# Pickle the package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = [
    "ITALY",
    "SPAIN",
    "SPAIN_BY_CHANNEL",
    "CountryProfile",
    "Identity",
    "Period",
    "ReportRun",
    "Rules",
    "Settings",
    "Sources",
    "Table",
    "build_session",
    "load_settings",
    "loyalty_report",
]
