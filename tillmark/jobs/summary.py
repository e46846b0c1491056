"""Summary of a report run, with the result of each slice."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field
from datetime import date
from enum import StrEnum

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillmark.functions.periods import Period
from tillmark.jobs.staging import CleanupResult
from tillmark.plans.slices import Slice


class Status(StrEnum):
    SUCCESS = "success"
    PARTIAL_SUCCESS = "partial_success"
    FAILED = "failed"
    UNFINISHED = "unfinished"
    CURRENT = "current"


EXIT_CODES = {Status.SUCCESS: 0, Status.PARTIAL_SUCCESS: 1, Status.UNFINISHED: 130}

_RUN_LOG_SCHEMA = pa.schema(
    {
        "run_id": pa.string(),
        "report_month": pa.date32(),
        "country_key": pa.string(),
        "status": pa.string(),
        "staged_rows": pa.int64(),
        "published_rows": pa.int64(),
        "error": pa.string(),
        "month_ok": pa.bool_(),
        "run_status": pa.string(),
    }
)


@dataclass
class SliceResult:
    """Result of one slice, which stays unfinished until it is published, marked failed, or found to be up to date.

    ``published_rows`` is the slice's row count in the table after the run. For an empty or failed
    slice, those rows come from an earlier run.
    """

    status: Status = Status.UNFINISHED
    staged_rows: int | None = None
    published_rows: int = 0
    error: str | None = None


@dataclass
class RunSummary:
    run_id: str
    period: Period
    countries: list[str]
    slices: dict[Slice, SliceResult] = field(init=False)
    seconds: dict[str, float] = field(default_factory=dict)
    retries: int = 0
    cleanup: CleanupResult = field(default_factory=CleanupResult)

    def __post_init__(self) -> None:
        self.slices = {
            Slice(month, code): SliceResult()
            for code in self.countries
            for month in self.period.months
        }

    @property
    def failed_months(self) -> list[date]:
        return self._months_with(Status.FAILED)

    @property
    def successful_months(self) -> list[date]:
        """The months in which every country's slice succeeded."""
        return sorted(
            set(self.period.months)
            - {*self.failed_months, *self._months_with(Status.UNFINISHED)}
        )

    @property
    def status(self) -> Status:
        if self._months_with(Status.UNFINISHED):
            return Status.UNFINISHED
        return Status.PARTIAL_SUCCESS if self.failed_months else Status.SUCCESS

    @property
    def exit_code(self) -> int:
        return EXIT_CODES[self.status]

    def to_json(self) -> str:
        record = {
            "status": self.status,
            "run_id": self.run_id,
            "start_month": self.period.first,
            "end_month": self.period.last,
            "countries": self.countries,
            "successful_months": self.successful_months,
            "failed_months": self.failed_months,
            "seconds": {
                step: round(seconds, 2) for step, seconds in self.seconds.items()
            },
            "retries": self.retries,
            "cleanup": asdict(self.cleanup),
            "slices": [
                key._asdict() | asdict(result)
                for key, result in sorted(self.slices.items())
            ],
        }
        return json.dumps(record, default=str)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the run log as a DataFrame with one row per slice."""
        failed_months = self.failed_months
        run_status = self.status
        records = [
            {
                "run_id": self.run_id,
                "report_month": key.month,
                "country_key": key.country,
                **asdict(result),
                "month_ok": key.month not in failed_months,
                "run_status": run_status,
            }
            for key, result in self.slices.items()
        ]
        return spark.createDataFrame(pa.Table.from_pylist(records, _RUN_LOG_SCHEMA))

    def _months_with(self, status: Status) -> list[date]:
        return sorted(
            {
                key.month
                for key, result in self.slices.items()
                if result.status is status
            }
        )
