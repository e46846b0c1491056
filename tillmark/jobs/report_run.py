"""A single run of the report job: validate inputs, stage, publish and verify row counts.

Late-arriving receipts are handled by restatement. Every run recomputes its slices from the sources and
overwrites them in full, so runs are idempotent and can be restarted after a stop without manual repair.
"""

from __future__ import annotations

import logging
import threading
import time
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from itertools import batched, groupby

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.functions.columns import any_of
from tillmark.functions.periods import Period, date_literal
from tillmark.jobs.settings import Settings
from tillmark.jobs.staging import StagingCleaner, ReviewMetadata, StagingSession
from tillmark.jobs.summary import RunSummary, Status
from tillmark.operators.receipts import in_parts
from tillmark.plans.profiles import Rules
from tillmark.plans.report import REPORT_SCHEMA, loyalty_report
from tillmark.plans.slices import Slice
from tillmark.session import cancelled_by
from tillmark.sources.readers import Sources
from tillmark.sources.tables import Table, WriteMode
from tillmark.workspace import IntermediateTables

logger = logging.getLogger(__name__)


def read_report(table: Table) -> DataFrame:
    """Read the published report in schema column order; the table stores partition columns last."""
    return table.read().selectExpr(*REPORT_SCHEMA.names)


class ReportRun:
    """Restates the slices selected by ``settings``, reading from ``sources`` if provided.

    The constructor raises on invalid settings or missing sources, before anything is created or published.
    """

    def __init__(
        self, spark: SparkSession, settings: Settings, sources: Sources | None = None
    ) -> None:
        self.spark = spark
        self.settings = settings
        self.rules = settings.rules()
        run_id = settings.run_id or uuid.uuid4().hex[:8]
        self.summary = RunSummary(run_id, settings.period(), self.rules.codes)
        self.sources = sources or settings.sources(spark)
        self.sources.check(*self.rules.tables)
        self.table = settings.report_table(spark)
        self.staging_area = settings.staging_area(spark)
        self.cleanup = StagingCleaner(self.staging_area)
        self._scratch = IntermediateTables()
        self._stop = threading.Event()

    def request_stop(self) -> None:
        """Stop gracefully: cancel computation, finish any in-progress write and start no new slices. Thread-safe."""
        self._stop.set()

    def run(self) -> RunSummary:
        """Publish as many slices as possible and return a summary with the status of every slice."""
        with self._timed("total"), self._within_timeout():
            self.table.create(REPORT_SCHEMA)
            if not self.settings.skip_cleanup:
                max_age = timedelta(hours=self.settings.stale_staging_hours)
                wait_seconds = self.settings.cleanup_wait_seconds
                self.summary.cleanup = self.cleanup.drop_stale(
                    self.settings.clock(), max_age, wait_seconds
                )
            with self._staging() as staging:
                for slices in self.plan():
                    self._isolate_failures(
                        slices,
                        lambda batch: self._restate(batch, staging),
                        _group_by_country,
                    )
            with self._timed("recount"):
                self._recount()
        logger.info("Run summary: %s", self.summary.to_json())
        if self.settings.run_log:
            Table(self.spark, self.settings.run_log).save(
                self.summary.to_frame(self.spark), WriteMode.APPEND
            )
        return self.summary

    def stage_only(
        self, expiry_times: Mapping[Slice, datetime] | None = None
    ) -> dict[Slice, Table]:
        """Write each slice to its own staging table for ``audit.publish_staged``, without publishing.

        The tables persist after this application exits. They expire after the staging TTL, unless
        ``expiry_times`` overrides it for a slice.
        """
        slices = list(self.summary.slices)
        staging = self._staging()
        tables = {}
        labels = {profile.code: profile.report_label for profile in self.rules}
        if not slices:
            return tables
        with self._scratch:
            report_df = self._scratch.store(self.compute(slices))
            for key, row_count in self.count(report_df, slices).items():
                expires_at = (expiry_times or {}).get(key)
                tables[key] = staging.stage(
                    report_df.filter(self._rows_of([key])),
                    _format_slice_label(key),
                    str(key),
                    expires_at,
                )
                self.staging_area.offer_for_review(
                    tables[key].name,
                    ReviewMetadata(key, labels[key.country], row_count),
                )
        return tables

    def plan(self) -> list[list[Slice]]:
        """Return the slices to compute, in groups that share one scan of the history."""
        return [list(self.summary.slices)]

    def compute(self, slices: Sequence[Slice]) -> DataFrame:
        """Compute the report rows for ``slices`` in a single plan, so the history is read only once."""
        return loyalty_report(self.sources, *self._scope(slices), self._scratch.store)

    def publish(self, slices: Sequence[Slice], staged_df: DataFrame) -> None:
        """Overwrite the partitions for ``slices`` with their staged rows. Slices with no staged rows are unchanged."""
        self.table.replace_partitions(staged_df, within=self._rows_of(slices))
        for key in slices:
            self.summary.slices[key].status = Status.SUCCESS

    def count(self, report_df: DataFrame, slices: Sequence[Slice]) -> dict[Slice, int]:
        """Count the report rows in each slice."""
        codes = {profile.report_label: profile.code for profile in self.rules}
        counts = (
            report_df.filter(self._rows_of(slices))
            .groupBy("Mois", "Country")
            .count()
            .collect()
        )
        return dict.fromkeys(slices, 0) | {
            Slice(month, codes[label]): row_count for month, label, row_count in counts
        }

    def _scope(self, slices: Sequence[Slice]) -> tuple[Rules, Period]:
        months = [key.month for key in slices]
        countries = {key.country for key in slices}
        return Rules(
            profile for profile in self.rules if profile.code in countries
        ), Period(min(months), max(months))

    def _restate(self, slices: Sequence[Slice], staging: StagingSession) -> None:
        rules, period = self._scope(slices)
        with self._timed("stage"), cancelled_by(self._stop, self.spark), self._scratch:
            with in_parts(
                self.spark, self.sources.pruned(rules.codes, period.with_history())
            ):
                staged_df = staging.stage(
                    self.compute(slices),
                    _format_slice_label(slices[0]),
                    f"{slices[0]} to {slices[-1]}",
                ).read()
            for key, row_count in self.count(staged_df, slices).items():
                self.summary.slices[key].staged_rows = row_count
                if not row_count:
                    logger.warning("%s is empty, so its published rows stay", key)
        with self._timed("publish"):
            for months in batched(
                sorted({key.month for key in slices}), self.settings.months_per_commit
            ):
                commit_slices = [key for key in slices if key.month in months]
                self._isolate_failures(
                    commit_slices,
                    lambda batch: self.publish(batch, staged_df),
                    _split_in_half,
                )

    def _isolate_failures(
        self,
        slices: Sequence[Slice],
        step: Callable[[Sequence[Slice]], None],
        split: Callable[[Sequence[Slice]], list[Sequence[Slice]]],
        attempt: int = 1,
    ) -> None:
        """Run ``step`` on all slices. On failure, ``split`` them recursively and retry unsplittable batches with backoff."""
        if not slices or self._stop.is_set():
            return
        try:
            step(slices)
            return
        except Exception as error:
            if self._stop.is_set():
                return
            logger.warning(
                "Attempt %d for %d slice(s) from %s failed: %s",
                attempt,
                len(slices),
                slices[0],
                error,
            )
            reason = f"{type(error).__name__}: {error}".splitlines()[0]
            is_retryable = not isinstance(error, AnalysisException)
        if len(batches := split(slices)) > 1:
            for batch in batches:
                self._isolate_failures(batch, step, split)
        elif is_retryable and attempt < self.settings.max_attempts:
            self.summary.retries += 1
            self._stop.wait(self.settings.retry_seconds * 2 ** (attempt - 1))
            self._isolate_failures(slices, step, split, attempt + 1)
        else:
            for key in slices:
                self._fail(key, reason)

    def _staging(self) -> StagingSession:
        ttl = timedelta(hours=self.settings.staging_lifetime_hours)
        return StagingSession(
            self.staging_area, self.summary.run_id, self.settings.clock, ttl
        )

    @contextmanager
    def _within_timeout(self) -> Iterator[None]:
        timer = threading.Timer(
            self.settings.timeout_seconds or threading.TIMEOUT_MAX, self.request_stop
        )
        timer.start()
        try:
            yield
        finally:
            timer.cancel()

    def _recount(self) -> None:
        for key, row_count in self.count(
            self.table.read(), list(self.summary.slices)
        ).items():
            result = self.summary.slices[key]
            result.published_rows = row_count
            if result.status is Status.SUCCESS and result.staged_rows not in (
                0,
                row_count,
            ):
                self._fail(
                    key,
                    f"{result.staged_rows} rows were staged but the table holds {row_count}",
                )

    def _fail(self, key: Slice, reason: str) -> None:
        logger.error("%s failed: %s", key, reason)
        result = self.summary.slices[key]
        result.status, result.error = Status.FAILED, reason

    def _rows_of(self, slices: Sequence[Slice]) -> Column:
        predicates = []
        for profile in self.rules:
            months_sql = ", ".join(
                date_literal(key.month) for key in slices if key.country == profile.code
            )
            if months_sql:
                predicates.append(
                    (F.col("Country") == profile.report_label)
                    & F.expr(f"Mois IN ({months_sql})")
                )
        return any_of(predicates)

    @contextmanager
    def _timed(self, step: str) -> Iterator[None]:
        start_time = time.monotonic()
        try:
            yield
        finally:
            self.summary.seconds[step] = (
                self.summary.seconds.get(step, 0) + time.monotonic() - start_time
            )


def _format_slice_label(key: Slice) -> str:
    return f"{key.country}_{key.month:%Y%m}"


def _group_by_country(slices: Sequence[Slice]) -> list[Sequence[Slice]]:
    """Group slices by country. Its months share history, so smaller batches would cost as much and fail the same way."""
    return [list(group) for _, group in groupby(slices, lambda key: key.country)]


def _split_in_half(slices: Sequence[Slice]) -> list[Sequence[Slice]]:
    return list(batched(slices, (len(slices) + 1) // 2))
