"""Incremental report refresh that recomputes only the slices whose inputs have changed.

A slice depends on its country's receipts for its own month and the previous 23. Its watermark is the maximum
``loaded_at`` of those rows and is stored after the slice is published. Some changes do not advance that timestamp:
deleted or out-of-order rows, headers corrected or erased in place, a store changing banner, or a card moving to
another account. The watermark therefore also includes a digest of the row counts, the header contents, and the
stores and accounts for the referenced sites and cards. Adding a store or card does not invalidate the months before
its first use. Amounts in the much larger line table are hashed only when ``watch_line_edits`` is enabled. Without
that setting, in-place line updates that keep their ``loaded_at`` are not detected.
"""

from __future__ import annotations

import hashlib
import json
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import asdict
from datetime import date, datetime
from functools import cached_property
from itertools import groupby, product
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession

from tillmark.functions.columns import aliased_columns
from tillmark.functions.periods import (
    AS_OF,
    Period,
    date_literal,
    truncate_to_month,
    calendar_months_between,
)
from tillmark.jobs.report_run import ReportRun, read_report
from tillmark.jobs.reports import IncompleteReportError, load_settings_for_dir
from tillmark.jobs.staging import StagingSession
from tillmark.jobs.summary import RunSummary, Status
from tillmark.operators.sites import site_stores
from tillmark.plans.profiles import Rules
from tillmark.plans.slices import MAX_REPORT_MONTHS, Slice
from tillmark.sources.readers import Sources
from tillmark.sources.records import RecordStore
from tillmark.sources.schemas import HEADER_DETAIL_COLUMNS, RECEIPT_KEY, SITE_KEY
from tillmark.sources.tables import Table

# Date of the run replayed by default, just after the end of the last complete month.
PREVIOUS_RUN_DATE = AS_OF.date().replace(day=2)

_WATERMARK_SCHEMA = pa.schema(
    {
        "Mois": pa.date32(),
        "Country": pa.string(),
        "loaded_through": pa.timestamp("us"),
        "computed_in": pa.int32(),
    }
)


class InputFingerprint(NamedTuple):
    """The latest ``loaded_at`` of a slice's receipts, if any, and a digest of its other inputs."""

    loaded_through: datetime | None
    digest: str


class SliceWatermark(NamedTuple):
    """A slice's ``InputFingerprint`` and row count when it was computed, and the number of the run that computed it."""

    loaded_through: datetime | None
    digest: str
    rows: int
    computed_in: int


class WatermarkLog:
    """Stores slice watermarks alongside the report table, one record per run."""

    def __init__(self, table: Table) -> None:
        self._records = RecordStore(table.spark, table.beside("marks"))

    def read(self) -> tuple[int, dict[Slice, SliceWatermark]]:
        """Return the number of the last finished run (0 if there is none) and its watermarks."""
        last_run = max(map(int, self._records.names()), default=0)
        watermarks = {}
        for month, country, timestamp, *rest in (
            self._records.read(str(last_run))["marks"] if last_run else []
        ):
            watermarks[Slice(date.fromisoformat(month), country)] = SliceWatermark(
                timestamp and datetime.fromisoformat(timestamp), *rest
            )
        return last_run, watermarks

    def write(self, run_number: int, watermarks: dict[Slice, SliceWatermark]) -> None:
        self._records.add(
            str(run_number),
            {"marks": [[*key, *watermark] for key, watermark in watermarks.items()]},
        )


def compute_monthly_fingerprints(
    sources: Sources, rules: Rules, period: Period, watch_line_edits: bool = False
) -> DataFrame:
    """Compute the ``latest`` load time, row count (``rows``) and content ``digest`` per ``sale_month`` and country.

    ``rows`` counts both lines and headers, including excluded ones; ``headers`` counts headers only. Rows are
    pre-aggregated by month and site or card before any join to avoid skew from hot keys. Lines are only counted,
    not hashed, unless ``watch_line_edits`` is set.
    """
    pruned_sources = sources.pruned(rules.codes, period)
    columns = ["sale_month", *SITE_KEY, "loaded_at"]
    lines_df, headers_df = (
        rules.scope(df, period.contains()).withColumn("sale_month", truncate_to_month())
        for df in (pruned_sources.lines, pruned_sources.headers)
    )
    line_hash_sql = (
        _row_hash_sql(pruned_sources.lines.columns) if watch_line_edits else "0L"
    )
    digests_df = (
        lines_df.selectExpr(
            *columns, "false AS is_header", f"{line_hash_sql} AS content"
        )
        .union(
            headers_df.selectExpr(
                *columns, "true", _row_hash_sql([*RECEIPT_KEY, *HEADER_DETAIL_COLUMNS])
            )
        )
        .groupBy("sale_month", *SITE_KEY)
        .agg(
            *aliased_columns(
                latest="max(loaded_at)",
                rows="count(*)",
                headers="count_if(is_header)",
                content="sum(content)",
            )
        )
        .join(
            _dimension_digests(
                site_stores(sources), SITE_KEY, ["chain_type_key", "chain_type_desc"]
            ),
            SITE_KEY,
            "left",
        )
        .selectExpr(
            "* EXCEPT (digest, content)",
            "xxhash64(site_key, rows, content, digest) AS digest",
        )
    )
    if rules.reads_cards:
        account_digests_df = _account_digests(
            headers_df.filter(rules.by_card), sources.cards, period
        )
        digests_df = digests_df.unionByName(
            account_digests_df, allowMissingColumns=True
        )
    agg_exprs = aliased_columns(
        latest="max(latest)",
        rows="sum(rows)",
        headers="sum(headers)",
        digest="bit_xor(digest)",
    )
    return digests_df.groupBy("sale_month", "country_key").agg(*agg_exprs)


def compute_slice_fingerprints(
    sources: Sources,
    rules: Rules,
    period: Period,
    watch_line_edits: bool = False,
    monthly: Sequence[Row] | None = None,
) -> dict[Slice, InputFingerprint]:
    """Compute the current input fingerprint of each slice in ``period``, including its country's rules.

    Pass ``monthly`` to reuse rows already collected from ``compute_monthly_fingerprints`` for the period and its history.
    """
    if monthly is None:
        monthly = compute_monthly_fingerprints(
            sources, rules, period.with_history(), watch_line_edits
        ).collect()
    monthly_by_key = {row[:2]: row for row in monthly}
    fingerprints = {}
    for profile, month in product(rules, period.months):
        window = [
            monthly_by_key.get((input_month, profile.code))
            for input_month in Period(month, month).with_history().months
        ]
        payload = json.dumps(
            [asdict(profile), [row and (row.rows, row.digest) for row in window]],
            sort_keys=True,
        )
        max_loaded_at = max((row.latest for row in window if row), default=None)
        fingerprints[Slice(month, profile.code)] = InputFingerprint(
            max_loaded_at, hashlib.sha256(payload.encode()).hexdigest()
        )
    return fingerprints


class IncrementalRun(ReportRun):
    """A report run that skips slices whose watermark is unchanged and reports them as ``current``.

    A slice is also recomputed if its country's rules or its published row count have changed. Watermarks are
    captured before the slices are computed and stored after their row counts are verified. The next run therefore
    picks up any slices left unfinished by a failure, stop or crash, and any rows that arrived during this run.
    """

    def run(self) -> RunSummary:
        summary = super().run()
        last_run, watermarks = WatermarkLog(self.table).read()
        for key, result in summary.slices.items():
            if result.status is Status.SUCCESS:
                watermarks[key] = SliceWatermark(
                    *self._inputs[key], result.published_rows, last_run + 1
                )
        WatermarkLog(self.table).write(last_run + 1, watermarks)
        return summary

    def plan(self) -> list[list[Slice]]:
        """Group stale slices into ranges of consecutive months. Countries with the same range share a group."""
        _, watermarks = WatermarkLog(self.table).read()
        published_counts = self.count(self.table.read(), list(self.summary.slices))
        for key, fingerprint in self._inputs.items():
            if key in watermarks and watermarks[key][:-1] == (
                *fingerprint,
                published_counts[key],
            ):
                self.summary.slices[key].status = Status.CURRENT
        slices_by_range = defaultdict(list)
        results = self.summary.slices
        for (_, status), group in groupby(
            results, lambda key: (key.country, results[key].status)
        ):
            if status is not Status.CURRENT:
                stale_slices = list(group)
                slices_by_range[
                    stale_slices[0].month, stale_slices[-1].month
                ] += stale_slices
        return list(slices_by_range.values())

    def read_with_marks(self) -> DataFrame:
        """Read the report with each slice's ``loaded_through`` watermark and ``computed_in`` run number."""
        labels = {profile.code: profile.report_label for profile in self.rules}
        records = [
            {
                "Mois": key.month,
                "Country": labels.get(key.country),
                **watermark._asdict(),
            }
            for key, watermark in WatermarkLog(self.table).read()[1].items()
        ]
        schema = (
            "Mois date, Country string, loaded_through timestamp_ntz, computed_in int"
        )
        watermarks_df = self.spark.createDataFrame(
            pa.Table.from_pylist(records, _WATERMARK_SCHEMA), schema
        )
        report_df = read_report(self.table)
        return report_df.join(watermarks_df, ["Mois", "Country"], "left").select(
            *report_df.columns, "loaded_through", "computed_in"
        )

    def _restate(self, slices: Sequence[Slice], staging: StagingSession) -> None:
        self._reuse_line_count(*self._scope(slices))
        super()._restate(slices, staging)

    def _reuse_line_count(self, rules: Rules, period: Period) -> None:
        """Size tasks using the line counts from the monthly fingerprints to avoid counting lines again.

        Scan splits also cover months and countries outside the fingerprints. These are assumed to have the same
        lines-per-header ratio, so only the much smaller header table is counted.
        """
        history = period.with_history()
        row_count, header_count = (
            sum(row[column] for row in self._monthly) for column in ("rows", "headers")
        )
        if header_count:
            pruned_sources = self.sources.pruned(rules.codes, history)
            estimated_lines = (
                pruned_sources.statistics("receipt_headers").row_count
                * (row_count - header_count)
                // header_count
            )
            required_keys = set(product(history.months, rules.codes))
            min_lines = sum(
                row.rows - row.headers
                for row in self._monthly
                if row[:2] in required_keys
            )
            pruned_sources.statistics("receipt_lines").assume_row_count(
                max(estimated_lines, min_lines)
            )

    @cached_property
    def _monthly(self) -> list[Row]:
        history = self.summary.period.with_history()
        return compute_monthly_fingerprints(
            self.sources, self.rules, history, self.settings.watch_line_edits
        ).collect()

    @cached_property
    def _inputs(self) -> dict[Slice, InputFingerprint]:
        return compute_slice_fingerprints(
            self.sources, self.rules, self.summary.period, monthly=self._monthly
        )


def report_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    earlier_runs: Sequence[date] = (PREVIOUS_RUN_DATE,),
    **settings: Any,
) -> DataFrame:
    """Simulate scheduled incremental runs and return the last 37 months with their watermarks.

    Each earlier run is replayed on the data loaded before its date. The current run then executes twice; the second
    execution has nothing to recompute. Keyword arguments are ``Settings`` fields.
    """
    current_settings = load_settings_for_dir(
        spark, data_dir, **{"last_n_months": MAX_REPORT_MONTHS, **settings}
    )
    for cutoff in (*sorted(earlier_runs), None, None):
        run = IncrementalRun(
            spark,
            current_settings,
            cutoff and current_settings.sources(spark).loaded_before(cutoff),
        )
        if run.run().exit_code:
            raise IncompleteReportError(run.summary.to_json())
    return run.read_with_marks()


def _account_digests(
    headers_df: DataFrame, cards_df: DataFrame, period: Period
) -> DataFrame:
    """Compute a ``digest`` of the accounts linked to the cards used in each ``sale_month`` and country.

    Each card's active months are packed into a bitmask, so the card is shuffled and joined once rather than per month.
    """
    start_month_sql = date_literal(period.first)
    return (
        headers_df.withColumn(
            "month", calendar_months_between(start_month_sql, "date_key")
        )
        .groupBy(
            "country_key",
            "card_key",
            *aliased_columns(first_month="month - month % 64"),
        )
        .agg(*aliased_columns(month_bits="bit_or(shiftleft(1L, month % 64))"))
        .join(_dimension_digests(cards_df, ["card_key"], ["account_key"]), "card_key")
        .selectExpr("*", "explode(sequence(0, 63)) AS bit")
        .filter("getbit(month_bits, bit) = 1")
        .groupBy("country_key", *aliased_columns(month="first_month + bit"))
        .agg(*aliased_columns(digest="bit_xor(digest)"))
        .selectExpr(
            f"add_months({start_month_sql}, month) AS sale_month",
            "country_key",
            "digest",
        )
    )


def _row_hash_sql(columns: Sequence[str]) -> str:
    """Build SQL for a null-aware row hash, truncated to 32 bits so it can be summed (XOR would cancel duplicates)."""
    return f"shiftright(xxhash64({', '.join(f'{name}, {name} IS NULL' for name in columns)}), 32)"


def _dimension_digests(
    dimension_df: DataFrame, key_cols: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Compute an order-independent ``digest`` of each key's ``value_cols`` and their occurrence counts."""
    counts_df = dimension_df.groupBy(*key_cols, *value_cols).agg(
        *aliased_columns(copies="count(*)")
    )
    return counts_df.groupBy(*key_cols).agg(
        *aliased_columns(
            digest=f"bit_xor(xxhash64(to_json(struct({', '.join(counts_df.columns)}))))"
        )
    )
