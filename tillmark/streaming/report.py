"""Streaming maintenance of the loyalty report as lines arrive and the reporting period advances."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, replace
from datetime import date
from functools import lru_cache, partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillmark.functions.columns import any_of, aliased_columns
from tillmark.functions.periods import (
    EARLIER_RUN_DATE,
    Period,
    date_literal,
    month_start,
)
from tillmark.jobs.report_run import read_report
from tillmark.jobs.reports import load_settings_for_dir
from tillmark.operators.banner_sales import (
    LEVEL_KEY,
    merge_receipt_groups,
    build_receipt_groups,
    aggregate_receipt_measures,
)
from tillmark.operators.households import HOUSEHOLD_KEY
from tillmark.operators.receipts import in_parts, drop_null_receipt_keys
from tillmark.plans.kpis import filter_reported_headers, sales_kpis
from tillmark.plans.profiles import Rules
from tillmark.plans.report import REPORT_SCHEMA, assemble_report
from tillmark.plans.retention import (
    RETENTION_CONDITIONS,
    calendar_presence,
    presence_for_period,
    reported_visits,
    partial_retention_counts,
    finalize_retention_counts,
)
from tillmark.plans.slices import validate_period_length
from tillmark.sources.readers import Sources
from tillmark.sources.records import RecordStore
from tillmark.sources.schemas import RECEIPT_KEY, SCHEMAS, SITE_KEY
from tillmark.sources.tables import Table
from tillmark.streaming.feeds import get_table_location, replay
from tillmark.streaming.journal import BucketedStateStore
from tillmark.streaming.snapshots import SnapshotStateStore
from tillmark.workspace import IntermediateTables

_SITE_DAY_KEY = ["date_key", *SITE_KEY]


class _ReportState:
    """Report state accumulated from earlier lines, covering ``period`` and all later months.

    Large state (receipts already counted and each household's active months) lives in bucketed state stores.
    The report is read from two incrementally updated aggregates, whose size is bounded by the number of sites
    and banners. State needed only for earlier months expires.
    """

    def __init__(
        self, table: Table, folder: str | None, rules: Rules, period: Period
    ) -> None:
        def get_store_args(state_name: str) -> tuple[SparkSession, str, str | None]:
            return (
                table.spark,
                f"{table.name}_{state_name}",
                get_table_location(folder, state_name),
            )

        validate_period_length(period)
        _validate_and_record_state_config(
            RecordStore(
                table.spark,
                get_table_location(folder, "terms") or table.beside("terms"),
            ),
            rules,
            period,
        )
        in_period = f"date_key >= {date_literal(period.first)}"
        in_history = f"last_month >= {date_literal(period.with_history().first)}"
        self._rules, self._period = rules, period
        self._receipts = BucketedStateStore(
            *get_store_args("receipts"),
            keys=RECEIPT_KEY,
            bucket_by=_SITE_DAY_KEY,
            live=in_period,
        )
        self._presence = BucketedStateStore(
            *get_store_args("presence"), keys=HOUSEHOLD_KEY, live=in_history
        )
        self._groups = SnapshotStateStore(*get_store_args("groups"))
        self._tallies = SnapshotStateStore(*get_store_args("tallies"))

    def add_sales(
        self, batch_id: int, receipts: DataFrame, headers: DataFrame
    ) -> DataFrame:
        """Merge a batch's receipt measures into the state and return the period's cumulative receipt groups."""
        batch_flags = drop_null_receipt_keys(receipts).selectExpr(
            *RECEIPT_KEY, "is_newly_flagged AS flagged"
        )
        previous_flags = self._receipts.update(
            batch_id,
            batch_flags,
            lambda df: df.groupBy(*RECEIPT_KEY).agg(
                *aliased_columns(flagged="bool_or(flagged)")
            ),
        )
        receipt_deltas = receipts.join(previous_flags, RECEIPT_KEY, "left").withColumns(
            {
                "is_new": F.expr("flagged IS NULL"),
                "is_newly_flagged": F.expr("is_newly_flagged AND flagged IS NOT TRUE"),
            }
        )
        changes = build_receipt_groups(
            receipt_deltas, headers, self._rules.needs_header
        )
        is_unexpired = self._period.onwards().contains("sale_month")
        groups = self._groups.fold(
            batch_id, changes, lambda df: merge_receipt_groups(df.filter(is_unexpired))
        )
        return groups.filter(self._period.contains("sale_month"))

    def add_presence(
        self, batch_id: int, batch_presence: DataFrame
    ) -> tuple[DataFrame, bool]:
        """Merge a batch's ``calendar_presence`` into the state and return the cumulative ``partial_retention_counts``.

        Also returns whether the period ends in a new month. Only then are counts recomputed for all households.
        """
        group_keys = [*HOUSEHOLD_KEY, "banner", "last_month"]
        bitmask_aggs = aliased_columns(month_bits="bit_or(month_bits)")
        previous_presence = self._presence.update(
            batch_id,
            batch_presence,
            lambda df: df.groupBy(*group_keys).agg(*bitmask_aggs),
        )
        retractions = self._tally(previous_presence).withColumns(
            {name: -F.col(name) for name in RETENTION_CONDITIONS}
        )
        previous_counts = self._tallies.previous(batch_id, retractions).filter(
            self._period.contains("report_month")
        )
        if is_new_month := previous_counts.filter(
            F.col("report_month") == self._period.last
        ).isEmpty():
            retention_counts = self._tally(self._presence.read())
        else:
            partial_counts = previous_counts.unionByName(retractions).unionByName(
                self._tally(previous_presence.unionByName(batch_presence))
            )
            sums = aliased_columns(
                **{name: f"sum({name})" for name in RETENTION_CONDITIONS}
            )
            retention_counts = partial_counts.groupBy("report_month", *LEVEL_KEY).agg(
                *sums
            )
        return self._tallies.store(batch_id, retention_counts), is_new_month

    def _tally(self, presence: DataFrame) -> DataFrame:
        return partial_retention_counts(
            presence_for_period(presence, self._period), self._period
        )


def maintain_report(
    lines: DataFrame,
    sources: Sources,
    rules: Rules,
    period: Period | Callable[[], Period],
    table: Table,
    folder: str | None = None,
) -> DataStreamWriter:
    """Overwrite the report partitions in ``period`` affected by each micro-batch of lines.

    Earlier lines are never reread, and headers are read only for the dates in the batch. A line affects its own
    month and, through retention, later months for its country. The other tables are read from
    ``sources``. State is stored in ``folder``, or next to the table by default.

    The period can advance on restart or, if it is a callable such as ``Settings.period``, on any batch. State also
    covers later months, so the first batch after a rollover publishes the new months in full. Months that have
    left the period keep their rows. Raises ``ValueError`` if the period moves backwards or the rules change.
    """
    get_period = period if callable(period) else lambda: period
    get_state = lru_cache(maxsize=1)(partial(_ReportState, table, folder, rules))
    get_state(initial_period := get_period())
    table.create(REPORT_SCHEMA)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        state = get_state(current_period := get_period())
        is_reported = current_period.onwards().contains()
        with IntermediateTables() as scratch:
            receipts = scratch.store(
                aggregate_receipt_measures(_mask_unreported_lines(is_reported, batch))
            )
            country_stats = (
                receipts.groupBy("country_key")
                .agg(F.collect_set("date_key"), F.sum("line_count"))
                .collect()
            )
            dates_by_country = {code: dates for code, dates, _ in country_stats}
            batch_sources, day_filter = sources.replacing(
                receipt_lines=batch
            ), _build_day_filter(dates_by_country)
            if dates_by_country:
                batch_sources = batch_sources.pruned(
                    list(dates_by_country),
                    Period(
                        min(map(min, dates_by_country.values())),
                        max(map(max, dates_by_country.values())),
                    ),
                )
            presence = calendar_presence(
                reported_visits(batch_sources, rules, day_filter), batch_sources, rules
            )
            with in_parts(
                presence.sparkSession,
                batch_sources,
                sum(line_count for *_, line_count in country_stats),
            ):
                batch_presence = scratch.store(presence)
            retention_counts, is_new_month = state.add_presence(
                batch_id, batch_presence
            )
            headers = filter_reported_headers(
                batch_sources, rules, day_filter & is_reported
            )
            groups = state.add_sales(batch_id, receipts.filter(is_reported), headers)
        is_affected = any_of(
            (F.col("country_key") == code)
            & (F.col("sale_month") >= month_start(min(dates)))
            for code, dates in dates_by_country.items()
        )
        kpis = sales_kpis(
            groups if is_new_month else groups.filter(is_affected), sources, rules
        )
        table.replace_partitions(
            assemble_report(kpis, finalize_retention_counts(retention_counts), rules)
        )

    return rules.scope(
        lines, initial_period.with_history().onwards().contains()
    ).writeStream.foreachBatch(process_batch)


def stream_report_refresh(
    spark: SparkSession, data_dir: str, folder: str | None = None, **settings: Any
) -> DataFrame:
    """Stream all lines into the report, one batch per reported month. Keyword arguments are ``Settings`` fields."""
    run_settings = load_settings_for_dir(spark, data_dir, **settings)
    run_settings = replace(
        run_settings,
        destination_path=run_settings.destination_path
        or get_table_location(folder, "report"),
    )
    sources = run_settings.sources(spark)
    rules = run_settings.rules()
    period = run_settings.period()
    table = run_settings.report_table(spark)
    sources.check(*rules.tables)
    build_writer = partial(
        maintain_report,
        sources=sources,
        rules=rules,
        period=period,
        table=table,
        folder=folder,
    )
    replay(sources, ["receipt_lines"], build_writer, folder, cuts=period.months[1:])
    return read_report(table)


def stream_report_rollover(
    spark: SparkSession,
    data_dir: str,
    earlier_runs: Sequence[date] = (EARLIER_RUN_DATE,),
    **settings: Any,
) -> DataFrame:
    """Run the stream as of each date in ``earlier_runs``, then as of the current run date, and return the report.

    Each run processes only the lines loaded since the previous run and reports the latest months as of its date.
    Keyword arguments are ``Settings`` fields.
    """
    current_settings = load_settings_for_dir(spark, data_dir, **settings)
    run_dates = sorted(earlier_runs)
    sources = current_settings.sources(spark)
    rules = current_settings.rules()
    table = current_settings.report_table(spark)
    sources.check(*rules.tables)
    earlier_periods = (
        replace(current_settings, run_date=run_date).period() for run_date in run_dates
    )

    def build_writer(lines: DataFrame) -> DataStreamWriter:
        return maintain_report(
            lines,
            sources,
            rules,
            next(earlier_periods, current_settings.period()),
            table,
        )

    replay(sources, ["receipt_lines"], build_writer, cuts=run_dates)
    return read_report(table)


def _validate_and_record_state_config(
    config_store: RecordStore, rules: Rules, period: Period
) -> None:
    """Record the state's rules and start month, raising ``ValueError`` if the existing state is incompatible."""
    requested_start = period.first.isoformat()
    rules_json = json.dumps(
        {profile.code: asdict(profile) for profile in rules}, sort_keys=True
    )
    stored_start = max(config_store.names(), default="")
    if stored_start > requested_start:
        raise ValueError(
            f"The stream has forgotten the months before {stored_start}; backfill those from {requested_start}"
        )
    if stored_start and config_store.read(stored_start)["rules"] != rules_json:
        raise ValueError(
            f"The stream's state was built under the rules in {config_store.folder}; others need a new stream"
        )
    if stored_start < requested_start:
        config_store.add(requested_start, {"rules": rules_json})


def _mask_unreported_lines(is_reported: Column, lines: DataFrame) -> DataFrame:
    """Null unreported lines' details but keep date and country, so one pass both sums sales and finds all dates."""
    detail_columns = [
        name
        for name in SCHEMAS["receipt_lines"].names
        if name not in ("date_key", "country_key", "loaded_at")
    ]
    return lines.withColumns(
        {name: F.when(is_reported, F.col(name)) for name in detail_columns}
    )


def _build_day_filter(dates_by_country: Mapping[str, Sequence[date]]) -> Column:
    """Build a predicate matching receipts whose date is listed for their country."""
    return any_of(
        (F.col("country_key") == code)
        & F.expr(f"date_key IN ({', '.join(map(date_literal, dates))})")
        for code, dates in dates_by_country.items()
    )
