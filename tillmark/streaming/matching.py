"""Match the receipt line and header streams to find sales whose header does not arrive in time.

Both feeds are unioned into one query. Each micro-batch is aggregated by receipt and arrival time, then
matched together with the pending rows from earlier batches. A stream-stream join would instead keep
every line in its state store and process all lines of a receipt in a single task.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillmark.functions.columns import aliased_columns, all_not_null
from tillmark.functions.numbers import AMOUNT_TYPE, cast_to_doubles, exact_sum
from tillmark.functions.periods import timestamp_literal
from tillmark.operators.joins import aggregate_for_skew_join
from tillmark.operators.receipts import with_month_and_eur, drop_null_receipt_keys
from tillmark.sources.readers import Sources
from tillmark.sources.schemas import RECEIPT_KEY
from tillmark.sources.statistics import ROWS_PER_TASK, TableStatistics
from tillmark.streaming.feeds import get_table_location, replay
from tillmark.streaming.snapshots import SnapshotStateStore
from tillmark.workspace import IntermediateTables, create_scratch_database

TOLERANCE_HOURS = 168

_ARRIVAL_KEY = [*RECEIPT_KEY, "loaded_at"]
_COUNTRY_DAY_KEY = ["date_key", "country_key"]


def match_receipts(
    lines: DataFrame,
    headers: DataFrame,
    daily_state: SnapshotStateStore,
    tolerance_hours: int = TOLERANCE_HOURS,
) -> DataStreamWriter:
    """Maintain matched and unmatched line counts and revenue per day and country in ``daily_state``.

    A line matches a header loaded at most ``tolerance_hours`` before or after it, and counts as unmatched
    until that header arrives. Each feed must be ordered by ``loaded_at``, but one may lag behind the other.
    """
    pending_state = SnapshotStateStore(
        daily_state.spark,
        f"{daily_state.name}_open",
        daily_state.location and f"{daily_state.location}_open",
    )
    sales = with_month_and_eur(
        lines.filter(all_not_null(*_COUNTRY_DAY_KEY))
    ).selectExpr(
        *_ARRIVAL_KEY,
        "false AS has_header",
        "1L AS lines",
        f"CAST(eur AS {AMOUNT_TYPE}) AS revenue",
    )
    arrivals = sales.union(
        drop_null_receipt_keys(headers).selectExpr(*_ARRIVAL_KEY, "true", "0L", "0")
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with IntermediateTables() as intermediates:
            merged = intermediates.store(
                _merge_arrivals(pending_state.previous(batch_id, batch), batch)
            )
            flagged = match_arrivals(merged, tolerance_hours).withColumn(
                "is_open", _is_pending(merged, tolerance_hours)
            )
            match_summary = intermediates.store(
                _summarize_match_results(flagged), replacing=merged
            )
            daily_state.fold(
                batch_id, _compute_daily_deltas(match_summary), _aggregate_daily_totals
            )
            pending_state.store(batch_id, _get_pending_arrivals(match_summary))

    return arrivals.writeStream.foreachBatch(process_batch)


def stream_receipt_matching(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Stream both feeds and report, per day and country, the sales with and without a header within a week."""
    daily_state = SnapshotStateStore(
        spark,
        f"{database or create_scratch_database(spark)}.receipt_matching",
        get_table_location(folder, "days"),
    )
    sources = Sources.in_folder(spark, data_dir)
    feeds = ["receipt_lines", "receipt_headers"]
    replay(
        sources,
        feeds,
        lambda lines, headers: match_receipts(lines, headers, daily_state),
        folder,
    )
    revenue_columns = cast_to_doubles("matched_revenue", "unmatched_revenue")
    return daily_state.read().select(
        *_COUNTRY_DAY_KEY, "matched_lines", "unmatched_lines", *revenue_columns
    )


def match_arrivals(
    arrivals: DataFrame, tolerance_hours: int, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Compute the same result as ``add_match_flag`` with one shuffle and one time-ordered window pass per receipt.

    Only hot keys (receipts with too many arrivals for one task) fall back to the join, which can handle the skew.
    """
    receipt_key_sql = ", ".join(RECEIPT_KEY)
    tolerance = f"INTERVAL {tolerance_hours:d} HOURS"
    window_spec = f"PARTITION BY {receipt_key_sql} ORDER BY loaded_at RANGE BETWEEN UNBOUNDED PRECEDING AND {tolerance} FOLLOWING"
    last_header = f"max(IF(has_header, loaded_at, NULL)) OVER ({window_spec})"
    is_matched = all_not_null(*RECEIPT_KEY) & F.expr(
        f"({last_header} >= loaded_at - {tolerance}) IS TRUE"
    )
    hot_key_hashes = TableStatistics(lambda: arrivals, rows_per_task).hot_keys(
        RECEIPT_KEY
    )
    if not hot_key_hashes:
        return arrivals.withColumn("matched", is_matched)
    is_hot_key = F.expr(
        f"xxhash64({receipt_key_sql}) IN ({', '.join(f'{key}L' for key in hot_key_hashes)})"
    )
    return (
        arrivals.filter(~is_hot_key)
        .withColumn("matched", is_matched)
        .union(add_match_flag(arrivals.filter(is_hot_key), tolerance_hours))
    )


def add_match_flag(arrivals: DataFrame, tolerance_hours: int) -> DataFrame:
    """Add a ``matched`` column that is true when the arrival's receipt has a header within the tolerance.

    Arrivals are assigned to time buckets as wide as the tolerance. For a line, only the last header up to the
    end of its bucket and the first in the next bucket matter. Headers are pre-aggregated to these two timestamps,
    so that side of the join has one row per key and a receipt's lines can be split across any number of tasks.
    """
    tolerance = f"INTERVAL {tolerance_hours:d} HOURS"
    join_keys = [*RECEIPT_KEY, "span"]
    bucket_expr = f"(loaded_at - TIMESTAMP_NTZ '0001-01-01') DIV {tolerance} AS span"
    bucketed = drop_null_receipt_keys(arrivals).selectExpr("*", bucket_expr)
    candidate_headers = bucketed.filter("has_header").selectExpr(
        "*", "explode(array(-1, 0, 1)) AS shift"
    )
    nearest_headers = aggregate_for_skew_join(
        candidate_headers.selectExpr(*_ARRIVAL_KEY, "span + shift AS span", "shift"),
        join_keys,
        last_header="max(loaded_at) FILTER (WHERE shift >= 0)",
        next_header="min(loaded_at) FILTER (WHERE shift < 0)",
    )
    within_tolerance = f"last_header >= loaded_at - {tolerance} OR next_header <= loaded_at + {tolerance}"
    flagged = bucketed.join(nearest_headers, join_keys, "left").selectExpr(
        *arrivals.columns, f"({within_tolerance}) IS TRUE AS matched"
    )
    return flagged.union(
        arrivals.filter(~all_not_null(*RECEIPT_KEY)).selectExpr("*", "false")
    )


def _merge_arrivals(pending: DataFrame, batch: DataFrame) -> DataFrame:
    return (
        pending.selectExpr("*", "true AS carried")
        .unionByName(batch.selectExpr("*", "false AS carried"))
        .groupBy(*_ARRIVAL_KEY, "carried")
        .agg(
            *aliased_columns(
                has_header="bool_or(has_header)",
                lines="sum(lines)",
                revenue=exact_sum("revenue"),
            )
        )
    )


def _compute_daily_deltas(match_summary: DataFrame) -> DataFrame:
    """Return the deltas to apply to the daily totals.

    Lines carried over from earlier batches are already counted as unmatched, so they are subtracted once matched.
    """

    def unmatched_delta_sql(measure: str) -> str:
        return f"IF(matched, 0, {measure}) - IF(carried, {measure}, 0)"

    return match_summary.filter("lines > 0").selectExpr(
        *_COUNTRY_DAY_KEY,
        "IF(matched, lines, 0) AS matched_lines",
        f"{unmatched_delta_sql('lines')} AS unmatched_lines",
        "IF(matched, revenue, 0) AS matched_revenue",
        f"{unmatched_delta_sql('revenue')} AS unmatched_revenue",
    )


def _aggregate_daily_totals(parts: DataFrame) -> DataFrame:
    return parts.groupBy(*_COUNTRY_DAY_KEY).agg(
        *aliased_columns(
            matched_lines="sum(matched_lines)",
            unmatched_lines="sum(unmatched_lines)",
            matched_revenue=exact_sum("matched_revenue"),
            unmatched_revenue=exact_sum("unmatched_revenue"),
        )
    )


def _is_pending(arrivals: DataFrame, tolerance_hours: int) -> Column:
    """Return a predicate for headers and unmatched lines at most ``tolerance_hours`` behind the other feed's watermark."""

    def not_expired_sql(other_watermark: datetime | None) -> str:
        return (
            f"loaded_at >= {timestamp_literal(other_watermark - timedelta(hours=tolerance_hours))}"
            if other_watermark
            else "true"
        )

    watermark_exprs = (
        "max(loaded_at) FILTER (WHERE lines > 0)",
        "max(loaded_at) FILTER (WHERE has_header)",
    )
    line_watermark, header_watermark = arrivals.selectExpr(*watermark_exprs).first()
    may_match = f"IF(has_header, {not_expired_sql(line_watermark)}, NOT matched AND {not_expired_sql(header_watermark)})"
    return all_not_null(*RECEIPT_KEY) & F.expr(may_match)


def _summarize_match_results(flagged: DataFrame) -> DataFrame:
    """Keep pending rows at arrival granularity and aggregate finalized rows per day and country."""
    detail_columns = aliased_columns(
        **{
            name: f"IF(is_open, {name}, NULL)"
            for name in _ARRIVAL_KEY
            if name not in _COUNTRY_DAY_KEY
        }
    )
    return (
        flagged.filter("is_open OR lines > 0")
        .groupBy(
            *_COUNTRY_DAY_KEY,
            *detail_columns,
            "is_open",
            "has_header",
            "carried",
            "matched",
        )
        .agg(*aliased_columns(lines="sum(lines)", revenue=exact_sum("revenue")))
    )


def _get_pending_arrivals(match_summary: DataFrame) -> DataFrame:
    return match_summary.filter("is_open").selectExpr(
        *_ARRIVAL_KEY,
        "has_header",
        "IF(matched, 0, lines) AS lines",
        "IF(matched, 0, revenue) AS revenue",
    )
