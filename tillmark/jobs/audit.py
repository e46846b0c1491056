"""Audit the slices staged by an earlier Spark application and publish those that pass (write-audit-publish).

Late-arriving receipts can only add transactions, so a lower transaction count means the slice was computed from
incomplete input. Publishing reads only the staging area and the report table, never the source tables.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from datetime import date, datetime
from enum import StrEnum
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillmark.functions.columns import aliased_columns
from tillmark.jobs.settings import Settings
from tillmark.jobs.staging import StagedTable
from tillmark.plans.report import REPORT_SCHEMA

_AUDIT_SCHEMA = """report_month date, country_key string, old_transactions long, staged_transactions long,
    decision string, final_rows long, final_revenue double"""

logger = logging.getLogger(__name__)


class AuditDecision(StrEnum):
    PUBLISHED = "published"
    HELD = "held"
    EXPIRED = "expired"


class RowCountMismatchError(RuntimeError):
    """The published row or transaction counts differ from the staged ones. Staging tables are kept for a retry."""


@dataclass(frozen=True)
class SliceAudit:
    """A slice's metrics before the audit, in staging and after the audit. Sums include the total rows."""

    report_month: date
    country_key: str
    old_transactions: int
    staged_transactions: int
    decision: str
    final_rows: int
    final_revenue: float


class _SliceMetrics(NamedTuple):
    rows: int = 0
    transactions: int = 0
    revenue: float = 0.0


def publish_staged(spark: SparkSession, settings: Settings) -> list[SliceAudit]:
    """Audit the latest staged version of each slice and publish those that pass in a single write.

    A slice is held if it is empty, does not match its recorded row count, or has fewer transactions than the
    published version. Its published rows are then left unchanged, and the staged data stays readable until it
    expires. An expired slice is never published. Once a published slice's counts are verified, all its staged
    versions are dropped so that an older version cannot overwrite it later.
    """
    report = settings.report_table(spark)
    now = settings.clock()
    report.create(REPORT_SCHEMA)
    staging_area = settings.staging_area(spark)
    candidates = [
        table
        for table in staging_area.tables()
        if table.review and not table.is_dropped
    ]
    candidates.sort(key=lambda table: (table.review.key, table.created_at))
    latest = list({table.review.key: table for table in candidates}.values())
    if not latest:
        return []
    old = _compute_slice_metrics(report.read(), latest)
    staged = _compute_slice_metrics(_rows_of(spark, latest), latest)
    decisions = {
        table: _decide_publication(table, old[table], staged[table], now)
        for table in latest
    }
    if approved := [
        table for table in latest if decisions[table] is AuditDecision.PUBLISHED
    ]:
        report.replace_partitions(_rows_of(spark, approved))
    final = _compute_slice_metrics(report.read(), latest)
    if mismatched_keys := [
        str(table.review.key)
        for table in approved
        if final[table][:2] != staged[table][:2]
    ]:
        raise RowCountMismatchError(
            f"{report.name} differs from what was staged for {', '.join(mismatched_keys)}"
        )
    published_keys = {table.review.key for table in approved}
    for table in candidates:
        if table.review.key in published_keys and (
            leftover_path := staging_area.drop(table.name)
        ):
            logger.info(
                "%s is published; its staged files remain at %s",
                table.review.key,
                leftover_path,
            )
    return [
        SliceAudit(
            *table.review.key,
            old[table].transactions,
            staged[table].transactions,
            decisions[table].value,
            final[table].rows,
            final[table].revenue,
        )
        for table in latest
    ]


def create_audit_df(spark: SparkSession, audits: Sequence[SliceAudit]) -> DataFrame:
    """Create a DataFrame with one row per audited slice."""
    return spark.createDataFrame([astuple(audit) for audit in audits], _AUDIT_SCHEMA)


def _decide_publication(
    table: StagedTable, old: _SliceMetrics, staged: _SliceMetrics, now: datetime
) -> AuditDecision:
    if table.has_expired(now):
        logger.warning(
            "%s is not published, as it expired at %s",
            table.review.key,
            table.expires_at,
        )
        return AuditDecision.EXPIRED
    if staged.rows != table.review.rows:
        reason = f"it has {staged.rows} rows, where {table.review.rows} were staged"
    elif not staged.rows:
        reason = "it is empty"
    elif staged.transactions < old.transactions:
        reason = (
            f"its transactions fell from {old.transactions} to {staged.transactions}"
        )
    else:
        return AuditDecision.PUBLISHED
    logger.warning(
        "%s is held at %s until %s: %s",
        table.review.key,
        table.location,
        table.expires_at,
        reason,
    )
    return AuditDecision.HELD


def _rows_of(spark: SparkSession, tables: Sequence[StagedTable]) -> DataFrame:
    return spark.read.schema(REPORT_SCHEMA).parquet(
        *(table.location for table in tables)
    )


def _compute_slice_metrics(
    report_df: DataFrame, tables: Sequence[StagedTable]
) -> dict[StagedTable, _SliceMetrics]:
    """Compute the row count, transactions and revenue in ``report_df`` for each staged table's slice."""
    aggs = aliased_columns(
        rows="count(*)",
        transactions="coalesce(sum(Nb_transactions_Tous_Clients), 0)",
        revenue="coalesce(sum(CA_Tous_Clients), 0)",
    )
    metrics = {
        row[:2]: _SliceMetrics(*row[2:])
        for row in report_df.groupBy("Mois", "Country").agg(*aggs).collect()
    }
    return {
        table: metrics.get(
            (table.review.key.month, table.review.label), _SliceMetrics()
        )
        for table in tables
    }
