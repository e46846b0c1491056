"""Compare each query that has a SQL equivalent with its reference query on DuckDB."""

import tomllib
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from tests.support import assert_matches_sql
from tillmark.households import channels, lifecycle, offers, value
from tillmark.households import sql as households_sql
from tillmark.jobs import incremental, reports
from tillmark.jobs import sql as jobs_sql
from tillmark.monitoring import inventory, metrics, restatements, statements
from tillmark.monitoring import sql as monitoring_sql
from tillmark.plans import enrichment, kpis, retention, slices
from tillmark.plans import sql as plans_sql
from tillmark.quality import cards, exclusions, feeds, keys, revisions
from tillmark.quality import sql as quality_sql
from tillmark.session import session_setting
from tillmark.stores import closures, network, trading
from tillmark.stores import sql as stores_sql
from tillmark.streaming import (
    alerts,
    header_versions,
    matching,
    report,
    site_sales,
    spells,
)
from tillmark.streaming import sql as streaming_sql
from tillmark.warehouse import erasure, headers, presence, receipts
from tillmark.warehouse import sql as warehouse_sql
from tillmark.warehouse.feeds import source_load_with_quarantine

PUBLISHED_COLUMNS = tomllib.loads(
    Path(__file__).with_name("published_columns.toml").read_text()
)

REFERENCE_QUERIES = {
    reports.italy_monthly_report: jobs_sql.ITALY_MONTHLY_REPORT,
    reports.spain_monthly_report: jobs_sql.SPAIN_MONTHLY_REPORT,
    reports.spain_monthly_report_channel_rules: jobs_sql.SPAIN_MONTHLY_REPORT_CHANNEL_RULES,
    reports.scheduled_report_refresh: jobs_sql.SCHEDULED_REPORT_REFRESH,
    reports.report_backfill: jobs_sql.REPORT_BACKFILL,
    reports.report_restate_late_rows: jobs_sql.REPORT_RESTATE_LATE_ROWS,
    reports.report_added_country: jobs_sql.REPORT_ADDED_COUNTRY,
    incremental.report_incremental_refresh: jobs_sql.REPORT_WITH_MARKS,
    slices.run_slice_plan: plans_sql.RUN_SLICE_PLAN,
    enrichment.enriched_sales_lines: plans_sql.ENRICHED_SALES_LINES,
    kpis.group_kpi_rollup: plans_sql.GROUP_KPI_ROLLUP,
    retention.banner_retention_history: plans_sql.BANNER_RETENTION_HISTORY,
    retention.household_retention_status: plans_sql.HOUSEHOLD_RETENTION_STATUS,
    inventory.staging_cleanup_orphans: monitoring_sql.STAGING_CLEANUP_ORPHANS,
    inventory.staging_cleanup_by_run: monitoring_sql.STAGING_CLEANUP_BY_RUN,
    inventory.staging_table_count: monitoring_sql.STAGING_TABLE_COUNT,
    statements.costly_query_profiles: monitoring_sql.COSTLY_QUERY_PROFILES,
    statements.costly_query_summary: monitoring_sql.COSTLY_QUERY_SUMMARY,
    statements.query_top_stages: monitoring_sql.QUERY_TOP_STAGES,
    metrics.metric_summary_recent: monitoring_sql.METRIC_SUMMARY_RECENT,
    metrics.metric_summary_by_run: monitoring_sql.METRIC_SUMMARY_BY_RUN,
    restatements.slice_restatement_costs: monitoring_sql.SLICE_RESTATEMENT_COSTS,
    source_load_with_quarantine: warehouse_sql.SOURCE_LOAD_WITH_QUARANTINE,
    receipts.receipt_totals_table: warehouse_sql.RECEIPT_TOTALS_TABLE,
    headers.delete_header_rows: warehouse_sql.DELETE_HEADER_ROWS,
    headers.header_upsert: warehouse_sql.HEADER_UPSERT,
    erasure.inactive_household_erasure: warehouse_sql.ERASED_HEADERS,
    presence.household_month_merge: warehouse_sql.HOUSEHOLD_MONTH_MERGE,
    presence.presence_table_retention: warehouse_sql.PRESENCE_TABLE_RETENTION,
    revisions.kpi_revisions: quality_sql.KPI_REVISIONS,
    exclusions.exclusion_waterfall: quality_sql.EXCLUSION_WATERFALL,
    exclusions.spain_rule_comparison: quality_sql.SPAIN_RULE_COMPARISON,
    keys.source_key_audit: quality_sql.SOURCE_KEY_AUDIT,
    keys.receipt_reconciliation: quality_sql.RECEIPT_RECONCILIATION,
    keys.repeated_key_inflation: quality_sql.REPEATED_KEY_INFLATION,
    cards.card_flag_mismatch: quality_sql.CARD_FLAG_MISMATCH,
    cards.overused_cards: quality_sql.OVERUSED_CARDS,
    feeds.euro_rate_outliers: quality_sql.EURO_RATE_OUTLIERS,
    feeds.late_arrival_profile: quality_sql.LATE_ARRIVAL_PROFILE,
    feeds.site_feed_gaps: quality_sql.SITE_FEED_GAPS,
    feeds.daily_revenue_anomalies: quality_sql.DAILY_REVENUE_ANOMALIES,
    lifecycle.cohort_retention: households_sql.COHORT_RETENTION,
    lifecycle.household_lifecycle_monthly: households_sql.HOUSEHOLD_LIFECYCLE_MONTHLY,
    lifecycle.household_survival_curve: households_sql.HOUSEHOLD_SURVIVAL_CURVE,
    lifecycle.repurchase_intervals: households_sql.REPURCHASE_INTERVALS,
    lifecycle.rolling_year_kpis: households_sql.ROLLING_YEAR_KPIS,
    value.household_rfm_scores: households_sql.HOUSEHOLD_RFM_SCORES,
    value.household_spend_deciles: households_sql.HOUSEHOLD_SPEND_DECILES,
    value.retention_revenue_bridge: households_sql.RETENTION_REVENUE_BRIDGE,
    value.promo_reliance_retention: households_sql.PROMO_RELIANCE_RETENTION,
    channels.banner_migration: households_sql.BANNER_MIGRATION,
    channels.banner_overlap: households_sql.BANNER_OVERLAP,
    channels.household_home_store: households_sql.HOUSEHOLD_HOME_STORE,
    channels.ecommerce_adoption_spend: households_sql.ECOMMERCE_ADOPTION_SPEND,
    offers.offer_campaign_results: households_sql.OFFER_CAMPAIGN_RESULTS,
    trading.store_league_table: stores_sql.STORE_LEAGUE_TABLE,
    trading.banner_year_on_year: stores_sql.BANNER_YEAR_ON_YEAR,
    trading.like_for_like_growth: stores_sql.LIKE_FOR_LIKE_GROWTH,
    closures.store_closure_transfer: stores_sql.STORE_CLOSURE_TRANSFER,
    network.site_chain_rollup: stores_sql.SITE_CHAIN_ROLLUP,
    report.stream_report_refresh: streaming_sql.CURRENT_REPORT,
    report.stream_report_rollover: streaming_sql.ROLLED_OVER_REPORT,
    site_sales.stream_daily_site_sales: streaming_sql.DAILY_SITE_SALES,
    header_versions.stream_header_dedup: streaming_sql.HEADER_VERSIONS,
    matching.stream_receipt_matching: streaming_sql.RECEIPT_MATCHING,
    spells.stream_household_spells: streaming_sql.HOUSEHOLD_SPELLS,
    alerts.stream_costly_query_alerts: streaming_sql.COSTLY_QUERY_ALERTS,
}


@pytest.mark.parametrize("query", REFERENCE_QUERIES)
def test_result_matches_sql(spark, data_dir, query):
    result = query(spark, data_dir)
    assert_matches_sql(result, data_dir, REFERENCE_QUERIES[query])
    if schema_ddl := PUBLISHED_COLUMNS.get(query.__name__):
        assert (
            result.schema.simpleString()
            == StructType.fromDDL(schema_ddl).simpleString()
        )


def test_all_published_columns_belong_to_a_tested_query():
    assert set(PUBLISHED_COLUMNS) <= {query.__name__ for query in REFERENCE_QUERIES}


@pytest.mark.parametrize(
    "query",
    [
        enrichment.enriched_sales_lines,
        kpis.group_kpi_rollup,
        cards.card_flag_mismatch,
        value.household_rfm_scores,
    ],
)
def test_result_matches_sql_with_auto_broadcast_disabled(spark, tangled_dir, query):
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        assert_matches_sql(
            query(spark, tangled_dir), tangled_dir, REFERENCE_QUERIES[query]
        )
