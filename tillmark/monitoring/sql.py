"""DuckDB reference queries for the monitoring outputs, used as expected results in tests."""

from tillmark.plans.sql import RUN_SLICE_PLAN

_NOW = "TIMESTAMP '2025-04-15 06:00:00'"
_AGE_HOURS = f"(epoch_us({_NOW}) - epoch_us(creation_time)) // 3600000000 AS age_hours"
_SUMMARY_AGGREGATES = """
    if(kind = 'counter', NULL, count(*)) AS value_count, sum(value) AS value_sum,
    if(kind = 'counter', NULL, avg(value)) AS value_mean,
    if(kind = 'counter', NULL, min(value)) AS value_min, if(kind = 'counter', NULL, max(value)) AS value_max
"""

FLAGGED_STATEMENTS = """(
    SELECT *, coalesce(bytes, 0) AS bytes_processed,
        seconds >= 420 AS is_slow, bytes_processed >= 21474836480 AS is_large
    FROM query_log
)"""

STAGING_CLEANUP_ORPHANS = f"""
SELECT table_id, creation_time, {_AGE_HOURS} FROM table_inventory
WHERE table_id LIKE 'temp_data_%' AND creation_time < {_NOW} - INTERVAL 1 HOUR
ORDER BY creation_time, table_id LIMIT 20
"""

STAGING_CLEANUP_BY_RUN = f"""
SELECT run_id, table_id, creation_time, {_AGE_HOURS}
FROM run_requests JOIN table_inventory ON table_id LIKE 'temp_data_%job_' || run_id || '%'
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY creation_time, table_id) <= 20
"""

STAGING_TABLE_COUNT = f"""
SELECT count(*) AS staging_tables,
    count(*) FILTER (creation_time < {_NOW} - INTERVAL 1 HOUR) AS orphaned_tables,
    count(*) FILTER (creation_time < {_NOW} - INTERVAL 24 HOUR) AS expired_tables
FROM table_inventory WHERE table_id LIKE 'temp_data_%'
"""

QUERY_TOP_STAGES = """
SELECT job_id, row_number() OVER (PARTITION BY job_id ORDER BY end_ms - start_ms DESC, stage_id)::INT AS stage_rank,
    stage_id, stage_name, end_ms - start_ms AS duration_ms
FROM stage_log WHERE start_ms <> 0 AND end_ms <> 0 QUALIFY stage_rank <= 3
"""

COSTLY_QUERY_PROFILES = f"""
SELECT job_id, finished_at, left(query_text, 2000) AS query_head, params, seconds, bytes_processed, bytes_billed,
    bytes_processed / 1073741824 AS gib_processed, is_slow, is_large, cache_hit, slot_ms,
    stage_id AS bottleneck_stage_id, stage_name AS bottleneck_stage_name, duration_ms AS bottleneck_ms
FROM {FLAGGED_STATEMENTS} LEFT JOIN (FROM ({QUERY_TOP_STAGES}) WHERE stage_rank = 1) USING (job_id)
WHERE is_slow OR is_large
"""

COSTLY_QUERY_SUMMARY = f"""
SELECT run_id, count(*) AS statements, count(*) FILTER (is_slow OR is_large) AS costly_count,
    count(*) FILTER (is_slow) AS slow_count, count(*) FILTER (is_large) AS large_count,
    count(*) FILTER (is_slow AND is_large) AS both_count
FROM {FLAGGED_STATEMENTS} GROUP BY run_id
"""

METRIC_SUMMARY_RECENT = f"""
WITH own_kind AS (
    FROM metric_log WHERE value IS NOT NULL QUALIFY kind = first(kind) OVER (PARTITION BY name ORDER BY seq)
)
SELECT name, kind, {_SUMMARY_AGGREGATES}
FROM (FROM own_kind QUALIFY kind = 'counter' OR row_number() OVER (PARTITION BY name ORDER BY seq DESC) <= 100)
GROUP BY name, kind
"""

METRIC_SUMMARY_BY_RUN = f"""
SELECT run_id, name, kind, {_SUMMARY_AGGREGATES} FROM metric_log WHERE value IS NOT NULL GROUP BY run_id, name, kind
"""

SLICE_RESTATEMENT_COSTS = f"""
WITH slices AS (SELECT *, 1 / count(*) OVER (PARTITION BY run_id) AS share FROM ({RUN_SLICE_PLAN}) WHERE error IS NULL)
SELECT report_month, country_key, count(DISTINCT run_id) AS runs, max(requested_at) AS last_requested_at,
    coalesce(sum(share * query_log.seconds), 0) AS seconds, coalesce(sum(share * bytes), 0) / 2 ** 30 AS gib_processed
FROM slices JOIN run_requests USING (run_id) LEFT JOIN query_log USING (run_id) GROUP BY ALL
"""
