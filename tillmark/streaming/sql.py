"""DuckDB reference queries for tests, giving each stream's expected output once all input is processed."""

from tillmark.monitoring.sql import FLAGGED_STATEMENTS
from tillmark.operators.sql import COMPLETE, LINES, RECEIPT_KEY_SQL, VISITS
from tillmark.plans.sql import report_sql

CURRENT_REPORT = report_sql("2025-01-01", "2025-03-01")

ROLLED_OVER_REPORT = f"""
(
    WITH receipt_lines AS (FROM receipt_lines WHERE loaded_at < TIMESTAMP '2025-02-02')
    FROM ({report_sql("2024-11-01", "2024-12-01")})
) UNION ALL ({CURRENT_REPORT})
"""

DAILY_SITE_SALES = f"""
SELECT date_key, country_key, site_key, count(*) AS line_count, sum(eur)::DOUBLE AS revenue,
    sum(if(card_flag = '1', eur, 0))::DOUBLE AS card_revenue,
    sum(if(promo_flag = '1', eur, 0))::DOUBLE AS promo_revenue,
    max(loaded_at) AS last_loaded_at
FROM {LINES} WHERE date_key IS NOT NULL AND country_key IS NOT NULL AND site_key IS NOT NULL GROUP BY ALL
"""

HEADER_VERSIONS = (
    f"SELECT DISTINCT * EXCLUDE (loaded_at) FROM receipt_headers WHERE {COMPLETE}"
)

RECEIPT_MATCHING = f"""
WITH judged AS (
    SELECT date_key, country_key, eur, coalesce(
        list_min([abs(epoch_us(moment) - epoch_us(loaded_at)) FOR moment IN header_times]) <= 168 * 3600000000,
        false) AS found
    FROM {LINES}
        LEFT JOIN (SELECT {RECEIPT_KEY_SQL}, list(DISTINCT loaded_at) AS header_times FROM receipt_headers GROUP BY ALL)
        USING ({RECEIPT_KEY_SQL})
    WHERE date_key IS NOT NULL AND country_key IS NOT NULL
)
SELECT date_key, country_key, count(*) FILTER (found) AS matched_lines, count(*) FILTER (NOT found) AS unmatched_lines,
    sum(if(found, eur, 0))::DOUBLE AS matched_revenue, sum(if(found, 0, eur))::DOUBLE AS unmatched_revenue
FROM judged GROUP BY ALL
"""

HOUSEHOLD_SPELLS = f"""
WITH gaps AS (
    SELECT *, date_key - lag(date_key) OVER (PARTITION BY country_key, household ORDER BY date_key) AS gap
    FROM (SELECT DISTINCT country_key, household, date_key FROM {VISITS})
)
SELECT country_key, household, min(date_key) AS spell_start, max(date_key) AS spell_end, count(*) AS visit_days
FROM (
    SELECT *, count(*) FILTER (gap > 90) OVER (PARTITION BY country_key, household ORDER BY date_key) AS spell FROM gaps
)
GROUP BY country_key, household, spell
"""

COSTLY_QUERY_ALERTS = f"""
SELECT window_start, count(*) AS statements, count(*) FILTER (is_slow OR is_large) AS costly_count,
    count(*) FILTER (is_slow) AS slow_count, count(*) FILTER (is_large) AS large_count, max(seconds) AS max_seconds
FROM (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, finished_at) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM {FLAGGED_STATEMENTS}
)
GROUP BY window_start HAVING costly_count >= 2
"""
