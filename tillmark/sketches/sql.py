"""DuckDB reference queries that compute the exact values the tests use to verify the estimates."""

from tillmark.operators.sql import COMPLETE, LINES, RECEIPT_KEY_SQL, VISITS

EXACT_ROLLING_HOUSEHOLDS = f"""
SELECT country_key, site_key, end_month, count(DISTINCT household) FILTER (sale_month = end_month) AS month_households,
    count(DISTINCT household) AS year_households
FROM {VISITS} JOIN (SELECT DISTINCT country_key, site_key, sale_month AS end_month FROM {VISITS})
    USING (country_key, site_key)
WHERE sale_month BETWEEN end_month - INTERVAL 11 MONTH AND end_month GROUP BY ALL
"""

EXACT_HOUSEHOLD_RETENTION = f"""
SELECT country_key, report_month, count(*) FILTER (newest < 12 AND oldest >= 12) AS retained,
    count(*) FILTER (oldest < 12) AS gained, count(*) FILTER (newest >= 12) AS lost
FROM (
    SELECT country_key, report_month, household, min(date_diff('month', sale_month, report_month)) AS newest,
        max(date_diff('month', sale_month, report_month)) AS oldest
    FROM {VISITS} JOIN (SELECT DISTINCT country_key, sale_month AS report_month FROM {VISITS}) USING (country_key)
    WHERE date_diff('month', sale_month, report_month) BETWEEN 0 AND 23 GROUP BY ALL
)
GROUP BY ALL
"""

SORTED_BASKETS = f"""
SELECT country_key, sale_month, carded, list(basket ORDER BY basket) AS baskets
FROM (
    SELECT {RECEIPT_KEY_SQL}, sale_month, count(*) FILTER (card_flag = '1') > 0 AS carded, sum(eur) AS basket
    FROM {LINES} WHERE {COMPLETE} GROUP BY ALL
)
GROUP BY ALL
"""

EXACT_HEAVY_KEYS = """
SELECT key_name, key_value, count(*) AS estimated_rows, sum(count(*)) OVER (PARTITION BY key_name)::BIGINT AS total_rows
FROM (UNPIVOT receipt_headers ON card_key, cust_id, site_key INTO NAME key_name VALUE key_value)
GROUP BY key_name, key_value QUALIFY estimated_rows * 200 >= total_rows
"""
