"""DuckDB reference queries for the expected table contents after each load, used by the tests."""

from tillmark.operators.sql import COMPLETE, LINES, RECEIPT_KEY_SQL, VISITS

SOURCE_LOAD_WITH_QUARANTINE = f"""
SELECT source, outcome, date_trunc('month', date_key)::DATE AS sale_month, country_key, count(*) AS row_count
FROM (
    SELECT 'receipt_lines' AS source, date_key, country_key, CASE
        WHEN NOT ({COMPLETE}) THEN 'null_key'
        WHEN sal_amt_wtax IS NULL OR euro_rate IS NULL THEN 'null_amount'
        ELSE 'loaded'
    END AS outcome
    FROM receipt_lines
    UNION ALL
    SELECT 'receipt_headers', date_key, country_key, if({COMPLETE}, 'loaded', 'null_key') FROM receipt_headers
)
GROUP BY ALL
"""

RECEIPT_TOTALS_TABLE = f"""
SELECT {RECEIPT_KEY_SQL}, count(*) AS line_count, sum(eur)::DOUBLE AS revenue,
    sum(coalesce(sal_unit_qty, 0))::DOUBLE AS quantity, count(*) FILTER (card_flag = '1') > 0 AS any_card
FROM {LINES} WHERE {COMPLETE} GROUP BY ALL
"""

DELETE_HEADER_ROWS = """
FROM receipt_headers
WHERE (date_key < DATE '2021-01-01' OR (year(date_key) = 2024 AND lower(business_brand) = 'supeco')) IS NOT TRUE
"""

HEADER_UPSERT = f"""
FROM receipt_headers WHERE {COMPLETE}
QUALIFY 1 = row_number() OVER (
    PARTITION BY {RECEIPT_KEY_SQL}
    ORDER BY loaded_at DESC, activity_type DESC NULLS LAST, card_key DESC NULLS LAST, cust_id DESC NULLS LAST,
        business_brand DESC NULLS LAST, delivery_channel DESC NULLS LAST, business_service DESC NULLS LAST
)
"""

HOUSEHOLD_MONTH_MERGE = f"""
SELECT country_key, household, sale_month, count(DISTINCT date_key) AS visit_days,
    min(date_key) AS first_date, max(date_key) AS last_date
FROM {VISITS} GROUP BY ALL
"""

PRESENCE_TABLE_RETENTION = f"""
WITH months AS (SELECT unnest(range(DATE '2024-04-01', DATE '2025-04-01', INTERVAL 1 MONTH))::DATE AS report_month),
aged AS (
    SELECT *, date_diff('month', sale_month, report_month) AS months_ago
    FROM {VISITS} JOIN months ON sale_month <= report_month
)
SELECT report_month, country_key, count(*) FILTER (newest = 0) AS households,
    count(*) FILTER (newest < 12 AND oldest >= 12) AS retained,
    count(*) FILTER (oldest < 12) AS gained, count(*) FILTER (newest >= 12) AS lost
FROM (
    SELECT report_month, country_key, household, min(months_ago) AS newest, max(months_ago) AS oldest
    FROM aged WHERE months_ago < 24 GROUP BY ALL
)
GROUP BY ALL
"""

PROTECTED_CARDS = """
WITH active AS (SELECT card_key FROM receipt_headers WHERE date_key >= DATE '2023-02-01' AND card_key <> '-1')
SELECT '-1' AS card_key UNION FROM active UNION SELECT card_key FROM cards
WHERE account_key IN (SELECT account_key FROM cards WHERE card_key IN (FROM active))
"""

ERASED_HEADERS = f"""
SELECT * REPLACE (
    if(card_key IN ({PROTECTED_CARDS}), card_key, NULL) AS card_key,
    if(cust_id IN (SELECT cust_id FROM receipt_headers WHERE date_key >= DATE '2023-02-01'), cust_id, NULL) AS cust_id
) FROM receipt_headers
"""

LINE_PARTITIONS = f"""
SELECT sale_month, country_key, count(DISTINCT date_trunc('quarter', loaded_at)) AS batches, count(*) AS line_count,
    sum(eur)::DOUBLE AS revenue
FROM {LINES} GROUP BY ALL
"""
