"""DuckDB reference queries that the tests use to verify the data quality checks."""

from tillmark.operators.sql import (
    COMPLETE,
    IDENTIFIED_HEADERS,
    LINES,
    RECEIPT_KEY_SQL,
    SITE_STORES,
)
from tillmark.plans.sql import sales_sql


def _key_audit_sql(table: str, key_columns: str, value_columns: str) -> str:
    key_not_null = " AND ".join(
        f"{column} IS NOT NULL" for column in key_columns.split(", ")
    )
    return f"""
    SELECT '{table}' AS source, (SELECT count(*) FROM {table}) AS row_count,
        (SELECT count(*) FROM {table} WHERE NOT ({key_not_null})) AS null_key_rows,
        count(*) AS distinct_keys, count(*) FILTER (copies > 1) AS repeated_keys,
        count(*) FILTER (versions > 1) AS conflicting_keys, coalesce(max(copies), 0) AS max_rows_per_key
    FROM (
        SELECT count(*) AS copies, count(DISTINCT [{value_columns}]) AS versions FROM {table} WHERE {key_not_null} GROUP BY {key_columns}
    )
    """


_HEADER_DETAIL_COLUMNS = "activity_type, card_key, cust_id, business_brand, delivery_channel, business_service"

SOURCE_KEY_AUDIT = f"""
{_key_audit_sql("receipt_headers", RECEIPT_KEY_SQL, _HEADER_DETAIL_COLUMNS)}
UNION ALL {_key_audit_sql("cards", "card_key", "account_key")}
UNION ALL {_key_audit_sql("sites", "country_key, site_key", "main_site_key")}
UNION ALL {_key_audit_sql("stores", "country_key, store_key", "chain_type_key, chain_type_desc")}
"""

RECEIPT_RECONCILIATION = f"""
WITH sides AS (
    SELECT {RECEIPT_KEY_SQL}, count(eur) AS line_count, count(*) - count(eur) AS header_count,
        coalesce(sum(eur), 0)::DOUBLE AS revenue
    FROM (SELECT {RECEIPT_KEY_SQL}, eur FROM {LINES} UNION ALL SELECT {RECEIPT_KEY_SQL}, NULL FROM receipt_headers)
    WHERE {COMPLETE} GROUP BY ALL
)
SELECT {RECEIPT_KEY_SQL},
    CASE WHEN header_count = 0 THEN 'no_header' WHEN line_count = 0 THEN 'no_lines'
        ELSE 'repeated_header' END AS problem,
    line_count, header_count, revenue
FROM sides WHERE header_count <> 1 OR line_count = 0
"""

REPEATED_KEY_INFLATION = f"""
WITH weights AS (
    SELECT line_id, country_key, sale_month, eur, count(*) AS weight
    FROM (SELECT *, row_number() OVER () AS line_id FROM {LINES} WHERE date_key IS NOT NULL)
        LEFT JOIN receipt_headers USING ({RECEIPT_KEY_SQL})
        JOIN {SITE_STORES} USING (country_key, site_key)
        LEFT JOIN cards ON cards.card_key = if(country_key = 'ESP', NULL, receipt_headers.card_key)
    GROUP BY ALL
)
SELECT country_key, sale_month, count(*) AS line_count, count(*) FILTER (weight > 1) AS multiplied_lines,
    sum(weight)::BIGINT AS joined_rows, sum(eur)::DOUBLE AS revenue, sum(eur * (weight - 1))::DOUBLE AS excess_revenue
FROM weights GROUP BY ALL
"""

EXCLUSION_WATERFALL = f"""
SELECT country_key, sale_month, CASE
        WHEN has_site IS NULL THEN 'no_site'
        WHEN has_store IS NULL THEN 'no_store'
        WHEN coalesce(chain_type_key, 'CAC') = 'CAC' THEN 'chain_key'
        WHEN country_key = 'ITA' THEN if(chain_type_desc NOT IN ('SUPECO', 'Galerie', 'AUTRES'), 'kept', 'chain_name')
        WHEN receipt_headers.loaded_at IS NULL THEN 'no_header'
        WHEN coalesce(lower(business_brand), 'supeco') = 'supeco' THEN 'brand'
        WHEN business_brand = 'alcampo' AND coalesce(activity_type, 'ECM') = 'ECM' THEN 'ecommerce'
        ELSE 'kept'
    END AS reason,
    count(*) AS line_count, sum(eur)::DOUBLE AS revenue
FROM {LINES}
    LEFT JOIN receipt_headers USING ({RECEIPT_KEY_SQL})
    LEFT JOIN (SELECT *, main_site_key AS store_key, true AS has_site FROM sites) USING (country_key, site_key)
    LEFT JOIN (SELECT *, true AS has_store FROM stores) USING (country_key, store_key)
WHERE country_key IN ('ITA', 'ESP') AND date_key IS NOT NULL
GROUP BY ALL
"""

SPAIN_RULE_COMPARISON = f"""
WITH judged AS (
    SELECT *, NOT (activity_type = 'ECM' AND business_brand = 'alcampo') AS by_brand,
        NOT (activity_type = 'ECM'
            AND (delivery_channel = 'PICKUP_STORE' OR business_service = 'Home Delivery Non Food')) AS by_channel
    FROM {LINES} JOIN receipt_headers USING ({RECEIPT_KEY_SQL}) JOIN {SITE_STORES} USING (country_key, site_key)
    WHERE country_key = 'ESP' AND chain_type_key <> 'CAC' AND lower(business_brand) <> 'supeco'
)
SELECT sale_month, if(by_brand, if(by_channel, 'both', 'brand'), if(by_channel, 'channel', 'neither')) AS kept_by,
    sum(eur)::DOUBLE AS revenue, count(DISTINCT ({RECEIPT_KEY_SQL})) AS transactions, count(DISTINCT cust_id) AS households
FROM judged GROUP BY ALL
"""

CARD_FLAG_MISMATCH = f"""
WITH receipts AS (
    SELECT {RECEIPT_KEY_SQL}, count(*) FILTER (card_flag = '1') > 0 AS flagged, count(household) > 0 AS identified
    FROM receipt_lines SEMI JOIN receipt_headers USING ({RECEIPT_KEY_SQL}) LEFT JOIN {IDENTIFIED_HEADERS} USING ({RECEIPT_KEY_SQL})
    GROUP BY ALL
)
SELECT country_key, site_key, count(*) AS receipts,
    count(*) FILTER (flagged AND NOT identified) AS flagged_only,
    count(*) FILTER (identified AND NOT flagged) AS identified_only,
    avg((flagged <> identified)::INT) AS mismatch_rate
FROM receipts GROUP BY ALL
"""

OVERUSED_CARDS = f"""
WITH shown AS (
    SELECT *, count(*) OVER (PARTITION BY card_key, date_key) AS that_day
    FROM (SELECT DISTINCT card_key, {RECEIPT_KEY_SQL} FROM receipt_headers WHERE {COMPLETE} AND card_key <> '-1')
)
SELECT card_key, date_trunc('month', date_key)::DATE AS sale_month, count(*) AS receipts,
    count(DISTINCT (country_key, site_key)) AS site_count, max(that_day) AS max_daily_receipts
FROM shown GROUP BY ALL HAVING site_count >= 5 OR max_daily_receipts >= 5
"""

EURO_RATE_OUTLIERS = f"""
WITH rated AS (
    FROM {LINES}
    WHERE country_key IS NOT NULL AND site_key IS NOT NULL AND date_key IS NOT NULL AND euro_rate IS NOT NULL
),
usual AS (
    SELECT country_key, site_key, sale_month, list_sort(list(euro_rate))[(count(*) + 1) // 2] AS usual_rate
    FROM rated GROUP BY ALL
)
SELECT country_key, site_key, sale_month, euro_rate, usual_rate, count(*) AS line_count,
    sum(coalesce(sal_amt_wtax, 0)::DECIMAL(24, 2) * (euro_rate - usual_rate))::DOUBLE AS revenue_error
FROM rated JOIN usual USING (country_key, site_key, sale_month)
WHERE abs(euro_rate - usual_rate) * 10 > abs(usual_rate)
GROUP BY ALL
"""

LATE_ARRIVAL_PROFILE = f"""
SELECT country_key, sale_month, count(*) AS line_count, count(*) FILTER (delay > 1) AS late_lines,
    list_sort(list(delay))[(count(*) * 99 + 99) // 100] AS p99_delay, max(delay) AS max_delay,
    count(*) FILTER (missed) AS missed_lines, sum(if(missed, eur, 0))::DOUBLE AS missed_revenue
FROM (
    SELECT *, (loaded_at::DATE - date_key)::INT AS delay, loaded_at >= sale_month + INTERVAL 4 MONTH AS missed
    FROM {LINES} WHERE country_key IS NOT NULL AND date_key IS NOT NULL
)
GROUP BY ALL
"""

SITE_FEED_GAPS = """
WITH days AS (SELECT DISTINCT country_key, site_key, date_key FROM receipt_lines WHERE date_key IS NOT NULL)
SELECT day.country_key, day.site_key, day.date_key + 1 AS gap_start, later.date_key - 1 AS gap_end,
    (later.date_key - day.date_key - 1)::INT AS missing_days
FROM days day ASOF JOIN days later
    ON later.country_key = day.country_key AND later.site_key = day.site_key AND day.date_key < later.date_key
WHERE missing_days >= 3
"""

DAILY_REVENUE_ANOMALIES = f"""
WITH days AS (SELECT country_key, site_key, date_key, sum(eur) AS amount FROM {LINES} GROUP BY ALL),
compared AS (
    SELECT day.country_key, day.site_key, day.date_key, day.amount, count(*)::INT AS history_days,
        list_sort(list(earlier.amount))[(count(*) + 1) // 2] AS usual
    FROM (SELECT *, date_key - unnest([7, 14, 21, 28, 35, 42, 49, 56]) AS looked_at FROM days) day
        JOIN days earlier
        ON earlier.country_key = day.country_key AND earlier.site_key = day.site_key AND earlier.date_key = looked_at
    GROUP BY ALL
)
SELECT country_key, site_key, date_key, amount::DOUBLE AS revenue, usual::DOUBLE AS baseline, history_days,
    if(amount > usual, 'high', 'low') AS direction
FROM compared WHERE history_days >= 4 AND usual > 0 AND (amount > 3 * usual OR 3 * amount < usual)
"""

_MONTHLY_KPI_AGGREGATES = f"""
    sum(eur)::DOUBLE AS revenue, (sum(eur) FILTER (is_cardholder))::DOUBLE AS cardholder_revenue,
    (sum(eur) FILTER (is_promo))::DOUBLE AS promo_revenue,
    count(DISTINCT ({RECEIPT_KEY_SQL})) FILTER (has_header) AS transactions,
    count(DISTINCT ({RECEIPT_KEY_SQL})) FILTER (has_header AND is_cardholder) AS cardholder_transactions,
    count(DISTINCT household) AS households
"""

KPI_REVISIONS = f"""
WITH sales AS (
    SELECT *, false AS is_now FROM ({sales_sql(loaded_before="2025-02-02")})
    UNION ALL SELECT *, true FROM ({sales_sql()})
),
figures AS (
    SELECT is_now, sale_month, country_key, grouping(banner) = 1 AS is_total, banner, {_MONTHLY_KPI_AGGREGATES}
    FROM sales WHERE sale_month BETWEEN DATE '2024-11-01' AND DATE '2025-01-01'
    GROUP BY is_now, sale_month, country_key, ROLLUP (banner)
)
SELECT sale_month, country_key, is_total, banner, name AS figure,
    sum(if(is_now, 0, value)) AS value_then, sum(if(is_now, value, 0)) AS value_now,
    (value_now - value_then) / nullif(abs(value_then), 0) AS relative_change
FROM (UNPIVOT figures ON COLUMNS(* EXCLUDE (is_now, sale_month, country_key, is_total, banner)))
GROUP BY sale_month, country_key, is_total, banner, name HAVING value_then <> value_now
"""
