"""DuckDB reference queries used by the tests to validate the store analyses."""

from tillmark.operators.sql import (
    BANNER,
    COMPLETE,
    LINES,
    RECEIPT_KEY_SQL,
    SITE_STORES,
    STORE_VISITS,
)

STORE_LINES = f"(FROM {LINES} JOIN {SITE_STORES} USING (country_key, site_key) WHERE date_key IS NOT NULL)"

STORE_LEAGUE_TABLE = f"""
SELECT sale_month, country_key, banner, row_number() OVER (league ORDER BY amount DESC, store_key)::INT AS store_rank,
    store_key, amount::DOUBLE AS revenue, transactions, revenue / nullif(transactions, 0) AS average_basket,
    carded::DOUBLE / nullif(revenue, 0) AS card_share,
    revenue / nullif(sum(amount) OVER league, 0)::DOUBLE AS banner_share
FROM (
    SELECT sale_month, country_key, chain_type_desc AS banner, store_key, sum(eur) AS amount,
        sum(if(card_flag = '1', eur, 0)) AS carded, count(DISTINCT ({RECEIPT_KEY_SQL})) FILTER ({COMPLETE}) AS transactions
    FROM {STORE_LINES} WHERE chain_type_desc IS NOT NULL GROUP BY ALL
)
WINDOW league AS (PARTITION BY sale_month, country_key, banner)
QUALIFY store_rank <= 3
"""

BANNER_YEAR_ON_YEAR = f"""
WITH months AS (
    SELECT country_key, {BANNER} AS banner, sale_month, sum(eur) AS amount
    FROM {STORE_LINES} LEFT JOIN receipt_headers USING ({RECEIPT_KEY_SQL}) GROUP BY ALL
)
SELECT country_key, banner, own.sale_month, own.amount::DOUBLE AS revenue,
    (sum(other.amount) FILTER (other.sale_month = own.sale_month - INTERVAL 1 YEAR))::DOUBLE AS prior_revenue,
    (revenue - prior_revenue) / nullif(prior_revenue, 0) AS growth,
    (sum(other.amount) FILTER (year(other.sale_month) = year(own.sale_month)))::DOUBLE AS ytd_revenue,
    (sum(other.amount) FILTER (year(other.sale_month) = year(own.sale_month) - 1))::DOUBLE AS prior_ytd_revenue
FROM months own JOIN months other USING (country_key, banner)
WHERE month(other.sale_month) <= month(own.sale_month)
GROUP BY country_key, banner, own.sale_month, own.amount
"""

LIKE_FOR_LIKE_GROWTH = f"""
WITH months AS (SELECT country_key, store_key, sale_month, sum(eur) AS amount FROM {STORE_LINES} GROUP BY ALL),
compared AS (
    SELECT country_key, store_key, own.sale_month, own.amount, count(*) = 13 AS comparable,
        arg_min(other.amount, other.sale_month) AS year_ago
    FROM months own JOIN months other USING (country_key, store_key)
    WHERE other.sale_month BETWEEN own.sale_month - INTERVAL 12 MONTH AND own.sale_month GROUP BY ALL
)
SELECT country_key, sale_month, count(*) AS trading_stores, count(*) FILTER (comparable) AS comparable_stores,
    (sum(amount) FILTER (comparable))::DOUBLE AS revenue, (sum(year_ago) FILTER (comparable))::DOUBLE AS prior_revenue,
    (revenue - prior_revenue) / nullif(prior_revenue, 0) AS growth
FROM compared GROUP BY country_key, sale_month HAVING comparable_stores > 0
"""

STORE_CLOSURE_TRANSFER = f"""
WITH seen AS (SELECT DISTINCT country_key, household, store_key, date_key FROM {STORE_VISITS}),
base AS (
    SELECT *, count(*) OVER (PARTITION BY country_key, closed_store) AS base_households
    FROM (
        SELECT DISTINCT country_key, household, store_key AS closed_store, last_date
        FROM (SELECT *, max(date_key) OVER (PARTITION BY country_key, store_key) AS last_date FROM seen)
        WHERE last_date < DATE '2025-01-01' AND date_key >= last_date - 89
    )
)
SELECT base.country_key, closed_store, store_key AS next_store, last_date,
    count(DISTINCT base.household) AS households, base_households
FROM base LEFT JOIN seen ON seen.country_key = base.country_key AND seen.household = base.household
    AND date_key BETWEEN last_date + 1 AND last_date + 90
GROUP BY ALL
"""

SITE_CHAIN_ROLLUP = f"""
WITH RECURSIVE steps AS (
    SELECT *, EXISTS (FROM stores WHERE stores.country_key = parents.country_key AND store_key = parent) AS at_store
    FROM (SELECT country_key, site_key, min(main_site_key) AS parent FROM sites GROUP BY ALL) parents
),
walks AS (
    SELECT *, [site_key] AS passed FROM steps
    UNION ALL
    SELECT walks.country_key, walks.site_key, steps.parent, steps.at_store, list_append(passed, steps.site_key)
    FROM walks JOIN steps ON steps.country_key = walks.country_key AND steps.site_key = walks.parent
    WHERE NOT walks.at_store AND NOT list_contains(passed, steps.site_key)
)
SELECT country_key, site_key, parent AS store_key, len(passed)::INT AS hops, count(*) AS line_count,
    sum(eur)::DOUBLE AS revenue
FROM {LINES} LEFT JOIN (FROM walks WHERE at_store) USING (country_key, site_key)
WHERE country_key IS NOT NULL AND site_key IS NOT NULL GROUP BY ALL
"""
