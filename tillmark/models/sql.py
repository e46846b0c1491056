"""DuckDB reference queries for model inputs and ground truth, used as expected results in tests."""

from tillmark.operators.sql import CURRENT_WINDOW, PREVIOUS_WINDOW, PURCHASES
from tillmark.stores.sql import STORE_LINES

HOUSEHOLD_OUTCOMES = f"""
SELECT country_key, household, DATE '2024-04-01' - max(date_key) FILTER ({PREVIOUS_WINDOW}) AS recency_days,
    count(DISTINCT date_key) FILTER ({PREVIOUS_WINDOW}) AS visit_days,
    sum(if({PREVIOUS_WINDOW}, eur, 0))::DOUBLE AS past_revenue,
    sum(if({CURRENT_WINDOW}, eur, 0))::DOUBLE AS next_revenue, NOT bool_or({CURRENT_WINDOW}) AS lost
FROM {PURCHASES} GROUP BY ALL HAVING visit_days > 0
"""

SHOPPING_HABITS = f"""
SELECT country_key, household, count(DISTINCT date_key) AS visit_days,
    greatest(sum(eur), 0)::DOUBLE / visit_days AS daily_spend,
    count(*) FILTER (promo_flag = '1') / count(*) AS promo_share,
    count(*) FILTER (activity_type = 'ECM') / count(*) AS online_share
FROM {PURCHASES} WHERE {CURRENT_WINDOW} GROUP BY country_key, household
"""

BANNER_MONTHS = f"""
SELECT country_key, chain_type_desc AS banner, sale_month, sum(eur)::DOUBLE AS revenue
FROM {STORE_LINES} WHERE chain_type_desc IS NOT NULL GROUP BY ALL
"""
