"""DuckDB reference queries for the household analyses, used by the tests to compute expected results."""

from tillmark.operators.sql import (
    CURRENT_WINDOW,
    PREVIOUS_WINDOW,
    PURCHASES,
    RECEIPT_KEY_SQL,
    STORE_VISITS,
    VISITS,
)

_SPEND_BY_WINDOW = f"""(
    SELECT country_key, household, sum(eur) FILTER ({PREVIOUS_WINDOW}) AS earlier,
        coalesce(sum(eur) FILTER ({PREVIOUS_WINDOW} AND promo_flag = '1'), 0) AS earlier_promo,
        sum(eur) FILTER ({CURRENT_WINDOW}) AS later
    FROM {PURCHASES} WHERE {PREVIOUS_WINDOW} OR {CURRENT_WINDOW} GROUP BY ALL
)"""

COHORT_RETENTION = f"""
WITH cohorts AS (SELECT country_key, household, min(sale_month) AS cohort_month FROM {PURCHASES} GROUP BY ALL),
sizes AS (SELECT country_key, cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY ALL),
cells AS (
    SELECT country_key, cohort_month, date_diff('month', cohort_month, sale_month)::INT AS months_since,
        count(DISTINCT household) AS households, sum(eur) AS amount
    FROM {PURCHASES} JOIN cohorts USING (country_key, household) GROUP BY ALL
)
SELECT country_key, cohort_month, months_since, households, cohort_size, households / cohort_size AS active_share,
    amount::DOUBLE AS revenue,
    sum(amount) OVER (PARTITION BY country_key, cohort_month ORDER BY months_since)::DOUBLE / cohort_size
        AS cumulative_value
FROM cells JOIN sizes USING (country_key, cohort_month)
"""

HOUSEHOLD_LIFECYCLE_MONTHLY = f"""
SELECT country_key, sale_month, count(*) AS active_households, count(*) FILTER (away IS NULL) AS new_households,
    count(*) FILTER (away = 1) AS continuing_households,
    count(*) FILTER (away BETWEEN 2 AND 12) AS returning_households,
    count(*) FILTER (away > 12) AS won_back_households
FROM (
    SELECT *, lag(sale_month) OVER (PARTITION BY country_key, household ORDER BY sale_month) AS earlier_month,
        date_diff('month', earlier_month, sale_month) AS away
    FROM (SELECT DISTINCT country_key, household, sale_month FROM {VISITS})
)
GROUP BY ALL
"""

HOUSEHOLD_SURVIVAL_CURVE = f"""
WITH tenures AS (
    SELECT country_key, household, date_diff('month', min(sale_month), max(sale_month))::INT AS tenure,
        max(date_key) < DATE '2024-04-01' AS has_left
    FROM {VISITS} WHERE date_key <= DATE '2025-03-31' GROUP BY ALL
),
steps AS (
    SELECT country_key, tenure_months, count(*) AS at_risk,
        count(*) FILTER (tenure = tenure_months AND has_left) AS lost,
        count(*) FILTER (tenure = tenure_months AND NOT has_left) AS censored
    FROM (SELECT DISTINCT country_key, tenure AS tenure_months FROM tenures) JOIN tenures USING (country_key)
    WHERE tenure >= tenure_months GROUP BY ALL
)
SELECT *, product(1 - lost / at_risk) OVER (PARTITION BY country_key ORDER BY tenure_months) AS survival FROM steps
"""

REPURCHASE_INTERVALS = f"""
SELECT country_key, sale_month, count(*) AS intervals, avg(gap) AS mean_days,
    list_sort(list(gap))[(count(*) + 1) // 2] AS median_days,
    list_sort(list(gap))[(count(*) * 9 + 9) // 10] AS p90_days,
    count(*) FILTER (gap > 365) AS over_year
FROM (
    SELECT *, (date_key - lag(date_key) OVER (PARTITION BY country_key, household ORDER BY date_key))::INT AS gap
    FROM (SELECT DISTINCT country_key, household, sale_month, date_key FROM {VISITS})
)
WHERE gap IS NOT NULL GROUP BY ALL
"""

ROLLING_YEAR_KPIS = f"""
SELECT country_key, end_month, count(DISTINCT household) AS households, count(DISTINCT ({RECEIPT_KEY_SQL})) AS transactions,
    sum(eur)::DOUBLE AS revenue, transactions / households AS frequency, revenue / transactions AS average_basket
FROM {PURCHASES} JOIN (SELECT DISTINCT country_key, sale_month AS end_month FROM {PURCHASES}) USING (country_key)
WHERE sale_month BETWEEN end_month - INTERVAL 11 MONTH AND end_month
GROUP BY country_key, end_month
"""

HOUSEHOLD_RFM_SCORES = f"""
SELECT country_key, household, recency_days, receipts, amount::DOUBLE AS revenue,
    (1 + 5 * (rank() OVER (country ORDER BY recency_days DESC) - 1) // count(*) OVER country)::INT AS recency_score,
    (1 + 5 * (rank() OVER (country ORDER BY receipts) - 1) // count(*) OVER country)::INT AS frequency_score,
    (1 + 5 * (rank() OVER (country ORDER BY amount) - 1) // count(*) OVER country)::INT AS spend_score
FROM (
    SELECT country_key, household, (DATE '2025-04-01' - max(date_key))::INT AS recency_days,
        count(DISTINCT ({RECEIPT_KEY_SQL})) AS receipts, sum(eur) AS amount
    FROM {PURCHASES} WHERE {CURRENT_WINDOW} GROUP BY ALL
)
WINDOW country AS (PARTITION BY country_key)
"""

HOUSEHOLD_SPEND_DECILES = f"""
WITH placed AS (
    SELECT *, (1 + 10 * (row_number() OVER (one_year ORDER BY spend DESC) - 1) // count(*) OVER one_year)::INT AS decile
    FROM (
        SELECT country_key, year(date_key)::INT AS sale_year, household, sum(eur) AS spend
        FROM {PURCHASES} GROUP BY ALL
    )
    WINDOW one_year AS (PARTITION BY country_key, sale_year)
)
SELECT country_key, sale_year, decile, count(*) AS households, sum(spend)::DOUBLE AS revenue,
    min(spend)::DOUBLE AS min_spend,
    sum(sum(spend)) OVER (one_year ORDER BY decile)::DOUBLE / nullif(sum(sum(spend)) OVER one_year, 0)::DOUBLE
        AS cumulative_share
FROM placed GROUP BY country_key, sale_year, decile
WINDOW one_year AS (PARTITION BY country_key, sale_year)
"""

RETENTION_REVENUE_BRIDGE = f"""
SELECT country_key,
    CASE WHEN later > earlier THEN 'grew' WHEN later < earlier THEN 'shrank' WHEN later = earlier THEN 'flat'
        WHEN later IS NULL THEN 'lost' ELSE 'gained' END AS movement,
    count(*) AS households, coalesce(sum(earlier), 0)::DOUBLE AS previous_revenue,
    coalesce(sum(later), 0)::DOUBLE AS current_revenue, current_revenue - previous_revenue AS revenue_change
FROM {_SPEND_BY_WINDOW} GROUP BY country_key, movement
"""

PROMO_RELIANCE_RETENTION = f"""
SELECT country_key,
    CASE WHEN 10 * earlier_promo >= 4 * earlier THEN 'high' WHEN 10 * earlier_promo >= earlier THEN 'medium'
        ELSE 'low' END AS promo_band,
    count(*) AS households, count(later) AS retained, retained / households AS retention_rate,
    sum(earlier)::DOUBLE AS previous_revenue, coalesce(sum(later), 0)::DOUBLE AS current_revenue
FROM {_SPEND_BY_WINDOW} WHERE earlier > 0 GROUP BY country_key, promo_band
"""

BANNER_MIGRATION = f"""
WITH main AS (
    SELECT country_key, household, {CURRENT_WINDOW} AS is_later, banner
    FROM {STORE_VISITS} WHERE banner IS NOT NULL AND ({PREVIOUS_WINDOW} OR {CURRENT_WINDOW})
    GROUP BY country_key, household, is_later, banner
    QUALIFY 1 = row_number() OVER (
        PARTITION BY country_key, household, is_later ORDER BY count(DISTINCT date_key) DESC, banner)
)
SELECT country_key, earlier.banner AS from_banner, later.banner AS to_banner, count(*) AS households,
    count(*) / sum(count(*)) OVER (PARTITION BY country_key, from_banner) AS share
FROM (FROM main WHERE NOT is_later) earlier FULL JOIN (FROM main WHERE is_later) later USING (country_key, household)
GROUP BY country_key, from_banner, to_banner
"""

BANNER_OVERLAP = f"""
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY country_key, sale_year, banner) AS size
    FROM (SELECT DISTINCT country_key, year(date_key)::INT AS sale_year, banner, household FROM {STORE_VISITS})
)
SELECT country_key, sale_year, a.banner AS banner_a, b.banner AS banner_b, a.size AS households_a,
    b.size AS households_b, count(*) AS shared_households, count(*) / (a.size + b.size - count(*)) AS jaccard
FROM members a JOIN members b USING (country_key, sale_year, household)
WHERE a.banner < b.banner GROUP BY country_key, sale_year, a.banner, b.banner, a.size, b.size
"""

HOUSEHOLD_HOME_STORE = f"""
SELECT country_key, household, store_key, home_days, count(*) OVER own AS store_count,
    home_days / sum(home_days) OVER own AS home_share
FROM (
    SELECT country_key, household, store_key, count(DISTINCT date_key) AS home_days, max(date_key) AS last_date
    FROM {STORE_VISITS} WHERE {CURRENT_WINDOW} GROUP BY ALL
)
WINDOW own AS (PARTITION BY country_key, household)
QUALIFY row_number() OVER (own ORDER BY home_days DESC, last_date DESC, store_key) = 1
"""

ECOMMERCE_ADOPTION_SPEND = f"""
WITH bought AS (SELECT *, coalesce(activity_type = 'ECM', false) AS online FROM {PURCHASES}),
adopters AS (
    SELECT country_key, household, adopted_on,
        sum(eur) FILTER (date_key BETWEEN adopted_on - 180 AND adopted_on - 1) AS earlier,
        sum(eur) FILTER (NOT online AND date_key BETWEEN adopted_on AND adopted_on + 179) AS later_in_store,
        sum(eur) FILTER (online AND date_key BETWEEN adopted_on AND adopted_on + 179) AS later_online
    FROM bought JOIN (SELECT country_key, household, min(date_key) AS adopted_on FROM bought WHERE online GROUP BY ALL)
        USING (country_key, household)
    GROUP BY ALL
)
SELECT country_key, date_trunc('month', adopted_on)::DATE AS adoption_month, count(*) AS households,
    sum(earlier)::DOUBLE AS store_before, coalesce(sum(later_in_store), 0)::DOUBLE AS store_after,
    sum(later_online)::DOUBLE AS online_after, count(*) - count(later_in_store) AS online_only_households
FROM adopters WHERE earlier IS NOT NULL AND adopted_on + 179 <= DATE '2025-03-31' GROUP BY ALL
"""

HOUSEHOLD_TOTALS = f"""
SELECT country_key, household, count(DISTINCT ({RECEIPT_KEY_SQL})) AS receipts, sum(eur)::DOUBLE AS revenue,
    min(date_key) AS first_date, max(date_key) AS last_date
FROM {PURCHASES} GROUP BY ALL
"""

OFFER_CAMPAIGN_RESULTS = f"""
WITH outcomes AS (
    SELECT campaign_date, country_key, offered, max(coalesce(in_year = 0, false)::DOUBLE) AS stay,
        sum(if(in_year = 0, eur, 0))::DOUBLE AS revenue, sum(if(in_year = -1, eur, 0))::DOUBLE AS prior_revenue
    FROM (
        SELECT *, floor(date_diff('month', campaign_date, date_key) / 12) AS in_year
        FROM (SELECT DISTINCT * FROM offer_assignments WHERE offered IS NOT NULL AND campaign_date <= DATE '2024-04-01')
        LEFT JOIN {PURCHASES} USING (country_key, household)
    ) GROUP BY campaign_date, country_key, household, offered
)
SELECT campaign_date, country_key, measure,
    count(*) FILTER (offered) AS offered_households, count(*) FILTER (NOT offered) AS control_households,
    avg(value) FILTER (offered) AS offered_mean, avg(value) FILTER (NOT offered) AS control_mean,
    offered_mean - control_mean AS lift,
    sqrt(var_samp(value) FILTER (offered) / offered_households
        + var_samp(value) FILTER (NOT offered) / control_households) AS standard_error
FROM (UNPIVOT outcomes ON stay, revenue, prior_revenue INTO NAME measure VALUE value)
GROUP BY campaign_date, country_key, measure
"""
