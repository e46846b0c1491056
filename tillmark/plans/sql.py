"""DuckDB SQL reference implementations of the report and related queries, used as test oracles."""

from __future__ import annotations

from collections.abc import Sequence

from tillmark.operators.sql import (
    BANNER,
    CURRENT_WINDOW,
    PREVIOUS_WINDOW,
    RECEIPT_KEY_SQL,
    SITE_STORES,
)

ITALY_RULE = (
    "country_key = 'ITA' AND chain_type_desc NOT IN ('SUPECO', 'Galerie', 'AUTRES')"
)
SPAIN_RULE = """country_key = 'ESP' AND lower(business_brand) <> 'supeco'
    AND NOT (activity_type = 'ECM' AND business_brand = 'alcampo')"""
SPAIN_CHANNEL_RULE = """country_key = 'ESP' AND lower(business_brand) <> 'supeco'
    AND NOT (activity_type = 'ECM'
        AND (delivery_channel = 'PICKUP_STORE' OR business_service = 'Home Delivery Non Food'))"""


def sales_sql(
    rules: Sequence[str] = (ITALY_RULE, SPAIN_RULE), loaded_before: str = "infinity"
) -> str:
    """Build the query for enriched sales lines that match any of ``rules``, with exact decimal amounts."""
    return f"""
    SELECT {RECEIPT_KEY_SQL}, store_key,
        CASE country_key WHEN 'ITA' THEN 'IT' WHEN 'ESP' THEN 'SP' ELSE country_key END AS country,
        date_trunc('month', date_key)::DATE AS sale_month,
        {BANNER} AS banner,
        sal_amt_wtax::DECIMAL(24, 2) * euro_rate AS eur,
        sal_unit_qty,
        if(country_key = 'ESP', cust_id IS NOT NULL, coalesce(card_flag = '1', false)) AS is_cardholder,
        if(country_key = 'ESP', cust_id, if(cards.card_key <> '-1', account_key, NULL)) AS household,
        coalesce(promo_flag = '1', false) AS is_promo,
        headers.loaded_at IS NOT NULL AS has_header,
        country_key = 'ESP' OR cards.card_key <> '-1' AS counts_for_retention
    FROM (FROM receipt_lines WHERE loaded_at < TIMESTAMP '{loaded_before}')
        LEFT JOIN (FROM receipt_headers WHERE loaded_at < TIMESTAMP '{loaded_before}') headers USING ({RECEIPT_KEY_SQL})
        JOIN {SITE_STORES} USING (country_key, site_key)
        LEFT JOIN cards ON cards.card_key = if(country_key = 'ESP', NULL, headers.card_key)
    WHERE date_key IS NOT NULL AND chain_type_key <> 'CAC' AND ({" OR ".join(f"({rule})" for rule in rules)})
    """


def _presence_sql(first_month: str, last_month: str) -> str:
    """Build the query that flags ``sales`` in each window, per report month, aggregation level and household."""
    return f"""
    SELECT report_month, country, grouping(banner) = 1 AS is_total, banner, household,
        bool_or(sale_month > report_month - INTERVAL 12 MONTH) AS in_current,
        bool_or(sale_month <= report_month - INTERVAL 12 MONTH) AS in_previous
    FROM (SELECT DISTINCT country, banner, household, sale_month FROM sales WHERE counts_for_retention)
        JOIN (SELECT unnest(generate_series(DATE '{first_month}', DATE '{last_month}', INTERVAL 1 MONTH))::DATE AS report_month)
        ON sale_month <= report_month AND sale_month > report_month - INTERVAL 24 MONTH
    GROUP BY report_month, country, household, ROLLUP (banner)
    HAVING is_total OR banner IS NOT NULL
    """


def report_sql(
    first_month: str,
    last_month: str,
    rules: Sequence[str] = (ITALY_RULE, SPAIN_RULE),
    loaded_before: str = "infinity",
) -> str:
    """Build the report query for ``first_month`` through ``last_month``."""
    return f"""
    WITH sales AS MATERIALIZED ({sales_sql(rules, loaded_before)}),
    figures AS (
        SELECT sale_month, country, banner,
            sum(eur)::DOUBLE AS revenue,
            (sum(eur) FILTER (is_cardholder))::DOUBLE AS holder_revenue,
            (sum(eur) FILTER (is_promo))::DOUBLE AS promo_revenue,
            count(DISTINCT ({RECEIPT_KEY_SQL})) FILTER (has_header) AS receipts,
            count(DISTINCT ({RECEIPT_KEY_SQL})) FILTER (has_header AND is_cardholder) AS holder_receipts,
            count(DISTINCT household) AS households,
            round(sum(sal_unit_qty))::BIGINT AS units,
            round(sum(sal_unit_qty) FILTER (is_cardholder))::BIGINT AS holder_units
        FROM sales WHERE sale_month BETWEEN DATE '{first_month}' AND DATE '{last_month}'
        GROUP BY sale_month, country, ROLLUP (banner)
    ),
    classes AS (
        SELECT report_month, country AS class_country, banner AS class_banner,
            nullif(count(household) FILTER (in_current AND in_previous), 0) AS retained,
            coalesce(nullif(count(household) FILTER (NOT in_previous), 0),
                min(0) FILTER (household IS NULL AND in_current)) AS gained,
            coalesce(nullif(count(household) FILTER (NOT in_current), 0),
                min(0) FILTER (household IS NULL AND in_previous)) AS lost
        FROM ({_presence_sql(first_month, last_month)}) GROUP BY ALL
    )
    SELECT sale_month AS Mois, country AS Country, coalesce(banner, 'Total Group') AS Enseigne,
        revenue AS CA_Tous_Clients, NULL::DOUBLE AS CA_Tous_Clients_local,
        holder_revenue AS CA_Porteurs, NULL::DOUBLE AS CA_Porteurs_local,
        holder_revenue / nullif(revenue, 0) AS Taux_CA_encarte,
        receipts AS Nb_transactions_Tous_Clients, holder_receipts AS Nb_transactions_porteurs,
        holder_receipts / nullif(receipts, 0) AS Taux_transactions_encartees,
        households AS Nb_foyers, holder_receipts / nullif(households, 0) AS Frequence_porteurs,
        holder_revenue / nullif(holder_receipts, 0) AS Panier_moyen_Porteurs,
        units AS nb_articles, holder_units AS nb_articles_porteur, NULL::BIGINT AS Families, NULL::BIGINT AS Seniors,
        promo_revenue AS CA_promo, NULL::DOUBLE AS CA_promo_local,
        retained AS nb_foyers_constants, gained AS nb_foyers_gagnes, lost AS nb_foyers_perdus
    FROM figures LEFT JOIN classes
        ON report_month = sale_month AND class_country = country AND class_banner IS NOT DISTINCT FROM banner
    """


ENRICHED_SALES_LINES = f"SELECT * EXCLUDE (counts_for_retention) REPLACE (eur::DOUBLE AS eur) FROM ({sales_sql()})"

GROUP_KPI_ROLLUP = f"""
SELECT CASE grouping(country, banner) WHEN 0 THEN 'banner' WHEN 1 THEN 'country' ELSE 'group' END AS grain,
    sale_month, country, banner,
    sum(eur)::DOUBLE AS revenue,
    (sum(eur) FILTER (is_cardholder))::DOUBLE AS cardholder_revenue,
    (sum(eur) FILTER (is_promo))::DOUBLE AS promo_revenue,
    count(DISTINCT ({RECEIPT_KEY_SQL})) FILTER (has_header) AS transactions,
    count(DISTINCT ({RECEIPT_KEY_SQL})) FILTER (has_header AND is_cardholder) AS cardholder_transactions,
    count(DISTINCT (country_key, household)) FILTER (household IS NOT NULL) AS households,
    round(sum(sal_unit_qty))::BIGINT AS articles,
    cardholder_revenue / nullif(revenue, 0) AS card_share
FROM ({sales_sql()})
GROUP BY sale_month, ROLLUP (country, banner)
"""

BANNER_RETENTION_HISTORY = f"""
WITH sales AS (FROM ({sales_sql()}) WHERE household IS NOT NULL)
SELECT report_month, country, is_total, coalesce(banner, 'Total Group') AS banner,
    count(*) FILTER (in_current AND in_previous) AS retained,
    count(*) FILTER (NOT in_previous) AS gained,
    count(*) FILTER (NOT in_current) AS lost,
    retained / nullif(retained + lost, 0) AS retention_rate
FROM ({_presence_sql("2022-03-01", "2025-03-01")})
GROUP BY report_month, country, is_total, banner
"""

HOUSEHOLD_RETENTION_STATUS = f"""
WITH sales AS (FROM ({sales_sql()}) WHERE household IS NOT NULL AND ({PREVIOUS_WINDOW} OR {CURRENT_WINDOW})),
levels AS (
    SELECT country, banner, household, grouping(banner) = 1 AS is_total, max(date_key) AS last_date,
        CASE WHEN bool_and({CURRENT_WINDOW}) THEN 'gained' WHEN bool_and({PREVIOUS_WINDOW}) THEN 'lost'
            ELSE 'retained' END AS status
    FROM sales GROUP BY country, household, ROLLUP (banner)
)
SELECT country, own.banner, household, own.status, total.status AS country_status, own.last_date
FROM levels own JOIN levels total USING (country, household)
WHERE own.banner IS NOT NULL AND total.is_total
"""

RUN_SLICE_PLAN = r"""
WITH typed AS (
    SELECT *, coalesce(start_month <> '' AND end_month <> '', false) AS explicit,
        (date_trunc('month', requested_at) - INTERVAL 1 MONTH)::DATE AS previous_month,
        list_transform([start_month, end_month], lambda text:
            if(regexp_full_match(text, '\d{4}-\d\d-\d\d') AND text >= '0001', try_cast(text AS DATE), NULL)) AS ends
    FROM run_requests
),
ranges AS (
    SELECT *, if(explicit, ends[2], previous_month) AS last_day,
        if(explicit, ends[1],
            previous_month - to_months(least(greatest(coalesce(nullif(last_n_months, 0), 1), -999), 999) - 1)
        )::DATE AS first_day
    FROM typed
),
judged AS (
    SELECT *, CASE
        WHEN first_day IS NULL OR last_day IS NULL THEN 'bad_date'
        WHEN first_day > last_day THEN 'reversed'
        WHEN date_diff('month', first_day, last_day) > 36 THEN 'too_long'
        WHEN len(list_filter(countries, lambda code: code IS NULL OR code NOT IN ('ITA', 'ESP'))) > 0
            THEN 'unsupported_country'
    END AS error
    FROM ranges
)
SELECT run_id, NULL::DATE AS report_month, NULL::VARCHAR AS country_key, error FROM judged WHERE error IS NOT NULL
UNION
SELECT run_id, month::DATE, code, error
FROM (FROM judged WHERE error IS NULL), unnest(countries) codes(code),
    unnest(generate_series(date_trunc('month', first_day), last_day, INTERVAL 1 MONTH)) months(month)
"""
