"""Shared DuckDB SQL fragments for the reference queries.

Each package's ``sql`` module defines its expected results with straightforward row-level joins. The tests
compare these queries with the Spark plans, which count matches instead of duplicating rows.
"""

RECEIPT_KEY_SQL = "date_key, country_key, site_key, trx_key, trx_type, rec_src"

COMPLETE = " AND ".join(
    f"{column} IS NOT NULL" for column in RECEIPT_KEY_SQL.split(", ")
)

LINES = """(
    SELECT *, date_trunc('month', date_key)::DATE AS sale_month,
        coalesce(sal_amt_wtax::DECIMAL(24, 2) * euro_rate, 0) AS eur
    FROM receipt_lines
)"""

SITE_STORES = """(
    SELECT sites.country_key, site_key, store_key, chain_type_key, chain_type_desc
    FROM sites JOIN stores ON stores.country_key = sites.country_key AND store_key = main_site_key
)"""

BANNER = "CASE WHEN activity_type = 'ECM' THEN 'E-commerce' ELSE chain_type_desc END"

IDENTIFIED_HEADERS = """(
    SELECT *, cust_id AS household FROM receipt_headers WHERE country_key = 'ESP' AND cust_id IS NOT NULL
    UNION ALL
    SELECT receipt_headers.*, account_key FROM receipt_headers JOIN cards USING (card_key)
    WHERE country_key <> 'ESP' AND card_key <> '-1' AND account_key IS NOT NULL
)"""

VISITS = f"""(
    SELECT *, date_trunc('month', date_key)::DATE AS sale_month FROM {IDENTIFIED_HEADERS} WHERE date_key IS NOT NULL
)"""

STORE_VISITS = f"(SELECT *, {BANNER} AS banner FROM {VISITS} JOIN {SITE_STORES} USING (country_key, site_key))"

PURCHASES = (
    f"(SELECT * FROM {LINES} JOIN {IDENTIFIED_HEADERS} USING ({RECEIPT_KEY_SQL}))"
)

PREVIOUS_WINDOW = "date_key BETWEEN DATE '2023-04-01' AND DATE '2024-03-31'"

CURRENT_WINDOW = "date_key BETWEEN DATE '2024-04-01' AND DATE '2025-03-31'"
