"""DuckDB reference queries that give the expected table contents after each report run, for use in tests."""

from tillmark.plans.sql import ITALY_RULE, SPAIN_CHANNEL_RULE, SPAIN_RULE, report_sql

ITALY_MONTHLY_REPORT = report_sql("2025-03-01", "2025-03-01", [ITALY_RULE])

SPAIN_MONTHLY_REPORT = report_sql("2025-03-01", "2025-03-01", [SPAIN_RULE])

SPAIN_MONTHLY_REPORT_CHANNEL_RULES = report_sql(
    "2025-03-01", "2025-03-01", [SPAIN_CHANNEL_RULE]
)

SCHEDULED_REPORT_REFRESH = report_sql("2025-01-01", "2025-03-01")

REPORT_BACKFILL = report_sql("2022-03-01", "2025-03-01")

REPORT_ADDED_COUNTRY = report_sql(
    "2025-03-01", "2025-03-01", [ITALY_RULE, SPAIN_RULE, "country_key = 'POL'"]
)

REPORT_RESTATE_LATE_ROWS = f"""
({report_sql("2024-11-01", "2024-12-01", loaded_before="2025-02-02")}) UNION ALL ({SCHEDULED_REPORT_REFRESH})
"""

REPORT_WITH_MARKS = f"""
WITH arrivals AS (
    SELECT date_key, country_key, loaded_at FROM receipt_lines
    UNION SELECT date_key, country_key, loaded_at FROM receipt_headers
),
marks AS (
    SELECT Mois, if(country_key = 'ITA', 'IT', 'SP') AS Country, max(loaded_at) AS loaded_through
    FROM (SELECT unnest(range(DATE '2022-03-01', DATE '2025-04-01', INTERVAL 1 MONTH))::DATE AS Mois)
        JOIN arrivals ON date_diff('month', date_key, Mois) BETWEEN 0 AND 23
    WHERE country_key IN ('ITA', 'ESP') GROUP BY ALL
)
SELECT *, if(loaded_through >= TIMESTAMP '2025-04-02', 2, 1) AS computed_in
FROM ({REPORT_BACKFILL}) JOIN marks USING (Mois, Country)
"""
