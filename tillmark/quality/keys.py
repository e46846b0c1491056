"""Check that the report's joins are one-to-one and measure the impact of duplicate join keys."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.functions.columns import aliased_columns, all_not_null
from tillmark.functions.numbers import weighted_sum
from tillmark.functions.periods import truncate_to_month
from tillmark.operators.households import uses_loyalty_cards, with_card_copies
from tillmark.operators.receipts import (
    materialize_partitioned,
    receipt_totals,
    drop_null_receipt_keys,
)
from tillmark.operators.sites import count_site_matches, site_stores
from tillmark.sources.readers import Sources
from tillmark.sources.schemas import RECEIPT_KEY, SITE_KEY, STORE_KEY

JOIN_KEYS = {
    "receipt_headers": RECEIPT_KEY,
    "cards": ["card_key"],
    "sites": SITE_KEY,
    "stores": STORE_KEY,
}


def audit_key(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return a single row with counts of a table's null, duplicate and conflicting keys.

    A key conflicts when its rows differ in any column other than ``loaded_at``.
    """
    versions = df.groupBy(*(name for name in df.columns if name != "loaded_at")).count()
    key_stats = versions.groupBy(*key_columns).agg(
        *aliased_columns(
            rows="sum(count)", versions="count(*)", complete=all_not_null(*key_columns)
        )
    )
    return key_stats.agg(
        *aliased_columns(
            row_count="sum(rows)",
            null_key_rows="sum(rows) FILTER (WHERE NOT complete)",
            distinct_keys="count_if(complete)",
            repeated_keys="count_if(complete AND rows > 1)",
            conflicting_keys="count_if(complete AND versions > 1)",
            max_rows_per_key="max(rows) FILTER (WHERE complete)",
        )
    ).fillna(0)


def find_unmatched_receipts(sources: Sources) -> DataFrame:
    """Return the non-null receipt keys that have no lines, no header or duplicate headers."""
    header_counts = (
        drop_null_receipt_keys(sources.headers)
        .groupBy(*RECEIPT_KEY)
        .agg(*aliased_columns(header_count="count(*)"))
    )
    problem_expr = """CASE
        WHEN header_count IS NULL THEN 'no_header'
        WHEN line_count IS NULL THEN 'no_lines'
        WHEN header_count > 1 THEN 'repeated_header'
    END"""
    return materialize_partitioned(
        receipt_totals(drop_null_receipt_keys(sources.lines))
        .join(header_counts, RECEIPT_KEY, "full")
        .selectExpr(
            *RECEIPT_KEY,
            f"{problem_expr} AS problem",
            "coalesce(line_count, 0) AS line_count",
            "coalesce(header_count, 0) AS header_count",
            "coalesce(double(revenue), 0) AS revenue",
        )
        .filter("problem IS NOT NULL"),
        sources,
    )


def measure_join_inflation(sources: Sources) -> DataFrame:
    """Measure the rows and revenue that duplicate keys add to the report's joins, per country and month.

    Each line's weight (its join fan-out) is computed from key counts, so the duplicated rows are never produced.
    """
    header_fanout = (
        with_card_copies(
            drop_null_receipt_keys(sources.headers),
            sources,
            uses_loyalty_cards(sources),
        )
        .groupBy(*RECEIPT_KEY)
        .agg(*aliased_columns(header_rows="sum(copies)"))
    )
    return materialize_partitioned(
        receipt_totals(sources.lines.filter(all_not_null("date_key")))
        .join(header_fanout, RECEIPT_KEY, "left")
        .groupBy(*SITE_KEY, truncate_to_month().alias("sale_month"), "header_rows")
        .agg(*aliased_columns(lines="sum(line_count)", amount="sum(revenue)"))
        .join(count_site_matches(site_stores(sources)), SITE_KEY)
        .withColumn("weight", F.expr("coalesce(header_rows, 1) * matches"))
        .groupBy("country_key", "sale_month")
        .agg(
            *aliased_columns(
                line_count="sum(lines)",
                multiplied_lines="sum(IF(weight > 1, lines, 0))",
                joined_rows="sum(lines * weight)",
                revenue="double(sum(amount))",
                excess_revenue=weighted_sum("amount", "weight - 1").cast("double"),
            )
        )
        .fillna(0, ["excess_revenue"]),
        sources,
    )


def source_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the four tables joined to receipt lines for null and duplicate join keys."""
    sources = Sources.in_folder(spark, data_dir)
    audits = [
        audit_key(sources.read(table), key_columns).select(
            F.lit(table).alias("source"), "*"
        )
        for table, key_columns in JOIN_KEYS.items()
    ]
    return reduce(DataFrame.unionByName, audits)


def receipt_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return receipts with missing lines, a missing header or duplicate headers."""
    return find_unmatched_receipts(Sources.in_folder(spark, data_dir))


def repeated_key_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate header, card, site and store keys inflate monthly revenue."""
    return measure_join_inflation(Sources.in_folder(spark, data_dir))
