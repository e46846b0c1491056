"""Monthly store and banner revenue: rankings and year-on-year comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.functions.columns import aliased_columns, all_not_null
from tillmark.functions.numbers import (
    cast_to_doubles,
    exact_sum,
    safe_divide,
    weighted_sum,
)
from tillmark.functions.periods import month_index
from tillmark.operators.banner_sales import (
    banner_sales,
    build_receipt_groups,
    aggregate_receipt_measures,
)
from tillmark.operators.ranking import top_k
from tillmark.operators.receipts import with_month_and_eur
from tillmark.operators.sites import (
    count_site_chain_matches,
    count_site_matches,
    site_stores,
)
from tillmark.sources.readers import Sources
from tillmark.sources.schemas import SITE_KEY, STORE_KEY


def get_top_stores(sources: Sources, k: int = 3) -> DataFrame:
    """Return the top ``k`` stores by revenue per month, country and chain name."""
    partition_cols = ["sale_month", "country_key", "banner"]
    store_metrics = (
        _aggregate_by_site_month(
            sources,
            card_revenue="sum(IF(card_flag = '1', eur, 0))",
            transactions="count(DISTINCT date_key, trx_key, trx_type, rec_src)",
        )
        .join(count_site_chain_matches(sources, "store_key"), SITE_KEY)
        .groupBy(*partition_cols, "store_key")
        .agg(
            *aliased_columns(
                revenue=weighted_sum("revenue", "matches"),
                card_revenue=weighted_sum("card_revenue", "matches"),
                transactions="sum(transactions)",
            )
        )
        .withColumns(
            {
                "average_basket": safe_divide("revenue", "transactions"),
                "card_share": safe_divide("card_revenue", "revenue"),
                "banner_share": safe_divide(
                    "revenue",
                    f"sum(revenue) OVER (PARTITION BY {', '.join(partition_cols)})",
                ),
            }
        )
    )
    return top_k(
        store_metrics, partition_cols, [F.desc("revenue"), "store_key"], k
    ).selectExpr(
        *partition_cols,
        "rank AS store_rank",
        "store_key",
        "double(revenue) AS revenue",
        "transactions",
        "average_basket",
        "card_share",
        "banner_share",
    )


def compute_banner_yoy_revenue(sources: Sources) -> DataFrame:
    """Compare each banner's monthly and year-to-date revenue with the prior year, applying no exclusions."""
    receipts = aggregate_receipt_measures(
        sources.lines.filter(all_not_null("date_key"))
    )
    groups = build_receipt_groups(
        receipts,
        sources.headers.withColumn("copies", F.lit(1)),
        needs_header=F.lit(False),
    )
    sales = banner_sales(groups, site_stores(sources), by_card=F.lit(True))
    banner_window = "PARTITION BY country_key, banner ORDER BY month"
    return (
        sales.filter("banner IS NOT NULL")
        .withColumns(
            {
                "month": month_index("sale_month"),
                "revenue": F.expr("coalesce(revenue, 0)"),
            }
        )
        .selectExpr(
            "*",
            f"max(revenue) OVER ({banner_window} RANGE BETWEEN 12 PRECEDING AND 12 PRECEDING) AS prior_revenue",
            "sum(revenue) OVER (PARTITION BY country_key, banner, year(sale_month) ORDER BY month) AS ytd_revenue",
        )
        .selectExpr(
            "*",
            f"""last(struct(year(sale_month) AS year, ytd_revenue))
                OVER ({banner_window} RANGE BETWEEN UNBOUNDED PRECEDING AND 12 PRECEDING) AS year_ago""",
        )
        .withColumn("growth", safe_divide("revenue - prior_revenue", "prior_revenue"))
        .withColumn(
            "prior_ytd_revenue",
            F.expr(
                "IF(year_ago.year = year(sale_month) - 1, year_ago.ytd_revenue, NULL)"
            ),
        )
        .select(
            "country_key",
            "banner",
            "sale_month",
            *cast_to_doubles(
                "revenue", "prior_revenue", "growth", "ytd_revenue", "prior_ytd_revenue"
            ),
        )
    )


def compute_like_for_like_growth(sources: Sources) -> DataFrame:
    """Compute year-on-year growth per country and month for stores with lines in that month and all 12 prior months."""
    trailing_window = (
        "OVER (PARTITION BY country_key, store_key ORDER BY month RANGE 12 PRECEDING)"
    )
    return (
        _aggregate_by_site_month(sources)
        .join(count_site_matches(site_stores(sources), "store_key"), SITE_KEY)
        .groupBy(*STORE_KEY, "sale_month")
        .agg(weighted_sum("revenue", "matches").alias("revenue"))
        .withColumn("month", month_index("sale_month"))
        .selectExpr(
            "*",
            f"count(*) {trailing_window} = 13 AS comparable",
            f"first(revenue) {trailing_window} AS year_ago",
        )
        .groupBy("country_key", "sale_month")
        .agg(
            *aliased_columns(
                trading_stores="count(*)",
                comparable_stores="count_if(comparable)",
                revenue=exact_sum("IF(comparable, revenue, NULL)"),
                prior_revenue=exact_sum("IF(comparable, year_ago, NULL)"),
            )
        )
        .filter("comparable_stores > 0")
        .withColumn("growth", safe_divide("revenue - prior_revenue", "prior_revenue"))
        .withColumns(
            {
                "revenue": F.expr("double(revenue)"),
                "prior_revenue": F.expr("double(prior_revenue)"),
            }
        )
    )


def store_league_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three stores per banner and month, with their average basket and card share."""
    return get_top_stores(Sources.in_folder(spark, data_dir))


def banner_year_on_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each banner's monthly and year-to-date revenue with the prior year."""
    return compute_banner_yoy_revenue(Sources.in_folder(spark, data_dir))


def like_for_like_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue growth excluding the effect of openings, closures and long trading gaps."""
    return compute_like_for_like_growth(Sources.in_folder(spark, data_dir))


def _aggregate_by_site_month(sources: Sources, **measures: str) -> DataFrame:
    """Pre-aggregate revenue and extra ``measures`` per site and month to keep the store join small."""
    lines = with_month_and_eur(
        sources.lines.filter(all_not_null("date_key", *SITE_KEY))
    )
    return lines.groupBy(*SITE_KEY, "sale_month").agg(
        *aliased_columns(revenue="sum(eur)", **measures)
    )
