"""Impact of each country's exclusion rules on reported sales."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.functions.columns import aliased_columns
from tillmark.functions.numbers import weighted_sum
from tillmark.functions.periods import truncate_to_month
from tillmark.operators.headers import join_header_versions
from tillmark.operators.receipts import (
    materialize_partitioned,
    receipt_totals,
    drop_null_receipt_keys,
)
from tillmark.operators.sites import join_sites, count_site_matches, site_stores
from tillmark.plans.profiles import SPAIN, SPAIN_BY_CHANNEL, CountryProfile, Rules
from tillmark.sources.readers import Sources
from tillmark.sources.schemas import RECEIPT_KEY, SITE_KEY, STORE_KEY


def revenue_by_exclusion(sources: Sources, rules: Rules) -> DataFrame:
    """Aggregate line counts and revenue by country, month and first exclusion reason, or 'kept' if none.

    Store reasons take precedence over header reasons. A line counts once per matching header, site and store.
    """
    totals_by_reason = (
        _aggregate_by_header_reason(sources, rules)
        .join(_get_store_exclusion_reasons(sources, rules), SITE_KEY, "left")
        .selectExpr(
            "*",
            "IF(matches IS NULL, 'no_site', coalesce(store_reason, header_reason)) AS reason",
            "headers * coalesce(matches, 1) AS copies",
        )
        .groupBy("country_key", "sale_month", "reason")
        .agg(
            *aliased_columns(
                line_count="sum(line_count * copies)",
                revenue=weighted_sum("revenue", "copies").cast("double"),
            )
        )
    )
    return materialize_partitioned(totals_by_reason, sources)


def compare_online_rules(sources: Sources, **variants: CountryProfile) -> DataFrame:
    """Aggregate monthly sales by which of two named variants of a country's e-commerce rules includes them.

    ``kept_by`` is 'both', 'neither' or the name of the only variant that includes the sale. All other
    rules come from the first variant, and households are identified by customer id.
    """
    (first_name, first_profile), (second_name, second_profile) = variants.items()
    rules = Rules([first_profile])
    passes_first = first_profile.keeps_order()
    passes_second = second_profile.keeps_order()
    kept_by = (
        F.when(passes_first & passes_second, "both")
        .when(passes_first, first_name)
        .when(passes_second, second_name)
    )
    headers = drop_null_receipt_keys(sources.headers).filter(
        rules.covers & first_profile.keeps_brand()
    )
    sites = count_site_matches(site_stores(sources).filter(rules.keeps_store))
    classified_headers = join_sites(headers, sites, sources).withColumn(
        "kept_by", kept_by.otherwise("neither")
    )
    receipts = receipt_totals(
        drop_null_receipt_keys(sources.lines).filter(rules.covers)
    )
    return materialize_partitioned(
        join_header_versions(
            receipts,
            classified_headers,
            sources,
            ["cust_id"],
            {"copies": "matches"},
            within=["kept_by"],
        )
        .withColumn("sale_month", truncate_to_month())
        .groupBy("sale_month", "kept_by")
        .agg(
            *aliased_columns(
                revenue=weighted_sum("revenue", "copies").cast("double"),
                transactions="count_if(is_first)",
                households="count(DISTINCT cust_id)",
            )
        ),
        sources,
    )


def exclusion_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the difference between raw and reported revenue by exclusion rule."""
    return revenue_by_exclusion(Sources.in_folder(spark, data_dir), Rules())


def spain_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the monthly impact of switching between Spain's two e-commerce rule sets."""
    return compare_online_rules(
        Sources.in_folder(spark, data_dir), brand=SPAIN, channel=SPAIN_BY_CHANNEL
    )


def _first_failed_check(**checks: Column) -> Column:
    """Return the name of the first check that evaluates to false or null, or null if all pass."""
    return F.coalesce(
        *(
            F.when(~condition.eqNullSafe(True), reason)
            for reason, condition in checks.items()
        )
    )


def _aggregate_by_header_reason(sources: Sources, rules: Rules) -> DataFrame:
    """Aggregate lines and revenue by site, month and ``header_reason``; ``headers`` is the header count per line."""
    failure_reason = _first_failed_check(
        brand=rules.each(CountryProfile.keeps_brand),
        ecommerce=rules.each(CountryProfile.keeps_order),
    )
    count_exprs = {
        "brand": "count_if(failure = 'brand')",
        "ecommerce": "count_if(failure = 'ecommerce')",
        "kept": "count_if(failure IS NULL)",
    }
    header_counts = (
        drop_null_receipt_keys(sources.headers)
        .filter(rules.covers)
        .withColumn("failure", failure_reason)
        .groupBy(*RECEIPT_KEY)
        .agg(*aliased_columns(**count_exprs))
    )
    return (
        receipt_totals(rules.scope(sources.lines, None))
        .join(header_counts, RECEIPT_KEY, "left")
        .groupBy(*SITE_KEY, truncate_to_month().alias("sale_month"), *count_exprs)
        .agg(*aliased_columns(line_count="sum(line_count)", revenue="sum(revenue)"))
        .withColumn(
            "no_header", (F.expr("kept IS NULL") & rules.needs_header).cast("long")
        )
        .withColumn("kept", F.expr("coalesce(kept, 1 - no_header)"))
        .unpivot(
            [*SITE_KEY, "sale_month", "line_count", "revenue"],
            [*count_exprs, "no_header"],
            "header_reason",
            "headers",
        )
        .filter("headers > 0")
    )


def _get_store_exclusion_reasons(sources: Sources, rules: Rules) -> DataFrame:
    failure_reason = _first_failed_check(
        no_store=F.col("known"),
        chain_key=rules.each(CountryProfile.keeps_chain_key),
        chain_name=rules.each(CountryProfile.keeps_chain),
    )
    return (
        sources.sites.withColumnRenamed("main_site_key", "store_key")
        .join(sources.stores.withColumn("known", F.lit(True)), STORE_KEY, "left")
        .groupBy(*SITE_KEY, failure_reason.alias("store_reason"))
        .agg(*aliased_columns(matches="count(*)"))
    )
