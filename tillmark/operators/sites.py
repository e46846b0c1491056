"""Map sites (points of sale) to their stores and banners.

Sites and stores may have duplicate rows, and revenue counts once per match. Duplicates are aggregated
into a ``matches`` count before joining to a large table, which avoids join fan-out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.functions.columns import aliased_columns
from tillmark.functions.retail import sale_banner
from tillmark.operators.joins import lookup
from tillmark.sources.readers import Sources
from tillmark.sources.schemas import SITE_KEY, STORE_KEY


def site_stores(sources: Sources) -> DataFrame:
    """Join each site to its main store, with one row per match. Sites without a matching store are dropped."""
    return sources.sites.withColumnRenamed("main_site_key", "store_key").join(
        sources.stores, STORE_KEY
    )


def join_sites(headers: DataFrame, sites: DataFrame, sources: Sources) -> DataFrame:
    """Inner join header-derived rows to ``sites`` on the site key, using the header statistics to find hot keys."""
    return lookup(
        headers, sites, SITE_KEY, origin=sources.statistics("receipt_headers")
    )


def join_banners(headers: DataFrame, banners: DataFrame, sources: Sources) -> DataFrame:
    """Join as in ``join_sites``, also requiring ``online`` to match."""
    joined = join_sites(
        headers, banners.withColumnRenamed("online", "_online"), sources
    )
    return joined.filter("online = _online").drop("_online")


def with_banners(stores: DataFrame) -> DataFrame:
    """Explode each ``site_stores`` row into an ``online`` and an offline row, each with its ``banner``."""
    channels = stores.selectExpr("*", "explode(array(false, true)) AS online")
    return channels.withColumn("banner", sale_banner(F.col("online")))


def count_site_matches(stores: DataFrame, *attributes: str) -> DataFrame:
    """Count ``site_stores`` rows per site and ``attributes`` as ``matches``."""
    return stores.groupBy(*SITE_KEY, *attributes).agg(
        *aliased_columns(matches="count(*)")
    )


def count_site_chain_matches(sources: Sources, *attributes: str) -> DataFrame:
    """Apply ``count_site_matches`` with the chain name as ``banner``, excluding stores without one."""
    named_stores = site_stores(sources).filter("chain_type_desc IS NOT NULL")
    return count_site_matches(
        named_stores.withColumnRenamed("chain_type_desc", "banner"),
        "banner",
        *attributes,
    )
