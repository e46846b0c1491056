"""Site graph analyses: main-site hierarchies and household movement between sites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillmark.functions.columns import aliased_columns, all_not_null
from tillmark.operators.graphs import (
    resolve_parent_chains,
    detect_communities,
    pagerank,
)
from tillmark.operators.households import HOUSEHOLD_KEY, visits
from tillmark.operators.overlaps import count_shared_members
from tillmark.operators.receipts import with_month_and_eur
from tillmark.sources.readers import Sources
from tillmark.sources.schemas import SITE_KEY
from tillmark.workspace import materialize

_NODE_TO_SITE_KEY_EXPRS = ["graph AS country_key", "node AS site_key"]


def roll_up_site_chains(sources: Sources) -> DataFrame:
    """Aggregate line count and revenue per selling site, and resolve its main-site chain to a store.

    The report follows only one hop from site to store and drops the remaining sites. ``store_key`` is
    null for a broken or cyclic chain.
    """
    parents = (
        sources.sites.filter(all_not_null(*SITE_KEY, "main_site_key"))
        .groupBy(*aliased_columns(graph="country_key", node="site_key"))
        .agg(*aliased_columns(other="min(main_site_key)"))
    )
    resolved = resolve_parent_chains(
        parents, sources.stores.selectExpr("country_key AS graph", "store_key AS node")
    )
    return (
        with_month_and_eur(sources.lines.filter(all_not_null(*SITE_KEY)))
        .groupBy(*SITE_KEY)
        .agg(*aliased_columns(line_count="count(*)", revenue="double(sum(eur))"))
        .join(
            resolved.selectExpr(
                *_NODE_TO_SITE_KEY_EXPRS, "goal AS store_key", "int(hops) AS hops"
            ),
            SITE_KEY,
            "left",
        )
        .select(*SITE_KEY, "store_key", "hops", "line_count", "revenue")
    )


def compute_site_pagerank(sources: Sources, damping: float = 0.85) -> DataFrame:
    """Compute site PageRank per country from household transitions between consecutive shopping days.

    If a household visits several sites on one day, the smallest site key is used.
    """
    next_site = (
        "lead(node) OVER (PARTITION BY country_key, household ORDER BY date_key)"
    )
    transitions = materialize(
        visits(sources)
        .filter("site_key IS NOT NULL")
        .groupBy(*HOUSEHOLD_KEY, "date_key")
        .agg(*aliased_columns(node="min(site_key)"))
        .selectExpr("country_key AS graph", "node", f"{next_site} AS other")
        .groupBy("graph", "node", "other")
        .agg(*aliased_columns(weight="count(*)"))
    )
    sites = transitions.groupBy("graph", "node").agg(
        *aliased_columns(moves_out="sum(IF(other IS NULL, 0, weight))")
    )
    scores = pagerank(sites, transitions.filter("other IS NOT NULL"), damping)
    return scores.selectExpr(
        *_NODE_TO_SITE_KEY_EXPRS, "moves_out", "share AS long_run_share"
    )


def compute_catchment_groups(sources: Sources) -> DataFrame:
    """Cluster each country's sites by shared households. Each group's key is its smallest site key."""
    overlaps = count_shared_members(
        visits(sources), ["country_key"], member="household", item="site_key"
    )
    groups = detect_communities(
        materialize(
            overlaps.filter("item_a <> item_b").toDF("graph", "node", "other", "weight")
        )
    )
    return groups.selectExpr(
        *_NODE_TO_SITE_KEY_EXPRS,
        "strength",
        "min(node) OVER (PARTITION BY graph, label) AS group_key",
    )


def site_chain_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve main-site chains to stores, recovering revenue that the report drops."""
    return roll_up_site_chains(Sources.in_folder(spark, data_dir))


def site_long_run_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each site's long-run share of shoppers from household transitions between sites."""
    return compute_site_pagerank(Sources.in_folder(spark, data_dir))


def site_catchment_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sites into catchment areas so retention can be measured by area rather than by site."""
    return compute_catchment_groups(Sources.in_folder(spark, data_dir))
