"""Identity resolution across cards, accounts and customer ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillmark.functions.columns import aliased_columns
from tillmark.functions.retail import NO_CARD_KEY
from tillmark.operators.graphs import connected_components
from tillmark.operators.joins import lookup
from tillmark.sources.readers import Sources
from tillmark.workspace import materialize

ID_COLUMNS = ["id_type", "id_value"]


def resolve_identities(sources: Sources) -> DataFrame:
    """Map each linked id to its identity key, the smallest card key in its connected component.

    A card is linked to its accounts and to the customer ids on its receipts. Since every link has a card
    at one end, each account or customer id is first mapped to its smallest card key. The connected
    components algorithm then only has to process card-to-card edges.
    """
    accounts = sources.cards.selectExpr(
        "'account' AS id_type", "account_key AS id_value", "card_key"
    )
    customers = sources.headers.selectExpr(
        "'customer' AS id_type", "cust_id AS id_value", "card_key"
    )
    is_valid_link = f"id_value IS NOT NULL AND card_key <> '{NO_CARD_KEY}'"
    links = materialize(
        accounts.unionByName(customers).filter(is_valid_link).distinct()
    )
    min_card_by_id = links.groupBy(*ID_COLUMNS).agg(
        *aliased_columns(node="min(card_key)")
    )
    card_edges = lookup(links, min_card_by_id, ID_COLUMNS).selectExpr(
        "node", "card_key AS other"
    )
    labels = connected_components(card_edges)

    cards = links.selectExpr(
        "'card' AS id_type", "card_key AS id_value", "card_key AS node"
    ).distinct()
    labelled = lookup(min_card_by_id.unionByName(cards), labels, ["node"], "left")
    ids = materialize(
        labelled.selectExpr(*ID_COLUMNS, "node", "coalesce(label, node) AS label")
    )
    identities = ids.groupBy("label").agg(
        *aliased_columns(identity_key="min(node)", identity_size="count(*)")
    )
    return lookup(ids, identities, ["label"]).select(
        *ID_COLUMNS, "identity_key", "identity_size"
    )


def household_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge ids that are linked directly or transitively, across channels and countries."""
    return resolve_identities(Sources.in_folder(spark, data_dir))
