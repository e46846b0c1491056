"""Compare graph queries and operators with brute-force Python reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations, combinations_with_replacement, pairwise
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pandas as pd
import pytest

from tests.support import assert_rows_equal, header, line, fetch_sql_rows
from tillmark import Sources
from tillmark.households.identity import (
    household_identity_resolution,
    resolve_identities,
)
from tillmark.operators import graphs
from tillmark.operators.graphs import connected_components, detect_communities, pagerank
from tillmark.operators.kernels import compute_cooccurrence_counts
from tillmark.operators.sql import VISITS
from tillmark.stores.network import (
    site_catchment_groups,
    site_chain_rollup,
    site_long_run_share,
)
from tillmark.workspace import materialize, get_shared_folder

EDGE_SCHEMA = "graph string, node string, other string, weight long"


def flood_fill_identities(folder):
    edges = fetch_sql_rows(
        folder,
        """FROM (SELECT card_key, 'account', account_key AS id FROM cards UNION SELECT card_key, 'customer', cust_id
        FROM receipt_headers) WHERE card_key <> '-1' AND id IS NOT NULL""",
    )
    neighbours = defaultdict(set)
    for card, kind, value in edges:
        neighbours["card", card].add((kind, value))
        neighbours[kind, value].add(("card", card))
    unvisited, rows = set(neighbours), []
    while unvisited:
        component = frontier = {unvisited.pop()}
        while (
            frontier := {
                neighbour for node in frontier for neighbour in neighbours[node]
            }
            - component
        ):
            component = component | frontier
        unvisited -= component
        min_card_key = min(value for kind, value in component if kind == "card")
        rows += [
            (kind, value, min_card_key, len(component)) for kind, value in component
        ]
    return rows


def modularity(weights, labels):
    total_weight = sum(weights.values())
    strength = Counter()
    for pair, weight in weights.items():
        for site in pair:
            strength[labels[site]] += weight
    internal_weight = sum(
        weight for (a, b), weight in weights.items() if labels[a] == labels[b]
    )
    return internal_weight / total_weight - sum(
        (value / (2 * total_weight)) ** 2 for value in strength.values()
    )


def greedy_modularity_communities(weights):
    labels = {site: site for pair in weights for site in pair}
    total_weight = sum(weights.values())
    while True:
        pair_weights, strength = Counter(), Counter()
        for (a, b), weight in weights.items():
            strength[labels[a]] += weight
            strength[labels[b]] += weight
            pair_weights[min(labels[a], labels[b]), max(labels[a], labels[b])] += weight
        gains = [
            (2 * total_weight * weight - strength[a] * strength[b], a, b)
            for (a, b), weight in pair_weights.items()
            if a != b
        ]
        if not gains or max(gains)[0] <= 0:
            return labels
        _, target_label, source_label = max(gains)
        labels = {
            site: target_label if label == source_label else label
            for site, label in labels.items()
        }


def test_identity_resolution_matches_flood_fill(spark, data_dir):
    assert_rows_equal(
        household_identity_resolution(spark, data_dir), flood_fill_identities(data_dir)
    )


def test_distributed_contraction_resolves_long_chain_and_hub(spark, folder_of):
    shuffled_cards = random.Random(0).sample(range(120), 120)
    chain = [
        (f"C{card}", f"A{step}")
        for step, pair in enumerate(pairwise(shuffled_cards))
        for card in pair
    ]
    hub = [
        header("2025-01-05", customer="shared", card_key=f"H{card}")
        for card in range(60)
    ]
    edge_cases = [("Ｚ", "same"), ("🛒", "same"), ("same", "other"), ("-1", "A0")]
    folder = folder_of(cards=chain + edge_cases, receipt_headers=hub)
    assert_rows_equal(
        resolve_identities(Sources.in_folder(spark, folder)),
        flood_fill_identities(folder),
    )


@pytest.mark.parametrize(("other", "most_passes"), [("id + 1", 20), ("0L", 3)])
def test_connected_components_converges_quickly_and_cleans_up_intermediate_data(
    spark, other, most_passes
):
    folders_before = set(Path(get_shared_folder(spark)).iterdir())
    with patch.object(graphs, "_both_ways", wraps=graphs._both_ways) as both_ways_spy:
        edges = spark.range(1, 2000, numPartitions=2).selectExpr(
            "id AS node", f"{other} AS other"
        )
        labels = connected_components(edges)
    assert_rows_equal(labels.groupBy("label").count().drop("label"), [(2000,)])
    assert both_ways_spy.call_count <= most_passes
    assert len(set(Path(get_shared_folder(spark)).iterdir()) - folders_before) == 1


def test_site_chain_rollup_handles_chains_of_any_length(spark, folder_of):
    chain = [("ESP", f"S{step}", f"S{step - 1}") for step in range(1, 151)]
    edge_cases = [
        ("ESP", "S0", "S0"),
        ("ESP", "X", "Y"),
        ("ESP", "Y", "X"),
        ("ESP", "Z", "unknown"),
        ("ITA", "S1", "S0"),
    ]
    lines = [line("2025-01-05", site_key=site) for site in ("S0", "S150", "X", "Z")]
    lines.append(line("2025-01-05", country_key="ITA"))
    folder = folder_of(
        receipt_lines=lines,
        sites=chain + edge_cases,
        stores=[("ESP", "S0", "HYP", "Hyper")] * 2,
    )
    assert_rows_equal(
        site_chain_rollup(spark, folder).select("site_key", "store_key", "hops"),
        [
            ("S0", "S0", 1),
            ("S150", "S0", 150),
            ("X", None, None),
            ("Z", None, None),
            ("S1", None, None),
        ],
    )


def test_long_run_shares_match_stationary_distribution(spark, data_dir):
    journeys = fetch_sql_rows(
        data_dir,
        f"""SELECT country_key, list(site ORDER BY date_key) FROM (
            SELECT country_key, household, date_key, min(site_key) AS site
            FROM {VISITS} WHERE site_key IS NOT NULL GROUP BY ALL
        ) GROUP BY country_key, household""",
    )
    expected = []
    for country in {country for country, _ in journeys}:
        paths = [path for path_country, path in journeys if path_country == country]
        sites = sorted({site for path in paths for site in path})
        transition_counts = np.zeros((len(sites), len(sites)))
        for origin, target in (pair for path in paths for pair in pairwise(path)):
            transition_counts[sites.index(origin), sites.index(target)] += 1
        out_degree = transition_counts.sum(axis=1, keepdims=True)
        transition_matrix = np.where(
            out_degree > 0,
            0.85 * transition_counts / np.maximum(out_degree, 1) + 0.15 / len(sites),
            1 / len(sites),
        )
        shares = np.linalg.matrix_power(transition_matrix, 512)[0]
        expected += [
            (country, site, int(out_degree[n, 0]), float(shares[n]))
            for n, site in enumerate(sites)
        ]
    assert_rows_equal(site_long_run_share(spark, data_dir), expected)


def test_pagerank_handles_self_loops_and_dangling_and_isolated_nodes(spark):
    edges = [
        ("g", "a", "b", 3),
        ("g", "a", "c", 1),
        ("g", "b", "b", 1),
        ("g", "b", "c", 1),
    ]
    nodes = spark.createDataFrame(
        [("g", "a"), ("g", "b"), ("g", "c"), ("g", "alone"), ("h", "a")],
        ["graph", "node"],
    )
    assert_rows_equal(
        pagerank(nodes, spark.createDataFrame(edges, EDGE_SCHEMA), damping=0.5),
        [
            ("g", "a", 12 / 65),
            ("g", "b", 22 / 65),
            ("g", "c", 19 / 65),
            ("g", "alone", 12 / 65),
            ("h", "a", 1),
        ],
    )


def test_catchment_modularity_is_comparable_to_greedy_baseline(spark, data_dir):
    household_sites_sql = f"""SELECT country_key, list(DISTINCT site_key) FROM {VISITS}
        WHERE site_key IS NOT NULL GROUP BY country_key, household"""
    weights = defaultdict(Counter)
    strengths = Counter()
    for country, sites in fetch_sql_rows(data_dir, household_sites_sql):
        for pair in combinations(sorted(sites), 2):
            weights[country][pair] += 1
            strengths.update((country, site) for site in pair)
    result = site_catchment_groups(spark, data_dir).collect()

    assert sorted(row[:3] for row in result) == sorted(
        (*site, strength) for site, strength in strengths.items()
    )
    for country, edge_weights in weights.items():
        labels = {
            row.site_key: row.group_key for row in result if row.country_key == country
        }
        assert all(labels[label] == label <= site for site, label in labels.items())
        assert (
            modularity(edge_weights, labels)
            >= modularity(edge_weights, greedy_modularity_communities(edge_weights))
            - 0.01
        )


def test_community_detection_separates_triangles_and_merges_star_in_few_iterations(
    spark,
):
    triangles = [
        ("g", a, b, 5)
        for vertices in ("abc", "xyz")
        for a, b in combinations(vertices, 2)
    ]
    star = [("h", "0", str(leaf), 1) for leaf in range(1, 500)]
    communities = defaultdict(set)
    with patch.object(
        graphs, "_best_moves", wraps=graphs._best_moves
    ) as best_moves_spy:
        edges = materialize(
            spark.createDataFrame([*triangles, ("g", "c", "x", 1), *star], EDGE_SCHEMA)
        )
        for row in detect_communities(edges).collect():
            communities[row.label].add(row.node)
    assert sorted(map(sorted, communities.values())) == [
        sorted(map(str, range(500))),
        list("abc"),
        list("xyz"),
    ]
    assert best_moves_spy.call_count <= 6


def test_cooccurrence_counts_are_exact_across_tiles():
    rng = random.Random(0)
    item_sets = [rng.sample(range(2500), 30) for _ in range(200)]
    pair_counts = pd.concat(
        compute_cooccurrence_counts(pd.Series([np.array(items) for items in item_sets]))
    )
    expected = Counter(
        pair
        for items in item_sets
        for pair in combinations_with_replacement(sorted(items), 2)
    )
    assert len(pair_counts) == len(expected)
    assert pair_counts.set_index(["item_a", "item_b"])["members"].to_dict() == expected
