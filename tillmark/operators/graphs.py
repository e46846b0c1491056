"""Graph algorithms on edge tables with the columns ``node`` and ``other``.

Each algorithm uses the same joins and aggregations regardless of graph size. Every iteration is checkpointed
to shared storage and deleted once superseded. A ``graph`` column identifies independent graphs in one table.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.functions.columns import aliased_columns
from tillmark.operators.joins import aggregate_for_skew_join, lookup
from tillmark.workspace import IntermediateTables, materialize

_STEPS_PER_PASS = 6
_NODE_KEY = ["graph", "node"]


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a connected component ``label`` to each ``node`` that has an edge to another node.

    Each iteration contracts every node into the lowest-hash node among itself and its neighbours, using a
    new hash seed, until no edges remain. This removes a constant fraction of the nodes in expectation, so
    the iteration count is logarithmic even for a long chain. On alternate iterations a node cannot select
    itself, which collapses all leaves of a star at once.
    """
    with IntermediateTables() as scratch:
        edges, contractions = scratch.store(_deduplicate_edges(edges)), []
        while not edges.isEmpty():
            seed = len(contractions)
            candidate_sql = "other" if seed % 2 else "explode(array(node, other))"
            candidates = _both_ways(edges).selectExpr(
                "node", f"{candidate_sql} AS label"
            )
            new_labels = scratch.store(
                candidates.groupBy("node").agg(
                    *aliased_columns(label=f"min_by(label, xxhash64({seed}, label))")
                )
            )
            edges = scratch.store(
                _deduplicate_edges(
                    _relabel(_relabel(edges, "node", new_labels), "other", new_labels)
                ),
                replacing=edges,
            )
            contractions.append(new_labels)
        labels = contractions.pop() if contractions else edges.toDF("node", "label")
        for contraction in reversed(contractions):
            labels = _relabel(contraction, "label", labels)
        return materialize(labels.select("node", "label"))


def resolve_parent_chains(parents: DataFrame, goals: DataFrame) -> DataFrame:
    """Return the ``goal`` and distance in ``hops`` for each node whose parent chain reaches a goal node.

    ``parents`` has one ``other`` per ``graph`` and ``node``, and ``goals`` has ``graph`` and ``node``. A
    chain has at least one hop. Pointer jumping doubles the distance covered per iteration. If an iteration
    resolves no new chains, the remaining ones must be cycles or dead ends.
    """
    goals = goals.selectExpr("graph", "node AS other", "true AS arrived").distinct()
    first_hops = parents.join(goals, ["graph", "other"], "left").fillna(
        False, ["arrived"]
    )
    with IntermediateTables() as scratch:
        chains, prev_resolved_count = (
            scratch.store(first_hops.selectExpr("*", "1L AS hops")),
            0,
        )
        while True:
            resolved_count, pending_count = chains.selectExpr(
                "count_if(arrived)", "count_if(NOT arrived)"
            ).first()
            if not pending_count or resolved_count == prev_resolved_count:
                return materialize(
                    chains.filter("arrived").selectExpr(
                        "graph", "node", "other AS goal", "hops"
                    )
                )
            next_hops = chains.selectExpr(
                "graph",
                "node AS other",
                "other AS next",
                "arrived AS arrives",
                "hops AS more",
            )
            extended = lookup(
                chains.filter("NOT arrived"), next_hops, ["graph", "other"]
            ).selectExpr(
                "graph",
                "node",
                "next AS other",
                "arrives AS arrived",
                "hops + more AS hops",
            )
            chains = scratch.store(
                chains.filter("arrived").unionByName(extended), replacing=chains
            )
            prev_resolved_count = resolved_count


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float, tolerance: float = 1e-9
) -> DataFrame:
    """Add a ``share`` column to ``nodes`` with each node's PageRank within its graph.

    With probability ``damping`` the random walk follows an edge, chosen by ``weight``. Otherwise, or at a
    dangling node, it teleports to a random node in the graph. Ranks are proportional to the expected visit
    counts when one walk starts at every node and terminates at its first teleport. Arrivals from other nodes
    are iterated until no relative change over a pass exceeds ``tolerance``. Two optimisations save most
    steps: self-loops are summed in closed form, and arrivals are rescaled before each pass so that as many
    walks terminate as start.
    """
    node_stats = aggregate_for_skew_join(
        edges, _NODE_KEY, outflow="sum(weight)", loop="sum(IF(node = other, weight, 0))"
    ).selectExpr(
        *_NODE_KEY, "outflow", f"outflow / (outflow - {damping!r}D * loop) AS stay"
    )
    transition_prob = F.expr("stay * weight / outflow") * damping
    with IntermediateTables() as scratch:
        out_edges = edges.filter("node <> other").join(node_stats, _NODE_KEY)
        transitions = scratch.store(
            out_edges.select(*_NODE_KEY, "other", transition_prob.alias("chance"))
        )
        teleport_prob = F.coalesce(F.col("stay") * (1 - damping), F.lit(1.0))
        initial = nodes.join(node_stats, _NODE_KEY, "left").select(
            *_NODE_KEY, *aliased_columns(arrivals="1D", ending=teleport_prob)
        )
        arrivals = initial = scratch.store(initial)
        while True:
            checkpoint, scales = arrivals, aggregate_for_skew_join(
                arrivals, ["graph"], scale="count(*) / sum(arrivals * ending)"
            )
            arrivals = prev_arrivals = checkpoint.join(scales, "graph").selectExpr(
                *_NODE_KEY, "arrivals * scale AS arrivals"
            )
            for _ in range(_STEPS_PER_PASS):
                inflow = arrivals.join(transitions, _NODE_KEY).selectExpr(
                    "graph", "other", "arrivals * chance", "0D"
                )
                arrivals = (
                    initial.union(inflow)
                    .groupBy(*_NODE_KEY)
                    .sum("arrivals", "ending")
                    .toDF(*initial.columns)
                )
            arrivals = scratch.store(arrivals)
            comparison = arrivals.join(
                prev_arrivals.withColumnRenamed("arrivals", "before"), _NODE_KEY
            )
            if comparison.filter(
                F.expr("abs(arrivals / before - 1)") > tolerance
            ).isEmpty():
                break
            scratch.release(None if checkpoint is initial else checkpoint)
        visits = arrivals.join(node_stats, _NODE_KEY, "left").selectExpr(
            *_NODE_KEY, "arrivals * coalesce(stay, 1) AS visits"
        )
        with_totals = visits.join(
            aggregate_for_skew_join(visits, ["graph"], total="sum(visits)"), "graph"
        )
        return materialize(
            nodes.join(
                with_totals.selectExpr(*_NODE_KEY, "visits / total AS share"), _NODE_KEY
            )
        )


def detect_communities(edges: DataFrame, min_gain: float = 1e-3) -> DataFrame:
    """Detect communities in undirected graphs with a ``weight`` per edge by greedy modularity optimisation.

    Returns each node's ``strength`` (weighted degree) and community ``label``. Iterations alternate between
    moving individual nodes and merging whole communities on the coarsened graph. They stop when the combined
    modularity gain of two consecutive iterations is below ``min_gain``.
    """
    ties = _both_ways(edges)
    strengths = ties.groupBy(*_NODE_KEY).agg(*aliased_columns(strength="sum(weight)"))
    totals = aggregate_for_skew_join(ties, ["graph"], total="double(sum(weight))")
    with IntermediateTables() as scratch:
        groups, prev_gain = (
            scratch.store(
                strengths.join(totals, "graph").selectExpr("*", "node AS label")
            ),
            min_gain,
        )
        for join_key, find_moves in cycle(
            [("node", _find_safe_moves), ("label", _find_safe_merges)]
        ):
            moves = find_moves(ties, groups).withColumnRenamed("node", join_key)
            with_moves = groups.select(*_NODE_KEY, "strength", "total", "label").join(
                moves, ["graph", join_key], "left"
            )
            relabelled = with_moves.withColumn(
                "label", F.coalesce("target", "label")
            ).drop("target")
            groups = scratch.store(relabelled, replacing=groups)
            gain = groups.selectExpr(
                "coalesce(sum(gain_per_strength * strength), 0)"
            ).first()[0]
            if gain + prev_gain < min_gain:
                return materialize(groups.select(*_NODE_KEY, "strength", "label"))
            prev_gain = gain


def _find_safe_merges(ties: DataFrame, groups: DataFrame) -> DataFrame:
    coarse_edges = _relabel(
        _relabel(ties, "node", groups, ["graph"]), "other", groups, ["graph"]
    )
    coarse_nodes = groups.groupBy("graph", "label", "total").agg(
        *aliased_columns(strength="sum(strength)")
    )
    return _find_safe_moves(coarse_edges, coarse_nodes.selectExpr("*", "label AS node"))


def _find_safe_moves(ties: DataFrame, groups: DataFrame) -> DataFrame:
    """Select moves of nodes to their best ``target`` community that increase modularity when applied together.

    Within an iteration a community either only loses or only gains nodes, as set by its highest-gain move.
    Further moves in that direction are accepted if their gain exceeds the worst-case loss from interacting
    with higher-ranked moves in their source and target communities.
    """
    gain_window = "PARTITION BY graph, party ORDER BY gain DESC, node"
    over_preceding = (
        f"OVER ({gain_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    return (
        _best_moves(ties, groups)
        .selectExpr(
            "*",
            "inline(array((label AS party, false AS takes), (target AS party, true AS takes)))",
        )
        .selectExpr("*", f"first(takes) OVER ({gain_window}) AS party_takes")
        .filter("takes = party_takes")
        .selectExpr("*", f"coalesce(sum(strength) {over_preceding}, 0) AS ahead")
        .groupBy(*_NODE_KEY, "target", "gain", "strength", "total")
        .agg(
            *aliased_columns(
                is_safe="count(*) = 2 AND gain > strength / total * sum(ahead)"
            )
        )
        .filter("is_safe")
        .selectExpr(
            *_NODE_KEY, "target", "2 * gain / total / strength AS gain_per_strength"
        )
    )


def _best_moves(ties: DataFrame, groups: DataFrame) -> DataFrame:
    community_strength_sql = "sum(strength) OVER (PARTITION BY graph, label) AS size"
    node_stats = groups.selectExpr(
        *_NODE_KEY, "label", "strength", "total", community_strength_sql
    )
    neighbours = node_stats.selectExpr(
        "graph", "node AS other", "label AS target", "size AS target_size"
    )
    return (
        ties.filter("node <> other")
        .join(neighbours, ["graph", "other"])
        .groupBy(*_NODE_KEY, "target", "target_size")
        .agg(*aliased_columns(weight="sum(weight)"))
        .join(node_stats, _NODE_KEY)
        .groupBy(*node_stats.columns)
        .agg(
            *aliased_columns(
                best="max(IF(target <> label, (weight - strength / total * target_size AS pull, target), NULL))",
                own_pull="sum(IF(target = label, weight, 0)) - strength / total * (size - strength)",
            )
        )
        .selectExpr(
            *_NODE_KEY,
            "label",
            "strength",
            "total",
            "best.target",
            "best.pull - own_pull AS gain",
        )
        .filter("gain > 1e-9 * strength")
    )


def _relabel(
    rows: DataFrame, column: str, labels: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Replace the node ids in ``column`` with their ``label``, leaving unmatched ids unchanged."""
    label_lookup = labels.selectExpr(*within, f"node AS {column}", "label AS _label")
    joined = rows.join(label_lookup, [*within, column], "left")
    return joined.withColumn(column, F.coalesce("_label", column)).drop("_label")


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    canonical_edges = edges.selectExpr(
        "least(node, other) AS node", "greatest(node, other) AS other"
    )
    return canonical_edges.filter("node <> other").distinct()


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(
        edges.withColumns({"node": F.col("other"), "other": F.col("node")})
    )
