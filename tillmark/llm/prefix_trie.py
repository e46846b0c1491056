"""Build a prefix trie of conversation turns and measure the savings from computing each shared prefix only once.

Each node is identified by a 128-bit hash: the XOR of the digests of its turns, each hashed together with its depth.
Unlike a hash chain, this can be computed in parallel across many tasks for a long conversation.

Subtree totals come from ``time_forward``, for which the trie is partitioned in two ways. A node's tier is the
logarithm of its member count, and a shard is a connected component of one tier, so a common prefix does not skew
its conversations into one task. Depths are split into bands, so a very long conversation does not overload one either.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmark.functions.columns import aliased_columns
from tillmark.llm.arrays import ColumnArrays, map_batches
from tillmark.llm.time_forward import QUEUE_CAPACITY, subtree_totals
from tillmark.operators.joins import lookup
from tillmark.operators.ranking import with_running_total
from tillmark.workspace import IntermediateTables, materialize

_HASH_HALVES = ["high", "low"]
_NODE_KEY = ["depth", *_HASH_HALVES]
_SUM_COLUMNS = ["n_leaves", "saved_tokens"]
_IDS_PER_PIECE = 4096
_DIGESTS_PER_BATCH = 10_000


@dataclass(frozen=True)
class ShardingConfig:
    """Shard size limits: fewer than ``branches`` leaves and at most ``levels`` levels. These do not affect results."""

    branches: int = 256
    levels: int = 1024
    queue_capacity: int = QUEUE_CAPACITY

    def __post_init__(self) -> None:
        if self.branches < 2 or min(self.levels, self.queue_capacity) < 1:
            raise ValueError(
                "branches must be at least 2, and levels and queue_capacity at least 1"
            )


@dataclass(frozen=True, eq=False)
class PrefixTrie:
    """A conversation prefix trie whose nodes are keyed by their smallest member, ``conv_id``, and their ``depth``.

    Attributes:
        nodes: One row per node, with its ``parent_conv_id``, member count ``n_convs`` and ``n_children``. Over the
            node's subtree, including the node itself, ``n_leaves`` counts the leaves, and ``saved_tokens`` sums the
            size of each node's last turn multiplied by ``n_convs - 1``.
        ends: One row per conversation (``member``), with the terminal node that covers all of its turns.
    """

    nodes: DataFrame
    ends: DataFrame

    def with_end_digests(self) -> DataFrame:
        """Return the nodes with ``ends_sha256``, the digest of the sorted, comma-joined ids that end at each node.

        The id list is built in chunks across many tasks and hashed incrementally, so its length is not limited.
        """
        node_key = ["conv_id", "depth"]
        chunks = self.ends.groupBy(
            *node_key, *aliased_columns(piece=f"member DIV {_IDS_PER_PIECE}")
        ).agg(
            *aliased_columns(
                ids="array_join(CAST(sort_array(collect_list(member)) AS ARRAY<STRING>), ',')"
            )
        )
        sorted_chunks = (
            chunks.repartition(*node_key)
            .sortWithinPartitions(*node_key, "piece")
            .drop("piece")
        )
        digests = map_batches(
            sorted_chunks, _digest_lists, "conv_id long, depth long, ends_sha256 string"
        )
        return self.nodes.join(digests, node_key, "left").fillna(
            {"ends_sha256": hashlib.sha256().hexdigest()}
        )


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    size: Column | None = None,
    sharding: ShardingConfig = ShardingConfig(),
) -> PrefixTrie:
    """Build the trie from ``conv_id``, ``turn``, ``role`` and ``text`` rows, ordering turns with ``number_turns``.

    Two turns are equal if their roles and full texts match. ``size`` computes a turn's size from those two columns
    and defaults to the UTF-8 byte length of the text. ``conversations`` may supply additional ``conv_id`` values,
    which have no turns and end at the root. If there are no conversations, the trie has no root.
    """
    digest = F.unhex(
        F.sha2(F.concat_ws(":", F.octet_length("role"), "role", "text"), 256)
    )
    size = F.octet_length("text") if size is None else size
    with IntermediateTables() as scratch:
        numbered_turns = number_turns(turns, sharding.levels, digest=digest, size=size)
        ids = turns.select("conv_id")
        if conversations is not None:
            ids = ids.union(conversations.select("conv_id"))
        paths = scratch.store(
            _resolve_paths(
                scratch.store(
                    _compute_hash_deltas(numbered_turns, ids, sharding.levels)
                )
            )
        )
        node_aggs = {
            name: f"max({name})"
            for name in (
                "size",
                "band",
                "trunk",
                *_half_columns("parent"),
                *_half_columns("anchor"),
            )
        }
        nodes = scratch.store(
            paths.groupBy(*_NODE_KEY).agg(
                *aliased_columns(
                    conv_id="min(member)",
                    n_convs="count(*)",
                    n_leaves="bigint(bool_and(is_end))",
                    **node_aggs,
                )
            )
        )
        max_members, max_depth = nodes.selectExpr(
            "coalesce(max(n_convs), 0)", "coalesce(max(depth), 0)"
        ).first()
        tier_bounds = [
            bound
            for power in range(1, 64)
            if (bound := sharding.branches**power) <= max_members
        ]
        tier = sum(
            ((F.col("n_convs") >= bound).cast("long") for bound in tier_bounds),
            F.lit(0),
        )
        visits = scratch.store(
            _build_node_visits(paths, nodes.withColumn("tier", tier)), replacing=paths
        )
        scratch.release(nodes)
        sharded_nodes = visits.filter("member = conv_id").withColumns(
            {
                "n_children": F.lit(0).cast("long"),
                "saved_tokens": F.expr("(n_convs - 1) * size"),
            }
        )
        if max_depth > sharding.levels:
            sharded_nodes = _add_deeper_band_totals(sharded_nodes, sharding, scratch)
        columns = [
            *_NODE_KEY,
            *_half_columns("parent"),
            "tier",
            "shard",
            "conv_id",
            "parent_conv_id",
            "n_convs",
            "n_children",
        ]
        totals = subtree_totals(
            sharded_nodes.select(*columns, *_SUM_COLUMNS),
            _SUM_COLUMNS,
            len(tier_bounds) + 1,
            scratch,
            sharding.queue_capacity,
        )
        parent_expr = "IF(depth > 0, parent_conv_id, NULL) AS parent_conv_id"
        return PrefixTrie(
            materialize(
                totals.selectExpr(
                    "conv_id",
                    "depth",
                    parent_expr,
                    "n_convs",
                    "n_children",
                    *_SUM_COLUMNS,
                )
            ),
            materialize(visits.filter("is_end").select("member", "conv_id", "depth")),
        )


def number_turns(
    turns: DataFrame, turns_per_task: int = ShardingConfig.levels, **values: Column
) -> DataFrame:
    """Return each turn's ``conv_id``, 1-based ``depth``, and the ``values`` derived from its ``role`` and ``text``.

    A null role or text is treated as empty. Turns are sorted by ``turn`` ascending, nulls first, with ties broken
    by role and text. Duplicate rows count as separate turns. Rows with a null ``conv_id`` are dropped, and no other
    columns are read.

    Text is part of the sort key only for conversations that may have ties. Ties are ruled out when every turn number
    sets a distinct bit in a 64-bit mask. Conversations with more than ``turns_per_task`` turns are split across tasks.
    """
    cleaned = turns.filter("conv_id IS NOT NULL").selectExpr(
        "bigint(conv_id) AS conv_id",
        "turn",
        "coalesce(string(role), '') AS role",
        "coalesce(string(text), '') AS text",
    )
    bit_count_expr = (
        "coalesce(bit_count(bit_or(shiftleft(1L, try_cast(string(turn) AS INT)))), 0)"
    )
    turn_counts = cleaned.groupBy("conv_id").agg(
        *aliased_columns(turns="count(*)", bits=bit_count_expr)
    )
    is_long = f"turns > {turns_per_task:d}"
    tied_or_long_convs = materialize(
        turn_counts.filter(f"turns > bits OR {is_long}").drop("bits")
    )
    sort_keys = {"turn": "turn", "tie": "IF(turns IS NULL, NULL, struct(role, text))"}
    projected = lookup(cleaned, tied_or_long_convs, ["conv_id"], "left").select(
        "conv_id", "turns", *aliased_columns(**sort_keys, **values)
    )
    depth_expr = (
        "bigint(row_number() OVER (PARTITION BY conv_id ORDER BY turn, tie)) AS depth"
    )
    numbered_turns = projected.filter(f"({is_long}) IS NOT TRUE").selectExpr(
        "conv_id", depth_expr, *values
    )
    if tied_or_long_convs.filter(is_long).isEmpty():
        return numbered_turns
    long_conv_turns = materialize(
        projected.filter(is_long).selectExpr(
            "*", "1L AS one", "spark_partition_id() AS copy"
        )
    )
    running_counts = with_running_total(
        long_conv_turns, ["conv_id"], [*sort_keys, "copy"], "one"
    )
    return numbered_turns.union(
        running_counts.selectExpr("conv_id", "before + 1", *values)
    )


def _compute_hash_deltas(
    numbered_turns: DataFrame, ids: DataFrame, levels: int
) -> DataFrame:
    """Return each turn's XOR delta to the node hash, plus a zero delta at the root for every conversation."""
    hashed_turns = numbered_turns.withColumn(
        "digest", F.expr("sha2(concat(digest, binary(string(depth))), 256)")
    )
    half_exprs = [
        f"bigint(conv(substring(digest, {start}, 16), 16, -10))" for start in (1, 17)
    ]
    turn_deltas = hashed_turns.selectExpr(
        "conv_id", "depth", *half_exprs, "coalesce(bigint(size), 0)"
    )
    root_deltas = (
        ids.dropna().distinct().selectExpr("bigint(conv_id)", "0L", "0L", "0L", "0L")
    )
    deltas = turn_deltas.union(root_deltas).toDF(
        "member", "depth", *_half_columns("step"), "size"
    )
    return deltas.withColumn("band", F.expr(f"greatest(depth - 1, 0) DIV {levels:d}"))


def _resolve_paths(deltas: DataFrame) -> DataFrame:
    """Accumulate the deltas into the hashes of each node, its parent and its ``anchor``.

    The anchor is the node's ancestor at the last level of the previous band. Nodes that descend from the same
    node at the last level of the first band share a ``trunk``.
    """
    band_window = "OVER (PARTITION BY member ORDER BY band)"
    multi_band_deltas = (
        deltas.limit(0) if deltas.filter("band > 0").isEmpty() else deltas
    )
    xor_aggs = aliased_columns(
        **{half: f"bit_xor(step_{half})" for half in _HASH_HALVES}
    )
    band_deltas = multi_band_deltas.groupBy("member", "band").agg(*xor_aggs)
    anchors = band_deltas.selectExpr(
        "member",
        "band",
        *(
            f"bit_xor({half}) {band_window} ^ {half} AS anchor_{half}"
            for half in _HASH_HALVES
        ),
        f"first(high) {band_window} AS trunk",
        f"lead(band) {band_window} IS NULL AS is_last_band",
    )
    depth_window = "OVER (PARTITION BY member, band ORDER BY depth)"
    return (
        deltas.join(
            anchors.filter("band > 0 OR NOT is_last_band"), ["member", "band"], "left"
        )
        .fillna({"is_last_band": True, **dict.fromkeys(_half_columns("anchor"), 0)})
        .withColumns(
            {
                half: F.expr(f"bit_xor(step_{half}) {depth_window} ^ anchor_{half}")
                for half in _HASH_HALVES
            }
        )
        .withColumns(
            {f"parent_{half}": F.expr(f"{half} ^ step_{half}") for half in _HASH_HALVES}
        )
        .withColumn(
            "is_end", F.expr(f"is_last_band AND lead(depth) {depth_window} IS NULL")
        )
        .drop(*_half_columns("step"), "is_last_band")
    )


def _build_node_visits(paths: DataFrame, nodes: DataFrame) -> DataFrame:
    """Join each member's path to its nodes. A ``shard`` is keyed by its band and its top node's smallest member."""
    depth_window = "OVER (PARTITION BY member, band ORDER BY depth)"
    return (
        paths.select("member", "is_end", *_NODE_KEY)
        .join(nodes, _NODE_KEY)
        .selectExpr(
            "*",
            "xxhash64(band, min(conv_id) OVER (PARTITION BY member, band ORDER BY tier RANGE CURRENT ROW)) AS shard",
            f"coalesce(lag(conv_id) {depth_window}, conv_id) AS parent_conv_id",
        )
    )


def _add_deeper_band_totals(
    nodes: DataFrame, sharding: ShardingConfig, scratch: IntermediateTables
) -> DataFrame:
    """Make the bands independent by adding descendant totals to each anchor and removing the edges between bands.

    The anchors form their own tree, shallower by a factor of the band height, over which per-band sums are aggregated.
    """
    levels = sharding.levels
    is_band_start = f"band > 0 AND (depth - 1) % {sharding.levels:d} = 0"
    anchor_key = [
        F.expr(f"band * {levels:d} AS depth"),
        *(F.col(f"anchor_{half}").alias(half) for half in _HASH_HALVES),
    ]
    sum_aggs = aliased_columns(
        children=f"count_if({is_band_start})",
        **{name: f"sum({name})" for name in _SUM_COLUMNS},
    )
    band_sums = (
        nodes.filter("band > 0")
        .groupBy("band", *_half_columns("anchor"))
        .agg(*sum_aggs)
        .select(*anchor_key, "children", *_SUM_COLUMNS)
    )
    anchors = nodes.drop(*_SUM_COLUMNS, *_half_columns("parent")).join(
        band_sums, _NODE_KEY
    )
    anchor_tree = anchors.selectExpr(
        "band AS depth",
        *_HASH_HALVES,
        *(f"anchor_{half} AS parent_{half}" for half in _HASH_HALVES),
        "0L AS tier",
        "trunk AS shard",
        "conv_id",
        "n_children",
        "children",
        *_SUM_COLUMNS,
    )
    totals = subtree_totals(
        anchor_tree, _SUM_COLUMNS, 1, scratch, sharding.queue_capacity
    )
    descendant_totals = totals.selectExpr(
        *_HASH_HALVES,
        "children",
        *(f"{name} AS deeper_{name}" for name in _SUM_COLUMNS),
    )
    anchor_ids = totals.selectExpr(
        *(f"{half} AS parent_{half}" for half in _HASH_HALVES),
        "conv_id AS anchor_conv_id",
    )
    return lookup(
        lookup(nodes, descendant_totals, _HASH_HALVES, "left"),
        anchor_ids,
        _half_columns("parent"),
        "left",
    ).withColumns(
        {
            "n_children": F.expr("coalesce(children, 0)"),
            "parent_conv_id": F.expr("coalesce(anchor_conv_id, parent_conv_id)"),
            **{
                name: F.expr(f"{name} + coalesce(deeper_{name}, 0)")
                for name in _SUM_COLUMNS
            },
            **{
                name: F.expr(f"IF({is_band_start}, 0, {name})")
                for name in _half_columns("parent")
            },
        }
    )


def _digest_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnArrays]:
    def hash_chunks(
        node_key: tuple[int, int], chunks: Iterator[tuple[int, int, str]]
    ) -> tuple[int, int, str]:
        hasher = hashlib.sha256(next(chunks)[2].encode())
        for *_, ids in chunks:
            hasher.update(f",{ids}".encode())
        return *node_key, hasher.hexdigest()

    rows = (
        row
        for batch in batches
        for row in zip(*batch.to_pydict().values(), strict=True)
    )
    for digests in batched(
        (hash_chunks(*group) for group in groupby(rows, itemgetter(0, 1))),
        _DIGESTS_PER_BATCH,
    ):
        yield list(map(list, zip(*digests, strict=True)))


def _half_columns(name: str) -> list[str]:
    return [f"{name}_{half}" for half in _HASH_HALVES]
