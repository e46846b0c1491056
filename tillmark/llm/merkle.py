"""A Merkle manifest: a root digest for a corpus and an inclusion proof for each document.

Each source's documents are the leaves of one tree, and those trees' roots are the leaves of a top-level tree. Only
every ``stride``-th level is stored. Proofs are built by recomputing the missing levels of each aligned subtree
from its stored descendants, which are few enough to fit in one row along with the recomputed nodes. The path
above a subtree is therefore shuffled once for all of its leaves.

Digests are lowercase hexadecimal SHA-256, and a parent is the digest of its children's concatenated digests.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.functions.columns import aliased_columns
from tillmark.operators.joins import aggregate_for_skew_join
from tillmark.operators.ranking import with_running_total
from tillmark.workspace import IntermediateTables, materialize

LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_DOCUMENTS = "documents"
_SOURCES = "sources"
_SUMMARY = "summary"
# Encodes the source as a non-null key that preserves its sort order, nulls first.
_TREE_KEY_SQL = "coalesce('+' || string(source), '')"
_NODE_KEY_COLUMNS = ["tree", "position"]
_EMPTY_PATH_SQL = "CAST(array() AS ARRAY<STRUCT<before: STRING, after: STRING>>)"


@dataclass(frozen=True)
class TreeShape:
    """Tree layout: a parent has up to ``arity`` children, and every ``stride``-th level is stored, from the leaves up."""

    arity: int = 16
    stride: int = 2

    def __post_init__(self) -> None:
        if self.arity < 2 or self.stride < 1 or self.span > 1 << 16:
            raise ValueError(
                "arity must be at least 2, stride at least 1, and arity ** stride at most 65,536"
            )

    @property
    def span(self) -> int:
        """The number of stored descendants in a full subtree."""
        return self.arity**self.stride


@dataclass(frozen=True, eq=False)
class Manifest:
    """A stored manifest. Tiers are the stored levels of the per-source trees and of the top-level tree."""

    root: str | None
    shape: TreeShape
    fields: Sequence[str]
    document_tiers: Sequence[DataFrame]
    source_tiers: Sequence[DataFrame]

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> Manifest:
        """Load a complete manifest that ``write_manifest`` wrote to ``location``, in this or another application."""
        summary = spark.read.parquet(f"{location}/{_SUMMARY}").first()
        shape = TreeShape(summary.arity, summary.stride)
        tiers = (
            [
                spark.read.parquet(_tier_path(f"{location}/{forest}", tier, shape))
                for tier in range(summary[forest])
            ]
            for forest in (_DOCUMENTS, _SOURCES)
        )
        return cls(summary.root, shape, summary.fields, *tiers)

    def proofs(self, doc_ids_df: DataFrame | None = None) -> DataFrame:
        """Return each leaf's ``doc_id``, ``leaf`` digest, source ``subroot`` and inclusion ``proof``.

        A proof lists, from leaf to root, the concatenated sibling digests ``before`` and ``after`` each node.
        If ``doc_ids_df`` is given, only leaves with a matching ``doc_id`` are returned, and only the subtrees on
        their paths are recomputed. Ids that are null or not in the manifest produce no rows.
        """
        tiers = self.document_tiers[:-1]
        if doc_ids_df is None:
            return self._proofs_of(tiers)
        leaves_df = materialize(
            tiers[0].join(doc_ids_df.select("doc_id"), "doc_id", "semi")
        )
        pruned_tiers = [
            _filter_to_proof_subtrees(leaves_df, nodes_df, tier, self.shape)
            for tier, nodes_df in enumerate(tiers)
        ]
        return self._proofs_of(pruned_tiers).join(
            leaves_df.select("doc_id"), "doc_id", "semi"
        )

    def verify(self, docs: DataFrame) -> DataFrame:
        """Return ``proofs`` with a ``folded_root`` recomputed from each leaf's row in ``docs`` and a ``verified`` flag.

        Each leaf is matched to a row with the same content, falling back to the row with the smallest digest among
        those with the same id. An unmatched leaf has a null ``folded_root`` and is not verified.
        """
        input_leaves_df = materialize(_build_leaves(docs, self.fields))
        by_digest_df = aggregate_for_skew_join(
            input_leaves_df, ["digest"], is_intact="count(*) > 0"
        )
        by_id_df = aggregate_for_skew_join(
            input_leaves_df, ["doc_id"], other_digest="min(digest)"
        )
        joined_leaves_df = (
            self.document_tiers[0]
            .join(by_digest_df, "digest", "left")
            .join(by_id_df, "doc_id", "left")
            .selectExpr(
                *_NODE_KEY_COLUMNS,
                "doc_id",
                "digest",
                "IF(is_intact, digest, other_digest) AS presented",
            )
        )
        proofs_df = self._proofs_of([joined_leaves_df, *self.document_tiers[1:-1]])
        recomputed_df = proofs_df.withColumn(
            "folded_root", compute_root_from_proof("presented", "proof")
        ).drop("presented")
        return recomputed_df.withColumn(
            "verified", F.col("folded_root").eqNullSafe(self.root)
        )

    def unlisted(self, docs: DataFrame) -> DataFrame:
        """Return the ``doc_id`` and ``digest`` of rows in ``docs`` added or changed since the manifest was written."""
        stored_digests_df = aggregate_for_skew_join(
            self.document_tiers[0], ["digest"], copies="count(*)"
        )
        return (
            _build_leaves(docs, self.fields)
            .join(stored_digests_df, "digest", "anti")
            .select("doc_id", "digest")
        )

    def changes_since(self, previous: Manifest) -> DataFrame:
        """Return each ``doc_id`` whose rows differ from ``previous``, with its ``change``: added, removed or changed.

        No documents are read, and aligned subtrees with matching stored roots are skipped. An extra duplicate counts
        as added, and all null ids count as one id. Raises ``ValueError`` if the shapes or fields differ.
        """
        if (self.shape, list(self.fields)) != (previous.shape, list(previous.fields)):
            raise ValueError(
                "Only manifests of the same shape and fields can be compared"
            )
        changed_subtrees_df = _multiset_diff(
            self.document_tiers[1],
            previous.document_tiers[1],
            [*_NODE_KEY_COLUMNS, "digest"],
        )
        first_leaves_df = materialize(
            changed_subtrees_df.selectExpr(
                "tree", f"position * {self.shape.span:d} AS position"
            )
        )
        current_df, previous_df = (
            _filter_to_proof_subtrees(
                first_leaves_df, manifest.document_tiers[0], 0, self.shape
            )
            for manifest in (self, previous)
        )
        change_sql = "CASE WHEN min(surplus) > 0 THEN 'added' WHEN max(surplus) < 0 THEN 'removed' ELSE 'changed' END"
        return (
            _multiset_diff(current_df, previous_df, ["doc_id", "digest"])
            .groupBy("doc_id")
            .agg(*aliased_columns(change=change_sql))
        )

    def damage(self) -> DataFrame:
        """Return the stored nodes that are missing, duplicated, or inconsistent with the tier below them.

        Each row gives the ``part`` of the manifest that holds the node, and its ``tree`` and ``position`` there.
        An empty result means that every stored digest is consistent with the root.
        """
        subroots_df = _assign_positions(
            _subroots_to_leaves(self.document_tiers[-1]), "source"
        )
        root_df = subroots_df.sparkSession.range(1).select(
            *aliased_columns(tree="''", position="id", digest=F.lit(self.root))
        )
        comparisons = {
            _tier_path(_SOURCES, 0, self.shape): (self.source_tiers[0], subroots_df),
            _SUMMARY: (root_df.dropna(), self.source_tiers[-1]),
        }
        for forest, tiers in (
            (_DOCUMENTS, self.document_tiers),
            (_SOURCES, self.source_tiers),
        ):
            for tier, (lower_df, stored_df) in enumerate(pairwise(tiers), 1):
                comparisons[_tier_path(forest, tier, self.shape)] = (
                    stored_df,
                    _next_tier(lower_df, self.shape),
                )
        mismatch_dfs = [
            _multiset_diff(
                *comparisons[part], [*_NODE_KEY_COLUMNS, "digest"]
            ).withColumn("part", F.lit(part))
            for part in comparisons
        ]
        return (
            reduce(DataFrame.union, mismatch_dfs)
            .select("part", *_NODE_KEY_COLUMNS)
            .distinct()
        )

    def _proofs_of(self, tiers: Sequence[DataFrame]) -> DataFrame:
        root_df = self.source_tiers[-1].selectExpr(
            *_NODE_KEY_COLUMNS, f"{_EMPTY_PATH_SQL} AS proof"
        )
        subroots_df = _propagate_proofs(root_df, self.source_tiers[:-1], self.shape)
        tree_roots_df = subroots_df.selectExpr(
            "source AS tree", "0L AS position", "digest AS subroot", "proof"
        )
        return (
            _propagate_proofs(tree_roots_df, tiers, self.shape)
            .drop(*_NODE_KEY_COLUMNS)
            .withColumnRenamed("digest", "leaf")
        )


def write_manifest(
    docs: DataFrame,
    location: str,
    shape: TreeShape = TreeShape(),
    fields: Sequence[str] = LEAF_FIELDS,
) -> Manifest:
    """Write the manifest of ``docs`` to a new ``location``. Texts are read once and never shuffled.

    Every row becomes a leaf, including duplicates. Within a ``source``, leaves are sorted by ``doc_id``, nulls first,
    and then by digest. Sources are sorted bytewise, nulls first. The last sibling group of a level may be partial,
    even a single node, but a single-node tree is its own root. A leaf hashes only its row's ``fields`` and
    distinguishes nulls from empty strings. An empty table has no root and no proofs.
    """
    spark = docs.sparkSession
    with IntermediateTables() as intermediates:
        leaves_df = intermediates.store(
            _build_leaves(
                docs,
                fields,
                *aliased_columns(tree=_TREE_KEY_SQL, copy="spark_partition_id()"),
            )
        )
        indexed_df = _assign_positions(leaves_df, "doc_id", "digest", "copy").drop(
            "copy"
        )
        document_tiers = _write_tree_levels(
            indexed_df, f"{location}/{_DOCUMENTS}", shape
        )
    source_tiers = _write_tree_levels(
        _assign_positions(_subroots_to_leaves(document_tiers[-1]), "source"),
        f"{location}/{_SOURCES}",
        shape,
    )
    metadata = {
        _DOCUMENTS: len(document_tiers),
        _SOURCES: len(source_tiers),
        "fields": list(fields),
        **vars(shape),
    }
    summary_df = source_tiers[-1].select(
        *aliased_columns(
            root="max(digest)", **{name: F.lit(metadata[name]) for name in metadata}
        )
    )
    summary_df.write.parquet(f"{location}/{_SUMMARY}")
    return Manifest.open(spark, location)


def leaf_digest(fields: Sequence[str] = LEAF_FIELDS) -> Column:
    """Return the digest of a row's fields, each encoded as ``<byte length>:<text>``, or ``-`` if null."""
    string_columns = [F.col(name).cast("string") for name in fields]
    encoded_columns = [
        F.coalesce(
            F.concat(F.octet_length(column).cast("string"), F.lit(":"), column),
            F.lit("-"),
        )
        for column in string_columns
    ]
    return F.sha2(F.concat(*encoded_columns), 256)


def compute_root_from_proof(leaf_col: str, proof_col: str) -> Column:
    """Compute the root from a leaf digest and its proof, without reading the manifest."""
    return F.aggregate(
        proof_col,
        leaf_col,
        lambda digest, step: F.sha2(
            F.concat(step["before"], digest, step["after"]), 256
        ),
    )


def _build_leaves(
    docs: DataFrame, fields: Sequence[str], *extra_columns: Column
) -> DataFrame:
    return docs.select(
        *extra_columns,
        *aliased_columns(doc_id="bigint(doc_id)", digest=leaf_digest(fields)),
    )


def _assign_positions(nodes_df: DataFrame, *order_by: str) -> DataFrame:
    """Add each node's ``position`` in its tree. Numbering is distributed across tasks, however large the tree is."""
    numbered_df = with_running_total(
        nodes_df.withColumn("one", F.lit(1)), ["tree"], order_by, "one"
    )
    return numbered_df.drop("one").withColumnRenamed("before", "position")


def _write_tree_levels(
    nodes_df: DataFrame, folder: str, shape: TreeShape
) -> list[DataFrame]:
    """Write ``nodes_df`` and every ``stride``-th level above it (at least one) until each tree is a single node.

    A tree that reaches its root before the others repeats that node in all higher tiers.
    """

    def write_tier(level_df: DataFrame, tier: int) -> DataFrame:
        level_df.write.parquet(
            path := _tier_path(folder, tier, shape), compression="zstd"
        )
        return level_df.sparkSession.read.schema(level_df.schema).parquet(path)

    tiers = [write_tier(nodes_df, 0)]
    max_position = tiers[0].agg(F.max("position")).first()[0] or 1
    while max_position:
        tiers.append(write_tier(_next_tier(tiers[-1], shape), len(tiers)))
        max_position //= shape.span
    return tiers


def _next_tier(nodes_df: DataFrame, shape: TreeShape) -> DataFrame:
    """Compute the tier above ``nodes_df``."""
    return _build_subtrees(
        nodes_df.select(*_NODE_KEY_COLUMNS, "digest"), shape
    ).selectExpr(*_NODE_KEY_COLUMNS, f"level_{shape.stride}[0] AS digest")


def _subroots_to_leaves(subroots_df: DataFrame) -> DataFrame:
    return subroots_df.selectExpr("'' AS tree", "tree AS source", "digest")


def _multiset_diff(
    left_df: DataFrame, right_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the values of ``columns`` whose row counts differ, with ``surplus`` as the left count minus the right."""
    signed_df = left_df.selectExpr(*columns, "1 AS sign").union(
        right_df.selectExpr(*columns, "-1")
    )
    return (
        signed_df.groupBy(*columns)
        .agg(*aliased_columns(surplus="sum(sign)"))
        .filter("surplus <> 0")
    )


def _filter_to_proof_subtrees(
    leaves_df: DataFrame, nodes_df: DataFrame, tier: int, shape: TreeShape
) -> DataFrame:
    """Keep the nodes of a tier that share an aligned subtree with one of the given leaves or their ancestors."""
    required_subtrees_df = leaves_df.selectExpr(
        "tree", f"position DIV {shape.span ** (tier + 1):d} AS subtree"
    ).distinct()
    keyed_nodes_df = nodes_df.withColumn(
        "subtree", F.expr(f"position DIV {shape.span:d}")
    )
    return keyed_nodes_df.join(required_subtrees_df, ["tree", "subtree"], "semi").drop(
        "subtree"
    )


def _propagate_proofs(
    proofs_df: DataFrame, tiers: Sequence[DataFrame], shape: TreeShape
) -> DataFrame:
    """Return the first tier's nodes with their ``proof``, given ``proofs_df`` for the nodes just above the last tier.

    Any other columns of ``proofs_df`` are passed through unchanged.
    """
    passthrough_columns = [
        name for name in proofs_df.columns if name not in (*_NODE_KEY_COLUMNS, "proof")
    ]
    steps_sql = ", ".join(
        _proof_step_sql(level, shape) for level in range(shape.stride)
    )
    members_sql = f"transform(members, (member, n) -> named_struct('member', member, 'steps', concat({steps_sql})))"
    for tier_df in reversed(tiers):
        proofs_df = (
            _build_subtrees(tier_df, shape)
            .join(
                proofs_df.select(*_NODE_KEY_COLUMNS, *passthrough_columns, "proof"),
                _NODE_KEY_COLUMNS,
            )
            .selectExpr("tree", *passthrough_columns, "proof", f"inline({members_sql})")
            .selectExpr(
                "tree",
                "member.*",
                *passthrough_columns,
                "concat(steps, proof) AS proof",
            )
        )
    return proofs_df


def _build_subtrees(nodes_df: DataFrame, shape: TreeShape) -> DataFrame:
    """Return one row per aligned subtree: its ``position`` in the next tier, its ``members`` and each level's digests."""
    member_fields_sql = ", ".join(
        [
            "position",
            *(name for name in nodes_df.columns if name not in _NODE_KEY_COLUMNS),
        ]
    )
    subtrees_df = (
        nodes_df.groupBy("tree", F.expr(f"position DIV {shape.span:d} AS subtree"))
        .agg(
            *aliased_columns(
                members=f"sort_array(collect_list(struct({member_fields_sql})))"
            )
        )
        .selectExpr(
            "tree", "subtree AS position", "members", "members.digest AS level_0"
        )
    )
    for level in range(shape.stride):
        children_sql = f"slice(level_{level}, start, {shape.arity:d})"
        starts_sql = f"sequence(1, size(level_{level}), {shape.arity:d})"
        parents_sql = f"transform({starts_sql}, start -> sha2(array_join({children_sql}, ''), 256))"
        subtrees_df = subtrees_df.selectExpr(
            "*",
            f"IF({_is_root_sql(level)}, level_{level}, {parents_sql}) AS level_{level + 1}",
        )
    return subtrees_df


def _is_root_sql(level: int) -> str:
    """Return a SQL predicate that checks whether ``level`` holds only the tree's root.

    Below the top of a subtree, a single node that is also first in its level must be that level's only node.
    """
    return f"position = 0 AND size(level_{level}) = 1"


def _proof_step_sql(level: int, shape: TreeShape) -> str:
    """Return SQL for the proof step, if any, of the ancestor at ``level`` of the subtree's member at index ``n``."""
    node_index_sql = f"int(n DIV {shape.arity**level:d})"
    sibling_index_sql = f"{node_index_sql} % {shape.arity:d}"
    before_sql = f"array_join(slice(level_{level}, {node_index_sql} - {sibling_index_sql} + 1, {sibling_index_sql}), '')"
    after_sql = f"array_join(slice(level_{level}, {node_index_sql} + 2, {shape.arity - 1:d} - {sibling_index_sql}), '')"
    return f"IF({_is_root_sql(level)}, {_EMPTY_PATH_SQL}, array(named_struct('before', {before_sql}, 'after', {after_sql})))"


def _tier_path(folder: str, tier: int, shape: TreeShape) -> str:
    return f"{folder}/level-{tier * shape.stride:02d}"
