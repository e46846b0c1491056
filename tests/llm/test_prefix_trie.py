"""Test the conversation prefix trie against a reference trie whose nodes are tuples of turns."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal
from tillmark.llm import prefix_trie as module
from tillmark.llm.corpus import read_conversations, word_count
from tillmark.llm.prefix_trie import ShardingConfig, build_prefix_trie
from tillmark.llm.time_forward import SpillingQueue


def reference_trie_nodes(turns, extra_conv_ids=()):
    conversations = {conv_id: () for conv_id in extra_conv_ids}
    ids_by_prefix = defaultdict(list)
    cleaned = [
        (key, turn is not None, turn or 0, role or "", text or "")
        for key, turn, role, text in turns
    ]
    for conv_id, _, _, role, text in sorted(
        row for row in cleaned if row[0] is not None
    ):
        conversations[conv_id] = (*conversations.get(conv_id, ()), (role, text))
    for conv_id, conv_turns in sorted(conversations.items()):
        for depth in range(len(conv_turns) + 1):
            ids_by_prefix[conv_turns[:depth]].append(conv_id)
    parents = {prefix[:-1] for prefix in ids_by_prefix if prefix}
    for prefix, ids in ids_by_prefix.items():
        subtree = [node for node in ids_by_prefix if node[: len(prefix)] == prefix]
        yield (
            ids[0],
            len(prefix),
            ids_by_prefix[prefix[:-1]][0] if prefix else None,
            len(ids),
            sum(len(node) == len(prefix) + 1 for node in subtree),
            sum(node not in parents for node in subtree),
            sum(
                (len(ids_by_prefix[node]) - 1) * len(node[-1][1].encode())
                for node in subtree
                if node
            ),
            hashlib.sha256(
                ",".join(
                    str(key) for key in ids if conversations[key] == prefix
                ).encode()
            ).hexdigest(),
        )


def create_turns_df(spark, turns):
    """Create a turns DataFrame with extra columns whose names collide with the operator's internal columns."""
    df = spark.createDataFrame(
        turns, "conv_id long, turn long, role string, text string"
    ).coalesce(3)
    return df.withColumns(
        dict.fromkeys(
            ["depth", "member", "size", "place", "high", "band"], F.lit("extra")
        )
    )


def make_shared_prefix_turns():
    """Generate synthetic chat turns from a small pool of texts, so conversations share prefixes of every length."""
    rng = random.Random(0)
    turns = [(None, 0, "user", "no id")]
    for conv_id in [-(2**63), -5000, -1, 2**63 - 1, *rng.sample(range(20_000), 150)]:
        for turn in range(rng.randint(1, 9)):
            text = rng.choices(["hi", "é", "", None], [12, 2, 1, 1])[0]
            role = rng.choices(["user", "use", None], [20, 1, 1])[0]
            (turn_number,) = rng.choices([turn, 3, None], [20, 1, 1])
            turns += [(conv_id, turn_number, role, text)] * rng.choice([1] * 9 + [2])
    return turns + [(20_001, 0, "a", "bc"), (20_002, 0, "ab", "c")]


def test_nodes_match_reference_trie(spark, sample_dir):
    turns = read_conversations(spark, sample_dir)
    assert_rows_equal(
        build_prefix_trie(turns).with_end_digests(),
        reference_trie_nodes(turns.collect()),
    )


@pytest.mark.parametrize(
    "sharding", [ShardingConfig(), ShardingConfig(4, 100, 3), ShardingConfig(8, 2, 5)]
)
def test_edge_case_turns_match_reference_regardless_of_sharding(
    spark, many_tasks, sharding
):
    turns = make_shared_prefix_turns()
    conv_ids = [30_000, 30_001, -1]
    conversations = spark.createDataFrame(
        [(key,) for key in (*conv_ids, *conv_ids, None)], "conv_id long"
    )
    trie = build_prefix_trie(
        create_turns_df(spark, turns), conversations, sharding=sharding
    )
    assert_rows_equal(trie.with_end_digests(), reference_trie_nodes(turns, conv_ids))


def test_common_prefix_and_long_conversation_do_not_skew_shards(spark, monkeypatch):
    max_shard_sizes = []
    original_subtree_totals = module.subtree_totals

    def spy_subtree_totals(nodes, *args):
        max_shard_sizes.append(
            nodes.groupBy("tier", "shard").count().agg(F.max("count")).first()[0]
        )
        return original_subtree_totals(nodes, *args)

    monkeypatch.setattr(module, "subtree_totals", spy_subtree_totals)
    text_expr = "IF(id % 2 = 0, 'hi', string(id)) AS text"
    short_conversations = spark.range(6000).selectExpr(
        "id DIV 2 AS conv_id", "id AS turn", text_expr
    )
    turns = short_conversations.union(
        spark.range(3000).selectExpr("-1", "id", "'hi'")
    ).withColumn("role", F.lit("user"))
    nodes = build_prefix_trie(
        turns, sharding=ShardingConfig(branches=64, levels=100)
    ).nodes
    assert max(max_shard_sizes) <= 100
    assert_rows_equal(
        nodes.filter("conv_id = -1 AND depth IN (0, 1, 2, 100, 101, 3000)").drop(
            "conv_id", "parent_conv_id"
        ),
        [(0, 3001, 1, 3001, 6000), (1, 3001, 3001, 3001, 6000), (3000, 1, 0, 1, 0)]
        + [(depth, 1, 1, 1, 0) for depth in (2, 100, 101)],
    )


def test_compares_large_texts_in_full_and_supports_word_count_as_size(spark):
    long_text = "word " * 500_000
    turns = create_turns_df(
        spark,
        [
            (1, 0, "user", long_text),
            (2, 0, "user", long_text),
            (3, 0, "user", long_text + "."),
        ],
    )
    root = build_prefix_trie(turns, size=word_count("text")).nodes.filter("depth = 0")
    assert_rows_equal(root, [(1, 0, None, 3, 2, 2, 500_000)])


def test_empty_input_has_root_only_when_conversations_are_provided(spark):
    assert build_prefix_trie(create_turns_df(spark, [])).with_end_digests().isEmpty()
    trie = build_prefix_trie(create_turns_df(spark, []), spark.range(2).toDF("conv_id"))
    assert_rows_equal(trie.with_end_digests(), reference_trie_nodes([], [0, 1]))


def test_queue_preserves_sort_order_across_spills(tmp_path):
    rng, queue, pending = (
        random.Random(0),
        SpillingQueue(str(tmp_path), capacity=1500),
        [],
    )
    for bound in (10, 30, 100):
        entries = [
            (rng.randrange(100), rng.randrange(-(2**63), 2**63)) for _ in range(4000)
        ] + [(50, 0)] * 3
        for entry in entries:
            queue.push(entry)
        pending = sorted(pending + entries)
        expected = [entry for entry in pending if entry < (bound,)]
        assert [queue.pop_before((bound,)) for _ in range(len(expected) + 1)] == [
            *expected,
            None,
        ]
        pending = pending[len(expected) :]
    assert queue.spilled_runs == len(list(tmp_path.iterdir())) >= 6
