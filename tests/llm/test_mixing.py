"""Test source mixing against reference targets computed in pure Python."""

import math
from collections import Counter, defaultdict

import pytest

from tests.llm.support import read_document_records, words_of
from tests.support import assert_rows_equal
from tillmark.llm.jobs import source_mix
from tillmark.llm.mixing import mix_sources, repeat_documents


def reference_source_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[rank % 3] for rank, source in enumerate(sources)}
    capped = {}
    while True:
        scale = (1.5 * sizes.total() - sum(capped.values())) / sum(
            weights[name] for name in sizes if name not in capped
        )
        targets = {source: scale * weights[source] for source in sizes} | capped
        newly_capped = {
            source: 2.0 * sizes[source]
            for source in sizes
            if targets[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return targets
        capped |= newly_capped


def test_each_source_is_within_half_a_document_of_target(spark, corpus_dir):
    docs = {
        row["doc_id"]: (row["source"], len(words_of(row["text"] or "")))
        for row in read_document_records(corpus_dir)
    }
    sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for source, size in docs.values():
        sizes[source] += size
        max_doc_sizes[source] = max(max_doc_sizes[source], size)
    targets = reference_source_targets(sizes)
    result_df = source_mix(spark, corpus_dir)

    expected = [
        (doc_id, size, sizes[source], targets[source])
        for doc_id, (source, size) in docs.items()
    ]
    assert_rows_equal(result_df.drop("taken", "copies"), expected)
    for row in result_df.collect():
        assert row.copies in (0, 1, 2) and row.taken == row.copies * row.size
        sampled_sizes[docs[row.doc_id][0]] += row.taken
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= max_doc_sizes[source] / 2
        for source in sizes
    )


def test_exponentially_tilted_rates_meet_targets_regardless_of_partitioning(
    spark, many_tasks
):
    sources = ["hot"] * 6 + ["rare", "rare", None, "unlisted"]
    rows = [(n, "w " * (1 + n * 7 % 23), sources[n % 10]) for n in range(600)] + [
        (600, None, "wordless")
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    weights_df = spark.createDataFrame(
        [("hot", 1), ("rare", 4), (None, 9), ("wordless", 1)],
        "source string, weight int",
    )
    mix_df = mix_sources(docs, weights_df, budget=0.8, max_copies=3)

    by_source = defaultdict(list)
    for row in mix_df.collect():
        assert math.floor(row.rate) <= row.copies <= math.ceil(row.rate)
        by_source[row.source].append(row)
    for source_rows in (by_source["hot"], by_source["rare"]):
        assert sum(row.rate * row.size for row in source_rows) == pytest.approx(
            source_rows[0].target, rel=2e-4
        )
        tilts = [math.log(row.rate) / row.size for row in source_rows if row.rate < 3]
        assert tilts[0] != 0 and tilts == pytest.approx([tilts[0]] * len(tilts))
    assert [
        {row.copies for row in by_source[source]}
        for source in (None, "unlisted", "wordless")
    ] == [{3}, {0}, {1}]
    assert_rows_equal(
        mix_sources(docs.repartition(3), weights_df, budget=0.8, max_copies=3),
        mix_df.collect(),
    )
    assert_rows_equal(
        repeat_documents(docs, mix_df),
        [rows[row.doc_id] for row in mix_df.collect() for _ in range(row.copies)],
    )
