"""Test SimHash grouping against an all-pairs comparison, and pigeonring probes against exhaustive bit differences."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.llm.support import reference_connected_components, read_texts_by_id, words_of
from tests.support import assert_rows_equal
from tillmark.llm.jobs import simhash_components
from tillmark.llm.simhash import (
    PigeonringIndex,
    compute_fingerprint,
    group_fingerprints,
)


def reference_simhash(text):
    words = words_of(text)
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_components(fingerprints, max_distance):
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]
    return reference_connected_components(fingerprints, edges)


def test_components_match_brute_force(spark, corpus_dir):
    fingerprints = {
        doc_id: reference_simhash(text)
        for doc_id, text in read_texts_by_id(corpus_dir).items()
    }
    components = brute_force_components(fingerprints, 2)
    assert_rows_equal(
        simhash_components(spark, corpus_dir),
        [(n, f"{fingerprints[n]:016x}", components[n]) for n in fingerprints],
    )


def test_fingerprint_counts_all_shingles_of_long_text():
    assert compute_fingerprint(
        b"a " * 60_000 + b"b " * 70_000, 3
    ) % 2**64 == reference_simhash("b b b")


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_probes_cover_all_differences_within_hamming_distance(distance):
    index = PigeonringIndex(distance)
    bit_flips = [
        bits for count in range(distance + 1) for bits in combinations(range(64), count)
    ]
    differences = np.array(
        [sum(1 << bit for bit in bits) for bits in bit_flips], np.uint64
    )
    found = set()
    for start, mask in index.probes:
        colliding = differences[differences & np.uint64(mask) == 0]
        found.update(colliding[index.viable(colliding, start)].tolist())
    assert len(found) == len(differences)


def test_chain_filter_prunes_pairs_with_same_bucket_key():
    index = PigeonringIndex(2)
    start, mask = index.probes[0]
    differences = np.random.default_rng(0).integers(
        2**64, size=10_000, dtype=np.uint64
    ) & ~np.uint64(mask)
    assert mask.bit_count() >= 38 and len(index.viable(differences, start)) < 100


def test_skewed_bucket_is_tiled_without_losing_edges(spark, many_tasks):
    rng = random.Random(0)
    flippable_bits = [0, 1, 2, 3, 4, 5, 6, 7, 20, 21, 33, 34, 45, 50, 60, 62]
    fingerprints = {
        n: -12345
        ^ sum(1 << bit for bit in rng.sample(flippable_bits, rng.randrange(10)))
        for n in range(300)
    }
    df = spark.createDataFrame(
        list(fingerprints.items()), "doc_id long, fingerprint long"
    )
    result = group_fingerprints(df, 2, block_size=8)
    assert_rows_equal(
        result.drop("fingerprint"), brute_force_components(fingerprints, 2).items()
    )
