"""Near-duplicate embedding detection using an inverted file index with product-quantised residuals (IVF-PQ).

Each vector is encoded in its nearest list and probes the closest few lists. Lookup tables give approximate
distances to the encoded members of those lists, and candidate pairs are verified by exact cosine similarity.
Each member's quantisation error is added to the search radius, so by the triangle inequality quantisation never
causes a false negative. Only the choice of probed lists can, so the probe count is calibrated to a target recall.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmark.functions.columns import aliased_columns
from tillmark.llm.arrays import (
    ColumnArrays,
    to_binary_array,
    to_bytes_and_offsets,
    map_batches,
)
from tillmark.llm.corpus import deduplicate_by_id
from tillmark.llm.quantizer import Quantizer, k_means, nearest_centroids
from tillmark.llm.tiles import (
    compare_tiles,
    assign_tiles,
    assign_component_ids,
    spanning_forest,
)
from tillmark.operators.ranking import top_k
from tillmark.workspace import IntermediateTables, materialize

_IS_VALID_EMBEDDING = "forall(embedding, x -> coalesce(abs(x) < double('inf'), false)) AND exists(embedding, x -> x <> 0)"
_MATCH_SCHEMA = "node long, other long, links long"
# Allows for rounding error in the single-precision lookup tables.
_SIMILARITY_TOLERANCE = 1e-3
_MAX_PRODUCTS_PER_BATCH = 1_000_000
_TRAINING_VECTORS_PER_LIST = 40
_CALIBRATION_SAMPLE_SIZE = 4_000
_PROBES_PER_WAVE = 2


@dataclass(frozen=True)
class IndexConfig:
    """IVF-PQ index settings. The quantiser is fitted on a sample; all vectors are then indexed and searched.

    The sample has ``sample_size`` training vectors plus 4,000 for calibration, regardless of table size. The number
    of lists is about the square root of the vector count, capped at about ``max_lists``. If the sample is too small
    for that many, the rest are trained on the executors, which return only centroids. ``recall`` is the fraction of
    links exactly at the similarity threshold that the probes must find among held-out vectors.

    A task compares two blocks of about ``block_size`` vectors at a time. Lists are searched in waves so that shuffle
    files can be freed in between; a wave covers two probes per vector or ``wave_visits`` probes in total, whichever
    is greater. Neither setting affects the results.
    """

    sample_size: int = 20_000
    subspace_width: int = 8
    recall: float = 0.999
    block_size: int = 1024
    max_lists: int = 32_768
    wave_visits: int = 2_000_000


def find_embedding_duplicates(
    embeddings: DataFrame, min_cosine: float = 0.95, config: IndexConfig = IndexConfig()
) -> DataFrame:
    """Return ``n_links``, ``component_id`` (the connected component's smallest id) and ``kept`` per ``vec_id``.

    Two vectors are linked if the double-precision cosine similarity of their ``embedding`` is at least ``min_cosine``.
    Vectors that are null, empty or zero, or contain a null or non-finite element, have no links. Vectors of different
    dimensions are never linked. Identical vectors are deduplicated before the search and are all linked to each other.
    """
    deduped = deduplicate_by_id(
        embeddings.selectExpr("bigint(vec_id) AS vec_id", "embedding"), "vec_id"
    )
    valid = deduped.filter(_IS_VALID_EMBEDDING)
    with IntermediateTables() as scratch:
        distinct = scratch.store(
            valid.groupBy("embedding").agg(
                *aliased_columns(node="min(vec_id)", copies="count(*)")
            )
        )
        matches_per_dim = [
            _search_neighbors(
                distinct.filter(F.size("embedding") == dim),
                num_vectors,
                min_cosine,
                config,
                scratch,
            )
            for dim, num_vectors in distinct.groupBy(F.size("embedding"))
            .count()
            .filter("count > 1")
            .collect()
        ]
        empty_df = deduped.sparkSession.createDataFrame([], _MATCH_SCHEMA).limit(0)
        matches = scratch.store(reduce(DataFrame.union, matches_per_dim, empty_df))
        components = (
            distinct.join(
                matches.groupBy("node").agg(*aliased_columns(links="sum(links)")),
                "node",
                "left",
            )
            .join(assign_component_ids(matches), "node", "left")
            .selectExpr(
                "embedding",
                "copies - 1 + coalesce(links, 0) AS n_links",
                "nvl(component_id, node) AS component_id",
            )
        )
        invalid = deduped.filter(f"({_IS_VALID_EMBEDDING}) IS NOT TRUE")
        singletons = invalid.selectExpr(
            "vec_id", "0L AS n_links", "vec_id AS component_id"
        )
        result = (
            valid.join(components, "embedding")
            .drop("embedding")
            .unionByName(singletons)
        )
        return materialize(result.selectExpr("*", "vec_id = component_id AS kept"))


def _search_neighbors(
    vectors: DataFrame,
    num_vectors: int,
    min_cosine: float,
    config: IndexConfig,
    scratch: IntermediateTables,
) -> DataFrame:
    """Return a row per tile and linked ``node``, with its ``links`` count there and an ``other`` node in its component."""
    training, held_out = _draw_quantizer_samples(
        vectors, num_vectors, config.sample_size
    )
    num_lists = min(math.isqrt(num_vectors), config.max_lists)
    centroids = k_means(
        training, max(1, min(num_lists, len(training) // _TRAINING_VECTORS_PER_LIST))
    )
    offset = config.sample_size + _CALIBRATION_SAMPLE_SIZE
    extra_size = num_lists * _TRAINING_VECTORS_PER_LIST
    if len(centroids) < num_lists and offset + extra_size <= num_vectors:
        centroids = _split_centroids(
            centroids,
            vectors.filter(
                _sampling_bucket(num_vectors).between(offset, offset + extra_size - 1)
            ),
            num_lists,
        )
    quantizer = Quantizer.fit(training, centroids, config.subspace_width)
    probes = quantizer.sufficient_probes(held_out, min_cosine, config.recall)
    encode = partial(_encode_partition, quantizer, probes)
    schema = f"{vectors.schema.toDDL()}, lists array<int>, codes binary, error float"
    index = scratch.store(map_batches(vectors, encode, schema))
    find_links = partial(_find_tile_links, quantizer, min_cosine)
    num_waves = math.ceil(
        num_vectors * probes / max(config.wave_visits, num_vectors * _PROBES_PER_WAVE)
    )
    wave_dfs = (
        _explode_probes(index).filter(F.col("bucket") % num_waves == wave)
        for wave in range(num_waves)
    )
    tiled = (
        assign_tiles(wave_df, config.block_size, few_buckets=True)
        for wave_df in wave_dfs
    )
    return reduce(
        DataFrame.union,
        (
            scratch.store(compare_tiles(tiles, find_links, _MATCH_SCHEMA))
            for tiles in tiled
        ),
    )


def _explode_probes(index: DataFrame) -> DataFrame:
    """Return a row per vector and probed list. Only the ``active`` row, for its own list, keeps the full ``lists``."""
    exploded = index.selectExpr("*", "explode(lists) AS bucket").withColumn(
        "active", F.expr("bucket = lists[0]")
    )
    return exploded.withColumn("lists", F.expr("IF(active, lists, slice(lists, 1, 1))"))


def _sampling_bucket(num_vectors: int) -> Column:
    """Hash each vector to a bucket in ``[0, num_vectors)``. Disjoint bucket ranges give disjoint samples."""
    return F.pmod(F.xxhash64("node"), F.lit(num_vectors))


def _split_centroids(
    centroids: np.ndarray, sample: DataFrame, num_lists: int
) -> np.ndarray:
    """Refine ``centroids`` into about ``num_lists`` by running k-means on a bounded sample of each cell in a task."""

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnArrays]:
        for batch in batches:
            yield *batch.columns, nearest_centroids(
                _to_unit_vectors(batch["embedding"]), centroids, 1
            )[:, 0]

    def split_cell(cell: pa.Table) -> pa.Table:
        points = _to_unit_vectors(
            cell.sort_by("rank")["embedding"].combine_chunks()
        ).astype(np.float32)
        subcentroids = k_means(
            points, max(1, round(len(points) / _TRAINING_VECTORS_PER_LIST))
        )
        return pa.table({"cell": cell["cell"][:1], "centres": [subcentroids.tobytes()]})

    assigned = map_batches(sample, assign_cells, f"{sample.schema.toDDL()}, cell long")
    max_per_cell = (
        4 * _TRAINING_VECTORS_PER_LIST * math.ceil(num_lists / len(centroids))
    )
    cells = top_k(assigned, ["cell"], [F.xxhash64("node")], max_per_cell).groupBy(
        "cell"
    )
    centroid_rows = sorted(
        cells.applyInArrow(split_cell, "cell long, centres binary").collect()
    )
    return np.frombuffer(
        b"".join(row.centres for row in centroid_rows), np.float32
    ).reshape(-1, centroids.shape[1])


def _draw_quantizer_samples(
    vectors: DataFrame, num_vectors: int, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sample about ``size`` unit vectors, if available, to train the quantiser, plus a held-out calibration set."""
    sampled = vectors.filter(
        _sampling_bucket(num_vectors) < size + _CALIBRATION_SAMPLE_SIZE
    )
    ordered = sampled.orderBy(F.xxhash64("node")).limit(size + _CALIBRATION_SAMPLE_SIZE)
    chunks = filter(len, ordered.toArrow()["embedding"].chunks)
    sample = np.concatenate(
        [_to_unit_vectors(chunk).astype(np.float32) for chunk in chunks]
    )
    num_held_out = min(_CALIBRATION_SAMPLE_SIZE, math.ceil(len(sample) / 5))
    return sample[num_held_out:], sample[:num_held_out]


def _encode_partition(
    quantizer: Quantizer, probes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[ColumnArrays]:
    for batch in batches:
        vectors = _to_unit_vectors(batch["embedding"])
        lists = quantizer.nearest_lists(vectors, probes)
        codes, errors = quantizer.encode(vectors, lists[:, 0])
        row_offsets = np.arange(len(batch) + 1)
        probed_lists = pa.ListArray.from_arrays(row_offsets * probes, lists.ravel())
        yield *batch.columns, probed_lists, to_binary_array(
            codes.ravel(), row_offsets * codes.shape[1]
        ), errors


def _find_tile_links(
    quantizer: Quantizer,
    min_cosine: float,
    tile: pa.RecordBatch,
    members: slice,
    queries: slice,
) -> ColumnArrays:
    nodes, copies, errors = (
        tile[name].to_numpy() for name in ("node", "copies", "error")
    )
    vectors = _to_unit_vectors(tile["embedding"])
    codes = to_bytes_and_offsets(tile["codes"])[0].reshape(len(tile), -1)
    distances = quantizer.squared_distances(
        tile["bucket"][0].as_py(), codes[members], vectors[queries]
    )
    radius = math.sqrt(2 - 2 * min_cosine) + errors[members] + _SIMILARITY_TOLERANCE
    a, b = np.nonzero(
        (distances <= radius[:, None] ** 2) & _owned_pairs_mask(tile, members, queries)
    )
    b += queries.start
    is_match = _cosine_similarities(vectors, a, b) >= min_cosine
    a, b = a[is_match], b[is_match]
    link_counts = (
        np.bincount(a, copies[b], len(tile)) + np.bincount(b, copies[a], len(tile))
    ).astype(np.int64)
    root_nodes = nodes.copy()
    linked, roots = spanning_forest(len(tile), a, b)
    root_nodes[linked] = nodes[roots]
    return (
        nodes[link_counts > 0],
        root_nodes[link_counts > 0],
        link_counts[link_counts > 0],
    )


def _owned_pairs_mask(
    tile: pa.RecordBatch, members: slice, queries: slice
) -> np.ndarray:
    """Return a mask of the pairs this tile owns. A pair compared twice counts only where the member has the smaller id."""
    nodes = tile["node"].to_numpy()
    lists = tile["lists"]
    has_smaller_id = nodes[members, None] < nodes[None, queries]
    if tile["active"][queries.start].as_py():
        return has_smaller_id | (members != queries)
    query_lists, query_list_indices = np.unique(
        _to_matrix(lists[queries])[:, 0], return_inverse=True
    )
    probes_query_list = (_to_matrix(lists[members])[:, :, None] == query_lists).any(
        axis=1
    )
    return has_smaller_id | ~probes_query_list[:, query_list_indices]


def _cosine_similarities(
    vectors: np.ndarray, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    num_batches = len(a) * vectors.shape[1] // _MAX_PRODUCTS_PER_BATCH + 1
    pairs = zip(
        np.array_split(a, num_batches), np.array_split(b, num_batches), strict=True
    )
    return np.concatenate(
        [np.einsum("ij,ij->i", vectors[left], vectors[right]) for left, right in pairs]
    )


def _to_unit_vectors(embeddings: pa.Array) -> np.ndarray:
    vectors = _to_matrix(embeddings).astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _to_matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)
