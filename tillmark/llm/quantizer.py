"""An inverted-file product quantizer (IVF-PQ; Jégou, Douze and Schmid, 2011) for unit vectors."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

_NUM_CODEWORDS = 256
_KMEANS_ITERATIONS = 8
_DISTANCES_PER_BATCH = 2_000_000
_SAMPLE_PAIRS = 4_000


@dataclass(frozen=True)
class Quantizer:
    """Assigns each vector to the inverted list of its nearest centroid and encodes the residual.

    The residual is split into subspaces, and each subvector is encoded as the nearest codeword in its codebook.
    ``codebooks`` has shape (subspace, codeword, dimension).
    """

    centroids: np.ndarray
    codebooks: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, centroids: np.ndarray, subspace_width: int
    ) -> Quantizer:
        """Train the codebooks on the residuals between a sample and its nearest ``centroids``."""
        subvectors = _split_into_subspaces(
            sample - centroids[nearest_centroids(sample, centroids, 1)[:, 0]],
            subspace_width,
        )
        return cls(
            centroids,
            np.stack([k_means(subspace, _NUM_CODEWORDS) for subspace in subvectors]),
        )

    def nearest_lists(self, vectors: np.ndarray, count: int) -> np.ndarray:
        """Return the ``count`` nearest inverted lists for each vector, starting with its assigned list."""
        return nearest_centroids(vectors.astype(np.float32), self.centroids, count)

    def encode(
        self, vectors: np.ndarray, list_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the codes, one byte per vector and subspace, and each vector's reconstruction error."""
        subvectors = _split_into_subspaces(
            vectors - self.centroids[list_ids], self.codebooks.shape[2]
        )
        codes = np.stack(
            [
                nearest_centroids(subspace, codebook, 1)[:, 0]
                for subspace, codebook in zip(subvectors, self.codebooks, strict=True)
            ]
        )
        errors = subvectors - np.take_along_axis(
            self.codebooks, codes[:, :, None], axis=1
        )
        return np.ascontiguousarray(codes.T, np.uint8), np.sqrt(
            (errors**2).sum(axis=(0, 2))
        )

    def squared_distances(
        self, list_id: int, codes: np.ndarray, queries: np.ndarray
    ) -> np.ndarray:
        """Return squared distances from a list's encoded vectors to exact queries, using one lookup table per subspace."""
        subvectors = _split_into_subspaces(
            queries - self.centroids[list_id], self.codebooks.shape[2]
        )
        distances = np.zeros((len(codes), len(queries)), np.float32)
        for subspace, codebook, subspace_codes in zip(
            subvectors, self.codebooks, codes.T, strict=True
        ):
            lookup_table = (
                (codebook**2).sum(axis=1)[:, None]
                - 2 * codebook @ subspace.T
                + (subspace**2).sum(axis=1)
            )
            distances += lookup_table[subspace_codes]
        return distances

    def sufficient_probes(
        self, sample: np.ndarray, cosine: float, recall: float
    ) -> int:
        """Estimate how many lists each vector must probe to reach ``recall`` for pairs with similarity exactly ``cosine``.

        Synthetic neighbors are generated by rotating sample vectors towards others. A pair is found if either side
        probes the other's list; more similar pairs have higher recall. The sample must be held out from
        training: training vectors lie unusually close to their centroids and need fewer probes than other vectors.
        """
        rng = np.random.default_rng(0)
        vectors, targets = sample[rng.integers(len(sample), size=(2, _SAMPLE_PAIRS))]
        targets = targets + rng.normal(scale=1e-3, size=targets.shape)
        orthogonal = targets - vectors * (vectors * targets).sum(axis=1, keepdims=True)
        orthogonal /= np.maximum(
            np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-12
        )
        neighbors = cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal
        num_probes = 1
        while num_probes < len(self.centroids):
            vector_lists = self.nearest_lists(vectors, num_probes)
            neighbor_lists = self.nearest_lists(neighbors, num_probes)
            if (
                (vector_lists == neighbor_lists[:, :1])
                | (neighbor_lists == vector_lists[:, :1])
            ).any(axis=1).mean() >= recall:
                break
            num_probes = min(math.ceil(1.25 * num_probes), len(self.centroids))
        return num_probes


def _split_into_subspaces(vectors: np.ndarray, width: int) -> np.ndarray:
    """Zero-pad the vectors to a multiple of ``width`` and reshape them to (subspace, vector, dimension)."""
    padded = np.pad(
        vectors.astype(np.float32), ((0, 0), (0, -vectors.shape[1] % width))
    )
    return np.ascontiguousarray(padded.reshape(len(vectors), -1, width).swapaxes(0, 1))


def nearest_centroids(
    points: np.ndarray, centroids: np.ndarray, count: int
) -> np.ndarray:
    """Return the indices of each point's ``count`` nearest centroids, nearest first."""
    half_norms = (centroids**2).sum(axis=1) / 2
    batch_size = max(1, _DISTANCES_PER_BATCH // len(centroids))
    results = []
    for start in range(0, len(points), batch_size):
        distance_scores = half_norms - points[start : start + batch_size] @ centroids.T
        results.append(
            distance_scores.argmin(axis=1)[:, None]
            if count == 1
            else distance_scores.argsort(axis=1)[:, :count].copy()
        )
    return np.concatenate(results)


def k_means(points: np.ndarray, num_clusters: int) -> np.ndarray:
    """Fit up to ``num_clusters`` centroids with Lloyd's algorithm. Deterministic for the same points in the same order."""
    centroids = points[np.random.default_rng(0).permutation(len(points))[:num_clusters]]
    for _ in range(_KMEANS_ITERATIONS):
        assignments = nearest_centroids(points, centroids, 1)[:, 0]
        sizes = np.bincount(assignments, minlength=len(centroids))
        sums = np.stack(
            [np.bincount(assignments, column, len(centroids)) for column in points.T],
            axis=1,
        )
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids
