"""An inverted-file product quantiser (IVF-PQ) for unit vectors (Jegou, Douze and Schmid, 2011)."""

import math
from typing import NamedTuple

import numpy as np

SUBSPACE_WIDTH = 4
CODEWORDS = 256
HOLDOUT_SIZE = 2048
_BATCH_ROWS = 1024
_POINTS_PER_CENTROID = 32


def _nearest_centroids(
    points: np.ndarray, centroids: np.ndarray, k: int = 1
) -> np.ndarray:
    """Return the indices of each point's ``k`` nearest centroids, nearest first."""
    nearest = np.empty((len(points), k), np.int32)
    half_sq_norms = (centroids**2).sum(axis=1) / 2
    for start in range(0, len(points), _BATCH_ROWS):
        distances = half_sq_norms - points[start : start + _BATCH_ROWS] @ centroids.T
        order = (
            distances.argmin(axis=1)[:, None]
            if k == 1
            else distances.argsort(axis=1, kind="stable")
        )
        nearest[start : start + _BATCH_ROWS] = order[:, :k]
    return nearest


def _update_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Recompute each centroid as the mean of its assigned points. Centroids of empty clusters are unchanged."""
    assignments = _nearest_centroids(points, centroids)[:, 0]
    sums = np.zeros_like(centroids)
    sizes = np.bincount(assignments, minlength=len(centroids))[:, None]
    np.add.at(sums, assignments, points)
    return np.divide(sums, sizes, out=centroids.copy(), where=sizes > 0)


def _fit_k_means(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    points = rng.permutation(points)[: n_clusters * _POINTS_PER_CENTROID]
    centroids = points[:n_clusters]
    for _ in range(8):
        centroids = _update_centroids(points, centroids)
    return centroids


def _merge_similar_centroids(
    vectors: np.ndarray, centroids: np.ndarray, min_cosine: float
) -> np.ndarray:
    """Merge centroids that split one cluster of near-duplicates, which would inflate every vector's probe count.

    The dot product of two centroids is the mean cosine similarity between their members.
    """
    is_similar = centroids @ centroids.T >= min_cosine
    keep_mask = np.zeros(len(centroids), bool)
    for i, similar_mask in enumerate(is_similar):
        keep_mask[i] = not (similar_mask & keep_mask).any()
    return (
        centroids
        if keep_mask.all()
        else _update_centroids(vectors, centroids[keep_mask])
    )


def _split_subspaces(vectors: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(
        vectors.reshape(len(vectors), -1, SUBSPACE_WIDTH).swapaxes(0, 1)
    )


def _estimate_probe_count(
    unit_vectors: np.ndarray,
    centroids: np.ndarray,
    min_cosine: float,
    recall: float,
    rng: np.random.Generator,
) -> int:
    """Estimate how many lists to probe to reach ``recall`` on worst-case neighbours, those exactly at ``min_cosine``."""
    orthogonal = rng.standard_normal(unit_vectors.shape, np.float32)
    orthogonal -= unit_vectors * (orthogonal * unit_vectors).sum(axis=1, keepdims=True)
    neighbours = min_cosine * unit_vectors + math.sqrt(
        1 - min_cosine**2
    ) * orthogonal / np.linalg.norm(orthogonal, axis=1, keepdims=True)
    probe_ranks = (
        _nearest_centroids(unit_vectors, centroids, len(centroids))
        == _nearest_centroids(neighbours, centroids)
    ).argmax(axis=1)
    return int(np.quantile(probe_ranks, recall, method="higher")) + 1


class Quantiser(NamedTuple):
    centroids: np.ndarray
    codebooks: np.ndarray
    probes: int

    @property
    def width(self) -> int:
        return self.centroids.shape[1]

    def encode(
        self, unit_vectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each vector's lists to probe (assigned list first), residual PQ code and quantisation error."""
        list_ids = _nearest_centroids(unit_vectors, self.centroids, self.probes)
        subvectors = _split_subspaces(unit_vectors - self.centroids[list_ids[:, 0]])
        codes = [
            _nearest_centroids(subvector, codebook)[:, 0]
            for subvector, codebook in zip(subvectors, self.codebooks)
        ]
        squared_errors = sum(
            ((subvector - codebook[code]) ** 2).sum(axis=1)
            for subvector, codebook, code in zip(subvectors, self.codebooks, codes)
        )
        return (
            list_ids,
            np.column_stack(codes).astype(np.uint8),
            np.sqrt(squared_errors),
        )

    def cosines(self, unit_vectors: np.ndarray, list_ids: np.ndarray) -> np.ndarray:
        """Compute each vector's cosine similarity to the centroids of its ``list_ids``, in double precision."""
        unit_centroids = self.centroids.astype(np.float64)
        unit_centroids /= np.linalg.norm(unit_centroids, axis=1, keepdims=True).clip(
            np.finfo(float).tiny
        )
        return np.column_stack(
            [
                np.einsum("ij,ij->i", unit_vectors, unit_centroids[ids])
                for ids in list_ids.T
            ]
        )

    def distances(
        self, list_id: int, codes: np.ndarray, queries: np.ndarray
    ) -> np.ndarray:
        """Compute squared asymmetric distances from encoded vectors (rows) to exact queries (columns) by table lookup."""
        residuals = (queries - self.centroids[list_id]).astype(np.float32)
        squared_distances = np.tile((residuals**2).sum(axis=1), (len(codes), 1))
        for subvector, codebook, code in zip(
            _split_subspaces(residuals), self.codebooks, codes.T
        ):
            lookup_table = (-2 * codebook) @ subvector.T
            lookup_table += (codebook**2).sum(axis=1, keepdims=True)
            squared_distances += lookup_table[code]
        return squared_distances


def train_quantiser(
    unit_vectors: np.ndarray, n_lists: int, min_cosine: float, recall: float, seed: int
) -> Quantiser:
    """Train a quantiser on sampled unit vectors whose dimension is a multiple of ``SUBSPACE_WIDTH``.

    ``HOLDOUT_SIZE`` vectors, capped at half the sample, are held out to estimate the probe count. Training vectors
    are closer to their centroids than unseen vectors are, so using them would greatly underestimate it. If
    ``recall`` is 1 or the holdout set is empty, every list is probed.
    """
    unit_vectors = unit_vectors.astype(np.float32)
    rng = np.random.default_rng(seed)
    holdout, train_vectors = np.split(
        rng.permutation(unit_vectors), [min(HOLDOUT_SIZE, len(unit_vectors) // 2)]
    )
    centroids = _merge_similar_centroids(
        train_vectors, _fit_k_means(train_vectors, n_lists, rng), min_cosine
    )
    residuals = (
        unit_vectors - centroids[_nearest_centroids(unit_vectors, centroids)[:, 0]]
    )
    codebooks = np.array(
        [
            _fit_k_means(subvector, CODEWORDS, rng)
            for subvector in _split_subspaces(residuals)
        ]
    )
    if recall == 1 or not len(holdout):
        return Quantiser(centroids, codebooks, len(centroids))
    queries = holdout[np.arange(HOLDOUT_SIZE) % len(holdout)]
    return Quantiser(
        centroids,
        codebooks,
        _estimate_probe_count(queries, centroids, min_cosine, recall, rng),
    )
