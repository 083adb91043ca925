"""An inverted-file product quantizer (IVF-PQ) for unit vectors (Jégou, Douze and Schmid, 2011), fitted on a sample."""

import math
from dataclasses import dataclass, replace

import numpy as np

_CODEBOOK_SIZE = 256
_SUBSPACE_DIMENSIONS = 4
_MAX_SUBSPACES = 64
_CODEBOOK_SAMPLE_SIZE = 8192
_CALIBRATION_SAMPLE_SIZE = 2048
_KMEANS_STEPS = 8
_ROW_BATCH_SIZE = 2048
_ROUNDING_TOLERANCE = 1e-3


def _partial_squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return ``[point, centroid]`` squared distances, omitting each point's squared norm."""
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    starts = range(0, len(points), _ROW_BATCH_SIZE)
    return np.concatenate(
        [
            _partial_squared_distances(
                points[start : start + _ROW_BATCH_SIZE], centroids
            ).argmin(axis=1)
            for start in starts
        ]
    )


def _update_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Run one k-means iteration, dropping empty clusters."""
    labels = _find_nearest_centroids(points, centroids)
    counts = np.bincount(labels, minlength=len(centroids))
    sums = np.column_stack(
        [np.bincount(labels, column, len(centroids)) for column in points.T]
    )
    return (sums[counts > 0] / counts[counts > 0, None]).astype(np.float32)


def _kmeans(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    centroids = points[rng.permutation(len(points))[:num_clusters]]
    for _ in range(_KMEANS_STEPS):
        centroids = _update_centroids(points, centroids)
    return centroids


def _prune_close_centroids(centroids: np.ndarray, min_distance: float) -> np.ndarray:
    """Drop centroids within ``min_distance`` of an earlier retained one, so dense clusters do not span many lists."""
    is_close = (
        _partial_squared_distances(centroids, centroids)
        + (centroids**2).sum(axis=1)[:, None]
        < min_distance**2
    )
    keep_mask = np.ones(len(centroids), bool)
    for i in range(len(centroids)):
        if keep_mask[i]:
            keep_mask[i + 1 :] &= ~is_close[i, i + 1 :]
    return centroids[keep_mask]


def _split_subspaces(residuals: np.ndarray) -> list[np.ndarray]:
    num_subspaces = min(
        math.ceil(residuals.shape[1] / _SUBSPACE_DIMENSIONS), _MAX_SUBSPACES
    )
    return np.array_split(residuals, num_subspaces, axis=1)


@dataclass(frozen=True)
class Quantizer:
    """An IVF-PQ model: ``centroids`` define the inverted lists, and ``codebooks`` encode residuals per subspace.

    A query probes every list whose boundary with the query's assigned list is within the probe radius, ``reach``.
    """

    centroids: np.ndarray
    codebooks: tuple[np.ndarray, ...] = ()
    reach: float = 0.0

    def home(self, vectors: np.ndarray) -> np.ndarray:
        return _find_nearest_centroids(vectors, self.centroids)

    def borders(self, vectors: np.ndarray, list_ids: np.ndarray) -> np.ndarray:
        """Return ``[vector, list]`` distances to the boundary between each list and the vector's assigned list."""
        partial_distances = _partial_squared_distances(vectors, self.centroids)
        assigned_centroids = self.centroids[list_ids]
        centroid_distances = np.sqrt(
            np.maximum(
                _partial_squared_distances(assigned_centroids, self.centroids)
                + (assigned_centroids**2).sum(axis=1)[:, None],
                1e-12,
            )
        )
        return (
            partial_distances
            - partial_distances[np.arange(len(list_ids)), list_ids][:, None]
        ) / (2 * centroid_distances)

    def encode(
        self, vectors: np.ndarray, list_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ``[vector, subspace]`` PQ codes and each vector's Euclidean reconstruction error."""
        subvectors = _split_subspaces(vectors - self.centroids[list_ids])
        codes = [
            _find_nearest_centroids(subvector, codebook)
            for subvector, codebook in zip(subvectors, self.codebooks)
        ]
        squared_errors = sum(
            ((subvector - codebook[code]) ** 2).sum(axis=1)
            for subvector, codebook, code in zip(subvectors, self.codebooks, codes)
        )
        return np.column_stack(codes).astype(np.uint8), np.sqrt(squared_errors)

    def may_be_within(
        self,
        radius: float,
        queries: np.ndarray,
        list_id: int,
        codes: np.ndarray,
        errors: np.ndarray,
    ) -> np.ndarray:
        """Return a ``[member, query]`` mask of the encoded members of ``list_id`` that may be within ``radius``.

        Distances are summed from one lookup table per subspace. The radius is widened by each member's reconstruction
        error, which bounds the error in its distance, so there are no false negatives.
        """
        residuals = queries - self.centroids[list_id]
        squared_distances = np.tile((residuals**2).sum(axis=1), (len(codes), 1))
        for subvector, codebook, code in zip(
            _split_subspaces(residuals), self.codebooks, codes.T
        ):
            lookup_table = (-2 * codebook) @ subvector.T
            lookup_table += (codebook**2).sum(axis=1)[:, None]
            squared_distances += lookup_table[code]
        return (
            squared_distances <= ((radius + errors + _ROUNDING_TOLERANCE) ** 2)[:, None]
        )


def cosine_to_euclidean(threshold: float) -> float:
    """Convert a cosine similarity to the equivalent Euclidean distance between unit vectors."""
    return math.sqrt(2 - 2 * threshold)


def _calibrate_probe_radius(
    quantizer: Quantizer, sample: np.ndarray, threshold: float, recall: float
) -> float:
    """Return the probe radius that achieves ``recall`` on both sampled and synthetic worst-case neighbours.

    A synthetic neighbour lies exactly at the threshold, in the direction of the difference of two other vectors.
    """
    queries = sample[:_CALIBRATION_SAMPLE_SIZE]
    list_ids = quantizer.home(sample)
    boundary_distances = quantizer.borders(queries, list_ids[: len(queries)])
    directions = np.roll(queries, 1, axis=0) - np.roll(queries, 2, axis=0)
    directions -= queries * (directions * queries).sum(axis=1, keepdims=True)
    directions /= np.maximum(np.linalg.norm(directions, axis=1, keepdims=True), 1e-12)
    synthetic_radii = boundary_distances[
        np.arange(len(queries)),
        quantizer.home(threshold * queries + math.sqrt(1 - threshold**2) * directions),
    ]
    query_idx, neighbour_idx = np.nonzero(
        (queries @ queries.T >= threshold) & ~np.eye(len(queries), dtype=bool)
    )
    observed_radii = np.append(
        boundary_distances[query_idx, list_ids[neighbour_idx]], 0
    )
    return max(
        float(np.quantile(radii, recall, method="higher"))
        for radii in (synthetic_radii, observed_radii)
    )


def fit_quantizer(
    sample: np.ndarray, max_lists: int, threshold: float, recall: float
) -> Quantizer:
    """Fit up to ``max_lists`` inverted lists, the codebooks and the probe radius on randomly ordered unit vectors."""
    rng = np.random.default_rng(0)
    radius = cosine_to_euclidean(threshold)
    quantizer = Quantizer(
        _update_centroids(
            sample, _prune_close_centroids(_kmeans(sample, max_lists, rng), radius / 2)
        )
    )
    codebook_sample = sample[:_CODEBOOK_SAMPLE_SIZE]
    subvectors = _split_subspaces(
        codebook_sample - quantizer.centroids[quantizer.home(codebook_sample)]
    )
    return replace(
        quantizer,
        codebooks=tuple(
            _kmeans(np.ascontiguousarray(subvector), _CODEBOOK_SIZE, rng)
            for subvector in subvectors
        ),
        reach=(
            radius
            if recall >= 1
            else _calibrate_probe_radius(quantizer, sample, threshold, recall)
        )
        + _ROUNDING_TOLERANCE,
    )
