"""Cluster stays by their pattern of organ failure.

Four scores from 0 to 4 give only 625 distinct points. Spark counts the stays at each point, and weighted k-means
on those points is equivalent to k-means on all stays while requiring only one pass over the data.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.rules import SCORE_COLUMNS
from wardlens.schemas import STAY_KEY
from wardlens.sources.scratch import materialize

_SEVERITY_BANDS = (5, 8, 11)  # total scores at which the next band begins
_CLUSTERS = len(_SEVERITY_BANDS) + 1
_RANDOM_STARTS = 20


def _squared_centroid_distances(
    points: np.ndarray, weights: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Return the squared distance from each point to each weighted centroid, or infinity for an empty cluster."""
    sq_distances = np.full((len(points), _CLUSTERS), np.inf)
    for cluster in np.unique(labels):
        in_cluster = labels == cluster
        sq_distances[:, cluster] = (
            (
                points
                - np.average(points[in_cluster], axis=0, weights=weights[in_cluster])
            )
            ** 2
        ).sum(axis=1)
    return sq_distances


def _run_lloyd_iterations(
    points: np.ndarray, weights: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm from initial labels and return each point's final label and squared centroid distance."""
    while True:
        sq_distances = _squared_centroid_distances(points, weights, labels)
        assigned_sq_distances = sq_distances[np.arange(len(points)), labels]
        has_closer_centroid = sq_distances.min(axis=1) < assigned_sq_distances - 1e-12
        empty_clusters = np.setdiff1d(np.arange(_CLUSTERS), labels)
        if has_closer_centroid.any():
            labels = np.where(has_closer_centroid, sq_distances.argmin(axis=1), labels)
        elif len(empty_clusters) and assigned_sq_distances.max() > 1e-12:
            labels = np.where(
                np.arange(len(points)) == assigned_sq_distances.argmax(),
                empty_clusters[0],
                labels,
            )
        else:
            return labels, assigned_sq_distances


def _k_means(points: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowest-inertia k-means run. One run starts from the severity bands, so the fit is at least as good."""
    rng = np.random.default_rng(0)
    band_labels = np.digitize(points.sum(axis=1), _SEVERITY_BANDS)
    initial_labels = [
        band_labels,
        *rng.integers(_CLUSTERS, size=(_RANDOM_STARTS, len(points))),
    ]
    return min(
        (_run_lloyd_iterations(points, weights, labels) for labels in initial_labels),
        key=lambda result: weights @ result[1],
    )


def assign_phenotypes(stays: DataFrame) -> DataFrame:
    """Assign each stay a ``phenotype`` from 0 to 3 and compute its distance from that phenotype's centroid."""
    stays = materialize(
        stays.select(*STAY_KEY, *SCORE_COLUMNS).fillna(0, SCORE_COLUMNS), "scores"
    )
    patterns = (
        stays.groupBy(SCORE_COLUMNS).count().toPandas().sort_values(SCORE_COLUMNS)
    )
    labels, sq_distances = np.zeros(0), np.zeros(0)
    if len(patterns):
        labels, sq_distances = _k_means(
            patterns[SCORE_COLUMNS].to_numpy(), patterns["count"].to_numpy()
        )
    patterns = patterns.assign(
        phenotype=labels.astype("int32"), centre_distance=np.sqrt(sq_distances)
    )
    phenotype_lookup = stays.sparkSession.createDataFrame(
        pa.Table.from_pandas(patterns, preserve_index=False)
    )
    return stays.join(F.broadcast(phenotype_lookup), SCORE_COLUMNS).select(
        *STAY_KEY, "phenotype", "centre_distance"
    )
