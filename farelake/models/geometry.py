"""NumPy helpers that run on executors over a batch of points, stored as a matrix with one point per row."""

import sys

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so that executors only need NumPy installed, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def squared_norms(points: np.ndarray) -> np.ndarray:
    """Return the squared Euclidean norm of each point."""
    return np.einsum("ij,ij->i", points, points)


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return pairwise squared distances between points (rows) and centres (columns)."""
    distances = points @ (-2 * centres.T)
    distances += squared_norms(centres)
    distances += squared_norms(points)[:, None]
    return np.maximum(distances, 0, out=distances)


def nearest_centre_indices(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centre, breaking ties by lowest index."""
    scores = points @ (-2 * centres.T)
    scores += squared_norms(centres)
    return scores.argmin(axis=1)


def moment_columns(points: np.ndarray) -> np.ndarray:
    """Return ``[1, squared norm, *coordinates]`` per point. These sum to a cluster's sufficient statistics."""
    return np.asfortranarray(
        np.column_stack([np.ones(len(points)), squared_norms(points), points])
    )


def sum_by_group(
    groups: np.ndarray, values: np.ndarray, group_count: int
) -> np.ndarray:
    """Sum each column of ``values`` by group index."""
    return np.column_stack(
        [np.bincount(groups, column, group_count) for column in values.T]
    )


def summarize_moments(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute each group's size, mean and sum of squared deviations from its summed ``moment_columns``."""
    sizes = moments[:, 0]
    means = moments[:, 2:] / np.where(sizes > 0, sizes, 1)[:, None]
    return sizes, means, np.maximum(moments[:, 1] - sizes * squared_norms(means), 0)


def estimate_cluster_distances(
    points: np.ndarray,
    labels: np.ndarray,
    landmark_ids: np.ndarray,
    landmarks: np.ndarray,
    cell_stats: np.ndarray,
) -> np.ndarray:
    """Estimate the sum of distances from each point to the members of every cluster.

    ``cell_stats[cluster, landmark]`` holds the summed ``moment_columns`` of a cell's members, followed by
    their summed distance to the landmark. The mean distance to a cell is approximated as sqrt(squared
    distance to the cell mean + spread). For points inside the cell, the spread is calibrated to be exact at
    the landmark. For points outside, it excludes the landmark's zero self-distance and is capped at the variance.
    """
    cell_clusters, cell_landmarks = np.nonzero(cell_stats[:, :, 0])
    sizes, means, sum_squares = summarize_moments(
        cell_stats[cell_clusters, cell_landmarks, :-1]
    )
    distance_sums = cell_stats[cell_clusters, cell_landmarks, -1]
    sq_offsets = squared_norms(means - landmarks[cell_landmarks])
    inner_spread = np.maximum((distance_sums / sizes) ** 2 - sq_offsets, 0)
    outer_spread = np.clip(
        (distance_sums / np.maximum(sizes - 1, 1)) ** 2 - sq_offsets,
        0,
        sum_squares / sizes,
    )

    own_cell = np.searchsorted(
        cell_clusters * len(landmarks) + cell_landmarks,
        labels * len(landmarks) + landmark_ids,
    )
    own_cell = np.minimum(own_cell, len(sizes) - 1)
    own_cell_index = np.arange(len(points)), own_cell
    sq_distances = squared_distances(points, means)
    own_sq_distances = sq_distances[own_cell_index]
    sq_distances += outer_spread
    sq_distances[own_cell_index] = own_sq_distances + inner_spread[own_cell]
    return np.sqrt(sq_distances, out=sq_distances) @ (
        np.eye(len(cell_stats))[cell_clusters] * sizes[:, None]
    )


def silhouettes(
    summed_distances: np.ndarray, labels: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Compute each point's silhouette coefficient from its summed distances to the members of every cluster."""
    if np.count_nonzero(sizes) < 2:
        return np.full(len(labels), np.nan)
    own_cluster_index = np.arange(len(labels)), labels
    intra_distances = summed_distances[own_cluster_index] / np.maximum(
        sizes[labels] - 1, 1
    )
    mean_distances = np.where(
        sizes > 0, summed_distances / np.maximum(sizes, 1), np.inf
    )
    mean_distances[own_cluster_index] = np.inf
    inter_distances = mean_distances.min(axis=1)
    denominator = np.maximum(
        np.maximum(intra_distances, inter_distances), np.finfo(float).tiny
    )
    return np.where(
        sizes[labels] > 1, (inter_distances - intra_distances) / denominator, 0.0
    )
