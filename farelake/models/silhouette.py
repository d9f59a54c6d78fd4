"""Approximate Euclidean silhouette scores, computed in a few linear passes.

Exact silhouettes require all pairwise distances. MLlib's evaluator avoids that by using squared
distances, which yields a different metric. This module instead partitions each cluster into small
cells around shared landmarks. One pass aggregates statistics per cell, and the next scores every
customer against those aggregates rather than individual points. The cells are then refined with
additional landmarks, sampled from all customers, until the scores converge within the error tolerance.
"""

import warnings
from collections.abc import Sequence
from itertools import count

import numpy as np

from farelake.models import geometry
from farelake.models.kmeans import SEED, sample_kmeans_plus_plus
from farelake.models.points import ScaledPoints

MAX_ERROR = 0.02
FIRST_LANDMARKS, MAX_LANDMARKS = 300, 10_000

Silhouettes = list[tuple[np.ndarray, np.ndarray]]

_CANDIDATES_PER_LANDMARK = 10


def cluster_silhouettes(
    points: ScaledPoints,
    centre_sets: Sequence[np.ndarray],
    seed: int = SEED,
    max_error: float = MAX_ERROR,
    max_landmarks: int = MAX_LANDMARKS,
) -> Silhouettes:
    """Return the size and mean silhouette of each cluster, for each set of centres.

    Each iteration roughly doubles the landmarks. Iteration stops when no silhouette changes by more than half
    of ``max_error`` (the change serves as the error estimate), or when every point is a landmark and the result
    is exact. Warns if ``max_landmarks`` is reached before convergence.
    Singleton clusters score 0. With only one cluster the silhouette is NaN.
    """
    if not centre_sets:
        return []
    candidates = points.coreset(FIRST_LANDMARKS * _CANDIDATES_PER_LANDMARK, seed)
    landmarks = sample_kmeans_plus_plus(
        *candidates, FIRST_LANDMARKS, np.random.default_rng(seed)
    )
    prev_scores = None
    for sample_seed in count(seed + 1):
        cell_sets, inertia = _aggregate_landmark_cells(points, centre_sets, landmarks)
        scores = _score(points, centre_sets, landmarks, cell_sets)
        if inertia == 0 or (
            prev_scores and _max_silhouette_change(prev_scores, scores) <= max_error / 2
        ):
            return scores
        if len(landmarks) >= max_landmarks:
            warnings.warn(
                f"Silhouettes did not settle with {len(landmarks)} landmarks",
                RuntimeWarning,
                stacklevel=2,
            )
            return scores
        new_landmarks = points.draw_far_from(
            landmarks, inertia / len(landmarks), sample_seed
        )
        landmarks = np.vstack([landmarks, new_landmarks])
        prev_scores = scores


def _max_silhouette_change(before: Silhouettes, after: Silhouettes) -> float:
    return max(
        np.nan_to_num(np.abs(new - old)).max()
        for (_, old), (_, new) in zip(before, after, strict=True)
    )


def _score(
    points: ScaledPoints,
    centre_sets: Sequence[np.ndarray],
    landmarks: np.ndarray,
    cell_sets: Sequence[np.ndarray],
) -> Silhouettes:
    def sum_batch_scores(batch: np.ndarray) -> list[np.ndarray]:
        landmark_ids = geometry.nearest_centre_indices(batch, landmarks)
        sums = []
        for centres, cells in zip(centre_sets, cell_sets, strict=True):
            labels = geometry.nearest_centre_indices(batch, centres)
            distances = geometry.estimate_cluster_distances(
                batch, labels, landmark_ids, landmarks, cells
            )
            scores = geometry.silhouettes(
                distances, labels, sizes=cells[:, :, 0].sum(axis=1)
            )
            sums.append(
                geometry.sum_by_group(
                    labels, np.column_stack([np.ones(len(batch)), scores]), len(centres)
                )
            )
        return sums

    cluster_totals = points.sum_over(
        sum_batch_scores, [len(centres) for centres in centre_sets], 2
    )
    return [
        (totals[:, 0], totals[:, 1] / np.maximum(totals[:, 0], 1))
        for totals in cluster_totals
    ]


def _aggregate_landmark_cells(
    points: ScaledPoints, centre_sets: Sequence[np.ndarray], landmarks: np.ndarray
) -> tuple[list[np.ndarray], float]:
    """Sum the moments and landmark distances per (cluster, nearest landmark) cell, for each set of centres.

    Also returns the sum of squared distances from all points to their nearest landmarks.
    """
    width = points.dimension + 4
    stride = len(landmarks)
    cell_counts = [len(centres) * stride for centres in centre_sets]

    def sum_batch_by_cell(batch: np.ndarray) -> list[np.ndarray]:
        landmark_ids = geometry.nearest_centre_indices(batch, landmarks)
        sq_distances = geometry.squared_norms(batch - landmarks[landmark_ids])
        columns = np.column_stack(
            [geometry.moment_columns(batch), np.sqrt(sq_distances), sq_distances]
        )
        cell_ids = [
            geometry.nearest_centre_indices(batch, centres) * stride + landmark_ids
            for centres in centre_sets
        ]
        return [
            geometry.sum_by_group(ids, columns, size)
            for ids, size in zip(cell_ids, cell_counts, strict=True)
        ]

    cell_sums = [
        sums.reshape(-1, stride, width)
        for sums in points.sum_over(sum_batch_by_cell, cell_counts, width)
    ]
    return [sums[:, :, :-1] for sums in cell_sums], float(cell_sums[0][:, :, -1].sum())
