"""K-means that fits several values of k at once or warm-starts from given centres.

MLlib's ``KMeans`` supports neither: sweeping eight values of k with ten restarts each would take eighty
separate fits over the customer data. Here, centres are initialised with k-means|| (Bahmani et al., 2012), and
each pass over the data is shared by every restart of every k. The restart with the lowest total inertia is kept.
"""

import warnings
from collections.abc import Hashable, Iterable, Mapping
from dataclasses import dataclass

import numpy as np

from farelake.models import geometry
from farelake.models.points import ScaledPoints

SEED = 42
NUM_RESTARTS = 10
MAX_ITERATIONS = 100

# Approximate number of candidates sampled per initialisation round, and the number of rounds.
OVERSAMPLING, SEEDING_DRAWS = 400, 2

# Restarts whose per-point inertia differs by less than this are tied. The first is kept, regardless of row order.
_ROUNDING_EPSILON = 1e-12

# A clustering has converged when updating its centres would reduce inertia by less than this fraction.
TOLERANCE = 1e-4

# Points closer than this are treated as identical.
SAME_POINT_TOLERANCE = 1e-6


@dataclass(frozen=True)
class Clustering:
    """Cluster statistics from assigning each point to the nearest of ``centres``."""

    centres: np.ndarray
    sizes: np.ndarray
    means: np.ndarray
    inertia: float

    @classmethod
    def from_moments(cls, centres: np.ndarray, moments: np.ndarray) -> "Clustering":
        """Build a clustering from each cluster's summed ``geometry.moment_columns``."""
        sizes, means, sum_squares = geometry.summarize_moments(moments)
        return cls(centres, sizes, means, float(sum_squares.sum()))

    @property
    def next_centres(self) -> np.ndarray:
        """The means of the non-empty clusters."""
        return self.means[self.sizes > 0]

    @property
    def converged(self) -> bool:
        """True if no cluster is empty and the centres match the means within tolerance."""
        inertia_reduction = self.sizes @ geometry.squared_norms(
            self.means - self.centres
        )
        return bool(
            self.sizes.all()
            and inertia_reduction <= TOLERANCE * self.inertia + SAME_POINT_TOLERANCE**2
        )


def assign_and_measure(
    points: ScaledPoints, centres: Mapping[Hashable, np.ndarray]
) -> dict[Hashable, Clustering]:
    """Assign points and compute cluster statistics for several sets of centres in a single pass."""
    centre_sets = list(centres.values())

    def compute_moments(batch: np.ndarray) -> list[np.ndarray]:
        columns = geometry.moment_columns(batch)
        return [
            geometry.sum_by_group(
                geometry.nearest_centre_indices(batch, c), columns, len(c)
            )
            for c in centre_sets
        ]

    moment_sums = points.sum_over(
        compute_moments, [len(c) for c in centre_sets], points.dimension + 2
    )
    return {
        k: Clustering.from_moments(centres[k], moments)
        for k, moments in zip(centres, moment_sums, strict=True)
    }


def fit_kmeans(
    points: ScaledPoints,
    k_values: Iterable[int],
    seed: int = SEED,
    restarts: int = NUM_RESTARTS,
    max_iterations: int = MAX_ITERATIONS,
) -> dict[int, Clustering]:
    """Fit k-means for each k. A result has fewer than k clusters only if there are fewer than k distinct points.

    Warns if any restart has not converged after ``max_iterations``.
    """
    if points.scaler.row_count == 0:
        empty_centres = np.zeros((0, points.dimension))
        return {
            k: Clustering(empty_centres, np.zeros(0), empty_centres, 0.0)
            for k in k_values
        }
    candidates, weights = _sample_initial_candidates(points, seed)
    active_runs = {
        (k, restart): _init_centres(
            candidates, weights, k, np.random.default_rng([seed, k, restart])
        )
        for k in k_values
        for restart in range(restarts)
    }
    fitted = {}
    for _ in range(max_iterations):
        if not active_runs:
            break
        fitted |= assign_and_measure(points, active_runs)
        updated_centres = {
            (k, restart): _update_centres(points, fitted[k, restart], k)
            for k, restart in active_runs
        }
        active_runs = {
            run: centres
            for run, centres in updated_centres.items()
            if centres is not None
        }
    if active_runs:
        warnings.warn(
            f"{len(active_runs)} restarts did not converge in {max_iterations} passes",
            RuntimeWarning,
            stacklevel=2,
        )
    best: dict[int, Clustering] = {}
    for (k, _), clustering in fitted.items():
        if (
            k not in best
            or clustering.inertia
            < best[k].inertia - _ROUNDING_EPSILON * points.scaler.row_count
        ):
            best[k] = clustering
    return best


def _sample_initial_candidates(
    points: ScaledPoints, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sample candidates by squared distance from earlier ones, and return the mean and size of each one's cluster."""

    def assign_points(centres: np.ndarray) -> Clustering:
        return assign_and_measure(points, {0: centres})[0]

    clustering = assign_points(np.unique(points.coreset(OVERSAMPLING, seed)[0], axis=0))
    for round_index in range(1, SEEDING_DRAWS):
        if clustering.inertia > SAME_POINT_TOLERANCE**2:
            new_candidates = points.draw_far_from(
                clustering.next_centres,
                clustering.inertia / OVERSAMPLING,
                seed + round_index,
            )
            clustering = assign_points(
                np.vstack([clustering.next_centres, new_candidates])
            )
    return clustering.next_centres, clustering.sizes[clustering.sizes > 0]


def _update_centres(
    points: ScaledPoints, clustering: Clustering, k: int
) -> np.ndarray | None:
    """Return the next iteration's centres, or None if converged. A missing cluster is reseeded at the farthest point."""
    centres = clustering.next_centres
    if (
        len(centres) < k
        and clustering.inertia > _ROUNDING_EPSILON * points.scaler.row_count
    ):
        farthest, distance = points.farthest_from(centres)
        if distance > SAME_POINT_TOLERANCE:
            return np.vstack([centres, farthest])
    return None if clustering.converged else centres


def sample_kmeans_plus_plus(
    sample: np.ndarray, weights: np.ndarray, count: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample up to ``count`` distinct points with weighted k-means++, favouring those far from earlier selections."""
    selected = []
    min_sq_distances = np.full(len(sample), np.inf)
    sampling_weights = weights
    while len(selected) < count and sampling_weights.any():
        cumulative = np.cumsum(sampling_weights)
        selected.append(
            sample[
                np.searchsorted(cumulative, rng.random() * cumulative[-1], side="right")
            ]
        )
        min_sq_distances = np.minimum(
            min_sq_distances, geometry.squared_norms(sample - selected[-1])
        )
        sampling_weights = weights * min_sq_distances
    return np.array(selected)


def _init_centres(
    candidates: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Recluster the weighted candidates into k initial centres (the final step of k-means||)."""
    columns = geometry.moment_columns(candidates) * weights[:, None]
    centres = sample_kmeans_plus_plus(candidates, weights, k, rng)
    for _ in range(MAX_ITERATIONS):
        moments = geometry.sum_by_group(
            geometry.nearest_centre_indices(candidates, centres), columns, len(centres)
        )
        clustering = Clustering.from_moments(centres, moments)
        centres = clustering.next_centres
        if clustering.converged:
            break
    return centres


def refine_centres(
    points: ScaledPoints, start: Mapping[int, np.ndarray], max_moves: int
) -> dict[int, np.ndarray]:
    """Run Lloyd's algorithm from the ``start`` centres until convergence, for at most ``max_moves`` iterations.

    Cluster ids are preserved. A cluster that becomes empty is dropped and not reseeded.
    """
    cluster_ids = np.array(sorted(start), dtype=int)
    centres = np.array([start[cluster_id] for cluster_id in cluster_ids])
    for _ in range(max_moves if start else 0):
        (clustering,) = assign_and_measure(points, {len(centres): centres}).values()
        if clustering.sizes.all() and np.allclose(
            clustering.means, centres, rtol=0, atol=1e-12
        ):
            break
        cluster_ids, centres = (
            cluster_ids[clustering.sizes > 0],
            clustering.next_centres,
        )
    return dict(zip(cluster_ids.tolist(), centres, strict=True))
