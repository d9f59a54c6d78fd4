import numpy as np
import pandas as pd
import pytest

from farelake.models import geometry
from farelake.models.points import cached_points
from farelake.models.scaling import fit_scaler
from farelake.models.silhouette import cluster_silhouettes
from tests import brute_force

FEATURES = list("abcdef")


@pytest.fixture(scope="module")
def clustered(spark):
    """Yield points, centroids and exact mean silhouettes for two overlapping clusters and a 17-point cluster."""
    true_labels = np.repeat([0, 1, 2], [900, 600, 17])
    raw = (
        np.random.default_rng(3).normal(size=(len(true_labels), len(FEATURES)))
        + 1.5 * true_labels[:, None] ** 2
    )
    scaled = (raw - raw.mean(axis=0)) / raw.std(axis=0)
    centroids = pd.DataFrame(scaled).groupby(true_labels).mean().to_numpy()
    labels = geometry.nearest_centre_indices(scaled, centroids)
    expected = (
        pd.Series(brute_force.silhouettes(scaled, labels))
        .groupby(labels)
        .mean()
        .tolist()
    )
    df = spark.createDataFrame(pd.DataFrame(raw, columns=FEATURES).reset_index())
    with cached_points(df, "index", fit_scaler(df, FEATURES)) as points:
        yield points, centroids, expected


@pytest.mark.parametrize("max_error", [0.02, 1e-5])
def test_refines_cells_until_within_max_error(clustered, max_error):
    points, centroids, expected = clustered
    ((sizes, means),) = cluster_silhouettes(points, [centroids], max_error=max_error)
    assert sizes[2] == 17
    assert means.tolist() == pytest.approx(expected, abs=max_error)


def test_warns_when_max_landmarks_is_reached_before_convergence(clustered):
    points, centroids, _ = clustered
    with pytest.warns(RuntimeWarning, match="did not settle"):
        cluster_silhouettes(points, [centroids], max_error=1e-9, max_landmarks=400)
