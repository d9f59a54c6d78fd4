"""Brute-force reference implementations used to verify the distributed statistics and models."""

import math

import numpy as np


def pairwise_distances(points, others):
    return np.array([np.linalg.norm(points - other, axis=1) for other in others]).T


def cluster_means(points, labels):
    cluster_ids = np.unique(labels)
    return cluster_ids, np.array(
        [points[labels == cluster_id].mean(axis=0) for cluster_id in cluster_ids]
    )


def inertia(points, labels):
    cluster_ids, centroids = cluster_means(points, labels)
    return ((points - centroids[np.searchsorted(cluster_ids, labels)]) ** 2).sum()


def run_lloyd_iterations(points, labels, limit):
    """Run Lloyd's algorithm until convergence or ``limit`` iterations. Return the labels and centroid distances."""
    for _ in range(limit):
        cluster_ids, centroids = cluster_means(points, labels)
        distances = pairwise_distances(points, centroids)
        previous_labels = labels
        labels = cluster_ids[distances.argmin(axis=1)]
        if (previous_labels == labels).all():
            break
    return labels, distances.min(axis=1)


def best_inertia(points, k, restarts=10):
    rng = np.random.default_rng(0)
    inertias = []
    for _ in range(restarts):
        centroids = [points[rng.integers(len(points))]]
        while len(centroids) < k:
            weights = pairwise_distances(points, centroids).min(axis=1) ** 2
            centroids.append(points[rng.choice(len(points), p=weights / weights.sum())])
        labels, _ = run_lloyd_iterations(
            points, pairwise_distances(points, centroids).argmin(axis=1), limit=300
        )
        inertias.append(inertia(points, labels))
    return min(inertias)


def silhouettes(points, labels):
    cluster_ids, cluster_indices, sizes = np.unique(
        labels, return_inverse=True, return_counts=True
    )
    scores = np.zeros(len(points))
    for i, (point, cluster) in enumerate(zip(points, cluster_indices, strict=True)):
        distance_sums = np.bincount(
            cluster_indices, np.linalg.norm(points - point, axis=1), len(cluster_ids)
        )
        if sizes[cluster] > 1:
            intra = distance_sums[cluster] / (sizes[cluster] - 1)
            inter = np.delete(distance_sums / sizes, cluster).min()
            scores[i] = (inter - intra) / (max(intra, inter) or 1)
    return scores


def average_precision(y_true, y_score):
    y_true, y_score = np.asarray(y_true), np.asarray(y_score)
    return np.mean(
        [y_true[y_score >= threshold].mean() for threshold in y_score[y_true == 1]]
    )


def roc_auc(y_true, y_score):
    y_true = np.asarray(y_true)
    y_score = np.asarray(y_score)
    score_diffs = y_score[y_true == 1][:, None] - y_score[y_true == 0]
    return np.mean((np.sign(score_diffs) + 1) / 2)


def variance_inflation_factor(pdf, feature):
    y = pdf[feature].to_numpy(float)
    predictors = pdf.drop(columns=feature).to_numpy(float)
    residuals = y - predictors @ np.linalg.lstsq(predictors, y)[0]
    return (y @ y) / (residuals @ residuals)


def p_value(r, n):
    """Return the two-sided p-value of correlation ``r`` by integrating Student's t density over ``asin(r)``."""
    dof = n - 2
    angles = np.linspace(math.asin(abs(r)), math.pi / 2, 2_000_001)
    scale = (
        2
        * math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2))
        / math.sqrt(math.pi)
    )
    return scale * np.trapezoid(np.cos(angles) ** (dof - 1), angles)
