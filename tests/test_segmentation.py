import numpy as np
import pandas as pd
import pytest

from farelake.models import kmeans, segments
from farelake.models.scaling import fit_scaler
from farelake.operators.customers import CLUSTER_FEATURES
from farelake.operators.segment_reports import INDEX_METRICS
from farelake.plans import segmentation
from farelake.sources.layers import Layer
from tests import brute_force
from tests.comparing import (
    to_pandas_by_customer,
    run_reference_sql,
    run_customer_sql_through_val,
    to_sorted_rows,
)

FEATURES = list(CLUSTER_FEATURES)


def make_customers_from_points(spark, points):
    pdf = pd.DataFrame(points, columns=FEATURES, dtype=float)
    return spark.createDataFrame(pdf.assign(customer=[f"c{i:06d}" for i in pdf.index]))


@pytest.fixture(scope="module")
def scaled(folder):
    return to_pandas_by_customer(run_reference_sql(folder, "standardized_features"))


@pytest.fixture(scope="module")
def table(folder, scaled):
    return to_pandas_by_customer(run_reference_sql(folder, "customer_table")).loc[
        scaled.index
    ]


@pytest.fixture(scope="module")
def segmented(spark, folder):
    return to_pandas_by_customer(segmentation.customer_segmentation(spark, folder))


def test_segmentation_converges_with_near_optimal_inertia(segmented, scaled, table):
    points = scaled.to_numpy()
    labels = segmented.cluster.to_numpy()
    pd.testing.assert_frame_equal(segmented[FEATURES], table[FEATURES], rtol=1e-12)
    assert set(labels) == set(range(5))
    assert (
        brute_force.run_lloyd_iterations(points, labels, limit=1)[0] == labels
    ).mean() >= 0.98
    assert brute_force.inertia(points, labels) <= 1.05 * brute_force.best_inertia(
        points, 5
    )


def test_each_persona_labels_the_unassigned_cluster_with_highest_feature_mean(
    segmented,
):
    means = segmented.groupby("segment_name")[FEATURES].mean()
    for persona, feature in segments.PERSONAS.items():
        assert (means[feature].idxmax() if feature else means.index.item()) == persona
        means = means.drop(persona)


def test_recovers_highly_imbalanced_synthetic_clusters(spark):
    rng = np.random.default_rng(5)
    true_labels = np.repeat(range(5), [20_000, 20_000, 10_000, 10_000, 4])
    points = (
        rng.normal(size=(len(true_labels), 11))
        + 30 * rng.normal(size=(5, 11))[true_labels]
    )
    points[true_labels == 4, 0] += 50_000
    customers_df = make_customers_from_points(spark, points)
    predicted_labels = to_pandas_by_customer(
        segments.fit_segmenter(customers_df).assign(customers_df)
    ).cluster
    assert (
        len(set(zip(true_labels, predicted_labels, strict=True)))
        == predicted_labels.nunique()
        == 5
    )


def test_segments_are_unchanged_by_repartitioning_and_save_load_round_trip(
    spark, tmp_path
):
    customers_df = make_customers_from_points(
        spark, np.random.default_rng(6).lognormal(size=(8000, 11))
    )
    with Layer(spark, str(tmp_path)).publish() as output:
        segments.fit_segmenter(customers_df.repartition(7)).save(output)
    loaded_segmenter = segments.Segmenter.load(Layer(spark, str(tmp_path)).current())
    assert to_sorted_rows(loaded_segmenter.assign(customers_df)) == to_sorted_rows(
        segments.fit_segmenter(customers_df).assign(customers_df)
    )


@pytest.mark.parametrize("distinct", [1, 3, 5])
def test_cluster_count_is_capped_by_distinct_point_count(spark, monkeypatch, distinct):
    monkeypatch.setattr(kmeans, "OVERSAMPLING", 40)
    values = np.repeat(
        [-1, 1, 0, 0.01, 0.02][:distinct], [3000, 3000, 1, 1, 1][:distinct]
    )
    customers_df = make_customers_from_points(spark, np.outer(values, np.ones(11)))
    actual = to_pandas_by_customer(
        segments.fit_segmenter(customers_df).assign(customers_df)
    )
    assert (
        len(set(zip(values, actual.cluster, strict=True)))
        == actual.cluster.nunique()
        == distinct
    )
    assert set(actual.segment_name) == set(list(segments.PERSONAS)[:distinct])
    assert to_sorted_rows(segments.sweep_cluster_counts(customers_df), "k") == [
        (k,) for k in range(3, distinct)
    ]


def test_customer_with_missing_feature_has_null_segment(spark):
    points = np.random.default_rng(9).normal(size=(20, 11))
    segmenter = segments.fit_segmenter(make_customers_from_points(spark, points))
    points[0, 3] = np.nan
    assert to_sorted_rows(
        segmenter.assign(make_customers_from_points(spark, points[:1])),
        "cluster",
        "segment_name",
    ) == [(None, None)]


def get_standardised_centroids(profiles, customers):
    means = profiles.pivot(index="cluster", columns="feature", values="cluster_mean")[
        FEATURES
    ]
    return (
        (means - customers[FEATURES].mean()) / customers[FEATURES].std(ddof=0)
    ).to_numpy()


def test_profiles_describe_converged_clusters(spark, folder, scaled, table):
    profiles = segmentation.segment_profiles(spark, folder).toPandas()
    assert len(profiles) == (4 + 5 + 6) * 11
    np.testing.assert_allclose(
        profiles.overall_mean, table[FEATURES].mean()[profiles.feature]
    )
    for _, profile in profiles.groupby("k"):
        sizes = profile.groupby("cluster").customer_count.first()
        weighted_means = (profile.cluster_mean * profile.customer_count).groupby(
            profile.feature
        ).sum() / len(table)
        np.testing.assert_allclose(weighted_means[FEATURES], table[FEATURES].mean())
        labels = brute_force.pairwise_distances(
            scaled.to_numpy(), get_standardised_centroids(profile, table)
        ).argmin(axis=1)
        assert np.abs(np.bincount(labels) - sizes).max() <= 0.02 * len(table)


def test_cluster_count_sweep_matches_brute_force_inertia_and_silhouette(
    spark, folder, scaled, table
):
    points = scaled.to_numpy()
    customers_df = spark.createDataFrame(table[FEATURES].reset_index())
    profiles = segments.cluster_profiles(customers_df, segments.SWEEP_KS).toPandas()
    sweep = segmentation.cluster_count_sweep(spark, folder).collect()
    assert sorted((row.k, row.customer_count) for row in sweep) == [
        (k, len(points)) for k in range(3, 11)
    ]
    for row in sweep:
        profile = profiles[profiles.k == row.k]
        labels = brute_force.pairwise_distances(
            points, get_standardised_centroids(profile, table)
        ).argmin(axis=1)
        assert row.inertia == pytest.approx(
            brute_force.inertia(points, labels), rel=1e-3
        )
        assert row.inertia <= 1.1 * brute_force.best_inertia(points, row.k)
        assert row.silhouette == pytest.approx(
            brute_force.silhouettes(points, labels).mean(), abs=0.01
        )
        assert row[-2:] == (profile.customer_count.min(), profile.customer_count.max())


def test_seeded_segments_and_silhouettes_match_brute_force(
    spark, folder, scaled, table
):
    seed_rules = [
        table.purchase_count >= 10,
        table.tickets_mean >= 3,
        table.purchase_count >= 2,
        table.holiday_share > 0,
    ]
    initial_labels = np.select(seed_rules, [1, 2, 0, 3], 4)
    labels, distances = brute_force.run_lloyd_iterations(
        scaled.to_numpy(), initial_labels, limit=20
    )
    actual = to_pandas_by_customer(segmentation.persona_seeded_segments(spark, folder))
    assert (actual.start_cluster.tolist(), actual.cluster.tolist()) == (
        initial_labels.tolist(),
        labels.tolist(),
    )
    np.testing.assert_allclose(actual.distance, distances, rtol=0, atol=1e-9)

    scores_by_cluster = pd.Series(
        brute_force.silhouettes(scaled.to_numpy(), labels)
    ).groupby(labels)
    assert to_sorted_rows(segmentation.segment_silhouette(spark, folder)) == [
        (cluster, len(scores), pytest.approx(scores.mean(), abs=0.01))
        for cluster, scores in scores_by_cluster
    ]


def test_silhouettes_are_accurate_with_duplicate_points_and_a_small_cluster(spark):
    points = np.random.default_rng(10).normal(size=(6000, 11))
    points[:2000], points[-60:, 0] = points[0], 8
    customers_df = make_customers_from_points(spark, points)
    scaled = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = scaled[[0, 2500, 3500, -1]]
    model = segments.SeededSegments(
        fit_scaler(customers_df, FEATURES), dict(enumerate(centroids))
    )
    labels = brute_force.pairwise_distances(scaled, centroids).argmin(axis=1)
    expected = pd.Series(brute_force.silhouettes(scaled, labels)).groupby(labels).mean()
    assert [
        row[2] for row in to_sorted_rows(model.silhouettes(customers_df))
    ] == pytest.approx(expected.tolist(), abs=0.01)


def test_segment_index_is_ratio_of_segment_mean_to_overall_mean(
    spark, folder, segmented, table
):
    expected = [
        (
            name,
            metric,
            len(members),
            *map(
                pytest.approx, (segment_mean, overall_mean, segment_mean / overall_mean)
            ),
        )
        for name, members in table.groupby(segmented.segment_name)
        for metric in sorted(INDEX_METRICS)
        for segment_mean, overall_mean in [
            (members[metric].mean(), table[metric].mean())
        ]
    ]
    assert to_sorted_rows(segmentation.segment_index(spark, folder)) == expected


def test_segment_stability_includes_zero_count_combinations(
    spark, folder, segmented, table
):
    counts = pd.crosstab(table.main_regime, segmented.segment_name)
    assert to_sorted_rows(segmentation.segment_stability(spark, folder)) == [
        (regime, name, count, segment_counts.sum(), count / segment_counts.sum())
        for regime, segment_counts in counts.iterrows()
        for name, count in segment_counts.items()
    ]


def test_pca_projection_matches_svd(spark, folder, scaled):
    _, singular_values, components = np.linalg.svd(
        scaled.to_numpy(), full_matrices=False
    )
    actual = to_pandas_by_customer(segmentation.pca_projection(spark, folder))
    for name, component, variance_share in zip(
        ["pc1", "pc2"],
        components,
        singular_values**2 / (singular_values**2).sum(),
        strict=False,
    ):
        np.testing.assert_allclose(
            actual[name],
            scaled @ component * np.sign(max(component, key=abs)),
            rtol=0,
            atol=1e-8,
        )
        np.testing.assert_allclose(actual[f"{name}_variance_share"], variance_share)


def test_segment_migration_applies_train_model_to_updated_features(
    spark, folder, segmented, scaled, table
):
    updated_features = run_customer_sql_through_val(folder, "cluster_features")
    points = (
        (updated_features - table[FEATURES].mean()) / table[FEATURES].std(ddof=0)
    ).to_numpy()
    centroids = scaled.groupby(segmented.segment_name).mean()
    expected = centroids.index[
        brute_force.pairwise_distances(points, centroids.to_numpy()).argmin(axis=1)
    ]
    actual = to_pandas_by_customer(segmentation.segment_migration(spark, folder))
    assert actual.index.equals(updated_features.index)
    assert (actual.current_segment == expected).mean() >= 0.98
    assert actual.previous_segment[~actual.is_new].equals(segmented.segment_name)
    assert actual.previous_segment[actual.is_new].isna().all()
