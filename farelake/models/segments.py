"""Customer segmentation: fit clusters, label them with personas and assign new customers."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, lit, when

from farelake.models import kmeans
from farelake.models.points import cached_points, with_nearest_centre
from farelake.models.scaling import Scaler, fit_scaler
from farelake.models.silhouette import MAX_ERROR, cluster_silhouettes
from farelake.operators.customers import CLUSTER_FEATURES
from farelake.sources.layers import LayerVersion
from farelake.sources.tables import create_literal_df

# Personas in assignment order. Each goes to the unlabelled cluster with the highest mean of its feature.
PERSONAS = {
    "Heavy User Volátil": "purchase_count_log",
    "Famílias / Grupo": "tickets_mean",
    "Recorrente Explorer": "destination_count_log",
    "One-shot de Feriado": "holiday_share",
    "One-shot Regular": None,
}

SWEEP_KS = range(3, 11)
PROFILE_KS = (4, 5, 6)

# Maximum number of assignment steps when k-means is initialized from the rule-based personas.
SEEDED_ASSIGNMENTS = 20

_MODEL_FILE = "segmenter.json"


@dataclass(frozen=True)
class Segmenter:
    """A fitted segmentation model: the scaler, the cluster centres in scaled space and the segment names."""

    scaler: Scaler
    centres: list[list[float]]
    names: list[str]

    def assign(self, customers_df: DataFrame) -> DataFrame:
        """Add each customer's nearest ``cluster`` and its ``segment_name`` without refitting the model."""
        assigned_df = with_nearest_centre(
            customers_df, self.scaler.coordinates(), np.array(self.centres)
        )
        segment_names = lit(self.names).cast("array<string>")
        return assigned_df.drop("distance").withColumn(
            "segment_name", get(segment_names, "cluster")
        )

    def save(self, version: LayerVersion) -> None:
        """Save the model to a layer version that is being written."""
        self.scaler.save(version)
        version.write_json(_MODEL_FILE, {"centres": self.centres, "names": self.names})

    @classmethod
    def load(cls, version: LayerVersion) -> "Segmenter":
        """Load the model from a layer version."""
        return cls(Scaler.load(version), **version.read_json(_MODEL_FILE))


def fit_segmenter(customers_df: DataFrame, seed: int = kmeans.SEED) -> Segmenter:
    """Fit k-means with one cluster per persona. All ``CLUSTER_FEATURES`` must be non-null."""
    scaler = fit_scaler(customers_df, CLUSTER_FEATURES)
    with cached_points(customers_df, "customer", scaler) as points:
        (clustering,) = kmeans.fit_kmeans(points, [len(PERSONAS)], seed).values()
    return Segmenter(
        scaler,
        clustering.centres.tolist(),
        assign_cluster_personas(clustering.means, scaler.features),
    )


def assign_cluster_personas(means: np.ndarray, features: Sequence[str]) -> list[str]:
    """Return the persona of each cluster based on its feature means. Ties go to the lowest cluster index."""
    rounded_means = means.round(9)
    persona_by_cluster: dict[int, str] = {}
    for persona, feature in list(PERSONAS.items())[: len(means)]:
        unlabelled = [
            cluster
            for cluster in range(len(means))
            if cluster not in persona_by_cluster
        ]
        best_index = (
            rounded_means[unlabelled, features.index(feature)].argmax()
            if feature
            else 0
        )
        persona_by_cluster[unlabelled[best_index]] = persona
    return [persona_by_cluster[cluster] for cluster in range(len(means))]


def sweep_cluster_counts(
    customers_df: DataFrame,
    ks: Iterable[int] = SWEEP_KS,
    seed: int = kmeans.SEED,
    max_error: float = MAX_ERROR,
) -> DataFrame:
    """Compute inertia, silhouette and min/max cluster size for each k below the number of distinct points."""
    scaler = fit_scaler(customers_df, CLUSTER_FEATURES)
    with cached_points(customers_df, "customer", scaler) as points:
        min_inertia = scaler.row_count * kmeans.SAME_POINT_TOLERANCE**2
        fits = {
            k: fit
            for k, fit in kmeans.fit_kmeans(points, ks, seed).items()
            if fit.inertia > min_inertia
        }
        scores = cluster_silhouettes(
            points, [fit.centres for fit in fits.values()], seed, max_error
        )
    rows = [
        (
            k,
            scaler.row_count,
            fit.inertia,
            np.average(means, weights=sizes),
            int(sizes.min()),
            int(sizes.max()),
        )
        for (k, fit), (sizes, means) in zip(fits.items(), scores, strict=True)
    ]
    return create_literal_df(
        customers_df.sparkSession,
        rows,
        "k int, customer_count bigint, inertia double, silhouette double, "
        "smallest_cluster bigint, largest_cluster bigint",
    )


def cluster_profiles(
    customers_df: DataFrame, ks: Iterable[int] = PROFILE_KS, seed: int = kmeans.SEED
) -> DataFrame:
    """Return the cluster size, unscaled cluster mean and overall mean for each k, cluster and feature."""
    scaler = fit_scaler(customers_df, CLUSTER_FEATURES)
    with cached_points(customers_df, "customer", scaler) as points:
        fits = kmeans.fit_kmeans(points, ks, seed)
    rows = [
        (
            k,
            cluster,
            name,
            int(size),
            scaler.means[name] + scaled * scaler.deviations[name],
            scaler.means[name],
        )
        for k, fit in fits.items()
        for cluster, (size, mean) in enumerate(zip(fit.sizes, fit.means, strict=True))
        for name, scaled in zip(scaler.features, mean, strict=True)
    ]
    return create_literal_df(
        customers_df.sparkSession,
        rows,
        "k int, cluster int, feature string, customer_count bigint, cluster_mean double, overall_mean double",
    )


def rule_based_persona() -> Column:
    """Return the initial persona ID: 0 explorer, 1 heavy user, 2 family, 3 holiday buyer, 4 regular."""
    purchase_count = col("purchase_count")
    return (
        when(purchase_count >= 10, 1)
        .when(col("tickets_mean") >= 3, 2)
        .when(purchase_count >= 2, 0)
        .when(col("holiday_share") > 0, 3)
        .otherwise(4)
    )


@dataclass(frozen=True)
class SeededSegments:
    """K-means segments initialized from ``rule_based_persona``, so cluster IDs keep their meaning across runs."""

    scaler: Scaler
    centres: dict[int, np.ndarray]

    @classmethod
    def fit(
        cls, customers_df: DataFrame, assignments: int = SEEDED_ASSIGNMENTS
    ) -> "SeededSegments":
        """Fit k-means from the rule-based persona means. Requires ``purchase_count`` and the cluster features."""
        scaler = fit_scaler(customers_df, CLUSTER_FEATURES)
        grouped = scaler.transform(
            customers_df.withColumn("start", rule_based_persona())
        ).groupBy("start")
        initial_centres = {
            row[0]: np.array(row[1:]) for row in grouped.avg(*scaler.features).collect()
        }
        with cached_points(customers_df, "customer", scaler) as points:
            return cls(
                scaler,
                kmeans.refine_centres(
                    points, initial_centres, max_moves=assignments - 1
                ),
            )

    def assign(self, customers_df: DataFrame) -> DataFrame:
        """Add the rule-based ``start_cluster``, the final ``cluster`` and the ``distance`` to its centre."""
        seeded_df = customers_df.withColumn("start_cluster", rule_based_persona())
        assigned_df = with_nearest_centre(
            seeded_df, self.scaler.coordinates(), np.array(list(self.centres.values()))
        )
        return assigned_df.withColumn(
            "cluster", get(lit(list(self.centres)).cast("array<int>"), "cluster")
        )

    def silhouettes(
        self, customers_df: DataFrame, max_error: float = MAX_ERROR
    ) -> DataFrame:
        """Return each cluster's size and mean silhouette on the training data (null if there is only one cluster)."""
        centre_sets = [np.array(list(self.centres.values()))] if self.centres else []
        with cached_points(customers_df, "customer", self.scaler) as points:
            rows = [
                (cluster, int(size), None if np.isnan(mean) else mean)
                for sizes, means in cluster_silhouettes(
                    points, centre_sets, max_error=max_error
                )
                for cluster, size, mean in zip(self.centres, sizes, means, strict=True)
                if size
            ]
        return create_literal_df(
            customers_df.sparkSession,
            rows,
            "cluster int, customer_count bigint, silhouette double",
        )
