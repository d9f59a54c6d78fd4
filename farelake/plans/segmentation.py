"""Customer segmentation on the train split, including cluster count selection and validation."""

from pyspark.sql import DataFrame, SparkSession

from farelake.models import segments
from farelake.models.components import with_principal_components
from farelake.models.scaling import fit_scaler
from farelake.operators import segment_reports
from farelake.operators.customers import CLUSTER_FEATURES, filter_complete_customers
from farelake.operators.splitting import VAL
from farelake.plans.inputs import (
    load_history,
    run_segmentation_in_scratch,
    load_train_customers,
)
from farelake.sources.layers import Layer
from farelake.sources.scratch import materialize


def _build_clustering_input(
    spark: SparkSession, data_dir: str, *also: str
) -> DataFrame:
    columns = dict.fromkeys(["customer", *CLUSTER_FEATURES, *also])
    return materialize(
        filter_complete_customers(load_train_customers(spark, data_dir)).select(
            *columns
        )
    )


def customer_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the segmentation job and return the stored customers with their cluster and persona."""
    return run_segmentation_in_scratch(load_train_customers(spark, data_dir)).read(
        "segments"
    )


def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the segmentation features to zero mean and unit variance, saving the scaler for future customers."""
    customers_df = _build_clustering_input(spark, data_dir)
    scaler = fit_scaler(customers_df, CLUSTER_FEATURES)
    with Layer.in_scratch(spark, "scaler").publish() as output:
        scaler.save(output)
    return scaler.transform(customers_df)


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each customer onto the first two principal components and report the explained variance."""
    return with_principal_components(
        standardized_features(spark, data_dir), CLUSTER_FEATURES
    ).drop(*CLUSTER_FEATURES)


def cluster_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute inertia and silhouette score for k = 3 to 10 to help choose the number of clusters."""
    return segments.sweep_cluster_counts(_build_clustering_input(spark, data_dir))


def segment_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the feature means of each cluster for k = 4, 5 and 6."""
    return segments.cluster_profiles(_build_clustering_input(spark, data_dir))


def segment_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each persona's value, frequency and behavioural metrics relative to the average customer."""
    customers_df = _build_clustering_input(
        spark, data_dir, *segment_reports.INDEX_METRICS
    )
    return segment_reports.compute_segment_index(
        segments.fit_segmenter(customers_df).assign(customers_df)
    )


def segment_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the persona distribution among the customers of each pandemic regime."""
    customers_df = _build_clustering_input(spark, data_dir, "main_regime")
    segment_mix_df = segment_reports.compute_segment_mix(
        segments.fit_segmenter(customers_df).assign(customers_df), "main_regime"
    )
    return segment_mix_df.withColumnRenamed("period_customers", "regime_customers")


def persona_seeded_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run k-means initialised from rule-based personas, so cluster IDs have the same meaning across runs."""
    customers_df = _build_clustering_input(spark, data_dir, "purchase_count")
    assignments_df = segments.SeededSegments.fit(customers_df).assign(customers_df)
    return assignments_df.select("customer", "start_cluster", "cluster", "distance")


def segment_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the silhouette score of each persona-seeded segment."""
    customers_df = _build_clustering_input(spark, data_dir, "purchase_count")
    return segments.SeededSegments.fit(customers_df).silhouettes(customers_df)


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the saved segmenter at the end of the val split and report persona changes and new customers."""
    history = load_history(spark, data_dir)
    saved_segmentation = run_segmentation_in_scratch(history.customer_features())
    val_segments_df = segments.Segmenter.load(saved_segmentation).assign(
        filter_complete_customers(history.customer_features(VAL))
    )
    return segment_reports.compute_segment_migration(
        saved_segmentation.read("segments"), val_segments_df
    )
