"""Shared helpers that load and prepare query inputs."""

from pyspark.sql import DataFrame, SparkSession

from farelake.jobs import gold
from farelake.jobs.silver import read_split, write_labelled_purchases
from farelake.operators.history import PurchaseHistory
from farelake.operators.splitting import TRAIN
from farelake.sources.layers import Layer, LayerVersion
from farelake.sources.tables import read_table


def load_history(
    spark: SparkSession,
    data_dir: str,
    test_size: int | None = None,
    val_size: int | None = None,
) -> PurchaseHistory:
    """Load the purchase history and holiday calendar from ``data_dir``."""
    purchases_df, calendar_df = (
        read_table(spark, data_dir, name) for name in ("purchases", "holiday_calendar")
    )
    return PurchaseHistory(purchases_df, calendar_df, test_size, val_size)


def load_train_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all customer features for the train split."""
    return load_history(spark, data_dir).customer_features()


def stored_train_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the silver purchases to scratch space and read back only the train split."""
    with Layer.in_scratch(spark, "silver").publish() as silver:
        write_labelled_purchases(load_history(spark, data_dir), silver)
    return read_split(silver, TRAIN)


def run_segmentation_in_scratch(features: DataFrame) -> LayerVersion:
    """Write the customers' clustering features to scratch space and run the segmentation job on them."""
    with Layer.in_scratch(features.sparkSession, "segments").publish() as output:
        gold.build_segments(gold.store_cluster_features(features, output), output)
    return output
