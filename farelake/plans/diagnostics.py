"""Statistical diagnostics for feature selection and transformation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from farelake.operators import (
    collinearity,
    correlations,
    curves,
    distributions,
    profiling,
)
from farelake.operators.correlations import Pair
from farelake.operators.customers import NUMERIC_FEATURES
from farelake.plans.inputs import load_history, load_train_customers

# Customer feature pairs tested for a monotonic relationship and for a power law, respectively.
RANK_TEST_PAIRS = (
    ("recency_days", "gmv_total"),
    ("lifetime_days", "gmv_total"),
    ("destination_count", "loyalty"),
    ("holiday_share", "gmv_total"),
    ("weekend_share", "gmv_total"),
)
LOGLOG_PAIRS = (
    ("recency_days", "purchase_count"),
    ("purchase_count", "gmv_total"),
    ("lifetime_days", "gmv_total"),
    ("tickets_mean", "destination_count"),
    ("loyalty", "destination_count"),
    ("holiday_share", "tickets_mean"),
)

_NON_MEASURE_COLUMNS = ("source_row", "purchase_year", "purchase_month", "purchase_day")


def gold_feature_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report nulls, summary statistics, skewness and outliers for each numeric customer feature."""
    return distributions.describe(
        load_train_customers(spark, data_dir), NUMERIC_FEATURES
    )


def skew_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find highly skewed customer features and measure how much a log transform reduces their skew."""
    return distributions.find_skewed_features(
        load_train_customers(spark, data_dir), NUMERIC_FEATURES
    )


def feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of the skewed customer features before and after the log transform."""
    histograms_df = curves.compute_histograms(
        load_train_customers(spark, data_dir), NUMERIC_FEATURES
    )
    return histograms_df.withColumnRenamed("count", "customer_count")


def feature_densities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate densities of the skewed customer features before and after the log transform."""
    return curves.estimate_densities(
        load_train_customers(spark, data_dir), NUMERIC_FEATURES
    )


def purchase_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson correlations between the numeric purchase-level columns of the train split."""
    purchases_df = load_history(spark, data_dir).enriched()
    measure_columns = profiling.get_columns_of_kind(
        purchases_df, "numeric", exclude=_NON_MEASURE_COLUMNS
    )
    return correlations.pearson_correlations(
        purchases_df, correlations.column_pairs(measure_columns)
    )


def feature_pearson_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations between all numeric customer features."""
    return correlations.pearson_correlations(
        load_train_customers(spark, data_dir),
        correlations.column_pairs(NUMERIC_FEATURES),
    )


def feature_spearman_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Spearman rank correlations between all numeric customer features."""
    pairs = correlations.column_pairs(NUMERIC_FEATURES)
    return correlations.spearman(load_train_customers(spark, data_dir), pairs)


def spearman_pair_tests(
    spark: SparkSession, data_dir: str, pairs: Sequence[Pair] = RANK_TEST_PAIRS
) -> DataFrame:
    """Compute the Spearman correlation and its significance for the given customer feature pairs."""
    return correlations.spearman_tests(load_train_customers(spark, data_dir), pairs)


def loglog_regressions(
    spark: SparkSession, data_dir: str, pairs: Sequence[Pair] = LOGLOG_PAIRS
) -> DataFrame:
    """Fit a log-log regression over all customers for each feature pair and report its significance."""
    return correlations.loglog_regressions(load_train_customers(spark, data_dir), pairs)


def feature_vif(spark: SparkSession, data_dir: str, centred: bool = False) -> DataFrame:
    """Measure multicollinearity with the variance inflation factor (VIF) of each customer feature."""
    vif_df = collinearity.vif_report(
        load_train_customers(spark, data_dir), NUMERIC_FEATURES, centred
    )
    return vif_df.withColumnRenamed("row_count", "customer_count")


def vif_elimination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select customer features by iteratively dropping the one with the highest VIF."""
    return collinearity.vif_elimination(
        load_train_customers(spark, data_dir), NUMERIC_FEATURES
    )
