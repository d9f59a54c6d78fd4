"""Customer features and reports for the train split."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit

from farelake.jobs.gold import build_customer_tables
from farelake.operators import (
    customers,
    distributions,
    holidays,
    ordering,
    profiling,
    segment_reports,
)
from farelake.plans.inputs import load_history, stored_train_split, load_train_customers
from farelake.sources.layers import Layer
from farelake.sources.scratch import materialize

SAMPLE_SIZE = 30_000
SAMPLE_SEED = 42


def gold_customer_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the gold customer job on the stored silver purchases and return the stored customer table."""
    with Layer.in_scratch(spark, "customers").publish() as output_layer:
        build_customer_tables(stored_train_split(spark, data_dir), output_layer)
    return output_layer.read("customers")


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's recency, frequency and monetary value."""
    history = load_history(spark, data_dir)
    return customers.compute_customer_value(history.train, history.cutoff()).select(
        "customer", *customers.RFM_COLUMNS
    )


def customer_behaviour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's variety, holiday, weekend, round-trip, route popularity and main regime features."""
    return load_train_customers(spark, data_dir).select(
        "customer", *customers.BEHAVIOUR_COLUMNS
    )


def customer_loyalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's top carrier and its share of their spending."""
    history = load_history(spark, data_dir)
    return customers.compute_customer_loyalty(history.train, history.cutoff()).select(
        "customer", "top_carrier", "loyalty"
    )


def top_customers(spark: SparkSession, data_dir: str, count: int = 20) -> DataFrame:
    """Return the top customers by total GMV, with their carrier loyalty."""
    history = load_history(spark, data_dir)
    loyalty_df = customers.compute_customer_loyalty(history.train, history.cutoff())
    return ordering.top_n_with_rank(
        loyalty_df, [desc("gmv_total"), "customer"], count
    ).select(
        "customer",
        "rank",
        "gmv_total",
        "purchase_count",
        "recency_days",
        "top_carrier",
        "loyalty",
    )


def timing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's season shares, last purchase month, purchase cadence and days to the next holiday."""
    history = load_history(spark, data_dir)
    days_to_holiday = holidays.days_to_next_holiday(
        history.calendar, history.cutoff(), holidays.HISTORY_YEARS
    )
    return customers.compute_customer_value(history.train, history.cutoff()).select(
        "customer",
        *customers.TIMING_COLUMNS,
        lit(days_to_holiday).alias("days_to_next_holiday"),
    )


def cluster_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eleven segmentation features for customers with no missing values."""
    complete_df = customers.filter_complete_customers(
        load_train_customers(spark, data_dir)
    )
    return complete_df.select("customer", *customers.CLUSTER_FEATURES)


def feature_null_gate(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return one row per customer and missing segmentation feature. With ``strict``, raise if there are any."""
    features_df = load_train_customers(spark, data_dir).select(
        "customer", "row_count", *customers.CLUSTER_FEATURES
    )
    if strict:
        features_df = materialize(features_df)
        profiling.require_no_missing_values(features_df, customers.CLUSTER_FEATURES)
    missing_df = profiling.find_missing_values(
        features_df, customers.CLUSTER_FEATURES, keep=["customer", "row_count"]
    )
    return missing_df.select("customer", "feature", "row_count")


def repeat_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare one-time and repeat customers by count and typical behaviour."""
    return segment_reports.compute_repeat_profile(load_train_customers(spark, data_dir))


def customer_sample(
    spark: SparkSession, data_dir: str, size: int = SAMPLE_SIZE, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Return a deterministic uniform sample of customers, for plots and quick checks."""
    rfm_df = customer_rfm(spark, data_dir).select(
        "customer", "gmv_total", "purchase_count", "recency_days", "is_repeat"
    )
    return ordering.deterministic_sample(rfm_df, "customer", size, seed)


def customer_ticket_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics of total tickets per customer."""
    return distributions.describe(customer_rfm(spark, data_dir), ["tickets_total"])


def customer_ticket_distribution(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the count and percentage of customers for each of the ``count`` smallest ticket totals."""
    frequencies_df = distributions.compute_value_frequencies(
        customer_rfm(spark, data_dir), "tickets_total"
    )
    return (
        frequencies_df.orderBy("tickets_total")
        .limit(count)
        .toDF("tickets_total", "customer_count", "customer_pct")
    )


def customer_ticket_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers whose ticket total is outside the IQR fences, such as resellers."""
    return distributions.find_iqr_outliers(
        customer_rfm(spark, data_dir), "customer", "tickets_total"
    )
