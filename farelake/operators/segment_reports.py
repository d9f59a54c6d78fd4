"""Reports that compare low-cardinality customer groups: personas, regimes or buyer types."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    isnull,
    lit,
    map_from_entries,
    struct,
    try_divide,
    try_element_at,
    when,
)

from farelake.operators.customers import buyer_type_label
from farelake.operators.distributions import unpivot_features, compute_exact_quantiles
from farelake.sources.scratch import materialize

INDEX_METRICS = (
    "gmv_total",
    "purchase_count",
    "tickets_mean",
    "loyalty",
    "holiday_share",
    "round_trip_share",
)
PROFILE_MEDIANS = (
    "gmv_total",
    "tickets_mean",
    "recency_days",
    "destination_count",
    "loyalty",
)


def compute_repeat_profile(customers_df: DataFrame) -> DataFrame:
    """Compare one-time and repeat customers by count, exact medians and mean holiday share."""
    buyer_type = buyer_type_label(col("is_repeat") == 1).alias("buyer_type")
    labelled_df = materialize(
        customers_df.select(buyer_type, "holiday_share", *PROFILE_MEDIANS)
    )
    unpivoted_df = unpivot_features(labelled_df, PROFILE_MEDIANS, keep=["buyer_type"])
    median_columns = {name: f"{name}_median" for name in PROFILE_MEDIANS}
    medians_df = (
        compute_exact_quantiles(
            unpivoted_df, ["buyer_type", "feature"], {"median": 0.5}
        )
        .groupBy("buyer_type")
        .agg(
            *[
                F.max(when(col("feature") == name, col("median"))).alias(column)
                for name, column in median_columns.items()
            ]
        )
    )
    group_stats_df = labelled_df.groupBy("buyer_type").agg(
        count("*").alias("customer_count"),
        avg("holiday_share").alias("holiday_share_mean"),
    )
    customer_share = try_divide(
        "customer_count", labelled_df.agg(count("*")).scalar()
    ).alias("customer_share")
    return group_stats_df.join(broadcast(medians_df), "buyer_type", "left").select(
        "buyer_type",
        "customer_count",
        customer_share,
        *median_columns.values(),
        "holiday_share_mean",
    )


def compute_segment_index(
    segmented_df: DataFrame, metrics: Sequence[str] = INDEX_METRICS
) -> DataFrame:
    """Compute each segment's mean for each metric, relative to the mean over all customers."""
    metric_window = Window.partitionBy("metric")
    size = col("customer_count")
    mean = col("segment_mean")
    return (
        unpivot_features(segmented_df, metrics, keep=["segment_name"])
        .groupBy("segment_name", col("feature").alias("metric"))
        .agg(count("*").alias("customer_count"), avg("value").alias("segment_mean"))
        .withColumn(
            "overall_mean",
            F.sum(size * mean).over(metric_window) / F.sum(size).over(metric_window),
        )
        .withColumn("index_value", try_divide(mean, "overall_mean"))
    )


def compute_segment_mix(segmented_df: DataFrame, period_col: str) -> DataFrame:
    """Compute customer counts and shares per period and segment, filling missing combinations with 0."""
    counts_df = materialize(segmented_df.groupBy(period_col, "segment_name").count())
    customer_count = coalesce(try_element_at("counts", col("segment_name")), lit(0))
    return (
        counts_df.groupBy(period_col)
        .agg(
            map_from_entries(collect_list(struct("segment_name", "count"))).alias(
                "counts"
            ),
            F.sum("count").alias("period_customers"),
        )
        .withColumn("segments", counts_df.agg(collect_set("segment_name")).scalar())
        .withColumn("segment_name", explode("segments"))
        .select(
            period_col,
            "segment_name",
            customer_count.alias("customer_count"),
            "period_customers",
            try_divide(customer_count, "period_customers").alias("customer_share"),
        )
    )


def compute_segment_migration(
    previous_df: DataFrame, current_df: DataFrame
) -> DataFrame:
    """Join each current customer to their previous segment, flagging those without one as new."""
    previous_segments_df = previous_df.select(
        "customer", col("segment_name").alias("previous_segment")
    )
    return current_df.join(previous_segments_df, "customer", "left").select(
        "customer",
        isnull("previous_segment").alias("is_new"),
        "previous_segment",
        col("segment_name").alias("current_segment"),
    )
