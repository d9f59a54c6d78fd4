"""Approximate aggregations with mergeable sketches: one scan, and a shuffle size independent of key cardinality."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    create_map,
    date_format,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    posexplode,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
)

from farelake.functions.dates import month_start
from farelake.functions.numeric import total
from farelake.operators.distributions import unpivot_features, fill_missing_feature_rows
from farelake.sources.tables import create_literal_df

# 2**15 HyperLogLog registers give a standard error of about 0.6%.
HLL_PRECISION = 15

# A quantile's rank error is at most the row count divided by this value.
QUANTILE_ACCURACY = 2000
PERCENTS = (1, 25, 50, 75, 99)

# With this many counters, a heavy hitter's count is overestimated by less than 0.05% of the rows.
MAX_TRACKED_VALUES = 6000
HEAVY_HITTER_MIN_SHARE = 0.005

MERGE_BUCKETS = 1000


def _aggregate_per_merge_bucket(
    df: DataFrame, agg_structs: Sequence[Column]
) -> DataFrame:
    """Return one row per aggregate struct and partition bucket, so no single task has to merge every sketch."""
    grouped_by_bucket = df.withColumn(
        "_lane", spark_partition_id() % MERGE_BUCKETS
    ).groupBy("_lane")
    return grouped_by_bucket.agg(array(*agg_structs).alias("summaries")).select(
        inline("summaries")
    )


def _build_hll_sketch(value: Column) -> Column:
    # Hash the values first because the sketch ignores empty strings.
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), HLL_PRECISION)


def _estimate_cardinality(sketch: Column) -> Column:
    # A merged sketch is estimated from its registers alone, so the self-union removes any dependence on row order.
    return hll_sketch_estimate(hll_union(sketch, sketch))


def estimate_distinct_counts(
    df: DataFrame, domains: Mapping[str, Sequence[Column]]
) -> DataFrame:
    """Return the exact non-null count and approximate distinct count for each named group of columns."""
    agg_structs = [
        struct(
            lit(name).alias("domain"),
            sum(map(count, columns)).alias("value_count"),
            reduce(hll_union, map(_build_hll_sketch, columns)).alias("sketch"),
        )
        for name, columns in domains.items()
    ]
    all_domains_df = create_literal_df(
        df.sparkSession, [[name] for name in domains], "domain string"
    )
    return (
        _aggregate_per_merge_bucket(df, agg_structs)
        .unionByName(all_domains_df, allowMissingColumns=True)
        .groupBy("domain")
        .agg(
            total("value_count").alias("value_count"),
            _estimate_cardinality(hll_union_agg("sketch")).alias("distinct_estimate"),
        )
    )


def estimate_active_customers(purchases_df: DataFrame) -> DataFrame:
    """Count rows and estimate distinct customers per month, per year and overall by merging monthly sketches."""
    monthly_df = purchases_df.groupBy(month_start("purchase_date").alias("month")).agg(
        count("*").alias("row_count"),
        _build_hll_sketch(col("customer")).alias("sketch"),
    )
    period_by_grain = create_map(
        *(lit("month"), date_format("month", "yyyy-MM")),
        *(lit("year"), date_format("month", "yyyy")),
        *(lit("all"), lit("all")),
    )
    return (
        monthly_df.select(
            explode(period_by_grain).alias("grain", "period"), "row_count", "sketch"
        )
        .groupBy("grain", "period")
        .agg(
            F.sum("row_count").alias("row_count"),
            _estimate_cardinality(hll_union_agg("sketch")).alias("customer_estimate"),
        )
    )


def estimate_quantiles(
    df: DataFrame, features: Sequence[str], percents: Sequence[int] = PERCENTS
) -> DataFrame:
    """Return approximate percentiles per feature. Each estimate is an observed value close to the target rank."""
    probabilities = [percent / 100 for percent in percents]
    quantiles_df = (
        unpivot_features(df, features)
        .groupBy("feature")
        .agg(
            count("value").alias("value_count"),
            percentile_approx("value", probabilities, QUANTILE_ACCURACY).alias(
                "estimates"
            ),
        )
    )
    return (
        fill_missing_feature_rows(quantiles_df, features, counts=["value_count"])
        .select("*", posexplode(lit(list(percents))).alias("index", "percent"))
        .select(
            "feature",
            "percent",
            "value_count",
            get("estimates", "index").alias("estimate"),
        )
    )


def find_heavy_hitters(
    df: DataFrame, domains: Mapping[str, Column], share: float = HEAVY_HITTER_MIN_SHARE
) -> DataFrame:
    """Find the values of each named column that occur in at least ``share`` of the rows. Column types must match.

    The sketch never undercounts, so there are no false negatives; values just below the threshold may be included.
    """
    max_tracked = lit(MAX_TRACKED_VALUES)
    top_k = lit(min(int(2 / share), MAX_TRACKED_VALUES))
    agg_structs = [
        struct(
            lit(name).alias("domain"),
            count("*").alias("rows"),
            call_function("approx_top_k_accumulate", column, max_tracked).alias(
                "sketch"
            ),
        )
        for name, column in domains.items()
    ]
    frequent_items = call_function("approx_top_k_estimate", col("sketch"), top_k)
    return (
        _aggregate_per_merge_bucket(df, agg_structs)
        .groupBy("domain")
        .agg(
            F.sum("rows").alias("total_rows"),
            call_function("approx_top_k_combine", col("sketch"), max_tracked).alias(
                "sketch"
            ),
        )
        .select(
            "domain",
            inline(frequent_items).alias("value", "count_estimate"),
            "total_rows",
        )
        .filter(try_divide("count_estimate", "total_rows") >= share)
    )
