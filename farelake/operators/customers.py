"""Customer-level features: recency, frequency, monetary value (RFM), behaviour, loyalty and timing.

Every feature derives from aggregates that can be merged by sum, min or max. Purchases are first
partially aggregated by (customer, carrier) and by (customer, destination), then rolled up per
customer. Both steps use map-side aggregation, so a skewed key, such as an account with a third of all
purchases, is never processed whole by one task. Stored partial aggregates can be updated incrementally.
"""

from collections.abc import Callable, Mapping
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    datediff,
    explode,
    greatest,
    isnotnull,
    lit,
    log1p,
    month,
    struct,
    try_divide,
    when,
)

from farelake.functions import dates
from farelake.functions.money import to_cents
from farelake.functions.numeric import to_indicator, ratio_or_zero, round_half_even

RFM_COLUMNS = (
    "gmv_total",
    "gmv_mean",
    "purchase_count",
    "tickets_total",
    "tickets_mean",
    "first_date",
    "last_date",
    "recency_days",
    "lifetime_days",
    "is_repeat",
)
BEHAVIOUR_COLUMNS = (
    "destination_count",
    "carrier_count",
    "holiday_count",
    "round_trip_count",
    "holiday_share",
    "round_trip_share",
    "weekend_share",
    "popularity_mean",
    "main_regime",
)
TIMING_COLUMNS = (
    "high_season_share",
    "vacation_share",
    "last_purchase_month",
    "mean_gap_days",
)
NUMERIC_FEATURES = tuple(
    name
    for name in (*RFM_COLUMNS, *BEHAVIOUR_COLUMNS, "loyalty")
    if name not in ("first_date", "last_date", "main_regime")
)

# Long-tailed features transformed with ln(1 + x) for modelling, and the eleven features used for clustering.
LOGGED_FEATURES = (
    "gmv_total",
    "purchase_count",
    "recency_days",
    "lifetime_days",
    "destination_count",
    "popularity_mean",
)
LOG_COLUMNS = tuple(f"{name}_log" for name in LOGGED_FEATURES)
CLUSTER_FEATURES = (
    *LOG_COLUMNS,
    "loyalty",
    "weekend_share",
    "holiday_share",
    "tickets_mean",
    "round_trip_share",
)

# Labels for customers with at most one paid purchase and with more than one.
ONE_TIME_BUYER = "One-Shot"
REPEAT_BUYER = "Recorrente"

PARTIAL_AGG_KEY = ("customer", "is_carrier", "member")


class MergeableAggregate(NamedTuple):
    """A per-purchase expression and the aggregate function that merges both its values and partial results."""

    merge: Callable[[Column | str], Column]
    of_purchase: Column


AggregateSpecs = Mapping[str, MergeableAggregate]


def _count_if_aggregate(condition: Column) -> MergeableAggregate:
    return MergeableAggregate(F.sum, condition.cast("int"))


def value_aggregates() -> AggregateSpecs:
    """Return the aggregate specs for RFM and timing features. These require only the cleaned columns."""
    purchase_date = col("purchase_date")
    return {
        "row_count": MergeableAggregate(F.sum, lit(1)),
        "gmv_cents": MergeableAggregate(F.sum, to_cents("gmv")),
        "purchase_count": _count_if_aggregate(isnotnull("gmv")),
        "tickets_sum": MergeableAggregate(F.sum, col("tickets")),
        "ticket_rows": _count_if_aggregate(isnotnull("tickets")),
        "first_date": MergeableAggregate(F.min, purchase_date),
        "last_date": MergeableAggregate(F.max, purchase_date),
        "high_season_rows": _count_if_aggregate(
            month(purchase_date).isin(*dates.HIGH_SEASON_MONTHS)
        ),
        "vacation_rows": _count_if_aggregate(
            month(purchase_date).isin(*dates.VACATION_MONTHS)
        ),
    }


def _regime_count_column_name(regime: str) -> str:
    return f"{regime.replace('-', '_')}_rows"


def behaviour_aggregates() -> AggregateSpecs:
    """Return the aggregate specs for travel behaviour. These require calendar, trip and route popularity features."""
    return {
        "holiday_count": MergeableAggregate(F.sum, col("near_holiday")),
        "round_trip_count": MergeableAggregate(F.sum, col("mirror_route")),
        "weekend_rows": MergeableAggregate(F.sum, col("is_weekend")),
        # Cast to double: for a large account this sum grows quadratically with data size and can overflow a bigint.
        "popularity_sum": MergeableAggregate(F.sum, col("popularity").cast("double")),
        **{
            _regime_count_column_name(name): _count_if_aggregate(col("regime") == name)
            for name in dates.REGIMES
        },
    }


def _build_merge_exprs(specs: AggregateSpecs) -> list[Column]:
    return [spec.merge(name).alias(name) for name, spec in specs.items()]


def compute_partial_aggregates(
    purchases_df: DataFrame, specs: AggregateSpecs, destinations: bool = True
) -> DataFrame:
    """Aggregate by (customer, carrier). If ``destinations``, add a row of null aggregates per (customer, destination)."""
    is_carrier = col("is_carrier")
    exploded_df = purchases_df.withColumn(
        "is_carrier", explode(lit([True, False])) if destinations else lit(True)
    )
    member = when(is_carrier, col("carrier")).otherwise(col("destination"))
    return exploded_df.groupBy("customer", is_carrier, member.alias("member")).agg(
        *[
            spec.merge(when(is_carrier, spec.of_purchase)).alias(name)
            for name, spec in specs.items()
        ]
    )


def merge_partial_aggregates(
    existing_df: DataFrame, new_df: DataFrame, specs: AggregateSpecs
) -> DataFrame:
    """Merge the partial aggregates of two sets of purchases."""
    return (
        existing_df.unionByName(new_df)
        .groupBy(*PARTIAL_AGG_KEY)
        .agg(*_build_merge_exprs(specs))
    )


def roll_up_to_customer(partial_agg_df: DataFrame, specs: AggregateSpecs) -> DataFrame:
    """Roll up partial aggregates per customer, adding distinct carrier and destination counts and loyalty.

    ``loyalty`` is the share of spend that went to ``top_carrier``. Ties go to the alphabetically first carrier.
    """
    is_carrier = col("is_carrier")
    gmv_cents = col("gmv_cents")
    top_carrier = F.min(when(gmv_cents.isNotNull(), struct(-gmv_cents, "member")))
    return partial_agg_df.groupBy("customer").agg(
        *_build_merge_exprs(specs),
        count_if(is_carrier).alias("carrier_count"),
        count_if(~is_carrier).alias("destination_count"),
        top_carrier["member"].alias("top_carrier"),
        try_divide(F.max(gmv_cents), F.sum(gmv_cents)).alias("loyalty"),
    )


def with_value_features(
    customer_agg_df: DataFrame, cutoff: date | Column | None
) -> DataFrame:
    """Derive the ``RFM_COLUMNS`` and ``TIMING_COLUMNS``, with recency measured from ``cutoff``."""
    gmv_total = coalesce("gmv_cents", lit(0.0)) / 100
    return customer_agg_df.withColumns(
        {
            "gmv_total": gmv_total,
            "gmv_mean": try_divide(gmv_total, "purchase_count"),
            "tickets_total": coalesce("tickets_sum", lit(0)),
            "tickets_mean": try_divide("tickets_sum", "ticket_rows"),
            "recency_days": datediff(lit(cutoff), "last_date").cast("bigint"),
            "lifetime_days": datediff("last_date", "first_date").cast("bigint"),
            "is_repeat": to_indicator(col("purchase_count") > 1, "int"),
            "high_season_share": ratio_or_zero("high_season_rows", "purchase_count"),
            "vacation_share": ratio_or_zero("vacation_rows", "purchase_count"),
            "last_purchase_month": month("last_date"),
            "mean_gap_days": dates.mean_gap_days(
                "first_date", "last_date", col("row_count")
            ),
        }
    )


def with_behaviour_features(customer_agg_df: DataFrame) -> DataFrame:
    """Derive the share, mean popularity and most frequent regime columns in ``BEHAVIOUR_COLUMNS``."""
    regime_counts = {
        name: col(_regime_count_column_name(name)) for name in sorted(dates.REGIMES)
    }
    max_count = greatest(*regime_counts.values())
    return customer_agg_df.withColumns(
        {
            "holiday_share": round_half_even(
                try_divide("holiday_count", "purchase_count"), 4
            ),
            "round_trip_share": round_half_even(
                try_divide("round_trip_count", "purchase_count"), 4
            ),
            "weekend_share": try_divide("weekend_rows", "row_count"),
            "popularity_mean": try_divide("popularity_sum", "row_count"),
            "main_regime": coalesce(
                *[
                    when(count == max_count, name)
                    for name, count in regime_counts.items()
                ]
            ),
        }
    )


def compute_customer_value(purchases_df: DataFrame, cutoff: date | None) -> DataFrame:
    """Compute RFM and timing features per customer from cleaned purchases, in a single shuffle."""
    agg_exprs = [
        spec.merge(spec.of_purchase).alias(name)
        for name, spec in value_aggregates().items()
    ]
    return with_value_features(purchases_df.groupBy("customer").agg(*agg_exprs), cutoff)


def compute_customer_loyalty(purchases_df: DataFrame, cutoff: date | None) -> DataFrame:
    """Compute the ``compute_customer_value`` features plus ``top_carrier`` and ``loyalty``."""
    specs = value_aggregates()
    customer_agg_df = roll_up_to_customer(
        compute_partial_aggregates(purchases_df, specs, destinations=False), specs
    ).drop("destination_count")
    return with_value_features(customer_agg_df, cutoff)


def customer_features(
    purchases_df: DataFrame, cutoff: date | Column | None
) -> DataFrame:
    """Compute all customer features from purchases enriched with calendar, trip and route popularity features.

    Select only the columns you need, so that Spark's column pruning skips the unused aggregates.
    """
    specs = {**value_aggregates(), **behaviour_aggregates()}
    features = with_behaviour_features(
        with_value_features(
            roll_up_to_customer(compute_partial_aggregates(purchases_df, specs), specs),
            cutoff,
        )
    )
    log_exprs = [
        log1p(name).alias(log_name)
        for name, log_name in zip(LOGGED_FEATURES, LOG_COLUMNS, strict=True)
    ]
    return features.select(
        "customer",
        "row_count",
        *RFM_COLUMNS,
        *BEHAVIOUR_COLUMNS,
        "loyalty",
        *TIMING_COLUMNS,
        *log_exprs,
    )


def filter_complete_customers(features: DataFrame) -> DataFrame:
    """Drop customers with a missing value in any of the ``CLUSTER_FEATURES``."""
    return features.dropna(subset=list(CLUSTER_FEATURES))


def buyer_type_label(is_repeat: Column) -> Column:
    """Label a customer as a one-time or repeat buyer."""
    return when(is_repeat, REPEAT_BUYER).otherwise(ONE_TIME_BUYER)
