"""Point-in-time feature snapshots: customer features as of past cutoffs, with a repeat-purchase target."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    first,
    get,
    isnotnull,
    lead,
    lit,
    sequence,
    try_divide,
    when,
    xxhash64,
)

from farelake.concurrency import compute_num_partitions
from farelake.functions.numeric import to_indicator
from farelake.operators.customers import (
    TIMING_COLUMNS,
    AggregateSpecs,
    behaviour_aggregates,
    value_aggregates,
    with_behaviour_features,
    with_value_features,
)
from farelake.operators.enrichment import ROUTE_KEY, enrich
from farelake.operators.holidays import LEAD_DAYS, with_next_holiday
from farelake.operators.lookups import Lookup
from farelake.sources.layers import LayerVersion

SNAPSHOT_FEATURES = (
    *("purchase_count", "gmv_total", "tickets_mean", "recency_days", "lifetime_days"),
    *(
        "destination_count",
        "holiday_share",
        "round_trip_share",
        "weekend_share",
        "popularity_mean",
        "loyalty",
    ),
    *TIMING_COLUMNS,
)

# Popularity needs one aggregate column per cutoff date, so longer date lists are processed in batches.
DATES_PER_PASS = 48

# Each write task sorts its rows by output partition, and that sort should fit in memory.
_FEWEST_ROWS_PER_TASK = 200_000
_MOST_ROWS_PER_TASK = 4_000_000


def build_snapshots(
    purchases: DataFrame,
    cutoffs: DataFrame,
    calendar: DataFrame,
    out: LayerVersion,
    customer_column: str = "customer",
    date_column: str = "purchase_date",
    lead_days: int = LEAD_DAYS,
) -> None:
    """Build ``snapshots`` from cleaned purchases and write them partitioned by ``cutoff_id``.

    Features, including route popularity, use only rows up to ``cutoff_date``. Later rows affect only ``target``,
    which is 1 for a purchase within ``horizon_days``. Purchases are not duplicated per cutoff: running totals are
    computed over each customer's history and exploded to the cutoffs after the last shuffle.
    """
    purchases = purchases.withColumns(
        {"customer": col(customer_column), "purchase_date": col(date_column)}
    )
    purchases = enrich(purchases.dropna(subset="purchase_date"), calendar, lead_days)
    dates = sorted(
        day for (day,) in cutoffs.select("cutoff_date").dropna().distinct().collect()
    ) or [None]
    feature_batches = [
        _compute_features_at_cutoffs(purchases, dates[i : i + DATES_PER_PASS])
        for i in range(0, len(dates), DATES_PER_PASS)
    ]
    with_cutoffs = Lookup.of(
        with_next_holiday(cutoffs, calendar, "cutoff_date", years=None), ["cutoff_date"]
    ).attach(reduce(DataFrame.union, feature_batches), "customer")
    snapshots = with_cutoffs.select(
        "cutoff_id",
        col("customer").alias(customer_column),
        *SNAPSHOT_FEATURES,
        col("days_until").alias("days_to_next_holiday"),
        to_indicator(
            datediff("next_date", "cutoff_date") <= col("horizon_days"), "int"
        ).alias("target"),
    )
    out.write("snapshots", snapshots, partition_by=["cutoff_id"])


def _compute_features_at_cutoffs(
    purchases: DataFrame, dates: Sequence[date | None]
) -> DataFrame:
    """Compute the features and next purchase date (``next_date``) of every customer known at each cutoff.

    ``dates`` must be ascending. A row's ``period`` is the index of the first cutoff on or after its purchase date.
    """
    cutoff_indices = range(len(dates))
    period = col("period")
    period_cases = [
        when(col("purchase_date") <= lit(day), i) for i, day in enumerate(dates)
    ]
    purchases = purchases.withColumn("period", coalesce(*period_cases, lit(len(dates))))

    route_counts = array(*[count_if(period <= i) for i in cutoff_indices]).alias(
        "popularity"
    )
    route_lookup = Lookup.of(purchases.groupBy(*ROUTE_KEY).agg(route_counts), ROUTE_KEY)
    with_popularity = route_lookup.attach(
        purchases, xxhash64("customer", "purchase_date", "booking_id")
    )
    popularity_sums = [
        F.sum(when(period <= i, col("popularity")[i].cast("double")))
        for i in cutoff_indices
    ]
    customer_popularity = with_popularity.groupBy("customer").agg(
        array(*popularity_sums).alias("popularity_sums")
    )

    agg_specs = {
        name: spec
        for name, spec in {**value_aggregates(), **behaviour_aggregates()}.items()
        if name != "popularity_sum"
    }
    partial_aggs = purchases.groupBy("customer", period, "carrier", "destination").agg(
        *[spec.merge(spec.of_purchase).alias(name) for name, spec in agg_specs.items()]
    )
    max_snapshot_rows = (
        route_lookup.table.select(explode("popularity").alias("rows"))
        .agg(F.sum("rows"))
        .first()[0]
        or 0
    )
    num_partitions = compute_num_partitions(
        purchases.sparkSession,
        max_snapshot_rows,
        _FEWEST_ROWS_PER_TASK,
        _MOST_ROWS_PER_TASK,
    )
    histories = partial_aggs.unionByName(
        customer_popularity, allowMissingColumns=True
    ).repartition(num_partitions, "customer")

    last_period = coalesce("next_period", lit(len(dates))) - 1
    per_cutoff = (
        _compute_running_totals(histories, agg_specs)
        .filter(period <= last_period)
        .withColumn("at", explode(sequence(period, last_period)))
    )
    cutoff_date = get(lit(list(dates)).cast("array<date>"), "at")
    with_cutoff_date = per_cutoff.withColumns(
        {"cutoff_date": cutoff_date, "popularity_sum": get("popularity_sums", "at")}
    )
    features = with_behaviour_features(
        with_value_features(with_cutoff_date, col("cutoff_date"))
    )
    return features.select("cutoff_date", "customer", *SNAPSHOT_FEATURES, "next_date")


def _compute_running_totals(
    histories: DataFrame, agg_specs: AggregateSpecs
) -> DataFrame:
    """Compute running totals per customer, forward-filling ``popularity_sums`` from the row with a null period.

    The input is pre-aggregated, so a window holds one row per period, carrier and destination, regardless of how
    many purchases the customer has.
    """

    def ordered_window(*keys: str) -> WindowSpec:
        return Window.partitionBy("customer", *keys).orderBy("period", "first_date")

    def running_window(*keys: str) -> WindowSpec:
        return ordered_window(*keys).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )

    partial_aggs = histories.withColumn(
        "carrier_cents", F.sum("gmv_cents").over(running_window("carrier"))
    ).withColumn(
        "is_first_visit", count("period").over(running_window("destination")) == 1
    )
    running_totals = partial_aggs.select(
        "customer",
        "period",
        *[
            spec.merge(name).over(running_window()).alias(name)
            for name, spec in agg_specs.items()
        ],
        # Cleaned amounts are positive, so carrier totals only grow and the running max is the top carrier's total.
        F.max("carrier_cents").over(running_window()).alias("favourite_cents"),
        count_if("is_first_visit").over(running_window()).alias("destination_count"),
        first("popularity_sums").over(running_window()).alias("popularity_sums"),
        lead("period").over(ordered_window()).alias("next_period"),
        when(isnotnull("customer"), lead("first_date").over(ordered_window())).alias(
            "next_date"
        ),
    )
    return running_totals.withColumn(
        "loyalty", try_divide("favourite_cents", "gmv_cents")
    )
