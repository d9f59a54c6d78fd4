"""Repurchase labels: whether a customer buys again within a horizon after a cutoff date."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    date_add,
    datediff,
    explode,
    floor,
    lag,
    least,
    lit,
    sequence,
    try_divide,
    when,
)

from farelake.functions.money import to_cents
from farelake.functions.numeric import total
from farelake.operators.customers import buyer_type_label
from farelake.operators.lookups import Lookup
from farelake.operators.ordering import with_running_totals
from farelake.sources.scratch import materialize

HORIZON_DAYS = 30


def label_window_columns(
    cutoff: date | None, horizon_days: int = HORIZON_DAYS
) -> list[Column]:
    """Return columns for ``cutoff_date`` and ``limit_date``, the last day of the label window."""
    cutoff_date = lit(cutoff).cast("date")
    return [
        cutoff_date.alias("cutoff_date"),
        date_add(cutoff_date, horizon_days).alias("limit_date"),
    ]


def get_buyers_in_window(
    future_purchases_df: DataFrame,
    cutoff: date | None,
    horizon_days: int = HORIZON_DAYS,
    from_day: int | None = None,
) -> DataFrame:
    """Return the distinct customers with a purchase at most ``horizon_days`` after the cutoff.

    A split boundary can fall within the cutoff day, so there is no lower bound by default. ``from_day``
    sets one, in days after the cutoff.
    """
    day_offset = datediff("purchase_date", lit(cutoff))
    in_window = (
        day_offset <= horizon_days
        if from_day is None
        else day_offset.between(from_day, horizon_days)
    )
    return future_purchases_df.filter(in_window).select("customer").distinct()


def with_target(
    customers_df: DataFrame, buyers_df: DataFrame, target_col: str = "target"
) -> DataFrame:
    """Add a binary target column that is 1 for customers in ``buyers_df`` and 0 otherwise."""
    return customers_df.join(
        buyers_df.withColumn(target_col, lit(1)), "customer", "left"
    ).fillna(0, target_col)


def label_balance(labelled_df: DataFrame) -> DataFrame:
    """Return one row with the count and share of each class and the negative-to-positive ratio."""
    positives = count_if(col("target") == 1)
    negatives = count_if(col("target") == 0)
    return labelled_df.agg(
        count("*").alias("customer_count"),
        positives.alias("positives"),
        negatives.alias("negatives"),
        try_divide(positives, count("*")).alias("positive_share"),
        try_divide(negatives, count("*")).alias("negative_share"),
        floor(try_divide(negatives, positives)).alias("negatives_per_positive"),
    )


def backtest_repurchase_rates(
    purchases_df: DataFrame, cutoffs_df: DataFrame
) -> DataFrame:
    """Compute repurchase rates of one-time and repeat customers for each ``cutoff_date`` and ``horizon_days``.

    Avoids a cross join of customers and cutoffs. Known customers are counted with a running total over the
    dates on which they first buy or become repeat buyers, and only purchase days within a label window are
    joined to its cutoff.
    """
    history_df = materialize(_build_daily_customer_history(purchases_df))
    return (
        _count_known_customers(history_df, cutoffs_df)
        .join(
            _count_returning_customers(history_df, cutoffs_df),
            ["cutoff_id", "is_repeat"],
            "left",
        )
        .fillna(0, ["positives", "window_gmv"])
        .select(
            "cutoff_id",
            buyer_type_label(col("is_repeat")).alias("buyer_type"),
            "customer_count",
            "positives",
            try_divide("positives", "customer_count").alias("repurchase_rate"),
            "window_gmv",
        )
    )


def _build_daily_customer_history(purchases_df: DataFrame) -> DataFrame:
    """Return one row per customer and purchase day, with the previous, first and repeat dates as of that day.

    Aggregating by day first limits each window partition to one row per calendar day, even for heavy buyers.
    """
    customer_window = Window.partitionBy("customer").orderBy("day")
    running_window = customer_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        purchases_df.groupBy("customer", col("purchase_date").alias("day"))
        .agg(count("gmv").alias("paid"), total(to_cents("gmv")).alias("gmv_cents"))
        .withColumn("paid_so_far", F.sum("paid").over(running_window))
        .select(
            "day",
            "gmv_cents",
            lag("day").over(customer_window).alias("previous_day"),
            F.min("day").over(running_window).alias("first_day"),
            F.min(when(col("paid_so_far") > 1, col("day")))
            .over(running_window)
            .alias("repeat_day"),
            F.hash("customer").alias("spread"),
        )
    )


def _count_known_customers(history_df: DataFrame, cutoffs_df: DataFrame) -> DataFrame:
    day = col("day")
    daily_counts_df = history_df.groupBy(day).agg(
        count_if(day == col("first_day")).alias("new"),
        count_if(day == col("repeat_day")).alias("turned_repeat"),
    )
    cutoff_days_df = cutoffs_df.select("cutoff_id", col("cutoff_date").alias("day"))
    cumulative_df = with_running_totals(
        daily_counts_df.unionByName(cutoff_days_df, allowMissingColumns=True).fillna(
            0, ["new", "turned_repeat"]
        ),
        order=[day, asc_nulls_first("cutoff_id")],
        totals={"known": "new", "repeat": "turned_repeat"},
    )
    counts_by_type = create_map(
        lit(True), "repeat", lit(False), col("known") - col("repeat")
    )
    return (
        cumulative_df.dropna(subset="cutoff_id")
        .select(
            "cutoff_id", explode(counts_by_type).alias("is_repeat", "customer_count")
        )
        .filter(col("customer_count") > 0)
    )


def _count_returning_customers(
    history_df: DataFrame, cutoffs_df: DataFrame
) -> DataFrame:
    cutoff = col("cutoff_date")
    last_day = lit(history_df.agg(F.max("day")).first()[0])
    window_length = least("horizon_days", coalesce(datediff(last_day, cutoff), lit(0)))
    window_days = explode(
        sequence(date_add(cutoff, 1), date_add(cutoff, window_length))
    )
    cutoff_lookup = Lookup.of(
        cutoffs_df.filter(window_length > 0).select(
            window_days.alias("day"), "cutoff_id", cutoff
        ),
        ["day"],
    )
    return (
        cutoff_lookup.attach(
            history_df.dropna(subset="previous_day"), spread_by="spread"
        )
        .filter(col("first_day") <= cutoff)
        .groupBy(
            "cutoff_id",
            (col("repeat_day") <= cutoff).eqNullSafe(True).alias("is_repeat"),
        )
        .agg(
            # Counts each customer once: only their first day in the window has previous_day <= cutoff.
            count_if(col("previous_day") <= cutoff).alias("positives"),
            (F.sum("gmv_cents") / 100).alias("window_gmv"),
        )
    )
