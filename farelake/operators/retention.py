"""Retention analysis: time from a customer's first purchase to their second."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_if,
    datediff,
    desc,
    get,
    lit,
    product,
    sort_array,
)

from farelake.functions.dates import regime
from farelake.operators.holidays import LEAD_DAYS, with_holiday_flags


def compute_second_purchase_curve(
    purchases_df: DataFrame,
    calendar_df: DataFrame,
    cutoff: date | None,
    lead_days: int = LEAD_DAYS,
) -> DataFrame:
    """Compute the Kaplan-Meier share of customers with a second purchase day, by cohort and ``wait_days``.

    Cohorts are defined by the regime and holiday flag of the first purchase. Customers who have not returned by the
    cutoff are ``censored``: at risk until then, and unobserved afterwards. Collected sets and window partitions hold
    at most one entry per calendar day.
    """
    purchase_days_df = purchases_df.groupBy("customer").agg(
        sort_array(collect_set("purchase_date")).alias("days")
    )
    first_day = get("days", 0)
    second_day = get("days", 1)
    durations_df = purchase_days_df.select(
        first_day.alias("purchase_date"),
        datediff(coalesce(second_day, lit(cutoff)), first_day).alias("wait_days"),
        second_day.isNotNull().alias("has_returned"),
    )
    event_counts_df = (
        with_holiday_flags(durations_df, calendar_df, lead_days)
        .groupBy(
            regime(col("purchase_date")).alias("regime"), "near_holiday", "wait_days"
        )
        .agg(
            count_if("has_returned").alias("returned"),
            count_if(~col("has_returned")).alias("censored"),
        )
    )
    cohort_window = Window.partitionBy("regime", "near_holiday")
    at_risk = F.sum(col("returned") + col("censored")).over(
        cohort_window.orderBy(desc("wait_days"))
    )
    survival_prob = product(1 - col("returned") / col("at_risk")).over(
        cohort_window.orderBy("wait_days")
    )
    curve_df = event_counts_df.select(
        "regime",
        "near_holiday",
        "wait_days",
        at_risk.alias("at_risk"),
        "returned",
        "censored",
    )
    return curve_df.withColumn("return_share", 1 - survival_prob)
