"""Sales reports that aggregate purchases by period, holiday, route and carrier."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    desc,
    isnotnull,
    lit,
    rint,
    struct,
    try_divide,
    when,
)

from farelake.functions import dates
from farelake.functions.money import to_cents, money_total
from farelake.functions.numeric import percent, total
from farelake.functions.trips import MISSING_VALUE, is_same_carrier
from farelake.operators import holidays
from farelake.operators.enrichment import ROUTE_KEY
from farelake.operators.ordering import top_n_with_rank, with_rank, with_running_totals
from farelake.sources.scratch import materialize

REPORT_DIMENSIONS = (
    "purchase_year",
    "purchase_month",
    "weekday",
    "regime",
    "carrier",
    "route",
    "tickets",
    "same_carrier",
)
SALES_MEASURES = (
    "purchase_count",
    "gmv_total",
    "gmv_mean",
    "tickets_total",
    "tickets_mean",
)

# Core routes are the top routes within this cumulative share of all purchases.
PARETO_SHARE = Fraction(4, 5)


def sales_agg_exprs() -> list[Column]:
    """Return aggregates for ``row_count`` and the ``SALES_MEASURES``. Rows with non-null ``gmv`` count as purchases."""
    return [
        F.count("*").alias("row_count"),
        F.count("gmv").alias("purchase_count"),
        money_total("gmv").alias("gmv_total"),
        try_divide(money_total("gmv"), F.count("gmv")).alias("gmv_mean"),
        total("tickets").alias("tickets_total"),
        avg("tickets").alias("tickets_mean"),
    ]


def aggregate_sales(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate the sales measures by key, with ``price_per_ticket`` as a ratio of sums."""
    sales_df = df.groupBy(*keys).agg(*sales_agg_exprs())
    return sales_df.withColumn(
        "price_per_ticket", try_divide("gmv_total", "tickets_total")
    )


def aggregate_sales_by_dimension(
    df: DataFrame, dimensions: Sequence[str] = REPORT_DIMENSIONS
) -> DataFrame:
    """Compute sales and row share for every non-null member of each dimension in a single scan."""
    dimension = coalesce(*[when(isnotnull(name), name) for name in dimensions])
    member = coalesce(*[_format_dimension_value(name) for name in dimensions])
    sales_df = materialize(
        df.groupingSets([[name] for name in dimensions], *dimensions)
        .agg(*sales_agg_exprs())
        .select(
            dimension.alias("dimension"),
            member.alias("member"),
            "row_count",
            *SALES_MEASURES,
        )
        .dropna(subset="member")
    )
    dimension_totals_df = sales_df.groupBy("dimension").agg(
        F.sum("row_count").alias("dimension_rows")
    )
    row_share = try_divide("row_count", "dimension_rows").alias("row_share")
    return sales_df.join(broadcast(dimension_totals_df), "dimension").select(
        "dimension", "member", "row_count", row_share, *SALES_MEASURES
    )


def _format_dimension_value(dimension: str) -> Column:
    value = col(dimension)
    return dates.weekday_name(value) if dimension == "weekday" else value.cast("string")


def monthly_sales(df: DataFrame) -> DataFrame:
    """Compute revenue, tickets and price per ticket for each month with sales, flagging overlap with the pandemic."""
    return aggregate_sales(
        df, dates.month_start("purchase_date").alias("month_start")
    ).select(
        "month_start",
        "gmv_total",
        "tickets_total",
        "price_per_ticket",
        dates.month_in_pandemic(col("month_start")).alias("in_pandemic"),
    )


def top_n_by_measure(
    df: DataFrame, keys: Sequence[str], measure: str, n: int
) -> DataFrame:
    """Return ranked sales for the top ``n`` keys by ``measure``, breaking ties by ascending key."""
    return top_n_with_rank(aggregate_sales(df, *keys), [desc(measure), *keys], n)


def compute_route_pareto(
    df: DataFrame, core_share: Fraction = PARETO_SHARE
) -> DataFrame:
    """Rank routes by descending row count, with cumulative shares. The route crossing ``core_share`` is not core."""
    routes_df = with_running_totals(
        df.groupBy(*ROUTE_KEY).agg(F.count("*").alias("row_count")),
        order=[desc("row_count"), *ROUTE_KEY],
        totals={"rank": lit(1), "cumulative_count": "row_count"},
    )
    cumulative_count = col("cumulative_count")
    total_count = col("cumulative_count_all")
    return routes_df.select(
        *ROUTE_KEY,
        "rank",
        "row_count",
        cumulative_count,
        (cumulative_count / total_count).alias("cumulative_share"),
        (
            cumulative_count * core_share.denominator
            <= total_count * core_share.numerator
        ).alias("in_core"),
    )


def carrier_return_retention(df: DataFrame) -> DataFrame:
    """Compute how often each outbound carrier also sells the return leg, and its top competitor for that leg."""
    carrier = col("carrier")
    return_carrier = col("return_carrier")
    count = col("count")
    is_other_carrier = (return_carrier != MISSING_VALUE) & (return_carrier != carrier)
    same_carrier_count = total(count * is_same_carrier(carrier, return_carrier))
    return (
        df.groupBy(carrier, return_carrier)
        .count()
        .groupBy(carrier)
        .agg(
            F.sum(count).alias("row_count"),
            same_carrier_count.alias("same_carrier_count"),
            percent(same_carrier_count, F.sum(count)).alias("same_carrier_pct"),
            total(when(is_other_carrier, count)).alias("other_carrier_count"),
            F.min(when(is_other_carrier, struct(-count, return_carrier)))[
                "return_carrier"
            ].alias("top_rival"),
        )
    )


def compute_holiday_daily_sales(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute revenue, purchases and tickets for each holiday date with sales."""
    holiday_purchases_df = df.join(
        broadcast(calendar), col("purchase_date") == col("holiday_date")
    )
    keys = ("holiday_date", "holiday_name")
    return aggregate_sales(holiday_purchases_df, *keys).select(
        *keys, "gmv_total", "purchase_count", "tickets_total"
    )


def holiday_ranking(
    df: DataFrame, calendar: DataFrame, years: range | None = None
) -> DataFrame:
    """Rank holidays by mean revenue per occurrence with sales. Means are rounded half to even."""

    def rounded_mean(hundredths: Column) -> Column:
        return rint(F.sum(hundredths) / F.count("*")) / 100

    means_df = (
        compute_holiday_daily_sales(df, holidays.filter_by_years(calendar, years))
        .groupBy("holiday_name")
        .agg(
            F.count("*").alias("occurrences"),
            rounded_mean(to_cents("gmv_total")).alias("gmv_mean"),
            rounded_mean(col("purchase_count") * 100).alias("purchases_mean"),
            rounded_mean(col("tickets_total") * 100).alias("tickets_mean"),
        )
    )
    ranked_df = with_rank(means_df, [desc("gmv_mean"), "holiday_name"])
    return ranked_df.select(
        "holiday_name",
        "rank",
        "occurrences",
        "gmv_mean",
        "purchases_mean",
        "tickets_mean",
    )


def compute_holiday_lead_sales(
    df: DataFrame, calendar: DataFrame, lead_days: int = holidays.LEAD_DAYS
) -> DataFrame:
    """Aggregate sales by holiday and number of days before it. A date in two lead windows counts toward both."""
    return (
        aggregate_sales(df, "purchase_date")
        .join(
            broadcast(holidays.explode_holiday_lead_dates(calendar, lead_days)),
            "purchase_date",
        )
        .groupBy("holiday_name", "days_before")
        .agg(
            F.count("*").alias("day_count"),
            F.sum("purchase_count").alias("purchase_count"),
            money_total("gmv_total").alias("gmv_total"),
        )
        .withColumn("gmv_per_day", col("gmv_total") / col("day_count"))
    )
