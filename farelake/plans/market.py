"""Market reports. Only the train split is used, to prevent leakage of future data."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, lit, when

from farelake.functions import dates, trips
from farelake.functions.numeric import percent, round_half_even
from farelake.operators import holidays, market
from farelake.operators.enrichment import ROUTE_KEY
from farelake.operators.splitting import TRAIN
from farelake.operators.prices import price_index
from farelake.plans.inputs import load_history, stored_train_split
from farelake.sources.scratch import materialize
from farelake.sources.tables import read_table

logger = logging.getLogger(__name__)


def gold_market_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by year, month, weekday, regime, carrier, route, ticket count and same-carrier return."""
    return market.aggregate_sales_by_dimension(stored_train_split(spark, data_dir))


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue, tickets and price per ticket, tagging each month relative to the pandemic."""
    return market.monthly_sales(load_history(spark, data_dir).train)


def regime_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise revenue, purchases and mean basket (to two decimals) before, during and after the pandemic."""
    regime = dates.regime(col("purchase_date")).alias("regime")
    rounded_means = [
        round_half_even(col(name), 2).alias(name)
        for name in ("gmv_mean", "tickets_mean")
    ]
    sales_df = market.aggregate_sales(load_history(spark, data_dir).train, regime)
    return sales_df.select("regime", "gmv_total", "purchase_count", *rounded_means)


def top_routes(spark: SparkSession, data_dir: str, count: int = 15) -> DataFrame:
    """Return the top outbound routes by purchase count."""
    top_routes_df = market.top_n_by_measure(
        load_history(spark, data_dir).train, ROUTE_KEY, "row_count", count
    )
    return top_routes_df.select(*ROUTE_KEY, "rank", "row_count")


def route_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each route's cumulative share of purchases and flag the routes within the first 80%."""
    routes_df = materialize(
        market.compute_route_pareto(load_history(spark, data_dir).train)
    )
    logger.info(
        "%d of %d routes are core routes",
        *routes_df.agg(count_if("in_core"), F.count("*")).first()
    )
    return routes_df


def carrier_market_share(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the top outbound carriers by purchase count, with their percentage of all purchases."""
    history = load_history(spark, data_dir)
    share_pct = percent(col("row_count"), lit(history.split.sizes[TRAIN])).alias(
        "share_pct"
    )
    return market.top_n_by_measure(
        history.train, ["carrier"], "row_count", count
    ).select("carrier", "rank", "row_count", share_pct)


def top_carriers_by_revenue(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the top outbound carriers by revenue, with their purchase count and mean purchase value."""
    top_carriers_df = market.top_n_by_measure(
        load_history(spark, data_dir).train, ["carrier"], "gmv_total", count
    )
    return top_carriers_df.select(
        "carrier", "rank", "gmv_total", "purchase_count", "gmv_mean"
    )


def carrier_return_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each carrier's return-leg retention rate and the competitor that most often sells that leg."""
    return market.carrier_return_retention(load_history(spark, data_dir).train)


def same_carrier_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often both legs use the same carrier, as a percentage of all purchases and of round trips."""
    is_same_carrier = trips.is_same_carrier(col("carrier"), col("return_carrier"))
    is_round_trip = col("return_destination") != trips.MISSING_VALUE
    return load_history(spark, data_dir).train.agg(
        F.count("*").alias("row_count"),
        (avg(is_same_carrier) * 100).alias("same_carrier_pct"),
        count_if(is_round_trip).alias("round_trip_count"),
        (avg(when(is_round_trip, is_same_carrier)) * 100).alias(
            "round_trip_same_carrier_pct"
        ),
    )


def next_holiday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first holiday after each cutoff date and the number of days until it."""
    cutoffs_df = read_table(spark, data_dir, "cutoff_dates").select(
        "cutoff_id", "cutoff_date"
    )
    calendar_df = read_table(spark, data_dir, "holiday_calendar")
    return holidays.with_next_holiday(
        cutoffs_df, calendar_df, "cutoff_date", holidays.HISTORY_YEARS
    )


def holiday_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, purchases and tickets for each holiday date."""
    history = load_history(spark, data_dir)
    return market.compute_holiday_daily_sales(history.train, history.calendar)


def holiday_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the holidays in the input calendar by mean revenue per occurrence."""
    history = load_history(spark, data_dir)
    return market.holiday_ranking(
        history.train, history.calendar, holidays.HISTORY_YEARS
    )


def statutory_holiday_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same ranking for Brazil's national holidays, Carnival and Corpus Christi, generated by rule."""
    history = load_history(spark, data_dir)
    years = history.split.years
    return market.holiday_ranking(
        history.train,
        holidays.build_statutory_calendar(spark, years, optional=True),
        years,
    )


def holiday_lead_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales over the five days leading up to each holiday."""
    history = load_history(spark, data_dir)
    return market.compute_holiday_lead_sales(history.train, history.holidays)


def fare_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly fare index controlling for route and carrier, alongside the unadjusted price per ticket."""
    return price_index(load_history(spark, data_dir).train)
