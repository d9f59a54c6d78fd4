"""Approximate aggregations for large tables, where exact results would need an expensive shuffle."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when, xxhash64

from farelake.functions.trips import MISSING_VALUE, route
from farelake.operators import sketches
from farelake.operators.cleaning import filter_valid_records, conform_schema
from farelake.operators.customers import NUMERIC_FEATURES
from farelake.operators.encoding import CARRIERS, CITIES
from farelake.plans.inputs import load_train_customers
from farelake.sources.tables import read_table


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and tail quantiles of each numeric customer feature."""
    return sketches.estimate_quantiles(
        load_train_customers(spark, data_dir), NUMERIC_FEATURES
    )


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct active customers per month, per year and overall."""
    return sketches.estimate_active_customers(
        filter_valid_records(read_table(spark, data_dir, "purchases"))
    )


def _null_if_absent(name: str) -> Column:
    return when(col(name) != MISSING_VALUE, col(name))


def approx_domain_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of bookings, customers, cities, carriers and routes in the raw purchases."""
    has_complete_route = (col("origin") != MISSING_VALUE) & (
        col("destination") != MISSING_VALUE
    )
    domains = {
        "bookings": [col("booking_id")],
        "customers": [col("fk_contact")],
        "cities": [_null_if_absent(name) for name in CITIES.columns],
        "carriers": [_null_if_absent(name) for name in CARRIERS.columns],
        "routes": [when(has_complete_route, xxhash64("origin", "destination"))],
    }
    return sketches.estimate_distinct_counts(
        conform_schema(read_table(spark, data_dir, "purchases"), ["fk_contact"]),
        domains,
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: routes, customers and carriers with at least 0.5% of all valid purchases."""
    domains = {
        "route": route("origin", "destination"),
        "customer": col("customer"),
        "carrier": col("carrier"),
    }
    return sketches.find_heavy_hitters(
        filter_valid_records(read_table(spark, data_dir, "purchases")), domains
    )
