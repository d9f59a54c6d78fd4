"""Gold layer: market reports, customer features, diagnostics and segments, all built from the train split only."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.concurrency import run_concurrently
from farelake.models.segments import fit_segmenter
from farelake.operators import (
    collinearity,
    correlations,
    curves,
    customers,
    distributions,
    market,
    profiling,
)
from farelake.operators.enrichment import RoutePopularity, count_routes
from farelake.operators.holidays import LEAD_DAYS
from farelake.sources.layers import LayerVersion
from farelake.sources.scratch import materialize

# Columns written to the customer table. Redundant features are excluded.
CUSTOMER_COLUMNS = (
    "customer",
    "first_date",
    "last_date",
    "main_regime",
    "purchase_count",
    "destination_count",
    "recency_days",
    "lifetime_days",
    "gmv_total",
    "tickets_mean",
    "weekend_share",
    "popularity_mean",
    "holiday_share",
    "round_trip_share",
    "loyalty",
    *customers.LOG_COLUMNS,
)


def build_market_reports(
    train_df: DataFrame,
    calendar: DataFrame,
    out: LayerVersion,
    lead_days: int = LEAD_DAYS,
) -> None:
    """Build the sales reports from enriched purchases and write one table per report."""
    _write_tables(
        out,
        sales_by_dimension=lambda: market.aggregate_sales_by_dimension(train_df),
        monthly_sales=lambda: market.monthly_sales(train_df),
        route_pareto=lambda: market.compute_route_pareto(train_df),
        carrier_return_retention=lambda: market.carrier_return_retention(train_df),
        holiday_ranking=lambda: market.holiday_ranking(train_df, calendar),
        holiday_lead_sales=lambda: market.compute_holiday_lead_sales(
            train_df, calendar, lead_days
        ),
    )


def build_diagnostics(train_df: DataFrame, out: LayerVersion) -> None:
    """Write diagnostic statistics for all numeric customer features, including redundant ones."""
    feature_cols = customers.NUMERIC_FEATURES
    features = materialize(
        build_train_customer_features(train_df).select(*feature_cols)
    )
    _write_tables(
        out,
        summary=lambda: distributions.describe(features, feature_cols),
        histograms=lambda: curves.compute_histograms(features, feature_cols),
        pearson=lambda: correlations.pearson_correlations(
            features, correlations.column_pairs(feature_cols)
        ),
        spearman=lambda: correlations.spearman(
            features, correlations.column_pairs(feature_cols)
        ),
        inflation=lambda: collinearity.vif_report(features, feature_cols),
    )


def _write_tables(out: LayerVersion, **table_builders: Callable[[], DataFrame]) -> None:
    def write_table(name: str) -> None:
        out.write(name, table_builders[name]())

    run_concurrently(
        out.spark, *[partial(write_table, name) for name in table_builders]
    )


def build_train_customer_features(train_df: DataFrame) -> DataFrame:
    """Compute all customer features from a persisted train split."""
    popularity, cutoff_date = run_concurrently(
        train_df.sparkSession,
        lambda: RoutePopularity(count_routes(train_df)),
        lambda: train_df.agg(F.max("purchase_date")).first()[0],
    )
    return customers.customer_features(popularity.attach(train_df), cutoff_date)


def build_customer_tables(train_df: DataFrame, out: LayerVersion) -> None:
    """Write the ``customers`` table, and ``cluster_features`` for customers with no missing clustering features."""
    customers_df = out.write(
        "customers", build_train_customer_features(train_df).select(*CUSTOMER_COLUMNS)
    )
    null_counts_df = profiling.column_profile(customers_df).select(
        "column_name", "row_count", "null_count"
    )
    run_concurrently(
        out.spark,
        lambda: store_cluster_features(customers_df, out),
        lambda: out.report("columns", null_counts_df),
    )


def store_cluster_features(features: DataFrame, out: LayerVersion) -> DataFrame:
    """Write the segmentation input features and return the persisted table."""
    complete_df = customers.filter_complete_customers(features)
    return out.write(
        "cluster_features", complete_df.select("customer", *customers.CLUSTER_FEATURES)
    )


def build_segments(cluster_features: DataFrame, out: LayerVersion) -> None:
    """Fit and save the segmentation model, and write each customer's cluster and segment name to ``segments``."""
    segmenter = fit_segmenter(cluster_features)
    segmenter.save(out)
    out.write("segments", segmenter.assign(cluster_features))
