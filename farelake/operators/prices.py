"""A like-for-like fare index that controls for changes in the route and carrier mix."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, log

from farelake.functions.dates import month_start
from farelake.functions.money import money_total
from farelake.models.batches import sum_batch_summaries
from farelake.sources.scratch import materialize
from farelake.sources.tables import create_literal_df

PRODUCT_KEY = ("origin", "destination", "carrier")

_PRICE_INDEX_SCHEMA = (
    "month_start date, purchase_count bigint, product_count bigint, unit_price double, "
    "base_month date, price_index double"
)


def price_index(purchases_df: DataFrame) -> DataFrame:
    """Fit log fares to product and month fixed effects by least squares, and return the monthly index.

    Only months connected through shared products are comparable, so the index is 100 in the earliest of them,
    their ``base_month``. Spark removes the product effects and aggregates the normal equations, one per month.
    """
    product_month_df = materialize(
        purchases_df.filter("gmv IS NOT NULL AND tickets > 0")
        .groupBy(*PRODUCT_KEY, month_start("purchase_date").alias("month_start"))
        .agg(
            count("*").alias("purchases"),
            F.sum(log("gmv") - log("tickets")).alias("log_fares"),
            money_total("gmv").alias("gmv"),
            F.sum("tickets").alias("tickets"),
        )
    )
    product_window = Window.partitionBy(*PRODUCT_KEY)
    mean_log_fare = F.sum("log_fares").over(product_window) / F.sum("purchases").over(
        product_window
    )
    monthly_stats = sorted(
        product_month_df.withColumn(
            "excess", col("log_fares") - col("purchases") * mean_log_fare
        )
        .groupBy("month_start")
        .agg(
            F.sum("purchases"),
            count("*"),
            money_total("gmv") / F.sum("tickets"),
            F.sum("excess").alias("excess"),
        )
        .collect()
    )
    report_rows = []
    if monthly_stats:
        overlap = _compute_overlap_matrix(
            product_month_df, [row.month_start.isoformat() for row in monthly_stats]
        )
        base_indices, effects = _solve_month_effects(
            overlap, np.array([row.excess for row in monthly_stats])
        )
        for row, base_index, effect in zip(
            monthly_stats, base_indices.tolist(), effects, strict=True
        ):
            report_rows.append(
                (*row[:-1], monthly_stats[base_index].month_start, 100 * np.exp(effect))
            )
    return create_literal_df(
        purchases_df.sparkSession, report_rows, _PRICE_INDEX_SCHEMA
    )


def _compute_overlap_matrix(
    product_month_df: DataFrame, months: list[str]
) -> np.ndarray:
    """For each pair of months, sum over products the purchase count in one times the purchase share in the other."""
    labelled_df = product_month_df.withColumn(
        "month", col("month_start").cast("string")
    )
    counts_df = (
        labelled_df.groupBy(*PRODUCT_KEY)
        .pivot("month", months)
        .sum("purchases")
        .drop(*PRODUCT_KEY)
        .fillna(0)
    )
    return sum_batch_summaries(
        counts_df,
        lambda batch: batch.T @ (batch / batch.sum(axis=1)[:, None]),
        (len(months),) * 2,
    )


def _solve_month_effects(
    overlap: np.ndarray, residual_sums: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each month's base month index and its effect, with the base month effects fixed at 0."""
    month_indices = base_indices = np.arange(len(residual_sums))
    while (
        (
            next_indices := np.where(overlap > 0, base_indices, len(base_indices)).min(
                axis=1
            )
        )
        < base_indices
    ).any():
        base_indices = next_indices
    is_non_base = base_indices != month_indices
    effects = np.zeros(len(residual_sums))
    normal_matrix = np.diag(overlap.sum(axis=1)) - overlap
    effects[is_non_base] = np.linalg.solve(
        normal_matrix[np.ix_(is_non_base, is_non_base)], residual_sums[is_non_base]
    )
    return base_indices, effects
