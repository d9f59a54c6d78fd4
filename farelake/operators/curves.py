"""Histograms and density curves for distribution plots, on raw and ln(1 + x) scales.

Only features whose absolute skewness exceeds ``skew_limit`` are included, or all if it is None. Constant
series are skipped. Broadcast tables have at most one row per series and bin or grid point.
"""

import math
from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    log1p,
    posexplode,
    sequence,
    stddev_samp,
    when,
)

from farelake.functions.statistics import adjusted_skewness
from farelake.operators.distributions import SKEWNESS_THRESHOLD
from farelake.sources.scratch import materialize
from farelake.sources.tables import create_literal_df

SCALES = {"raw": col, "log": log1p}
HISTOGRAM_BINS = 50
DENSITY_POINTS = 200

# Densities below the floor are reported as 0. Beyond the radius (in bandwidths), a kernel contributes under 1e-31.
DENSITY_FLOOR = 1e-12
KERNEL_RADIUS = 12


def _unpivot_series(df: DataFrame, series: Sequence[tuple[str, str]]) -> DataFrame:
    """Unpivot (feature, scale) combinations into rows of ``series`` index and non-null ``value``."""
    columns = array(*[SCALES[scale](name) for name, scale in series]).cast(
        "array<double>"
    )
    return df.select(posexplode(columns).alias("series", "value")).dropna()


def _select_plot_series(
    df: DataFrame, features: Sequence[str], skew_limit: float | None
) -> tuple[DataFrame, DataFrame]:
    """Return the unpivoted values of the series to plot, and each one's name, count, range and standard deviation."""
    df = materialize(df.select(*features))
    all_series = list(product(features, SCALES))
    summary_df = (
        _unpivot_series(df, all_series)
        .groupBy("series")
        .agg(
            F.count("*").alias("n"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            stddev_samp("value").alias("deviation"),
            coalesce(F.abs(adjusted_skewness("value")), lit(0.0)).alias("skew"),
        )
    )
    stats_by_series = {all_series[row.series]: row for row in summary_df.collect()}
    selected_stats = [
        (name, scale, row.n, row.low, row.high, row.deviation)
        for (name, scale), row in stats_by_series.items()
        if row.low < row.high
        and (skew_limit is None or stats_by_series[name, "raw"].skew > skew_limit)
    ]
    stats_df = create_literal_df(
        df.sparkSession,
        [(index, *stats) for index, stats in enumerate(selected_stats)],
        "series int, feature string, scale string, n bigint, low double, high double, deviation double",
    )
    return _unpivot_series(df, [stats[:2] for stats in selected_stats]), stats_df


def _grid_point(index: Column, steps: int) -> Column:
    return col("low") + index * (col("high") - col("low")) / steps


def compute_histograms(
    df: DataFrame,
    features: Sequence[str],
    bins: int = HISTOGRAM_BINS,
    skew_limit: float | None = SKEWNESS_THRESHOLD,
) -> DataFrame:
    """Compute equal-width histograms, including empty bins.

    Bins include their left edge. The last bin also includes its right edge.
    """
    values_df, stats_df = _select_plot_series(df, features, skew_limit)
    position = bins * (col("value") - col("low")) / (col("high") - col("low"))
    # The epsilon prevents floating-point error from placing a value that is exactly on an edge in the previous bin.
    bin_number = least(floor(position + 1e-9), lit(bins - 1)).cast("int")
    bin_counts_df = (
        values_df.join(broadcast(stats_df), "series")
        .groupBy("series", bin_number.alias("bin"))
        .count()
    )
    index = col("bin")
    return (
        stats_df.withColumn("bin", explode(sequence(lit(0), lit(bins - 1))))
        .join(broadcast(bin_counts_df), ["series", "bin"], "left")
        .select(
            "feature",
            "scale",
            index,
            _grid_point(index, bins).alias("bin_start"),
            when(index < bins - 1, _grid_point(index + 1, bins))
            .otherwise(col("high"))
            .alias("bin_end"),
            coalesce("count", lit(0)).alias("count"),
        )
    )


def estimate_densities(
    df: DataFrame,
    features: Sequence[str],
    points: int = DENSITY_POINTS,
    skew_limit: float | None = SKEWNESS_THRESHOLD,
) -> DataFrame:
    """Compute Gaussian kernel density estimates, using Scott's rule for the bandwidth.

    Each distinct value is evaluated once, and only at the grid points within the kernel radius.
    """
    values_df, stats_df = _select_plot_series(df, features, skew_limit)
    value = col("value")
    count = col("count")
    n = col("n")
    bandwidth = col("bandwidth")
    kernels_df = stats_df.withColumn("bandwidth", col("deviation") * n**-0.2)
    last_index = points - 1
    step = (col("high") - col("low")) / last_index
    position = (value - col("low")) / step
    radius = KERNEL_RADIUS * bandwidth / step
    points_in_radius = sequence(
        greatest(floor(position - radius), lit(0)).cast("int"),
        least(ceil(position + radius), lit(last_index)).cast("int"),
    )
    x = _grid_point(col("point"), last_index)
    z = (x - value) / bandwidth
    kernel_sums_df = (
        values_df.groupBy("series", "value")
        .count()
        .join(broadcast(kernels_df), "series")
        .withColumn("point", explode(points_in_radius))
        .groupBy("series", "point")
        .agg(F.sum(count * exp(z * z / -2)).alias("mass"))
    )
    density = col("mass") / (n * bandwidth * math.sqrt(2 * math.pi))
    return (
        kernels_df.withColumn("point", explode(sequence(lit(0), lit(last_index))))
        .join(broadcast(kernel_sums_df), ["series", "point"], "left")
        .select(
            "feature",
            "scale",
            "point",
            x.alias("x"),
            bandwidth,
            when(density >= DENSITY_FLOOR, density).otherwise(0.0).alias("density"),
        )
    )
