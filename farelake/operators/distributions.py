"""Distribution statistics for numeric columns: exact quantiles, outliers and skewness.

Columns are unpivoted to long format, ``(feature, value)``, so that one pass covers all of them.
The statistics joined back to the values have one row per feature and are therefore safe to broadcast.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    ceil,
    col,
    count_if,
    floor,
    isnull,
    log1p,
    stddev_samp,
    struct,
    when,
)

from farelake.functions.numeric import as_double, percent
from farelake.functions.statistics import adjusted_skewness
from farelake.operators.ordering import with_rank, with_running_totals
from farelake.sources.scratch import materialize
from farelake.sources.tables import create_literal_df

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Outliers lie more than this many IQRs outside the quartiles, with a tolerance for floating-point error.
IQR_MULTIPLIER = 1.5
FENCE_TOLERANCE = 1e-9

SKEWNESS_THRESHOLD = 1.0


def unpivot_features(
    table: DataFrame, features: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the feature columns into ``feature`` and ``value`` rows, including nulls."""
    doubles_df = table.select(*keep, *map(as_double, features))
    return doubles_df.unpivot(list(keep), list(features), "feature", "value")


def fill_missing_feature_rows(
    report_df: DataFrame, features: Sequence[str], counts: Sequence[str]
) -> DataFrame:
    """Add a row for each feature missing from the report, with 0 in the ``counts`` columns and nulls elsewhere."""
    feature_names_df = create_literal_df(
        report_df.sparkSession, [[name] for name in features], "feature string"
    )
    return feature_names_df.join(report_df, "feature", "left").fillna(0, list(counts))


def compute_exact_quantiles(
    values_df: DataFrame, group_cols: Sequence[str], levels: Mapping[str, float]
) -> DataFrame:
    """Compute linearly interpolated quantiles of the non-null ``value`` per group, one column per level.

    Spark's ``percentile`` holds all distinct values of a group in one task. This instead counts each distinct
    value, computes a distributed running total of the counts, and selects the values at the target ranks.
    """
    counts_df = values_df.dropna(subset="value").groupBy(*group_cols, "value").count()
    cumulative_df = with_running_totals(
        counts_df, ["value"], {"seen": "count"}, group=group_cols
    )
    cumulative_count = col("seen")
    count = col("count")

    def value_at(index: Column) -> Column:
        return F.max(
            when(
                (cumulative_count - count <= index) & (index < cumulative_count),
                col("value"),
            )
        )

    def quantile(level: float) -> Column:
        position = (col("seen_all") - 1) * level
        lower = value_at(floor(position))
        upper = value_at(ceil(position))
        return lower + (upper - lower) * F.max(position % 1)

    return cumulative_df.groupBy(*group_cols).agg(
        *[quantile(level).alias(name) for name, level in levels.items()]
    )


def _compute_quartiles_and_fences(values_df: DataFrame) -> DataFrame:
    fence_offset = IQR_MULTIPLIER * (col("q3") - col("q1"))
    return compute_exact_quantiles(values_df, ["feature"], QUARTILES).withColumns(
        {
            "lower_fence": col("q1") - fence_offset,
            "upper_fence": col("q3") + fence_offset,
        }
    )


def _is_outlier(column: str = "value") -> Column:
    return ~col(column).between(
        col("lower_fence") - FENCE_TOLERANCE, col("upper_fence") + FENCE_TOLERANCE
    )


def describe(table: DataFrame, features: Sequence[str]) -> DataFrame:
    """Summarize each feature: nulls, mean, sample standard deviation, range, exact quartiles, skewness and outliers."""
    summary_df = _compute_summary_stats(
        unpivot_features(materialize(table.select(*features)), features)
    )
    return fill_missing_feature_rows(
        summary_df, features, counts=["null_count", "value_count", "outlier_count"]
    )


def _compute_summary_stats(values_df: DataFrame) -> DataFrame:
    outlier_count = count_if(_is_outlier())
    return (
        values_df.join(
            broadcast(_compute_quartiles_and_fences(values_df)), "feature", "left"
        )
        .groupBy("feature")
        .agg(
            count_if(isnull("value")).alias("null_count"),
            F.count("value").alias("value_count"),
            avg("value").alias("mean"),
            stddev_samp("value").alias("stddev"),
            F.min("value").alias("min_value"),
            *[F.max(name).alias(name) for name in QUARTILES],
            F.max("value").alias("max_value"),
            adjusted_skewness("value").alias("skewness"),
            *[F.max(name).alias(name) for name in ("lower_fence", "upper_fence")],
            outlier_count.alias("outlier_count"),
            percent(outlier_count, F.count("value")).alias("outlier_pct"),
        )
    )


def find_iqr_outliers(table: DataFrame, key: str, feature: str) -> DataFrame:
    """Return the rows outside one feature's IQR fences, along with the fences and the outlier percentage."""
    df = materialize(table.select(key, feature))
    fences_df = _compute_summary_stats(unpivot_features(df, [feature])).select(
        struct("lower_fence", "upper_fence", "outlier_pct")
    )
    with_fences_df = df.withColumn("limits", materialize(fences_df).scalar()).select(
        key, feature, "limits.*"
    )
    return with_fences_df.filter(_is_outlier(feature))


def compute_value_frequencies(table: DataFrame, column: str) -> DataFrame:
    """Return each non-null value of a column with its ``count`` and its ``pct`` of all non-null rows."""
    counts_df = materialize(table.dropna(subset=column).groupBy(column).count())
    return counts_df.withColumn(
        "pct", percent(col("count"), counts_df.agg(F.sum("count")).scalar())
    )


def find_skewed_features(
    table: DataFrame, features: Sequence[str], threshold: float = SKEWNESS_THRESHOLD
) -> DataFrame:
    """Return the features whose absolute skewness exceeds ``threshold``, with their skewness after ``log1p``."""
    skewed_df = (
        unpivot_features(table, features)
        .withColumn("logged", log1p("value"))
        .groupBy("feature")
        .agg(
            adjusted_skewness("value").alias("skewness"),
            adjusted_skewness("logged").alias("log_skewness"),
        )
        .filter(F.abs("skewness") > threshold)
    )
    # Round so that features that are multiples of each other tie despite floating-point error.
    ranked_df = with_rank(skewed_df, [F.round("skewness", 9).desc(), "feature"])
    return ranked_df.select("feature", "rank", "skewness", "log_skewness")
