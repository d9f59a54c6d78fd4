"""Correlations and linear regressions between pairs of numeric columns.

Each pair is computed over the rows where both columns are non-null (pairwise deletion). All pairs
share one scan: rows are exploded by column pair and partially aggregated within the same task, so
only one row of moments per pair and task is shuffled.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    covar_pop,
    explode,
    from_json,
    get,
    isnull,
    lit,
    log1p,
    map_from_entries,
    monotonically_increasing_id,
    posexplode,
    signum,
    sqrt,
    struct,
    substring,
    try_divide,
    try_element_at,
    var_pop,
    when,
)

from farelake.functions.numeric import as_double, bin_label, round_half_even
from farelake.functions.statistics import correlation_p_value, has_multiple_values
from farelake.operators.lookups import Lookup
from farelake.operators.ordering import with_rank, with_running_totals
from farelake.sources.scratch import materialize
from farelake.sources.tables import create_literal_df

Pair = tuple[str, str]
IndexPair = tuple[int, int]

# A row's null pattern is encoded as one of these characters per column.
_FILLED, _MISSING = "+", "-"

# Strength labels and their inclusive upper bounds on the absolute rank correlation.
STRENGTH_BANDS = {"Fraca": 0.4, "Moderada": 0.7, "Forte": 1.0}

# Regression p-values below this threshold are reported as 0.
P_VALUE_FLOOR = 1e-12


def column_pairs(features: Sequence[str]) -> list[Pair]:
    """Return all pairs of distinct column names, each in sorted order."""
    return list(combinations(sorted(features), 2))


def _filter_available_pairs(pairs: Sequence[Pair], table: DataFrame) -> list[Pair]:
    return [pair for pair in dict.fromkeys(pairs) if set(pair) <= set(table.columns)]


def _get_pair_features(pairs: Sequence[Pair]) -> list[str]:
    return sorted({name for pair in pairs for name in pair})


def to_double_array(features: Sequence[str]) -> Column:
    """Combine numeric columns into an array of doubles."""
    return array(*features).cast("array<double>")


def _index_array(
    indexes: Sequence[int] | Sequence[Sequence[int]], dtype: str
) -> Column:
    return from_json(lit(str(list(indexes))), dtype)


def explode_pair_values(
    table: DataFrame, vector: Column, features: Sequence[str], pairs: Sequence[Pair]
) -> DataFrame:
    """Explode to ``(pair, x, y)`` rows, where ``pair`` indexes ``pairs`` and ``vector`` holds the ``features``."""
    pair_indexes_by_x = [
        [index for index, (x, _) in enumerate(pairs) if x == name] for name in features
    ]
    y_indexes = [features.index(y) for _, y in pairs]
    return (
        table.select(vector.alias("vector"))
        .select("vector", posexplode("vector").alias("feature", "x"))
        .withColumn(
            "pair",
            explode(
                get(_index_array(pair_indexes_by_x, "array<array<int>>"), "feature")
            ),
        )
        .select(
            "pair",
            "x",
            get("vector", get(_index_array(y_indexes, "array<int>"), "pair")).alias(
                "y"
            ),
        )
    )


def _fit_linear_regressions(values_df: DataFrame, pairs: Sequence[Pair]) -> DataFrame:
    """Compute each pair's row count, Pearson's ``r`` and OLS fit. The last two are null if x or y is constant."""
    both_vary = has_multiple_values("x") & has_multiple_values("y")
    covariance = covar_pop("x", "y")
    slope = when(both_vary, try_divide(covariance, var_pop("x")))
    r = try_divide(covariance, sqrt(var_pop("x") * var_pop("y")))
    fits_df = (
        values_df.dropna()
        .groupBy("pair")
        .agg(
            count("*").alias("pair_count"),
            when(both_vary, when(F.abs(r) > 1, signum(r)).otherwise(r)).alias("r"),
            slope.alias("slope"),
            (avg("y") - slope * avg("x")).alias("intercept"),
        )
    )
    pairs_df = create_literal_df(
        values_df.sparkSession,
        [(index, *pair) for index, pair in enumerate(pairs)],
        "pair int, feature_x string, feature_y string",
    )
    return (
        pairs_df.join(broadcast(fits_df), "pair", "left")
        .fillna(0, "pair_count")
        .drop("pair")
    )


def _regress_column_pairs(table: DataFrame, pairs: Sequence[Pair]) -> DataFrame:
    features = _get_pair_features(pairs)
    return _fit_linear_regressions(
        explode_pair_values(table, to_double_array(features), features, pairs), pairs
    )


def pearson_correlations(table: DataFrame, pairs: Sequence[Pair]) -> DataFrame:
    """Compute the Pearson correlation ``r`` for each pair of columns."""
    return _regress_column_pairs(table, pairs).drop("slope", "intercept")


def loglog_regressions(table: DataFrame, pairs: Sequence[Pair]) -> DataFrame:
    """Regress ln(1 + y) on ln(1 + x), with p-values. Nulls are treated as 0 and values <= -1 are excluded."""
    log_df = table.select(
        *[
            log1p(coalesce(name, lit(0))).alias(name)
            for name in _get_pair_features(pairs)
        ]
    )
    n = col("pair_count")
    p_value = correlation_p_value(col("r"), n)
    return _regress_column_pairs(log_df, pairs).select(
        "feature_x",
        "feature_y",
        n,
        *[when(n >= 3, col(name)).alias(name) for name in ("slope", "intercept", "r")],
        when(p_value < P_VALUE_FLOOR, 0.0).otherwise(p_value).alias("p_value"),
    )


def spearman(table: DataFrame, pairs: Sequence[Pair]) -> DataFrame:
    """Compute the Spearman rank correlation ``rho`` for each pair of columns.

    Ties get their mean rank, and each pair is ranked over only the rows where both columns are non-null.
    Columns tend to be null together, so many pairs share the same row subset (*population*). Each
    distinct value is therefore ranked once per population rather than once per pair.
    """
    features = _get_pair_features(pairs)
    null_pattern = concat(
        *[when(isnull(name), _MISSING).otherwise(_FILLED) for name in features]
    )
    numeric_df = table.select(*map(as_double, features))
    indexed_df = materialize(
        numeric_df.select(
            "*", null_pattern.alias("gaps"), monotonically_increasing_id().alias("row")
        )
    )
    populations, population_by_pair = _group_by_null_pattern(
        indexed_df, [(features.index(x), features.index(y)) for x, y in pairs]
    )
    long_df = indexed_df.select(
        "row", "gaps", posexplode(to_double_array(features)).alias("feature", "value")
    ).dropna()
    ranked_df = _replace_values_with_ranks(
        long_df,
        features,
        Lookup.of(_compute_mean_ranks(long_df, populations), ["feature", "value"]),
    )
    population_index = get(_index_array(population_by_pair, "array<int>"), "pair")
    values_df = explode_pair_values(
        ranked_df, array(*features).cast("array<array<double>>"), features, pairs
    ).select(
        "pair",
        get("x", population_index).alias("x"),
        get("y", population_index).alias("y"),
    )
    return _fit_linear_regressions(values_df, pairs).select(
        "feature_x", "feature_y", "pair_count", col("r").alias("rho")
    )


def _group_by_null_pattern(
    df: DataFrame, index_pairs: Sequence[IndexPair]
) -> tuple[list[IndexPair], list[int]]:
    """Group column pairs that are non-null on the same set of rows.

    Returns one representative pair per group and the group index of each input pair. The number of
    null patterns collected to the driver is bounded in terms of the column count, not the row count.
    """
    patterns = [row.gaps for row in df.select("gaps").distinct().collect()]
    pattern_sets = [
        frozenset(mask for mask in patterns if mask[x] == mask[y] == _FILLED)
        for x, y in index_pairs
    ]
    representatives = dict(zip(pattern_sets, index_pairs, strict=True))
    return list(representatives.values()) or [(0, 0)], [
        list(representatives).index(key) for key in pattern_sets
    ]


def _compute_mean_ranks(
    long_df: DataFrame, populations: Sequence[IndexPair]
) -> DataFrame:
    """Return an array of mean ranks, one per population, for each distinct value of each feature."""

    def is_not_null(feature_index: int) -> Column:
        return substring("gaps", feature_index + 1, 1) == _FILLED

    indexes = range(len(populations))
    count_exprs = [
        count_if(is_not_null(x) & is_not_null(y)).alias(f"ties_{i}")
        for i, (x, y) in enumerate(populations)
    ]
    value_counts_df = long_df.groupBy("feature", "value").agg(*count_exprs)
    cumulative_df = with_running_totals(
        value_counts_df,
        ["value"],
        {f"seen_{i}": f"ties_{i}" for i in indexes},
        ["feature"],
    )
    ranks = [col(f"seen_{i}") - (col(f"ties_{i}") - 1) / 2 for i in indexes]
    return cumulative_df.select("feature", "value", array(*ranks).alias("ranks"))


def _replace_values_with_ranks(
    long_df: DataFrame, features: Sequence[str], rank_lookup: Lookup
) -> DataFrame:
    """Replace values with ranks and pivot back to wide format, using one join and one aggregation for all features."""
    ranks_by_feature = map_from_entries(collect_list(struct("feature", "ranks"))).alias(
        "ranks"
    )
    ranks_df = (
        rank_lookup.attach(long_df.drop("gaps"), "row")
        .groupBy("row")
        .agg(ranks_by_feature)
    )
    return ranks_df.select(
        *[
            try_element_at("ranks", lit(index)).alias(name)
            for index, name in enumerate(features)
        ]
    )


def spearman_tests(table: DataFrame, pairs: Sequence[Pair]) -> DataFrame:
    """Rank Spearman correlations strongest first, with p-values and strength labels. Skips pairs with a missing column."""
    n = col("pair_count")
    rho = when(n >= 3, col("rho"))
    results_df = spearman(table, _filter_available_pairs(pairs, table)).withColumns(
        {
            "p_value": round_half_even(correlation_p_value(rho, n), 6),
            "strength": bin_label(F.abs(rho), above=-1, upper_edges=STRENGTH_BANDS),
            "rho": round_half_even(rho, 4),
        }
    )
    ranked_df = with_rank(
        results_df, [F.abs("rho").desc_nulls_last(), "feature_x", "feature_y"]
    )
    return ranked_df.select(
        "feature_x", "feature_y", "rank", n, "rho", "p_value", "strength"
    )
