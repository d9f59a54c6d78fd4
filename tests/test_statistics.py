from functools import partial

import numpy as np
import pandas as pd
import pytest

from farelake.operators import (
    collinearity,
    correlations,
    curves,
    distributions,
    profiling,
)
from farelake.operators.customers import NUMERIC_FEATURES
from farelake.plans import customers, diagnostics
from farelake.sources.tables import create_literal_df
from tests import brute_force
from tests.comparing import to_pandas_by_customer, run_reference_sql, to_sorted_rows

INFINITE = float("inf")


def make_numeric_df(spark, **columns):
    rows = [
        (key, *values) for key, values in enumerate(zip(*columns.values(), strict=True))
    ]
    return create_literal_df(
        spark, rows, ", ".join(["key int", *[f"{name} double" for name in columns]])
    )


@pytest.fixture(scope="module")
def features(folder):
    return to_pandas_by_customer(run_reference_sql(folder, "customer_table"))[
        list(NUMERIC_FEATURES)
    ].astype(float)


def test_describe_interpolates_quartiles_and_handles_degenerate_columns(spark):
    df = make_numeric_df(
        spark,
        x=[1, 2, 3, 10],
        constant=[0.1] * 4,
        lone=[5, None, None, None],
        void=[None] * 4,
    )
    summary_df = distributions.describe(df, ["x", "constant", "lone", "void"])
    columns = (
        "feature",
        "null_count",
        "q1",
        "median",
        "q3",
        "lower_fence",
        "upper_fence",
        "outlier_pct",
    )
    assert to_sorted_rows(summary_df, *columns) == [
        ("constant", 0, 0.1, 0.1, 0.1, 0.1, 0.1, 0),
        ("lone", 3, 5, 5, 5, 5, 5, 0),
        ("void", 4, None, None, None, None, None, None),
        ("x", 0, 1.75, 2.5, 4.75, -2.75, 9.25, 25),
    ]


def test_nan_is_treated_as_null(spark):
    nan_df, null_df = (
        make_numeric_df(spark, x=[1, missing, 3, 9, 4], y=[2, 3, 1, 5, 4])
        for missing in (np.nan, None)
    )
    for report_fn in (
        partial(distributions.describe, features=["x"]),
        partial(correlations.spearman, pairs=[("x", "y")]),
    ):
        assert to_sorted_rows(report_fn(nan_df)) == to_sorted_rows(report_fn(null_df))


def test_histograms_include_max_in_last_bin_and_skip_constant_or_symmetric_features(
    spark,
):
    df = make_numeric_df(spark, even=[-2, 0, 0, 2], constant=[3] * 4)
    assert curves.compute_histograms(df, ["even", "constant"]).isEmpty()
    histograms_df = curves.compute_histograms(
        df, ["even", "constant"], bins=4, skew_limit=None
    )
    assert [
        count for *_, count in to_sorted_rows(histograms_df, "scale", "bin", "count")
    ] == [2, 0, 0, 1, 1, 0, 2, 1]


@pytest.mark.usefixtures("as_if_large")
def test_correlations_use_pairwise_complete_rows(spark):
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame(
        rng.poisson(3, (200, 4)).cumsum(axis=1), columns=list("abcd")
    ).astype(float)
    pdf = pdf.mask(rng.random(pdf.shape) < 0.2).assign(constant=0.1, void=np.nan)
    df = make_numeric_df(spark, **pdf.astype(object).where(pdf.notna(), None))
    pairs = correlations.column_pairs(list(pdf))
    results = {
        "pearson": correlations.pearson_correlations(df, pairs),
        "spearman": correlations.spearman(df, pairs),
    }
    for method, result_df in results.items():
        expected, actual = pdf.corr(method), to_sorted_rows(result_df)
        assert [row[:2] for row in actual] == pairs
        for x, y, count, value in actual:
            assert count == len(pdf[[x, y]].dropna())
            assert value == (
                None
                if {x, y} & {"constant", "void"}
                else pytest.approx(expected[x][y], abs=1e-12)
            )


def test_spearman_tests_classify_strength_and_skip_missing_columns(spark):
    df = make_numeric_df(
        spark,
        x=[1, 2, 3, 4],
        y=[1, 3, 2, 4],
        down=[9, 5, 1, 0],
        short=[1, 2, None, None],
    )
    result_df = correlations.spearman_tests(
        df, [("x", "y"), ("x", "typo"), ("short", "y"), ("down", "x")]
    )
    assert to_sorted_rows(
        result_df, "rank", "feature_x", "rho", "p_value", "strength"
    ) == [
        (1, "down", -1, 0, "Forte"),
        (2, "x", 0.8, 0.2, "Forte"),
        (3, "short", None, None, None),
    ]
    assert correlations.spearman_tests(df, [("x", "typo")]).count() == 0


def test_spearman_tests_on_customer_features_match_reference(spark, folder, features):
    results = diagnostics.spearman_pair_tests(spark, folder).orderBy("rank").collect()
    assert {(row.feature_x, row.feature_y) for row in results} == set(
        diagnostics.RANK_TEST_PAIRS
    )
    assert [abs(row.rho) for row in results] == sorted(
        (abs(row.rho) for row in results), reverse=True
    )
    for row in results:
        complete_pairs = features[[row.feature_x, row.feature_y]].dropna()
        rho = complete_pairs.corr("spearman").iloc[0, 1]
        assert (row.pair_count, row.rho) == (len(complete_pairs), round(rho, 4))
        assert row.p_value == round(brute_force.p_value(rho, len(complete_pairs)), 6)


def test_loglog_regressions_on_customer_features_match_reference(
    spark, folder, features
):
    regressions = diagnostics.loglog_regressions(spark, folder).collect()
    assert {(row.feature_x, row.feature_y) for row in regressions} == set(
        diagnostics.LOGLOG_PAIRS
    )
    for row in regressions:
        pair_values = features[[row.feature_x, row.feature_y]].fillna(0)
        x, y = np.log1p(pair_values[(pair_values > -1).all(axis=1)]).to_numpy().T
        r = np.corrcoef(x, y)[0, 1]
        assert row[2:6] == pytest.approx((len(x), *np.polyfit(x, y, 1), r), rel=1e-9)
        p_value = brute_force.p_value(r, len(x))
        assert row.p_value == (
            0 if p_value < 1e-12 else pytest.approx(p_value, rel=1e-6, abs=0)
        )


def test_vif_with_and_without_intercept(spark):
    df = make_numeric_df(spark, x=[1e9, 2e9, 3e9], y=[1, 0, 1])
    assert [
        row.vif for row in collinearity.vif_report(df, ["x", "y"]).collect()
    ] == pytest.approx([7 / 3] * 2)
    assert [
        row.vif for row in collinearity.vif_report(df, ["x", "y"], True).collect()
    ] == pytest.approx([1, 1])


def test_vif_is_infinite_only_for_perfectly_collinear_features(spark):
    a, b, independent = np.random.default_rng(4).normal(size=(3, 50))
    df = make_numeric_df(
        spark, a=a, b=b, both=a + 0.01 * b, free=independent, zero=0 * a
    )
    feature_cols = df.columns[1:]
    independent_vif = brute_force.variance_inflation_factor(
        pd.DataFrame({"a": a, "b": b, "free": independent}), "free"
    )
    assert to_sorted_rows(
        collinearity.vif_report(df, feature_cols), "feature", "vif", "status"
    ) == [
        ("a", INFINITE, "Remover"),
        ("b", INFINITE, "Remover"),
        ("both", INFINITE, "Remover"),
        ("free", pytest.approx(independent_vif), "OK"),
        ("zero", None, None),
    ]
    dropped_df = collinearity.vif_elimination(df, feature_cols).where("NOT kept")
    assert to_sorted_rows(dropped_df) == [("a", False, 1, INFINITE)]


def test_vif_on_customer_features_matches_reference(spark, folder, features):
    complete_cases = features.dropna()
    report = diagnostics.feature_vif(spark, folder).collect()
    assert {(row.feature, row.customer_count) for row in report} == {
        (name, len(complete_cases)) for name in complete_cases
    }
    for row in report:
        assert row.vif == pytest.approx(
            brute_force.variance_inflation_factor(complete_cases, row.feature), rel=1e-7
        )
        assert row.status == (
            "Remover" if row.vif > 10 else "Atenção" if row.vif > 5 else "OK"
        )


def test_vif_elimination_drops_highest_vif_feature_each_iteration(
    spark, folder, features
):
    remaining, expected = features.dropna(), {}
    while True:
        vifs = {
            name: brute_force.variance_inflation_factor(remaining, name)
            for name in sorted(remaining)
        }
        if max(vifs.values()) <= 10:
            break
        max_vif_feature = next(
            name for name, vif in vifs.items() if vif >= 0.999 * max(vifs.values())
        )
        expected[max_vif_feature] = (
            False,
            len(expected) + 1,
            pytest.approx(vifs[max_vif_feature]),
        )
        remaining = remaining.drop(columns=max_vif_feature)
    expected |= {name: (True, None, pytest.approx(vif)) for name, vif in vifs.items()}
    assert {
        row.feature: row[1:]
        for row in diagnostics.vif_elimination(spark, folder).collect()
    } == expected


def test_strict_null_check_raises_on_missing_values(spark, messy_dir):
    with pytest.raises(profiling.MissingValuesError, match="loyalty"):
        customers.feature_null_gate(spark, messy_dir, strict=True)


def test_customer_sample_preserves_feature_values(spark, folder):
    population = to_pandas_by_customer(run_reference_sql(folder, "customer_rfm"))
    sample = to_pandas_by_customer(customers.customer_sample(spark, folder, size=500))
    assert len(sample) == min(500, len(population))
    assert sample.equals(population.loc[sample.index, list(sample)])
