from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from farelake.functions import dates, trips
from farelake.functions.money import money_total
from farelake.functions.numeric import finite, round_half_even
from farelake.functions.statistics import adjusted_skewness, correlation_p_value
from farelake.sources.tables import create_literal_df
from tests import brute_force


@pytest.fixture
def apply(spark):
    def evaluate(column_fn, dtype, values):
        df = create_literal_df(spark, [[value] for value in values], f"x {dtype}")
        return [row[0] for row in df.select(column_fn(col("x"))).collect()]

    return evaluate


def test_parse_date_accepts_only_strict_iso_dates(apply):
    invalid_dates = [
        "2021-02-30",
        "2021-2-3",
        "2021-02-03 ",
        "2021-02-03\n",
        "17/08/2022",
        "0000-01-01",
        "2021",
        "",
        None,
    ]
    assert apply(dates.parse_date, "string", ["2020-02-29", *invalid_dates]) == [
        date(2020, 2, 29)
    ] + [None] * len(invalid_dates)


def test_parse_hour_requires_valid_hours_minutes_and_seconds(apply):
    hours = {
        "7:5:9": 7,
        "23:59:59": 23,
        "00:00:00": 0,
        "24:00:00": None,
        "07:05": None,
        "1:60:0": None,
    }
    assert apply(dates.parse_hour, "string", hours) == list(hours.values())


def test_day_period_upper_bounds_are_inclusive(apply):
    periods = {
        0: "Madrugada",
        5: "Madrugada",
        6: "Manhã",
        12: "Tarde",
        17: "Tarde",
        18: "Noite",
        None: None,
    }
    assert apply(dates.day_period, "int", periods) == list(periods.values())


def test_pandemic_regime_includes_start_and_end_dates(apply):
    regimes = {
        date(2020, 3, 10): "pre-covid",
        date(2020, 3, 11): "durante-covid",
        date(2023, 5, 5): "durante-covid",
        date(2023, 5, 6): "pos-covid",
        None: None,
    }
    assert apply(dates.regime, "date", regimes) == list(regimes.values())


def test_ticket_bands_cover_one_to_one_hundred(apply):
    bands = {
        0: None,
        1: "1 Ticket",
        4: "4-5 Tickets",
        6: "6+ Tickets",
        100: "6+ Tickets",
        101: None,
    }
    assert apply(trips.ticket_band, "int", bands) == list(bands.values())


def test_finite_replaces_nan_and_infinity_with_null(apply):
    assert apply(
        finite, "double", [-1.5, float("nan"), float("inf"), float("-inf")]
    ) == [-1.5, None, None, None]


def test_round_half_even_scales_before_rounding(apply):
    assert apply(lambda x: round_half_even(x, 2), "double", [0.125, 0.285, 1.015]) == [
        0.12,
        0.28,
        1.01,
    ]


@pytest.mark.parametrize(
    ("amounts", "expected"),
    [
        ([0.1, 0.2], 0.3),
        ([0.07] * 1000, 70.0),
        ([None], 0.0),
        ([1e300, 1.0], 1e300),
        ([0.125, 0.125], 0.25),
    ],
)
def test_money_total_is_exact_and_does_not_overflow(apply, amounts, expected):
    assert apply(money_total, "double", amounts) == [expected]


@pytest.mark.parametrize(
    ("values", "expected"), [([1, 2, 3, 10], 1.763633), ([0.1] * 7, 0), ([1, 2], None)]
)
def test_skewness_is_bias_adjusted(apply, values, expected):
    assert apply(adjusted_skewness, "double", values) == pytest.approx([expected])


@pytest.mark.parametrize(
    ("r", "n"), [(0.8, 4), (-0.3, 3), (0.0, 10), (0.02, 5000), (-0.6, 31)]
)
def test_correlation_p_value_matches_students_t_distribution(apply, r, n):
    p_values = apply(lambda x: correlation_p_value(x, lit(n)), "double", [r, 1.0, None])
    assert p_values == [pytest.approx(brute_force.p_value(r, n), rel=1e-7), 0, None]
