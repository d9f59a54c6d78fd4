from datetime import date

import pytest
from dateutil.easter import easter
from pyspark.sql.functions import col

from farelake.operators import holidays
from farelake.plans.market import statutory_holiday_ranking
from farelake.sources.tables import create_literal_df
from tests.comparing import run_reference_sql, to_sorted_rows


def days(spark, *dates):
    return create_literal_df(spark, [[day] for day in dates], "purchase_date date")


def test_easter_sunday_matches_dateutil(spark):
    easter_df = spark.range(1583, 4100).select(
        holidays.easter_sunday(col("id").cast("int"))
    )
    assert to_sorted_rows(easter_df) == [(easter(year),) for year in range(1583, 4100)]


def test_statutory_calendar_has_one_row_per_date(spark):
    calendar_rows = to_sorted_rows(
        holidays.build_statutory_calendar(spark, range(2000, 2025))
    )
    names_by_date = dict(calendar_rows)
    assert len(calendar_rows) == len(names_by_date) == 25 * 9
    assert names_by_date[date(2000, 4, 21)] == "Sexta-feira Santa; Tiradentes"
    assert (
        date(2024, 11, 20) in names_by_date and date(2023, 11, 20) not in names_by_date
    )


def test_optional_holidays_include_carnival_and_corpus_christi(spark):
    names_by_date = dict(
        to_sorted_rows(
            holidays.build_statutory_calendar(spark, range(2024, 2025), optional=True)
        )
    )
    assert (names_by_date[date(2024, 2, 13)], names_by_date[date(2024, 5, 30)]) == (
        "Carnaval",
        "Corpus Christi",
    )


def test_holiday_flags_cover_five_day_lead_window_without_duplicating_rows(spark):
    expected_flags = {
        date(2024, 11, 9): (0, 0),
        date(2024, 11, 10): (0, 1),
        date(2024, 11, 15): (1, 1),
        date(2024, 11, 21): (0, 0),
        date(2023, 12, 30): (0, 1),
        date(2024, 12, 30): (0, 0),
    }
    flagged_df = holidays.with_holiday_flags(
        days(spark, *expected_flags),
        holidays.build_statutory_calendar(spark, range(2023, 2025)),
    )
    assert to_sorted_rows(flagged_df) == sorted(
        (day, *flags) for day, flags in expected_flags.items()
    )


def test_next_holiday_is_strictly_after_cutoff_and_within_history_range(spark):
    calendar_df = holidays.build_statutory_calendar(spark, range(2013, 2027))
    cutoffs_df = days(spark, date(2021, 9, 7), date(2024, 12, 25))
    result_df = holidays.with_next_holiday(cutoffs_df, calendar_df, "purchase_date")
    assert to_sorted_rows(result_df, "days_until", "holiday_date") == [
        (35, date(2021, 10, 12)),
        (999, None),
    ]
    assert [
        holidays.days_to_next_holiday(calendar_df, day)
        for (day,) in to_sorted_rows(cutoffs_df)
    ] == [35, 999]


def test_statutory_ranking_averages_gmv_across_occurrences(spark, folder):
    names_by_date = dict(
        to_sorted_rows(
            holidays.build_statutory_calendar(spark, range(2000, 2030), optional=True)
        )
    )
    daily_gmv = (
        run_reference_sql(folder, "train_rows")
        .to_pandas()
        .groupby("purchase_date")
        .gmv.sum()
    )
    ranking_df = statutory_holiday_ranking(spark, folder)
    assert to_sorted_rows(ranking_df, "holiday_name", "occurrences", "gmv_mean") == [
        (name, len(totals), pytest.approx(totals.mean(), abs=0.0051))
        for name, totals in daily_gmv.groupby(names_by_date)
    ]
    means = [mean for _, mean in to_sorted_rows(ranking_df, "rank", "gmv_mean")]
    assert len(means) > 5 and means == sorted(means, reverse=True)
