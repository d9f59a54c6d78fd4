"""Expected values are calculated by hand or with a simple reference computation on a few rows."""

import random
from datetime import date, datetime

import numpy as np
import pytest

from farelake.jobs.live_lake import LiveLake
from farelake.jobs.recommendations import build_recommendations
from farelake.jobs.snapshots import build_snapshots
from farelake.operators import holidays, market, prices, repurchase, retention
from farelake.operators.cleaning import filter_valid_records
from farelake.operators.revisions import restated_monthly_sales
from farelake.sources.layers import Layer
from tests.comparing import to_sorted_rows
from tests.samples import make_purchases, record, table

NOON = datetime(2025, 2, 1, 12)


def make_clean_rows(spark, *records):
    return filter_valid_records(
        make_purchases(spark, *records), keep=("source_row", "time_purchase")
    )


def make_january_purchases(spark, **days_by_customer):
    customer_days = [
        (customer, day) for customer, days in days_by_customer.items() for day in days
    ]
    return make_clean_rows(
        spark,
        *[
            record(customer=customer, day=f"2021-01-{day:02}")
            for customer, day in customer_days
        ],
    )


def test_censored_customers_leave_risk_set_without_lowering_return_share(spark):
    purchases_df = make_january_purchases(
        spark, a=[1, 1, 3, 9], b=[1, 6], c=[1], d=[7, 7], e=[10]
    )
    curve_df = retention.compute_second_purchase_curve(
        purchases_df, table(spark, "holiday_calendar", []), date(2021, 1, 10)
    )
    assert to_sorted_rows(
        curve_df, "wait_days", "at_risk", "returned", "censored", "return_share"
    ) == [
        (0, 5, 0, 1, 0.0),
        (2, 4, 1, 0, 0.25),
        (3, 3, 0, 1, 0.25),
        (5, 2, 1, 0, 0.625),
        (9, 1, 0, 1, 0.625),
    ]


def test_price_index_matches_least_squares_and_rebases_disconnected_month(spark):
    rng = random.Random(0)
    sales = [
        (rng.randrange(4), rng.randrange(5), rng.randint(10, 99)) for _ in range(40)
    ]
    records = [
        record(day=f"2021-0{month + 1}-05", carrier=f"X{product}", gmv=gmv)
        for month, product, gmv in sales
    ]
    index_df = prices.price_index(
        make_clean_rows(spark, *records, record(day="2021-09-09"), record(tickets=0))
    )
    design_matrix = [
        [*np.eye(4)[month, 1:], *np.eye(5)[product]] for month, product, _ in sales
    ]
    month_effects = np.linalg.lstsq(design_matrix, np.log([gmv for *_, gmv in sales]))[
        0
    ][:3]
    _, base_months, index_values = zip(
        *to_sorted_rows(index_df, "month_start", "base_month", "price_index")
    )
    assert base_months == (*[date(2021, 1, 1)] * 4, date(2021, 9, 1))
    assert index_values == pytest.approx([100, *100 * np.exp(month_effects), 100])


def test_recommendations_prefer_home_city_and_exclude_routes_travelled_in_either_direction(
    spark, tmp_path
):
    trips = ["aAB", "bBA", "bAC", "cDE", "cDE", "cDE", "d0A"]
    train_df = make_clean_rows(
        spark,
        *[
            record(customer=customer, origin=origin, destination=destination)
            for customer, origin, destination in trips
        ],
    )
    with Layer(spark, str(tmp_path)).publish() as out:
        build_recommendations(
            train_df,
            make_clean_rows(spark, record(customer="a", destination="C")),
            out,
            count=1,
        )
    assert to_sorted_rows(
        out.read("recommendations"), "customer", "route", "is_hit"
    ) == [
        ("a", "A -> C", True),
        ("b", "D -> E", False),
        ("c", "A -> B", False),
        ("d", "D -> E", False),
    ]
    assert out.notes["hit_share"] == {"model": 0.25, "baseline": 0.0}


def test_purchases_after_cutoff_affect_target_without_leaking_into_features(
    spark, tmp_path
):
    purchases_df = make_january_purchases(spark, a=[1, 5, 8], b=[6]).withColumnsRenamed(
        {"customer": "who", "purchase_date": "on"}
    )
    cutoffs = [
        (1, date(2021, 1, 5), 3),
        (2, date(2021, 1, 5), 2),
        (3, date(2021, 1, 9), 9),
        (4, date(2020, 1, 1), 9),
    ]
    calendar_df = table(spark, "holiday_calendar", [(date(2021, 1, 9), "Feast")])
    with Layer(spark, str(tmp_path)).publish() as out:
        build_snapshots(
            purchases_df,
            table(spark, "cutoff_dates", cutoffs),
            calendar_df,
            out,
            "who",
            "on",
        )
    columns = (
        "purchase_count",
        "recency_days",
        "popularity_mean",
        "days_to_next_holiday",
        "target",
    )
    assert to_sorted_rows(out.read("snapshots"), "cutoff_id", "who", *columns) == [
        (1, "a", 2, 0, 2.0, 4, 1),
        (2, "a", 2, 0, 2.0, 4, 0),
        (3, "a", 3, 1, 4.0, 999, 0),
        (3, "b", 1, 3, 4.0, 999, 0),
    ]


def test_backtest_counts_only_purchases_within_horizon(spark):
    purchases_df = make_january_purchases(
        spark, a=[1, 5, 6, 8], b=[5], c=[2, 9], d=[3, 8], e=[6]
    )
    result_df = repurchase.backtest_repurchase_rates(
        purchases_df, table(spark, "cutoff_dates", [(1, date(2021, 1, 5), 3)])
    )
    assert to_sorted_rows(result_df) == [
        (1, "One-Shot", 3, 1, 1 / 3, 10.0),
        (1, "Recorrente", 1, 1, 1.0, 20.0),
    ]


def test_restatement_breaks_timestamp_ties_by_highest_revision_id(spark):
    revisions = [
        (2, NOON, *record(day="2021-02-01", gmv=7.0)),
        (1, NOON, *record(gmv=99.0)),
    ]
    restated_df = restated_monthly_sales(
        make_purchases(spark, record()), table(spark, "purchase_revisions", revisions)
    )
    assert to_sorted_rows(restated_df) == [
        (date(2021, 1, 1), 1, 0, 10.0, 0.0, -10.0),
        (date(2021, 2, 1), 0, 1, 0.0, 7.0, 7.0),
    ]


def test_holiday_ranking_and_next_holiday_work_across_years(spark):
    gmv_by_day = {"2024-12-25": 10.0, "2025-12-25": 1000.0, "2025-09-07": 500.0}
    purchases_df = make_clean_rows(
        spark, *[record(day=day, gmv=gmv) for day, gmv in gmv_by_day.items()]
    )
    calendar_df = holidays.build_statutory_calendar(spark, range(2024, 2026))
    assert to_sorted_rows(
        market.holiday_ranking(purchases_df, calendar_df), "rank", "gmv_mean"
    ) == [(1, 505.0), (2, 500.0)]
    assert holidays.days_to_next_holiday(calendar_df, date(2025, 9, 1)) == 6


def test_live_lake_handles_deletes_year_rollover_and_late_replays(spark, tmp_path):
    lake = LiveLake(
        Layer(spark, str(tmp_path)),
        table(spark, "holiday_calendar", [(date(2025, 1, 1), "New Year")]),
    )
    lake.build(
        make_purchases(
            spark,
            record("1", "a", "2024-12-30"),
            record("2", "b", "2024-12-01"),
            record(None),
        )
    )
    assert to_sorted_rows(lake.monthly_summary()) == [
        (date(2024, 12, 1), 2, 0, 20.0, 0.0, 2, 20.0)
    ]
    new_row = (1, NOON, *record("3", "a", "2025-01-01", gmv=5.0))
    stale_row = (2, NOON, *record("2", "b", "2024-12-01"))
    refund = (1, NOON, *record("2", "c", gmv=0.0))
    for feed, revisions in [([new_row, new_row], [refund]), ([new_row, stale_row], [])]:
        lake.update(
            table(spark, "purchase_feed", feed),
            table(spark, "purchase_revisions", revisions),
        )
    assert to_sorted_rows(lake.monthly_summary()) == [
        (date(2024, 12, 1), 1, 1, 10.0, 0.0, 1, 15.0),
        (date(2025, 1, 1), 1, 1, 5.0, 5.0, 0, 0.0),
    ]
    assert (
        to_sorted_rows(lake.customers(), "customer") == [("a",)]
        and lake.quarantine().count() == 1
    )
