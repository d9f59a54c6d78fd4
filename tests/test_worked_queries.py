"""Tests for queries using small synthetic datasets and hand-computed results."""

from datetime import date, datetime

import pytest

from farelake.plans.catalog import all_queries
from tests.comparing import to_sorted_rows
from tests.samples import record, write_tables

MONDAY = datetime(2021, 6, 7)
TUESDAY = datetime(2021, 6, 8)

# Seven train rows, followed by one validation row and two test rows.
SALES = [
    record("1", "ana", "2020-02-10", gmv=10.1, back_carrier="X"),
    record("2", "ana", "2020-02-11", gmv=19.9, tickets=3, back_carrier="Z"),
    record("3", "bo", "2020-03-01", gmv=None, tickets=2, back_carrier="Y"),
    record("4", "bo", "2020-03-02", gmv=30.0),
    record(
        "5",
        "cy",
        "2020-03-03",
        gmv=60.0,
        carrier="Y",
        origin="B",
        destination="A",
        tickets=None,
    ),
    record(
        "6", "di", "2020-05-04", gmv=2.0, carrier="Z", destination="C", tickets=None
    ),
    record(
        "7", "di", "2020-05-05", gmv=4.0, carrier="Z", destination="C", tickets=None
    ),
    record("8", "ana", "2020-06-04"),
    record("9", "bo", "2020-06-05"),
    record("10", "cy", "2020-06-06"),
]

EXPECTED_TRAIN_REPORTS = {
    "monthly_sales": (
        "month_start gmv_total tickets_total price_per_ticket in_pandemic",
        [
            (date(2020, 2, 1), 30, 4, 7.5, False),
            (date(2020, 3, 1), 90, 3, 30, True),
            (date(2020, 5, 1), 6, 0, None, True),
        ],
    ),
    "top_routes": (
        "rank origin destination row_count",
        [(1, "A", "B", 4), (2, "A", "C", 2), (3, "B", "A", 1)],
    ),
    "carrier_market_share": (
        "rank carrier share_pct",
        [
            (1, "X", pytest.approx(400 / 7)),
            (2, "Z", pytest.approx(200 / 7)),
            (3, "Y", pytest.approx(100 / 7)),
        ],
    ),
    "top_carriers_by_revenue": (
        "rank carrier gmv_total purchase_count gmv_mean",
        [(1, "X", 60, 3, 20), (2, "Y", 60, 1, 60), (3, "Z", 6, 2, 3)],
    ),
    "carrier_return_retention": (
        "carrier row_count same_carrier_pct other_carrier_count top_rival",
        [("X", 4, 25, 2, "Y"), ("Y", 1, 0, 0, None), ("Z", 2, 0, 0, None)],
    ),
    "customer_ticket_distribution": (
        "tickets_total customer_count customer_pct",
        [(0, 2, 50), (3, 1, 25), (4, 1, 25)],
    ),
    "label_balance": (
        "cutoff_date limit_date customer_count positives positive_share negatives_per_positive",
        [(date(2020, 5, 5), date(2020, 6, 4), 4, 1, 0.25, 3)],
    ),
}

BOOKINGS = [
    record("moved", day="2021-01-10", gmv=7.0),
    record("refunded", day="2021-01-11", gmv=20.0),
    record("twice", day="2021-03-01", gmv=1.0),
    record("twice", day="2021-03-01", gmv=0.1),
    record(None, day="2021-03-02", gmv=99.0),
    record(None, day="2021-03-02", gmv=99.0),
    record("copied", day="2021-03-03", gmv=0.2, tickets=None),
    record("copied", day="2021-03-03", gmv=0.2, tickets=None),
]
REVISIONS = [
    (1, TUESDAY, *record("refunded", day="2021-01-11", gmv=0.0)),
    (2, MONDAY, *record("refunded", day="2021-01-11", gmv=25.0)),
    (3, MONDAY, *record("moved", day="2021-01-10", gmv=8.0)),
    (4, MONDAY, *record("moved", day="2021-02-10", gmv=9.0)),
    (5, MONDAY, *record("MOVED", day="2021-02-11", gmv=5.0)),
    (6, MONDAY, *record(None, day="2021-02-12", gmv=99.0)),
]


@pytest.fixture
def result(spark, tmp_path):
    def run_query(name, columns, records=(), **tables):
        write_tables(
            tmp_path,
            purchases=[
                (source_row, *fields)
                for source_row, fields in enumerate(records, start=1)
            ],
            **tables
        )
        return to_sorted_rows(
            all_queries()[name](spark, str(tmp_path)), *columns.split()
        )

    return run_query


@pytest.mark.parametrize("name", EXPECTED_TRAIN_REPORTS)
def test_reports_use_only_train_split(result, name):
    columns, expected = EXPECTED_TRAIN_REPORTS[name]
    assert result(name, columns, SALES) == expected


def test_backtest_window_excludes_cutoff_and_includes_end_date(result):
    cutoffs = [
        (1, date(2020, 2, 10), 1),
        (2, date(2020, 3, 2), 94),
        (3, date(2019, 1, 1), 30),
    ]
    columns = "cutoff_id buyer_type customer_count positives window_gmv"
    assert result("repurchase_backtest", columns, SALES, cutoff_dates=cutoffs) == [
        (1, "One-Shot", 1, 1, 19.9),
        (2, "One-Shot", 1, 0, 0),
        (2, "Recorrente", 1, 1, 10),
    ]


def test_distinguishes_exact_duplicates_from_conflicting_versions(result):
    columns = "booking_id row_count version_count first_source_row last_source_row"
    assert result("repeated_bookings", columns, BOOKINGS) == [
        ("copied", 2, 1, 7, 8),
        ("twice", 2, 2, 3, 4),
    ]


def test_merge_upserts_latest_revision_and_breaks_ties_by_highest_id(result):
    columns = "nk_ota_localizer_id gmv_success revision_id status"
    assert result(
        "merge_revisions", columns, BOOKINGS, purchase_revisions=REVISIONS
    ) == [
        ("MOVED", 5, 5, "inserted"),
        ("copied", 0.2, None, "kept"),
        ("moved", 9, 4, "updated"),
        ("refunded", 0, 1, "updated"),
        ("twice", 0.1, None, "kept"),
    ]


def test_restatement_moves_revised_sales_between_months_and_excludes_refunds(result):
    columns = (
        "month_start purchases_before purchases_after gmv_before gmv_after gmv_change"
    )
    assert result(
        "restate_monthly_sales", columns, BOOKINGS, purchase_revisions=REVISIONS
    ) == [
        (date(2021, 1, 1), 2, 0, 27, 0, -27),
        (date(2021, 2, 1), 0, 2, 0, 14, 14),
        (date(2021, 3, 1), 2, 2, 0.3, 0.3, 0),
    ]


def test_stream_deduplicates_redeliveries_and_aggregates_late_events_by_purchase_date(
    result,
):
    on_time_event = (1, MONDAY, *record(day="2021-06-07", gmv=10.0))
    late_event = (
        2,
        datetime(2021, 8, 30),
        *record(day="2021-06-07", gmv=20.0, tickets=3),
    )
    invalid_event = (3, TUESDAY, *record(day="2021-06-08", gmv=0.0))
    columns = "purchase_date carrier purchase_count gmv_total price_per_ticket"
    assert result(
        "stream_daily_sales",
        columns,
        purchase_feed=[on_time_event, late_event, on_time_event, invalid_event],
    ) == [(date(2021, 6, 7), "X", 2, 30, 7.5)]
