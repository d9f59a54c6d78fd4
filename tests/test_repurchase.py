from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from farelake.models.next_route import RouteModel
from farelake.operators.cleaning import filter_valid_records
from farelake.operators.customers import CLUSTER_FEATURES
from farelake.operators.profiling import MissingValuesError
from farelake.operators.repurchase import get_buyers_in_window
from farelake.plans import repurchase
from farelake.plans.segmentation import customer_segmentation
from tests.brute_force import average_precision
from tests.comparing import to_pandas_by_customer, run_reference_sql, to_sorted_rows
from tests.samples import make_purchases, record, table, write_planted_signal_tables


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("planted")
    write_planted_signal_tables(output_dir)
    return str(output_dir)


@pytest.fixture(scope="module", params=["data_dir", "planted_dir"])
def log_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def rows(log_dir):
    return run_reference_sql(log_dir, "enriched_purchases").to_pandas()


def test_repurchase_window_includes_cutoff_date_and_day_thirty(spark):
    cutoff = date(2021, 1, 1)
    purchases_df = filter_valid_records(
        make_purchases(
            spark,
            *[
                record(customer=f"d{n}", day=str(cutoff + timedelta(n)))
                for n in (0, 30, 31)
            ],
        )
    )
    assert to_sorted_rows(get_buyers_in_window(purchases_df, cutoff)) == [
        ("d0",),
        ("d30",),
    ]
    assert to_sorted_rows(
        get_buyers_in_window(purchases_df, cutoff, horizon_days=31, from_day=1)
    ) == [("d30",), ("d31",)]


def test_campaign_scores_determine_deciles_and_outperform_recency_baseline(
    spark, log_dir, rows
):
    scores = to_pandas_by_customer(
        repurchase.repurchase_campaign_scores(spark, log_dir)
    )
    customers = rows.groupby("customer").agg(
        {"gmv": "count", "tickets": "count", "purchase_date": "max"}
    )
    last_purchase_dates = customers[
        (customers.gmv > 0) & (customers.tickets > 0)
    ].purchase_date
    assert scores.index.equals(last_purchase_dates.index)
    ranked = scores.sort_values("probability", ascending=False, kind="stable")
    assert ranked.decile.tolist() == [
        10 * i // len(ranked) + 1 for i in range(len(ranked))
    ]
    feed = run_reference_sql(log_dir, "clean_deliveries").to_pandas()
    cutoff = rows.purchase_date.max()
    buyers = feed[feed.purchase_date.between(cutoff, cutoff + timedelta(30))].customer
    assert (scores.bought == scores.index.isin(buyers)).all()
    assert average_precision(scores.bought, scores.probability) > average_precision(
        scores.bought, last_purchase_dates
    )


def test_targeted_profit_is_at_least_blanket_profit(spark, log_dir, rows):
    tradeoff = repurchase.campaign_value_tradeoff(spark, log_dir).toPandas()
    assert (
        tradeoff.customer_count.sum()
        == rows.groupby("customer")[["gmv", "tickets"]].count().all(axis=1).sum()
    )
    assert (
        len(tradeoff) == 5
        and (tradeoff.targeted_profit >= tradeoff.blanket_profit.clip(lower=0)).all()
    )


def test_route_predictions_are_no_worse_than_most_frequent_route_baseline(
    spark, folder
):
    purchases = (
        run_reference_sql(folder, "enriched_purchases")
        .to_pandas()
        .sort_values(["purchase_date", "booking_id", "source_row"])
    )
    train = purchases[purchases.split == "train"]
    baseline = train.groupby("customer").route.agg(lambda routes: routes.mode().min())
    actual = (
        purchases[(purchases.split == "val") & purchases.customer.isin(baseline.index)]
        .groupby("customer")
        .route.first()
    )
    predictions = to_pandas_by_customer(repurchase.next_route_prediction(spark, folder))
    assert predictions.actual_route.equals(actual) and predictions.usual_route.equals(
        baseline[actual.index]
    )
    assert set(predictions.predicted_route) <= {
        *train.route,
        *(train.destination + " -> " + train.origin),
    }
    assert predictions.is_hit.equals(predictions.predicted_route == actual)
    assert (
        predictions.is_hit.mean() >= (predictions.usual_route == actual).mean() - 0.02
    )


def test_route_model_learns_return_trips(spark):
    outbound_trips = [
        record(customer=f"c{n}", day="2020-01-01", destination=f"D{n}")
        for n in range(30)
    ]
    return_trips = [
        record(customer=f"c{n}", day="2021-06-01", origin=f"D{n}", destination="A")
        for n in range(30)
    ]
    model = RouteModel.fit(
        filter_valid_records(make_purchases(spark, *outbound_trips, *return_trips)),
        date(2021, 6, 1),
    )
    assert to_sorted_rows(
        model.predict(filter_valid_records(make_purchases(spark, record())))
    ) == [("c", "A -> B", "B -> A")]
