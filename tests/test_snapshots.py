import random
import re
from datetime import date, timedelta

from farelake.jobs.snapshots import SNAPSHOT_FEATURES, build_snapshots
from farelake.operators.cleaning import filter_valid_records
from farelake.operators.customers import customer_features
from farelake.operators.enrichment import RoutePopularity, enrich, count_routes
from farelake.sources.layers import Layer
from tests.comparing import to_sorted_rows
from tests.plan_checks import recorded_plans
from tests.samples import make_purchases, record, table


def test_snapshots_match_point_in_time_features_without_shuffling_rows_per_cutoff(
    spark, tmp_path
):
    rng = random.Random(0)
    days = [date(2021, 1, 1) + timedelta(days=offset) for offset in range(70)]

    def make_random_purchase():
        trip = {"destination": rng.choice("BCDE"), "carrier": rng.choice("XYZ")}
        amount = rng.choice([None, 1.25, 7.0, 30.5])
        return record(
            customer=rng.choice("aaaabbcdefgh"),
            day=str(rng.choice(days)),
            gmv=amount,
            **trip,
        )

    purchases_df = filter_valid_records(
        make_purchases(spark, *[make_random_purchase() for _ in range(90)]),
        keep=("source_row", "time_purchase"),
    )
    calendar_df = table(spark, "holiday_calendar", [(days[20], "Feast")])
    cutoffs_df = table(
        spark,
        "cutoff_dates",
        [(cutoff_id, days[cutoff_id], 4) for cutoff_id in range(60)],
    )
    with recorded_plans(spark) as plans, Layer(
        spark, str(tmp_path)
    ).publish() as output:
        build_snapshots(purchases_df, cutoffs_df, calendar_df, output)
    assert not re.search(r"hashpartitioning\(cutoff_date#\d+, [a-z]", "".join(plans))

    customer_dates = to_sorted_rows(purchases_df, "customer", "purchase_date")
    for cutoff_id in (9, 47, 59):
        history_df = purchases_df.filter(purchases_df.purchase_date <= days[cutoff_id])
        enriched_df = RoutePopularity(count_routes(history_df)).attach(
            enrich(history_df, calendar_df)
        )
        features = to_sorted_rows(
            customer_features(enriched_df, days[cutoff_id]),
            "customer",
            *SNAPSHOT_FEATURES,
        )
        buyers = {
            customer
            for customer, day in customer_dates
            if days[cutoff_id] < day <= days[cutoff_id + 4]
        }
        snapshot_df = output.read("snapshots").filter(f"cutoff_id = {cutoff_id}")
        expected = [(*row, int(row[0] in buyers)) for row in features]
        assert (
            to_sorted_rows(snapshot_df, "customer", *SNAPSHOT_FEATURES, "target")
            == expected
        )


def test_snapshots_are_empty_without_cutoffs(spark, tmp_path):
    purchases_df = filter_valid_records(
        make_purchases(spark, record()), keep=("source_row", "time_purchase")
    )
    with Layer(spark, str(tmp_path)).publish() as output:
        build_snapshots(
            purchases_df,
            table(spark, "cutoff_dates", []),
            table(spark, "holiday_calendar", []),
            output,
        )
    assert output.read("snapshots").isEmpty()
