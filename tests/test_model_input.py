import re

from farelake.jobs.silver import write_splits
from farelake.operators.enrichment import RoutePopularity, count_routes
from farelake.operators.lookups import BROADCAST_LIMIT_SETTING
from farelake.plans.inputs import load_history
from farelake.sources.layers import Layer
from farelake.sources.tables import create_literal_df
from tests.comparing import to_sorted_rows
from tests.plan_checks import recorded_plans


def test_unordered_splits_contain_same_rows_without_shuffle_or_sort(
    spark, messy_dir, tmp_path
):
    history = load_history(spark, messy_dir)
    layer = Layer(spark, str(tmp_path))
    with layer.publish() as ordered:
        write_splits(history.rows, history.calendar, history.split, ordered)
    with recorded_plans(spark) as plans, layer.publish() as unordered:
        write_splits(
            history.rows,
            history.calendar,
            history.split,
            unordered,
            in_date_order=False,
        )
    assert not re.search(
        r"Exchange (?!hashpartitioning\(purchase_date|Hashed)|Sort \[", "".join(plans)
    )
    assert unordered.read("purchases").schema == ordered.read("purchases").schema
    assert to_sorted_rows(unordered.read("purchases")) == to_sorted_rows(
        ordered.read("purchases")
    )


def test_popular_routes_are_broadcast_when_full_lookup_exceeds_broadcast_limit(spark):
    trips = (
        [("A", "B")] * 9
        + [("A", "C")] * 3
        + [("B", f"rare {i}") for i in range(20)]
        + [("new", "A")]
    )
    rows = [(source_row, *trip) for source_row, trip in enumerate(trips)]
    trips_df = create_literal_df(
        spark, rows, "source_row long, origin string, destination string"
    )
    spark.conf.set(BROADCAST_LIMIT_SETTING, "300")
    try:
        enriched_df = RoutePopularity(
            count_routes(trips_df.filter("origin != 'new'"))
        ).attach(trips_df)
    finally:
        spark.conf.unset(BROADCAST_LIMIT_SETTING)
    with recorded_plans(spark) as plans:
        assert to_sorted_rows(enriched_df) == [
            (*row, trips[:-1].count(row[1:])) for row in rows
        ]
    assert "BroadcastHashJoin" in plans[-1]
