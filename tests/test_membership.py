from farelake.jobs.live_lake import LiveLake
from farelake.operators.lookups import Lookup
from farelake.operators.membership import build_bloom_filter_condition
from farelake.operators.revisions import deduplicate_wide_rows
from farelake.sources.layers import Layer
from farelake.sources.tables import create_literal_df
from tests.comparing import to_sorted_rows
from tests.plan_checks import recorded_plans
from tests.samples import make_purchases, record, table


def test_bloom_filter_has_no_false_negatives_and_few_false_positives_across_key_types(
    spark,
):
    df = spark.range(50_000)
    keys_df = spark.range(5000).selectExpr("int(id) AS id")
    filtered_df = df.filter(build_bloom_filter_condition(df, keys_df, ["id"]))
    assert (
        filtered_df.filter("id < 5000").count() == 5000 and filtered_df.count() < 5500
    )
    assert df.filter(
        build_bloom_filter_condition(df, keys_df.limit(0), ["id"])
    ).isEmpty()


def test_semi_and_anti_joins_are_exact_when_bloom_filter_is_saturated(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr("farelake.operators.membership._MOST_WORDS", 4)
    df = spark.range(300).selectExpr("nullif(id, 299) AS id")
    lookup = Lookup.of(spark.range(100), ["id"])
    assert to_sorted_rows(lookup.keep_matching(df)) == [(i,) for i in range(100)]
    assert to_sorted_rows(lookup.drop_matching(df).fillna(299)) == [
        (i,) for i in range(100, 300)
    ]


def test_deduplicate_keeps_latest_row_per_key_even_with_exact_duplicates(spark):
    df = create_literal_df(
        spark,
        [(1, "a"), (2, "a"), (3, "b"), (3, "b"), (4, None), (5, "c")],
        "row int, key string",
    )
    assert to_sorted_rows(deduplicate_wide_rows(df, "key", ["row"])) == [
        ("a", 2),
        ("b", 3),
        ("c", 5),
    ]


def test_live_lake_writes_bookings_from_purchase_log_without_shuffle(spark, tmp_path):
    make_purchases(spark, record("1"), record("2"), record("2")).write.parquet(
        str(tmp_path / "log")
    )
    lake = LiveLake(
        Layer(spark, str(tmp_path / "lake")), table(spark, "holiday_calendar", [])
    )
    with recorded_plans(spark) as plans:
        lake.build(spark.read.parquet(str(tmp_path / "log")))
    (write_plan,) = [plan for plan in plans if "/bookings" in plan]
    assert "FileScan" in write_plan and "Exchange" not in write_plan
    assert to_sorted_rows(lake.silver(), "booking_id") == [("1",), ("2",)]
