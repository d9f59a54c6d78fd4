"""Tests for the silver and gold layers using ten synthetic purchases and hand-computed results."""

import json
from pathlib import Path

import pytest

from farelake.jobs.gold import build_customer_tables, build_train_customer_features
from farelake.jobs.silver import build_silver, read_split
from farelake.operators import holidays, market
from farelake.operators.cleaning import conform_schema
from farelake.operators.encoding import fit_dictionaries
from farelake.sources.layers import Layer
from farelake.sources.schemas import SchemaError
from tests.comparing import to_sorted_rows
from tests.samples import make_purchases

RECORDS = [
    ("L01", "cb", "2020-03-10", "05:59:59", "M", "D", "0", "0", "X", "0", 100.0, 1),
    ("L02", "cb", "2020-03-11", "06:00:00", "M", "Ç", "Ç", "M", "Y", "Y", 300.0, 2),
    ("L03", "ca", "2021-09-02", "12:00:00", "Ç", "M", "0", "0", "X", "0", 50.0, 3),
    ("L04", "ca", "2021-09-07", "18:00:00", "M", "D", "Ç", "M", "X", "Z", 150.0, 5),
    ("L05", "cc", "2023-05-05", "bad", "M", "D", "0", "0", "Y", "0", 80.0, 101),
    ("L06", "cd", "2023-05-06", "23:59:59", "D", "M", "0", "0", "X", "0", 20.0, 6),
    ("L07", "ce", "2021-01-04", "10:00:00", "M", "M", "0", "0", "X", "0", 0.0, 1),
    ("L08", "ce", "2021-01-04", "10:00:00", "D", "D", "0", "0", "X", "0", 10.0, 1),
    ("L09", "ce", "2021-01-04", "10:00:00", "M", "D", "D", "Ç", "X", "X", 10.0, 1),
    ("L10", "ce", "2021-01-04", "10:00:00", "M", "D", "D", "M", "X", "X", 10.0, 1),
]


@pytest.fixture(scope="module")
def calendar(spark):
    return holidays.build_statutory_calendar(spark, range(2020, 2024))


@pytest.fixture(scope="module")
def silver(spark, calendar, tmp_path_factory):
    layer = Layer(spark, str(tmp_path_factory.mktemp("silver")))
    with layer.publish() as output:
        build_silver(
            make_purchases(spark, *RECORDS), calendar, output, test_size=0, val_size=0
        )
    return layer.current()


def test_cities_are_encoded_column_by_column_and_saved_as_utf8_json(silver):
    file_contents = [
        part_file.read_text(encoding="utf-8")
        for part_file in Path(silver.path("dictionaries")).glob("*.json")
    ]
    entries = [json.loads(line) for text in file_contents for line in text.splitlines()]
    assert {e["value"]: e["code"] for e in entries if e["domain"] == "cidades"} == {
        "M": 0,
        "Ç": 1,
        "D": 2,
    }


def test_values_are_encoded_in_sorted_order_per_column_without_row_order(spark):
    dictionaries_df = fit_dictionaries(
        conform_schema(make_purchases(spark, *RECORDS), keep=()), order=None
    )
    assert [
        value
        for _, _, value in to_sorted_rows(dictionaries_df, "domain", "code", "value")
    ] == ["D", "M", "Ç", "X", "Y", "Z"]


def test_rejected_rows_are_counted_under_first_failed_validation_rule(silver):
    assert to_sorted_rows(
        silver.read("rejected"), "nk_ota_localizer_id", "outcome"
    ) == [
        ("L07", "gmv_negativo_ou_zero"),
        ("L08", "origem_igual_destino"),
        ("L09", "inconsistencia_ida_volta"),
        ("L10", "ticket_unico_com_volta"),
    ]
    counts = {
        entry["outcome"]: entry["row_count"] for entry in silver.notes["cleaning"]
    }
    assert (
        counts["data_invalida"],
        counts["total_removido"],
        counts["total_restante"],
    ) == (0, 4, 6)
    assert silver.notes["bookings"] == [{"row_count": 10, "distinct_keys": 10}]


def test_row_features(silver):
    columns = (
        "booking_id",
        "regime",
        "day_period",
        "is_holiday",
        "near_holiday",
        "mirror_route",
        "ticket_band",
    )
    assert to_sorted_rows(silver.read("purchases"), *columns) == [
        ("L01", "pre-covid", "Madrugada", 0, 0, 0, "1 Ticket"),
        ("L02", "durante-covid", "Manhã", 0, 0, 1, "2 Tickets"),
        ("L03", "durante-covid", "Tarde", 0, 1, 0, "3 Tickets"),
        ("L04", "durante-covid", "Noite", 1, 1, 0, "4-5 Tickets"),
        ("L05", "durante-covid", None, 0, 0, 0, None),
        ("L06", "pos-covid", "Noite", 0, 0, 0, "6+ Tickets"),
    ]


def test_customer_features(silver):
    features_df = build_train_customer_features(read_split(silver, "train"))
    columns = (
        "gmv_total",
        "recency_days",
        "holiday_share",
        "popularity_mean",
        "loyalty",
        "mean_gap_days",
    )
    assert to_sorted_rows(features_df, "customer", "main_regime", *columns) == [
        ("Cliente_0", "durante-covid", 200, 606, 1, 2, 1, 5),
        ("Cliente_1", "durante-covid", 400, 1151, 0, 2, 0.75, 1),
        ("Cliente_2", "durante-covid", 80, 1, 0, 3, 1, 9999),
        ("Cliente_3", "pos-covid", 20, 0, 0, 1, 1, 9999),
    ]


def test_gold_writes_both_customer_tables(spark, silver, tmp_path):
    with Layer(spark, str(tmp_path)).publish() as output:
        build_customer_tables(read_split(silver, "train"), output)
    assert (
        output.read("customers").count(),
        len(output.read("customers").columns),
    ) == (4, 21)
    assert (
        output.read("cluster_features").count(),
        len(output.read("cluster_features").columns),
    ) == (4, 12)
    assert {
        (column["row_count"], column["null_count"])
        for column in output.notes["columns"]
    } == {(4, 0)}


def test_pareto_core_excludes_route_crossing_eighty_percent(silver):
    pareto_df = market.compute_route_pareto(read_split(silver, "train"))
    assert to_sorted_rows(pareto_df, "cumulative_count", "in_core") == [
        (3, True),
        (4, True),
        (5, False),
        (6, False),
    ]


def test_silver_raises_on_bronze_schema_mismatch(spark, calendar, tmp_path):
    bronze_df = make_purchases(spark, *RECORDS).drop("fk_contact")
    bronze_df = bronze_df.withColumn(
        "gmv_success", bronze_df.gmv_success.cast("string")
    )
    layer = Layer(spark, str(tmp_path))
    with pytest.raises(
        SchemaError, match="fk_contact.*no column.*gmv_success.*string"
    ), layer.publish() as output:
        build_silver(bronze_df, calendar, output)
    assert layer.latest() is None
