import random
from datetime import date

import pandas as pd
import pytest
from pyspark.sql.functions import col, desc, lit, spark_partition_id, when

from farelake.operators import ordering
from farelake.operators.lookups import Lookup
from farelake.operators.splitting import fit_temporal_split
from farelake.sources.tables import create_literal_df
from tests.comparing import to_sorted_rows


@pytest.mark.usefixtures("as_if_large")
def test_running_totals_span_partitions_and_reset_per_group(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice(["a", "a", "a", "b", None]), key, rng.randint(-5, 9))
        for key in range(500)
    ]
    df = create_literal_df(spark, rows, "series string, key int, amount bigint")
    totals_df = ordering.with_running_totals(
        df, [desc("key")], {"sum": "amount"}, ["series"]
    )
    amounts = (
        pd.DataFrame(rows[::-1], columns=df.columns)
        .groupby("series", dropna=False)
        .amount
    )
    expected = zip(
        range(499, -1, -1), amounts.cumsum(), amounts.transform("sum"), strict=True
    )
    assert to_sorted_rows(totals_df, "key", "sum", "sum_all") == sorted(expected)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("top_k_limit", [0, 1000])
@pytest.mark.parametrize(
    ("test_size", "val_size"),
    [(None, None), (0, 7), (7, 0), (0, 0), (50, 99), (500, 1)],
)
def test_split_sizes_are_exact_despite_ties(
    spark, monkeypatch, top_k_limit, test_size, val_size
):
    monkeypatch.setattr(ordering, "TOP_K_LIMIT", top_k_limit)
    rng = random.Random(2)
    rows = [
        (date(2021, 1, rng.choice([1, 2, 2, 9])), rng.choice([None, "", "b", "😀"]), n)
        for n in range(103)
    ]
    df = create_literal_df(
        spark, rows, "purchase_date date, booking_id string, source_row bigint"
    )
    split = fit_temporal_split(df, test_size, val_size)

    newest_first = sorted(
        rows, key=lambda row: (row[0], row[1] is None, row[1], row[2]), reverse=True
    )
    test_count, val_count = (20, 10) if test_size is None else (test_size, val_size)
    labels = (["test"] * test_count + ["val"] * val_count + ["train"] * len(rows))[
        : len(rows)
    ]
    expected = sorted(
        (row[2], label) for row, label in zip(newest_first, labels, strict=True)
    )
    assert to_sorted_rows(df, "source_row", split.label()) == expected
    assert split.sizes == {
        name: labels.count(name) for name in ("train", "val", "test")
    }


def test_sample_has_exact_size_and_is_uniform_and_independent_of_row_order(spark):
    df = spark.range(200_000)
    sample = to_sorted_rows(ordering.deterministic_sample(df, "id", 30_000, seed=42))
    assert len(set(sample)) == 30_000
    assert (
        max(abs(key / 200_000 - rank / 30_000) for rank, (key,) in enumerate(sample))
        < 0.02
    )
    assert (
        to_sorted_rows(
            ordering.deterministic_sample(df.repartition(5), "id", 30_000, seed=42)
        )
        == sample
    )
    assert (
        to_sorted_rows(ordering.deterministic_sample(df, "id", 30_000, seed=43))
        != sample
    )
    assert (
        ordering.deterministic_sample(spark.range(12), "id", 30_000, seed=42).count()
        == 12
    )


@pytest.fixture
def skewed_facts(spark):
    key = when(col("id") < 10_000, 7).when(col("id") >= 20_000, col("id"))
    return spark.range(30_000).withColumn("key", key)


def test_small_lookup_is_broadcast(spark, skewed_facts):
    lookup = Lookup.of(
        spark.range(10).select(col("id").alias("key"), lit(1).alias("found")), ["key"]
    )
    assert lookup.fits_broadcast
    assert to_sorted_rows(
        lookup.attach(skewed_facts, "id").groupBy("found").count()
    ) == [(None, 20_000), (1, 10_000)]


@pytest.mark.usefixtures("as_if_large")
def test_large_lookup_salts_hot_and_null_keys_across_partitions(spark, skewed_facts):
    lookup = Lookup.of(
        spark.range(25_000).select(col("id").alias("key"), (-col("id")).alias("found")),
        ["key"],
    )
    joined_pdf = (
        lookup.attach(skewed_facts, "id")
        .withColumn("task", spark_partition_id())
        .toPandas()
    )
    assert not lookup.fits_broadcast
    assert sorted(joined_pdf.id) == list(range(30_000))
    assert joined_pdf.found.equals(-joined_pdf.key.where(joined_pdf.key < 25_000))
    assert joined_pdf.task.value_counts().max() < 30_000 / 6


@pytest.mark.usefixtures("as_if_large")
def test_salting_preserves_matches_when_join_key_types_differ(spark, skewed_facts):
    lookup = Lookup.of(
        create_literal_df(spark, [(7, 1)], "key int, found int"), ["key"]
    )
    assert to_sorted_rows(
        lookup.attach(skewed_facts, "id").groupBy("found").count()
    ) == [(None, 20_000), (1, 10_000)]
