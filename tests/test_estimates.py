import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, length, lit, make_date, when

from farelake.operators import sketches
from farelake.plans import estimates
from farelake.sources.tables import table_path
from tests.comparing import run_reference_sql, to_sorted_rows


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, folder):
    features_pdf = run_reference_sql(folder, "customer_table").to_pandas()
    quantiles = to_sorted_rows(estimates.approx_feature_quantiles(spark, folder))
    assert len(quantiles) == 17 * 5
    for feature, percentile, count, estimate in quantiles:
        values = np.sort(features_pdf[feature].dropna())
        ranks = np.flatnonzero(values == estimate) + 1
        assert count == len(values)
        assert np.abs(ranks - count * percentile / 100).min() <= 0.001 * count + 1


def test_approx_active_customers_are_within_five_percent(spark, folder):
    purchases_pdf = run_reference_sql(folder, "clean_purchases").to_pandas()
    iso_dates = purchases_pdf.purchase_date.astype(str)
    periods = {
        "month": iso_dates.str[:7],
        "year": iso_dates.str[:4],
        "all": pd.Series("all", purchases_pdf.index),
    }
    expected = [
        (
            grain,
            period,
            len(customers),
            pytest.approx(customers.nunique(), rel=0.05, abs=2),
        )
        for grain in sorted(periods)
        for period, customers in purchases_pdf.customer.groupby(periods[grain])
    ]
    assert to_sorted_rows(estimates.approx_active_customers(spark, folder)) == expected


def test_approx_domain_sizes_are_within_three_percent(spark, folder):
    raw_pdf = pd.read_parquet(table_path(folder, "purchases"))
    places, carriers = (
        raw_pdf.filter(like=substring).mask(lambda pdf: pdf == "0")
        for substring in ("place", "company")
    )
    domains = {
        "bookings": raw_pdf.nk_ota_localizer_id,
        "carriers": carriers.melt().value,
        "cities": places.melt().value,
        "customers": raw_pdf.fk_contact,
        "routes": places.place_origin_departure
        + "\n"
        + places.place_destination_departure,
    }
    assert to_sorted_rows(estimates.approx_domain_sizes(spark, folder)) == [
        (name, values.count(), pytest.approx(values.nunique(), rel=0.03, abs=2))
        for name, values in domains.items()
    ]


def test_heavy_hitters_include_all_frequent_keys_and_exclude_rare_keys(spark, folder):
    purchases_pdf = run_reference_sql(folder, "enriched_purchases").to_pandas()
    heavy_hitters_pdf = estimates.approx_heavy_keys(spark, folder).toPandas()
    assert set(heavy_hitters_pdf.total_rows) == {len(purchases_pdf)}
    for domain in ("route", "customer", "carrier"):
        shares = purchases_pdf[domain].value_counts(normalize=True)
        estimated_shares = heavy_hitters_pdf[
            heavy_hitters_pdf.domain == domain
        ].set_index("value").count_estimate / len(purchases_pdf)
        assert (
            set(shares[shares >= 0.005].index)
            <= set(estimated_shares.index)
            <= set(shares[shares >= 0.004].index)
        )
        assert (estimated_shares - shares[estimated_shares.index]).abs().max() <= 0.001


def test_heavy_hitters_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    key = when(col("id") % 200 == 0, "heavy").when(col("id") % 260 == 1, "light")
    heavy_hitters_df = sketches.find_heavy_hitters(
        spark.range(1_000_000), {"key": key.otherwise(col("id").cast("string"))}
    )
    assert to_sorted_rows(heavy_hitters_df) == [
        ("key", "heavy", pytest.approx(5000, abs=1000), 1_000_000)
    ]


def test_sketches_merge_across_many_partitions_including_empty_ones(spark):
    df = spark.range(300_000, numPartitions=300).where("id >= 100000")
    key = when(col("id") % 100 == 0, -1).otherwise(col("id"))
    assert to_sorted_rows(sketches.find_heavy_hitters(df, {"key": key})) == [
        ("key", -1, pytest.approx(2000, abs=200), 200_000)
    ]
    assert to_sorted_rows(sketches.estimate_distinct_counts(df, {"key": [key]})) == [
        ("key", 200_000, pytest.approx(198_001, rel=0.03))
    ]


def test_distinct_estimates_are_invariant_to_duplicates_and_row_order(spark):
    df = spark.range(300_000).select(
        col("id").cast("string").alias("customer"),
        make_date(lit(2020), length("id"), lit(1)).alias("purchase_date"),
    )
    variants = (df, df.coalesce(1), df.union(df).repartition(5))
    baseline, *others = (
        to_sorted_rows(
            sketches.estimate_active_customers(v), "period", "customer_estimate"
        )
        for v in variants
    )
    assert others == [baseline, baseline]
    assert dict(baseline)["all"] == pytest.approx(300_000, rel=0.03)
