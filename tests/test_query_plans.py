"""Tests for the physical plan properties that determine whether a query scales."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import rand, row_number, udf

from farelake.plans import customers, market, preparation
from farelake.plans.inputs import stored_train_split
from tests.plan_checks import recorded_plans, find_scaling_hazards


@pytest.fixture
def plans_of(spark):
    def capture_plans(query, input_dir):
        with recorded_plans(spark) as plans:
            query(spark, input_dir).collect()
        return plans

    return capture_plans


def test_find_scaling_hazards_detects_unscalable_plans(spark):
    df = spark.range(5).withColumn("x", rand(1))
    unscalable_dfs = [
        df.crossJoin(df),
        df.select(udf(str, useArrow=False)("id")),
        df.select(F.sum("x").over(Window.partitionBy())),
        df.select(row_number().over(Window.orderBy("x")).alias("rank")),
    ]
    assert all(
        find_scaling_hazards(query_df._jdf.queryExecution().simpleString())
        for query_df in unscalable_dfs
    )


def test_temporal_split_shuffles_only_daily_counts_and_pushes_down_boundary_dates(
    plans_of, data_dir
):
    daily_counts_plan, boundaries_plan, labelling_plan = plans_of(
        preparation.temporal_split, data_dir
    )
    assert set(re.findall(r"Exchange hashpartitioning\((\w+)", daily_counts_plan)) == {
        "purchase_date"
    }
    assert re.search(r"PushedFilters: \[[^\n]*In\(date_purchase", boundaries_plan)
    assert "Exchange" not in labelling_plan


def test_reports_prune_columns_and_push_down_date_filter(plans_of, data_dir):
    plans = plans_of(market.top_routes, data_dir)
    assert not re.search("fk_contact|time_purchase|bus_company", "".join(plans))
    assert re.search(
        r"PushedFilters: \[[^\n]*LessThanOrEqual\(date_purchase", plans[-1]
    )


def test_customer_features_use_one_scan_and_two_shuffles_with_partial_aggregation(
    plans_of, data_dir
):
    plan = plans_of(customers.cluster_features, data_dir)[-1].partition(
        "== Initial Plan =="
    )[2]
    assert plan.count("purchases.parquet") == 1
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning\(customer[^\n]*\n[^\n]*HashAggregate[^\n]*partial_",
                plan,
            )
        )
        == 2
    )
    assert "SortMergeJoin" not in plan and "SortAggregate" not in plan


def test_reading_one_split_prunes_other_partitions(plans_of, data_dir):
    plan = plans_of(stored_train_split, data_dir)[-1]
    assert re.search(r"PartitionFilters: \[[^\]]*= train", plan)
