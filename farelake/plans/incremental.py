"""Incremental table updates from revisions and new purchases, using batch merges and streaming jobs."""

from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession

from farelake.concurrency import run_concurrently
from farelake.jobs.live_lake import LiveLake
from farelake.jobs.maintenance import BookingTable, CustomerTable
from farelake.operators.cleaning import conform_schema
from farelake.operators.encoding import DictionaryEncoder, fit_dictionaries
from farelake.operators.revisions import restated_monthly_sales
from farelake.plans.inputs import load_history
from farelake.sources.arrivals import split_into_time_batches
from farelake.sources.layers import Layer
from farelake.sources.scratch import new_scratch_path
from farelake.sources.tables import read_table
from farelake.streaming.aggregate_jobs import (
    CleaningAuditJob,
    CustomerStateJob,
    DailySalesJob,
)
from farelake.streaming.append_jobs import BronzeAppendJob, SilverAppendJob

MERGE_BATCHES = 2


def merge_revisions(
    spark: SparkSession, data_dir: str, batches: int = MERGE_BATCHES
) -> DataFrame:
    """Merge revisions into the booking table in batches and return the current record for each booking."""
    table = BookingTable(Layer.in_scratch(spark, "bookings"))
    table.load(read_table(spark, data_dir, "purchases"))
    for batch_df in split_into_time_batches(
        read_table(spark, data_dir, "purchase_revisions"), "revised_at", batches
    ):
        table.merge(batch_df)
    return table.read()


def restate_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how revisions change previously reported monthly purchase counts and revenue."""
    revisions_df = read_table(spark, data_dir, "purchase_revisions")
    return restated_monthly_sales(
        read_table(spark, data_dir, "purchases"), revisions_df
    )


def refresh_customer_table(
    spark: SparkSession, data_dir: str, batches: int = MERGE_BATCHES
) -> DataFrame:
    """Merge the feed into the customer table in batches, without rescanning history, and return the table."""
    table = CustomerTable(Layer.in_scratch(spark, "customer-table"))
    table.load(read_table(spark, data_dir, "purchases"))
    for batch_df in split_into_time_batches(
        read_table(spark, data_dir, "purchase_feed"), "received_at", batches
    ):
        table.merge(batch_df)
    return table.read()


def stream_bronze_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into the bronze table, appending each delivery exactly once, and return the table."""
    job = BronzeAppendJob(spark, new_scratch_path(spark, "bronze-stream"))
    return job.replay(read_table(spark, data_dir, "purchase_feed"))


def stream_silver_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed, encoding and enriching valid deliveries with lookups built from the purchase history."""
    history = load_history(spark, data_dir)
    encoder, popularity = run_concurrently(
        spark,
        lambda: DictionaryEncoder(
            fit_dictionaries(conform_schema(read_table(spark, data_dir, "purchases")))
        ),
        lambda: history.popularity,
    )
    job = SilverAppendJob(
        spark,
        new_scratch_path(spark, "silver-stream"),
        encoder,
        popularity,
        history.calendar,
    )
    return job.replay(read_table(spark, data_dir, "purchase_feed"))


def stream_cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and count rejected and late deliveries per arrival date."""
    job = CleaningAuditJob(spark, new_scratch_path(spark, "audit-stream"))
    return job.replay(read_table(spark, data_dir, "purchase_feed"))


def stream_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and aggregate daily sales per carrier, including late-arriving purchases."""
    job = DailySalesJob(spark, new_scratch_path(spark, "sales-stream"))
    return job.replay(read_table(spark, data_dir, "purchase_feed"))


def stream_customer_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and maintain each customer's value, purchase cadence and latest route."""
    job = CustomerStateJob(spark, new_scratch_path(spark, "customer-stream"))
    return job.replay(read_table(spark, data_dir, "purchase_feed"))


def lake_update_run(
    spark: SparkSession, data_dir: str, batches: int = MERGE_BATCHES
) -> DataFrame:
    """Build a lake, apply the feed and revisions in batches, and return monthly sales and new customers."""
    lake = LiveLake(
        Layer.in_scratch(spark, "live-lake"),
        read_table(spark, data_dir, "holiday_calendar"),
    )
    lake.build(read_table(spark, data_dir, "purchases"))
    feed_df, revisions_df = (
        read_table(spark, data_dir, name)
        for name in ("purchase_feed", "purchase_revisions")
    )
    batch_lists = split_into_time_batches(
        feed_df, "received_at", batches
    ), split_into_time_batches(revisions_df, "revised_at", batches)
    for feed_batch_df, revision_batch_df in zip_longest(*batch_lists):
        lake.update(
            feed_batch_df or feed_df.limit(0),
            revision_batch_df or revisions_df.limit(0),
        )
    return lake.monthly_summary()
