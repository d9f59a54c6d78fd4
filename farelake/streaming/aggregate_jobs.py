"""Streaming jobs that maintain aggregate tables.

These are standard streaming aggregations: partial aggregation before the shuffle prevents skew from
hot keys, and a late row simply updates the group it belongs to.
"""

from abc import abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, datediff, struct, to_date
from pyspark.sql.streaming import DataStreamWriter

from farelake.functions.dates import mean_gap_days
from farelake.functions.money import money_total
from farelake.operators.cleaning import filter_valid_records, with_validation_outcome
from farelake.operators.market import aggregate_sales
from farelake.sources.layers import Layer
from farelake.sources.upserts import UpsertStore
from farelake.streaming.feed import FeedJob

# A purchase is late if it arrives more than this many days after it was made.
LATE_THRESHOLD_DAYS = 1


class AggregateJob(FeedJob):
    """Upserts the groups updated by each micro-batch into a table keyed by ``keys``.

    Updates contain new totals rather than increments, so reprocessing a batch is idempotent.
    """

    keys: tuple[str, ...]

    @abstractmethod
    def aggregate(self, deliveries_df: DataFrame) -> DataFrame:
        """Aggregate the transformed, deduplicated deliveries to one row per key."""

    def writer(self, deliveries_df: DataFrame) -> DataStreamWriter:
        stream_writer = self.aggregate(deliveries_df).writeStream.outputMode("update")
        return stream_writer.foreachBatch(
            lambda batch_df, _: self._tables().upsert(groups=batch_df)
        )

    def read(self) -> DataFrame:
        return self._tables().read("groups")

    def _tables(self) -> UpsertStore:
        return UpsertStore(Layer(self.spark, self.table_path), {"groups": self.keys})


class CleaningAuditJob(AggregateJob):
    """Counts total and late deliveries by received date and validation outcome."""

    keys = ("received_date", "outcome")

    def transform(self, raw_df: DataFrame) -> DataFrame:
        received_date = to_date("received_at")
        is_late = datediff(received_date, "purchase_date") > LATE_THRESHOLD_DAYS
        validated_df = with_validation_outcome(
            raw_df, keep=["delivery_id", "received_at"]
        )
        return validated_df.select(
            "delivery_id",
            received_date.alias("received_date"),
            "outcome",
            is_late.alias("late"),
        )

    def aggregate(self, deliveries_df: DataFrame) -> DataFrame:
        counts = count("*").alias("row_count"), count_if("late").alias("late_count")
        return deliveries_df.groupBy(*self.keys).agg(*counts)


class DailySalesJob(AggregateJob):
    """Aggregates revenue, purchases and tickets by purchase date and outbound carrier."""

    keys = ("purchase_date", "carrier")

    def transform(self, raw_df: DataFrame) -> DataFrame:
        return filter_valid_records(raw_df, keep=["delivery_id"]).select(
            "delivery_id", *self.keys, "gmv", "tickets"
        )

    def aggregate(self, deliveries_df: DataFrame) -> DataFrame:
        sales_df = aggregate_sales(deliveries_df, *self.keys)
        return sales_df.select(
            *self.keys,
            "purchase_count",
            "gmv_total",
            "tickets_total",
            "price_per_ticket"
        )


class CustomerStateJob(AggregateJob):
    """Tracks each customer's total spend, mean purchase interval and latest route in fixed-size state."""

    keys = ("customer",)

    def transform(self, raw_df: DataFrame) -> DataFrame:
        valid_df = filter_valid_records(raw_df, keep=["delivery_id"])
        return valid_df.select(
            "delivery_id", "customer", "purchase_date", "origin", "destination", "gmv"
        )

    def aggregate(self, deliveries_df: DataFrame) -> DataFrame:
        first_date = F.min("purchase_date")
        last_date = F.max("purchase_date")
        latest_purchase = F.max(
            struct("purchase_date", "delivery_id", "origin", "destination")
        )
        return deliveries_df.groupBy(*self.keys).agg(
            count("gmv").alias("purchase_count"),
            money_total("gmv").alias("gmv_total"),
            first_date.alias("first_date"),
            last_date.alias("last_date"),
            mean_gap_days(first_date, last_date, count("*")).alias("mean_gap_days"),
            latest_purchase["origin"].alias("last_origin"),
            latest_purchase["destination"].alias("last_destination"),
        )
