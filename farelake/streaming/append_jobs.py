"""Append-only streaming jobs. The file sink's commit log hides partial output from failed micro-batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, to_date, when
from pyspark.sql.streaming import DataStreamWriter

from farelake.functions.dates import month_start
from farelake.operators.cleaning import PASSED, with_validation_outcome
from farelake.operators.encoding import DictionaryEncoder
from farelake.operators.enrichment import RoutePopularity, enrich
from farelake.sources.schemas import RECORD_COLUMNS, SCHEMAS
from farelake.streaming.feed import FeedJob

SILVER_STREAM_COLUMNS = (
    "delivery_id",
    "customer",
    "purchase_date",
    "origin",
    "destination",
    "carrier",
    "gmv",
    "tickets",
    "is_weekend",
    "is_holiday",
    "near_holiday",
    "day_period",
    "mirror_route",
    "ticket_band",
    "popularity",
)


class AppendJob(FeedJob):
    """Appends one row per delivery to a Parquet table."""

    partition_columns: tuple[str, ...]

    def writer(self, deliveries_df: DataFrame) -> DataStreamWriter:
        stream_writer = deliveries_df.writeStream.format("parquet")
        return stream_writer.partitionBy(*self.partition_columns).option(
            "path", self.table_path
        )

    def read(self) -> DataFrame:
        # The schema cannot be inferred from the sink until the first row is written.
        schema = self.transform(
            self.spark.createDataFrame([], SCHEMAS["purchase_feed"])
        ).schema
        return self.spark.read.schema(schema).parquet(self.table_path)


class BronzeAppendJob(AppendJob):
    """Appends every delivery, including invalid ones, to a bronze table partitioned by received month."""

    partition_columns = ("received_month",)

    def transform(self, raw_df: DataFrame) -> DataFrame:
        day = to_date("received_at")
        return raw_df.select(
            "delivery_id",
            day.alias("received_date"),
            *RECORD_COLUMNS,
            month_start(day).alias("received_month"),
        )

    def read(self) -> DataFrame:
        return super().read().drop(*self.partition_columns)


class SilverAppendJob(AppendJob):
    """Validates, enriches and dictionary-encodes deliveries using read-only lookups from a batch run.

    Accepted and rejected rows are two partitions of one sink, so they are committed together.
    """

    partition_columns = ("shelf",)

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        encoder: DictionaryEncoder,
        popularity: RoutePopularity,
        calendar: DataFrame,
    ):
        super().__init__(spark, root)
        self.labeller = encoder
        self.popularity = popularity
        self.calendar = calendar

    def transform(self, raw_df: DataFrame) -> DataFrame:
        validated_df = with_validation_outcome(
            raw_df, keep=("delivery_id", *RECORD_COLUMNS)
        )
        is_valid = col("outcome") == PASSED
        enriched_df = self.popularity.attach(
            enrich(validated_df, self.calendar), "delivery_id"
        ).select(
            *SILVER_STREAM_COLUMNS,
            "outcome",
            when(~is_valid, struct(*RECORD_COLUMNS)).alias("rejected_record"),
            when(is_valid, "silver").otherwise("quarantine").alias("shelf"),
        )
        return self.labeller.label(enriched_df, "delivery_id")

    def read(self) -> DataFrame:
        return (
            super()
            .read()
            .filter(col("shelf") == "silver")
            .select(*SILVER_STREAM_COLUMNS)
        )

    def quarantine(self) -> DataFrame:
        """Return the raw rejected deliveries with the first validation rule each one failed."""
        rejected_df = super().read().filter(col("shelf") == "quarantine")
        return rejected_df.select("delivery_id", "rejected_record.*", "outcome")
