"""Streaming source, deduplication and base job class for the purchase feed."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from farelake.concurrency import compute_num_partitions
from farelake.sources.arrivals import split_into_time_batches
from farelake.sources.schemas import SCHEMAS

# Cap the micro-batch size so that a failure while processing a backlog causes little reprocessing.
MAX_BYTES_PER_TRIGGER = 16 * 2**30

# Number of batches in a replay, and the row bounds used to size its state partitions.
REPLAY_BATCHES = 3
MIN_STATE_ROWS, MAX_STATE_ROWS = 8_000, 50_000_000

# There is no watermark, so state is never evicted. RocksDB keeps it on disk instead of the heap.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Serialize job startup so that one job does not capture another's temporary overrides as the session config.
_STREAM_START_LOCK = Lock()


def read_landing_stream(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stream rows from the Parquet files in a landing directory, including redeliveries."""
    reader = spark.readStream.schema(SCHEMAS["purchase_feed"])
    # By default, Spark silently skips files more than a week older than the newest one it has seen.
    return reader.options(
        maxBytesPerTrigger=MAX_BYTES_PER_TRIGGER, maxFileAge="36500d"
    ).parquet(landing_dir)


def deduplicate_deliveries(df: DataFrame) -> DataFrame:
    """Keep the first row for each ``delivery_id``, no matter how late a duplicate arrives.

    Streaming ``dropDuplicates`` does no partial aggregation, so a burst of duplicates of one delivery
    would all go to one task. To avoid this skew, each Arrow batch is deduplicated before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch["delivery_id"], return_index=True)
            yield batch.take(first_indices)

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates(["delivery_id"])


class FeedJob(ABC):
    """Base class for jobs that process each delivery exactly once across redeliveries and restarts.

    Checkpoints, state and output are stored under ``root``, which must be on shared storage.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.table_path = f"{root}/table"

    @abstractmethod
    def transform(self, raw_df: DataFrame) -> DataFrame:
        """Apply row-level transformations before deduplication. The result must include ``delivery_id``."""

    @abstractmethod
    def writer(self, deliveries_df: DataFrame) -> DataStreamWriter:
        """Build the stream writer for the transformed, deduplicated deliveries."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the output of all committed micro-batches."""

    def start(
        self,
        landing_dir: str,
        interval: str | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start or resume the query over the Parquet files in ``landing_dir``.

        With an ``interval`` such as "1 minute", the query triggers periodically; otherwise it processes
        the available data and stops. ``state_partitions`` defaults to the session's shuffle partitions
        and cannot be changed after the first start.
        """
        writer = self.writer(
            deduplicate_deliveries(
                self.transform(read_landing_stream(self.spark, landing_dir))
            )
        )
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        partition_conf = (
            {"spark.sql.shuffle.partitions": str(state_partitions)}
            if state_partitions
            else {}
        )
        with _STREAM_START_LOCK, _override_conf(
            self.spark, _STATE_STORE_SETTINGS | partition_conf
        ):
            return writer.option("checkpointLocation", f"{self.root}/progress").start()

    def replay(
        self, feed_df: DataFrame, num_batches: int = REPLAY_BATCHES
    ) -> DataFrame:
        """Backfill from a stored feed by landing batches in arrival order and running the query after each."""
        landing_dir = f"{self.root}/landing"
        num_partitions = compute_num_partitions(
            self.spark, feed_df.count(), MIN_STATE_ROWS, MAX_STATE_ROWS
        )
        for batch_df in split_into_time_batches(feed_df, "received_at", num_batches):
            batch_df.write.mode("append").parquet(landing_dir)
            self.start(landing_dir, state_partitions=num_partitions).awaitTermination()
        return self.read()


@contextmanager
def _override_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session config. A streaming query keeps a copy of the config it started with."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
