"""Cluster utilization helpers: concurrent execution of independent Spark actions, and partition sizing."""

import math
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_PARALLEL_ACTIONS = 10


def run_concurrently(
    spark: SparkSession,
    *actions: Callable[[], Any],
    at_once: int = MAX_PARALLEL_ACTIONS
) -> list:
    """Run the actions concurrently under the caller's job group and return their results in submission order."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def compute_num_partitions(
    spark: SparkSession, row_count: int, min_rows: int, max_rows: int
) -> int:
    """Return a partition count as close to one per core as the rows-per-partition limits allow."""
    target_partitions = min(
        spark.sparkContext.defaultParallelism, math.ceil(row_count / min_rows)
    )
    return max(target_partitions, math.ceil(row_count / max_rows), 1)
