"""Helpers for applying NumPy functions to batches of numeric rows inside Spark tasks."""

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Pickle this module by value so that executors only need NumPy installed, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# This chunk size keeps intermediate matrices in the CPU cache.
_CHUNK_ROWS = 2048


def iter_matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield a partition's rows as matrices of at most ``_CHUNK_ROWS`` rows."""
    for batch in batches:
        matrix = np.column_stack([column.to_numpy() for column in batch.columns])
        for start in range(0, len(matrix), _CHUNK_ROWS):
            yield matrix[start : start + _CHUNK_ROWS]


def sum_batch_summaries(
    df: DataFrame,
    summary_fn: Callable[[np.ndarray], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum the fixed-shape output of ``summary_fn`` over all batches, first per partition and then via a shuffle."""
    sum_columns = [f"sum_{index}" for index in range(shape[-1])]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_sums = sum(
            map(summary_fn, iter_matrices(batches)), np.zeros(shape)
        ).reshape(-1, len(sum_columns))
        nonzero_rows = np.flatnonzero(partial_sums.any(axis=1))
        yield pa.record_batch(
            [nonzero_rows, *partial_sums[nonzero_rows].T], names=["row", *sum_columns]
        )

    schema = ", ".join(["row bigint", *[f"{name} double" for name in sum_columns]])
    sums_df = (
        df.mapInArrow(aggregate_partition, schema).groupBy("row").sum(*sum_columns)
    )
    row_indices, *columns = (column.to_numpy() for column in sums_df.toArrow().columns)
    summary = np.zeros(shape)
    summary.reshape(-1, len(sum_columns))[row_indices] = np.column_stack(columns)
    return summary
