"""Standardised feature vectors, cached for iterative algorithms."""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    coalesce,
    col,
    desc,
    expr,
    least,
    lit,
    nanvl,
    sqrt,
    xxhash64,
)

from farelake.models import geometry
from farelake.models.batches import iter_matrices, sum_batch_summaries
from farelake.models.scaling import Scaler
from farelake.operators.ordering import uniform_hash


@dataclass(frozen=True)
class ScaledPoints:
    """A DataFrame with a hashed ``id`` and the scaled features of each row that ``scaler`` was fitted on."""

    table: DataFrame
    scaler: Scaler

    @property
    def dimension(self) -> int:
        """The number of features."""
        return len(self.scaler.features)

    def sum_over(
        self,
        summary_fn: Callable[[np.ndarray], list[np.ndarray]],
        row_counts: Sequence[int],
        num_columns: int,
    ) -> list[np.ndarray]:
        """Sum several per-batch summary matrices of the given shapes in a single pass over the points."""
        stacked = sum_batch_summaries(
            self.table.drop("id"),
            lambda batch: np.vstack(summary_fn(batch)),
            (sum(row_counts), num_columns),
        )
        return np.split(stacked, np.cumsum(row_counts)[:-1])

    def coreset(self, size: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
        """Sample a weighted coreset of about ``size`` points, independent of row order.

        A point's sampling probability increases with its squared distance from the mean, so that outlier
        customers are represented (Bachem, Lucic and Krause, "Scalable k-Means Clustering via Lightweight
        Coresets", 2018). Because the features are standardised, the probabilities sum to at most ``size``.
        """
        importance = (
            1
            + _squared_distance(self.scaler.features, [0.0] * self.dimension)
            / self.dimension
        )
        probability = least(
            importance * size / (2 * max(self.scaler.row_count, 1)), lit(1.0)
        )
        sample = (
            self.table.withColumn("chance", probability)
            .filter(uniform_hash("id", seed) <= col("chance"))
            .toArrow()
            .sort_by("id")
        )
        coordinates = np.column_stack(
            [sample[name].to_numpy() for name in self.scaler.features]
        )
        return coordinates, 1 / sample["chance"].to_numpy()

    def draw_far_from(
        self, centres: np.ndarray, normaliser: float, seed: int
    ) -> np.ndarray:
        """Sample distinct points with probability (squared distance to the nearest centre) / ``normaliser``."""
        feature_names = list(self.scaler.features)

        def sample_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for matrix in iter_matrices(batches):
                random_values, batch = matrix[:, 0], matrix[:, 1:]
                sq_distances = geometry.squared_norms(
                    batch - centres[geometry.nearest_centre_indices(batch, centres)]
                )
                yield pa.record_batch(
                    list(batch[sq_distances > random_values * normaliser].T),
                    names=feature_names,
                )

        with_random_df = self.table.select(
            uniform_hash("id", seed).alias("id"), *feature_names
        )
        sample_df = with_random_df.mapInArrow(
            sample_partition, self.table.select(*feature_names).schema
        )
        return np.unique(
            np.column_stack(
                [column.to_numpy() for column in sample_df.toArrow().columns]
            ),
            axis=0,
        )

    def farthest_from(self, centres: np.ndarray) -> tuple[np.ndarray, float]:
        """Return the point farthest from its nearest centre, along with that distance."""
        distances_df = with_nearest_centre(
            self.table, [col(name) for name in self.scaler.features], centres
        )
        row = distances_df.orderBy(desc("distance"), "id").first()
        return np.array([row[name] for name in self.scaler.features]), row.distance


@contextmanager
def cached_points(table: DataFrame, key: str, scaler: Scaler) -> Iterator[ScaledPoints]:
    """Scale the rows of ``table`` and cache them until the context exits. ``key`` must be unique."""
    points_df = table.select(xxhash64(key).alias("id"), *scaler.coordinates()).persist()
    try:
        yield ScaledPoints(points_df, scaler)
    finally:
        points_df.unpersist()


def _squared_distance(columns: Sequence[str], centre: Sequence[float]) -> Column:
    return expr(
        " + ".join(
            f"pow(`{name}` - {value!r}D, 2)"
            for name, value in zip(columns, centre, strict=True)
        )
    )


def with_nearest_centre(
    table: DataFrame, coordinates: Sequence[Column], centres: np.ndarray
) -> DataFrame:
    """Add the nearest centre's index as ``cluster`` and the ``distance`` to it, breaking ties by lowest index.

    Both are null if any coordinate is null. Nulls propagate through the sums as NaN, because a null check on
    every term would make the generated method too large for the JVM to compile.
    """
    axis_columns = {
        f"_axis_{i}": coalesce(coordinate, lit(math.nan))
        for i, coordinate in enumerate(coordinates)
    }
    sq_distances = array(
        *[_squared_distance(list(axis_columns), centre) for centre in centres.tolist()]
    )
    min_sq_distance = nanvl(array_min("_squares"), lit(None))
    cluster = (array_position("_squares", min_sq_distance) - 1).cast("int")
    return (
        table.withColumns(axis_columns)
        .withColumn("_squares", sq_distances.cast("array<double>"))
        .select(
            *table.columns,
            cluster.alias("cluster"),
            sqrt(min_sq_distance).alias("distance"),
        )
    )
