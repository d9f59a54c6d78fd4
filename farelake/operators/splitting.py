"""Chronological train, validation and test splits with exact sizes.

Fitting only finds the boundary keys, the sort keys of each split's last row. Rows are then assigned to
splits by comparison with those keys, so the full purchases table is never sorted or shuffled.
"""

from bisect import bisect_right
from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import asc, asc_nulls_last, col, isnull, lit, struct, when

from farelake.operators.holidays import years_between
from farelake.operators.ordering import collect_rows_at_positions

TRAIN, VAL, TEST = SPLITS = ("train", "val", "test")

RowsByDateLoader = Callable[[list[date]], DataFrame]


def chronological_order() -> list[Column]:
    """Return the total ordering of clean rows: date, then booking id with nulls last, then source row."""
    return [asc("purchase_date"), asc_nulls_last("booking_id"), asc("source_row")]


def chronological_key() -> Column:
    """Return a struct that sorts like ``chronological_order``, for use in ``min`` and ``max``."""
    return struct(
        "purchase_date",
        isnull("booking_id").alias("no_booking"),
        "booking_id",
        "source_row",
    )


@dataclass(frozen=True)
class TemporalSplit:
    """Split boundaries for a set of clean rows. A boundary key is None if its split and all earlier ones are empty."""

    sizes: dict[str, int]
    last_keys: dict[str, Row | None]
    day_counts: dict[date, int] = field(repr=False)

    @property
    def first_date(self) -> date | None:
        """The earliest purchase date."""
        return min(self.day_counts, default=None)

    @property
    def last_date(self) -> date | None:
        """The latest purchase date."""
        return max(self.day_counts, default=None)

    @property
    def years(self) -> range:
        """The range of years the purchases span."""
        return years_between(self.first_date, self.last_date)

    def cutoff(self, split: str = TRAIN) -> date | None:
        """Return the latest purchase date in ``split`` or any earlier split."""
        if split == TEST:
            return self.last_date
        boundary = self.last_keys[split]
        return boundary.purchase_date if boundary else None

    def through(self, split: str) -> Column:
        """Return a predicate that matches rows in ``split`` or any earlier split."""
        if split == TEST:
            return lit(True)
        boundary = self.last_keys[split]
        if boundary is None:
            return lit(False)
        purchase_date = col("purchase_date")
        booking_id = col("booking_id")
        is_earlier_booking = (
            lit(True)
            if boundary.booking_id is None
            else (booking_id < boundary.booking_id)
        )
        return (
            when(purchase_date < boundary.purchase_date, True)
            .when(purchase_date > boundary.purchase_date, False)
            .when(
                booking_id.eqNullSafe(boundary.booking_id),
                col("source_row") <= boundary.source_row,
            )
            .otherwise(is_earlier_booking.eqNullSafe(True))
        )

    def label(self) -> Column:
        """Return a column with each row's split name."""
        return (
            when(self.through(TRAIN), TRAIN)
            .when(self.through(VAL), VAL)
            .otherwise(TEST)
        )


def fit_temporal_split(
    df: DataFrame,
    test_size: int | None = None,
    val_size: int | None = None,
    rows_on: RowsByDateLoader | None = None,
) -> TemporalSplit:
    """Assign the latest ``test_size`` rows to test, the preceding ``val_size`` to val, and the rest to train.

    The sizes default to 20% and 10% of the rows, rounded down. A boundary may fall within a day. Only
    one count per calendar day and the two boundary keys are collected to the driver. Pass ``rows_on`` if
    the rows for a few dates can be loaded more cheaply than by filtering ``df``.
    """
    if min(test_size or 0, val_size or 0) < 0:
        raise ValueError("Split sizes cannot be negative")
    day_counts = dict(sorted(df.groupBy("purchase_date").count().collect()))
    row_count = sum(day_counts.values())
    test_count = min(row_count // 5 if test_size is None else test_size, row_count)
    val_count = min(
        row_count // 10 if val_size is None else val_size, row_count - test_count
    )
    train_count = row_count - test_count - val_count
    end_positions = {TRAIN: train_count - 1, VAL: train_count + val_count - 1}
    rows_on = rows_on or (lambda days: df.filter(col("purchase_date").isin(days)))
    keys = _find_keys_at_positions(
        rows_on,
        day_counts,
        {position for position in end_positions.values() if position >= 0},
    )
    return TemporalSplit(
        sizes={TRAIN: train_count, VAL: val_count, TEST: test_count},
        last_keys={
            split: keys.get(position) for split, position in end_positions.items()
        },
        day_counts=day_counts,
    )


def _find_keys_at_positions(
    rows_on: RowsByDateLoader, day_counts: dict[date, int], positions: set[int]
) -> dict[int, Row]:
    """Return the sort keys at the given global positions, sorting only the days that contain them."""
    if not positions:
        return {}
    days = list(day_counts)
    day_offsets = list(accumulate(day_counts.values(), initial=0))
    day_indices = {
        position: bisect_right(day_offsets, position) - 1 for position in positions
    }
    boundary_day_counts = {
        days[index]: day_counts[days[index]] for index in day_indices.values()
    }
    local_positions = {
        position: position
        - day_offsets[index]
        + sum(n for day, n in boundary_day_counts.items() if day < days[index])
        for position, index in day_indices.items()
    }
    keys_df = rows_on(list(boundary_day_counts)).select(
        "purchase_date", "booking_id", "source_row"
    )
    key_rows = collect_rows_at_positions(
        keys_df,
        chronological_order(),
        list(local_positions.values()),
        sum(boundary_day_counts.values()),
    )
    return {
        position: key_rows[local_position]
        for position, local_position in local_positions.items()
    }
