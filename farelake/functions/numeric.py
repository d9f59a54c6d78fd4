"""Indicator columns, null-safe arithmetic and binning."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, rint, try_divide, when


def to_indicator(condition: Column, dtype: str = "tinyint") -> Column:
    """Return 1 where the condition is true, and 0 where it is false or null."""
    return condition.eqNullSafe(True).cast(dtype)


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return when(F.abs(value) < float("inf"), value)


def as_double(name: str) -> Column:
    """Cast a numeric column to double, keeping its name and replacing NaN with null."""
    return expr(f"nanvl(double(`{name}`), NULL) AS `{name}`")


def total(value: Column | str) -> Column:
    """Sum the values, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if either is null or the denominator is 0."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def percent(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``; null if the denominator is 0."""
    return try_divide(numerator * 100.0, denominator)


def round_half_even(value: Column, decimals: int) -> Column:
    """Round like NumPy: scale, round half to even, then scale back. ``bround`` differs on values such as 1.015."""
    scale = 10.0**decimals
    return rint(value * scale) / scale


def bin_label(value: Column, above: float, upper_edges: Mapping[str, float]) -> Column:
    """Return the label of the right-closed bin containing the value; null if out of range.

    ``upper_edges`` maps labels to ascending upper bounds. ``above`` is the exclusive lower bound of the first bin.
    """
    label = when(value <= above, None)
    for name, edge in upper_edges.items():
        label = label.when(value <= edge, name)
    return label
