"""Profiles and integrity checks. They report on a table and never change it."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    isnan,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    FloatType,
    NumericType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from farelake.functions.dates import parse_date
from farelake.functions.numeric import total
from farelake.sources.schemas import BOOKING_ID_COLUMN, RAW_DATE_COLUMN, RECORD_COLUMNS


class MissingValuesError(ValueError):
    """A table that must be complete has nulls."""


def classify_dtype(dtype: DataType) -> str:
    """``numeric``, ``date`` or ``categorical``."""
    if isinstance(dtype, NumericType):
        return "numeric"
    return (
        "date"
        if isinstance(dtype, DateType | TimestampType | TimestampNTZType)
        else "categorical"
    )


def get_columns_of_kind(
    table: DataFrame, kind: str, exclude: Collection[str] = ()
) -> list[str]:
    """The names of a table's columns of one kind."""
    return [
        f.name
        for f in table.schema
        if classify_dtype(f.dataType) == kind and f.name not in exclude
    ]


def _is_missing(field: StructField) -> Column:
    missing = isnull(field.name)
    return (
        missing | isnan(field.name)
        if isinstance(field.dataType, FloatType | DoubleType)
        else missing
    )


def column_profile(table: DataFrame) -> DataFrame:
    """Type, kind and the number of filled and missing values of every column, in one pass.

    NaN counts as missing; empty text does not.
    """
    columns = [
        struct(
            lit(field.name).alias("column_name"),
            lit(field.dataType.simpleString()).alias("data_type"),
            lit(classify_dtype(field.dataType)).alias("kind"),
            count_if(_is_missing(field)).alias("null_count"),
        )
        for field in table.schema
    ]
    return (
        table.agg(count("*").alias("row_count"), array(*columns).alias("columns"))
        .select("row_count", inline("columns"))
        .withColumn("non_null_count", col("row_count") - col("null_count"))
        .select(
            "column_name",
            "data_type",
            "kind",
            "row_count",
            "non_null_count",
            "null_count",
        )
    )


def _deduplicate_with_counts(records: DataFrame) -> DataFrame:
    return records.groupBy(*RECORD_COLUMNS).agg(
        count("*").alias("copies"),
        F.min("source_row").alias("first_source_row"),
        F.max("source_row").alias("last_source_row"),
    )


def integrity_summary(records: DataFrame) -> DataFrame:
    """One row on repeated records, booking ids and the dates that raw purchase records cover."""
    copies = col("copies")
    day = parse_date(col(RAW_DATE_COLUMN))
    return _deduplicate_with_counts(records).agg(
        total(copies).alias("row_count"),
        total(copies - 1).alias("repeated_records"),
        count_distinct(BOOKING_ID_COLUMN).alias("distinct_bookings"),
        total(when(isnull(BOOKING_ID_COLUMN), copies)).alias("null_bookings"),
        F.min(RAW_DATE_COLUMN).alias("min_date_text"),
        F.max(RAW_DATE_COLUMN).alias("max_date_text"),
        F.min(day).alias("first_date"),
        F.max(day).alias("last_date"),
        total(when(day.isNull(), copies)).alias("invalid_dates"),
    )


def repeated_bookings(records: DataFrame) -> DataFrame:
    """Booking ids with several rows. A ``version_count`` of 1 means plain copies, more means conflicts."""
    return (
        _deduplicate_with_counts(records.dropna(subset=BOOKING_ID_COLUMN))
        .groupBy(col(BOOKING_ID_COLUMN).alias("booking_id"))
        .agg(
            F.sum("copies").alias("row_count"),
            count("*").alias("version_count"),
            F.min("first_source_row").alias("first_source_row"),
            F.max("last_source_row").alias("last_source_row"),
        )
        .filter(col("row_count") > 1)
    )


def summarise_key_uniqueness(table: DataFrame, key: str) -> DataFrame:
    """One row that sets the number of rows against the number of distinct keys."""
    return table.agg(
        count("*").alias("row_count"), count_distinct(key).alias("distinct_keys")
    )


def find_missing_values(
    table: DataFrame, features: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """The ``keep`` columns of a row once for each ``feature`` that it lacks."""
    lacking = [when(_is_missing(table.schema[name]), name) for name in features]
    incomplete = table.filter(coalesce(*lacking).isNotNull())
    return incomplete.select(*keep, explode(array(*lacking)).alias("feature")).dropna(
        subset="feature"
    )


def require_no_missing_values(table: DataFrame, features: Sequence[str]) -> None:
    """Raise ``MissingValuesError``, with a count per feature, if any feature has a missing value."""
    counts = (
        find_missing_values(table, features, keep=())
        .groupBy("feature")
        .count()
        .collect()
    )
    if counts:
        raise MissingValuesError(f"Missing values per feature: {dict(sorted(counts))}")
