"""Input table schemas and schema validation."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _build_schema(**columns: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


# The twelve fields of a purchase record, as exported by the booking system.
_RECORD_FIELDS = {
    "nk_ota_localizer_id": StringType(),
    "fk_contact": StringType(),
    "date_purchase": StringType(),
    "time_purchase": StringType(),
    "place_origin_departure": StringType(),
    "place_destination_departure": StringType(),
    "place_origin_return": StringType(),
    "place_destination_return": StringType(),
    "fk_departure_ota_bus_company": StringType(),
    "fk_return_ota_bus_company": StringType(),
    "gmv_success": DoubleType(),
    "total_tickets_quantity_success": LongType(),
}
RECORD_COLUMNS = tuple(_RECORD_FIELDS)
BOOKING_ID_COLUMN = "nk_ota_localizer_id"
RAW_DATE_COLUMN = "date_purchase"
AMOUNT_COLUMN = "gmv_success"
TICKET_COUNT_COLUMN = "total_tickets_quantity_success"

SCHEMAS = {
    "purchases": _build_schema(source_row=LongType(), **_RECORD_FIELDS),
    "purchase_feed": _build_schema(
        delivery_id=LongType(), received_at=TimestampNTZType(), **_RECORD_FIELDS
    ),
    "purchase_revisions": _build_schema(
        revision_id=LongType(), revised_at=TimestampNTZType(), **_RECORD_FIELDS
    ),
    "export_lines": _build_schema(
        line_id=LongType(), file_name=StringType(), line_text=StringType()
    ),
    "holiday_calendar": _build_schema(
        holiday_date=DateType(), holiday_name=StringType()
    ),
    "cutoff_dates": _build_schema(
        cutoff_id=LongType(), cutoff_date=DateType(), horizon_days=IntegerType()
    ),
}


class SchemaError(ValueError):
    """Raised when an expected column is missing or has the wrong type."""


def require_schema(df: DataFrame, expected_schema: StructType) -> None:
    """Raise a ``SchemaError`` listing every expected column that is missing or has the wrong type."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name}: expected {field.dataType.simpleString()}, found {actual_types.get(field.name, 'no column')}"
        for field in expected_schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaError("; ".join(mismatches))
