"""Schema conformance and data quality validation for raw purchase records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, expr, lit

from farelake.functions.dates import parse_date
from farelake.functions.numeric import finite
from farelake.functions.trips import MISSING_VALUE
from farelake.sources.schemas import (
    AMOUNT_COLUMN,
    BOOKING_ID_COLUMN,
    RAW_DATE_COLUMN,
    TICKET_COUNT_COLUMN,
)

# Placeholder ID for purchases with a null customer.
UNKNOWN_CUSTOMER = "-1"

# Maps conformed location and carrier column names to their raw names.
TRIP_COLUMNS = {
    "origin": "place_origin_departure",
    "destination": "place_destination_departure",
    "return_origin": "place_origin_return",
    "return_destination": "place_destination_return",
    "carrier": "fk_departure_ota_bus_company",
    "return_carrier": "fk_return_ota_bus_company",
}

CLEAN_COLUMNS = (
    "booking_id",
    "customer",
    "purchase_date",
    *TRIP_COLUMNS,
    "gmv",
    "tickets",
)

# Rejection rules for conformed rows, in evaluation order. A condition that evaluates to null does not reject the row.
RULES = {
    "data_invalida": "purchase_date IS NULL",
    "gmv_negativo_ou_zero": "gmv <= 0",
    "origem_igual_destino": "origin = destination",
    "inconsistencia_ida_volta": f"return_destination NOT IN ('{MISSING_VALUE}', origin)",
    "ticket_unico_com_volta": f"tickets = 1 AND return_destination != '{MISSING_VALUE}'",
}
PASSED = "ok"


def conform_schema(
    raw_df: DataFrame, keep: Sequence[str] = ("source_row",)
) -> DataFrame:
    """Rename and cast raw columns to the conformed schema. The ``keep`` columns pass through unchanged."""
    return raw_df.select(
        *keep,
        col(BOOKING_ID_COLUMN).alias("booking_id"),
        coalesce("fk_contact", lit(UNKNOWN_CUSTOMER)).alias("customer"),
        parse_date(col(RAW_DATE_COLUMN)).alias("purchase_date"),
        *[
            coalesce(raw_name, lit(MISSING_VALUE)).alias(name)
            for name, raw_name in TRIP_COLUMNS.items()
        ],
        finite(col(AMOUNT_COLUMN)).alias("gmv"),
        col(TICKET_COUNT_COLUMN).try_cast("smallint").alias("tickets"),
    )


def outcome() -> Column:
    """Return the name of the first rule a conformed row violates, or ``PASSED``."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{name}'" for name, condition in RULES.items()
    )
    return expr(f"CASE {when_clauses} ELSE '{PASSED}' END")


def with_validation_outcome(
    raw_df: DataFrame, keep: Sequence[str] = ("source_row",)
) -> DataFrame:
    """Conform all records and add the validation ``outcome`` column."""
    return conform_schema(raw_df, keep).withColumn("outcome", outcome())


def filter_valid_records(
    raw_df: DataFrame, keep: Sequence[str] = ("source_row",)
) -> DataFrame:
    """Return the conformed records that pass all rules. Does not deduplicate."""
    valid_df = conform_schema(raw_df, [*keep, RAW_DATE_COLUMN]).filter(
        outcome() == PASSED
    )
    # The date string is already validated, so downstream filters can inline this cast instead of the pattern match.
    return valid_df.withColumn(
        "purchase_date", col(RAW_DATE_COLUMN).try_cast("date")
    ).drop(RAW_DATE_COLUMN)


def filter_rejected_records(raw_df: DataFrame) -> DataFrame:
    """Return the raw records that fail validation, with the first violated rule as ``outcome``."""
    validated_df = with_validation_outcome(raw_df, keep=raw_df.columns)
    return validated_df.filter(col("outcome") != PASSED).select(
        *raw_df.columns, "outcome"
    )


def build_cleaning_audit(rejected_df: DataFrame, row_count: int) -> DataFrame:
    """Count the rows rejected per rule, rejected in total and remaining out of ``row_count``, including zero counts."""
    counts_df = rejected_df.agg(
        *[count_if(col("outcome") == rule).alias(rule) for rule in RULES],
        count("*").alias("total_removido"),
        (row_count - count("*")).alias("total_restante"),
    )
    return counts_df.unpivot([], counts_df.columns, "outcome", "row_count")
