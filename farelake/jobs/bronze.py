"""Bronze layer: ingest the CSV export as typed Parquet, with no other transformations."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from farelake.concurrency import run_concurrently
from farelake.operators import profiling
from farelake.sources import csv_export
from farelake.sources.layers import LayerVersion
from farelake.sources.schemas import SCHEMAS


def build_bronze(lines_df: DataFrame, out: LayerVersion) -> None:
    """Write valid lines as purchases, quarantine malformed lines, and profile the purchases.

    Valid and malformed lines are partitions of the same table, so the export is read and parsed only once.
    """
    is_malformed = csv_export.is_malformed()
    raw_cols = [
        when(is_malformed, col(name)).alias(name) for name in ("file_name", "line_text")
    ]
    parsed_df = csv_export.parse_lines(lines_df).filter(
        ~col("verdict").isin(csv_export.EMPTY, csv_export.HEADER)
    )
    out.write(
        "lines",
        parsed_df.select(*csv_export.typed_record_columns(), *raw_cols, "verdict"),
        ["verdict"],
    )
    purchases_df = read_purchases(out)
    run_concurrently(
        out.spark,
        lambda: out.report("columns", profiling.column_profile(purchases_df)),
        lambda: out.report("integrity", profiling.integrity_summary(purchases_df)),
    )


def read_purchases(bronze: LayerVersion) -> DataFrame:
    """Read the accepted purchases from a bronze layer version."""
    return (
        bronze.read("lines")
        .filter(col("verdict") == csv_export.ACCEPTED)
        .select(*SCHEMAS["purchases"].names)
    )


def read_quarantine(bronze: LayerVersion) -> DataFrame:
    """Read the malformed lines with their raw text and rejection ``reason``."""
    line_id = col("source_row").alias("line_id")
    reason = col("verdict").alias("reason")
    return (
        bronze.read("lines")
        .filter(csv_export.is_malformed())
        .select(line_id, "file_name", "line_text", reason)
    )
