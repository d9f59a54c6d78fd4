"""CSV export ingestion and data quality checks on the raw purchases."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from farelake.jobs.bronze import build_bronze, read_purchases
from farelake.jobs.lake import Lake
from farelake.operators import profiling
from farelake.sources import csv_export
from farelake.sources.layers import Layer
from farelake.sources.scratch import new_scratch_path
from farelake.sources.tables import read_table, table_path


def _write_export_files(spark: SparkSession, data_dir: str) -> tuple[str, DataFrame]:
    export_dir = new_scratch_path(spark, "export")
    return export_dir, csv_export.write_csv_files(
        read_table(spark, data_dir, "export_lines"), export_dir
    )


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the bronze job on the export's CSV files and return the stored purchases."""
    with Layer.in_scratch(spark, "bronze").publish() as bronze:
        build_bronze(
            csv_export.read_with_origins(spark, *_write_export_files(spark, data_dir)),
            bronze,
        )
    return read_purchases(bronze)


def all_layers_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from CSV export to segmentation and return the size of each stored output."""
    export_dir, origins_df = _write_export_files(spark, data_dir)
    lake = Lake(
        spark,
        root=new_scratch_path(spark, "lake"),
        export_path=export_dir,
        calendar_path=table_path(data_dir, "holiday_calendar"),
        read_lines=partial(csv_export.read_with_origins, origins=origins_df),
    )
    lake.run()
    return lake.summary()


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid and rejected lines in each CSV file, with rejection reasons."""
    return csv_export.audit_files(
        csv_export.parse_lines(read_table(spark, data_dir, "export_lines"))
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data type, non-null count and null count of each column in the raw purchases."""
    return profiling.column_profile(
        spark.read.parquet(table_path(data_dir, "purchases"))
    )


def integrity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise duplicate records, booking IDs and date coverage of the raw purchases in one row."""
    return profiling.integrity_summary(read_table(spark, data_dir, "purchases"))


def repeated_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find booking IDs that occur more than once, as exact duplicates or conflicting versions."""
    return profiling.repeated_bookings(read_table(spark, data_dir, "purchases"))
