"""The silver job and its individual steps: cleaning, encoding, enriching and splitting purchases."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.jobs import silver
from farelake.operators import cleaning, encoding, enrichment, holidays, split_report
from farelake.plans.inputs import load_history
from farelake.sources.layers import Layer
from farelake.sources.tables import read_table, table_path

logger = logging.getLogger(__name__)


def silver_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the silver job and return the stored purchases of all splits."""
    raw_df = spark.read.parquet(table_path(data_dir, "purchases"))
    with Layer.in_scratch(spark, "silver").publish() as output:
        silver.build_silver(
            raw_df, read_table(spark, data_dir, "holiday_calendar"), output
        )
    return output.read("purchases")


def clean_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the conformed purchases that pass all cleaning rules."""
    return cleaning.filter_valid_records(read_table(spark, data_dir, "purchases"))


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rejected purchases and count them by the first rule they fail."""
    with Layer.in_scratch(spark, "cleaning").publish() as output:
        return silver.write_rejected(read_table(spark, data_dir, "purchases"), output)


def _build_dictionary_layer(spark: SparkSession, data_dir: str) -> Layer:
    layer = Layer.in_scratch(spark, "dictionaries")
    with layer.publish() as output:
        silver.write_dictionaries(read_table(spark, data_dir, "purchases"), output)
    return layer


def code_dictionaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign city and carrier codes in first-seen order, save them as JSON and read them back."""
    return _build_dictionary_layer(spark, data_dir).current().read("dictionaries")


def extend_dictionaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add new cities and carriers from the feed to the saved dictionaries and return the result."""
    layer = _build_dictionary_layer(spark, data_dir)
    dictionaries_df = layer.current().read("dictionaries")
    feed_df = read_table(spark, data_dir, "purchase_feed")
    with layer.publish() as output:
        return silver.write_extended_dictionaries(dictionaries_df, feed_df, output)


def encode_new_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each delivery's cities and carriers with the saved dictionaries and count the unknown values."""
    encoder = encoding.DictionaryEncoder(code_dictionaries(spark, data_dir))
    feed_df = cleaning.conform_schema(
        read_table(spark, data_dir, "purchase_feed"), keep=["delivery_id"]
    )
    encoded_df = encoder.label(
        feed_df.select("delivery_id", *cleaning.TRIP_COLUMNS), "delivery_id"
    )
    return encoded_df.distinct().withColumn("unknown_count", encoder.unknown_count())


def customer_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each customer hash to a short sequential code."""
    return encoding.build_customer_codes(read_table(spark, data_dir, "purchases"))


def temporal_split(
    spark: SparkSession,
    data_dir: str,
    test_size: int | None = None,
    val_size: int | None = None,
) -> DataFrame:
    """Assign each valid purchase to a split. Sizes are row counts, defaulting to 20% for test and 10% for val."""
    history = load_history(spark, data_dir, test_size, val_size)
    logger.info("Rows per split: %s", history.split.sizes)
    return history.rows.select(
        "source_row", "purchase_date", history.split.label().alias("split")
    )


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive date parts, weekend and holiday flags, pandemic regime and time of day for each valid purchase."""
    history = load_history(spark, data_dir)
    years = holidays.years_between(
        *history.rows.agg(F.min("purchase_date"), F.max("purchase_date")).first()
    )
    enriched_df = enrichment.with_calendar_features(
        history.rows, holidays.filter_by_years(history.calendar, years)
    )
    return enriched_df.select("source_row", *enrichment.CALENDAR_FEATURES)


def trip_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive routes, carrier pair, round-trip flags and ticket band for each valid purchase."""
    enriched_df = enrichment.with_trip_features(clean_purchases(spark, data_dir))
    return enriched_df.select("source_row", *enrichment.TRIP_FEATURES)


def route_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attach the route's frequency in the train split to each valid purchase, across all splits."""
    history = load_history(spark, data_dir)
    purchases_df = history.rows.withColumn("split", history.split.label())
    return history.popularity.attach(purchases_df).select(
        "source_row", "split", "popularity"
    )


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the train, val and test splits, including customers and routes unseen in training."""
    history = load_history(spark, data_dir)
    purchases_df = history.rows.withColumn("split", history.split.label())
    return split_report.summarise_splits(
        holidays.with_holiday_flags(purchases_df, history.holidays)
    )
