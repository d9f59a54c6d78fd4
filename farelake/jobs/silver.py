"""Silver layer: labelled, cleaned and enriched purchases, split by time."""

from collections.abc import Mapping
from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, floor, pmod, xxhash64

from farelake.concurrency import compute_num_partitions, run_concurrently
from farelake.operators import cleaning, encoding, holidays, profiling
from farelake.operators.enrichment import CALENDAR_FEATURES, TRIP_FEATURES, enrich
from farelake.operators.history import PurchaseHistory
from farelake.operators.splitting import SPLITS, TemporalSplit
from farelake.sources.layers import LayerVersion
from farelake.sources.schemas import BOOKING_ID_COLUMN, SCHEMAS, require_schema
from farelake.sources.tables import create_literal_df

MIN_ROWS_PER_FILE = 20_000
MAX_ROWS_PER_FILE = 4_000_000

SILVER_COLUMNS = (
    "source_row",
    *cleaning.CLEAN_COLUMNS,
    "time_purchase",
    *CALENDAR_FEATURES,
    *TRIP_FEATURES,
    "split",
)


def build_silver(
    bronze: DataFrame,
    calendar: DataFrame,
    out: LayerVersion,
    test_size: int | None = None,
    val_size: int | None = None,
    lead_days: int = holidays.LEAD_DAYS,
) -> None:
    """Write ``purchases`` by split, along with ``dictionaries``, ``customer_codes``, ``rejected`` and reports."""
    require_schema(bronze, SCHEMAS["purchases"])
    run_concurrently(
        out.spark,
        lambda: write_labelled_purchases(
            PurchaseHistory(bronze, calendar, test_size, val_size, lead_days), out
        ),
        lambda: out.report(
            "bookings", profiling.summarise_key_uniqueness(bronze, BOOKING_ID_COLUMN)
        ),
        lambda: out.report("cleaning", write_rejected(bronze, out)),
    )


def write_labelled_purchases(history: PurchaseHistory, out: LayerVersion) -> None:
    """Write the encoding tables and the valid purchases, with hashes replaced by labels.

    Codes are assigned before cleaning, so they stay stable if the cleaning rules change.
    """
    bronze = history.records
    trip_encoder, customer_encoder, split = run_concurrently(
        out.spark,
        lambda: encoding.DictionaryEncoder(write_dictionaries(bronze, out)),
        lambda: encoding.CustomerEncoder(
            out.write("customer_codes", encoding.build_customer_codes(bronze))
        ),
        lambda: history.split,
    )
    valid_df = cleaning.filter_valid_records(
        bronze, keep=("source_row", "fk_contact", "time_purchase")
    )
    labelled = customer_encoder.label(
        trip_encoder.label(valid_df, "source_row"), "source_row", like=bronze
    )
    write_splits(labelled, history.calendar, split, out, history.lead_days)


def write_dictionaries(bronze: DataFrame, out: LayerVersion) -> DataFrame:
    """Fit the city and carrier dictionaries, write them as UTF-8 JSON and return the written table."""
    return out.write(
        "dictionaries",
        encoding.fit_dictionaries(cleaning.conform_schema(bronze)),
        file_format="json",
    )


def write_extended_dictionaries(
    dictionaries: DataFrame, feed: DataFrame, out: LayerVersion
) -> DataFrame:
    """Add a feed's new cities and carriers to the dictionaries, write them and return the written table."""
    conformed = cleaning.conform_schema(feed, keep=["delivery_id"])
    return out.write(
        "dictionaries",
        encoding.extend_dictionaries(dictionaries, conformed, "delivery_id"),
        file_format="json",
    )


def write_rejected(bronze: DataFrame, out: LayerVersion) -> DataFrame:
    """Write the rejected records with the first rule each one failed, and return the count per rule."""
    return cleaning.build_cleaning_audit(
        out.write("rejected", cleaning.filter_rejected_records(bronze)), bronze.count()
    )


def write_splits(
    df: DataFrame,
    calendar: DataFrame,
    split: TemporalSplit,
    out: LayerVersion,
    lead_days: int = holidays.LEAD_DAYS,
    in_date_order: bool = True,
) -> None:
    """Enrich cleaned purchases and write them partitioned by split.

    With ``in_date_order``, the shuffle runs before enrichment, while the rows are still narrow. Consumers that read
    whole splits need no ordering: without it, the same rows are written without repartitioning.
    """
    partitioned = (
        _repartition_by_date_range(df, split.day_counts) if in_date_order else df
    )
    enriched = enrich(
        partitioned, holidays.filter_by_years(calendar, split.years), lead_days
    )
    labelled = enriched.withColumn("split", split.label()).select(*SILVER_COLUMNS)
    if in_date_order:
        out.write(
            "purchases",
            labelled.sortWithinPartitions("split", "purchase_date"),
            partition_by=["split"],
        )
    else:
        out.write_parts("purchases", labelled, "split", SPLITS)
    out.report(
        "splits",
        {**split.sizes, "first_date": split.first_date, "last_date": split.last_date},
    )


def _repartition_by_date_range(
    df: DataFrame, day_counts: Mapping[date, int]
) -> DataFrame:
    """Range-partition rows by purchase date into evenly sized partitions.

    Using the known daily row counts avoids the sampling pass of ``repartitionByRange``, which would
    run all upstream joins a second time. A day too large for one partition is spread over several.
    """
    spark = df.sparkSession
    row_count = max(sum(day_counts.values()), 1)
    num_partitions = compute_num_partitions(
        spark, row_count, MIN_ROWS_PER_FILE, MAX_ROWS_PER_FILE
    )
    day_offsets = zip(
        day_counts,
        day_counts.values(),
        accumulate(day_counts.values(), initial=0),
        strict=False,
    )
    offsets_df = create_literal_df(
        spark, day_offsets, "purchase_date date, _day_rows bigint, _rows_before bigint"
    )
    row_position = col("_rows_before") + pmod(xxhash64("source_row"), col("_day_rows"))
    partition_id = floor(row_position / row_count * num_partitions).cast("int")
    return (
        df.join(broadcast(offsets_df), "purchase_date")
        .repartitionById(num_partitions, partition_id)
        .select(*df.columns)
    )


def read_split(silver: LayerVersion, split: str) -> DataFrame:
    """Read one split of the silver purchases. Partition pruning skips the files of the other splits."""
    return silver.read("purchases").filter(col("split") == split)
