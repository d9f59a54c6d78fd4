"""Deduplicate bookings and apply later revisions to get each booking's current record."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    max_by,
    posexplode,
    struct,
    when,
    xxhash64,
)

from farelake.functions.dates import month_start
from farelake.functions.money import to_cents
from farelake.functions.numeric import total
from farelake.operators.cleaning import PASSED, with_validation_outcome
from farelake.operators.lookups import unique_column_name
from farelake.operators.membership import build_bloom_filter_condition
from farelake.sources.scratch import materialize

# A booking's latest revision takes precedence; ties are broken by the highest revision id.
REVISION_ORDER = ("revised_at", "revision_id")


def latest_per_key(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Return the last row by ``order`` for each non-null key. Each task shuffles only its latest row per key."""
    value_columns = [name for name in df.columns if name != key]
    latest_row = max_by(struct(*value_columns), struct(*order)).alias("latest")
    return df.dropna(subset=key).groupBy(key).agg(latest_row).select(key, "latest.*")


def deduplicate_wide_rows(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Deduplicate wide, materialized rows like ``latest_per_key``, shuffling only a hash for unique keys."""
    hash_col = unique_column_name(df, "key_hash")
    hashed_df = df.dropna(subset=key).withColumn(hash_col, xxhash64(key))
    duplicate_hashes_df = materialize(
        hashed_df.groupBy(hash_col).count().filter(col("count") > 1)
    )
    maybe_duplicate = build_bloom_filter_condition(
        hashed_df, duplicate_hashes_df, [hash_col]
    )
    deduplicated_df = materialize(
        latest_per_key(hashed_df.filter(maybe_duplicate).drop(hash_col), key, order)
    )
    return deduplicated_df.unionByName(
        hashed_df.filter(~maybe_duplicate).drop(hash_col)
    )


def restated_monthly_sales(records_df: DataFrame, revisions_df: DataFrame) -> DataFrame:
    """Compute monthly valid purchase counts and revenue before and after revisions, deduplicated by booking."""
    original_df = _get_latest_sale_per_booking(records_df, ["source_row"], "before")
    revised_df = _get_latest_sale_per_booking(revisions_df, REVISION_ORDER, "revised")
    sales_df = (
        original_df.join(revised_df, "booking_id", "full")
        .select(
            posexplode(array("before", coalesce("revised", "before"))).alias(
                "is_after", "sale"
            )
        )
        .select("is_after", "sale.*")
        .dropna(subset="month_start")
    )

    def amount_cents(is_after: int) -> Column:
        return when(col("is_after") == is_after, col("cents"))

    return sales_df.groupBy("month_start").agg(
        count(amount_cents(0)).alias("purchases_before"),
        count(amount_cents(1)).alias("purchases_after"),
        (total(amount_cents(0)) / 100).alias("gmv_before"),
        (total(amount_cents(1)) / 100).alias("gmv_after"),
        ((total(amount_cents(1)) - total(amount_cents(0))) / 100).alias("gmv_change"),
    )


def _get_latest_sale_per_booking(
    records_df: DataFrame, order: Sequence[str], output_col: str
) -> DataFrame:
    """Return each booking's latest record, projected before the shuffle to its amount and month (null if invalid)."""
    month = when(col("outcome") == PASSED, month_start("purchase_date"))
    sale = struct(month.alias("month_start"), to_cents("gmv").alias("cents")).alias(
        output_col
    )
    sales_df = with_validation_outcome(records_df, keep=order).select(
        "booking_id", *order, sale
    )
    return latest_per_key(sales_df, "booking_id", order).select(
        "booking_id", output_col
    )
