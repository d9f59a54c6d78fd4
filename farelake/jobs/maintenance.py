"""Tables maintained incrementally by merging batches instead of running a full refresh."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, when

from farelake.operators import customers
from farelake.operators.cleaning import filter_valid_records
from farelake.operators.lookups import Lookup
from farelake.operators.revisions import (
    REVISION_ORDER,
    latest_per_key,
    deduplicate_wide_rows,
)
from farelake.sources.layers import Layer
from farelake.sources.schemas import BOOKING_ID_COLUMN, RECORD_COLUMNS
from farelake.sources.scratch import materialize
from farelake.sources.upserts import UpsertStore

KEPT = "kept"
UPDATED = "updated"
INSERTED = "inserted"


class BookingTable:
    """Maintains the current record for each booking.

    Each row stores its source revision and is only replaced by a later one. Merges are therefore
    idempotent and independent of how revisions are batched or ordered.
    """

    def __init__(self, layer: Layer):
        self.tables = UpsertStore(
            layer, {"bookings": [BOOKING_ID_COLUMN], "quarantine": ["source", "row_id"]}
        )

    def load(self, purchases_df: DataFrame) -> None:
        """Run a full refresh from a purchase log, keeping the last row for each booking."""
        bookings_df = deduplicate_wide_rows(
            purchases_df, BOOKING_ID_COLUMN, ["source_row"]
        ).select(
            *RECORD_COLUMNS,
            lit(None).cast("timestamp_ntz").alias("revised_at"),
            lit(None).cast("bigint").alias("revision_id"),
            lit(KEPT).alias("status"),
        )
        self.tables.replace(
            bookings=bookings_df,
            quarantine=_select_orphan_records(purchases_df, "purchase", "source_row"),
        )

    def merge(self, revisions_df: DataFrame) -> None:
        """Upsert full records. Only the id, revision and status columns are read from the target table."""
        batch_df = materialize(
            latest_per_key(revisions_df, BOOKING_ID_COLUMN, REVISION_ORDER)
        )
        stored_versions_df = self.tables.read(
            "bookings",
            among=Lookup.of(batch_df.select(BOOKING_ID_COLUMN), [BOOKING_ID_COLUMN]),
        ).select(
            BOOKING_ID_COLUMN,
            struct(*REVISION_ORDER).alias("stored_mark"),
            col("status").alias("stored_status"),
        )
        in_initial_load = col("stored_status") != INSERTED
        upserts_df = (
            batch_df.join(stored_versions_df, BOOKING_ID_COLUMN, "left")
            .filter(
                isnull("stored_mark.revision_id")
                | (struct(*REVISION_ORDER) > col("stored_mark"))
            )
            .select(
                *RECORD_COLUMNS,
                *REVISION_ORDER,
                when(in_initial_load, UPDATED).otherwise(INSERTED).alias("status"),
            )
        )
        self.tables.upsert(
            bookings=upserts_df,
            quarantine=_select_orphan_records(revisions_df, "revision", "revision_id"),
        )

    def read(self) -> DataFrame:
        """Return the current records with their source ``revision_id`` and ``status``."""
        return self.tables.read("bookings").drop("revised_at")

    def quarantine(self) -> DataFrame:
        """Return the purchases and revisions quarantined for having a null booking id."""
        return self.tables.read("quarantine")


def _select_orphan_records(
    records_df: DataFrame, source: str, row_id_col: str
) -> DataFrame:
    orphans_df = records_df.filter(isnull(BOOKING_ID_COLUMN)).distinct()
    return orphans_df.select(
        lit(source).alias("source"), col(row_id_col).alias("row_id"), *RECORD_COLUMNS
    )


class CustomerTable:
    """Maintains customer value, destination count and loyalty over the initial load and all merged deliveries.

    Distinct counts and loyalty are not additive, so the partial aggregates per carrier and destination are
    stored too. Processed delivery ids are committed together with them, which makes replays idempotent.
    """

    def __init__(self, layer: Layer):
        table_keys = {
            "customers": ["customer"],
            "facets": customers.PARTIAL_AGG_KEY,
            "deliveries": ["delivery_id"],
        }
        self.tables = UpsertStore(layer, table_keys)
        delivered_rows_agg = customers.MergeableAggregate(
            F.sum, isnotnull("delivery_id").cast("int")
        )
        self.totals = {
            **customers.value_aggregates(),
            "delivered_rows": delivered_rows_agg,
        }

    def load(self, purchases_df: DataFrame) -> None:
        """Run a full refresh from a purchase log."""
        valid_df = filter_valid_records(purchases_df).withColumn(
            "delivery_id", lit(None).cast("bigint")
        )
        partials_df = materialize(
            customers.compute_partial_aggregates(valid_df, self.totals)
        )
        self.tables.replace(
            customers=customers.roll_up_to_customer(partials_df, self.totals),
            facets=partials_df,
            deliveries=valid_df.select("delivery_id").filter(lit(False)),
        )

    def merge(self, feed_df: DataFrame) -> None:
        """Merge valid deliveries that have not been processed yet. Only the affected customers are rewritten."""
        deliveries_df = filter_valid_records(feed_df, keep=["delivery_id"]).distinct()
        new_df = materialize(
            deliveries_df.join(
                self.tables.read("deliveries"), "delivery_id", "left_anti"
            )
        )
        stored_partials_df = self.tables.read(
            "facets",
            among=Lookup.of(new_df.select("customer").distinct(), ["customer"]),
        )
        partials_df = materialize(
            customers.merge_partial_aggregates(
                stored_partials_df,
                customers.compute_partial_aggregates(new_df, self.totals),
                self.totals,
            )
        )
        self.tables.upsert(
            customers=customers.roll_up_to_customer(partials_df, self.totals),
            facets=partials_df,
            deliveries=new_df.select("delivery_id"),
        )

    def read(self) -> DataFrame:
        """Return the customer table. Recency is computed on read because a new latest date changes it for every row."""
        totals_df = self.tables.read("customers")
        delivered_rows = col("delivered_rows")
        status = (
            when(delivered_rows == 0, KEPT)
            .when(delivered_rows < col("row_count"), UPDATED)
            .otherwise(INSERTED)
        )
        return customers.with_value_features(
            totals_df, totals_df.agg(F.max("last_date")).first()[0]
        ).select(
            "customer",
            "purchase_count",
            "gmv_total",
            "tickets_total",
            "first_date",
            "last_date",
            "recency_days",
            "destination_count",
            "loyalty",
            status.alias("status"),
        )
