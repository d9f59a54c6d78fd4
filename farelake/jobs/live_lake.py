"""Silver purchases and customer aggregates, updated incrementally from deliveries and revisions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from farelake.functions.dates import month_start
from farelake.functions.money import money_total
from farelake.operators import customers, holidays
from farelake.operators.cleaning import CLEAN_COLUMNS, PASSED, with_validation_outcome
from farelake.operators.lookups import Lookup
from farelake.operators.revisions import deduplicate_wide_rows
from farelake.sources.layers import Layer
from farelake.sources.schemas import BOOKING_ID_COLUMN, RECORD_COLUMNS
from farelake.sources.scratch import materialize
from farelake.sources.upserts import UpsertStore

# Record precedence, from lowest to highest. A booking's current record is the one with the highest precedence.
PURCHASE, DELIVERY, REVISION = range(3)
PRECEDENCE_COLUMNS = ("source", "revised_at", "row_id")

_TABLE_KEYS = {
    "bookings": ["booking_id"],
    "customers": ["customer"],
    "holiday_flags": ["purchase_date"],
    "quarantine": ["source", "row_id"],
}


class LiveLake:
    """Maintains the current record per booking, with customer totals and holiday flags published in the same commit.

    A record only replaces one of lower precedence, so updates are idempotent and batches may arrive out of order.
    Holiday flags are stored per date, so changing the years or lead window does not rewrite any purchases.
    """

    def __init__(self, layer: Layer, calendar: DataFrame):
        self.tables = UpsertStore(layer, _TABLE_KEYS)
        self.calendar = calendar

    def build(
        self,
        purchases_df: DataFrame,
        years: range | None = None,
        lead_days: int = holidays.LEAD_DAYS,
    ) -> None:
        """Run a full refresh from a purchase log. Holidays are limited to ``years``, by default those silver spans."""
        records_df = _with_precedence_columns(purchases_df, PURCHASE, "source_row")
        bookings_df = _get_latest_records(records_df)
        totals_df = materialize(_compute_customer_totals(bookings_df))
        flags_df = self._flags(totals_df, years, lead_days)
        self.tables.replace(
            bookings=bookings_df,
            customers=totals_df,
            holiday_flags=flags_df,
            quarantine=_get_orphan_records(records_df),
        )

    def update(
        self,
        feed_df: DataFrame,
        revisions_df: DataFrame,
        years: range | None = None,
        lead_days: int = holidays.LEAD_DAYS,
    ) -> None:
        """Upsert a batch. Only changed bookings and the totals of their previous and new customers are rewritten."""
        records_df = _with_precedence_columns(feed_df, DELIVERY, "delivery_id").union(
            _with_precedence_columns(revisions_df, REVISION, "revision_id")
        )
        batch_df = materialize(_get_latest_records(records_df))
        bookings_df = self.tables.read("bookings")
        matched_df = Lookup.of_stored(
            batch_df.select("booking_id"), ["booking_id"]
        ).keep_matching(bookings_df)
        previous_df = matched_df.select(
            "booking_id",
            struct(*PRECEDENCE_COLUMNS).alias("old"),
            col("customer").alias("old_customer"),
        )
        is_newer = isnull("old") | (struct(*PRECEDENCE_COLUMNS) > col("old"))
        changes_df = materialize(
            batch_df.join(previous_df, "booking_id", "left").filter(is_newer)
        )
        upserts_df = changes_df.select(*batch_df.columns)

        affected_ids_df = (
            changes_df.select(
                explode(array("customer", "old_customer")).alias("customer")
            )
            .dropna()
            .distinct()
        )
        affected_customers = Lookup.of(
            affected_ids_df.withColumn("is_touched", lit(True)), ["customer"]
        )
        replaced_bookings = Lookup.of(
            changes_df.filter(isnotnull("old")).select("booking_id"), ["booking_id"]
        )
        unchanged_df = replaced_bookings.drop_matching(
            affected_customers.narrow(bookings_df)
        )
        current_df = (
            affected_customers.attach(unchanged_df, "booking_id")
            .filter("is_touched")
            .drop("is_touched")
            .unionByName(upserts_df)
        )
        # Customers with no valid bookings left get null totals, which act as tombstones for their stored rows.
        totals_df = materialize(
            affected_customers.table.select("customer").join(
                _compute_customer_totals(current_df), "customer", "left"
            )
        )

        all_totals_df = affected_customers.drop_matching(
            self.tables.read("customers")
        ).unionByName(totals_df)
        existing_dates_df = self.tables.read("holiday_flags").select("purchase_date")
        flags_df = (
            self._flags(all_totals_df, years, lead_days)
            .join(existing_dates_df, "purchase_date", "full")
            .fillna(0)
        )
        self.tables.upsert(
            bookings=upserts_df,
            customers=totals_df,
            holiday_flags=flags_df,
            quarantine=_get_orphan_records(records_df),
        )

    def silver(self) -> DataFrame:
        """Return the current records that passed validation, with ``is_holiday`` and ``near_holiday`` flags."""
        valid_df = (
            self.tables.read("bookings")
            .filter(col("outcome") == PASSED)
            .select(*CLEAN_COLUMNS)
        )
        flagged_df = valid_df.join(
            broadcast(self.tables.read("holiday_flags")), "purchase_date", "left"
        )
        return flagged_df.fillna(0, ["is_holiday", "near_holiday"])

    def customers(self) -> DataFrame:
        """Return recency, frequency and monetary (RFM) features for every customer in silver."""
        totals_df = self.tables.read("customers").dropna(subset="row_count")
        features_df = customers.with_value_features(
            totals_df, totals_df.agg(F.max("last_date")).first()[0]
        )
        return features_df.select("customer", *customers.RFM_COLUMNS)

    def quarantine(self) -> DataFrame:
        """Return the records quarantined for having a null booking id."""
        return self.tables.read("quarantine")

    def monthly_summary(self) -> DataFrame:
        """Return monthly sales and holiday sales, with the size and lifetime GMV of each new-customer cohort."""
        sales = self.silver().groupBy(month_start("purchase_date").alias("month_start"))
        sales = sales.agg(
            count("*").alias("row_count"),
            F.sum("near_holiday").alias("near_holiday_rows"),
            money_total("gmv").alias("gmv_total"),
            money_total(when(col("is_holiday") == 1, col("gmv"))).alias("holiday_gmv"),
        )
        cohorts = self.customers().groupBy(
            month_start("first_date").alias("month_start")
        )
        cohorts = cohorts.agg(
            count("*").alias("new_customers"),
            money_total("gmv_total").alias("new_customer_gmv"),
        )
        return sales.join(cohorts, "month_start", "left").fillna(0)

    def _flags(
        self, totals_df: DataFrame, years: range | None, lead_days: int
    ) -> DataFrame:
        if years is None:
            years = holidays.years_between(
                *totals_df.agg(F.min("first_date"), F.max("last_date")).first()
            )
        calendar = holidays.filter_by_years(self.calendar, years)
        dates_df = (
            holidays.explode_holiday_lead_dates(calendar, lead_days)
            .select("purchase_date")
            .distinct()
        )
        return holidays.with_holiday_flags(dates_df, calendar, lead_days)


def _with_precedence_columns(df: DataFrame, source: int, row_id_col: str) -> DataFrame:
    revised_at = (
        col("revised_at") if source == REVISION else lit(None).cast("timestamp_ntz")
    )
    return df.select(lit(source), revised_at, row_id_col, *RECORD_COLUMNS).toDF(
        *PRECEDENCE_COLUMNS, *RECORD_COLUMNS
    )


def _get_latest_records(records_df: DataFrame) -> DataFrame:
    return deduplicate_wide_rows(
        with_validation_outcome(records_df, keep=PRECEDENCE_COLUMNS),
        "booking_id",
        PRECEDENCE_COLUMNS,
    )


def _get_orphan_records(records_df: DataFrame) -> DataFrame:
    return records_df.filter(isnull(BOOKING_ID_COLUMN)).distinct()


def _compute_customer_totals(bookings_df: DataFrame) -> DataFrame:
    valid_df = bookings_df.filter(col("outcome") == PASSED)
    return customers.compute_customer_value(valid_df, None).select(
        "customer", *customers.value_aggregates()
    )
