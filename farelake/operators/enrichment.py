"""Row-level features for clean purchases. None of these transformations adds or drops rows."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count,
    dayofmonth,
    explode,
    isnotnull,
    lit,
    month,
    weekday,
    year,
)

from farelake.functions import dates, trips
from farelake.operators.holidays import LEAD_DAYS, with_holiday_flags
from farelake.operators.lookups import SALT_BUCKETS, Lookup

CALENDAR_FEATURES = (
    "purchase_year",
    "purchase_month",
    "purchase_day",
    "weekday",
    "is_weekend",
    "is_holiday",
    "near_holiday",
    "regime",
    "purchase_hour",
    "day_period",
)
TRIP_FEATURES = (
    "route",
    "return_route",
    "same_carrier",
    "mirror_route",
    "carrier_pair",
    "ticket_band",
)
ROUTE_KEY = ("origin", "destination")


def with_calendar_features(
    df: DataFrame, calendar: DataFrame, lead_days: int = LEAD_DAYS
) -> DataFrame:
    """Add the ``CALENDAR_FEATURES``, derived from ``purchase_date`` and ``time_purchase``."""
    purchase_date = col("purchase_date")
    date_features = {
        "purchase_year": year(purchase_date).cast("smallint"),
        "purchase_month": month(purchase_date).cast("tinyint"),
        "purchase_day": dayofmonth(purchase_date).cast("tinyint"),
        "weekday": weekday(purchase_date).cast("tinyint"),
        "is_weekend": dates.is_weekend(purchase_date),
        "regime": dates.regime(purchase_date),
        "purchase_hour": dates.parse_hour(col("time_purchase")),
    }
    flagged_df = with_holiday_flags(df, calendar, lead_days)
    return flagged_df.withColumns(date_features).withColumn(
        "day_period", dates.day_period(col("purchase_hour"))
    )


def with_trip_features(df: DataFrame) -> DataFrame:
    """Add the ``TRIP_FEATURES``. The city and carrier columns may hold either hashes or labels."""
    outbound = col("origin"), col("destination")
    inbound = col("return_origin"), col("return_destination")
    carriers = col("carrier"), col("return_carrier")
    return df.withColumns(
        {
            "route": trips.route(*outbound),
            "return_route": trips.return_route(*inbound),
            "same_carrier": trips.is_same_carrier(*carriers),
            "mirror_route": trips.mirror_route(*outbound, *inbound),
            "carrier_pair": trips.carrier_pair(*carriers),
            "ticket_band": trips.ticket_band(col("tickets")),
        }
    )


def enrich(df: DataFrame, calendar: DataFrame, lead_days: int = LEAD_DAYS) -> DataFrame:
    """Add both the calendar and the trip features."""
    return with_trip_features(with_calendar_features(df, calendar, lead_days))


def count_routes(train_df: DataFrame) -> DataFrame:
    """Count the rows per directed route as ``popularity``. Pass only the train split to avoid data leakage."""
    return train_df.groupBy(*ROUTE_KEY).agg(count("*").alias("popularity"))


class RoutePopularity:
    """Route counts fitted on the train split, which can be joined to rows of any period without data leakage."""

    def __init__(self, counts: DataFrame):
        self.lookup = Lookup.of(counts, ROUTE_KEY)

    @property
    def counts(self) -> DataFrame:
        """The fitted route counts, exposed so they can be saved."""
        return self.lookup.table

    def attach(self, df: DataFrame, row_id: str = "source_row") -> DataFrame:
        """Add ``popularity``, defaulting to 0 for routes not seen in training.

        If there are too many routes to broadcast, the most popular are broadcast and only the other rows are shuffled.
        """
        needs_shuffle = not self.lookup.fits_broadcast
        if needs_shuffle and df.isStreaming:
            joined_df = self.lookup.attach(df, row_id, like=self._hot_routes())
        elif needs_shuffle and (popular_lookup := self._most_popular):
            popular_df = popular_lookup.attach(df, row_id).filter(
                isnotnull("popularity")
            )
            joined_df = popular_df.unionByName(
                self.lookup.attach(popular_lookup.drop_matching(df), row_id)
            )
        else:
            joined_df = self.lookup.attach(df, row_id)
        return joined_df.select(
            *df.columns, coalesce("popularity", lit(0)).alias("popularity")
        )

    @cached_property
    def _most_popular(self) -> Lookup | None:
        """The routes above the lowest power-of-two popularity threshold that fits a broadcast, or None if empty."""
        subset, threshold = self.lookup, 1
        while subset.max_bytes and not subset.fits_broadcast:
            subset = Lookup.of_stored(
                self.counts.filter(col("popularity") > threshold), ROUTE_KEY
            )
            threshold = 2 * threshold
        return subset if subset.max_bytes else None

    def _hot_routes(self) -> DataFrame:
        """Return the popular routes repeated in proportion to their sales, to approximate a stream's key skew."""
        total_count = self.counts.agg(F.sum("popularity")).first()[0] or 1
        num_repeats = (col("popularity") / total_count * 2 * SALT_BUCKETS).cast("int")
        return self.counts.select(
            *ROUTE_KEY, explode(array_repeat("popularity", num_repeats))
        )
