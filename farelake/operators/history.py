"""Purchase history and the datasets derived from it on demand, without persisting intermediate layers."""

from datetime import date, timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from farelake.operators import customers, holidays
from farelake.operators.cleaning import filter_valid_records
from farelake.operators.enrichment import RoutePopularity, enrich, count_routes
from farelake.operators.repurchase import HORIZON_DAYS, get_buyers_in_window
from farelake.operators.splitting import (
    SPLITS,
    TRAIN,
    TemporalSplit,
    fit_temporal_split,
)
from farelake.sources.schemas import RAW_DATE_COLUMN


class PurchaseHistory:
    """Provides clean purchases, their temporal splits and customer features, with hashes left unencoded.

    The split and the route popularity are fitted lazily, once, and without data leakage. Methods that
    take ``through`` read that split and the earlier ones, never later rows.
    """

    def __init__(
        self,
        records_df: DataFrame,
        calendar: DataFrame,
        test_size: int | None = None,
        val_size: int | None = None,
        lead_days: int = holidays.LEAD_DAYS,
    ):
        self.records = records_df
        self.calendar = calendar
        self.lead_days = lead_days
        self._sizes = test_size, val_size

    @cached_property
    def rows(self) -> DataFrame:
        """All clean rows."""
        return self._clean_where(lit(True))

    @cached_property
    def split(self) -> TemporalSplit:
        """The end boundaries of the train and validation splits."""
        return fit_temporal_split(self.rows, *self._sizes, rows_on=self._rows_on)

    @cached_property
    def train(self) -> DataFrame:
        """The clean rows of the train split."""
        return self.rows_through(TRAIN)

    @cached_property
    def popularity(self) -> RoutePopularity:
        """The route counts of the train split."""
        return RoutePopularity(count_routes(self.train))

    @property
    def holidays(self) -> DataFrame:
        """The holidays in the range of years spanned by the clean rows."""
        return holidays.filter_by_years(self.calendar, self.split.years)

    def cutoff(self, through: str = TRAIN) -> date | None:
        """Return the latest purchase date up to the end of a split."""
        return self.split.cutoff(through)

    def rows_through(self, split: str) -> DataFrame:
        """Return the clean rows of a split and all earlier splits."""
        end_date = self.cutoff(split) or date.min
        return self._clean_where(col(RAW_DATE_COLUMN) <= end_date.isoformat()).filter(
            self.split.through(split)
        )

    def rows_after(self, split: str, within_days: int | None = None) -> DataFrame:
        """Return the clean rows of the next split, optionally limited to ``within_days`` after the cutoff."""
        next_split = SPLITS[SPLITS.index(split) + 1]
        start_date, end_date = (
            self.cutoff(name) or date.min for name in (split, next_split)
        )
        if within_days is not None and within_days < (end_date - start_date).days:
            end_date = start_date + timedelta(days=within_days)
        df = self._clean_where(
            col(RAW_DATE_COLUMN).between(start_date.isoformat(), end_date.isoformat())
        )
        return df.filter(self.split.through(next_split) & ~self.split.through(split))

    def buyers_after(self, split: str, horizon_days: int = HORIZON_DAYS) -> DataFrame:
        """Return the customers who buy in the next split within ``horizon_days`` of this split's cutoff."""
        return get_buyers_in_window(
            self.rows_after(split, horizon_days), self.cutoff(split), horizon_days
        )

    def enriched(self, through: str = TRAIN) -> DataFrame:
        """Return the clean rows with calendar features, trip features and route popularity."""
        return self.popularity.attach(
            enrich(self.rows_through(through), self.holidays, self.lead_days)
        )

    def customer_features(self, through: str = TRAIN) -> DataFrame:
        """Compute all customer features as of the end of a split."""
        return customers.customer_features(self.enriched(through), self.cutoff(through))

    def _rows_on(self, days: list[date]) -> DataFrame:
        return self._clean_where(
            col(RAW_DATE_COLUMN).isin([day.isoformat() for day in days])
        )

    def _clean_where(self, condition: Column) -> DataFrame:
        """Filter, then clean. Valid date strings sort chronologically, so filters on them can skip Parquet row groups."""
        return filter_valid_records(
            self.records.filter(condition), keep=("source_row", "time_purchase")
        )
