"""Date and time parsing, and calendar features for purchases."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    datediff,
    get,
    last_day,
    lit,
    substring_index,
    trunc,
    try_divide,
    when,
)

from farelake.functions.numeric import bin_label, to_indicator

# Start and end dates of the COVID-19 emergency, and labels for the periods before, during and after it.
PANDEMIC_START = date(2020, 3, 11)
PANDEMIC_END = date(2023, 5, 5)
REGIMES = ("pre-covid", "durante-covid", "pos-covid")

# Time-of-day labels mapped to their last hour (inclusive), and weekday names starting from Monday.
DAY_PERIODS = {"Madrugada": 5, "Manhã": 11, "Tarde": 17, "Noite": 23}
WEEKDAY_NAMES = ("Seg", "Ter", "Qua", "Qui", "Sex", "Sáb", "Dom")

# Peak travel months and school vacation months.
HIGH_SEASON_MONTHS = (1, 7, 12)
VACATION_MONTHS = (1, 7, 11, 12)

# Sentinel purchase interval for customers with only one purchase.
NO_GAP_DAYS = 9999.0

_ISO_DATE = r"\A(?!0000)\d{4}-\d\d-\d\d\z"
_CLOCK_TIME = r"\A(?:[01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d\z"


def parse_date(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date; null if invalid."""
    return when(text.rlike(_ISO_DATE), text.try_cast("date"))


def parse_hour(text: Column) -> Column:
    """Extract the hour from an ``H:m:s`` time with one or two digits per field; null if invalid."""
    return when(text.rlike(_CLOCK_TIME), substring_index(text, ":", 1).try_cast("int"))


def day_period(hour: Column) -> Column:
    """Map an hour to its time-of-day label."""
    return bin_label(hour, above=-1, upper_edges=DAY_PERIODS)


def is_weekend(day: Column) -> Column:
    """Return 1 for Saturday and Sunday, otherwise 0."""
    return to_indicator(F.weekday(day) >= 5)


def weekday_name(weekday: Column) -> Column:
    """Map a weekday index (Monday = 0) to its abbreviated name."""
    return get(lit(list(WEEKDAY_NAMES)), weekday.cast("int"))


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def regime(
    day: Column, start: date = PANDEMIC_START, end: date = PANDEMIC_END
) -> Column:
    """Label a date as before, during (bounds inclusive) or after the pandemic."""
    before, during, after = REGIMES
    return when(day < start, before).when(day <= end, during).when(day > end, after)


def month_in_pandemic(
    first_day: Column, start: date = PANDEMIC_START, end: date = PANDEMIC_END
) -> Column:
    """Return true if the month starting on ``first_day`` overlaps the pandemic."""
    return (last_day(first_day) >= start) & (first_day <= end)


def mean_gap_days(
    first_date: Column | str, last_date: Column | str, row_count: Column
) -> Column:
    """Return the mean days between consecutive purchases. Intervals sum to last minus first, so no sort is needed."""
    return coalesce(
        try_divide(datediff(last_date, first_date), row_count - 1), lit(NO_GAP_DAYS)
    )
