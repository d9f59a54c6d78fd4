"""Holiday calendars and their joins to purchases.

A calendar has the columns ``holiday_date`` and ``holiday_name`` and one row per date. Everything
broadcast here is keyed by date, so its size is bounded by the calendar length, not by sales volume.
"""

from datetime import date
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_list,
    date_add,
    date_sub,
    datediff,
    explode,
    floor,
    get,
    isnotnull,
    lit,
    make_date,
    next_day,
    sequence,
    struct,
    when,
)

from farelake.functions.numeric import to_indicator

# A purchase up to this many days before a holiday counts as a holiday purchase.
LEAD_DAYS = 5

# The years covered by the built-in holiday reports, and the sentinel day count used when no holiday follows.
HISTORY_YEARS = range(2013, 2025)
NO_HOLIDAY_DAYS = 999

# Years to search for the next holiday: a range, None for all years, or "history" (the default). With "history",
# dates in ``HISTORY_YEARS`` search only those years, matching the reports, and other dates search all years.
YearSelection = range | Literal["history"] | None

# Brazil's national holidays: fixed ones as (month, day, first year), movable ones as day offsets from Easter.
FIXED_HOLIDAYS = {
    "Confraternização Universal": (1, 1, 1),
    "Tiradentes": (4, 21, 1),
    "Dia do Trabalhador": (5, 1, 1),
    "Independência do Brasil": (9, 7, 1),
    "Nossa Senhora Aparecida": (10, 12, 1980),
    "Finados": (11, 2, 1),
    "Proclamação da República": (11, 15, 1),
    "Dia Nacional de Zumbi e da Consciência Negra": (11, 20, 2024),
    "Natal": (12, 25, 1),
}
MOVING_HOLIDAYS = {"Sexta-feira Santa": -2}
OPTIONAL_HOLIDAYS = {"Segunda de Carnaval": -48, "Carnaval": -47, "Corpus Christi": 60}


def easter_sunday(year: Column) -> Column:
    """Compute the date of Gregorian Easter, the first Sunday after the Paschal full moon."""
    century = floor(year / 100)
    metonic_year = year % 19
    moon_offset = (
        19 * metonic_year
        + 15
        + century
        - floor(century / 4)
        - floor((8 * century + 13) / 25)
    ) % 30
    correction = to_indicator(
        (moon_offset == 29) | ((moon_offset == 28) & (metonic_year > 10))
    )
    full_moon = date_add(
        make_date(year, lit(3), lit(21)), (moon_offset - correction).cast("int")
    )
    return next_day(full_moon, "Sunday")


def build_statutory_calendar(
    spark: SparkSession, years: range, optional: bool = False
) -> DataFrame:
    """Brazil's national holidays by rule, with Carnival and Corpus Christi if ``optional``.

    Two holidays on one date share a row, their names joined by a semicolon.
    """
    year = col("id").cast("int")
    holiday_dates = {
        name: when(year >= first_year, make_date(year, lit(month), lit(day)))
        for name, (month, day, first_year) in FIXED_HOLIDAYS.items()
    }
    easter_offsets = (
        MOVING_HOLIDAYS | OPTIONAL_HOLIDAYS if optional else MOVING_HOLIDAYS
    )
    holiday_dates |= {
        name: date_add(easter_sunday(year), offset)
        for name, offset in easter_offsets.items()
    }
    return (
        spark.range(years.start, years.stop, numPartitions=1)
        .select(*[day.alias(name) for name, day in holiday_dates.items()])
        .unpivot([], list(holiday_dates), "holiday_name", "holiday_date")
        .dropna()
        .groupBy("holiday_date")
        .agg(
            array_join(array_sort(collect_list("holiday_name")), "; ").alias(
                "holiday_name"
            )
        )
    )


def years_between(start_date: date | None, end_date: date | None) -> range:
    """Return the inclusive range of years between two dates, or an empty range if there are no dates."""
    return range(start_date.year, end_date.year + 1) if start_date else range(0)


def filter_by_years(calendar: DataFrame, years: range | None) -> DataFrame:
    """Filter the calendar to a range of consecutive years, or return it unfiltered if ``years`` is None."""
    if years is None:
        return calendar
    return calendar.filter(F.year("holiday_date").between(years.start, years.stop - 1))


def explode_holiday_lead_dates(
    calendar: DataFrame, lead_days: int = LEAD_DAYS
) -> DataFrame:
    """Explode each holiday into one row per ``purchase_date``, from ``lead_days`` before it to the holiday itself.

    This turns the range join between purchases and upcoming holidays into an equi-join.
    """
    days_before = explode(sequence(lit(0), lit(lead_days)))
    return calendar.withColumn("days_before", days_before).withColumn(
        "purchase_date", date_sub("holiday_date", "days_before")
    )


def with_holiday_flags(
    df: DataFrame, calendar: DataFrame, lead_days: int = LEAD_DAYS
) -> DataFrame:
    """Add ``is_holiday``, and ``near_holiday`` for purchases on a holiday or up to ``lead_days`` before one."""
    nearest_df = (
        explode_holiday_lead_dates(calendar, lead_days)
        .groupBy("purchase_date")
        .agg(F.min("days_before").alias("_ahead"))
    )
    return df.join(broadcast(nearest_df), "purchase_date", "left").select(
        *df.columns,
        to_indicator(col("_ahead") == 0).alias("is_holiday"),
        to_indicator(isnotnull("_ahead")).alias("near_holiday"),
    )


def with_next_holiday(
    df: DataFrame, calendar: DataFrame, day: str, years: YearSelection = "history"
) -> DataFrame:
    """Add the first holiday strictly after the ``day`` column, and the number of days to it as ``days_until``.

    The holidays in ``years`` are sent to every task as one sorted array, which avoids shuffling ``df``.
    """
    holidays_df = filter_by_years(calendar, None if years == "history" else years).agg(
        array_sort(collect_list(struct("holiday_date", "holiday_name")))
    )
    next_holiday = get(
        F.filter("_holidays", lambda holiday: holiday.holiday_date > col(day)), 0
    )
    if years == "history":
        is_outside_history = ~F.year(day).between(HISTORY_YEARS[0], HISTORY_YEARS[-1])
        next_holiday = when(
            is_outside_history
            | (F.year(next_holiday.holiday_date) <= HISTORY_YEARS[-1]),
            next_holiday,
        )
    return (
        df.withColumn("_holidays", holidays_df.scalar())
        .withColumn("_next", next_holiday)
        .select(*df.columns, "_next.*")
        .withColumn(
            "days_until", coalesce(datediff("holiday_date", day), lit(NO_HOLIDAY_DAYS))
        )
    )


def days_to_next_holiday(
    calendar: DataFrame, day: date | None, years: YearSelection = "history"
) -> int:
    """Return the number of days from ``day`` to the first holiday strictly after it."""
    if years == "history":
        years = HISTORY_YEARS if day and day.year in HISTORY_YEARS else None
    upcoming_df = filter_by_years(calendar, years).filter(
        col("holiday_date") > lit(day)
    )
    next_holiday = upcoming_df.orderBy("holiday_date").first()
    return (next_holiday.holiday_date - day).days if next_holiday else NO_HOLIDAY_DAYS
