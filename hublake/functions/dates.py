"""Ship date parsing and calendar attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted ship date layouts: 'yyyy-MM-dd' with an optional ' HH:mm:ss'.
SHIP_DATE_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})( ([0-9]{2}):([0-9]{2}):([0-9]{2}))?\z"


def parse_ship_timestamp(text: Column) -> Column:
    """Ship date text to timestamp_ntz; null for null, junk or impossible dates.

    The layout is checked once with a pattern; its parts then sit at fixed
    positions and are assembled with ``try_make_timestamp_ntz``, so month 13
    or 31 February give null rather than rolling over, and no time zone is
    applied.
    """
    def num(pos: int, length: int) -> Column:
        return F.substring(text, pos, length).try_cast("int")

    has_time = F.length(text) > 10
    hour = F.when(has_time, num(12, 2)).otherwise(F.lit(0))
    minute = F.when(has_time, num(15, 2)).otherwise(F.lit(0))
    second = F.when(has_time, num(18, 2)).otherwise(F.lit(0))
    built = F.try_make_timestamp_ntz(num(1, 4), num(6, 2), num(9, 2), hour, minute,
                                     second.cast("decimal(8,6)"))
    # make_timestamp reads second 60 as the next minute; a clock never shows it.
    return F.when(text.rlike(SHIP_DATE_PATTERN) & (second < 60), built)


def ship_date_parsed(text: Column, ts: Column) -> Column:
    """True when the text was null (nothing to parse) or parsed to a timestamp."""
    return text.isNull() | ts.isNotNull()


def month_start(d: Column) -> Column:
    """First day of the date's month, as a date; null stays null."""
    return F.trunc(d, "month")


def calendar_columns(date_key: Column) -> dict[str, Column]:
    """Calendar attributes of a date: numbers, full English names, weekend flag."""
    return {
        "year": F.year(date_key),
        "month": F.month(date_key),
        "day": F.dayofmonth(date_key),
        "month_name": F.date_format(date_key, "MMMM"),
        "day_of_week": F.date_format(date_key, "EEEE"),
        # weekday(): Monday 0 ... Sunday 6
        "is_weekend": F.weekday(date_key) >= 5,
    }
