"""Strict parsing of date strings in the extracts. Timestamps are local, with no time zone conversion."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_from_unix_date,
    dayofmonth,
    floor,
    get,
    lit,
    make_date,
    month,
    sequence,
    transform,
    unix_date,
    weekday,
    when,
    year,
)

# Date range the warehouse accepts. It excludes sentinels such as year 9999 to keep the date dimension bounded.
FIRST_DAY = "1677-09-21"
LAST_DAY = "2262-04-11"

UNKNOWN_DAY_KEY = -1

_DATE_TEXT = (
    r"\A\d{4}-\d{2}-\d{2}(?:[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d+)?)?\z"
)


def _is_well_formed(text: Column) -> Column:
    return text.substr(1, 10).between(FIRST_DAY, LAST_DAY) & text.rlike(_DATE_TEXT)


def parse_time(text: Column) -> Column:
    """Parse ``yyyy-MM-dd``, optionally followed by a space or ``T`` and ``HH:mm:ss[.fraction]``; null otherwise."""
    return when(_is_well_formed(text), text.try_cast("timestamp_ntz"))


def parse_day(text: Column) -> Column:
    """Parse the date part of a string that :func:`parse_time` accepts."""
    return when(_is_well_formed(text), text.substr(1, 10).try_cast("date"))


def day_key(day: Column) -> Column:
    """Convert a date to an integer ``yyyyMMdd`` key, or ``UNKNOWN_DAY_KEY`` if it is null."""
    return coalesce(
        year(day) * 10_000 + month(day) * 100 + dayofmonth(day), lit(UNKNOWN_DAY_KEY)
    )


def weekday_name(day: Column) -> Column:
    """Return the full English weekday name of a date."""
    names = [
        "Monday",
        "Tuesday",
        "Wednesday",
        "Thursday",
        "Friday",
        "Saturday",
        "Sunday",
    ]
    return get(lit(names), weekday(day))


def date_range(start_date: Column, end_date: Column) -> Column:
    """Return an array of all dates from ``start_date`` to ``end_date``, inclusive."""
    return transform(
        sequence(unix_date(start_date), unix_date(end_date)), date_from_unix_date
    )


def month_number(day: Column) -> Column:
    """Return the number of months since year 0, so that consecutive months differ by one."""
    return year(day) * 12 + month(day) - 1


def month_start(month_index: Column) -> Column:
    """Return the first day of the month for a :func:`month_number` value."""
    return make_date(floor(month_index / 12).cast("int"), month_index % 12 + 1, lit(1))
