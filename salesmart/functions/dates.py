"""Date expressions that are independent of the session time zone and locale."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_from_unix_date,
    dayofmonth,
    element_at,
    floor,
    lit,
    lpad,
    regexp_replace,
    unix_seconds,
    weekday,
    when,
)

from salesmart.functions.text import padded_pattern

DATE_FORMATS = ("yyyy-MM-dd", "M/d/yyyy", "yyyy-MM-dd HH:mm:ss")

_MONTHS = "January February March April May June July August September October November December"
_WEEKDAYS = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday"
_SECONDS_PER_DAY = 86_400

_FIELD_PATTERNS = {
    "yyyy": r"(?<year>(?!0000)\d{4})",
    "MM": r"(?<month>\d\d)",
    "M": r"(?<month>\d\d?)",
    "dd": r"(?<day>\d\d)",
    "d": r"(?<day>\d\d?)",
    "HH": r"(?:[01]\d|2[0-3])",
    "mm": r"[0-5]\d",
    "ss": r"[0-5]\d",
}


def parse_date(col: Column, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Parse a string with the first format that yields a valid date, or return null if none does.

    Formats consist of ``yyyy``, ``MM``, ``M``, ``dd``, ``d``, ``HH``, ``mm``, ``ss`` and literal
    separators. Spark's pattern parser converts via a zoned timestamp, which shifts dates that do
    not exist in the session time zone, so the fields are put in ISO order and cast instead.
    """
    return coalesce(*[_reorder_to_iso(col, fmt).try_cast("date") for fmt in formats])


def date_key(date: Column) -> Column:
    """Return the date as a yyyyMMdd integer, so fact rows get a date key without a lookup."""
    return (F.year(date) * 10_000 + F.month(date) * 100 + dayofmonth(date)).cast("long")


def month_name(date: Column) -> Column:
    return element_at(lit(_MONTHS.split()), F.month(date))


def weekday_name(date: Column) -> Column:
    return element_at(lit(_WEEKDAYS.split()), weekday(date) + 1)


def is_weekend(date: Column) -> Column:
    return weekday(date) >= 5


def to_utc_date(timestamp: Column) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def month_label(year: Column, month: Column) -> Column:
    """Format a year and month like ``2021-07``, or return null if either is null."""
    return concat(year.cast("string"), lit("-"), lpad(month.cast("string"), 2, "0"))


def _reorder_to_iso(col: Column, date_format: str) -> Column:
    """Return a date string in year-month-day order, or null if it does not match the format."""
    tokens = re.split(f"({'|'.join(_FIELD_PATTERNS)})", date_format)
    pattern = padded_pattern(
        "".join(_FIELD_PATTERNS.get(token) or re.escape(token) for token in tokens)
    )
    if any(pattern.count(f"(?<{field}>") != 1 for field in ("year", "month", "day")):
        raise ValueError(
            f"{date_format!r} must name the year, the month and the day once each"
        )
    if date_format.split(" ")[0] == "yyyy-MM-dd":
        return when(col.rlike(pattern), col)
    return when(
        col.rlike(pattern), regexp_replace(col, pattern, "${year}-${month}-${day}")
    )
