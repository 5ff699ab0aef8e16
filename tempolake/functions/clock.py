"""Date and time helpers. Readings use naive local timestamps, so nothing here may depend on the session time zone."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    from_utc_timestamp,
    lit,
    lpad,
    pmod,
    replace,
    struct,
    timestamp_micros,
    to_utc_timestamp,
    unix_date,
    unix_micros,
    when,
)

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

Month = tuple[int, int]

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND_INTERVAL = "INTERVAL '0.000001' SECOND"
_DATE_PATTERN = r"^(?!0000)\d{4}/\d\d?/\d\d?\z"
_HOUR_PATTERN = r"^(?:(?:[01]?\d|2[0-3])?[0-5]\d|\d?)\z"


def wall_clock(timestamp: datetime) -> Column:
    """Convert a datetime to a `timestamp_ntz` literal."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def to_micros(col_name: str = "timestamp_local") -> Column:
    """Convert a `timestamp_ntz` column to microseconds since 1970-01-01 00:00."""
    return expr(f"(`{col_name}` - {_EPOCH}) div {_MICROSECOND_INTERVAL}")


def from_micros(micros: Column) -> Column:
    """Convert microseconds since 1970-01-01 00:00 to a `timestamp_ntz`."""
    return expr(_EPOCH) + expr(_MICROSECOND_INTERVAL) * micros


def slot(micros: Column, interval_micros: int) -> Column:
    """Round `micros` down to a multiple of `interval_micros`."""
    return micros - pmod(micros, lit(interval_micros))


def parse_utc(date_col: str = "data_utc", hour_col: str = "hora_utc") -> Column:
    """Parse a date and hour like `2023/1/31` and `400 UTC` into epoch microseconds, or null if either is invalid.

    The hour is HHmm with leading zeros optional, so `2400`, `12:00` and `04000` are invalid.
    """
    date_text = col(date_col)
    day = when(
        date_text.rlike(_DATE_PATTERN), replace(date_text, lit("/"), lit("-"))
    ).try_cast("date")
    hour_text = replace(hour_col, lit(" UTC"))
    hhmm = when(hour_text.rlike(_HOUR_PATTERN), lpad(hour_text, 4, "0")).cast("long")
    minutes = floor(hhmm / 100) * 60 + hhmm % 100
    return unix_date(day) * DAY + minutes * MINUTE


def utc_to_local(utc_micros: Column, time_zone: str | Column) -> Column:
    """Convert UTC epoch microseconds to a local `timestamp_ntz` in `time_zone`."""
    return from_micros(
        unix_micros(from_utc_timestamp(timestamp_micros(utc_micros), time_zone))
    )


def is_repeated_local_time(utc_micros: Column, time_zone: str) -> Column:
    """Check whether an instant is the second occurrence of a local time in `time_zone`, as in a DST fall-back."""
    instant = timestamp_micros(utc_micros)
    return (
        to_utc_timestamp(from_utc_timestamp(instant, time_zone), time_zone) != instant
    )


def local_date() -> Column:
    """Return the local date of a reading, aliased as `data_local`."""
    return expr("CAST(timestamp_local AS DATE) AS data_local")


def hour_bit(col_name: str = "timestamp_local") -> Column:
    """Encode the hour as a bitmask, so `bit_or` and `bit_count` can count a day's hours without COUNT DISTINCT."""
    return expr(f"shiftleft(1, hour(`{col_name}`))")


def month_of(timestamp: Column | str) -> Column:
    """Return the year and month of a timestamp as a struct that unpacks to a `Month`."""
    return struct(F.year(timestamp), F.month(timestamp))


def month_index(timestamp: Column | str) -> Column:
    """Encode the year and month of a timestamp as a sequential integer."""
    return F.year(timestamp) * 12 + F.month(timestamp)


def shift_month(month: Month, offset: int) -> Month:
    """Shift a month forward by `offset` months, or backward if negative."""
    year, index = divmod(month[0] * 12 + month[1] - 1 + offset, 12)
    return year, index + 1


def with_adjacent_months(months: Iterable[Month]) -> list[Month]:
    """Return the given and adjacent months, since a time zone change can move a reading across a month boundary."""
    return sorted(
        {shift_month(month, offset) for month in months for offset in (-1, 0, 1)}
    )


def month_range(start: date, end: date) -> list[Month]:
    """List the months from `start` to `end`, inclusive."""
    num_months = (end.year - start.year) * 12 + end.month - start.month + 1
    return [
        shift_month((start.year, start.month), offset) for offset in range(num_months)
    ]
