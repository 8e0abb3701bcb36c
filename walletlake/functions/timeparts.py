"""Column functions for the dates and times carried by transactions and control rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Time of day is text of one- or two-digit hour, minute and second, e.g. 9:05:00.
DATE_TIME_PATTERN = "yyyy-MM-dd H:m:s"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_to_string(date: Column | str) -> Column:
    """Render a date as ``yyyy-MM-dd`` text."""
    return _col(date).cast("string")


def combine_date_time(date: Column | str, time: Column | str) -> Column:
    """Timestamp of ``date`` at the time of day written in ``time``.

    NULL when either input is NULL.  Text that is no valid time of day (for example
    ``25:61:00``) fails the job rather than silently becoming NULL.
    """
    d, t = _col(date), _col(time)
    text = F.concat(date_to_string(d), F.lit(" "), t)
    parsed = F.to_timestamp_ntz(text, F.lit(DATE_TIME_PATTERN))
    return (F.when(d.isNull() | t.isNull(), F.lit(None).cast("timestamp_ntz"))
            .when(parsed.isNull(),
                  F.raise_error(F.concat(F.lit("invalid time of day: "), t)).cast("timestamp_ntz"))
            .otherwise(parsed))


def lenient_date(text: Column | str) -> Column:
    """Read ``yyyy-MM-dd`` text as a Gregorian date at midnight.

    NULL for NULL text, any other layout (for example slashes) and days that do not exist
    in the Gregorian calendar.  No format is guessed and no calendar is converted.
    """
    return F.try_to_date(_col(text), "yyyy-MM-dd").cast("timestamp_ntz")


def midnight(date: Column | str) -> Column:
    """A date as a timestamp without zone at midnight."""
    return _col(date).cast("timestamp_ntz")


def month_of_year(c: Column | str) -> Column:
    """Month number 1-12; March of two years is one month."""
    return F.month(_col(c)).cast("int")


def year_month_key(c: Column | str) -> Column:
    """Calendar month as the integer yyyymm, so March 2023 and March 2024 differ."""
    c = _col(c)
    return (F.year(c) * 100 + F.month(c)).cast("int")


def year_month_text(c: Column | str) -> Column:
    """Calendar month as ``yyyy-MM`` text."""
    return F.date_format(_col(c), "yyyy-MM")


def add_days(ts: Column | str, days: Column | str | int) -> Column:
    """Shift a timestamp by whole days, keeping its time of day."""
    n = F.lit(days) if isinstance(days, int) else _col(days)
    return F.timestamp_add("DAY", n, _col(ts))
