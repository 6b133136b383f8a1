"""Lenient wall-clock time parsing for the visitor log, as column expressions.

Times in the log are written ``M/d/y H:m`` with many variants: zero padding,
trailing seconds and AM/PM, two-digit years, impossible days such as 2/30.
``to_timestamp`` rejects most of these, so the parse is done by hand: the five
numbers are extracted with one regular expression and the value is built as
``y-01-01 00:00`` plus ``M - 1`` months plus ``(d - 1) * 1440 + H * 60 + m``
minutes. Out-of-range parts therefore roll over (2/30/2011 is 3/2/2011), a
two-digit year stays literal (year 10), and anything after the minutes is
ignored. A value that does not match gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# optional white space, M/d/y, one or more spaces, H:m; each number 1-4 digits
LENIENT_TIME_PATTERN = r"^\s*(\d{1,4})/(\d{1,4})/(\d{1,4}) +(\d{1,4}):(\d{1,4})"


def lenient_timestamp(col: Column | str, twelve_hour: bool = False) -> Column:
    """Parse ``M/d/y H:m...`` into ``timestamp_ntz``; NULL when it does not match.

    With ``twelve_hour=True`` the hour is read on a 12-hour clock without an
    AM/PM marker: an hour of exactly 12 becomes 0 and every other hour,
    13-23 included, is kept.
    """
    c = F.col(col) if isinstance(col, str) else col
    # One regex finds the readable prefix ('' when there is none); its five
    # digit runs are M, d, y, H, m. A missing part is NULL and so is the result.
    head = F.regexp_extract(c, LENIENT_TIME_PATTERN, 0)
    numbers = F.regexp_extract_all(head, F.lit(r"\d+"), 0)
    month, day, year, hour, minute = [F.get(numbers, i).try_cast("bigint") for i in range(5)]
    if twelve_hour:
        hour = F.when(hour == 12, F.lit(0).cast("bigint")).otherwise(hour)
    start_of_year = F.try_make_timestamp_ntz(year.cast("int"), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    minutes = (day - 1) * 1440 + hour * 60 + minute
    return F.timestamp_add("MINUTE", minutes, F.timestamp_add("MONTH", month - 1, start_of_year))


def _seconds_of_day(ts: Column) -> Column:
    return F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def minutes_between(start: Column, end: Column) -> Column:
    """Whole minutes from ``start`` to ``end`` on the wall clock (negative when ``end`` is earlier).

    Computed from calendar days and clock fields, so the result does not
    depend on the session time zone: ``timestamp_diff`` would convert
    ``timestamp_ntz`` values through the session zone and count daylight-saving
    jumps. Partial minutes are truncated toward zero.
    """
    seconds = F.datediff(F.to_date(end), F.to_date(start)).cast("bigint") * 86400 + (
        _seconds_of_day(end) - _seconds_of_day(start)
    )
    return (seconds / 60).cast("bigint")


def _clock(ts: Column, pattern: str, *parts: Column) -> Column:
    return F.when(ts.isNotNull(), F.format_string(pattern, *parts))


def iso_minute(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm`` of a wall-clock time, whatever the session time zone."""
    return _clock(ts, "%04d-%02d-%02d %02d:%02d", F.year(ts), F.month(ts), F.day(ts), F.hour(ts), F.minute(ts))


def twelve_hour_minute(ts: Column) -> Column:
    """``MM/dd/yyyy hh:mm`` of a wall-clock time, the hour from 01 to 12."""
    hour = F.pmod(F.hour(ts) + 11, F.lit(12)) + 1
    return _clock(ts, "%02d/%02d/%04d %02d:%02d", F.month(ts), F.day(ts), F.year(ts), hour, F.minute(ts))


def hour_label(ts: Column) -> Column:
    """The hour of day of ``ts`` as two digits, ``'00'`` to ``'23'``."""
    return F.lpad(F.hour(ts).cast("string"), 2, "0")
