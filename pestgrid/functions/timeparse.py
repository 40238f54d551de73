"""Strict parsing of export date text into timestamps.

Exports write times as ``MM/dd/yyyy hh:mm:ss AM`` (12-hour clock) or, in older
files, as ``MM/dd/yyyy``. Parsing is strict: two-digit fields, a four-digit year,
hours 01-12, minutes and seconds 00-59, an AM/PM marker in any case, nothing
before or after, and a real calendar date. Anything else gives null.

The text carries no zone. A parsed value is the written wall-clock time taken as
UTC, built from epoch seconds, so the result does not depend on the session
time zone. Calendar parts are likewise read in UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FORMAT_12H = "12-hour"
FORMAT_DATE_ONLY = "date-only"

# Whole-string patterns of the two accepted layouts ("$" would also accept a final line break).
_RE_12H = r"^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}):([0-9]{2}):([0-9]{2}) ([AaPp][Mm])\z"
_RE_DATE = r"^([0-9]{2})/([0-9]{2})/([0-9]{4})\z"


def _int_at(t: Column, pos: int, length: int = 2) -> Column:
    return F.substring(t, pos, length).try_cast("int")


def _day_start_seconds(date_text: Column) -> Column:
    """Epoch seconds of midnight UTC of a strict ``MM/dd/yyyy`` date (null if not a real date)."""
    return F.unix_date(F.try_to_date(date_text, "MM/dd/yyyy")).cast("long") * 86400


def parse_timestamp_12h(text: Column | str) -> Column:
    """Parse ``MM/dd/yyyy hh:mm:ss AM|PM`` text strictly; null when it does not fit.

    One anchored pattern check, then fixed-position fields: the calendar date is
    validated by a strict date parse, the clock fields by range checks."""
    t = F.col(text) if isinstance(text, str) else text
    hour12, minute, second = _int_at(t, 12), _int_at(t, 15), _int_at(t, 18)
    pm = F.upper(F.substring(t, 21, 2)) == "PM"
    valid = (t.rlike(_RE_12H) & hour12.between(1, 12) & minute.between(0, 59)
             & second.between(0, 59))
    hour24 = hour12 % 12 + F.when(pm, 12).otherwise(0)
    secs = (_day_start_seconds(F.substring(t, 1, 10))
            + hour24.cast("long") * 3600 + minute.cast("long") * 60 + second.cast("long"))
    return F.when(valid, F.timestamp_seconds(secs))


def parse_timestamp_date_only(text: Column | str) -> Column:
    """Parse ``MM/dd/yyyy`` text strictly to midnight; text with a time gives null."""
    t = F.col(text) if isinstance(text, str) else text
    return F.when(t.rlike(_RE_DATE), F.timestamp_seconds(_day_start_seconds(t)))


def parse_timestamp(text: Column | str, fmt: str = FORMAT_12H) -> Column:
    """Parse with the named layout, ``'12-hour'`` or ``'date-only'``."""
    if fmt == FORMAT_12H:
        return parse_timestamp_12h(text)
    if fmt == FORMAT_DATE_ONLY:
        return parse_timestamp_date_only(text)
    raise ValueError(f"unknown date format {fmt!r}")


def parse_date(text: Column | str) -> Column:
    """Parse ``MM/dd/yyyy`` text strictly to a date."""
    t = F.col(text) if isinstance(text, str) else text
    return F.when(t.rlike(_RE_DATE), F.try_to_date(t, "MM/dd/yyyy"))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / 86400).cast("int"))


def utc_year(ts: Column | str) -> Column:
    """Calendar year of a timestamp in UTC."""
    return F.year(utc_date(ts))


def utc_month(ts: Column | str) -> Column:
    """Month (1-12) of a timestamp in UTC."""
    return F.month(utc_date(ts))
