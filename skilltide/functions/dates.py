"""Date expressions: the posting date as written, its week, and UTC wall-clock views."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A date that is exactly YYYY-MM-DD, optionally followed by 'T' and anything.
_ISO_DATE_PREFIX = r"(?s)^[0-9]{4}-[0-9]{2}-[0-9]{2}(T.*)?\z"


def posting_date(date: Column | str = "date") -> Column:
    """The calendar day written at the start of ``date``; time and offset are ignored.

    Anything not of the accepted form, and impossible days such as 2026-02-30, give null.
    """
    d = F.col(date) if isinstance(date, str) else date
    parsed = F.try_to_date(F.substring(d, 1, 10), "yyyy-MM-dd")
    return F.when(d.rlike(_ISO_DATE_PREFIX), parsed)


def week_start(day: Column) -> Column:
    """The Monday on or before ``day`` (a DATE), or null."""
    return F.trunc(day, "week")


def utc_wallclock(ts: Column) -> Column:
    """A timestamp shifted so that formatting it in the session zone shows its UTC fields."""
    return F.to_utc_timestamp(ts, F.current_timezone())


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.to_date(utc_wallclock(ts))
