"""Time conversions from epoch milliseconds.

Calendar parts are computed from the epoch value itself (UTC), never through
the session time zone, so results do not depend on where a job runs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def from_epoch_ms(ms) -> Column:
    """Timestamp of epoch milliseconds, milliseconds kept."""
    return F.timestamp_millis(_col(ms))


def from_epoch_ms_truncated(ms) -> Column:
    """Timestamp of whole epoch seconds: ``ms div 1000`` seconds."""
    return F.timestamp_seconds(F.floor(_col(ms) / 1000))


def epoch_day(ms) -> Column:
    """Days since 1970-01-01 (UTC) of epoch milliseconds."""
    return F.floor(_col(ms) / MS_PER_DAY)


def utc_date(ms) -> Column:
    """UTC calendar date of epoch milliseconds."""
    return F.date_from_unix_date(epoch_day(ms).cast("int"))


def utc_hour(ms) -> Column:
    """UTC hour 0-23 of epoch milliseconds."""
    return F.pmod(F.floor(_col(ms) / MS_PER_HOUR), F.lit(24)).cast("int")


def utc_hour_start(ms) -> Column:
    """Start of the UTC hour holding epoch milliseconds, as a timestamp."""
    return F.timestamp_millis(F.floor(_col(ms) / MS_PER_HOUR) * MS_PER_HOUR)


def weekday_of(ms, style: str = "monday0") -> Column:
    """Weekday of epoch milliseconds in UTC.

    ``monday0``: Monday = 0 ... Sunday = 6.  ``sunday0``: Sunday = 0 ... Saturday = 6.
    ``name``: the English day name.  1970-01-01 was a Thursday.
    """
    days = epoch_day(ms)
    if style == "monday0":
        return F.pmod(days + 3, F.lit(7)).cast("int")
    if style == "sunday0":
        return F.pmod(days + 4, F.lit(7)).cast("int")
    if style == "name":
        return F.date_format(utc_date(ms), "EEEE")
    raise ValueError(f"unknown weekday style {style!r}")


def calendar_parts(ms, weekday_style: str = "monday0") -> dict[str, Column]:
    """Hour, day of month, ISO week, month, year and weekday of epoch ms in UTC."""
    day = utc_date(ms)
    return {
        "hour": utc_hour(ms),
        "day": F.dayofmonth(day),
        "week": F.weekofyear(day),
        "month": F.month(day),
        "year": F.year(day),
        "weekday": weekday_of(ms, weekday_style),
    }
