"""Key expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions.time import MS_PER_DAY, utc_date


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_second_text(ms) -> Column:
    """Epoch milliseconds as ``yyyy-MM-dd HH:mm:ss`` in UTC, fraction dropped."""
    ms = _col(ms)
    second_of_day = F.floor(F.pmod(ms, F.lit(MS_PER_DAY)) / 1000).cast("int")

    def two(x: Column) -> Column:
        return F.lpad(x.cast("string"), 2, "0")

    return F.concat(
        F.date_format(utc_date(ms), "yyyy-MM-dd"),
        F.lit(" "),
        two(F.floor(second_of_day / 3600)),
        F.lit(":"),
        two(F.floor(F.pmod(second_of_day, F.lit(3600)) / 60)),
        F.lit(":"),
        two(F.pmod(second_of_day, F.lit(60))),
    )


def session_second_key(session_id, ms) -> Column:
    """Lower-case MD5 hex of the session id followed directly by the play's UTC second.

    Null when either part is null.  Two plays of one session within a second
    share the key.
    """
    return F.md5(F.concat(_col(session_id).cast("string"), utc_second_text(ms)))
