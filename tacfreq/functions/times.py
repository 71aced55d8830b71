"""The moment of a record, as whole seconds in UTC.

Records carry a local time (``yyyyMMddHHmmss``) and its offset from UTC (``+hhmm`` or
``-hhmm``). Seconds are counted from 1970 on without any session time zone, so a
clock change where Spark runs cannot shift a record.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY = 86_400
CLOCK = r"\A[0-9]{8}([01][0-9]|2[0-3])[0-5][0-9][0-5][0-9]\z"
OFFSET = r"\A[+-]([01][0-9]|2[0-3])[0-5][0-9]\z"


def _seconds(text: Column, first: int) -> Column:
    """The seconds of the hours and minutes written from ``first`` on."""
    return F.substring(text, first, 2).cast("long") * 3600 + F.substring(text, first + 2, 2).cast("long") * 60


def utc_seconds(local: Column, offset: Column) -> Column:
    """Seconds since 1970 in UTC, or NULL when either text is missing or malformed."""
    day = F.datediff(F.try_to_date(F.substring(local, 1, 8), "yyyyMMdd"), F.lit("1970-01-01").cast("date"))
    clock = _seconds(local, 9) + F.substring(local, 13, 2).cast("long")
    ahead = F.when(offset.startswith("-"), -_seconds(offset, 2)).otherwise(_seconds(offset, 2))
    return F.when(local.rlike(CLOCK) & offset.rlike(OFFSET), day.cast("long") * DAY + clock - ahead)


def utc_time(seconds: Column) -> Column:
    """Seconds since 1970 as a timestamp without a time zone."""
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))
