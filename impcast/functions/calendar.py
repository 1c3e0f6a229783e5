"""Calendar fields of epoch-second timestamps.

Day numbers are always UTC (``floor(ts / 86400)``); weekday, hour and minute are
wall-clock fields in a chosen time zone. The arithmetic does not depend on the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def utc_day(ts: Column | str) -> Column:
    """UTC day number of an epoch-second timestamp."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(col / SECONDS_PER_DAY).cast("long")


def local_seconds(ts: Column | str, tz: str = "UTC") -> Column:
    """Epoch seconds shifted so that UTC arithmetic yields ``tz`` wall-clock fields."""
    col = F.col(ts) if isinstance(ts, str) else ts
    if tz.upper() in ("UTC", "Z", "GMT", "+00:00"):
        return col
    return F.unix_seconds(F.from_utc_timestamp(F.timestamp_seconds(col), tz))


def calendar_columns(ts: Column | str, tz: str = "UTC") -> dict[str, Column]:
    """``request_day`` (UTC) plus ``wday`` (Monday 0), ``hour``, ``minute`` and
    ``period_id`` (half-hour of the day, 0-47) in ``tz``."""
    local = local_seconds(ts, tz)
    secs = F.pmod(local, F.lit(SECONDS_PER_DAY))
    hour = F.floor(secs / 3600).cast("int")
    minute = F.floor(F.pmod(secs, F.lit(3600)) / 60).cast("int")
    # 1970-01-01 was a Thursday, weekday 3 with Monday as 0.
    wday = F.pmod(F.floor(local / SECONDS_PER_DAY) + 3, F.lit(7)).cast("int")
    return {
        "request_day": utc_day(ts),
        "wday": wday,
        "hour": hour,
        "minute": minute,
        "period_id": (hour * 2 + F.floor(minute / 30)).cast("int"),
    }


def weekday_of_day(day: Column) -> Column:
    """Weekday (Monday 0) of a UTC day number."""
    return F.pmod(day + 3, F.lit(7)).cast("int")
