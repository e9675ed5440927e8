"""Local calendar days.

Measurements are stamped with UTC instants; the daily partitions are calendar
days in a local zone (Europe/Amsterdam by default), which last 23, 24 or 25
hours around clock changes. All expressions here work on epoch microseconds,
so their results do not depend on the session time zone.
"""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_ZONE = "Europe/Amsterdam"
DAY_KEY_FORMAT = "yyyy-MM-dd"
MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def local_date(ts: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """The calendar date in ``zone`` of a UTC instant."""
    wall = F.from_utc_timestamp(F.col(ts) if isinstance(ts, str) else ts, zone)
    return F.date_from_unix_date(F.floor(F.unix_micros(wall) / MICROS_PER_DAY).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """The instant truncated to its UTC hour (``date_trunc`` would truncate in the session zone)."""
    micros = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    return F.timestamp_micros(F.floor(micros / MICROS_PER_HOUR) * MICROS_PER_HOUR)


def day_start(day: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """The UTC instant at which the local ``day`` begins."""
    day = F.col(day) if isinstance(day, str) else day
    midnight_as_utc = F.timestamp_micros(F.unix_date(day).cast("long") * MICROS_PER_DAY)
    return F.to_utc_timestamp(midnight_as_utc, zone)


def day_hours(day: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """Length of the local ``day`` in hours: 23, 24 or 25."""
    day = F.col(day) if isinstance(day, str) else day
    span = F.unix_micros(day_start(F.date_add(day, 1), zone)) - F.unix_micros(day_start(day, zone))
    return (span / MICROS_PER_HOUR).cast("int")


def day_key(day: Column | str) -> Column:
    """A date as its partition key text, yyyy-MM-dd."""
    return (F.col(day) if isinstance(day, str) else day).cast("string")


def key_date(key: Column | str) -> Column:
    """A partition key read as a date; null when the text is not a date."""
    return (F.col(key) if isinstance(key, str) else key).try_cast("date")


def as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def days_between(start: str | dt.date, end: str | dt.date) -> list[str]:
    """Keys of the days from ``start`` up to, not including, ``end``."""
    first, stop = as_date(start), as_date(end)
    return [(first + dt.timedelta(days=i)).isoformat() for i in range(max((stop - first).days, 0))]


def days_inclusive(first: str | dt.date, last: str | dt.date) -> list[str]:
    """Keys of the days from ``first`` to ``last``, both included; empty if reversed."""
    return days_between(first, as_date(last) + dt.timedelta(days=1))


def day_sequence(start: str | dt.date, end: str | dt.date) -> Column:
    """An array column of the local days in [start, end); empty when end <= start."""
    first, stop = as_date(start), as_date(end)
    if stop <= first:
        return F.array().cast("array<date>")
    return F.sequence(F.lit(first), F.lit(stop - dt.timedelta(days=1)), F.expr("INTERVAL 1 DAY"))


def local_bounds(first: str | dt.date, last: str | dt.date, zone: str = LOCAL_ZONE) -> tuple[dt.datetime, dt.datetime]:
    """UTC instants where local day ``first`` starts and the day after ``last`` starts."""
    tz = ZoneInfo(zone)
    start = dt.datetime.combine(as_date(first), dt.time(), tz)
    stop = dt.datetime.combine(as_date(last) + dt.timedelta(days=1), dt.time(), tz)
    return start.astimezone(dt.timezone.utc), stop.astimezone(dt.timezone.utc)
