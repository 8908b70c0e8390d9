"""UTC calendar arithmetic that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_MINUTE = 60_000
MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000
US_PER_DAY = 86_400_000_000
MAX_MS = 9_000_000_000_000_000  # timestamps count microseconds in 64 bits


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_millis(ts: Column | str) -> Column:
    """Instant -> epoch milliseconds, truncated."""
    return F.unix_millis(_col(ts))


def day_of_millis(ms: Column | str) -> Column:
    """UTC date of an epoch-millisecond value."""
    days = F.floor(_col(ms) / F.lit(MS_PER_DAY)).try_cast("int")
    return F.date_from_unix_date(days)


def day_of_ts(ts: Column | str) -> Column:
    """UTC date of a timestamp."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(US_PER_DAY)).try_cast("int")
    return F.date_from_unix_date(days)


def floor_ts(ts: Column | str, unit_ms: int) -> Column:
    """Timestamp floored to a whole multiple of ``unit_ms`` since the epoch."""
    unit_us = unit_ms * 1000
    micros = F.floor(F.unix_micros(_col(ts)) / F.lit(unit_us)) * F.lit(unit_us)
    return F.timestamp_micros(micros.cast("long"))


def ts_of_millis(ms: Column | str) -> Column:
    """Epoch milliseconds as a timestamp; null where a timestamp can't hold them."""
    return F.when(_col(ms).between(-MAX_MS, MAX_MS), F.timestamp_millis(_col(ms)))


def ts_of_millis_floor(ms: Column | str, unit_ms: int) -> Column:
    """Epoch milliseconds floored to ``unit_ms``, as a timestamp."""
    floored = F.floor(_col(ms) / F.lit(unit_ms)) * F.lit(unit_ms)
    return ts_of_millis(floored.cast("long"))


def month_of_millis(ms: Column | str) -> Column:
    """First day of the UTC month of an epoch-millisecond value."""
    return F.trunc(day_of_millis(ms), "month")


def monday_of(day: Column | str) -> Column:
    """The Monday on or before a date."""
    d = _col(day)
    # dayofweek: Sunday=1 ... Saturday=7, so Monday is 2.
    return F.date_sub(d, F.pmod(F.dayofweek(d) + F.lit(5), F.lit(7)))
