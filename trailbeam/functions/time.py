"""UTC calendar buckets computed from epoch microseconds, so results never depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _floor_to(micros: Column, width: int) -> Column:
    """``micros`` rounded down to a multiple of ``width``, in exact integer arithmetic (also before 1970)."""
    return micros - F.pmod(micros, F.lit(width).cast("long"))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    days = (_floor_to(F.unix_micros(_col(ts)), MICROS_PER_DAY) / MICROS_PER_DAY).cast("int")
    return F.date_from_unix_date(days)


def floor_micros(ts: Column | str, width_micros: int) -> Column:
    """Start of the fixed-width UTC bucket holding the timestamp (an hour, 30 minutes, ...)."""
    return F.timestamp_micros(_floor_to(F.unix_micros(_col(ts)), width_micros))


def utc_hour(ts: Column | str) -> Column:
    return floor_micros(ts, MICROS_PER_HOUR)


def iso_week_monday(date: Column | str) -> Column:
    """The Monday of the ISO week holding a date."""
    d = _col(date)
    return F.date_sub(d, F.pmod(F.dayofweek(d) + 5, F.lit(7)))


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in seconds, microseconds included."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / float(MICROS_PER_SECOND)


def utc_literal(value: str | dt.datetime) -> Column:
    """A timestamp literal from an ISO-8601 string with an offset, or an aware datetime."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    micros = int(value.timestamp()) * MICROS_PER_SECOND + value.microsecond
    return F.timestamp_micros(F.lit(micros))
