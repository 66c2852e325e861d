"""Time helpers: durations, parameters and local-time buckets."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = {"s": 1_000_000, "m": 60_000_000, "h": 3_600_000_000, "d": 86_400_000_000}


def micros(value: int | float | str | dt.timedelta) -> int:
    """A duration in microseconds from seconds, a timedelta or text such as ``"4h"``, ``"5s"``."""
    if isinstance(value, dt.timedelta):
        return int(value / dt.timedelta(microseconds=1))
    if isinstance(value, str):
        text = value.strip().lower()
        for unit in ("hours", "hour", "minutes", "minute", "seconds", "second", "days", "day"):
            if text.endswith(unit):
                return int(float(text[: -len(unit)].strip()) * MICROS[unit[0]])
        return int(float(text[:-1]) * MICROS[text[-1]])
    return int(value * 1_000_000)


def instant(value: str | dt.datetime | Column | None) -> Column | None:
    """A timestamp literal (UTC text or datetime) or a column; None stays None."""
    if value is None or isinstance(value, Column):
        return value
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return F.lit(value.isoformat()).cast("timestamp")
    text = str(value).strip().replace("Z", "+00:00")
    if len(text) == 10:
        text += "T00:00:00+00:00"
    elif "T" in text and not any(sign in text[10:] for sign in ("+", "-")):
        text += "+00:00"
    return F.lit(text).cast("timestamp")


def date_lit(value: str | dt.date) -> Column:
    return F.lit(str(value)).cast("date")


def us(col: Column | str) -> Column:
    """Microseconds since the epoch of a timestamp column."""
    return F.unix_micros(F.col(col) if isinstance(col, str) else col)


def from_us(col: Column) -> Column:
    return F.timestamp_micros(col)


def local_ts(ts: Column, tz: str) -> Column:
    return ts if tz == "UTC" else F.from_utc_timestamp(ts, tz)


def local_date(ts: Column, tz: str) -> Column:
    return F.to_date(local_ts(ts, tz))


def local_hour_start(ts: Column, tz: str) -> Column:
    """The UTC instant at which the local clock hour holding ``ts`` began.

    Computed by subtracting the time into the local hour, so both copies of a
    repeated daylight-saving hour keep their own instants.
    """
    if tz == "UTC":
        return F.date_trunc("hour", ts)
    loc = local_ts(ts, tz)
    into_hour = F.unix_micros(loc) - F.unix_micros(F.date_trunc("hour", loc))
    return F.timestamp_micros(F.unix_micros(ts) - into_hour)


def local_day_start(day: Column, tz: str) -> Column:
    """The UTC instant at which a local date begins."""
    start = F.to_timestamp(day)
    return start if tz == "UTC" else F.to_utc_timestamp(start, tz)
