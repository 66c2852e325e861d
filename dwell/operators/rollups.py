"""Usage rollups: completed sessions split across minutes, local hours and local days.

Only COMPLETED sessions add usage.  Their ``[started_at, ended_at)`` interval
is split at bucket edges, so total usage is the same at every grain.
``session_count`` (completed) and ``open_count`` (any session with an OPEN)
go to the bucket where the session started.  A zero-length session counts
once and adds nothing.  Each grain is one ``explode`` (narrow) and one hash
aggregation with map-side partial sums, which keeps a busy key's rows
combined before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dwell.functions.timeutil import local_date, local_day_start, local_hour_start, local_ts
from dwell.operators.sessions import COMPLETED, KEY
from dwell.schemas import DAILY_COLUMNS


def _minute() -> Column:
    return F.expr("INTERVAL 1 MINUTE")


def _hour() -> Column:
    return F.expr("INTERVAL 1 HOUR")


def _last_instant() -> Column:
    return F.timestamp_micros(F.unix_micros("ended_at") - F.lit(1))


def _overlap_us(lo: Column, hi: Column) -> Column:
    return (F.unix_micros(F.least(F.col("ended_at"), hi))
            - F.unix_micros(F.greatest(F.col("started_at"), lo)))


def _used() -> Column:
    return (F.col("status") == COMPLETED) & (F.col("duration_us") > 0)


def _ends(bucket_of: Callable[[Column], Column]) -> tuple[Column, Column]:
    """The first and the last bucket that a session uses."""
    first = bucket_of(F.col("started_at"))
    return first, F.when(_used(), bucket_of(_last_instant())).otherwise(first)


def filed_by_date(sessions: DataFrame, rollup: str, tz: str = "UTC") -> DataFrame:
    """Sessions with an OPEN, once for each date that holds rows of theirs in the stored table ``rollup``.

    The rollup of that name, given these rows, makes only those of each row's date.  So sessions can be spread
    by date and key before they are split into many more buckets, which then need no shuffle.
    """
    column, date_of = {"usage_minute": ("bucket_date", F.to_date),
                       "usage_hourly": ("bucket_date", lambda ts: F.to_date(local_hour_start(ts, tz))),
                       "usage_daily": ("local_date", lambda ts: local_date(ts, tz))}[rollup]
    return sessions.filter(F.col("started_at").isNotNull()).select(
        *KEY, "started_at", "ended_at", "duration_us", "status", F.explode(F.sequence(*_ends(date_of))).alias(column))


def _on_date(first: Column, last: Column, step: Column) -> tuple[Column, Column]:
    """The first and the last bucket, counted from ``first`` in steps up to ``last``, that start on ``bucket_date``."""
    day = F.col("bucket_date").cast("timestamp")
    length = F.unix_micros(day + step) - F.unix_micros(day)
    # Local hours may start at half past.
    start = F.timestamp_micros(F.unix_micros(day) + F.pmod(F.unix_micros(first), length))
    return F.greatest(first, start), F.least(last, start + F.expr("INTERVAL 24 HOUR") - step)


def _pieces(sessions: DataFrame, bucket_of: Callable[[Column], Column], bucket: str,
            *step: Column) -> DataFrame:
    """Sessions with an OPEN, one row per ``bucket`` they use; ``_first`` marks the one they start in."""
    first, last = _ends(bucket_of)
    dates = [c for c in ("bucket_date",) if c in sessions.columns]
    if bucket in sessions.columns:
        piece = F.col(bucket)
    else:
        piece = F.explode(F.sequence(*(_on_date(first, last, *step) if dates else (first, last)), *step)).alias(bucket)
    return (sessions.filter(F.col("started_at").isNotNull())
                    .select(*KEY, *dates, "started_at", "ended_at", "duration_us", (F.col("status") == COMPLETED).alias("_done"),
                            _used().alias("_used"), first.alias("_start"), piece)
                    .withColumn("_first", F.col(bucket) == F.col("_start")))


def _totals(lo: Column, hi: Column) -> list[Column]:
    """Usage inside [lo, hi), and the completed sessions and opens that start there."""
    return [F.sum(F.when(F.col("_used"), _overlap_us(lo, hi)).otherwise(0)).cast("long").alias("usage_us"),
            F.count_if(F.col("_first") & F.col("_done")).alias("session_count"),
            F.count_if(F.col("_first")).alias("open_count")]


def _timed_rollup(sessions: DataFrame, bucket_of: Callable[[Column], Column], step: Column) -> DataFrame:
    pieces = _pieces(sessions, bucket_of, "bucket_start", step)
    return (pieces.groupBy(*[c for c in (*KEY, "bucket_date", "bucket_start") if c in pieces.columns])
            .agg(*_totals(F.col("bucket_start"), F.col("bucket_start") + step))
            .filter((F.col("usage_us") != 0) | (F.col("session_count") != 0) | (F.col("open_count") != 0)))


def usage_minute(sessions: DataFrame) -> DataFrame:
    """Usage, completed sessions and opens per key and UTC minute."""
    return _timed_rollup(sessions, lambda ts: F.date_trunc("minute", ts), _minute())


def usage_hourly(sessions: DataFrame, tz: str = "UTC") -> DataFrame:
    """Usage per key and local clock hour of ``tz``.

    ``bucket_start`` is the UTC instant at which the local hour begins, so a
    repeated daylight-saving hour gives two rows with the same ``local_hour``.
    """
    out = _timed_rollup(sessions, lambda ts: local_hour_start(ts, tz), _hour())
    return out.select(*KEY, "bucket_start", F.hour(local_ts(F.col("bucket_start"), tz)).alias("local_hour"),
                      "usage_us", "session_count", "open_count", *[c for c in out.columns if c == "bucket_date"])


def usage_daily(sessions: DataFrame, tz: str = "UTC") -> DataFrame:
    """Usage and session statistics per key and local date of ``tz``."""
    started = F.when(F.col("_first") & F.col("_done"), F.col("duration_us"))
    out = (_pieces(sessions, lambda ts: local_date(ts, tz), "local_date")
           .groupBy(*KEY, "local_date")
           .agg(*_totals(local_day_start(F.col("local_date"), tz), local_day_start(F.date_add("local_date", 1), tz)),
                F.coalesce(F.sum(started), F.lit(0)).cast("long").alias("completed_duration_us"),
                F.max(started).alias("max_session_us")))
    nonzero = ((F.col("usage_us") != 0) | (F.col("session_count") != 0) | (F.col("open_count") != 0)
               | (F.col("completed_duration_us") != 0))
    return out.filter(nonzero).select(*DAILY_COLUMNS)


def screen_time_daily(sessions: DataFrame) -> DataFrame:
    """Per device and UTC date: time with any app open, time summed over apps, most apps open at once.

    Sessions are cut at full hours, so each hour's open count starts from 0 and a busy device's day
    spreads over 24 windows.  Opens and closes at one instant are summed before the window.
    """
    pieces = _pieces(sessions, lambda ts: F.date_trunc("hour", ts), "_hour", _hour()).filter("_used")
    lo = F.unix_micros(F.greatest("started_at", "_hour"))
    hi = F.unix_micros(F.least(F.col("ended_at"), F.col("_hour") + _hour()))
    edges = pieces.select("device_id", "_hour", F.inline(F.array(
        F.struct(lo.alias("_t"), F.lit(1).alias("_step")), F.struct(hi.alias("_t"), F.lit(-1).alias("_step")))))
    w = Window.partitionBy("device_id", "_hour").orderBy("_t")
    spans = (edges.groupBy("device_id", "_hour", "_t").agg(F.sum("_step").alias("_step"))
                  .select("device_id", F.to_date("_hour").alias("local_date"), F.sum("_step").over(w).alias("_open"),
                          (F.lead("_t").over(w) - F.col("_t")).alias("_us"))
                  .filter("_open > 0"))
    return spans.groupBy("device_id", "local_date").agg(
        F.sum("_us").alias("screen_us"), F.sum(F.col("_open") * F.col("_us")).alias("app_usage_us"),
        F.max("_open").cast("int").alias("max_open_apps"))


def densify_daily(daily: DataFrame) -> DataFrame:
    """A row for every date of every key, from the key's first date to the table's last.

    The spine is one ``sequence`` per key (at most one row per calendar day),
    left-joined to the rollup; idle days get zeros and a null maximum.
    """
    last = daily.agg(F.max("local_date")).scalar()
    spine = (daily.groupBy(*KEY).agg(F.min("local_date").alias("_first"))
                  .select(*KEY, F.explode(F.sequence(F.col("_first"), last)).alias("local_date")))
    out = spine.join(daily, [*KEY, "local_date"], "left")
    return out.select(
        *KEY, "local_date",
        *[F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c)
          for c in ("usage_us", "session_count", "open_count", "completed_duration_us")],
        "max_session_us")
