"""Jobs building sessions and rollups from stored events, and rebuilding them."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwell.config import new_run_dir
from dwell.functions.timeutil import date_lit
from dwell.operators import analytics as A, rollups, sessions as S
from dwell.plans.common import app_events, stored_sessions
from dwell.plans.ingest_jobs import stored_events_after_load
from dwell.schemas import SESSION_COLUMNS
from dwell.sources.store import clear_dates, read_rollup, read_sessions, replace_dates, write_partitioned, write_sorted

DEFAULT_REBUILD_DATES = ("2026-09-20", "2026-09-23")


def write_sessions(df: DataFrame, path: str) -> None:
    """Store sessions partitioned by ``session_date``, clustered by key and time."""
    write_partitioned(df.select(*SESSION_COLUMNS), path, "session_date", ["device_id", "app", "first_event_at"])


def write_rollups(sessions: DataFrame, root: str, tz: str = "UTC", dates: list[dt.date] | None = None) -> None:
    """Store minute, hourly and daily rollups of ``sessions`` under ``root``, by date.

    With ``dates``, only those dates are written, in place of what is stored there.
    """
    tables = {"usage_minute": rollups.usage_minute, "usage_hourly": lambda filed: rollups.usage_hourly(filed, tz),
              "usage_daily": lambda filed: rollups.usage_daily(filed, tz)}
    for name, rollup in tables.items():
        by, order = ("local_date", ["device_id", "app"]) if name == "usage_daily" else (
            "bucket_date", ["device_id", "app", "bucket_start"])
        path, filed = os.path.join(root, name), rollups.filed_by_date(sessions, name, tz)
        if dates is not None:
            filed = filed.filter(F.col(by).isin(*map(date_lit, dates)))
        rows = rollup(filed.repartitionByRange(by, "device_id", "app"))
        write_sorted(rows, path, by, order, "append" if dates is None else "overwrite")
        if dates is not None:
            present = {row[0] for row in filed.select(by).distinct().collect()}
            clear_dates(rows, path, by, [d for d in dates if d not in present])


def sessionize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions of the stored events, stored by session date and read back."""
    path = os.path.join(new_run_dir(spark, "sessions"), "sessions")
    write_sessions(stored_sessions(spark, data_dir), path)
    return read_sessions(spark, path)


def incomplete_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions with a missed or unmatched close, a timeout or duplicate opens."""
    return S.incomplete_sessions(stored_sessions(spark, data_dir))


def sessions_between(spark: SparkSession, data_dir: str, start="2026-09-01T00:00:00Z",
                     end="2026-09-08T00:00:00Z") -> DataFrame:
    """Sessions overlapping [start, end), built from the events around that period only."""
    return S.sessions_between(S.sessions_reaching(app_events(spark, data_dir), start, end), start, end)


def usage_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed usage split across UTC minutes per key, with session and open counts."""
    return rollups.usage_minute(stored_sessions(spark, data_dir))


def usage_hourly(spark: SparkSession, data_dir: str, tz: str = "UTC") -> DataFrame:
    """Usage per key and local clock hour (UTC by default)."""
    return rollups.usage_hourly(stored_sessions(spark, data_dir), tz)


def usage_hourly_berlin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usage per key and local clock hour in Europe/Berlin."""
    return usage_hourly(spark, data_dir, tz="Europe/Berlin")


def usage_daily(spark: SparkSession, data_dir: str, tz: str = "UTC") -> DataFrame:
    """Daily rollup; stores the minute, hourly and daily tables and returns the daily one."""
    root = new_run_dir(spark, "rollups")
    # Sessions feed three tables: compute them once.
    sessions = stored_sessions(spark, data_dir).checkpoint(eager=True)
    write_rollups(sessions, root, tz=tz)
    return read_rollup(spark, root, "usage_daily")


def densify_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily series with a zero row for every idle day of every key."""
    return rollups.densify_daily(rollups.usage_daily(stored_sessions(spark, data_dir)))


def late_events(spark: SparkSession, data_dir: str, lateness: str = "1h") -> DataFrame:
    """Stored events received over an hour late, or out of order for their device."""
    return S.late_events(app_events(spark, data_dir), lateness)


def daily_usage_from_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """End to end: load the log, sessionize all stored events, store sessions and rollups."""
    events, run = stored_events_after_load(spark, data_dir, "daily_usage_from_log")
    sessions_path = os.path.join(run, "sessions")
    write_sessions(S.sessionize(events), sessions_path)
    write_rollups(read_sessions(spark, sessions_path), run)
    return read_rollup(spark, run, "usage_daily")


def _date_list(first: str | dt.date, last: str | dt.date) -> list[dt.date]:
    a, b = dt.date.fromisoformat(str(first)), dt.date.fromisoformat(str(last))
    return [a + dt.timedelta(days=i) for i in range((b - a).days + 1)]


def rebuild(events: DataFrame, dates: list[dt.date], sessions_path: str, rollup_root: str,
            debounce="5s", timeout="4h") -> DataFrame:
    """Recompute sessions and rollups of ``dates`` from ``events``, overwriting only those dates.

    Reads only the events around the dates; ``as_of`` stays the latest event of the whole table, as in a
    full run.
    """
    after = max(dates) + dt.timedelta(days=1)
    sessions = S.sessions_reaching(events, str(min(dates)), str(after), debounce, timeout).checkpoint(eager=True)
    replace_dates(sessions, sessions_path, "session_date", ["device_id", "app", "first_event_at"], dates)
    write_rollups(sessions, rollup_root, dates=dates)
    return sessions.filter(F.col("session_date").isin(*map(date_lit, dates)))


def rebuild_sessions(spark: SparkSession, data_dir: str,
                     dates: tuple[str, str] = DEFAULT_REBUILD_DATES) -> DataFrame:
    """Rebuild sessions and rollups of a date range into stores holding a full run."""
    run = new_run_dir(spark, "rebuild")
    sessions_path = os.path.join(run, "sessions")
    events = app_events(spark, data_dir)
    write_sessions(S.sessionize(events), sessions_path)
    write_rollups(read_sessions(spark, sessions_path), run)
    rebuild(events, _date_list(*dates), sessions_path, run)
    chosen = [F.lit(str(d)).cast("date") for d in _date_list(*dates)]
    return read_sessions(spark, sessions_path).filter(F.col("session_date").isin(*chosen))


def session_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session, the gap from its last event to the key's next session start."""
    return S.session_gaps(app_events(spark, data_dir))


def screen_time_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time each device was really in use per UTC day, counting overlapping apps once."""
    return rollups.screen_time_daily(stored_sessions(spark, data_dir))


def dashboard_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Everything the dashboard shows per device at the latest event, from stored sessions and rollups."""
    run = new_run_dir(spark, "dashboard")
    events, sessions_path = app_events(spark, data_dir), os.path.join(run, "sessions")
    write_sessions(S.sessionize(events), sessions_path)
    sessions = read_sessions(spark, sessions_path)
    write_rollups(sessions, run)
    now = S.latest_instant(events)
    hourly = read_rollup(spark, run, "usage_hourly").filter(F.col("bucket_date") == F.to_date(now))
    daily = read_rollup(spark, run, "usage_daily").filter(F.col("local_date") == F.to_date(now))
    return A.dashboard_snapshot(events, sessions, hourly, daily, now)
