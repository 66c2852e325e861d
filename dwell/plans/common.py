"""Shared inputs of the jobs: stored events, their sessions and daily series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dwell.config import checkpoint_root, kept
from dwell.operators.rollups import densify_daily, usage_daily, usage_hourly
from dwell.operators.sessions import sessionize
from dwell.sources.tables import read_table


def app_events(spark: SparkSession, data_dir: str) -> DataFrame:
    checkpoint_root(spark)  # jobs keep what they use more than once below the shared folder
    return read_table(spark, data_dir, "app_events")


def usage_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "usage_log")


def stored_sessions(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Sessions of the stored events with the default rules (or ``params``)."""
    return sessionize(app_events(spark, data_dir), **params)


def daily(spark: SparkSession, data_dir: str, tz: str = "UTC") -> DataFrame:
    return usage_daily(stored_sessions(spark, data_dir), tz)


def hourly(spark: SparkSession, data_dir: str, tz: str = "UTC") -> DataFrame:
    return usage_hourly(stored_sessions(spark, data_dir), tz)


def daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The regular UTC daily series of the stored events (idle days as zeros)."""
    return densify_daily(daily(spark, data_dir).checkpoint(eager=True))


def hours_and_series(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The hourly rollup and the daily series, both from one pass over the events."""
    sessions = kept(stored_sessions(spark, data_dir).select(
        "device_id", "app", "started_at", "ended_at", "duration_us", "status"), "sessions")
    return kept(usage_hourly(sessions), "hourly"), densify_daily(kept(usage_daily(sessions), "daily"))
