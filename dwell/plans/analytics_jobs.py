"""Usage questions and live status over the stored events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dwell.operators import analytics as A
from dwell.operators.rollups import usage_daily
from dwell.plans.common import app_events, daily, daily_series, hourly, hours_and_series, stored_sessions
from dwell.sources.tables import read_table


def usage_today(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usage, opens and completed sessions per device and app on the local date of a moment."""
    return A.usage_today(app_events(spark, data_dir))


def peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hour of day with the most usage per device and app (earliest hour on ties)."""
    return A.peak_hour(hourly(spark, data_dir))


def open_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw OPEN events and debounced session starts per device, app and UTC day."""
    return A.open_counts(app_events(spark, data_dir), daily(spark, data_dir))


def session_length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, exact median and maximum of completed session durations per key."""
    return A.session_length_stats(stored_sessions(spark, data_dir))


def night_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usage per night (22:00-06:00), its share of that day, and its trend per key."""
    return A.night_usage(hourly(spark, data_dir).checkpoint(eager=True))


def weekend_vs_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean daily usage on weekends and weekdays, and their ratio, per key."""
    return A.weekend_vs_weekday(daily_series(spark, data_dir))


def daily_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's usage scored against the preceding week; flagged days are alerts."""
    return A.daily_anomalies(daily_series(spark, data_dir))


def rolling_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing seven-day mean of daily usage, including the current day."""
    return A.rolling_usage(daily_series(spark, data_dir))


def hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usage by hour of day per key: total, mean per series date and share of the key's total."""
    return A.hourly_profile(*hours_and_series(spark, data_dir))


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-over-day change of usage and the key's least-squares slope per day."""
    return A.daily_trend(daily_series(spark, data_dir))


def usage_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours far above the same hour of day on the preceding week's dates."""
    return A.usage_spikes(*hours_and_series(spark, data_dir))


def usage_in_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usage of completed sessions inside the periods users marked (study, after work, ...)."""
    return A.usage_in_periods(stored_sessions(spark, data_dir), read_table(spark, data_dir, "focus_periods"))


def high_usage_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days where both usage and opens exceed the key's own 90th percentile."""
    return A.high_usage_days(daily_series(spark, data_dir))


def usage_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of a device's daily usage with the score its user gave the day."""
    return A.usage_correlation(usage_daily(stored_sessions(spark, data_dir)),
                               read_table(spark, data_dir, "day_scores"))


def current_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each app is in use on each device at a moment, from its latest event."""
    return A.current_status(app_events(spark, data_dir))


def latest_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recent completed session per device and app."""
    return A.latest_session(stored_sessions(spark, data_dir))


def usage_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """ISO-week usage, sessions, opens, active days and longest session per key."""
    return A.usage_weekly(daily(spark, data_dir))


def device_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device and day: usage over all apps, apps used, opens, longest session, top app."""
    return A.device_daily_summary(daily(spark, data_dir))


def app_daily_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per app and day: devices that used or opened it, total usage and usage per device."""
    return A.app_daily_reach(daily(spark, data_dir))


def usage_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usage and event counts per collector source and UTC day, to compare phones, tablets and desktops."""
    return A.usage_by_source(app_events(spark, data_dir), stored_sessions(spark, data_dir))
