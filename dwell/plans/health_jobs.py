"""Pipeline-health jobs over the log, the dead-letter topic and the stored events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dwell.config import new_run_dir
from dwell.operators import coverage, monitoring as M, publishing
from dwell.operators.ingest import check_records
from dwell.operators.session_rules import compare_session_rules
from dwell.plans.common import app_events, stored_sessions, usage_log
from dwell.sources.tables import read_table


def latency_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact p50/p95/p99 of receive and write latency per source, and the share within 1 s."""
    return M.latency_stats(app_events(spark, data_dir))


def latency_stats_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate receive-latency percentiles per UTC day in one aggregation pass."""
    return M.latency_stats_approx(app_events(spark, data_dir))


def daily_active_devices_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct active devices per app and day (HyperLogLog)."""
    return M.daily_active_devices_approx(app_events(spark, data_dir))


def throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct log records and keys per one-minute window of broker time."""
    return M.throughput(usage_log(spark, data_dir))


def error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dead-letter counts and rates by failure reason and hour."""
    return M.error_rates(check_records(usage_log(spark, data_dir)))


def duplicate_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redeliveries, conflicting payloads, reused ids and rows landed twice in the log."""
    return M.duplicate_stats(check_records(usage_log(spark, data_dir)))


def session_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of sessions by status."""
    return M.session_quality(stored_sessions(spark, data_dir))


def reconcile_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log partition: records stored, dead-lettered, duplicate or still pending (the lag)."""
    return M.reconcile(check_records(usage_log(spark, data_dir)), app_events(spark, data_dir),
                       read_table(spark, data_dir, "dlq_records"))


def dead_letter_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dead-letter topic by failure class and source partition, and how many now pass."""
    dlq = read_table(spark, data_dir, "dlq_records")
    return M.dead_letter_summary(dlq, check_records(dlq))


def stored_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows, devices, opens and closes per UTC date and source partition."""
    return M.stored_row_counts(app_events(spark, data_dir))


def collector_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each device's collector works: last report, invalid and repeated records, missed events."""
    return M.collector_health(check_records(usage_log(spark, data_dir)), stored_sessions(spark, data_dir))


def log_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offset ranges of each log partition that are loaded, pending or absent; see also ``load.reload_range``."""
    states = coverage.offset_states(usage_log(spark, data_dir), app_events(spark, data_dir),
                                    read_table(spark, data_dir, "dlq_records"))
    return coverage.log_coverage(states)


def session_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions by status and usage under 12 choices of debounce and timeout."""
    return compare_session_rules(app_events(spark, data_dir))


def public_usage_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usage totals of at least five devices each, stored apart from personal data."""
    path = new_run_dir(spark, "public-usage")
    totals = publishing.public_usage_totals(stored_sessions(spark, data_dir))
    totals.write.parquet(path)
    return spark.read.schema(totals.schema).parquet(path)


def period_activity_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active devices and latency per app, week and month, from stored daily summaries alone."""
    path = new_run_dir(spark, "daily-activity")
    daily = publishing.daily_activity(app_events(spark, data_dir))
    daily.write.parquet(path)
    return publishing.period_activity(spark.read.schema(daily.schema).parquet(path))
