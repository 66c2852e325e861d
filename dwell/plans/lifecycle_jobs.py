"""Data-management jobs: merging collectors, lookups, export, retention, anonymisation, API."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwell.config import new_run_dir
from dwell.operators import api, lifecycle as L
from dwell.plans.common import app_events
from dwell.plans.load import load_log
from dwell.operators.sessions import sessionize
from dwell.sources.store import DeadLetterStore, EventStore, write_partitioned
from dwell.sources.tables import read_table

API_TOPIC = "app-usage.raw.v1"
API_PARTITIONS = 12


def merge_collectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored events and events accepted through the API, one row per identity."""
    stored = app_events(spark, data_dir).select(
        *L.EVENT_COLUMNS, F.lit(0).alias("_rank"), F.lit(0).cast("long").alias("_seq"))
    accepted = (api.admit(read_table(spark, data_dir, "api_requests")).filter(F.col("status") == 202)
                .select(*L.EVENT_COLUMNS, F.lit(1).alias("_rank"), F.col("request_id").alias("_seq")))
    return L.merge_collectors(stored, accepted)


def lookup_event(spark: SparkSession, data_dir: str, event_id: str | None = None) -> DataFrame:
    """Stored rows of one id; by default the id of the earliest stored row."""
    raw = app_events(spark, data_dir)
    if event_id is None:
        event_id = L.first_event_id(raw).first()[0] or ""
    return L.lookup_event(raw, event_id)


def recent_events(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The 20 newest stored events of every device."""
    return L.recent_events(app_events(spark, data_dir), n)


def export_history(spark: SparkSession, data_dir: str, start="2026-09-01", end="2026-10-01") -> DataFrame:
    """Write a period of stored events partitioned by event date and read it back."""
    path = os.path.join(new_run_dir(spark, "export"), "events")
    rows = L.export_window(app_events(spark, data_dir), start, end)
    write_partitioned(rows, path, "event_date", ["device_id", "occurred_at"], mode="overwrite")
    return spark.read.schema(rows.schema).parquet(path)


def apply_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag expired events and drop their date partitions from a store loaded in this run.

    Only whole ``event_date`` folders go; the files of retained dates are not touched.
    """
    store = os.path.join(new_run_dir(spark, "retention"), "raw")
    write_partitioned(app_events(spark, data_dir).withColumn("event_date", F.to_date("occurred_at")),
                      store, "event_date", ["device_id", "occurred_at"], mode="overwrite")
    flagged = L.apply_retention(app_events(spark, data_dir))
    expired = flagged.filter("expired").select("event_date").distinct().collect()
    path_of = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = path_of(store).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for row in expired:
        files.delete(path_of(f"{store}/event_date={row['event_date']}"), True)
    return flagged


def anonymize_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored events with salted SHA-256 pseudonyms and hour-truncated times, for sharing."""
    return L.anonymize(app_events(spark, data_dir))


def admit_api_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each API request's outcome: accepted (202), invalid (400), unauthenticated (401) or wrong media type (415)."""
    return api.admit_api_requests(read_table(spark, data_dir, "api_requests"))


def _published(spark: SparkSession, data_dir: str) -> DataFrame:
    accepted = api.admit(read_table(spark, data_dir, "api_requests")).filter(F.col("status") == 202)
    return api.publish_records(accepted)


def publish_accepted_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish accepted events as keyed records to a log folder; returns the records."""
    path = os.path.join(new_run_dir(spark, "published"), "log")
    log = api.to_log_layout(_published(spark, data_dir), API_TOPIC, API_PARTITIONS)
    # Range-partitioned on (partition, offset): files stay in log order and a busy
    # partition is written by several tasks.
    (log.repartitionByRange("partition", "offset").sortWithinPartitions("partition", "offset")
        .write.partitionBy("partition").parquet(path))
    return spark.read.schema(log.schema).parquet(path).select("request_id", "key", "value")


def sessions_from_api(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admit, publish, load into an empty store and sessionize the loaded events."""
    run = new_run_dir(spark, "from_api")
    records = _published(spark, data_dir).select(
        "key", "value", F.lit(API_TOPIC).alias("topic"),
        F.lit(0).alias("partition"), F.col("request_id").alias("offset"),
        F.col("received_at").alias("timestamp"))
    store = EventStore(spark, os.path.join(run, "raw"))
    dead = DeadLetterStore(spark, os.path.join(run, "dead_letters"))
    load_log(records, store, dead)
    events = store.read().withColumnRenamed("kafka_offset", "request_id")
    return sessionize(events, tiebreak=["request_id", "event_id"])


def repair_stored_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write clean and repaired events to a new store by date and the rest to quarantine; returns both."""
    run = new_run_dir(spark, "repair")
    checked = L.repair_events(app_events(spark, data_dir)).withColumn("event_date", F.to_date("occurred_at"))
    usable = F.col("status") != "QUARANTINED"
    parts = []
    for name, rows in (("raw", checked.filter(usable)), ("quarantine", checked.filter(~usable))):
        path = os.path.join(run, name)
        write_partitioned(rows, path, "event_date", ["device_id", "occurred_at"])
        parts.append(spark.read.schema(checked.schema).parquet(path))
    return parts[0].unionByName(parts[1]).select(
        "event_id", "occurred_at", "event_type", "app", "source", "device_id", "status")
