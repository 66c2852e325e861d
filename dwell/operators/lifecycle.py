"""Data management over stored events: merging collectors, lookups, export, retention, privacy."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dwell.functions.contract import SLUG_PATTERN
from dwell.functions.timeutil import instant
from dwell.schemas import RAW_COLUMNS

EVENT_COLUMNS = ["event_id", "occurred_at", "received_at", "event_type", "app", "source", "device_id"]


def merge_collectors(*frames: DataFrame) -> DataFrame:
    """One row per identity across collectors sharing the contract.

    Each frame has the event columns plus ``_rank`` (collector precedence)
    and ``_seq`` (order within a collector); the earliest ``received_at``
    wins, then the lower ``_rank``, then the lower ``_seq``.  One hash
    aggregation on the identity, with no window over a device.
    """
    union = frames[0]
    for f in frames[1:]:
        union = union.unionByName(f)
    best = union.groupBy("event_id", "occurred_at").agg(F.min_by(
        F.struct(*[c for c in EVENT_COLUMNS if c not in ("event_id", "occurred_at")]),
        F.struct("received_at", "_rank", "_seq")).alias("_w"))
    return best.select("event_id", "occurred_at", "_w.*").select(*EVENT_COLUMNS)


def lookup_event(raw: DataFrame, event_id: str) -> DataFrame:
    """Stored rows of one id (trimmed, any case); a filter the Parquet scan can use."""
    wanted = event_id.strip().lower()
    return raw.filter(F.col("event_id") == F.lit(wanted)).select(
        "event_id", "occurred_at", "event_type", "app", "device_id", "kafka_partition", "kafka_offset")


def first_event_id(raw: DataFrame) -> DataFrame:
    """The id of the row with the smallest (occurred_at, event_id), as a one-row frame."""
    return raw.agg(F.min(F.struct("occurred_at", "event_id")).alias("_m")).select("_m.event_id")


def recent_events(raw: DataFrame, n: int = 20) -> DataFrame:
    """Each device's ``n`` newest events, rank 1 the newest.

    A top-n per device: ranked inside (device, UTC hour) first, keeping at
    most ``n`` per hour, then ranked again per device over that short list,
    so a busy device is never sorted whole in one task.
    """
    order = [F.col("occurred_at").desc(), F.col("received_at").desc(), F.col("event_id").desc()]
    hour = F.date_trunc("hour", "occurred_at")
    pre = (raw.withColumn("_hour", hour)
              .withColumn("_r", F.row_number().over(Window.partitionBy("device_id", "_hour").orderBy(*order)))
              .filter(F.col("_r") <= n))
    ranked = pre.withColumn("rank", F.row_number().over(Window.partitionBy("device_id").orderBy(*order)))
    return ranked.filter(F.col("rank") <= n).select(
        "device_id", F.col("rank").cast("int"), "event_id", "occurred_at", "event_type", "app")


def export_window(raw: DataFrame, start, end) -> DataFrame:
    """Stored rows with start <= occurred_at < end, with their UTC ``event_date``."""
    s, e = instant(start), instant(end)
    return (raw.filter((F.col("occurred_at") >= s) & (F.col("occurred_at") < e))
               .select(*RAW_COLUMNS, F.to_date("occurred_at").alias("event_date")))


def apply_retention(raw: DataFrame, as_of="2026-10-10T00:00:00Z", keep_days: int = 60) -> DataFrame:
    """Each row with its UTC date and whether that whole date is past retention."""
    cutoff = F.date_sub(F.to_date(instant(as_of)), keep_days)
    return raw.select("event_id", "occurred_at", F.to_date("occurred_at").alias("event_date")) \
              .withColumn("expired", F.col("event_date") < cutoff)


def anonymize(raw: DataFrame, salt: str = "demo-salt", grain: str = "hour") -> DataFrame:
    """Salted SHA-256 pseudonyms for devices and events; times truncated to ``grain``."""
    device_hash = F.sha2(F.concat(F.lit(salt), F.lit("|"), F.col("device_id")), 256)
    event_key = F.sha2(F.concat(F.lit(salt), F.lit("|"), F.col("event_id"), F.lit("|"),
                                F.unix_micros("occurred_at").cast("string")), 256)
    return raw.select(event_key.alias("event_key"), device_hash.alias("device_hash"),
                      F.date_trunc(grain, "occurred_at").alias("occurred_at"), "event_type", "app")


def repair_events(events: DataFrame) -> DataFrame:
    """Events with ``status`` CLEAN, REPAIRED or QUARANTINED by their app, source and device id.

    A repair trims blanks, tabs and line breaks and lower-cases A to Z.  It applies only if all three
    fields are valid afterwards; a row that stays invalid, or holds a null there, keeps its values.
    """
    fields = ["app", "source", "device_id"]
    repaired = {c: F.translate(F.btrim(F.col(c), F.lit(" \t\r\n")), string.ascii_uppercase, string.ascii_lowercase)
                for c in fields}

    def valid(values: list[Column]) -> Column:
        app, source, device = (v.rlike(SLUG_PATTERN) for v in values)
        return F.coalesce(app & source & device, F.lit(False))

    status = (F.when(valid([F.col(c) for c in fields]), "CLEAN")
               .when(valid(list(repaired.values())), "REPAIRED").otherwise("QUARANTINED"))
    return events.withColumn("status", status).withColumns(
        {c: F.when(F.col("status") == "REPAIRED", repaired[c]).otherwise(F.col(c)) for c in fields})
