"""Bulk admission of API request bodies and publication to the raw log.

A request is accepted (202) when the collector token matched, the media
type is JSON and the body meets the event contract; otherwise it gets 401,
415 or 400, checked in that order.  Accepted events are published as keyed
JSON records so that one device's events stay in one partition, in arrival
order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dwell.functions import contract as C

JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"


def admit(requests: DataFrame) -> DataFrame:
    """Requests with ``status`` and, when accepted, the typed event fields."""
    media = F.lower(F.trim(F.split(F.col("content_type"), ";").getItem(0)))
    status = (F.when(~F.col("token_ok"), F.lit(401))
               .when(F.col("content_type").isNull() | (media != "application/json"), F.lit(415))
               .when(~F.col("valid"), F.lit(400))
               .otherwise(F.lit(202)))
    out = C.with_checks(requests, F.col("body")).withColumn("status", status)
    return out.select("request_id", "received_at", "status", *C.EVENT_FIELD_NAMES)


def admit_api_requests(requests: DataFrame) -> DataFrame:
    adm = admit(requests)
    return adm.select("request_id", F.col("status").cast("int"),
                      F.when(F.col("status") == 202, F.col("event_id")).alias("event_id"))


def encode_value(occurred_at: Column | None = None) -> Column:
    """The record value: the six keys in contract order, id lower-cased, instant in UTC."""
    occurred = F.date_format(occurred_at if occurred_at is not None else F.col("occurred_at"),
                             JSON_TIMESTAMP_FORMAT)
    payload = F.struct(F.col("event_id").alias("eventId"), occurred.alias("occurredAt"),
                       F.col("event_type").alias("eventType"), F.col("app").alias("app"),
                       F.col("source").alias("source"), F.col("device_id").alias("deviceId"))
    return F.encode(F.to_json(payload), "UTF-8")


def publish_records(accepted: DataFrame) -> DataFrame:
    """Keyed records for accepted requests: key is the device id, value the JSON event."""
    return accepted.select("request_id", "received_at", F.encode(F.col("device_id"), "UTF-8").alias("key"),
                           encode_value().alias("value"), "device_id")


def to_log_layout(records: DataFrame, topic: str, partitions: int) -> DataFrame:
    """Place records on ``partitions`` by device, offsets in arrival order within each.

    The partition is a hash of the key (a device never spans two).  Offsets
    are positions in (received_at, request_id) order, found in two levels:
    row numbers inside (partition, hour) plus the counts of earlier hours from
    a small per-(partition, hour) table, so no partition is ordered whole in
    one task.
    """
    part = F.pmod(F.xxhash64("key"), F.lit(partitions)).cast("int")
    placed = records.withColumn("partition", part).withColumn("_h", F.date_trunc("hour", "received_at"))
    counts = placed.groupBy("partition", "_h").agg(F.count(F.lit(1)).alias("_n"))
    counts = counts.withColumn("_before", F.coalesce(F.sum("_n").over(
        Window.partitionBy("partition").orderBy("_h").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    w = Window.partitionBy("partition", "_h").orderBy("received_at", "request_id")
    ranked = placed.join(counts.select("partition", "_h", "_before"), ["partition", "_h"])
    return ranked.select("key", "value", F.lit(topic).alias("topic"), "partition",
                         (F.col("_before") + F.row_number().over(w) - 1).cast("long").alias("offset"),
                         F.col("received_at").alias("timestamp"), "request_id")
