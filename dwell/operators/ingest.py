"""Decoding, validation, deduplication and insert-if-absent for the raw log.

The path of one log record: decode the JSON payload, check it against the
contract (or the laxer storage rules), split valid from failing records, keep
the first arrival of each event identity, and keep only identities the store
does not hold yet.  All steps are narrow until the identity aggregation and
the anti-join against the store, which are the two shuffles of a load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwell.functions import contract as C

RECORD_ID = ["topic", "partition", "offset"]
IDENTITY = ["event_id", "occurred_at"]
EVENT_FIELDS = ["event_id", "occurred_at", "event_type", "app", "source", "device_id"]


def _payload_text() -> Column:
    return F.col("value").cast("string")


def check_records(envelopes: DataFrame, profile: str = "contract") -> DataFrame:
    """Envelopes with typed event fields, ``parsed``, ``violations``, ``reason`` and ``valid``.

    ``profile="contract"`` applies the event contract plus the key check;
    ``"storage"`` applies the stored table's laxer rules.  Nothing is dropped.
    """
    out = C.with_checks(envelopes, _payload_text(), F.col("key"), profile)
    return out.select(*envelopes.columns, "parsed", *C.EVENT_FIELD_NAMES, "violations", "valid",
                      F.get(F.col("violations"), 0).alias("reason"), "key_mismatch")


def decode_events(envelopes: DataFrame) -> DataFrame:
    """Typed fields of every record, nothing rejected, original bytes kept."""
    checked = check_records(envelopes)
    return checked.select(
        "topic", "partition", "offset", "timestamp",
        F.col("key").cast("string").alias("key_text"),
        "parsed", *C.EVENT_FIELD_NAMES, "value",
    )


def validate_events(envelopes: DataFrame) -> DataFrame:
    """Each distinct record's contract violations, in check order, and whether it is valid."""
    checked = check_records(envelopes)
    return (checked.select(*RECORD_ID, "valid", "violations")
                   .dropDuplicates(RECORD_ID))


def key_mismatches(envelopes: DataFrame) -> DataFrame:
    """Distinct parsed records whose key is null or differs from the payload's deviceId."""
    checked = check_records(envelopes)
    return (checked.filter("key_mismatch")
                   .select(*RECORD_ID, F.col("key").cast("string").alias("key_text"), "device_id")
                   .dropDuplicates(RECORD_ID))


def _first_by_arrival(valid: DataFrame, order: list[str], carry: list[str],
                      extra_aggs: list[Column] = ()) -> DataFrame:
    """One row per identity, the fields of its earliest record by ``order``."""
    rec = F.struct(*[F.col(c) for c in carry])
    ordering = F.struct(*[F.col(c) for c in order])
    agg = valid.groupBy(*IDENTITY).agg(F.min_by(rec, ordering).alias("_first"), *extra_aggs)
    return agg.select(*IDENTITY, "_first.*", *[a for a in agg.columns if a not in (*IDENTITY, "_first")])


def first_arrivals(checked: DataFrame) -> DataFrame:
    """First valid record of each identity (lower-case id, instant) and how many records it had."""
    valid = checked.filter("valid")
    out = _first_by_arrival(
        valid, ["timestamp", "partition", "offset"],
        ["event_type", "app", "source", "device_id", "partition", "offset", "timestamp"],
        [F.count_distinct(*RECORD_ID).alias("copies")])
    return out.select(*EVENT_FIELDS, F.col("partition").alias("kafka_partition"),
                      F.col("offset").alias("kafka_offset"),
                      F.col("timestamp").alias("first_timestamp"), "copies")


def first_records(checked: DataFrame) -> DataFrame:
    """First valid record per identity, with its log position, for loading."""
    valid = checked.filter("valid")
    out = _first_by_arrival(
        valid, ["timestamp", "partition", "offset"],
        ["event_type", "app", "source", "device_id", "partition", "offset", "timestamp"])
    return out.select(*EVENT_FIELDS, F.col("partition").alias("kafka_partition"),
                      F.col("offset").alias("kafka_offset"), F.col("timestamp").alias("logged_at"))


def replayable_records(checked: DataFrame) -> DataFrame:
    """Dead letters that pass every check now: the earliest per identity, at its position in the source log."""
    first = _first_by_arrival(
        checked.filter("valid"),
        ["original_timestamp", "original_topic", "original_partition", "original_offset", *RECORD_ID],
        ["event_type", "app", "source", "device_id", "original_partition", "original_offset"])
    return first.select(*EVENT_FIELDS, F.col("original_partition").alias("kafka_partition"),
                        F.col("original_offset").alias("kafka_offset"))


def new_events(candidates: DataFrame, stored_identities: DataFrame) -> DataFrame:
    """Insert-if-absent: candidates whose identity the store does not hold."""
    return candidates.join(stored_identities.select(*IDENTITY), IDENTITY, "left_anti")


def to_raw_rows(events: DataFrame, clock: Column | None = None) -> DataFrame:
    """Rows of the stored table: load time as ``received_at`` and ``created_at``; ``logged_at`` stays if known."""
    now = clock if clock is not None else F.current_timestamp()
    return events.select(
        "event_id", "occurred_at", now.alias("received_at"), "event_type", "app", "source",
        "device_id", F.col("kafka_partition").cast("int"), F.col("kafka_offset").cast("long"),
        now.alias("created_at"), *[c for c in events.columns if c == "logged_at"],
    )


def failed_records(checked: DataFrame, already: DataFrame | None = None) -> DataFrame:
    """Distinct failing records, minus those already dead-lettered by (topic, partition, offset)."""
    failed = (checked.filter(~F.col("valid"))
                     .select(*RECORD_ID, "key", "value", "timestamp", "reason", "violations")
                     .dropDuplicates(RECORD_ID))
    if already is not None:
        failed = failed.join(already.select(*RECORD_ID).distinct(), RECORD_ID, "left_anti")
    return failed


def dlq_positions(dlq_records: DataFrame) -> DataFrame:
    """Source positions of records in an existing dead-letter topic."""
    return dlq_records.select(F.col("original_topic").alias("topic"),
                              F.col("original_partition").alias("partition"),
                              F.col("original_offset").alias("offset"))
