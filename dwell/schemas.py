"""Fixed schemas of every table the package reads or writes.

Sources are always read with these schemas, never inferred, so a drifting
file fails loudly instead of changing types downstream.
"""

from pyspark.sql.types import (
    ArrayType, BinaryType, BooleanType, DateType, DoubleType, IntegerType,
    LongType, StringType, StructField, StructType, TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Log records in the layout of Spark's Kafka source.
ENVELOPE = _struct(
    ("key", BinaryType()), ("value", BinaryType()), ("topic", StringType()),
    ("partition", IntegerType()), ("offset", LongType()), ("timestamp", TimestampType()),
)

# The stored raw table, unique on (event_id, occurred_at).
RAW_EVENT = _struct(
    ("event_id", StringType()), ("occurred_at", TimestampType()),
    ("received_at", TimestampType()), ("event_type", StringType()),
    ("app", StringType()), ("source", StringType()), ("device_id", StringType()),
    ("kafka_partition", IntegerType()), ("kafka_offset", LongType()),
    ("created_at", TimestampType()),
)
RAW_COLUMNS = [f.name for f in RAW_EVENT.fields]

# The dead-letter topic as written by the earlier processor.
DLQ_RECORD = _struct(
    ("key", BinaryType()), ("value", BinaryType()), ("topic", StringType()),
    ("partition", IntegerType()), ("offset", LongType()), ("timestamp", TimestampType()),
    ("original_topic", StringType()), ("original_partition", IntegerType()),
    ("original_offset", LongType()), ("original_timestamp", TimestampType()),
    ("exception_class", StringType()), ("exception_message", StringType()),
)

# Dead letters written by this package: the source record plus the failure.
DEAD_LETTER = _struct(
    ("topic", StringType()), ("partition", IntegerType()), ("offset", LongType()),
    ("key", BinaryType()), ("value", BinaryType()), ("timestamp", TimestampType()),
    ("reason", StringType()), ("violations", ArrayType(StringType())),
    ("failed_at", TimestampType()),
)
DEAD_LETTER_COLUMNS = [f.name for f in DEAD_LETTER.fields]

API_REQUEST = _struct(
    ("request_id", LongType()), ("received_at", TimestampType()),
    ("token_ok", BooleanType()), ("content_type", StringType()), ("body", StringType()),
)

FOCUS_PERIOD = _struct(
    ("device_id", StringType()), ("label", StringType()),
    ("start_at", TimestampType()), ("end_at", TimestampType()),
)

DAY_SCORE = _struct(
    ("device_id", StringType()), ("local_date", DateType()),
    ("score", DoubleType()), ("noted_at", TimestampType()),
)

SESSION = _struct(
    ("session_id", StringType()), ("first_event_at", TimestampType()),
    ("device_id", StringType()), ("app", StringType()),
    ("started_at", TimestampType()), ("ended_at", TimestampType()),
    ("duration_us", LongType()), ("status", StringType()),
    ("duplicate_opens", IntegerType()), ("session_date", DateType()),
)
SESSION_COLUMNS = [f.name for f in SESSION.fields]

_TOTALS = [("usage_us", LongType()), ("session_count", LongType()), ("open_count", LongType())]
_KEY = [("device_id", StringType()), ("app", StringType())]

# The stored rollups, each with the date it is partitioned by.
ROLLUPS: dict[str, StructType] = {
    "usage_minute": _struct(*_KEY, ("bucket_start", TimestampType()), *_TOTALS, ("bucket_date", DateType())),
    "usage_hourly": _struct(*_KEY, ("bucket_start", TimestampType()), ("local_hour", IntegerType()), *_TOTALS,
                            ("bucket_date", DateType())),
    "usage_daily": _struct(*_KEY, ("local_date", DateType()), *_TOTALS, ("completed_duration_us", LongType()),
                           ("max_session_us", LongType())),
}
DAILY_COLUMNS = ROLLUPS["usage_daily"].names

TABLE_SCHEMAS: dict[str, StructType] = {
    "usage_log": ENVELOPE,
    "app_events": RAW_EVENT,
    "dlq_records": DLQ_RECORD,
    "api_requests": API_REQUEST,
    "focus_periods": FOCUS_PERIOD,
    "day_scores": DAY_SCORE,
}
