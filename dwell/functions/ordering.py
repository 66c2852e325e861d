"""Event order per key, shared by sessions and live status.

Events of one (device_id, app) are ordered by ``occurred_at``, then the log
position ``(kafka_partition, kafka_offset)``, then ``event_id``, with nulls
last.  The order is expressed both as window sort columns and as one struct
whose natural comparison gives the same order, for ``min_by``/``max_by``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_TIEBREAK = ["kafka_partition", "kafka_offset", "event_id"]


def sort_columns(tiebreak: list[str] = DEFAULT_TIEBREAK) -> list[Column]:
    return [F.col("occurred_at").asc_nulls_last()] + [F.col(c).asc_nulls_last() for c in tiebreak]


def order_struct(tiebreak: list[str] = DEFAULT_TIEBREAK) -> Column:
    """A struct comparing like :func:`sort_columns`; a null field sorts after every value."""
    parts: list[Column] = [F.col("occurred_at").isNull(), F.col("occurred_at")]
    for c in tiebreak:
        parts += [F.col(c).isNull(), F.col(c)]
    return F.struct(*[p.alias(f"_o{i}") for i, p in enumerate(parts)])
