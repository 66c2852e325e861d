"""Sessions built continuously from an event stream.

Events are read in arrival order.  An event that occurred more than ``lateness`` before the latest one
received earlier is too late and left to :func:`rebuild`.  This is judged row by row, so it does not
depend on how the input falls into micro-batches.  After each micro-batch the keys it touched, plus keys
still holding an unfinished session, are sessionized again over their stored events, and sessions that no
event within ``lateness`` can change any more are emitted once:

- COMPLETED and UNMATCHED_CLOSE once their last event is below the watermark;
- SUPERSEDED once the next session's start is below it;
- ABANDONED once ``timeout`` after the last OPEN is below it (the timer).

The state (accepted events, progress, keys with unfinished sessions, emitted sessions) lives in tables,
and each step skips what a retried batch already wrote.  A run that stops can be resumed; only
:meth:`SessionStream.end_input` declares that nothing more will come and emits what is final then.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from dwell.config import kept
from dwell.functions.timeutil import micros
from dwell.operators.sessions import (ABANDONED, ACTIVE, COMPLETED, KEY, SUPERSEDED, UNMATCHED_CLOSE,
                                      sessionize)
from dwell.schemas import RAW_COLUMNS, SESSION, SESSION_COLUMNS
from dwell.sources.store import EventStore, _ensure_table, without_known
from dwell.streaming.runner import run_batches, table_exists

#: Up to each batch: the last arrival, the latest event, and the latest event among earlier arrivals.
PROGRESS = StructType([StructField(name, LongType()) for name in ("batch_id", "received_us", "max_us", "before_us")])


def late_times(rows: DataFrame, lateness, seen: Row | None = None, cell="1m") -> DataFrame:
    """``received_at, occurred_at`` of ``rows`` that occurred over ``lateness`` before the latest event received earlier.

    ``seen`` (a row of ``PROGRESS``) stands for what came before ``rows``.  The running maximum is taken
    within ``cell`` of arrival time and carried over from cell to cell, so no window holds all rows.
    """
    times = rows.select("received_at", "occurred_at", F.unix_micros("occurred_at").alias("_t"), F.unix_micros("received_at").alias("_r"))
    times = times.withColumn("_cell", F.floor(F.col("_r") / F.lit(micros(cell))))
    cells = times.groupBy("_cell").agg(F.max("_t").alias("_most")).select(
        "_cell", F.max("_most").over(Window.orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)).alias("_cells_before"))
    within = Window.partitionBy("_cell").orderBy("_r").rangeBetween(Window.unboundedPreceding, -1)
    carried = F.lit(None).cast("long") if seen is None else (
        F.when(F.col("_r") > seen.received_us, F.lit(seen.max_us)).otherwise(F.lit(seen.before_us).cast("long")))
    latest = F.greatest("_before", "_cells_before", carried)
    late = (times.withColumn("_before", F.max("_t").over(within)).join(cells, "_cell")
                 .filter(F.col("_t") < latest - F.lit(micros(lateness)))
                 .select("received_at", "occurred_at").distinct())
    return kept(late, "late")


def without(rows: DataFrame, late: DataFrame) -> DataFrame:
    return rows.join(late, ["received_at", "occurred_at"], "left_anti").select(*rows.columns)


class SessionStream:
    def __init__(self, spark: SparkSession, root: str, debounce="5s", timeout="4h", lateness="1d"):
        self.spark = spark
        self.root = root
        self.debounce, self.timeout = debounce, timeout
        self.lateness, self.timeout_us = lateness, micros(timeout)
        self.events = EventStore(spark, os.path.join(root, "events"))
        self.progress_path = os.path.join(root, "progress")
        self.sessions_path = os.path.join(root, "sessions")
        self.open_path = os.path.join(root, "open_keys")
        _ensure_table(spark, self.progress_path, PROGRESS, None)
        _ensure_table(spark, self.sessions_path, SESSION, None)

    # -- state ---------------------------------------------------------------
    def _progress(self) -> DataFrame:
        return self.spark.read.schema(PROGRESS).parquet(self.progress_path)

    def _seen(self, batch_id: int) -> Row | None:
        """The progress up to the latest batch before ``batch_id``."""
        return self._progress().filter(F.col("batch_id") < batch_id).orderBy(F.desc("batch_id")).first()

    def _advance(self, batch: DataFrame, batch_id: int, seen: Row | None) -> Row | None:
        received, occurred = F.unix_micros("received_at"), F.unix_micros("occurred_at")
        last = batch.agg(F.max(received)).first()[0]
        if last is None:
            return seen
        latest, earlier = batch.agg(F.max(occurred), F.max(F.when(received < last, occurred))).first()
        if seen is not None:
            earlier = _greatest(earlier, seen.max_us if last > seen.received_us else seen.before_us)
            latest, last = max(latest, seen.max_us), max(last, seen.received_us)
        return Row(batch_id=batch_id, received_us=last, max_us=latest, before_us=earlier)

    def emitted(self) -> DataFrame:
        return self.spark.read.schema(SESSION).parquet(self.sessions_path)

    def _open_keys(self, batch_id: int) -> DataFrame | None:
        """Keys with unfinished sessions after the latest batch before ``batch_id``, with
        ``resume_us``: the first event of their earliest unfinished session."""
        if not table_exists(self.spark, self.open_path):
            return None
        opened = self.spark.read.parquet(self.open_path)
        latest = opened.filter(F.col("batch_id") < batch_id).agg(F.max("batch_id")).first()[0]
        if latest is None:
            return None
        return opened.filter(F.col("batch_id") == latest).select(*KEY, "resume_us")

    # -- one micro-batch ------------------------------------------------------
    def _final(self, watermark_us: int | None) -> Column:
        """Whether a session can no longer change."""
        if watermark_us is None:
            return F.col("status") != ACTIVE
        wm = F.lit(watermark_us)
        ended = F.col("status").isin(COMPLETED, UNMATCHED_CLOSE) & (F.col("last_event_us") < wm)
        superseded = (F.col("status") == SUPERSEDED) & (F.col("next_group_us") < wm)
        abandoned = (F.col("status") == ABANDONED) & (F.col("last_event_us") + F.lit(self.timeout_us) < wm)
        return F.coalesce(ended | superseded | abandoned, F.lit(False))

    def _emit(self, bounds: DataFrame, as_of_us: int, watermark_us: int | None, batch_id: int) -> None:
        """Sessionize each key of ``bounds`` from its ``resume_us`` on and emit what is final.

        Sessions starting before a key's resume point are final and emitted
        already; events within ``timeout + debounce`` before it are read as
        context, since an older event cannot join a session starting there.
        """
        margin = self.timeout_us + micros(self.debounce)
        bounds = kept(bounds.groupBy(*KEY).agg(F.min("resume_us").alias("resume_us")), "bounds")
        low = bounds.agg(F.min("resume_us")).first()[0]
        if low is None:
            return
        first_date = F.to_date(F.timestamp_micros(F.lit(low - margin)))
        stored = (self.events.read().filter(F.col("event_date") >= first_date)
                      .join(bounds, KEY)
                      .filter(F.unix_micros("occurred_at") >= F.col("resume_us") - F.lit(margin)))
        sessions = sessionize(stored, as_of=F.timestamp_micros(F.lit(as_of_us)), debounce=self.debounce,
                              timeout=self.timeout, keep_extent=True)
        sessions = (sessions.join(bounds, KEY)
                            .filter(F.unix_micros("first_event_at") >= F.col("resume_us"))
                            .withColumn("final", self._final(watermark_us)).drop("resume_us"))
        new = without_known(sessions.filter("final").select(*SESSION_COLUMNS),
                            self.emitted().filter(F.col("first_event_at") >= F.timestamp_micros(F.lit(low))),
                            ["session_id", "first_event_at"])
        new.write.mode("append").parquet(self.sessions_path)
        unfinished = sessions.filter("not final")
        (unfinished.groupBy(*KEY).agg(F.min(F.unix_micros("first_event_at")).alias("resume_us"))
                   .withColumn("batch_id", F.lit(batch_id))
                   .write.mode("overwrite").parquet(os.path.join(self.open_path, f"batch_id={batch_id}")))

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        seen = self._seen(batch_id)
        # Who was active when is asked several times: keep these columns, which are a small part of the rows.
        times = kept(batch.select("received_at", "occurred_at", *KEY), "times")
        now = self._advance(times, batch_id, seen)
        if now is None:
            return
        late = late_times(times, self.lateness, seen)
        occurred = F.unix_micros("occurred_at")
        keys = kept(without(times, late).groupBy(*KEY).agg(F.min(occurred).alias("resume_us"), F.max(occurred).alias("last_us")), "keys")
        first, last = keys.agg(F.min("resume_us"), F.max("last_us")).first()
        if first is not None:
            self.events.append(without_known(without(batch.select(*RAW_COLUMNS), late), self.events.identities_between(first, last), ["event_id", "occurred_at"]))
        bounds = keys.drop("last_us")
        still_open = self._open_keys(batch_id)
        if still_open is not None:
            bounds = bounds.unionByName(still_open)
        self._emit(bounds, now.max_us, now.max_us - micros(self.lateness), batch_id)
        if self._progress().filter(F.col("batch_id") == batch_id).isEmpty():
            progress = now.asDict() | {"batch_id": batch_id}
            self.spark.createDataFrame([progress], PROGRESS).write.mode("append").parquet(self.progress_path)

    def end_input(self) -> None:
        """Declare that no more events will come: emit every session with a final status as of the last event."""
        last = self._seen(1 << 62)
        keys = None if last is None else self._open_keys(last.batch_id + 1)
        if keys is not None:
            self._emit(keys, last.max_us, None, last.batch_id + 1)

    def run(self, events: DataFrame, checkpoint: str, **trigger):
        return run_batches(events, self.handle, checkpoint, **trigger)


def _greatest(*values: int | None) -> int | None:
    return max((value for value in values if value is not None), default=None)
