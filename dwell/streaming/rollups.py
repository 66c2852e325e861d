"""Rollups kept current as sessions finish on a stream.

Each micro-batch of finished sessions is stored (skipping sessions already
stored), then the minute, hourly and daily rows of every date those sessions
touch are recomputed from all stored sessions overlapping the dates and
written over those date partitions.  Totals are recomputed, never
incremented, so a retried batch cannot double-count.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from dwell.plans.session_jobs import write_rollups
from dwell.schemas import ROLLUPS, SESSION_COLUMNS
from dwell.sources.store import SessionStore, _ensure_table, read_rollup, without_known
from dwell.streaming.runner import run_batches


class RollupStream:
    def __init__(self, spark: SparkSession, root: str, tz: str = "UTC"):
        self.spark, self.root, self.tz = spark, root, tz
        self.sessions = SessionStore(spark, os.path.join(root, "sessions"), tz)
        _ensure_table(spark, os.path.join(root, "usage_daily"), ROLLUPS["usage_daily"], ["local_date"])

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        identity = ["session_id", "first_event_at"]
        batch = batch.select(*SESSION_COLUMNS)
        dates = self.sessions.dates_of(batch)
        if not dates:
            return
        self.sessions.append(without_known(batch, self.sessions.since(dates[0], dates[-1]), identity), once=True)
        write_rollups(self.sessions.on_dates(dates), self.root, tz=self.tz, dates=dates)

    def daily(self) -> DataFrame:
        return read_rollup(self.spark, self.root, "usage_daily")

    def run(self, sessions: DataFrame, checkpoint: str, **trigger):
        return run_batches(sessions, self.handle, checkpoint, **trigger)
