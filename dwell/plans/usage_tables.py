"""Stored sessions and rollups that outlive a run and are brought up to date after each load."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from dwell.config import kept
from dwell.functions.timeutil import date_lit, micros
from dwell.operators.ingest import dlq_positions
from dwell.operators.sessions import ACTIVE, EVENT_COLUMNS, KEY, sessionize
from dwell.plans.common import usage_log
from dwell.plans.ingest_jobs import event_stores
from dwell.plans.load import load_log
from dwell.plans.session_jobs import write_rollups
from dwell.schemas import RAW_EVENT, ROLLUPS, SESSION_COLUMNS
from dwell.sources.store import DeadLetterStore, EventStore, SessionStore, _ensure_table, read_rollup
from dwell.sources.tables import read_table

COMPARED = ["usage_us", "session_count", "open_count", "completed_duration_us", "max_session_us"]
#: Refreshes that are complete, with the latest event that their sessions know of.
DONE = StructType([StructField("load", StringType()), StructField("as_of_us", LongType())])
ADDED = StructType(RAW_EVENT.fields + [StructField("load", StringType())])
UNFINISHED = StructType([StructField("device_id", StringType()), StructField("app", StringType()),
                         StructField("lo_us", LongType()), StructField("load", StringType())])


def differences(old: DataFrame, new: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows only ``old`` has and those only ``new`` has, copies counted, from one comparison of both."""
    both = old.withColumn("_n", F.lit(-1)).unionByName(new.withColumn("_n", F.lit(1)))
    changed = kept(both.groupBy(*old.columns).agg(F.sum("_n").alias("_n")).filter("_n <> 0")
                       .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.abs("_n")))), "changed")
    return tuple(changed.filter(side).select(*old.columns) for side in ("_n < 0", "_n > 0"))


class UsageTables:
    """Sessions by covered date and rollups by date of an event store, below ``root``.

    A load first notes the rows it adds, then stores them, then refreshes what they change.  A run that
    stops in between is completed by the next one.  Only dates whose sessions differ are rewritten.
    """

    def __init__(self, spark: SparkSession, root: str, events: EventStore, debounce="5s", timeout="4h"):
        self.spark, self.root, self.events = spark, root, events
        self.rules = {"debounce": debounce, "timeout": timeout}
        self.sessions = SessionStore(spark, os.path.join(root, "sessions"))
        self.added_path, self.done_path, self.open_path = (
            os.path.join(root, name) for name in ("added", "refreshed", "unfinished"))
        _ensure_table(spark, self.done_path, DONE, None)
        _ensure_table(spark, self.added_path, ADDED, None)
        for name, schema in ROLLUPS.items():
            _ensure_table(spark, os.path.join(root, name), schema, ["local_date" if name == "usage_daily" else "bucket_date"])

    def build(self) -> None:
        """Fill the empty tables from every stored event."""
        events = self.events.read()
        sessions = kept(sessionize(events, **self.rules), "sessions")
        self.sessions.append(sessions)
        write_rollups(sessions, self.root)
        latest = events.agg(F.max(F.unix_micros("occurred_at"))).first()[0]
        self._finish([f"build-{uuid.uuid4().hex}"], latest, sessions)

    def daily(self) -> DataFrame:
        return read_rollup(self.spark, self.root, "usage_daily")

    def load(self, envelopes: DataFrame, dead: DeadLetterStore, known_dead: DataFrame | None = None) -> DataFrame:
        """Load log records and refresh the tables; returns the daily totals that changed (see :meth:`refresh`)."""
        name = uuid.uuid4().hex

        def note(rows: DataFrame) -> None:
            rows.withColumn("load", F.lit(name)).write.mode("append").parquet(self.added_path)

        load_log(envelopes, self.events, dead, known_dead, before_append=note)
        return self.refresh()

    def _done(self) -> DataFrame:
        return self.spark.read.schema(DONE).parquet(self.done_path)

    def _waiting(self) -> DataFrame:
        """Rows of loads whose refresh is not complete, with their ``load``."""
        return self.spark.read.schema(ADDED).parquet(self.added_path).join(self._done().select("load"), "load", "left_anti")

    def _finish(self, loads: list[str], as_of_us: int | None, sessions: DataFrame) -> None:
        """Remember the keys with an active session, which more time alone can change, then mark ``loads`` as done."""
        active = sessions.filter(F.col("status") == ACTIVE).groupBy(*KEY).agg(
            F.min(F.unix_micros("first_event_at")).alias("lo_us"))
        active.write.mode("overwrite").parquet(os.path.join(self.open_path, f"load={loads[-1]}"))
        self.spark.createDataFrame([(load, as_of_us) for load in loads], DONE).coalesce(1).write.mode("append").parquet(self.done_path)

    def refresh(self) -> DataFrame:
        """Bring sessions and rollups up to date with the rows added since the last complete refresh.

        Returns ``device_id, app, local_date, old_usage_us, usage_us, old_open_count, open_count`` for
        every daily row that is new, gone or has any total changed; a missing side counts as 0.
        """
        waiting = self._waiting().checkpoint(eager=True)
        loads = sorted(row[0] for row in waiting.select("load").distinct().collect())
        if not loads:
            return self._report(self.daily().limit(0), self.daily().limit(0))
        t = F.unix_micros("occurred_at")
        first, last = waiting.agg(F.min(t), F.max(t)).first()
        self.events.append(waiting.join(self.events.identities_between(first, last), ["event_id", "occurred_at"], "left_anti"))

        before = self._done().orderBy(F.desc_nulls_last("as_of_us")).first()
        as_of_us = max(last, before.as_of_us or last) if before else last
        bounds = waiting.groupBy(*KEY).agg(F.min(t).alias("lo_us"))
        if before is not None:
            unfinished = self.spark.read.schema(UNFINISHED).parquet(self.open_path).filter(F.col("load") == before.load)
            bounds = bounds.unionByName(unfinished.drop("load")).groupBy(*KEY).agg(F.min("lo_us").alias("lo_us"))
        margin = micros(self.rules["timeout"]) + micros(self.rules["debounce"])
        history = kept(self.events.session_history(bounds, margin).select(*EVENT_COLUMNS), "history")
        fresh = kept(sessionize(history, F.timestamp_micros(F.lit(as_of_us)), **self.rules), "sessions")

        since = history.groupBy(*KEY).agg(F.min("occurred_at").alias("_since")).checkpoint(eager=True)
        earliest = since.agg(F.to_date(F.min("_since"))).first()[0]
        stored = (self.sessions.since(earliest).join(since, KEY)
                      .filter(F.col("first_event_at") >= F.col("_since")).select(*SESSION_COLUMNS))
        gone, come = differences(stored, fresh)
        dates = self.sessions.dates_of(gone.unionByName(come))
        touched = F.col("local_date").isin(*map(date_lit, dates)) if dates else F.lit(False)
        old = self.daily().filter(touched).checkpoint(eager=True)
        if dates:
            self.sessions.replace(gone, come, dates)
            write_rollups(self.sessions.on_dates(dates), self.root, dates=dates)
        report = self._report(old, self.daily().filter(touched)).checkpoint(eager=True)
        self._finish(loads, as_of_us, fresh)
        return report

    @staticmethod
    def _report(old: DataFrame, new: DataFrame) -> DataFrame:
        identity = [*KEY, "local_date"]
        old = old.select(*identity, F.struct(*COMPARED).alias("_old"))
        new = new.select(*identity, F.struct(*COMPARED).alias("_new"))

        def total(side: str, column: str) -> Column:
            return F.coalesce(F.col(f"{side}.{column}"), F.lit(0)).cast("long")

        return (old.join(new, identity, "full").filter(~F.col("_old").eqNullSafe(F.col("_new")))
                   .select(*identity, total("_old", "usage_us").alias("old_usage_us"), total("_new", "usage_us").alias("usage_us"),
                           total("_old", "open_count").alias("old_open_count"), total("_new", "open_count").alias("open_count")))


def refresh_usage_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the log into stored events whose usage tables exist already; returns the daily totals that changed."""
    store, dead = event_stores(spark, data_dir, "refresh_usage_tables")
    tables = UsageTables(spark, os.path.join(os.path.dirname(store.path), "usage"), store)
    tables.build()
    return tables.load(usage_log(spark, data_dir), dead, dlq_positions(read_table(spark, data_dir, "dlq_records")))
