"""Rebuilding chosen dates equals a full recomputation and leaves other dates alone."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from dwell.operators.rollups import usage_daily
from dwell.operators.sessions import sessionize
from dwell.plans.session_jobs import rebuild, write_rollups, write_sessions
from dwell.sources.store import read_sessions
from dwell.sources.tables import read_table


def test_rebuild_equals_full_recompute(spark, sf001):
    events = read_table(spark, sf001, "app_events")
    run = tempfile.mkdtemp(prefix="rebuild-", dir=spark.conf.get("spark.checkpoint.dir"))
    sessions_path = os.path.join(run, "sessions")
    full = sessionize(events)
    # Stored results built without the events of the rebuilt days' late arrivals.
    cut = events.filter(F.col("received_at") < F.lit("2026-09-21").cast("timestamp"))
    write_sessions(sessionize(cut), sessions_path)
    write_rollups(read_sessions(spark, sessions_path), run)
    before_other = read_sessions(spark, sessions_path).filter(F.col("session_date") < F.lit("2026-09-01").cast("date"))
    other_rows = sorted(before_other.collect())
    dates = [dt.date(2026, 9, 20) + dt.timedelta(days=i) for i in range(4)]
    rebuild(events, dates, sessions_path, run)
    chosen = [F.lit(str(d)).cast("date") for d in dates]
    got = read_sessions(spark, sessions_path).filter(F.col("session_date").isin(*chosen))
    assert sorted(got.collect()) == sorted(full.filter(F.col("session_date").isin(*chosen)).collect())
    assert sorted(read_sessions(spark, sessions_path)
                  .filter(F.col("session_date") < F.lit("2026-09-01").cast("date")).collect()) == other_rows
    daily = spark.read.parquet(os.path.join(run, "usage_daily")).filter(F.col("local_date").isin(*chosen))
    want = usage_daily(full).filter(F.col("local_date").isin(*chosen))
    assert sorted(daily.select(want.columns).collect()) == sorted(want.collect())
