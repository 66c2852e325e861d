"""Streams over several micro-batches, stopped and restarted, equal the batch results."""

import datetime as dt
import os
import tempfile
from itertools import groupby

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from dwell.operators import analytics as A
from dwell.operators.ingest import dlq_positions
from dwell.operators.rollups import densify_daily, usage_daily
from dwell.operators.sessions import sessionize
from dwell.plans.load import load_log
from dwell.schemas import ENVELOPE, RAW_COLUMNS, RAW_EVENT, SESSION, SESSION_COLUMNS, TABLE_SCHEMAS
from dwell.sources.store import DeadLetterStore, EventStore
from dwell.sources.tables import read_table
from dwell.streaming.ingest import ingest_stream
from dwell.streaming.rollups import RollupStream
from dwell.streaming.sessions import SessionStream

PARTS = 4


def split_into_files(df, order_col, folder, parts=PARTS):
    """Write ``df`` as ``parts`` files in ``order_col`` order, one folder per part."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    paths = []
    for p in range(1, parts + 1):
        path = os.path.join(folder, f"part-{p}")
        ranked.filter(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def staged_stream(spark, schema, parts, landing, upto):
    """A landing folder holding the first ``upto`` parts, streamed one file per batch."""
    for p in parts[:upto]:
        target = os.path.join(landing, os.path.basename(p))
        if not os.path.exists(target):
            os.makedirs(target)
            for f in os.listdir(p):
                if f.endswith(".parquet"):
                    os.link(os.path.join(p, f), os.path.join(target, f))
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", "1")
                 .option("recursiveFileLookup", "true").parquet(landing))


@pytest.fixture()
def work(spark):
    return tempfile.mkdtemp(prefix="stream-", dir=spark.conf.get("spark.checkpoint.dir"))


@pytest.mark.parametrize("newest_first", [False, True])
def test_ingest_stream_equals_batch_load(spark, sf001, work, newest_first):
    log = read_table(spark, sf001, "usage_log")
    base = read_table(spark, sf001, "app_events")
    known = dlq_positions(read_table(spark, sf001, "dlq_records"))
    parts = split_into_files(log, F.desc("timestamp") if newest_first else "timestamp", os.path.join(work, "parts"))
    store = EventStore(spark, os.path.join(work, "raw"), base=[base])
    dead = DeadLetterStore(spark, os.path.join(work, "dead"))
    landing, ckpt = os.path.join(work, "landing"), os.path.join(work, "ckpt")
    for upto in (2, PARTS):  # stop after two files, then restart on the same checkpoint
        ingest_stream(staged_stream(spark, ENVELOPE, parts, landing, upto), store, dead, ckpt, known)
    b_store = EventStore(spark, os.path.join(work, "b_raw"), base=[base])
    b_dead = DeadLetterStore(spark, os.path.join(work, "b_dead"))
    load_log(log, b_store, b_dead, known)
    cols = [c for c in RAW_COLUMNS if c not in ("received_at", "created_at")]
    assert sorted(store.appended().select(cols).collect()) == sorted(b_store.appended().select(cols).collect())
    dl = ["topic", "partition", "offset", "reason"]
    assert sorted(dead.read().select(dl).collect()) == sorted(b_dead.read().select(dl).collect())


def test_session_and_rollup_streams_equal_batch(spark, sf001, work):
    events = read_table(spark, sf001, "app_events")
    parts = split_into_files(events, "received_at", os.path.join(work, "parts"))
    # With lateness beyond the data's span no event is dropped, so the stream must give
    # every batch session with a final status.
    job = SessionStream(spark, os.path.join(work, "s"), lateness="400d")
    landing, ckpt = os.path.join(work, "landing"), os.path.join(work, "ckpt")
    for upto in (2, PARTS):
        job.run(staged_stream(spark, RAW_EVENT, parts, landing, upto), ckpt)
    job.end_input()
    batch = sessionize(events).filter("status <> 'ACTIVE'")
    got = job.emitted().select(*SESSION_COLUMNS)
    assert got.groupBy("session_id", "first_event_at").count().filter("count > 1").count() == 0
    assert sorted(got.collect()) == sorted(batch.collect())
    roll = RollupStream(spark, os.path.join(work, "r"))
    roll.run(spark.readStream.schema(SESSION).option("maxFilesPerTrigger", "3").parquet(job.sessions_path),
             os.path.join(work, "rckpt"))
    want = usage_daily(batch)
    assert sorted(roll.daily().select(want.columns).collect()) == sorted(want.collect())


def too_late(events, lateness=dt.timedelta(days=1)):
    """Identities that occurred over ``lateness`` before the latest event received earlier."""
    late, latest, rows = [], None, events.select("received_at", "occurred_at", "event_id").orderBy("received_at").collect()
    for _, same in groupby(rows, key=lambda r: r.received_at):
        same = list(same)
        late += [(r.event_id, r.occurred_at) for r in same if latest and r.occurred_at < latest - lateness]
        latest = max([r.occurred_at for r in same] + ([latest] if latest else []))
    return late


@pytest.mark.parametrize("parts", [1, PARTS])
def test_lateness_does_not_depend_on_the_batches(spark, sf001, work, parts):
    events = read_table(spark, sf001, "app_events")
    paths = split_into_files(events, "received_at", os.path.join(work, "parts"), parts)
    job, landing, ckpt = SessionStream(spark, os.path.join(work, "s")), os.path.join(work, "landing"), os.path.join(work, "c")
    for upto in sorted({(parts + 1) // 2, parts}):
        job.run(staged_stream(spark, RAW_EVENT, paths, landing, upto), ckpt)
    late = too_late(events)
    assert late
    identity = ["event_id", "occurred_at"]
    kept = events.join(spark.createDataFrame(late, "event_id string, occurred_at timestamp"), identity, "left_anti")
    want = sorted(sessionize(kept).filter("status <> 'ACTIVE'").collect())
    before_end = job.emitted().select(*SESSION_COLUMNS).collect()
    assert set(before_end) < set(want) and len(before_end) == len(set(before_end))
    job.end_input()
    assert sorted(job.emitted().select(*SESSION_COLUMNS).collect()) == want


@pytest.fixture()
def landed(spark, work):
    """A data folder whose tables are one file per device, each over the same ten days."""
    start, devices = dt.datetime(2026, 7, 1, 8), ["desk", "phone", "tablet"]
    for name in ("app_events", "usage_log", "dlq_records"):
        path = os.path.join(work, "data", f"{name}.parquet")
        spark.createDataFrame([], TABLE_SCHEMAS[name]).coalesce(1).write.parquet(path)
        for partition, device in enumerate(devices):
            times = [start + dt.timedelta(days=day, minutes=10 * part) for day in range(10) for part in range(2)]
            if name == "app_events":
                rows = [(f"{device}-{i}", t, t, ("OPEN", "CLOSE")[i % 2], "reader", "test", device, partition, i, t)
                        for i, t in enumerate(times)]
            elif name == "usage_log":  # payloads are left out: these records are counted or dead-lettered
                rows = [(device.encode(), None, "log", partition, i, t) for i, t in enumerate(times)]
            else:
                continue
            spark.createDataFrame(rows, TABLE_SCHEMAS[name]).coalesce(1).write.mode("append").parquet(path)
    return os.path.join(work, "data")
