"""The idempotent load: first arrivals, insert-if-absent, dead letters, replay."""

import glob
import json
import os
import tempfile

from pyspark.sql import functions as F
from dwell.plans.load import load_log
from dwell.schemas import ENVELOPE, RAW_EVENT
from dwell.sources.store import DeadLetterStore, EventStore

# Made-up events for the tests.
EID = "c41f0e96-53ab-4d27-9f68-2be7d1a90c35"


def payload(**kw):
    body = {"eventId": EID, "occurredAt": "2026-07-23T12:00:00Z", "eventType": "OPEN", "app": "chess-club",
            "source": "desk-agent", "deviceId": "laptop-study"}
    body.update(kw)
    return json.dumps(body).encode()


def env(spark, rows):
    import datetime as dt
    base = dt.datetime(2026, 7, 23, 12, 0, 1)
    return spark.createDataFrame(
        [(b"laptop-study" if k is None else k, v, "raw", p, o, base + dt.timedelta(seconds=o))
         for (k, v, p, o) in rows], ENVELOPE)


def stores(spark, base=None):
    run = tempfile.mkdtemp(prefix="load-", dir=spark.conf.get("spark.checkpoint.dir"))
    return (EventStore(spark, os.path.join(run, "raw"), base=base or []),
            DeadLetterStore(spark, os.path.join(run, "dead")))


def test_identity_rules(spark):
    rows = [
        (None, payload(), 0, 0),                                           # first arrival
        (None, payload(), 0, 1),                                           # redelivery
        (None, payload(eventId=EID.upper()), 1, 2),                        # same id, upper case
        (None, payload(occurredAt="2026-07-23T20:00:00+08:00"), 1, 3),     # same instant, other offset
        (None, payload(app="other"), 0, 4),                                # same identity, other payload
        (None, payload(occurredAt="2026-07-23T13:00:00Z"), 0, 5),          # id reused later: new identity
        (b"someone-else", payload(eventId="5f0c2b7e-91d4-4e6a-b3f8-27c6a1d09e54"), 0, 6),
    ]
    store, dead = stores(spark)
    added = load_log(env(spark, rows), store, dead).orderBy("occurred_at").collect()
    assert [(r.event_id, r.occurred_at.hour, r.app, r.kafka_offset) for r in added] == \
        [(EID, 12, "chess-club", 0), (EID, 13, "chess-club", 5)]
    letters = dead.read().collect()
    assert [(r.offset, r.reason) for r in letters] == [(6, "KEY_MISMATCH")]


def test_second_run_changes_nothing(spark):
    rows = [(None, payload(), 0, 0), (None, b"{broken", 0, 1)]
    store, dead = stores(spark)
    load_log(env(spark, rows), store, dead)
    again = load_log(env(spark, rows), store, dead)
    assert again.count() == 0
    assert store.read().count() == 1 and dead.read().count() == 1


def test_stored_identities_are_skipped(spark):
    stored = spark.createDataFrame([(EID, __import__("datetime").datetime(2026, 7, 23, 12), None, "OPEN", "x",
                                     "y", "laptop-study", None, None, None)], RAW_EVENT)
    store, dead = stores(spark, base=[stored])
    added = load_log(env(spark, [(None, payload(), 0, 0)]), store, dead)
    assert added.count() == 0


def test_lookup_reads_one_bucket_and_the_dates_of_the_id(spark):
    run = tempfile.mkdtemp(prefix="lookup-", dir=spark.conf.get("spark.checkpoint.dir"))
    store = EventStore(spark, os.path.join(run, "raw"), indexed=True)
    dead = DeadLetterStore(spark, os.path.join(run, "dead"))
    ids = [f"5f0c2b7e-91d4-4e6a-b3f8-27c6a1d09{n:03x}" for n in range(40)]
    load_log(env(spark, [(None, payload(eventId=e, occurredAt=f"2026-07-{1 + n % 20:02d}T12:00:00Z"), 0, n)
                         for n, e in enumerate(ids)]), store, dead)
    load_log(env(spark, [(None, payload(eventId=ids[3], occurredAt="2026-07-28T12:00:00Z"), 0, 90)]), store, dead)
    assert store.find("absent").count() == 0
    places = store.read().filter(F.col("event_id") == ids[3]).select("event_date").collect()
    bucket = spark.range(1).select(F.pmod(F.xxhash64(F.lit(ids[3])), F.lit(store.ID_BUCKETS))).first()[0]
    wanted = {f"event_date={p.event_date}" for p in places} | {f"bucket={bucket}"}
    # Deliberately broken files, made for this test: reading any of them would fail.
    spoilt = 0
    for folder in glob.glob(os.path.join(run, "raw*", "*=*")):
        if os.path.basename(folder) not in wanted:
            for file in glob.glob(os.path.join(folder, "*.parquet")):
                with open(file, "wb") as out:
                    out.write(b"broken")
                spoilt += 1
    assert spoilt > 20
    found = store.find(f" {ids[3].upper()} ").orderBy("occurred_at").collect()
    assert [(r.event_id, r.occurred_at.day, r.kafka_offset) for r in found] == [(ids[3], 4, 3), (ids[3], 28, 90)]
    # A load compares its events with those of their own dates only, not of the dates between.
    again = env(spark, [(None, payload(eventId=ids[3], occurredAt=f"2026-07-{day:02d}T12:00:00Z"), 0, 91) for day in (4, 28)])
    assert load_log(again, store, dead).count() == 0
