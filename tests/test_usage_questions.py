"""Usage inside marked periods, by collector source, retention and clustering: hand-worked cases."""

import datetime as dt
import os

import pytest

from dwell.operators import analytics, models
from dwell.operators.sessions import sessionize
from dwell.plans import lifecycle_jobs
from dwell.schemas import RAW_EVENT
from dwell.sources.store import EventStore
from dwell.streaming.rollups import RollupStream


def at(day, hour, minute=0):
    return dt.datetime(2026, 7, day, hour, minute)


def events(spark, rows, device="tablet-attic", app="chess-club"):
    """Made-up events: (time, type, source)."""
    filled = [{"event_id": f"e{i}", "occurred_at": t, "received_at": t, "event_type": kind, "app": app,
               "source": source, "device_id": device, "kafka_partition": 0, "kafka_offset": i, "created_at": t}
              for i, (t, kind, source) in enumerate(rows)]
    return spark.createDataFrame([tuple(r.get(f.name) for f in RAW_EVENT.fields) for r in filled], RAW_EVENT)


def test_periods_with_null_labels_and_overlaps(spark):
    sessions = sessionize(events(spark, [
        (at(1, 10), "OPEN", "a"), (at(1, 11), "CLOSE", "a"),
        (at(1, 12), "OPEN", "a"), (at(1, 12), "CLOSE", "a")]))
    periods = spark.createDataFrame(
        [("tablet-attic", None, at(1, 10, 30), at(1, 13)), ("tablet-attic", "study", at(1, 9), at(1, 10, 15)),
         ("tablet-attic", None, at(2, 9), at(2, 10))],
        "device_id string, label string, start_at timestamp, end_at timestamp")
    rows = {(r.label, r.start_at): (r.usage_us, r.sessions_touched)
            for r in analytics.usage_in_periods(sessions, periods).collect()}
    minute = 60_000_000
    assert rows == {(None, at(1, 10, 30)): (30 * minute, 2), ("study", at(1, 9)): (15 * minute, 1),
                    (None, at(2, 9)): (0, 0)}


def test_usage_belongs_to_the_source_of_the_first_open(spark):
    stored = events(spark, [(at(1, 23), "OPEN", "phone"), (at(2, 1), "CLOSE", "desktop")])
    rows = {(r.source, r.event_date.day): (r.events, r.devices, r.usage_us // 3_600_000_000)
            for r in analytics.usage_by_source(stored, sessionize(stored)).collect()}
    assert rows == {("phone", 1): (1, 1, 1), ("phone", 2): (0, 0, 1), ("desktop", 2): (1, 1, 0)}


def test_retention_drops_whole_date_folders(spark, odd):
    root = spark.conf.get("spark.checkpoint.dir")
    before = set(os.listdir(root))
    flagged = lifecycle_jobs.apply_retention(spark, odd)
    new, = (d for d in set(os.listdir(root)) - before if d.startswith("retention"))
    dates = {d.removeprefix("event_date=") for d in os.listdir(os.path.join(root, new, "raw")) if "=" in d}
    retained = {str(r.event_date) for r in flagged.where("NOT expired").select("event_date").distinct().collect()}
    assert dates == retained and flagged.where("expired").count() > 0


def test_history_of_an_always_busy_device(spark, tmp_path):
    """A long chain of OPENs is followed to its start; a CLOSE ends the search."""
    chain = [(at(1, 0) + dt.timedelta(hours=3 * i), "OPEN", "a") for i in range(80)]
    busy = events(spark, [(at(1, 0) - dt.timedelta(hours=1), "CLOSE", "a"), *chain])
    store = EventStore(spark, str(tmp_path / "raw"), base=[busy])
    bounds = spark.createDataFrame([("tablet-attic", "chess-club", int((at(11, 0) - dt.datetime(1970, 1, 1)).total_seconds()) * 10**6)],
                                   "device_id string, app string, lo_us long")
    assert store.session_history(bounds, 4 * 3_600_000_000).count() == 80


def test_too_few_days_for_the_clusters(spark):
    features = spark.createDataFrame([("d", dt.date(2026, 7, 1), 5, 1)], "device_id string, local_date date, usage_us long, open_count long")
    nights = spark.createDataFrame([], "device_id string, night_date date, night_us long")
    with pytest.raises(ValueError, match="distinct"):
        models.classify_days(features, nights)


def test_streamed_rollup_uses_local_dates(spark, tmp_path):
    """An evening in UTC is the next day in Kolkata."""
    stored = events(spark, [(at(1, 20), "OPEN", "a"), (at(1, 21), "CLOSE", "a")])
    stream = RollupStream(spark, str(tmp_path / "rollups"), tz="Asia/Kolkata")
    stream.handle(sessionize(stored), 0)
    assert [(r.local_date, r.usage_us) for r in stream.daily().collect()] == [(dt.date(2026, 7, 2), 3_600_000_000)]
