"""Usage tables that outlive a run: refreshed by loads, equal to a full recomputation."""

import datetime as dt
import json
import os
import tempfile

import pytest

from dwell.operators.rollups import usage_daily, usage_hourly, usage_minute
from dwell.operators.sessions import sessionize
from dwell.plans.usage_tables import UsageTables
from dwell.schemas import ENVELOPE, RAW_EVENT, SESSION_COLUMNS
from dwell.sources.store import DeadLetterStore, EventStore, read_rollup

DAY = dt.datetime(2026, 9, 10)


def event(number, hours, kind, device="desk", app="maps"):
    at = DAY + dt.timedelta(hours=hours)
    return (f"00000000-0000-4000-8000-{number:012d}", at, at, kind, app, "made-up", device, 0, number, at)


def record(number, hours, kind, device="desk", app="maps"):
    """A log record of a made-up event."""
    at = DAY + dt.timedelta(hours=hours)
    body = {"eventId": f"00000000-0000-4000-8000-{number:012d}", "occurredAt": at.isoformat() + "Z", "eventType": kind,
            "app": app, "source": "made-up", "deviceId": device}
    return (device.encode(), json.dumps(body).encode(), "log", 0, number, at)


@pytest.fixture()
def tables(spark):
    root = tempfile.mkdtemp(prefix="usage-", dir=spark.conf.get("spark.checkpoint.dir"))
    # One session of four hours over midnight, and a lone close whose session began unseen.
    stored = [event(1, 22, "OPEN"), event(2, 25.5, "CLOSE"), event(3, 5, "CLOSE", app="mail"), event(4, 30, "OPEN", "phone")]
    events = EventStore(spark, os.path.join(root, "raw"), base=[spark.createDataFrame(stored, RAW_EVENT)])
    made = UsageTables(spark, os.path.join(root, "usage"), events)
    made.build()
    return made, DeadLetterStore(spark, os.path.join(root, "dead"))


def load(spark, tables, *records):
    rows = tables[0].load(spark.createDataFrame(records, ENVELOPE), tables[1]).collect()
    return {(r.device_id, r.app, r.local_date.day): tuple(r)[3:] for r in rows}


def files(path):
    return {os.path.join(folder, name): os.path.getmtime(os.path.join(folder, name))
            for folder, _, names in os.walk(path) for name in names}


def equal_full_recomputation(tables):
    made = tables[0]
    sessions = sessionize(made.events.read())
    for name, rollup in (("usage_minute", usage_minute), ("usage_hourly", usage_hourly), ("usage_daily", usage_daily)):
        want = rollup(sessions)
        assert sorted(read_rollup(made.spark, made.root, name).select(want.columns).collect()) == sorted(want.collect())
    got = made.sessions.since(dt.date(2026, 9, 1)).select(*SESSION_COLUMNS)
    assert sorted(map(str, got.collect())) == sorted(map(str, sessions.collect()))


HOUR = 3_600_000_000


def test_a_late_close_lowers_an_old_total_and_empties_a_date(spark, tables):
    before = files(os.path.join(tables[0].root, "usage_daily", "local_date=2026-09-10"))
    assert load(spark, tables, record(9, 22.5, "CLOSE")) == {
        ("desk", "maps", 10): (2 * HOUR, HOUR // 2, 1, 1), ("desk", "maps", 11): (3 * HOUR // 2, 0, 0, 0)}
    assert files(os.path.join(tables[0].root, "usage_daily", "local_date=2026-09-10")) != before
    equal_full_recomputation(tables)


def test_a_second_load_reports_nothing_and_rewrites_no_file(spark, tables):
    late = [record(9, 4, "OPEN", app="mail"), record(10, 50, "OPEN"), record(11, 50, "BROKEN")]
    assert load(spark, tables, *late) == {("desk", "mail", 10): (0, HOUR, 0, 1), ("desk", "maps", 12): (0, 0, 0, 1)}
    equal_full_recomputation(tables)
    before = files(os.path.dirname(tables[0].root))
    assert load(spark, tables, *late) == {}
    assert files(os.path.dirname(tables[0].root)) == before


def test_dates_without_changes_are_left_untouched(spark, tables):
    before = files(os.path.join(tables[0].root, "usage_daily", "local_date=2026-09-10"))
    load(spark, tables, record(9, 31, "CLOSE", "phone"))
    assert files(os.path.join(tables[0].root, "usage_daily", "local_date=2026-09-10")) == before
    equal_full_recomputation(tables)


def test_an_interrupted_refresh_is_completed_by_the_next_load(spark, tables, monkeypatch):
    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as broken:
        broken.setattr(tables[0].sessions, "replace", stop)
        with pytest.raises(RuntimeError):
            load(spark, tables, record(9, 22.5, "CLOSE"))
    assert ("desk", "maps", 10) in load(spark, tables, record(10, 60, "OPEN", "phone"))
    equal_full_recomputation(tables)


def test_sessions_are_read_from_the_dates_they_cover(tables):
    def found(*period):
        return sorted((r.device_id, r.app) for r in tables[0].sessions.since(*period).collect())

    assert found(dt.date(2026, 9, 11), dt.date(2026, 9, 11)) == [("desk", "maps"), ("phone", "maps")]
    assert found(dt.date(2026, 9, 10)) == [("desk", "mail"), ("desk", "maps"), ("phone", "maps")]
