"""Log coverage, session rules, public totals, activity summaries and night shifts against plain Python."""

import datetime as dt
import os
import random
import tempfile
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from dwell.operators.coverage import log_coverage, offset_states
from dwell.operators.models import night_use_shift
from dwell.operators.publishing import daily_activity, period_activity, public_usage_totals
from dwell.operators.session_rules import compare_session_rules
from dwell.operators.sessions import sessionize
from dwell.plans.load import reload_range
from dwell.schemas import ENVELOPE, RAW_EVENT, SESSION
from dwell.sources.store import DeadLetterStore, EventStore
from dwell.sources.tables import read_table

START = dt.datetime(2026, 9, 7)  # a Monday


@pytest.mark.parametrize("block", [1, 4, 1000])
def test_coverage_joins_offsets_to_the_longest_ranges(spark, block):
    rng = random.Random(block)
    states = {(p, o): (rng.choice(["loaded", "loaded", "loaded", "pending"]), rng.randint(0, 1))
              for p in range(3) for o in rng.sample(range(7, 60), 40)}
    expected = []
    for p in range(3):
        known = [o for q, o in states if q == p]
        for o in range(min(known), max(known) + 1):
            state, twice = states.get((p, o), ("absent", 0))
            if expected and expected[-1][0] == p and expected[-1][3] == state:
                expected[-1][2], expected[-1][5] = o, expected[-1][5] + twice
            else:
                expected.append([p, o, o, state, 0, twice])
    for row in expected:
        row[4] = row[2] - row[1] + 1
    frame = spark.createDataFrame([(*k, *v) for k, v in states.items()], "partition int, offset long, state string, twice long")
    assert sorted(map(list, log_coverage(frame, block).collect())) == sorted(expected)


def test_states_and_reloading_a_range(spark, sf001):
    log, dead_letters = read_table(spark, sf001, "usage_log"), read_table(spark, sf001, "dlq_records")
    stored = read_table(spark, sf001, "app_events")
    rows = offset_states(log, stored, dead_letters).collect()
    known = {(r.partition, r.offset) for r in log.select("partition", "offset").collect()}
    held = {(r[0], r[1]) for r in stored.select("kafka_partition", "kafka_offset").dropna().collect()}
    failed = {(r[0], r[1]) for r in dead_letters.select("original_partition", "original_offset").collect()}
    assert {(r.partition, r.offset) for r in rows} == known | held | failed
    assert all(r.state == "loaded" for r in rows if (r.partition, r.offset) in held | failed)
    assert all(r.twice == ((r.partition, r.offset) in held & failed) for r in rows)

    last = max((r for r in rows if r.state == "pending"), key=lambda r: (r.partition, r.offset))
    root = tempfile.mkdtemp(dir=spark.conf.get("spark.checkpoint.dir"))
    store, dead = EventStore(spark, os.path.join(root, "raw"), [stored]), DeadLetterStore(spark, os.path.join(root, "dead"))
    chosen = (log, last.partition, last.offset - 200, last.offset, store, dead)
    added = reload_range(*chosen).collect()
    assert added and {r.kafka_partition for r in added} == {last.partition}
    assert all(last.offset - 200 <= r.kafka_offset <= last.offset for r in added)
    assert reload_range(*chosen).count() == 0 and store.appended().count() == len(added)


def test_every_rule_gives_the_numbers_of_its_own_sessions(spark, sf001):
    devices = ["tablet-kiosk-lobby"]
    events = read_table(spark, sf001, "app_events")
    events = events.filter(F.col("device_id").isin(devices) | (F.hour("occurred_at") % 5 == 0)).checkpoint()
    for row in compare_session_rules(events, (1, 30), (30, 720)).collect():
        sessions = sessionize(events, debounce=f"{row.debounce_s}s", timeout=f"{row.timeout_min}m").collect()
        status = Counter(s.status for s in sessions)
        assert tuple(row)[2:] == (
            status["COMPLETED"], status["SUPERSEDED"], status["ABANDONED"], status["ACTIVE"], status["UNMATCHED_CLOSE"],
            sum(s.duplicate_opens for s in sessions), sum(s.duration_us for s in sessions if s.status == "COMPLETED"))


def test_rules_without_events_have_zeros(spark):
    rows = compare_session_rules(spark.createDataFrame([], RAW_EVENT)).collect()
    assert len(rows) == 12 and all(set(tuple(row)[2:]) == {0} for row in rows)


def session(device, app, hours, minutes=10, status="COMPLETED"):
    start = START + dt.timedelta(hours=hours)
    return (f"{device}-{app}-{hours}", start, device, app, start, start + dt.timedelta(minutes=minutes),
            minutes * 60_000_000, status, 0, start.date())


def test_public_rows_describe_enough_devices_and_no_session_twice(spark):
    def many(devices, app, hours):
        return [session(f"d{i}", app, hours) for i in range(devices)]

    rows = [*many(3, "maps", 1), session("d0", "maps", 1.5),      # one hour with enough devices
            *many(2, "mail", 2), session("d7", "mail", 20),       # enough in a day only
            *many(2, "rare", 30), session("d8", "other", 200),    # enough over all apps only
            session("d9", "maps", 24 * 40), session("d9", "maps", 1, status="ABANDONED")]
    got = public_usage_totals(spark.createDataFrame(rows, SESSION), k=3).collect()
    ten = 600_000_000
    assert sorted(map(tuple, got), key=str) == sorted([
        ("maps", "hour", START + dt.timedelta(hours=1), 3, 4, 4 * ten), ("mail", "day", START, 3, 3, 3 * ten),
        (None, "month", dt.datetime(2026, 9, 1), 3, 3, 3 * ten)], key=str)


def test_weeks_and_months_from_daily_summaries(spark):
    rng, rows = random.Random(5), []
    for i in range(6000):
        at = START + dt.timedelta(minutes=rng.randrange(60 * 24 * 40))
        late = dt.timedelta(microseconds=int(rng.lognormvariate(12, 2)) - 1000)
        rows.append((str(i), at, at + late, "OPEN", rng.choice(["maps", "mail"]), "made-up", f"d{rng.randrange(900)}", 0,
                     None if i % 7 == 0 else i, at))
    rows.append(("x", START, START, "OPEN", "imported", "made-up", "d1", None, None, START))
    groups = defaultdict(list)
    for r in rows:
        groups["week", (r[1] - dt.timedelta(days=r[1].weekday())).date(), r[4]].append(r)
        groups["month", r[1].date().replace(day=1), r[4]].append(r)
    got = period_activity(daily_activity(spark.createDataFrame(rows, RAW_EVENT))).collect()
    assert {tuple(r)[:3] for r in got} == set(groups)
    for r in got:
        members = groups[tuple(r)[:3]]
        devices = len({m[6] for m in members})
        assert r.events == len(members) and abs(r.devices - devices) <= max(2, 0.05 * devices)
        latencies = sorted((m[2] - m[1]) // dt.timedelta(microseconds=1) for m in members if m[8] is not None)
        for q, value in ((0.5, r.p50_us), (0.95, r.p95_us), (0.99, r.p99_us)):
            if not latencies:
                assert value is None
                continue
            assert value in latencies
            assert sum(x < value for x in latencies) <= (q + 0.02) * len(latencies)
            assert sum(x <= value for x in latencies) >= (q - 0.02) * len(latencies)


def test_a_planted_change_of_night_use_is_found(spark):
    hour, nights = 3_600_000_000, 40
    used = {"steady": [hour] * nights, "changed": [hour // 10 + i % 3 for i in range(25)] + [hour] * 15,
            "idle": [0] * nights, "new": [hour] * 13}
    events, hourly = [], []
    for device, values in used.items():
        first = START + dt.timedelta(days=nights - len(values))
        events.append((device, first))
        for i, value in enumerate(values):
            at = first + dt.timedelta(days=i, hours=25 if i % 2 else 22)  # before or after midnight
            hourly += [(device, "maps", at, value // 2), (device, "mail", at, value - value // 2),
                       (device, "maps", first + dt.timedelta(days=i, hours=12), hour)]
    events.append(("steady", START + dt.timedelta(days=nights, hours=6)))  # the last night is just over
    got = night_use_shift(spark.createDataFrame(events, "device_id string, occurred_at timestamp"),
                          spark.createDataFrame(hourly, "device_id string, app string, bucket_start timestamp, usage_us long"))
    rows = {r.device_id: r for r in got.collect()}
    assert set(rows) == {"steady", "changed", "idle"} and {r.nights for r in rows.values()} == {nights}
    found = rows["changed"]
    assert found.changed and found.change_date == (START + dt.timedelta(days=25)).date() and found.mean_after_us == hour
    assert found.mean_before_us == pytest.approx(hour / 10 + 1, abs=1)
    assert not rows["steady"].changed and not rows["idle"].changed
    assert rows["steady"].change_date == (START + dt.timedelta(days=7)).date()
