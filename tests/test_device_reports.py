"""Screen time, collector and log health, repair, replay, next-day forecasts and the dashboard: hand-worked cases."""

import datetime as dt
import json

from dwell.operators import analytics, lifecycle, models, monitoring, rollups
from dwell.operators.ingest import check_records
from dwell.operators.sessions import latest_instant, sessionize
from dwell.plans.load import replay
from dwell.schemas import DLQ_RECORD, ENVELOPE, RAW_EVENT
from dwell.sources.store import DeadLetterStore, EventStore

MINUTE = 60_000_000


def at(day, hour, minute=0):
    return dt.datetime(2026, 7, day, hour, minute)


def events(spark, rows):
    """Made-up events: (time, type, app, device)."""
    return spark.createDataFrame(
        [(f"e{i}", t, t + dt.timedelta(seconds=2), kind, app, "desk-agent", device, 0, i, t)
         for i, (t, kind, app, device) in enumerate(rows)], RAW_EVENT)


def payload(number, device="den-tv", **change):
    """A made-up log payload."""
    body = {"eventId": f"00000000-0000-4000-8000-{number:012d}", "occurredAt": f"2026-07-01T10:{number:02d}:00Z",
            "eventType": "OPEN", "app": "chess-club", "source": "desk-agent", "deviceId": device}
    return json.dumps({**body, **change}).encode()


def overlapping(spark):
    """Two apps over midnight, one that starts as another ends, and a session without length."""
    return events(spark, [
        (at(1, 22), "OPEN", "a", "den-tv"), (at(2, 0, 30), "CLOSE", "a", "den-tv"),
        (at(1, 23, 30), "OPEN", "b", "den-tv"), (at(2, 0, 10), "CLOSE", "b", "den-tv"),
        (at(2, 0, 30), "OPEN", "c", "den-tv"), (at(2, 0, 40), "CLOSE", "c", "den-tv"),
        (at(3, 9), "OPEN", "c", "den-tv"), (at(3, 9), "CLOSE", "c", "den-tv")])


def test_screen_time_counts_overlaps_once(spark):
    rows = {r.local_date.day: (r.screen_us // MINUTE, r.app_usage_us // MINUTE, r.max_open_apps)
            for r in rollups.screen_time_daily(sessionize(overlapping(spark))).collect()}
    assert rows == {1: (120, 150, 2), 2: (40, 50, 2)}


def test_collector_health(spark):
    t = at(1, 11)
    log = spark.createDataFrame([
        (b"den-tv", payload(1), "t", 0, 1, t), (b"den-tv", payload(1), "t", 0, 1, t),  # landed twice
        (b"den-tv", payload(1), "t", 0, 2, at(1, 12)),  # delivered again
        (b"den-tv", b"{", "t", 0, 3, t), (None, payload(2), "t", 0, 4, at(1, 13)),
        (b"porch", payload(3, "porch"), "t", 1, 1, t)], ENVELOPE)
    sessions = sessionize(events(spark, [
        (at(1, 1), "OPEN", "a", "den-tv"), (at(1, 2), "OPEN", "a", "den-tv"), (at(1, 3), "CLOSE", "a", "den-tv"),
        (at(1, 1), "CLOSE", "a", "attic")]))
    rows = {r.device_id: tuple(r)[1:] for r in monitoring.collector_health(check_records(log), sessions).collect()}
    assert rows == {"den-tv": (3, 1, 1, at(1, 12), 2, 1, 0), "porch": (1, 0, 0, t, 0, 0, 0),
                    "attic": (0, 0, 0, None, 1, 0, 1)}


def mixed_log(spark):
    """One event landed twice, sent again, sent with another app, and its id used again; a bad type; a good event."""
    values = [payload(1), payload(1), payload(1), payload(1, app="drums"), payload(1, occurredAt="2026-07-01T12:00:00Z"),
              payload(1, eventType="PAUSE"), payload(2)]
    return spark.createDataFrame([(b"den-tv", value, "log", 0, offset, at(1, 12 if offset == 6 else 11))
                                  for value, offset in zip(values, [1, 1, 2, 3, 4, 5, 6])], ENVELOPE)


def test_error_rates_and_duplicates(spark):
    checked = check_records(mixed_log(spark))
    assert [tuple(r) for r in monitoring.error_rates(checked).collect()] == [(at(1, 11), "BAD_EVENT_TYPE", 1, 5, 0.2)]
    assert monitoring.duplicate_stats(checked).first().asDict() == {
        "valid_records": 5, "identities": 3, "redeliveries": 2, "conflicting": 1, "reused_ids": 1, "landed_twice": 1}


def test_reconcile_accounts_for_every_record(spark):
    broken = spark.createDataFrame([(b"den-tv", b"{", "log", 0, 7, at(1, 12))], ENVELOPE)
    stored = spark.createDataFrame([("00000000-0000-4000-8000-000000000001", at(1, 10, 1), at(1, 11), "OPEN", "chess-club",
                                     "desk-agent", "den-tv", 0, 1, at(1, 11))], RAW_EVENT)
    dlq = spark.createDataFrame([(b"den-tv", b"", "dead", 0, 1, at(2, 1), "log", 0, 5, at(1, 11), "Outage", None)], DLQ_RECORD)
    row = monitoring.reconcile(check_records(mixed_log(spark).unionByName(broken)), stored, dlq).first()
    assert row.asDict() == {"partition": 0, "records": 7, "stored": 1, "dead_lettered": 1, "duplicate": 2, "pending": 3,
                            "first_offset": 1, "last_offset": 7, "last_stored_offset": 1}


def test_repair_fixes_case_and_edges_only(spark):
    apps = ["12", " Mailbox\n", "-x", "É", "", "a b", "A" * 101, None]
    out = lifecycle.repair_events(events(spark, [(at(1, 1), "OPEN", app, "Den-TV" if app == "a b" else "den-tv")
                                                 for app in apps]))
    rows = [(r.app, r.device_id, r.status) for r in out.orderBy("kafka_offset").collect()]
    assert rows[:2] == [("12", "den-tv", "CLEAN"), ("mailbox", "den-tv", "REPAIRED")]
    assert rows[2:] == [(app, "Den-TV" if app == "a b" else "den-tv", "QUARANTINED") for app in apps[2:]]
    again = lifecycle.repair_events(out.filter("status = 'REPAIRED'").drop("status"))
    assert [(r.app, r.status) for r in again.collect()] == [("mailbox", "CLEAN")]


def test_replay_stores_the_earliest_valid_letter_once(spark, tmp_path):
    def letter(value, offset, source_offset, minute):
        return (b"den-tv", value, "dead", 0, offset, at(2, 1), "log", 3, source_offset, at(1, 11, minute), "Outage", None)

    dlq = spark.createDataFrame([letter(payload(1), 1, 9, 5), letter(payload(1), 2, 8, 4), letter(b"null", 3, 7, 3),
                                 letter(payload(2), 4, 6, 2)], DLQ_RECORD)
    known = spark.createDataFrame([("00000000-0000-4000-8000-000000000002", at(1, 10, 2), at(1, 11), "OPEN", "chess-club",
                                    "desk-agent", "den-tv", 3, 6, at(1, 11))], RAW_EVENT)
    store = EventStore(spark, str(tmp_path / "raw"), base=[known])
    dead = DeadLetterStore(spark, str(tmp_path / "dead"))
    assert [(r.occurred_at, r.kafka_partition, r.kafka_offset) for r in replay(dlq, store, dead).collect()] == [(at(1, 10, 1), 3, 8)]
    assert replay(dlq, store, dead).count() == 0
    assert store.read().count() == 2 and [r.offset for r in dead.read().collect()] == [3]


def test_next_day_forecast_takes_the_best_model(spark):
    weekly = [(("den-tv", "weekly"), [10, 0, 0, 0, 0, 0, 90] * 6), (("den-tv", "steady"), [50] * 42), (("den-tv", "new"), [70])]
    rows = [(*key, dt.date(2026, 7, 1) + dt.timedelta(days=42 - len(values) + i), v)
            for key, values in weekly for i, v in enumerate(values)]
    series = spark.createDataFrame(rows, "device_id string, app string, local_date date, usage_us long")
    got = {r.app: (r.target_date, r.model, r.predicted_us, r.mae_us) for r in models.next_day_forecast(series).collect()}
    day = dt.date(2026, 8, 12)
    assert got == {"weekly": (day, "seasonal_naive", 10.0, 0.0), "steady": (day, "moving_average", 50.0, 0.0),
                   "new": (day, "exp_smoothing", 70.0, None)}


def test_dashboard_of_busy_and_idle_devices(spark):
    stored = events(spark, [
        (at(1, 8), "OPEN", "a", "porch"), (at(1, 8, 20), "CLOSE", "a", "porch"),
        (at(2, 9, 50), "OPEN", "a", "den-tv"), (at(2, 10, 5), "CLOSE", "a", "den-tv"),
        (at(2, 11), "OPEN", "b", "den-tv"), (at(2, 11), "OPEN", "a", "den-tv")])
    sessions = sessionize(stored)
    today = dt.date(2026, 7, 2)
    hourly = rollups.usage_hourly(sessions).filter(f"to_date(bucket_start) = '{today}'")
    daily = rollups.usage_daily(sessions).filter(f"local_date = '{today}'")
    rows = {r.device_id: r for r in analytics.dashboard_snapshot(stored, sessions, hourly, daily, latest_instant(stored)).collect()}
    busy, idle = rows["den-tv"], rows["porch"]
    assert (busy.apps_in_use, busy.usage_today_us, busy.open_count_today) == (["a", "b"], 15 * MINUTE, 3)
    assert (busy.usage_by_hour[9], busy.usage_by_hour[10], sum(busy.usage_by_hour)) == (10 * MINUTE, 5 * MINUTE, 15 * MINUTE)
    assert (idle.apps_in_use, idle.usage_by_hour, idle.usage_today_us) == ([], [0] * 24, 0)
    assert (idle.last_event_at, idle.last_delay_us, idle.latest_duration_us) == (at(1, 8, 20), 2_000_000, 20 * MINUTE)
