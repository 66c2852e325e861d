"""Session rules on hand-worked cases, at bucket widths that cut groups across buckets."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dwell.functions.ordering import DEFAULT_TIEBREAK
from dwell.operators import rollups
from dwell.operators.sessions import session_pieces, sessionize

BASE = dt.datetime(2026, 8, 10)
CASES = {
    "O0 C60": [("COMPLETED", 60, 0)],
    "O0 O2 C60": [("COMPLETED", 60, 1)],
    "O0 O100 C160": [("SUPERSEDED", None, 0), ("COMPLETED", 60, 0)],
    "O0 O2000 C2060": [("ABANDONED", None, 0), ("COMPLETED", 60, 0)],
    "C10": [("UNMATCHED_CLOSE", None, 0)],
    "O0 C60 C61": [("COMPLETED", 60, 0), ("UNMATCHED_CLOSE", None, 0)],
    "O0 C1800": [("COMPLETED", 1800, 0)],
    "O0 C1801": [("ABANDONED", None, 0), ("UNMATCHED_CLOSE", None, 0)],
    "O0": [("ABANDONED", None, 0)],
    "O9000": [("ACTIVE", None, 0)],
    "O5 C5": [("COMPLETED", 0, 0)],
    "O0 C60 O60 C90": [("COMPLETED", 60, 0), ("COMPLETED", 30, 0)],
}
SCHEMA = ("event_id string, occurred_at timestamp, event_type string, app string, device_id string, "
          "kafka_partition int, kafka_offset long")


def events(spark, spec: dict[str, str], base=BASE):
    rows = []
    for i, case in enumerate(spec):
        for j, tok in enumerate(case.split()):
            rows.append((f"e{i:02d}-{j}", base + dt.timedelta(seconds=int(tok[1:])),
                         "OPEN" if tok[0] == "O" else "CLOSE", "app", f"dev{i:02d}", 0, j))
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("bucket", ["1h", "60s", "7s"])
def test_session_cases(spark, bucket):
    df = events(spark, CASES)
    out = sessionize(df, as_of=BASE + dt.timedelta(seconds=10000), debounce=5, timeout=1800, bucket=bucket)
    got = {}
    for r in out.orderBy("device_id", "first_event_at").collect():
        secs = None if r.duration_us is None else r.duration_us // 1_000_000
        got.setdefault(r.device_id, []).append((r.status, secs, r.duplicate_opens))
    for i, expected in enumerate(CASES.values()):
        assert got[f"dev{i:02d}"] == expected


def test_events_are_summed_up_before_they_are_stored(spark):
    # Two sessions: 30 opens in a row with their close, and a close alone.
    df = events(spark, [" ".join(f"O{4 * i}" for i in range(30)) + " C130 C140"]).select(
        "*", F.unix_micros("occurred_at").alias("_t"), F.lit(0).alias("_b"), (F.col("event_type") == "OPEN").alias("_open"))
    pieces = session_pieces(df, 5_000_000, 1_800_000_000, DEFAULT_TIEBREAK).orderBy("_local").collect()
    assert [(p._local, p._opens, p._sid, p._first_open, p._last_open) for p in pieces] == \
        [(0, 30, "e00-0", True, None), (1, 0, "e00-31", None, False)]


def test_rows_out_of_order_give_same_sessions(spark):
    df = events(spark, CASES)
    a = sessionize(df, as_of=BASE + dt.timedelta(seconds=10000), debounce=5, timeout=1800)
    b = sessionize(df.orderBy("event_id", ascending=False).repartition(7),
                   as_of=BASE + dt.timedelta(seconds=10000), debounce=5, timeout=1800)
    assert sorted(a.collect()) == sorted(b.collect())


def _one_session(spark, start, end):
    rows = [("a", start, "OPEN", "app", "d", 0, 0), ("b", end, "CLOSE", "app", "d", 0, 1)]
    return sessionize(spark.createDataFrame(rows, SCHEMA), timeout="2h")


def test_rollup_across_midnight(spark):
    s = _one_session(spark, dt.datetime(2026, 8, 10, 23, 59, 30), dt.datetime(2026, 8, 11, 0, 1, 10))
    minutes = sorted((r.bucket_start.minute, r.usage_us) for r in rollups.usage_minute(s).collect())
    assert minutes == [(0, 60_000_000), (1, 10_000_000), (59, 30_000_000)]
    days = sorted((r.local_date.day, r.usage_us, r.session_count) for r in rollups.usage_daily(s).collect())
    assert days == [(10, 30_000_000, 1), (11, 70_000_000, 0)]


def test_rollup_exact_minute_has_no_empty_row(spark):
    s = _one_session(spark, dt.datetime(2026, 8, 10, 12, 0), dt.datetime(2026, 8, 10, 12, 1))
    rows = rollups.usage_minute(s).collect()
    assert [(r.bucket_start.minute, r.usage_us) for r in rows] == [(0, 60_000_000)]


def test_repeated_daylight_saving_hour_is_two_rows(spark):
    s = _one_session(spark, dt.datetime(2024, 11, 3, 5, 50), dt.datetime(2024, 11, 3, 6, 10))
    rows = sorted(rollups.usage_hourly(s, "America/New_York").collect(), key=lambda r: r.bucket_start)
    assert [(r.local_hour, r.usage_us) for r in rows] == [(1, 600_000_000), (1, 600_000_000)]


def test_usage_is_conserved_across_grains(spark, sf001):
    from dwell.plans.common import stored_sessions
    from pyspark.sql import functions as F
    s = stored_sessions(spark, sf001)
    total = s.filter("status = 'COMPLETED'").agg(F.sum("duration_us")).first()[0]
    for frame in (rollups.usage_minute(s), rollups.usage_hourly(s, "Europe/Berlin"), rollups.usage_daily(s, "Asia/Kolkata")):
        assert frame.agg(F.sum("usage_us")).first()[0] == total


def test_hourly_in_berlin_matches_zoneinfo(spark, sf001):
    import zoneinfo
    from dwell.plans.common import stored_sessions
    berlin = zoneinfo.ZoneInfo("Europe/Berlin")
    s = stored_sessions(spark, sf001)
    rows = rollups.usage_hourly(s, "Europe/Berlin").collect()
    for r in rows:
        local = r.bucket_start.replace(tzinfo=dt.timezone.utc).astimezone(berlin)
        assert (local.hour, local.minute, local.second) == (r.local_hour, 0, 0)
    # Brute force: split each completed session at every local hour boundary in Python.
    want = {}
    for x in s.filter("status = 'COMPLETED' AND duration_us > 0").collect():
        t = x.started_at.replace(tzinfo=dt.timezone.utc)
        end = x.ended_at.replace(tzinfo=dt.timezone.utc)
        while t < end:
            loc = t.astimezone(berlin)
            start = (loc - dt.timedelta(minutes=loc.minute, seconds=loc.second,
                                        microseconds=loc.microsecond)).astimezone(dt.timezone.utc)
            nxt = min(end, start + dt.timedelta(hours=1))
            key = (x.device_id, x.app, start.replace(tzinfo=None))
            want[key] = want.get(key, 0) + int((nxt - t) / dt.timedelta(microseconds=1))
            t = nxt
    got = {(r.device_id, r.app, r.bucket_start): r.usage_us for r in rows if r.usage_us}
    assert got == want
