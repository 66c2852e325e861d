"""What jobs shuffle and compute again: intermediate rows stay in proportion to the events."""

import datetime as dt

import pytest

from dwell.operators import analytics as A
from dwell.operators.models import predict_busy_hours
from dwell.operators.rollups import filed_by_date, usage_daily, usage_hourly, usage_minute
from dwell.operators.sessions import sessions_reaching
from dwell.plans.usage_tables import differences
from dwell.sources.store import without_known

DAY = dt.date(2026, 7, 6)


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def hours_and_days(spark):
    """Three weeks with an hour of use at 9:00 each day, and a longer one on the last day."""
    days = [DAY + dt.timedelta(days=i) for i in range(21)]
    hourly = [("phone", "reader", dt.datetime.combine(d, dt.time(9)), 100 + i % 3 + 900 * (i == 20)) for i, d in enumerate(days)]
    return (spark.createDataFrame(hourly, "device_id string, app string, bucket_start timestamp, usage_us long"),
            spark.createDataFrame([("phone", "reader", d) for d in days], "device_id string, app string, local_date date"))


def test_busy_hours_shuffle_dates_not_hours(hours_and_days):
    busy = predict_busy_hours(A.dense_hourly(*hours_and_days))
    assert [(r.weekday, r.rank, r.local_hour) for r in busy.orderBy("weekday").collect()] == [(d, 1, 9) for d in range(1, 8)]
    dense = plan(A.dense_hourly(*hours_and_days))
    assert "Exchange" not in dense[:dense.index("Generate")] and "Join" not in dense


def test_spikes_shuffle_dates_not_hours(hours_and_days):
    spikes = A.usage_spikes(*hours_and_days)
    assert [(r.bucket_start, r.usage_us) for r in spikes.collect()] == [(dt.datetime(2026, 7, 26, 9), 1002)]
    steps = plan(A.usage_spikes(*hours_and_days))
    assert "Exchange" not in steps[:steps.index("Generate")]


def test_differences_count_copies(spark):
    old = spark.createDataFrame([("a", 1), ("b", None), ("b", None), ("c", 3)], "name string, n int")
    new = spark.createDataFrame([("a", 1), ("b", None), ("d", 4), ("d", 4)], "name string, n int")
    gone, come = differences(old, new)
    assert sorted(map(str, gone.collect())) == sorted(map(str, old.exceptAll(new).collect()))
    assert sorted(map(str, come.collect())) == sorted(map(str, new.exceptAll(old).collect()))


def test_sessions_near_a_period_are_built_once(spark):
    noon = dt.datetime.combine(DAY, dt.time(12))
    rows = [(f"e{i}", noon + dt.timedelta(minutes=i), kind, "reader", "phone", 0, i) for i, kind in enumerate(("OPEN", "CLOSE"))]
    events = spark.createDataFrame(rows, "event_id string, occurred_at timestamp, event_type string, app string, device_id string, "
                                         "kafka_partition int, kafka_offset long")
    sessions = sessions_reaching(events, str(DAY), str(DAY + dt.timedelta(days=1)))
    assert "Aggregate" not in plan(sessions)
    assert [(r.session_id, r.status) for r in sessions.collect()] == [("e0", "COMPLETED")]


@pytest.mark.parametrize("tz", ["UTC", "Asia/Kolkata"])
def test_rollups_shuffle_sessions_not_minutes(spark, tz):
    midnight = dt.datetime.combine(DAY, dt.time())
    spans = [(-10, 10), (-3000, 35), (20, 20), (29, 31), (1439, 1441), (1, 1440)]
    rows = [("phone", "reader", midnight + dt.timedelta(minutes=a), midnight + dt.timedelta(minutes=b), (b - a) * 60_000_000, "COMPLETED")
            for a, b in spans] + [("phone", "reader", midnight, None, None, "ABANDONED")]
    sessions = spark.createDataFrame(rows, "device_id string, app string, started_at timestamp, ended_at timestamp, duration_us long, status string")
    for name, date, rollup in (("usage_minute", "bucket_date", usage_minute), ("usage_hourly", "bucket_date", lambda s: usage_hourly(s, tz)),
                               ("usage_daily", "local_date", lambda s: usage_daily(s, tz))):
        spread = rollup(filed_by_date(sessions, name, tz).repartitionByRange(date, "device_id", "app"))
        want = rollup(sessions)
        assert sorted(map(str, spread.select(want.columns).collect())) == sorted(map(str, want.collect()))
        assert plan(spread).count("Exchange") == 1


def test_rows_are_not_shuffled_when_nothing_is_stored(spark):
    rows = spark.createDataFrame([("a", 1, "x"), ("b", 2, "y")], "event_id string, n int, app string")
    assert "Exchange" not in plan(without_known(rows, rows.limit(0), ["event_id", "n"]))
    assert [tuple(r) for r in without_known(rows, rows.limit(1), ["event_id", "n"]).collect()] == [("b", 2, "y")]
