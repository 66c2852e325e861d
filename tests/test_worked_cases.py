"""Usage questions and forecasts on cases small enough to work out by hand."""

import datetime as dt

import pytest

from dwell.operators import analytics as A, models as Mo
from dwell.operators.lifecycle import merge_collectors
from dwell.operators.sessions import sessionize
from dwell.schemas import RAW_EVENT

START = dt.date(2026, 9, 7)  # a Monday
HOUR = 3_600_000_000
SERIES = "device_id string, app string, local_date date, usage_us long"


def events(spark, *rows):
    """Made-up events: (event id, hours after the start, type, source)."""
    midnight = dt.datetime.combine(START, dt.time())
    return spark.createDataFrame([
        (name, midnight + dt.timedelta(hours=hours), midnight, kind, "maps", source, "desk", 0, i, midnight)
        for i, (name, hours, kind, source) in enumerate(rows)], RAW_EVENT)


def series(spark, *values):
    return spark.createDataFrame([("desk", "maps", START + dt.timedelta(days=i), v) for i, v in enumerate(values)], SERIES)


def test_usage_today_counts_what_is_known_and_lies_in_the_day(spark):
    rows = events(spark, ("a", -1, "OPEN", "x"), ("b", 2, "CLOSE", "x"), ("c", 5, "OPEN", "x"), ("d", 6, "CLOSE", "x"),
                  ("e", 9, "OPEN", "x"), ("f", 11, "CLOSE", "x"), ("g", -30, "OPEN", "x"), ("h", -29, "CLOSE", "x"))
    got = A.usage_today(rows, as_of="2026-09-07T10:00:00Z").collect()
    # Two hours of the night's session, one at five; the open at nine has no close yet.
    assert [tuple(r)[3:] for r in got] == [(3 * HOUR, 2, 1)]


def test_a_session_belongs_to_the_source_of_its_own_first_open(spark):
    rows = events(spark, ("a", 1, "OPEN", "desk"), ("b", 1, "CLOSE", "desk"), ("c", 1, "OPEN", "phone"), ("d", 2, "CLOSE", "desk"))
    got = {r.source: (r.events, r.devices, r.usage_us) for r in A.usage_by_source(rows, sessionize(rows)).collect()}
    assert got == {"desk": (3, 1, 0), "phone": (1, 1, HOUR)}


def test_night_rows_start_with_the_first_usage(spark):
    midnight = dt.datetime.combine(START, dt.time())
    hourly = spark.createDataFrame([("desk", "maps", midnight + dt.timedelta(hours=h), h % 24, used)
                                    for h, used in ((10, 0), (46, 30), (60, 60), (73, 10))],
                                   "device_id string, app string, bucket_start timestamp, local_hour int, usage_us long")
    got = A.night_usage(hourly).orderBy("night_date").collect()
    assert [(r.night_date.day, r.night_us, r.day_us) for r in got] == [(8, 30, 30), (9, 10, 70), (10, 0, 0)]


def test_a_spike_is_far_above_the_same_hour_of_the_days_before(spark):
    midnight = dt.datetime.combine(START, dt.time())
    nine = [10, 12, 10, 12, 10, 12, 10, 40, 11]
    hourly = spark.createDataFrame([("desk", "maps", midnight + dt.timedelta(days=d, hours=9), v) for d, v in enumerate(nine)],
                                   "device_id string, app string, bucket_start timestamp, usage_us long")
    got = A.usage_spikes(hourly, series(spark, *nine)).collect()
    assert [(r.bucket_start, r.usage_us) for r in got] == [(midnight + dt.timedelta(days=7, hours=9), 40)]
    assert got[0].score == pytest.approx((40 - 76 / 7) / (8 / 7) ** 0.5)


def test_exponential_smoothing_by_hand(spark):
    got = Mo.forecast_exp_smoothing(series(spark, 100, 200, 0), alpha=0.3).orderBy("local_date").collect()
    assert [r.predicted_us for r in got] == pytest.approx([100, 130, 91])
    assert [(r.target_date - r.local_date).days for r in got] == [1, 1, 1]


def test_autoregression_continues_a_line(spark):
    got = Mo.forecast_classical(series(spark, 10, 20, 30, 40, 50, 60, 70)).filter("model = 'ar1'").orderBy("local_date").collect()
    assert [r.predicted_us for r in got][2:] == pytest.approx([40, 50, 60, 70, 80])
    seasonal = Mo.forecast_classical(series(spark, 10, 20, 30, 40, 50, 60, 70)).filter("model = 'seasonal_naive'")
    assert [r.predicted_us for r in seasonal.orderBy("local_date").collect()] == [None] * 6 + [10]


def test_busy_hours_rank_the_mean_over_all_dates_of_a_weekday(spark):
    rows = [("desk", "maps", START + dt.timedelta(days=d), hour, used) for d, hour, used in (
        (0, 8, 10), (7, 8, 0), (0, 9, 0), (7, 9, 6), (0, 7, 5), (7, 7, 5), (0, 3, 0), (7, 3, 0), (1, 3, 1))]
    dense = spark.createDataFrame(rows, "device_id string, app string, local_date date, hour int, usage_us long")
    got = Mo.predict_busy_hours(dense, k=2).orderBy("weekday", "rank").collect()
    assert [(r.weekday, r.rank, r.local_hour, r.mean_us) for r in got] == [(1, 1, 7, 5), (1, 2, 8, 5), (2, 1, 3, 1)]


def test_errors_of_a_model_by_hand(spark):
    guesses = spark.createDataFrame([("desk", "maps", START + dt.timedelta(days=d), "m", p) for d, p in (
        (0, 13.0), (1, 16.0), (2, None), (9, 1.0))], "device_id string, app string, target_date date, model string, predicted_us double")
    residuals, summary = Mo.evaluate(guesses, series(spark, 10, 20, 30))
    assert sorted(r.residual_us for r in residuals.collect()) == [-3, 4]
    row = summary.first()
    assert (row.n, row.mae, row.bias) == (2, 3.5, 0.5) and row.rmse == pytest.approx(12.5 ** 0.5)


def test_merged_collectors_keep_the_first_received_then_the_higher_rank(spark):
    at = dt.datetime(2026, 9, 7)
    rows = [("a", at, at + dt.timedelta(seconds=2), "late", 0, 0), ("a", at, at + dt.timedelta(seconds=1), "early", 1, 0),
            ("b", at, at, "second", 1, 1), ("b", at, at, "first", 0, 9), ("b", at + dt.timedelta(days=1), at, "other time", 1, 0)]
    frames = [spark.createDataFrame([(i, t, r, "OPEN", app, "made-up", "desk", rank, seq) for i, t, r, app, rank, seq in rows if rank == wanted],
                                    "event_id string, occurred_at timestamp, received_at timestamp, event_type string, app string, "
                                    "source string, device_id string, _rank int, _seq long") for wanted in (0, 1)]
    assert sorted((r.event_id, r.app) for r in merge_collectors(*frames).collect()) == [("a", "early"), ("b", "first"), ("b", "other time")]
