"""Frequent app orders: hand-worked days and a comparison with counting every subsequence."""

import datetime as dt
import random
from collections import defaultdict
from itertools import combinations, groupby

from dwell.operators.habits import habit_sequences
from dwell.schemas import RAW_EVENT


def openings(spark, days):
    """Made-up events: per (device, day of July) the apps opened one minute apart, each closed at once."""
    rows = []
    for (device, day), apps in days.items():
        for i, app in enumerate(apps):
            at = dt.datetime(2026, 7, day, 9) + dt.timedelta(minutes=i)
            for kind in ("OPEN", "CLOSE"):
                rows.append((f"{device}-{day}-{i}-{kind}", at, at, kind, app, "desk-agent", device, 0, len(rows), at))
    return spark.createDataFrame(rows, RAW_EVENT)


def patterns(events, percent):
    rows = habit_sequences(events, percent).collect()
    assert len({tuple(r.apps) for r in rows}) == len(rows)
    return {tuple(r.apps): (r.days, r.devices) for r in rows}


def test_repeats_in_a_row_count_once_and_gaps_are_allowed(spark):
    days = {("den-tv", 1): ["mail", "mail", "chess"], ("den-tv", 2): ["mail", "radio", "chess"],
            ("desk", 1): ["mail", "chess", "mail"], ("desk", 2): ["mail"]}
    assert patterns(openings(spark, days), 50) == {("mail", "chess"): (3, 2)}
    assert patterns(openings(spark, days), 76) == {}


def test_patterns_equal_counting_every_subsequence(spark):
    rng = random.Random(4)
    days = {(f"device-{d}", day): rng.choices("abcd", weights=[5, 3, 2, 1], k=rng.randint(1, 80 if day == 1 else 9))[:11]
            for d in range(5) for day in range(1, 9)}
    held = defaultdict(set)
    for key, apps in days.items():
        apps = [app for app, _ in groupby(apps)]
        for length in range(2, len(apps) + 1):
            for pattern in combinations(apps, length):
                held[pattern].add(key)
    want = {p: (len(keys), len({device for device, _ in keys})) for p, keys in held.items() if len(keys) * 100 >= 15 * len(days)}
    assert any(len(p) > 3 for p in want)
    assert patterns(openings(spark, days), 15) == want


def test_no_events_have_no_habits(spark):
    assert habit_sequences(spark.createDataFrame([], RAW_EVENT)).collect() == []
