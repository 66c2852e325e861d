"""Sessionization equals a plain-Python statement of the rules on random event sequences."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from dwell.operators.sessions import sessionize

BASE = dt.datetime(2026, 8, 10)
DEBOUNCE, TIMEOUT = 5, 60
SCHEMA = ("event_id string, occurred_at timestamp, event_type string, app string, device_id string, "
          "kafka_partition int, kafka_offset long")


def expected_sessions(rows, as_of_s):
    """The session rules applied to one key's events, written as a loop."""
    out = []
    rows = sorted(rows, key=lambda r: (r[1], r[5], r[6], r[0]))
    rows = [r for r in rows if (r[1] - BASE).total_seconds() <= as_of_s]
    groups, prev = [], None
    for r in rows:
        t = (r[1] - BASE).total_seconds()
        is_open = r[2] == "OPEN"
        if prev is None or prev[1] != "OPEN" or (is_open and t - prev[0] > DEBOUNCE) or \
                (not is_open and t - prev[0] > TIMEOUT):
            groups.append([])
        groups[-1].append((t, r[2], r[0]))
        prev = (t, r[2])
    for i, g in enumerate(groups):
        opens = [t for t, k, _ in g if k == "OPEN"]
        closes = [t for t, k, _ in g if k == "CLOSE"]
        nxt = groups[i + 1][0][0] if i + 1 < len(groups) else None
        if not opens:
            status = "UNMATCHED_CLOSE"
        elif closes:
            status = "COMPLETED"
        elif nxt is not None and nxt - max(opens) <= TIMEOUT:
            status = "SUPERSEDED"
        elif as_of_s - max(opens) > TIMEOUT:
            status = "ABANDONED"
        else:
            status = "ACTIVE"
        duration = (closes[0] - opens[0]) if status == "COMPLETED" else None
        out.append((g[0][2], status, duration, max(len(opens) - 1, 0)))
    return out


events = st.lists(st.tuples(st.integers(0, 2), st.integers(0, 400), st.sampled_from(["OPEN", "CLOSE"]),
                            st.integers(0, 1)), min_size=1, max_size=40)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(evs=events, as_of=st.integers(100, 600), bucket=st.sampled_from(["7s", "31s", "1h"]))
def test_matches_plain_rules(spark, evs, as_of, bucket):
    rows = [(f"e{i:03d}", BASE + dt.timedelta(seconds=t), kind, "app", f"dev{k}", part, i)
            for i, (k, t, kind, part) in enumerate(evs)]
    got = sessionize(spark.createDataFrame(rows, SCHEMA), as_of=BASE + dt.timedelta(seconds=as_of),
                     debounce=DEBOUNCE, timeout=TIMEOUT, bucket=bucket).collect()
    got = sorted((r.session_id, r.status, None if r.duration_us is None else r.duration_us / 1e6,
                  r.duplicate_opens) for r in got)
    want = []
    for key in {r[4] for r in rows}:
        want += expected_sessions([r for r in rows if r[4] == key], as_of)
    assert got == sorted(want)
