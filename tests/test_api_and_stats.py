"""API admission and publication, and exact quantiles against numpy."""

import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from dwell.functions.quantiles import exact_quantiles
from dwell.operators import api, ingest
from dwell.schemas import API_REQUEST

# A made-up request body for the tests.
BODY = {"eventId": "C41F0E96-53ab-4d27-9f68-2be7d1a90c35", "occurredAt": "2026-07-23T21:00:00.1234567+09:00",
        "eventType": "CLOSE", "app": "photofeed", "source": "tablet-shortcut", "deviceId": "tablet-1"}


@pytest.fixture(scope="module")
def requests(spark):
    import datetime as dt
    t = dt.datetime(2026, 7, 23)
    pretty = json.dumps(BODY, indent=2) + "\n"
    rows = [(1, t, True, "application/json", json.dumps(BODY)),
            (2, t, False, "application/json", json.dumps(BODY)),
            (3, t, True, "text/plain", json.dumps(BODY)),
            (4, t, True, None, json.dumps(BODY)),
            (5, t, True, " Application/JSON ; charset=utf-8", pretty),
            (6, t, True, "application/json", json.dumps({**BODY, "app": "Photofeed"})),
            (7, t, True, "application/json", None)]
    return spark.createDataFrame(rows, API_REQUEST)


def test_admission_statuses(requests):
    got = {r.request_id: (r.status, r.event_id) for r in api.admit_api_requests(requests).collect()}
    eid = BODY["eventId"].lower()
    assert got == {1: (202, eid), 2: (401, None), 3: (415, None), 4: (415, None), 5: (202, eid),
                   6: (400, None), 7: (400, None)}


def test_published_records_round_trip(spark, requests):
    accepted = api.admit(requests).filter("status = 202")
    recs = api.publish_records(accepted)
    value = json.loads(bytes(recs.first().value))
    assert list(value) == ["eventId", "occurredAt", "eventType", "app", "source", "deviceId"]
    assert value["occurredAt"] == "2026-07-23T12:00:00.123456Z"
    env = recs.select("key", "value", F.lit("raw").alias("topic"), F.lit(0).alias("partition"),
                      F.col("request_id").alias("offset"), F.col("received_at").alias("timestamp"))
    checked = ingest.check_records(env).collect()
    assert all(r.valid for r in checked)
    assert {(r.event_id, r.occurred_at) for r in checked} == \
        {(r.event_id, r.occurred_at) for r in accepted.collect()}


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(3)
    values = {"a": rng.integers(-10**6, 10**9, 500), "b": rng.integers(0, 5, 40), "c": np.array([7])}
    rows = [(g, int(v)) for g, vs in values.items() for v in vs]
    df = spark.createDataFrame(rows, "g string, v long")
    out = {r.g: r for r in exact_quantiles(df, ["g"], "v", {"p50": 0.5, "p95": 0.95, "p99": 0.99}).collect()}
    for g, vs in values.items():
        for name, q in (("p50", 0.5), ("p95", 0.95), ("p99", 0.99)):
            assert getattr(out[g], name) == pytest.approx(float(np.quantile(vs, q)), rel=1e-12)
        assert out[g].n == len(vs)
