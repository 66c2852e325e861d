"""The event contract: hand-worked cases and a brute-force comparison on the log."""

import json
import re

import pytest

import contract_reference as R
from dwell.operators import ingest
from dwell.schemas import ENVELOPE
from dwell.sources.tables import read_table

KEY = b"laptop-study"
# A made-up sample event for the tests.
SAMPLE = {"eventId": "c41f0e96-53ab-4d27-9f68-2be7d1a90c35", "occurredAt": "2026-07-23T12:00:00Z",
          "eventType": "OPEN", "app": "chess-club", "source": "desk-agent", "deviceId": "laptop-study"}


def with_(**change):
    body = dict(SAMPLE)
    for k, v in change.items():
        if v is ...:
            body.pop(k)
        else:
            body[k] = v
    return json.dumps(body)


CASES = [
    (json.dumps(SAMPLE), KEY, []),
    (with_(app="a" * 100), KEY, []),
    (with_(occurredAt="2026-07-23T12:00:00.1234567Z"), KEY, []),
    (json.dumps(SAMPLE)[:-5], KEY, ["MALFORMED_JSON"]),
    ("[1, 2]", KEY, ["MALFORMED_JSON"]),
    ("null", KEY, ["MALFORMED_JSON"]),
    ("", KEY, ["MALFORMED_JSON"]),
    (None, KEY, ["MALFORMED_JSON"]),
    (json.dumps(SAMPLE).replace('"', "'"), KEY, ["MALFORMED_JSON"]),
    (json.dumps(SAMPLE) + " trailing", KEY, ["MALFORMED_JSON"]),
    (json.dumps(SAMPLE) + json.dumps(SAMPLE), KEY, ["MALFORMED_JSON"]),
    (json.dumps(SAMPLE) + "]", KEY, ["MALFORMED_JSON"]),
    (json.dumps(SAMPLE)[:-1] + ', "app": "x"}', KEY, ["MALFORMED_JSON"]),
    (with_(extra="x"), KEY, ["UNKNOWN_FIELD"]),
    (with_(app=...), KEY, ["MISSING_FIELD"]),
    (with_(app=None), KEY, ["MISSING_FIELD"]),
    (with_(app=12), KEY, ["WRONG_TYPE"]),
    (with_(eventId="not-a-uuid"), KEY, ["BAD_UUID"]),
    (with_(eventId=SAMPLE["eventId"].upper()), KEY, []),
    (with_(occurredAt="2026-07-23"), KEY, ["BAD_TIMESTAMP"]),
    (with_(occurredAt="2026-07-23T12:00:00"), KEY, ["BAD_TIMESTAMP"]),
    (with_(occurredAt="2026-02-30T00:00:00Z"), KEY, ["BAD_TIMESTAMP"]),
    (with_(occurredAt="2026-07-23T12:00:60Z"), KEY, ["BAD_TIMESTAMP"]),
    (with_(eventType="open"), KEY, ["BAD_EVENT_TYPE"]),
    (with_(eventType="PAUSE"), KEY, ["BAD_EVENT_TYPE"]),
    (with_(app=""), KEY, ["BAD_SLUG"]),
    (with_(app="Instagram"), KEY, ["BAD_SLUG"]),
    (with_(app="-x"), KEY, ["BAD_SLUG"]),
    (with_(app="a" * 101), KEY, ["BAD_SLUG"]),
    (with_(app="chess-club\n"), KEY, ["BAD_SLUG"]),
    (with_(app="chess-club "), KEY, ["BAD_SLUG"]),
    (with_(app="café"), KEY, ["BAD_SLUG"]),
    (json.dumps(SAMPLE), b"other-device", ["KEY_MISMATCH"]),
    (json.dumps(SAMPLE), None, ["KEY_MISMATCH"]),
    (with_(app=12, eventType="PAUSE", extra=1), KEY, ["UNKNOWN_FIELD", "WRONG_TYPE", "BAD_EVENT_TYPE"]),
]


@pytest.fixture(scope="module")
def checked_cases(spark):
    rows = [(key, None if v is None else v.encode("utf-8"), "t", 0, i, None) for i, (v, key, _) in enumerate(CASES)]
    env = spark.createDataFrame(rows, ENVELOPE)
    return {r.offset: r for r in ingest.check_records(env).collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_hand_cases(checked_cases, i):
    value, key, expected = CASES[i]
    row = checked_cases[i]
    assert list(row.violations) == expected
    assert row.valid == (expected == [])
    assert R.violations(None if value is None else value.encode(), key) == expected


def test_identity_is_lower_case_and_microseconds(checked_cases):
    row = checked_cases[2]
    assert row.event_id == SAMPLE["eventId"]
    assert row.occurred_at.microsecond == 123456


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_log_matches_brute_force(spark, request, folder):
    log = read_table(spark, request.getfixturevalue(folder), "usage_log")
    got = {(r.partition, r.offset): list(r.violations) for r in ingest.check_records(log).collect()}
    for r in log.collect():
        assert got[(r.partition, r.offset)] == R.violations(r.value, r.key), (r.key, r.value)


def test_storage_profile_accepts_lax_slugs(spark):
    rows = [(KEY, with_(app="Photofeed").encode(), "t", 0, 0, None),
            (KEY, with_(app="notesy-café", extra=1).encode(), "t", 0, 1, None),
            (KEY, with_(app="a" * 101).encode(), "t", 0, 2, None)]
    out = ingest.check_records(spark.createDataFrame(rows, ENVELOPE), "storage").orderBy("offset").collect()
    assert [r.valid for r in out] == [True, True, False]
    assert out[2].reason == "TOO_LONG"


def test_decode_keeps_bytes_and_exact_text(spark):
    rows = [(KEY, with_(app="Instagram ").encode(), "t", 0, 0, None)]
    out = ingest.decode_events(spark.createDataFrame(rows, ENVELOPE)).first()
    assert out.app == "Instagram " and out.parsed and out.key_text == "laptop-study"
    assert bytes(out.value) == with_(app="Instagram ").encode()


def test_check_is_compiled(spark, sf001, capsys):
    checked = ingest.check_records(read_table(spark, sf001, "usage_log"))
    capsys.readouterr()
    checked.explain("codegen")
    code = capsys.readouterr().out
    assert "Generate inline" in code and "lambda" not in code.lower()
    # The JVM never compiles larger methods.
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) < 8000
