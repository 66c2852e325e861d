"""The app-usage event contract (version 1) as Spark column expressions.

A payload is valid when it is one JSON object with exactly six string keys:
``eventId`` (a UUID), ``occurredAt`` (a real date-time with seconds and an
offset), ``eventType`` (``OPEN`` or ``CLOSE``) and the slugs ``app``,
``source`` and ``deviceId``.  Everything here is a built-in expression that
Spark compiles, so validation runs inside whole-stage code generation with no
Python on the executors.  Functions that take a lambda, ``array_compact``
among them, are interpreted instead, which takes several times as long.

Spark's JSON parser stops after the first complete value and ignores what
follows.  To see trailing text, the payload is parsed inside a two-element
array whose second element is the payload's own 64-bit hash: the parse only
yields ``[object, hash]`` when the payload ended exactly where the object did.
Duplicate keys and single quotes make the parse fail outright.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The six keys of a version-1 event, in the order the contract lists them.
FIELDS = ["eventId", "occurredAt", "eventType", "app", "source", "deviceId"]
SLUG_FIELDS = ["app", "source", "deviceId"]
EVENT_TYPES = ["OPEN", "CLOSE"]

# Violation codes, in the order checks are applied and reported.
MALFORMED_JSON = "MALFORMED_JSON"
UNKNOWN_FIELD = "UNKNOWN_FIELD"
MISSING_FIELD = "MISSING_FIELD"
WRONG_TYPE = "WRONG_TYPE"
BAD_UUID = "BAD_UUID"
BAD_TIMESTAMP = "BAD_TIMESTAMP"
BAD_EVENT_TYPE = "BAD_EVENT_TYPE"
BAD_SLUG = "BAD_SLUG"
KEY_MISMATCH = "KEY_MISMATCH"
TOO_LONG = "TOO_LONG"
CONTRACT_CODES = [MALFORMED_JSON, UNKNOWN_FIELD, MISSING_FIELD, WRONG_TYPE, BAD_UUID,
                  BAD_TIMESTAMP, BAD_EVENT_TYPE, BAD_SLUG, KEY_MISMATCH]

# Java regular expressions; \A and \z anchor the whole text, so a trailing
# newline never passes the way it would with $.
UUID_PATTERN = r"\A[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"
INSTANT_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})\z"
SLUG_PATTERN = r"\A[a-z0-9][a-z0-9._-]{0,99}\z"
MAX_TEXT = 100


def _present(r: dict[str, Column], f: str) -> Column:
    return r[f"t_{f}"].isNotNull() & (r[f"t_{f}"] != "VOID")


def _wrong_type(r: dict[str, Column], f: str) -> Column:
    return _present(r, f) & (r[f"t_{f}"] != "STRING")


def payload_instant(text: Column) -> Column:
    """The instant of a date-time string with an offset, truncated to microseconds.

    Null unless the text has the exact shape and names a real calendar time
    (no 30 February, no second 60).
    """
    return F.when(text.rlike(INSTANT_PATTERN), text.try_cast("timestamp"))


def _any(flags: list[Column]) -> Column:
    out = flags[0]
    for f in flags[1:]:
        out = out | f
    return out


def _key_mismatch(r: dict[str, Column], key: Column) -> Column:
    device = r["s_deviceId"]
    differs = device.isNull() | (key != F.encode(device, "UTF-8"))
    # A missing deviceId is reported as missing; a null key always mismatches.
    return key.isNull() | (_present(r, "deviceId") & differs)


def _contract_checks(r: dict[str, Column], key: Column | None) -> list[tuple[str, Column]]:
    parsed = r["parsed"]
    eid, occ, etype = r["s_eventId"], r["s_occurredAt"], r["s_eventType"]
    checks = [
        (MALFORMED_JSON, ~parsed),
        (UNKNOWN_FIELD, parsed & r["unknown"]),
        (MISSING_FIELD, parsed & _any([~_present(r, f) for f in FIELDS])),
        (WRONG_TYPE, parsed & _any([_wrong_type(r, f) for f in FIELDS])),
        (BAD_UUID, parsed & eid.isNotNull() & ~eid.rlike(UUID_PATTERN)),
        (BAD_TIMESTAMP, parsed & occ.isNotNull() & r["instant"].isNull()),
        (BAD_EVENT_TYPE, parsed & etype.isNotNull() & ~etype.isin(*EVENT_TYPES)),
        (BAD_SLUG, parsed & _any([r[f"s_{f}"].isNotNull() & ~r[f"s_{f}"].rlike(SLUG_PATTERN)
                                  for f in SLUG_FIELDS])),
    ]
    if key is not None:
        checks.append((KEY_MISMATCH, parsed & _key_mismatch(r, key)))
    return checks


def _storage_checks(r: dict[str, Column], key: Column) -> list[tuple[str, Column]]:
    parsed = r["parsed"]
    eid, occ, etype = r["s_eventId"], r["s_occurredAt"], r["s_eventType"]
    too_long = _any([F.coalesce(F.length(r[f"s_{f}"]) > MAX_TEXT, F.lit(False)) for f in SLUG_FIELDS])
    return [
        (MALFORMED_JSON, ~parsed),
        (MISSING_FIELD, parsed & _any([~_present(r, f) for f in FIELDS])),
        (WRONG_TYPE, parsed & _any([_wrong_type(r, f) for f in FIELDS])),
        (BAD_UUID, parsed & eid.isNotNull() & ~eid.rlike(UUID_PATTERN)),
        (BAD_TIMESTAMP, parsed & occ.isNotNull() & r["instant"].isNull()),
        (BAD_EVENT_TYPE, parsed & etype.isNotNull() & ~etype.isin(*EVENT_TYPES)),
        (TOO_LONG, parsed & too_long),
        (KEY_MISMATCH, parsed & _key_mismatch(r, key)),
    ]


def _violations(checks: list[tuple[str, Column]]) -> Column:
    return F.array_except(F.array(*[F.when(failed, F.lit(code)) for code, failed in checks]),
                          F.array(F.lit(None).cast("string")))


def _step(rows: DataFrame, *new: Column) -> DataFrame:
    """``rows`` with the columns ``new``, computed once per row however often later steps refer to them.

    They come out of a generator.  Filters on them stay above it instead of being pushed (with the
    expressions copied in) down to the scan, and Spark puts what follows into a method of its own: the
    JVM never compiles methods of over 8,000 bytes, which the whole check together with its source can exceed.
    """
    return rows.select("*", F.inline(F.array(F.struct(*new))))


def with_checks(rows: DataFrame, text: Column, key: Column | None = None, profile: str = "contract") -> DataFrame:
    """``rows`` with everything known about the payload ``text`` of each, parsing it once.

    New columns: ``parsed`` (one JSON object, nothing after it, no repeated key),
    the typed event fields ``event_id`` (lower-case), ``occurred_at``,
    ``event_type``, ``app``, ``source``, ``device_id`` (strings as sent, null
    when absent or not a string), ``violations`` (failed codes in check
    order), ``valid`` and ``key_mismatch`` (key null, or not byte-equal to
    the deviceId string, a missing one included).  ``profile="storage"``
    applies the stored table's laxer rules: unknown keys ignored and text
    fields only limited to 100 characters.  Without ``key`` the key check is
    left out (bodies posted to the API).
    """
    out = _step(rows, text.alias("_text"), F.xxhash64(text).alias("_hash"))
    out = out.select("*", F.try_parse_json(F.concat(F.lit("["), "_text", F.lit(","), F.col("_hash").cast("string"), F.lit("]")))
                     .alias("_wrapped"))
    single = ((F.try_variant_get("_wrapped", "$[1]", "bigint") == F.col("_hash"))
              & F.try_variant_get("_wrapped", "$[2]", "variant").isNull())
    out = _step(out, F.when(single, F.try_variant_get("_wrapped", "$[0]", "map<string,variant>")).alias("_object"))
    out = out.select("*", *[F.element_at("_object", F.lit(f)).alias(f"_v_{f}") for f in FIELDS])
    # Per field its JSON type (``STRING``, ``BIGINT``, ``VOID`` for null; null when absent) and its value when a JSON string.
    out = out.select("*", *[F.schema_of_variant(f"_v_{f}").alias(f"_t_{f}") for f in FIELDS])
    out = _step(out, *[F.when(F.col(f"_t_{f}") == "STRING", F.try_variant_get(f"_v_{f}", "$", "string")).alias(f"_s_{f}")
                       for f in FIELDS])
    known = sum((F.col(f"_t_{f}").isNotNull().cast("int") for f in FIELDS), F.lit(0))
    out = out.select("*", F.col("_object").isNotNull().alias("_parsed"),
                     F.coalesce(F.size("_object") > known, F.lit(False)).alias("_unknown"),
                     payload_instant(F.col("_s_occurredAt")).alias("_instant"))
    r = {name: F.col(f"_{name}") for name in ("parsed", "unknown", "instant", *[f"{kind}_{f}" for kind in "ts" for f in FIELDS])}
    checks = _contract_checks(r, key) if profile == "contract" else _storage_checks(r, key)
    out = _step(out, _violations(checks).alias("_violations"))
    mismatch = F.lit(False)
    if key is not None:
        device = r["s_deviceId"]
        mismatch = F.coalesce(r["parsed"] & (key.isNull() | device.isNull() | (key != F.encode(device, "UTF-8"))), F.lit(False))
    new = [
        r["parsed"].alias("parsed"),
        F.lower(r["s_eventId"]).alias("event_id"),
        r["instant"].alias("occurred_at"),
        r["s_eventType"].alias("event_type"),
        r["s_app"].alias("app"),
        r["s_source"].alias("source"),
        r["s_deviceId"].alias("device_id"),
        F.col("_violations").alias("violations"),
        (F.size("_violations") == 0).alias("valid"),
        mismatch.alias("key_mismatch"),
    ]
    return _step(out, *new).select(*rows.columns, "parsed", *EVENT_FIELD_NAMES, "violations", "valid", "key_mismatch")


EVENT_FIELD_NAMES = ["event_id", "occurred_at", "event_type", "app", "source", "device_id"]
