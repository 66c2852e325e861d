"""A plain-Python statement of the event contract, used to check the Spark version.

Slow and row-at-a-time on purpose: it is the brute-force side of a comparison.
"""

from __future__ import annotations

import datetime as dt
import json
import re

FIELDS = ["eventId", "occurredAt", "eventType", "app", "source", "deviceId"]
UUID = re.compile(r"[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}")
INSTANT = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})")
SLUG = re.compile(r"[a-z0-9][a-z0-9._-]{0,99}")
_MISSING = object()


class _Duplicate(ValueError):
    pass


def _no_duplicates(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise _Duplicate()
    return dict(pairs)


def parse_object(text: str | None):
    """The payload as a dict, or None unless it is exactly one JSON object."""
    if text is None:
        return None
    try:
        decoder = json.JSONDecoder(object_pairs_hook=_no_duplicates)
        value, end = decoder.raw_decode(text.lstrip(" \t\r\n"))
        rest = text.lstrip(" \t\r\n")[end:]
    except (ValueError, RecursionError):
        return None
    if rest.strip(" \t\r\n") or not isinstance(value, dict):
        return None
    return value


def instant(text: str):
    m = INSTANT.fullmatch(text)
    if not m:
        return None
    y, mo, d, h, mi, s = (int(g) for g in m.groups()[:6])
    frac = (m.group(7) or ".")[1:]
    micro = int((frac + "000000")[:6]) if frac else 0
    try:
        local = dt.datetime(y, mo, d, h, mi, s, micro)
    except ValueError:
        return None
    off = m.group(8)
    if off == "Z":
        delta = dt.timedelta(0)
    else:
        sign = 1 if off[0] == "+" else -1
        delta = sign * dt.timedelta(hours=int(off[1:3]), minutes=int(off[4:6]))
    return local - delta


def violations(value: bytes | None, key: bytes | None, check_key: bool = True) -> list[str]:
    text = None if value is None else value.decode("utf-8", errors="replace")
    obj = parse_object(text)
    if obj is None:
        return ["MALFORMED_JSON"]
    out = []
    get = {f: obj.get(f, _MISSING) for f in FIELDS}
    present = {f: get[f] is not _MISSING and get[f] is not None for f in FIELDS}
    strings = {f: get[f] if isinstance(get[f], str) else None for f in FIELDS}
    if set(obj) - set(FIELDS):
        out.append("UNKNOWN_FIELD")
    if not all(present.values()):
        out.append("MISSING_FIELD")
    if any(present[f] and not isinstance(get[f], str) for f in FIELDS):
        out.append("WRONG_TYPE")
    if strings["eventId"] is not None and not UUID.fullmatch(strings["eventId"]):
        out.append("BAD_UUID")
    if strings["occurredAt"] is not None and instant(strings["occurredAt"]) is None:
        out.append("BAD_TIMESTAMP")
    if strings["eventType"] is not None and strings["eventType"] not in ("OPEN", "CLOSE"):
        out.append("BAD_EVENT_TYPE")
    if any(strings[f] is not None and not SLUG.fullmatch(strings[f]) for f in ("app", "source", "deviceId")):
        out.append("BAD_SLUG")
    if check_key:
        device = strings["deviceId"]
        if key is None or (present["deviceId"] and (device is None or key != device.encode("utf-8"))):
            out.append("KEY_MISMATCH")
    return out
