"""Plain-Python statements of the topic landing rules, used as brute-force checks."""

from __future__ import annotations

import json
import re

ACTIVITY_KEYS = ["user_id", "movie_id", "timestamp", "event_type", "page", "movie_category",
                 "utm_source", "utm_medium", "utm_campaign", "utm_content"]
INTERACTION_KEYS = ["user_id", "movie_id", "timestamp", "event_type", "movie_category", "page",
                    "rating", "review", "liked"]
NUMBER_KEYS = ["user_id", "rating", "review", "liked"]
RANGES = {"user_id": 63, "rating": 31, "review": 31, "liked": 31}  # bits of each column's largest integer
_INTEGER = re.compile(r"[+-]?[0-9]+")


def _not_json(name):
    raise ValueError(f"{name} is not JSON")


def decode(value):
    """The JSON object of a record, or None if the record is not one JSON object."""
    if value is None:
        return None
    try:
        obj = json.loads(value, parse_constant=_not_json)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def as_text(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def activity_reason(value):
    if value is None:
        return "empty"
    obj = decode(value)
    if obj is None:
        return "malformed"
    if any(k not in obj for k in ACTIVITY_KEYS):
        return "missing_key"
    return None


def activity_fields(value):
    obj = decode(value)
    return tuple(as_text(obj[k]) for k in ACTIVITY_KEYS)


def _number(v):
    """(ok, integer) for one number field under the lenient rules."""
    if v is None:
        return True, None
    if isinstance(v, bool):
        return False, None
    if isinstance(v, int):
        return True, v
    if isinstance(v, str) and _INTEGER.fullmatch(v):
        return True, int(v)
    return False, None


def interaction_reason(value):
    if value is None:
        return "empty"
    obj = decode(value)
    if obj is None:
        return "malformed"
    for k in NUMBER_KEYS:
        ok, number = _number(obj.get(k))
        if not ok or number is not None and not -2 ** RANGES[k] <= number < 2 ** RANGES[k]:
            return "bad_number"
    return None


def interaction_fields(value):
    obj = decode(value)
    out = []
    for k in INTERACTION_KEYS:
        v = obj.get(k)
        out.append(_number(v)[1] if k in NUMBER_KEYS else as_text(v))
    return tuple(out)
