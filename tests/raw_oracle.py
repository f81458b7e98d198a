"""A direct, line-at-a-time statement of the ingest rules, used to check the Spark plans.

It reads every line with Python's json module and applies the rules as written; it is slow
and only meant for the small test tables.
"""

from __future__ import annotations

import json
import re

STRING_FIELDS = ("profile_id", "session_id", "collection_id", "model_name", "key_hash")
NUMBER_FIELDS = ("x", "y", "pressure", "score", "confidence")
_BLANK = re.compile(r"[ \t\n\r\f\x0b]*")


class _Bad(ValueError):
    pass


def _pairs(pairs):
    out = {}
    for k, v in pairs:
        if k in out:
            raise _Bad(k)
        out[k] = v
    return out


def _constant(name):
    raise _Bad(name)


def strict_load(line: str):
    return json.loads(line, object_pairs_hook=_pairs, parse_constant=_constant)


def _is_number(v) -> bool:
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def _bad_fields(obj: dict) -> bool:
    for k in STRING_FIELDS:
        if k in obj and not (obj[k] is None or isinstance(obj[k], str)):
            return True
    for k in NUMBER_FIELDS:
        if k in obj and not (obj[k] is None or _is_number(obj[k])):
            return True
    return False


def reason(line: str, feed: str) -> str | None:
    """The first reject reason of ``line`` or None when the line is accepted."""
    if _BLANK.fullmatch(line):
        return "blank"
    try:
        value = strict_load(line)
    except (ValueError, RecursionError):
        return "malformed"
    if not isinstance(value, dict):
        return "bad_shape"
    if "metadata" in value and not isinstance(value["metadata"], dict):
        return "bad_shape"
    meta = value.get("metadata")
    if isinstance(meta, dict) and _bad_fields(meta):
        return "bad_shape"
    if feed == "collections":
        if "behaviour" in value and not isinstance(value["behaviour"], dict):
            return "bad_shape"
        behaviour = value.get("behaviour") or {}
        if "mobile" in behaviour and not isinstance(behaviour["mobile"], dict):
            return "bad_shape"
        for arr in (behaviour.get("mobile") or {}).values():
            if not isinstance(arr, list):
                return "bad_shape"
            for e in arr:
                if not isinstance(e, dict) or _bad_fields(e):
                    return "bad_shape"
        if meta is None or "timestamp" not in meta:
            return "missing_timestamp"
    else:
        if "prediction" in value and not isinstance(value["prediction"], dict):
            return "bad_shape"
        pred = value.get("prediction")
        if isinstance(pred, dict) and _bad_fields(pred):
            return "bad_shape"
    return None


def _text(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def _number(v):
    return float(v) if _is_number(v) else None


COLLECTION_COLUMNS = ("profile_id", "session_id", "collection_id", "col_timestamp", "behaviour_type",
                      "timestamp", "x", "y", "key_hash", "pressure", "device")
PREDICTION_COLUMNS = ("profile_id", "session_id", "collection_id", "model_name", "score", "confidence",
                      "model_version")
_NUMERIC = {"x", "y", "pressure", "score", "confidence"}


def _typed(row: dict, columns) -> tuple:
    return tuple(_number(row.get(c)) if c in _NUMERIC else _text(row.get(c)) for c in columns)


def flat_collections(lines: list[str]) -> list[tuple]:
    out = []
    for line in lines:
        if reason(line, "collections") is not None:
            continue
        value = strict_load(line)
        meta = dict(value["metadata"])
        meta["col_timestamp"] = meta.pop("timestamp")
        mobile = (value.get("behaviour") or {}).get("mobile") or {}
        for key, arr in mobile.items():
            for entry in arr:
                out.append(_typed({**meta, "behaviour_type": key, **entry}, COLLECTION_COLUMNS))
    return out


def flat_predictions(lines: list[str]) -> list[tuple]:
    out = []
    for line in lines:
        if reason(line, "predictions") is not None:
            continue
        value = strict_load(line)
        out.append(_typed({**(value.get("metadata") or {}), **(value.get("prediction") or {})}, PREDICTION_COLUMNS))
    return out
