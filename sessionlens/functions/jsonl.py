"""Strict JSON checks and variant helpers for the raw JSON Lines feeds.

Spark's own JSON readers are lenient: they accept text after the first value and a second value on the same line.
:mod:`sessionlens.functions.strict_lines` judges lines by the strict rule with Spark expressions.  Other rules that a
caller may set (:class:`JsonRules`) need the standard library's decoder; one vectorised function applies it.
"""

from __future__ import annotations

import json
import sys
from dataclasses import dataclass

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType, StructField, StructType

# Kinds a line can have: the six JSON types of a valid line, or "malformed".
OBJECT, ARRAY, STRING, NUMBER, BOOLEAN, NULL = "object", "array", "string", "number", "boolean", "null"
MALFORMED_KIND = "malformed"

# Python workers need not have this package installed: ship this module's code by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _Rejected(ValueError):
    pass


def _no_repeated_keys(pairs):
    out = {}
    for key, value in pairs:
        if key in out:
            raise _Rejected("repeated key")
        out[key] = value
    return out


def _no_constants(name):
    raise _Rejected(f"non-standard constant {name}")


@dataclass(frozen=True)
class JsonRules:
    """What a line may contain beyond strict JSON."""

    constants: bool = False
    """Bare NaN, Infinity and -Infinity are numbers."""
    repeated_keys: bool = False
    """Of a key that an object repeats, the last value counts."""


STRICT = JsonRules()


def decoder_for(rules: JsonRules = STRICT) -> json.JSONDecoder:
    """A decoder that rejects what ``rules`` do not allow."""
    return json.JSONDecoder(
        object_pairs_hook=None if rules.repeated_keys else _no_repeated_keys, parse_constant=None if rules.constants else _no_constants
    )


# Reject reasons, in the order they are tested.
BLANK, MALFORMED, BAD_SHAPE, MISSING_TIMESTAMP = "blank", "malformed", "bad_shape", "missing_timestamp"
COLLECTIONS, PREDICTIONS = "collections", "predictions"

# Fields that must hold a string (or null) and fields that must hold a number (or null).
STRING_FIELDS = ("profile_id", "session_id", "collection_id", "model_name", "key_hash")
NUMBER_FIELDS = ("x", "y", "pressure", "score", "confidence")

WHITE_SPACE = " \t\n\r\f\v"


def _kind(value) -> str:
    if isinstance(value, dict):
        return OBJECT
    if isinstance(value, list):
        return ARRAY
    if isinstance(value, str):
        return STRING
    if isinstance(value, bool):
        return BOOLEAN
    if value is None:
        return NULL
    return NUMBER


def _is_number(value) -> bool:
    return isinstance(value, (int, float)) and not isinstance(value, bool)


def _bad_fields(obj: dict) -> bool:
    for key in STRING_FIELDS:
        if key in obj and not (obj[key] is None or isinstance(obj[key], str)):
            return True
    for key in NUMBER_FIELDS:
        if key in obj and not (obj[key] is None or _is_number(obj[key])):
            return True
    return False


def _shape_error(value: dict, feed: str) -> bool:
    meta = value.get("metadata")
    if "metadata" in value and not isinstance(meta, dict):
        return True
    if isinstance(meta, dict) and _bad_fields(meta):
        return True
    if feed == COLLECTIONS:
        behaviour = value.get("behaviour")
        if "behaviour" in value and not isinstance(behaviour, dict):
            return True
        mobile = (behaviour or {}).get("mobile")
        if behaviour and "mobile" in behaviour and not isinstance(mobile, dict):
            return True
        for entries in (mobile or {}).values():
            if not isinstance(entries, list):
                return True
            if any(not isinstance(e, dict) or _bad_fields(e) for e in entries):
                return True
        return False
    pred = value.get("prediction")
    if "prediction" in value and not isinstance(pred, dict):
        return True
    return isinstance(pred, dict) and _bad_fields(pred)


def line_verdict(text: str | None, feed: str, decoder: json.JSONDecoder | None = None) -> tuple[str, str | None]:
    """(kind, reject reason) of one raw line of ``feed``; the reason is None when accepted.

    kind is the JSON type of the line's value, or 'blank' / 'malformed'.  Strict JSON means
    exactly one value with white space around it allowed: double-quoted strings only, no NaN
    or Infinity, nothing after the value and no object with the same key twice.
    """
    if text is None or text.strip(WHITE_SPACE) == "":
        return BLANK, BLANK
    try:
        value = (decoder or decoder_for()).decode(text)
    except (ValueError, RecursionError):
        return MALFORMED_KIND, MALFORMED
    kind = _kind(value)
    if kind != OBJECT or _shape_error(value, feed):
        return kind, BAD_SHAPE
    if feed == COLLECTIONS and not (isinstance(value.get("metadata"), dict) and "timestamp" in value["metadata"]):
        return kind, MISSING_TIMESTAMP
    return kind, None


VERDICT_TYPE = StructType([StructField("kind", StringType()), StructField("reason", StringType())])


def verdict_udf(feed: str, rules: JsonRules = STRICT):
    """Arrow-batched :func:`line_verdict` for ``feed`` under ``rules``: a column of lines to (kind, reason)."""
    if feed not in (COLLECTIONS, PREDICTIONS):
        raise ValueError(f"unknown feed {feed!r}")

    @pandas_udf(VERDICT_TYPE)
    def verdict(lines: pd.Series) -> pd.DataFrame:
        decoder = decoder_for(rules)
        pairs = [line_verdict(text, feed, decoder) for text in lines]
        return pd.DataFrame(pairs, columns=["kind", "reason"], dtype=object)

    return verdict


def is_blank_line(line: Column | str) -> Column:
    """Empty, or only spaces, tabs and line breaks."""
    c = F.col(line) if isinstance(line, str) else line
    return c.rlike(r"^\s*$")


_BEFORE_NUMBER = r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)(-?\d[\d.eE+-]*+)'


def numbers_as_strings(line: Column | str) -> Column:
    """A valid JSON text with quotes around every number, so that parsers keep how it was written (1.50, 1e-5)."""
    return F.regexp_replace(line, _BEFORE_NUMBER, r'$1"$2"')


# ---- variant helpers ------------------------------------------------------------------

def vtype(v: Column) -> Column:
    """Schema text of a variant value: 'OBJECT<..>', 'ARRAY<..>', 'STRING', 'BIGINT', 'VOID', ..."""
    return F.schema_of_variant(v)


def is_vobject(v: Column) -> Column:
    """A JSON object.  Tested by a cast: a schema of a large object costs a walk over all of it."""
    return as_object_map(v).isNotNull()


def is_varray(v: Column) -> Column:
    """A JSON array, tested by a cast as for objects."""
    return as_array(v).isNotNull()


def is_vnull(v: Column) -> Column:
    """A JSON null (an absent key is SQL NULL instead)."""
    return F.is_variant_null(v)


def is_vstring(v: Column) -> Column:
    return vtype(v) == "STRING"


def is_vnumber(v: Column) -> Column:
    t = vtype(v)
    return t.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL")


def is_vinteger(v: Column) -> Column:
    """A JSON number written without fraction or exponent."""
    t = vtype(v)
    return t.isin("BIGINT", "INT", "SMALLINT", "TINYINT") | t.rlike(r"^DECIMAL\(\d+,0\)$")


def value_kind(v: Column) -> Column:
    """Discovery kind of a variant: 'null', 'string', 'bigint', 'double', 'boolean', 'object', 'array'."""
    t = vtype(v)
    return (
        F.when(is_vnull(v), F.lit("null"))
        .when(t == "STRING", F.lit("string"))
        .when(t.isin("BIGINT", "INT", "SMALLINT", "TINYINT") | t.rlike(r"^DECIMAL\(\d+,0\)$"), F.lit("bigint"))
        .when(t.isin("DOUBLE", "FLOAT") | t.startswith("DECIMAL"), F.lit("double"))
        .when(t == "BOOLEAN", F.lit("boolean"))
        .when(t.startswith("OBJECT"), F.lit("object"))
        .when(t.startswith("ARRAY"), F.lit("array"))
    )


def as_text(v: Column) -> Column:
    """A string as its content, JSON null as NULL, anything else as its JSON text."""
    return F.when(is_vnull(v), F.lit(None).cast("string")).when(
        is_vstring(v), F.variant_get(v, "$", "string")
    ).otherwise(F.to_json(v))


def as_double(v: Column) -> Column:
    """A JSON number as DOUBLE; NULL for null and for anything that is not a number."""
    return F.when(is_vnumber(v), F.try_variant_get(v, "$", "double"))


def as_bigint(v: Column) -> Column:
    """A JSON integer as BIGINT; NULL for anything else or out of range."""
    return F.when(is_vinteger(v), F.try_variant_get(v, "$", "bigint"))


def as_object_map(v: Column) -> Column:
    """A JSON object as MAP<STRING, VARIANT>; NULL for anything else."""
    return v.try_cast("map<string,variant>")


def as_array(v: Column) -> Column:
    """A JSON array as ARRAY<VARIANT>; NULL for anything else."""
    return v.try_cast("array<variant>")
