"""The kind and first reject reason of raw lines, as Spark expressions.

A line is one strict JSON value exactly when it can stand as the first element of an array: put before a mark
between brackets, it must leave an array of two.  Text after the value, a second value or an early bracket breaks
that, and Spark's variant parser itself refuses bare ``NaN``, single quotes and repeated keys.  The mark is a hash
of the line, so no line can hold its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlens.functions.jsonl import (
    ARRAY,
    BAD_SHAPE,
    BLANK,
    BOOLEAN,
    COLLECTIONS,
    MALFORMED,
    MALFORMED_KIND,
    MISSING_TIMESTAMP,
    NULL,
    NUMBER,
    NUMBER_FIELDS,
    OBJECT,
    PREDICTIONS,
    STRING,
    STRING_FIELDS,
    WHITE_SPACE,
    vtype,
)

_KIND_BY_FIRST_CHARACTER = {"{": OBJECT, "[": ARRAY, '"': STRING, "t": BOOLEAN, "f": BOOLEAN, "n": NULL}


def parsed_with_mark(line: Column) -> Column:
    """The line's value and its mark as a variant array; NULL if that isn't valid JSON."""
    return F.try_parse_json(F.concat(F.lit("["), line, F.lit(","), F.xxhash64(line).cast("string"), F.lit("]")))


def only_value(line: Column, parsed: Column) -> Column:
    """The value of a line from its :func:`parsed_with_mark`; NULL unless the line is exactly one value."""
    whole = (F.try_variant_get(parsed, "$[1]", "bigint") == F.xxhash64(line)) & F.try_variant_get(parsed, "$[2]", "variant").isNull()
    return F.when(whole, F.variant_get(parsed, "$[0]", "variant"))


_FIELDS = ", ".join(f"{name}: variant" for name in (*STRING_FIELDS, *NUMBER_FIELDS))
_SHAPES = {
    COLLECTIONS: f"struct<metadata: struct<{_FIELDS}, timestamp: variant>, behaviour: struct<mobile: map<string, array<struct<{_FIELDS}>>>>>",
    PREDICTIONS: f"struct<metadata: struct<{_FIELDS}>, prediction: struct<{_FIELDS}>>",
}


def _good_fields(fields: Column) -> Column:
    """Whether ids and names are strings and measures are numbers, or null, where an object has them."""

    def all_are(names: tuple[str, ...], *types: str) -> Column:
        present = F.array_compact(F.array(*(fields[name] for name in names)))
        return F.forall(present, lambda value: F.substring(vtype(value), 1, 4).isin(*(kind[:4] for kind in types)))

    return fields.isNull() | (all_are(STRING_FIELDS, "VOID", "STRING") & all_are(NUMBER_FIELDS, "VOID", "BIGINT", "DOUBLE", "DECIMAL"))


def _good_entries(entries: Column) -> Column:
    """Whether a value was an array of objects with good fields; what isn't one is NULL."""
    return entries.isNotNull() & F.forall(entries, lambda entry: entry.isNotNull() & _good_fields(entry))


def _good_part(value: Column, path: str, part: Column, good: Column) -> Column:
    """``good`` where a line has an object at ``path``, true where it has nothing there; ``part`` is NULL for both nothing and other values."""
    return F.when(part.isNull(), F.variant_get(value, path, "variant").isNull()).otherwise(good)


def kind_of(line: Column, value: Column) -> Column:
    """'blank', 'malformed' or the JSON type of the line's only ``value``."""
    rest = F.ltrim(line, F.lit(WHITE_SPACE))
    kind = F.when(line.isNull() | (rest == ""), BLANK).when(value.isNull(), MALFORMED_KIND)
    for character, name in _KIND_BY_FIRST_CHARACTER.items():
        kind = kind.when(rest.startswith(character), name)
    return kind.otherwise(NUMBER)


def shape_of(value: Column, feed: str) -> Column:
    """The parts of a line of ``feed`` that have rules, as a struct; parts of another shape are NULL."""
    return value.try_cast(_SHAPES[feed])


def reason_of(kind: Column, value: Column, shape: Column, feed: str) -> Column:
    """The first reason to reject a line of ``feed``, NULL if there is none."""
    metadata = shape["metadata"]
    good = _good_part(value, "$.metadata", metadata, _good_fields(metadata))
    if feed == COLLECTIONS:
        mobile = shape["behaviour"]["mobile"]
        good_mobile = _good_part(value, "$.behaviour.mobile", mobile, F.forall(F.map_values(mobile), _good_entries))
        good = good & _good_part(value, "$.behaviour", shape["behaviour"], good_mobile)
    else:
        good = good & _good_part(value, "$.prediction", shape["prediction"], _good_fields(shape["prediction"]))
    reason = F.when(kind == BLANK, BLANK).when(kind == MALFORMED_KIND, MALFORMED).when((kind != OBJECT) | ~good, BAD_SHAPE)
    if feed == COLLECTIONS:
        reason = reason.when(metadata["timestamp"].isNull(), MISSING_TIMESTAMP)
    return reason


def _once(column: Column) -> Column:
    """``column``, computed once for each row: beside a random number, it is never copied into later filters and columns.

    The optimizer would drop a plain comparison of the number as always true.
    """
    return F.when(F.abs(F.rand()) >= 0, column)


def with_verdicts(lines: DataFrame, feed: str) -> DataFrame:
    """``lines`` with their ``kind``, ``reason`` and ``_value`` (a variant; NULL for blank and malformed lines)."""
    line, value, kind, shape = (F.col(name) for name in ("line", "_value", "kind", "_shape"))
    parsed = lines.withColumn("_parsed", _once(parsed_with_mark(line))).withColumn("_value", _once(only_value(line, F.col("_parsed"))))
    shaped = parsed.withColumns({"kind": _once(kind_of(line, value)), "_shape": _once(shape_of(value, feed))})
    return shaped.withColumn("reason", _once(reason_of(kind, value, shape, feed))).drop("_parsed", "_shape")
