"""Step one: judge raw lines, quarantine the bad ones and flatten the rest.

Every line gets at most one reject reason, the first that applies:

* ``blank``: nothing or only white space;
* ``malformed``: not exactly one strict JSON value;
* ``bad_shape``: the value is not an object; ``metadata``, ``behaviour``,
  ``behaviour.mobile`` or ``prediction`` is present but not an object; a value under
  ``behaviour.mobile`` is not an array or holds a non-object; an id, ``model_name`` or
  ``key_hash`` is neither string nor null; ``x``, ``y``, ``pressure``, ``score`` or
  ``confidence`` is neither number nor null;
* ``missing_timestamp`` (collections): ``metadata`` is absent or has no ``timestamp`` key.

Lines are judged by Spark expressions (``sessionlens.functions.strict_lines``).  Accepted lines are
flattened from ``from_json`` string maps, and read as Spark variants where a value's JSON type
matters (field discovery, timestamps).  A flat row merges its objects left to right with the
later key winning even when its value is null:
collections merge metadata (``timestamp`` renamed ``col_timestamp``), then
``behaviour_type`` (the key under ``behaviour.mobile``), then the entry; predictions merge
metadata, then the prediction object.  Keys beyond the known columns are discovered and
become columns too.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlens.columns import BLANK, COLLECTIONS_FEED, PREDICTIONS_FEED
from sessionlens.functions.jsonl import (
    MALFORMED_KIND,
    STRICT,
    JsonRules,
    as_array,
    as_bigint,
    as_object_map,
    as_text,
    is_blank_line,
    is_vinteger,
    is_vstring,
    numbers_as_strings,
    value_kind,
    verdict_udf,
)
from sessionlens.functions.strict_lines import with_verdicts
from sessionlens.functions.times import epoch_millis, utc_date

# Columns of the flat feeds and their types, in output order.  Keys found beyond these are
# appended after them, sorted by name.
FLAT_COLLECTION_TYPES = {
    "profile_id": "string",
    "session_id": "string",
    "collection_id": "string",
    "col_timestamp": "text",
    "behaviour_type": "string",
    "timestamp": "text",
    "x": "double",
    "y": "double",
    "key_hash": "string",
    "pressure": "double",
    "device": "string",
}
FLAT_PREDICTION_TYPES = {
    "profile_id": "string",
    "session_id": "string",
    "collection_id": "string",
    "model_name": "string",
    "score": "double",
    "confidence": "double",
    "model_version": "string",
}

LINE_KEYS = ("line_id", "feed_file", "line_no", "received_at")



def _empty_map() -> Column:
    return F.create_map().cast("map<string,variant>")


LINE_PARTITIONS = "sessionlens.linePartitions"
"""Session setting: deal raw lines out to so many tasks before they are judged.

Unset, the tasks follow the files' splits.  It helps where a feed comes in few, unsplittable files.
"""


def _spread(lines: DataFrame) -> DataFrame:
    partitions = lines.sparkSession.conf.get(LINE_PARTITIONS, None)
    return lines.repartition(int(partitions)) if partitions and not lines.isStreaming else lines


def classify_lines(lines: DataFrame, feed: str, rules: JsonRules = STRICT) -> DataFrame:
    """The lines with ``feed``, ``kind`` (JSON type, 'blank' or 'malformed'), ``reason`` (the
    first reject reason, NULL when accepted) and ``v`` (the value of accepted lines as a
    variant, computed only where a caller uses it).
    """
    if feed not in (COLLECTIONS_FEED, PREDICTIONS_FEED):
        raise ValueError(f"unknown feed {feed!r}")
    if rules == STRICT:
        judged = with_verdicts(_spread(lines), feed)
    else:
        verdict = verdict_udf(feed, rules).asNondeterministic()  # judged once, not again in every later filter
        judged = _spread(lines).withColumn("_verdict", verdict("line")).withColumns(
            {"kind": F.col("_verdict.kind"), "reason": F.col("_verdict.reason"), "_value": F.try_parse_json("line")}
        )
    return judged.select(
        F.lit(feed).alias("feed"), *lines.columns, "kind", "reason", F.when(F.col("reason").isNull(), F.col("_value")).alias("v")
    )


def classify_both(collection_lines: DataFrame, prediction_lines: DataFrame) -> DataFrame:
    """Both feeds classified, in one table with the line columns, ``kind`` and ``reason``."""
    cols = ["feed", *LINE_KEYS, "line", "kind", "reason"]
    return classify_lines(collection_lines, COLLECTIONS_FEED).select(*cols).unionByName(
        classify_lines(prediction_lines, PREDICTIONS_FEED).select(*cols)
    )


def parse_jsonl(collection_lines: DataFrame, prediction_lines: DataFrame) -> DataFrame:
    """One row per valid, non-blank line with the JSON type of its top-level value."""
    both = classify_both(collection_lines, prediction_lines)
    return both.where(~F.col("kind").isin(BLANK, MALFORMED_KIND)).select(
        "feed", "line_id", F.col("kind").alias("value_type")
    )


def ingest_rejects(collection_lines: DataFrame, prediction_lines: DataFrame) -> DataFrame:
    """Every rejected line of either feed with its file, line number and first reason."""
    both = classify_both(collection_lines, prediction_lines)
    return both.where(F.col("reason").isNotNull()).select(
        "feed", "line_id", "feed_file", "line_no", "reason"
    )


def reject_reason_counts(collection_lines: DataFrame, prediction_lines: DataFrame) -> DataFrame:
    """Rejected lines per (feed, reason); reasons that never occur give no row."""
    return (
        ingest_rejects(collection_lines, prediction_lines)
        .groupBy("feed", "reason")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def replay_quarantine(quarantine: DataFrame, rules: JsonRules) -> DataFrame:
    """Quarantined lines judged again under other ``rules``: ``old_reason``, ``new_reason`` and whether they would now be accepted.

    ``quarantine`` holds lines with their ``feed`` and ``reason``; it stays as it is, and so do the flat feeds.
    """
    lines = quarantine.withColumnsRenamed({"feed": "old_feed", "reason": "old_reason"})
    judged = [classify_lines(lines.where(F.col("old_feed") == feed), feed, rules) for feed in (COLLECTIONS_FEED, PREDICTIONS_FEED)]
    columns = ["feed", "line_id", "feed_file", "line_no", "old_reason", F.col("reason").alias("new_reason"), F.col("reason").isNull().alias("accepted")]
    return judged[0].select(*columns).unionByName(judged[1].select(*columns))


def file_ingest_summary(collection_lines: DataFrame, prediction_lines: DataFrame) -> DataFrame:
    """Per (feed, feed_file): lines, accepted and rejected lines, first and last arrival."""
    both = classify_both(collection_lines, prediction_lines)
    return both.groupBy("feed", "feed_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("reason").isNull()).alias("accepted"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    ).select("feed", "feed_file", "lines", "accepted", "rejected", "first_received", "last_received")


# ---- merged flat rows -------------------------------------------------------------------

def _without_keys(m: Column, other: Column, *also: str) -> Column:
    """``m`` without the keys of ``other`` and without the names in ``also``."""
    def keep(k, _v):
        cond = ~F.map_contains_key(other, k)
        for name in also:
            cond = cond & (k != F.lit(name))
        return cond

    return F.map_filter(m, keep)


# from_json schemas of accepted lines with every value kept as text: a string as its content,
# a number as written, an object or array as its JSON text, null as NULL.
COLLECTION_TEXT_SCHEMA = "metadata map<string,string>, behaviour struct<mobile: map<string, array<map<string,string>>>>"
PREDICTION_TEXT_SCHEMA = "metadata map<string,string>, prediction map<string,string>"


def _merge_collection_fields(meta: Column, btype: Column, entry: Column) -> Column:
    """metadata (timestamp renamed col_timestamp), then behaviour_type, then the entry;
    a later key wins even when its value is null."""
    renamed = F.transform_keys(
        F.map_filter(meta, lambda k, _v: k != F.lit("col_timestamp")),
        lambda k, _v: F.when(k == F.lit("timestamp"), F.lit("col_timestamp")).otherwise(k),
    )
    typed_btype = F.map_filter(
        F.create_map(F.lit("behaviour_type"), btype), lambda k, _v: ~F.map_contains_key(entry, k)
    )
    return F.map_concat(_without_keys(renamed, entry, "behaviour_type"), typed_btype, entry)


def with_values(judged: DataFrame) -> DataFrame:
    """Judged lines with ``v`` (see :func:`classify_lines`), for tables of them that were stored without it."""
    return judged.withColumn("v", F.when(F.col("reason").isNull(), F.try_parse_json(F.col("line"))))


def collection_rows(classified: DataFrame) -> DataFrame:
    """Accepted collection lines as one row per entry with the merged ``fields`` and ``texts`` maps.

    ``fields`` is MAP<STRING, VARIANT>, so each value keeps its JSON type, and ``texts`` has the same keys with every value as it was
    written; line columns stay alongside so callers can trace rows to their line.
    """
    accepted = classified.where(F.col("reason").isNull())
    meta = as_object_map(F.variant_get(F.col("v"), "$.metadata", "variant"))
    mobile = as_object_map(F.variant_get(F.col("v"), "$.behaviour.mobile", "variant"))
    docs = accepted.select(*LINE_KEYS, meta.alias("meta"), mobile.alias("mobile"), F.from_json("line", COLLECTION_TEXT_SCHEMA).alias("doc"))
    per_type = docs.select(
        *LINE_KEYS, "meta", F.col("doc.metadata").alias("meta_text"), F.col("doc.behaviour.mobile").alias("mobile_text"), F.explode("mobile").alias("btype", "entries")
    )
    both = F.arrays_zip(as_array(F.col("entries")).alias("value"), F.col("mobile_text")[F.col("btype")].alias("text"))
    per_entry = per_type.select(*LINE_KEYS, "meta", "meta_text", "btype", F.explode(both).alias("entry"))
    entry = F.coalesce(as_object_map(F.col("entry")["value"]), _empty_map())
    entry_text = F.coalesce(F.col("entry")["text"], F.create_map().cast("map<string,string>"))
    return per_entry.select(
        *LINE_KEYS,
        _merge_collection_fields(F.col("meta"), F.col("btype").cast("variant"), entry).alias("fields"),
        _merge_collection_fields(F.col("meta_text"), F.col("btype"), entry_text).alias("texts"),
    )


def collection_text_rows(classified: DataFrame) -> DataFrame:
    """As :func:`collection_rows` with ``fields`` as MAP<STRING, STRING> of value texts.

    Parsed straight from the line text with a fixed schema, which is several times cheaper
    than building variants; used where a value's text is all that matters.
    """
    accepted = classified.where(F.col("reason").isNull())
    # Parse once into a column.  explode_outer plus an explicit filter keeps the optimizer from
    # inferring a non-empty filter that would parse every line a second time.
    docs = accepted.select(*LINE_KEYS, F.from_json(F.col("line"), COLLECTION_TEXT_SCHEMA).alias("doc"))
    per_type = docs.select(
        *LINE_KEYS,
        F.col("doc.metadata").alias("meta"),
        F.explode_outer("doc.behaviour.mobile").alias("btype", "entries"),
    ).where(F.col("btype").isNotNull())
    per_entry = per_type.select(
        *LINE_KEYS, "meta", "btype", F.explode_outer("entries").alias("entry")
    ).where(F.col("entry").isNotNull())
    entry = F.coalesce(F.col("entry"), F.create_map().cast("map<string,string>"))
    fields = _merge_collection_fields(F.col("meta"), F.col("btype"), entry)
    return per_entry.select(*LINE_KEYS, fields.alias("fields"))


def prediction_rows(classified: DataFrame) -> DataFrame:
    """Accepted prediction lines as one row each with the merged ``fields`` and ``texts`` maps (see :func:`collection_rows`)."""
    accepted = classified.where(F.col("reason").isNull())
    meta = F.coalesce(as_object_map(F.variant_get(F.col("v"), "$.metadata", "variant")), _empty_map())
    pred = F.coalesce(as_object_map(F.variant_get(F.col("v"), "$.prediction", "variant")), _empty_map())
    merged = accepted.select(*LINE_KEYS, "line", F.map_concat(_without_keys(meta, pred), pred).alias("fields"))
    doc, empty = F.from_json("line", PREDICTION_TEXT_SCHEMA), F.create_map().cast("map<string,string>")
    parsed = merged.select(*LINE_KEYS, "fields", F.coalesce(doc["metadata"], empty).alias("meta"), F.coalesce(doc["prediction"], empty).alias("pred"))
    return parsed.select(*LINE_KEYS, "fields", F.map_concat(_without_keys(F.col("meta"), F.col("pred")), F.col("pred")).alias("texts"))


def prediction_text_rows(classified: DataFrame) -> DataFrame:
    """As :func:`prediction_rows` with ``fields`` as MAP<STRING, STRING> of value texts."""
    accepted = classified.where(F.col("reason").isNull())
    docs = accepted.select(*LINE_KEYS, F.from_json(F.col("line"), PREDICTION_TEXT_SCHEMA).alias("doc"))
    empty = F.create_map().cast("map<string,string>")
    meta = F.coalesce(F.col("doc.metadata"), empty)
    pred = F.coalesce(F.col("doc.prediction"), empty)
    return docs.select(*LINE_KEYS, F.map_concat(_without_keys(meta, pred), pred).alias("fields"))


def _typed_text(value: Column, kind: str) -> Column:
    """A value text as a column of ``kind``; the ingest checks already fixed number fields."""
    if kind in ("string", "text"):
        return value
    if kind in ("double", "bigint", "boolean"):
        return value.try_cast(kind)
    raise ValueError(f"unknown field type {kind!r}")


_SPARK_TYPE = {"string": "string", "text": "string", "double": "double", "bigint": "bigint", "boolean": "boolean"}


def written_whole(text: Column) -> Column:
    """Whether a number was written without fraction or exponent; variants take 1.0 for 1."""
    return text.rlike(r"^-?\d+$")


def _field_discovery(rows: DataFrame, feed: str, names: list[str] | None = None) -> DataFrame:
    """One row per field of ``rows``, or per field in ``names``; ``fits`` says whether all its whole numbers fit a bigint."""
    keys = F.map_keys("fields")
    kept = keys if names is None else F.filter(keys, lambda k: k.isin(names))
    values = rows.select("fields", "texts", F.explode(kept).alias("field")).select(
        "field", value_kind(F.col("fields")[F.col("field")]).alias("kind"), F.col("texts")[F.col("field")].alias("text")
    )
    kind = F.when((F.col("kind") == "bigint") & ~written_whole(F.col("text")), "double").otherwise(F.col("kind"))
    fits = (F.col("kind") != "bigint") | F.col("text").try_cast("bigint").isNotNull()
    per_kind = values.select("field", kind.alias("kind"), fits.alias("fits")).groupBy("field", "kind").agg(F.count(F.lit(1)).alias("n"), F.min("fits").alias("fits"))
    non_null = F.array_distinct(F.collect_list(F.when(F.col("kind") != "null", F.col("kind"))))
    summary = per_kind.groupBy("field").agg(
        F.sum("n").cast("bigint").alias("row_count"), non_null.alias("kinds"), F.min("fits").alias("fits")
    )
    numeric_only = F.forall("kinds", lambda k: k.isin("bigint", "double"))
    value_type = (
        F.when(F.size("kinds") == 0, F.lit("null"))
        .when(F.size("kinds") == 1, F.col("kinds")[0])
        .when(numeric_only, F.lit("double"))
        .otherwise(F.lit("mixed"))
    )
    return summary.select(F.lit(feed).alias("feed"), "field", value_type.alias("value_type"), "row_count", "fits")


def discover_fields(collection_lines: DataFrame, prediction_lines: DataFrame) -> DataFrame:
    """Per (feed, field name) of the flat rows: the value type and the rows carrying the key.

    value_type is 'string', 'bigint' (integers only), 'double' (numbers, some with a fraction
    or exponent), 'boolean', 'null' (only nulls) or 'mixed'.  Per-kind counts are aggregated
    map-side first, so the shuffle carries one row per field and kind per partition.
    """
    cols = collection_rows(classify_lines(collection_lines, COLLECTIONS_FEED))
    preds = prediction_rows(classify_lines(prediction_lines, PREDICTIONS_FEED))
    return _field_discovery(cols, COLLECTIONS_FEED).unionByName(_field_discovery(preds, PREDICTIONS_FEED)).drop("fits")


def extra_field_types(classified: DataFrame, feed: str, known: Mapping[str, str]) -> dict[str, str]:
    """Types of the keys found in the flat rows beyond ``known``.

    Key names come from the cheap text parse; only when unknown keys exist are values parsed
    with their JSON types to type them.  Both results are small (one row per field name).
    """
    text_rows = collection_text_rows(classified) if feed == COLLECTIONS_FEED else prediction_text_rows(classified)
    names = [
        r["field"]
        for r in text_rows.select(F.explode(F.map_keys("fields")).alias("field"))
        .where(~F.col("field").isin(list(known)))
        .distinct()
        .collect()
    ]
    if not names:
        return {}
    rows = collection_rows(classified) if feed == COLLECTIONS_FEED else prediction_rows(classified)
    types = {}
    for r in _field_discovery(rows, feed, names).orderBy("field").collect():
        kind = r["value_type"] if r["value_type"] in ("double", "bigint", "boolean") else "string"
        types[r["field"]] = "string" if kind == "bigint" and not r["fits"] else kind  # long integers keep their digits as text
    return types


def _flat(rows: DataFrame, known: Mapping[str, str], extra: Mapping[str, str], keep: tuple[str, ...]) -> DataFrame:
    """Rows as columns.  A key that differs from an earlier column only in case gets ``_2``, ``_3``, ... added."""
    columns = {**known, **{k: v for k, v in extra.items() if k not in known}}
    taken, exprs = set(), []
    for name, kind in columns.items():
        column, n = name, 1
        while column.lower() in taken:
            n += 1
            column = f"{name}_{n}"
        taken.add(column.lower())
        exprs.append(_typed_text(F.col("fields")[name], kind).cast(_SPARK_TYPE[kind]).alias(column))
    return rows.select(*keep, *exprs)


def flatten_collections(
    collection_lines: DataFrame,
    *,
    extra_fields: Mapping[str, str] | None = None,
    keep_line_columns: bool = False,
    classified: DataFrame | None = None,
) -> DataFrame:
    """One row per entry of each accepted collection line.

    ``col_timestamp`` and ``timestamp`` are text: an integer as its digits, a string as its
    content, any other value as its JSON text.  Keys beyond the known columns become extra
    columns; pass ``extra_fields`` (name to 'string', 'double', 'bigint' or 'boolean') to fix
    them, as a stream must, or leave it None to discover them with one small aggregate.
    """
    if classified is None:
        classified = classify_lines(collection_lines, COLLECTIONS_FEED)
    if extra_fields is None:
        extra_fields = extra_field_types(classified, COLLECTIONS_FEED, FLAT_COLLECTION_TYPES)
    keep = LINE_KEYS if keep_line_columns else ()
    return _flat(collection_text_rows(classified), FLAT_COLLECTION_TYPES, extra_fields, keep)


def flatten_predictions(
    prediction_lines: DataFrame,
    *,
    extra_fields: Mapping[str, str] | None = None,
    keep_line_columns: bool = False,
    classified: DataFrame | None = None,
) -> DataFrame:
    """One row per accepted prediction line: metadata merged with the prediction object.

    ``score`` and ``confidence`` are doubles; integers become 0.0 or 1.0.  Extra keys are
    handled as in :func:`flatten_collections`.
    """
    if classified is None:
        classified = classify_lines(prediction_lines, PREDICTIONS_FEED)
    if extra_fields is None:
        extra_fields = extra_field_types(classified, PREDICTIONS_FEED, FLAT_PREDICTION_TYPES)
    keep = LINE_KEYS if keep_line_columns else ()
    return _flat(prediction_text_rows(classified), FLAT_PREDICTION_TYPES, extra_fields, keep)


def explode_behaviour_types(collection_lines: DataFrame) -> DataFrame:
    """One row per (accepted line, key of behaviour.mobile) with that key's entry count."""
    accepted = classify_lines(collection_lines, COLLECTIONS_FEED).where(F.col("reason").isNull())
    mobile = as_object_map(F.variant_get(F.col("v"), "$.behaviour.mobile", "variant"))
    cid = as_text(F.variant_get(F.col("v"), "$.metadata.collection_id", "variant"))
    return accepted.select("line_id", cid.alias("collection_id"), F.explode(mobile).alias("behaviour_type", "arr")).select(
        "line_id", "collection_id", "behaviour_type", F.size(as_array(F.col("arr"))).cast("int").alias("entries")
    )


def merge_precedence(prediction_lines: DataFrame) -> DataFrame:
    """Keys present both in metadata and prediction, with both values as text: a string's content, a number as written.

    ``merged_value`` is the prediction's value, which the flat row keeps even when null.
    """
    accepted = classify_lines(prediction_lines, PREDICTIONS_FEED).where(F.col("reason").isNull())
    docs = accepted.select("line_id", F.from_json(numbers_as_strings("line"), PREDICTION_TEXT_SCHEMA).alias("doc"))
    shared = docs.select("line_id", "doc", F.explode(F.array_intersect(F.map_keys("doc.metadata"), F.map_keys("doc.prediction"))).alias("key_name"))
    values = [F.col(f"doc.{side}")[F.col("key_name")].alias(name) for side, name in (("metadata", "metadata_value"), ("prediction", "merged_value"))]
    return shared.select("line_id", "key_name", *values)


MAX_MILLIS = 253_402_300_799_999
"""The last millisecond of the year 9999; numbers beyond it (either side of 1970) are no times."""


def _whole_millis(raw: Column, line: str | None = None) -> Column:
    """A JSON integer within the range of times, else NULL.

    Variants drop the fraction of numbers like 1.0; given the column of the ``line``, its text settles it.
    """
    millis = as_bigint(raw)
    whole = is_vinteger(raw) & millis.between(-MAX_MILLIS, MAX_MILLIS)
    if line:
        whole = whole & F.get_json_object(line, "$.metadata.timestamp").rlike(r"^-?\d+$")
    return F.when(whole, millis)


def parse_instant(raw: Column, line: str | None = None) -> Column:
    """Instant of a metadata timestamp: a JSON integer is epoch ms (UTC); ISO-8601 text with
    a zone or Z is that instant, without a zone (a date alone too) it is read as UTC; anything
    else is NULL."""
    text = F.variant_get(raw, "$", "string")
    date_only = text.rlike(r"^\d{4}-\d{2}-\d{2}$")
    timed = text.rlike(r"^\d{4}-\d{2}-\d{2}[T ]\d")
    has_zone = text.rlike(r"[T ]\d.*(Z|z|[+-]\d{2}(:?\d{2})?)$")
    zoned = F.when(date_only, F.concat(text, F.lit("T00:00:00Z"))).when(has_zone, text).when(timed, F.concat(text, F.lit("Z")))
    return F.when(is_vstring(raw), zoned.try_cast("timestamp")).otherwise(F.timestamp_millis(_whole_millis(raw, line)))


def normalize_timestamps(collection_lines: DataFrame) -> DataFrame:
    """Per accepted collection line: metadata's collection_id, timestamp as text and as instant."""
    accepted = classify_lines(collection_lines, COLLECTIONS_FEED).where(F.col("reason").isNull())
    raw = F.variant_get(F.col("v"), "$.metadata.timestamp", "variant")
    return accepted.select(
        "line_id",
        as_text(F.variant_get(F.col("v"), "$.metadata.collection_id", "variant")).alias("collection_id"),
        as_text(raw).alias("raw_value"),
        parse_instant(raw, "line").alias("col_time"),
    )


def late_collection_arrivals(collection_lines: DataFrame, delay_ms: int) -> DataFrame:
    """Accepted lines whose integer metadata timestamp T (epoch ms) precedes arrival by more
    than ``delay_ms``; ``delay_ms`` in the output is the measured delay."""
    accepted = classify_lines(collection_lines, COLLECTIONS_FEED).where(F.col("reason").isNull())
    raw = F.variant_get(F.col("v"), "$.metadata.timestamp", "variant")
    t = _whole_millis(raw, "line")
    delay = epoch_millis(accepted, "received_at") - t
    return (
        accepted.where(t.isNotNull())
        .select(
            "line_id",
            as_text(F.variant_get(F.col("v"), "$.metadata.collection_id", "variant")).alias("collection_id"),
            F.timestamp_millis(t).alias("col_time"),
            "received_at",
            delay.alias("delay_ms"),
        )
        .where(F.col("delay_ms") > F.lit(delay_ms))
    )


def dedupe_redelivered_lines(collection_lines: DataFrame, prediction_lines: DataFrame) -> DataFrame:
    """One row per (feed, exact line text) describing its first delivery, with the copy count.

    First means smallest received_at, then feed_file, then line_no.  Blank lines are left
    out.  The minimum is a mergeable aggregate, so each map task sends one candidate per text.
    """
    tagged = collection_lines.select(F.lit(COLLECTIONS_FEED).alias("feed"), *LINE_KEYS, "line").unionByName(
        prediction_lines.select(F.lit(PREDICTIONS_FEED).alias("feed"), *LINE_KEYS, "line")
    )
    first = F.min(F.struct("received_at", "feed_file", "line_no", "line_id"))
    return (
        tagged.where(~is_blank_line("line"))
        .groupBy("feed", "line")
        .agg(first.alias("first"), F.count(F.lit(1)).alias("copies"))
        .select(
            "feed",
            F.col("first.line_id").alias("line_id"),
            F.col("first.feed_file").alias("feed_file"),
            F.col("first.line_no").alias("line_no"),
            F.col("first.received_at").alias("received_at"),
            "copies",
        )
    )


def model_score_by_day(prediction_lines: DataFrame) -> DataFrame:
    """Per (model_name, UTC arrival day) of the flattened predictions: volume, failures, mean."""
    flat = flatten_predictions(prediction_lines, extra_fields={}, keep_line_columns=True)
    return (
        flat.withColumn("arrival_day", utc_date(flat, "received_at"))
        .groupBy("model_name", "arrival_day")
        .agg(
            F.count(F.lit(1)).alias("predictions"),
            F.count_if(F.col("score").isNull()).alias("failed"),
            F.avg("score").alias("mean_score"),
        )
    )
