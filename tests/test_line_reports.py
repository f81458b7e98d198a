"""Reports over the raw lines checked against direct Python statements of their rules."""

from __future__ import annotations

import datetime as dt
import json

from sessionlens import tables
from sessionlens.plans import by_folder
from tests import raw_oracle
from tests.compare import assert_same_rows

UTC = dt.timezone.utc


def _lines(spark, folder):
    out = []
    for feed, frame in (("collections", tables.collection_lines(spark, folder)),
                        ("predictions", tables.prediction_lines(spark, folder))):
        out += [(feed, r) for r in frame.collect()]
    return out


def _accepted(spark, folder, feed):
    return [r for f, r in _lines(spark, folder) if f == feed and raw_oracle.reason(r["line"], feed) is None]


def _rows(frame):
    return [tuple(r) for r in frame.collect()]


def test_dedupe(spark, tables_dir):
    groups = {}
    for feed, r in _lines(spark, tables_dir):
        if raw_oracle.reason(r["line"], feed) == "blank":
            continue
        key = (feed, r["line"])
        first = (r["received_at"], r["feed_file"], r["line_no"], r["line_id"])
        cur = groups.get(key)
        groups[key] = (min(cur[0], first), cur[1] + 1) if cur else (first, 1)
    expected = [(k[0], v[0][3], v[0][1], v[0][2], v[0][0], v[1]) for k, v in groups.items()]
    got = by_folder.dedupe_redelivered_lines(spark, tables_dir)
    assert_same_rows(got.columns, _rows(got), got.columns, expected)


def test_explode_and_merge_precedence(spark, tables_dir):
    expected = []
    for r in _accepted(spark, tables_dir, "collections"):
        value = raw_oracle.strict_load(r["line"])
        mobile = (value.get("behaviour") or {}).get("mobile") or {}
        cid = value["metadata"].get("collection_id")
        expected += [(r["line_id"], cid, key, len(arr)) for key, arr in mobile.items()]
    got = by_folder.explode_behaviour_types(spark, tables_dir)
    assert_same_rows(got.columns, _rows(got), ["line_id", "collection_id", "behaviour_type", "entries"], expected)

    def text(v):
        return None if v is None else v if isinstance(v, str) else json.dumps(v)

    expected = []
    for r in _accepted(spark, tables_dir, "predictions"):
        value = raw_oracle.strict_load(r["line"])
        meta, pred = value.get("metadata") or {}, value.get("prediction") or {}
        expected += [(r["line_id"], k, text(meta[k]), text(pred[k])) for k in meta if k in pred]
    got = by_folder.merge_precedence(spark, tables_dir)
    assert_same_rows(got.columns, _rows(got), ["line_id", "key_name", "metadata_value", "merged_value"], expected)


def _instant(raw):
    if isinstance(raw, int) and not isinstance(raw, bool):
        return dt.datetime.fromtimestamp(raw / 1000, UTC)
    if isinstance(raw, str):
        try:
            parsed = dt.datetime.fromisoformat(raw.replace("Z", "+00:00"))
        except ValueError:
            return None
        return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)
    return None


def test_normalize_and_late_arrivals(spark, tables_dir):
    norm = {r["line_id"]: r for r in by_folder.normalize_timestamps(spark, tables_dir).collect()}
    late = {r["line_id"]: r for r in by_folder.late_collection_arrivals(spark, tables_dir).collect()}
    accepted = _accepted(spark, tables_dir, "collections")
    assert set(norm) == {r["line_id"] for r in accepted}
    expected_late = set()
    for r in accepted:
        raw = raw_oracle.strict_load(r["line"])["metadata"]["timestamp"]
        want = _instant(raw)
        got = norm[r["line_id"]]["col_time"]
        got = got.replace(tzinfo=got.tzinfo or None) if got else None
        if want is None:
            assert got is None
        else:
            assert got is not None and abs(got.timestamp() - want.timestamp()) < 1e-3
        if isinstance(raw, int) and not isinstance(raw, bool):
            arrival_ms = int(r["received_at"].replace(tzinfo=UTC).timestamp() * 1000)
            if arrival_ms > raw + 3_600_000:
                expected_late.add(r["line_id"])
                assert late[r["line_id"]]["delay_ms"] == arrival_ms - raw
    assert set(late) == expected_late


def test_model_score_by_day(spark, tables_dir):
    groups = {}
    for r in _accepted(spark, tables_dir, "predictions"):
        value = raw_oracle.strict_load(r["line"])
        flat = {**(value.get("metadata") or {}), **(value.get("prediction") or {})}
        key = (flat.get("model_name"), r["received_at"].date())
        n, failed, total, scored = groups.get(key, (0, 0, 0.0, 0))
        score = flat.get("score")
        groups[key] = (n + 1, failed + (score is None), total + (score or 0.0), scored + (score is not None))
    expected = [(k[0], k[1], v[0], v[1], v[2] / v[3] if v[3] else None) for k, v in groups.items()]
    got = by_folder.model_score_by_day(spark, tables_dir)
    assert_same_rows(got.columns, _rows(got), got.columns, expected)


def test_discover_fields(spark, tables_dir):
    stats = {}
    for feed in ("collections", "predictions"):
        for r in _accepted(spark, tables_dir, feed):
            value = raw_oracle.strict_load(r["line"])
            if feed == "collections":
                meta = dict(value["metadata"])
                meta["col_timestamp"] = meta.pop("timestamp")
                mobile = (value.get("behaviour") or {}).get("mobile") or {}
                flats = [{**meta, "behaviour_type": k, **e} for k, arr in mobile.items() for e in arr]
            else:
                flats = [{**(value.get("metadata") or {}), **(value.get("prediction") or {})}]
            for flat in flats:
                for key, v in flat.items():
                    kinds, n = stats.get((feed, key), (set(), 0))
                    if v is None:
                        pass
                    elif isinstance(v, bool):
                        kinds.add("boolean")
                    elif isinstance(v, int) or (isinstance(v, float) and v.is_integer() and "e" not in repr(v)):
                        kinds.add("bigint" if isinstance(v, int) else "double")
                    elif isinstance(v, float):
                        kinds.add("double")
                    elif isinstance(v, str):
                        kinds.add("string")
                    else:
                        kinds.add("mixed")
                    stats[(feed, key)] = (kinds, n + 1)
    expected = []
    for (feed, key), (kinds, n) in stats.items():
        if not kinds:
            kind = "null"
        elif len(kinds) == 1:
            kind = next(iter(kinds))
        elif kinds <= {"bigint", "double"}:
            kind = "double"
        else:
            kind = "mixed"
        expected.append((feed, key, kind, n))
    got = by_folder.discover_fields(spark, tables_dir)
    assert_same_rows(got.columns, _rows(got), ["feed", "field", "value_type", "row_count"], expected)
