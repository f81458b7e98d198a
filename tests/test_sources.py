"""Reading raw feeds from folders of JSON Lines files, and the command line."""

from __future__ import annotations

import re

from sessionlens.__main__ import main
from sessionlens.sources.raw import read_jsonl_folder


def test_jsonl_folder_keeps_lines_and_numbers(spark, tmp_path):
    folder = tmp_path / "collections" / "2024-03-01" / "10"
    folder.mkdir(parents=True)
    # Made-up lines: a blank one, one with non-ASCII text and one without a final line break.
    (folder / "batch-a.jsonl").write_text('{"a":1}\n\n  {"b":"é"}  \n{"c":3}', encoding="utf-8")
    (folder / "batch-b.jsonl").write_text('{"d":4}\n', encoding="utf-8")
    (folder / "empty.jsonl").write_text("", encoding="utf-8")
    rows = read_jsonl_folder(spark, str(tmp_path / "collections")).collect()
    got = sorted((r["feed_file"].rsplit("/", 1)[1], r["line_no"], r["line"]) for r in rows)
    assert got == [
        ("batch-a.jsonl", 1, '{"a":1}'),
        ("batch-a.jsonl", 2, ""),
        ("batch-a.jsonl", 3, '  {"b":"é"}  '),
        ("batch-a.jsonl", 4, '{"c":3}'),
        ("batch-b.jsonl", 1, '{"d":4}'),
    ]
    assert len({r["line_id"] for r in rows}) == len(rows)


def test_line_numbers_do_not_depend_on_the_splits(spark, tmp_path):
    # Made-up text with every kind of line end, blank lines, and characters of several bytes.
    ends = ["\n", "\r\n", "\r", "\n", "\r\n"]
    texts = ["", "é", " a\tb ", "日本語", "xyz", "\x0b\u2028"]
    lines = [texts[i * 7 % 6] for i in range(14)]
    body = "".join(line + ends[i * 3 % 5] for i, line in enumerate(lines)) + "last"
    expected = [*enumerate(re.split("\r\n|\r|\n", body), 1)]
    (tmp_path / "feed.jsonl").write_bytes(body.encode())
    names = "spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"
    before = [spark.conf.get(n) for n in names]
    try:
        for size in (3, 8):
            for name in names:
                spark.conf.set(name, f"{size}b")
            found = read_jsonl_folder(spark, str(tmp_path / "feed.jsonl"))
            assert sorted((r.line_no, r.line) for r in found.collect()) == expected
    finally:
        for name, value in zip(names, before, strict=True):
            spark.conf.set(name, value)


def test_command_line_flattens_a_folder(spark, tmp_path):
    folder = tmp_path / "in"
    folder.mkdir()
    # Made-up collection lines: one good, one malformed.
    (folder / "batch.jsonl").write_text(
        '{"metadata":{"profile_id":"p","session_id":"s","collection_id":"c","timestamp":1},'
        '"behaviour":{"mobile":{"swipe":[{"x":1,"y":2},{"x":3,"y":4}]}}}\n{"broken":\n',
        encoding="utf-8",
    )
    out = tmp_path / "out"
    main(["flatten-collections", "--lines", str(folder), "--output", str(out)])
    flat = spark.read.json(str(out / "flat" / "collections"))
    assert flat.count() == 2
    assert spark.read.parquet(str(out / "quarantine" / "collections")).collect()[0]["reason"] == "malformed"
