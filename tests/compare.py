"""Comparing a Spark result with an expected table, as multisets of rows."""

from __future__ import annotations

import math

import duckdb


def duckdb_rows(folder: str, sql: str, names: list[str]) -> tuple[list[str], list[tuple]]:
    """Column names and rows of ``sql`` in DuckDB, each table of ``folder`` under its name."""
    con = duckdb.connect()
    for name in names:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _key(value):
    if value is None:
        return (0, "")
    if isinstance(value, float):
        if math.isnan(value):
            return (1, "nan")
        return (2, float(f"{value:.6e}"))
    if isinstance(value, bool):
        return (3, str(value))
    if isinstance(value, int):
        return (2, value)
    return (4, str(value))


def _same(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)
    return a == b


def assert_same_rows(columns: list[str], actual: list[tuple], exp_columns: list[str], expected: list[tuple],
                     rel: float = 1e-9) -> None:
    """Same column names and the same multiset of rows, doubles equal within ``rel``."""
    assert list(columns) == list(exp_columns), (columns, exp_columns)
    a = sorted((tuple(r) for r in actual), key=lambda r: tuple(_key(v) for v in r))
    e = sorted((tuple(r) for r in expected), key=lambda r: tuple(_key(v) for v in r))
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for ra, re_ in zip(a, e):
        assert all(_same(x, y, rel) for x, y in zip(ra, re_)), f"{ra} != {re_}"


def assert_frame_matches_sql(frame, folder: str, sql: str, names: list[str], rel: float = 1e-9) -> None:
    """A Spark DataFrame holds the same rows as ``sql`` over the tables of ``folder``."""
    exp_cols, expected = duckdb_rows(folder, sql, names)
    assert_same_rows(frame.columns, [tuple(r) for r in frame.collect()], exp_cols, expected, rel)
