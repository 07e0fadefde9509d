"""Comparison helpers for the tests."""

from __future__ import annotations

import math
from datetime import date, datetime
from decimal import Decimal

import duckdb

TABLES = (
    "income_lines", "expense_lines", "financing_lines", "credit_lines",
    "budget_codes", "code_ranges", "column_dictionary",
)


def duckdb_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) if not isinstance(x, (int, float)) or isinstance(x, bool)
                 else (False, f"{x:.6e}") for x in row)


def same_value(a, b, rel=1e-9, abs_tol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same_value(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, date) and isinstance(b, date):
        return a == b
    return a == b


def assert_same_rows(spark_rows, spark_cols, ref_rows, ref_cols, key_cols=None):
    assert list(spark_cols) == list(ref_cols), (spark_cols, ref_cols)
    left = [tuple(_norm(x) for x in r) for r in spark_rows]
    right = [tuple(_norm(x) for x in r) for r in ref_rows]
    assert len(left) == len(right), (len(left), len(right))
    if key_cols:
        idx = [list(spark_cols).index(c) for c in key_cols]
        left.sort(key=lambda r: tuple(str(r[i]) for i in idx))
        right.sort(key=lambda r: tuple(str(r[i]) for i in idx))
    else:
        left.sort(key=lambda r: tuple(str(x) for x in r))
        right.sort(key=lambda r: tuple(str(x) for x in r))
    for a, b in zip(left, right):
        assert all(same_value(x, y) for x, y in zip(a, b)), (a, b)
