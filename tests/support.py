"""Helpers for the tests: a DuckDB view of the tables and multiset row comparison."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb

TABLE_NAMES = ["street_reports", "outcome_reports", "crime_records", "feed_files"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLE_NAMES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, "" if math.isnan(v) else f"{round(v, 6):+.6f}"))
        else:
            out.append((2, repr(v)))
    return out


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def rows_of(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def mismatch(spark_rows: list[tuple], sql_rows: list[tuple], limit: int = 5) -> str | None:
    """None when the two lists hold the same rows in any order (floats compared with tolerance)."""
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_sort_key)
    b = sorted((tuple(_norm(v) for v in r) for r in sql_rows), key=_sort_key)
    if len(a) != len(b):
        sa, sb = set(map(repr, a)), set(map(repr, b))
        return f"row count {len(a)} != {len(b)}; only spark: {list(sa - sb)[:limit]}; only sql: {list(sb - sa)[:limit]}"
    bad = [(x, y) for x, y in zip(a, b) if not (len(x) == len(y) and all(_close(p, q) for p, q in zip(x, y)))]
    if bad:
        return f"{len(bad)} rows differ, e.g. {bad[:limit]}"
    return None
