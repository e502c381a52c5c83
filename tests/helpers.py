"""Comparing Spark results with SQL statements of the same results, run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ["purchase_lines", "csv_lines", "loaded_lines", "report_lines", "text_lines", "lineitem", "orders", "part", "documents"]


def sql_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


def norm(v, digits: int = 6):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits + 6}g}") if v else 0.0
    if isinstance(v, decimal.Decimal):
        return norm(float(v), digits)
    if isinstance(v, (dt.datetime, dt.date)):
        return str(v)[:19]
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def as_rows(rows) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in rows), key=_key)


def close(a, b, rel: float = 1e-9) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel) for x, y in zip(a, b))
    return a == b


def same_rows(got, expected, rel: float = 1e-9) -> bool:
    g, e = as_rows(got), as_rows(expected)
    return len(g) == len(e) and all(close(x, y, rel) for x, y in zip(g, e))


def assert_matches_sql(df, folder: str, sql: str, rel: float = 1e-9) -> None:
    got = df.collect()
    expected = sql_rows(folder, sql)
    g, e = as_rows(got), as_rows(expected)
    assert len(g) == len(e), f"{len(g)} rows, expected {len(e)}"
    bad = [(x, y) for x, y in zip(g, e) if not close(x, y, rel)]
    assert not bad, f"first differences: {bad[:3]}"
