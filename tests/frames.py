"""Order-insensitive comparison of query results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("retail_txn", "bronze_txn", "silver_txn", "gold_retail", "gold_orders",
          "gold_customers", "gold_products")


def duckdb_views(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def _key(row):
    return tuple((v is None, "" if v is None else (round(v, 6) if isinstance(v, float) else v))
                 for v in row)


def _close(a, b, rel=1e-9, abs_=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def spark_rows(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def duck_rows(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def compare(got, want, columns=None) -> list[str]:
    """Problems found comparing two row lists as multisets (empty when equal)."""
    if len(got) != len(want):
        return [f"row count {len(got)} != {len(want)}"]
    problems = []
    for g, w in zip(sorted(got, key=_key), sorted(want, key=_key)):
        if len(g) != len(w):
            return [f"width {len(g)} != {len(w)}"]
        for i, (a, b) in enumerate(zip(g, w)):
            if not _close(a, b):
                name = columns[i] if columns else i
                problems.append(f"{name}: {a!r} != {b!r} in {g[:3]}")
                break
        if len(problems) > 5:
            break
    return problems
