"""Comparing a Spark result with rows from DuckDB, as bags with float tolerance."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
from collections import Counter

import duckdb

RAW_TABLES = ("partners", "products", "users", "order_batches", "request_batches")


def duckdb_rows(raw_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{raw_dir}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits) + 0.0
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return _norm(v.asDict(), digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, str) and v.startswith("{") and v.endswith("}"):
        try:
            return _norm(json.loads(v), digits)
        except ValueError:
            return v
    return v


def as_bag(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def _close(x, y, rel: float = 1e-9, abs_tol: float = 1e-6) -> bool:
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(p, q, rel, abs_tol) for p, q in zip(x, y))
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol)
    return x == y


def bag_difference(spark_rows, duck_rows, digits: int = 6) -> tuple[list, list]:
    """Rows only in the Spark result and rows only in the DuckDB result.

    Rows are first matched exactly after rounding; leftovers are then paired
    when every value agrees within a small tolerance.
    """
    a, b = as_bag(spark_rows, digits), as_bag(duck_rows, digits)
    left, right = list((a - b).elements()), list((b - a).elements())
    unmatched = []
    for row in left:
        for i, other in enumerate(right):
            if _close(row, other):
                del right[i]
                break
        else:
            unmatched.append(row)
    return unmatched, right
