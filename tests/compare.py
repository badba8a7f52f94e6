"""Compare a Spark result with rows from another engine, order-free and type-tolerant."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from typing import Any

import duckdb


def duckdb_rows(sf_dir: str, sql: str, tables: list[str]) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in tables:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{sf_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v: Any) -> Any:
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float, decimal.Decimal)):
        f = float(v)
        return "nan" if math.isnan(f) else f
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _sort_key(row: tuple) -> tuple:
    return tuple((v is None, type(v).__name__ if not isinstance(v, float) else "num", v if v is not None else 0) for v in row)


def _close(a: Any, b: Any, tol: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return a == b


def diff_rows(left: list[tuple], right: list[tuple], tol: float = 1e-9) -> tuple[list[tuple], list[tuple]]:
    """Rows only in ``left`` and only in ``right``, numbers equal within a relative tolerance."""
    a = sorted((tuple(_norm(v) for v in r) for r in left), key=_sort_key)
    b = sorted((tuple(_norm(v) for v in r) for r in right), key=_sort_key)
    only_a, only_b = [], []
    for x, y in zip(a, b):
        if len(x) != len(y) or not all(_close(p, q, tol) for p, q in zip(x, y)):
            only_a.append(x)
            only_b.append(y)
    only_a.extend(a[len(b):])
    only_b.extend(b[len(a):])
    return only_a, only_b


TABLES = [
    "products",
    "sales_orders",
    "sales_order_items",
    "purchase_order_lines",
    "trips",
    "stops",
    "vehicles",
    "tracker_pings",
    "refuels",
    "expenses",
    "purchase_invoices",
    "outbound_documents",
]
