"""Helpers that compare a Spark result with a DuckDB reference query as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("store_events", "export_lines", "daily_flags", "arm_counts", "device_rules", "experiments", "assignments")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", float(f"{v:.9g}"))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None))
    return ("v", v)


def _key(row):
    return tuple((0,) if x is None or x == ("v", None) else (1, repr(x)) for x in row)


def normalized(rows) -> list:
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=_key)


def close(a, b) -> bool:
    if a == b:
        return True
    if isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b):
        if a and a[0] == "f" and b[0] == "f":
            x, y = a[1], b[1]
            return abs(x - y) <= 1e-9 * max(1.0, abs(x), abs(y))
        return all(close(x, y) for x, y in zip(a, b))
    return False


def mismatch(spark_rows, duck_rows) -> str | None:
    """None when equal as multisets (floats to ~9 digits), else a short description."""
    a, b = normalized(spark_rows), normalized(duck_rows)
    if len(a) != len(b):
        return f"row counts differ: spark {len(a)} vs reference {len(b)}"
    for x, y in zip(a, b):
        if not close(x, y):
            return f"first difference: spark {x} vs reference {y}"
    return None
