"""Row-set comparison of Spark results with reference results."""

from __future__ import annotations

import math
from datetime import datetime, timezone

import duckdb


def _norm(v):
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return ("t", v)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if hasattr(v, "item"):
        return _norm(v.item())
    return ("v", v)


def _key(row):
    return tuple((k, "" if x is None else repr(x)) for k, x in row)


def same_rows(got, expected, rel=1e-9, abs_tol=1e-6):
    """Multiset equality, doubles within tolerance. Returns (ok, message)."""
    g = sorted((tuple(_norm(x) for x in r) for r in got), key=_key)
    e = sorted((tuple(_norm(x) for x in r) for r in expected), key=_key)
    if len(g) != len(e):
        return False, f"row counts differ: {len(g)} != {len(e)}"
    for a, b in zip(g, e):
        for x, y in zip(a, b):
            if x[0] == "f" and y[0] == "f":
                if not (math.isclose(x[1], y[1], rel_tol=rel, abs_tol=abs_tol)
                        or (math.isnan(x[1]) and math.isnan(y[1]))):
                    return False, f"{a} != {b}"
            elif x[0] == "f" or y[0] == "f":
                xv, yv = x[1], y[1]
                if xv is None or yv is None or not math.isclose(float(xv), float(yv), rel_tol=rel, abs_tol=abs_tol):
                    return False, f"{a} != {b}"
            elif x != y:
                return False, f"{a} != {b}"
    return True, ""


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("feed_pages", "feed_cursors", "payins", "payouts", "merchants", "fact_history"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()
