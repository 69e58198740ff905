"""Compare a Spark result with a DuckDB query over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
import re

import duckdb


def duck(sf_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    names = set(re.findall(r"[a-z_]+", sql))
    for f in os.listdir(sf_dir):
        name = f.removesuffix(".parquet")
        if f.endswith(".parquet") and name in names:
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(sf_dir, f)}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "as_tuple"):
        return float(v)
    return v


def norm_rows(rows):
    return [tuple(_norm(x) for x in r) for r in rows]


def assert_same(spark_rows, duck_rows, ordered: bool = False):
    a = norm_rows(spark_rows)
    b = norm_rows(duck_rows)
    if not ordered:
        key = lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r)
        a = sorted(a, key=key)
        b = sorted(b, key=key)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    for i, (x, y) in enumerate(zip(a, b)):
        assert x == y, f"row {i} differs: spark {x} vs sql {y}"
