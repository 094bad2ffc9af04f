"""Comparing Spark results with independent DuckDB statements."""

import math
import os

import duckdb

TABLES = ["taxi_trips", "late_trips", "taxi_zones", "dim_vendor", "device_registry",
          "device_readings", "site_hits"]


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        v = v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_equal(spark_rows, duck_rows, places=6, rel=1e-9):
    """Order-insensitive comparison; doubles within a tolerance."""
    a = sorted([tuple(_norm(v, 12) for v in r) for r in spark_rows], key=_key)
    b = sorted([tuple(_norm(v, 12) for v in r) for r in duck_rows], key=_key)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs duckdb {len(b)}"
    for x, y in zip(a, b):
        assert len(x) == len(y)
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert abs(u - v) <= max(10 ** -places, rel * max(abs(u), abs(v))), (x, y)
            elif isinstance(u, tuple) and isinstance(v, tuple):
                assert len(u) == len(v)
                for p, q in zip(u, v):
                    if isinstance(p, float):
                        assert abs(p - q) <= max(10 ** -places, rel * max(abs(p), abs(q))), (x, y)
                    else:
                        assert p == q, (x, y)
            else:
                assert u == v, (x, y)


def compare(spark_df, folder, sql, places=6):
    got = [tuple(r) for r in spark_df.collect()]
    con = duck(folder)
    want = [tuple(r) for r in con.execute(sql).fetchall()]
    rows_equal(got, want, places)
    return len(got)
