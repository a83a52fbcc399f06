"""Row comparison with float tolerance, for job results against DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["yellow_trips", "green_trips", "green_2015", "yellow_2009", "yellow_2011", "fhv_trips",
          "yellow_scoring", "green_scoring"]


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _key(row):
    return tuple((v is None, "" if v is None else (round(v, 6) if isinstance(v, float) else v)) for v in row)


def same_value(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(actual: list[tuple], expected: list[tuple], rel=1e-9, abs_=1e-9):
    actual = sorted([tuple(_norm(v) for v in r) for r in actual], key=_key)
    expected = sorted([tuple(_norm(v) for v in r) for r in expected], key=_key)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for a, e in zip(actual, expected):
        assert len(a) == len(e)
        assert all(same_value(x, y, rel, abs_) for x, y in zip(a, e)), f"{a} != {e}"
