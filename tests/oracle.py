"""Comparison of a Spark result with a SQL statement run by DuckDB."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("arrivals", "polls", "stop_catalogue", "clustered_stops", "stop_responses", "messages", "lookup_service", "feed_payloads")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", v)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, (bytes, bytearray)):
        return ("b", bytes(v))
    if v is None:
        return ("null",)
    return ("v", v)


def _key(row):
    out = []
    for v in row:
        n = _norm(v)
        if n[0] == "f":
            n = ("f", round(n[1], 6))
        out.append(repr(n))
    return tuple(out)


def _close(a, b, rel=1e-9, abs_=1e-9):
    if a[0] != b[0]:
        # ints and floats may meet when one engine averages integers
        if {a[0], b[0]} <= {"f", "v"}:
            return math.isclose(float(a[1]), float(b[1]), rel_tol=rel, abs_tol=abs_)
        return False
    if a[0] == "f":
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=abs_)
    if a[0] == "l":
        return len(a[1]) == len(b[1]) and all(_close(x, y, rel, abs_) for x, y in zip(a[1], b[1]))
    return a == b


def assert_same_rows(spark_df, folder: str, sql: str, ordered: bool = False):
    """The Spark result equals the SQL result as a bag (or list when ``ordered``)."""
    got_cols = spark_df.columns
    got = [tuple(r) for r in spark_df.collect()]
    cols, want = duckdb_rows(folder, sql)
    assert got_cols == cols, (got_cols, cols)
    assert len(got) == len(want), (len(got), len(want))
    if not ordered:
        got = sorted(got, key=_key)
        want = sorted(want, key=_key)
    for g, w in zip(got, want):
        ng, nw = [_norm(v) for v in g], [_norm(v) for v in w]
        assert all(_close(a, b) for a, b in zip(ng, nw)), (g, w)
