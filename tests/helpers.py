"""Comparing Spark results with DuckDB reference SQL and with brute-force Python."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import duckdb

LANDED = ("tenants", "ad_accounts", "api_pages", "delivery_events", "lookup_responses")


def _norm(v):
    if isinstance(v, Decimal):
        return ("d", str(v.normalize()) if v == v else "nan")
    if isinstance(v, float):
        return ("d", str(Decimal(repr(round(v, 9))).normalize()))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("d", str(Decimal(v).normalize()))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, dt.date):
        return ("t", v.isoformat())
    if isinstance(v, dict):
        return ("l", tuple(_norm(x) for x in v.values()))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if v is None:
        return ("", "")
    return ("s", str(v))


def normalized(rows) -> list:
    return sorted(tuple(_norm(x) for x in r) for r in rows)


def duck(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in LANDED:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            source = f"{path}/*.parquet" if os.path.isdir(path) else path
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def assert_matches_sql(df, tables_dir: str, sql: str):
    names, expected = duck(tables_dir, sql)
    assert df.columns == names, f"columns differ: {df.columns} vs {names}"
    got = normalized(df.collect())
    want = normalized(expected)
    assert len(got) == len(want), f"{len(got)} rows vs {len(want)} expected"
    diff = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diff, f"{len(diff)} rows differ, first: {diff[0]}"
