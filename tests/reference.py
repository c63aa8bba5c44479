"""Comparing Spark results with the reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["companies", "lake_objects", "hash_ledger", "fiscal_years", "env_metrics", "financials",
          "social_metrics", "board_metrics", "market_split", "brand_lines", "drink_volumes", "store_listing",
          "report_pages", "figure_labels"]


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", int(round(v.timestamp() * 1_000_000)))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, float):
        return ("nan",) if math.isnan(v) else ("n", float(f"{v:.9g}"))
    if isinstance(v, int):
        return ("n", float(f"{float(v):.9g}"))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("bytes", bytes(v))
    return v


def multiset(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def assert_same(df, sql: str, con) -> None:
    got = multiset(tuple(r) for r in df.collect())
    want = multiset(con.execute(sql).fetchall())
    assert len(got) == len(want), (len(got), len(want))
    assert got == want, ([r for r in got if r not in want][:3], [r for r in want if r not in got][:3])
