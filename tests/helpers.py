"""Comparison of Spark results with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime
import math

import duckdb

TABLES = ["match_payloads", "match_refs", "ladder_entries", "accounts", "regional_payloads"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def sql_rows(con, sql: str) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()), key=repr)


def assert_same(df, con, sql: str):
    got = rows_of(df)
    want = sql_rows(con, sql)
    if got != want:
        extra = sorted(set(got) - set(want), key=repr)[:5]
        missing = sorted(set(want) - set(got), key=repr)[:5]
        raise AssertionError(f"{len(got)} rows vs {len(want)} expected;\n"
                             f"unexpected: {extra}\nmissing: {missing}")
    return got
