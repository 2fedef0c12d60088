"""Comparison helpers: Spark results against DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

RUN_TIME_COLUMNS = {"loaded_at", "updated_at", "effective_date", "run_at"}


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in os.listdir(source_dir):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{source_dir}/{name}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    return v


def rows_of(df, columns):
    return sorted((tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()), key=repr)


def sql_rows(con, sql: str, columns):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    idx = [names.index(c) for c in columns]
    return sorted((tuple(_norm(r[i]) for i in idx) for r in res.fetchall()), key=repr)


def assert_matches_sql(df, con, sql: str):
    stated = {d[0] for d in con.execute(f"SELECT * FROM ({sql}) AS q LIMIT 0").description}
    columns = [c for c in df.columns if c in stated or c not in RUN_TIME_COLUMNS]
    got, expected = rows_of(df, columns), sql_rows(con, sql, columns)
    only_spark = set(got) - set(expected)
    only_sql = set(expected) - set(got)
    assert len(got) == len(expected) and not only_spark and not only_sql, (
        f"{len(got)} vs {len(expected)} rows; spark only {list(only_spark)[:3]}; "
        f"sql only {list(only_sql)[:3]}")
