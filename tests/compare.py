"""Comparing a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb
from pyspark.sql import DataFrame, Row

TABLES = ("event_log", "event_batch", "param_catalog", "loader_spec", "report_measures")


def _norm(value):
    if isinstance(value, Row):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(_norm(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, bool) or value is None:
        return value
    if isinstance(value, (float, decimal.Decimal)):
        return float(f"{float(value):.9g}")
    if isinstance(value, (dt.datetime, dt.date)):
        return value.isoformat()
    return value


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def differences(df: DataFrame, sql: str, data_dir: str, limit: int = 5) -> list[str]:
    """Empty when ``df`` and the SQL give the same columns and the same multiset of rows."""
    names, expected = duckdb_rows(sql, data_dir)
    problems = []
    if list(df.columns) != names:
        problems.append(f"columns {df.columns} != {names}")
    got = Counter(_norm(r) for r in df.collect())
    want = Counter(_norm(r) for r in expected)
    missing = want - got
    extra = got - want
    if missing or extra:
        problems.append(f"{sum(got.values())} rows vs {sum(want.values())} expected")
        problems.extend(f"missing {r}" for r in list(missing)[:limit])
        problems.extend(f"extra   {r}" for r in list(extra)[:limit])
    return problems
