"""Helpers for comparing Spark results with each other and with DuckDB."""

from __future__ import annotations

import math

import duckdb

TABLES = ("pageviews", "pagecount_lines", "dump_files")


def normalise(value):
    if isinstance(value, float):
        return round(value, 6) if math.isfinite(value) else value
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if hasattr(value, "tzinfo") and value.tzinfo is not None:
        return value.replace(tzinfo=None)
    return value


def as_bag(rows) -> list:
    return sorted((tuple(normalise(v) for v in row) for row in rows), key=repr)


def duckdb_rows(data_dir: str, sql: str) -> list:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.execute("SET enable_progress_bar=false")
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/{table}.parquet')")
    return con.execute(sql).fetchall()


def rows_of(df) -> list:
    return [tuple(r) for r in df.collect()]
