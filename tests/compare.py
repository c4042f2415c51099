"""Row comparison between a Spark result and a DuckDB statement of the same query."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ("game_events", "session_records", "session_files", "session_saves", "spell_catalog", "zone_catalog")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def norm(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, (float, Decimal)):
        f = float(value)
        if math.isnan(f):
            return "nan"
        return round(f, 6) + 0.0
    if isinstance(value, dict):
        return tuple(sorted((norm(k), norm(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def sort_key(row):
    return tuple((v is None, repr(v)) for v in row)


def spark_rows(df) -> list[tuple]:
    return [tuple(norm(v) for v in r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    cols = list(rel.columns)
    return cols, [tuple(norm(v) for v in r) for r in rel.fetchall()]


def diff(spark_df, con, sql: str, limit: int = 25) -> str | None:
    """``None`` when both give the same columns and the same multiset of rows."""
    s_cols = spark_df.columns
    d_cols, d_rows = duck_rows(con, sql)
    if list(s_cols) != list(d_cols):
        return f"columns differ: spark {s_cols} vs sql {d_cols}"
    s_rows = sorted(spark_rows(spark_df), key=sort_key)
    d_rows = sorted(d_rows, key=sort_key)
    if s_rows == d_rows:
        return None
    s_set, d_set = set(s_rows), set(d_rows)
    only_s = [r for r in s_rows if r not in d_set][:limit]
    only_d = [r for r in d_rows if r not in s_set][:limit]
    return (
        f"rows differ: spark {len(s_rows)} vs sql {len(d_rows)}\n"
        f"  only in spark: {only_s}\n  only in sql: {only_d}"
    )
