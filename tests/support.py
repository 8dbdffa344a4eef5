"""Helpers shared by the tests: data folders, SQL runs on DuckDB, result comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from pathlib import Path

import duckdb

RAW_TABLES = ("song_files", "listen_log", "arrivals", "airport_codes", "city_demographics", "state_temperature")


def data_root(scale: str) -> str:
    """Folder of one scale (``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd``) under TEST_DATA_DIR."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def run_sql(root: str, sql: str, tables=RAW_TABLES):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, int):
        return float(v) if abs(v) < 2**53 else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def normalized(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, repr(x)) for x in r))


def compare(spark_df, sql_names, sql_rows, ordered: bool = False):
    """Return a description of the first difference, or None when equal."""
    names = spark_df.columns
    if [n.lower() for n in names] != [n.lower() for n in sql_names]:
        return f"columns differ: {names} vs {sql_names}"
    got = [tuple(r) for r in spark_df.collect()]
    if ordered:
        a, b = [tuple(_norm(v) for v in r) for r in got], [tuple(_norm(v) for v in r) for r in sql_rows]
    else:
        a, b = normalized(got), normalized(sql_rows)
    if len(a) != len(b):
        return f"row counts differ: {len(a)} vs {len(b)}"
    for x, y in zip(a, b):
        if x != y:
            return f"first differing row: {x} vs {y}"
    return None
