"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["api_pages", "fetch_runs", "watched_playlists", "landed_files", "recorded_responses"]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        delta = v - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
        return str((delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    s = str(v)
    # DuckDB prints year 0 as 1 BC.
    if s.endswith(" (BC)") and s.startswith("0001-"):
        s = "0000-" + s[5:-5]
    return s


def duck_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    rows = con.execute(sql).fetchall()
    cols = [d[0] for d in con.description]
    return cols, rows


def spark_rows(df):
    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.TimestampType):
            cols.append(F.unix_micros(F.col(f.name)).alias(f.name))
        elif isinstance(f.dataType, T.DateType):
            cols.append(F.col(f.name).cast("string").alias(f.name))
        else:
            cols.append(F.col(f.name))
    out = []
    for r in df.select(cols).collect():
        out.append(tuple(_norm(x) for x in r))
    return out


def assert_same(df, tables_dir: str, sql: str):
    cols, exp = duck_rows(tables_dir, sql)
    assert df.columns == cols, (df.columns, cols)
    got = sorted(spark_rows(df), key=repr)
    want = sorted((tuple(_norm(x) for x in r) for r in exp), key=repr)
    if got != want:
        sg, sw = set(got), set(want)
        raise AssertionError(f"{len(got)} rows vs {len(want)}; only spark {list(sg - sw)[:3]};"
                             f" only reference {list(sw - sg)[:3]}")
