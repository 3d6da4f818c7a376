"""Writers, calendar modes, landing, snapshot publishing and the manifest."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunegrid import schema as S
from tunegrid.sinks.tables import (REBASE_CONF, read_written, write_parquet_dates, write_table)

RUNS = [(1, None, "https://h/playlist/é?si=x", "manual", dt.datetime(2025, 1, 1, 10, 0),
         None, "running", 100, None),
        (2, 5, "abc", "scheduled", dt.datetime(2025, 1, 2, 10, 0),
         dt.datetime(2025, 1, 2, 10, 5), "failed", 50, "timeout — ünïcode 東京")]


@pytest.mark.parametrize("fmt", ["parquet", "csv", "json", "orc"])
@pytest.mark.parametrize("mode,copies", [("overwrite", 1), ("append", 2), ("ignore", 1),
                                         ("error", 1)])
def test_write_table_round_trip(spark, scratch, fmt, mode, copies):
    df = spark.createDataFrame(RUNS, S.FETCH_RUNS)
    path = write_table(df, scratch, "runs", fmt, mode)
    if mode == "error":
        with pytest.raises(AnalysisException):
            write_table(df, scratch, "runs", fmt, mode)
    else:
        write_table(df, scratch, "runs", fmt, mode)
    back = read_written(spark, path, fmt, S.FETCH_RUNS)
    assert back.count() == copies * len(RUNS)
    assert sorted(back.distinct().collect()) == sorted(df.collect())
    if fmt == "csv":
        first = next(f for f in sorted(os.listdir(path)) if f.endswith(".csv"))
        with open(os.path.join(path, first), encoding="utf-8") as fh:
            assert fh.readline().startswith("run_id,")


def test_ancient_dates_round_trip_and_setting_is_restored(spark, scratch):
    df = spark.sql("SELECT * FROM VALUES (DATE'0000-01-01'), (DATE'1500-01-01'), "
                   "(DATE'1582-10-10'), (DATE'2020-05-17'), (NULL) AS t(d)")
    before = spark.conf.get(REBASE_CONF, None)
    write_parquet_dates(df, f"{scratch}/proleptic")
    back = sorted(r[0] for r in spark.read.parquet(f"{scratch}/proleptic").select(
        F.col("d").cast("string")).collect() if r[0])
    assert back == ["0000-01-01", "1500-01-01", "1582-10-10", "2020-05-17"]
    write_parquet_dates(df, f"{scratch}/legacy", legacy=True)
    assert spark.read.parquet(f"{scratch}/legacy").count() == 5
    assert spark.conf.get(REBASE_CONF, None) == before


def _tables(spark, n):
    albums = spark.createDataFrame([(f"al{i}", "A", None, 1, None) for i in range(n)], S.ALBUMS)
    artists = spark.createDataFrame([(f"ar{i}", "R", None) for i in range(n)], S.ARTISTS)
    songs = spark.createDataFrame([(f"t{i}", "S", 1, None, 1, None, None, None) for i in range(n)],
                                  S.SONGS)
    return {"albums": albums, "artists": artists, "songs": songs}
