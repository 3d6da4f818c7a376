"""Slowly changing song dimensions: day-by-day merges equal the one-pass backfill."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tunegrid.plans.observations import (merge_scd2_day, merge_songs_day, scd2_from_days,
                                         upsert_from_days)

D = [dt.date(2025, 1, d) for d in range(1, 8)]
# (song_id, day, song_name, duration_ms, popularity, album_id, artist_id); made-up values.
ROWS = [
    ("a", D[0], "A", 100, 1, "x", None), ("a", D[1], "A", 100, 2, "x", None),
    ("a", D[3], "A2", 100, 3, "x", None), ("a", D[4], "A2", 100, 4, "x", "r"),
    ("a", D[6], "A", 100, 5, "x", None),
    ("b", D[2], "B", None, 7, None, None), ("b", D[5], "B", None, 8, None, None),
]
SCHEMA = ("song_id string, day date, song_name string, duration_ms long, popularity long, "
          "album_id string, artist_id string")
SCD2 = ["song_id", "day", "song_name", "duration_ms", "album_id", "artist_id"]
UPS = ["song_id", "day", "song_name", "popularity", "album_id", "artist_id"]


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_scd2_merges_equal_backfill_and_are_idempotent(spark):
    days = spark.createDataFrame(ROWS, SCHEMA)
    backfill = scd2_from_days(days.select(SCD2))
    history = backfill.limit(0)
    for d in D:
        today = days.where(F.col("day") == d).select(SCD2)
        history = merge_scd2_day(history, today).checkpoint()
        again = merge_scd2_day(history, today)
        assert rows(again) == rows(history)
    assert rows(history.select(backfill.columns)) == rows(backfill)
    a = [r for r in rows(backfill) if r[0] == "a"]
    assert [(r[1], r[2]) for r in a] == [(D[0], D[2]), (D[3], D[3]), (D[4], D[5]), (D[6], None)]


def test_upsert_merges_equal_backfill_and_are_idempotent(spark):
    days = spark.createDataFrame(ROWS, SCHEMA)
    backfill = upsert_from_days(days.select(UPS))
    table = backfill.limit(0)
    for d in D:
        today = days.where(F.col("day") == d).select(UPS)
        table = merge_songs_day(table, today).checkpoint()
        assert rows(merge_songs_day(table, today)) == rows(table)
    assert rows(table) == rows(backfill)
    assert dict((r[0], r[1:]) for r in rows(backfill))["a"] == ("A", 5, "x", None, D[0], D[6])


def test_days_applied_to_a_persistent_table(spark, scratch):
    from tunegrid.plans.observations import apply_day, read_latest

    days = spark.createDataFrame(ROWS, SCHEMA)
    backfill = scd2_from_days(days.select(SCD2))
    empty = backfill.limit(0)
    root = f"{scratch}/history"
    for d in D:
        apply_day(spark, root, d, days.where(F.col("day") == d).select(SCD2), merge_scd2_day, empty)
    apply_day(spark, root, D[3], days.where(F.col("day") == D[3]).select(SCD2), merge_scd2_day,
              empty)  # re-applying a day rewrites its version unchanged
    assert rows(read_latest(spark, root, empty.schema)) == rows(backfill)
    ups = upsert_from_days(days.select(UPS))
    root = f"{scratch}/songs"
    for d in D + [D[2]]:
        apply_day(spark, root, d, days.where(F.col("day") == d).select(UPS), merge_songs_day,
                  ups.limit(0))
    assert rows(read_latest(spark, root, ups.schema)) == rows(ups)
