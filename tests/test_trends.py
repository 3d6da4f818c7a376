"""Changes between snapshots, stays, trends, forecasts and field inventories on small rows.

All rows and documents are made up for these tests; some are damaged on purpose.
"""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import Counter
from itertools import combinations
from statistics import median

from pyspark.sql import functions as F

from tunegrid import schema as S
from tunegrid.jobs import JOBS
from tunegrid.plans import inventory, stays, trends

DAY = dt.date(2025, 6, 1)


def test_stays_equal_a_walk_through_the_fetches(spark):
    rng = random.Random(4)
    fetches, songs, want = [], [], set()
    for playlist in "pqr":
        runs = [(playlist, 100 * ord(playlist) + i, dt.datetime(2025, 1, 1 + i // 2)) for i in range(9)]  # equal start times
        held = [{s: rng.randint(1, 50) for s in "abcd" if rng.random() < 0.6} for _ in runs]
        fetches += runs
        songs += [(run[1], s, place + more) for run, there in zip(runs, held) for s, place in there.items() for more in (0, 3)]
        for song in "abcd":
            at = 0
            while at < len(runs):
                end = at
                while end < len(runs) and song in held[end]:
                    end += 1
                if end > at:
                    want.add((playlist, song, runs[at][1], runs[end - 1][1], runs[at][2], runs[end - 1][2], end - at,
                              min(h[song] for h in held[at:end]), end < len(runs)))
                at = end + 1
    got = stays.unbroken_stays(spark.createDataFrame(fetches, "playlist_id string, run_id long, started_at timestamp"),
                               spark.createDataFrame(songs, "run_id long, song_id string, position long"))
    assert {tuple(r) for r in got.collect()} == want


def series(spark, rows):
    return spark.createDataFrame([(s, DAY + dt.timedelta(d), p) for s, d, p in rows], "song_id string, day date, popularity long")


def test_trend_is_the_median_slope_and_ignores_constants(spark):
    rng = random.Random(6)
    rows = [(s, d, rng.randint(0, 100)) for s in "abcdef" for d in rng.sample(range(90), rng.randint(2, 40))] + [("f", 89, 3), ("g", 89, 1)]
    rows = list({(s, d): (s, d, p) for s, d, p in rows}.values())
    got = {r.song_id: r for r in trends.popularity_trends(series(spark, rows)).collect()}
    for song in "abcdef":
        recent = sorted((d, p) for s, d, p in rows if s == song and d > 89 - 56)
        if len(recent) < 2:
            assert song not in got
            continue
        slope = median((q - p) / (e - d) for (d, p), (e, q) in combinations(recent, 2))
        assert abs(got[song].trend_per_week - 7 * slope) < 1e-9 and (got[song].days, got[song].last_popularity) == (
            len(recent), recent[-1][1])
    raised = trends.popularity_trends(series(spark, [(s, d, p + 1000) for s, d, p in rows])).collect()
    assert "g" not in got and all(abs(r.trend_per_week - got[r.song_id].trend_per_week) < 1e-9 for r in raised)


def test_forecasts_beat_the_last_value_and_never_look_ahead(spark, sf001):
    found = JOBS["popularity_forecast"](spark, sf001)
    off = found.agg(F.avg(F.abs(F.col("actual") - F.col("forecast"))), F.avg(F.abs(F.col("actual") - F.col("last_known")))).first()
    assert found.where("forecast IS NULL OR last_known IS NULL").isEmpty() and off[0] <= off[1]
    daily = trends.daily_popularity(spark, sf001)
    cutoff = F.date_sub(F.lit(daily.agg(F.max("day")).first()[0]), trends.FORECAST_DAYS)
    other = daily.withColumn("popularity", F.when(F.col("day") <= cutoff, F.col("popularity")).otherwise(F.lit(0)))
    assert set(trends.forecast_popularity(daily, cutoff).collect()) == set(trends.forecast_popularity(other, cutoff).collect())
    one = trends.forecast_popularity(series(spark, [("a", 0, 7)]), F.lit(DAY)).collect()
    assert [tuple(r) for r in one] == [("a", 7, 7.0)]  # nothing to learn from


DOCUMENTS = [
    {"items": [{"a": 1, "b": None}, {"a": "x", "B": [[], [1.5, True]]}, 7], "é x": {}}, {"items": None, "n": 10 ** 30}, {}, {"items": []},
    {"items": [{"a": 1, "b": {"c": [{"d": -0.0}, {"d": False}]}}]}]


def walk(value, path=None):
    kinds = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}
    if path is not None:
        yield path, kinds.get(type(value), "number")
    for name, inner in value.items() if isinstance(value, dict) else ():
        yield from walk(inner, name if path is None else f"{path}.{name}")
    for inner in value if isinstance(value, list) else ():
        yield from walk(inner, f"{path}[]")


def test_inventory_equals_a_recursive_walk(spark):
    texts = [json.dumps(d, indent=i % 3 or None, ensure_ascii=i % 2 == 0) for i, d in enumerate(DOCUMENTS)]
    rows = [(i, "f", dt.datetime(2025, 1, 1 + i), t) for i, t in enumerate([*texts, "[1]", '{"items": [', '{"a": 1} {}', "", "7"])]
    got = {(r.path, r.value_type): (r.occurrences, r.files, r.first_landed_at.day, r.last_landed_at.day)
           for r in inventory.field_inventory(spark.createDataFrame(rows, S.LANDED_FILES)).collect()}
    found = [Counter(walk(d)) for d in DOCUMENTS]
    want = {}
    for key in set().union(*found):
        at = [i for i, f in enumerate(found) if key in f]
        want[key] = (sum(f[key] for f in found), len(at), 1 + at[0], 1 + at[-1])
    assert got == want
    assert inventory.field_inventory(spark.createDataFrame(rows[5:], S.LANDED_FILES)).count() == 0
