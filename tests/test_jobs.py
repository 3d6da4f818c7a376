"""Jobs without reference SQL, checked on the sf0.01 tables against exact or brute-force answers."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.oracle import duck_rows
from tunegrid.functions.text import normalise
from tunegrid.jobs import JOBS
from tunegrid.plans import reference_sql
from tunegrid.plans.catalog import canonical_items

DAY_ITEMS = """
WITH first_pages AS (
  SELECT * FROM api_pages QUALIFY row_number() OVER (PARTITION BY run_id, page_no ORDER BY fetched_at) = 1
)
SELECT CAST(timezone('UTC', r.started_at) AS DATE) AS day, unnest(p.items).track.id AS song_id
FROM first_pages p JOIN fetch_runs r USING (run_id) WHERE p.items IS NOT NULL
"""


def test_approx_distinct_songs_daily_within_five_percent(spark, sf001):
    _, rows = duck_rows(sf001, DAY_ITEMS)
    exact = defaultdict(set)
    for day, song in rows:
        if song is not None:
            exact[str(day)].add(song)
    got = {str(r.day): r.songs_estimate
           for r in JOBS["approx_distinct_songs_daily"](spark, sf001).collect()}
    assert set(got) == {str(day) for day, _ in rows}
    for day, est in got.items():
        n = len(exact.get(day, ()))
        assert abs(est - n) <= 0.05 * n + 1e-9, (day, est, n)


def test_approx_heavy_songs_bounds(spark, sf001):
    _, rows = duck_rows(sf001, DAY_ITEMS)
    counts = defaultdict(int)
    for _, song in rows:
        if song is not None:
            counts[song] += 1
    total = sum(counts.values())
    got = {r.song_id: r.share_estimate for r in JOBS["approx_heavy_songs"](spark, sf001).collect()}
    for song, n in counts.items():
        share = n / total
        if share >= 0.001:
            assert song in got and abs(got[song] - share) <= 0.1 * share
        if share < 0.0008:
            assert song not in got


def test_approx_duration_quantiles_within_two_percent(spark, sf001):
    sql = reference_sql.load("playlist_membership").split("\nSELECT p.playlist_id")[0]
    sql += "\nSELECT l.playlist_id, i.item.track.duration_ms FROM items i JOIN latest l USING (run_id)"
    _, rows = duck_rows(sf001, sql)
    per = defaultdict(list)
    for pid, d in rows:
        if d is not None:
            per[pid].append(d)
    got = {r.playlist_id: r for r in JOBS["approx_duration_quantiles"](spark, sf001).collect()}
    assert set(got) == set(per)
    for pid, values in per.items():
        values.sort()
        for q, est in [(0.5, got[pid].p50_ms), (0.9, got[pid].p90_ms)]:
            exact = values[max(math.ceil(q * len(values)) - 1, 0)]
            assert abs(est - exact) <= 0.02 * exact
        assert got[pid]["items"] == len(values)


def test_artist_name_variants(spark, sf001):
    items = canonical_items(spark, sf001, ["track.artists.id", "track.artists.name"])
    credits = items.select(F.explode("item.track.artists").alias("a")).select("a.id", "a.name")
    names, count = defaultdict(set), defaultdict(int)
    for r in credits.collect():
        if r.id is not None and r.name is not None:
            names[r.id].add(r.name)
            count[r.id] += 1
    want = {i: (sorted(n), count[i], len({normalise(x) for x in n}))
            for i, n in names.items() if len(n) >= 2}
    got = {r.artist_id: (r.names, r.credits, r.normalised_names)
           for r in JOBS["artist_name_variants"](spark, sf001).collect()}
    assert got == want


def test_pipeline_jobs_are_consistent(spark, sf001):
    published = JOBS["fetch_normalize_publish"](spark, sf001)
    keys = published.groupBy("snapshot_ms", "table_name", "entity_id").count()
    assert keys.where("count > 1").count() == 0
    assert published.where("table_name <> 'albums' AND entity_id IS NULL").count() == 0
    # Every snapshot is midnight UTC and holds all three tables.
    snaps = published.groupBy("snapshot_ms").agg(F.countDistinct("table_name").alias("t"))
    assert snaps.where((F.col("snapshot_ms") % 86_400_000 != 0) | (F.col("t") != 3)).count() == 0
    as_of = JOBS["snapshot_as_of"](spark, sf001)
    chosen = [r[0] for r in as_of.select("snapshot_ms").distinct().collect()]
    assert len(chosen) == 1 and chosen[0] <= 1751328000000
    latest = published.where(F.col("snapshot_ms") <= 1751328000000).agg(F.max("snapshot_ms"))
    assert chosen[0] == latest.first()[0]


def test_land_raw_documents_round_trip(spark, sf001):
    rows = JOBS["land_raw_documents"](spark, sf001).collect()
    assert rows and all(r.items_equal for r in rows)
    assert all(len(r.stamp) == 15 for r in rows)


def test_publish_and_manifest(spark, sf001):
    counts = {(r.snapshot_ms, r.table_name): r.rows
              for r in JOBS["publish_snapshots"](spark, sf001).collect()}
    first = {t: c for (ms, t), c in counts.items() if ms == 1735689600000}
    second = {t: c for (ms, t), c in counts.items() if ms == 1735776000000}
    assert first == second and len(first) == 3 and len(counts) == 6
    assert first["songs"] == JOBS["songs"](spark, sf001).count()
    files = JOBS["snapshot_manifest"](spark, sf001).collect()
    assert len(files) == 6 and all(r.file_count >= 1 and r.total_bytes > 0 for r in files)


def test_write_jobs(spark, sf001):
    written = JOBS["write_table"](spark, sf001)
    assert written.where("copies <> 1").count() == 0
    assert written.count() == spark.read.parquet(f"{sf001}/fetch_runs.parquet").count()
    dates = JOBS["write_ancient_dates"](spark, sf001)
    assert dates.where("release_date LIKE '0000-%'").count() > 0


def test_normalize_landed_documents_matches_builders(spark, sf001):
    got = JOBS["normalize_landed_documents"](spark, sf001)
    assert got.groupBy("table_name", "entity_id").count().where("count > 1").count() == 0
    items = JOBS["landed_items"](spark, sf001)
    songs = items.where("track_id IS NOT NULL").select("track_id").distinct().count()
    assert got.where("table_name = 'songs'").count() == songs


@pytest.mark.parametrize("name, unused", [
                                          ("popularity_history", "external_urls")])
def test_job_reads_only_the_fields_it_needs(spark, sf0001, capsys, name, unused):
    JOBS[name](spark, sf0001).explain("formatted")
    scans = [line for line in capsys.readouterr().out.splitlines() if line.startswith("ReadSchema") and "items" in line]
    assert scans and not any(unused in line for line in scans)


def plan_of(frame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


def test_repeated_pages_are_compared_in_one_pass(spark, sf001):
    # A join would shuffle whole pages once there are many repeated ones.
    assert "Join" not in plan_of(JOBS["duplicate_pages"](spark, sf001))


def test_snapshot_rows_meet_by_key_before_they_are_compared(spark, sf001):
    # Shuffling by the compared day would send every row twice.
    assert "hashpartitioning(at#" not in plan_of(JOBS["playlist_snapshot_diff"](spark, sf001))
