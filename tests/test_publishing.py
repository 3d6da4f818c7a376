"""Recorded fetches, snapshots of their own, and daily snapshots after repeated runs.

All pages, links and responses are made up for these tests; some are damaged on purpose.
"""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from tunegrid import schema as S
from tunegrid.plans import publishing as P
from tunegrid.sources.pages import walks_of
from tunegrid.sources import recorded
from tunegrid.sources.recorded import fetch_recorded

NOON = dt.datetime(2026, 1, 2, 12, tzinfo=dt.timezone.utc)
URL = "https://api.example/v1/playlists/{}/tracks?offset=0&limit=100"


def response(number, url, body, minute=-60, status=200):
    at = NOON + dt.timedelta(minutes=minute)
    return number, url, at, status, body if body is None or isinstance(body, str) else json.dumps(body)


def page(*songs, then=None):
    return {"items": [{"added_at": "2026-01-01T00:00:00Z", "new field": {"é": None},
                       "track": {"id": s, "name": s.upper()}} for s in songs], "next": then}


RESPONSES = [
    response(1, URL.format("long"), page("a", "b", then="long/1")), response(2, "long/1", page(then="shared")),
    response(3, URL.format("also"), page("c", then="shared")), response(4, "shared", page("d", then="shared/1")),
    response(5, "shared/1", page("e", then="")),
    response(6, "shared/1", page("later"), minute=10),
    response(7, URL.format("circle"), page("x", then="circle/1")), response(8, "circle/1", page(then="circle/2")),
    response(9, "circle/2", page(then="circle/1")),
    response(10, URL.format("self"), page(then=URL.format("self"))),
    response(11, URL.format("cut"), '{"items": [], "next"'), response(12, URL.format("cut"), page("f"), minute=3),
    response(13, URL.format("gone"), {"error": {}}, status=404), response(14, URL.format("gone"), None, minute=1, status=500),
    response(15, URL.format("twice"), page("old")), response(16, URL.format("twice"), page("new")),
    response(17, URL.format("no next"), {"items": []}), response(18, URL.format("lost"), page(then="nowhere")),
    response(19, URL.format("junk"), '{"items": [], "next": null} and more'),
]


@pytest.fixture()
def service(spark, scratch):
    spark.createDataFrame(RESPONSES, S.RECORDED_RESPONSES).write.parquet(f"{scratch}/recorded_responses.parquet")
    ids = ["long", "also", "circle", "self", "cut", "gone", "twice", "no next", "lost", "junk", "unknown"]
    links = [(i, f"https://h/playlist/{p}", NOON, True) for i, p in enumerate([*ids, "long"])]
    spark.createDataFrame(links, S.WATCHED_PLAYLISTS).write.parquet(f"{scratch}/watched_playlists.parquet")
    return scratch


def test_recorded_fetch_follows_links_and_reports_errors(spark, service):
    responses = spark.read.parquet(f"{service}/recorded_responses.parquet")
    ids = P.watchlist_playlist_ids(spark, service)
    pages, outcomes = fetch_recorded(ids, responses, NOON)
    bodies = {r[0]: r[4] for r in RESPONSES}
    want = {"long": [1, 2, 4, 5], "also": [3, 4, 5], "cut": [12], "twice": [16]}
    assert sorted((r.playlist_id, r.page_no, r.body) for r in pages.collect()) == sorted(
        (p, i, bodies[n]) for p, numbers in want.items() for i, n in enumerate(numbers))
    found = {r.playlist_id: (r.attempts, r.error_message) for r in outcomes.collect()}
    assert {p: found[p] for p in want} == {"long": (1, None), "also": (1, None), "cut": (2, None), "twice": (1, None)}
    assert len(found) == 11 and all(found[p][0] == 2 and found[p][1] for p in set(found) - set(want))
    assert "lead back" in found["circle"][1] and "lead back" in found["self"][1]
    assert "status 500" in found["gone"][1] and "nowhere: not found" == found["lost"][1]


def test_bodies_are_parsed_once_for_both_attempts(spark, service, monkeypatch):
    parsed, whole_json = [], recorded.whole_json
    monkeypatch.setattr(recorded, "whole_json", lambda body: parsed.append(body) or whole_json(body))
    responses = spark.read.parquet(f"{service}/recorded_responses.parquet")
    fetch_recorded(P.watchlist_playlist_ids(spark, service), responses, NOON)
    assert len(parsed) == 1
    plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
    answers = recorded.read_answers(responses, [NOON, NOON + dt.timedelta(minutes=5)])
    assert plan(answers).count("parseJson") == plan(responses.select(whole_json(F.col("body")))).count("parseJson")


def test_answers_of_odd_responses(spark):
    # Made up for this test: missing values, and a response that was recorded twice.
    rows = [response(1, "a", page("x", then="b")), response(1, "a", page("x", then="b")),
            response(2, "b", page(then=7)), response(3, "b", None, minute=2), response(4, "c", page(), status=None),
            response(5, None, page()), (6, "d", None, 200, json.dumps(page())), response(None, "e", page()),
            response(7, "f", page(), minute=9)]
    times = [NOON, NOON + dt.timedelta(minutes=5)]
    answers = recorded.read_answers(spark.createDataFrame(rows, S.RECORDED_RESPONSES), times)
    first, second = ({r.url: tuple(r)[1:] for r in recorded.answers_at(answers, at).collect()} for at in times)
    assert first == {"a": (1, "b", None), "b": (2, "7", None), "c": (4, None, None), None: (5, None, None), "e": (None, None, None)}
    assert second == first | {"b": (3, None, "the body is not one whole JSON value")}


def test_each_run_publishes_a_lasting_snapshot_and_cleans_up(spark, service, scratch):
    root = f"{scratch}/out"
    first = P.run_recorded(spark, service, NOON, root)
    second = P.run_recorded(spark, service, NOON + dt.timedelta(minutes=10), root, keep_raw=True)
    songs = {}
    for r in P.published_entities(spark, root + "/published").where("table_name = 'songs'").collect():
        songs.setdefault(r.snapshot_ms, set()).add(r.entity_id)
    assert songs == {first.snapshots[0]: {"a", "b", "c", "d", "e", "f", "new"},
                     second.snapshots[0]: {"a", "b", "c", "d", "later", "f", "new"}}
    assert {r.playlist_id for r in first.skipped.collect()} == {"circle", "self", "gone", "no next", "lost", "junk", "unknown"}
    # Only the second run's documents are left, with every field received.
    runs = os.listdir(f"{root}/landing")
    assert len(runs) == 1 and runs[0].startswith(f"run={second.snapshots[0]}")
    landed = {d["playlist_id"]: d["items"] for d in (
        json.loads(r.value) for r in spark.read.text(second.landing_dir).collect())}
    assert landed["also"][0] == page("c")["items"][0]


def test_raw_documents_stay_if_publishing_fails(spark, service, scratch, monkeypatch):
    def fail(*args, **kwargs):
        raise RuntimeError("no space")

    monkeypatch.setattr(P.P, "publish", fail)
    with pytest.raises(RuntimeError):
        P.run_recorded(spark, service, NOON, f"{scratch}/out")
    assert spark.read.text(f"{scratch}/out/landing").count() == 4


def recorded_runs(spark, *rows):
    """Pages and runs of one page each: ``(run_id, day, songs)``."""
    pages = [(r, f"p{r}", 0, 0, 100, 1, None, NOON, [(None, None, None, (s, s, *[None] * 7)) for s in songs])
             for r, _, songs in rows]
    runs = [(r, None, "x", "manual", dt.datetime(2025, 1, day, 12, tzinfo=dt.timezone.utc), None, "succeeded", 100, None)
            for r, day, _ in rows]
    return spark.createDataFrame(pages, S.API_PAGES), spark.createDataFrame(runs, S.FETCH_RUNS)


def test_landing_keeps_fields_that_the_schema_does_not_know(spark, scratch, monkeypatch):
    monkeypatch.setattr(P, "work_dir", lambda spark, name: f"{scratch}/{name}")
    pages, runs = recorded_runs(spark, (1, 1, "ab"))
    items = "transform(items, item -> struct(item.track as track, named_struct('é', 5, 'x', null) as new_field))"
    pages.selectExpr("* except (items)", f"{items} as items").write.parquet(f"{scratch}/api_pages.parquet")
    runs.write.parquet(f"{scratch}/fetch_runs.parquet")
    assert [tuple(r) for r in P.land_raw_documents(spark, scratch).collect()] == [(1, "20250101_120000", 2, True)]
    landed = spark.read.text(f"{scratch}/land_raw_documents/landing").first().value
    assert json.loads(landed)["items"][0]["new_field"] == {"é": 5, "x": None}


def test_items_are_shuffled_once_on_their_way_into_files(spark):
    pages, runs = recorded_runs(spark, (1, 1, "ab"), (2, 2, "c"))
    docs = P.assemble(pages, walks_of(pages), runs)
    plan = docs._jdf.queryExecution().executedPlan().toString().splitlines()
    # The first branch of the printed tree ends at the pages.
    branch = plan[:next(i for i, line in enumerate(plan) if "Scan" in line)]
    assert sum("Exchange" in line for line in branch) == 1
    assert {r.run_id: [s["track"]["id"] for s in json.loads(f"[{','.join(r['items'])}]")] for r in docs.collect()} == {
        1: ["a", "b"], 2: ["c"]}


def test_more_pages_are_assembled_by_more_tasks_of_the_same_size(spark, monkeypatch):
    monkeypatch.setattr(P, "PAGES_A_FILE", 1)
    pages, runs = recorded_runs(spark, (1, 1, "ab"), (2, 2, "c"), (3, 3, "a"), (4, 4, "b"))
    docs = P.assemble(pages, walks_of(pages), runs).select("run_id", F.spark_partition_id().alias("task")).collect()
    assert sorted(r.run_id for r in docs) == [1, 2, 3, 4]
    assert len({r.task for r in docs}) == 4


def test_landed_items_that_differ_are_found(spark, scratch, monkeypatch):
    monkeypatch.setattr(P, "work_dir", lambda spark, name: f"{scratch}/{name}")
    for name, table in zip(("api_pages", "fetch_runs"), recorded_runs(spark, (1, 1, "ab"), (2, 2, "ab"), (3, 3, ""))):
        table.write.parquet(f"{scratch}/{name}.parquet")
    read = P.landing.read_landed
    # The second document comes back in another order, as if it had been damaged.
    monkeypatch.setattr(P.landing, "read_landed", lambda *args: read(*args).withColumn(
        "items", F.when(F.col("run_id") == 2, F.reverse("items")).otherwise(F.col("items"))))
    found = {r.run_id: (r.item_count, r.items_equal) for r in P.land_raw_documents(spark, scratch).collect()}
    assert found == {1: (2, True), 2: (2, False), 3: (0, True)}


def test_songs_as_of_a_day_that_fills_several_files(spark, scratch, monkeypatch):
    monkeypatch.setattr(P, "work_dir", lambda spark, name: f"{scratch}/{name}")
    monkeypatch.setattr(P, "PAGES_A_FILE", 1)
    rows = [(run, 1, "ab" + chr(100 + run)) for run in range(12)] + [(20, 2, "z")]
    for name, table in zip(("api_pages", "fetch_runs"), recorded_runs(spark, *rows)):
        table.write.parquet(f"{scratch}/{name}.parquet")
    songs = P.snapshot_as_of(spark, scratch, "2025-01-01T23:00:00Z").collect()
    assert sorted(r.song_id for r in songs) == sorted("ab" + "".join(chr(100 + run) for run in range(12)))
