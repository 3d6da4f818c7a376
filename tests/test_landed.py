"""Landed documents: classification, parsing, strict file reading, the page fetcher."""

from __future__ import annotations

import json

import pytest
from tunegrid.sources.fetch import fetch_pages, last_attempts

# Made-up landed files, including deliberately broken ones.
DOCS = [
    (1, "landing/raw/playlist_20250301_101500.json",
     json.dumps({"items": [{"added_at": "2025-03-01T10:00:00Z", "extra": 1,
                            "track": {"id": "t1", "name": "Café"}}]}, indent=4)),
    (2, "landing/raw/playlist_20250301_101501.json", '{"items": []}'),
    (3, "landing/raw/playlist_20250301_101502.json", '{"items": null}'),
    (4, "landing/raw/playlist_20250301_101503.json", '{"error": {"status": 502}}'),
    (5, "landing/raw/playlist_20250301_101504.json", '{"items": [{"added_at": "2025-'),
    (6, "landing/raw/playlist_x.json", '{"items": [{"track": {"id": "t\\u00e9"}}]}'),
    (7, "landing/raw/playlist_20250301_101506.json", '{"items": []} trailing text'),
]


@pytest.fixture()
def landed(spark):
    return spark.createDataFrame(DOCS, "file_id long, file_path string, content string")


class FakeClient:
    """An in-process stand-in for the paged API; every page is made up for the test."""

    PAGES = {"p1": [([{"track": {"id": "a"}}, {"track": {"id": "b"}}], "p1/1"),
                    ([], "p1/2"), ([{"track": {"id": "c"}}], None)],
             "p2": [([{"track": {"id": "d"}, "added_at": "x", "new_field": "é"}], None)]}

    def __init__(self, fail_on=None):
        self.fail_on = fail_on

    def first_page(self, playlist_id):
        return self._page(playlist_id, 0)

    def next_page(self, url):
        pid, no = url.split("/")
        return self._page(pid, int(no))

    def _page(self, pid, no):
        if (pid, no) == self.fail_on:
            raise RuntimeError("API error")
        items, nxt = self.PAGES[pid][no]
        return {"items": items, "next": nxt}


def test_fetch_walks_every_page_in_order(spark):
    ids = spark.createDataFrame([("p1",), ("p2",), ("p1",), (None,)], "playlist_id string")
    pages = fetch_pages(ids, FakeClient, parallelism=2).persist()
    got = sorted((r.playlist_id, r.page_no, r.next_url, len(r.items_json)) for r in pages.collect())
    assert got == [("p1", 0, "p1/1", 2), ("p1", 1, "p1/2", 0), ("p1", 2, None, 1),
                   ("p2", 0, None, 1)]
    raw = pages.where("playlist_id = 'p2'").first().items_json[0]
    assert json.loads(raw)["new_field"] == "é"
    assert pages.where("error_message IS NOT NULL").count() == 0


class OddClient:
    """Answers made up for the test, most of them damaged; one playlist works the second time."""

    PAGES = {"none": None, "no items": {"next": None}, "null items": {"items": None, "next": None}, "no next": {"items": []},
             "odd link": {"items": [], "next": 7}, "circle": {"items": [1], "next": "circle"}, "good": {"items": [], "next": ""}}

    def __init__(self):
        self.asked = 0

    def first_page(self, playlist_id):
        if playlist_id == "late":
            self.asked += 1
            return {"items": [1], "next": None} if self.asked > 1 else None
        return self.PAGES[playlist_id]

    next_page = first_page


def test_damaged_answers_are_errors_of_one_playlist(spark):
    ids = spark.createDataFrame([(p,) for p in [*OddClient.PAGES, "late", "unknown"]], "playlist_id string")
    fetched = fetch_pages(ids, OddClient, parallelism=1).persist()
    last = last_attempts(fetched).collect()
    errors = {r.playlist_id: r.error_message for r in last if r.error_message}
    assert set(errors) == {*OddClient.PAGES, "unknown"} - {"good"} and "lead back to circle" in errors["circle"]
    assert {(r.playlist_id, r.attempt, tuple(r.items_json)) for r in last if r.playlist_id in ("good", "late")} == {
        ("good", 1, ()), ("late", 2, ("1",))}
    assert fetched.where("playlist_id = 'none'").count() == 2


def test_failing_playlist_leaves_the_others_alone(spark, scratch):
    from tunegrid.plans.publishing import published_entities, run_live

    ids = spark.createDataFrame([("p1",), ("p2",)], "playlist_id string")
    for page in (0, 2):
        result = run_live(spark, ids, lambda: FakeClient(fail_on=("p1", page)), f"{scratch}/{page}")
        runs = {r.playlist_link: r for r in spark.read.parquet(f"{scratch}/{page}/runs").collect()}
        assert (runs["p1"].status, runs["p1"].error_message) == ("failed", "RuntimeError: API error")
        assert (runs["p2"].status, runs["p2"].error_message) == ("succeeded", None)
        assert [(r.run_id, r.playlist_id) for r in result.skipped.collect()] == [(runs["p1"].run_id, "p1")]
        songs = published_entities(spark, result.publish_root).where("table_name = 'songs'")
        assert [r.entity_id for r in songs.collect()] == ["d"]


def test_watch_list_links_go_in_and_unknown_fields_are_landed(spark, scratch):
    from tunegrid import schema as S
    from tunegrid.plans.publishing import run_watchlist

    row = dict.fromkeys(S.WATCHED_PLAYLISTS.fieldNames())
    links = [row | {"playlist_link": "https://h/playlist/p2?si=1", "active": True},
             row | {"playlist_link": "https://h/playlist/p1", "active": False}]
    spark.createDataFrame(links, S.WATCHED_PLAYLISTS).write.parquet(f"{scratch}/watched_playlists.parquet")
    result = run_watchlist(spark, scratch, FakeClient, f"{scratch}/live")
    landed = [json.loads(r.value) for r in spark.read.text(result.landing_dir).collect()]
    assert [d["items"] for d in landed] == [FakeClient.PAGES["p2"][0][0]]
    assert {r.table_name for r in result.manifest.collect()} >= {"songs"}


def test_live_run_publishes_fetched_playlists(spark, scratch):
    from tunegrid.plans.publishing import published_entities, run_live

    ids = spark.createDataFrame([("p1",), ("p2",)], "playlist_id string")
    result = run_live(spark, ids, FakeClient, f"{scratch}/live", parallelism=2)
    assert len(result.snapshots) == 1
    songs = published_entities(spark, result.publish_root).where("table_name = 'songs'")
    assert sorted(r.entity_id for r in songs.collect()) == ["a", "b", "c", "d"]
    assert result.skipped.count() == 0


def test_runs_into_one_folder_keep_each_other(spark, scratch):
    from tunegrid.plans.publishing import published_entities, run_live

    for playlist in ("p1", "p2"):
        result = run_live(spark, spark.createDataFrame([(playlist,)], "playlist_id string"), FakeClient, f"{scratch}/live")
    songs = published_entities(spark, result.publish_root).where("table_name = 'songs'")
    assert {r.entity_id for r in songs.collect()} == {"a", "b", "c", "d"}
    assert {r.playlist_id for r in spark.read.parquet(f"{scratch}/live/pages").collect()} == {"p1", "p2"}


def test_normalize_files(spark, scratch):
    from tunegrid.plans.publishing import normalize_files

    folder = f"{scratch}/docs"
    spark.createDataFrame([(DOCS[0][2],)], "value string").coalesce(1).write.text(folder)
    out = normalize_files(spark, folder, "document", f"{scratch}/tables")
    assert spark.read.parquet(out["songs"]).first().song_id == "t1"
    assert spark.read.parquet(out["albums"]).count() == 1
