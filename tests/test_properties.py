"""Property tests of the builders on generated playlists, and checks of their plans."""

from __future__ import annotations

import json
from hypothesis import strategies as st
from tunegrid.plans.catalog import songs_table

ids = st.one_of(st.none(), st.sampled_from(["a", "b", "c", "A", "é", " a"]))
texts = st.one_of(st.none(), st.text(max_size=6))
dates = st.one_of(st.none(), st.sampled_from(["2020", "2020-05", "2020-05-17", "0000", "junk",
                                              "2021-02-30", "2025-03-01T23:30:00-08:00"]))
artist = st.fixed_dictionaries({"id": ids, "name": texts})
track = st.one_of(st.none(), st.fixed_dictionaries({
    "id": ids, "name": texts, "duration_ms": st.one_of(st.none(), st.integers(0, 10 ** 7)),
    "popularity": st.one_of(st.none(), st.integers(0, 100)),
    "album": st.one_of(st.none(), st.fixed_dictionaries({
        "id": ids, "name": texts, "release_date": dates,
        "total_tracks": st.one_of(st.none(), st.integers(0, 40))})),
    "artists": st.one_of(st.none(), st.lists(artist, max_size=3)),
}))
item = st.fixed_dictionaries({"added_at": dates, "track": track})
# Generated documents are made up for the test.
documents = st.lists(st.lists(item, max_size=6), min_size=1, max_size=4)


def test_builder_plans_stay_in_the_jvm(spark, sf0001):
    plan = songs_table(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
    # One shuffle to pick each page's first copy, one on the song id.
    assert plan.count("Exchange hashpartitioning") == 2, plan
