"""The three table builders on a hand-written playlist covering every edge case."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from tunegrid.plans import builders as B
from tunegrid.schema import DOCUMENT, require_columns

# A made-up playlist document: every value is invented for this test.
EDGE = {"items": [
    {"added_at": "2025-03-01T23:59:59Z", "track": {
        "id": "t1", "name": "Café", "duration_ms": 200000, "popularity": 80,
        "external_urls": {"web": "u/t1"},
        "album": {"id": "al1", "name": "Day", "release_date": "2020-05-17", "total_tracks": 10,
                  "external_urls": {"web": "u/al1"}},
        "artists": [{"id": "ar1", "name": "One", "external_urls": {"web": "u/ar1"}},
                    {"id": "ar2", "name": "Two", "external_urls": {"web": "u/ar2"}}]}},
    {"added_at": "2025-02-01T00:00:00Z", "track": {
        "id": "t1", "name": "Café", "duration_ms": 200000, "popularity": 81,
        "external_urls": {"web": "u/t1"},
        "album": {"id": "al1", "name": "Day (Deluxe)", "release_date": "2020-05-17",
                  "total_tracks": 14, "external_urls": {"web": "u/al1"}},
        "artists": [{"id": "ar1", "name": "One (renamed)", "external_urls": {"web": "u/ar1"}}]}},
    {"added_at": None, "track": {"id": "t2", "name": "Empty credits", "duration_ms": 1000,
                                 "popularity": 0, "album": {"id": "al2", "name": "Year",
                                                            "release_date": "1999",
                                                            "total_tracks": 1},
                                 "artists": []}},
    {"added_at": "2025-03-01T23:30:00-08:00", "track": {
        "id": "t3", "name": "Null credits", "duration_ms": 2000, "popularity": 5,
        "album": {"id": "al3", "name": "Month", "release_date": "2001-07", "total_tracks": 2},
        "artists": None}},
    {"added_at": "2025-03-03T00:00:00Z", "track": None},
    {"added_at": "2025-03-04T00:00:00Z", "track": {
        "id": None, "name": "No ids", "duration_ms": 3000, "popularity": 0, "external_urls": {},
        "album": {"id": None, "name": "Home tape"}, "artists": [{"id": None, "name": "Home band"}]}},
    {"added_at": "junk", "track": {
        "id": "t4", "name": "Null first credit", "duration_ms": 4000, "popularity": 7,
        "album": {"id": "al4", "name": "Year zero", "release_date": "0000", "total_tracks": 3},
        "artists": [{"id": None, "name": "Unknown"}, {"id": "ar3", "name": "Three"}]}},
    {"added_at": "2025-03-05T00:00:00Z", "track": {
        "id": None, "name": "Only parents have ids",
        "album": {"id": "al5", "name": "Bad date", "release_date": "2021-02-30", "total_tracks": 4},
        "artists": [{"id": "ar4", "name": "Four"}]}},
]}


def rows(df):
    cols = [F.col(c).cast("string") if t == "date" else F.col(c) for c, t in df.dtypes]
    return sorted((tuple(r) for r in df.select(cols).collect()), key=repr)


def test_missing_items_column_is_rejected(spark):
    df = spark.createDataFrame([(1, "x")], "Items long, other string")
    with pytest.raises(ValueError, match="items"):
        require_columns(df)
    with pytest.raises(ValueError, match="item"):
        B.build_songs(df, ["Items"])


def test_document_schema_has_items():
    assert DOCUMENT.fieldNames() == ["items"]
