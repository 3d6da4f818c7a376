"""Scalar helpers: same answers with ANSI on or off and in any session time zone."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tunegrid.functions import (day_start_epoch_ms, lead_artist_id, normalise, parse_date_text,
                                parse_instant, playlist_id_from_link, stamp_to_epoch_ms,
                                utc_date, utc_stamp, week_monday)

DATES = [
    ("2020-05-17", "2020-05-17"), ("2020-05", "2020-05-01"), ("2020", "2020-01-01"),
    ("0000", "0000-01-01"), ("2025-03-01T23:59:59Z", "2025-03-01"),
    ("2025-03-01T23:30:00-08:00", "2025-03-01"), ("2025-03-01 10:00", "2025-03-01"),
    ("0000-00-00", None), ("2021-02-30", None), ("20200517", None), ("junk", None), ("", None),
    (None, None), ("2020-5-17", None), (" 2020-05-17", None), ("1500-01-01", "1500-01-01"),
]


@pytest.fixture(params=["true", "false"])
def ansi(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", before)


def test_parse_date_text(spark, ansi):
    df = spark.createDataFrame([(t,) for t, _ in DATES], "t string")
    got = dict(df.select("t", parse_date_text(F.col("t")).cast("string")).collect())
    assert got == dict(DATES)


def test_parse_instant(spark, ansi):
    df = spark.createDataFrame([("2025-03-01T23:30:00-08:00",), ("1970-01-01T00:00:00Z",),
                                ("2025-03-01",), ("junk",), (None,)], "t string")
    got = [r[0] for r in df.select(F.unix_micros(parse_instant(F.col("t")))).collect()]
    assert got == [1740900600000000, 0, None, None, None]


def test_utc_helpers_ignore_session_zone(spark):
    for zone in ["UTC", "Asia/Tokyo", "America/Los_Angeles"]:
        spark.conf.set("spark.sql.session.timeZone", zone)
        row = spark.sql("SELECT timestamp_micros(1740871800000000) AS ts").select(
            utc_date(F.col("ts")).cast("string"), utc_stamp(F.col("ts")),
            stamp_to_epoch_ms(F.lit("20250301_233000")),
            day_start_epoch_ms(F.to_date(F.lit("2025-03-01")))).first()
        assert tuple(row) == ("2025-03-01", "20250301_233000", 1740871800000, 1740787200000)
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")


def test_week_monday(spark):
    df = spark.createDataFrame([("2025-03-02",), ("2025-03-03",), ("2025-03-09",)], "d string")
    got = [r[0] for r in df.select(week_monday(F.to_date("d")).cast("string")).collect()]
    assert got == ["2025-02-24", "2025-03-03", "2025-03-03"]


LINKS = [
    ("https://h/playlist/abc?si=1", "abc"), ("https://h/playlist/abc", "abc"), ("abc", "abc"),
    ("https://h/playlist/abc/", ""), ("https://h/playlist/abc?x=a/b", "b"),
    ("https://h/playlist/abc#f", "abc#f"), ("svc:playlist:abc", "svc:playlist:abc"),
    (" https://h/playlist/abc?si=1 ", "abc"),
]


def test_playlist_id_from_link(spark):
    df = spark.createDataFrame([(k,) for k, _ in LINKS], "link string")
    got = [r[0] for r in df.select(playlist_id_from_link(F.col("link"))).collect()]
    assert got == [v for _, v in LINKS]


def test_lead_artist_id_never_fails(spark, ansi):
    df = spark.sql("""SELECT * FROM VALUES
        (array(named_struct('id', 'a'), named_struct('id', 'b'))),
        (array(named_struct('id', CAST(NULL AS STRING)), named_struct('id', 'b'))),
        (CAST(array() AS array<struct<id: string>>)), (NULL) AS t(artists)""")
    got = [r[0] for r in df.select(lead_artist_id(F.col("artists"))).collect()]
    assert got == ["a", None, None, None]


def test_normalise():
    assert normalise("  Café  ") == normalise("CAFÉ") == "café"
    assert normalise("Ｃａｆé") == "café"  # full-width letters
    assert normalise("a \t\n b") == "a b"
    assert normalise("Straße") == "strasse"
    assert normalise(None) is None
