"""Entity tables and item-level views over all recorded page responses.

Every job takes ``(spark, tables_dir)``: a folder holding the service's Parquet
tables (``api_pages.parquet``, ``fetch_runs.parquet``, ...).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunegrid.functions.dates import parse_date_text
from tunegrid.functions.items import lead_artist_id
from tunegrid.plans import builders as B
from tunegrid.sources.pages import ITEM_ORDER, first_copies, page_items
from tunegrid.sources.tables import read_pages


def canonical_items(spark: SparkSession, tables_dir: str, item_paths=None,
                    positions: bool = False) -> DataFrame:
    """Items of all runs from the earliest copy of every page (see ``sources.pages``)."""
    first = first_copies(read_pages(spark, tables_dir, item_paths), columns=["items"])
    return page_items(first, positions=positions)


def albums_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """albums: one row per album id over all items, first occurrence by (run_id, pos)."""
    return B.build_albums(canonical_items(spark, tables_dir, B.ALBUM_PATHS), ITEM_ORDER)


def artists_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """artists: one row per non-NULL credited artist id, first by (run_id, pos, credit)."""
    return B.build_artists(canonical_items(spark, tables_dir, B.ARTIST_PATHS), ITEM_ORDER)


def songs_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """songs: one row per non-NULL track id with album and lead artist."""
    return B.build_songs(canonical_items(spark, tables_dir, B.SONG_PATHS), ITEM_ORDER)


def entity_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """All three tables from one read of the pages (share it with ``persist`` if reused)."""
    items = canonical_items(spark, tables_dir, B.ALL_PATHS)
    return {name: build(items, ITEM_ORDER) for name, build in B.BUILDERS.items()}


def unnest_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per item of every run, complete or not, with run, position and page."""
    items = canonical_items(spark, tables_dir, ["added_at", "track.id"], positions=True)
    return items.select(
        "run_id", "pos", "page_no", F.col("item")["added_at"].alias("added_at"),
        F.col("item")["track"].isNotNull().alias("has_track"),
        F.col("item")["track"]["id"].alias("track_id"))


def unnest_artist_credits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per credit of every item, one placeholder row for items without credits."""
    items = canonical_items(spark, tables_dir, ["track.artists"], positions=True)
    rows = B.credits(items, ["run_id", "pos"], keep_empty=True)
    credit = F.col("credit")
    return rows.select(
        "run_id", "pos", F.col("credit_pos").cast("int").alias("credit_pos"),
        credit["id"].alias("artist_id"), credit["name"].alias("artist_name"),
        credit["external_urls"]["web"].alias("external_url"))


def primary_artist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lead artist id (credit index 0) of every item."""
    items = canonical_items(spark, tables_dir, ["track.artists.id"], positions=True)
    return items.select("run_id", "pos",
                        lead_artist_id(F.col("item")["track"]["artists"]).alias("artist_id"))


def parse_release_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct release-date text of all items (NULL included) with its parsed date."""
    pages = read_pages(spark, tables_dir, ["track.album.release_date"])
    raw = pages.select(F.explode("items").alias("item")).select(
        F.col("item")["track"]["album"]["release_date"].alias("release_date_raw")).distinct()
    return raw.select("release_date_raw",
                      parse_date_text(F.col("release_date_raw")).alias("release_date"))


def parse_added_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct added_at text of all items (NULL included) with the date as written."""
    pages = read_pages(spark, tables_dir, ["added_at"])
    raw = pages.select(F.explode("items").alias("item")).select(
        F.col("item")["added_at"].alias("added_at")).distinct()
    return raw.select("added_at", parse_date_text(F.col("added_at")).alias("added_date"))


def song_artist_credits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bridge table: each song (its first item) to every credited artist, with credit order."""
    items = canonical_items(spark, tables_dir, ["track.id", "track.artists.id"])
    firsts = items.where(F.col("item")["track"]["id"].isNotNull()).select(
        F.col("item")["track"]["id"].alias("song_id"), F.struct(*ITEM_ORDER).alias("o"),
        F.col("item")["track"]["artists"].alias("artists"))
    from tunegrid.operators import first_by_key

    firsts = first_by_key(firsts, ["song_id"], ["o"])
    return firsts.select("song_id", F.posexplode("artists").alias("credit_pos", "a")).where(
        F.col("a")["id"].isNotNull()).select(
        "song_id", F.col("credit_pos").cast("int").alias("credit_pos"),
        F.col("a")["id"].alias("artist_id"))
