"""Chart history: how long songs stay in a playlist without a break."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunegrid.sources.pages import first_copies_of, page_items, walks_of
from tunegrid.sources.tables import read_pages, read_runs


def unbroken_stays(fetches: DataFrame, songs: DataFrame) -> DataFrame:
    """Longest series of a playlist's fetches that all hold a song.

    ``fetches`` has ``(playlist_id, run_id, started_at)``, ``songs`` ``(run_id, song_id,
    position)`` in any number of rows. Fetches are numbered within their playlist; within
    a series, that number and a song's own count grow together, so their difference names
    the series. Windows hold one row for each fetch, never a playlist's songs.
    """
    order = Window.partitionBy("playlist_id").orderBy("started_at", "run_id")
    numbered = fetches.withColumn("number", F.row_number().over(order))
    last = numbered.groupBy("playlist_id").agg(F.max("number").alias("latest"))
    seen = songs.groupBy("run_id", "song_id").agg(F.min("position").alias("position")).join(numbered, "run_id")
    own = F.row_number().over(Window.partitionBy("playlist_id", "song_id").orderBy("number"))
    stays = seen.withColumn("series", F.col("number") - own).groupBy("playlist_id", "song_id", "series").agg(
        F.min_by(F.struct("run_id", "started_at"), "number").alias("first"),
        F.max_by(F.struct("run_id", "started_at"), "number").alias("last"),
        F.count(F.lit(1)).alias("fetches"), F.min("position").alias("best_position"), F.max("number").alias("number"))
    return stays.join(last, "playlist_id").select(
        "playlist_id", "song_id", F.col("first.run_id").alias("first_run_id"), F.col("last.run_id").alias("last_run_id"),
        F.col("first.started_at").alias("entered_at"), F.col("last.started_at").alias("last_seen_at"), "fetches",
        F.col("best_position").cast("bigint").alias("best_position"), (F.col("number") < F.col("latest")).alias("ended"))


def playlist_song_stays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every unbroken stay of a song in a playlist over its complete fetches."""
    pages = read_pages(spark, tables_dir, ["track.id"])
    fetches = walks_of(pages).where("complete").select("run_id", "playlist_id").join(
        read_runs(spark, tables_dir).select("run_id", "started_at"), "run_id")
    songs = page_items(first_copies_of(pages, fetches), positions=True).select(
        "run_id", F.col("item")["track"]["id"].alias("song_id"), (F.col("pos") + 1).alias("position"))
    return unbroken_stays(fetches, songs.where("song_id IS NOT NULL"))
