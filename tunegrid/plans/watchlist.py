"""The watch list: which playlists a scheduled fetch must visit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunegrid.functions.links import playlist_id_from_link
from tunegrid.sources.tables import read_table


def playlist_id_from_link_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each watched link with the playlist id extracted from it."""
    links = read_table(spark, tables_dir, "watched_playlists")
    return links.select("link_id", "playlist_link",
                        playlist_id_from_link(F.col("playlist_link")).alias("playlist_id"))


def watchlist_playlist_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct playlist ids of active links, so each playlist is requested once."""
    links = read_table(spark, tables_dir, "watched_playlists").where(F.col("active"))
    ids = links.select(playlist_id_from_link(F.col("playlist_link")).alias("playlist_id"),
                       "added_at").where(F.col("playlist_id") != "")
    return ids.groupBy("playlist_id").agg(F.count(F.lit(1)).alias("link_count"),
                                          F.min("added_at").alias("first_added_at"))
