"""Similar playlists and songs listed together, from each playlist's latest complete fetch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunegrid.operators.setsim import minhash_pairs, similar_pairs
from tunegrid.plans.playlists import _current

MIN_TRACKS = 5


def playlist_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(playlist_id, track_id)``: distinct non-NULL track ids of each current playlist."""
    _, items = _current(spark, tables_dir, ["track.id"])
    return items.select("playlist_id", F.col("item")["track"]["id"].alias("track_id")).where(
        "track_id IS NOT NULL").distinct()


def similar_playlists_jaccard(spark: SparkSession, tables_dir: str,
                              threshold: float = 0.5) -> DataFrame:
    """Every pair of playlists (of at least five tracks) with Jaccard >= ``threshold``, exactly."""
    pairs = similar_pairs(playlist_tracks(spark, tables_dir), "playlist_id", "track_id",
                          min_jaccard=threshold, min_size=MIN_TRACKS)
    return pairs.select(F.col("a").alias("playlist_a"), F.col("b").alias("playlist_b"),
                        "common", "jaccard")


def similar_playlists_minhash(spark: SparkSession, tables_dir: str,
                              threshold: float = 0.5) -> DataFrame:
    """Pairs of similar playlists found by MinHash LSH, with their Jaccard similarity.

    Banding finds candidate pairs without comparing every pair; candidates
    are verified, so no pair below ``threshold`` is reported, and any pair at
    0.6 or more is missed with probability below one in a million.
    """
    pairs = minhash_pairs(playlist_tracks(spark, tables_dir), "playlist_id", "track_id",
                          min_size=MIN_TRACKS)
    return pairs.where(F.col("jaccard") >= threshold).select(
        F.col("a").alias("playlist_a"), F.col("b").alias("playlist_b"),
        F.col("jaccard").alias("jaccard_estimate"))


def song_cooccurrence(spark: SparkSession, tables_dir: str, min_playlists: int = 5) -> DataFrame:
    """Pairs of songs listed together in at least ``min_playlists`` current playlists."""
    pairs = similar_pairs(playlist_tracks(spark, tables_dir), "track_id", "playlist_id",
                          min_overlap=min_playlists, min_size=min_playlists)
    return pairs.select(F.col("a").alias("song_a"), F.col("b").alias("song_b"),
                        F.col("common").alias("playlists"))
