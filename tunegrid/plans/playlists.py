"""Playlists as currently fetched: each playlist is represented by its latest
complete page walk (greatest started_at, then greatest run_id).

Also the changes between consecutive complete fetches of a playlist.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunegrid.functions.dates import parse_date_text, parse_instant, utc_date
from tunegrid.functions.items import lead_artist_id
from tunegrid.sources.pages import current_items, first_copies_of, page_items, walks_of
from tunegrid.sources.tables import read_pages, read_runs


def _count_if(cond) -> F.Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")


def _current(spark: SparkSession, tables_dir: str, paths, positions: bool = False):
    """(chosen runs, their items) for the latest complete run of every playlist."""
    return current_items(read_pages(spark, tables_dir, paths), read_runs(spark, tables_dir),
                         positions=positions)


def playlist_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length, distinct songs, duration, unavailable and local entries and add-date range."""
    paths = ["added_at", "is_local", "track.id", "track.duration_ms"]
    chosen, items = _current(spark, tables_dir, paths)
    track = F.col("item")["track"]
    added = parse_date_text(F.col("item")["added_at"])
    per_run = items.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.countDistinct(track["id"]).alias("distinct_songs"),
        F.sum(track["duration_ms"]).cast("bigint").alias("total_duration_ms"),
        _count_if(track.isNull()).alias("null_tracks"),
        _count_if(F.col("item")["is_local"]).alias("local_tracks"),
        F.min(added).alias("first_added"), F.max(added).alias("last_added"))
    out = chosen.select("playlist_id", "run_id").join(per_run, "run_id", "left")
    return out.select(
        "playlist_id", "run_id",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
          for c in ["items", "distinct_songs"]],
        "total_duration_ms",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ["null_tracks", "local_tracks"]],
        "first_added", "last_added")


def playlist_membership(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current playlist-to-song membership: occurrences, first position, first add date."""
    _, items = _current(spark, tables_dir, ["added_at", "track.id"], positions=True)
    rows = items.select("playlist_id", F.col("item")["track"]["id"].alias("song_id"), "pos",
                        parse_date_text(F.col("item")["added_at"]).alias("added"))
    return rows.where("song_id IS NOT NULL").groupBy("playlist_id", "song_id").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.min("pos").alias("first_pos"),
        F.min("added").alias("first_added"))


def explicit_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of explicit tracks per playlist (repeats counted)."""
    chosen, items = _current(spark, tables_dir, ["track.id", "track.explicit"])
    flag = F.col("item")["track"]["explicit"]
    per_run = items.groupBy("run_id").agg(
        _count_if(F.col("item")["track"].isNotNull() & flag.isNotNull()).alias("tracks"),
        _count_if(flag).alias("explicit_tracks"))
    out = chosen.select("playlist_id", "run_id").join(per_run, "run_id", "left").select(
        "playlist_id",
        F.coalesce("tracks", F.lit(0)).cast("bigint").alias("tracks"),
        F.coalesce("explicit_tracks", F.lit(0)).cast("bigint").alias("explicit_tracks"))
    return out.withColumn("share", F.try_divide(F.col("explicit_tracks"), F.col("tracks"))
                          .cast("double"))


def curator_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per adding user: entries added, playlists touched and range of valid add dates."""
    _, items = _current(spark, tables_dir, ["added_at", "added_by.id", "track.id"])
    rows = items.select("playlist_id", F.col("item")["added_by"]["id"].alias("user_id"),
                        parse_date_text(F.col("item")["added_at"]).alias("added"))
    return rows.where("user_id IS NOT NULL").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.countDistinct("playlist_id").alias("playlists"),
        F.min("added").alias("first_added"), F.max("added").alias("last_added"))


SESSION_GAP = "30 minutes"


def curator_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's additions split into sessions by gaps longer than thirty minutes.

    ``session_window`` shuffles by user, sorts and merges sessions in one
    streaming pass whose sort spills to disk, so memory stays bounded even for
    a very active user (whose additions are one task's sorted stream). A gap
    of exactly thirty minutes keeps the session open.
    """
    _, items = _current(spark, tables_dir, ["added_at", "added_by.id"])
    rows = items.select(F.col("item")["added_by"]["id"].alias("user_id"),
                        parse_instant(F.col("item")["added_at"]).alias("ts")).where(
        "user_id IS NOT NULL AND ts IS NOT NULL")
    sessions = rows.groupBy("user_id", F.session_window("ts", SESSION_GAP)).agg(
        F.min("ts").alias("session_start"), F.max("ts").alias("session_end"),
        F.count(F.lit(1)).alias("items"))
    return sessions.select("user_id", "session_start", "session_end", "items")


def playlist_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running size of each playlist by the date entries were added."""
    _, items = _current(spark, tables_dir, ["added_at"])
    per_day = items.select("playlist_id", parse_date_text(F.col("item")["added_at"]).alias(
        "added_date")).where("added_date IS NOT NULL").groupBy("playlist_id", "added_date").agg(
        F.count(F.lit(1)).alias("added"))
    w = Window.partitionBy("playlist_id").orderBy("added_date").rowsBetween(
        Window.unboundedPreceding, 0)
    return per_day.withColumn("cumulative", F.sum("added").over(w).cast("bigint"))


def release_to_add_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days from release to playlist add, per playlist (mean, min, max)."""
    _, items = _current(spark, tables_dir, ["added_at", "track.album.release_date"])
    lag = F.datediff(parse_date_text(F.col("item")["added_at"]),
                     parse_date_text(F.col("item")["track"]["album"]["release_date"]))
    rows = items.select("playlist_id", lag.alias("lag")).where("lag IS NOT NULL")
    return rows.groupBy("playlist_id").agg(
        F.count(F.lit(1)).alias("items_with_lag"),
        F.avg("lag").cast("double").alias("avg_lag_days"),
        F.min("lag").cast("int").alias("min_lag_days"),
        F.max("lag").cast("int").alias("max_lag_days"))


def _top_by_reach(pairs: DataFrame, key: str, n: int) -> DataFrame:
    reach = pairs.distinct().groupBy(key).agg(F.count(F.lit(1)).alias("playlists"))
    # A global top-n: each partition keeps its best n before one small merge.
    top = reach.orderBy(F.desc("playlists"), F.asc(key)).limit(n)
    w = Window.orderBy(F.desc("playlists"), F.asc(key))
    return top.select(F.row_number().over(w).alias("rank"), key, "playlists")


def top_songs_by_reach(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` songs found in the most playlists (ties by song id)."""
    _, items = _current(spark, tables_dir, ["track.id"])
    pairs = items.select("playlist_id", F.col("item")["track"]["id"].alias("song_id")).where(
        "song_id IS NOT NULL")
    return _top_by_reach(pairs, "song_id", n)


def top_artists_by_reach(spark: SparkSession, tables_dir: str, n: int = 50) -> DataFrame:
    """The ``n`` lead artists heard in the most playlists (ties by artist id)."""
    _, items = _current(spark, tables_dir, ["track.artists.id"])
    pairs = items.select("playlist_id", lead_artist_id(F.col("item")["track"]["artists"]).alias(
        "artist_id")).where("artist_id IS NOT NULL")
    return _top_by_reach(pairs, "artist_id", n)


def approx_duration_quantiles(spark: SparkSession, tables_dir: str,
                              accuracy: int = 10_000) -> DataFrame:
    """Median and 90th-percentile track duration per playlist (Greenwald-Khanna sketch).

    ``percentile_approx`` keeps a mergeable sketch per partition and key, so
    a long playlist never has to be sorted in one task; ``accuracy`` bounds
    the rank error to 1/accuracy of the items.
    """
    _, items = _current(spark, tables_dir, ["track.duration_ms"])
    rows = items.select("playlist_id", F.col("item")["track"]["duration_ms"].alias("d")).where(
        "d IS NOT NULL")
    q = F.percentile_approx("d", [0.5, 0.9], accuracy)
    return rows.groupBy("playlist_id").agg(F.count(F.lit(1)).alias("items"), q.alias("q")).select(
        "playlist_id", "items", F.col("q")[0].cast("double").alias("p50_ms"),
        F.col("q")[1].cast("double").alias("p90_ms"))


def _complete_run_sets(spark: SparkSession, tables_dir: str):
    """(consecutive complete-run pairs per playlist, distinct (run_id, track_id) of those runs)."""
    pages = read_pages(spark, tables_dir, ["track.id"])
    runs = read_runs(spark, tables_dir).select("run_id", "started_at")
    done = walks_of(pages).where("complete").select("run_id", "playlist_id").join(runs, "run_id")
    w = Window.partitionBy("playlist_id").orderBy("started_at", "run_id")
    pairs = done.select("playlist_id", "run_id", "started_at",
                        F.lag("run_id").over(w).alias("prev_run_id")).where(
        "prev_run_id IS NOT NULL")
    sets = page_items(first_copies_of(pages, done)).select(
        "run_id", F.col("item")["track"]["id"].alias("track_id")).where(
        "track_id IS NOT NULL").distinct()
    return pairs, sets


def playlist_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracks added to and removed from each playlist between consecutive complete fetches."""
    pairs, sets = _complete_run_sets(spark, tables_dir)
    pairs = pairs.select("playlist_id", "run_id", "prev_run_id")
    later = sets.join(pairs, "run_id")
    added = later.join(sets.withColumnRenamed("run_id", "prev_run_id"),
                       ["prev_run_id", "track_id"], "left_anti").withColumn("change", F.lit("added"))
    earlier = sets.withColumnRenamed("run_id", "prev_run_id").join(pairs, "prev_run_id")
    removed = earlier.join(sets, ["run_id", "track_id"], "left_anti").withColumn(
        "change", F.lit("removed"))
    cols = ["playlist_id", "run_id", "prev_run_id", "track_id", "change"]
    return added.select(cols).unionByName(removed.select(cols))


def playlist_churn_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per playlist and UTC day: fetches compared, tracks added and removed."""
    pairs, _ = _complete_run_sets(spark, tables_dir)
    diff = playlist_diff(spark, tables_dir)
    per_run = diff.groupBy("run_id").agg(
        _count_if(F.col("change") == "added").alias("added"),
        _count_if(F.col("change") == "removed").alias("removed"))
    rows = pairs.select("playlist_id", "run_id", utc_date(F.col("started_at")).alias("day")).join(
        per_run, "run_id", "left")
    return rows.groupBy("playlist_id", "day").agg(
        F.count(F.lit(1)).alias("compared_runs"),
        F.coalesce(F.sum("added"), F.lit(0)).cast("bigint").alias("added"),
        F.coalesce(F.sum("removed"), F.lit(0)).cast("bigint").alias("removed"))
