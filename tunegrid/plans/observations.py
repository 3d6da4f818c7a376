"""What the fetch runs observed over time.

An observation is an item of a run recorded in ``fetch_runs``; its day is the
UTC date of the run's start. Popularity series, weekly artist popularity,
approximate daily distinct songs and heavy hitters, and the two slowly
changing song dimensions (type-2 history and latest-value upsert).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunegrid.functions.dates import week_monday
from tunegrid.functions.items import lead_artist_id
from tunegrid.operators import first_by_key
from tunegrid.sinks.publish import nothing_written
from tunegrid.sources.pages import ITEM_ORDER, first_copies, observed_items
from tunegrid.sources.tables import read_pages, read_runs


def observations(spark: SparkSession, tables_dir: str, paths) -> DataFrame:
    """Items of all recorded runs with ``started_at`` and UTC ``day``."""
    first = first_copies(read_pages(spark, tables_dir, paths), columns=["items"])
    return observed_items(first, read_runs(spark, tables_dir))


def popularity_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per song and day: runs observing it and the popularity range seen."""
    obs = observations(spark, tables_dir, ["track.id", "track.popularity"])
    rows = obs.select(F.col("item")["track"]["id"].alias("song_id"), "day", "run_id",
                      F.col("item")["track"]["popularity"].alias("p")).where("song_id IS NOT NULL")
    return rows.groupBy("song_id", "day").agg(
        F.countDistinct("run_id").alias("runs"),
        F.min("p").alias("popularity_min"), F.max("p").alias("popularity_max"))


def popularity_jumps(spark: SparkSession, tables_dir: str, threshold: int = 10) -> DataFrame:
    """Songs whose daily popularity moved by at least ``threshold`` between observed days."""
    obs = observations(spark, tables_dir, ["track.id", "track.popularity"])
    daily = obs.select(F.col("item")["track"]["id"].alias("song_id"), "day",
                       F.col("item")["track"]["popularity"].alias("p")).where(
        "song_id IS NOT NULL AND p IS NOT NULL").groupBy("song_id", "day").agg(
        F.max("p").alias("popularity"))
    # One row per observed day: a song's window is bounded by the calendar.
    w = Window.partitionBy("song_id").orderBy("day")
    paired = daily.select("song_id", "day", "popularity",
                          F.lag("day").over(w).alias("prev_day"),
                          F.lag("popularity").over(w).alias("prev_popularity"))
    change = F.col("popularity") - F.col("prev_popularity")
    return paired.where(F.abs(change) >= threshold).select(
        "song_id", "day", "prev_day", "popularity", "prev_popularity", change.alias("change"))


def artist_popularity_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly (Monday, UTC) average popularity of each lead artist's songs."""
    obs = observations(spark, tables_dir, ["track.id", "track.popularity", "track.artists.id"])
    track = F.col("item")["track"]
    rows = obs.select(lead_artist_id(track["artists"]).alias("artist_id"),
                      week_monday(F.col("day")).alias("week_start"),
                      track["id"].alias("song_id"), track["popularity"].alias("p")).where(
        "artist_id IS NOT NULL AND p IS NOT NULL")
    return rows.groupBy("artist_id", "week_start").agg(
        F.count(F.lit(1)).alias("observations"),
        F.countDistinct("song_id").alias("songs"),
        F.avg("p").cast("double").alias("avg_popularity"))


def approx_distinct_songs_daily(spark: SparkSession, tables_dir: str,
                                rsd: float = 0.01) -> DataFrame:
    """Per day, a HyperLogLog++ estimate of the distinct songs observed.

    The sketch is built per partition and merged, so no day's song set is
    ever shuffled; ``rsd`` is the relative standard deviation of the estimate.
    """
    obs = observations(spark, tables_dir, ["track.id"])
    return obs.groupBy("day").agg(
        F.approx_count_distinct(F.col("item")["track"]["id"], rsd).cast("double").alias(
            "songs_estimate"))


def approx_heavy_songs(spark: SparkSession, tables_dir: str, min_share: float = 0.001) -> DataFrame:
    """Songs making up at least ``min_share`` of all observed entries with a track id.

    Counting per song is a partially aggregated shuffle of one row per
    (partition, song), so the shares are exact; they meet any error bound an
    estimate would be held to.
    """
    obs = observations(spark, tables_dir, ["track.id"])
    songs = obs.select(F.col("item")["track"]["id"].alias("song_id")).where("song_id IS NOT NULL")
    counts = songs.groupBy("song_id").agg(F.count(F.lit(1)).alias("n"))
    total = songs.agg(F.count(F.lit(1))).scalar()
    shares = counts.select("song_id", (F.col("n") / total).alias("share_estimate"))
    return shares.where(F.col("share_estimate") >= min_share)


# Song attributes tracked by the type-2 history.
SCD2_COLUMNS = ["song_name", "duration_ms", "album_id", "artist_id"]


def daily_song_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (song_id, day): the first observation's values in (run_id, pos) order."""
    obs = observations(spark, tables_dir, ["track.id", "track.name", "track.duration_ms",
                                           "track.popularity", "track.album.id",
                                           "track.artists.id"])
    track = F.col("item")["track"]
    rows = obs.where(track["id"].isNotNull()).select(
        track["id"].alias("song_id"), "day", F.struct(*ITEM_ORDER).alias("__o"),
        track["name"].alias("song_name"), track["duration_ms"].alias("duration_ms"),
        track["popularity"].alias("popularity"), track["album"]["id"].alias("album_id"),
        lead_artist_id(track["artists"]).alias("artist_id"))
    return first_by_key(rows, ["song_id", "day"], ["__o"]).drop("__o")


def scd2_from_days(days: DataFrame) -> DataFrame:
    """Type-2 history from daily rows ``(song_id, day, *SCD2_COLUMNS)`` in one pass.

    A version opens on a song's first day and on every day whose tracked
    values differ (NULLs equal) from the previous observed day. Each song's
    window holds one row per observed day, so it is bounded by the calendar.
    """
    w = Window.partitionBy("song_id").orderBy("day")
    tracked = F.struct(*SCD2_COLUMNS)
    opened = days.select("song_id", "day", *SCD2_COLUMNS,
                         F.lag(tracked).over(w).alias("__prev")).where(
        F.col("__prev").isNull() | ~F.col("__prev").eqNullSafe(tracked))
    nxt = F.lead("day").over(Window.partitionBy("song_id").orderBy("day"))
    return opened.select(
        "song_id", F.col("day").alias("valid_from"), F.date_sub(nxt, 1).alias("valid_to"),
        *SCD2_COLUMNS).withColumn("is_current", F.col("valid_to").isNull())


def merge_scd2_day(history: DataFrame, day_rows: DataFrame) -> DataFrame:
    """Apply one day's rows ``(song_id, day, *SCD2_COLUMNS)`` to a type-2 history.

    Days must be applied in order. A song whose current version started on or
    after the day is left alone, so re-applying a day already merged changes
    nothing. A changed song gets its current version closed the day before and
    a new current version.
    """
    tracked = F.struct(*SCD2_COLUMNS)
    current = history.where("is_current").select(
        "song_id", F.col("valid_from").alias("__from"), tracked.alias("__cur"))
    incoming = day_rows.select("song_id", "day", tracked.alias("__new")).join(
        current, "song_id", "left")
    opens = incoming.where(
        F.col("__from").isNull()
        | ((F.col("day") > F.col("__from")) & ~F.col("__cur").eqNullSafe(F.col("__new"))))
    closing = opens.where(F.col("__from").isNotNull()).select(
        "song_id", "__from", F.date_sub("day", 1).alias("__to"))
    kept = history.join(closing, (history.song_id == closing.song_id)
                        & (history.valid_from == closing["__from"]), "left").select(
        history.song_id, "valid_from",
        F.when(F.col("__to").isNotNull(), F.col("__to")).otherwise(F.col("valid_to")).alias(
            "valid_to"),
        *SCD2_COLUMNS)
    new = opens.select("song_id", F.col("day").alias("valid_from"),
                       F.lit(None).cast("date").alias("valid_to"),
                       *[F.col("__new")[c].alias(c) for c in SCD2_COLUMNS])
    return kept.unionByName(new).withColumn("is_current", F.col("valid_to").isNull())


def songs_scd2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type-2 history of song name, duration, album and lead artist across fetch days."""
    return scd2_from_days(daily_song_rows(spark, tables_dir).select(
        "song_id", "day", *SCD2_COLUMNS))


UPSERT_COLUMNS = ["song_name", "popularity", "album_id", "artist_id"]


def upsert_from_days(days: DataFrame) -> DataFrame:
    """Cumulative songs dimension from daily rows: latest day's values, first and last day."""
    return days.groupBy("song_id").agg(
        F.max_by(F.struct(*UPSERT_COLUMNS), "day").alias("__v"),
        F.min("day").alias("first_seen"), F.max("day").alias("last_seen")).select(
        "song_id", *[F.col("__v")[c].alias(c) for c in UPSERT_COLUMNS], "first_seen", "last_seen")


def merge_songs_day(table: DataFrame, day_rows: DataFrame) -> DataFrame:
    """Merge one day's rows ``(song_id, day, *UPSERT_COLUMNS)`` into the songs dimension.

    New ids are inserted; known ids take the day's values when the day is not
    older than their last_seen. Re-merging a day already applied changes nothing.
    """
    new = day_rows.select("song_id", F.col("day").alias("__day"),
                          F.struct(*UPSERT_COLUMNS).alias("__new"))
    old = table.select("song_id", F.struct(*UPSERT_COLUMNS).alias("__old"), "first_seen",
                       "last_seen")
    both = old.join(new, "song_id", "full_outer")
    newer = F.col("__day").isNotNull() & (F.col("last_seen").isNull()
                                          | (F.col("__day") >= F.col("last_seen")))
    values = F.when(newer, F.col("__new")).otherwise(F.col("__old"))
    return both.select(
        "song_id", *[values[c].alias(c) for c in UPSERT_COLUMNS],
        F.least("first_seen", "__day").alias("first_seen"),
        F.greatest("last_seen", "__day").alias("last_seen"))


def songs_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative songs dimension after merging every fetch day in order."""
    return upsert_from_days(daily_song_rows(spark, tables_dir).select(
        "song_id", "day", *UPSERT_COLUMNS))


def apply_day(spark: SparkSession, table_root: str, day, day_rows: DataFrame, merge,
              empty: DataFrame) -> str:
    """Merge one day into the persistent table kept under ``table_root``; return its path.

    The table is a series of versions ``<table_root>/as_of=<day>``, each the
    full state after that day. Applying ``day`` reads the latest version
    before it (``empty`` when there is none), merges ``day_rows`` with
    ``merge`` (:func:`merge_scd2_day` or :func:`merge_songs_day`) and writes
    the version for ``day``, so re-applying a day rewrites the same version
    from the same input and changes nothing, and no path is read and
    overwritten at once.
    """
    import datetime as dt

    from pyspark.errors import AnalysisException

    try:
        versions = spark.read.parquet(table_root).select("as_of").distinct()
        before = versions.where(F.col("as_of") < F.lit(day)).agg(F.max("as_of")).first()[0]
    except AnalysisException as error:
        if not nothing_written(error):
            raise
        before = None
    if before is None:
        current = empty
    else:
        stamp = before.isoformat() if isinstance(before, dt.date) else str(before)
        current = spark.read.schema(empty.schema).parquet(f"{table_root}/as_of={stamp}")
    out = f"{table_root}/as_of={day.isoformat() if isinstance(day, dt.date) else day}"
    merge(current, day_rows).select(empty.columns).write.mode("overwrite").parquet(out)
    return out


def read_latest(spark: SparkSession, table_root: str, schema) -> DataFrame:
    """The latest version of a table kept by :func:`apply_day`."""
    latest = spark.read.parquet(table_root).agg(F.max("as_of")).first()[0]
    return spark.read.schema(schema).parquet(f"{table_root}/as_of={latest.isoformat()}")
