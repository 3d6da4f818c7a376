"""Health of the fetch service and of the recorded data.

Page walks (complete, missing, duplicated, late pages), daily run health, and
profiles of anomalies in the items.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunegrid.functions.dates import parse_date_text, parse_instant, utc_date
from tunegrid.functions.items import lead_artist_id
from tunegrid.functions.text import normalised_text
from tunegrid.schema import missing_columns
from tunegrid.sources.pages import first_copies, first_copies_of, page_items, run_walks, walks_of
from tunegrid.sources.tables import read_pages, read_runs, table_path

# Reading one small leaf of every item is enough to know each array's length.
SIZE_ONLY = ["is_local"]


def _count_if(cond) -> F.Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")


def dedup_first_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (run_id, page_no): its earliest copy, its length and how many copies exist."""
    first = first_copies(read_pages(spark, tables_dir, SIZE_ONLY), count_as="copies",
                         columns=["items"])
    return first.select("run_id", "page_no", "fetched_at",
                        F.array_size("items").alias("item_count"), "copies")


def duplicate_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page responses recorded more than once, and whether all copies hold equal items.

    Items are compared by a digest of all their fields, so the pages themselves aren't shuffled.
    """
    items = F.sha2(F.to_json("items", {"ignoreNullFields": "false"}), 256)
    found = read_pages(spark, tables_dir).select("run_id", "page_no", "fetched_at", items.alias("items")).groupBy(
        "run_id", "page_no").agg(
        F.count(F.lit(1)).alias("copies"),
        F.countDistinct("fetched_at").alias("distinct_fetches"),
        F.count("items").alias("__present"),
        F.min("items").alias("__lo"), F.max("items").alias("__hi"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    ).where("copies > 1")
    same = (F.col("__present") == 0) | ((F.col("__present") == F.col("copies")) & F.col("__lo").eqNullSafe(F.col("__hi")))
    return found.select("run_id", "page_no", "copies", "distinct_fetches", same.alias("identical_items"),
                        "first_fetched_at", "last_fetched_at")


def late_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page responses recorded after their run had finished, with how late they were."""
    pages = read_pages(spark, tables_dir, SIZE_ONLY).select("run_id", "page_no", "fetched_at")
    runs = read_runs(spark, tables_dir).select("run_id", "finished_at").where(
        F.col("finished_at").isNotNull())
    late = pages.join(runs, "run_id").where(F.col("fetched_at") > F.col("finished_at")).distinct()
    seconds = F.floor((F.unix_micros("fetched_at") - F.unix_micros("finished_at")) / 1_000_000)
    return late.select("run_id", "page_no", "fetched_at", "finished_at",
                       seconds.cast("bigint").alias("late_seconds"))


def run_page_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fetch run: page rows, distinct pages, expected and missing pages, completeness, items."""
    pages = read_pages(spark, tables_dir, SIZE_ONLY)
    per_page = pages.groupBy("run_id", "page_no").agg(
        F.count(F.lit(1)).alias("copies"),
        F.max(F.ceil(F.try_divide(F.col("total"), F.col("page_limit")))).alias("exp"),
    )
    walks = run_walks(first_copies(pages))
    per_run = per_page.groupBy("run_id").agg(
        F.sum("copies").alias("page_rows"),
        F.count(F.lit(1)).alias("pages"),
        F.greatest(F.coalesce(F.max("exp"), F.lit(1)), F.lit(1)).cast("bigint").alias(
            "expected_pages"))
    below = per_page.join(per_run.select("run_id", "expected_pages"), "run_id").where(
        F.col("page_no") < F.col("expected_pages")).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("__below"))
    per_run = per_run.join(below, "run_id", "left").join(
        walks.select("run_id", "complete", "item_count"), "run_id")
    runs = read_runs(spark, tables_dir).select("run_id", "status")
    out = runs.join(per_run, "run_id", "left")
    return out.select(
        "run_id", "status",
        F.coalesce("page_rows", F.lit(0)).cast("bigint").alias("page_rows"),
        F.coalesce("pages", F.lit(0)).cast("bigint").alias("pages"),
        "expected_pages",
        (F.col("expected_pages") - F.coalesce("__below", F.lit(0))).cast("bigint").alias(
            "missing_pages"),
        F.coalesce("complete", F.lit(False)).alias("complete"),
        F.coalesce("item_count", F.lit(0)).cast("bigint").alias("item_count"),
    )


def runs_daily_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day of run start: runs by status, complete walks, pages and items received."""
    walks = run_walks(first_copies(read_pages(spark, tables_dir, SIZE_ONLY)))
    runs = read_runs(spark, tables_dir).select(
        "run_id", "status", utc_date(F.col("started_at")).alias("day"))
    joined = runs.join(walks.select("run_id", "pages", "item_count", "complete"), "run_id", "left")
    return joined.groupBy("day").agg(
        F.count(F.lit(1)).alias("runs"),
        _count_if(F.col("status") == "succeeded").alias("succeeded"),
        _count_if(F.col("status") == "failed").alias("failed"),
        _count_if(F.col("status") == "running").alias("running"),
        _count_if(F.col("complete")).alias("complete_runs"),
        F.coalesce(F.sum("pages"), F.lit(0)).cast("bigint").alias("pages"),
        F.coalesce(F.sum("item_count"), F.lit(0)).cast("bigint").alias("items"),
    )


def added_at_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: entries whose add time is missing, unparsable, the 1970 placeholder or future."""
    first = first_copies(read_pages(spark, tables_dir, ["added_at"]), columns=["items"])
    items = page_items(first, keep=("fetched_at",))
    text = F.col("item")["added_at"]
    instant = parse_instant(text)
    return items.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("items"),
        _count_if(text.isNull()).alias("missing"),
        _count_if(text.isNotNull() & instant.isNull()).alias("unparsable"),
        _count_if(F.unix_micros(instant) == 0).alias("placeholder"),
        _count_if(instant > F.col("fetched_at")).alias("future"),
    )


NULL_PROFILE_FIELDS = ["added_at", "track", "track_id", "album_id", "artists", "empty_artists",
                       "lead_artist_id", "release_date"]


def column_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many items miss each field, over all items of all runs."""
    paths = ["added_at", "track.id", "track.album.id", "track.album.release_date",
             "track.artists.id"]
    items = page_items(first_copies(read_pages(spark, tables_dir, paths), columns=["items"]))
    item = F.col("item")
    track = item["track"]
    checks = {
        "added_at": item["added_at"].isNull(),
        "track": track.isNull(),
        "track_id": track["id"].isNull(),
        "album_id": track["album"]["id"].isNull(),
        "artists": track["artists"].isNull(),
        "empty_artists": F.coalesce(F.array_size(track["artists"]) == 0, F.lit(False)),
        "lead_artist_id": lead_artist_id(track["artists"]).isNull(),
        "release_date": parse_date_text(track["album"]["release_date"]).isNull(),
    }
    counts = items.agg(F.count(F.lit(1)).alias("total"),
                       *[_count_if(c).alias(n) for n, c in checks.items()])
    stacked = ", ".join(f"'{n}', {n}" for n in NULL_PROFILE_FIELDS)
    return counts.select(
        F.expr(f"stack({len(NULL_PROFILE_FIELDS)}, {stacked}) AS (field, missing)"),
        "total").select("field", F.col("missing").cast("bigint"), F.col("total").cast("bigint"))


def album_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Album ids whose items disagree on name, release-date text or track count."""
    paths = ["track.album.id", "track.album.name", "track.album.release_date",
             "track.album.total_tracks"]
    items = page_items(first_copies(read_pages(spark, tables_dir, paths), columns=["items"]))
    album = F.col("item")["track"]["album"]
    rows = items.select(album["id"].alias("album_id"), album["name"].alias("name"),
                        album["release_date"].alias("release_date"),
                        album["total_tracks"].alias("total_tracks")).where("album_id IS NOT NULL")
    out = rows.groupBy("album_id").agg(
        F.countDistinct("name").alias("names"),
        F.countDistinct("release_date").alias("release_dates"),
        F.countDistinct("total_tracks").alias("total_tracks"))
    return out.where("names > 1 OR release_dates > 1 OR total_tracks > 1")


def artist_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Artist ids credited under more than one exact spelling, with the spellings."""
    first = first_copies(read_pages(spark, tables_dir, ["track.artists.id", "track.artists.name"]),
                         columns=["items"])
    credits = page_items(first).select(
        F.explode(F.col("item")["track"]["artists"]).alias("a")).select(
        F.col("a")["id"].alias("artist_id"), F.col("a")["name"].alias("name")).where(
        "artist_id IS NOT NULL AND name IS NOT NULL")
    spellings = credits.groupBy("artist_id", "name").agg(F.count(F.lit(1)).alias("n"))
    spellings = spellings.withColumn("norm", normalised_text(F.col("name")))
    out = spellings.groupBy("artist_id").agg(
        F.array_sort(F.collect_list("name")).alias("names"),
        F.sum("n").cast("bigint").alias("credits"),
        F.countDistinct("norm").alias("normalised_names"),
        F.count(F.lit(1)).alias("__spellings"))
    return out.where("__spellings >= 2").drop("__spellings")


def assemble_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run's pages concatenated in page order into one document of track ids.

    A document holds one run, so its size is bounded by the API's playlist
    length limit; per page only the id array travels through the shuffle.
    """
    first = first_copies(read_pages(spark, tables_dir, ["track.id"]))
    walks = run_walks(first)
    per_page = first.select(
        "run_id", "page_no",
        F.coalesce(F.transform("items", lambda it: it["track"]["id"]),
                   F.array().cast("array<string>")).alias("ids"))
    docs = per_page.groupBy("run_id").agg(
        F.array_sort(F.collect_list(F.struct("page_no", "ids"))).alias("__pages"))
    return walks.join(docs, "run_id").select(
        "run_id", "playlist_id", "complete", F.col("item_count").cast("bigint"),
        F.flatten(F.col("__pages")["ids"]).alias("track_ids"))


def fetch_playlist_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items of every complete page walk, with position in the run; incomplete runs add none.

    :func:`incomplete_walks` reports the runs left out.
    """
    pages = read_pages(spark, tables_dir, ["added_at", "track.id"])
    complete = walks_of(pages).where("complete").select("run_id")
    items = page_items(first_copies_of(pages, complete), positions=True, keep=("playlist_id",))
    return items.select("run_id", "playlist_id", "page_no", "pos",
                        F.col("item")["added_at"].alias("added_at"),
                        F.col("item")["track"]["id"].alias("track_id"))


def incomplete_walks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs whose page walk is incomplete, with the reason."""
    first = first_copies(read_pages(spark, tables_dir, SIZE_ONLY))
    stats = first.groupBy("run_id").agg(
        F.min("playlist_id").alias("playlist_id"), F.count(F.lit(1)).alias("pages"),
        F.min("page_no").alias("first_page"), F.max("page_no").alias("last_page"),
        _count_if(F.col("next_url").isNull()).alias("ends"),
        F.max(F.when(F.col("next_url").isNull(), F.col("page_no"))).alias("end_page"))
    reason = (F.when(F.col("first_page") != 0, "first page missing")
              .when(F.col("pages") != F.col("last_page") + 1, "gap in pages")
              .when(F.col("ends") == 0, "chain does not reach its last page")
              .when(F.col("ends") > 1, "more than one last page")
              .when(F.col("end_page") != F.col("last_page"), "pages after the last page"))
    return stats.select("run_id", "playlist_id", "pages", reason.alias("reason")).where(
        F.col("reason").isNotNull())


def require_items_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which of the service's tables can feed the table builders (have a top-level ``items``)."""
    rows = []
    for name in ["api_pages", "landed_files", "fetch_runs", "watched_playlists"]:
        # Only the file footer is read: the check looks at column names, not rows.
        missing = missing_columns(spark.read.parquet(table_path(tables_dir, name)).columns)
        rows.append((name, not missing, ", ".join(missing) or None))
    return spark.createDataFrame(rows, "table_name string, accepted boolean, missing string")


__all__ = [
    "added_at_anomalies", "album_conflicts", "artist_name_variants", "assemble_documents",
    "column_null_profile", "dedup_first_by_key", "duplicate_pages", "fetch_playlist_pages",
    "incomplete_walks", "late_pages", "require_items_column",
    "run_page_completeness", "runs_daily_health",
]
