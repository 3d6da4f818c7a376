"""The ingestion pipeline end to end, and the jobs around landing and publishing.

``run_pipeline`` is the whole service as one Spark application: take the
complete page walks of recorded fetch runs, assemble one document per run,
land it as raw JSON, read the landed documents back with the fixed schema,
build albums, artists and songs per daily snapshot, and publish them.
"""

from __future__ import annotations

import calendar
import datetime as dt
import math
import re
import time
from collections import Counter
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunegrid import schema as S
from tunegrid.functions.dates import parse_date_text, stamp_to_epoch_ms, utc_stamp
from tunegrid.operators import first_by_key
from tunegrid.plans import builders as B
from tunegrid.plans.catalog import canonical_items
from tunegrid.plans.watchlist import watchlist_playlist_ids
from tunegrid.session import work_dir
from tunegrid.sinks import landing, publish as P
from tunegrid.sinks.cleanup import remove_folder
from tunegrid.sinks.tables import read_written, write_parquet_dates, write_table
from tunegrid.sources import landed as L
from tunegrid.sources.fetch import fetch_pages, last_attempts
from tunegrid.sources.pages import first_copies, walks_of
from tunegrid.sources.recorded import fetch_recorded
from tunegrid.sources.tables import read_pages, read_runs, read_table, table_path

DAY_MS = 86_400_000


# Documents of a day go into one file for each so many of its pages. A task sorts about as many, some 100 MB.
PAGES_A_FILE = 1_000
# A task builds the rows of about so many landed files.
FILES_A_TASK = 2
# A list of up to so many runs is sent to every task, so that the pages needn't be shuffled to find their runs.
BROADCAST_RUNS = 1 << 22


def assemble(pages: DataFrame, walks: DataFrame, runs: DataFrame) -> DataFrame:
    """One document per complete run: ``run_id, playlist_id, stamp, items``, ready to be landed.

    Pages are concatenated in page order with duplicate entries kept; ``items`` holds
    the JSON text of each page's entries. One document holds one playlist, so its size is
    bounded by the API's playlist length limit, not by the data. Items are shuffled
    once, as text, to the task that writes them: the documents of a day lie together,
    a day with many pages in several files. Tasks grow in number with the pages, not in size.
    """
    runs = walks.where("complete").select("run_id", "pages").join(
        runs.select("run_id", utc_stamp(F.col("started_at")).alias("stamp")), "run_id").withColumn(
        "day", F.coalesce(F.substring("stamp", 1, 8), F.lit("")))
    count, n_pages = runs.agg(F.count(F.lit(1)), F.sum("pages")).first()
    # One row for each day; its files are numbered on from those of the days before.
    days = runs.groupBy("day").agg(F.ceil(F.sum("pages") / PAGES_A_FILE).alias("files")).withColumn(
        "before", F.sum("files").over(Window.orderBy("day")) - F.col("files"))
    runs = runs.join(F.broadcast(days), "day").select(
        "run_id", "stamp", (F.col("before") + F.pmod(F.xxhash64("run_id"), "files")).cast("int").alias("file"))
    text = F.to_json("items", landing.JSON_OPTIONS)
    entries = F.nullif(F.substring(text, F.lit(2), F.length(text) - 2), F.lit(""))
    found = pages.join(F.broadcast(runs) if count <= BROADCAST_RUNS else runs, "run_id").select(
        "file", "run_id", "stamp", "page_no", "fetched_at", "playlist_id", entries.alias("entries"))
    dealt = found.repartitionById(math.ceil((n_pages or 1) / PAGES_A_FILE), F.col("file"))
    return first_by_key(dealt, ["file", "run_id", "stamp", "page_no"], ["fetched_at"]).groupBy("file", "run_id", "stamp").agg(
        F.min("playlist_id").alias("playlist_id"),
        F.array_sort(F.collect_list(F.struct("page_no", "entries"))).alias("pages")).select(
        "run_id", "playlist_id", "stamp", F.filter("pages.entries", lambda page: page.isNotNull()).alias("items"))


def skipped_runs(walks: DataFrame, runs: DataFrame) -> DataFrame:
    """Runs that are not published, with the reason."""
    both = walks.select("run_id", "complete", F.lit(True).alias("has_pages")).join(
        runs.select("run_id", F.lit(True).alias("recorded")), "run_id", "full_outer")
    reason = (F.when(F.col("recorded").isNull(), "run not in fetch_runs")
              .when(F.col("has_pages").isNull(), "no pages received")
              .when(~F.col("complete"), "incomplete page walk"))
    return both.select("run_id", reason.alias("reason")).where("reason IS NOT NULL")


@dataclass
class PipelineResult:
    landing_dir: str
    publish_root: str
    snapshots: list[int]
    skipped: DataFrame
    manifest: DataFrame


DOCUMENT_KEYS = T.StructType([T.StructField("run_id", T.LongType()), T.StructField("playlist_id", T.StringType())])


def _report(reports: dict[str, DataFrame], root: str, batch: str) -> dict[str, DataFrame]:
    """Write each report to a folder of this call and return it as read back."""
    for name, report in reports.items():
        path = f"{root}/{name}/{batch}"
        report.write.parquet(path)
        reports[name] = report.sparkSession.read.schema(report.schema).parquet(path)
    return reports


def run_pipeline(spark: SparkSession, pages: DataFrame, runs: DataFrame,
                 root: str) -> PipelineResult:
    """Land every complete run and publish daily snapshots of the three tables under ``root``.

    ``snapshot_ms`` is 00:00 UTC of the run's start date; runs of one day form
    one snapshot, built independently of every other snapshot. Each call lands in
    a folder of its own, and a day it touches is built anew from all documents
    landed for that day, the latest of each run, so earlier runs stay published; other
    days are not read. A day whose runs have no items gets empty tables. The runs left out
    and the published files are recorded under ``<root>/skipped`` and
    ``<root>/manifest``, in a folder per call.
    """
    walks = walks_of(pages)
    batch = f"batch={time.time_ns():020d}"
    landing_dir, publish_root = f"{root}/landing", f"{root}/published"
    paths = landing.land_documents(assemble(pages, walks, runs), f"{landing_dir}/{batch}", dealt=True)
    days = sorted({found[1] for path in paths if (found := re.search(r"/fetch_date=([0-9-]+)/", path))})
    snapshots = [calendar.timegm(time.strptime(day, "%Y-%m-%d")) * 1000 for day in days]
    if days:
        landed = landing.read_landed(spark, [f"{landing_dir}/batch=*/fetch_date={day}" for day in days],
                                     T.ArrayType(S.ITEM), DOCUMENT_KEYS)
        landed = landed.withColumn("batch", F.regexp_extract("file_path", "/batch=([^/]+)/", 1)).withColumn(
            "snapshot_ms", F.floor(stamp_to_epoch_ms(F.col("stamp")) / DAY_MS) * DAY_MS)
        files = [re.search(r"/(batch=[^/]+)/fetch_date=([0-9-]+)/", path).groups() for path in landed.inputFiles()]
        if len({batch for batch, _ in files}) > 1:
            # One row per landed document, without its items.
            latest = landed.groupBy("run_id").agg(F.max("batch").alias("batch"))
            landed = landed.join(latest, ["run_id", "batch"], "left_semi")
        # A day's rows are spread over as many tasks as it has files.
        spread = Counter(day for _, day in files)
        parts = spark.createDataFrame([(ms, spread[day]) for ms, day in zip(snapshots, days)], "snapshot_ms bigint, parts int")
        items = landed.join(F.broadcast(parts), "snapshot_ms").select(
            "snapshot_ms", "parts", "run_id", F.posexplode("items").alias("pos", "item")).persist()
        tables = B.build_tables(items, ["run_id", "pos"], by=["snapshot_ms"], parts="parts",
                                tasks=math.ceil(len(files) / FILES_A_TASK))
        P.publish(tables, publish_root, snapshots=snapshots, dealt=True)
        items.unpersist()
    return PipelineResult(landing_dir, publish_root, snapshots, **_report(
        {"skipped": skipped_runs(walks, runs), "manifest": P.manifest(spark, publish_root)}, root, batch))


def publish_fetch(spark: SparkSession, pages: DataFrame, outcomes: DataFrame, started: dt.datetime, root: str,
                  keep_raw: bool = True) -> PipelineResult:
    """Land what one fetch received and publish it as a snapshot of its own.

    ``pages`` holds ``(playlist_id, page_no, items)`` with items as JSON text, and
    ``outcomes`` one row per requested playlist with its ``error_message``, or NULL. The
    snapshot is named after the second in which the fetch started and leaves all others as
    they are. Playlists come in the order of their ids. Under ``root``, ``landing`` gets one
    document per fetched playlist, ``outcomes`` what became of each, ``manifest`` the
    published files. Without ``keep_raw`` the landed documents are deleted once all
    is published; if anything fails before, they stay.
    """
    snapshot = int(started.timestamp()) * 1000
    batch = f"run={snapshot}-{time.time_ns():020d}"
    landing_dir, publish_root = f"{root}/landing/{batch}", f"{root}/published"
    documents = pages.select("playlist_id", "page_no", "items").groupBy("playlist_id").agg(
        F.array_sort(F.collect_list(F.struct("page_no", "items"))).alias("pages")).select(
        F.lit(snapshot).alias("run_id"), "playlist_id", F.flatten("pages.items").alias("items"),
        utc_stamp(F.lit(started)).alias("stamp"))
    paths = landing.land_documents(documents, landing_dir)
    empty = spark.createDataFrame([], T.StructType([*DOCUMENT_KEYS, T.StructField("items", T.ArrayType(S.ITEM))]))
    landed = landing.read_landed(spark, paths, T.ArrayType(S.ITEM), DOCUMENT_KEYS) if paths else empty
    items = landed.select("playlist_id", F.posexplode("items").alias("pos", "item")).persist()
    P.publish(B.build_tables(items, ["playlist_id", "pos"]), publish_root, snapshot_ms=snapshot)
    items.unpersist()
    reports = _report({"outcomes": outcomes, "manifest": P.manifest(spark, publish_root)}, root, batch)
    if not keep_raw:
        remove_folder(spark, landing_dir)
    skipped = reports["outcomes"].where("error_message IS NOT NULL")
    return PipelineResult(landing_dir, publish_root, [snapshot], skipped, reports["manifest"])


def run_live(spark: SparkSession, playlist_ids: DataFrame, client_factory, root: str, parallelism: int | None = None,
             pause_seconds: float = 0, keep_raw: bool = True) -> PipelineResult:
    """Fetch the playlists from the API now and publish them as a snapshot of this run.

    Pages are written under ``<root>/pages`` before anything reads them, so the
    API is walked exactly once. Items are landed as received. ``<root>/runs`` records
    every playlist's run; one that failed twice, ``pause_seconds`` apart, has its error
    there and is not published. Without ``keep_raw`` pages and landed documents go once
    the snapshot is published.
    """
    started = dt.datetime.now(dt.timezone.utc)
    run_id = F.abs(F.xxhash64("playlist_id", F.lit(started.isoformat())))
    batch = f"run={time.time_ns():020d}"
    fetch_pages(playlist_ids, client_factory, parallelism, pause_seconds=pause_seconds).withColumn(
        "run_id", run_id).withColumnRenamed("items_json", "items").write.parquet(f"{root}/pages/{batch}")
    fetched = last_attempts(spark.read.parquet(f"{root}/pages/{batch}"))
    runs = fetched.groupBy("run_id", "playlist_id").agg(
        F.max("fetched_at").alias("finished_at"), F.max("error_message").alias("error_message")).select(
        "run_id", F.lit(None).cast("bigint").alias("link_id"),
        F.col("playlist_id").alias("playlist_link"), F.lit("scheduled").alias("trigger_kind"),
        F.lit(started).cast("timestamp").alias("started_at"), "finished_at",
        F.when(F.col("error_message").isNull(), "succeeded").otherwise("failed").alias("status"),
        F.lit(None).cast("int").alias("page_size"), "error_message")
    runs.write.parquet(f"{root}/runs/{batch}")
    recorded = spark.read.schema(S.FETCH_RUNS).parquet(f"{root}/runs/{batch}")
    good = recorded.where("error_message IS NULL").select("run_id")
    result = publish_fetch(spark, fetched.join(good, "run_id", "left_semi"), recorded.select(
        "run_id", F.col("playlist_link").alias("playlist_id"), "error_message"), started, root, keep_raw)
    if not keep_raw:
        remove_folder(spark, f"{root}/pages/{batch}")
    return result


def run_watchlist(spark: SparkSession, tables_dir: str, client_factory, root: str, parallelism: int | None = None,
                  pause_seconds: float = 300, keep_raw: bool = True) -> PipelineResult:
    """:func:`run_live` for the playlists behind all active links of the watch list."""
    return run_live(spark, watchlist_playlist_ids(spark, tables_dir), client_factory, root, parallelism,
                    pause_seconds, keep_raw)


def run_recorded(spark: SparkSession, tables_dir: str, started: dt.datetime, root: str,
                 keep_raw: bool = False) -> PipelineResult:
    """:func:`run_watchlist` against the recorded API, as it answered at ``started``."""
    pages, outcomes = fetch_recorded(watchlist_playlist_ids(spark, tables_dir),
                                     read_table(spark, tables_dir, "recorded_responses"), started)
    entries = F.try_variant_get(F.parse_json("body"), "$.items", "array<variant>")
    pages = pages.withColumn("items", F.transform(entries, lambda entry: F.to_json(entry)))
    return publish_fetch(spark, pages, outcomes, started, root, keep_raw)


RECORDED_RUNS = [dt.datetime(2026, 1, 2, hour, tzinfo=dt.timezone.utc) for hour in (6, 18)]


def live_fetch_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages of all active watched playlists, landed as the API sent them at the first recorded run.

    The outcome of every playlist, with the error of a failed one, is landed beside them.
    """
    folder = work_dir(spark, "live_fetch_pages")
    pages, outcomes = fetch_recorded(watchlist_playlist_ids(spark, tables_dir),
                                     read_table(spark, tables_dir, "recorded_responses"), RECORDED_RUNS[0])
    pages.write.parquet(f"{folder}/pages")
    outcomes.write.parquet(f"{folder}/outcomes")
    return spark.read.schema(pages.schema).parquet(f"{folder}/pages")


def fetch_watchlist_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two scheduled runs of a day, from watched links to published tables, each a lasting snapshot."""
    root = work_dir(spark, "fetch_watchlist_publish")
    for started in RECORDED_RUNS:
        result = run_recorded(spark, tables_dir, started, root)
    return published_entities(spark, result.publish_root)


def published_entities(spark: SparkSession, root: str, snapshots=None) -> DataFrame:
    """``(snapshot_ms, table_name, entity_id, entity_name)`` of published snapshots."""
    parts = [B.as_entities(name, P.read_published(spark, root, name), extra=["snapshot_ms"])
             for name in B.BUILDERS]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    if snapshots is not None:
        out = out.where(F.col("snapshot_ms").isin(list(snapshots)))
    return out


def fetch_normalize_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the whole pipeline on the recorded fetch runs and read back what it published."""
    result = run_pipeline(spark, read_pages(spark, tables_dir), read_runs(spark, tables_dir),
                          work_dir(spark, "fetch_normalize_publish"))
    return published_entities(spark, result.publish_root, result.snapshots)


AS_OF = "2025-07-01T00:00:00Z"


def snapshot_as_of(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """The songs table as published at ``as_of`` (latest complete snapshot not after it)."""
    result = run_pipeline(spark, read_pages(spark, tables_dir), read_runs(spark, tables_dir),
                          work_dir(spark, "snapshot_as_of"))
    as_of_ms = spark.range(1).select(
        F.unix_millis(F.lit(as_of).cast("timestamp"))).first()[0]
    songs = P.read_as_of(spark, result.publish_root, "songs", as_of_ms)
    return songs.select("snapshot_ms", "song_id", "song_name", "artist_id")


FIRST_SNAPSHOT, SECOND_SNAPSHOT = 1735689600000, 1735776000000


def _publish_twice(spark: SparkSession, tables_dir: str, name: str) -> str:
    """Publish all-items tables under two snapshot ids, retrying the second; return the root."""
    items = canonical_items(spark, tables_dir, B.ALL_PATHS).persist()
    tables = {n: t.persist() for n, t in B.build_tables(items, ["run_id", "page_no", "idx"]).items()}
    root = f"{work_dir(spark, name)}/published"
    for ms in (FIRST_SNAPSHOT, SECOND_SNAPSHOT, SECOND_SNAPSHOT):
        P.publish(tables, root, snapshot_ms=ms)
    for t in tables.values():
        t.unpersist()
    items.unpersist()
    return root


def publish_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts per snapshot and table after two publishes and a retried one."""
    root = _publish_twice(spark, tables_dir, "publish_snapshots")
    parts = [P.read_published(spark, root, n).groupBy("snapshot_ms").agg(
        F.lit(n).alias("table_name"), F.count(F.lit(1)).alias("rows")) for n in B.BUILDERS]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).select(
        "snapshot_ms", "table_name", "rows")


def snapshot_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data files per table and snapshot after the publishes of ``publish_snapshots``."""
    root = _publish_twice(spark, tables_dir, "snapshot_manifest")
    return P.manifest(spark, root).groupBy("table_name", "snapshot_ms").agg(
        F.count(F.lit(1)).alias("file_count"), F.sum("length").cast("bigint").alias("total_bytes"))


def land_raw_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every complete recorded run as raw JSON and check the read-back items.

    Pages are read with the fields that their files have, so items keep those that the
    library's own schema doesn't know.
    """
    pages = S.require_columns(spark.read.parquet(table_path(tables_dir, "api_pages")), ["items"])
    runs = read_runs(spark, tables_dir)
    walks = walks_of(pages)
    paths = landing.land_documents(assemble(pages, walks, runs), f"{work_dir(spark, 'land_raw_documents')}/landing",
                                   dealt=True)
    # Entries are compared by the digests of all their fields, which are far smaller than the entries.
    digests = F.transform("items", lambda item: F.sha2(F.to_json(item, landing.JSON_OPTIONS), 256))
    whole = lambda entries: F.sha2(F.array_join(entries, ",", "null"), 256)
    received = first_copies(pages.withColumn("digests", F.coalesce(digests, F.array().cast("array<string>"))),
                            columns=["digests"])
    sent = received.groupBy("run_id").agg(F.array_sort(F.collect_list(F.struct("page_no", "digests"))).alias("pages")).join(
        walks.where("complete"), "run_id", "left_semi").select("run_id", whole(F.flatten("pages.digests")).alias("sent"))
    if not paths:
        return spark.createDataFrame([], "run_id bigint, stamp string, item_count bigint, items_equal boolean")
    back = landing.read_landed(spark, paths, pages.schema["items"].dataType, DOCUMENT_KEYS).select(
        "run_id", "stamp", F.array_size("items").cast("bigint").alias("item_count"), whole(digests).alias("landed"))
    return back.join(sent, "run_id").select(
        "run_id", "stamp", "item_count", F.col("landed").eqNullSafe(F.col("sent")).alias("items_equal"))


def write_table_job(spark: SparkSession, tables_dir: str, fmt: str = "parquet",
                    mode: str = "overwrite") -> DataFrame:
    """Write fetch_runs twice with ``fmt``/``mode``, read it back, count copies per run."""
    runs = read_runs(spark, tables_dir)
    base = work_dir(spark, "write_table")
    path = write_table(runs, base, "fetch_runs", fmt, mode)
    try:
        write_table(runs, base, "fetch_runs", fmt, mode)
    except AnalysisException:
        if mode != "error":
            raise
    back = read_written(spark, path, fmt, S.FETCH_RUNS)
    return back.groupBy("run_id").agg(F.min("status").alias("status"),
                                      F.count(F.lit(1)).alias("copies"))


def write_ancient_dates(spark: SparkSession, tables_dir: str, legacy: bool = False) -> DataFrame:
    """Write (album_id, release_date) of all items to Parquet, read back distinct pairs as text."""
    pages = read_pages(spark, tables_dir, ["track.album.id", "track.album.release_date"])
    album = F.col("item")["track"]["album"]
    rows = pages.select(F.explode("items").alias("item")).select(
        album["id"].alias("album_id"), parse_date_text(album["release_date"]).alias("release_date"))
    path = f"{work_dir(spark, 'write_ancient_dates')}/album_dates"
    write_parquet_dates(rows, path, legacy=legacy)
    back = spark.read.parquet(path)
    return back.select("album_id", F.col("release_date").cast("string").alias(
        "release_date")).distinct()


def read_landed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify every landed file as ok, no_items or unparsable, with its item count."""
    landed = read_table(spark, tables_dir, "landed_files")
    return L.classify(landed).select("file_id", "status", "item_count")


def landed_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per entry of every valid landed document, with file and position."""
    docs = L.parse_documents(read_table(spark, tables_dir, "landed_files"))
    items = L.document_items(docs)
    track = F.col("item")["track"]
    return items.select("file_id", F.col("pos").cast("bigint").alias("pos"),
                        F.col("item")["added_at"].alias("added_at"),
                        track["id"].alias("track_id"), track["album"]["id"].alias("album_id"),
                        F.get(track["artists"], 0)["id"].alias("lead_artist_id"))


def normalize_documents(spark: SparkSession, landed: DataFrame, out_dir: str) -> dict[str, str]:
    """Parse landed documents, write the three tables and the rejected files under ``out_dir``.

    Tables are Parquet with exact column names, order and types, and replace
    the previous output. Returns the written paths by name.
    """
    items = L.document_items(L.parse_documents(landed)).persist()
    tables = B.build_tables(items, ["file_id", "pos"])
    paths = {}
    for name, df in tables.items():
        paths[name] = write_table(df.select(*S.ENTITY_SCHEMAS[name].fieldNames()), out_dir, name)
    paths["rejected"] = write_table(L.rejected(landed), out_dir, "rejected")
    items.unpersist()
    return paths


def normalize_files(spark: SparkSession, paths, layout: str, out_dir: str) -> dict[str, str]:
    """Read landed document files (``layout`` as in ``read_document_files``) and write
    the three tables under ``out_dir``; a malformed file fails the run."""
    docs = L.read_document_files(spark, paths, layout)
    items = docs.select("file_path", F.posexplode("items").alias("pos", "item")).persist()
    paths_out = {}
    for name, df in B.build_tables(items, ["file_path", "pos"]).items():
        paths_out[name] = write_table(df.select(*S.ENTITY_SCHEMAS[name].fieldNames()), out_dir,
                                      name)
    items.unpersist()
    return paths_out


def normalize_landed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalise the landed files into the three tables; rows read back as (table, id, name)."""
    landed = read_table(spark, tables_dir, "landed_files")
    paths = normalize_documents(spark, landed, work_dir(spark, "normalize_landed_documents"))
    parts = [B.as_entities(n, spark.read.schema(S.ENTITY_SCHEMAS[n]).parquet(paths[n]))
             for n in B.BUILDERS]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def pipeline_skipped_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the pipeline would not publish, with the reason."""
    return skipped_runs(walks_of(read_pages(spark, tables_dir)), read_runs(spark, tables_dir))
