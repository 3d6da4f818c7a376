"""From recorded page responses to one canonical sequence of items per fetch run.

The API is walked page by page, and the recorder can store a page twice (an
identical copy, or a re-fetch with newer values). Every analysis starts from
the same canonical view:

* each ``(run_id, page_no)`` counts once, as its earliest-fetched copy;
* a run's items follow ``page_no``, then array order, and a NULL ``items``
  array adds none;
* a run's walk is *complete* when its pages are 0..k without a gap and only
  page k has a NULL ``next_url``.

Ordering items by ``(run_id, page_no, idx)`` is the same as ordering by
``(run_id, pos)``, so first-occurrence rules never need ``pos``; it is only
computed (with :func:`tunegrid.operators.running_offsets`) where it is output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunegrid.operators import first_by_key, running_offsets
from tunegrid.schema import require_columns

ITEM_ORDER = ["run_id", "page_no", "idx"]


def first_copies(pages: DataFrame, count_as: str | None = None,
                 columns: list[str] | None = None) -> DataFrame:
    """One row per ``(run_id, page_no)``: its earliest-fetched copy, whole.

    ``columns`` narrows the copy to ``run_id, page_no, fetched_at`` and those
    columns before the shuffle; the winning row is packed into one struct, so
    the optimizer cannot prune unused columns out of it by itself.
    """
    if columns is not None:
        pages = pages.select("run_id", "page_no", "fetched_at",
                             *[c for c in columns if c != "fetched_at"])
    return first_by_key(pages, ["run_id", "page_no"], ["fetched_at"], count_as=count_as)


def item_count(items: F.Column) -> F.Column:
    """Length of an items array, 0 when it is NULL (independent of sizeOfNull)."""
    return F.coalesce(F.array_size(items), F.lit(0))


def run_walks(first: DataFrame) -> DataFrame:
    """Per run: playlist_id, pages, last_page, item_count and whether the walk is complete.

    One aggregate over the de-duplicated page headers; partial aggregation
    keeps even a run with a huge number of pages off a single task. Without
    an ``items`` column, item_count is NULL.
    """
    items = (item_count(F.col("items")) if "items" in first.columns
             else F.lit(None).cast("bigint"))
    return first.groupBy("run_id").agg(
        F.min("playlist_id").alias("playlist_id"),
        F.count(F.lit(1)).alias("pages"),
        F.min("page_no").alias("__first_page"),
        F.max("page_no").alias("last_page"),
        F.sum(F.when(F.col("next_url").isNull(), 1).otherwise(0)).alias("__ends"),
        F.max(F.when(F.col("next_url").isNull(), F.col("page_no"))).alias("__end_page"),
        F.sum(items).alias("item_count"),
    ).select(
        "run_id", "playlist_id", "pages", "last_page", "item_count",
        ((F.col("__first_page") == 0)
         & (F.col("pages") == F.col("last_page") + 1)
         & (F.col("__ends") == 1)
         & (F.col("__end_page") == F.col("last_page"))).alias("complete"),
    )


def page_positions(first: DataFrame) -> DataFrame:
    """``(run_id, page_no, page_offset)``: position of the page's first item in its run."""
    sizes = first.select("run_id", "page_no", item_count(F.col("items")).alias("__n"))
    return running_offsets(sizes, "run_id", "page_no", "__n", out="page_offset").drop("__n")


def page_items(first: DataFrame, positions: bool = False, keep=()) -> DataFrame:
    """One row per item of the canonical pages: run_id, page_no, idx[, pos], keep..., item.

    ``idx`` is the index within the page; with ``positions`` also ``pos``, the
    0-based index within the run across pages.
    """
    require_columns(first, ["items"])
    cols = ["run_id", "page_no", *keep]
    src = first
    if positions:
        src = first.join(page_positions(first), ["run_id", "page_no"])
        cols.append("page_offset")
    out = src.select(*cols, F.posexplode("items").alias("idx", "item"))
    if positions:
        out = out.withColumn("pos", F.col("page_offset") + F.col("idx")).drop("page_offset")
    return out


def walks_of(pages: DataFrame) -> DataFrame:
    """Walk status of every run from the page headers alone (``items`` is not read)."""
    return run_walks(first_copies(pages, columns=["playlist_id", "next_url"]))


def first_copies_of(pages: DataFrame, run_ids: DataFrame) -> DataFrame:
    """Earliest page copies of the runs in ``run_ids`` only.

    The runs are selected before the de-duplicating shuffle, so only their
    pages travel through it; a shuffled semi-join on ``run_id`` already
    clusters the pages as the de-duplication needs.
    """
    chosen = pages.join(run_ids.select("run_id"), "run_id", "left_semi")
    return first_copies(chosen, columns=["playlist_id", "items"])


def latest_complete_runs(walks: DataFrame, runs: DataFrame) -> DataFrame:
    """Per playlist_id, its latest complete run: greatest started_at, then greatest run_id.

    Only runs recorded in ``runs`` (fetch_runs) have a start time and count.
    """
    done = walks.where("complete").select("run_id", "playlist_id").join(
        runs.select("run_id", "started_at"), "run_id")
    return done.groupBy("playlist_id").agg(
        F.max_by(F.struct("run_id", "started_at"), F.struct("started_at", "run_id")).alias("r")
    ).select("playlist_id", "r.run_id", "r.started_at")


def current_items(pages: DataFrame, runs: DataFrame, positions: bool = False):
    """(chosen runs, items) of each playlist's latest complete run."""
    chosen = latest_complete_runs(walks_of(pages), runs)
    return chosen, page_items(first_copies_of(pages, chosen), positions=positions,
                              keep=("playlist_id",))


def observed_items(first: DataFrame, runs: DataFrame) -> DataFrame:
    """Items of every run present in ``runs``, with ``started_at`` and its UTC ``day``."""
    from tunegrid.functions.dates import utc_date

    run_days = runs.select("run_id", "started_at", utc_date(F.col("started_at")).alias("day"))
    return page_items(first.join(run_days, "run_id"), keep=("started_at", "day"))
