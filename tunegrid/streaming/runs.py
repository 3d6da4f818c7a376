"""Release each fetch run's playlist as soon as its last missing page has arrived.

Page responses come in as a stream. The state keeps, for every run, which pages have been
seen and whether the run was released, however long its last page takes. It lives in the
checkpoint, so a restart goes on where the last run stopped, and a run that was released
stays released: pages that come again, or later copies, change nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tunegrid.schema import pages_schema
from tunegrid.sources.pages import item_count

RELEASED = "run_id bigint, playlist_id string, completed_micros bigint, pages bigint, items bigint"
#: Pages seen so far, those without a next page, items, playlist of page 0; released runs keep no pages.
_STATE = "released boolean, pages array<int>, ends array<int>, items bigint, playlist_id string"


def _release(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Add a run's new pages in the order they were fetched; one row if they complete it."""
    released, pages, ends, items, playlist_id = state.get if state.exists else (False, [], [], 0, None)
    if released:
        return
    seen, ends = set(pages), list(ends)
    # Only page headers, so the pages of one run fit in memory.
    rows = pd.concat(batches).sort_values("fetched_micros", kind="stable")
    for fetched, together in rows.groupby("fetched_micros"):
        for page in together.itertuples():
            if page.page_no not in seen:
                seen.add(page.page_no)
                items += page.items
                ends += [page.page_no] if page.is_last else []
                playlist_id = page.playlist_id if page.page_no == 0 else playlist_id
        if ends == [len(seen) - 1] and min(seen) == 0 and max(seen) == ends[0]:
            state.update((True, [], [], 0, None))
            yield pd.DataFrame([(key[0], playlist_id, fetched, len(seen), items)],
                               columns=["run_id", "playlist_id", "completed_micros", "pages", "items"])
            return
    state.update((False, [int(p) for p in seen], [int(p) for p in ends], int(items), playlist_id))


def release_complete_runs(pages: DataFrame) -> DataFrame:
    """Streaming ``RELEASED`` rows of ``pages``, a stream of page responses in fetch order."""
    headers = pages.select("run_id", "playlist_id", "page_no", F.unix_micros("fetched_at").alias("fetched_micros"),
                           F.col("next_url").isNull().alias("is_last"), item_count(F.col("items")).alias("items"))
    return headers.groupBy("run_id").applyInPandasWithState(
        _release, RELEASED, _STATE, "append", GroupStateTimeout.NoTimeout)


def run_complete_runs(spark: SparkSession, source_dir: str, checkpoint: str, out_dir: str) -> None:
    """Process the pages that arrived under ``source_dir`` since the last call.

    A micro-batch that is repeated after a failure writes the same rows to the same place.
    """
    # Counting items needs no more than one of their fields.
    stream = spark.readStream.schema(pages_schema(["is_local"])).parquet(source_dir)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/released/batch={batch_id}")

    release_complete_runs(stream).writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(
        availableNow=True).start().awaitTermination()


def read_complete_runs(spark: SparkSession, out_dir: str) -> DataFrame:
    """``(run_id, playlist_id, completed_at, pages, items)`` of all runs released so far."""
    return spark.read.schema(RELEASED).parquet(f"{out_dir}/released").select(
        "run_id", "playlist_id", F.timestamp_micros("completed_micros").alias("completed_at"), "pages", "items")
