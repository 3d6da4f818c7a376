"""Fetching playlists from the paged API, many playlists at a time.

The API returns a playlist as pages: a first page for the playlist id, then
each page names the next one until ``next`` is empty. Each task walks the
pages of its share of the playlists through a client the caller supplies, so
different playlists are fetched in parallel while the pages of one playlist
follow their chain in order. Items are kept as received, as JSON text, so no
field is lost before landing.

The client factory must be picklable (it is shipped to the executors) and
return an object with two methods::

    first_page(playlist_id) -> {"items": [...], "next": url or None}
    next_page(url)          -> {"items": [...], "next": url or None}

An error ends the walk of that playlist alone: a row without items records it, and the
other playlists go on. An answer without an ``items`` list or a ``next`` field is an error
too, and so is a link that was followed before, which would never end. Playlists that
failed are walked again from the start once the task has seen all others; ``attempt``
counts the walks, and only the last one of a playlist is valid (:func:`last_attempts`).
"""

from __future__ import annotations

import datetime as dt
import json
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FETCHED = T.StructType([
    T.StructField("playlist_id", T.StringType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("next_url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("items_json", T.ArrayType(T.StringType())),
    T.StructField("error_message", T.StringType()),
    T.StructField("attempt", T.IntegerType()),
])


def _checked(page) -> tuple[str | None, list[str]]:
    """Link to the next page and the items as JSON text, or a ``ValueError``."""
    if not isinstance(page, dict) or not isinstance(page.get("items"), list) or "next" not in page:
        raise ValueError("the answer has no items list or no next field")
    if page["next"] and not isinstance(page["next"], str):
        raise ValueError("the link to the next page is not text")
    return page["next"] or None, [json.dumps(item, ensure_ascii=False) for item in page["items"]]


def _walk(client, playlist_id: str):
    page_no, url, seen = 0, None, set()
    while page_no == 0 or url:
        row = dict.fromkeys(FETCHED.fieldNames()) | {"playlist_id": playlist_id, "page_no": page_no}
        try:
            url, items = _checked(client.next_page(url) if url else client.first_page(playlist_id))
            if url in seen:
                raise ValueError(f"the pages lead back to {url}")
        except Exception as error:
            yield row | {"fetched_at": dt.datetime.now(dt.timezone.utc),
                         "error_message": f"{type(error).__name__}: {error}"}
            return
        seen.add(url)
        yield row | {"next_url": url, "fetched_at": dt.datetime.now(dt.timezone.utc), "items_json": items}
        page_no += 1


def fetch_pages(playlist_ids: DataFrame, client_factory: Callable[[], object], parallelism: int | None = None,
                attempts: int = 2, pause_seconds: float = 0) -> DataFrame:
    """One row for every page received, and for every error; columns as in ``FETCHED``.

    ``playlist_ids`` has a ``playlist_id`` column; ids are de-duplicated so
    each playlist is requested once. ``parallelism`` (number of tasks, by default
    that of the cluster) caps how many requests run at the same time. A failed
    playlist is walked up to ``attempts`` times, ``pause_seconds`` apart. Land the result
    before using it more than once: every action on it fetches again.
    """
    ids = playlist_ids.select("playlist_id").where(F.col("playlist_id").isNotNull()).distinct()
    ids = ids.repartition(parallelism or ids.sparkSession.sparkContext.defaultParallelism)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = client_factory()
        waiting = (playlist_id for batch in batches for playlist_id in batch["playlist_id"])
        for attempt in range(1, attempts + 1):
            failed = []
            for playlist_id in waiting:
                for page in _walk(client, playlist_id):
                    yield pd.DataFrame([page | {"attempt": attempt}], dtype=object)
                    if page["error_message"]:
                        failed.append(playlist_id)
            if not failed:
                return
            if attempt < attempts:
                time.sleep(pause_seconds)
            waiting = failed

    return ids.mapInPandas(run, FETCHED)


def last_attempts(fetched: DataFrame) -> DataFrame:
    """The rows of each playlist's last walk only."""
    last = fetched.groupBy("playlist_id").agg(F.max("attempt").alias("attempt"))
    return fetched.join(last, ["playlist_id", "attempt"], "left_semi")
