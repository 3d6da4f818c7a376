"""Substring deduplication: remove passages that stand somewhere before.

A passage is a window of 20 consecutive words. Equal windows have the same
minimiser, the smallest hash among their groups of three words, so they can be
compared bucket by bucket. Neighbouring windows mostly share their minimiser and
travel to its bucket as one packed string instead of one string each. There the
windows are sorted by hash, and those whose hash repeats are compared as text.

A string that a task meets again is settled there: all its windows stand
earlier. So however many documents share a passage, each task sends it once. The
number of buckets follows the size of the corpus, which bounds each of them.

"Before" means a smaller id, or the same id and an earlier word. Defined cases:
a NULL text has no words and stays NULL; a text shorter than a window is kept; a
NULL id comes before all others; rows that repeat an id are one place, so equal
rows do not remove each other's words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunegrid.llm.bytewords import join_words, mix, range_hashes, slices

WINDOW, GROUP = 20, 3
#: Text per bucket (its strings take about three times that), and per step of a task.
BUCKET_BYTES, STEP_BYTES = 8 << 20, 4 << 20
_FIRST_ID = -(1 << 63)
_PACKED = "bucket int, ids binary, starts binary, ends binary, size bigint, strings binary"


def _minimisers(words: np.ndarray, window: int) -> np.ndarray:
    """For each window of words the smallest hash of its groups of ``GROUP`` words."""
    groups = words[GROUP - 1:].copy()
    for i in range(GROUP - 1):
        groups += words[i:len(groups) + i] * np.uint64(2 * i + 3)
    best, width, need = mix(groups), 1, window - GROUP + 1
    while width < need:
        step = min(width, need - width)
        best = np.minimum(best[:-step], best[step:])
        width += step
    return best


def _packed_windows(ids: np.ndarray, texts: list, window: int, buckets: int, spread: int) -> Iterator[dict]:
    """Strings of windows with one minimiser for each bucket; ranges of words settled here."""
    data, starts, ends, counts = join_words(texts)
    if len(starts) < window:
        return
    doc = np.repeat(np.arange(len(ids)), counts)
    place = np.arange(len(starts)) - np.repeat(np.cumsum(counts) - counts, counts)
    last = len(starts) - window + 1
    whole = doc[:last] == doc[window - 1:]
    least = _minimisers(range_hashes(data, starts, ends), window)
    new = np.ones(last, bool)
    new[1:] = (least[1:] != least[:-1]) | (doc[1:last] != doc[:last - 1])
    first = np.flatnonzero(new & whole)
    if not len(first):
        return
    stops = np.flatnonzero(np.append(new[1:] | ~whole[1:], True) & whole)  # the last window of each string
    a, b = starts[first], ends[stops + window - 1]
    strings = [data[x:y] for x, y in zip(a.tolist(), b.tolist())]
    seen: dict[bytes, int] = {}
    earliest = np.array([seen.setdefault(s, i) for i, s in enumerate(strings)])
    at, until = place[first], place[stops] + window
    own = ids[doc[first]]
    again = (own != own[earliest]) | (at != at[earliest])
    if again.any():
        yield {"bucket": spread % buckets, "ids": own[again].tobytes(), "starts": at[again].tobytes(),
               "ends": until[again].tobytes(), "size": 0, "strings": None}
    sent = np.flatnonzero(earliest == np.arange(len(strings)))
    bucket = (mix(least[first[sent]], 1) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    codec = pa.Codec("zstd", 1)
    for part in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1):
        rows = sent[part]
        text = b"\n".join([strings[i] for i in rows.tolist()])
        yield {"bucket": int(bucket[part[0]]), "ids": own[rows].tobytes(), "starts": at[rows].tobytes(),
               "ends": None, "size": len(text), "strings": codec.compress(text, asbytes=True)}


def _repeated_ranges(rows: pd.DataFrame, window: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Ranges ``(ids, starts, ends)`` of the words in one bucket that stand earlier."""
    array = lambda column: np.frombuffer(b"".join(column), np.int64)
    settled = rows[rows["strings"].isna()]
    yield array(settled["ids"]), array(settled["starts"]), array(settled["ends"])
    rows = rows[rows["strings"].notna()]
    codec = pa.Codec("zstd")
    strings = [s for packed, size in zip(rows["strings"], rows["size"])
               for s in codec.decompress(packed, int(size), asbytes=True).split(b"\n")]
    ids, starts = array(rows["ids"]), array(rows["starts"])
    order = np.lexsort((starts, ids))
    ids, starts, strings = ids[order], starts[order], [strings[i] for i in order.tolist()]

    seen: dict[bytes, int] = {}
    earliest = np.array([seen.setdefault(s, i) for i, s in enumerate(strings)], np.int64)
    again = (ids != ids[earliest]) | (starts != starts[earliest])
    sizes = np.array([s.count(b" ") + 1 for s in strings], np.int64)
    yield ids[again], starts[again], (starts + sizes)[again]

    distinct = np.flatnonzero(earliest == np.arange(len(strings)))
    hashes, string_of, start_of = [], [], []
    for part in slices([len(strings[i]) for i in distinct.tolist()], STEP_BYTES):
        some = distinct[part]
        data, a, b, counts = join_words([strings[i].decode() for i in some.tolist()])
        inside = np.arange(len(a)) - np.repeat(np.cumsum(counts) - counts, counts)
        windows = np.flatnonzero(inside + window <= np.repeat(counts, counts))
        hashes.append(range_hashes(data, a[windows], b[windows + window - 1]))
        string_of.append(np.repeat(some, counts)[windows])
        start_of.append(inside[windows])
    if not hashes:
        return
    hashes, string_of, start_of = map(np.concatenate, (hashes, string_of, start_of))
    order = np.argsort(hashes, kind="stable")
    same = hashes[order[1:]] == hashes[order[:-1]]
    twice = np.zeros(len(hashes), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    # Strings are in order of place, so the first window of a text is the earliest one.
    found: dict[bytes, tuple[int, int]] = {}
    removed: list[tuple[int, int]] = []
    words, of = [], -1
    for i in np.flatnonzero(twice).tolist():
        if string_of[i] != of:
            of = int(string_of[i])
            words = strings[of].split(b" ")
        at = int(start_of[i])
        place = int(ids[of]), int(starts[of]) + at
        if found.setdefault(b" ".join(words[at:at + window]), place) < place:
            removed.append(place)
    if removed:
        places = np.array(sorted(removed), np.int64)
        opens = np.ones(len(places), bool)
        opens[1:] = (np.diff(places[:, 0]) != 0) | (np.diff(places[:, 1]) > window)
        closes = np.append(opens[1:], True)
        yield places[opens, 0], places[opens, 1], places[closes, 1] + window


def repeated_ranges(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    window: int = WINDOW) -> DataFrame:
    """``(id, start, end)``: ranges of words, some overlapping, that repeat earlier windows."""
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    buckets = max(1, math.ceil(size / BUCKET_BYTES))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            order = np.argsort(batch.column(0).to_numpy(), kind="stable")
            batch = batch.take(pa.array(order))
            ids = batch.column(0).to_numpy()
            lengths = batch.column(2).to_pylist()
            for part in slices(lengths, STEP_BYTES):
                texts = batch.column(1).slice(part.start, part.stop - part.start).to_pylist()
                rows = list(_packed_windows(ids[part], texts, window, buckets, int(ids[part][0]) & 0xFFFFFFFF))
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, pa.schema([
                        ("bucket", pa.int32()), ("ids", pa.binary()), ("starts", pa.binary()),
                        ("ends", pa.binary()), ("size", pa.int64()), ("strings", pa.binary())]))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        found = [np.concatenate(x) for x in zip(*_repeated_ranges(rows, window))]
        return pd.DataFrame(dict(zip(("id", "start", "end"), found)))

    rows = docs.select(F.coalesce(F.col(id_col), F.lit(_FIRST_ID)).cast("long").alias("id"), F.col(text_col),
                       F.coalesce(F.octet_length(text_col), F.lit(0)).alias("size"))
    return rows.mapInArrow(pack, _PACKED).groupBy("bucket").applyInPandas(
        compare, "id bigint, start bigint, end bigint")


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             window: int = WINDOW) -> DataFrame:
    """``(doc_id, n_words, n_removed, text)``: ``text`` is what is left, words joined by blanks."""
    ranges = repeated_ranges(docs, id_col, text_col, window).groupBy("id").agg(
        F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, starts, ends in zip(*(c.to_pylist() for c in batch.columns)):
                words = (text or "").encode().split()
                depth = np.zeros(len(words) + 1, np.int64)
                np.add.at(depth, np.minimum(starts or [], len(words)).astype(int), 1)
                np.add.at(depth, np.minimum(ends or [], len(words)).astype(int), -1)
                gone = np.cumsum(depth[:-1]) > 0
                left = [w for w, g in zip(words, gone.tolist()) if not g] if starts else words
                rows.append((doc_id, len(words), len(words) - len(left),
                             None if text is None else b" ".join(left).decode()))
            yield pa.RecordBatch.from_arrays([
                pa.array(column, kind) for column, kind in zip(
                    zip(*rows), (batch.schema.field(0).type, pa.int64(), pa.int64(), pa.string()))],
                ["doc_id", "n_words", "n_removed", "text"])

    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).alias("d")
    joined = texts.join(ranges.alias("r"), F.coalesce("d.doc_id", F.lit(_FIRST_ID)) == F.col("r.id"), "left")
    rows = joined.select("d.doc_id", "d.text", "r.starts", "r.ends")
    return rows.mapInArrow(cut, T.StructType([
        T.StructField("doc_id", rows.schema["doc_id"].dataType), T.StructField("n_words", T.LongType()),
        T.StructField("n_removed", T.LongType()), T.StructField("text", T.StringType())]))
