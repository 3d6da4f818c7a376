"""Find passages that repeat themselves back to back, and collapse each to one copy.

A run is a stretch of words that continues its first ``period`` words over and over,
such as a menu or a sentence pasted many times; it is as long as it can be, and its
period is the smallest that fits. Runs of at least ``MIN_LENGTH`` words and
``MIN_REPEATS`` periods count. All of a run after its first period is left out.

Runs come from an enhanced suffix array. Prefix doubling sorts the suffixes of all texts
of a batch and names every block of 1, 2, 4, ... words, so that two passages can be
compared in a few steps. Each interval of suffixes that share exactly ``depth`` words
branches into children. For every suffix ``i`` outside the largest child, the inverse
suffix array says whether ``i + depth`` or ``i - depth`` is in another child of the same
interval: then the ``depth`` words stand there twice in a row and the word after them
breaks the pattern. Such a square ends its run; rotating it to the left by comparing
blocks finds where the run starts, and squares that meet in one stretch are one run.

A run of four periods has each of its words four times in the text, so other words only
separate the stretches that are searched. Texts don't depend on each other: no shuffle.

Defined cases: words are separated by ASCII white space; a NULL text has no words, no
runs and stays NULL; repeated ids and repeated texts are rows like others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunegrid.llm.bytewords import slices

MIN_LENGTH, MIN_REPEATS = 6, 4
#: Text that is searched at a time; a longer text is searched alone.
STEP_BYTES = 4 << 20
_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _dense_stretches(words: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Places in stretches of ``MIN_LENGTH`` words or more that all stand often enough in their text."""
    _, name, count = np.unique(doc * (int(words.max()) + 1) + words, return_inverse=True, return_counts=True)
    often = count[name] >= MIN_REPEATS
    edge = np.flatnonzero(np.diff(np.r_[False, often, False]) | np.r_[True, np.diff(doc) != 0, True])
    long = (np.diff(edge) >= MIN_LENGTH) & often[edge[:-1]]
    return np.flatnonzero(np.repeat(long, np.diff(edge)))


def _sorted_suffixes(symbols: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Rank of each suffix, and the names of all blocks of 1, 2, 4, ... symbols.

    Equal blocks have equal names. The last symbol must be unique in every stretch.
    """
    order = np.argsort(symbols, kind="stable")
    new = np.r_[True, symbols[order[1:]] != symbols[order[:-1]]]
    names = np.empty(len(symbols), np.int64)
    names[order] = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    levels, width = [names.astype(np.int32)], 1
    shared = ~(new & np.r_[new[1:], True])
    active = order[shared]
    while len(active):
        head = names[active]
        key = head * len(names) + names[active + width]
        by = np.argsort(key, kind="stable")
        active, head, key = active[by], head[by], key[by]
        at = np.arange(len(active))
        first = np.maximum.accumulate(np.where(np.r_[True, head[1:] != head[:-1]], at, 0))
        new = np.r_[True, key[1:] != key[:-1]]
        start = np.maximum.accumulate(np.where(new, at, 0))
        names = names.copy()
        names[active] = head + start - first
        active = active[~(new & np.r_[new[1:], True])]
        levels.append(names.astype(np.int32))
        width *= 2
    return names, levels


def _shared_lengths(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray, step: int = 1) -> np.ndarray:
    """How many symbols agree from ``a`` and ``b`` on, or with ``step`` -1 before them."""
    length = np.zeros(len(a), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        names, width = levels[level], 1 << level
        if step > 0:
            same = names[a + length] == names[b + length]
        else:
            x, y = a - length - width, b - length - width
            same = (x >= 0) & (y >= 0)
            same[same] = names[x[same]] == names[y[same]]
        length += same * width
    return length


def _children(depths: list[int]) -> tuple[np.ndarray, ...]:
    """``(interval, start, end)`` of the children of all intervals of suffixes that share words.

    ``depths[k]`` is the number of words that suffixes ``k - 1`` and ``k`` share.
    """
    of, start, end = [], [], []
    stack = [(-1, 0, 0)]  # depth, interval, its last boundary
    for k, depth in enumerate(depths):
        left = k
        while stack[-1][0] > depth:
            _, interval, boundary = stack.pop()
            of.append(interval), start.append(boundary), end.append(k)
        top, interval, boundary = stack[-1]
        if top == depth:
            stack.pop()
        else:
            interval = k
        if depth:
            of.append(interval), start.append(boundary), end.append(left)
        stack.append((depth, interval, k))
    return np.array(of, np.int64), np.array(start, np.int64), np.array(end, np.int64)


def _squares(rank: np.ndarray, levels: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """``(start, period)`` of all squares that the next word doesn't continue."""
    suffixes = np.empty(len(rank), np.int64)
    suffixes[rank] = np.arange(len(rank))
    depths = np.zeros(len(rank) + 1, np.int64)
    depths[1:-1] = _shared_lengths(levels, suffixes[:-1], suffixes[1:])
    of, start, end = _children(depths.tolist())
    if not len(of):
        return of, of
    by = np.lexsort((end - start, of))
    of, start, end = of[by], start[by], end[by]
    heads = np.flatnonzero(np.r_[True, of[1:] != of[:-1]])
    sizes = np.diff(np.r_[heads, len(of)])
    low, high = (np.repeat(f.reduceat(x, heads), sizes) for f, x in ((np.minimum, start), (np.maximum, end)))
    small = np.r_[of[1:] == of[:-1], False] & (high - low >= MIN_REPEATS)  # all but the largest child
    of, start, end, low, high = (x[small] for x in (of, start, end, low, high))
    count = end - start
    child = np.repeat(np.arange(len(of)), count)
    suffix = suffixes[np.arange(len(child)) - np.repeat(np.cumsum(count) - count, count) + start[child]]
    period, found = depths[of][child], []
    for other, first in ((suffix + period, suffix), (suffix - period, suffix - period)):
        at = rank[np.clip(other, 0, len(rank) - 1)]
        twice = (other >= 0) & (at >= low[child]) & (at < high[child]) & (
            (at < start[child]) | (at >= end[child]))
        found.append((first[twice], period[twice]))
    return tuple(map(np.concatenate, zip(*found)))


def find_runs(words: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, ...]:
    """``(start, length, period)`` of all runs, in order; words are numbers, ``doc`` ascends."""
    places = _dense_stretches(words, doc) if len(words) else np.array([], np.int64)
    if not len(places):
        return places, places, places
    # A unique symbol after each stretch keeps comparisons inside it.
    last = np.flatnonzero(np.r_[(np.diff(places) > 1) | (np.diff(doc[places]) != 0), True])
    places = np.insert(places, last + 1, -1)
    symbols = doc[places] * (int(words.max()) + 1) + words[places]
    ends = np.flatnonzero(places < 0)
    symbols[ends] = -1 - np.arange(len(ends))
    rank, levels = _sorted_suffixes(symbols)
    start, period = _squares(rank, levels)
    end = start + 2 * period
    start = start - _shared_lengths(levels, start, start + period, -1)
    enough = end - start >= np.maximum(MIN_LENGTH, MIN_REPEATS * period)
    start, end, period = start[enough], end[enough], period[enough]
    by = np.lexsort((period, end, start))
    start, end, period = start[by], end[by], period[by]
    new = np.r_[True, (start[1:] != start[:-1]) | (end[1:] != end[:-1])][:len(start)]
    start, end, period = places[start[new]], (end - start)[new], period[new]
    by = np.lexsort((period, start))
    return start[by], end[by], period[by]


def _collapsed(texts: list[str | None]) -> Iterator[tuple[int, list[dict], str | None]]:
    """Number of words, runs and collapsed text of each text."""
    split = [(text or "").encode().split() for text in texts]
    counts = np.fromiter(map(len, split), np.int64, len(split))
    firsts = np.cumsum(counts) - counts
    flat = np.empty(int(counts.sum()), object)
    flat[:] = [word for words in split for word in words]
    starts, lengths, periods = find_runs(pd.factorize(flat)[0].astype(np.int64), np.repeat(np.arange(len(split)), counts))
    bounds = np.searchsorted(starts, np.r_[firsts, len(flat)])
    for i, words in enumerate(split):
        runs = [{"start": s - int(firsts[i]), "length": n, "period": p} for s, n, p in zip(
            *(x[bounds[i]:bounds[i + 1]].tolist() for x in (starts, lengths, periods)))]
        if runs:
            change = np.zeros(len(words) + 1, np.int64)
            for run in runs:
                change[run["start"] + run["period"]] += 1
                change[run["start"] + run["length"]] -= 1
            words = [words[k] for k in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]
        yield int(counts[i]), runs, None if texts[i] is None else b" ".join(words).decode()


def collapse_repeats(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_words, runs, text)``: the runs of each text, and what is left without repeats.

    ``runs`` holds ``(start, length, period)`` in words, by start and period; ``text`` has
    one blank between its words.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pa.compute.fill_null(pa.compute.binary_length(batch["text"]), 0).to_pylist()
            for part in slices(sizes, STEP_BYTES):
                some = batch.slice(part.start, part.stop - part.start)
                if not len(some):
                    continue
                words, runs, texts = zip(*_collapsed(some["text"].to_pylist()))
                yield pa.RecordBatch.from_arrays(
                    [some["doc_id"], pa.array(words, pa.int64()), pa.array(runs, _RUNS), pa.array(texts, pa.string())],
                    ["doc_id", "n_words", "runs", "text"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        run, f"doc_id {kind}, n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, "
             "text string")
