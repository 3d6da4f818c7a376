"""Compress vectors to a few bytes: each part is replaced by its nearest codebook entry.

A vector is cut into equal parts, and every part has a codebook that is refined in a
few rounds: assign each part to its nearest entry, then move each entry to the mean of
its parts. All arithmetic is on integers (``floor(scale * x)``), so results are exact.

The nearest entry is found by slicing and intersecting. For each position of a part the
entries' coordinates are sorted, and every place in that order carries the set of
entries before it as a bit mask. The distance to the best of a few probed entries is a
radius that the nearest entry can't exceed. It selects a range of coordinates in each
position; the masks at both ends of a range give the entries inside, and the
intersection over all positions leaves the candidates whose distances are computed.

Tasks send sums for each entry, never vectors, and the codebooks stay small whatever the
number of vectors. Defined cases: a vector that is NULL or holds NULL, infinite or NaN
components, or one of 4096 or more, is left out, as is one of another length than the
vector with the smallest id; with fewer vectors than entries the codebooks are shorter;
without vectors there are none. Repeated ids and repeated vectors are rows like others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTS, ENTRIES, ROUNDS, SCALE = 4, 256, 4, 1024
#: Integer components stay below this, so that sums of squares are exact in 64 bits.
LIMIT = 4096 * SCALE
#: Entries whose distances give the first radius, and vectors compared at a time.
PROBES, STEP = 16, 2048


class Codebook:
    """Entries of one part, with prefix masks of their sorted coordinates."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        count, width = entries.shape
        order = np.argsort(entries, axis=0, kind="stable")
        self.sorted = np.take_along_axis(entries, order, axis=0).T.copy()
        words = (count + 63) // 64
        self.before = np.zeros((width, count + 1, words), np.uint64)
        bit = np.uint64(1) << (order % 64).astype(np.uint64)
        for place in range(count):
            self.before[:, place + 1] = self.before[:, place]
            self.before[np.arange(width), place + 1, order[place] // 64] |= bit[place]
        self.probes = np.arange(0, count, max(1, count // PROBES))

    def candidates(self, parts: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """For each part, which entries lie within ``radius`` in every position."""
        inside = None
        for at, (coordinates, before) in enumerate(zip(self.sorted, self.before)):
            low = np.searchsorted(coordinates, parts[:, at] - radius, "left")
            high = np.searchsorted(coordinates, parts[:, at] + radius, "right")
            mask = before[high] ^ before[low]
            inside = mask if inside is None else inside & mask
        bits = np.unpackbits(inside.astype("<u8").view(np.uint8), axis=1, bitorder="little")
        return bits[:, :len(self.entries)].astype(bool)

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each part (of equal ones the first) and its squared distance."""
        probed = ((parts[:, None] - self.entries[self.probes]) ** 2).sum(2).min(1)
        radius = np.sqrt(probed.astype(np.float64)).astype(np.int64) + 1
        part, entry = np.nonzero(self.candidates(parts, radius))
        distance = ((parts[part] - self.entries[entry]) ** 2).sum(1)
        starts = np.flatnonzero(np.diff(part, prepend=-1))
        best = np.minimum.reduceat(distance << 16 | entry, starts)
        return best & 0xFFFF, best >> 16


def _assigned(column: pa.ListArray, codebooks: list[Codebook]) -> Iterator[tuple[np.ndarray, ...]]:
    """Steps of ``(vectors cut into parts, entries, squared distances)``."""
    vectors = column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(
        len(column), len(codebooks), -1)
    for first in range(0, len(vectors), STEP):
        some = vectors[first:first + STEP]
        found = [book.nearest(some[:, part]) for part, book in enumerate(codebooks)]
        yield some, *(np.stack(both, axis=1) for both in zip(*found))


def _sums(vectors: DataFrame, codebooks: list[np.ndarray]) -> DataFrame:
    """Per part and entry, the number of parts assigned to it and their sum."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = [Codebook(entries) for entries in codebooks]
        counts = np.zeros((len(books), len(codebooks[0])), np.int64)
        sums = np.zeros((len(books), *codebooks[0].shape), np.int64)
        for batch in batches:
            for some, entries, _ in _assigned(batch["components"], books):
                for part in range(len(books)):
                    order = np.argsort(entries[:, part], kind="stable")
                    used, starts = np.unique(entries[order, part], return_index=True)
                    sums[part, used] += np.add.reduceat(some[order, part], starts, axis=0)
                    counts[part] += np.bincount(entries[:, part], minlength=counts.shape[1])
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_pydict({
            "part": part.astype(np.int32), "entry": entry.astype(np.int32), "n": counts[part, entry],
            "sums": pa.array(list(sums[part, entry]), pa.list_(pa.int64()))})

    sums = vectors.select("components").mapInArrow(run, "part int, entry int, n bigint, sums array<bigint>")
    width = codebooks[0].shape[1]
    return sums.groupBy("part", "entry").agg(
        F.sum("n").alias("n"), F.array(*[F.sum(F.col("sums")[i]) for i in range(width)]).alias("sums"))


def compress_vectors(vectors: DataFrame, keep: tuple[str, ...] = (), parts: int = PARTS, entries: int = ENTRIES,
                     rounds: int = ROUNDS) -> tuple[DataFrame, list[np.ndarray]]:
    """``(vec_id, keep..., code, error)`` of ``vectors`` (``vec_id``, ``embedding``), and the codebooks.

    ``code`` has one byte for each part, the place of its entry in that part's codebook;
    ``error`` is the sum of squared distances to these entries.
    """
    if entries > 256:
        raise ValueError("a code has one byte for each part, so at most 256 entries")
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LIMIT // SCALE))
    found = vectors.where(sound & (F.size("embedding") > 0)).select("vec_id", *keep, F.transform(
        "embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("int")).alias("components"))
    width = found.agg(F.min_by(F.size("components"), F.struct("vec_id", "components"))).first()[0]
    schema = found.select("vec_id", *keep, F.lit(b"").alias("code"), F.lit(0).cast("bigint").alias("error")).schema
    if width is None:
        return vectors.sparkSession.createDataFrame([], schema), []
    if width % parts:
        raise ValueError(f"vectors of {width} components can't be cut into {parts} equal parts")
    found = found.where(F.size("components") == width)
    first = found.orderBy("vec_id", "components").limit(entries).select("components").collect()
    codebooks = list(np.array([r[0] for r in first], np.int64).reshape(len(first), parts, -1).swapaxes(0, 1))
    for _ in range(rounds):
        # One row for each entry: bounded by the size of the codebooks.
        for r in _sums(found, codebooks).collect():
            codebooks[r.part][r.entry] = np.array(r.sums) // r.n

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = [Codebook(book) for book in codebooks]
        for batch in batches:
            if not len(batch):
                continue
            _, codes, errors = map(np.concatenate, zip(*_assigned(batch["components"], books)))
            rest = [batch[name] for name in ("vec_id", *keep)]
            yield pa.RecordBatch.from_arrays(
                [*rest, pa.array([c.tobytes() for c in codes.astype(np.uint8)], pa.binary()), pa.array(errors.sum(1))],
                schema.names)

    return found.mapInArrow(run, schema), codebooks
