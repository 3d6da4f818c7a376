"""Words of many texts as one byte string, with fast hashes of any range of it."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    """1, base, base**2, ... modulo 2**64; kept, as every batch needs it."""
    if len(_powers.get(base, ())) < size:
        table = np.full(max(size, 1 << 20), base, np.uint64)
        table[0] = 1
        _powers[base] = np.multiply.accumulate(table)
    return _powers[base][:size]


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread unsigned 64-bit numbers evenly; each seed gives another order."""
    values = (values ^ np.uint64(seed)) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(31)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(29)
    return values


def hashes_of_ranges(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ``values[start:end]``, equal for equal numbers in any process."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values + np.uint64(1)) * _power_table(_BASE, len(values)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power_table(_INVERSE, len(values) + 1)[starts])


def range_hashes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ``data[start:end]``, equal for equal bytes in any process."""
    return hashes_of_ranges(np.frombuffer(data, np.uint8), starts, ends)


def join_words(texts: Sequence[str | None]) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """All words, one blank after each; where each starts and ends; how many each text has.

    Words are separated by blanks, tabs and line breaks (ASCII white space) only.
    """
    words = [(text or "").encode().split() for text in texts]
    counts = np.fromiter(map(len, words), np.int64, len(words))
    data = b"".join(b" ".join(w) + b" " for w in words if w)
    ends = np.flatnonzero(np.frombuffer(data, np.uint8) == ord(" "))
    starts = np.concatenate([[0], ends[:-1] + 1]) if len(ends) else ends
    return data, starts, ends, counts


def slices(sizes: Sequence[int], most: int) -> list[slice]:
    """Cut rows into runs of at most ``most`` bytes, a longer row alone."""
    found, first, total = [], 0, 0
    for i, size in enumerate(sizes):
        if total and total + size > most:
            found.append(slice(first, i))
            first, total = i, 0
        total += size
    return [*found, slice(first, len(sizes))] if len(sizes) else []


def text_steps(texts: pa.Array, most: int) -> Iterator[tuple[int, list[str | None]]]:
    """A column of texts, at most ``most`` bytes at a time, each part with the position of its first text."""
    for part in slices(pc.fill_null(pc.binary_length(texts), 0).to_pylist(), most):
        yield part.start, texts.slice(part.start, part.stop - part.start).to_pylist()


def frees_memory(step: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable:
    """``step`` of a ``mapInArrow``, which gives free memory back to the system when its task ends.

    Python workers wait for later tasks, beside those that run, and would keep it.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from step(batches)
        pa.default_memory_pool().release_unused()

    return run
