"""Splitting text into the pieces that byte-level BPE encodes on their own.

Gives the matches of the pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

for many texts at once, from the class of each character, some thirty times
faster than a regular expression engine called per text. Pieces that were met before
are found by their hashes, all at once, so only new ones become Python strings.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute
import regex

from tunegrid.llm.bytewords import hashes_of_ranges, slices

SPACE, BLANK, LETTER, NUMBER, OTHER = range(5)


def character_classes(find: Callable[[str, str], str]) -> np.ndarray:
    """Class of every character; ``find(pattern, text)`` gives all characters that match."""
    found = np.full(0x110000, OTHER, np.uint8)
    for first in range(0, 0x110000, 1 << 14):  # all at once would take some 60 MB
        some = "".join(chr(c) for c in range(first, first + (1 << 14)) if not 0xD800 <= c < 0xE000)
        for kind, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (SPACE, r"\s")):
            found[np.frombuffer(find(pattern, some).encode("utf-32-le"), np.uint32)] = kind
    found[ord(" ")] = BLANK
    return found


@cache
def usual_classes() -> np.ndarray:
    """Classes by the regex module."""
    return character_classes(lambda pattern, text: "".join(regex.findall(pattern + "+", text)))


def find_pieces(texts: Sequence[str], classes: np.ndarray) -> tuple[str, np.ndarray, np.ndarray, np.ndarray]:
    """``(joined, characters, cuts, counts)``: where the pieces of all texts start in the joined
    text, in order, and how many each text has."""
    joined = "".join(texts)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    if not joined:
        return joined, np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(len(texts), np.int64)
    chars = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    ends = np.cumsum(sizes)
    first = np.zeros(len(chars) + 1, bool)  # where a text starts; also past the last one
    first[ends - sizes] = True
    first[-1] = True

    kind = classes[chars]
    gap = kind <= BLANK
    # A blank joins the word after it; of several spaces only the last one is left to the word.
    starts = np.empty(len(kind), bool)
    np.not_equal(kind[1:], kind[:-1], out=starts[1:])
    starts[1:] &= (kind[:-1] != BLANK) & ~(gap[1:] & gap[:-1])
    starts[:-1] |= gap[:-1] > gap[1:]
    starts |= first[:-1]
    cut_off = ends[sizes > 0] - 1  # spaces that end a text stay together
    starts[cut_off] &= ~gap[cut_off] | first[cut_off] | ~gap[cut_off - 1]

    quotes = np.flatnonzero((chars == ord("'")) & starts)
    for at in quotes.tolist():
        tail = joined[at + 1:at + 3]
        size = 1 if tail[:1] in tuple("stmd") else 2 if tail in ("re", "ve", "ll") else 0
        if size and not first[at + 1:at + 1 + size].any():
            starts[at + 1:at + 1 + size] = False
            starts[at + 1 + size:at + 2 + size] = True

    cuts = np.flatnonzero(starts)
    counts = np.searchsorted(cuts, ends) - np.searchsorted(cuts, ends - sizes)
    return joined, chars, cuts, counts


class PieceMemo:
    """Token ids of pieces, each encoded once, as texts repeat most of their pieces.

    ``encode`` takes a list of new pieces and gives the ids of each. A hash of 64 bits
    stands for a piece: open addressing in one array finds many pieces at once, and the ids
    of all pieces stand one after another in a second one.
    """

    #: Pieces kept before it starts anew; each takes some 30 bytes.
    ENTRIES = 400_000

    def __init__(self, encode: Callable[[list[str]], Iterable[Sequence[int]]], classes: np.ndarray | None = None):
        self.encode = encode
        self.classes = usual_classes() if classes is None else classes
        self._clear()

    def _clear(self) -> None:
        self.keys, self.places = np.zeros(1 << 16, np.uint64), np.zeros(1 << 16, np.int32)
        self.starts, self.ids, self.used = np.zeros(1, np.int64), np.zeros(0, np.uint32), 0

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """Place of each piece, or -1."""
        mask = np.uint64(len(self.keys) - 1)
        found, left, slots = np.full(len(hashes), -1, np.int64), np.arange(len(hashes)), hashes & mask
        while len(left):
            there = self.keys[slots]
            same = there == hashes[left]
            found[left[same]] = self.places[slots[same]]
            on = ~same & (there != 0)
            left, slots = left[on], (slots[on] + np.uint64(1)) & mask
        return found

    def _insert(self, hashes: np.ndarray, places: np.ndarray) -> None:
        """Take in different hashes that are not there yet."""
        mask = np.uint64(len(self.keys) - 1)
        slots = hashes & mask
        while len(hashes):
            free = np.flatnonzero(self.keys[slots] == 0)
            taken, first = np.unique(slots[free], return_index=True)
            put = free[first]
            self.keys[taken], self.places[taken] = hashes[put], places[put]
            rest = np.ones(len(hashes), bool)
            rest[put] = False
            hashes, places, slots = hashes[rest], places[rest], (slots[rest] + np.uint64(1)) & mask

    def _add(self, hashes: np.ndarray, pieces: list[str]) -> None:
        new = [np.asarray(ids, np.uint32) for ids in self.encode(pieces)]
        ends = self.starts[-1] + np.cumsum([len(ids) for ids in new])
        places = np.arange(self.used, self.used + len(new), dtype=np.int32)
        self.starts, self.ids = np.append(self.starts, ends), np.concatenate([self.ids, *new])
        self.used += len(new)
        if 2 * self.used > len(self.keys):
            old = self.keys != 0
            hashes, places = np.append(self.keys[old], hashes), np.append(self.places[old], places)
            size = 1 << int(4 * self.used - 1).bit_length()
            self.keys, self.places = np.zeros(size, np.uint64), np.zeros(size, np.int32)
        self._insert(hashes, places)

    def ids_of(self, texts: Sequence[str]) -> list[bytes]:
        """The ids of each text, as bytes of unsigned 32-bit integers."""
        if self.used > self.ENTRIES or len(self.ids) > 8 * self.ENTRIES:
            self._clear()
        joined, chars, cuts, counts = find_pieces(texts, self.classes)
        if not len(cuts):
            return [b""] * len(texts)
        stops = np.append(cuts[1:], len(chars))
        hashes = np.maximum(hashes_of_ranges(chars, cuts, stops), np.uint64(1))  # 0 marks a free slot
        place = self._find(hashes)
        missing = np.flatnonzero(place < 0)
        if len(missing):
            new, first = np.unique(hashes[missing], return_index=True)
            at = missing[first]
            self._add(new, [joined[a:b] for a, b in zip(cuts[at].tolist(), stops[at].tolist())])
            place[missing] = self._find(hashes[missing])
        starts = self.starts[place]
        sizes = self.starts[place + 1] - starts
        ends = np.cumsum(sizes)
        data = self.ids[np.arange(ends[-1]) + np.repeat(starts - ends + sizes, sizes)].astype("<u4").tobytes()
        bounds = (4 * np.append(0, ends)[np.append(0, np.cumsum(counts))]).tolist()
        return [data[a:b] for a, b in zip(bounds, bounds[1:])]


def encode_batches(texts: pa.Array, memo: PieceMemo, most: int = 1 << 20) -> Iterator[tuple[int, list[bytes]]]:
    """Ids of a column of texts, about ``most`` bytes at a time; NULL counts as empty."""
    sizes = pa.compute.fill_null(pa.compute.binary_length(texts), 0).to_pylist()
    for part in slices(sizes, most):
        yield part.start, memo.ids_of([text or "" for text in texts.slice(part.start, part.stop - part.start).to_pylist()])
