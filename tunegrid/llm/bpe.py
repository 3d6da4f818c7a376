"""Byte-level BPE encoding and decoding in time linear in the text.

Merging the best-ranked pair again and again takes more than linear time on
long pieces. Its result has a property that can be checked locally: a sequence
of tokens is the merge result exactly if every two neighbours are what merging
their joined bytes gives. So an encoder may take the longest token that starts
at a position (an Aho-Corasick automaton over Latin-1 text, one character per
byte, finds all of them in one pass), keep it if it is compatible with the token
before it, try a shorter one if not, and step back if none is left. A position
from which it stepped back is never tried again, as only one token sequence
can lead to it.

Defined cases: a NULL text is empty and has no tokens; all other columns are
left alone; rows are handled one by one, so repeated rows repeat.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunegrid.llm.bytewords import frees_memory
from tunegrid.llm.pieces import PieceMemo, character_classes, encode_batches


def read_ranks(path: str) -> dict[bytes, int]:
    """The ranks of a ``.tiktoken`` file: base64 bytes and a number per line."""
    return _ranks(Path(path).read_bytes())


def _ranks(content: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


class BytePairEncoder:
    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.halves: dict[int, tuple[int, int]] = {}  # the last merge that makes a token
        self.met: dict[tuple[int, int], bool] = {}
        self.automaton = ahocorasick.Automaton()
        for rank in sorted(self.tokens):
            token = self.tokens[rank]
            if len(token) > 1 and not self._find_halves(rank, token):
                continue  # no merges lead to it: it only stands for a whole piece
            self.automaton.add_word(token.decode("latin-1"), (rank, len(token)))
        self.automaton.make_automaton()

    def _find_halves(self, rank: int, token: bytes) -> bool:
        for cut in range(1, len(token)):
            pair = self.ranks.get(token[:cut], rank), self.ranks.get(token[cut:], rank)
            if max(pair) < rank and all(len(self.tokens[r]) == 1 or r in self.halves for r in pair) \
                    and self._undo_merges(*pair, rank):
                self.halves[rank] = pair
                return True
        return False

    def _undo_merges(self, left: int, right: int, limit: float) -> bool:
        """Whether no merge across the border comes before ``limit`` or a merge that made a side.

        Goes back in time: of the two tokens at the border, the one merged last is
        replaced by its half at the border. Equal merges happen from left to right.
        """
        while True:
            across = self.ranks.get(self.tokens[left] + self.tokens[right])
            if across is not None and across < limit:
                return False
            made = [r if r in self.halves else -1 for r in (left, right)]
            if max(made) < 0:
                return True
            if made[0] > made[1]:
                limit, left = left, self.halves[left][1]
            else:
                limit, right = right + 1, self.halves[right][0]

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging the joined bytes of two tokens gives just these two."""
        if (found := self.met.get((left, right))) is None:
            if len(self.met) > 150_000:
                self.met.clear()
            found = self.met[left, right] = self._undo_merges(left, right, float("inf"))
        return found

    def encode_piece(self, piece: str) -> list[int]:
        """Token ids of one match of the split pattern."""
        data = piece.encode()
        if (whole := self.ranks.get(data)) is not None:
            return [whole]
        at: list[list[tuple[int, int]]] = [[] for _ in data]  # tokens by start, shortest first
        for end, match in self.automaton.iter(data.decode("latin-1")):
            at[end - match[1] + 1].append(match)
        out: list[tuple[int, int]] = []
        start = 0
        while start < len(data):
            options = at[start]
            while options:
                rank, size = options.pop()  # each option is tried once
                if (start + size == len(data) or at[start + size]) and (
                        not out or self.compatible(out[-1][0], rank)):
                    out.append((rank, size))
                    start += size
                    break
            else:
                start -= out.pop()[1]
        return [rank for rank, _ in out]

    def encode_pieces(self, pieces: list[str]) -> list[list[int]]:
        return [self.encode_piece(piece) for piece in pieces]


@lru_cache(maxsize=1)
def library_classes() -> np.ndarray:
    """Character classes as tiktoken has them, whose version of Unicode is its own.

    It skips text that its pattern doesn't match, so encoding all characters by single bytes
    gives those that a class holds.
    """
    def find(pattern: str, text: str) -> str:
        probe = tiktoken.Encoding("probe", pat_str=pattern, mergeable_ranks={bytes([i]): i for i in range(256)},
                                  special_tokens={})
        return bytes(probe.encode_ordinary(text)).decode()

    return character_classes(find)


@lru_cache(maxsize=1)
def _shared_memo(content: bytes) -> PieceMemo:
    """One per Python worker: later tasks find the pieces of earlier ones."""
    return PieceMemo(BytePairEncoder(_ranks(content)).encode_pieces, library_classes())


def encode_texts(docs: DataFrame, ranks_path: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``(doc_id, ids)``: the token ids of each text, without special tokens."""
    # The vocabulary is a fixed file; the tasks need not find it on their machines.
    ranks = docs.sparkSession.sparkContext.broadcast(Path(ranks_path).read_bytes())

    @frees_memory
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = _shared_memo(ranks.value)
        for batch in batches:
            for at, found in encode_batches(batch.column(1), memo):
                ends = np.cumsum([0, *map(len, found)]) // 4
                ids = pa.array(np.frombuffer(b"".join(found), "<i4"))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(found)),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids)], ["doc_id", "ids"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(encode, T.StructType([
        T.StructField("doc_id", rows.schema["doc_id"].dataType),
        T.StructField("ids", T.ArrayType(T.IntegerType()))]))


def decode_ids(tokens: DataFrame, ranks_path: str, ids_col: str = "ids") -> DataFrame:
    """``tokens`` with a column ``decoded``: the bytes its ids stand for."""
    ranks = tokens.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    @frees_memory
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = np.full(max(ranks.value.values()) + 1, b"", object)
        for token, rank in ranks.value.items():
            words[rank] = token
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = batch.slice(at, 256)
                ids = rows.column(rows.schema.get_field_index(ids_col))
                ends = ids.offsets.to_numpy()
                data = words[ids.values.to_numpy()[ends[0]:ends[-1]]].tolist()
                ends = (ends - ends[0]).tolist()
                decoded = [b"".join(data[a:b]) for a, b in zip(ends, ends[1:])]
                yield rows.append_column("decoded", pa.array(decoded, pa.binary()))

    return tokens.mapInArrow(decode, T.StructType([*tokens.schema, T.StructField("decoded", T.BinaryType())]))
