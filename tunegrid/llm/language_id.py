"""Language identification by prediction by partial matching (PPM).

Each language gets a tree of byte contexts: how often every byte followed the two
bytes before it. The probability of a byte comes from the longest context that
has seen it; for each context that has not, an escape probability (the number of
different followers against all, method C) is paid, and bytes which that context
could have predicted are excluded below it. So the probabilities of all bytes
add up to one, and their logarithms are exact code lengths. The language that
writes a text in the fewest bits is the prediction.

Counts are gathered over all labelled texts, then frozen. There are at most 256**3
different ones per language, so the model stays small however large the corpus.

Defined cases: a text that is NULL or has no letter is ``und`` with score 0, as
is every text if there was nothing to learn from; equal code lengths go to the
first language in alphabetical order.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunegrid.llm.bytewords import slices

STEP_BYTES = 2 << 20
UNKNOWN = "und"


def _contexts(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Every byte with the two before it as one number, and where each text starts."""
    data = [text.encode() for text in texts]
    joined = np.frombuffer(b"\n\n" + b"\n\n".join(data), np.uint8).astype(np.int32)
    codes = (joined[:-2] << 16) | (joined[1:-1] << 8) | joined[2:]
    sizes = np.fromiter(map(len, data), np.int64, len(data))
    return codes, np.cumsum(sizes + 2) - sizes - 2


def count_contexts(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``(lang, code, n)``: followers of two-byte contexts in the texts of each language."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, langs = batch.column(0).to_pylist(), np.array(batch.column(1).to_pylist(), object)
            for lang in sorted(set(langs)):
                rows = np.flatnonzero(langs == lang)
                for part in slices([len(texts[i]) for i in rows], 4 * STEP_BYTES):
                    codes, starts = _contexts([texts[i] for i in rows[part]])
                    between = np.concatenate([starts[1:] - 2, starts[1:] - 1])  # the gaps between texts
                    found, n = np.unique(np.delete(codes, between), return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(found), pa.string()), pa.array(found), pa.array(n)], ["lang", "code", "n"])

    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")).where(
        F.col("lang").isNotNull() & (F.octet_length("text") > 0))
    return rows.mapInArrow(count, "lang string, code int, n bigint").groupBy("lang", "code").agg(
        F.sum("n").alias("n"))


def _escaped(counts: np.ndarray, lower: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities of followers per context (rows), and what an escape makes of ``lower``."""
    total, kinds = counts.sum(1, keepdims=True), (counts > 0).sum(1, keepdims=True)
    left = 1 - np.where(counts > 0, lower, 0).sum(1, keepdims=True)
    factor = np.where(total == 0, 1.0, kinds / np.maximum(total + kinds, 1) / np.maximum(left, 1e-12))
    return np.where(counts > 0, counts / np.maximum(total + kinds, 1), factor * lower), factor


def bits_tables(codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code lengths in one language from its counts of sorted ``codes`` (0 where only others have them).

    For each code; for a byte after one byte; and what an escape from two bytes adds.
    """
    pairs = np.bincount(codes & 0xFFFF, counts, 1 << 16).reshape(256, 256)
    single, _ = _escaped(pairs.sum(0, keepdims=True), np.full((1, 256), 1 / 256))
    double, _ = _escaped(pairs, single)
    context, follower = codes >> 8, double.ravel()[codes & 0xFFFF]
    total = np.bincount(context, counts, 1 << 16)
    kinds = np.bincount(context, counts > 0, 1 << 16)
    left = 1 - np.bincount(context, np.where(counts > 0, follower, 0), 1 << 16)
    factor = np.where(total == 0, 1.0, kinds / np.maximum(total + kinds, 1) / np.maximum(left, 1e-12))
    known = np.where(counts > 0, counts / np.maximum(total + kinds, 1)[context], factor[context] * follower)
    return tuple(-np.log2(x).astype(np.float32) for x in (known, double.ravel(), factor))


class LanguageModel:
    """Frozen code lengths of all languages, for every context seen in any of them."""

    def __init__(self, languages: list[str], codes: np.ndarray, counts: np.ndarray):
        self.languages = languages
        self.place = np.full(1 << 24, -1, np.int32)
        self.place[codes] = np.arange(len(codes))
        tables = [bits_tables(codes, n) for n in counts]
        self.known, self.pairs, self.escape = (np.stack(x, axis=1) for x in zip(*tables))

    def code_lengths(self, texts: list[str]) -> np.ndarray:
        """Bits each text takes in each language."""
        codes, starts = _contexts(texts)
        place = self.place[codes]
        bits = self.known[place]
        new = np.flatnonzero(place < 0)
        bits[new] = self.escape[codes[new] >> 8] + self.pairs[codes[new] & 0xFFFF]
        stops = np.append(starts[1:] - 2, len(codes))
        cuts = np.minimum(np.stack([starts, stops], 1).ravel(), len(codes) - 1)
        sums = np.add.reduceat(bits, cuts, axis=0, dtype=np.float64)[::2]
        sums[-1] = bits[starts[-1]:].sum(0, dtype=np.float64)
        return sums


@lru_cache(maxsize=1)
def _model(content: bytes) -> LanguageModel:
    """One per Python worker."""
    table = pa.ipc.open_stream(content).read_all()
    langs, codes = np.array(table["lang"].to_pylist(), object), table["code"].to_numpy()
    languages, every = sorted(set(langs)), np.unique(codes)
    counts = np.zeros((len(languages), len(every)))
    for i, lang in enumerate(languages):
        mine = langs == lang
        counts[i, np.searchsorted(every, codes[mine])] = table["n"].to_numpy()[mine]
    return LanguageModel(languages, every, counts)


def identify_languages(docs: DataFrame, counts: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, lang_pred, score)`` by the counts of ``count_contexts``; ``score`` is the
    probability of the language among those learned, all being equally likely before."""
    table = counts.toArrow().combine_chunks()
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as stream:
        stream.write_table(table)
    shared = docs.sparkSession.sparkContext.broadcast(sink.getvalue().to_pybytes())
    learned = table.num_rows > 0

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, lettered = batch.column(1).to_pylist(), batch.column(2).to_pylist()
            langs, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
            rows = [i for i, letter in enumerate(lettered) if letter and learned]
            for part in slices([len(texts[i]) for i in rows], STEP_BYTES):
                model = _model(shared.value)
                bits = model.code_lengths([texts[i] for i in rows[part]])
                best = bits.argmin(1)
                odds = np.exp2(np.maximum(bits.min(1, keepdims=True) - bits, -1000)).sum(1)
                for i, b, o in zip(rows[part], best.tolist(), odds.tolist()):
                    langs[i], scores[i] = model.languages[b], 1 / o
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                ["doc_id", "lang_pred", "score"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"),
                       F.coalesce(F.rlike(text_col, F.lit(r"\p{L}")), F.lit(False)).alias("lettered"))
    return rows.mapInArrow(predict, T.StructType([
        T.StructField("doc_id", rows.schema["doc_id"].dataType), T.StructField("lang_pred", T.StringType()),
        T.StructField("score", T.DoubleType())]))
