"""Quality classifier learned from rules that only sometimes agree.

Six labellers look at simple properties of a text (upper case, punctuation,
doubled marks, lone marks, letters, repeated words) and call it good, bad, or
abstain. An expectation-maximisation loop estimates from their agreement how reliable each
of them is, without any labelled text, and gives every pattern of votes the
probability that the text is good. Vote patterns are counted over all documents;
there are at most 3**6.

These probabilities train a linear scorer on hashed groups of three bytes and on
repeated words, which also judges texts that the rules are silent about. It is fitted on a sample of
about ``train_texts`` documents, spread evenly by a hash of their ids, and then
scores every whole text.

Defined cases: a text that is NULL or has no words gets score 0 and is rejected;
if there is nothing to learn from, all other texts get the score 0.5 and are
kept; rows are judged one by one, so repeated rows get equal scores.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunegrid.llm.bytewords import frees_memory, range_hashes, text_steps

LABELLERS = ["upper case", "punctuation", "doubled marks", "lone marks", "letters", "repeated words"]
BUCKETS = 2048
TRAIN_TEXTS = 4000
STEP_BYTES = 1 << 20
FIT_ROWS = 64
GOOD, BAD, ABSTAIN = 1, 0, -1
#: Texts of fewer words tell the labellers nothing; so many silent bytes temper the score of short ones.
FEW_WORDS, SILENT_BYTES = 8, 64


def _in(characters: str) -> np.ndarray:
    table = np.zeros(256, np.uint8)
    table[np.frombuffer(characters.encode(), np.uint8)] = 1
    return table


_UPPER, _LOWER, _BLANK = _in(string.ascii_uppercase), _in(string.ascii_lowercase), _in(string.whitespace)
_MARK = _in(string.punctuation)
_LETTER = _UPPER | _LOWER
_LETTER[128:] = 1


def _joined(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All texts with two line ends before each, and where each starts."""
    data = [text.encode() for text in texts]
    sizes = np.fromiter(map(len, data), np.int64, len(data))
    return np.frombuffer(b"\n\n" + b"\n\n".join(data) + b"\n", np.uint8), np.cumsum(sizes + 2) - sizes


def _repeats(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Marks the first byte of each word that equals the word before it in the same text."""
    blank = _BLANK[data]
    begins, ends = (np.flatnonzero(x) + 1 for x in (blank[:-1] > blank[1:], blank[:-1] < blank[1:]))
    words = range_hashes(data.tobytes(), begins, ends)
    same = np.append(False, words[1:] == words[:-1])[:len(words)]
    same[np.searchsorted(begins, starts)] = False
    flags = np.zeros(len(data), np.uint8)
    flags[begins[same]] = 1
    return flags


def votes(texts: list[str]) -> np.ndarray:
    """One row of votes per text that has words."""
    data, starts = _joined(texts)
    count = lambda flags: np.add.reduceat(flags, starts, dtype=np.int64).astype(float)
    mark, blank = _MARK[data], _BLANK[data]
    letters, words = np.maximum(count(_LETTER[data]), 1), np.zeros(len(data), np.uint8)
    words[1:] = blank[:-1] & ~blank[1:] & 1
    doubled, lone = np.zeros_like(words), np.zeros_like(words)
    doubled[1:] = mark[1:] & (data[1:] == data[:-1])
    lone[1:-1] = mark[1:-1] & blank[:-2] & blank[2:]
    # A mark standing alone is no word.
    n_words, chars = np.maximum(count(words) - count(lone), 1), np.maximum(count(1 - blank), 1)

    def vote(value: np.ndarray, good: float, bad: float) -> np.ndarray:
        """Good up to the first limit, bad from the second on, silent between and on few words."""
        return np.where(n_words < FEW_WORDS, ABSTAIN, np.where(value <= good, GOOD, np.where(value >= bad, BAD, ABSTAIN)))

    return np.stack([
        vote(count(_UPPER[data]) / letters, 0.2, 0.5), vote(count(mark) / n_words, 0.35, 0.8),
        vote(count(doubled) / n_words, 0.02, 0.3), vote(count(lone) / n_words, 0.02, 0.3),
        vote(1 - count(_LETTER[data]) / chars, 0.1, 0.25),
        vote(count(_repeats(data, starts)) / n_words, 0.05, 0.25)], 1).astype(np.int8)


#: Each rule knows one kind of trash and is silent about others, which thus must not outvote it: a
#: good text is called bad by a labeller once in ten thousand times at most.
FALSE_ALARMS = 0.0001


def estimate_good(patterns: np.ndarray, counts: np.ndarray, steps: int = 200) -> np.ndarray:
    """Probability that a text with each pattern of votes is good (EM over vote patterns)."""
    cast = patterns != ABSTAIN
    good = np.where((patterns == BAD).any(1), 0.01, 0.99)  # to begin with, any objection counts
    for _ in range(steps):
        prior = (good @ counts + 1) / (counts.sum() + 2)
        logs = []
        for weight, share, least in ((good * counts, prior, 1 - FALSE_ALARMS), ((1 - good) * counts, 1 - prior, 0)):
            # Votes of each labeller on texts of this class, one imagined vote each way.
            yes = np.maximum((weight @ (patterns == GOOD) + 1) / (weight @ cast + 2), least)
            logs.append(np.log(share) + (patterns == GOOD) @ np.log(yes) + (patterns == BAD) @ np.log(1 - yes))
        good = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -50, 50)))
    return good


def _buckets(data: np.ndarray) -> np.ndarray:
    """Hash of each byte and the two before it."""
    wide = data.astype(np.uint32)
    mixed = (wide[:-2] * 65_536 + wide[1:-1] * 256 + wide[2:]) * np.uint32(2_654_435_761)
    return mixed >> np.uint32(32 - (BUCKETS - 1).bit_length())


def features(text: str) -> np.ndarray:
    """Shares of the buckets in one text; the last counts repeated words."""
    data, starts = _joined([text])
    found = np.append(np.bincount(_buckets(data[:-1]), minlength=BUCKETS), _repeats(data, starts).sum())
    return (found / (len(data) - 3 + SILENT_BYTES)).astype(np.float32)


def pack_row(row: np.ndarray) -> bytes:
    """The values of one row that aren't zero, and a bit for each bucket that tells where they are."""
    return row[row != 0].tobytes() + np.packbits(row != 0).tobytes()


def unpack_rows(packed: Iterable[bytes], count: int) -> np.ndarray:
    rows, marks = np.zeros((count, BUCKETS + 1), np.float32), BUCKETS // 8 + 1
    for row, data in zip(rows, packed):
        filled = np.unpackbits(np.frombuffer(data[-marks:], np.uint8), count=len(row)).view(bool)
        row[filled] = np.frombuffer(data[:-marks], np.float32)
    return rows


def fit_scorer(rows: np.ndarray, good: np.ndarray, steps: int = 300) -> np.ndarray:
    """Weights of the buckets, and an intercept, by logistic regression on probabilities.

    Only ``FIT_ROWS`` rows at a time are scaled and widened, so the fit needs little memory besides ``rows``.
    """
    scale = 1 / np.sqrt(rows.mean(0) + 1e-4)
    parts = [slice(at, at + FIT_ROWS) for at in range(0, len(rows), FIT_ROWS)]

    def inputs(part: slice) -> np.ndarray:
        scaled = rows[part] * scale
        return np.column_stack([scaled, np.ones(len(scaled), np.float32)])

    weights, speed = np.zeros(rows.shape[1] + 1), 0
    rate = 4 / np.concatenate([np.square(inputs(part)).sum(1) for part in parts]).mean()
    for _ in range(steps):
        slope = np.zeros_like(weights)
        for part in parts:
            wide = inputs(part).astype(float)
            slope += (good[part] - 1 / (1 + np.exp(-np.clip(wide @ weights, -30, 30)))) @ wide
        speed = 0.9 * speed + rate * (slope / len(good) - 1e-5 * weights)
        weights = weights + speed
    return np.append(weights[:-1] * scale, weights[-1]).astype(np.float32)


def score_texts(texts: list[str], weights: np.ndarray) -> np.ndarray:
    """Probability that each text is good; every text must have words."""
    data, starts = _joined(texts)
    each = weights[BUCKETS] * _repeats(data, starts)
    each[2:] += weights[_buckets(data)]
    stops = np.append(starts[1:] - 2, len(data) - 1)
    sums = np.add.reduceat(each, np.stack([starts, stops], 1).ravel(), dtype=np.float64)[::2]
    return 1 / (1 + np.exp(-np.clip(sums / (stops - starts + SILENT_BYTES) + weights[-1], -30, 30)))


def _worded(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(F.rlike("text", F.lit(r"\S")))


def learn_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  train_texts: int = TRAIN_TEXTS) -> np.ndarray | None:
    """Weights of the linear scorer; None if no document has words."""
    @frees_memory
    def ballots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in text_steps(batch.column(0), STEP_BYTES):
                found, n = np.unique(votes(texts), axis=0, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.tolist(), pa.list_(pa.int32())), pa.array(n)], ["votes", "n"])

    worded = _worded(docs, id_col, text_col)
    counted = worded.select("text").mapInArrow(ballots, "votes array<int>, n bigint").groupBy("votes").agg(
        F.sum("n").alias("n")).orderBy("votes").collect()
    if not counted:
        return None
    patterns, counts = np.array([r.votes for r in counted]), np.array([r.n for r in counted], float)
    good = dict(zip(map(tuple, patterns.tolist()), estimate_good(patterns, counts).tolist()))

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0).to_pylist()
            yield pa.RecordBatch.from_arrays([
                pa.array([good[tuple(votes([t])[0].tolist())] for t in texts], pa.float64()),
                pa.array([pack_row(features(t)) for t in texts], pa.binary())], ["good", "features"])

    share = min(1.0, train_texts / counts.sum())
    drawn = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(share * (1 << 30))
    sample = worded.where(drawn).select("text").mapInArrow(examples, "good double, features binary").toArrow()
    if not sample.num_rows:
        return None
    rows = unpack_rows((packed.as_py() for packed in sample["features"]), sample.num_rows)
    return fit_scorer(rows, sample["good"].to_numpy())


def score_quality(docs: DataFrame, weights: np.ndarray | None, id_col: str = "doc_id",
                  text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """All columns of ``docs`` in a struct ``row``, ``score`` (0 to 1), and whether to ``keep`` it."""
    @frees_memory
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.zeros(batch.num_rows)
            for first, texts in text_steps(batch.column(0).field(text_col), STEP_BYTES):
                rows = np.array([i for i, t in enumerate(texts) if t and not t.isspace()], np.int64)
                if len(rows):
                    scores[first + rows] = 0.5 if weights is None else score_texts([texts[i] for i in rows], weights)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores), pa.array(scores >= threshold)],
                                             ["row", "score", "keep"])

    rows = docs.select(F.struct("*").alias("row"))
    return rows.mapInArrow(score, T.StructType([
        *rows.schema, T.StructField("score", T.DoubleType()), T.StructField("keep", T.BooleanType())]))


def classify_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     train_texts: int = TRAIN_TEXTS) -> DataFrame:
    """``(doc_id, score, keep)`` of every document."""
    weights = learn_quality(docs, id_col, text_col, train_texts)
    return score_quality(docs.select(id_col, text_col), weights, id_col, text_col).select(
        F.col("row")[id_col].alias("doc_id"), "score", "keep")


def drop_low_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     train_texts: int = TRAIN_TEXTS) -> DataFrame:
    """``docs`` without the rejected documents."""
    weights = learn_quality(docs, id_col, text_col, train_texts)
    return score_quality(docs, weights, id_col, text_col).where("keep").select("row.*")
