"""Benchmark decontamination: find, cut or drop training text that repeats test items.

The windows of the benchmark (13 consecutive words; a shorter item is one
window) form a small hash table. Every word position of a document looks up the
hash of three words of the window that starts there, and a hit counts only if
all words agree. Documents are read once and only hits are shuffled.

The table is broadcast in blocks of a fixed number of windows, each scanned
against all documents, so a benchmark of any size fits the executors.

Defined cases: NULL texts and items have no words; items without words are
ignored; rows that repeat an id and a text are one document.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunegrid.llm.words import text_key, word_array

WINDOW = 13
#: Windows broadcast at once (some 200 bytes each).
BLOCK_WINDOWS = 500_000


def _lookup_key(words: Column, start: Column, length: Column) -> Column:
    at = lambda i: F.get(words, (start + i).cast("int"))
    return F.xxhash64(length, at(F.lit(0)), at(F.floor(length / 2)), at(length - 1))


def benchmark_windows(benchmark: DataFrame, item_col: str = "item_id", text_col: str = "text",
                      window: int = WINDOW) -> DataFrame:
    """``(key, length, window, items)``: each distinct window and the items that have it."""
    items = benchmark.select(F.col(item_col).cast("string").alias("item"),
                             word_array(F.col(text_col)).alias("words")).where(F.size("words") > 0)
    length = F.least(F.lit(window), F.size("words"))
    starts = items.select("item", "words", length.alias("length"),
                          F.explode(F.sequence(F.lit(0), F.size("words") - length)).alias("start"))
    return starts.groupBy(
        _lookup_key(F.col("words"), F.col("start"), F.col("length")).alias("key"), "length",
        F.slice("words", F.col("start") + 1, F.col("length")).alias("window"),
    ).agg(F.collect_set("item").alias("items"))


def _scan(words: DataFrame, windows: DataFrame, lengths: list[int], first: bool) -> DataFrame:
    """Hits of one block of windows; with the first block also a row for each document."""
    starts = F.sequence(F.lit(-1), F.size("words") - 1)  # -1 stands for the document itself
    places = words.select("id", "text_key", "words", F.explode(starts).alias("start"))
    keys = F.array(*[_lookup_key(F.col("words"), F.col("start"), F.lit(n)) for n in lengths])
    places = places.select("*", F.explode(F.when(F.col("start") >= 0, keys).otherwise(
        F.array(F.lit(None).cast("long")))).alias("key"))
    found = places.join(F.broadcast(windows), "key", "left" if first else "inner")
    hit = F.col("window").isNotNull() & (
        F.slice("words", F.col("start") + 1, F.col("length")) == F.col("window"))
    return found.where((F.col("start") < 0) | hit).select(
        "id", "text_key", F.size("words").alias("n_words"), "start",
        (F.col("start") + F.col("length")).alias("end"), "items")


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                       text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
                       window: int = WINDOW, one_in: int = 20,
                       block_windows: int = BLOCK_WINDOWS) -> DataFrame:
    """One row per document: ``doc_id, text_key, n_words, n_hit, spans, items, contaminated``.

    ``spans`` are the separate ranges ``[start, end)`` of hit words in order,
    ``items`` the sorted ids of the items found. A document is contaminated if
    at least one word in ``one_in``, and at least one, is hit.
    """
    windows = benchmark_windows(benchmark, item_col, item_text_col, window).checkpoint()
    blocks = max(1, -(-windows.count() // block_windows))
    lengths = sorted(r[0] for r in windows.select("length").distinct().collect()) or [window]
    words = docs.select(F.col(id_col).alias("id"), text_key(F.col(text_col)).alias("text_key"),
                        word_array(F.col(text_col)).alias("words"))
    block = F.pmod(F.xxhash64("window"), F.lit(blocks))
    hits = reduce(DataFrame.unionByName, [
        _scan(words, windows.where(block == b), lengths, b == 0) for b in range(blocks)])

    ordered = Window.partitionBy("id", "text_key").orderBy("start")
    reach = F.coalesce(F.max("end").over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(-1))
    hits = hits.withColumn("opens", (F.col("start") > reach).cast("int"))
    hits = hits.withColumn("range", F.sum("opens").over(
        ordered.rowsBetween(Window.unboundedPreceding, 0)))
    ranges = hits.groupBy("id", "text_key", "range").agg(
        F.max("n_words").alias("n_words"), F.min("start").alias("start"), F.max("end").alias("end"),
        F.flatten(F.collect_set("items")).alias("items"))
    found = F.col("end").isNotNull()
    return ranges.groupBy("id", "text_key").agg(
        F.max("n_words").cast("long").alias("n_words"),
        F.coalesce(F.sum(F.col("end") - F.col("start")), F.lit(0)).cast("long").alias("n_hit"),
        F.array_sort(F.collect_list(F.when(found, F.struct("start", "end")))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
    ).select(F.col("id").alias("doc_id"), "text_key", "n_words", "n_hit", "spans", "items",
             ((F.col("n_hit") > 0) & (F.col("n_hit") * one_in >= F.col("n_words"))).alias("contaminated"))


def _is_reported(id_col: str, text_col: str) -> Column:
    return F.col(f"d.{id_col}").eqNullSafe(F.col("r.doc_id")) & (
        text_key(F.col(f"d.{text_col}")) == F.col("r.text_key"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                      text_col: str = "text", **options) -> DataFrame:
    """``docs`` without its contaminated documents."""
    report = find_contamination(docs, benchmark, id_col, text_col, **options)
    return docs.alias("d").join(report.where("contaminated").alias("r"),
                                _is_reported(id_col, text_col), "left_anti")


def cut_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                     text_col: str = "text", **options) -> DataFrame:
    """``docs`` with every hit word, and the separators before it, cut out of its text."""
    report = find_contamination(docs, benchmark, id_col, text_col, **options).where("n_hit > 0")
    text = F.col(f"d.{text_col}")
    word = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
    gap = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*"
    pieces = F.regexp_extract_all(text, F.lit(gap + word), F.lit(0))
    hit = F.flatten(F.transform("r.spans", lambda s: F.sequence(s["start"], s["end"] - 1)))
    stay = F.array_except(F.sequence(F.lit(0), F.size(pieces) - 1), hit)
    rest = F.concat(F.array_join(F.transform(stay, lambda i: F.get(pieces, i)), ""),
                    F.regexp_extract(text, gap + r"\z", 0))
    cut = F.when(F.col("r.doc_id").isNotNull() | F.col("r.text_key").isNotNull(), rest).otherwise(text)
    return docs.alias("d").join(report.alias("r"), _is_reported(id_col, text_col), "left").select(
        *[(cut if c == text_col else F.col(f"d.`{c}`")).alias(c) for c in docs.columns])
