"""Near-duplicate groups by Order MinHash and banded alignment.

A document's k-mers (five consecutive words, numbered when one occurs again) get
a random order per sketch. A sketch is the two smallest of them in the order in
which they stand in the text, so it agrees for texts that are alike word by word
and not merely in vocabulary. With 16 sketches, two documents of similarity 0.8
share none with a probability below one in a million. A text that repeats some of
its k-mers also gets the sketches of their first occurrences alone, which it shares
with a text that says the same once.

Documents with an equal sketch are not compared all with all. Each is compared
with a hub, the member that shares most sketches with others, which links most
copies to the text they stem from. And all members are sorted by their next
sketches, so that those which agree in several of them stand side by side, and
neighbours are compared: that finds the closest texts of a document that resembles
no hub. Documents of similarity 0.8 share three or more sketches, except for one pair in
thirty thousand, so pairs with fewer are left out before their texts are fetched: most
texts that merely quote the same passage are. The others are verified on whole texts: a
banded alignment of their words settles close pairs, and the exact share of common k-mers
the rest.

That joins most of each group, whatever its size. What can still be missing are links
between documents that share sketches but are in different classes so far. Those with
fewer than three sketches in common with other classes are settled. For the rest an exact
prefix filter finds all links: if the k-mers of each text are sorted rarest first, two
similar texts share one near the start.

The similarity of two texts is the Jaccard similarity of their sets of k-mers; a
text of fewer than five words is one k-mer.

Defined cases: documents without words or without an id are never linked; rows
that repeat an id are one document; the class id is the smallest id of the group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunegrid.llm.bytewords import frees_memory, join_words, mix, range_hashes, slices
from tunegrid.operators.graph import connected_components

WORDS, SIMILARITY, SKETCHES = 5, 0.8, 16
#: Texts are hashed in steps of so many bytes, as the arrays of a step take many times its size.
STEP_BYTES = 1 << 18
#: How many rows further a document is compared with its neighbours.
REACH = 2
#: So many sketches at least are common to similar texts.
COMMON = 3
#: Alignment settles pairs of at most so many word edits; counting k-mers is cheaper for the others.
EDITS = 4
#: Up to so many ids, some 16 bytes each, are sent to all executors to pick out their texts.
BROADCAST_IDS = 1 << 22


def _kmers(texts: list, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all k-mers of all texts, and how many each text has."""
    data, starts, ends, counts = join_words(texts)
    sizes = np.where(counts > 0, np.maximum(counts - k + 1, 1), 0)
    first_word = np.repeat(np.cumsum(counts) - counts, sizes)
    at = first_word + np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    last = np.minimum(at + k, first_word + np.repeat(counts, sizes)) - 1
    return range_hashes(data, starts[at], ends[last]), sizes


def _least_pairs(labelled: np.ndarray, sizes: np.ndarray, sketches: int) -> np.ndarray:
    """For each text and sketch a hash of its two smallest k-mers, in the order of the text."""
    first, doc = np.cumsum(sizes) - sizes, np.repeat(np.arange(len(sizes)), sizes)
    top, out = np.uint64(2**64 - 1), np.empty((len(sizes), sketches), np.uint64)
    for s in range(sketches):
        rank = mix(labelled, s + 1)
        least = np.minimum.reduceat(rank, first)
        at = np.flatnonzero(rank == least[doc])
        at = at[np.append(True, np.diff(doc[at]) != 0)]
        rank[at] = top
        second = np.minimum.reduceat(rank, first)
        next_at = np.flatnonzero(rank == second[doc])
        next_at = next_at[np.append(True, np.diff(doc[next_at]) != 0)]
        early, late = np.minimum(at, next_at), np.maximum(at, next_at)
        out[:, s] = mix(labelled[early] * np.uint64(3) + labelled[late], s + 1)
    return out


def order_sketches(texts: list, k: int = WORDS, sketches: int = SKETCHES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(rows of sketches, positions of their texts, whether they count first occurrences only)``.

    A text without words has no row, one that repeats k-mers has two.
    """
    hashes, sizes = _kmers(texts, k)
    has_words = np.flatnonzero(sizes)
    sizes = sizes[has_words]
    if not len(sizes):
        return np.zeros((0, sketches), np.uint64), has_words, has_words > 0
    doc = np.repeat(np.arange(len(sizes)), sizes)
    # Number the occurrences of a k-mer in its text.
    own = mix(hashes + doc.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(own, kind="stable")
    opens = np.append(True, np.diff(own[order]) != 0)
    run = np.flatnonzero(opens)
    occurrence = np.empty(len(own), np.uint64)
    occurrence[order] = np.arange(len(own)) - np.repeat(run, np.diff(np.append(run, len(own))))
    found = _least_pairs(mix(hashes + occurrence), sizes, sketches)

    different = np.bincount(doc[occurrence == 0], minlength=len(sizes))
    repeats = different < sizes
    if not repeats.any():
        return found, has_words, ~repeats
    once = _least_pairs(mix(hashes[(occurrence == 0) & repeats[doc]]), different[repeats], sketches)
    return (np.concatenate([found, once]), np.concatenate([has_words, has_words[repeats]]),
            np.concatenate([~repeats, repeats[repeats]]))


def aligned_within(a: np.ndarray, b: np.ndarray, band: int) -> int | None:
    """Word edits that turn ``a`` into ``b`` if at most ``band``, else None.

    Keeps only how far each diagonal of the band gets with a given number of edits.
    """
    if abs(len(a) - len(b)) > band:
        return None
    stops = {}

    def run(shift: int, at: int) -> int:
        """How far ``a[at:]`` agrees with ``b[at + shift:]``."""
        if shift not in stops:
            lo, hi = max(0, -shift), min(len(a), len(b) - shift)
            stops[shift] = np.append(np.flatnonzero(a[lo:hi] != b[lo + shift:hi + shift]) + lo, hi)
        return int(stops[shift][np.searchsorted(stops[shift], at)]) if at <= stops[shift][-1] else at

    reach = {0: run(0, 0)}
    for edits in range(band + 1):
        if reach.get(len(b) - len(a), -1) >= len(a):
            return edits
        further = {}
        for shift in range(-edits - 1, edits + 2):
            # One more edit: replace a word, drop one of a, or take in one of b.
            at = max(reach.get(shift, -2) + 1, reach.get(shift + 1, -2) + 1, reach.get(shift - 1, -1))
            at = min(at, len(a), len(b) - shift)
            if at >= max(0, -shift):
                further[shift] = run(shift, at)
        reach = further
    return None


def similar_texts(a: str, b: str, k: int = WORDS, similarity: float = SIMILARITY) -> bool:
    """Whether two texts share enough of their k-mers."""
    if a == b:
        return True
    data, starts, ends, counts = join_words([a, b])
    words = range_hashes(data, starts, ends)
    first, second = words[:counts[0]], words[counts[0]:]
    hashes, sizes = _kmers([a, b], k)
    sets = np.unique(hashes[:sizes[0]]), np.unique(hashes[sizes[0]:])
    small, large = sorted(map(len, sets))
    if small < similarity * large:
        return False
    # An edit changes at most k k-mers of each text, so few edits prove the similarity.
    band = min(EDITS, int(small * (1 - similarity) / (k * (1 + similarity))))
    if band and aligned_within(first, second, band) is not None:
        return True
    common = len(np.intersect1d(*sets, assume_unique=True))
    return common >= similarity * (small + large - common)


def _next_sketches(found: np.ndarray) -> np.ndarray:
    """For each sketch 21 bits of each of the three after it, going round."""
    bits = found >> np.uint64(43)
    after = [np.roll(bits, -step, axis=1) << np.uint64(21 * (3 - step)) for step in (1, 2, 3)]
    return after[0] | after[1] | after[2]


def _sketch_rows(docs: DataFrame, k: int, sketches: int) -> DataFrame:
    @frees_memory
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(2).to_pylist(), STEP_BYTES):
                rows = batch.slice(part.start, part.stop - part.start)
                found, at, once = order_sketches(rows.column(1).to_pylist(), k, sketches)
                ids = rows.column(0).to_numpy()[at]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.repeat(ids, sketches)), pa.array(found.ravel().view(np.int64)),
                    pa.array(_next_sketches(found).ravel().view(np.int64)),
                    pa.array(np.repeat(once, sketches))], ["id", "sketch", "next", "once"])

    return docs.select("id", "text", F.octet_length("text").cast("long").alias("size")).mapInArrow(
        sketch, "id bigint, sketch bigint, next bigint, once boolean")


def _neighbours(rows: DataFrame) -> DataFrame:
    """``(a, b)``: members of a sketch that stand side by side when sorted by their next sketches.

    A sort deals out rows evenly, however many share a sketch. Only rows on both sides of
    the place where one task ends and the next begins are not paired.
    """
    @frees_memory
    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, none = np.zeros((2, 0), np.int64), np.zeros(0, np.int64)
        for batch in batches:
            ids, sketch = both = np.hstack([last, [batch.column(0).to_numpy(), batch.column(1).to_numpy()]])
            pairs = [(np.flatnonzero(sketch[step:] == sketch[:-step]), step) for step in range(1, REACH + 1)]
            last = both[:, -REACH:]
            ends = [np.concatenate([none, *x]) for x in zip(*[(ids[at], ids[at + step]) for at, step in pairs])]
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(*ends)), pa.array(np.maximum(*ends))], ["a", "b"])

    order = ["sketch", "next", "id"]
    return rows.repartitionByRange(*order).sortWithinPartitions(*order).select("id", "sketch").mapInArrow(
        pair, "a bigint, b bigint")


def _candidates(sketches: DataFrame) -> DataFrame:
    """``(a, b)``, ``a < b``: each member of a sketch with its hub and neighbours, if they share enough sketches."""
    shared = sketches.groupBy("sketch").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    rows = sketches.join(shared, "sketch")
    support = rows.groupBy("id").agg(F.sum("members").alias("support"), F.count(F.lit(1)).alias("own"))
    rows = rows.join(support, "id").select("id", "sketch", "next", "support", "own").checkpoint()
    hubs = rows.groupBy("sketch").agg((
        -F.max(F.struct("support", (-F.col("id")).alias("least")))["least"]).alias("hub"))
    to_hubs = rows.join(hubs, "sketch").select(F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b"))
    pairs = to_hubs.unionByName(_neighbours(rows)).where("a <> b").distinct()
    # An id with several texts can have any number of sketches: it has no set here, and its pairs stay.
    sets = rows.where(F.col("own") <= 2 * SKETCHES).groupBy("id").agg(F.collect_set("sketch").alias("sketches"))
    common = F.size(F.array_intersect("a_set.sketches", "b_set.sketches"))
    return pairs.join(sets.alias("a_set"), F.col("a") == F.col("a_set.id"), "left").join(
        sets.alias("b_set"), F.col("b") == F.col("b_set.id"), "left").where(
        F.col("a_set.id").isNull() | F.col("b_set.id").isNull() | (common >= COMMON)).select("a", "b")


def _texts_of(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """``texts`` joined with ``ids``, a checkpointed frame. The other texts are not shuffled if the ids are few."""
    return texts.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, "id")


def _verified(pairs: DataFrame, texts: DataFrame, k: int, similarity: float) -> DataFrame:
    """The pairs whose texts are similar."""
    pairs = pairs.checkpoint()
    texts = _texts_of(texts, pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct().checkpoint())
    side = lambda name: texts.select(F.col("id").alias(name), F.col("text").alias(f"text_{name}"))

    @frees_memory
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [similar_texts(a.as_py(), b.as_py(), k, similarity)
                    for a, b in zip(batch.column("text_a"), batch.column("text_b"))]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "text_a", "text_b").mapInArrow(
        verify, "a bigint, b bigint").distinct()


def _unsettled(sketches: DataFrame, links: DataFrame) -> DataFrame:
    """``(id, class)`` of documents that share ``COMMON`` sketches or more with other classes.

    Similarity ignores repeats, so only sketches of first occurrences count.
    """
    ends = links.select(F.explode(F.array("a", "b")).alias("id"))
    classes = connected_components(ends, links)
    rows = sketches.where("once").select("id", "sketch").join(classes, "id", "left").select(
        "id", "sketch", F.coalesce("component", "id").alias("class"))
    mixed = rows.groupBy("sketch").agg(F.min("class").alias("least"), F.max("class").alias("most")).where(
        "least < most").select("sketch")
    return rows.join(mixed, "sketch").groupBy("id", "class").agg(F.count(F.lit(1)).alias("n")).where(
        F.col("n") >= COMMON).select("id", "class")


def _kmer_sets(texts: list, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Different k-mers of each text, and the positions of their texts."""
    hashes, sizes = _kmers(texts, k)
    doc = np.repeat(np.arange(len(sizes)), sizes)
    order = np.lexsort((hashes, doc))
    hashes, doc = hashes[order], doc[order]
    new = np.append(True, (np.diff(doc) != 0) | (hashes[1:] != hashes[:-1]))[:len(doc)]
    return hashes[new], doc[new]


def _first_kmers(texts: DataFrame, k: int, similarity: float) -> DataFrame:
    """``(kmer, class, id, size, at)``: the k-mers of which similar texts of different classes share one.

    ``at`` is the position among the ``size`` k-mers of the text: first those that only its own
    class has, then the others, rarest first. A text that has too few of the others to be similar
    to any text of another class thus has no row.
    """
    @frees_memory
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("text")
            for part in slices(pc.binary_length(rows).to_pylist(), STEP_BYTES):
                hashes, doc = _kmer_sets(rows.slice(part.start, part.stop - part.start).to_pylist(), k)
                sizes, of = np.bincount(doc, minlength=part.stop - part.start), pa.array(doc + part.start)
                yield pa.RecordBatch.from_arrays([
                    pa.array(hashes.view(np.int64)), batch.column("class").take(of), batch.column("id").take(of),
                    pa.array(sizes[doc])], ["kmer", "class", "id", "size"])

    kmers = texts.select("id", "class", "text").mapInArrow(split, "kmer bigint, class bigint, id bigint, size bigint")
    between = kmers.groupBy("kmer").agg(
        F.count(F.lit(1)).alias("often"), F.min("class").alias("least"), F.max("class").alias("most")).where(
        "least < most").select("kmer", "often")
    from_end = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("often"), F.desc("kmer")))
    return kmers.join(between, "kmer").withColumn("from_end", from_end).where(
        F.col("from_end") >= similarity * F.col("size") - 1e-6).select(
        "kmer", "class", "id", "size", (F.col("size") - F.col("from_end")).alias("at"))


def _pairs_between_classes(texts: DataFrame, k: int, similarity: float) -> DataFrame:
    """``(a, b)``, ``a < b``: all pairs of different classes that can be similar.

    Members of a class that have a k-mer and their size in common are paired as one, by the most
    k-mers that any of them has from there on. Only where that suffices do the members meet.
    """
    rows = _first_kmers(texts, k, similarity).withColumn("left", F.col("size") - F.col("at")).drop("at").checkpoint()
    groups = rows.groupBy("kmer", "class", "size").agg(F.max("left").alias("left"))

    def side(frame: DataFrame, end: str) -> DataFrame:
        return frame.select("kmer", *[F.col(c).alias(f"{c}_{end}") for c in frame.columns if c != "kmer"])

    # So many k-mers must be common, and all of them come after the first common one.
    least = similarity / (1 + similarity) * (F.col("size_s") + F.col("size_l")) - 1e-6
    met = side(groups, "s").join(side(groups, "l"), "kmer").where(
        (F.col("class_s") != F.col("class_l")) & (F.col("size_s") <= F.col("size_l"))
        & (F.col("left_s") >= least) & (F.col("left_l") >= least)).drop("left_s", "left_l")
    return met.join(side(rows, "s"), ["kmer", "class_s", "size_s"]).where(F.col("left_s") >= least).join(
        side(rows, "l"), ["kmer", "class_l", "size_l"]).where(F.col("left_l") >= least).select(
        F.least("id_s", "id_l").alias("a"), F.greatest("id_s", "id_l").alias("b")).distinct()


def near_links(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", k: int = WORDS,
               similarity: float = SIMILARITY, sketches: int = SKETCHES) -> DataFrame:
    """``(a, b)``, ``a < b``: verified links that connect each group of near duplicates."""
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where(
        F.col("id").isNotNull() & F.col("text").isNotNull())
    rows = _sketch_rows(texts, k, sketches).groupBy("id", "sketch").agg(
        F.min("next").alias("next"), F.max("once").alias("once")).checkpoint()
    links = _verified(_candidates(rows), texts, k, similarity).checkpoint()
    unsettled = _unsettled(rows, links).checkpoint()
    if unsettled.isEmpty():
        return links
    pairs = _pairs_between_classes(_texts_of(texts, unsettled), k, similarity)
    return links.unionByName(_verified(pairs, texts, k, similarity))


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``(doc_id, class_id, n_links)``: one row per document."""
    links = near_links(docs, id_col, text_col, **options).checkpoint()
    ends = links.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(
        F.count(F.lit(1)).alias("n_links"))
    classes = connected_components(ends, links, node="id").join(ends, "id")
    own = F.col(f"d.{id_col}")
    return docs.select(id_col).alias("d").join(classes.alias("c"), own == F.col("c.id"), "left").select(
        own.alias("doc_id"), F.coalesce("c.component", own).alias("class_id"),
        F.coalesce("c.n_links", F.lit(0)).cast("long").alias("n_links"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with one document of each group, that with the smallest id."""
    spare = near_duplicate_classes(docs, id_col, text_col, **options).where("doc_id <> class_id")
    return docs.alias("d").join(spare.alias("s"), F.col(f"d.{id_col}") == F.col("s.doc_id"), "left_anti")
