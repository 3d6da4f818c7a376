"""Similar pairs of sets without comparing every pair.

Sets are given as rows ``(set id, element)``. Two exact methods and one
approximate one:

* :func:`similar_pairs` finds every pair above a Jaccard or overlap
  threshold exactly, by prefix filtering: elements are ranked globally,
  rarest first, and a set only indexes its first ``|s| - ceil(t|s|) + 1``
  (Jaccard) or ``|s| - c + 1`` (overlap) elements. Two sets that reach the
  threshold must share an element of those prefixes, so candidate pairs come
  only from prefix elements, where common elements (a hit song in every
  playlist) rarely appear. Candidates are then verified by counting their
  shared elements with joins.
* :func:`minhash_pairs` finds candidates by MinHash banding (locality
  sensitive hashing) and verifies them the same way.

Verification expands only the smaller set of each candidate pair, so its cost
is the sum of the smaller sizes, not of the products.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunegrid.operators.ids import dense_ids
from tunegrid.operators.offsets import running_offsets


def _elements(elements: DataFrame, set_col: str, elem_col: str, min_size: int) -> DataFrame:
    e = elements.select(F.col(set_col).alias("s"), F.col(elem_col).alias("x")).where(
        "s IS NOT NULL AND x IS NOT NULL").distinct()
    sizes = e.groupBy("s").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_size)
    return e.join(sizes, "s")


def _verify(candidates: DataFrame, e: DataFrame) -> DataFrame:
    """(a, b, n_a, n_b, common) for candidate pairs (a < b)."""
    n = e.select("s", "n").distinct()
    c = candidates.join(n.select(F.col("s").alias("a"), F.col("n").alias("n_a")), "a").join(
        n.select(F.col("s").alias("b"), F.col("n").alias("n_b")), "b")
    # Expand the smaller side of each pair and look its elements up in the larger one.
    c = c.withColumn("small", F.when(F.col("n_a") <= F.col("n_b"), F.col("a")).otherwise(
        F.col("b"))).withColumn("large", F.when(F.col("n_a") <= F.col("n_b"), F.col("b"))
                                .otherwise(F.col("a")))
    small = c.join(e.select(F.col("s").alias("small"), "x"), "small")
    shared = small.join(e.select(F.col("s").alias("large"), "x"), ["large", "x"], "left_semi")
    common = shared.groupBy("a", "b").agg(F.count(F.lit(1)).alias("common"))
    return c.join(common, ["a", "b"]).select("a", "b", "n_a", "n_b", "common")


def similar_pairs(elements: DataFrame, set_col: str, elem_col: str,
                  min_jaccard: float | None = None, min_overlap: int | None = None,
                  min_size: int = 1) -> DataFrame:
    """Exact pairs ``(a, b, common, jaccard)``, ``a < b``, meeting the threshold.

    Give ``min_jaccard`` (a Jaccard similarity in (0, 1]) or ``min_overlap``
    (a count of shared elements). Sets smaller than ``min_size`` are ignored.
    An element's rank inside its set is counted with a global dense rank of
    the elements and blocked running counts, so even a set holding most
    elements (a song in every playlist) is never sorted whole in one task.
    """
    if (min_jaccard is None) == (min_overlap is None):
        raise ValueError("give exactly one of min_jaccard and min_overlap")
    e = _elements(elements, set_col, elem_col, min_size)
    freq = e.groupBy("x").agg(F.count(F.lit(1)).alias("f"))
    # Global order of elements: rarest first, ties by element.
    order = dense_ids(freq, "x", out="g", order=["f"])
    ranked = running_offsets(e.join(order, "x").withColumn("__one", F.lit(1)), "s", "g", "__one",
                             out="r0").withColumn("r", F.col("r0") + 1)
    if min_jaccard is not None:
        # Smallest overlap a set of size n can have with a set at Jaccard >= t is ceil(t*n).
        need = F.ceil(F.col("n") * F.lit(min_jaccard) - F.lit(1e-9))
    else:
        need = F.lit(min_overlap)
    prefix = ranked.where(F.col("r") <= F.col("n") - need + 1).select("s", "x", "n")
    pa = prefix.select(F.col("s").alias("a"), "x", F.col("n").alias("na"))
    pb = prefix.select(F.col("s").alias("b"), "x", F.col("n").alias("nb"))
    cand = pa.join(pb, "x").where(F.col("a") < F.col("b"))
    if min_jaccard is not None:
        # Length filter: Jaccard >= t needs t*|large| <= |small|.
        cand = cand.where((F.least("na", "nb") >= F.lit(min_jaccard) * F.greatest("na", "nb")
                           - F.lit(1e-9)))
    cand = cand.select("a", "b").distinct()
    v = _verify(cand, e)
    jac = F.col("common") / (F.col("n_a") + F.col("n_b") - F.col("common"))
    out = v.select("a", "b", "common", jac.alias("jaccard"))
    if min_jaccard is not None:
        return out.where(F.col("jaccard") >= min_jaccard)
    return out.where(F.col("common") >= min_overlap)


def minhash_pairs(elements: DataFrame, set_col: str, elem_col: str, bands: int = 60,
                  rows: int = 3, min_size: int = 1, seed: int = 17) -> DataFrame:
    """Candidate pairs by MinHash banding, verified: ``(a, b, common, jaccard)``, ``a < b``.

    Each set gets ``bands * rows`` MinHash values (64-bit xxhash of the element
    with a per-function seed; minimum taken by a partial aggregate). Sets that
    agree on all ``rows`` values of any band become candidates; a pair with
    Jaccard J is a candidate with probability ``1 - (1 - J**rows)**bands``,
    which is above 0.9999995 at J = 0.6 for the defaults.
    """
    e = _elements(elements, set_col, elem_col, min_size)
    k = bands * rows
    hashes = e.select("s", F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("i"), "x") \
        .select("s", "i", F.xxhash64(F.lit(seed), "i", "x").alias("h"))
    sig = hashes.groupBy("s", "i").agg(F.min("h").alias("h"))
    banded = sig.withColumn("band", (F.col("i") / rows).cast("int")).groupBy("s", "band").agg(
        F.xxhash64(F.array_sort(F.collect_list(F.struct("i", "h")))).alias("bucket"))
    a = banded.select(F.col("s").alias("a"), "band", "bucket")
    b = banded.select(F.col("s").alias("b"), "band", "bucket")
    cand = a.join(b, ["band", "bucket"]).where(F.col("a") < F.col("b")).select("a", "b").distinct()
    v = _verify(cand, e)
    jac = F.col("common") / (F.col("n_a") + F.col("n_b") - F.col("common"))
    return v.select("a", "b", "common", jac.alias("jaccard"))


def candidate_probability(j: float, bands: int, rows: int) -> float:
    """Probability that a pair with Jaccard ``j`` shares at least one band."""
    return 1.0 - math.pow(1.0 - math.pow(j, rows), bands)
