"""Link near-duplicate vectors with a neighbour graph that refines itself (NN-descent).

Every vector keeps a short list of its nearest neighbours. The first lists come from
blocks of vectors with similar random signs. Then, round by round, the neighbours of
each vector are compared with one another, since a neighbour's neighbour is likely a
neighbour, and each list keeps the best. A sample of vectors is compared with all others
to audit the lists; rounds go on, with longer lists after a while, until they hold the
links that they should. Links are pairs whose cosine reaches the threshold.

A list that holds nothing but links is saturated: more links may exist than it can hold.
The lists of such vectors grow to all of their group, but are never written out. The
group is cut into blocks with a centre and a radius, and by the triangle inequality of
angles most blocks lie wholly within or beyond the threshold of a vector, so their
members are counted without a comparison. Only undecided blocks are compared, one pair
of blocks at a time. Groups whose lists never met are found by one more search among one
vector of each group. So a group of any size is neither expanded into pairs nor held by
one task. Equal vectors are one vector with a weight throughout.

Defined cases: a vector that is NULL, all zeros, of an unusual length, or holds NULL or
non-finite components, links with nothing; repeated ids are vectors of their own, and
their group is named after its smallest id like any other.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunegrid.operators.graph import connected_components

THRESHOLD = 0.9
#: Length of the neighbour lists, and rounds after which they double if links are missing.
NEIGHBOURS, PATIENCE, MOST_ROUNDS = 12, 3, 12
#: Sortings by random signs for the first lists, and vectors compared at a time there.
SORTINGS, BLOCK = 5, 256
#: Vectors compared with all others for the audit, and the share of links to be found.
AUDITED, RECALL = 1024, 0.999
_LISTS = "node bigint, others array<bigint>, cosines array<double>"


def _units(column: pa.ListArray) -> np.ndarray:
    """Vectors as rows of length 1, in double precision."""
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    # Scaling by a power of two is exact and keeps squares of any finite number finite.
    rows = np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1])
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _list_batch(names: list[str], keys: np.ndarray, sizes: np.ndarray, *values: np.ndarray) -> pa.RecordBatch:
    offsets = pa.array(np.r_[0, np.cumsum(sizes)].astype(np.int32))
    return pa.RecordBatch.from_arrays(
        [pa.array(keys), *(pa.ListArray.from_arrays(offsets, pa.array(v)) for v in values)], names)


def _nearest(groups: Iterator[tuple[np.ndarray, np.ndarray]], most: int) -> Iterator[pa.RecordBatch]:
    """For each member of each group ``(nodes, units)`` its nearest members."""
    found = []
    for nodes, units in groups:
        width = min(most, len(nodes) - 1)
        if width < 1:
            continue
        cosines = units @ units.T
        np.fill_diagonal(cosines, -2)
        best = np.argpartition(-cosines, width - 1, axis=1)[:, :width]
        found.append((nodes, np.full(len(nodes), width), nodes[best].ravel(),
                      np.take_along_axis(cosines, best, axis=1).ravel()))
    if found:
        yield _list_batch(["node", "others", "cosines"], *map(np.concatenate, zip(*found)))


def _best(lists: DataFrame, length: int) -> DataFrame:
    """The ``length`` nearest of all neighbours listed for each node."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            owner = np.repeat(np.arange(len(batch)), np.diff(batch["others"].offsets.to_numpy()))
            others, cosines = (batch[c].flatten().to_numpy() for c in ("others", "cosines"))
            by = np.lexsort((-cosines, others, owner))
            owner, others, cosines = owner[by], others[by], cosines[by]
            new = np.r_[True, (owner[1:] != owner[:-1]) | (others[1:] != others[:-1])]
            owner, others, cosines = owner[new], others[new], cosines[new]
            by = np.lexsort((-cosines, owner))
            owner, others, cosines = owner[by], others[by], cosines[by]
            near = np.arange(len(owner)) - np.searchsorted(owner, owner) < length
            yield _list_batch(["node", "others", "cosines"], batch["node"].to_numpy(),
                              np.bincount(owner[near], minlength=len(batch)), others[near], cosines[near])

    return lists.groupBy("node").agg(F.flatten(F.collect_list("others")).alias("others"),
                                     F.flatten(F.collect_list("cosines")).alias("cosines")).mapInArrow(run, _LISTS)


def _first_lists(nodes: DataFrame, length: int) -> DataFrame:
    """Neighbours among vectors that stand together when sorted by random signs."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                units = _units(batch["vector"])
                planes = np.random.default_rng(0).standard_normal((units.shape[1], SORTINGS * 32))
                bits = (units @ planes > 0).reshape(len(units), SORTINGS, 32)
                signs = bits @ (1 << np.arange(32, dtype=np.int64))
                for sorting in range(SORTINGS):
                    yield pa.RecordBatch.from_arrays(
                        [*batch.columns, pa.array(np.full(len(batch), sorting)), pa.array(signs[:, sorting])],
                        ["node", "vector", "sorting", "sign"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                turns = np.flatnonzero(np.diff(batch["sorting"].to_numpy())) + 1
                cuts = np.union1d(np.arange(0, len(batch), BLOCK), turns).tolist()
                nodes, units = batch["node"].to_numpy(), _units(batch["vector"])
                yield from _nearest(((nodes[a:b], units[a:b]) for a, b in zip(cuts, [*cuts[1:], len(batch)])), length)

    order = ["sorting", "sign", F.xxhash64("node", "sorting")]
    vector = nodes.schema["vector"].dataType.simpleString()
    spread = nodes.select("node", "vector").mapInArrow(sign, f"node bigint, vector {vector}, sorting bigint, sign bigint")
    # Sorted twice by the same Python results, so they are written first.
    return _best(spread.checkpoint().repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        compare, _LISTS), length)


def _refined(nodes: DataFrame, lists: DataFrame, length: int, number: int) -> DataFrame:
    """Compare the neighbours of each node with one another; keep the nearest."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members, offsets = batch["members"].flatten(), batch["members"].offsets.to_numpy()
            if not len(members):
                continue
            ids, units = members.field(0).to_numpy(), _units(members.field(1))
            offsets = offsets - offsets[0]
            yield from _nearest(((ids[a:b], units[a:b]) for a, b in zip(offsets[:-1], offsets[1:])), length // 2)

    listed = lists.select("node", F.explode("others").alias("other"))
    # Many lists may name one vector: it meets as many of them as its own list is long, others each round.
    turn = Window.partitionBy("other").orderBy(F.xxhash64("node", "other", F.lit(number)))
    met = listed.withColumn("turn", F.row_number().over(turn)).where(F.col("turn") <= length).select("node", "other")
    both = met.unionByName(met.select(F.col("other").alias("node"), F.col("node").alias("other"))).distinct()
    own = nodes.select("node", F.col("node").alias("other"))
    sets = both.unionByName(own).join(nodes.select(F.col("node").alias("other"), "vector"), "other").groupBy(
        "node").agg(F.collect_list(F.struct("other", "vector")).alias("members"))
    return _best(sets.select("members").mapInArrow(run, _LISTS).unionByName(lists), length)


def _audit(nodes: DataFrame, threshold: float) -> dict[int, int]:
    """True number of links of a sample of ``AUDITED`` nodes."""
    sample = nodes.orderBy(F.xxhash64("node"), "node").limit(AUDITED).select("node", "vector").toArrow()
    asked, queries = sample["node"].to_numpy(), _units(sample["vector"].combine_chunks())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links = np.zeros(len(asked), np.int64)
        for batch in batches:
            if len(batch):
                near = _units(batch["vector"]) @ queries.T >= threshold
                links += (near & (batch["node"].to_numpy()[:, None] != asked)).sum(0)
        yield pa.RecordBatch.from_pydict({"node": asked, "links": links})

    found = nodes.select("node", "vector").mapInArrow(run, "node bigint, links bigint")
    return {r.node: r.links for r in found.groupBy("node").agg(F.sum("links").alias("links")).collect()}


def neighbour_lists(nodes: DataFrame, threshold: float) -> tuple[DataFrame, int]:
    """``(node, others, cosines)`` with the nearest neighbours of each node, and the lists' length."""
    truth, length = _audit(nodes, threshold), NEIGHBOURS
    asked = nodes.sparkSession.createDataFrame([(n,) for n in truth], "node bigint")
    lists = _first_lists(nodes, length).checkpoint()
    for number in range(1, MOST_ROUNDS + 1):
        lists = _refined(nodes, lists, length, number).checkpoint()
        held = lists.join(F.broadcast(asked), "node").select(
            "node", F.size(F.filter("cosines", lambda c: c >= threshold)).alias("links")).collect()
        want = sum(min(length, n) for n in truth.values())
        recall = sum(min(r.links, truth[r.node]) for r in held) / max(1, want)
        if recall >= RECALL or not want:
            break
        length *= 2 if number % PATIENCE == 0 else 1
    else:
        logging.getLogger(__name__).warning("neighbour lists hold %.4f of the audited links", recall)
    return lists, length


def _blocks(members: DataFrame) -> DataFrame:
    """Members of dense areas in blocks of about ``BLOCK``, each with its centre and radius."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                one = batch.slice(i, 1)
                units = _units(one["members"].flatten().field(2))
                centre = units.sum(0)
                centre = centre / np.linalg.norm(centre) if centre.any() else units[0]
                yield pa.RecordBatch.from_arrays(
                    [*one.columns, pa.array([centre.tobytes()], pa.binary()),
                     pa.array([float(np.arccos(np.clip(units @ centre, -1, 1)).max())])],
                    [*one.schema.names, "centre", "radius"])

    sizes = members.groupBy("area").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("count"))
    grouped = members.join(sizes, "area").groupBy(
        "area", "component", F.pmod(F.xxhash64("node"), "count").alias("part")).agg(
        F.sum("n").alias("total"), F.collect_list(F.struct("node", "n", "vector")).alias("members")).select(
        "area", "component", F.monotonically_increasing_id().alias("block"), "total", "members")
    schema = grouped.withColumns({"centre": F.lit(b""), "radius": F.lit(0.0)}).schema
    return grouped.mapInArrow(run, schema)


def _dense_links(members: DataFrame, threshold: float) -> tuple[DataFrame, DataFrame]:
    """Links among the members ``(area, component, node, n, vector)`` of each area, by weight.

    Returns ``(node, links)``, where a node counts itself, and pairs ``(a, b)`` of linked components.
    """
    limit, close = math.acos(threshold), 1e-6
    blocks = _blocks(members).checkpoint()
    out = "node array<bigint>, links array<bigint>, block bigint, undecided array<bigint>, component bigint, " \
          "linked array<bigint>"

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for row in batch.to_pylist():
                units = _units(pa.array([m["vector"] for m in row["members"]]))
                centres = np.frombuffer(b"".join(o["centre"] for o in row["others"])).reshape(len(row["others"]), -1)
                radius, total = (np.array([o[k] for o in row["others"]]) for k in ("radius", "total"))
                angle = np.arccos(np.clip(units @ centres.T, -1, 1))
                whole, none = angle + radius <= limit - close, angle - radius > limit + close
                decided = (whole | none).all(0)
                yield {"node": [m["node"] for m in row["members"]], "links": (whole * total)[:, decided].sum(1),
                       "block": row["block"], "component": row["component"],
                       "undecided": [o["block"] for o, d in zip(row["others"], decided) if not d],
                       "linked": sorted({o["component"] for o, d, w in zip(row["others"], decided, whole.any(0))
                                         if d and w} - {row["component"]})}

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for row in batch.to_pylist():
                a, b = (_units(pa.array([m["vector"] for m in row[k]])) for k in ("members", "against"))
                near = a @ b.T >= threshold
                yield {"node": [m["node"] for m in row["members"]], "links": near @ np.array([m["n"] for m in row["against"]]),
                       "block": row["block"], "component": row["component"], "undecided": [],
                       "linked": [row["other"]] if near.any() and row["other"] != row["component"] else []}

    def rows(step):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for row in step(batches):
                yield pa.RecordBatch.from_pylist([row], schema=pa.schema([
                    ("node", pa.list_(pa.int64())), ("links", pa.list_(pa.int64())), ("block", pa.int64()),
                    ("undecided", pa.list_(pa.int64())), ("component", pa.int64()), ("linked", pa.list_(pa.int64()))]))
        return run

    heads = blocks.groupBy("area").agg(F.collect_list(
        F.struct("block", "component", "centre", "radius", "total")).alias("others"))
    settled = blocks.select("area", "block", "component", "members").join(heads, "area").mapInArrow(
        rows(settle), out).checkpoint()
    pairs = settled.select("block", F.explode("undecided").alias("with"))
    against = blocks.select(F.col("block").alias("with"), F.col("component").alias("other"),
                            F.col("members").alias("against"))
    compared = pairs.join(blocks.select("block", "component", "members"), "block").join(against, "with").drop(
        "with").mapInArrow(rows(compare), out)
    both = settled.unionByName(compared).checkpoint()
    links = both.select(F.explode(F.arrays_zip("node", "links")).alias("r")).groupBy(F.col("r.node").alias("node")).agg(
        F.sum("r.links").alias("links"))
    return links, both.select(F.col("component").alias("a"), F.explode("linked").alias("b")).distinct()


def _node_links(classes: DataFrame, threshold: float) -> DataFrame:
    """``(node, links, component)`` of the distinct vectors that link with others."""
    nodes = classes.select("node", F.col("embedding").alias("vector"))
    lists, length = neighbour_lists(nodes, threshold)
    full = F.size(F.filter("cosines", lambda c: c >= threshold)) >= length
    listed = lists.select("node", full.alias("full"), F.explode(F.filter(
        F.arrays_zip("others", "cosines"), lambda x: x["cosines"] >= threshold)["others"]).alias("other"))
    ways = listed.select("node", "other").unionByName(
        listed.select(F.col("other").alias("node"), F.col("node").alias("other"))).distinct().checkpoint()
    components = connected_components(ways.select("node"), ways, "node", "node", "other")
    weights = classes.select("node", "n")
    dense = listed.where("full").select("node").distinct().checkpoint()
    marked = dense.withColumn("dense", F.lit(True))
    # Links between two saturated vectors are counted in their group, all others from the lists.
    single = ways.join(marked, "node", "left").join(
        marked.select(F.col("node").alias("other"), F.col("dense").alias("both")), "other", "left").where(
        "dense IS NULL OR both IS NULL").join(weights.select(F.col("node").alias("other"), "n"), "other")
    links = single.groupBy("node").agg(F.sum("n").alias("links"))
    if dense.isEmpty():
        return links.join(components, "node")

    members = dense.join(components, "node").join(weights, "node").join(nodes.select("node", "vector"), "node")
    groups = members.groupBy("component").agg(F.min("node").alias("node")).checkpoint()
    chosen = nodes.join(groups.select("node"), "node", "left_semi").checkpoint()
    # Vectors of two groups can only be linked if the groups are near each other.
    near = max(-1.0, math.cos(2 * math.acos(threshold)))
    close = neighbour_lists(chosen, near)[0].select("node", F.explode(F.filter(
        F.arrays_zip("others", "cosines"), lambda x: x["cosines"] >= near)["others"]).alias("other"))
    areas = connected_components(groups.select("node"), close, "node", "node", "other").withColumnRenamed(
        "component", "area")
    members = members.join(groups.join(areas, "node").drop("node"), "component")
    inside, joined = _dense_links(members, threshold)
    merged = connected_components(components.select(F.col("component").alias("id")), joined)
    links = links.unionByName(inside.join(weights, "node").select("node", (F.col("links") - F.col("n")).alias("links")))
    return links.groupBy("node").agg(F.sum("links").alias("links")).join(components, "node").join(
        merged.select(F.col("id").alias("component"), F.col("component").alias("whole")), "component").select(
        "node", "links", F.col("whole").alias("component"))


def link_vectors(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``(vec_id, n_links, component_id)`` of ``vectors`` (``vec_id``, ``embedding``).

    ``n_links`` counts the other vectors whose cosine is ``threshold`` or more;
    ``component_id`` is the smallest id that links lead to, the vector's own included.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    sound = F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    rows = vectors.select("vec_id", F.when(sound, F.col("embedding")).alias("embedding"))
    usual = rows.where("embedding IS NOT NULL").agg(F.mode(F.size("embedding"), True)).first()[0]
    rows = rows.withColumn("embedding", F.when(F.size("embedding") == F.lit(usual), F.col("embedding")))
    classes = rows.where("embedding IS NOT NULL").groupBy("embedding").agg(
        F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("n")).withColumn(
        "node", F.monotonically_increasing_id()).checkpoint()
    if classes.isEmpty():
        return rows.select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))
    found = classes.join(_node_links(classes, threshold), "node", "left").withColumn(
        "component", F.coalesce("component", "node")).checkpoint()
    names = found.groupBy("component").agg(F.min("first").alias("component_id"))
    known = found.join(names, "component").select(
        "embedding", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"), "component_id")
    return rows.join(known, "embedding", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
