"""Operators checked against brute force on small inputs the tests build."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from tunegrid.operators import first_by_key, running_offsets
from tunegrid.operators.graph import connected_components, pagerank
from tunegrid.operators.setsim import minhash_pairs, similar_pairs


def test_first_by_key_keeps_whole_first_row_with_a_hot_key(spark):
    rows = [("hot", i, f"v{i}", i % 3) for i in range(2000)]
    rows += [("cold", 5, "c5", 1), ("cold", 2, "c2", 2), (None, 9, "n9", 0), (None, 4, "n4", 7)]
    random.Random(1).shuffle(rows)
    df = spark.createDataFrame(rows, "k string, o int, v string, w int").repartition(8)
    got = {r["k"]: tuple(r) for r in first_by_key(df, ["k"], ["o"], count_as="n").collect()}
    assert got == {"hot": ("hot", 0, "v0", 0, 2000), "cold": ("cold", 2, "c2", 2, 2),
                   None: (None, 4, "n4", 7, 2)}


@pytest.mark.parametrize("block", [1, 3, 1024])
def test_running_offsets_match_cumulative_sums(spark, block):
    rng = random.Random(block)
    rows = [(g, p, rng.randint(0, 5)) for g in range(4) for p in range(rng.randint(1, 40))]
    df = spark.createDataFrame(rows, "g int, p int, n int")
    got = {(r.g, r.p): r.offset for r in running_offsets(df, "g", "p", "n", block=block).collect()}
    want, acc = {}, {}
    for g, p, n in sorted(rows):
        want[(g, p)] = acc.get(g, 0)
        acc[g] = acc.get(g, 0) + n
    assert got == want


def _sets(seed: int, n_sets: int = 40, universe: int = 30):
    rng = random.Random(seed)
    base = [set(rng.sample(range(universe), rng.randint(1, 12))) for _ in range(n_sets // 2)]
    sets = {}
    for i, b in enumerate(base):
        sets[f"s{i:02d}"] = b
        edited = set(b)  # an edited copy: a few elements swapped
        for _ in range(rng.randint(0, 3)):
            edited.discard(rng.choice(sorted(edited)) if edited else 0)
            edited.add(rng.randrange(universe))
        sets[f"t{i:02d}"] = edited
    sets["hub"] = set(range(universe))  # one set holding every element
    return sets


def _brute(sets, min_size, test):
    out = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        sa, sb = sets[a], sets[b]
        if len(sa) < min_size or len(sb) < min_size:
            continue
        c = len(sa & sb)
        j = c / len(sa | sb)
        if test(c, j):
            out[(a, b)] = (c, round(j, 9))
    return out


def _frame(spark, sets):
    rows = [(s, f"x{e}") for s, es in sets.items() for e in es] + [("s00", None), (None, "x1")]
    return spark.createDataFrame(rows, "s string, x string")


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("t", [0.3, 0.5, 0.8])
def test_exact_jaccard_pairs(spark, seed, t):
    sets = _sets(seed)
    got = {(r.a, r.b): (r.common, round(r.jaccard, 9))
           for r in similar_pairs(_frame(spark, sets), "s", "x", min_jaccard=t, min_size=5).collect()}
    assert got == _brute(sets, 5, lambda c, j: j >= t - 1e-12)


@pytest.mark.parametrize("c", [1, 3, 5])
def test_exact_overlap_pairs(spark, c):
    sets = _sets(7)
    got = {(r.a, r.b): r.common
           for r in similar_pairs(_frame(spark, sets), "s", "x", min_overlap=c).collect()}
    want = {k: v[0] for k, v in _brute(sets, 1, lambda n, j: n >= c).items()}
    assert got == want


def test_minhash_pairs_find_similar_sets_and_report_exact_similarity(spark):
    sets = _sets(11, n_sets=60)
    got = {(r.a, r.b): round(r.jaccard, 9)
           for r in minhash_pairs(_frame(spark, sets), "s", "x", min_size=5).collect()}
    truth = _brute(sets, 5, lambda c, j: True)
    assert all(truth[k][1] == v for k, v in got.items())
    assert all(k in got for k, (_, j) in truth.items() if j >= 0.6)


def test_connected_components(spark):
    rng = random.Random(5)
    nodes = [f"n{i:03d}" for i in range(120)]
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(90)]
    chain = [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(40)]  # a long path
    all_nodes = nodes + [f"c{i:03d}" for i in range(41)]
    parent = {n: n for n in all_nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges + chain:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    want = {n: min(m for m in all_nodes if find(m) == find(n)) for n in all_nodes}
    got = connected_components(spark.createDataFrame([(n,) for n in all_nodes], "id string"),
                               spark.createDataFrame(edges + chain, "a string, b string"))
    assert {r.id: r.component for r in got.collect()} == want


def test_pagerank_matches_power_iteration(spark):
    rng = random.Random(3)
    edges = {}
    for _ in range(60):
        a, b = sorted(rng.sample(range(25), 2))
        edges[(f"v{a:02d}", f"v{b:02d}")] = rng.randint(1, 4)
    names = sorted({n for e in edges for n in e})
    idx = {n: i for i, n in enumerate(names)}
    w = np.zeros((len(names), len(names)))
    for (a, b), x in edges.items():
        w[idx[a], idx[b]] += x
        w[idx[b], idx[a]] += x
    p = w / w.sum(axis=1, keepdims=True)
    r = np.full(len(names), 1 / len(names))
    for _ in range(1000):
        r = 0.15 / len(names) + 0.85 * p.T @ r
    df = spark.createDataFrame([(a, b, x) for (a, b), x in edges.items()], "a string, b string, w long")
    got = {row.node: row.score for row in pagerank(df).collect()}
    assert set(got) == set(names)
    assert max(abs(got[n] - r[idx[n]]) for n in names) < 1e-9
    assert abs(sum(got.values()) - 1) < 1e-9


def test_pagerank_without_edges(spark):
    edges = spark.createDataFrame([], "a string, b string, w double")
    assert pagerank(edges).count() == 0


def test_unfinished_components_are_an_error(spark):
    chain = spark.range(200).selectExpr("id AS a", "id + 1 AS b")
    with pytest.raises(RuntimeError, match="still change"):
        connected_components(spark.range(201), chain, hops_per_round=1, max_rounds=1)
