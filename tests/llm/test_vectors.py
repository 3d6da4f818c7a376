"""Linked and compressed vectors against brute force on small rows."""

from __future__ import annotations

import numpy as np
import pytest

from tunegrid.llm import vector_codes, vector_links

_SCHEMA = "vec_id long, embedding array<float>, node string, label int"


def table(spark, vectors, ids=None):
    ids = range(len(vectors)) if ids is None else ids
    rows = [(int(i), None if v is None else [None if x is None else float(x) for x in v], "x", int(i) % 3)
            for i, v in zip(ids, vectors)]
    return spark.createDataFrame(rows, _SCHEMA).repartition(5)


def links_by_hand(vectors, threshold):
    units = np.array(vectors, np.float32).astype(float)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    near = units @ units.T >= threshold
    np.fill_diagonal(near, False)
    names = np.arange(len(units))
    while True:
        least = np.minimum(names, np.where(near, names[None], len(names)).min(1))
        if (least == names).all():
            return {i: (int(n), int(c)) for i, (n, c) in enumerate(zip(near.sum(1), names))}
        names = least


def groups_of_vectors(kind):
    """Made-up vectors: scattered ones, and groups that are larger than a neighbour list."""
    rng = np.random.default_rng(5)
    scattered, a, b = rng.standard_normal((300, 16)), rng.standard_normal(16), rng.standard_normal(16)
    a, b = a / np.linalg.norm(a), b / np.linalg.norm(b)
    near = lambda centre, spread, n: centre + spread * rng.standard_normal((n, 16)) / 4
    if kind == "tight":  # every pair of the group is linked; some are equal
        return [*scattered, *near(a, 0.1, 700), *near(b, 0.01, 5), *[b] * 40, *[2 * b] * 3]
    if kind == "wide":  # only part of the pairs are linked
        return [*scattered, *near(a, 0.35, 600)]
    between = b - (a @ b) * a
    other = 0.93 * a + np.sqrt(1 - 0.93 ** 2) * between / np.linalg.norm(between)
    return [*scattered, *near(a, 0.03, 300), *near(other, 0.03, 300)]  # lists of each group never leave it


@pytest.mark.parametrize("kind", ["tight", "wide", "neighbouring groups"])
def test_links_equal_comparison_of_all_pairs(spark, kind):
    vectors = groups_of_vectors(kind)
    want = links_by_hand(vectors, 0.9)
    got = {r.vec_id: (r.n_links, r.component_id) for r in vector_links.link_vectors(table(spark, vectors)).collect()}
    assert max(n for n, _ in want.values()) > vector_links.NEIGHBOURS
    assert got == want


def test_odd_vectors_link_with_nothing(spark):
    one = [1.0, 2.0, 3.0]
    vectors = [None, [], [0, 0, 0], [1, None, 3], [1, float("nan"), 3], [1, float("inf"), 3], [1, 2], one, one, [2, 4, 6],
               [3e38, 3e38, -3e38], [3e38, 3e38, -3.1e38]]
    got = {r.vec_id: (r.n_links, r.component_id) for r in vector_links.link_vectors(table(spark, vectors)).collect()}
    assert got == {**{i: (0, i) for i in range(7)}, 7: (2, 7), 8: (2, 7), 9: (2, 7), 10: (1, 10), 11: (1, 10)}
    repeated = vector_links.link_vectors(table(spark, [one, one, [3, 2, -9]], ids=[4, 4, 4])).collect()
    assert sorted(tuple(r) for r in repeated) == [(4, 0, 4), (4, 1, 4), (4, 1, 4)]
    assert vector_links.link_vectors(table(spark, [])).count() == 0
    assert vector_links.link_vectors(table(spark, [None, [0, 0]])).count() == 2


def codes_by_hand(vectors, parts, entries, rounds):
    x = np.floor(np.array(vectors, np.float32).astype(float) * 1024).astype(int).reshape(len(vectors), parts, -1)
    books = [x[:entries, p].copy() for p in range(parts)]
    for step in range(rounds + 1):
        distances = [((x[:, p, None] - books[p]) ** 2).sum(2) for p in range(parts)]
        found = [d.argmin(1) for d in distances]
        for p in range(parts) if step < rounds else ():
            for e in set(found[p].tolist()):
                books[p][e] = x[found[p] == e, p].sum(0) // (found[p] == e).sum()
    return [bytes(f[i] for f in found) for i in range(len(x))], sum(d.min(1) for d in distances).tolist(), books


@pytest.mark.parametrize("entries, spread", [(256, 0.2), (70, 30.0), (3, 0.01)])
def test_codes_equal_full_comparison(spark, entries, spread):
    vectors = np.random.default_rng(1).standard_normal((500, 12)) * spread
    vectors[40:60] = vectors[7]  # equal entries: the first one counts
    codes, errors, books = codes_by_hand(vectors, 3, entries, 2)
    got, codebooks = vector_codes.compress_vectors(table(spark, vectors), ("label", "node"), 3, entries, 2)
    rows = sorted(got.collect())
    assert [bytes(r.code) for r in rows] == codes and [r.error for r in rows] == errors
    assert all((a == b).all() for a, b in zip(codebooks, books))
    assert rows[4].label == 1 and rows[4].node == "x"


def test_codes_of_odd_vectors(spark):
    vectors = [None, [1, 2, 3, 4], [1, None, 3, 4], [1, 2, 3, float("nan")], [1, 2], [0, 0, 0, 0], [1e30, 0, 0, 0]]
    got, codebooks = vector_codes.compress_vectors(table(spark, vectors))
    assert {r.vec_id: (r.code, r.error) for r in got.collect()} == {1: (b"\0" * 4, 0), 5: (b"\1" * 4, 0)}
    assert len(codebooks) == 4 and codebooks[0].tolist() == [[1024], [0]]
    assert vector_codes.compress_vectors(table(spark, [None]))[0].count() == 0
    with pytest.raises(ValueError):
        vector_codes.compress_vectors(table(spark, [[1, 2, 3]]))
