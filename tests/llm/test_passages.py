"""Repeated passages and near duplicates against brute force on small rows."""

from __future__ import annotations

import random
import re
import tracemalloc

import numpy as np
import pytest

from tunegrid.llm import near_dedup, substring_dedup
from tunegrid.llm.bytewords import slices


def windows_by_hand(docs, window):
    seen, out = {}, {}
    split = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in docs}
    for i in sorted(split):
        for at in range(len(split[i]) - window + 1):
            seen.setdefault(tuple(split[i][at:at + window]), (i, at))
    for i, words in split.items():
        gone = set()
        for at in range(len(words) - window + 1):
            if seen[tuple(words[at:at + window])] != (i, at):
                gone |= set(range(at, at + window))
        out[i] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    return out


@pytest.mark.parametrize("window", [5, 20])
def test_passages_equal_search_by_hand(spark, monkeypatch, window):
    monkeypatch.setattr(substring_dedup, "BUCKET_BYTES", 2000)
    rng = random.Random(3)
    vocabulary = ["a", "b", "the", "É x", "Word", "漢字", "z" * 50]
    shared = [[rng.choice(vocabulary) for _ in range(60)] for _ in range(4)]
    texts = [None, "", "  \n", "a", "a " * 300, " ".join(shared[0]), "\n".join(shared[0])]
    for _ in range(60):
        words = [rng.choice(vocabulary) + str(rng.randint(0, 30)) for _ in range(rng.randint(0, 40))]
        for _ in range(rng.randint(0, 3)):
            at, passage = rng.randint(0, len(words)), rng.choice(shared)
            words[at:at] = passage[rng.randint(0, 20):rng.randint(25, 60)]
        texts.append(rng.choice([" ", "\t", "\n "]).join(words))
    docs = [((i * 37) % 101 - 20, t) for i, t in enumerate(texts)]
    frame = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, id string").repartition(5)
    got = substring_dedup.remove_repeated_passages(frame, window=window).collect()
    want = windows_by_hand(docs, window)
    assert {r.doc_id: (r.n_words, r.n_removed, r.text or "") for r in got} == want


def test_odd_rows_keep_their_passages(spark):
    rows = [(1, "a b c d"), (1, "a b c d"), (None, "a b c"), (2, None)]
    got = substring_dedup.remove_repeated_passages(
        spark.createDataFrame(rows, "doc_id long, text string"), window=3).collect()
    assert sorted((r.doc_id or 0, r.n_removed, r.text) for r in got if r.text) == [
        (0, 0, "a b c"), (1, 3, "d"), (1, 3, "d")]
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert substring_dedup.remove_repeated_passages(empty).count() == 0


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        at = rng.randrange(len(words))
        words[at:at + rng.randint(0, 1)] = [f"new{rng.random():.4f}"]
    return words


def jaccard(a, b, k=5):
    grams = [{tuple(w[i:i + k]) for i in range(max(1, len(w) - k + 1))} for w in (a.split(), b.split())]
    return len(grams[0] & grams[1]) / len(grams[0] | grams[1])


def test_alignment_and_similarity_equal_brute_force():
    rng = random.Random(4)
    for _ in range(400):
        a = [rng.choice("abcdefgh") for _ in range(rng.randint(1, 60))]
        b = edited(rng, a, rng.randint(0, 4))
        table = list(range(len(b) + 1))
        for i, x in enumerate(a):  # plain edit distance
            row = [i + 1]
            for j, y in enumerate(b):
                row.append(min(table[j] + (x != y), table[j + 1] + 1, row[-1] + 1))
            table = row
        codes = [np.array([hash(w) & 0xFFFF for w in s], np.uint64) for s in (a, b)]
        assert near_dedup.aligned_within(*codes, 3) == (table[-1] if table[-1] <= 3 else None)
        if a and b:
            texts = " ".join(a), " ".join(b)
            assert near_dedup.similar_texts(*texts) == (jaccard(*texts) >= 0.8)


def test_near_copies_share_a_class(spark):
    rng = random.Random(6)
    docs, family = [], {}
    for f in range(25):
        original = [f"w{rng.randint(0, 5000)}" for _ in range(rng.choice([60, 150, 2000]))]
        for copy in range(rng.choice([1, 2, 12])):
            words = edited(rng, original, min(copy % 3, len(original) // 60))
            family[len(docs)] = f
            docs.append((len(docs), " ".join(words), "x"))
    docs += [(1000, None, ""), (1001, "", ""), (1002, "", ""), (1003, "one two", ""), (1004, "one  two", ""),
             (None, docs[0][1], ""), (0, docs[0][1], "")]
    frame = spark.createDataFrame(docs, "doc_id long, text string, id string")
    classes = {r.doc_id: r.class_id for r in near_dedup.near_duplicate_classes(frame).collect()}
    least = {f: min(d for d in family if family[d] == f) for f in set(family.values())}
    assert {d: classes[d] for d in family} == {d: least[f] for d, f in family.items()}
    assert [classes[d] for d in (1000, 1001, 1002, 1003, 1004, None)] == [1000, 1001, 1002, 1003, 1003, None]
    assert near_dedup.near_duplicate_classes(frame.where("false")).count() == 0
    left = near_dedup.drop_near_duplicates(frame)
    assert left.columns == frame.columns
    assert {r.doc_id for r in left.collect()} == {*least.values(), 1000, 1001, 1002, 1003, None}


def test_all_copies_among_texts_of_one_template_are_found(spark):
    """Each text resembles thousands of others almost enough, and one enough."""
    rng = random.Random(8)
    template, docs = [f"w{i}" for i in range(100)], []
    for pair in range(1500):
        at = rng.randint(5, 80)
        own = template[:at] + [f"own{pair}_{i}" for i in range(9)] + template[at + 9:]
        docs += [(2 * pair, " ".join(own)), (2 * pair + 1, " ".join(edited(rng, own, 1)))]
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(4)
    classes = {r.doc_id: r.class_id for r in near_dedup.near_duplicate_classes(frame).collect()}
    similar = [d for d, text in docs[::2] if jaccard(text, docs[d + 1][1]) >= 0.8]
    assert len(similar) > 1400
    assert [d for d in similar if classes[d] != classes[d + 1]] == []


def test_text_pasted_several_times_shares_its_class(spark):
    """Similarity ignores how often a k-mer occurs, and so do the sketches of first occurrences."""
    rng, docs = random.Random(9), []
    for pair in range(200):
        text = " ".join(f"w{rng.randint(0, 5000)}" for _ in range(rng.choice([60, 150, 400])))
        docs += [(2 * pair, text), (2 * pair + 1, " ".join([text] * 5))]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    classes = {r.doc_id: r.class_id for r in near_dedup.near_duplicate_classes(frame).collect()}
    similar = [d for d, text in docs[::2] if jaccard(text, docs[d + 1][1]) >= 0.8]
    assert len(similar) == 200 and all(classes[d + 1] == d for d in similar)


def test_many_texts_are_hashed_in_little_memory():
    texts = [" ".join(str(i * 7919 + j) for j in range(400)) for i in range(800)]
    near_dedup.order_sketches(texts)  # keeps tables that every step uses
    tracemalloc.start()
    for part in slices(list(map(len, texts)), near_dedup.STEP_BYTES):
        near_dedup.order_sketches(texts[part])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 12e6
