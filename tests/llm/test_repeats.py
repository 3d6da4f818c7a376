"""Runs of repeated words against a search over all periods."""

from __future__ import annotations

import random

from tunegrid.llm import jobs, repeats


def runs_by_hand(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            if j + period - i >= max(6, 4 * period):
                found.setdefault((i, j + period - i), period)
            i = j + 1
    return sorted((*run, period) for run, period in found.items())


def without_repeats(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def texts_with_repeats(rng, count):
    """Made-up texts of few different words, in which passages repeat."""
    for _ in range(count):
        vocabulary = ["a", "b", "É", "漢字", "word", "x,y", "\u00a0", "7"][:rng.choice([1, 2, 3, 8])]
        some = lambda n: [rng.choice(vocabulary) for _ in range(n)]
        words = some(rng.randint(0, 40))
        for _ in range(rng.randint(0, 3)):
            at = rng.randint(0, len(words))
            words[at:at] = (some(rng.randint(1, 7)) * 80)[:rng.randint(1, 80)]
        yield words


def test_runs_equal_search_by_hand(spark):
    rng = random.Random(2)
    words = dict(enumerate(texts_with_repeats(rng, 600)))
    words[600] = ["same"] * 30_000  # a very long text
    rows = [(i, rng.choice([" ", "\t", "\r\n ", "\x0b"]).join(w), "x") for i, w in words.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(7)
    got = {r.doc_id: r for r in repeats.collapse_repeats(docs).collect()}
    for i, w in words.items():
        runs = runs_by_hand(w) if i < 600 else [(0, 30_000, 1)]
        assert sorted(map(tuple, got[i].runs)) == runs
        assert got[i].text == without_repeats(w, runs) and got[i].n_words == len(w)


def test_most_repeated_passage(spark):
    text = "one " + "a b " * 5 + "two " + "c " * 10 + "three " + "d " * 10
    r = jobs.repeat_digests(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (r.n_runs, r.start, r.length, r.period, r.exponent_milli) == (3, 12, 10, 1, 10_000)


def test_odd_texts(spark):
    rows = [(None, "a " * 9), (1, None), (1, ""), (2, " \n"), (2, "a " * 5), (2, "a " * 6)]
    got = repeats.collapse_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_words, len(r.runs), r.text or "") for r in got) == [
        (0, 9, 1, "a"), (1, 0, 0, ""), (1, 0, 0, ""), (2, 0, 0, ""), (2, 5, 0, "a a a a a"), (2, 6, 1, "a")]
    assert sum(r.text is None for r in got) == 1
    assert repeats.collapse_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
