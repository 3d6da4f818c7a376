"""Learned operators: held-out accuracy, and probabilities that add up."""

from __future__ import annotations

import tracemalloc

import numpy as np
from pyspark.sql import functions as F

from tunegrid.llm import jobs, language_id, quality
from tunegrid.sources.tables import read_table


def test_probabilities_of_all_bytes_add_up_to_one():
    codes, _ = language_id._contexts(["abracadabra and a bar", "é"])
    found, n = np.unique(codes, return_counts=True)
    model = language_id.LanguageModel(["x"], found, n[None].astype(float))
    for context in (b"ab", b"zz", b" a", b"\n\n", b"xb"):
        every = (context[0] << 16 | context[1] << 8) + np.arange(256)
        place = model.place[every]
        bits = np.where(place >= 0, model.known[place, 0],
                        model.escape[every >> 8, 0] + model.pairs[every & 0xFFFF, 0])
        assert abs((2.0 ** -bits.astype(float)).sum() - 1) < 1e-5


def test_languages_of_held_out_documents(spark, sf001):
    found = jobs.document_languages(spark, sf001).where("held_out").join(
        read_table(spark, sf001, "documents"), "doc_id")
    assert found.where("lang_pred = lang").count() >= 0.97 * found.count()


def test_language_of_odd_texts(spark):
    texts = [(1, "the cat and the dog", "en"), (2, "der Hund und die Katze", "de"), (3, None, "en"), (4, "12 !", "de"),
             (5, "the dog", None), (6, "", "en"), (5, "und", None)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    counts = language_id.count_contexts(docs)
    got = [(r.doc_id, r.lang_pred) for r in language_id.identify_languages(docs, counts).collect()]
    assert sorted(got) == [(1, "en"), (2, "de"), (3, "und"), (4, "und"), (5, "de"), (5, "en"), (6, "und")]
    nothing = language_id.identify_languages(docs, counts.where(F.lit(False)))
    assert {r.lang_pred for r in nothing.collect()} == {"und"}


def test_quality_agrees_with_labels_it_never_saw(spark, sf001):
    found = jobs.document_quality(spark, sf001).join(read_table(spark, sf001, "labels"), "doc_id")
    good, bad = found.where("quality = 1"), found.where("quality = 0")
    assert good.where("keep").count() >= 0.99 * good.count()
    assert bad.where("not keep").count() >= 0.8 * bad.count()


def test_quality_of_odd_texts(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, " \n"), (4, "ok then"), (4, "ok then"), (None, "a b")],
                                 "doc_id long, text string")
    got = quality.classify_quality(docs).collect()
    assert [r.keep for r in sorted(got, key=lambda r: r.doc_id or 9)] == [False, False, False, True, True, True]
    assert quality.drop_low_quality(docs).columns == docs.columns
    assert quality.classify_quality(docs.where("false")).count() == 0


def test_quality_rows_are_packed_without_loss():
    rows = np.zeros((4, quality.BUCKETS + 1), np.float32)
    rows[1], rows[2, -1], rows[3, ::7] = 0.25, 0.5, 1 / 3
    packed = [quality.pack_row(row) for row in rows]
    assert np.array_equal(quality.unpack_rows(packed, len(rows)), rows)
    assert len(packed[0]) < 300


def test_quality_fit_takes_little_memory_besides_its_rows():
    rows = np.random.default_rng(0).random((2000, quality.BUCKETS + 1), np.float32)
    good = (rows[:, 0] > 0.5).astype(float)
    tracemalloc.start()
    try:
        quality.fit_scorer(rows, good, steps=2)
        assert tracemalloc.get_traced_memory()[1] < rows.nbytes / 2
    finally:
        tracemalloc.stop()
