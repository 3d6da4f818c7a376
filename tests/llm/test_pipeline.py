"""The whole pipeline on small tables with planted cases."""

from __future__ import annotations

import corpus_pipeline
from tunegrid.sources.tables import read_table


def test_pipeline_keeps_clean_documents(spark, tmp_path, sf001):
    word = lambda n: "".join("aeionrstlh"[int(d)] for d in str(n))
    prose = lambda seed: " ".join(word((seed * 7919 + i * i) % 9973) for i in range(200))
    bench = "these words come from a test item that no training text should ever repeat at all"
    texts = {1: prose(1), 2: prose(2), 3: prose(2), 4: prose(2) + " more", 5: bench + ". So",
             6: "BUY!! " * 80, 7: None, 8: prose(3)}
    rows = [(i, t, "en", "s", 0) for i, t in texts.items()]
    docs = read_table(spark, sf001, "documents")
    docs.unionByName(spark.createDataFrame([(i + 10**6, *r) for i, *r in rows], docs.schema)).write.parquet(
        str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, bench)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    out = {r.doc_id - 10**6: r.text for r in corpus_pipeline.run(spark, str(tmp_path)).collect() if r.doc_id >= 10**6}
    assert out == {i: texts[i] for i in (1, 3, 8)}


def test_stages_accept_no_documents(spark, odd):
    docs = read_table(spark, odd, "documents").where("false")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, odd)
        assert left.columns == docs.columns and left.count() == 0
    assert corpus_pipeline.encode(spark, docs, odd).count() == 0


def test_odd_documents_run_through(spark, odd):
    assert corpus_pipeline.run(spark, odd).count() > 500
