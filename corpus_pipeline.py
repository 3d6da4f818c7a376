"""From raw documents to token ids: filter, deduplicate, decontaminate, encode.

``STAGES`` lists the steps in order. Each is a function of ``(spark, docs,
tables_dir)`` and works on what the step before it kept; its result is written
as Parquet and read again as the next step's ``docs``, so a lost executor never
sets back more than one step. All but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunegrid.llm import bpe, decontaminate, exact_dedup, near_dedup, quality
from tunegrid.llm.jobs import tokenizer_file
from tunegrid.session import work_dir
from tunegrid.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.drop_low_quality(docs)


def keep_one_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_copies(docs)


def keep_one_version(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that don't repeat benchmark items."""
    return decontaminate.drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``(doc_id, ids, text)``: token ids of each document, and the text they decode to."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    return bpe.decode_ids(bpe.encode_texts(docs, ranks), ranks).select(
        "doc_id", "ids", F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("exact dedup", keep_one_copy),
    ("near dedup", keep_one_version),
    ("benchmark decontamination", keep_uncontaminated),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs, folder = read_table(spark, tables_dir, "documents"), work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
