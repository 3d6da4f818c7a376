"""Jobs over a folder of tables: each applies one operator to a whole table."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunegrid.llm import (bpe, chat_format, decontaminate, exact_dedup, language_id, licenses, near_dedup,
                          quality, repeats, substring_dedup, token_store, vector_codes,
                          vector_links)
from tunegrid.session import work_dir
from tunegrid.sources.tables import read_table


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which."""
    found = decontaminate.find_contamination(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licenses named in each document."""
    return licenses.license_report(read_table(spark, tables_dir, "documents"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with identical texts, and which one stays."""
    return exact_dedup.find_copies(read_table(spark, tables_dir, "documents"))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations stored as turns; digests of what reads back from the output."""
    out = chat_format.format_chats(chat_format.records_of_rows(conversations))
    turns = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["content"], F.lit("\n")))
    return out.withColumn("turns", chat_format.read_chats(F.col("formatted"))).withColumn(
        "trained", chat_format.read_trained_text(F.col("formatted"), F.col("loss_spans"))).select(
        F.col("id").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_files(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write all documents as token ids to the shared folder; where each stands, read back."""
    path = work_dir(spark, "token-files")
    token_store.write_token_files(read_table(spark, tables_dir, "documents"),
                                  tokenizer_path or tokenizer_file("byte_bpe_50k.json"), path, end_id=2)
    return token_store.read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def token_round_trip(spark: SparkSession, tables_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Token ids of every document, and what they decode to."""
    ranks_path = ranks_path or tokenizer_file("byte_bpe_multi_50k.tiktoken")
    tokens = bpe.encode_texts(read_table(spark, tables_dir, "documents"), ranks_path)
    return bpe.decode_ids(tokens, ranks_path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that repeat an earlier passage, and what is left without them."""
    left = substring_dedup.remove_repeated_passages(read_table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed",
                       F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Languages predicted by a model that never saw the held-out third of the documents."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = lambda id_col: F.crc32(F.col(id_col).cast("string")) % 3 == 1
    counts = language_id.count_contexts(docs.where(~held_out("doc_id")))
    return language_id.identify_languages(docs, counts).select(
        "doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of near duplicates that each document belongs to."""
    return near_dedup.near_duplicate_classes(read_table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, and whether it is worth training on."""
    return quality.classify_quality(read_table(spark, tables_dir, "documents"))


def compressed_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code of every vector, how far it is off, and how far its label's vectors are off together."""
    codes, codebooks = vector_codes.compress_vectors(read_table(spark, tables_dir, "embeddings"), keep=("label",))
    codes = codes.checkpoint()
    totals = codes.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of")
    entries = ",".join(str(x) for book in codebooks for x in book.ravel().tolist())
    return codes.join(totals, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(hashlib.sha256(entries.encode()).hexdigest()).alias("codebooks_sha256"))


def repeat_digests(docs: DataFrame) -> DataFrame:
    """Passages of each document that repeat back to back, the one repeated most, and the rest."""
    # Runs are in order, so the first of equally repeated ones stays.
    most = F.aggregate(F.col("runs"), F.get("runs", F.lit(0)), lambda best, r: F.when(
        r["length"] * best["period"] > best["length"] * r["period"], r).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return repeats.collapse_repeats(docs).withColumn("most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.*",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("collapsed_sha256"))


def linked_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many near duplicates each vector has, and the group that it belongs to."""
    return vector_links.link_vectors(read_table(spark, tables_dir, "embeddings")).withColumn(
        "kept", F.col("vec_id") == F.col("component_id"))
