"""Exact deduplication by a 128-bit content hash, checked byte by byte.

Groups are found from hashes alone. For hashes that occur more than once the
smallest and the largest text are compared: if both are equal, every text of the
group is. Finding these texts is a join, which moves each text once. A hash shared by different
texts (a collision) is split by a second, 256-bit hash.

Groups are counted with partial aggregation and joined back, so a text that a
third of all documents share is never gathered in one task.

Defined cases: a NULL text counts as empty, and empty texts are copies of each
other; documents with a NULL id are never preferred over others; rows repeated
with the same id and text get the same flags in the report, while
``drop_copies`` leaves one of them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def md5_128(text: Column) -> Column:
    return F.unhex(F.md5(text))


def _keyed(docs: DataFrame, id_col: str, text_col: str, content_hash, *extra: Column) -> DataFrame:
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.col(id_col).alias("id"), content_hash(text).alias("hash"),
                       F.sha2(text, 256).alias("sha"), text.alias("text"), *extra)


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                content_hash: Callable[[Column], Column] = md5_128) -> DataFrame:
    """``(hash, only_sha, keep_id, size)``: one row per text that occurs more than once.

    ``keep_id`` is the largest id. ``only_sha`` is NULL unless the hash collides;
    then the row holds for texts with that SHA-256 only.
    """
    keyed = _keyed(docs, id_col, text_col, content_hash)
    repeated = keyed.groupBy("hash").agg(
        F.count(F.lit(1)).alias("size"), F.max("id").alias("keep_id")).where("size > 1").checkpoint()
    collided = keyed.join(repeated.select("hash"), "hash", "left_semi").groupBy("hash").agg(
        F.min("text").alias("low"), F.max("text").alias("high")).where("low <> high").select("hash")
    collided = collided.checkpoint()
    split = keyed.join(collided, "hash", "left_semi").groupBy("hash", "sha").agg(
        F.count(F.lit(1)).alias("size"), F.max("id").alias("keep_id")).where("size > 1")
    columns = ["hash", "only_sha", "keep_id", "size"]
    return (repeated.join(collided, "hash", "left_anti")
            .withColumn("only_sha", F.lit(None).cast("string")).select(columns)
            .unionByName(split.withColumnRenamed("sha", "only_sha").select(columns)))


def _same_text() -> Column:
    return (F.col("d.hash") == F.col("g.hash")) & (
        F.col("g.only_sha").isNull() | (F.col("g.only_sha") == F.col("d.sha")))


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                content_hash: Callable[[Column], Column] = md5_128) -> DataFrame:
    """``(doc_id, keep_id, group_size, kept, text_sha256)``: one row per document."""
    groups = copy_groups(docs, id_col, text_col, content_hash)
    keyed = _keyed(docs, id_col, text_col, content_hash).drop("text")
    grouped = F.col("g.hash").isNotNull()
    keep = F.when(grouped, F.col("g.keep_id")).otherwise(F.col("d.id"))
    return keyed.alias("d").join(groups.alias("g"), _same_text(), "left").select(
        F.col("d.id").alias("doc_id"), keep.alias("keep_id"),
        F.coalesce("g.size", F.lit(1)).cast("long").alias("group_size"),
        F.col("d.id").eqNullSafe(keep).alias("kept"), F.col("d.sha").alias("text_sha256"))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                content_hash: Callable[[Column], Column] = md5_128) -> DataFrame:
    """``docs`` with one row per distinct text, all columns unchanged."""
    groups = copy_groups(docs, id_col, text_col, content_hash)
    keyed = _keyed(docs, id_col, text_col, content_hash, F.struct("*").alias("row")).drop("text")
    once = keyed.alias("d").join(groups.alias("g"), _same_text(), "left_anti").select("row.*")
    stays = _same_text() & F.col("d.id").eqNullSafe(F.col("g.keep_id"))
    one_of_group = keyed.alias("d").join(groups.alias("g"), stays).groupBy("d.hash", "d.sha").agg(
        F.first("d.row").alias("row")).select("row.*")
    return once.unionByName(one_of_group)
