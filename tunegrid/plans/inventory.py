"""Which fields occur in landed documents, found without a schema.

A fixed schema hides fields that the API adds, renames or drops. This walks through
everything that the documents hold, level by level: each level is exploded from the one
above, counted, and written, so the work of a level is spread over all tasks and the plan
stays small however deep documents are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunegrid.sources.landed import whole_json
from tunegrid.sources.tables import read_table


def field_inventory(landed: DataFrame) -> DataFrame:
    """``(path, value_type, occurrences, files, first_landed_at, last_landed_at)``.

    ``landed`` has ``(file_id, landed_at, content)``; texts that are not one whole JSON
    object add nothing. A path joins field names with ``.`` and has ``[]`` for the elements
    of an array. An empty table gives an empty inventory.
    """
    value = F.col("value")
    fields, elements = (F.try_variant_get(value, "$", kind) for kind in ("map<string,variant>", "array<variant>"))
    scalar = F.schema_of_variant(value)
    kind = (F.when(fields.isNotNull(), "object").when(elements.isNotNull(), "array").when(F.is_variant_null(value), "null")
            .when(scalar == "STRING", "string").when(scalar == "BOOLEAN", "boolean").otherwise("number"))
    level = landed.select("file_id", "landed_at", F.lit(None).cast("string").alias("path"),
                          whole_json(F.col("content")).alias("value")).where(fields.isNotNull())
    counts = []
    while True:
        inside = level.select("file_id", "landed_at", "path", F.explode(fields).alias("name", "value")).withColumn(
            "path", F.concat_ws(".", "path", "name")).drop("name")
        items = level.select("file_id", "landed_at", F.concat("path", F.lit("[]")).alias("path"),
                             F.explode(elements).alias("value"))
        level = inside.unionByName(items).withColumn("value_type", kind).checkpoint()
        if level.isEmpty():
            break
        counts.append(level.groupBy("path", "value_type", "file_id", "landed_at").agg(
            F.count(F.lit(1)).alias("n")).groupBy("path", "value_type").agg(
            F.sum("n").alias("occurrences"), F.count_distinct("file_id").alias("files"),
            F.min("landed_at").alias("first_landed_at"), F.max("landed_at").alias("last_landed_at")))
        level = level.where("value_type IN ('object', 'array')").drop("value_type")
    if not counts:
        return landed.sparkSession.createDataFrame([], "path string, value_type string, occurrences bigint, "
                                                       "files bigint, first_landed_at timestamp, last_landed_at timestamp")
    return reduce(DataFrame.unionByName, counts)


def landed_field_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every field of the landed documents, with its types and the dates it was seen."""
    return field_inventory(read_table(spark, tables_dir, "landed_files"))
