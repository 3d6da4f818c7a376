"""Deleting folders that a run made for itself."""

from __future__ import annotations

from pyspark.sql import SparkSession


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete ``path`` with all it holds, on whatever file system it is.

    Only for folders that the calling run created, never for a path that a user gave.
    """
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
