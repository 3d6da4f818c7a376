"""Reading the service's tables from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tunegrid import schema as S

_SCHEMAS = {
    "api_pages": S.API_PAGES,
    "fetch_runs": S.FETCH_RUNS,
    "watched_playlists": S.WATCHED_PLAYLISTS,
    "landed_files": S.LANDED_FILES,
    "recorded_responses": S.RECORDED_RESPONSES,
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``tables_dir`` (``<dir>/<name>.parquet``)."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read one table with its fixed schema (or ``schema``, e.g. a pruned one)."""
    schema = schema or _SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(tables_dir, name))


def read_pages(spark: SparkSession, tables_dir: str, item_paths=None) -> DataFrame:
    """``api_pages`` reading only the item fields in ``item_paths`` (all when None).

    A fixed schema would give a missing column as NULLs, so the columns that the
    files really have are checked first.
    """
    S.require_columns(spark.read.parquet(table_path(tables_dir, "api_pages")), ["items"])
    return read_table(spark, tables_dir, "api_pages", S.pages_schema(item_paths))


def read_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "fetch_runs")
