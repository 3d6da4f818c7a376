"""Writing tables: any format and save mode, and dates in either calendar."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FORMATS = ("parquet", "csv", "json", "orc")
MODES = ("overwrite", "append", "ignore", "error")


def write_table(df: DataFrame, base: str, name: str, fmt: str = "parquet",
                mode: str = "overwrite") -> str:
    """Write ``df`` to ``<base>/<name>`` and return that path.

    CSV gets a header line. A failure is raised to the caller, never hidden;
    with mode ``error`` writing to an existing path fails.
    """
    if fmt not in FORMATS:
        raise ValueError(f"format must be one of {FORMATS}")
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}")
    path = f"{base.rstrip('/')}/{name}"
    writer = df.write.format(fmt).mode(mode)
    if fmt == "csv":
        writer = writer.option("header", True)
    writer.save(path)
    return path


def read_written(spark: SparkSession, path: str, fmt: str, schema: T.StructType) -> DataFrame:
    """Read back a table written by :func:`write_table` with the schema it was written with."""
    reader = spark.read.format(fmt).schema(schema)
    if fmt == "csv":
        reader = reader.option("header", True)
    return reader.load(path)


REBASE_CONF = "spark.sql.parquet.datetimeRebaseModeInWrite"


@contextmanager
def parquet_calendar(spark: SparkSession, legacy: bool):
    """Write Parquet dates in the legacy hybrid calendar (``legacy``) or the proleptic one.

    The setting is a session conf (a writer option has no effect), so it is
    set for the block and then restored to what it was.
    """
    before = spark.conf.get(REBASE_CONF, None)
    spark.conf.set(REBASE_CONF, "LEGACY" if legacy else "CORRECTED")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(REBASE_CONF)
        else:
            spark.conf.set(REBASE_CONF, before)


def write_parquet_dates(df: DataFrame, path: str, legacy: bool = False) -> str:
    """Write ``df`` as Parquet in the chosen calendar; ancient dates never fail the write."""
    with parquet_calendar(df.sparkSession, legacy):
        df.write.mode("overwrite").parquet(path)
    return path
