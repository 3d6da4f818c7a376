"""Running offsets within groups, safe for very large groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 1024


def running_offsets(df: DataFrame, group: str, order: str, size: str,
                    out: str = "offset", block: int = BLOCK) -> DataFrame:
    """Add ``out`` = sum of ``size`` over the rows of the same ``group`` before this one.

    ``order`` must be a non-negative integer column, unique within a group (a
    page number). A plain window partitioned by ``group`` would sort a whole
    group in one task; here rows are cut into blocks of ``block`` consecutive
    ``order`` values. Each block is summed on its own, the block totals (one
    row per block, so a thousand times fewer rows) are prefix-summed per group,
    and the two parts are added. No task ever holds more than one block of a
    group, whatever its size.
    """
    blk = F.floor(F.col(order) / block).cast("bigint")
    rows = df.withColumn("__blk", blk)
    within = Window.partitionBy(group, "__blk").orderBy(order).rowsBetween(
        Window.unboundedPreceding, -1)
    rows = rows.withColumn("__in_blk", F.coalesce(F.sum(size).over(within), F.lit(0)))
    totals = rows.groupBy(group, "__blk").agg(F.sum(size).alias("__blk_total"))
    before = Window.partitionBy(group).orderBy("__blk").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(
        group, "__blk", F.coalesce(F.sum("__blk_total").over(before), F.lit(0)).alias("__blk_off"))
    return (rows.join(totals, [group, "__blk"])
            .withColumn(out, (F.col("__blk_off") + F.col("__in_blk")).cast("bigint"))
            .drop("__blk", "__in_blk", "__blk_off"))
