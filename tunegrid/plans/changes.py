"""What differs between published snapshots, to review a publish before readers see it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunegrid.functions.dates import utc_date
from tunegrid.plans import builders as B
from tunegrid.schema import ENTITY_SCHEMAS
from tunegrid.sinks.publish import read_published
from tunegrid.sources.pages import ITEM_ORDER, first_copies_of, page_items, walks_of
from tunegrid.sources.tables import read_pages, read_runs

DAY_MS = 86_400_000


def changed_rows(rows: DataFrame, name: str, by: Sequence[str] = ()) -> DataFrame:
    """``(by..., table_name, entity_id, change, changed_columns)`` for every key that differs.

    ``rows`` holds rows of table ``name`` from two versions, with ``later`` telling which.
    Versions match by key, a NULL key included, and values are compared exactly, NULL
    being equal to NULL. One aggregate finds both sides, so no version is sorted or joined.
    """
    key, *columns = ENTITY_SCHEMAS[name].fieldNames()
    side = lambda later: F.max(F.when(F.col("later") == later, F.struct(*columns)))
    both = rows.groupBy(*by, key).agg(side(False).alias("old"), side(True).alias("new"))
    old, new = F.col("old"), F.col("new")
    differing = F.concat_ws(",", *[F.when(~old[c].eqNullSafe(new[c]), F.lit(c)) for c in columns])
    change = (F.when(old.isNull(), "added").when(new.isNull(), "removed")
              .when(~old.eqNullSafe(new), "changed"))
    return both.select(*by, F.lit(name).alias("table_name"), F.col(key).alias("entity_id"), change.alias("change"),
                       F.when(change == "changed", differing).alias("changed_columns")).where("change IS NOT NULL")


def _together(parts: Sequence[DataFrame]) -> DataFrame:
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def compare_snapshots(spark: SparkSession, root: str, earlier_ms: int, later_ms: int) -> DataFrame:
    """Changes of all three tables between any two snapshots published under ``root``."""
    def part(name: str) -> DataFrame:
        rows = read_published(spark, root, name)
        sides = [rows.where(F.col("snapshot_ms") == ms).withColumn("later", F.lit(later))
                 for ms, later in ((earlier_ms, False), (later_ms, True))]
        return changed_rows(sides[0].unionByName(sides[1]), name)

    return _together([part(name) for name in ENTITY_SCHEMAS])


def playlist_snapshot_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes of every daily snapshot against the one before it."""
    pages = read_pages(spark, tables_dir, B.ALL_PATHS)
    good = walks_of(pages).where("complete").select("run_id").join(read_runs(spark, tables_dir).select(
        "run_id", (F.unix_date(utc_date(F.col("started_at"))).cast("bigint") * DAY_MS).alias("snapshot_ms")), "run_id")
    # One row for each day, so this window is bounded by the calendar.
    order = Window.orderBy("snapshot_ms")
    days = good.select("snapshot_ms").distinct().select(
        "snapshot_ms", F.lag("snapshot_ms").over(order).alias("prev"), F.lead("snapshot_ms").over(order).alias("next"))
    days = days.persist()
    items = page_items(first_copies_of(pages, good).join(good, "run_id"), keep=("snapshot_ms",)).persist()

    def part(name: str, table: DataFrame) -> DataFrame:
        # Each row is new in its own snapshot and old in the next one.
        roles = F.explode(F.array(
            F.struct(F.when(F.col("prev").isNotNull(), F.col("snapshot_ms")).alias("at"), F.lit(True).alias("later")),
            F.struct(F.col("next").alias("at"), F.lit(False).alias("later"))))
        # Rows meet by key before they take both roles; a key has at most one row a day.
        rows = table.repartition(ENTITY_SCHEMAS[name].fieldNames()[0]).join(F.broadcast(days), "snapshot_ms").select(*ENTITY_SCHEMAS[name].fieldNames(), roles.alias("role")).select(
            "*", "role.*").where("at IS NOT NULL")
        return changed_rows(rows, name, by=["at"])

    tables = B.build_tables(items, ITEM_ORDER, by=["snapshot_ms"])
    return _together([part(name, table) for name, table in tables.items()]).join(F.broadcast(
        days.select(F.col("snapshot_ms").alias("at"), F.col("prev").alias("prev_snapshot_ms"))), "at").select(
        F.col("at").alias("snapshot_ms"), "prev_snapshot_ms", "table_name", "entity_id", "change", "changed_columns")
