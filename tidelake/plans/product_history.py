"""The full history of a product container from its periodic snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidelake.sources.tables import typed_extract


def periods(snapshots: DataFrame) -> DataFrame:
    """One row per period in which a product kept its name and category, in consecutive snapshots.

    Values compare exactly, and null equals only null.  ``ended_by`` is ``change`` or ``removal``, null for a
    period that reaches the newest snapshot.  A product has one row per snapshot, so its rows are
    few; copies of one count once.
    """
    rows = snapshots.dropDuplicates(["id", "snapshot"])
    by_time = Window.partitionBy("id").orderBy("snapshot")
    same = ((F.lag("snapshot").over(by_time) == F.col("snapshot") - 1) & F.lag("name").over(by_time).eqNullSafe(F.col("name"))
            & F.lag("categoryId").over(by_time).eqNullSafe(F.col("categoryId")))
    marked = rows.select("*", F.when(F.coalesce(same, F.lit(False)), 0).otherwise(1).alias("begins"), F.lead("snapshot").over(by_time).alias("next"))
    newest = snapshots.agg(F.max("snapshot").alias("newest"))  # one row
    ended_by = F.when(F.col("to_version") == F.col("newest"), None).when(F.col("next") == F.col("to_version") + 1, "change").otherwise("removal")
    return (marked.withColumn("period", F.sum("begins").over(by_time))
            .groupBy("id", "name", "categoryId", "period")
            .agg(F.min("snapshot").alias("from_version"), F.max("snapshot").alias("to_version"),
                 F.min_by("captured_at", "snapshot").alias("valid_from"), F.max_by("next", "snapshot").alias("next"))
            .crossJoin(F.broadcast(newest))
            .select("id", "name", "categoryId", "from_version", "to_version", "valid_from", ended_by.alias("ended_by")))


def product_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which name and category every product had in which snapshots, and how each period ended."""
    return periods(typed_extract(spark, tables_dir, "product_snapshots"))


PRODUCT_HISTORY_SQL = """
WITH numbered AS (
    SELECT *, snapshot - row_number() OVER (PARTITION BY id, name, categoryId ORDER BY snapshot) AS island
    FROM (SELECT DISTINCT * FROM product_snapshots)),
periods AS (
    SELECT id, name, categoryId, min(snapshot) AS from_version, max(snapshot) AS to_version, arg_min(captured_at, snapshot) AS valid_from
    FROM numbered GROUP BY id, name, categoryId, island)
SELECT p.*, CASE WHEN to_version = (SELECT max(snapshot) FROM product_snapshots) THEN NULL
                 WHEN EXISTS (SELECT 1 FROM product_snapshots s WHERE s.id = p.id AND s.snapshot = p.to_version + 1) THEN 'change'
                 ELSE 'removal' END AS ended_by
FROM periods p
"""
