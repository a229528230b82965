"""Change capture over weekly product snapshots, and the current product dimension.

The change log holds, per version ``s``, the products inserted or updated since snapshot
``s - 1`` in their new form.  Deletes are not part of the feed.  It is partitioned by version and only
ever appended to.  Changes that it already has are skipped, so capturing a version again adds nothing,
and consumers that follow the log see no change twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.session import work_dir
from tidelake.sources import schemas
from tidelake.sources.files import path_exists
from tidelake.sources.tables import typed_extract

CHANGE_COLUMNS = ["version", "id", "name", "categoryId", "change_type"]
CHANGE_LOG_SCHEMA = "id string, name string, categoryId string, change_type string, version bigint"


def detect_changes(snapshots: DataFrame) -> DataFrame:
    """Inserted and updated products of every snapshot against the one before it.

    One join on ``(version, id)`` pairs each product with its row in the previous snapshot;
    values compare exactly and null-safely.
    """
    cur = snapshots.select(F.col("snapshot").alias("version"), "id", "name", "categoryId")
    prev = snapshots.select((F.col("snapshot") + 1).alias("version"), "id",
                            F.col("name").alias("prev_name"), F.col("categoryId").alias("prev_category"),
                            F.lit(True).alias("existed"))
    joined = cur.join(prev, ["version", "id"], "left")
    change = (F.when(F.col("existed").isNull(), "insert")
              .when(~(F.col("name").eqNullSafe(F.col("prev_name"))
                      & F.col("categoryId").eqNullSafe(F.col("prev_category"))), "update"))
    return (joined.withColumn("change_type", change).filter(F.col("change_type").isNotNull())
            .select(*CHANGE_COLUMNS))


def append_changes(changes: DataFrame, log_path: str) -> None:
    """Append the changes whose version and product the log doesn't have yet."""
    spark = changes.sparkSession
    if path_exists(spark, log_path):
        logged = read_change_log(spark, log_path).select("version", "id")
        changes = changes.join(logged, ["version", "id"], "left_anti")
        if changes.isEmpty():
            return
    (changes.select("id", "name", "categoryId", "change_type", "version")
     .hint("rebalance", "version")  # a large version becomes several files
     .write.mode("append").partitionBy("version").parquet(log_path))


def read_change_log(spark: SparkSession, log_path: str) -> DataFrame:
    return spark.read.schema(CHANGE_LOG_SCHEMA).parquet(log_path).select(*CHANGE_COLUMNS)


def capture_versions(spark: SparkSession, tables_dir: str, log_path: str,
                     versions: list[int] | None = None) -> None:
    """Capture the given versions (all when None) from the snapshots into the change log."""
    snaps = typed_extract(spark, tables_dir, "product_snapshots")
    changes = detect_changes(snaps)
    if versions is not None:
        changes = changes.filter(F.col("version").isin(versions))
    append_changes(changes, log_path)


def product_change_capture(spark: SparkSession, tables_dir: str, zone: str | None = None) -> DataFrame:
    """The change log of every snapshot; capturing each version twice adds nothing."""
    log_path = f"{zone or work_dir(spark, 'product_changes')}/change_log"
    for version in snapshot_versions(spark, tables_dir):
        capture_versions(spark, tables_dir, log_path, [version])
    return read_change_log(spark, log_path)


def snapshot_versions(spark: SparkSession, tables_dir: str) -> list[int]:
    """The snapshot numbers present (a handful: one per weekly copy)."""
    snaps = typed_extract(spark, tables_dir, "product_snapshots")
    return sorted(r[0] for r in snaps.select("snapshot").distinct().collect())


def merge_changes(current: DataFrame | None, changes: DataFrame) -> DataFrame:
    """Upsert changes into the product table by id; re-applying a version changes nothing.

    Latest values win by version; ``first_version`` and ``last_version`` are the id's first and
    latest change.  One aggregation by id over the union merges any number of versions.
    """
    incoming = changes.select("id", "name", "categoryId", F.col("version").alias("first_version"),
                              F.col("version").alias("last_version"))
    rows = incoming if current is None else current.select(*incoming.columns).unionByName(incoming)
    latest = F.max_by(F.struct("name", "categoryId"), F.col("last_version"))
    g = rows.groupBy("id").agg(latest.alias("v"), F.min("first_version").alias("first_version"),
                               F.max("last_version").alias("last_version"))
    return g.select("id", F.col("v.name").alias("name"), F.col("v.categoryId").alias("categoryId"),
                    "first_version", "last_version")


def product_dimension_upsert(spark: SparkSession, tables_dir: str, zone: str | None = None) -> DataFrame:
    """Merge the change log into the product table version by version; returns the table."""
    zone = zone or work_dir(spark, "product_dimension")
    log_path = f"{zone}/change_log"
    capture_versions(spark, tables_dir, log_path, None)
    log = read_change_log(spark, log_path)
    current = None
    for step, version in enumerate(snapshot_versions(spark, tables_dir)):
        merged = merge_changes(current, log.filter(F.col("version") == version))
        path = f"{zone}/dimension/step={step}"
        merged.write.mode("overwrite").parquet(path)
        current = spark.read.parquet(path)
    if current is None:
        return spark.createDataFrame([], "id string, name string, categoryId string, "
                                         "first_version bigint, last_version bigint")
    return current


# Reference SQL (DuckDB dialect) over ``product_snapshots``.
PRODUCT_CHANGE_CAPTURE_SQL = """
SELECT c.snapshot AS version, c.id, c.name, c.categoryId,
       CASE WHEN p.id IS NULL THEN 'insert' ELSE 'update' END AS change_type
FROM product_snapshots c LEFT JOIN product_snapshots p ON p.snapshot = c.snapshot - 1 AND p.id = c.id
WHERE p.id IS NULL OR c.name IS DISTINCT FROM p.name OR c.categoryId IS DISTINCT FROM p.categoryId
"""

PRODUCT_CHANGE_CONSUMER_SQL = f"""
SELECT version, id, 'Detected Operation:' || chr(9) || '[' || id || ']' || chr(9) || coalesce(name, '') AS line
FROM ({PRODUCT_CHANGE_CAPTURE_SQL})
"""

PRODUCT_DIMENSION_UPSERT_SQL = f"""
SELECT id, v.n AS name, v.c AS categoryId, first_version, last_version FROM (
  SELECT id, arg_max({{'n': name, 'c': categoryId}}, version) AS v,
         min(version) AS first_version, max(version) AS last_version
  FROM ({PRODUCT_CHANGE_CAPTURE_SQL}) GROUP BY id)
"""


def product_change_consumer(spark: SparkSession, tables_dir: str, zone: str | None = None) -> DataFrame:
    """Capture each version in turn and let one consumer follow the log, stopping in between.

    The consumer is stopped after every version and resumed from its saved progress, so the
    result also shows that a restart emits no change twice.
    """
    from tidelake.streaming.change_feed import handled, start_consumer

    zone = zone or work_dir(spark, "product_consumer")
    log_path, output, progress = f"{zone}/change_log", f"{zone}/handled", f"{zone}/progress"
    for version in snapshot_versions(spark, tables_dir):
        capture_versions(spark, tables_dir, log_path, [version])
        start_consumer(spark, log_path, output, progress, "lines").awaitTermination()
    return handled(spark, output)
