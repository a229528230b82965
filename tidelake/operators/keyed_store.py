"""A keyed table on plain Parquet where the first write of a key wins.

Used as the state of streaming jobs that must keep every key once, however late it arrives,
without holding all keys in a state store.  Each micro-batch is written to its own
``batch_id=N`` folder with overwrite, and is anti-joined only against *earlier* batches.  A
replayed batch therefore rewrites exactly the same rows, and a restart after a failure can
neither lose nor duplicate a key.  Rows are also partitioned by a coarse column (a day) so
the anti-join reads only the partitions the batch touches.  One writer per store is assumed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH_COL = "batch_id"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep, for every key, the row that comes first by ``order``."""
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_last() for c in order])
    return df.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") == 1).drop("__rn")


def read_store(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame | None:
    """The stored rows, or None before the first write.

    The schema is declared: folder names alone would make a day column a date until the first
    value that isn't one.  A damaged store raises instead of looking empty.
    """
    if not _exists(spark, path):
        return None
    return spark.read.schema(schema).parquet(path)


def insert_first_wins(batch: DataFrame, batch_id: int, path: str, keys: Sequence[str],
                      order: Sequence[str], partition_col: str) -> DataFrame:
    """Write the batch's new keys into the store; returns the rows this batch stored.

    ``batch`` must hold ``keys``, ``order`` and ``partition_col``.  Keys already stored by an
    earlier batch are refused; within the batch the first row by ``order`` wins (any one of
    them when ``order`` is empty, for keys that are whole rows).
    """
    spark = batch.sparkSession
    candidates = first_per_key(batch, keys, order) if order else batch.dropDuplicates(list(keys))
    store = read_store(spark, path, T.StructType([*candidates.schema.fields, T.StructField(BATCH_COL, T.LongType())]))
    if store is not None:
        parts = [r[0] for r in candidates.select(partition_col).distinct().collect()]
        earlier = store.filter(F.col(BATCH_COL) < batch_id)
        if parts:
            non_null = [p for p in parts if p is not None]
            cond = F.col(partition_col).isin(non_null) if non_null else F.lit(False)
            if len(non_null) < len(parts):
                cond = cond | F.col(partition_col).isNull()
            earlier = earlier.filter(cond)
        # null-safe key comparison: a null in a key column still identifies the key
        on = [candidates[k].eqNullSafe(earlier[k]) for k in keys]
        candidates = candidates.join(earlier.select(*keys), on, "left_anti")
    out = f"{path}/{BATCH_COL}={batch_id}"
    # few files per touched partition and batch; a large partition is written by several tasks
    (candidates.hint("rebalance", partition_col)
     .write.mode("overwrite").partitionBy(partition_col).parquet(out))
    return spark.read.schema(candidates.schema).parquet(out)
