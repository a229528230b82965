"""Consume the product change log batch by batch and resume from saved progress.

Each micro-batch of new change-log files goes to a caller's handler; the handler's output for
batch ``N`` is written to ``batch_id=N`` with overwrite, so a batch replayed after a failure
replaces its own output rather than repeating it.  Progress is the checkpoint folder: one per
consumer name.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pyspark.sql import types as T

from tidelake.plans.products import CHANGE_COLUMNS
from tidelake.sources.streams import file_stream

CHANGE_LOG_STREAM_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("name", T.StringType()),
    T.StructField("categoryId", T.StringType()), T.StructField("change_type", T.StringType()),
    T.StructField("version", T.LongType()),
])


def detected_operation_lines(changes: DataFrame) -> DataFrame:
    """The default handler: ``Detected Operation:\\t[id]\\tname`` per change."""
    line = F.concat(F.lit("Detected Operation:\t["), F.col("id"), F.lit("]\t"), F.coalesce(F.col("name"), F.lit("")))
    return changes.select("version", "id", line.alias("line"))


def change_log_stream(spark: SparkSession, log_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return file_stream(spark, log_path, CHANGE_LOG_STREAM_SCHEMA, "parquet", max_files_per_trigger).select(*CHANGE_COLUMNS)


def start_consumer(spark: SparkSession, log_path: str, output: str, progress_root: str,
                   consumer: str = "default",
                   handler: Callable[[DataFrame], DataFrame] = detected_operation_lines,
                   available_now: bool = True) -> StreamingQuery:
    """Start (or resume) consumer ``consumer`` over the change log."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        handler(batch).write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")

    writer = (change_log_stream(spark, log_path).writeStream.foreachBatch(each_batch)
              .option("checkpointLocation", f"{progress_root}/{consumer}"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def handled(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.schema("version bigint, id string, line string, batch_id int").parquet(output) \
        .select("version", "id", "line")
