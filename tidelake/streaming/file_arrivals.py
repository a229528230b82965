"""Emit the location and text of each file landing in a folder, once per upload.

The output is Spark's file sink, which commits each micro-batch exactly once through its own
metadata log, so a restart on the same checkpoint neither loses nor repeats an upload.

A file stream knows files by their path alone and so misses a file that is replaced.  Where that
happens, run :func:`collect_uploads` on a schedule instead: it tells uploads apart by path and
modification time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidelake.plans.windfiles import ARRIVAL_COLUMNS, file_texts
from tidelake.sources.files import path_exists


def start_file_arrivals(files: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """``files``: a stream of ``binaryFile`` rows (``path, modificationTime, length, content``)."""
    writer = (file_texts(files).select(*ARRIVAL_COLUMNS).writeStream.format("parquet")
              .option("path", output).option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def collect_uploads(files: DataFrame, output: str) -> None:
    """Append every upload among ``files`` (see :func:`tidelake.sources.files.read_files`) that ``output`` doesn't have yet.

    First only names and times are compared; contents are read of files from the earliest new upload on.
    What a failed run has stored is not stored again by the next.
    """
    spark, key = files.sparkSession, ["path", "modificationTime"]
    new = files.select(*key)
    if path_exists(spark, output):
        new = new.join(arrivals(spark, output).select(*key), key, "left_anti")
    earliest = new.agg(F.min("modificationTime")).first()[0]
    if earliest is not None:
        fresh = files.filter(F.col("modificationTime") >= F.lit(earliest)).join(new, key, "left_semi")
        file_texts(fresh).select(*ARRIVAL_COLUMNS).write.mode("append").parquet(output)


def arrivals(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(output).select(*ARRIVAL_COLUMNS)
