"""Archive messages untouched as they arrive, so that they can be decoded again when the rules change.

Messages may come from any streaming source (:func:`tidelake.sources.streams.message_stream`); the caller
selects the source's columns into ``msg_seq, enqueued_at, body``.  The archive is Spark's file sink,
partitioned by day of arrival.  It commits every micro-batch once through its own log, so a restart on
the same checkpoint neither loses nor repeats a message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidelake.session import use_utc

ARCHIVE_COLUMNS = ["msg_seq", "enqueued_at", "body", "arrival_day"]
ARCHIVE_SCHEMA = "msg_seq bigint, enqueued_at timestamp, body string, arrival_day date"


def start_archive(messages: DataFrame, path: str, checkpoint: str, available_now: bool = True, interval: str = "1 minute") -> StreamingQuery:
    """Start (or resume) storing the stream ``messages`` (``msg_seq, enqueued_at, body``) at ``path``.

    Nothing is decoded.  With ``available_now`` it stops once all messages present are stored, else it goes on
    every ``interval``, which also bounds how many files a day gets.
    """
    use_utc(messages.sparkSession)
    rows = messages.select("msg_seq", "enqueued_at", "body", F.to_date("enqueued_at").alias("arrival_day"))
    writer = (rows.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
              .partitionBy("arrival_day").outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def archived_messages(spark: SparkSession, path: str) -> DataFrame:
    """Every archived message, with ``arrival_day``, by which filters skip whole days."""
    use_utc(spark)
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(path).select(*ARCHIVE_COLUMNS)
