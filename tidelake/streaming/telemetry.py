"""The telemetry stream: decode, classify, store once per key, alert -- one ``foreachBatch``.

Per micro-batch ``N``:

* rejected messages go to ``rejects/batch_id=N`` with their reason;
* valid readings are inserted into the keyed metrics table, first write wins
  (:func:`tidelake.operators.keyed_store.insert_first_wins`), partitioned by reading day;
* the rows this batch stored that are URGENT go to ``outbox/batch_id=N``.

Every output of batch ``N`` is written with overwrite, so a batch replayed after a failure
rewrites the same rows and alerts, and a replayed message finds its key already stored.  A
late reading is just another key, so nothing is dropped for lateness.  One bad message never
stops the stream: it becomes a reject row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidelake.operators.keyed_store import insert_first_wins, read_store
from tidelake.plans.telemetry import STORED_COLUMNS, alert_rows, decode_telemetry, metric_rows
from tidelake.session import use_utc

KEYS = ["PartitionKey", "RowKey"]


def _day(row_key: str = "RowKey"):
    return F.when(F.col(row_key).rlike(r"^\d{4}-\d{2}-\d{2}"), F.substring(row_key, 1, 10)).otherwise("other")


def process_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    decoded = decode_telemetry(batch).persist()
    try:
        (decoded.filter(F.col("error").isNotNull())
         .write.mode("overwrite").parquet(f"{root}/rejects/batch_id={batch_id}"))
        rows = metric_rows(decoded.filter(F.col("error").isNull())).withColumn("day", _day())
        stored = insert_first_wins(rows, batch_id, f"{root}/metrics", KEYS, ["msg_seq"], "day")
        alert_rows(stored).write.mode("overwrite").parquet(f"{root}/outbox/batch_id={batch_id}")
    finally:
        decoded.unpersist()


def start_telemetry(messages: DataFrame, root: str, checkpoint: str,
                    available_now: bool = True) -> StreamingQuery:
    """Run the pipeline over a stream of ``msg_seq, enqueued_at, body`` rows."""
    use_utc(messages.sparkSession)
    writer = (messages.writeStream.foreachBatch(lambda df, bid: process_batch(df, bid, root))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def stored_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The keyed metrics table: one row per ``(PartitionKey, RowKey)``."""
    schema = ("PartitionKey string, RowKey string, WindSpeed double, GeneratedPower double, "
              "TurbineSpeed double, Status string")
    store = read_store(spark, f"{root}/metrics", schema)
    return spark.createDataFrame([], schema) if store is None else store.select(*STORED_COLUMNS)


def outbox(spark: SparkSession, root: str) -> DataFrame:
    """All alerts written so far, one per stored URGENT key."""
    schema = ("DeviceId string, Timestamp string, WindSpeed double, GeneratedPower double, "
              "TurbineSpeed double, Status string, alert_json string, batch_id int")
    return spark.read.schema(schema).parquet(f"{root}/outbox").drop("batch_id")


def rejects(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/rejects")
