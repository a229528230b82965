"""Daily readings and alerts per device over the sensor feed read as a stream.

Whole-row copies must count once however far apart they arrive, and old rows must still be
counted, so a watermark (which would drop them) cannot bound the deduplication state.  Instead
the distinct rows themselves are the state: each micro-batch inserts only rows not stored by
an earlier batch into a month-partitioned table (:mod:`tidelake.operators.keyed_store`), and the
daily counts are an aggregation over that table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidelake.operators.keyed_store import insert_first_wins, read_store
from tidelake.plans.sensors import event_time
from tidelake.session import use_utc

RAW_COLUMNS = ["event_id", "event_time", "device_id", "temperature", "humidity", "status"]


def start_distinct_readings(stream: DataFrame, store: str, checkpoint: str,
                            available_now: bool = True) -> StreamingQuery:
    """Store every distinct reading with a valid time once; returns the running query."""
    use_utc(stream.sparkSession)

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = (batch.select(*RAW_COLUMNS).withColumn("ts", event_time())
                .filter(F.col("ts").isNotNull())
                .withColumn("month", F.trunc(F.to_date("ts"), "month")))
        insert_first_wins(rows, batch_id, store, RAW_COLUMNS, [], "month")

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def daily_alerts(distinct_readings: DataFrame) -> DataFrame:
    """Readings and ``ALERT`` readings per device and UTC day."""
    day = F.window("ts", "1 day")
    g = distinct_readings.groupBy("device_id", day.alias("w")).agg(
        F.count(F.lit(1)).cast("long").alias("readings"),
        F.count_if(F.col("status") == "ALERT").cast("long").alias("alerts"))
    return g.select("device_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "readings", "alerts")


def sensor_windowed_alerts(spark: SparkSession, store: str) -> DataFrame:
    """The daily account over everything stored so far."""
    use_utc(spark)
    stored = read_store(spark, store, "device_id string, status string, ts timestamp")
    if stored is None:
        return spark.createDataFrame([], "device_id string, window_start timestamp, window_end timestamp, "
                                         "readings bigint, alerts bigint")
    return daily_alerts(stored)
