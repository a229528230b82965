"""Clean raw orders as their files arrive, appending to the clean zone.

The cleaning is the ETL job's (:func:`tidelake.plans.orders.etl_clean_orders`), a stateless
row transform, so each micro-batch is cleaned on its own.  The output is Spark's file sink: it
commits every micro-batch exactly once through its metadata log, and readers of the zone see
only committed files.  A restart on the same checkpoint therefore resumes after the last
committed file, and a file that arrives later is read once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidelake.plans.orders import CLEAN_COLUMNS, etl_clean_orders
from tidelake.session import use_utc
from tidelake.sources import schemas
from tidelake.sources.streams import file_stream


def raw_order_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw order files landing under ``landing`` (a folder or glob), under the declared schema."""
    return file_stream(spark, landing, schemas.SHOP_ORDERS, "parquet", max_files_per_trigger)


def start_incremental_clean(raw: DataFrame, clean_zone: str, checkpoint: str,
                            available_now: bool = True) -> StreamingQuery:
    """Start (or resume) cleaning the raw order stream ``raw`` into ``clean_zone``."""
    use_utc(raw.sparkSession)
    writer = (etl_clean_orders(raw).select(*CLEAN_COLUMNS).writeStream.format("parquet")
              .option("path", clean_zone).option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def clean_zone(spark: SparkSession, path: str) -> DataFrame:
    """The committed rows of the clean zone."""
    return spark.read.parquet(path).select(*CLEAN_COLUMNS)
