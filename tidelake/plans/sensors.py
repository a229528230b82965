"""Sensor readings bound for a data lake: raw export, refinement, summaries and ad hoc SQL."""

from __future__ import annotations

import logging
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.functions.parsing import utc_timestamp
from tidelake.operators.reconcile import reconcile
from tidelake.session import use_utc, work_dir
from tidelake.sources import schemas
from tidelake.sources.sinks import csv_sink, jsonl_sink, parquet_sink, read_csv, read_jsonl
from tidelake.sources.tables import table_path, typed_extract

log = logging.getLogger(__name__)

REFINED_DATABASE = "refined"


def event_time(c: str = "event_time"):
    """UTC time from ``yyyy-MM-ddTHH:mm:ss``, ``yyyy-MM-dd HH:mm:ss`` or ``yyyy-MM-dd``; else null."""
    return utc_timestamp(c, space=True, t_sep=True, date_only=True)


def refine_events(raw: DataFrame) -> DataFrame:
    """Remove whole-row copies, type the event time and derive the year."""
    ts = event_time()
    return (raw.dropDuplicates()
            .select("event_id", ts.alias("event_time"), "device_id", "temperature", "humidity", "status",
                    F.year(ts).cast("int").alias("event_year")))


def sensor_raw_export(spark: SparkSession, tables_dir: str, zone: str | None = None) -> DataFrame:
    """Write raw readings as CSV, JSON Lines and Parquet and prove each reads back unchanged.

    Each copy is read back under the declared schema and compared with the input as a
    multiset; a difference fails the job.  Returns the Parquet copy.
    """
    zone = zone or work_dir(spark, "sensor_raw")
    raw = typed_extract(spark, tables_dir, "sensor_readings")
    schema = schemas.SENSOR_READINGS
    exports = {
        "csv": lambda: read_csv(spark, csv_sink(raw, f"{zone}/csv"), schema),
        "jsonl": lambda: read_jsonl(spark, jsonl_sink(raw, f"{zone}/jsonl"), schema),
        "parquet": lambda: spark.read.schema(schema).parquet(parquet_sink(raw, f"{zone}/parquet")),
    }

    def export_and_verify(name: str) -> DataFrame:
        copy = exports[name]()
        diff = reconcile(raw, copy).first()
        if diff["only_left"] or diff["only_right"]:
            raise RuntimeError(f"{name} copy differs from the input: {diff.asDict()}")
        return copy

    # The three formats are independent jobs, submitted together; any difference raises.
    with ThreadPoolExecutor(max_workers=len(exports)) as pool:
        copies = {name: pool.submit(export_and_verify, name) for name in exports}
        verified = {name: f.result() for name, f in copies.items()}
    return verified["parquet"]


def sensor_refinement(spark: SparkSession, tables_dir: str, zone: str | None = None,
                      database: str = REFINED_DATABASE, table: str | None = None) -> DataFrame:
    """Dedupe, type and publish readings as a year-partitioned external table; returns the table."""
    use_utc(spark)
    zone = zone or work_dir(spark, "sensor_refined")
    location = parquet_sink(refine_events(typed_extract(spark, tables_dir, "sensor_readings")),
                            f"{zone}/refined/sensor_events", partition_by=["event_year"])
    table = table or f"sensor_events_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    spark.sql(f"DROP TABLE IF EXISTS {database}.{table}")
    spark.sql(f"CREATE TABLE {database}.{table} USING parquet LOCATION '{location}'")
    spark.sql(f"MSCK REPAIR TABLE {database}.{table}")
    return spark.table(f"{database}.{table}").select(
        "event_id", "event_time", "device_id", "temperature", "humidity", "status",
        F.col("event_year").cast("int"))


def event_summary(refined: DataFrame) -> DataFrame:
    return refined.groupBy("device_id", "event_year").agg(
        F.count(F.lit(1)).cast("long").alias("readings"),
        F.count_if(F.col("status") == "ALERT").cast("long").alias("alerts"),
        F.avg("temperature").alias("avg_temperature"),
        F.avg("humidity").alias("avg_humidity"))


def sensor_event_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings, alerts and mean measures per device and year of the refined zone."""
    use_utc(spark)
    return event_summary(refine_events(typed_extract(spark, tables_dir, "sensor_readings")))


# Ad hoc SQL straight over Parquet files named by a path pattern; {glob} is the pattern.
GLOB_COUNT_SQL = """
SELECT device_id,
       CAST(sum(n) AS BIGINT) AS raw_rows,
       CAST(count(DISTINCT event_id) AS BIGINT) AS distinct_events,
       CAST(sum(n) - count(*) AS BIGINT) AS copies
FROM (SELECT device_id, event_id, event_time, temperature, humidity, status, count(*) AS n
      FROM parquet.`{glob}`
      GROUP BY device_id, event_id, event_time, temperature, humidity, status)
GROUP BY device_id
"""


def sensor_glob_count(spark: SparkSession, tables_dir: str, pattern: str | None = None) -> DataFrame:
    """Rows, distinct events and copies per device, by SQL over a file pattern with no table.

    Whole rows are grouped once (copies combine map-side), so the distinct count runs over
    distinct rows only.
    """
    pattern = pattern or table_path(tables_dir, "sensor_readings*")
    return spark.sql(GLOB_COUNT_SQL.format(glob=pattern))


# Reference SQL (DuckDB dialect) over ``sensor_readings``.
_EVENT_TIME_SQL = """CASE
  WHEN regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
    THEN try_strptime(replace(event_time, 'T', ' '), '%Y-%m-%d %H:%M:%S')
  WHEN regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(event_time, '%Y-%m-%d') END"""

SENSOR_RAW_EXPORT_SQL = "SELECT * FROM sensor_readings"

SENSOR_REFINEMENT_SQL = f"""
SELECT event_id, ts AS event_time, device_id, temperature, humidity, status, CAST(year(ts) AS INTEGER) AS event_year
FROM (SELECT *, {_EVENT_TIME_SQL} AS ts FROM (SELECT DISTINCT * FROM sensor_readings))
"""

SENSOR_EVENT_SUMMARY_SQL = f"""
SELECT device_id, event_year, count(*) AS readings, count(*) FILTER (WHERE status = 'ALERT') AS alerts,
       avg(temperature) AS avg_temperature, avg(humidity) AS avg_humidity
FROM ({SENSOR_REFINEMENT_SQL}) GROUP BY device_id, event_year
"""

SENSOR_GLOB_COUNT_SQL = """
SELECT device_id, count(*) AS raw_rows, count(DISTINCT event_id) AS distinct_events,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM sensor_readings d WHERE d.device_id = s.device_id)) AS copies
FROM sensor_readings s GROUP BY device_id
"""

SENSOR_WINDOWED_ALERTS_SQL = f"""
SELECT device_id, date_trunc('day', ts) AS window_start, date_trunc('day', ts) + INTERVAL 1 DAY AS window_end,
       count(*) AS readings, count(*) FILTER (WHERE status = 'ALERT') AS alerts
FROM (SELECT *, {_EVENT_TIME_SQL} AS ts FROM (SELECT DISTINCT * FROM sensor_readings))
WHERE ts IS NOT NULL GROUP BY 1, 2, 3
"""
