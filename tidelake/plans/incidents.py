"""Turbine incidents: runs of urgent readings, each with a start and an end.

A reading's run is named by how many healthy readings its turbine had before it.  That number is
counted per day and carried over, and runs are then aggregated like any group, so neither a busy
turbine nor a very long incident is gathered in one task.  Late readings need no special care:
they count at their reading time, and so extend, split or join incidents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.operators.sequences import running_count
from tidelake.plans.telemetry import reading_time, stored_readings
from tidelake.session import work_dir
from tidelake.sources.sinks import parquet_sink

INCIDENT_COLUMNS = ["PartitionKey", "incident_no", "started_at", "last_urgent_at", "ended_at", "readings", "max_wind", "min_power"]


def incidents(stored: DataFrame) -> DataFrame:
    """One row per longest run of URGENT readings of a turbine without a HEALTHY one in between.

    Readings are ordered by reading time, then ``msg_seq``; those without a reading time are left out.
    ``ended_at`` is the time of the HEALTHY reading that follows, null while the incident lasts.
    """
    healthy, urgent = F.col("Status") == "HEALTHY", F.col("Status") == "URGENT"
    timed = stored.withColumn("rt", reading_time()).filter(F.col("rt").isNotNull())
    counted = running_count(timed, "PartitionKey", "rt", ["msg_seq"], healthy, "n_healthy")
    # a healthy reading closes the run before it
    runs = (counted.groupBy("PartitionKey", (F.col("n_healthy") - F.when(healthy, 1).otherwise(0)).alias("run"))
            .agg(F.min(F.when(urgent, F.col("rt"))).alias("started_at"), F.max(F.when(urgent, F.col("rt"))).alias("last_urgent_at"),
                 F.max(F.when(healthy, F.col("rt"))).alias("ended_at"), F.count_if(urgent).alias("readings"),
                 F.max(F.when(urgent, F.col("WindSpeed"))).alias("max_wind"), F.min(F.when(urgent, F.col("GeneratedPower"))).alias("min_power"))
            .filter(F.col("readings") > 0))
    return running_count(runs, "PartitionKey", "started_at", ["run"], F.lit(True), "incident_no").select(
        "PartitionKey", F.col("incident_no").cast("int").alias("incident_no"), *INCIDENT_COLUMNS[2:])


def turbine_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The incidents of every turbine over the stored readings."""
    columns = ["PartitionKey", "Timestamp", "msg_seq", "Status", "WindSpeed", "GeneratedPower"]
    # stored, as the readings are counted twice and decoding them is the larger part of the work
    path = parquet_sink(stored_readings(spark, tables_dir).select(*columns), f"{work_dir(spark, 'incidents')}/readings")
    return incidents(spark.read.parquet(path))
