"""Wind-turbine telemetry: decode, classify health, store once per key, alert, and report.

Messages are JSON objects whose keys may come in any case.  Decoding never drops a message:
a bad one keeps a reason in ``error``.  Valid readings are stored once per
``(PartitionKey, RowKey)`` -- device and timestamp text -- the first message by ``msg_seq``
winning; each stored URGENT reading produces one alert.  The batch functions here define the
results; :mod:`tidelake.streaming.telemetry` produces the same tables incrementally.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidelake.functions.json import pick, picked_number, picked_string, typed_entries
from tidelake.functions.parsing import utc_timestamp
from tidelake.session import use_utc
from tidelake.sources.tables import typed_extract

MEASURES = ("WindSpeed", "GeneratedPower", "TurbineSpeed")
DECODED_COLUMNS = ["msg_seq", "DeviceId", "Timestamp", "WindSpeed", "GeneratedPower", "TurbineSpeed", "error"]
STORED_COLUMNS = ["PartitionKey", "RowKey", "WindSpeed", "GeneratedPower", "TurbineSpeed", "Status"]


def decode_telemetry(messages: DataFrame, body: str = "body") -> DataFrame:
    """Parse every message with case-insensitive keys; bad messages keep an ``error`` reason.

    Reasons, first match wins: ``null_body``, ``malformed`` (not a JSON object),
    ``missing_timestamp`` / ``missing_device`` (absent or not a string), ``bad_measure`` (a
    present measure that is null, a string, NaN or otherwise not a finite number).  A missing
    measure is 0.0.  The timestamp text is kept as it is.

    Each stage is its own projection over the previous one's columns: the body is parsed
    once, each field picked once and each value typed once.  The result leaves through a
    one-row generator so that later filters cannot be pushed into the parse.
    """
    keep = [c for c in messages.columns if c != body]
    raw = F.col(body)
    parsed = messages.select(
        *keep, (raw.isNull() | raw.rlike(r"^\s*null\s*$")).alias("__null"), typed_entries(raw).alias("__e"))
    e = F.col("__e")
    picked = parsed.select(*keep, "__null", e.isNull().alias("__malformed"),
                           *[pick(e, k).alias(f"__p_{k}") for k in ("DeviceId", "Timestamp", *MEASURES)])
    valued = picked.select(
        *keep, "__null", "__malformed",
        picked_string(F.col("__p_DeviceId")).alias("__dev"),
        picked_string(F.col("__p_Timestamp")).alias("__ts"),
        *[F.when(F.col(f"__p_{m}").isNull(), F.lit(0.0)).otherwise(picked_number(F.col(f"__p_{m}")))
          .alias(f"__m_{m}") for m in MEASURES])
    bad_measure = F.lit(False)
    for m in MEASURES:
        bad_measure = bad_measure | F.col(f"__m_{m}").isNull()
    error = (F.when(F.col("__null"), "null_body")
             .when(F.col("__malformed"), "malformed")
             .when(F.col("__ts").isNull(), "missing_timestamp")
             .when(F.col("__dev").isNull(), "missing_device")
             .when(bad_measure, "bad_measure"))
    flagged = valued.withColumn("error", error)
    ok = F.col("error").isNull()
    decoded = F.struct(
        *keep,
        F.when(ok, F.col("__dev")).alias("DeviceId"),
        F.when(ok, F.col("__ts")).alias("Timestamp"),
        *[F.when(ok, F.col(f"__m_{m}")).alias(m) for m in MEASURES],
        "error")
    # A generator boundary: filters on the decoded columns (``error IS NULL``) stay above it
    # instead of being pushed down as a second copy of the whole parse.
    return flagged.select(F.inline(F.array(decoded)))


def health_status(wind_above: float = 15.0, power_below: float = 5.0) -> Column:
    """URGENT when wind is above and power below the bounds (both strict), else HEALTHY."""
    return (F.when((F.col("WindSpeed") > wind_above) & (F.col("GeneratedPower") < power_below), "URGENT")
            .otherwise("HEALTHY"))


def row_key(ts: Column) -> Column:
    return F.replace(ts, F.lit(":"), F.lit("-"))


def metric_rows(valid: DataFrame) -> DataFrame:
    """Keyed metric rows of valid readings; message fields kept for alerts and reports."""
    return valid.select(
        F.col("DeviceId").alias("PartitionKey"), row_key(F.col("Timestamp")).alias("RowKey"),
        *MEASURES, health_status().alias("Status"), "msg_seq", "Timestamp", "DeviceId", "enqueued_at")


def reading_time(c: str = "Timestamp") -> Column:
    """UTC time of ``yyyy-MM-ddTHH:mm:ss`` text with or without a trailing ``Z``; else null."""
    return utc_timestamp(c, space=False, t_sep=True, date_only=False, z_suffix=True)


def alert_rows(stored: DataFrame) -> DataFrame:
    """One alert per stored URGENT row, with the original timestamp text, as JSON."""
    urgent = stored.filter(F.col("Status") == "URGENT")
    fields = [F.col("PartitionKey").alias("DeviceId"), F.col("Timestamp"), *[F.col(m) for m in MEASURES],
              F.col("Status")]
    return urgent.select(*fields, F.to_json(F.struct(*fields)).alias("alert_json"))


def first_write_flags(valid_rows: DataFrame) -> DataFrame:
    """Mark each valid metric row stored (first by ``msg_seq`` for its key) or repeated."""
    w = Window.partitionBy("PartitionKey", "RowKey").orderBy("msg_seq")
    return valid_rows.withColumn("stored", F.row_number().over(w) == 1)


# ----------------------------------------------------------------------------- batch queries

def load_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw messages in arrival form."""
    use_utc(spark)
    return typed_extract(spark, tables_dir, "turbine_messages")


def decoded_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode_telemetry(load_messages(spark, tables_dir))


def stored_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyed metrics table as the stream leaves it: first valid message per key."""
    valid = decoded_messages(spark, tables_dir).filter(F.col("error").isNull())
    return first_write_flags(metric_rows(valid)).filter("stored").drop("stored")


def telemetry_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decoded_messages(spark, tables_dir).select(*DECODED_COLUMNS)


def turbine_health_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    valid = decoded_messages(spark, tables_dir).filter(F.col("error").isNull())
    return valid.select("msg_seq", "DeviceId", "Timestamp", "WindSpeed", "GeneratedPower",
                        health_status().alias("Status"))


def telemetry_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical JSON messages of the valid readings, for any message sink."""
    valid = decoded_messages(spark, tables_dir).filter(F.col("error").isNull())
    return valid.select("msg_seq", F.to_json(F.struct("DeviceId", "Timestamp", *MEASURES)).alias("value"))


def windowed_metrics(stored: DataFrame, duration: str = "1 hour") -> DataFrame:
    """Per turbine and tumbling window: readings, urgent readings and mean and max measures."""
    timed = stored.withColumn("rt", reading_time()).filter(F.col("rt").isNotNull())
    g = timed.groupBy("PartitionKey", F.window("rt", duration).alias("w")).agg(
        F.count(F.lit(1)).cast("long").alias("readings"),
        F.count_if(F.col("Status") == "URGENT").cast("long").alias("urgent"),
        F.avg("WindSpeed").alias("avg_wind"), F.avg("GeneratedPower").alias("avg_power"),
        F.max("WindSpeed").alias("max_wind"))
    return g.select("PartitionKey", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "readings", "urgent", "avg_wind", "avg_power", "max_wind")


def turbine_windowed_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return windowed_metrics(stored_readings(spark, tables_dir))


def latest_status(stored: DataFrame) -> DataFrame:
    """Each turbine's stored reading with the latest reading time (ties: larger ``msg_seq``).

    A per-turbine ``max_by`` combines map-side, so a turbine sending a tenth of all messages
    costs one small partial row per task.
    """
    timed = stored.withColumn("rt", reading_time()).filter(F.col("rt").isNotNull())
    best = F.max_by(F.struct("rt", "Status", "WindSpeed", "GeneratedPower"), F.struct("rt", "msg_seq"))
    g = timed.groupBy("PartitionKey").agg(best.alias("b"))
    return g.select("PartitionKey", F.col("b.rt").alias("latest_time"), F.col("b.Status").alias("Status"),
                    F.col("b.WindSpeed").alias("WindSpeed"), F.col("b.GeneratedPower").alias("GeneratedPower"))


def turbine_latest_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_status(stored_readings(spark, tables_dir))


def daily_health(decoded: DataFrame) -> DataFrame:
    """Per UTC day of arrival: messages, rejects, repeated keys, stored readings and alerts."""
    valid = first_write_flags(metric_rows(decoded.filter(F.col("error").isNull())))
    rejected = decoded.filter(F.col("error").isNotNull()).select(
        "enqueued_at", F.lit("rejected").alias("outcome"), F.lit(None).cast("string").alias("Status"))
    kept = valid.select("enqueued_at", F.when(F.col("stored"), "stored").otherwise("repeated").alias("outcome"),
                        "Status")
    both = rejected.unionByName(kept)
    g = both.groupBy(F.to_date("enqueued_at").alias("day")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("outcome") == "rejected").alias("rejected"),
        F.count_if(F.col("outcome") == "repeated").alias("repeated"),
        F.count_if(F.col("outcome") == "stored").alias("stored"),
        F.count_if((F.col("outcome") == "stored") & (F.col("Status") == "URGENT")).alias("alerts"))
    return g.select("day", *[F.col(c).cast("long") for c in ("messages", "rejected", "repeated", "stored", "alerts")])


def turbine_daily_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_health(decoded_messages(spark, tables_dir))


def rejects_by_reason(decoded: DataFrame) -> DataFrame:
    """Per UTC day of arrival and error reason: rejected messages and their share of the day.

    Both counts come from one aggregation per (day, reason) plus the valid messages, combined
    map-side; the per-day total is a window over that small result (days x reasons rows).
    """
    day = F.to_date("enqueued_at").alias("day")
    g = decoded.groupBy(day, F.col("error").alias("reason")).agg(F.count(F.lit(1)).cast("long").alias("n"))
    w = Window.partitionBy("day")
    with_total = g.withColumn("messages", F.sum("n").over(w).cast("long"))
    return with_total.filter(F.col("reason").isNotNull()).select(
        "day", "reason", F.col("n").alias("rejected"), "messages",
        (F.col("n") / F.col("messages")).alias("share"))


def telemetry_rejects_by_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rejects_by_reason(decoded_messages(spark, tables_dir))


def late_readings(stored: DataFrame, late_after_seconds: int = 60) -> DataFrame:
    """How late stored readings arrive per turbine: count, late count and the largest delay."""
    timed = stored.withColumn("rt", reading_time()).filter(F.col("rt").isNotNull())
    delay = F.floor((F.unix_micros("enqueued_at") - F.unix_micros("rt")) / F.lit(1_000_000)).cast("long")
    g = timed.withColumn("delay", delay).groupBy("PartitionKey").agg(
        F.count(F.lit(1)).cast("long").alias("readings"),
        F.count_if(F.col("delay") > late_after_seconds).cast("long").alias("late"),
        F.max("delay").cast("long").alias("max_delay_seconds"))
    return g


def turbine_late_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_readings(stored_readings(spark, tables_dir))


def turbine_stored_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored_readings(spark, tables_dir).select(*STORED_COLUMNS)
