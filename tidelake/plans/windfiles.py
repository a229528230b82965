"""Files landed in the wind folder: their text, and one typed, classified reading per file.

Each upload is identified by ``(path, modificationTime)``: a path uploaded again later is a new
upload.  Decoding is all Spark expressions -- UTF-8 validation of the raw bytes, JSON parsing
with case-insensitive keys -- so files never pass through Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.functions.json import as_number, as_string, json_entries, last_entry, value_type
from tidelake.functions.parsing import utc_timestamp
from tidelake.session import use_utc
from tidelake.sources.tables import typed_extract

ARRIVAL_COLUMNS = ["path", "modificationTime", "length", "text", "error"]
READING_COLUMNS = ["path", "modificationTime", "deviceId", "reading_time", "windSpeed", "generatedPower",
                   "turbineSpeed", "Status", "error"]
MEASURES = ("windSpeed", "generatedPower", "turbineSpeed")


def file_texts(files: DataFrame) -> DataFrame:
    """Location, size and whole UTF-8 text of each file; invalid UTF-8 gives ``not_utf8``.

    Works on a batch or a streaming DataFrame of ``binaryFile`` rows.  A byte-order mark and
    line ends are kept as they are.
    """
    raw = F.col("content").cast("string")
    valid = F.is_valid_utf8(raw)
    return files.select(
        "path", "modificationTime", F.col("length").cast("long").alias("length"),
        F.when(valid, raw).alias("text"),
        F.when(~valid, F.lit("not_utf8")).alias("error"))


def _non_number(entry: Column) -> Column:
    """A present measure that is neither null nor a finite number."""
    return entry.isNotNull() & (value_type(entry) != "VOID") & as_number(entry).isNull()


def parse_readings(texts: DataFrame) -> DataFrame:
    """One reading per file: the text (BOM ignored) must be one JSON object.

    Keys match in any case and other keys are ignored; a missing or null field is null.  An
    empty, cut-off or non-object text, or a measure that is not a number, is ``unreadable``.
    """
    body = F.regexp_replace(F.col("text"), "^﻿", "")
    entries = json_entries(body)
    bad_measure = F.lit(False)
    for m in MEASURES:
        bad_measure = bad_measure | _non_number(last_entry(entries, m))
    error = F.coalesce(F.col("error"), F.when(entries.isNull() | bad_measure, F.lit("unreadable")))
    with_e = texts.withColumn("__e", entries).withColumn("__err", error)
    ok = F.col("__err").isNull()
    e = F.col("__e")
    device = F.when(ok, as_string(last_entry(e, "deviceId")))
    ts_text = as_string(last_entry(e, "timestamp"))
    values = {m: F.when(ok, as_number(last_entry(e, m))) for m in MEASURES}
    status = (F.when(values["windSpeed"].isNull() | values["generatedPower"].isNull(), F.lit(None))
              .when((values["windSpeed"] > 15) & (values["generatedPower"] < 5), "URGENT")
              .otherwise("HEALTHY"))
    return with_e.select(
        "path", "modificationTime", device.alias("deviceId"),
        F.when(ok, utc_timestamp(ts_text, space=False, t_sep=True, date_only=False, z_suffix=True))
        .alias("reading_time"),
        *[values[m].alias(m) for m in MEASURES],
        status.alias("Status"), F.col("__err").alias("error"))


def wind_file_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed readings of every landed upload."""
    use_utc(spark)
    return parse_readings(file_texts(typed_extract(spark, tables_dir, "wind_files")))


def wind_file_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text of every landed upload (the batch form of the arrivals stream)."""
    return file_texts(typed_extract(spark, tables_dir, "wind_files"))
