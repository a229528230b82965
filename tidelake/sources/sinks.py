"""Sinks: Parquet, CSV and JSON Lines writers, and a landed raw zone exposed to SQL.

A failed write raises; nothing is swallowed.  Every writer replaces its target, so a job that
is retried after a lost executor or a failed run rewrites the same files instead of adding
duplicates.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


#: What stands for null in CSV files.
NULL = r"\N"


def parquet_sink(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` as Parquet at ``path``, replacing what is there."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def _texts(df: DataFrame, change: Callable[[Column], Column]) -> DataFrame:
    """``df`` with its text columns changed."""
    return df.withColumns({f.name: change(df[f.name]) for f in df.schema.fields if isinstance(f.dataType, T.StringType)})


def csv_sink(df: DataFrame, path: str) -> str:
    """CSV with a header row and fields in column order.

    Nulls are written as ``\\N`` and a text that reads like that gets a backslash more, so that nulls,
    empty and all other texts stay apart when read back with :func:`read_csv`.
    """
    marked = F.lit(r"^(\\+N)$")
    (_texts(df, lambda c: F.regexp_replace(c, marked, F.lit(r"\\$1"))).write.mode("overwrite").option("header", True).option("emptyValue", '""').option("nullValue", NULL)
     .option("escape", '"').option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(path))
    return path


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    df = (spark.read.schema(schema).option("header", True).option("escape", '"').option("nullValue", NULL)
          .option("multiLine", True).option("emptyValue", "").option("mode", "FAILFAST").csv(path))
    return _texts(df, lambda c: F.regexp_replace(c, F.lit(r"^\\(\\+N)$"), F.lit("$1")))


def jsonl_sink(df: DataFrame, path: str) -> str:
    """One JSON object per line with every field present; nulls written as JSON null."""
    df.write.mode("overwrite").option("ignoreNullFields", False).json(path)
    return path


def read_jsonl(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)


def land_raw(spark: SparkSession, df: DataFrame, path: str, view: str) -> DataFrame:
    """Store ``df`` untouched as Parquet and expose the stored copy to SQL as ``view``."""
    parquet_sink(df, path)
    landed = spark.read.parquet(path)
    landed.createOrReplaceTempView(view)
    return landed
