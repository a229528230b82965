"""Streaming sources: any that Spark knows by format and options, and folders of arriving files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidelake.sources.schemas import BINARY_FILES


def message_stream(spark: SparkSession, fmt: str, options: dict[str, str] | None = None, schema: T.StructType | str | None = None,
                   path: str | None = None) -> DataFrame:
    """A stream from the source ``fmt`` with its ``options``: a message broker, a folder of files, or any other.

    File sources need a ``schema`` and a ``path``; sources with fixed columns take neither.
    """
    reader = spark.readStream.format(fmt).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path) if path else reader.load()


def file_stream(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the rows of files landing under ``path`` (a folder or a glob).

    The schema is declared, never inferred, so a malformed file cannot change it.  Files are
    taken oldest first; ``max_files_per_trigger`` bounds the size of each micro-batch.
    """
    reader = spark.readStream.format(fmt).schema(schema).option("latestFirst", False)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def binary_file_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                       pattern: str | None = None) -> DataFrame:
    """New files under ``path`` (sub-folders included) as ``path, modificationTime, length, content`` rows."""
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILES).option("recursiveFileLookup", True)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)
