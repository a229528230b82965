"""Reading the raw input tables.

Every table is one Parquet file or folder under a table folder given by the caller.  Reads
are lazy; Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidelake.sources import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw table with its stored schema."""
    return spark.read.parquet(table_path(tables_dir, name))


def typed_extract(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a raw table under its declared, all-nullable schema.

    Columns are selected and cast to the declared types, so a source that drifts in type or
    column order still yields the declared frame.
    """
    schema = schemas.DECLARED[name]
    df = read_table(spark, tables_dir, name)
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
