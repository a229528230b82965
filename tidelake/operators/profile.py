"""Column profiling in one pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def profile_nulls(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Row count and null count of every column, one output row per column in table order.

    All counts come from a single aggregation (one scan, map-side partial counts), then the one
    result row is unpivoted; no per-column job is run.
    """
    cols = list(cols or df.columns)
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"__n{i}") for i, c in enumerate(cols)]
    one = df.agg(*aggs)
    pairs = ", ".join(f"{i}, '{c}', __n{i}" for i, c in enumerate(cols))
    long = one.selectExpr(f"stack({len(cols)}, {pairs}) as (position, column_name, null_count)", "__rows")
    return (long.select(
        "position", "column_name",
        F.col("__rows").cast("long").alias("row_count"),
        F.col("null_count").cast("long").alias("null_count"),
        F.try_divide(F.col("null_count"), F.col("__rows")).cast("double").alias("null_share"))
        .orderBy("position").drop("position"))
