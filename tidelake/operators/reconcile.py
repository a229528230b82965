"""Multiset comparison of two DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def same_schema(left: DataFrame, right: DataFrame) -> bool:
    """Same column names, order and types, nullability ignored."""
    def shape(t: T.DataType):
        if isinstance(t, T.StructType):
            return tuple((f.name, shape(f.dataType)) for f in t.fields)
        if isinstance(t, T.ArrayType):
            return ("array", shape(t.elementType))
        if isinstance(t, T.MapType):
            return ("map", shape(t.keyType), shape(t.valueType))
        return t.simpleString()
    return shape(left.schema) == shape(right.schema)


def reconcile(left: DataFrame, right: DataFrame, left_name: str = "left",
              right_name: str = "right") -> DataFrame:
    """Row counts of both sides and the rows each side has that the other lacks, as multisets.

    Both sides are tagged and grouped by every column in one aggregation (one shuffle instead
    of two ``exceptAll`` passes).  Grouping treats null as equal to null.  A row held ``a``
    times on the left and ``b`` times on the right adds ``max(a - b, 0)`` to ``only_left``.
    """
    if not same_schema(left, right):
        right = right.select(*[F.col(c) for c in left.columns]) if set(left.columns) == set(right.columns) else right
    cols = left.columns
    tagged = (left.select(*cols, F.lit(1).alias("__l"), F.lit(0).alias("__r"))
              .unionByName(right.select(*cols, F.lit(0).alias("__l"), F.lit(1).alias("__r"))))
    per_row = tagged.groupBy(*cols).agg(F.sum("__l").alias("a"), F.sum("__r").alias("b"))
    return per_row.agg(
        F.coalesce(F.sum("a"), F.lit(0)).cast("long").alias(f"{left_name}_rows"),
        F.coalesce(F.sum("b"), F.lit(0)).cast("long").alias(f"{right_name}_rows"),
        F.coalesce(F.sum(F.greatest(F.col("a") - F.col("b"), F.lit(0))), F.lit(0)).cast("long").alias(f"only_{left_name}"),
        F.coalesce(F.sum(F.greatest(F.col("b") - F.col("a"), F.lit(0))), F.lit(0)).cast("long").alias(f"only_{right_name}"),
    )
