"""Per-entity sequence operators (previous value, running total) that survive hot entities.

A window ``partitionBy(entity)`` sends all rows of one entity to one task; when one customer
holds a tenth of all rows, that task holds a tenth of the table.  These operators split each
entity's time line into buckets (calendar days by default) that are monotone in the ordering.
The window then runs per ``(entity, bucket)``, and a small per-bucket summary table -- one row
per entity and bucket -- carries the value across bucket boundaries.  The result equals the
single-window result exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidelake.functions.money import cents, from_cents

NULL_BUCKET = -(1 << 40)


def time_bucket(ts: str, unit: str = "day") -> Column:
    """A bucket number increasing with ``ts``; null timestamps share the lowest bucket."""
    seconds = F.unix_seconds(F.col(ts))
    width = {"hour": 3600, "day": 86400, "week": 604800}[unit]
    return F.coalesce(F.floor(seconds / width).cast("long"), F.lit(NULL_BUCKET).cast("long"))


def previous_value(df: DataFrame, entity: str, ts: str, tiebreak: Sequence[str], value: str,
                   out: str, unit: str = "day") -> DataFrame:
    """Append ``out``: ``value`` of the entity's row just before this one.

    Rows are ordered by ``ts`` (nulls first) then ``tiebreak``.  Null on the entity's first row.
    """
    order = [F.col(ts).asc_nulls_first()] + [F.col(c).asc_nulls_first() for c in tiebreak]
    sort_key = F.struct(F.col(ts), *[F.col(c) for c in tiebreak])
    b = df.withColumn("__bucket", time_bucket(ts, unit))
    w = Window.partitionBy(entity, "__bucket").orderBy(*order)
    inner = (b.withColumn("__in_bucket_prev", F.lag(value).over(w))
             .withColumn("__first", F.row_number().over(w) == 1))
    # last value of every bucket, then the previous bucket's last value per entity (small table)
    last = (b.groupBy(entity, "__bucket")
            .agg(F.max_by(F.col(value), sort_key).alias("__last")))
    carry = last.select(
        entity, "__bucket",
        F.lag("__last").over(Window.partitionBy(entity).orderBy("__bucket")).alias("__carry"))
    joined = inner.join(carry, [entity, "__bucket"], "left")
    return (joined.withColumn(out, F.when(F.col("__first"), F.col("__carry"))
                              .otherwise(F.col("__in_bucket_prev")))
            .drop("__bucket", "__in_bucket_prev", "__first", "__carry"))


def running_total(df: DataFrame, entity: str, ts: str, value: str, out: str,
                  unit: str = "day") -> DataFrame:
    """Append ``out``: the exact sum of ``value`` over the entity's rows with ``ts`` at or before this one.

    Rows with equal ``ts`` (peers) share one total.  Null-``ts`` rows come first: their total
    covers the null-``ts`` rows only and every later total includes them.  ``value`` has two
    decimals and is summed in whole cents.  Null when no covered row has a value.
    """
    b = (df.withColumn("__bucket", time_bucket(ts, unit))
         .withColumn("__c", cents(value)))
    w = (Window.partitionBy(entity, "__bucket").orderBy(F.col(ts).asc_nulls_first())
         .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    inner = (b.withColumn("__in_sum", F.sum("__c").over(w))
             .withColumn("__in_cnt", F.count("__c").over(w)))
    per_bucket = b.groupBy(entity, "__bucket").agg(F.sum("__c").alias("__bs"), F.count("__c").alias("__bc"))
    before = Window.partitionBy(entity).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(
        entity, "__bucket",
        F.coalesce(F.sum("__bs").over(before), F.lit(0)).alias("__carry_sum"),
        F.coalesce(F.sum("__bc").over(before), F.lit(0)).alias("__carry_cnt"))
    joined = inner.join(carry, [entity, "__bucket"], "left")
    total_cnt = F.col("__carry_cnt") + F.col("__in_cnt")
    total = F.col("__carry_sum") + F.coalesce(F.col("__in_sum"), F.lit(0))
    return (joined.withColumn(out, F.when(total_cnt > 0, from_cents(total)))
            .drop("__bucket", "__c", "__in_sum", "__in_cnt", "__carry_sum", "__carry_cnt"))


def running_count(df: DataFrame, entity: str, ts: str, tiebreak: Sequence[str], when: Column, out: str,
                  unit: str = "day") -> DataFrame:
    """Append ``out``: how many of the entity's rows up to and including this one satisfy ``when``.

    Rows are ordered by ``ts`` (nulls first) then ``tiebreak``, which should leave no ties.
    """
    order = [F.col(ts).asc_nulls_first(), *(F.col(c).asc_nulls_first() for c in tiebreak)]
    b = df.withColumn("__bucket", time_bucket(ts, unit)).withColumn("__one", F.when(when, 1).otherwise(0))
    inner = b.withColumn("__in", F.sum("__one").over(
        Window.partitionBy(entity, "__bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    before = Window.partitionBy(entity).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = (b.groupBy(entity, "__bucket").agg(F.sum("__one").alias("__n"))
             .select(F.col(entity).alias("__entity"), F.col("__bucket").alias("__of"), F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__carry")))
    same = F.col(entity).eqNullSafe(F.col("__entity")) & (F.col("__bucket") == F.col("__of"))
    return (inner.join(carry, same).withColumn(out, F.col("__carry") + F.col("__in"))
            .drop("__bucket", "__one", "__in", "__entity", "__of", "__carry"))
