"""Exact global ranks and tiles without funnelling the table through one task.

``Window.orderBy(...)`` with no ``partitionBy`` moves every row into a single partition.  Here
the rows are range-partitioned on the full ordering (which must be total, so ties are broken
by a key), sorted inside each partition and numbered there; partition row counts -- one small
row per partition -- give each partition's offset.  The numbered rows are checkpointed first
so that both passes see the same range boundaries even if a task is retried.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOW_BITS = (1 << 33) - 1


def global_rank(df: DataFrame, order: Sequence[Column], out: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """Append ``out``: the 1-based position of each row in the total ``order``.

    ``order`` must not tie (add a unique key as the last sort expression).
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    numbered = (df.repartitionByRange(n_parts, *order)
                .sortWithinPartitions(*order)
                .withColumn("__mid", F.monotonically_increasing_id()))
    numbered = (numbered
                .withColumn("__part", F.shiftrightunsigned("__mid", 33))
                .withColumn("__pos", F.col("__mid").bitwiseAND(F.lit(_LOW_BITS)))
                .drop("__mid")
                .checkpoint(eager=True))
    # one row per partition: its size and the number of rows in earlier partitions
    sizes = numbered.groupBy("__part").agg(F.count(F.lit(1)).alias("__size"))
    offsets = sizes.select(
        "__part",
        (F.sum("__size").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("__offset"))
    return (numbered.join(F.broadcast(offsets), "__part")
            .withColumn(out, (F.coalesce(F.col("__offset"), F.lit(0)) + F.col("__pos") + 1).cast("long"))
            .drop("__part", "__pos", "__offset"))


def tile_of_rank(rank: Column, n: Column, tiles: int) -> Column:
    """The ``ntile(tiles)`` bucket of a 1-based rank among ``n`` rows.

    The first ``n mod tiles`` tiles hold one row more than the others.
    """
    q = F.call_function("div", n, F.lit(tiles))
    m = F.pmod(n, F.lit(tiles))
    big = m * (q + 1)
    return (F.when(rank <= big, F.call_function("div", rank - 1, q + 1) + 1)
            .otherwise(m + F.call_function("div", rank - 1 - big, q) + 1)).cast("int")


def global_ntile(df: DataFrame, order: Sequence[Column], tiles: int, out: str) -> DataFrame:
    """Append ``out``: the ``ntile(tiles)`` of each row in the total ``order``, computed in parallel."""
    ranked = global_rank(df, order, "__rank")
    n = ranked.agg(F.count(F.lit(1)).alias("n")).first()["n"]
    return (ranked.withColumn(out, tile_of_rank(F.col("__rank"), F.lit(n).cast("long"), tiles))
            .drop("__rank"))
