"""Connected components of a link table, by alternating star contractions.

Each step re-links every node's neighbours to the smallest of them.  Minima are aggregated
before the shuffle and joined back, so a node with very many neighbours never gathers them in
one task.  The links shrink to stars around each component's smallest node in a few steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelake.session import shared_root


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("least", "a").alias("least"))
    return both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").filter("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least).distinct()


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the component's smallest node) of every node in ``links``.

    ``links`` has two columns of one ordered type; direction, repeats and self-links don't matter.
    Roots themselves are not returned, so an empty table of links gives an empty result.
    """
    shared_root(links.sparkSession)
    a, b = links.columns
    stars = (links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).filter("a > b").distinct().checkpoint())
    before = None
    while True:
        digest = stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("b", "a").cast("decimal(20,0)"))).first()
        if digest == before or not digest[0]:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = digest
        stars = _small_star(_large_star(stars)).checkpoint()
