"""Which product categories are bought together more often than by chance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.plans.retail import load_transactions


def affinity(tx: DataFrame) -> DataFrame:
    """One row per two categories that share a basket: ``baskets``, shares and ``lift``.

    A basket is all lines of one customer at one time; lines without a time or category are left out.
    Baskets with the same categories are counted together before any pair is formed, so pairs arise
    from the few different combinations and not from the baskets.
    """
    lines = tx.filter(F.col("ts").isNotNull() & F.col("category").isNotNull()).select("customer", "ts", "category")
    combinations = (lines.groupBy("customer", "ts").agg(F.array_sort(F.collect_set("category")).alias("held"))
                    .groupBy("held").agg(F.count(F.lit(1)).alias("n")))
    totals = combinations.select(F.explode("held").alias("category"), "n").groupBy("category").agg(F.sum("n").alias("held_by"))
    every = combinations.agg(F.sum("n").alias("all_baskets"))  # one row
    later = F.transform("held", lambda a, i: F.transform(F.slice("held", i + 2, F.size("held")), lambda b: F.struct(a.alias("category_a"), b.alias("category_b"))))
    pairs = combinations.select("n", F.inline(F.flatten(later))).groupBy("category_a", "category_b").agg(F.sum("n").alias("baskets"))
    a, b = (totals.select(F.col("category").alias(f"category_{x}"), F.col("held_by").alias(f"held_{x}")) for x in "ab")
    share_of_a = F.col("baskets") / F.col("held_a")
    return (pairs.join(a, "category_a").join(b, "category_b").crossJoin(F.broadcast(every))
            .select("category_a", "category_b", "baskets", share_of_a.alias("share_of_a"), (F.col("baskets") / F.col("held_b")).alias("share_of_b"),
                    (share_of_a / (F.col("held_b") / F.col("all_baskets"))).alias("lift")))


def basket_affinity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Categories that customers buy together in one basket."""
    return affinity(load_transactions(spark, tables_dir))
