"""Customers over time and across sales channels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.plans.orders import etl_clean_orders, normalised_name, raw_orders
from tidelake.plans.retail import load_transactions

MONEY = "decimal(20,6)"


def retention(tx: DataFrame) -> DataFrame:
    """How many customers of each month's cohort buy in it and in each later month.

    A customer belongs to the month of their first purchase.  Purchases are reduced to one row per customer and
    month before anything else, so neither copies nor busy customers matter.
    """
    months = tx.filter(F.col("ts").isNotNull()).groupBy("customer", F.trunc("ts", "month").alias("month")).agg(F.lit(1).alias("one"))
    by_customer = months.groupBy("customer").agg(F.min("month").alias("cohort_month"), F.collect_list("month").alias("months"))
    since = F.months_between("month", "cohort_month").cast("int")
    active = (by_customer.select("cohort_month", F.explode("months").alias("month"))
              .groupBy("cohort_month", since.alias("months_since")).agg(F.count(F.lit(1)).alias("active")))
    sizes = active.filter("months_since = 0").select("cohort_month", F.col("active").alias("cohort_size"))
    return active.join(sizes, "cohort_month").select("cohort_month", "months_since", "cohort_size", "active", (F.col("active") / F.col("cohort_size")).alias("retention"))


def customer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Of each month's new customers, the share that buys again in each later month."""
    return retention(load_transactions(spark, tables_dir))


def _total(amount: str) -> Column:
    """An exact sum; unknown amounts count as nothing."""
    return F.coalesce(F.sum(F.col(amount).cast(MONEY)), F.lit(0).cast(MONEY))


def across_channels(orders: DataFrame, tx: DataFrame) -> DataFrame:
    """One row per customer name, in any case and spacing, with what they spent in either channel.

    Copies of an order or a purchase line count once; cancelled orders, and null and blank names, don't count.
    """
    ordered = (etl_clean_orders(orders).dropDuplicates(["order_id"]).groupBy(normalised_name("customer").alias("name"))
               .agg(F.count(F.lit(1)).alias("orders"), _total("amount").alias("order_amount")))
    bought = (tx.dropDuplicates(["id"]).groupBy(normalised_name("customer").alias("name"))
              .agg(F.count(F.lit(1)).alias("lines"), _total("total_revenue").alias("line_revenue")))
    both = (ordered.join(bought, "name", "full").filter(F.col("name") != "")
            .select("name", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("orders", "order_amount", "lines", "line_revenue"))))
    channels = F.when(F.col("lines") == 0, "orders").when(F.col("orders") == 0, "retail").otherwise("both")
    return both.select(F.col("name").alias("customer"), "orders", _rounded(F.col("order_amount")).alias("order_amount"), "lines",
                       _rounded(F.col("line_revenue")).alias("line_revenue"), _rounded(F.col("order_amount") + F.col("line_revenue")).alias("total_spent"),
                       channels.alias("channels"))


def _rounded(amount: Column) -> Column:
    return F.round(amount, 2).cast("double")


def customer_across_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's shop orders and retail purchases together."""
    return across_channels(raw_orders(spark, tables_dir), load_transactions(spark, tables_dir))
