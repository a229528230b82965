"""Order cleaning two ways (ETL and ELT), the category mart, validation, masking and checks.

* ETL cleans with DataFrame expressions before loading the clean zone.
* ELT lands the raw rows untouched, exposes the landed copy to SQL and cleans it there.
Both must produce the same multiset of rows; :func:`orders_reconcile` proves it.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.functions.money import avg_cents, cents, from_cents
from tidelake.functions.parsing import strict_date, title_case
from tidelake.operators.profile import profile_nulls
from tidelake.operators.reconcile import reconcile, same_schema
from tidelake.session import use_utc, work_dir
from tidelake.sources.sinks import land_raw, parquet_sink
from tidelake.sources.tables import typed_extract

log = logging.getLogger(__name__)

CLEAN_COLUMNS = ["order_id", "customer", "order_date", "category", "amount", "status", "order_month"]


def raw_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw orders under the declared all-nullable schema."""
    return typed_extract(spark, tables_dir, "shop_orders")


def etl_clean_orders(raw: DataFrame) -> DataFrame:
    """Title-case names, lower-case categories, parse dates, zero null amounts, drop cancelled.

    Rows whose status is null or exactly ``cancelled`` are dropped; the comparison is
    case-sensitive and untrimmed, as the source system writes it.
    """
    order_date = strict_date("order_date")
    return (raw.filter(F.col("status").isNotNull() & (F.col("status") != F.lit("cancelled")))
            .select(
                "order_id",
                title_case("customer").alias("customer"),
                order_date.alias("order_date"),
                F.lower("category").alias("category"),
                F.coalesce(F.col("amount"), F.lit(0.0)).alias("amount"),
                "status",
                F.month(order_date).cast("int").alias("order_month")))


# The same cleaning in SQL, over the landed raw view named {view}.
ELT_CLEAN_SQL = """
SELECT order_id,
       array_join(transform(regexp_extract_all(customer, r'(\\s+|\\S+)', 1), w -> initcap(w)), '') AS customer,
       CASE WHEN order_date RLIKE '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$'
            THEN try_to_date(order_date, 'yyyy-MM-dd') END AS order_date,
       lower(category) AS category,
       coalesce(amount, 0.0D) AS amount,
       status,
       CAST(month(CASE WHEN order_date RLIKE '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$'
                       THEN try_to_date(order_date, 'yyyy-MM-dd') END) AS INT) AS order_month
FROM {view}
WHERE status IS NOT NULL AND status <> 'cancelled'
"""


def category_summary(raw: DataFrame) -> DataFrame:
    """Orders, revenue and average order value per lower-cased category of completed orders.

    A null amount counts as zero, so it lowers the average.  Revenue is summed in exact cents
    (partial sums per partition, then a final merge) and rounded half up.
    """
    grouped = (raw.filter(F.col("status") == F.lit("completed"))
               .groupBy(F.lower("category").alias("category"))
               .agg(F.count(F.lit(1)).alias("total_orders"),
                    F.sum(F.coalesce(cents("amount"), F.lit(0))).alias("cents")))
    return (grouped.select(
        "category",
        F.col("total_orders").cast("long").alias("total_orders"),
        from_cents("cents").alias("total_revenue"),
        from_cents(avg_cents("cents", "total_orders")).alias("avg_order_value"))
        .orderBy(F.col("total_revenue").desc(), F.col("category").asc_nulls_last()))


def category_revenue_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which categories earn the most from completed orders."""
    return category_summary(raw_orders(spark, tables_dir))


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and nulls of each raw order column, before cleaning."""
    return profile_nulls(raw_orders(spark, tables_dir))


def orders_etl(spark: SparkSession, tables_dir: str, zone: str | None = None) -> DataFrame:
    """Extract under the declared schema, profile, clean, load the clean zone, read it back."""
    use_utc(spark)
    zone = zone or work_dir(spark, "orders_etl")
    raw = raw_orders(spark, tables_dir)
    profile = raw.agg(F.count(F.lit(1)).alias("rows"),
                      F.count_if(F.col("amount").isNull()).alias("null_amounts")).first()
    log.info("raw orders: %d rows, %d null amounts", profile["rows"], profile["null_amounts"])
    clean_path = parquet_sink(etl_clean_orders(raw), f"{zone}/clean/orders")
    return spark.read.parquet(clean_path).select(*CLEAN_COLUMNS)


def orders_elt(spark: SparkSession, tables_dir: str, zone: str | None = None) -> DataFrame:
    """Land raw orders untouched, clean them in SQL over the landed view, build the mart."""
    use_utc(spark)
    zone = zone or work_dir(spark, "orders_elt")
    view = f"raw_orders_{uuid.uuid4().hex[:8]}"
    landed = land_raw(spark, raw_orders(spark, tables_dir), f"{zone}/raw/orders", view)
    clean = spark.sql(ELT_CLEAN_SQL.format(view=view))
    parquet_sink(category_summary(landed), f"{zone}/mart/category_summary")
    return clean.select(*CLEAN_COLUMNS)


def orders_first_n(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` cleaned orders by order id (a top-n: each task keeps only n rows)."""
    return etl_clean_orders(raw_orders(spark, tables_dir)).orderBy("order_id").limit(n)


def orders_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the ETL and ELT outputs of the same raw orders as multisets."""
    etl = orders_etl(spark, tables_dir)
    elt = orders_elt(spark, tables_dir)
    schemas_match = same_schema(etl, elt)
    diff = reconcile(etl, elt, "etl", "elt")
    return diff.select(
        "etl_rows", "elt_rows",
        (F.col("etl_rows") == F.col("elt_rows")).alias("counts_match"),
        F.lit(schemas_match).alias("schemas_match"),
        "only_etl", "only_elt")


def normalised_name(c: str) -> Column:
    """A name trimmed, with single spaces, in lower case."""
    trimmed = F.regexp_replace(F.col(c), r"^\s+|\s+$", "")
    return F.lower(F.regexp_replace(trimmed, r"\s+", " "))


def mask_customers(raw: DataFrame) -> DataFrame:
    """Replace customer names by a stable SHA-256 pseudonym and a masked initial.

    The token is taken over the trimmed, space-collapsed, lower-cased name, so case and spacing
    do not split one customer into several tokens; blank names give null.
    """
    norm = normalised_name("customer")
    token = F.when(norm != F.lit(""), F.sha2(norm, 256))
    return raw.select(
        "order_id",
        token.alias("customer_token"),
        F.when(token.isNotNull(), F.concat(F.substring(norm, 1, 1), F.lit("***"))).alias("customer_masked"),
        "order_date", "category", "amount", "status")


def orders_masked(spark: SparkSession, tables_dir: str, zone: str | None = None) -> DataFrame:
    """Mask customer names before storing raw orders; only the masked table is written."""
    zone = zone or work_dir(spark, "orders_masked")
    path = parquet_sink(mask_customers(raw_orders(spark, tables_dir)), f"{zone}/masked/orders")
    return spark.read.parquet(path)


def cancellation_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of cancelled orders per trimmed, lower-cased category, from the raw zone."""
    raw = raw_orders(spark, tables_dir)
    category = F.lower(F.regexp_replace("category", r"^\s+|\s+$", ""))
    status = F.lower(F.regexp_replace("status", r"^\s+|\s+$", ""))
    grouped = raw.groupBy(category.alias("category")).agg(
        F.count(F.lit(1)).alias("all_orders"),
        F.count_if(status == F.lit("cancelled")).alias("cancelled_orders"))
    return grouped.select(
        "category",
        F.col("all_orders").cast("long"),
        F.col("cancelled_orders").cast("long"),
        (F.col("cancelled_orders") / F.col("all_orders")).cast("double").alias("cancellation_rate"))


VALID_STATUSES = ("completed", "pending", "cancelled")


def validation_reason():
    """The first failing check of a raw order, or null when it passes all of them."""
    status = F.lower(F.regexp_replace("status", r"^\s+|\s+$", ""))
    return (F.when(F.col("status").isNull(), "null_status")
            .when(~status.isin(*VALID_STATUSES), "bad_status")
            .when(strict_date("order_date").isNull(), "bad_date")
            .when(F.col("amount").isNull(), "null_amount")
            .when(F.col("amount") < 0, "negative_amount")
            .when(F.col("customer").isNull() | (F.regexp_replace("customer", r"\s", "") == ""),
                  "null_customer"))


def orders_validation(spark: SparkSession, tables_dir: str, zone: str | None = None) -> DataFrame:
    """Split raw orders into valid rows and a quarantine with a reason; returns the quarantine.

    The reason is computed once and the tagged rows are checkpointed, so both outputs come from
    the same evaluation and valid plus quarantine is exactly the input.
    """
    zone = zone or work_dir(spark, "orders_validation")
    tagged = raw_orders(spark, tables_dir).withColumn("reason", validation_reason())
    tagged_path = parquet_sink(tagged, f"{zone}/tagged")
    tagged = spark.read.parquet(tagged_path)
    parquet_sink(tagged.filter(F.col("reason").isNull()).drop("reason"), f"{zone}/valid/orders")
    quarantine_path = parquet_sink(tagged.filter(F.col("reason").isNotNull()), f"{zone}/quarantine/orders")
    counts = tagged.groupBy("reason").count().collect()  # at most seven rows
    log.info("validation: %s", {r["reason"]: r["count"] for r in counts})
    return spark.read.parquet(quarantine_path)


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what each query returns, over a view ``shop_orders``.
# DuckDB has no initcap, so title case is spelled out per space-separated word.

_TITLE_CASE_SQL = ("array_to_string(list_transform(string_split(lower(customer), ' '), "
                   "lambda w: upper(left(w, 1)) || substr(w, 2)), ' ')")
_STRICT_DATE_SQL = ("CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
                    "THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) END")

ORDERS_CLEAN_SQL = f"""
SELECT order_id, {_TITLE_CASE_SQL} AS customer, {_STRICT_DATE_SQL} AS order_date,
       lower(category) AS category, coalesce(amount, 0.0) AS amount, status,
       CAST(month({_STRICT_DATE_SQL}) AS INTEGER) AS order_month
FROM shop_orders
WHERE status IS NOT NULL AND status <> 'cancelled'
"""

CATEGORY_REVENUE_MART_SQL = """
WITH g AS (
  SELECT lower(category) AS category, count(*) AS n,
         sum(coalesce(CAST(round(amount * 100) AS BIGINT), 0)) AS c
  FROM shop_orders WHERE status = 'completed' GROUP BY 1)
SELECT category, CAST(n AS BIGINT) AS total_orders, CAST(c AS DOUBLE) / 100 AS total_revenue,
       CAST(sign(c) * ((2 * abs(c) + n) // (2 * n)) AS DOUBLE) / 100 AS avg_order_value
FROM g ORDER BY total_revenue DESC, category ASC NULLS LAST
"""

NULL_PROFILE_SQL = """
SELECT column_name, row_count, null_count, null_count / row_count AS null_share FROM (
  SELECT 1 AS p, 'order_id' AS column_name, count(*) AS row_count, count(*) - count(order_id) AS null_count FROM shop_orders
  UNION ALL SELECT 2, 'customer', count(*), count(*) - count(customer) FROM shop_orders
  UNION ALL SELECT 3, 'order_date', count(*), count(*) - count(order_date) FROM shop_orders
  UNION ALL SELECT 4, 'category', count(*), count(*) - count(category) FROM shop_orders
  UNION ALL SELECT 5, 'amount', count(*), count(*) - count(amount) FROM shop_orders
  UNION ALL SELECT 6, 'status', count(*), count(*) - count(status) FROM shop_orders) ORDER BY p
"""

ORDERS_FIRST_N_SQL = f"SELECT * FROM ({ORDERS_CLEAN_SQL}) ORDER BY order_id LIMIT 5"

ORDERS_RECONCILE_SQL = f"""
SELECT count(*) AS etl_rows, count(*) AS elt_rows, true AS counts_match, true AS schemas_match,
       CAST(0 AS BIGINT) AS only_etl, CAST(0 AS BIGINT) AS only_elt
FROM ({ORDERS_CLEAN_SQL})
"""

ORDERS_MASKED_SQL = """
WITH n AS (SELECT *, lower(regexp_replace(regexp_replace(customer, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')) AS norm
           FROM shop_orders)
SELECT order_id,
       CASE WHEN norm <> '' THEN sha256(norm) END AS customer_token,
       CASE WHEN norm <> '' THEN left(norm, 1) || '***' END AS customer_masked,
       order_date, category, amount, status
FROM n
"""

CANCELLATION_RATE_SQL = """
SELECT lower(regexp_replace(category, '^\\s+|\\s+$', '', 'g')) AS category,
       count(*) AS all_orders,
       count(*) FILTER (WHERE lower(regexp_replace(status, '^\\s+|\\s+$', '', 'g')) = 'cancelled') AS cancelled_orders,
       cancelled_orders / all_orders AS cancellation_rate
FROM shop_orders GROUP BY 1
"""

ORDERS_VALIDATION_SQL = f"""
SELECT * FROM (
  SELECT *, CASE
    WHEN status IS NULL THEN 'null_status'
    WHEN lower(regexp_replace(status, '^\\s+|\\s+$', '', 'g')) NOT IN ('completed', 'pending', 'cancelled') THEN 'bad_status'
    WHEN ({_STRICT_DATE_SQL}) IS NULL THEN 'bad_date'
    WHEN amount IS NULL THEN 'null_amount'
    WHEN amount < 0 THEN 'negative_amount'
    WHEN customer IS NULL OR regexp_replace(customer, '\\s', '', 'g') = '' THEN 'null_customer'
  END AS reason FROM shop_orders) WHERE reason IS NOT NULL
"""
