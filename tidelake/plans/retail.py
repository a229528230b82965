"""Retail analytics over transaction lines.

Every report starts from :func:`enrich_transactions` (parsed UTC time and exact line revenue).
Money is summed in whole cents, so totals are exact and independent of partitioning.  Per
customer work is written so that one customer holding a large share of all lines does not land
in a single task: aggregations combine map-side, sequence windows run per customer and day
(:mod:`tidelake.operators.sequences`) and global quartiles use a range-partitioned rank
(:mod:`tidelake.operators.ranking`).
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidelake.functions.money import avg_cents, cents, exact_product, from_cents
from tidelake.functions.parsing import utc_timestamp
from tidelake.operators.ranking import global_ntile
from tidelake.operators.sequences import previous_value, running_total
from tidelake.session import use_utc, work_dir
from tidelake.sources.sinks import parquet_sink
from tidelake.sources.tables import typed_extract

log = logging.getLogger(__name__)

AS_OF = dt.date(2025, 1, 1)
PAYMENT_METHODS = ("credit_card", "cash")
PIVOT_CATEGORIES = ("Electronics", "Clothing", "Food", "Home")
SEGMENT_CUTOFFS = ((10, 6), (15, 6))
SEGMENTS = ("Champion", "Loyal", "At Risk")
SWEEP_THRESHOLDS = (1.5, 2.0)
# Report writes of the retail job submitted at the same time.
REPORT_THREADS = 4

ENRICHED_COLUMNS = ["id", "transaction_id", "customer", "region", "category", "unit_price",
                    "quantity", "ts", "payment_method", "total_revenue", "revenue_per_unit"]


# ----------------------------------------------------------------------------- base frame

def enrich_transactions(raw: DataFrame) -> DataFrame:
    """Parse the transaction time (UTC) and add exact line revenue.

    ``ts`` accepts exactly ``yyyy-MM-dd HH:mm:ss``, ``yyyy-MM-ddTHH:mm:ss`` or ``yyyy-MM-dd``;
    anything else is null.  ``total_revenue`` is ``unit_price * quantity`` rounded half up to
    cents on the exact decimal product.
    """
    return raw.select(
        "id", "transaction_id", "customer", "region", "category", "unit_price", "quantity",
        utc_timestamp("timestamp").alias("ts"),
        "payment_method",
        exact_product("unit_price", "quantity").alias("total_revenue"),
        F.col("unit_price").alias("revenue_per_unit"))


def load_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return enrich_transactions(typed_extract(spark, tables_dir, "retail_transactions"))


def transactions_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The base frame of every retail report."""
    return load_transactions(spark, tables_dir)


# ----------------------------------------------------------------------------- row-level reports

def high_quantity_flag(tx: DataFrame, above: int = 3) -> DataFrame:
    """``high_quantity``: the line sells more than ``above`` units; false when unknown."""
    return tx.select("id", "transaction_id", "payment_method", "quantity",
                     F.coalesce(F.col("quantity") > above, F.lit(False)).alias("high_quantity"))


def high_quantity_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return high_quantity_flag(typed_extract(spark, tables_dir, "retail_transactions"))


def time_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hour, day of month, day of week (1 = Sunday), month and year of each line, in UTC."""
    tx = load_transactions(spark, tables_dir)
    return tx.select(
        "id", "ts",
        F.hour("ts").cast("int").alias("hour"),
        F.dayofmonth("ts").cast("int").alias("day_of_month"),
        F.dayofweek("ts").cast("int").alias("day_of_week"),
        F.month("ts").cast("int").alias("month"),
        F.year("ts").cast("int").alias("year"))


# ----------------------------------------------------------------------------- aggregations

def payment_comparison_of(tx: DataFrame, methods: Sequence[str] = PAYMENT_METHODS) -> DataFrame:
    """Average line revenue per listed payment method (exact, rounded half up)."""
    g = (tx.filter(F.col("payment_method").isin(*methods))
         .groupBy("payment_method")
         .agg(F.sum(cents("total_revenue")).alias("c"), F.count("total_revenue").alias("n")))
    return g.select("payment_method",
                    F.when(F.col("n") > 0, from_cents(avg_cents("c", "n"))).alias("avg_revenue"))


def payment_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payment_comparison_of(load_transactions(spark, tables_dir))


def revenue_statistics(tx: DataFrame) -> DataFrame:
    """One row: count, mean and sample standard deviation of non-null line revenue."""
    return tx.agg(F.count("total_revenue").cast("long").alias("n"),
                  F.avg("total_revenue").alias("mean"),
                  F.stddev_samp("total_revenue").alias("stddev"))


def revenue_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue_statistics(load_transactions(spark, tables_dir))


def zscore_anomalies(tx: DataFrame, col: str = "total_revenue", threshold: float = 2.0) -> DataFrame:
    """Append ``z_score = |x - mean| / sd`` and ``is_anomaly = z_score > threshold``.

    The global statistics are one aggregate row; they are computed first and applied to every
    row as literals, so scoring is a narrow map with no join or shuffle.  A null value, or a
    null or zero deviation, gives a null score that is not an anomaly.
    """
    stats = tx.agg(F.avg(col).alias("mean"), F.stddev_samp(col).alias("sd")).first()
    mean, sd = stats["mean"], stats["sd"]
    if mean is None or sd is None or sd == 0:
        z = F.lit(None).cast("double")
    else:
        z = F.abs((F.col(col) - F.lit(mean)) / F.lit(sd))
    return (tx.withColumn("z_score", z)
            .withColumn("is_anomaly", F.coalesce(F.col("z_score") > threshold, F.lit(False))))


def region_health_of(tx: DataFrame) -> DataFrame:
    """Region score from rounded revenue, rounded average line and transaction count."""
    g = tx.groupBy("region").agg(
        F.sum(cents("total_revenue")).alias("c"),
        F.count("total_revenue").alias("n"),
        F.count("transaction_id").alias("tx_count"))
    total_rev = (F.col("c").cast("decimal(22,0)") / 100).cast("decimal(22,2)")
    avg_order = (avg_cents("c", "n").cast("decimal(22,0)") / 100).cast("decimal(22,2)")
    score = F.round(total_rev / 100 + avg_order + F.col("tx_count") * 10, 2)
    return (g.select(
        "region",
        total_rev.cast("double").alias("total_rev"),
        F.when(F.col("n") > 0, avg_order).cast("double").alias("avg_order"),
        F.col("tx_count").cast("long").alias("tx_count"),
        score.cast("double").alias("region_health_score"))
        .orderBy(F.col("region_health_score").desc()))


def region_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    return region_health_of(load_transactions(spark, tables_dir))


def summary_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min and max of price, quantity and revenue, in one pass."""
    tx = load_transactions(spark, tables_dir)
    measures = ["unit_price", "quantity", "total_revenue"]
    aggs = []
    for i, m in enumerate(measures):
        x = F.col(m).cast("double")
        aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"a{i}"), F.stddev_samp(x).alias(f"s{i}"),
                 F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}")]
    one = tx.agg(*aggs)
    stack = ", ".join(f"{i}, '{m}', n{i}, a{i}, s{i}, lo{i}, hi{i}" for i, m in enumerate(measures))
    return (one.selectExpr(f"stack({len(measures)}, {stack}) as (p, measure, count, mean, stddev, min, max)")
            .orderBy("p").select("measure", F.col("count").cast("long"), "mean", "stddev", "min", "max"))


def _revenue_aggs():
    return [from_cents(F.sum(cents("total_revenue"))).alias("revenue"),
            F.count(F.lit(1)).cast("long").alias("lines")]


def revenue_by_region_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_transactions(spark, tables_dir).groupBy("region", "category").agg(*_revenue_aggs())


def revenue_drilldown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grand total, per region and per region and category; ``level`` separates subtotal nulls."""
    g = load_transactions(spark, tables_dir).rollup("region", "category").agg(
        F.grouping_id().alias("gid"), *_revenue_aggs())
    level = F.when(F.col("gid") == 0, 2).when(F.col("gid") == 1, 1).otherwise(0)
    return g.select(level.cast("int").alias("level"), "region", "category", "revenue", "lines")


def revenue_pivot(spark: SparkSession, tables_dir: str,
                  categories: Sequence[str] = PIVOT_CATEGORIES) -> DataFrame:
    """Revenue by region (rows) and a fixed list of categories (columns)."""
    tx = load_transactions(spark, tables_dir).withColumn("c", cents("total_revenue"))
    p = tx.groupBy("region").pivot("category", list(categories)).agg(F.sum("c"))
    return p.select("region", *[from_cents(F.col(c)).alias(c) for c in categories])


def monthly_revenue_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    tx = load_transactions(spark, tables_dir).filter(F.col("ts").isNotNull())
    return tx.groupBy(F.trunc(F.to_date("ts"), "month").alias("month_start")).agg(
        *_revenue_aggs(), F.countDistinct("customer").cast("long").alias("customers"))


def quantity_by_payment(spark: SparkSession, tables_dir: str) -> DataFrame:
    tx = typed_extract(spark, tables_dir, "retail_transactions")
    g = tx.groupBy("payment_method").agg(
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.count_if(F.col("quantity") > 3).cast("long").alias("high_quantity_lines"))
    return g.withColumn("share", (F.col("high_quantity_lines") / F.col("lines")).cast("double"))


def anomaly_threshold_sweep(spark: SparkSession, tables_dir: str,
                            thresholds: Sequence[float] = SWEEP_THRESHOLDS) -> DataFrame:
    """Anomalies at several thresholds, all counted in one pass over the scored rows."""
    scored = zscore_anomalies(load_transactions(spark, tables_dir))
    aggs = [F.count("z_score").alias("scored")]
    aggs += [F.count_if(F.col("z_score") > t).alias(f"f{i}") for i, t in enumerate(thresholds)]
    one = scored.agg(*aggs)
    stack = ", ".join(f"CAST({t} AS DOUBLE), f{i}" for i, t in enumerate(thresholds))
    return one.selectExpr(f"stack({len(thresholds)}, {stack}) as (threshold, flagged)", "scored").select(
        "threshold", F.col("flagged").cast("long"), F.col("scored").cast("long"))


def approx_distinct_customers(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct customers per region and month; sketches merge map-side."""
    tx = load_transactions(spark, tables_dir).filter(F.col("ts").isNotNull())
    return tx.groupBy("region", F.trunc(F.to_date("ts"), "month").alias("month_start")).agg(
        F.approx_count_distinct("customer", rsd).cast("double").alias("approx_customers"),
        F.count(F.lit(1)).cast("long").alias("lines"))


def approx_revenue_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of line revenue per category from mergeable sketches."""
    tx = load_transactions(spark, tables_dir).filter(F.col("total_revenue").isNotNull())
    g = tx.groupBy("category").agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.percentile_approx("total_revenue", [0.5, 0.9, 0.99], accuracy).alias("q"))
    return g.select("category", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99"))


# ----------------------------------------------------------------------------- rankings and windows

def top_sale(tx: DataFrame) -> DataFrame:
    """Lines whose revenue equals their region's maximum, ties kept.

    The rank filter lets Spark keep only each task's local top rows before the shuffle
    (a partial group limit), so a large region sends a handful of rows, not all its lines.
    """
    w = Window.partitionBy("region").orderBy(F.col("total_revenue").desc())
    return (tx.filter(F.col("total_revenue").isNotNull())
            .withColumn("r", F.rank().over(w)).filter(F.col("r") == 1)
            .select("region", "category", "total_revenue", "transaction_id"))


def top_sale_per_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_sale(load_transactions(spark, tables_dir))


def priciest_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category with the highest mean unit price per region, ties (at 6 places) kept."""
    tx = typed_extract(spark, tables_dir, "retail_transactions")
    means = (tx.groupBy("region", "category").agg(F.avg("unit_price").alias("avg_unit_price"))
             .filter(F.col("avg_unit_price").isNotNull()))
    w = Window.partitionBy("region").orderBy(F.round("avg_unit_price", 6).desc())
    return (means.withColumn("r", F.rank().over(w)).filter(F.col("r") == 1)
            .select("region", "category", "avg_unit_price"))


def previous_purchase_of(tx: DataFrame) -> DataFrame:
    out = previous_value(tx, "customer", "ts", ["transaction_id", "id"], "total_revenue",
                         "prev_transaction_revenue")
    return out.select("id", "transaction_id", "customer", "ts", "total_revenue", "prev_transaction_revenue")


def previous_purchase(spark: SparkSession, tables_dir: str) -> DataFrame:
    return previous_purchase_of(load_transactions(spark, tables_dir))


def running_spend_of(tx: DataFrame) -> DataFrame:
    out = running_total(tx, "customer", "ts", "total_revenue", "running_total_spent")
    return out.select("id", "transaction_id", "customer", "ts", "total_revenue", "running_total_spent")


def running_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return running_spend_of(load_transactions(spark, tables_dir))


# ----------------------------------------------------------------------------- RFM

def rfm_metrics_of(tx: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Recency (days from the last purchase to ``as_of``), frequency and monetary value."""
    g = tx.groupBy("customer").agg(
        F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum(cents("total_revenue")).alias("c"))
    return g.select(
        "customer",
        F.datediff(F.lit(as_of), F.to_date("last_ts")).cast("int").alias("recency"),
        F.col("frequency").cast("long"),
        from_cents("c").alias("monetary"))


def rfm_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rfm_metrics_of(load_transactions(spark, tables_dir))


def rfm_scores_of(rfm: DataFrame, tiles: int = 4) -> DataFrame:
    """Global quartiles of recency (descending), frequency and monetary (ascending); 4 is best.

    Ties break by customer and null metrics sort first.  Each quartile is an exact, distributed
    ``ntile`` (range-partitioned rank), not a single-partition window.
    """
    cust = F.col("customer").asc()
    s = global_ntile(rfm, [F.col("recency").desc_nulls_first(), cust], tiles, "r_score")
    s = global_ntile(s, [F.col("frequency").asc_nulls_first(), cust], tiles, "f_score")
    s = global_ntile(s, [F.col("monetary").asc_nulls_first(), cust], tiles, "m_score")
    return s.select("customer", "recency", "frequency", "monetary", "r_score", "f_score", "m_score",
                    (F.col("r_score") + F.col("f_score") + F.col("m_score")).cast("int").alias("rfm_total"))


def rfm_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rfm_scores_of(rfm_metrics_of(load_transactions(spark, tables_dir)))


def segment_rule(total, champion: int = 10, loyal: int = 6):
    return (F.when(total >= champion, "Champion").when(total >= loyal, "Loyal").otherwise("At Risk"))


def rfm_segments_of(scored: DataFrame, champion: int = 10, loyal: int = 6) -> DataFrame:
    return scored.select("customer", "rfm_total",
                         segment_rule(F.col("rfm_total"), champion, loyal).alias("segment"))


def rfm_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rfm_segments_of(rfm_scores(spark, tables_dir))


def segment_sizes(spark: SparkSession, tables_dir: str,
                  cutoffs: Sequence[tuple[int, int]] = SEGMENT_CUTOFFS) -> DataFrame:
    """Customers per segment under each cutoff pair; every segment listed, zero included.

    All pairs are counted in one aggregation over the scored customers (one ``count_if`` per
    pair and segment), then unpivoted.
    """
    scored = rfm_scores(spark, tables_dir)
    total = F.col("rfm_total")
    aggs, rows = [], []
    for i, (champion, loyal) in enumerate(cutoffs):
        for j, seg in enumerate(SEGMENTS):
            aggs.append(F.count_if(segment_rule(total, champion, loyal) == seg).alias(f"c{i}_{j}"))
            rows.append(f"{champion}, {loyal}, '{seg}', c{i}_{j}")
    one = scored.agg(*aggs)
    return one.selectExpr(
        f"stack({len(rows)}, {', '.join(rows)}) as (champion_cutoff, loyal_cutoff, segment, customers)"
    ).select(F.col("champion_cutoff").cast("int"), F.col("loyal_cutoff").cast("int"), "segment",
             F.col("customers").cast("long"))


def customer_value_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One profile per customer: segment, lines, anomalous lines, last purchase, top category."""
    scored = zscore_anomalies(load_transactions(spark, tables_dir))
    per_customer = scored.groupBy("customer").agg(
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.count_if(F.col("is_anomaly")).cast("long").alias("anomalies"),
        F.max("ts").alias("last_purchase"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum(cents("total_revenue")).alias("c"))
    rfm = per_customer.select(
        "customer",
        F.datediff(F.lit(AS_OF), F.to_date("last_purchase")).cast("int").alias("recency"),
        F.col("frequency").cast("long"), from_cents("c").alias("monetary"))
    segments = rfm_segments_of(rfm_scores_of(rfm))
    by_category = (scored.filter(F.col("category").isNotNull())
                   .groupBy("customer", "category").agg(F.count(F.lit(1)).alias("n")))
    top = by_category.groupBy("customer").agg(
        F.min_by("category", F.struct(-F.col("n"), F.col("category"))).alias("top_category"))
    return (per_customer.join(segments, "customer").join(top, "customer", "left")
            .select("customer", "segment", "rfm_total", "lines", "anomalies", "last_purchase",
                    "top_category", from_cents("c").alias("monetary")))


# ----------------------------------------------------------------------------- the analytics job

def retail_anomaly_store(spark: SparkSession, tables_dir: str, zone: str | None = None,
                         threshold: float = 2.0) -> DataFrame:
    """Run the retail analytics job and return the stored, scored table.

    The enriched lines are landed once in the job's zone and every report reads that copy, so
    raw times are parsed once and a lost executor recomputes from the landed table, not from
    the raw input.  Writes the top sale per region, payment comparison, purchase windows, RFM
    segments and region health reports, then every enriched line with its z-score and anomaly
    flag.  A failed write raises and fails the job.
    """
    zone = zone or work_dir(spark, "retail")
    tx = spark.read.parquet(parquet_sink(load_transactions(spark, tables_dir), f"{zone}/enriched/transactions"))
    reports = {
        "top_sale_per_region": lambda: top_sale(tx),
        "payment_comparison": lambda: payment_comparison_of(tx),
        "previous_purchase": lambda: previous_purchase_of(tx),
        "running_spend": lambda: running_spend_of(tx),
        "rfm_segments": lambda: rfm_segments_of(rfm_scores_of(rfm_metrics_of(tx))),
        "region_health": lambda: region_health_of(tx),
    }
    # The reports are independent jobs: submitted together, small ones fill the slots that a
    # narrow one leaves idle.  Any failed write raises here.
    with ThreadPoolExecutor(max_workers=REPORT_THREADS) as pool:
        writes = [pool.submit(lambda n=name, f=build: parquet_sink(f(), f"{zone}/reports/{n}"))
                  for name, build in reports.items()]
        for w in writes:
            w.result()
    path = parquet_sink(zscore_anomalies(tx, threshold=threshold), f"{zone}/scored/transactions")
    return spark.read.parquet(path)


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what each query returns, over ``retail_transactions``.
# ``ENRICHED_SQL`` is the base frame; money is compared in whole cents as in the jobs above.

ENRICHED_SQL = """
SELECT id, transaction_id, customer, region, category, unit_price, quantity,
  CASE WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(replace("timestamp", 'T', ' '), '%Y-%m-%d %H:%M:%S')
       WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN try_strptime("timestamp", '%Y-%m-%d') END AS ts,
  payment_method,
  CAST(round(CAST(unit_price AS DECIMAL(20,6)) * quantity, 2) AS DOUBLE) AS total_revenue,
  unit_price AS revenue_per_unit
FROM retail_transactions
"""

_CENTS = "CAST(round(total_revenue * 100) AS BIGINT)"
_HALF_UP = "CAST(sign({c}) * ((2 * abs({c}) + {n}) // (2 * {n})) AS DOUBLE) / 100"

TRANSACTIONS_ENRICHED_SQL = ENRICHED_SQL

HIGH_QUANTITY_FLAGS_SQL = """
SELECT id, transaction_id, payment_method, quantity, coalesce(quantity > 3, false) AS high_quantity
FROM retail_transactions
"""

TIME_FEATURES_SQL = f"""
SELECT id, ts, CAST(hour(ts) AS INTEGER) AS hour, CAST(day(ts) AS INTEGER) AS day_of_month,
       CAST(dayofweek(ts) + 1 AS INTEGER) AS day_of_week, CAST(month(ts) AS INTEGER) AS month,
       CAST(year(ts) AS INTEGER) AS year
FROM ({ENRICHED_SQL})
"""

PAYMENT_COMPARISON_SQL = f"""
SELECT payment_method, CASE WHEN n > 0 THEN {_HALF_UP.format(c='c', n='n')} END AS avg_revenue
FROM (SELECT payment_method, sum({_CENTS}) AS c, count(total_revenue) AS n
      FROM ({ENRICHED_SQL}) WHERE payment_method IN ('credit_card', 'cash') GROUP BY 1)
"""

REVENUE_STATS_SQL = f"""
SELECT count(total_revenue) AS n, avg(total_revenue) AS mean, stddev_samp(total_revenue) AS stddev
FROM ({ENRICHED_SQL})
"""

RFM_METRICS_SQL = f"""
SELECT customer, CAST(date_diff('day', CAST(max(ts) AS DATE), DATE '2025-01-01') AS INTEGER) AS recency,
       count(*) AS frequency, CAST(sum({_CENTS}) AS DOUBLE) / 100 AS monetary
FROM ({ENRICHED_SQL}) GROUP BY customer
"""

RFM_SCORES_SQL = f"""
SELECT *, r_score + f_score + m_score AS rfm_total FROM (
  SELECT customer, recency, frequency, monetary,
    CAST(ntile(4) OVER (ORDER BY recency DESC NULLS FIRST, customer) AS INTEGER) AS r_score,
    CAST(ntile(4) OVER (ORDER BY frequency ASC NULLS FIRST, customer) AS INTEGER) AS f_score,
    CAST(ntile(4) OVER (ORDER BY monetary ASC NULLS FIRST, customer) AS INTEGER) AS m_score
  FROM ({RFM_METRICS_SQL}))
"""

RFM_SEGMENTS_SQL = f"""
SELECT customer, rfm_total,
       CASE WHEN rfm_total >= 10 THEN 'Champion' WHEN rfm_total >= 6 THEN 'Loyal' ELSE 'At Risk' END AS segment
FROM ({RFM_SCORES_SQL})
"""

SEGMENT_SIZES_SQL = f"""
WITH s AS ({RFM_SCORES_SQL}),
pairs AS (SELECT * FROM (VALUES (10, 6), (15, 6)) p(champion_cutoff, loyal_cutoff)),
segs AS (SELECT * FROM (VALUES ('Champion'), ('Loyal'), ('At Risk')) g(segment))
SELECT CAST(p.champion_cutoff AS INTEGER) AS champion_cutoff, CAST(p.loyal_cutoff AS INTEGER) AS loyal_cutoff,
       g.segment,
       (SELECT count(*) FROM s WHERE CASE WHEN rfm_total >= p.champion_cutoff THEN 'Champion'
                                          WHEN rfm_total >= p.loyal_cutoff THEN 'Loyal'
                                          ELSE 'At Risk' END = g.segment) AS customers
FROM pairs p, segs g
"""

REGION_HEALTH_SQL = f"""
WITH g AS (SELECT region, sum({_CENTS}) AS c, count(total_revenue) AS n, count(transaction_id) AS tx_count
           FROM ({ENRICHED_SQL}) GROUP BY region),
r AS (SELECT region, CAST(c AS DECIMAL(22,0)) / 100 AS total_rev,
             CAST(sign(c) * ((2 * abs(c) + n) // (2 * n)) AS DECIMAL(22,0)) / 100 AS avg_order, tx_count FROM g)
SELECT region, CAST(total_rev AS DOUBLE) AS total_rev, CAST(avg_order AS DOUBLE) AS avg_order, tx_count,
       CAST(round(CAST(total_rev AS DECIMAL(24,4)) / 100 + avg_order + 10 * tx_count, 2) AS DOUBLE) AS region_health_score
FROM r ORDER BY region_health_score DESC
"""

SUMMARY_STATS_SQL = f"""
SELECT * FROM (
  SELECT 1 AS p, 'unit_price' AS measure, count(unit_price) AS count, avg(unit_price) AS mean,
         stddev_samp(unit_price) AS stddev, min(unit_price) AS min, max(unit_price) AS max FROM ({ENRICHED_SQL})
  UNION ALL SELECT 2, 'quantity', count(quantity), avg(quantity), stddev_samp(quantity),
         CAST(min(quantity) AS DOUBLE), CAST(max(quantity) AS DOUBLE) FROM ({ENRICHED_SQL})
  UNION ALL SELECT 3, 'total_revenue', count(total_revenue), avg(total_revenue), stddev_samp(total_revenue),
         min(total_revenue), max(total_revenue) FROM ({ENRICHED_SQL})) ORDER BY p
"""

REVENUE_BY_REGION_CATEGORY_SQL = f"""
SELECT region, category, CAST(sum({_CENTS}) AS DOUBLE) / 100 AS revenue, count(*) AS lines
FROM ({ENRICHED_SQL}) GROUP BY region, category
"""

REVENUE_DRILLDOWN_SQL = f"""
SELECT CAST(2 - grouping(region) - grouping(category) AS INTEGER) AS level, region, category,
       CAST(sum({_CENTS}) AS DOUBLE) / 100 AS revenue, count(*) AS lines
FROM ({ENRICHED_SQL}) GROUP BY ROLLUP (region, category)
"""

REVENUE_PIVOT_SQL = f"""
SELECT region,
  CAST(sum({_CENTS}) FILTER (WHERE category = 'Electronics') AS DOUBLE) / 100 AS "Electronics",
  CAST(sum({_CENTS}) FILTER (WHERE category = 'Clothing') AS DOUBLE) / 100 AS "Clothing",
  CAST(sum({_CENTS}) FILTER (WHERE category = 'Food') AS DOUBLE) / 100 AS "Food",
  CAST(sum({_CENTS}) FILTER (WHERE category = 'Home') AS DOUBLE) / 100 AS "Home"
FROM ({ENRICHED_SQL}) GROUP BY region
"""

MONTHLY_REVENUE_TREND_SQL = f"""
SELECT CAST(date_trunc('month', ts) AS DATE) AS month_start, CAST(sum({_CENTS}) AS DOUBLE) / 100 AS revenue,
       count(*) AS lines, count(DISTINCT customer) AS customers
FROM ({ENRICHED_SQL}) WHERE ts IS NOT NULL GROUP BY 1
"""

QUANTITY_BY_PAYMENT_SQL = """
SELECT payment_method, count(*) AS lines, count(*) FILTER (WHERE quantity > 3) AS high_quantity_lines,
       high_quantity_lines / lines AS share
FROM retail_transactions GROUP BY payment_method
"""

RETAIL_ANOMALY_STORE_SQL = f"""
WITH tx AS ({ENRICHED_SQL}),
st AS (SELECT avg(total_revenue) AS m, stddev_samp(total_revenue) AS s FROM tx),
z AS (SELECT tx.*, CASE WHEN st.s IS NULL OR st.s = 0 THEN NULL ELSE abs(total_revenue - st.m) / st.s END AS z_score
      FROM tx, st)
SELECT *, coalesce(z_score > 2.0, false) AS is_anomaly FROM z
"""

ANOMALY_THRESHOLD_SWEEP_SQL = f"""
WITH z AS ({RETAIL_ANOMALY_STORE_SQL})
SELECT 1.5::DOUBLE AS threshold, count(*) FILTER (WHERE z_score > 1.5) AS flagged, count(z_score) AS scored FROM z
UNION ALL
SELECT 2.0::DOUBLE, count(*) FILTER (WHERE z_score > 2.0), count(z_score) FROM z
"""

TOP_SALE_PER_REGION_SQL = f"""
SELECT region, category, total_revenue, transaction_id FROM (
  SELECT *, rank() OVER (PARTITION BY region ORDER BY total_revenue DESC) AS r
  FROM ({ENRICHED_SQL}) WHERE total_revenue IS NOT NULL) WHERE r = 1
"""

PRICIEST_CATEGORY_SQL = """
SELECT region, category, avg_unit_price FROM (
  SELECT *, rank() OVER (PARTITION BY region ORDER BY round(avg_unit_price, 6) DESC) AS r FROM (
    SELECT region, category, avg(unit_price) AS avg_unit_price FROM retail_transactions
    GROUP BY region, category) WHERE avg_unit_price IS NOT NULL) WHERE r = 1
"""

PREVIOUS_PURCHASE_SQL = f"""
SELECT id, transaction_id, customer, ts, total_revenue,
       lag(total_revenue) OVER (PARTITION BY customer ORDER BY ts ASC NULLS FIRST, transaction_id, id)
         AS prev_transaction_revenue
FROM ({ENRICHED_SQL})
"""

RUNNING_SPEND_SQL = f"""
SELECT id, transaction_id, customer, ts, total_revenue,
       CAST(sum({_CENTS}) OVER (PARTITION BY customer ORDER BY ts ASC NULLS FIRST
            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) / 100 AS running_total_spent
FROM ({ENRICHED_SQL})
"""

CUSTOMER_VALUE_PROFILE_SQL = f"""
WITH z AS ({RETAIL_ANOMALY_STORE_SQL}),
seg AS ({RFM_SEGMENTS_SQL}),
per AS (SELECT customer, count(*) AS lines, count(*) FILTER (WHERE is_anomaly) AS anomalies,
               max(ts) AS last_purchase, CAST(sum({_CENTS}) AS DOUBLE) / 100 AS monetary
        FROM z GROUP BY customer),
cat AS (SELECT customer, category, count(*) AS n FROM z WHERE category IS NOT NULL GROUP BY 1, 2),
top AS (SELECT customer, category AS top_category FROM (
          SELECT *, row_number() OVER (PARTITION BY customer ORDER BY n DESC, category) AS r FROM cat) WHERE r = 1)
SELECT per.customer, seg.segment, seg.rfm_total, per.lines, per.anomalies, per.last_purchase,
       top.top_category, per.monetary
FROM per JOIN seg USING (customer) LEFT JOIN top USING (customer)
"""
