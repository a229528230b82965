"""Retail reports against reference SQL, plus small built cases for windows and quartiles."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tidelake.operators.ranking import global_ntile
from tidelake.operators.sequences import previous_value, running_total
from tidelake.plans import retail as r

from conftest import assert_same_rows, duck

CASES = [
    (r.transactions_enriched, r.TRANSACTIONS_ENRICHED_SQL),
    (r.high_quantity_flags, r.HIGH_QUANTITY_FLAGS_SQL),
    (r.time_features, r.TIME_FEATURES_SQL),
    (r.payment_comparison, r.PAYMENT_COMPARISON_SQL),
    (r.revenue_stats, r.REVENUE_STATS_SQL),
    (r.rfm_metrics, r.RFM_METRICS_SQL),
    (r.rfm_scores, r.RFM_SCORES_SQL),
    (r.rfm_segments, r.RFM_SEGMENTS_SQL),
    (r.segment_sizes, r.SEGMENT_SIZES_SQL),
    (r.region_health, r.REGION_HEALTH_SQL),
    (r.summary_stats, r.SUMMARY_STATS_SQL),
    (r.revenue_by_region_category, r.REVENUE_BY_REGION_CATEGORY_SQL),
    (r.revenue_drilldown, r.REVENUE_DRILLDOWN_SQL),
    (r.revenue_pivot, r.REVENUE_PIVOT_SQL),
    (r.monthly_revenue_trend, r.MONTHLY_REVENUE_TREND_SQL),
    (r.quantity_by_payment, r.QUANTITY_BY_PAYMENT_SQL),
    (r.anomaly_threshold_sweep, r.ANOMALY_THRESHOLD_SWEEP_SQL),
    (r.top_sale_per_region, r.TOP_SALE_PER_REGION_SQL),
    (r.priciest_category, r.PRICIEST_CATEGORY_SQL),
    (r.previous_purchase, r.PREVIOUS_PURCHASE_SQL),
    (r.running_spend, r.RUNNING_SPEND_SQL),
    (r.customer_value_profile, r.CUSTOMER_VALUE_PROFILE_SQL),
    (r.retail_anomaly_store, r.RETAIL_ANOMALY_STORE_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same_rows(job(spark, tables), duck(tables, sql))


def test_approximations_within_bounds(spark, sf001):
    approx = r.approx_distinct_customers(spark, sf001).collect()
    exact = duck(sf001, f"""SELECT region, CAST(date_trunc('month', ts) AS DATE) m, count(DISTINCT customer) c,
                              count(*) n FROM ({r.ENRICHED_SQL}) WHERE ts IS NOT NULL GROUP BY 1, 2""")
    want = {(row.region, row.m.date() if hasattr(row.m, "date") else row.m): (row.c, row.n)
            for row in exact.itertuples()}
    assert len(approx) == len(want)
    for row in approx:
        c, n = want[(row.region, row.month_start)]
        assert abs(row.approx_customers - c) <= 0.05 * c and row.lines == n
    q = r.approx_revenue_quantiles(spark, sf001).collect()
    values = duck(sf001, f"SELECT category, total_revenue v FROM ({r.ENRICHED_SQL}) WHERE total_revenue IS NOT NULL")
    for row in q:
        group = values[values.category.isna()] if row.category is None else values[values.category == row.category]
        v = group.v.to_numpy()
        assert row.n == len(v)
        for p, est in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert (v < est).mean() <= p + 0.01 and (v <= est).mean() >= p - 0.01


def test_sequence_operators_equal_single_window(spark):
    # one hot customer spread over many days, ties at one second, null times and null values
    rows = []
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    for i in range(300):
        ts = None if i % 37 == 0 else base + dt.timedelta(hours=(i * 7) % 200, seconds=i % 3)
        rows.append(("hot" if i % 3 else f"c{i % 11}", ts, f"T{i % 50:03d}", i,
                     None if i % 23 == 0 else float(i % 17) + 0.25))
    rows += [rows[5], rows[5]]
    df = spark.createDataFrame(rows, "customer string, ts timestamp, transaction_id string, id long, v double")
    order = [F.col("ts").asc_nulls_first(), "transaction_id", "id"]
    w = Window.partitionBy("customer").orderBy(*order)
    want = df.withColumn("prev", F.lag("v").over(w))
    got = previous_value(df, "customer", "ts", ["transaction_id", "id"], "v", "prev", unit="hour")
    assert sorted(map(tuple, got.select(*want.columns).collect()), key=str) == \
        sorted(map(tuple, want.collect()), key=str)
    wr = (Window.partitionBy("customer").orderBy(F.col("ts").asc_nulls_first())
          .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    want = df.withColumn("run", F.round(F.sum("v").over(wr), 6))
    got = running_total(df, "customer", "ts", "v", "run", unit="hour").withColumn("run", F.round("run", 6))
    assert sorted(map(tuple, got.select(*want.columns).collect()), key=str) == \
        sorted(map(tuple, want.collect()), key=str)


@pytest.mark.parametrize("n", [1, 2, 3, 4, 5, 7, 13, 40])
def test_distributed_ntile_equals_builtin(spark, n):
    df = spark.createDataFrame([(f"k{i:03d}", i % 3) for i in range(n)], "k string, m int")
    order = [F.col("m").desc(), F.col("k")]
    want = dict(df.withColumn("t", F.ntile(4).over(Window.orderBy(*order))).select("k", "t").collect())
    got = dict(global_ntile(df, order, 4, "t").select("k", "t").collect())
    assert got == want
