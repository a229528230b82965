"""Order cleaning, mart, profile, masking, validation and reconciliation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tidelake.plans import orders
from tidelake.sources import schemas

from conftest import assert_same_rows, duck


def test_category_mart_matches_sql(spark, sf001):
    got = orders.category_revenue_mart(spark, sf001)
    assert_same_rows(got, duck(sf001, orders.CATEGORY_REVENUE_MART_SQL), ordered=True)


def test_etl_and_elt_match_sql(spark, sf001):
    want = duck(sf001, orders.ORDERS_CLEAN_SQL)
    assert_same_rows(orders.orders_etl(spark, sf001), want)
    assert_same_rows(orders.orders_elt(spark, sf001), want)


def test_reconcile_agrees(spark, odd):
    row = orders.orders_reconcile(spark, odd).first()
    assert row.counts_match and row.schemas_match
    assert row.only_etl == 0 and row.only_elt == 0


def test_profile_mask_rate_validation_match_sql(spark, odd):
    assert_same_rows(orders.null_profile(spark, odd), duck(odd, orders.NULL_PROFILE_SQL), ordered=True)
    assert_same_rows(orders.orders_masked(spark, odd), duck(odd, orders.ORDERS_MASKED_SQL))
    assert_same_rows(orders.cancellation_rate(spark, odd), duck(odd, orders.CANCELLATION_RATE_SQL))
    assert_same_rows(orders.orders_validation(spark, odd), duck(odd, orders.ORDERS_VALIDATION_SQL))
    assert_same_rows(orders.orders_first_n(spark, odd), duck(odd, orders.ORDERS_FIRST_N_SQL), ordered=True)


def test_small_orders_golden(spark):
    rows = [
        (1, "alice smith", "2024-01-15", "Electronics", 899.99, "completed"),
        (2, "bob o'neil", "2024-02-30", "clothing", 60.0, "completed"),
        (3, " carol  mary-ann", "15-01-2024", "FOOD", None, "completed"),
        (4, "dave", "2024-03-01", "food", 11.5, "cancelled"),
        (5, "eve", None, "food", 23.0, "Cancelled"),
        (6, None, "2024-03-02", None, 5.0, None),
        (6, None, "2024-03-02", None, 5.0, None),
        (7, "Frank", "2024-04-01", "clothing", 60.0, "completed"),
    ]
    raw = spark.createDataFrame(rows, schemas.SHOP_ORDERS)
    clean = {r.order_id: r for r in orders.etl_clean_orders(raw).collect()}
    assert set(clean) == {1, 2, 3, 5, 7}
    assert clean[2].customer == "Bob O'neil" and clean[2].order_date is None
    assert clean[3].customer == " Carol  Mary-ann" and clean[3].amount == 0.0
    assert clean[1].order_date == dt.date(2024, 1, 15) and clean[1].order_month == 1
    mart = [tuple(r) for r in orders.category_summary(raw).collect()]
    assert mart == [("electronics", 1, 899.99, 899.99), ("clothing", 2, 120.0, 60.0), ("food", 1, 0.0, 0.0)]
    quarantine = orders.validation_reason()
    reasons = dict(raw.select("order_id", quarantine.alias("r")).distinct().collect())
    assert reasons[6] == "null_status" and reasons[2] == "bad_date" and reasons[1] is None
    masked = orders.mask_customers(raw).filter(F.col("order_id") == 3).first()
    assert masked.customer_masked == "c***"
