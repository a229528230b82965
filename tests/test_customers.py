"""Retention and spending across channels against plain Python, and times that must be exact."""

from __future__ import annotations

import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tidelake.functions.parsing import strict_date, utc_timestamp
from tidelake.plans import customers, orders, retail

from conftest import rows_of_spark


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_retention(spark, request, folder):
    tables, months = request.getfixturevalue(folder), defaultdict(set)
    for customer, ts in rows_of_spark(retail.load_transactions(spark, tables), ["customer", "ts"]):
        if ts is not None:
            months[customer].add(12 * ts.year + ts.month - 1)
    sizes, active = defaultdict(int), defaultdict(int)
    for own in months.values():
        sizes[min(own)] += 1
        for month in own:
            active[min(own), month - min(own)] += 1
    got = rows_of_spark(customers.customer_retention(spark, tables), ["cohort_month", "months_since", "cohort_size", "active", "retention"])
    assert sorted((12 * c.year + c.month - 1, since, *rest) for c, since, *rest in got) == sorted(
        (cohort, since, sizes[cohort], n, n / sizes[cohort]) for (cohort, since), n in active.items())


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_spending_across_channels(spark, request, folder):
    tables = request.getfixturevalue(folder)

    def name(text):
        return re.sub(r"\s+", " ", (text or "").strip(" \t\n\r\f\v"), flags=re.ASCII).lower()

    found = defaultdict(lambda: [0, Decimal(0), 0, Decimal(0)])
    once = {r[0]: r for r in rows_of_spark(orders.raw_orders(spark, tables), ["order_id", "customer", "amount", "status"])}
    for _, customer, amount, status in once.values():
        if status is not None and status != "cancelled":
            found[name(customer)][0] += 1
            found[name(customer)][1] += Decimal(repr(amount or 0.0))
    once = {r[0]: r for r in rows_of_spark(retail.load_transactions(spark, tables), ["id", "customer", "total_revenue"])}
    for _, customer, revenue in once.values():
        found[name(customer)][2] += 1
        found[name(customer)][3] += Decimal(repr(revenue or 0.0))
    found.pop("", None)
    cents = lambda x: float(x.quantize(Decimal("0.01"), ROUND_HALF_UP))
    want = [(who, n, cents(a), m, cents(b), cents(a + b), "both" if n and m else "orders" if n else "retail") for who, (n, a, m, b) in found.items()]
    got = rows_of_spark(customers.customer_across_channels(spark, tables),
                        ["customer", "orders", "order_amount", "lines", "line_revenue", "total_spent", "channels"])
    assert sorted(got) == sorted(want)


def test_times_that_end_in_a_line_break_are_not_exact(spark):
    rows = spark.createDataFrame([("2024-01-01",), ("2024-01-01\n",), ("2024-01-01T10:00:00",), ("2024-01-01T10:00:00\n",), ("2024-01-01 10:00:00\n",)], "t string")
    got = rows.select(strict_date("t").isNotNull(), utc_timestamp("t").isNotNull()).collect()
    assert [tuple(r) for r in got] == [(True, True), (False, False), (False, True), (False, False), (False, False)]
