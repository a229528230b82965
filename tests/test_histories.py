"""Incidents, product periods, baskets, churn and the message archive against plain Python, SQL and a solver of their own."""

from __future__ import annotations

import datetime as dt
import math
import random
import time
from collections import Counter, defaultdict
from itertools import combinations, groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidelake.plans import baskets, churn, incidents, product_history, retail, telemetry
from tidelake.sources import schemas
from tidelake.sources.streams import message_stream
from tidelake.streaming import archive

from conftest import assert_same_rows, duck, rows_of_spark


def plain_incidents(readings):
    """``readings``: (turbine, time, msg_seq, status, wind, power)."""
    found = []
    for turbine, rows in groupby(sorted(readings), key=lambda r: r[0]):
        rows, number = list(rows), 0
        for urgent, run in groupby(enumerate(rows), key=lambda x: x[1][3] == "URGENT"):
            run = list(run)
            if urgent:
                number += 1
                after = run[-1][0] + 1
                found.append((turbine, number, run[0][1][1], run[-1][1][1], rows[after][1] if after < len(rows) else None, len(run),
                              max(r[4] for _, r in run), min(r[5] for _, r in run)))
    return found


def test_incidents_of_stored_readings(spark, sf001):
    stored = telemetry.stored_readings(spark, sf001).withColumn("rt", telemetry.reading_time()).filter("rt is not null")
    rows = rows_of_spark(stored, ["PartitionKey", "rt", "msg_seq", "Status", "WindSpeed", "GeneratedPower"])
    got = rows_of_spark(incidents.turbine_incidents(spark, sf001), incidents.INCIDENT_COLUMNS)
    assert sorted(got, key=repr) == sorted(plain_incidents(rows), key=repr) and len(got) > 100


def test_late_readings_extend_split_and_join_incidents(spark):
    def state(readings):
        rows = [("t", f"2025-06-0{day}T00:00:00", seq, status, 20.0, 1.0) for seq, (day, status) in enumerate(readings)]
        stored = spark.createDataFrame(rows, "PartitionKey string, Timestamp string, msg_seq long, Status string, WindSpeed double, GeneratedPower double")
        return [(r["started_at"].day, r["last_urgent_at"].day, r["ended_at"] and r["ended_at"].day) for r in incidents.incidents(stored).orderBy("incident_no").collect()]

    first = [(2, "URGENT"), (4, "URGENT"), (6, "HEALTHY"), (7, "URGENT")]
    assert state(first) == [(2, 4, 6), (7, 7, None)]
    assert state([*first, (5, "URGENT")]) == [(2, 5, 6), (7, 7, None)]
    assert state([*first, (3, "HEALTHY")]) == [(2, 2, 3), (4, 4, 6), (7, 7, None)]
    assert state([first[0], first[1], first[3]]) == [(2, 7, None)]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_product_history_matches_sql_and_covers_every_row_once(spark, request, folder):
    tables = request.getfixturevalue(folder)
    got = product_history.product_history(spark, tables)
    assert_same_rows(got, duck(tables, product_history.PRODUCT_HISTORY_SQL))
    covered = got.agg(F.sum(F.col("to_version") - F.col("from_version") + 1)).first()[0]
    assert covered == spark.read.parquet(f"{tables}/product_snapshots.parquet").select("id", "snapshot").distinct().count()


def test_periods_end_by_change_and_removal(spark):
    day = dt.datetime(2026, 1, 1)
    rows = [(1, day, "a", "A", None), (2, day, "a", "A", None), (3, day, "a", "A ", None), (4, day, "a", "A", None),
            (1, day, "b", None, "c"), (3, day, "b", None, "c"), (4, day, "b", None, "c")]
    got = product_history.periods(spark.createDataFrame(rows, schemas.PRODUCT_SNAPSHOTS))
    assert sorted(rows_of_spark(got, ["id", "from_version", "to_version", "ended_by"])) == [
        ("a", 1, 2, "change"), ("a", 3, 3, "change"), ("a", 4, 4, None), ("b", 1, 1, "removal"), ("b", 3, 4, None)]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_basket_affinity(spark, request, folder):
    tables = request.getfixturevalue(folder)
    held = defaultdict(set)
    for customer, ts, category in rows_of_spark(retail.load_transactions(spark, tables), ["customer", "ts", "category"]):
        if ts is not None and category is not None:
            held[customer, ts].add(category)
    single = Counter(c for basket in held.values() for c in basket)
    pairs = Counter(pair for basket in held.values() for pair in combinations(sorted(basket), 2))
    want = {(a, b): (n, n / single[a], n / single[b], n / single[a] / (single[b] / len(held))) for (a, b), n in pairs.items()}
    got = {(r[0], r[1]): r[2:] for r in rows_of_spark(baskets.basket_affinity(spark, tables), ["category_a", "category_b", "baskets", "share_of_a", "share_of_b", "lift"])}
    assert got.keys() == want.keys() and all(np.allclose(got[k], want[k], rtol=1e-12) for k in want)


def newton(x, y, penalty=0.005):
    """The least mean log loss plus penalty, by Newton's method."""
    x = np.column_stack([np.ones(len(x)), x])
    w, weight = np.zeros(x.shape[1]), np.array([0, *[2 * penalty] * (x.shape[1] - 1)])
    for _ in range(60):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve((x.T * (p * (1 - p))) @ x / len(x) + np.diag(weight), x.T @ (p - y) / len(x) + weight * w)
    return w


def test_churn_probabilities_match_another_solver(spark, sf001):
    got = churn.churn_prediction(spark, sf001).toPandas()
    lines = defaultdict(list)
    for customer, ts, revenue in rows_of_spark(retail.load_transactions(spark, sf001), ["customer", "ts", "total_revenue"]):
        if ts is not None:
            lines[customer].append((ts, revenue or 0.0))
    start, want = dt.datetime(2024, 3, 10), {}
    for customer, own in lines.items():
        if before := [x for x in own if x[0] < start]:
            latest = max(ts for ts, _ in before)
            want[customer] = ((start.date() - latest.date()).days, len(before), round(sum(r for _, r in before), 2),
                              not any(start <= ts < start + dt.timedelta(days=90) for ts, _ in own))
    assert {r.customer: (r.recency, r.frequency, round(r.monetary, 2), r.churned) for r in got.itertuples()} == want

    train = got[got.split == "train"]
    x = train[list(churn.FEATURES)].astype(float)
    assert train.churned.nunique() == 2
    w = newton(((x - x.mean()) / x.std()).to_numpy(), train.churned.to_numpy().astype(float))
    every = ((got[list(churn.FEATURES)] - x.mean()) / x.std()).astype(float).to_numpy()
    assert np.allclose(got.churn_probability, 1 / (1 + np.exp(-(w[0] + every @ w[1:]))), atol=1e-6)


@pytest.mark.parametrize("churned,want", [(True, 1.0), (False, 0.0)])
def test_churn_with_a_single_label_gives_its_share(spark, churned, want):
    rows = spark.createDataFrame([(f"c{i}", i, 5, 1.0 * i, churned) for i in range(9)], "customer string, recency int, frequency long, monetary double, churned boolean")
    assert {r[0] for r in rows.select(churn.churn_probability(churn.fit_churn(rows))).collect()} == {want}


def test_archive_from_a_source_that_is_no_folder(spark, tmp_path):
    path, checkpoint = str(tmp_path / "archive"), str(tmp_path / "checkpoint")
    for least in (1, 100):
        ticks = message_stream(spark, "rate", {"rowsPerSecond": "50"})
        messages = ticks.select(F.col("value").alias("msg_seq"), F.col("timestamp").alias("enqueued_at"), F.col("value").cast("string").alias("body"))
        query = archive.start_archive(messages, path, checkpoint, available_now=False, interval="1 second")
        for _ in range(60):
            time.sleep(1)
            if (tmp_path / "archive" / "_spark_metadata").exists() and archive.archived_messages(spark, path).count() >= least:
                break
        query.stop()
        query.awaitTermination()
    stored = sorted(r["msg_seq"] for r in archive.archived_messages(spark, path).collect())
    assert stored == list(range(len(stored))) and len(stored) >= 100
