"""Telemetry decoding and reports against a plain-Python decoder over the same messages."""

from __future__ import annotations

import json
import math

import pandas as pd
import pytest

from tidelake.plans import telemetry as t
from tidelake.sources import schemas
from tidelake.sources.streams import file_stream
from tidelake.streaming import telemetry as stream

from conftest import assert_same_rows, duck

NUMBERS = (int, float)


def python_decode(body):
    """Reference decoder: returns (DeviceId, Timestamp, WindSpeed, GeneratedPower, TurbineSpeed, error)."""
    nothing = (None,) * 5
    if body is None or body.strip() == "null":
        return nothing + ("null_body",)
    try:
        pairs = json.loads(body, object_pairs_hook=lambda p: ("obj", p))
    except ValueError:
        return nothing + ("malformed",)
    if not (isinstance(pairs, tuple) and pairs[0] == "obj"):
        return nothing + ("malformed",)
    fields = {}
    for k, v in pairs[1]:
        fields[k.lower()] = v
    ts, dev = fields.get("timestamp", None), fields.get("deviceid", None)
    if not isinstance(ts, str):
        return nothing + ("missing_timestamp",)
    if not isinstance(dev, str):
        return nothing + ("missing_device",)
    values = []
    for name in ("windspeed", "generatedpower", "turbinespeed"):
        if name not in fields:
            values.append(0.0)
            continue
        v = fields[name]
        if isinstance(v, bool) or not isinstance(v, NUMBERS) or not math.isfinite(float(v)):
            return nothing + ("bad_measure",)
        values.append(float(v))
    return (dev, ts, *values, None)


def expected_decoded(tables):
    msgs = duck(tables, "SELECT msg_seq, enqueued_at, body FROM turbine_messages")
    rows = [(m, e, *python_decode(b)) for m, e, b in msgs.itertuples(index=False, name=None)]
    return pd.DataFrame(rows, columns=["msg_seq", "enqueued_at", "DeviceId", "Timestamp", "WindSpeed",
                                       "GeneratedPower", "TurbineSpeed", "error"])


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_decode_and_reports_match_python(spark, request, folder):
    tables = request.getfixturevalue(folder)
    want = expected_decoded(tables)
    assert_same_rows(t.telemetry_decode(spark, tables), want, t.DECODED_COLUMNS)
    valid = want[want.error.isna()].copy()
    valid["Status"] = ["URGENT" if w > 15 and p < 5 else "HEALTHY"
                       for w, p in zip(valid.WindSpeed, valid.GeneratedPower)]
    assert_same_rows(t.turbine_health_status(spark, tables), valid,
                     ["msg_seq", "DeviceId", "Timestamp", "WindSpeed", "GeneratedPower", "Status"])
    valid["PartitionKey"] = valid.DeviceId
    valid["RowKey"] = valid.Timestamp.str.replace(":", "-")
    stored = valid.sort_values("msg_seq").drop_duplicates(["PartitionKey", "RowKey"], keep="first")
    assert_same_rows(t.turbine_stored_table(spark, tables), stored, t.STORED_COLUMNS)
    encoded = {r.msg_seq: json.loads(r.value) for r in t.telemetry_encode(spark, tables).collect()}
    assert len(encoded) == len(valid)
    for row in valid.itertuples():
        assert list(encoded[row.msg_seq]) == ["DeviceId", "Timestamp", "WindSpeed", "GeneratedPower", "TurbineSpeed"]
        assert encoded[row.msg_seq]["WindSpeed"] == row.WindSpeed
    daily = {r.day: tuple(r)[1:] for r in t.turbine_daily_health(spark, tables).collect()}
    want_days = {}
    stored_seq = set(stored.msg_seq)
    for row in want.itertuples():
        day = row.enqueued_at.date()
        m, rj, rp, st, al = want_days.get(day, (0, 0, 0, 0, 0))
        if row.error is not None and not (isinstance(row.error, float) and math.isnan(row.error)):
            rj += 1
        elif row.msg_seq in stored_seq:
            st += 1
            al += int(row.WindSpeed > 15 and row.GeneratedPower < 5)
        else:
            rp += 1
        want_days[day] = (m + 1, rj, rp, st, al)
    assert daily == want_days


def test_edge_cases():
    # made-up telemetry bodies for the test
    assert python_decode('{"deviceId": "d", "timestamp": "2025-06-01T08:15:00Z", "windSpeed": 20}') == \
        ("d", "2025-06-01T08:15:00Z", 20.0, 0.0, 0.0, None)


def test_spark_edge_cases(spark, tmp_path):
    # made-up telemetry bodies covering the documented edge cases
    bodies = [
        (1, '{"DeviceId": "a", "Timestamp": "2025-06-01T08:15:00", "WindSpeed": 15.01, "GeneratedPower": 4.99, "TurbineSpeed": 20}'),
        (2, '{"DeviceId": "a", "Timestamp": "2025-06-01T08:16:00", "WindSpeed": 15, "GeneratedPower": 1, "TurbineSpeed": 20}'),
        (3, '{"DeviceId": "a", "Timestamp": "2025-06-01T08:17:00", "WindSpeed": 20, "GeneratedPower": 5}'),
        (4, '{"deviceid": "b", "TIMESTAMP": "2025-06-01T08:15:00Z", "windspeed": 20}'),
        (5, '{"DeviceId": "a", "Timestamp": "2025-06-01T08:16:00", "WindSpeed": 30, "GeneratedPower": 1}'),
        (6, '{"DeviceId": "a", "Timestamp": "2025-06-01T08:18:00", "WindSpeed": "30"}'),
        (7, 'null'), (8, None), (9, '[1]'), (10, '{"DeviceId": "a"'),
        (11, '{"DeviceId": "a", "deviceid": "z", "Timestamp": "not a date", "WindSpeed": NaN}'),
        (12, '{"DeviceId": "c", "Timestamp": "2025-05-30T00:00:00", "WindSpeed": 16, "GeneratedPower": 0.5, "extra": 1}'),
    ]
    import datetime as dt
    enq = dt.datetime(2025, 6, 1, 9, 0, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(i, enq, b) for i, b in bodies], schemas.TURBINE_MESSAGES)
    got = {r.msg_seq: (r.Status if r.error is None else r.error)
           for r in t.decode_telemetry(df).withColumn("Status", t.health_status()).collect()}
    assert got == {1: "URGENT", 2: "HEALTHY", 3: "HEALTHY", 4: "URGENT", 5: "URGENT", 6: "bad_measure",
                   7: "null_body", 8: "null_body", 9: "malformed", 10: "malformed", 11: "bad_measure",
                   12: "URGENT"}
    landing, root = str(tmp_path / "in"), str(tmp_path / "out")
    df.coalesce(1).write.parquet(f"{landing}/a")
    for _ in range(2):
        stream.start_telemetry(file_stream(spark, f"{landing}/*", schemas.TURBINE_MESSAGES), root,
                               str(tmp_path / "ck")).awaitTermination()
        df.coalesce(1).write.mode("overwrite").parquet(f"{landing}/replay")
    stored = {(r.PartitionKey, r.RowKey): r.Status for r in stream.stored_metrics(spark, root).collect()}
    assert stored[("a", "2025-06-01T08-16-00")] == "HEALTHY"
    alerts = sorted((r.DeviceId, r.Timestamp) for r in stream.outbox(spark, root).collect())
    assert alerts == [("a", "2025-06-01T08:15:00"), ("b", "2025-06-01T08:15:00Z"), ("c", "2025-05-30T00:00:00")]
    late = {r.PartitionKey: tuple(r)[1:] for r in t.late_readings(
        t.first_write_flags(t.metric_rows(t.decode_telemetry(df).filter("error is null"))).filter("stored")).collect()}
    assert late["c"] == (1, 1, 2 * 86400 + 9 * 3600) and late["a"][1] == 3


def test_rejects_by_reason_equal_pandas_counts(spark, sf001):
    decoded = t.decoded_messages(spark, sf001).select("enqueued_at", "error").toPandas()
    decoded["day"] = decoded["enqueued_at"].dt.date
    totals = decoded.groupby("day").size()
    want = {}
    for (day, reason), n in decoded.dropna(subset=["error"]).groupby(["day", "error"]).size().items():
        want[(day, reason)] = (n, totals[day])
    got = {(r["day"], r["reason"]): (r["rejected"], r["messages"], r["share"])
           for r in t.telemetry_rejects_by_reason(spark, sf001).collect()}
    assert set(got) == set(want) and len(want) > 0
    for key, (n, total) in want.items():
        assert got[key][:2] == (n, total) and got[key][2] == pytest.approx(n / total)


def test_windows_and_latest_status_with_late_tied_and_undated_readings(spark):
    # readings made up for the test: (turbine, time, status, wind, power, message number)
    rows = [("a", "2024-05-01T10:10:00Z", "HEALTHY", 10.0, 5.0, 1), ("a", "2024-05-01T11:00:00Z", "HEALTHY", 20.0, 7.0, 2),
            ("a", "2024-05-01T11:00:00Z", "URGENT", 30.0, None, 3), ("a", "2024-05-01T10:59:59Z", "URGENT", 40.0, 9.0, 4),
            ("a", "soon", "URGENT", 99.0, 9.0, 5), ("b", "soon", "URGENT", 99.0, 9.0, 6)]
    stored = spark.createDataFrame(rows, "PartitionKey string, Timestamp string, Status string, WindSpeed double, GeneratedPower double, msg_seq long")
    latest = t.latest_status(stored).collect()
    assert [(r["PartitionKey"], r["Status"], r["WindSpeed"], r["GeneratedPower"]) for r in latest] == [("a", "URGENT", 30.0, None)]
    windows = t.windowed_metrics(stored).orderBy("window_start").selectExpr(
        "PartitionKey", "hour(window_start)", "hour(window_end)", "readings", "urgent", "avg_wind", "avg_power", "max_wind").collect()
    assert [tuple(r) for r in windows] == [("a", 10, 11, 2, 1, 25.0, 7.0, 40.0), ("a", 11, 12, 2, 1, 25.0, 7.0, 30.0)]
