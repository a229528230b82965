"""Sensor export, refinement, summaries, ad hoc SQL and the deduplicating daily stream."""

from __future__ import annotations

import datetime as dt

import pytest

from tidelake.plans import sensors
from tidelake.sources import schemas
from tidelake.sources.streams import file_stream
from tidelake.streaming import sensor_alerts

from conftest import assert_same_rows, duck

CASES = [
    (sensors.sensor_raw_export, sensors.SENSOR_RAW_EXPORT_SQL),
    (sensors.sensor_refinement, sensors.SENSOR_REFINEMENT_SQL),
    (sensors.sensor_event_summary, sensors.SENSOR_EVENT_SUMMARY_SQL),
    (sensors.sensor_glob_count, sensors.SENSOR_GLOB_COUNT_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same_rows(job(spark, tables), duck(tables, sql))


def test_refinement_is_idempotent(spark, odd):
    first = sensors.sensor_refinement(spark, odd)
    second = sensors.sensor_refinement(spark, odd)
    assert first.exceptAll(second).count() == 0 and second.exceptAll(first).count() == 0


def test_stream_counts_copies_once_across_batches_and_restarts(spark, tmp_path):
    rows = [
        (1, "2024-01-01T10:00:00", "d1", 20.0, 40.0, "OK"),
        (2, "2024-01-01 11:00:00", "d1", 21.0, 41.0, "ALERT"),
        (3, "2024-01-02", "d2", None, None, "ALERT"),
        (4, "not-a-time", "d2", 22.0, 42.0, "OK"),
        (5, None, "d2", 22.0, 42.0, "OK"),
    ]
    landing, store, ckpt = str(tmp_path / "in"), str(tmp_path / "store"), str(tmp_path / "ckpt")
    batches = [rows[:3], [rows[0], rows[3]], [rows[1], rows[4], (6, "2023-12-31T23:59:59", "d1", 1.0, 1.0, "ok")]]
    for i, batch in enumerate(batches):
        spark.createDataFrame(batch, schemas.SENSOR_READINGS).coalesce(1).write.parquet(f"{landing}/b{i}")
        stream = file_stream(spark, f"{landing}/b*", schemas.SENSOR_READINGS, max_files_per_trigger=1)
        sensor_alerts.start_distinct_readings(stream, store, ckpt).awaitTermination()
    got = {(r.device_id, r.window_start): (r.readings, r.alerts)
           for r in sensor_alerts.sensor_windowed_alerts(spark, store).collect()}
    assert got == {("d1", dt.datetime(2024, 1, 1)): (2, 1), ("d2", dt.datetime(2024, 1, 2)): (1, 1),
                   ("d1", dt.datetime(2023, 12, 31)): (1, 0)}
