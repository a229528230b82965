"""Change capture, the upserted dimension and the resumable change consumer."""

from __future__ import annotations

import pytest

from tidelake.plans import products as p
from tidelake.sources import schemas

from conftest import assert_same_rows, duck

CASES = [
    (p.product_change_capture, p.PRODUCT_CHANGE_CAPTURE_SQL),
    (p.product_dimension_upsert, p.PRODUCT_DIMENSION_UPSERT_SQL),
    (p.product_change_consumer, p.PRODUCT_CHANGE_CONSUMER_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same_rows(job(spark, tables), duck(tables, sql))


def test_small_snapshots(spark, tmp_path):
    rows = [(1, None, "a", "A", "c1"), (1, None, "b", "B", "c1"), (1, None, "c", "C", "c2"),
            (2, None, "a", "A", "c1"), (2, None, "b", "B2", "c1"), (2, None, "d", None, "c3"),
            (3, None, "a", "a", "c1"), (3, None, "c", "C", "c2"), (3, None, "d", None, "c3")]
    snaps = spark.createDataFrame(rows, schemas.PRODUCT_SNAPSHOTS)
    changes = p.detect_changes(snaps)
    got = sorted(tuple(r) for r in changes.collect())
    assert got == [(1, "a", "A", "c1", "insert"), (1, "b", "B", "c1", "insert"), (1, "c", "C", "c2", "insert"),
                   (2, "b", "B2", "c1", "update"), (2, "d", None, "c3", "insert"),
                   (3, "a", "a", "c1", "update"), (3, "c", "C", "c2", "insert")]
    log = str(tmp_path / "log")
    p.append_changes(changes, log)
    p.append_changes(changes.filter("version = 2"), log)
    assert p.read_change_log(spark, log).count() == 7
    dim = None
    for v in (1, 2, 2, 3, 3):
        dim = p.merge_changes(dim, changes.filter(f"version = {v}"))
    final = {r.id: tuple(r) for r in dim.collect()}
    assert final["a"] == ("a", "a", "c1", 1, 3) and final["b"] == ("b", "B2", "c1", 1, 2)
    assert final["c"] == ("c", "C", "c2", 1, 3) and final["d"] == ("d", None, "c3", 2, 2)
