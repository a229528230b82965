"""Wind-file texts and readings against a plain-Python decoder of the same bytes."""

from __future__ import annotations

import os
import json
import math

import pandas as pd
import pytest

from tidelake.plans import windfiles as w
from tidelake.sources import schemas
from tidelake.sources.streams import file_stream
from tidelake.streaming import file_arrivals

from conftest import assert_same_rows, duck


def python_reading(content: bytes):
    try:
        text = content.decode("utf-8")
    except UnicodeDecodeError:
        return (None,) * 6 + ("not_utf8",)
    bad = (None,) * 6 + ("unreadable",)
    try:
        obj = json.loads(text.removeprefix("﻿"), object_pairs_hook=lambda p: ("obj", p))
    except ValueError:
        return bad
    if not (isinstance(obj, tuple) and obj[0] == "obj"):
        return bad
    fields = {}
    for k, v in obj[1]:
        fields[k.lower()] = v
    vals = []
    for m in ("windspeed", "generatedpower", "turbinespeed"):
        v = fields.get(m)
        if v is None:
            vals.append(None)
        elif isinstance(v, bool) or not isinstance(v, (int, float)) or not math.isfinite(float(v)):
            return bad
        else:
            vals.append(float(v))
    dev = fields.get("deviceid")
    dev = dev if isinstance(dev, str) else None
    ts = fields.get("timestamp")
    parsed = None
    if isinstance(ts, str):
        t = ts[:-1] if ts.endswith("Z") else ts
        try:
            parsed = pd.Timestamp(t) if len(t) == 19 and t[10] == "T" else None
            parsed = pd.to_datetime(t, format="%Y-%m-%dT%H:%M:%S") if parsed is not None else None
        except ValueError:
            parsed = None
    status = None
    if vals[0] is not None and vals[1] is not None:
        status = "URGENT" if vals[0] > 15 and vals[1] < 5 else "HEALTHY"
    return (dev, parsed, *vals, status, None)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_readings_match_python(spark, request, folder):
    tables = request.getfixturevalue(folder)
    files = duck(tables, "SELECT path, modificationTime, content FROM wind_files")
    rows = [(p, m, *python_reading(bytes(c))) for p, m, c in files.itertuples(index=False, name=None)]
    want = pd.DataFrame(rows, columns=w.READING_COLUMNS)
    assert_same_rows(w.wind_file_readings(spark, tables), want)
    texts = w.wind_file_texts(spark, tables).collect()
    by_key = {(p, m.replace(tzinfo=None) if m.tzinfo else m): bytes(c) for p, m, c in files.itertuples(index=False, name=None)}
    for r in texts:
        raw = by_key[(r.path, r.modificationTime)]
        try:
            assert r.text == raw.decode("utf-8") and r.error is None
        except UnicodeDecodeError:
            assert r.text is None and r.error == "not_utf8"


def test_arrival_stream_restarts_without_repeats(spark, tmp_path):
    import datetime as dt
    t0 = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)
    # made-up landed files, including a BOM, Latin-1 bytes and an empty file
    rows = [("/w/a.json", t0, 3, b'{ }'), ("/w/b.json", t0, 5, "﻿{}".encode()),
            ("/w/c.json", t0, 2, "é".encode("latin-1") + b"x"), ("/w/d.json", t0, 0, b"")]
    landing, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    for i, part in enumerate((rows[:2], rows[2:])):
        spark.createDataFrame(part, schemas.BINARY_FILES).coalesce(1).write.parquet(f"{landing}/chunk-{i}")
        file_arrivals.start_file_arrivals(file_stream(spark, f"{landing}/chunk-*", schemas.BINARY_FILES),
                                          out, ck).awaitTermination()
    got = {r.path: (r.text, r.error) for r in file_arrivals.arrivals(spark, out).collect()}
    assert got == {"/w/a.json": ("{ }", None), "/w/b.json": ("﻿{}", None), "/w/c.json": (None, "not_utf8"),
                   "/w/d.json": ("", None)}
