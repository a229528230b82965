"""Property tests: invariants that must hold for any input, drawn by Hypothesis."""

from __future__ import annotations

import datetime as dt
import re

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from tidelake.plans import retrieval as r
from tidelake.sources import schemas

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

# Bytes weighted towards line ends, spaces and Latin-1 letters, so edge cases come up often.
text_bytes = st.lists(st.sampled_from([b"\r", b"\n", b"\r\n", b" ", b"a", b"Z", b"7", b"\xe9", b"\xff", b"."]),
                      max_size=1800).map(b"".join)


@SETTINGS
@given(contents=st.lists(text_bytes, min_size=1, max_size=4))
def test_chunks_reassemble_the_text(spark, contents):
    day = dt.datetime(2026, 1, 1)
    files = spark.createDataFrame([(f"/p/f{i}.txt", day, len(c), c) for i, c in enumerate(contents)],
                                  schemas.BINARY_FILES)
    manifest = spark.createDataFrame([], schemas.DOC_MANIFEST)
    chunks = r.chunk_documents(r.document_texts(files, manifest)).collect()
    for i, c in enumerate(contents):
        mine = sorted((x for x in chunks if x["sourceFile"] == f"f{i}.txt"), key=lambda x: x["chunk_no"])
        text = re.sub("\r\n?", "\n", c.decode("latin-1"))
        assert "".join(x["content"] for x in mine) == text
        assert [x["chunk_no"] for x in mine] == list(range(len(mine)))
        assert all(len(x["content"]) == 800 for x in mine[:-1]) and all(0 < len(x["content"]) <= 800 for x in mine)


SCORES = [0.0, 0.5, 0.25, 1.0, 0.1234565]


def test_title_case_after_any_white_space(spark):
    from tidelake.functions.parsing import title_case
    names = ["ann\tlee", " jo  o'neil-SMITH", "", "é É"]
    got = [r[0] for r in spark.createDataFrame([(n,) for n in names], "n string").select(title_case("n")).collect()]
    assert got == ["Ann\tLee", " Jo  O'neil-smith", "", "É É"]


def test_csv_keeps_null_empty_and_marker_texts_apart(spark, tmp_path):
    from tidelake.sources.sinks import csv_sink, read_csv
    df = spark.createDataFrame([(1, None), (2, ""), (3, r"\N"), (4, r"\\N"), (5, 'a,"b"\n c '), (6, " ")], "i int, t string")
    back = read_csv(spark, csv_sink(df, str(tmp_path / "csv")), df.schema)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_email_addresses_in_any_script_are_masked(spark):
    from tidelake.functions.text import mask_emails
    # addresses made up for the test
    text = "o'neil@example.com, jörg@web.de and a@bücher.de."
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(mask_emails("t")).first()[0] == "[email], [email] and [email]."


def test_only_one_whole_json_object_is_accepted(spark):
    from tidelake.functions.json import json_entries
    bodies = ['{"a": 1}', ' {"a": 1}\n', '{"a": 1} xyz', '{"a": 1}{"a": 2}', "{'a': 1}", '{"a": 1}] xyz', "[]", "1", '{"a"', ""]
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, b string")
    accepted = [r[0] for r in df.filter(json_entries(df["b"]).isNotNull()).orderBy("i").collect()]
    assert accepted == [0, 1]


def test_store_takes_undated_partitions_after_dated_ones(spark, tmp_path):
    from tidelake.operators.keyed_store import BATCH_COL, insert_first_wins, read_store
    schema, path = "k string, n int, day string", str(tmp_path / "store")
    for batch_id, rows in enumerate([[("a", 1, "2025-06-01")], [("b", 1, "other"), ("a", 2, "2025-06-01")], [("b", 2, "other")]]):
        insert_first_wins(spark.createDataFrame(rows, schema), batch_id, path, ["k"], ["n"], "day")
    stored = read_store(spark, path, f"{schema}, {BATCH_COL} long")
    rows = stored.select("k", "n", "day", BATCH_COL).collect()
    assert sorted(map(tuple, rows)) == [("a", 1, "2025-06-01", 0), ("b", 1, "other", 1)]


def test_only_a_local_master_may_do_without_a_shared_folder():
    from tidelake.session import is_local
    assert is_local("local[*]") and is_local("local") and is_local("local[4,2]")
    assert not is_local("local-cluster[3,2,1024]") and not is_local("spark://host:7077") and not is_local("yarn")
