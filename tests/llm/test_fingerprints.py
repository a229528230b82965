"""Fingerprint differences against plain multisets of paragraphs."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tidelake.llm import fingerprints


def test_differences_are_recovered_whole_at_every_size(spark):
    rng = random.Random(2)
    words = ["amber", "basin", "cold", "felt", "\nislet", "north,", "shore.", "Éclat", "漢字"]

    def text(n):
        return " ".join(rng.choice(words) + str(rng.randint(0, 40)) * rng.randint(0, 1) for _ in range(n))

    rows = []
    for i in range(300):
        old = text(rng.choice([1, 5, 40, 400]))
        cut = rng.randint(0, len(old))
        rows.append((i, old, rng.choice([old, old[:cut] + text(9), old[:cut], text(30), "", None])))
    rows += [(None, None, None), (None, None, None), (7, "one word", text(20_000)), (8, "a d " * 900, "a d " * 700)]
    docs = spark.createDataFrame(rows, "text_likeness long, text string, version string")
    got = fingerprints.compare_versions(docs, "text", "version").collect()

    split = re.compile(fingerprints.PARAGRAPH_END)
    want = []
    for key, old, new in rows:
        a, b = (Counter(split.split(x or "")) for x in (old, new))
        want.append((key, (a - b).total(), (b - a).total(), round(2 * (a & b).total() / (a.total() + b.total()), 9), (old or "") == (new or "")))
    found = [(r["text_likeness"], len(r["version_removed"]), len(r["version_added"]), round(r["version_likeness"], 9),
              r["text_fingerprint"] == r["version_fingerprint"]) for r in got]
    assert sorted(found, key=repr) == sorted(want, key=repr)


def test_recovered_digests_name_the_paragraphs(spark):
    docs = spark.createDataFrame([("first\nsecond\nthird", "first\nnew\nthird\nlast")], "text string, version string")
    row = fingerprints.compare_versions(docs, "text", "version").first()
    digests = spark.createDataFrame([("second",), ("new",), ("last",)], "p string").select("p", F.xxhash64("p").alias("d"))
    digest = {r["p"]: r["d"] for r in digests.collect()}
    assert row["version_removed"] == [digest["second"]] and set(row["version_added"]) == {digest["new"], digest["last"]}


def test_an_empty_table_gives_no_rows(spark):
    assert fingerprints.compare_versions(spark.createDataFrame([], "id long, a string, b string"), "a", "b").count() == 0
