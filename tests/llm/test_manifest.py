"""Manifest roots and proofs against trees built in plain Python."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from tidelake.llm import manifest


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def tree(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """The root, and for each leaf the siblings of every level."""
    paths, at, nodes = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            run = nodes[i // 8 * 8:i // 8 * 8 + 8]
            path.append("".join(run[:i % 8] + run[i % 8 + 1:]))
        nodes = [sha("".join(nodes[k:k + 8])) for k in range(0, len(nodes), 8)]
        at = [i // 8 for i in at]
    return nodes[0], paths


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 8, None: 9}, {"b": 4200, "a": 65, "c": 1, None: 3}, {f"g{i:02d}": 2 for i in range(20)}])
def test_roots_and_proofs(spark, sizes):
    rows = [(i, group, i % 5 == 0) for group, n in sizes.items() for i in range(n)]
    leaves = spark.createDataFrame(rows, "root_id long, tree string, changed boolean").withColumn("leaf", manifest.row_digest(F.col("root_id"), F.col("tree")))
    received = F.when(F.col("changed"), F.sha2("leaf", 256)).otherwise(F.col("leaf"))
    got = manifest.prove(leaves, "tree", "root_id").withColumn("folded", manifest.fold(received)).collect()
    assert len(got) == len(rows)

    own = {}
    for group in sorted(sizes, key=lambda x: (x is not None, x or "")):
        digests = [sha(f"{len(str(i))}:{i}" + ("-" if group is None else f"{len(group)}:{group}")) for i in range(sizes[group])]
        own[group] = (digests, *tree(digests))
    root, upper = tree([subroot for _, subroot, _ in own.values()])
    for r in got:
        place = list(own).index(r["tree"])
        digests, subroot, paths = own[r["tree"]]
        assert (r["leaf"], r["subroot"], r["root"]) == (digests[r["root_id"]], subroot, root)
        assert [a + b for a, b in zip(r["before"], r["after"])] == paths[r["root_id"]] + upper[place]
        assert (r["folded"] == root) != r["changed"]


def test_missing_nodes_are_the_fewest(spark):
    assert set(manifest.missing_nodes({0, 3, 9}, 70)) == {(0, i) for i in (1, 2, 4, 5, 6, 7, 8, *range(10, 16))} | {(1, i) for i in range(2, 8)} | {(2, 1)}
    assert not list(manifest.missing_nodes(set(range(70)), 70))


def test_null_and_repeated_rows_and_an_empty_table(spark):
    leaves = spark.createDataFrame([(None, None), (1, None), (1, None), (None, "x"), (None, "x")], "id long, lang string")
    leaves = leaves.withColumn("leaf", manifest.row_digest(F.col("id"), F.col("lang")))
    got = manifest.prove(leaves, "lang", "id").withColumn("folded", manifest.fold(F.col("leaf"))).collect()
    assert len(got) == 5 and all(r["folded"] == r["root"] for r in got)
    assert manifest.prove(leaves.limit(0), "lang", "id").count() == 0
