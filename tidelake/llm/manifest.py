"""A Merkle manifest of a dataset, and proofs of its rows by shared multiproofs.

Every row's digest is a leaf.  The leaves of each group (a language, a source) form a tree in which
runs of eight nodes become one; the groups' roots form one more tree, whose root stands for the
whole dataset.

To prove rows, every block of neighbouring leaves first works out which nodes it can't derive from its
own leaves, each once however many rows need it.  It fetches these in one join, derives the nodes
that its rows share, and then writes out each row's own proof.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelake.operators.ranking import global_rank
from tidelake.session import shared_root, work_dir

#: Nodes that become one.
RUN = 8
#: Levels that one task builds, and so leaves of a block: 8 ** 4.
LEVELS = 4
BLOCK = RUN ** LEVELS
#: The tree of the groups' roots; groups are numbered from 0.
TOP = -1

_NODE = "tree long, level int, position long, digest string"


def row_digest(*fields: Column) -> Column:
    """SHA-256 of a row's fields, each written as its byte count, a colon and its value; ``-`` if null."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts)), 256)


def _parent(digests: list[str]) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def _height(size: int) -> int:
    """Levels above the leaves of a tree with so many."""
    height = 0
    while size > 1:
        size, height = -(-size // RUN), height + 1
    return height


def _levels(size: int) -> Iterator[tuple[int, int]]:
    """Each level that has siblings to prove, with its number of nodes."""
    level = 0
    while size > 1:
        yield level, size
        size, level = -(-size // RUN), level + 1


def missing_nodes(positions: set[int], size: int) -> Iterator[tuple[int, int]]:
    """Level and position of every node that the leaves at ``positions`` need and can't derive, each once."""
    for level, width in _levels(size):
        runs = {position // RUN for position in positions}
        for run in runs:
            for position in range(run * RUN, min(run * RUN + RUN, width)):
                if position not in positions:
                    yield level, position
        positions = runs


class _Tree:
    """The part of a tree that a set of leaves and the missing nodes give."""

    def __init__(self, leaves: dict[int, str], fetched: dict[tuple[int, int], str], size: int):
        self.size, nodes = size, {(0, position): digest for position, digest in leaves.items()} | fetched
        known = set(leaves)
        self.above: dict[tuple[int, int], tuple[list[str], list[str]]] = {}
        for level, width in _levels(size):
            runs = {position // RUN for position in known}
            for run in runs:
                nodes[level + 1, run] = _parent([nodes[level, p] for p in range(run * RUN, min(run * RUN + RUN, width))])
            known = runs
        self.nodes, self.root = nodes, nodes[_height(size), 0]

    def siblings(self, position: int, level: int = 0) -> tuple[list[str], list[str]]:
        """For every level from here up the joined digests before and after the node on the way to the root."""
        if level == _height(self.size):
            return [], []
        if (level, position) not in self.above:
            start, width = position // RUN * RUN, -(-self.size // RUN ** level)
            before = "".join(self.nodes[level, p] for p in range(start, position))
            after = "".join(self.nodes[level, p] for p in range(position + 1, min(start + RUN, width)))
            upper = self.siblings(position // RUN, level + 1)
            found = [before, *upper[0]], [after, *upper[1]]
            if not level:
                return found  # of no use to others
            self.above[level, position] = found
        return self.above[level, position]


def _interior(leaves: DataFrame, path: str) -> int:
    """Write all nodes above ``leaves`` (``tree, size, position, digest``); returns how many parts there are."""
    spark = leaves.sparkSession
    highest = _height(leaves.agg(F.max("size")).first()[0] or 0)
    bottom, part = leaves.select("tree", "size", F.lit(0).alias("level"), "position", "digest"), 0

    def build(key: tuple, table: pa.Table) -> pa.Table:
        size, level = table["size"][0].as_py(), table["level"][0].as_py()
        found = dict(zip(table["position"].to_pylist(), table["digest"].to_pylist()))
        rows = []
        for up in range(level + 1, min(level + LEVELS, _height(size)) + 1):
            runs: dict[int, list[str]] = {}
            for position in sorted(found):
                runs.setdefault(position // RUN, []).append(found[position])
            found = {position: _parent(digests) for position, digests in runs.items()}
            rows += [(up, position, digest) for position, digest in found.items()]
        levels, positions, digests = zip(*rows) if rows else ((), (), ())
        return pa.table({"tree": pa.array([key[0].as_py()] * len(rows), pa.int64()), "size": pa.array([size] * len(rows), pa.int64()),
                         "level": pa.array(levels, pa.int32()), "position": pa.array(positions, pa.int64()), "digest": pa.array(digests, pa.string())})

    while part * LEVELS < highest:
        (bottom.groupBy("tree", F.floor(F.col("position") / BLOCK).alias("block")).applyInArrow(build, "size long, " + _NODE)
         .write.parquet(f"{path}/part={part}"))
        part += 1
        bottom = spark.read.parquet(f"{path}/part={part - 1}").filter(F.col("level") == part * LEVELS)
    return part


def _placed(rows: DataFrame, group: str, order: list[Column]) -> tuple[DataFrame, DataFrame]:
    """Rows with ``tree``, ``size`` and ``position``; the groups with ``tree`` and ``size``."""
    ranked = global_rank(rows, [F.col(group).asc_nulls_first(), *order], "rank")
    groups = ranked.groupBy(group).agg(F.min("rank").alias("first"), F.count(F.lit(1)).alias("size"))
    groups = global_rank(groups, [F.col(group).asc_nulls_first()], "tree").withColumn("tree", F.col("tree") - 1)
    named = groups.withColumnRenamed(group, "of")
    placed = ranked.join(named, F.col(group).eqNullSafe(F.col("of"))).withColumn("position", F.col("rank") - F.col("first"))
    return placed.drop("rank", "first", "of"), groups.select("tree", "size")


def prove(rows: DataFrame, group: str, order: str, digest: str = "leaf") -> DataFrame:
    """Build the manifest of ``rows`` and prove every row by it.

    ``digest`` has each row's leaf (see :func:`row_digest`); in a ``group``, leaves ascend by ``order``.  Returns
    all columns with ``subroot`` (the group's root), ``root``, and ``before`` and ``after``: for each level up to
    the root the joined digests of the siblings on either side (see :func:`fold`).  Null groups and ids
    come first.  Rows that are equal in both are ordered by leaf.  No rows give none.
    """
    spark = rows.sparkSession
    shared_root(spark)
    folder = work_dir(spark, "manifest")
    own = rows.columns
    kept = rows.select(F.struct(*own).alias("row"), F.col(group).alias("group"), F.col(order).alias("order"), F.col(digest).alias("digest"))
    placed, groups = _placed(kept, "group", [F.col("order").asc_nulls_first(), F.col("digest")])
    placed.select("row", "tree", "size", "position", "digest").write.parquet(f"{folder}/leaves")
    leaves = spark.read.parquet(f"{folder}/leaves")
    stored = [f"{folder}/interior/part={i}" for i in range(_interior(leaves, f"{folder}/interior"))]
    nodes = leaves.select("tree", F.lit(0).alias("level"), "position", "digest")
    if stored:
        nodes = nodes.unionByName(spark.read.parquet(*stored).select(*nodes.columns))

    # the groups' roots are the leaves of the top tree
    n_groups = groups.count()
    heights = F.lit(0)
    for level in range(1, 22):
        heights = heights + F.when(F.col("size") > RUN ** (level - 1), 1).otherwise(0)
    subroots = (groups.withColumn("level", heights).join(nodes.filter("position = 0"), ["tree", "level"])
                .select(F.lit(TOP).cast("long").alias("tree"), F.lit(n_groups).cast("long").alias("size"), F.col("tree").alias("position"), "digest"))
    subroots.write.parquet(f"{folder}/subroots")
    subroots = spark.read.parquet(f"{folder}/subroots")
    stored = [f"{folder}/top/part={i}" for i in range(_interior(subroots, f"{folder}/top"))]
    nodes = nodes.unionByName(subroots.select("tree", F.lit(0).alias("level"), "position", "digest"))
    if stored:
        nodes = nodes.unionByName(spark.read.parquet(*stored).select(*nodes.columns))

    block = F.floor(F.col("position") / BLOCK).alias("block")

    def ask(key: tuple, table: pa.Table) -> pa.Table:
        tree, part = (value.as_py() for value in key)
        asked = [(tree, *node) for node in missing_nodes(set(table["position"].to_pylist()), table["size"][0].as_py())]
        asked += [(TOP, *node) for node in missing_nodes({tree}, n_groups)]
        trees, levels, positions = zip(*asked) if asked else ((), (), ())
        return pa.table({"by": pa.array([tree] * len(asked), pa.int64()), "block": pa.array([part] * len(asked), pa.int64()),
                         "tree": pa.array(trees, pa.int64()), "level": pa.array(levels, pa.int32()), "position": pa.array(positions, pa.int64())})

    asked = leaves.select("tree", "size", "position").groupBy("tree", block).applyInArrow(ask, "by long, block long, tree long, level int, position long")
    fetched = asked.join(nodes, ["tree", "level", "position"])

    def expand(key: tuple, mine: pa.Table, others: pa.Table) -> pa.Table:
        tree = key[0].as_py()
        found: dict[bool, dict[tuple[int, int], str]] = {True: {}, False: {}}
        for node in others.to_pylist():
            found[node["tree"] == TOP][node["level"], node["position"]] = node["digest"]
        positions = mine["position"].to_pylist()
        own_tree = _Tree(dict(zip(positions, mine["digest"].to_pylist())), found[False], mine["size"][0].as_py())
        top = _Tree({tree: own_tree.root}, found[True], n_groups)
        upper = top.siblings(tree)
        proofs = [own_tree.siblings(position) for position in positions]
        columns = {"row": mine["row"], "subroot": pa.array([own_tree.root] * len(mine)), "root": pa.array([top.root] * len(mine))}
        return pa.table(columns | {name: pa.array([proof[i] + upper[i] for proof in proofs], pa.list_(pa.string())) for i, name in enumerate(("before", "after"))})

    schema = f"row {leaves.schema['row'].dataType.simpleString()}, subroot string, root string, before array<string>, after array<string>"
    again = spark.read.parquet(f"{folder}/leaves")  # as another table than the one that the nodes come from
    proved = (again.groupBy("tree", block).cogroup(fetched.groupBy(F.col("by"), F.col("block"))).applyInArrow(expand, schema))
    return proved.select("row.*", "subroot", "root", "before", "after")


def fold(leaf: Column) -> Column:
    """The root that a leaf and the ``before`` and ``after`` of its proof lead to."""
    steps = F.arrays_zip("before", "after")
    return F.aggregate(steps, leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))
