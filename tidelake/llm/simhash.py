"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

Every text becomes a 64-bit fingerprint of its word shingles; texts whose fingerprints differ in
few bits are linked.  A vantage-point tree splits the distinct fingerprints by their Hamming
distance from chosen points.  Each fingerprint lives in one leaf and, by the triangle
inequality, can only have neighbours in leaves whose boundary is within the link distance: it is
sent there as a probe.  Leaves are searched exactly, in parallel, with further splits inside.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.llm.components import connected
from tidelake.session import shared_root
from tidelake.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42

#: Fingerprints from which the upper levels of the tree are built.  The tree only routes: any tree
#: gives the same links, a worse one less evenly.
TREE_SAMPLE = 1 << 16
#: Fingerprints that a leaf task should hold; the task splits them further down to a block.
LEAF, BLOCK = 20_000, 1024


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a UTF-8 text's lower-cased word shingles, 0 for a text without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    shingles = zip(*(words[k:] for k in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=HASH_SEED), map(b" ".join, shingles)), ">u8")
    # so many rows at a time keep the unpacked bits small
    set_bits = sum(np.unpackbits(hashes[k:k + 65_536].view("u1").reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
                   for k in range(0, len(hashes), 65_536))
    return int.from_bytes(np.packbits(set_bits * 2 > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``id`` and ``fingerprint`` (64 bits as a signed long) of every document."""
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(text.as_py(), shingle_words) for text in batch["text"]], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(prints.view(np.int64))], ["id", "fingerprint"])

    return rows.mapInArrow(hashed, f"id {rows.schema['id'].dataType.simpleString()}, fingerprint long")


def _distance(points: np.ndarray, vantage: np.uint64) -> np.ndarray:
    return np.bitwise_count(points ^ vantage).astype(np.int16)


def _split(points: np.ndarray) -> tuple[np.uint64, int] | None:
    """A vantage point and radius that halve ``points``, or None where no distance separates them."""
    vantage = points[len(points) // 2]
    distances = _distance(points, vantage)
    radius = int(np.median(distances))
    if radius == distances.max():
        radius -= 1
    return (vantage, radius) if distances.min() <= radius else None


def _sides(members: np.ndarray, probes: np.ndarray, vantage: np.uint64, radius: int, bits: int):
    """Members and probes of the inner and the outer side.

    A pair that the boundary parts is found once, by the outer one's probe of the inner side.
    """
    inside, near = _distance(members, vantage), _distance(probes, vantage)
    crossing = members[(inside > radius) & (inside <= radius + bits)]
    return ((members[inside <= radius], np.concatenate([crossing, probes[near <= radius + bits]])),
            (members[inside > radius], probes[near > radius - bits]))


def _grow(sample: np.ndarray, leaves: int) -> tuple | None:
    """The upper levels of the tree: (vantage, radius, inner, outer), None for a leaf."""
    split = _split(sample) if leaves > 1 and len(sample) > 1 else None
    if split is None:
        return None
    inside = _distance(sample, split[0]) <= split[1]
    return *split, _grow(sample[inside], leaves // 2), _grow(sample[~inside], leaves // 2)


def _route(tree: tuple | None, members: np.ndarray, probes: np.ndarray, bits: int, leaf: int = 1):
    """Each leaf's number with the members and probes that belong there."""
    if not len(members) and not len(probes):
        return
    if tree is None:
        yield leaf, members, probes
        return
    vantage, radius, inner, outer = tree
    for side, (own, visiting) in enumerate(_sides(members, probes, vantage, radius, bits)):
        yield from _route((inner, outer)[side], own, visiting, bits, 2 * leaf + side)


def _labels(members: np.ndarray, bits: int) -> np.ndarray:
    """For each member the first member that it is linked with, directly or through others."""
    labels = np.arange(len(members))
    left = labels.copy()
    while len(left):
        start, left = left[0], left[1:]
        reached = np.array([start])
        while len(reached) and len(left):
            now, reached = reached[:BLOCK], reached[BLOCK:]
            close = (np.bitwise_count(members[now][:, None] ^ members[left][None, :]) <= bits).any(axis=0)
            if close.any():
                labels[left[close]] = start
                reached, left = np.concatenate([reached, left[close]]), left[~close]
    return labels


def _links(members: np.ndarray, probes: np.ndarray, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect all members and probes within ``bits`` of each other, without all pairs."""
    if not len(members):
        return
    split = _split(members) if len(members) > BLOCK else None
    if split:
        sides = _sides(members, probes, *split, bits)
        # where nearly everything is near the boundary, splitting saves nothing
        if max(len(own) + len(visiting) for own, visiting in sides) < 0.95 * (len(members) + len(probes)):
            for own, visiting in sides:
                yield from _links(own, visiting, bits)
            return
    labels = _labels(members, bits)
    linked = labels != np.arange(len(members))
    yield members[linked], members[labels[linked]]
    step = max(1, BLOCK * BLOCK // len(members))
    for k in range(0, len(probes), step):
        probe, member = np.nonzero(np.bitwise_count(probes[k:k + step, None] ^ members[None, :]) <= bits)
        pairs = np.unique(np.stack([probe, labels[member]]), axis=1)
        yield probes[k:k + step][pairs[0]], members[pairs[1]]


def linked_fingerprints(distinct: DataFrame, bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``bits`` of each other.

    ``distinct`` has one column of distinct fingerprints and should be checkpointed or written.
    """
    column = distinct.columns[0]
    leaves = 1 << max(0, math.ceil(math.log2(max(1, distinct.count()) / LEAF)))
    sample = distinct.orderBy(F.xxhash64(column)).limit(TREE_SAMPLE).toPandas()[column].to_numpy(np.int64).view(np.uint64)
    tree = _grow(sample, min(leaves, TREE_SAMPLE // 16))

    def routed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for leaf, members, probes in _route(tree, points, points[:0], bits):
                prints = np.concatenate([members, probes])
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(prints), leaf, np.int64)), pa.array(prints.view(np.int64)),
                                                  pa.array(np.arange(len(prints)) < len(members))], ["leaf", "print", "home"])

    def searched(leaf: pd.DataFrame) -> pd.DataFrame:
        prints, home = leaf["print"].to_numpy(np.int64).view(np.uint64), leaf["home"].to_numpy(bool)
        found = [*_links(np.sort(prints[home]), prints[~home], bits), (prints[:0], prints[:0])]
        a, b = (np.concatenate(side).view(np.int64) for side in zip(*found))
        return pd.DataFrame({"a": a, "b": b})

    return (distinct.mapInArrow(routed, "leaf long, print long, home boolean")
            .groupBy("leaf").applyInPandas(searched, "a long, b long"))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle_words: int = SHINGLE_WORDS, bits: int = MAX_BITS) -> DataFrame:
    """Every document's fingerprint and the smallest id of its group of near-duplicates.

    Fingerprints link at ``bits`` or fewer differing bits, and groups are closed over links.
    Texts without words, null ones too, have fingerprint zero and link like any other.  Repeated
    rows come back each; a group with null ids only has a null ``component_id``.
    """
    shared_root(docs.sparkSession)
    prints = fingerprints(docs, id_column, text_column, shingle_words).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("first_id")).checkpoint()
    roots = connected(linked_fingerprints(distinct.select("fingerprint"), bits))
    placed = (distinct.join(roots, distinct["fingerprint"] == roots["node"], "left")
              .select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")))
    first = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    # only groups of several fingerprints need more than the fingerprint's own first id
    groups = placed.join(first, "root").select("fingerprint", "component_id")
    return (prints.join(groups, "fingerprint")
            .select(F.col("id").alias(id_column), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its fingerprint and near-duplicate group."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
