"""A blocked Bloom filter made of built-in expressions.

Each key sets four bits of one 64-bit block, so that a test reads one array element.  The
filter has a fixed upper size; a longer key list only raises the share of false positives,
which callers remove with an exact join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS_PER_KEY = 16
#: 8 MB at most, whatever the number of keys.
MAX_BLOCKS = 1 << 20


def _mask(key_hash: Column) -> Column:
    """Four bits of a block, chosen by the top 24 bits of the hash."""
    mask = F.lit(0).cast("long")
    for shift in (40, 46, 52, 58):
        bit = F.shiftrightunsigned(key_hash, shift).bitwiseAND(F.lit(63).cast("long")).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit))
    return mask


class BlockedBloomFilter:
    """Membership test for 64-bit hashes: never a false negative, few false positives."""

    def __init__(self, hashes: DataFrame, column: str):
        keys = hashes.select(F.col(column).alias("key"))
        needed = keys.count() * BITS_PER_KEY // 64 + 1
        self.blocks = min(MAX_BLOCKS, 1 << needed.bit_length())
        filled = keys.groupBy(self._block(F.col("key")).alias("id")).agg(F.bit_or(_mask(F.col("key"))).alias("bits"))
        everywhere = hashes.sparkSession.range(self.blocks).join(filled, "id", "left")
        packed = everywhere.agg(F.sort_array(F.collect_list(F.struct("id", F.coalesce("bits", F.lit(0)).alias("bits")))).alias("all"))
        self._words = packed.select(F.col("all.bits"))

    def _block(self, key_hash: Column) -> Column:
        return key_hash.bitwiseAND(F.lit(self.blocks - 1).cast("long"))

    def might_contain(self, key_hash: Column) -> Column:
        mask = _mask(key_hash)
        return F.get(self._words.scalar(), self._block(key_hash).cast("int")).bitwiseAND(mask) == mask


def drop_listed(rows: DataFrame, key: Column, listed: DataFrame) -> DataFrame:
    """``rows`` whose 64-bit ``key`` is not in ``listed`` (one column of keys, written or checkpointed).

    Only rows that the filter can't clear are shuffled for the exact join.
    """
    column = listed.columns[0]
    suspects = BlockedBloomFilter(listed, column)
    maybe = suspects.might_contain(key)
    keyed = rows.filter(maybe).withColumn("__listed", key)
    cleared = keyed.join(listed, keyed["__listed"] == listed[column], "left_anti").drop("__listed")
    return rows.filter(~maybe).unionByName(cleared)
