"""Proportional stratified interleaving: shards that all match the corpus mixture.

Rows are shuffled with a seed within their source and ranked.  The rank as a fraction of the
source's size spreads every source evenly over [0, 1]; sorting all rows by it interleaves the
sources in proportion, and equal cuts of that order give every shard the same mixture, to
within about one row of each source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.operators.ranking import global_rank
from tidelake.session import shared_root
from tidelake.sources.tables import read_table

SHARDS = 16
SEED = 20_240_501


def interleave(rows: DataFrame, shards: int, stratum: str = "source", id_column: str = "doc_id",
               seed: int = SEED) -> DataFrame:
    """Append ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0) to narrow ``rows``.

    Shard sizes differ by one row at most.  A null stratum is a stratum of its own, a null id is
    shuffled like any other, and repeated rows each take a slot.  ``rows`` should hold ids and
    measures, not texts: they are sorted twice.  ``shard`` and ``slot`` replace columns of those
    names.
    """
    shared_root(rows.sparkSession)
    dealt = F.xxhash64(F.col(id_column), F.lit(seed))
    named = [c for c in rows.columns if c not in ("shard", "slot")]
    kept = F.struct(*[F.col(c) for c in named])
    base = rows.select(F.col(stratum).alias("__stratum"), dealt.alias("__dealt"), F.col(id_column).alias("__id"),
                       kept.alias("__row"))
    ranked = global_rank(base, [F.col("__stratum"), F.col("__dealt"), F.col("__id")], "__rank")
    strata = (ranked.groupBy("__stratum").agg(F.min("__rank").alias("__first"), F.count(F.lit(1)).alias("__size"))
              .withColumnRenamed("__stratum", "__of"))
    fraction = (F.col("__rank") - F.col("__first") + 0.5) / F.col("__size")
    spread = (ranked.join(strata, F.col("__stratum").eqNullSafe(F.col("__of")))
              .select(fraction.alias("__fraction"), "__dealt", "__id", "__row"))
    placed = global_rank(spread, [F.col("__fraction"), F.col("__dealt"), F.col("__id")], "__place")
    total = F.lit(ranked.count()).cast("long")
    place = F.col("__place") - 1
    shard = F.call_function("div", place * shards, total)
    first = F.call_function("div", shard * total + (shards - 1), F.lit(shards))
    return placed.select("__row.*", shard.cast("int").alias("shard"), (place - first).alias("slot"))


def write_shards(docs: DataFrame, placed: DataFrame, path: str, id_column: str = "doc_id") -> None:
    """Write the documents as one folder per shard, in slot order; ids must be unique."""
    places = placed.select(id_column, "shard", "slot")
    rows = docs.drop("shard", "slot").join(places, id_column)
    (rows.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Put every document into one of 16 shards of equal row counts and equal source mixture.

    ``size`` is the text's UTF-8 length plus 1 and ``text_crc32`` its checksum; a null text counts
    as empty.  The law of this method is equal row counts, so ``grown_shard`` (where a row would
    move if a shard were added) is null.
    """
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, tables_dir, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    # the first sort reads its input twice; the texts should be read once
    rows = interleave(rows.checkpoint(), SHARDS)
    return rows.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                       F.lit(None).cast("int").alias("grown_shard"))
