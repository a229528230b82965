"""Exact deduplication by sorting contents.

Sampled splitters range-partition the normalised texts, an external sort puts equal texts next
to each other, and neighbours are compared in full.  Copies of a text that would crowd one
task are spread over several by a salt; their parts are merged afterwards by content digest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidelake.llm.expressions import fold_ascii
from tidelake.session import shared_root
from tidelake.sources.tables import read_table

#: Copies of one text are split into parts of about this many bytes.
PART_BYTES = 16 << 20
#: So many texts at most are split, those with the most bytes; the list is broadcast (under 2 MB).
CROWDS = 100_000


def equal_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", keep: str = "smallest",
                part_bytes: int = PART_BYTES) -> DataFrame:
    """One row per document with the copy that stays for its text.

    Texts are equal when identical after lower-casing A-Z; null counts as empty.  Returns the id,
    ``keep_id`` (the ``smallest`` or ``largest`` id of the equal texts), ``group_size``, ``kept``
    and ``text_sha256`` of the normalised text.  Rows that repeat an id are counted as copies and
    marked alike.  Null ids never win over others.
    """
    shared_root(docs.sparkSession)
    chosen = {"smallest": F.min, "largest": F.max}[keep]
    rows = docs.select(F.col(id_column).alias("id"), fold_ascii(F.col(text_column)).alias("content"))
    # lower() also folds other letters, so equal contents always share this hash
    lowered = F.lower(F.coalesce(F.col(text_column), F.lit("")))
    crowds = (docs.select(F.xxhash64(lowered).alias("hash"), F.octet_length(lowered).alias("bytes"))
              .groupBy("hash").agg(F.sum(F.col("bytes") + 16).alias("bytes"))
              .filter(F.col("bytes") > part_bytes).orderBy(F.desc("bytes"), "hash").limit(CROWDS)
              .select("hash", F.ceil(F.col("bytes") / part_bytes).alias("parts")))
    salted = (rows.withColumn("hash", F.xxhash64(F.lower("content")))
              .join(F.broadcast(crowds), "hash", "left")
              .select("id", "content", "hash", F.substring("content", 1, 16).alias("start"), F.col("parts").isNotNull().alias("split"),
                      F.coalesce(F.pmod(F.xxhash64("id"), "parts"), F.lit(0)).alias("part")))
    # splitters are sampled from the start and hash of contents, as whole texts would crowd the driver;
    # contents that are equal in both are still told apart in full
    places = ["start", "hash", "part"]
    equal = Window.partitionBy(*places, "content")
    compared = (salted.repartitionByRange(*places)
                .select("id", "split", "part", chosen("id").over(equal).alias("keep_id"),
                        F.count(F.lit(1)).over(equal).alias("group_size"), F.sha2("content", 256).alias("digest"))
                .checkpoint())
    whole = (compared.filter("split").groupBy("digest", "part").agg(F.first("keep_id").alias("keep_id"), F.first("group_size").alias("group_size"))
             .groupBy("digest").agg(chosen("keep_id").alias("whole_id"), F.sum("group_size").alias("whole_size")))
    keep_id = F.coalesce("whole_id", "keep_id")
    return (compared.join(F.broadcast(whole), "digest", "left")
            .select(F.col("id").alias(id_column), keep_id.alias("keep_id"),
                    F.coalesce("whole_size", "group_size").alias("group_size"),
                    F.col("id").eqNullSafe(keep_id).alias("kept"), F.col("digest").alias("text_sha256")))


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays, the one with the largest doc_id."""
    return equal_texts(read_table(spark, tables_dir, "documents"), keep="largest")
