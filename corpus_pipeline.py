"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before kept and returns them with all their columns;
the last returns their places in the sequences.  Every stage's result is written to the shared
folder before the next begins, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.llm import decontamination, exact_dedup, packing, quality, simhash
from tidelake.llm.bloom import BlockedBloomFilter
from tidelake.llm.expressions import document_key
from tidelake.session import work_dir
from tidelake.sources.tables import read_table


def keep_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that importance resampling against the labelled good ones rejects."""
    return quality.without_rejected(docs, read_table(spark, tables_dir, "labels"))


def _ordered_key() -> Column:
    """Tells documents apart whose ids are missing or used twice; sorts by id, missing ones last."""
    return F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", document_key().alias("key"))


def _keep_once(docs: DataFrame, judged: DataFrame) -> DataFrame:
    """The documents that ``judged`` (``key`` and ``kept`` of every row) keeps, repeated rows once."""
    keys = (judged.groupBy("key").agg(F.bool_and("kept").alias("kept"), F.count(F.lit(1)).alias("n"))
            .filter("not kept or n > 1").checkpoint())
    # only rows that the filter can't clear are shuffled
    maybe = BlockedBloomFilter(keys, "key").might_contain(document_key())
    once = (docs.filter(maybe).withColumn("__key", document_key())
            .join(keys.filter("not kept").select(F.col("key").alias("__key")), "__key", "left_anti")
            .dropDuplicates(["__key"]).drop("__key"))
    return docs.filter(~maybe).unionByName(once)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of equal texts keep the document with the smallest id."""
    copies = exact_dedup.equal_texts(docs.select(_ordered_key().alias("id"), "text"), "id")
    return _keep_once(docs, copies.select("id.key", "kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near-duplicates keep the document with the smallest id."""
    groups = simhash.near_duplicates(docs.select(_ordered_key().alias("id"), "text"), "id")
    return _keep_once(docs, groups.select("id.key", (F.col("id.key") == F.col("component_id.key")).alias("kept")))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontamination.without_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents into sequences of at most 4096 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))


STAGES = [
    ("quality", keep_quality),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    folder = work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
