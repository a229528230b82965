"""Quality selection by importance resampling.

Two generative models of hashed word n-grams are counted: one over all documents, one over
those labelled good.  A document's importance is how much likelier the good model makes it, and
Gumbel noise turns taking the top k into sampling in proportion to importance.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.llm.bloom import drop_listed
from tidelake.llm.expressions import document_key
from tidelake.llm.labels import labelled_sample
from tidelake.operators.ranking import global_rank
from tidelake.session import shared_root
from tidelake.sources.tables import read_table

BUCKETS = 1 << 16
#: Labelled documents that the good model and the cut are fitted on.
LABELLED_ROWS = 20_000
#: Importances are those of a text of so many n-grams, so that long texts don't outweigh all noise;
#: texts are taken to have ``PRIOR`` more n-grams that say nothing.
NOMINAL, PRIOR = 500, 50
SEED = 7
#: Words whose hashes each task remembers, about 40 MB.
REMEMBERED_WORDS = 200_000
_TOKENS = re.compile(r"\w+|[^\w\s]+")


class _Features:
    """Buckets of a text's single words and word pairs; punctuation counts as words."""

    def __init__(self):
        self._known: dict[str, bytes] = {}

    def __call__(self, text: str | None) -> np.ndarray:
        words = (text or "").split()
        if len(self._known) > REMEMBERED_WORDS:
            self._known = {}
        known = self._known
        for word in set(words).difference(known):
            known[word] = np.array([zlib.crc32(part.encode()) for part in _TOKENS.findall(word.lower())], np.uint32).tobytes()
        hashes = np.frombuffer(b"".join(map(known.__getitem__, words)), np.uint32).astype(np.int64)
        return np.concatenate([hashes, hashes[:-1] * 31 + hashes[1:]]) % BUCKETS


def importance(docs: DataFrame, good: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``key``, ``id`` and ``importance`` of every document.

    ``good`` has the ids, few enough to broadcast, whose texts make up the target model; the raw
    model counts all texts.  A text without words has importance 0.
    """
    rows = (docs.select(F.col(id_column).alias("id"), document_key(id_column, text_column).alias("key"), F.col(text_column).alias("text"))
            .join(F.broadcast(good.select("id", F.lit(True).alias("good"))), "id", "left"))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, counts = _Features(), np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            for text, is_good in zip(batch["text"], batch["good"]):
                found = np.bincount(features(text.as_py()), minlength=BUCKETS)
                counts[0] += found
                if is_good.as_py():
                    counts[1] += found
        seen = np.flatnonzero(counts[0])
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (seen, *counts[:, seen])], ["bucket", "everywhere", "target"])

    totals = (rows.select("text", "good").mapInArrow(counted, "bucket long, everywhere long, target long")
              .groupBy("bucket").agg(F.sum("everywhere"), F.sum("target")).collect())
    models = np.ones((2, BUCKETS))
    for bucket, *counts in totals:
        models[:, bucket] += counts
    raw, target = np.log(models / models.sum(axis=1, keepdims=True))
    ratio = docs.sparkSession.sparkContext.broadcast(target - raw)

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = _Features()
        for batch in batches:
            weights = []
            for text in batch["text"]:
                found = features(text.as_py())
                weights.append(NOMINAL * float(ratio.value[found].sum()) / (len(found) + PRIOR))
            yield pa.RecordBatch.from_arrays([batch["key"], batch["id"], pa.array(weights, pa.float64())], ["key", "id", "importance"])

    return rows.select("key", "id", "text").mapInArrow(weighed, f"key long, id {rows.schema['id'].dataType.simpleString()}, importance double")


def _cut(weights: np.ndarray, labels: np.ndarray) -> float:
    """The importance that parts good from bad labelled documents with the smallest sum of both error rates."""
    order = np.argsort(weights)
    weights, good = weights[order], labels[order] == 1
    lost = np.concatenate([[0], np.cumsum(good)]) / max(1, good.sum())
    left = 1 - np.concatenate([[0], np.cumsum(~good)]) / max(1, (~good).sum())
    edges = np.concatenate([[-np.inf], weights])
    return float(np.nextafter(edges[np.argmin(lost + left)], np.inf))


def select_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   seed: int = SEED) -> DataFrame:
    """``key``, the id, ``importance`` and ``kept`` of every document.

    As many documents are drawn as lie above the importance that parts the labelled good from the
    bad.  Without good or without bad labels all are kept.  Texts without words, null ones too, are
    neither likely nor unlikely (importance 0).  Equal rows share their fate.
    """
    shared_root(docs.sparkSession)
    sample = labelled_sample(labels, "quality", LABELLED_ROWS, id_column=id_column).checkpoint()
    weighed = importance(docs, sample.filter("label = 1"), id_column, text_column).checkpoint()
    judged = weighed.join(F.broadcast(sample), "id").select("importance", "label").toPandas()
    fitted = judged["label"].nunique() == 2
    cut = _cut(judged["importance"].to_numpy(), judged["label"].to_numpy()) if fitted else float("-inf")
    # a uniform number in (0, 1) from the key, then standard Gumbel noise
    uniform = (F.shiftrightunsigned(F.xxhash64("key", F.lit(seed)), 11) + 0.5) / float(1 << 53)
    drawn = weighed.select("key", "id", "importance", (F.col("importance") - F.log(-F.log(uniform))).alias("draw"))
    wanted = weighed.filter(F.col("importance") >= cut).count()
    ranked = global_rank(drawn, [F.col("draw").desc(), F.col("key")], "rank")
    # equal rows have equal keys and draws; the last draw that fits decides for all of them
    last = ranked.filter(F.col("rank") == wanted).select("draw").first()
    kept = F.col("draw") >= last["draw"] if last else F.lit(False)
    return drawn.select("key", F.col("id").alias(id_column), "importance", kept.alias("kept"))


def without_rejected(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents that quality selection keeps, with all their columns."""
    rejected = select_quality(docs, labels, id_column, text_column).filter("not kept").select("key").distinct().checkpoint()
    return drop_listed(docs, document_key(id_column, text_column), rejected)


def selected_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ids of the documents that quality selection keeps, with their importance."""
    chosen = select_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    return chosen.filter("kept").select("doc_id", "importance")
