"""Vector search with any embedding model that the caller supplies.

A model turns a list of texts into as many vectors, all of one length.  It runs on the executors over
batches of texts, once for every chunk when the index is stored and once for every question.  The
stored vectors are searched exactly (:mod:`tidelake.operators.knn`).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType, StructField, StructType

from tidelake.operators.knn import exact_top_k
from tidelake.plans.retrieval import HIT_COLUMNS, RETRIEVAL_CTES, VECTOR_K, search_index
from tidelake.session import work_dir
from tidelake.sources.sinks import parquet_sink
from tidelake.sources.tables import typed_extract

Model = Callable[[list[str]], Sequence[Sequence[float]]]

#: Texts handed to a model at a time.
MODEL_BATCH = 256


def letter_counts(texts: list[str]) -> np.ndarray:
    """A stand-in model: how often each letter a to z occurs, in either case; accented letters don't count."""
    counts = [np.bincount(np.frombuffer(text.encode(), np.uint8), minlength=256) for text in texts]
    table = np.array(counts).reshape(-1, 256)
    return table[:, ord("A"):ord("Z") + 1] + table[:, ord("a"):ord("z") + 1]


def embed_texts(rows: DataFrame, text: str, model: Model, vector: str = "vector") -> DataFrame:
    """Append ``vector``, the model's embedding of each non-null ``text``; null texts are left out.

    A model that returns another number of vectors than it got texts, or vectors of different lengths, fails the job.
    """
    def embed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length = None
        for part in (batch.slice(k, MODEL_BATCH) for batch in batches for k in range(0, len(batch), MODEL_BATCH)):
            vectors = [np.asarray(one, np.float32) for one in model(part[text].to_pylist())]
            length = len(vectors[0]) if vectors and length is None else length
            if len(vectors) != len(part) or any(one.shape != (length,) for one in vectors):
                raise ValueError(f"the model must return one vector of {length} numbers for each of {len(part)} texts")
            ends = pa.array(np.arange(len(part) + 1) * length, pa.int32())
            yield pa.RecordBatch.from_arrays([*part.columns, pa.ListArray.from_arrays(ends, pa.array(np.concatenate(vectors)))], names)

    names = [*rows.columns, vector]
    return rows.filter(F.col(text).isNotNull()).mapInArrow(embed, StructType([*rows.schema, StructField(vector, ArrayType(FloatType()))]))


def write_vectors(chunks: DataFrame, model: Model, path: str) -> DataFrame:
    """Store chunks (with ``id`` and ``content``) with the model's ``contentVector`` and return them."""
    parquet_sink(embed_texts(chunks, "content", model, "contentVector"), path)
    return chunks.sparkSession.read.parquet(path)


def nearest_chunks(stored: DataFrame, questions: DataFrame, model: Model, k: int = VECTOR_K) -> DataFrame:
    """The ``k`` chunks nearest to each question by cosine similarity.

    Use the model that the chunks were stored with.  Questions without text or with a vector of zeros give no rows.
    """
    asked = embed_texts(questions.select("query_id", "text"), "text", model).drop("text").filter(F.exists("vector", lambda x: x != 0))
    # embedded once for all blocks of chunks
    asked = questions.sparkSession.read.parquet(parquet_sink(asked, f"{work_dir(questions.sparkSession, 'questions')}/vectors"))
    items = stored.select("id", F.col("contentVector").alias("vector"))
    return exact_top_k(items, asked, k, items.count(), asked.count()).select(*HIT_COLUMNS)


def semantic_search(spark: SparkSession, tables_dir: str, model: Model = letter_counts) -> DataFrame:
    """Index all chunks by the caller's model and find each question's three nearest chunks with it."""
    chunks = search_index(spark, tables_dir).chunks.drop("contentVector")
    stored = write_vectors(chunks, model, f"{work_dir(spark, 'semantic_index')}/chunks")
    return nearest_chunks(stored, typed_extract(spark, tables_dir, "search_questions"), model)


# The same with the stand-in model, as DuckDB SQL over the raw tables.
SEMANTIC_SEARCH_SQL = "WITH " + RETRIEVAL_CTES + r""",
letters AS (
    SELECT kind, id, list_transform(range(97, 123), lambda c:
        (length(text) - length(replace(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), chr(c::INTEGER), '')))::DOUBLE) AS v
    FROM texts),
scored AS (
    SELECT q.id::BIGINT AS query_id, c.id,
           CASE WHEN list_max(c.v) = 0 THEN 0.0
                ELSE list_dot_product(q.v, c.v) / (sqrt(list_dot_product(q.v, q.v)) * sqrt(list_dot_product(c.v, c.v))) END AS score
    FROM letters q CROSS JOIN letters c
    WHERE q.kind = 'query' AND c.kind = 'chunk' AND list_max(q.v) > 0)
SELECT query_id, id, score, row_number() OVER (PARTITION BY query_id ORDER BY round(score, 6) DESC, id)::INTEGER AS rank
FROM scored SEMI JOIN (SELECT query_id FROM search_questions WHERE text IS NOT NULL) USING (query_id) QUALIFY rank <= 3
"""
