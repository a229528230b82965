"""How well searches find the chunks that assessors judged relevant.

Any ranking ``(query_id, id, rank)`` is held against graded judgments: recall is the share of a question's
relevant chunks that it finds, and nDCG weighs each found grade by its rank, relative to the best
possible ranking (Jaervelin and Kekaelaeinen, TOIS 2002).
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.functions.text import chunk_id
from tidelake.operators.topk import top_k_per_group
from tidelake.plans.retrieval import RETRIEVAL_CTES, VECTOR_K, fuse_rankings, keyword_hits, search_index, vector_hits
from tidelake.session import work_dir
from tidelake.sources.sinks import parquet_sink
from tidelake.sources.tables import typed_extract

DEPTH = 10


def relevant_chunks(judgments: DataFrame, chunks: DataFrame, questions: DataFrame) -> DataFrame:
    """``query_id, id, grade`` of every chunk judged relevant (grade 1 or more) for a question.

    Judgments on chunks or questions that don't exist are left out; of several on one pair the best counts.
    """
    graded = judgments.filter(F.col("grade") >= 1).select("query_id", chunk_id("path", "chunk_no").alias("id"), "grade")
    return (graded.join(chunks.select("id"), "id", "left_semi").join(questions.select("query_id"), "query_id", "left_semi")
            .groupBy("query_id", "id").agg(F.max("grade").alias("grade")))


def _gain(grade: str, rank: str) -> Column:
    return F.sum(F.col(grade) / F.log2(F.col(rank) + 1))


def ranking_quality(rankings: dict[str, DataFrame], relevant: DataFrame, depth: int = DEPTH) -> DataFrame:
    """One row per ranking: ``method, questions``, mean recall and mean nDCG over its first ``depth`` ranks.

    Every question with a relevant chunk is evaluated; one without results scores 0.  With none both means are null.
    """
    best = top_k_per_group(relevant, ["query_id"], [F.col("grade").desc(), F.col("id")], depth)
    asked = (relevant.groupBy("query_id").agg(F.count(F.lit(1)).alias("n_relevant"))
             .join(best.groupBy("query_id").agg(_gain("grade", "rank").alias("ideal")), "query_id"))
    hits = reduce(DataFrame.unionByName, (hits.filter(F.col("rank") <= depth).select(F.lit(method).alias("method"), "query_id", "id", "rank")
                                          for method, hits in rankings.items()))
    found = (hits.join(relevant, ["query_id", "id"]).groupBy("method", "query_id").agg(F.count(F.lit(1)).alias("n_found"), _gain("grade", "rank").alias("gain"))
             .join(asked, "query_id").groupBy("method")
             .agg(F.sum(F.col("n_found") / F.col("n_relevant")).alias("recall"), F.sum(F.col("gain") / F.col("ideal")).alias("ndcg")))
    total = asked.agg(F.count(F.lit(1)).alias("questions"))  # one row
    methods = total.select(F.explode(F.array(*(F.lit(method) for method in rankings))).alias("method"), "questions")
    return (methods.join(found, "method", "left")
            .select("method", "questions", *(F.try_divide(F.coalesce(name, F.lit(0.0)), "questions").alias(f"{name}_at_{depth}") for name in ("recall", "ndcg"))))


def search_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recall and nDCG at 10 of keyword, vector and hybrid search."""
    index, questions = search_index(spark, tables_dir), typed_extract(spark, tables_dir, "search_questions")
    judgments, folder = typed_extract(spark, tables_dir, "search_judgments"), work_dir(spark, "search_quality")
    parts = {"keyword": lambda: keyword_hits(index, questions, DEPTH),
             "vector": lambda: vector_hits(index, questions, questions.count(), DEPTH),
             "relevant": lambda: relevant_chunks(judgments, index.chunks, questions)}

    def stored(name: str) -> DataFrame:
        return spark.read.parquet(parquet_sink(parts[name](), f"{folder}/{name}"))

    # Stored, as each is read more than once; independent of one another, they are made by concurrent jobs.
    with ThreadPoolExecutor(max_workers=len(parts)) as pool:
        keyword, vector, relevant = pool.map(stored, parts)
    hybrid = fuse_rankings(keyword, vector.filter(F.col("rank") <= VECTOR_K), DEPTH)
    return ranking_quality({"keyword": keyword, "vector": vector, "hybrid": hybrid}, relevant)


# The same as DuckDB SQL, after the common parts of the retrieval queries.
SEARCH_QUALITY_SQL = "WITH " + RETRIEVAL_CTES + """,
nearest_ten AS (
    SELECT query_id, id, row_number() OVER (PARTITION BY query_id ORDER BY round(score, 6) DESC, id) AS rank
    FROM cosine QUALIFY rank <= 10),
judged AS (
    SELECT query_id, id, max(grade) AS grade
    FROM (SELECT query_id, sha256(path || '#' || chunk_no::VARCHAR) AS id, grade FROM search_judgments WHERE grade >= 1)
    JOIN chunks USING (id) SEMI JOIN search_questions USING (query_id) GROUP BY ALL),
ideal AS (
    SELECT query_id, any_value(n) AS n, sum(grade / log2(r + 1)) FILTER (WHERE r <= 10) AS gain
    FROM (SELECT query_id, grade, row_number() OVER (PARTITION BY query_id ORDER BY grade DESC) AS r, count(*) OVER (PARTITION BY query_id) AS n FROM judged)
    GROUP BY query_id),
ranked AS (
    SELECT 'keyword' AS method, query_id, id, rank FROM keyword
    UNION ALL SELECT 'vector', query_id, id, rank FROM nearest_ten
    UNION ALL SELECT 'hybrid', query_id, id, rank FROM hybrid),
found AS (
    SELECT method, query_id, count(*) AS n, sum(grade / log2(rank + 1)) AS gain
    FROM ranked JOIN judged USING (query_id, id) GROUP BY ALL)
SELECT m.method, (SELECT count(*) FROM ideal) AS questions,
       sum(coalesce(f.n / i.n, 0)) / count(i.query_id) AS recall_at_10, sum(coalesce(f.gain / i.gain, 0)) / count(i.query_id) AS ndcg_at_10
FROM (VALUES ('keyword'), ('vector'), ('hybrid')) m(method)
LEFT JOIN ideal i ON true LEFT JOIN found f ON f.method = m.method AND f.query_id = i.query_id
GROUP BY m.method
"""
