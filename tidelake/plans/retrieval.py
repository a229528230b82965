"""Document retrieval: chunking, embedding, a keyword index, keyword / vector / hybrid search and
chat prompts for answering questions from the retrieved text.

The index job reads text files with their manifest, cuts them into 800-character chunks with
stable ids (optionally masking e-mail addresses first), embeds each chunk and writes these
tables under one folder:

* ``chunks``   -- ``id, path, sourceFile, chunk_no, title, category, content, contentVector, n_tokens``
* ``postings`` -- ``term, id, tf, chunk_len``: one row per term occurring in a chunk
* ``terms``    -- ``term, df``: chunks containing each term
* ``corpus``   -- one row: ``n_chunks, avgdl``

plus ``report`` (``id, succeeded``), one row per stored chunk.  Ids are a hash of the whole path and
the chunk number, so rebuilding rewrites the same rows and never duplicates them.

Search takes a table of questions ``(query_id, text)`` and returns ``(query_id, id, score,
rank)``.  Keyword search sums BM25 (Robertson and Zaragoza, 2009) over the postings of the terms asked
for, and vector search takes cosines; both score every pair exactly, block by block (see
:mod:`tidelake.operators.knn`).  Hybrid search fuses both lists by reciprocal rank (Cormack,
Clarke and Buettcher, SIGIR 2009).  Every question batch is processed whole; only per-question
top-k lists leave the blocks.  Approximate vector search files chunks under k-means cells
and searches the cells nearest each question.

Also here: files whose bytes repeat an earlier file's, and reference SQL (DuckDB) stating what
each query returns, used by the tests.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.functions.text import (EMAIL_MASK, EMAIL_PATTERN, chunk_id, hashed_vector, last_path_segment, latin1_text,
                                     mask_emails, term_counts, tokens)
from tidelake.operators.knn import approx_top_k, exact_top_k
from tidelake.operators.matches import shared_weights
from tidelake.operators.topk import score_order, top_k_per_group
from tidelake.session import shared_root, work_dir
from tidelake.sources.files import files_digest, path_exists
from tidelake.sources.sinks import parquet_sink
from tidelake.sources.tables import table_path, typed_extract

CHUNK_SIZE = 800
#: Changes with the columns or the meaning of a stored index.
INDEX_LAYOUT = "paths-1"
BM25_K1 = 1.2
BM25_B = 0.75
RRF_K = 60
KEYWORD_K = 10
#: Chunks scored together by keyword search: each such block returns its own best chunks for every question.
KEYWORD_BLOCK_CHUNKS = 40_000
VECTOR_K = 3
HYBRID_K = 10
SNIPPET_CHARS = 200

# The fixed instruction sent with every question: answer from the supplied context only.
SYSTEM_MESSAGE = "Take every statement from the passages given with the question. Where they hold no answer, say so."

CHUNK_COLUMNS = ["id", "sourceFile", "chunk_no", "title", "category", "content"]
INDEX_COLUMNS = CHUNK_COLUMNS + ["contentVector"]
HIT_COLUMNS = ["query_id", "id", "score", "rank"]


# ---------------------------------------------------------------- documents and chunks

def document_texts(files: DataFrame, manifest: DataFrame, redact: bool = False) -> DataFrame:
    """One row per file: ``path, modificationTime, sourceFile, title, category, text``.

    Works on a batch or a streaming frame of ``binaryFile`` rows.  The manifest (one row per
    file name) is joined before chunking, on file rows rather than chunk rows.  With
    ``redact``, e-mail addresses are masked in the whole text before it is cut, so no address
    survives split across two chunks.
    """
    m = manifest.select(F.col("filename").alias("sourceFile"), "title", "category")
    text = latin1_text("content")
    docs = files.select("path", "modificationTime", last_path_segment("path").alias("sourceFile"),
                        (mask_emails(text) if redact else text).alias("text"))
    return docs.join(m, "sourceFile", "left")


def chunk_documents(docs: DataFrame, size: int = CHUNK_SIZE) -> DataFrame:
    """Consecutive ``size``-character slices of each text, no overlap or trimming.

    The last slice may be short; an empty text gives none.  ``chunk_no`` counts from 0.
    """
    starts = F.sequence(F.lit(1), F.length("text"), F.lit(size))
    sliced = (docs.filter(F.length("text") > 0)
              .select("*", F.posexplode(starts).alias("chunk_no", "__start")))
    return sliced.select(
        chunk_id("path", "chunk_no").alias("id"), "path", "sourceFile",
        F.col("chunk_no").cast("int").alias("chunk_no"), "title", "category",
        F.expr(f"substring(text, __start, {size})").alias("content"))


def embedded_chunks(chunks: DataFrame) -> DataFrame:
    """Chunks with ``contentVector`` and their token count ``n_tokens``."""
    toks = tokens("content")
    return chunks.withColumn("__tok", toks).select(
        *chunks.columns, hashed_vector("__tok").alias("contentVector"),
        F.size("__tok").cast("int").alias("n_tokens"))


def postings_of(chunks: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """``term, id, tf, chunk_len`` (and ``keep`` columns) per term of each chunk.

    Counted inside each chunk row, so building postings needs no shuffle.
    """
    with_tokens = chunks.select("id", *keep, tokens("content").alias("__tok"))
    return with_tokens.select(
        "id", *keep, F.size("__tok").cast("int").alias("chunk_len"),
        F.inline(term_counts("__tok"))).select("term", "id", F.col("tf").cast("int").alias("tf"), "chunk_len", *keep)


def term_frequencies(postings: DataFrame) -> DataFrame:
    """``term, df``: partial counts per task, then one shuffle of at most one row per term and task."""
    return postings.groupBy("term").agg(F.count(F.lit(1)).alias("df"))


def corpus_statistics(chunks: DataFrame) -> DataFrame:
    """One row: ``n_chunks`` and ``avgdl``, their mean number of tokens (0 without chunks)."""
    return chunks.agg(F.count(F.lit(1)).cast("long").alias("n_chunks"), F.coalesce(F.avg("n_tokens"), F.lit(0.0)).alias("avgdl"))


def question_vectors(questions: DataFrame) -> DataFrame:
    return questions.select("query_id", hashed_vector(tokens("text")).alias("vector"))


# ---------------------------------------------------------------- the stored index

@dataclass(frozen=True)
class SearchIndex:
    path: str
    chunks: DataFrame
    postings: DataFrame
    terms: DataFrame
    n_chunks: int
    avgdl: float


def write_index(files: DataFrame, manifest: DataFrame, path: str, redact: bool = False) -> str:
    """Chunk, embed and store the index tables under ``path``, replacing any earlier build.

    With ``redact``, e-mail addresses are masked before anything is chunked or stored.  Embedding takes far
    longer than reading, so the chunks are dealt out first: a few small input files or one long text would
    else keep most of the cluster idle.
    """
    chunks = chunk_documents(document_texts(files, manifest, redact)).repartition("id")
    parquet_sink(embedded_chunks(chunks), f"{path}/chunks")
    spark = files.sparkSession
    stored = spark.read.parquet(f"{path}/chunks")

    def postings_and_terms() -> None:
        parquet_sink(postings_of(stored).sortWithinPartitions("term"), f"{path}/postings")
        parquet_sink(term_frequencies(spark.read.parquet(f"{path}/postings")), f"{path}/terms")

    def corpus() -> None:
        parquet_sink(corpus_statistics(stored), f"{path}/corpus")

    def report() -> None:
        parquet_sink(stored.select("id", F.lit(True).alias("succeeded")), f"{path}/report")

    # Independent writes over the stored chunks run as concurrent jobs; a failure raises.
    with ThreadPoolExecutor(max_workers=3) as pool:
        for done in [pool.submit(step) for step in (postings_and_terms, corpus, report)]:
            done.result()
    return path


def load_index(spark: SparkSession, path: str) -> SearchIndex:
    corpus = spark.read.parquet(f"{path}/corpus").first()
    return SearchIndex(path, spark.read.parquet(f"{path}/chunks"), spark.read.parquet(f"{path}/postings"),
                       spark.read.parquet(f"{path}/terms"), int(corpus["n_chunks"]), float(corpus["avgdl"]))


def upload_report(spark: SparkSession, path: str) -> DataFrame:
    """One ``id, succeeded`` row per stored chunk of the build at ``path``."""
    return spark.read.parquet(f"{path}/report")


# ---------------------------------------------------------------- search

def keyword_hits(index: SearchIndex, questions: DataFrame, k: int = KEYWORD_K,
                 k1: float = BM25_K1, b: float = BM25_B) -> DataFrame:
    """BM25 top-k per question over the postings; questions without a matching term give no rows.

    The asked-for terms are stored once with a number and their idf, and cut the postings to those
    needed.  Blocks of chunks are then scored against blocks of questions, so that a word found in most
    chunks and questions makes no row for each pair of them.
    """
    n, avgdl = index.n_chunks, index.avgdl
    spark = questions.sparkSession
    q_terms = questions.select("query_id", F.explode(F.array_distinct(tokens("text"))).alias("term"))
    idf = F.log(F.lit(1.0) + (F.lit(float(n)) - F.col("df") + 0.5) / (F.col("df") + 0.5))
    asked = q_terms.select("term").distinct().join(index.terms, "term").select(
        "term", F.monotonically_increasing_id().alias("number"), idf.alias("idf"))
    asked = spark.read.parquet(parquet_sink(asked, f"{work_dir(spark, 'asked_terms')}/terms"))
    tf = F.col("tf").cast("double")
    norm = F.lit(k1) * (F.lit(1.0 - b) + F.lit(b) * F.col("chunk_len") / F.lit(avgdl if avgdl > 0 else 1.0))

    def lists(rows: DataFrame, key: str, value: Column, name: str) -> DataFrame:
        """Numbers and values of each key's terms, in the order of the numbers."""
        pairs = F.array_sort(F.collect_list(F.struct("number", value.alias("value"))))
        return rows.groupBy(key).agg(pairs.alias("__terms")).select(
            key, F.col("__terms.number").alias("terms"), F.col("__terms.value").alias(name))

    chunks = lists(index.postings.join(asked, "term"), "id", tf * F.lit(k1 + 1.0) / (tf + norm), "weights")
    return exact_top_k(chunks, lists(q_terms.join(asked, "term"), "query_id", F.col("idf"), "factors"), k, n, questions.count(),
                       KEYWORD_BLOCK_CHUNKS, scores=shared_weights).select(*HIT_COLUMNS)


def vector_hits(index: SearchIndex, questions: DataFrame, n_questions: int, k: int = VECTOR_K) -> DataFrame:
    """Exact cosine top-k chunks per question that has at least one token."""
    q = question_vectors(questions).filter(F.exists("vector", lambda v: v != 0))
    items = index.chunks.select("id", F.col("contentVector").alias("vector"))
    return exact_top_k(items, q, k, index.n_chunks, n_questions).select(*HIT_COLUMNS)


def approx_vector_hits(index: SearchIndex, questions: DataFrame, k: int = VECTOR_K,
                       n_lists: int | None = None, n_probe: int | None = None) -> DataFrame:
    """Like :func:`vector_hits`, searching only the k-means cells nearest each question."""
    q = question_vectors(questions).filter(F.exists("vector", lambda v: v != 0))
    items = index.chunks.select("id", F.col("contentVector").alias("vector"))
    return approx_top_k(items, q, k, index.n_chunks, n_lists=n_lists, n_probe=n_probe).select(*HIT_COLUMNS)


def fuse_rankings(keyword: DataFrame, vector: DataFrame, k: int = HYBRID_K, c: int = RRF_K) -> DataFrame:
    """Reciprocal rank fusion: each list a chunk appears in adds ``1 / (c + rank)``."""
    parts = (keyword.select("query_id", "id", "rank")
             .unionByName(vector.select("query_id", "id", "rank")))
    fused = parts.groupBy("query_id", "id").agg(
        F.sum(F.lit(1.0) / (F.lit(float(c)) + F.col("rank"))).alias("score"))
    return top_k_per_group(fused, ["query_id"], score_order(), k).select(*HIT_COLUMNS)


def with_snippets(hits: DataFrame, chunks: DataFrame, width: int = SNIPPET_CHARS) -> DataFrame:
    """Title, source file and the first ``width`` characters of each hit's chunk."""
    h = hits
    return chunks.select("id", "title", "sourceFile", F.substring("content", 1, width).alias("snippet")) \
        .join(h, "id").select("query_id", "rank", "id", "title", "sourceFile", "snippet")


def build_prompts(hits: DataFrame, chunks: DataFrame, questions: DataFrame) -> DataFrame:
    """One chat prompt per question from its retrieved chunks, joined in rank order.

    Each question has at most ``k`` hits, so the per-question gather is bounded by ``k``.
    """
    h = hits
    found = chunks.select("id", "content").join(h, "id")
    per_q = found.groupBy("query_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "id", "content"))).alias("__hits"))
    context = F.array_join(F.transform("__hits", lambda x: x["content"]), "\n\n")
    q = questions.select("query_id", F.coalesce(F.col("text"), F.lit("")).alias("question"))
    return per_q.join(q, "query_id").select(
        "query_id",
        F.transform("__hits", lambda x: x["id"]).alias("sources"),
        context.alias("context"),
        F.concat(F.lit("Context:\n"), context, F.lit("\n\nQuestion: "), F.col("question")).alias("user_message"),
        F.lit(SYSTEM_MESSAGE).alias("system_message"))


def chat_messages(prompts: DataFrame) -> DataFrame:
    """The prompt as an ordered ``array<struct<role, content>>``, as chat models take it."""
    return prompts.select("query_id", F.array(
        F.struct(F.lit("system").alias("role"), F.col("system_message").alias("content")),
        F.struct(F.lit("user").alias("role"), F.col("user_message").alias("content"))).alias("messages"))


def extractive_answer(question: str, context: str) -> str:
    """Offline stand-in for a chat model: the context sentence sharing most words with the question."""
    import re
    words = set(re.findall(r"\w+", question.lower()))
    best, best_n = "", -1
    for sentence in re.split(r"(?<=[.!?])\s+|\n+", context):
        n = len(words & set(re.findall(r"\w+", sentence.lower())))
        if n > best_n and sentence.strip():
            best, best_n = sentence.strip(), n
    return best


def generate_answers(prompts: DataFrame,
                     generate: Callable[[pd.DataFrame], pd.Series] | None = None,
                     model: str = "extractive") -> DataFrame:
    """One answer per prompt, as batch inference over Arrow batches of the prompt table.

    ``generate`` receives a pandas frame with ``query_id, system_message, user_message, context``
    and returns one answer per row; by default an offline extractive answer.
    """
    def default(pdf: pd.DataFrame) -> pd.Series:
        questions = pdf["user_message"].str.rsplit("\n\nQuestion: ", n=1).str[-1]
        return pd.Series([extractive_answer(q, c) for q, c in zip(questions, pdf["context"])])

    fn = generate or default

    def run(batches):
        for pdf in batches:
            answers = fn(pdf) if len(pdf) else pd.Series([], dtype="object")
            yield pd.DataFrame({"query_id": pdf["query_id"].astype("int64"),
                                "answer": pd.Series(list(answers), dtype="object"),
                                "model": model})

    return prompts.select("query_id", "system_message", "user_message", "context").mapInPandas(
        run, "query_id long, answer string, model string")


# ---------------------------------------------------------------- registered jobs

def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return typed_extract(spark, tables_dir, "doc_files"), typed_extract(spark, tables_dir, "doc_manifest")


def _questions(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, int]:
    q = typed_extract(spark, tables_dir, "search_questions")
    return q, q.count()


def build_index(spark: SparkSession, tables_dir: str) -> SearchIndex:
    """Build the search index of the folder's files and note where it is stored."""
    files, manifest = _inputs(spark, tables_dir)
    path = write_index(files, manifest, work_dir(spark, "search_index"))
    spark.range(0, 1, numPartitions=1).select(F.lit(path)).write.mode("append").text(_register(spark, tables_dir))
    return load_index(spark, path)


def _register(spark: SparkSession, tables_dir: str) -> str:
    """Where the places of indexes of exactly these files are noted; changed files have another one."""
    inputs = files_digest(spark, table_path(tables_dir, "doc_files"), table_path(tables_dir, "doc_manifest"))
    return f"{shared_root(spark)}/tidelake/search_indexes/{INDEX_LAYOUT}-{inputs}"


def search_index(spark: SparkSession, tables_dir: str) -> SearchIndex:
    """The stored index of the folder's files; it is built only if there is none."""
    register = _register(spark, tables_dir)
    if not path_exists(spark, f"{register}/_SUCCESS"):
        return build_index(spark, tables_dir)
    return load_index(spark, spark.read.text(register).agg(F.max("value")).first()[0])


def document_chunks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """800-character chunks of every text file with stable ids and manifest metadata."""
    files, manifest = _inputs(spark, tables_dir)
    return chunk_documents(document_texts(files, manifest)).select(*CHUNK_COLUMNS)


def redacted_chunks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chunks of every text file with e-mail addresses masked before cutting, ready to index."""
    files, manifest = _inputs(spark, tables_dir)
    return chunk_documents(document_texts(files, manifest, redact=True)).select(*CHUNK_COLUMNS)


def text_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offline embeddings of every chunk (kind ``chunk``) and every question (kind ``query``)."""
    chunks = document_chunks(spark, tables_dir)
    questions = typed_extract(spark, tables_dir, "search_questions")
    c = chunks.select(F.lit("chunk").alias("kind"), "id", hashed_vector(tokens("content")).alias("vector"))
    q = questions.select(F.lit("query").alias("kind"), F.col("query_id").cast("string").alias("id"),
                         hashed_vector(tokens("text")).alias("vector"))
    return c.unionByName(q)


def keyword_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Term frequency of each term in each chunk, with the term's document frequency.

    The postings are written once to the job's folder, so the corpus is read and tokenized in
    one pass; document frequencies are counted from the stored copy.
    """
    files, manifest = _inputs(spark, tables_dir)
    chunks = chunk_documents(document_texts(files, manifest))
    path = parquet_sink(postings_of(chunks), f"{work_dir(spark, 'keyword_postings')}/postings")
    postings = spark.read.parquet(path)
    # One row per term; adaptive execution broadcasts it when small and splits hot terms if not.
    return postings.join(term_frequencies(postings), "term").select(
        "term", "id", "tf", F.col("df").cast("long").alias("df"), "chunk_len")


def document_index_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and store the search index; return its chunk table."""
    return build_index(spark, tables_dir).chunks.select(*INDEX_COLUMNS)


def keyword_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """BM25 top ten chunks per question."""
    index = search_index(spark, tables_dir)
    questions, _ = _questions(spark, tables_dir)
    return keyword_hits(index, questions)


def vector_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three nearest chunks per question by exact cosine similarity."""
    index = search_index(spark, tables_dir)
    questions, n = _questions(spark, tables_dir)
    return vector_hits(index, questions, n)


def vector_search_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate three nearest chunks per question through k-means cells."""
    index = search_index(spark, tables_dir)
    questions, _ = _questions(spark, tables_dir)
    return approx_vector_hits(index, questions)


def _hybrid(index: SearchIndex, questions: DataFrame, n: int) -> DataFrame:
    return fuse_rankings(keyword_hits(index, questions), vector_hits(index, questions, n))


def hybrid_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyword top ten and vector top three fused into one top ten per question."""
    index = search_index(spark, tables_dir)
    questions, n = _questions(spark, tables_dir)
    return _hybrid(index, questions, n)


def search_snippets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each hybrid hit with its title, source file and first 200 characters."""
    index = search_index(spark, tables_dir)
    questions, n = _questions(spark, tables_dir)
    return with_snippets(_hybrid(index, questions, n), index.chunks)


def rag_prompts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chat prompt of each question built from its three nearest chunks."""
    index = search_index(spark, tables_dir)
    questions, n = _questions(spark, tables_dir)
    return build_prompts(vector_hits(index, questions, n), index.chunks, questions)


def rag_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One answer per prompt from the offline extractive model."""
    return generate_answers(rag_prompts(spark, tables_dir))


def repeated_files(files: DataFrame) -> DataFrame:
    """Files whose bytes equal an earlier file's (by modification time, then path).

    ``path, sourceFile, length, content_sha256, original_path, copies``: one row per repeat,
    naming the first file with the same content and how many files share it.  Empty files
    index to nothing and are left out.  The first file per content is a ``min`` that combines
    map-side, so content shared by a large share of files is never gathered into one task.
    """
    hashed = files.filter(F.col("length") > 0).select(
        "path", "modificationTime", "length", F.sha2(F.col("content"), 256).alias("content_sha256"))
    firsts = hashed.groupBy("content_sha256").agg(
        F.min(F.struct("modificationTime", "path")).alias("__first"),
        F.count(F.lit(1)).cast("long").alias("copies")).filter(F.col("copies") > 1)
    return hashed.join(firsts, "content_sha256").filter(F.col("path") != F.col("__first.path")).select(
        "path", last_path_segment("path").alias("sourceFile"), "length", "content_sha256",
        F.col("__first.path").alias("original_path"), "copies")


def duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text files that repeat an earlier file's bytes, so the index can skip their chunks."""
    return repeated_files(typed_extract(spark, tables_dir, "doc_files"))


# ---------------------------------------------------------------- reference SQL (DuckDB)
# The same results stated as plain SQL over the raw tables, for tests: bytes decoded one
# character per byte, chunks, tokens, hashed embeddings, BM25, exact cosine and rank fusion.

RETRIEVAL_CTES = r"""
file_hex AS MATERIALIZED (
    SELECT path, regexp_extract(path, '[^/]*$') AS sourceFile, hex(content) AS h, octet_length(content) AS n_bytes
    FROM doc_files),
files AS MATERIALIZED (
    SELECT path, sourceFile,
           regexp_replace(array_to_string(list_transform(range(0, n_bytes),
               lambda i: chr(('0x' || substr(h, 2 * i + 1, 2))::INTEGER)), ''), '\r\n?', chr(10), 'g') AS text
    FROM file_hex),
chunks AS MATERIALIZED (
    SELECT sha256(f.path || '#' || c.n::VARCHAR) AS id, f.path, f.sourceFile, c.n::INTEGER AS chunk_no,
           m.title, m.category, substr(f.text, (c.n * 800 + 1)::BIGINT, 800) AS content
    FROM files f
    CROSS JOIN LATERAL (SELECT unnest(range(0, ceil(length(f.text) / 800.0)::BIGINT)) AS n) c
    LEFT JOIN doc_manifest m ON m.filename = f.sourceFile),
texts AS (
    SELECT 'chunk' AS kind, id, content AS text FROM chunks
    UNION ALL
    SELECT 'query' AS kind, query_id::VARCHAR AS id, coalesce(text, '') AS text FROM search_questions),
text_tokens AS (
    SELECT kind, id, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}]+')) AS t FROM texts),
bucket_counts AS (
    SELECT kind, id, (('0x' || substr(md5(t), 1, 8))::UBIGINT % 64)::INTEGER AS b, count(*) AS cnt
    FROM text_tokens GROUP BY ALL),
norms AS (SELECT kind, id, sqrt(sum(cnt * cnt)) AS len FROM bucket_counts GROUP BY ALL),
vecs AS MATERIALIZED (
    SELECT t.kind, t.id,
           list(CASE WHEN bc.cnt IS NULL THEN 0.0 ELSE bc.cnt / n.len END::FLOAT ORDER BY g.b) AS vector
    FROM texts t CROSS JOIN range(64) g(b)
    LEFT JOIN bucket_counts bc ON bc.kind = t.kind AND bc.id = t.id AND bc.b = g.b
    LEFT JOIN norms n ON n.kind = t.kind AND n.id = t.id
    GROUP BY t.kind, t.id),
chunk_tokens AS (SELECT id, regexp_extract_all(lower(content), '[\p{L}\p{N}]+') AS toks FROM chunks),
posting AS (
    SELECT term, id, count(*)::INTEGER AS tf
    FROM (SELECT id, unnest(toks) AS term FROM chunk_tokens) GROUP BY ALL),
chunk_len AS (SELECT id, len(toks)::INTEGER AS chunk_len FROM chunk_tokens),
dfs AS (SELECT term, count(*)::BIGINT AS df FROM posting GROUP BY term),
corpus AS (SELECT count(*) AS n, avg(chunk_len) AS avgdl FROM chunk_len),
question_terms AS (
    SELECT DISTINCT query_id, unnest(regexp_extract_all(lower(coalesce(text, '')), '[\p{L}\p{N}]+')) AS term
    FROM search_questions),
bm25 AS (
    SELECT q.query_id, p.id,
           sum(ln(1 + (s.n - d.df + 0.5) / (d.df + 0.5)) * p.tf * (1.2 + 1)
               / (p.tf + 1.2 * (1 - 0.75 + 0.75 * l.chunk_len / s.avgdl))) AS score
    FROM question_terms q JOIN posting p USING (term) JOIN dfs d USING (term) JOIN chunk_len l USING (id)
    CROSS JOIN corpus s
    GROUP BY ALL),
keyword AS (
    SELECT query_id, id, score,
           row_number() OVER (PARTITION BY query_id ORDER BY round(score, 6) DESC, id)::INTEGER AS rank
    FROM bm25 QUALIFY rank <= 10),
query_vecs AS (
    SELECT id::BIGINT AS query_id, vector::DOUBLE[] AS v FROM vecs
    WHERE kind = 'query' AND list_max(vector) > 0),
chunk_vecs AS (SELECT id, vector::DOUBLE[] AS v FROM vecs WHERE kind = 'chunk'),
cosine AS (
    SELECT q.query_id, c.id,
           CASE WHEN list_dot_product(c.v, c.v) = 0 THEN 0.0
                ELSE list_dot_product(q.v, c.v) / (sqrt(list_dot_product(q.v, q.v)) * sqrt(list_dot_product(c.v, c.v)))
           END AS score
    FROM query_vecs q CROSS JOIN chunk_vecs c),
nearest AS (
    SELECT query_id, id, score,
           row_number() OVER (PARTITION BY query_id ORDER BY round(score, 6) DESC, id)::INTEGER AS rank
    FROM cosine QUALIFY rank <= 3),
fused AS (
    SELECT query_id, id, sum(1.0 / (60 + rank)) AS score
    FROM (SELECT query_id, id, rank FROM keyword UNION ALL SELECT query_id, id, rank FROM nearest)
    GROUP BY ALL),
hybrid AS (
    SELECT query_id, id, score,
           row_number() OVER (PARTITION BY query_id ORDER BY round(score, 6) DESC, id)::INTEGER AS rank
    FROM fused QUALIFY rank <= 10)
"""

DOCUMENT_CHUNKS_SQL = ("WITH " + RETRIEVAL_CTES
                       + "SELECT id, sourceFile, chunk_no, title, category, content FROM chunks")

TEXT_EMBEDDINGS_SQL = "WITH " + RETRIEVAL_CTES + "SELECT kind, id, vector FROM vecs"

KEYWORD_POSTINGS_SQL = ("WITH " + RETRIEVAL_CTES
                        + "SELECT p.term, p.id, p.tf, d.df, l.chunk_len "
                          "FROM posting p JOIN dfs d USING (term) JOIN chunk_len l USING (id)")

DOCUMENT_INDEX_BUILD_SQL = ("WITH " + RETRIEVAL_CTES
                            + "SELECT c.id, c.sourceFile, c.chunk_no, c.title, c.category, c.content, "
                              "v.vector AS contentVector "
                              "FROM chunks c JOIN vecs v ON v.kind = 'chunk' AND v.id = c.id")

KEYWORD_SEARCH_SQL = "WITH " + RETRIEVAL_CTES + "SELECT query_id, id, score, rank FROM keyword"

VECTOR_SEARCH_SQL = "WITH " + RETRIEVAL_CTES + "SELECT query_id, id, score, rank FROM nearest"

HYBRID_SEARCH_SQL = "WITH " + RETRIEVAL_CTES + "SELECT query_id, id, score, rank FROM hybrid"

SEARCH_SNIPPETS_SQL = ("WITH " + RETRIEVAL_CTES
                       + "SELECT h.query_id, h.rank, h.id, c.title, c.sourceFile, substr(c.content, 1, 200) AS snippet "
                         "FROM hybrid h JOIN chunks c USING (id)")

RAG_PROMPTS_SQL = ("WITH " + RETRIEVAL_CTES + """,
retrieved AS (
    SELECT n.query_id, list(n.id ORDER BY n.rank) AS sources,
           string_agg(c.content, chr(10) || chr(10) ORDER BY n.rank) AS context
    FROM nearest n JOIN chunks c USING (id) GROUP BY n.query_id)
SELECT r.query_id, r.sources, r.context,
       'Context:' || chr(10) || r.context || chr(10) || chr(10) || 'Question: ' || coalesce(q.text, '') AS user_message,
       '""" + SYSTEM_MESSAGE + """' AS system_message
FROM retrieved r JOIN search_questions q USING (query_id)""")

DUPLICATE_DOCUMENTS_SQL = r"""
WITH hashed AS (
    SELECT path, modificationTime, length, sha256(content) AS content_sha256
    FROM doc_files WHERE length > 0),
firsts AS (
    SELECT content_sha256, arg_min(path, (modificationTime, path)) AS original_path, count(*) AS copies
    FROM hashed GROUP BY content_sha256 HAVING count(*) > 1)
SELECT h.path, regexp_extract(h.path, '[^/]*$') AS sourceFile, h.length, h.content_sha256,
       f.original_path, f.copies
FROM hashed h JOIN firsts f USING (content_sha256)
WHERE h.path <> f.original_path
"""

REDACTED_CHUNKS_SQL = ("WITH " + RETRIEVAL_CTES + """,
redacted AS (
    SELECT path, sourceFile, regexp_replace(text, '""" + EMAIL_PATTERN + """', '""" + EMAIL_MASK + """', 'g') AS text
    FROM files),
redacted_chunks AS (
    SELECT sha256(f.path || '#' || c.n::VARCHAR) AS id, f.path, f.sourceFile, c.n::INTEGER AS chunk_no,
           m.title, m.category, substr(f.text, (c.n * 800 + 1)::BIGINT, 800) AS content
    FROM redacted f
    CROSS JOIN LATERAL (SELECT unnest(range(0, ceil(length(f.text) / 800.0)::BIGINT)) AS n) c
    LEFT JOIN doc_manifest m ON m.filename = f.sourceFile)
SELECT id, sourceFile, chunk_no, title, category, content FROM redacted_chunks""")
