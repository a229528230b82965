"""Retrieval: chunks, embeddings, postings and the three searches against DuckDB and plain Python."""

from __future__ import annotations

import datetime as dt
import hashlib
import math
import re
import tracemalloc
import uuid
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidelake.functions.text import EMAIL_MASK, EMAIL_PATTERN, hashed_vector, term_counts, token_bucket
from tidelake.plans import retrieval as r
from tidelake.sources import schemas

from conftest import assert_same_rows, data_root, duck

SQL_CHECKED = ["document_chunks", "text_embeddings", "keyword_postings", "document_index_build",
               "keyword_search", "vector_search", "hybrid_search", "search_snippets", "rag_prompts"]


@pytest.mark.parametrize("name", SQL_CHECKED)
def test_matches_reference_sql(spark, sf001, name):
    want = duck(sf001, getattr(r, name.upper() + "_SQL"))
    assert len(want) > 0
    assert_same_rows(getattr(r, name)(spark, sf001), want)


@pytest.mark.parametrize("name", ["keyword_search", "vector_search", "rag_prompts"])
def test_odd_tables_match_reference_sql(spark, odd, name):
    assert_same_rows(getattr(r, name)(spark, odd), duck(odd, getattr(r, name.upper() + "_SQL")))


def _py_text(content: bytes) -> str:
    return re.sub("\r\n?", "\n", content.decode("latin-1"))


def _py_vector(text: str) -> list[float]:
    counts = [0] * 64
    for tok in re.findall(r"[^\W_]+", text.lower()):
        counts[int(hashlib.md5(tok.encode()).hexdigest()[:8], 16) % 64] += 1
    norm = math.sqrt(sum(c * c for c in counts))
    return [float(np.float32(c / norm)) if norm else 0.0 for c in counts]


def _files(spark, rows):
    when = dt.datetime(2026, 1, 1)
    return spark.createDataFrame([(p, when, len(c), c) for p, c in rows], schemas.BINARY_FILES)


# Made-up file contents for the test: line-end variants, Latin-1 bytes and chunk-size edges.
SMALL_FILES = [
    ("/corpus/a/empty.txt", b""),
    ("/corpus/a/crlf.txt", b"Alpha beta\r\nGamma\rdelta\n\ncaf\xe9 CAF\xc9 na\xefve 42 x_y"),
    ("/corpus/b/exact.txt", b"ab " * 266 + b"ab"),
    ("/corpus/b/plus_one.txt", b"z" * 801),
    ("/corpus/c/punct.txt", b"!!! ... ???"),
    ("/corpus/archive/punct.txt", b"the same name in another folder"),
]


def test_small_files_chunk_embed_and_concatenate(spark):
    files = _files(spark, SMALL_FILES)
    manifest = spark.createDataFrame([("crlf.txt", "CRLF", "misc"), ("ghost.txt", "No file", "misc")],
                                     schemas.DOC_MANIFEST)
    chunks = r.embedded_chunks(r.chunk_documents(r.document_texts(files, manifest))).collect()
    by_file: dict[str, list] = {}
    for c in chunks:
        by_file.setdefault(c["path"], []).append(c)
    assert set(by_file) == {path for path, content in SMALL_FILES if content}
    assert len(by_file["/corpus/b/exact.txt"]) == 1 and len(by_file["/corpus/b/plus_one.txt"]) == 2
    for path, content in SMALL_FILES[1:]:
        name = path.rsplit("/", 1)[-1]
        parts = sorted(by_file[path], key=lambda c: c["chunk_no"])
        assert [c["chunk_no"] for c in parts] == list(range(len(parts)))
        assert "".join(c["content"] for c in parts) == _py_text(content)
        for c in parts:
            assert c["id"] == hashlib.sha256(f"{path}#{c['chunk_no']}".encode()).hexdigest()
            assert c["contentVector"] == pytest.approx(_py_vector(c["content"]), abs=1e-7)
            assert (c["title"], c["category"]) == (("CRLF", "misc") if name == "crlf.txt" else (None, None))
    assert len({c["id"] for c in chunks}) == len(chunks)
    assert by_file["/corpus/c/punct.txt"][0]["contentVector"] == [0.0] * 64


def test_rebuild_replaces_without_duplicates(spark, sf001, tmp_path):
    files = spark.read.parquet(f"{sf001}/doc_files.parquet")
    manifest = spark.read.parquet(f"{sf001}/doc_manifest.parquet")
    path = str(tmp_path / "index")
    r.write_index(files, manifest, path)
    first = sorted(r.load_index(spark, path).chunks.select("id", "content").collect())
    r.write_index(files, manifest, path)
    index = r.load_index(spark, path)
    second = sorted(index.chunks.select("id", "content").collect())
    assert first == second and len({row["id"] for row in second}) == len(second) == index.n_chunks
    report = r.upload_report(spark, path)
    assert report.count() == index.n_chunks and report.filter("NOT succeeded").count() == 0


def test_chunks_of_one_long_text_are_embedded_by_several_tasks(spark, tmp_path):
    files = _files(spark, [("/corpus/long.txt", b"word " * 160 * 400)]).coalesce(1)
    manifest = spark.createDataFrame([], "filename string, title string, category string")
    merged = "spark.sql.adaptive.coalescePartitions.enabled"  # so few chunks would fit one task
    spark.conf.set(merged, "false")
    try:
        index = r.load_index(spark, r.write_index(files, manifest, str(tmp_path / "index")))
    finally:
        spark.conf.unset(merged)
    per_task = [row["count"] for row in index.chunks.groupBy(F.input_file_name()).count().collect()]
    assert sum(per_task) == index.n_chunks == 400
    assert len(per_task) == 8 and max(per_task) < 100


def test_counts_of_terms_and_buckets(spark):
    texts = [["b", "a", "b", "é", "b"], ["a"], []]
    rows = spark.createDataFrame([(t,) for t in texts], "toks array<string>").select(
        "toks", term_counts("toks").alias("terms"), hashed_vector("toks", 3).alias("vector"),
        F.transform("toks", lambda t: token_bucket(t, 3)).alias("buckets")).collect()
    assert sorted(len(row["toks"]) for row in rows) == [0, 1, 5]
    for row in rows:
        assert sorted(map(tuple, row["terms"])) == sorted(Counter(row["toks"]).items())
        counts = [row["buckets"].count(bucket) for bucket in range(3)]
        assert row["vector"] == pytest.approx([n / (math.hypot(*counts) or 1) for n in counts])


def test_approximate_search_recall(spark, sf001):
    index = r.load_index(spark, r.write_index(spark.read.parquet(f"{sf001}/doc_files.parquet"),
                                              spark.read.parquet(f"{sf001}/doc_manifest.parquet"),
                                              f"{spark.conf.get('spark.checkpoint.dir')}/{uuid.uuid4().hex}"))
    questions = spark.read.parquet(f"{sf001}/search_questions.parquet")
    exact = r.vector_hits(index, questions, questions.count()).collect()
    approx = r.approx_vector_hits(index, questions, n_lists=6, n_probe=2).collect()
    vecs = {row["id"]: np.asarray(row["contentVector"], dtype=np.float64)
            for row in index.chunks.select("id", "contentVector").collect()}
    qvecs = {row["query_id"]: np.asarray(row["vector"], dtype=np.float64)
             for row in r.question_vectors(questions).collect()}
    for row in approx:
        q, c = qvecs[row["query_id"]], vecs[row["id"]]
        d = np.linalg.norm(q) * np.linalg.norm(c)
        assert row["score"] == pytest.approx(float(q @ c / d) if d else 0.0, abs=1e-9)
    want: dict[int, list] = {}
    for row in exact:
        want.setdefault(row["query_id"], []).append(row)
    got: dict[int, list] = {}
    for row in approx:
        got.setdefault(row["query_id"], []).append(row)
    recalls = []
    for qid, hits in want.items():
        third = round(min(h["score"] for h in hits), 6)
        found = {h["id"] for h in got.get(qid, [])}
        ok = sum(1 for h in hits if h["id"] in found)
        ties = sum(1 for h in got.get(qid, []) if h["id"] not in {x["id"] for x in hits}
                   and round(h["score"], 6) == third)
        recalls.append(min(3, ok + ties) / len(hits))
        assert [h["rank"] for h in sorted(got.get(qid, []), key=lambda h: h["rank"])] == \
            list(range(1, len(got.get(qid, [])) + 1))
    assert sum(recalls) / len(recalls) >= 0.9


def test_answers_one_per_prompt(spark, sf001):
    prompts = r.rag_prompts(spark, sf001)
    answers = r.generate_answers(prompts, generate=lambda pdf: pdf["query_id"].astype(str) + "!", model="stub")
    rows = answers.collect()
    assert len(rows) == prompts.count() > 0
    assert all(row["answer"] == f"{row['query_id']}!" for row in rows)
    for p in prompts.collect():
        assert p["user_message"].startswith("Context:\n" + p["context"] + "\n\nQuestion: ")
        assert p["system_message"] == r.SYSTEM_MESSAGE and 1 <= len(p["sources"]) <= 3


def test_repeated_files_name_the_first_copy(spark):
    day = dt.datetime(2026, 1, 1)
    # Made-up files for the test: three copies (two sharing a time), two empty files, one unique.
    rows = [("/c/b/two.txt", day, 3, b"abc"), ("/c/a/one.txt", day, 3, b"abc"),
            ("/c/z/three.txt", day + dt.timedelta(days=1), 3, b"abc"),
            ("/c/e1.txt", day, 0, b""), ("/c/e2.txt", day, 0, b""), ("/c/u.txt", day, 3, b"xyz")]
    files = spark.createDataFrame(rows, schemas.BINARY_FILES)
    got = sorted((row["path"], row["original_path"], row["copies"], row["sourceFile"])
                 for row in r.repeated_files(files).collect())
    assert got == [("/c/b/two.txt", "/c/a/one.txt", 3, "two.txt"),
                   ("/c/z/three.txt", "/c/a/one.txt", 3, "three.txt")]


def test_duplicate_documents_match_reference_sql(spark):
    sf01 = str(data_root() / "sf0.1")
    want = duck(sf01, r.DUPLICATE_DOCUMENTS_SQL)
    assert len(want) > 0
    assert_same_rows(r.duplicate_documents(spark, sf01), want)


def test_redacted_chunks_match_reference_sql(spark, sf001):
    want = duck(sf001, r.REDACTED_CHUNKS_SQL)
    got = r.redacted_chunks(spark, sf001)
    assert_same_rows(got, want)
    assert got.filter(F.col("content").rlike(EMAIL_PATTERN)).count() == 0
    assert got.filter(F.col("content").contains(EMAIL_MASK)).count() > 0


def test_redaction_masks_an_address_across_a_chunk_boundary(spark):
    # A made-up address placed so that it would straddle the 800-character cut.
    content = b"x" * 795 + b" ann.lee@example.invalid tail"
    files = spark.createDataFrame([("/c/a.txt", dt.datetime(2026, 1, 1), len(content), content)],
                                  schemas.BINARY_FILES)
    chunks = r.chunk_documents(r.document_texts(files, spark.createDataFrame([], schemas.DOC_MANIFEST), redact=True))
    text = "".join(row["content"] for row in sorted(chunks.collect(), key=lambda row: row["chunk_no"]))
    assert text == "x" * 795 + " [email] tail"
