"""Search with a caller's model and the measures of search quality, against SQL and hand-made cases."""

from __future__ import annotations

import math
import threading

import pytest

from tidelake.plans import search_quality, semantic
from tidelake.sources import schemas

from conftest import assert_same_rows, duck, rows_of_spark


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", [(semantic.semantic_search, semantic.SEMANTIC_SEARCH_SQL), (search_quality.search_quality, search_quality.SEARCH_QUALITY_SQL)],
                         ids=["semantic_search", "search_quality"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same_rows(job(spark, tables), duck(tables, sql))


def test_any_vector_length_and_bad_models(spark, tmp_path):
    chunks = spark.createDataFrame([("a", "xx"), ("b", "yyyy"), ("c", "")], "id string, content string")
    questions = spark.createDataFrame([(1, "zz"), (2, None), (3, "")], schemas.SEARCH_QUESTIONS)

    def two_numbers(texts):
        return [(len(text), len(text) ** 2) for text in texts]

    stored = semantic.write_vectors(chunks, two_numbers, str(tmp_path / "v"))
    got = rows_of_spark(semantic.nearest_chunks(stored, questions, two_numbers), ["query_id", "id", "rank"])
    assert sorted(got) == [(1, "a", 1), (1, "b", 2), (1, "c", 3)]
    with pytest.raises(Exception, match="one vector"):
        semantic.embed_texts(chunks, "content", lambda texts: [[1.0]] * (len(texts) + 1)).collect()
    with pytest.raises(Exception, match="one vector"):
        semantic.embed_texts(chunks.coalesce(1), "content", lambda texts: [[1.0] * (1 + len(text)) for text in texts]).collect()


def test_quality_of_small_rankings(spark):
    relevant = spark.createDataFrame([(1, "a", 3), (1, "b", 1), (2, "c", 2)], "query_id long, id string, grade int")
    hits = "query_id long, id string, rank int"
    rankings = {"good": spark.createDataFrame([(1, "b", 1), (1, "x", 2), (1, "a", 3)], hits), "none": spark.createDataFrame([], hits)}
    rows = {r["method"]: r for r in search_quality.ranking_quality(rankings, relevant).collect()}
    # question 2 has no results and counts as 0
    assert rows["good"]["questions"] == 2 and rows["good"]["recall_at_10"] == 0.5
    assert math.isclose(rows["good"]["ndcg_at_10"], (1 + 3 / 2) / (3 + 1 / math.log2(3)) / 2)
    assert (rows["none"]["recall_at_10"], rows["none"]["ndcg_at_10"]) == (0, 0)
    empty = search_quality.ranking_quality(rankings, relevant.limit(0)).collect()
    assert {(r["questions"], r["recall_at_10"], r["ndcg_at_10"]) for r in empty} == {(0, None, None)}


def test_quality_of_stored_rankings_needs_no_python(spark, capsys):
    relevant = spark.sql("SELECT 1L AS query_id, 'a' AS id, 3 AS grade")
    measured = search_quality.ranking_quality({"one": spark.sql("SELECT 1L AS query_id, 'a' AS id, 1 AS rank")}, relevant)
    assert [tuple(row) for row in measured.collect()] == [("one", 1, 1.0, 1.0)]
    measured.explain()
    assert "ExistingRDD" not in capsys.readouterr().out  # rows sent from Python, which start a worker in every task


def test_searches_run_side_by_side(spark, sf001, monkeypatch):
    both = threading.Barrier(2, timeout=30)  # lets neither search begin before the other

    def waiting(search):
        def begin(*args):
            both.wait()
            return search(*args)
        return begin

    for name in ("keyword_hits", "vector_hits"):
        monkeypatch.setattr(search_quality, name, waiting(getattr(search_quality, name)))
    assert search_quality.search_quality(spark, sf001).count() == 3
