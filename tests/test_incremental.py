"""Incremental order cleaning and incremental search index: restarts, late files, changed files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tidelake.plans import retrieval as r
from tidelake.plans.orders import CLEAN_COLUMNS, etl_clean_orders
from tidelake.sources import schemas
from tidelake.sources.streams import file_stream
from tidelake.streaming import doc_index, orders_clean

from conftest import rows_of_spark

# Made-up raw orders for the test, with a copy, a bad date, a null amount and mixed statuses.
ORDER_FILES = [
    [(1, "ann lee", "2024-01-05", "Books", 10.0, "completed"),
     (1, "ann lee", "2024-01-05", "Books", 10.0, "completed"),
     (2, "BOB", "2024/01/06", "toys", None, "pending")],
    [(3, "carl o'neil", "2024-02-30", " Games", 5.5, "cancelled"),
     (4, "dee", "2024-03-01", None, 7.25, None)],
    [(5, "eve-marie", "2023-12-31", "BOOKS", -1.0, "Cancelled")],
]


def _write(spark, rows, path, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(path)


def test_incremental_clean_resumes_without_loss_or_repeats(spark, tmp_path):
    landing, zone, ckpt = str(tmp_path / "landing"), str(tmp_path / "clean"), str(tmp_path / "ckpt")

    def run():
        stream = orders_clean.raw_order_stream(spark, f"{landing}/*")
        orders_clean.start_incremental_clean(stream, zone, ckpt).awaitTermination()
        return sorted(rows_of_spark(orders_clean.clean_zone(spark, zone), CLEAN_COLUMNS), key=repr)

    _write(spark, ORDER_FILES[0], f"{landing}/f0", schemas.SHOP_ORDERS)
    _write(spark, ORDER_FILES[1], f"{landing}/f1", schemas.SHOP_ORDERS)
    first = run()
    assert run() == first  # a restart with no new file adds nothing
    _write(spark, ORDER_FILES[2], f"{landing}/f2", schemas.SHOP_ORDERS)
    final = run()
    all_rows = spark.createDataFrame([row for f in ORDER_FILES for row in f], schemas.SHOP_ORDERS)
    assert final == sorted(rows_of_spark(etl_clean_orders(all_rows), CLEAN_COLUMNS), key=repr)
    # The copy is kept; exact 'cancelled' and null status are dropped, 'Cancelled' is not.
    assert sorted(row[0] for row in final) == [1, 1, 2, 5]


def _file(path, day, content):
    return (path, dt.datetime(2026, 1, day), len(content), content)


# Made-up text files: a changes to one short chunk, b becomes empty, c arrives late.
DOC_BATCHES = [
    [_file("/corpus/x/a.txt", 1, b"alpha " * 300), _file("/corpus/x/b.txt", 1, b"beta gamma\r\ndelta")],
    [_file("/corpus/x/a.txt", 2, b"alpha changed"), _file("/corpus/x/b.txt", 2, b""),
     _file("/corpus/y/c.txt", 2, b"caf\xe9 " * 400)],
]


def test_incremental_index_replaces_changed_files(spark, tmp_path):
    landing, root, ckpt = str(tmp_path / "landing"), str(tmp_path / "index"), str(tmp_path / "ckpt")
    manifest = str(tmp_path / "manifest")
    spark.createDataFrame([("a.txt", "A", "x"), ("c.txt", "C", "y")], schemas.DOC_MANIFEST) \
        .write.parquet(manifest)

    def run():
        stream = file_stream(spark, f"{landing}/*", schemas.BINARY_FILES)
        doc_index.start_index_updates(stream, manifest, root, ckpt).awaitTermination()
        return doc_index.current_chunks(spark, root)

    _write(spark, DOC_BATCHES[0], f"{landing}/b0", schemas.BINARY_FILES)
    assert sorted(row["sourceFile"] for row in run().select("sourceFile").distinct().collect()) == \
        ["a.txt", "b.txt"]
    _write(spark, DOC_BATCHES[1], f"{landing}/b1", schemas.BINARY_FILES)
    run()
    current = run()  # restarting with nothing new changes nothing
    latest = spark.createDataFrame(DOC_BATCHES[1], schemas.BINARY_FILES)
    want = r.embedded_chunks(r.chunk_documents(r.document_texts(latest, spark.read.parquet(manifest))))
    cols = r.INDEX_COLUMNS
    got_rows = sorted(rows_of_spark(current, cols), key=repr)
    assert got_rows == sorted(rows_of_spark(want, cols), key=repr)
    assert len({row[0] for row in got_rows}) == len(got_rows)
    assert {row[1] for row in got_rows} == {"a.txt", "c.txt"}
    postings = doc_index.current_postings(spark, root)
    assert {row["term"] for row in postings.collect()} == {"alpha", "changed", "café"}


def test_compaction_keeps_the_current_index(spark, tmp_path):
    landing, root, ckpt = str(tmp_path / "landing"), str(tmp_path / "index"), str(tmp_path / "ckpt")
    manifest = str(tmp_path / "manifest")
    spark.createDataFrame([("a.txt", "A", "x")], schemas.DOC_MANIFEST).write.parquet(manifest)

    def run():
        stream = file_stream(spark, f"{landing}/*", schemas.BINARY_FILES)
        doc_index.start_index_updates(stream, manifest, root, ckpt).awaitTermination()

    def state():
        chunks = sorted(rows_of_spark(doc_index.current_chunks(spark, root), r.INDEX_COLUMNS), key=repr)
        terms = sorted(rows_of_spark(doc_index.current_postings(spark, root), ["term", "id", "tf"]), key=repr)
        return chunks, terms

    _write(spark, DOC_BATCHES[0], f"{landing}/b0", schemas.BINARY_FILES)
    run()
    before = state()
    assert doc_index.compact_index(spark, root) == 0
    assert state() == before
    assert doc_index.compact_index(spark, root) == 0  # compacting again changes nothing
    assert state() == before
    _write(spark, DOC_BATCHES[1], f"{landing}/b1", schemas.BINARY_FILES)
    run()
    after = state()
    assert {row[1] for row in after[0]} == {"a.txt", "c.txt"}
    assert doc_index.compact_index(spark, root) == 1
    assert state() == after and len({row[0] for row in after[0]}) == len(after[0])


# Made-up updates of a folder: a rewritten, b removed twice, c emptied and back, a namesake of a in another folder.
UPDATES = [
    [(1, "/corpus/x/a.txt", b"alpha rewritten"), (2, "/corpus/x/b.txt", None), (3, "/corpus/x/b.txt", None), (4, "/corpus/y/c.txt", b"")],
    [(5, "/corpus/archive/a.txt", b"beta moved"), (6, "/corpus/y/c.txt", b"gamma " * 200), (7, "/corpus/never/there.txt", None)],
]


def test_synced_index_equals_a_fresh_build(spark, tmp_path):
    landing, root, ckpt, manifest = (str(tmp_path / name) for name in ("landing", "index", "ckpt", "manifest"))
    spark.createDataFrame([("a.txt", "A", "x")], schemas.DOC_MANIFEST).write.parquet(manifest)
    folder = {path: content for path, _, _, content in DOC_BATCHES[0] + DOC_BATCHES[1][2:]}
    rows = [(path, dt.datetime(2026, 1, 9), len(content), content) for path, content in folder.items()]
    doc_index.start_from(spark.createDataFrame(rows, schemas.BINARY_FILES), spark.read.parquet(manifest), root)

    def sync():
        stream = file_stream(spark, f"{landing}/*", schemas.DOC_UPDATES)
        doc_index.start_index_updates(stream, manifest, root, ckpt, version=F.col("update_seq")).awaitTermination()

    def check():
        files = spark.createDataFrame([(p, None, len(c), c) for p, c in folder.items()], schemas.BINARY_FILES)
        fresh = r.load_index(spark, r.write_index(files, spark.read.parquet(manifest), str(tmp_path / f"fresh{len(list(tmp_path.iterdir()))}")))
        synced = doc_index.stored_index(spark, root)
        for got, want, cols in ((doc_index.current_chunks(spark, root), fresh.chunks, r.INDEX_COLUMNS), (synced.terms, fresh.terms, ["term", "df"]),
                                (synced.postings, fresh.postings, ["term", "id", "tf", "chunk_len"])):
            assert sorted(rows_of_spark(got, cols), key=repr) == sorted(rows_of_spark(want, cols), key=repr)
        assert (synced.n_chunks, synced.avgdl) == (fresh.n_chunks, fresh.avgdl)
        questions = spark.createDataFrame([(1, "alpha beta gamma delta")], schemas.SEARCH_QUESTIONS)
        assert rows_of_spark(r.keyword_hits(synced, questions), r.HIT_COLUMNS) == rows_of_spark(r.keyword_hits(fresh, questions), r.HIT_COLUMNS)

    for i, updates in enumerate([*UPDATES, UPDATES[0]]):  # the first ones are received again at the end
        # the times run backwards, as only the number of an update counts
        _write(spark, [(n, p, dt.datetime(2026, 1, 9 - i), len(c or b""), c) for n, p, c in updates], f"{landing}/u{i}", schemas.DOC_UPDATES)
        sync()
        if i < len(UPDATES):
            folder.update({path: content for _, path, content in updates})
            folder = {path: content for path, content in folder.items() if content is not None}
        check()
    sync()
    doc_index.compact_index(spark, root)
    check()
