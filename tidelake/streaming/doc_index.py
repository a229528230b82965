"""Keep the search index current as text files arrive, change, move or are removed.

Each micro-batch of files is chunked and embedded like a full build
(:mod:`tidelake.plans.retrieval`) and written under the index folder as

* ``versions/batch_id=N`` -- ``path, version``: every file the batch saw, also those that are now
  empty or removed;
* ``chunks/batch_id=N``   -- the batch's chunk rows with their vectors and token counts;
* ``postings/batch_id=N`` -- the batch's keyword postings.

Each batch folder is written with overwrite, so a batch replayed after a failure replaces its
own output.  Readers take, for every path, only the rows of its latest version (the highest version,
then the latest batch).  So a changed file's old chunks drop out, a removed or emptied file
has none, and no chunk id appears twice.  Nothing is rewritten in place: the work per batch is
proportional to the batch, not to the index.  Progress is the checkpoint folder.

A version is the file's modification time, or a number that the source gives its updates.  An index
may start from a folder's present files (:func:`start_from`), which every update follows.

:func:`compact_index` writes the resolved index as ``snapshot/*/upto=N`` with its corpus statistics;
readers then combine the newest snapshot with the batches after ``N`` only, so reads do not grow
with history.  :func:`stored_index` hands the current state to any search.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidelake.operators.topk import top_k_per_group
from tidelake.plans.retrieval import (INDEX_COLUMNS, SearchIndex, chunk_documents, corpus_statistics, document_texts, embedded_chunks,
                                      postings_of, term_frequencies)
from tidelake.sources.files import path_exists
from tidelake.sources.sinks import parquet_sink

#: Before every update: the batch and the version of the files that an index starts from.
BASE_BATCH, BASE_VERSION = -1, -(1 << 63)


def modified() -> Column:
    """A file's version by its modification time, in microseconds."""
    return F.unix_micros("modificationTime")


def _write_files(files: DataFrame, manifest: DataFrame, root: str, part: str) -> None:
    """Index file rows with a ``version``; without content a file has no chunks."""
    docs = document_texts(files, manifest).persist()
    try:
        chunks = embedded_chunks(chunk_documents(docs))
        parquet_sink(chunks, f"{root}/chunks/{part}")
        stored = files.sparkSession.read.parquet(f"{root}/chunks/{part}")
        parquet_sink(postings_of(stored, keep=["path"]), f"{root}/postings/{part}")
        # readers go by the versions, so they come last
        parquet_sink(files.select("path", "version"), f"{root}/versions/{part}")
    finally:
        docs.unpersist()


def index_batch(files: DataFrame, manifest: DataFrame, root: str, batch_id: int, version: Column | None = None) -> None:
    """Index one batch of file rows under ``root``; null content removes a file.  Rerunning a batch rewrites it."""
    numbered = files.withColumn("version", modified() if version is None else version)
    latest = top_k_per_group(numbered, ["path"], [F.col("version").desc()], 1).drop("rank")
    _write_files(latest, manifest, root, f"batch_id={batch_id}")


def start_from(files: DataFrame, manifest: DataFrame, root: str) -> None:
    """Begin an index with the files that a folder holds now; any update is newer than they are."""
    base = files.withColumn("version", F.lit(BASE_VERSION).cast("long"))
    _write_files(base, manifest, root, f"batch_id={BASE_BATCH}")


def start_index_updates(files: DataFrame, manifest_path: str, root: str, checkpoint: str,
                        available_now: bool = True, version: Column | None = None) -> StreamingQuery:
    """Start (or resume) applying the stream of file rows ``files`` to the index at ``root``.

    The manifest is read again for every batch, so a manifest updated alongside the files is
    picked up by the next batch.  ``version`` orders the rows of one path where modification
    times don't (an update number, for one).
    """
    spark = files.sparkSession

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        index_batch(batch, spark.read.parquet(manifest_path), root, batch_id, version)

    writer = files.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _snapshot_upto(spark: SparkSession, root: str) -> int | None:
    """The last batch covered by the newest snapshot, or None before the first compaction."""
    path = f"{root}/snapshot/versions"
    if not path_exists(spark, path):
        return None
    row = spark.read.parquet(path).agg(F.max("upto").alias("upto")).first()
    return None if row["upto"] is None else int(row["upto"])


def _rows(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Rows of one index table: the newest snapshot plus the batches after it.

    The log is partitioned by ``batch_id``, so the batches a snapshot covers are pruned unread.
    """
    log = spark.read.parquet(f"{root}/{name}")
    upto = _snapshot_upto(spark, root)
    if upto is None:
        return log
    snap = spark.read.parquet(f"{root}/snapshot/{name}").filter(F.col("upto") == upto).drop("upto")
    return snap.unionByName(log.filter(F.col("batch_id") > upto), allowMissingColumns=True)


def _latest_versions(spark: SparkSession, root: str, upto: int | None = None) -> DataFrame:
    versions = _rows(spark, root, "versions")
    if upto is not None:
        versions = versions.filter(F.col("batch_id") <= upto)
    newest = F.max(F.struct("version", "batch_id")).alias("v")
    return versions.groupBy("path").agg(newest).select("path", "v.version", "v.batch_id")


def _current(spark: SparkSession, root: str, name: str) -> DataFrame:
    latest = _latest_versions(spark, root).select("path", "batch_id")
    return _rows(spark, root, name).join(latest, ["path", "batch_id"])


def current_chunks(spark: SparkSession, root: str) -> DataFrame:
    """The chunk table as of the last committed batch: each file's latest version only."""
    return _current(spark, root, "chunks").select(*INDEX_COLUMNS)


def current_postings(spark: SparkSession, root: str) -> DataFrame:
    """``term, id, tf, chunk_len`` of the current chunks."""
    return _current(spark, root, "postings").select("term", "id", "tf", "chunk_len")


def stored_index(spark: SparkSession, root: str) -> SearchIndex:
    """The current index for any search, with corpus statistics of exactly its chunks.

    They are read from the newest snapshot when it covers every batch, else counted from the current rows.
    """
    chunks, postings = _current(spark, root, "chunks").drop("batch_id"), current_postings(spark, root)
    upto = _snapshot_upto(spark, root)
    if upto is not None and spark.read.parquet(f"{root}/versions").filter(F.col("batch_id") > upto).isEmpty():
        terms, corpus = (spark.read.parquet(f"{root}/snapshot/{name}").filter(F.col("upto") == upto).drop("upto") for name in ("terms", "corpus"))
    else:
        terms, corpus = term_frequencies(postings), corpus_statistics(chunks)
    row = corpus.first()
    return SearchIndex(root, chunks, postings, terms, int(row["n_chunks"]), float(row["avgdl"]))


def compact_index(spark: SparkSession, root: str) -> int | None:
    """Write the current index as a snapshot covering every committed batch; returns that batch.

    Readers then take the snapshot and only later batches, so reads stop growing with the
    history of old versions.  Earlier snapshots and batch folders are left in place (a reader
    that started before may still use them).  When the newest snapshot already covers the last
    batch nothing is written, so compacting twice is harmless.  Run it between stream batches or from the
    stream's own writer, as with any single-writer table.
    """
    versions = spark.read.parquet(f"{root}/versions")
    top = versions.agg(F.max("batch_id").alias("b")).first()["b"]
    if top is None:
        return None
    upto = int(top)
    prior = _snapshot_upto(spark, root)
    if prior is not None and prior >= upto:
        return prior  # the newest snapshot already covers every committed batch
    # The latest version of each file among batches up to ``upto``, fixed once in a staging
    # folder so that chunks and postings are cut against the same versions.
    staged = parquet_sink(_latest_versions(spark, root, upto), f"{root}/snapshot_staging/upto={upto}")
    keys = spark.read.parquet(staged)
    for name in ("chunks", "postings"):
        rows = _rows(spark, root, name).filter(F.col("batch_id") <= upto)
        parquet_sink(rows.join(keys.select("path", "batch_id"), ["path", "batch_id"]),
                     f"{root}/snapshot/{name}/upto={upto}")
    written = {name: spark.read.parquet(f"{root}/snapshot/{name}/upto={upto}") for name in ("chunks", "postings")}
    parquet_sink(term_frequencies(written["postings"]), f"{root}/snapshot/terms/upto={upto}")
    parquet_sink(corpus_statistics(written["chunks"]), f"{root}/snapshot/corpus/upto={upto}")
    # The versions snapshot is what readers look for, so it is written last.
    parquet_sink(keys, f"{root}/snapshot/versions/upto={upto}")
    return upto
