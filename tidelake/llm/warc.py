"""Writing web pages as WARC archives and reading archives in parallel byte ranges.

Each record is a gzip member of its own.  The reader cuts every archive into ranges; a task
looks for gzip magic in its range, accepts a candidate only if it decodes to a WARC header, and
owns the records that start inside, reading past its end to finish the last one.  So large
archives are read by many tasks without an index.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidelake.session import work_dir
from tidelake.sources.tables import read_table

MAGIC = b"\x1f\x8b\x08"
#: Bytes of an archive that one task searches, and that it reads at a time.
RANGE_BYTES, CHUNK = 64 << 20, 1 << 20
#: Beyond so many ranges a task searches several.
MAX_TASKS = 100_000
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_NAMESPACE = uuid.UUID("6ba7b811-9dad-11d1-80b4-00c04fd430c8")  # the standard one for URLs


def _record_id(page_id: int | None, url: str | None, digest: str) -> str:
    """The same for equal pages only, also where ids are missing or used twice."""
    return f"<urn:uuid:{uuid.uuid5(_NAMESPACE, f'page:{page_id} {digest} {url}')}>"


def _record(page_id: int | None, url: str | None, payload: bytes, refers_to: dict | None) -> bytes:
    """One gzipped record; a revisit holds no payload but names the page (``id`` and ``url``) that has it."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    block = _HTTP + (payload if refers_to is None else b"")
    header = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(page_id, url, digest),
        "WARC-Date": "1970-01-01T00:00:00Z",
        # a line break in a URL would start a header of its own
        "WARC-Target-URI": "".join((url or "").splitlines()),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if page_id is not None:
        header["Page-ID"] = page_id
    if refers_to is not None:
        header |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                   "WARC-Refers-To": _record_id(refers_to["id"], refers_to["url"], digest)}
        if refers_to["id"] is not None:
            header["Refers-To-Page-ID"] = refers_to["id"]
    lines = "".join(f"{name}: {value}\r\n" for name, value in header.items())
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str, id_column: str = "page_id", url_column: str = "url",
                   payload_column: str = "html", least_bytes: int = 0) -> int:
    """Write one record per page into a new ``folder`` that all executors share; returns the archives' number.

    Of pages with equal payloads of at least ``least_bytes`` the one with the largest id is a
    response and the others revisit it; all others are responses.  A null payload is empty.  Ids are
    integers; a null one is smaller than all others and left out of the record, and of pages with one
    id the one with the largest URL counts.  Repeated rows become equal records.  Archives appear
    under their final names when complete, so an attempt that was lost leaves nothing that is read.
    """
    rows = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"),
                        F.coalesce(F.col(payload_column).cast("binary"), F.lit(b"")).alias("payload"))
    # (length, digest) stands for the payload; only payloads that repeat need a look at the others
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    repeated = (rows.filter(F.length("payload") >= least_bytes).groupBy("digest").agg(F.max(F.struct("id", "url")).alias("first"), F.count(F.lit(1)).alias("n"))
                .filter("n > 1").select("digest", "first"))
    marked = (rows.join(repeated, "digest", "left")
              .select("id", "url", "payload", F.when(~F.struct("id", "url").eqNullSafe(F.col("first")), F.col("first")).alias("refers_to")))

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)
        task = TaskContext.get()
        store.create_dir(root, recursive=True)
        attempt, records = f"{root}/_attempt-{task.taskAttemptId()}", 0
        with store.open_output_stream(attempt) as out:
            for batch in batches:
                for page_id, url, payload, refers_to in zip(*(batch[name] for name in ("id", "url", "payload", "refers_to"))):
                    out.write(_record(page_id.as_py(), url.as_py(), payload.as_py(), refers_to.as_py()))
                    records += 1
        store.move(attempt, f"{root}/part-{task.partitionId():05d}.warc.gz")
        yield pa.RecordBatch.from_pydict({"records": [records]})

    return marked.mapInArrow(written, "records long").count()


class _Source:
    """A file that is read on from any position, a chunk at a time."""

    def __init__(self, file: pa.NativeFile, at: int):
        self._file, self.at, self.bytes = file, at, b""
        file.seek(at)

    def more(self) -> bool:
        chunk = self._file.read(CHUNK)
        self.bytes += chunk
        return bool(chunk)

    def skip(self, count: int) -> None:
        self.bytes, self.at = self.bytes[count:], self.at + count


def _member(source: _Source) -> Iterator[bytes]:
    """The decoded bytes of the gzip member at the source's position, which moves past it."""
    decoder = zlib.decompressobj(31)
    while not decoder.eof:
        if not source.bytes and not source.more():
            raise zlib.error("the archive ends inside a record")
        data = decoder.decompress(source.bytes, CHUNK)
        rest = decoder.unused_data if decoder.eof else decoder.unconsumed_tail
        source.skip(len(source.bytes) - len(rest))
        yield data


def _is_record(source: _Source) -> bool:
    """Whether the candidate at the source's position decodes to the start of a WARC header."""
    while len(source.bytes) < 4096 and source.more():
        pass
    try:
        return zlib.decompressobj(31).decompress(source.bytes[:4096], 5) == b"WARC/"
    except zlib.error:
        return False


def records_in_range(file: pa.NativeFile, begin: int, end: int, with_payload: bool = False) -> Iterator[dict]:
    """Header fields, payload length and SHA-1 of the records that start in [``begin``, ``end``)."""
    source = _Source(file, begin)
    while source.at < end:
        found = source.bytes.find(MAGIC)
        if found < 0:
            source.skip(max(0, len(source.bytes) - len(MAGIC) + 1))  # magic may lie across two chunks
            if not source.more():
                return
            continue
        source.skip(found)
        if source.at >= end:
            return
        if not _is_record(source):
            source.skip(1)
            continue
        parts, head = _member(source), b""
        while b"\r\n\r\n" not in head:
            head += next(parts)
        head, _, block = head.partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        left = int(fields["Content-Length"])
        while b"\r\n\r\n" not in block:
            block += next(parts)
        http, _, payload = block.partition(b"\r\n\r\n")
        left -= len(http) + 4
        digest, length, kept = hashlib.sha1(), left, []
        while True:  # the payload ends before the record's closing line breaks
            digest.update(payload[:left])
            if with_payload:
                kept.append(payload[:left])
            left -= len(payload[:left])
            payload = next(parts, None)
            if payload is None:
                break
        yield {"fields": fields, "length": length, "sha1": base64.b32encode(digest.digest()).decode(), "payload": b"".join(kept)}


def read_archives(spark: SparkSession, folder: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """One row per record of the ``.warc.gz`` files in ``folder``: its header ``fields``, and ``length`` and ``sha1`` of its payload."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(folder).select("path", "length")
    ranges = files.select("path", F.explode(F.sequence(F.lit(0).cast("long"), F.col("length"), F.lit(range_bytes).cast("long"))).alias("begin"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, begin in zip(batch["path"].to_pylist(), batch["begin"].to_pylist()):
                store, name = fs.FileSystem.from_uri(path)
                with store.open_input_file(name) as file:
                    found = [(list(r["fields"].items()), r["length"], r["sha1"]) for r in records_in_range(file, begin, begin + range_bytes)]
                fields, length, sha1 = zip(*found) if found else ((), (), ())
                yield pa.RecordBatch.from_arrays([pa.array(fields, pa.map_(pa.string(), pa.string())), pa.array(length, pa.int64()), pa.array(sha1, pa.string())],
                                                 ["fields", "length", "sha1"])

    # a given number of partitions, because Spark would merge these tiny rows into one task
    tasks = min(MAX_TASKS, max(1, ranges.count()))
    return ranges.repartition(tasks, "path", "begin").mapInArrow(read, "fields map<string,string>, length long, sha1 string")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, read the archives back, and describe each page's full payload.

    A revisit's payload is that of the response it refers to.
    """
    return archive_and_describe(read_table(spark, tables_dir, "pages"))


def archive_and_describe(pages: DataFrame) -> DataFrame:
    """One row per page, repeated ones too, as read back from new archives; see ``write_archives``."""
    spark = pages.sparkSession
    folder = f"{work_dir(spark, 'warc')}/archives"
    write_archives(pages, folder)
    fields = F.col("fields")
    records = read_archives(spark, folder).select(
        fields["Page-ID"].cast("long").alias("page_id"), F.col("length").alias("payload_bytes"),
        F.col("sha1").alias("payload_digest"), fields["WARC-Type"].alias("record_type"),
        fields["Refers-To-Page-ID"].cast("long").alias("refers_to"),
        fields["WARC-Record-ID"].alias("record_id"), fields["WARC-Refers-To"].alias("of")).checkpoint()
    responses = records.filter("record_type = 'response'")
    # a repeated page has several equal responses
    full = responses.groupBy("record_id").agg(F.first("payload_bytes").alias("bytes"), F.first("payload_digest").alias("digest"))
    revisits = (records.filter("record_type = 'revisit'").drop("record_id").join(full, F.col("of") == F.col("record_id"))
                .select("page_id", F.col("bytes").alias("payload_bytes"), F.col("digest").alias("payload_digest"), "record_type", "refers_to"))
    return responses.drop("record_id", "of").unionByName(revisits)
