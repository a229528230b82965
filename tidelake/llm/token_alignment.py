"""Alignment of two tokenizers' tokens over the same bytes.

Byte offsets where a token of either tokenizer ends cut a text into groups of tokens that cover
the same bytes.  Both tokenizers part a text at single spaces between words, so every word with
the space before it gives whole groups, and words seen before need no encoding.

A range of a text may begin and end anywhere.  It yields a fragment: an open head up to its first
boundary, the closed groups, and an open tail.  Fragments compose associatively, the tail of one with
the head of the next, so long documents are cut into ranges, handled in many tasks and put
together by a tree reduction.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache, reduce
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tidelake.session import shared_root, work_dir
from tidelake.sources.tables import read_table

BYTE_LEVEL_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: Longer documents are cut into ranges of so many characters.
RANGE_CHARS = 1 << 16
#: Fragments composed by one task of the tree reduction.
FAN_IN = 16
#: Words that each worker remembers, about 40 MB; longer ones are forgotten at once.
REMEMBERED_WORDS, LONGEST_WORD = 100_000, 64
#: Documents aligned at a time, and links counted at a time.
TEXTS, LINKS = 256, 1_000_000
#: The counts of up to so many different links are sent to every task (about 50 MB); more are joined.
BROADCAST_LINKS = 4_000_000

#: How byte-level vocabularies part a text before they merge bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A pair of linked ids.
LINK = np.dtype("<u4")
#: Before such a space both tokenizers end a token: none has one that holds a space after another sign.
_BOUNDARY = re.compile(r"(?<=[^ ]) (?=\S)")


class Closed(NamedTuple):
    """Whole groups: numbers of tokens and groups, id pairs linked, groups as text; not ``exact`` if bytes were lost."""

    n_a: int = 0
    n_b: int = 0
    n_groups: int = 0
    links: bytes = b""
    groups: bytes = b""
    exact: bool = True


def join_closed(parts: Iterable[Closed]) -> Closed:
    parts = [part for part in parts if part.n_groups or not part.exact]
    if not parts:
        return Closed()
    n_a, n_b, n_groups, links, groups, exact = zip(*parts)
    return Closed(sum(n_a), sum(n_b), sum(n_groups), b"".join(links), b";".join(groups), all(exact))


class Fragment(NamedTuple):
    """A range of a text: the text up to its first boundary, closed groups, the text from its last boundary.

    Without a boundary all text is in ``head`` and ``closed`` is None.
    """

    head: str
    closed: Closed | None
    tail: str


def _token_bytes() -> dict[str, int]:
    """The sign that stands for each byte in a byte-level vocabulary: printable ones for themselves, the others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}


class Aligner:
    """Aligns texts by a byte-level tokenizer (A) and a piece model (B)."""

    def __init__(self, byte_level_json: str, piece_model: bytes):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        signs, model = _token_bytes(), json.loads(byte_level_json)
        special = {token["content"] for token in model["added_tokens"]}  # inside texts these are plain text
        ranks = {bytes(map(signs.__getitem__, token)): number for token, number in model["model"]["vocab"].items() if token not in special}
        self._a = Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._b = SentencePieceProcessor(model_proto=piece_model)
        self._bytes_a = [b""] * (max(ranks.values()) + 1)
        for token, number in ranks.items():
            self._bytes_a[number] = token
        pieces = map(self._b.id_to_piece, range(self._b.get_piece_size()))
        self._bytes_b = [bytes([int(piece[3:5], 16)]) if self._b.is_byte(i) else piece.replace("▁", " ").encode()
                         for i, piece in enumerate(pieces)]
        if len(self._bytes_a) * len(self._bytes_b) > np.iinfo(LINK).max:
            raise ValueError("the vocabularies have too many pairs of ids for 32 bits")
        self._lengths_a, self._lengths_b = (np.array(list(map(len, x))) for x in (self._bytes_a, self._bytes_b))
        # the digits of every id, 0 before the first, and room for a separator
        most = max(len(self._bytes_a), len(self._bytes_b))
        width = len(str(most))
        self._decimals = np.array([list(str(i).encode().rjust(width, b"\0") + b",") for i in range(most)], np.uint8)
        self._digits = (self._decimals[:, :-1] > 0).sum(axis=1)
        self._known: dict[str, Closed] = {}
        self._long: list[str] = []

    def fragment(self, text: str) -> Fragment:
        head, *words = _BOUNDARY.split(text)
        if not words:
            return Fragment(head, None, "")
        return Fragment(head, self._closed(words[:-1]), words[-1])

    def compose(self, left: Fragment, right: Fragment) -> Fragment:
        """The fragment of two neighbouring ranges."""
        middle = self.fragment((left.head if left.closed is None else left.tail) + right.head)
        if left.closed is None and right.closed is None:
            return middle
        words = [middle.head] if middle.closed is None else [middle.head, middle.tail]
        inner = [] if middle.closed is None else [middle.closed]
        if left.closed is None:
            rest = inner + [self._closed(words[1:])]
            return Fragment(words[0], join_closed([*rest, right.closed]), right.tail)
        if right.closed is None:
            return Fragment(left.head, join_closed([left.closed, self._closed(words[:-1]), *inner]), words[-1])
        return Fragment(left.head, join_closed([left.closed, self._closed(words[:1]), *inner, self._closed(words[1:]), right.closed]), right.tail)

    def finish(self, whole: Fragment) -> Closed:
        """The groups of a whole text; none for an empty one or where a tokenizer loses bytes."""
        if whole.closed is None:
            found = self._closed([whole.head]) if whole.head else Closed()
        else:
            found = join_closed([self._closed([whole.head]), whole.closed, self._closed([whole.tail])])
        return found if found.exact else Closed()

    def texts(self, texts: list[str | None]) -> list[Closed]:
        """The groups of whole texts."""
        split = [_BOUNDARY.split(text) if text else [] for text in texts]
        known = self._remember(set().union(*split))
        found = [join_closed([known[word] for word in words]) for words in split]
        self._forget()
        return [one if one.exact else Closed() for one in found]

    def _closed(self, words: list[str]) -> Closed:
        known = self._remember(set(words))
        found = join_closed([known[word] for word in words])
        self._forget()
        return found

    def _remember(self, words: set[str]) -> dict[str, Closed]:
        new = list(words.difference(self._known))
        if new:
            self._known.update(zip(new, self._align(new)))
        self._long = [word for word in new if len(word) > LONGEST_WORD]
        return self._known

    def _forget(self) -> None:
        for word in self._long:
            del self._known[word]
        self._long = []
        if len(self._known) > REMEMBERED_WORDS:
            self._known.clear()

    def _align(self, words: list[str]) -> list[Closed]:
        """The groups of each word with the space before it, all words laid end to end."""
        ids_a = [self._a.encode_ordinary(" " + word) for word in words]
        ids_b = self._b.encode(words, num_threads=1)
        if b"".join(map(self._bytes_a.__getitem__, chain(*ids_a))) != (raw := f" {' '.join(words)}".encode()) or b"".join(map(self._bytes_b.__getitem__, chain(*ids_b))) != raw:
            if len(words) == 1:
                return [Closed(exact=False)]
            half = len(words) // 2  # until the words are found of which bytes were lost
            return self._align(words[:half]) + self._align(words[half:])
        n_a, n_b = np.array(list(map(len, ids_a))), np.array(list(map(len, ids_b)))
        a, b = np.fromiter(chain(*ids_a), np.int64, n_a.sum()), np.fromiter(chain(*ids_b), np.int64, n_b.sum())
        last_a, last_b = np.cumsum(self._lengths_a[a]) - 1, np.cumsum(self._lengths_b[b]) - 1
        ended = np.zeros(len(raw), np.int8)
        ended[last_a] = 1
        ended[last_b] += 2
        # bytes between two ends belong to one token of either tokenizer, which links these
        stops = np.flatnonzero(ended)
        kind = ended[stops]
        by_a, by_b, closes = kind & 1, kind >> 1, kind == 3
        links = (a[np.cumsum(by_a) - by_a] * len(self._bytes_b) + b[np.cumsum(by_b) - by_b]).astype(LINK).tobytes()
        # a group's A tokens come before its B tokens
        closed_a, closed_b = ended[last_a] == 3, ended[last_b] == 3
        before_a, before_b = np.flatnonzero(closed_a) + 1, np.append(0, np.flatnonzero(closed_b) + 1)
        at_a = np.arange(len(a)) + before_b[np.cumsum(closed_a) - closed_a]
        at_b = np.arange(len(b)) + before_a[np.cumsum(closed_b) - closed_b]
        signs, size = np.empty((len(a) + len(b), self._decimals.shape[1]), np.uint8), np.empty(len(a) + len(b), np.int64)
        signs[at_a], signs[at_b], size[at_a], size[at_b] = self._decimals[a], self._decimals[b], self._digits[a], self._digits[b]
        signs[at_a[closed_a], -1], signs[at_b[closed_b], -1] = ord("|"), ord(";")
        signs = signs.ravel()
        groups = signs[signs > 0].tobytes()
        # where each word ends in the links, in the groups and in their text
        words_end = np.cumsum(n_a) - 1
        stop = np.searchsorted(stops, last_a[words_end]) + 1
        n_groups = np.cumsum(closes)[stop - 1]
        text = np.cumsum(size + 1)[np.cumsum(n_a + n_b) - 1]
        link, text = [0, *(LINK.itemsize * stop).tolist()], [0, *text.tolist()]
        return [Closed(na, nb, ng, links[i:j], groups[k:m - 1]) for na, nb, ng, i, j, k, m in
                zip(n_a.tolist(), n_b.tolist(), np.diff(n_groups, prepend=0).tolist(), link, link[1:], text, text[1:])]


@lru_cache(maxsize=1)
def _aligner(byte_level_json: str, piece_model: bytes) -> Aligner:
    """One aligner for all tasks of a worker."""
    return Aligner(byte_level_json, piece_model)


def piece_ids(piece_file: str) -> int:
    """How many ids a piece model has."""
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=piece_file).get_piece_size()


_CLOSED = ["n_a", "n_b", "n_groups", "links", "groups"]
_CLOSED_TYPES = "n_a long, n_b long, n_groups long, links binary, groups string"


def _closed_columns(found: list[Closed]) -> list[pa.Array]:
    n_a, n_b, n_groups, links, groups, _ = zip(*found) if found else [()] * 6
    return [pa.array(n_a, pa.int64()), pa.array(n_b, pa.int64()), pa.array(n_groups, pa.int64()), pa.array(links, pa.binary()),
            pa.array(groups, pa.binary()).cast(pa.string())]


def _fragment_rows(keys: list[pa.Array], found: list[Fragment]) -> pa.RecordBatch:
    closed = [one.closed or Closed() for one in found]
    columns = [pa.array([one.head for one in found], pa.string()), pa.array([one.tail for one in found], pa.string()),
               pa.array([one.closed is None for one in found], pa.bool_()), pa.array([one.exact for one in closed], pa.bool_())]
    return pa.RecordBatch.from_arrays([*keys, *columns, *_closed_columns(closed)], ["row", "part", "id", "head", "tail", "whole", "exact", *_CLOSED])


def _fragments(rows: pa.RecordBatch | pa.Table) -> list[Fragment]:
    return [Fragment(x["head"], None if x["whole"] else Closed(x["n_a"], x["n_b"], x["n_groups"], x["links"], x["groups"].encode(), x["exact"]), x["tail"])
            for x in rows.to_pylist()]


def align_tokens(docs: DataFrame, byte_level_file: str, piece_file: str, id_column: str = "doc_id", text_column: str = "text",
                 range_chars: int = RANGE_CHARS) -> DataFrame:
    """Align each text's tokens by a byte-level tokenizer (A) and a piece model (B), both over a space and the text.

    Returns the id, ``n_a`` and ``n_b`` tokens, ``n_groups``, ``links`` and ``groups`` of every document.
    ``groups`` reads ``a1,a2|b1;a3|b2``.  ``links`` has a 32-bit number, ``a`` times the number of B's ids
    plus ``b``, for each two tokens whose bytes overlap.  Null and empty texts, and texts of which
    a tokenizer doesn't keep every byte, have no tokens.  Repeated rows are aligned each, and an
    empty table gives no rows.  Other columns of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    shared_root(spark)
    with open(byte_level_file, encoding="utf-8") as a, open(piece_file, "rb") as b:
        files = spark.sparkContext.broadcast((a.read(), b.read()))
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, {_CLOSED_TYPES}"
    is_long = F.coalesce(F.length("text") > range_chars, F.lit(False))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*files.value)
        for part in (batch.slice(k, TEXTS) for batch in batches for k in range(0, len(batch), TEXTS)):
            yield pa.RecordBatch.from_arrays([part["id"], *_closed_columns(aligner.texts(part["text"].to_pylist()))], ["id", *_CLOSED])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*files.value)
        for part in (batch.slice(k, FAN_IN) for batch in batches for k in range(0, len(batch), FAN_IN)):
            yield pa.RecordBatch.from_arrays([part["id"], *_closed_columns([aligner.finish(one) for one in _fragments(part)])], ["id", *_CLOSED])

    long = _composed(rows.filter(is_long), files, id_type, range_chars)
    return rows.filter(~is_long).mapInArrow(align, schema).unionByName(long.mapInArrow(finish, schema)).withColumnRenamed("id", id_column)


def _composed(rows: DataFrame, files: Broadcast, id_type: str, range_chars: int) -> DataFrame:
    """One fragment for each long document: aligned range by range, then composed by a tree reduction."""
    schema = f"row long, part long, id {id_type}, head string, tail string, whole boolean, exact boolean, {_CLOSED_TYPES}"
    # written first, as rows are numbered by where they lie
    ranges = (rows.withColumn("row", F.monotonically_increasing_id())
              .select("row", "id", "text", F.posexplode(F.sequence(F.lit(1), F.length("text"), F.lit(range_chars))).alias("part", "start"))
              .select("row", F.col("part").cast("long").alias("part"), "id", F.expr(f"substring(text, start, {range_chars})").alias("text"))
              .checkpoint())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*files.value)
        for some in (batch.slice(k, FAN_IN) for batch in batches for k in range(0, len(batch), FAN_IN)):
            yield _fragment_rows([some["row"], some["part"], some["id"]], [aligner.fragment(text) for text in some["text"].to_pylist()])

    def compose(table: pa.Table) -> pa.Table:
        aligner, table = _aligner(*files.value), table.sort_by("part")
        first = table.slice(0, 1).to_batches()[0]
        part = pa.array([first["part"][0].as_py() // FAN_IN], pa.int64())
        return pa.Table.from_batches([_fragment_rows([first["row"], part, first["id"]], [reduce(aligner.compose, _fragments(table))])])

    most = ranges.agg(F.max("part")).first()[0] or 0
    fragments = ranges.repartition("row", "part").mapInArrow(cut, schema)
    while most:
        fragments = fragments.groupBy("row", F.floor(F.col("part") / FAN_IN).alias("up")).applyInArrow(compose, schema)
        most //= FAN_IN
    return fragments


def link_counts(aligned: DataFrame) -> DataFrame:
    """``link`` and ``n``, how often all documents together have it."""
    return aligned.select("links").mapInArrow(count_links, "link long, n long").groupBy("link").agg(F.sum("n").alias("n"))


def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of the links in the ``links`` column; a link may come in several batches.

    A batch can hold far more links than are counted at a time, so it is taken in slices.
    """
    waiting, size = [], 0
    for part in (batch.slice(k, TEXTS) for batch in batches for k in range(0, len(batch), TEXTS)):
        waiting.append(np.frombuffer(b"".join(part["links"].to_pylist()), LINK))
        size += len(waiting[-1])
        if size >= LINKS:
            yield _counts(waiting)
            waiting, size = [], 0
    yield _counts(waiting)


def _counts(waiting: list[np.ndarray]) -> pa.RecordBatch:
    links, n = np.unique(np.concatenate(waiting or [np.empty(0, LINK)]), return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(links.astype(np.int64)), pa.array(n.astype(np.int64))], ["link", "n"])


def weigh_links(aligned: DataFrame, ids_b: int, broadcast_links: int = BROADCAST_LINKS) -> DataFrame:
    """Append ``n_links``, ``count_sum`` and ``n_best`` to a stored table of aligned documents.

    A link's count is how often the whole table has it; the best links are those whose count is the
    highest among all with the same B id.  ``ids_b`` is the number of B's ids.
    """
    spark = aligned.sparkSession
    shared_root(spark)
    counts = link_counts(aligned).checkpoint()
    b = F.col("link") % ids_b
    highest = counts.groupBy(b.alias("b")).agg(F.max("n").alias("highest"))
    judged = counts.withColumn("b", b).join(highest, "b").select("link", "n", (F.col("n") == F.col("highest")).alias("best"))
    if counts.count() > broadcast_links:
        return _joined(aligned, judged)
    table = judged.toArrow().sort_by("link")
    known = spark.sparkContext.broadcast((table["link"].to_numpy().astype(LINK), table["n"].to_numpy(), table["best"].to_numpy()))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links, n, best = known.value
        for part in (batch.slice(k, TEXTS) for batch in batches for k in range(0, len(batch), TEXTS)):
            found = part["links"].to_pylist()
            at = np.searchsorted(links, np.frombuffer(b"".join(found), LINK))
            ends = np.cumsum([0, *(len(one) // LINK.itemsize for one in found)])
            sums, bests = (np.concatenate([[0], np.cumsum(x[at], dtype=np.int64)])[ends] for x in (n, best))
            yield pa.RecordBatch.from_arrays([*part.columns, *(pa.array(np.diff(x)) for x in (ends, sums, bests))], names)

    names = [*aligned.columns, *_WEIGHTS]
    return aligned.mapInArrow(weigh, StructType([*aligned.schema, *(StructField(name, LongType()) for name in _WEIGHTS)]))


_WEIGHTS = ["n_links", "count_sum", "n_best"]


def _joined(aligned: DataFrame, judged: DataFrame) -> DataFrame:
    """The same for any number of different links, by a join."""
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (batch.slice(k, TEXTS) for batch in batches for k in range(0, len(batch), TEXTS)):
            for row, links in zip(part["row"], part["links"]):
                link, times = np.unique(np.frombuffer(links.as_py(), LINK), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(link), row.as_py())), pa.array(link.astype(np.int64)), pa.array(times.astype(np.int64))],
                                                 ["row", "link", "times"])

    # written first, as rows are numbered by where they lie
    rows = aligned.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    weights = (rows.select("row", "links").mapInArrow(unpack, "row long, link long, times long").join(judged, "link").groupBy("row")
               .agg(F.sum("times").alias("n_links"), F.sum(F.col("times") * F.col("n")).alias("count_sum"),
                    F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best")))
    return rows.join(weights, "row", "left").drop("row").fillna(0, _WEIGHTS)


def document_alignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of both vocabularies in ``TOKENIZER_DIR`` align over every document."""
    folder = os.environ["TOKENIZER_DIR"]
    byte_level_file, piece_file = os.path.join(folder, BYTE_LEVEL_FILE), os.path.join(folder, PIECE_FILE)
    aligned = align_tokens(read_table(spark, tables_dir, "documents"), byte_level_file, piece_file)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    path = f"{work_dir(spark, 'token-alignment')}/aligned"
    aligned.select("doc_id", "n_a", "n_b", "n_groups", digest.alias("groups_sha256"), "links").write.option("compression", "zstd").parquet(path)
    return weigh_links(spark.read.parquet(path), piece_ids(piece_file)).drop("links")
