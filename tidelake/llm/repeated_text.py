"""Removing passages that repeat across documents, by difference-cover suffix grouping.

To find equal strings of ``LENGTH`` bytes it isn't necessary to sort every suffix.  Positions
whose remainder by ``PERIOD`` is in a difference cover are sampled: any two equal strings hold a
sampled position at the same distance from their starts.  Names stand for the sampled suffixes'
first bytes and are built from triples.  Sorting the names puts equal ones next to each other,
and only strings around names that occur again go on.  Those get names for their full length and
are merged in a second sort, which tells each the first document that has it.

Texts are handled in blocks of about a megabyte.  A block sends each name once, however many of
its documents hold it, so that a very common passage doesn't crowd the task that compares it.
Names travel in ascending order as differences, and only a bit for each comes back.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.llm.expressions import document_key
from tidelake.session import shuffles_dropped, work_dir
from tidelake.sources.tables import read_table

LENGTH = 50
#: Every remainder is a difference of two members of the cover.
PERIOD, COVER = 13, np.array([0, 1, 3, 9])
#: Length of the sampled suffixes' prefix: what a string surely holds after its first sampled position.
PREFIX = LENGTH - PERIOD + 1
#: Bytes of text in a block, and names that one task sorts.
BLOCK_BYTES, SORTED_NAMES = 1 << 20, 3_000_000
#: Full-length names are sorted in so many rounds, to need less disk at once.
ROUNDS = 2

_LOW = np.uint64((1 << 32) - 1)
_SENT, _BACK = "part int, block long, names binary, owners binary", "part int, block long, again binary"


def _triple(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """A 64-bit name of three names in a row."""
    name = (a * np.uint64(0x9E3779B97F4A7C15) + b) * np.uint64(0xC2B2AE3D27D4EB4F) + c
    name ^= name >> np.uint64(29)
    name *= np.uint64(0x165667B19E3779F9)
    return name ^ (name >> np.uint64(32))


def names(text: np.ndarray, places: np.ndarray, width: int) -> np.ndarray:
    """Names of the strings of ``width`` bytes that start at ``places`` in ``text``.

    Eight bytes name themselves; a name and the next two eights make a longer name.
    """
    if not len(places):
        return np.empty(0, np.uint64)
    # every position's eight bytes as one number, laid out for fast access
    eights = np.ndarray(len(text) - 7, "<u8", text, strides=(1,)).copy()
    shifts = [*range(0, width - 8, 8), width - 8, width - 8]
    named = eights[places]
    for second, third in zip(shifts[1::2], shifts[2::2]):
        named = _triple(named, eights[places + second], eights[places + third])
    return named


class _Block:
    """Some documents' texts end to end, those with the smallest ids first."""

    def __init__(self, table: pa.Table):
        self.table = table.sort_by([("id", "ascending"), ("key", "ascending")])
        texts = pa.concat_arrays(self.table["text"].chunks)
        _, offsets, data = texts.buffers()
        edges = np.frombuffer(offsets, np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
        self.text = np.frombuffer(data or b"", np.uint8)[edges[0]:edges[-1]]
        #: Where each text begins, and the end of the last.
        self.edges = edges - edges[0]
        self.ids = self.table["id"].to_numpy()
        #: The document of every byte.
        self.documents = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(edges))

    def _whole(self, places: np.ndarray, width: int) -> np.ndarray:
        """The places whose next ``width`` bytes are in one document."""
        places = places[places + width <= len(self.text)]
        return places[self.documents[places] == self.documents[places + width - 1]]

    def sampled(self) -> tuple[np.ndarray, np.ndarray]:
        """Sampled positions and the names that begin there."""
        places = (np.arange(0, len(self.text), PERIOD)[:, None] + COVER).ravel()
        places = self._whole(places, PREFIX)
        return places, names(self.text, places, PREFIX)

    def candidates(self, back: pa.Table, parts: int) -> tuple[np.ndarray, np.ndarray]:
        """Starts of full-length strings around short names that occur again, here or in other blocks, and the strings' names."""
        places, named = self.sampled()
        named = _short(named, parts)
        order = np.argsort(named)
        first = _firsts(named[order])
        size = np.diff(np.append(first, len(named)))
        again = _marked(back, named[order[first]] >> np.uint64(32)) | (size > 1)
        places = places[order[np.repeat(again, size)]]
        near = (np.bincount(np.maximum(places - PERIOD + 1, self.edges[self.documents[places]]), minlength=len(self.text) + 1)
                - np.bincount(places + 1, minlength=len(self.text) + 1))
        starts = self._whole(np.flatnonzero(np.cumsum(near) > 0), LENGTH)
        return starts, names(self.text, starts, LENGTH)


def _firsts(ordered: np.ndarray) -> np.ndarray:
    """Where each distinct name begins in sorted ones."""
    return np.flatnonzero(np.diff(ordered, prepend=~ordered[:1]) != 0)


def _least(named: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct names in order, the smallest owner of each, and which of them every name is."""
    order = np.argsort(named)
    ordered = named[order]
    first, which = _firsts(ordered), np.empty(len(named), np.int64)
    which[order] = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(named))))
    return ordered[first], np.minimum.reduceat(owners[order], first) if len(first) else owners, which


def _parts(named: np.ndarray, parts: int) -> np.ndarray:
    """The range of names that each belongs to."""
    return (named >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)


def _short(named: np.ndarray, parts: int) -> np.ndarray:
    """The names' ranges and lower halves.

    Few different names of one range share a lower half, and as sampled names only tell where to
    look closer, those that do change nothing in the result.
    """
    return _parts(named, parts) << np.uint64(32) | named & _LOW


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers as the lowest bytes of all, then the next: the higher ones are mostly zero and compress to little."""
    return numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()


def _unpacked(packed: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(packed, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def _sent(block: int, part: np.ndarray, named: np.ndarray, owners: np.ndarray | None = None) -> pa.Table:
    """A block's distinct names in ascending order, one row for each of their ranges."""
    begins = _firsts(part)
    rows = [(int(part[a]), _packed(np.diff(named[a:b], prepend=named.dtype.type(0))), b"" if owners is None else _packed(owners[a:b]))
            for a, b in zip(begins, np.append(begins[1:], len(named)))]
    found, packed, owned = zip(*rows) if rows else ((), (), ())
    return pa.table({"part": pa.array(found, pa.int32()), "block": pa.array([block] * len(rows), pa.int64()),
                     "names": pa.array(packed, pa.binary()), "owners": pa.array(owned, pa.binary())})


def _compared(table: pa.Table) -> pa.Table:
    """A bit for each name that a block sent: whether other blocks have it too; with owners, whether a smaller one has it there."""
    owned = [_unpacked(row, np.int64) for row in table["owners"].to_pylist() if row]
    kind = np.uint64 if owned else np.uint32
    sent = [np.cumsum(_unpacked(row, kind), dtype=kind) for row in table["names"].to_pylist()]
    ends = np.cumsum([len(row) for row in sent])
    named = np.concatenate(sent)
    order = np.argsort(named)
    first = _firsts(named[order])
    size = np.diff(np.append(first, len(named)))
    again = np.empty(len(named), bool)
    if owned:
        owners = np.concatenate(owned)[order]
        again[order] = owners > np.repeat(np.minimum.reduceat(owners, first), size)
    else:
        again[order] = np.repeat(size > 1, size)
    back = [(block, np.packbits(again[a:b]).tobytes()) for block, a, b in zip(table["block"].to_pylist(), np.append(0, ends), ends) if again[a:b].any()]
    blocks, packed = zip(*back) if back else ((), ())
    return pa.table({"part": pa.array([table["part"][0].as_py()] * len(back), pa.int32()),
                     "block": pa.array(blocks, pa.int64()), "again": pa.array(packed, pa.binary())})


def _marked(back: pa.Table, part: np.ndarray) -> np.ndarray:
    """Which of a block's distinct names, in ascending order and of these ranges, have come back marked."""
    marked = np.zeros(len(part), bool)
    found = back["part"].to_numpy().astype(part.dtype)
    for a, b, bits in zip(np.searchsorted(part, found), np.searchsorted(part, found, "right"), back["again"].to_pylist()):
        marked[a:b] = np.unpackbits(np.frombuffer(bits, np.uint8), count=b - a)
    return marked


def without_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every document without the bytes that an earlier document has in a string of 50 bytes.

    Returns the id, ``text`` (the remaining bytes), ``n_bytes``, ``n_removed`` and ``n_spans`` (the runs
    removed).  Earlier means a smaller integer id; a null id comes last.  Texts are judged as UTF-8
    bytes as they came in; null counts as empty.  Rows that repeat an id don't count as earlier
    than each other.  Two different strings share a 64-bit name with a chance of n² / 2^65 for n
    strings.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "repeats")
    size = docs.agg(F.sum(F.octet_length(text_column))).first()[0] or 0
    key = document_key(id_column, text_column)
    rows = docs.select(F.pmod(key, F.lit(1 + size // BLOCK_BYTES)).alias("block"), key.alias("key"),
                       F.coalesce(F.col(id_column).cast("long"), F.lit((1 << 63) - 1)).alias("id"),
                       F.col(id_column).alias("own_id"), F.coalesce(F.col(text_column).cast("binary"), F.lit(b"")).alias("text"))
    blocks = rows.drop("own_id").groupBy("block")
    parts = ROUNDS * (1 + size * len(COVER) // PERIOD // SORTED_NAMES // ROUNDS)

    def sampled(table: pa.Table) -> pa.Table:
        named = np.sort(_short(_Block(table).sampled()[1], parts))
        named = named[_firsts(named)]
        return _sent(table["block"][0].as_py(), named >> np.uint64(32), named.astype(np.uint32))

    def full(turn: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
        def send(table: pa.Table, near: pa.Table) -> pa.Table:
            block = _Block(table)
            starts, named = block.candidates(near, parts)
            mine = _parts(named, parts) % np.uint64(ROUNDS) == turn
            named, owners, _ = _least(named[mine], block.documents[starts[mine]])
            return _sent(table["block"][0].as_py(), _parts(named, parts), named, block.ids[owners])

        return send

    def cut(table: pa.Table, back: pa.Table) -> pa.Table:
        block = _Block(table)
        starts, named = block.candidates(back.filter(pc.invert(back["full"])), parts)
        owners = block.ids[block.documents[starts]]
        distinct, least, which = _least(named, owners)
        earlier = _marked(back.filter(back["full"]), _parts(distinct, parts))
        starts = starts[(owners > least[which]) | earlier[which]]
        change = np.bincount(starts, minlength=len(block.text) + 1) - np.bincount(starts + LENGTH, minlength=len(block.text) + 1)
        removed = np.cumsum(change)[:-1] > 0
        out = []
        for a, b in zip(block.edges, block.edges[1:]):
            gone = removed[a:b]
            out.append((block.text[a:b][~gone].tobytes(), b - a, int(gone.sum()), int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())))
        texts, *counts = zip(*out)
        return pa.table([block.table["own_id"], pa.array(texts, pa.binary()), *(pa.array(x, pa.int64()) for x in counts)],
                        ["id", "text", "n_bytes", "n_removed", "n_spans"])

    def compared(sent: DataFrame, path: str) -> None:
        with shuffles_dropped(spark):
            sent.groupBy("part").applyInArrow(_compared, _BACK).write.parquet(path)

    compared(blocks.applyInArrow(sampled, _SENT), f"{folder}/sampled")
    near = spark.read.schema(_BACK).parquet(f"{folder}/sampled")
    for turn in range(ROUNDS):
        compared(blocks.cogroup(near.groupBy("block")).applyInArrow(full(turn), _SENT), f"{folder}/full/round={turn}")
    earlier = spark.read.schema(_BACK).parquet(f"{folder}/full").drop("round")
    back = near.withColumn("full", F.lit(False)).union(earlier.withColumn("full", F.lit(True)))
    return (rows.groupBy("block").cogroup(back.groupBy("block"))
            .applyInArrow(cut, f"id {rows.schema['own_id'].dataType.simpleString()}, text binary, n_bytes long, n_removed long, n_spans long")
            .withColumnRenamed("id", id_column))


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of every document once passages of earlier documents are removed."""
    kept = without_repeats(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("text", 256).alias("kept_sha256"))
