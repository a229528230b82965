"""Document fingerprints that tell which paragraphs two versions differ in.

A fingerprint is an invertible Bloom lookup sketch: each paragraph's digest is added to three of its
cells.  Subtracting the cells of two versions cancels what they share; cells left with a single
digest give it away, and taking it out of its other cells uncovers more, until all are
recovered.  Too many differences for a sketch leave some locked; such pairs are tried again with
larger ones.  The sketches of a whole batch of documents are handled at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

#: A digest goes to one cell in each of so many rows of cells.
ROWS = 3
#: Cells in each row of a fingerprint; a sketch that fails is followed by one so many times larger.
CELLS, GROWTH = 8, 4
#: Documents compared at a time.
DOCUMENTS = 512
#: A paragraph ends at a line break, after punctuation, and after every word whose last letter has a code that 4
#: divides.  Such ends depend on nothing but the words beside them, so an edit moves no other end, and short
#: texts have some too.
PARAGRAPH_END = r"\n+|(?<=[.,;:!?dhlptx]) "

_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_ROW_SHIFTS = np.arange(1, ROWS + 1, dtype=np.uint64) * _SPREAD


def paragraph_digests(text: Column) -> Column:
    """The 64-bit digests of a text's paragraphs, in order; null counts as empty, which is one paragraph."""
    return F.transform(F.split(F.coalesce(text, F.lit("")), PARAGRAPH_END), lambda paragraph: F.xxhash64(paragraph))


def _mixed(x: np.ndarray) -> np.ndarray:
    """Every bit of the result depends on all bits of ``x``."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class _Digests:
    """The paragraphs of a batch of documents: each one's document and digest, repeats within a document told apart."""

    def __init__(self, documents: np.ndarray, digests: np.ndarray, sizes: np.ndarray):
        self.documents, self.digests, self.sizes = documents, digests, sizes

    @classmethod
    def of(cls, lists: pa.Array) -> _Digests:
        sizes = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        documents, digests = np.repeat(np.arange(len(sizes)), sizes), lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
        order = np.lexsort((digests, documents))
        documents, digests = documents[order], digests[order]
        new = np.ones(len(order), bool)
        new[1:] = (documents[1:] != documents[:-1]) | (digests[1:] != digests[:-1])
        repeat = np.arange(len(order)) - np.flatnonzero(new)[np.cumsum(new) - 1]
        return cls(documents, digests + repeat.astype(np.uint64) * _SPREAD, sizes)

    def only(self, chosen: np.ndarray) -> _Digests:
        """The documents with these numbers, numbered anew."""
        number = np.full(len(self.sizes), -1)
        number[chosen] = np.arange(len(chosen))
        kept = number[self.documents] >= 0
        return _Digests(number[self.documents[kept]], self.digests[kept], self.sizes[chosen])


class _Sketches:
    """Number, sum of digests and sum of check values in every cell, for a batch of documents."""

    def __init__(self, documents: int, cells: int):
        self.documents, self.cells = documents, cells
        self.number = np.zeros(documents * ROWS * cells, np.int64)
        self.digest, self.check = np.zeros((2, documents * ROWS * cells), np.uint64)

    def add(self, documents: np.ndarray, digests: np.ndarray, sign: np.ndarray | int = 1) -> np.ndarray:
        """Add digests, or take them out, and return the cells they lie in."""
        sign = np.broadcast_to(np.asarray(sign, np.int64), digests.shape)
        signed, mixed = sign.view(np.uint64) if sign.flags.c_contiguous else sign.astype(np.uint64), _mixed(digests)
        sums, checks, touched = digests * signed, (mixed | np.uint64(1)) * signed, []
        for row in range(ROWS):
            cell = (_mixed(mixed + _ROW_SHIFTS[row]) % np.uint64(self.cells)).astype(np.int64)
            touched.append((documents * ROWS + row) * self.cells + cell)
            np.add.at(self.number, touched[-1], sign)
            np.add.at(self.digest, touched[-1], sums)
            np.add.at(self.check, touched[-1], checks)
        return np.concatenate(touched)

    def peel(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Take out every digest that can be recovered; returns their documents, digests and signs."""
        found = []
        cells = np.flatnonzero(np.abs(self.number) == 1)
        while len(cells):
            cells = cells[np.abs(self.number[cells]) == 1]
            sign = self.number[cells]
            digests = self.digest[cells] * sign.astype(np.uint64)
            alone = (_mixed(digests) | np.uint64(1)) * sign.astype(np.uint64) == self.check[cells]
            documents, digests, sign = cells[alone] // (ROWS * self.cells), digests[alone], sign[alone]
            once = np.unique(_mixed(digests) + documents.astype(np.uint64) * _SPREAD, return_index=True)[1]
            documents, digests, sign = documents[once], digests[once], sign[once]
            found.append((documents, digests, sign))
            cells = np.unique(self.add(documents, digests, -sign))
            if not len(digests):
                break
        return tuple(map(np.concatenate, zip(*found))) if found else (np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.int64))

    def locked(self) -> np.ndarray:
        """The documents with digests that could not be recovered."""
        return np.flatnonzero(((self.number != 0) | (self.digest != 0) | (self.check != 0)).reshape(self.documents, -1).any(axis=1))

    def texts(self) -> list[str]:
        """Each document's cells as hexadecimal digits."""
        raw = np.stack([self.number.astype(np.uint64), self.digest, self.check], axis=1).astype(">u8").tobytes().hex()
        size = len(raw) // max(1, self.documents)
        return [raw[k:k + size] for k in range(0, len(raw), size)]


def _fingerprints(digests: _Digests) -> _Sketches:
    sketches = _Sketches(len(digests.sizes), CELLS)
    sketches.add(digests.documents, digests.digests)
    return sketches


def _differences(before: _Digests, after: _Digests, cells: int = CELLS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Documents, digests and signs (1: only before, -1: only after) of all paragraphs that differ."""
    sketches = _Sketches(len(before.sizes), cells)
    sketches.add(before.documents, before.digests)
    sketches.add(after.documents, after.digests, -1)
    documents, digests, signs = sketches.peel()
    locked = sketches.locked()
    if not len(locked):
        return documents, digests, signs
    open_ = ~np.isin(documents, locked)
    rest = _differences(before.only(locked), after.only(locked), cells * GROWTH)
    return (np.concatenate([documents[open_], locked[rest[0]]]), np.concatenate([digests[open_], rest[1]]), np.concatenate([signs[open_], rest[2]]))


def _lists(documents: np.ndarray, digests: np.ndarray, size: int) -> pa.Array:
    order = np.argsort(documents, kind="stable")
    ends = np.append(0, np.cumsum(np.bincount(documents, minlength=size)))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(digests[order].view(np.int64)))


def compare_versions(docs: DataFrame, text_column: str, *version_columns: str) -> DataFrame:
    """Fingerprint a text and other versions of it, and recover the paragraphs that differ.

    The text columns give way to ``<column>_fingerprint`` and, for every version, ``<version>_removed`` and
    ``<version>_added``, the digests of paragraphs that only the text or only the version has, and
    ``<version>_likeness``, the share of both texts' paragraphs that they have in common (0 to 1).
    Digests are those of :func:`paragraph_digests`, further ones of a repeated paragraph shifted.
    Equal texts have equal fingerprints.  All other columns and all rows are kept; null counts as empty.
    """
    texts = [text_column, *version_columns]
    others = [name for name in docs.columns if name not in texts]
    digests = docs.select(*others, *(paragraph_digests(F.col(name)).alias(name) for name in texts))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (batch.slice(k, DOCUMENTS) for batch in batches for k in range(0, len(batch), DOCUMENTS)):
            found = [_Digests.of(part[name]) for name in texts]
            columns = [part[name] for name in others] + [pa.array(_fingerprints(one).texts(), pa.string()) for one in found]
            for version in found[1:]:
                documents, differing, signs = _differences(found[0], version)
                columns += [_lists(documents[signs == sign], differing[signs == sign], len(part)) for sign in (1, -1)]
                total = found[0].sizes + version.sizes
                columns.append(pa.array(1 - np.bincount(documents, minlength=len(part)) / total))
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    digest_list = ArrayType(LongType())
    schema = StructType([docs.schema[name] for name in others] + [StructField(f"{name}_fingerprint", StringType()) for name in texts]
                        + [StructField(f"{name}_{what}", kind) for name in version_columns
                           for what, kind in (("removed", digest_list), ("added", digest_list), ("likeness", DoubleType()))])
    return digests.mapInArrow(compare, schema)
