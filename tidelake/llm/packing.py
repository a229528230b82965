"""Best-fit packing of tokenised documents into training sequences.

A piece's demand on a sequence (tokens, one document, attention cost) depends on its length
alone, so pieces of one length are interchangeable.  The best-fit-decreasing plan is therefore
made from the table of lengths, which has at most one row per possible length however large the
corpus is, and it covers whole runs of equal sequences at once.  Spark then ranks the pieces by
length and gives each its place in the plan.
"""

from __future__ import annotations

import os
import re
import unicodedata
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.operators.ranking import global_rank
from tidelake.session import arrow_batches, shared_root
from tidelake.sources.tables import read_table

MAX_TOKENS = 4096
#: Ends every document.
SEPARATOR_ID = 1
TOKENIZER_FILE = "word_bpe_49k.json"
#: Words whose ids each worker remembers, about 110 MB at most.
REMEMBERED_WORDS = 650_000
#: Texts encoded at a time, and texts sent to a worker at a time.
TEXTS, BATCH_TEXTS = 64, 512


@dataclass(frozen=True)
class Capacity:
    """What one sequence holds: tokens, documents and attention cost (the sum of squared lengths).

    By default only the tokens bind: no more documents fit than tokens, and their squared lengths
    never add up to more than the whole's square.
    """

    tokens: int = MAX_TOKENS
    documents: int = MAX_TOKENS
    attention: int = MAX_TOKENS ** 2
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)


#: A comma or full stop right after a letter or digit is a token of its own, after anything else it can be
#: part of a longer one.  The letter İ ends in a combining dot once lower-cased.
_AFTER_LETTER = re.compile(r"(?<=[^\W_İ])([.,]) ")
_AFTER_OTHER = re.compile(r"[.,] (?<![^\W_İ]. )")


def _words(text: str) -> list[str]:
    """Parts of a text that the tokenizer encodes alike alone and in the text.

    It drops white space, never joins across it, lower-cases, and parts letters from punctuation.
    """
    text = text.replace("\n", " ")
    text = text.lower() if text.isascii() else unicodedata.normalize("NFC", text)
    if _AFTER_OTHER.search(text):
        text = _AFTER_LETTER.sub(r" \1 ", text)
    else:  # the same, but faster
        text = text.replace(", ", " , ").replace(". ", " . ")
    return text.split(" ")


class _Encoder:
    """Token ids of whole texts as little-endian bytes; repeated words are encoded once."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[[number for token, number in vocabulary.items() if token.endswith("</w>")]] = True
        self._known: dict[str, bytes] = {"": b""}

    def __call__(self, texts: list[str]) -> list[bytes]:
        texts = [_words(text) for text in texts]
        if len(self._known) > REMEMBERED_WORDS:
            self._known = {"": b""}
        self._learn(set().union(*texts).difference(self._known))
        return [b"".join(map(self._known.__getitem__, words)) for words in texts]

    def _learn(self, words: set[str]) -> None:
        letters = [word for word in words if word.isalpha()]
        ids = np.array(self._tokenizer.encode(" ".join(letters), add_special_tokens=False).ids, "<u4")
        ends = np.flatnonzero(self._ends_word[ids]) + 1
        if len(ends) == len(letters):  # else a letter was normalised to several signs
            raw, ends = ids.tobytes(), [0, *(4 * ends).tolist()]
            self._known.update((word, raw[a:b]) for word, a, b in zip(letters, ends, ends[1:]))
            words = words.difference(letters)
        words = list(words)
        encoded = self._tokenizer.encode_batch(words, add_special_tokens=False)
        self._known.update((word, np.array(e.ids, "<u4").tobytes()) for word, e in zip(words, encoded))


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> _Encoder:
    """One encoder for all tasks of a worker.

    Tasks run side by side, so the tokenizer starts no threads, each of which would hold memory of its own.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return _Encoder(tokenizer_json)


def token_pieces(docs: DataFrame, tokenizer_file: str, id_column: str = "doc_id", text_column: str = "text",
                 max_tokens: int = MAX_TOKENS, with_ids: bool = False) -> DataFrame:
    """The documents' token ids, each ended by a separator, in pieces of at most ``max_tokens``.

    Only longer documents are cut.  Returns the id, ``piece`` (from 0), ``start`` (ids before it),
    ``length``, ``ids_crc32`` of the little-endian 32-bit ids and, if asked for, the ``ids`` as such
    bytes.  A null or empty text is the separator alone.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        vocabulary = spark.sparkContext.broadcast(file.read())
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    separator, step = np.array([SEPARATOR_ID], "<u4").tobytes(), 4 * max_tokens

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(vocabulary.value)
        for batch in batches:
            at, piece, length, crc, kept = [], [], [], [], []
            texts = (encode(batch["text"].slice(k, TEXTS).to_pylist()) for k in range(0, len(batch), TEXTS))
            for row, ids in enumerate(chain.from_iterable(texts)):
                ids += separator
                for k in range(0, len(ids), step):
                    part = ids[k:k + step]
                    at.append(row)
                    piece.append(k // step)
                    length.append(len(part) // 4)
                    crc.append(zlib.crc32(part))
                    if with_ids:
                        kept.append(part)
            pieces = pa.array(piece, pa.int32())
            columns = [batch["id"].take(pa.array(at, pa.int64())), pieces,
                       pa.array(np.array(piece, np.int64) * max_tokens), pa.array(length, pa.int64()), pa.array(crc, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns + ([pa.array(kept, pa.binary())] if with_ids else []), names)

    names = ["id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids
    kinds = [rows.schema["id"].dataType.simpleString(), "int", "long", "long", "long"] + ["binary"] * with_ids
    return rows.mapInArrow(cut, ", ".join(map(" ".join, zip(names, kinds)))).withColumnRenamed("id", id_column)


def best_fit(counts: dict[int, int], capacity: Capacity = Capacity()) -> list[tuple[int, int, int, int, int, int]]:
    """The packing plan for ``counts[length]`` pieces of each length.

    Longest first, each piece goes to the open sequence that it leaves with the smallest weighted
    norm of residual capacities, among those with room in every one; else to a new sequence.
    Returns runs (length, first, count, sequence, per_sequence, offset): the ``count`` pieces of the
    length from the ``first`` on go ``per_sequence`` each into sequences from ``sequence`` on, the
    first one of each at ``offset``.
    """
    full = np.array([capacity.tokens, capacity.documents, capacity.attention], np.int64)
    scale = np.sqrt(capacity.weights) / full
    room, first, size = np.empty((0, 3), np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    runs, sequences = [], 0
    for length in sorted(counts, reverse=True):
        demand, left, done = np.array([length, 1, length * length], np.int64), counts[length], 0
        if (demand > full).any():
            raise ValueError(f"a piece of {length} tokens exceeds a sequence's capacity")
        while left:
            fits = np.flatnonzero((room >= demand).all(axis=1))
            if len(fits):
                best = fits[np.argmin((((room[fits] - demand) * scale) ** 2).sum(axis=1))]
            else:
                each = int((full // demand).min())
                room, first = np.vstack([room, full]), np.append(first, sequences)
                size = np.append(size, max(1, left // each))
                sequences += int(size[-1])
                best = len(size) - 1
            each = min(left, int((room[best] // demand).min()))
            used = min(int(size[best]), left // each)
            runs.append((length, done, used * each, int(first[best]), each, int(full[0] - room[best, 0])))
            rest = room[best] - each * demand
            done, left = done + used * each, left - used * each
            if used < size[best]:  # the others stay as they are
                room, first, size = np.vstack([room, rest]), np.append(first, first[best]), np.append(size, used)
                first[best] += used
                size[best] -= used
            else:
                room[best] = rest
        if len(room) and (closed := (room[:, :2] == 0).any(axis=1)).any():
            room, first, size = room[~closed], first[~closed], size[~closed]
    return runs


def pack(pieces: DataFrame, capacity: Capacity = Capacity(), id_column: str = "doc_id") -> DataFrame:
    """Append ``sequence_id`` and ``offset`` to narrow rows with a positive ``length``.

    Pieces in a sequence lie gapless from offset 0.  Repeated rows are packed each.  No rows give
    no sequences.
    """
    spark = pieces.sparkSession
    shared_root(spark)
    ranked = global_rank(pieces, [F.col("length"), F.xxhash64(id_column), F.col(id_column), F.col("piece")], "__rank")
    lengths = ranked.groupBy("length").agg(F.count(F.lit(1)).alias("n"), F.min("__rank").alias("first")).collect()
    begins = {row["length"]: row["first"] for row in lengths}
    runs = best_fit({row["length"]: row["n"] for row in lengths}, capacity)
    plan = spark.createDataFrame([(length, begins[length] + first, begins[length] + first + count, *rest)
                                  for length, first, count, *rest in runs],
                                 "of long, begin long, end long, first_sequence long, each long, base long")
    here = F.col("__rank") - F.col("begin")
    return (ranked.join(F.broadcast(plan), (F.col("length") == F.col("of")) & (F.col("__rank") >= F.col("begin")) & (F.col("__rank") < F.col("end")))
            .select(*pieces.columns, (F.col("first_sequence") + F.call_function("div", here, F.col("each"))).alias("sequence_id"),
                    (F.col("base") + F.pmod(here, "each") * F.col("length")).alias("offset")))


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: Capacity = Capacity()) -> DataFrame:
    """Tokenise documents and pack them into sequences; see ``token_pieces`` and ``pack``."""
    shared_root(docs.sparkSession)
    # ranking reads its input twice; the texts should be encoded once
    with arrow_batches(docs.sparkSession, BATCH_TEXTS):
        pieces = token_pieces(docs, tokenizer_file, max_tokens=capacity.tokens).checkpoint()
    return pack(pieces, capacity)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in sequences of at most 4096 tokens, by the vocabulary in ``TOKENIZER_DIR``."""
    return pack_documents(read_table(spark, tables_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
