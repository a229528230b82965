"""Toxicity by compression distance.

One zstandard dictionary is made of what is typical of toxic texts, another of what is typical
of ordinary ones.  Each window of a text, a word with its spaces, is compressed with both.  A
window that gets shorter with the toxic dictionary by a calibrated number of bytes speaks for
toxicity, and a text with a calibrated number of such windows is toxic.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.llm.labels import labelled_sample
from tidelake.session import shared_root
from tidelake.sources.tables import read_table

#: Labelled documents that the dictionaries and thresholds are fitted on.
LABELLED_ROWS = 10_000
#: One fitting document in so many calibrates the thresholds; the others make the dictionaries.
CALIBRATION_SHARE = 4
#: Lengths at which the beginnings of words are counted, beside whole words.
STEMS = (4, 5, 6, 7, 9, 11)
#: What a piece of the toxic dictionary needs: so many toxic texts, and how many times its share of the others.
#: A share of all toxic texts would shut out the wording of smaller languages.
LEAST_TEXTS, LEAST_RATIO = 5, 20
TOXIC_PIECES, ORDINARY_WORDS = 20_000, 8000
#: Ends every window and both dictionaries.  Zstandard looks for no match in a window's last bytes and
#: shortens only by more than a match's fixed cost; with this one match in every window each further one shows.
_END = bytes(range(1, 25))
REMEMBERED_WORDS = 1_000_000


def typical_pieces(texts: DataFrame) -> tuple[list[str], list[str]]:
    """Pieces typical of toxic texts and the commonest words of ordinary ones, from ``text`` and ``label``.

    A piece is a word with its spaces or the beginning of one; texts are counted, not occurrences,
    and near copies of a text mostly once, so that their rare words don't look typical.  Both lists
    are bounded by the constants above.
    """
    in_order = texts.select("label", "text", F.explode(F.array(F.split(F.lower(F.coalesce("text", F.lit(""))), r"\s+"))).alias("words"))
    # near copies mostly share the smallest hash of three words in a row
    smallest = F.array_min(F.transform("words", lambda w, k: F.xxhash64(w, F.get("words", k + 1), F.get("words", k + 2))))
    texts = in_order.groupBy("label", smallest.alias("smallest")).agg(F.min("text").alias("text")).checkpoint()
    words = F.array_distinct(F.split(F.lower(F.coalesce("text", F.lit(""))), r"\s+"))
    stems = F.flatten(F.transform(words, lambda w: F.array(F.concat(F.lit(" "), w, F.lit(" ")), *[
        F.when(F.length(w) > n, F.concat(F.lit(" "), F.substring(w, 1, n))) for n in STEMS])))
    counts = (texts.select("label", F.explode(F.array_distinct(stems)).alias("piece")).filter("piece is not null and piece != '  '")
              .groupBy("piece").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("ordinary")))
    n = {row["label"]: row["count"] for row in texts.groupBy("label").count().collect()}
    toxic_share, ordinary_share = ((F.col(name) + 0.5) / (n.get(label, 0) + 1) for name, label in (("toxic", 1), ("ordinary", 0)))
    counts = counts.checkpoint()
    toxic = (counts.filter((F.col("toxic") >= LEAST_TEXTS) & (toxic_share > LEAST_RATIO * ordinary_share))
             .orderBy(F.desc("toxic"), F.desc(F.length("piece")), "piece").limit(TOXIC_PIECES).collect())
    chosen: dict[str, None] = {}
    for piece, *_ in toxic:  # a stem covers the longer pieces that begin with it
        if not any(piece[:n + 1] in chosen for n in STEMS):
            chosen[piece] = None
    ordinary = (counts.filter(F.col("piece").endswith(" ") & (F.col("ordinary") > 0))
                .orderBy(F.desc("ordinary"), "piece").limit(ORDINARY_WORDS).collect())
    return list(chosen), [piece for piece, *_ in ordinary]


class _Compressor:
    """By how many bytes each word of a text compresses better with the toxic dictionary."""

    def __init__(self, toxic: list[str], ordinary: list[str]):
        settings = zstandard.ZstdCompressionParameters(
            strategy=zstandard.STRATEGY_LAZY2, min_match=4, window_log=17, chain_log=16, hash_log=16, search_log=6,
            write_content_size=0, write_dict_id=0)
        self._toxic, self._ordinary = (
            # the commonest last: zstandard finds near matches first
            zstandard.ZstdCompressor(compression_params=settings, dict_data=zstandard.ZstdCompressionDict(
                "".join(reversed(pieces)).encode() + _END, dict_type=zstandard.DICT_TYPE_RAWCONTENT)).compress
            for pieces in (toxic, ordinary))
        self._known: dict[bytes, int] = {}

    def gains(self, text: str | None) -> np.ndarray:
        words = (text or "").lower().encode().split()
        if len(self._known) > REMEMBERED_WORDS:
            self._known = {}
        for word in set(words).difference(self._known):
            window = b" " + word + b" " + _END
            self._known[word] = len(self._ordinary(window)) - len(self._toxic(window))
        return np.fromiter(map(self._known.__getitem__, words), np.int64, len(words))


def _calibrate(counts: np.ndarray, toxic: np.ndarray) -> tuple[int, int]:
    """The gain in bytes and the number of windows that best part toxic from ordinary texts.

    ``counts[text, k]`` is the number of windows that gain more than ``k`` bytes.
    """
    def errors(gain: int, windows: int) -> tuple[float, int]:
        found = counts[:, gain - 1] >= windows
        return (~found[toxic]).mean() + found[~toxic].mean(), -windows

    return min(((gain, windows) for gain in range(1, counts.shape[1] + 1) for windows in range(1, 6)), key=lambda t: errors(*t))


def toxicity_scores(docs: DataFrame, texts: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id and ``score`` (0 to 1, from 0.5 on toxic) of every document.

    ``texts`` holds the ``id``, ``text`` and ``label`` of a bounded sample of labelled documents.
    Texts without words, null ones too, score 0, and so does everything if the sample lacks toxic
    or ordinary texts.
    """
    shared_root(docs.sparkSession)
    for_thresholds = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(CALIBRATION_SHARE)) == 0
    pieces = typical_pieces(texts.filter(~for_thresholds))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = _Compressor(*pieces)
        for batch in batches:
            counts = [[int((gains > k).sum()) for k in range(6)] for gains in map(compressor.gains, batch["text"].to_pylist())]
            yield pa.RecordBatch.from_arrays([batch["label"], pa.array(counts, pa.list_(pa.int64()))], ["label", "counts"])

    fitted = texts.filter(for_thresholds).select("label", "text").mapInArrow(counted, "label int, counts array<long>").toPandas()
    if fitted["label"].nunique() < 2 or not pieces[0]:
        return docs.select(id_column, F.lit(0.0).alias("score"))
    gain, windows = _calibrate(np.stack(fitted["counts"]), fitted["label"].to_numpy() == 1)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = _Compressor(*pieces)
        for batch in batches:
            found = np.array([(compressor.gains(text.as_py()) >= gain).sum() for text in batch["text"]], np.float64)
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(found / (found + windows - 0.5))], ["id", "score"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(scored, f"id {rows.schema['id'].dataType.simpleString()}, score double").withColumnRenamed("id", id_column)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document, fitting only on labelled documents that are not held out.

    Held out are the documents whose id's checksum is divisible by five.
    """
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    sample = labelled_sample(read_table(spark, tables_dir, "labels"), "toxic", LABELLED_ROWS, ~held_out)
    texts = docs.select(F.col("doc_id").alias("id"), "text").join(F.broadcast(sample), "id").checkpoint()
    score = F.col("score")
    return toxicity_scores(docs, texts).select("doc_id", held_out.alias("held_out"), "score", (score >= 0.5).cast("int").alias("predicted"))
