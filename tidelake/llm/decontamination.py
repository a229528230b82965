"""Benchmark decontamination by template matching.

Texts are read as lower-case words.  Numbers, units of measure after a number and capitalised
words also become typed placeholders, so that a question keeps its template when its parameters
change.  Windows of five words are matched with the benchmark's by
hash.  Those that match only as templates count if each of the item's values has one counterpart
throughout the passage; those that match as written always count.  A document that holds at least four fifths of an item's windows is
contaminated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.llm.bloom import BlockedBloomFilter, drop_listed
from tidelake.llm.expressions import document_key
from tidelake.sources.tables import read_table

WINDOW = 5
SIMILARITY = 0.8

#: Units of measure that count as a slot when they follow a number.
UNITS = ["mm", "cm", "m", "km", "in", "ft", "mi", "mg", "g", "kg", "lb", "oz", "ml", "l", "s", "sec", "min", "h", "hr",
         "hours", "minutes", "seconds", "days", "miles", "metres", "meters", "grams", "dollars", "euros", "percent"]

# marks put before a word's value; the text's own are blanked first
_NUMBER, _UNIT, _NAME = "#", "~", "^"
_MARKS = _NUMBER + _UNIT + _NAME


def _marked(text: Column) -> Column:
    """The words of a text in order, lower-cased, slots with their mark in front."""
    for mark in _MARKS:
        text = F.replace(text, F.lit(mark), F.lit(" "))
    text = F.regexp_replace(text, rf"([0-9]++(?:[.,][0-9]++)*+)(?: ?+({'|'.join(UNITS)})\b)?", f"{_NUMBER}$1 {_UNIT}$2")
    # at a sentence's start any word can be a name; one that isn't stands against itself in a leaked item
    text = F.regexp_replace(text, r"(?=\p{Lu}\p{Ll})(?<!\p{L})", _NAME)
    return F.regexp_extract_all(F.lower(text), F.lit(r"[~^]?[\p{L}\p{M}]+|#[0-9]+(?:[.,][0-9]+)*"), F.lit(0))


def _is_slot(word: Column) -> Column:
    return F.substring(word, 1, 1).isin(_NUMBER, _UNIT, _NAME)


def _windows(texts: DataFrame, keys: list[str], text_column: str) -> DataFrame:
    """Every window of five words: ``keys``, its position ``at``, ``hash`` and ``slots``.

    A window with slots comes twice: as written, with null ``slots``, and as a template, with its
    words.  A window of nothing but slots says nothing about the wording and is no template.
    """
    words = texts.select(*keys, F.explode(F.array(_marked(F.coalesce(text_column, F.lit(""))))).alias("words"))
    as_written = F.transform("words", lambda w: F.xxhash64(F.ltrim(w, F.lit(_MARKS))))
    as_template = F.transform("words", lambda w: F.xxhash64(F.when(_is_slot(w), F.substring(w, 1, 1)).otherwise(w)))
    # exploding the one struct keeps its arrays from being computed again for every window
    text = F.explode(F.array(F.struct("words", as_written.alias("written"), as_template.alias("template")))).alias("text")

    def window(start: Column) -> Column:
        written, template = (F.xxhash64(*[F.get(F.col(f"text.{part}"), start + k) for k in range(WINDOW)])
                             for part in ("written", "template"))
        slots = F.slice("text.words", start + 1, WINDOW)
        plain = F.struct(written.alias("hash"), F.lit(None).cast("array<string>").alias("slots"))
        return F.when(written == template, F.array(plain)).otherwise(F.array(plain, F.struct(template.alias("hash"), slots.alias("slots"))))

    starts = F.sequence(F.lit(0), F.size("text.words") - WINDOW)
    return (words.filter(F.size("words") >= WINDOW).select(*keys, text)
            .select(*keys, F.posexplode(F.transform(starts, window)).alias("at", "forms"))
            .select(*keys, "at", F.inline("forms"))
            .filter(F.col("slots").isNull() | F.exists("slots", lambda w: ~_is_slot(w))))


def contaminated(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 item_column: str = "item_id", similarity: float = SIMILARITY) -> DataFrame:
    """Which documents hold which benchmark items: one row per pair.

    Returns the document's id, ``text_hash`` (which tells documents without an id apart), the item,
    ``windows`` (how many of the item's windows the document holds) and ``similarity``, their
    share.  Null texts and texts under five words hold nothing; items of under five words are too
    short to be recognised.  Repeated rows count once.
    """
    items = (_windows(benchmark.select(F.col(item_column).alias("item"), F.col(text_column).alias("item_text")), ["item"], "item_text")
             .select("item", F.col("at").alias("item_at"), "hash", F.col("slots").alias("item_slots")))
    sizes = items.groupBy("item").agg(F.count_distinct("item_at").alias("item_windows"))
    listed = BlockedBloomFilter(items, "hash")

    texts = docs.select(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_hash"), F.col(text_column).alias("text"))
    possible = _windows(texts, ["id", "text_hash"], "text").filter(listed.might_contain(F.col("hash")))
    values = F.filter(F.zip_with("item_slots", "slots", lambda a, b: F.when(_is_slot(a), F.struct(a.alias("item"), b.alias("doc")))),
                      lambda pair: pair.isNotNull())
    found = (possible.join(items, "hash")
             .select("id", "text_hash", "item", "item_at", (F.col("at") - F.col("item_at")).alias("shift"), values.alias("values"),
                     F.col("slots").isNull().alias("as_written"))
             .repartition("id", "text_hash", "item"))
    # windows at one shift are one occurrence of the item; there each value has one counterpart
    values = F.array_distinct(F.flatten(F.collect_list("values")))
    occurrences = (found.groupBy("id", "text_hash", "item", "shift")
                   .agg(F.collect_set("item_at").alias("places"), F.collect_set(F.when(F.col("as_written"), F.col("item_at"))).alias("written"),
                        values.alias("values")))
    consistent = F.size("values") == F.size(F.array_distinct("values.item"))
    held = (occurrences.select("id", "text_hash", "item", F.explode(F.when(consistent, F.col("places")).otherwise(F.col("written"))).alias("place"))
            .groupBy("id", "text_hash", "item").agg(F.count_distinct("place").alias("windows")))
    share = F.col("windows") / F.col("item_windows")
    return (held.join(sizes, "item").select(F.col("id").alias(id_column), "text_hash", F.col("item").alias(item_column),
                                            "windows", share.alias("similarity"))
            .filter(F.col("similarity") >= similarity))


def without_contaminated(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    found = (contaminated(docs, benchmark, id_column, text_column)
             .select(F.xxhash64(id_column, "text_hash").alias("listed")).distinct().checkpoint())
    return drop_listed(docs, document_key(id_column, text_column), found)


def leaked_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The benchmark items found in each contaminated document."""
    return contaminated(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
