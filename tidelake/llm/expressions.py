"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def fold_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character kept; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    # lower() is several times faster and does the same where all characters are single bytes
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, _UPPER, _UPPER.lower()))


def document_key(id_column: str = "doc_id", text_column: str = "text") -> Column:
    """A 64-bit key of a document, which also tells documents without an id apart by their text."""
    return F.xxhash64(F.col(id_column), F.xxhash64(text_column))
