"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(labels: DataFrame, column: str, rows: int, usable: Column | None = None, id_column: str = "doc_id") -> DataFrame:
    """``id`` and ``label`` (0 or 1) of at most ``rows`` labelled documents, the same on every run.

    The documents with the smallest hashes of their ids are taken; null ids or labels are left out.
    A document labelled twice counts once, with its larger label.
    """
    known = labels.filter(F.col(id_column).isNotNull() & F.col(column).isin(0, 1))
    if usable is not None:
        known = known.filter(usable)
    return (known.groupBy(F.col(id_column).alias("id")).agg(F.max(column).cast("int").alias("label"))
            .orderBy(F.xxhash64("id"), "id").limit(rows))
