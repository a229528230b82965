"""Scores of items by the weighted terms that they share with a query.

The score of a pair is the sum, over the terms of both, of the term's factor in the query times its
weight in the item, as in BM25.  Used with the blocked search of :mod:`tidelake.operators.knn`, a common
term costs additions to an array instead of a joined row for each item and query that hold it.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from tidelake.operators.knn import list_values

# Terms in more than this share of a block's items are kept with a weight for every item.
DENSE_SHARE = 0.25


def shared_weights(items: pa.Table, queries: pa.Table) -> Callable[[int, int], np.ndarray]:
    """Score ``items (id, terms, weights)`` for ``queries (query_id, terms, factors)``.

    Terms are numbers, weights and factors positive; a pair without a common term is no hit.
    """
    n = len(items)
    terms, lengths = list_values(items["terms"])
    order = np.argsort(terms, kind="stable")
    terms, holders = terms[order], np.repeat(np.arange(n), lengths)[order]
    weights = list_values(items["weights"])[0][order]

    asked, counts = list_values(queries["terms"])
    factors = list_values(queries["factors"])[0]
    first, last = np.searchsorted(terms, asked), np.searchsorted(terms, asked, "right")
    ends = np.concatenate([[0], np.cumsum(counts)])
    dense = {}
    for a, b in set(zip(first.tolist(), last.tolist())):
        if b - a > n * DENSE_SHARE:
            dense[a] = np.bincount(holders[a:b], weights[a:b], n)

    def tile(start: int, stop: int) -> np.ndarray:
        scores = np.zeros((stop - start, n))
        for row, query in zip(scores, range(start, stop)):
            for at in range(ends[query], ends[query + 1]):
                a, b = first[at], last[at]
                if a < b and a in dense:
                    row += factors[at] * dense[a]
                elif a < b:
                    row[holders[a:b]] += factors[at] * weights[a:b]
        scores[scores == 0] = -np.inf
        return scores
    return tile
