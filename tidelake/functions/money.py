"""Exact money arithmetic.

Amounts and prices carry two decimals.  Summing them as doubles makes the last cent depend on
summation order, and so on partitioning.  We sum whole cents as 64-bit integers instead: exact,
associative (partial aggregates on any number of executors agree) and cheaper than decimals.
Averages are rounded half up with integer arithmetic, so no intermediate rounding can move a
result across a half cent.  Results are returned as doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE = "decimal(20,6)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cents(c) -> Column:
    """A two-decimal amount as whole cents (bigint); null stays null."""
    return F.round(_col(c) * 100).cast("long")


def from_cents(c) -> Column:
    """Whole cents back to a two-decimal double."""
    return (_col(c) / F.lit(100.0)).cast("double")


def exact_product(price, quantity, places: int = 2) -> Column:
    """``price * quantity`` on the exact decimal value, rounded half up, as a double."""
    return F.round(_col(price).cast(PRICE) * _col(quantity), places).cast("double")


def sum_cents(c) -> Column:
    """Exact sum of a two-decimal column, in cents (null when every value is null)."""
    return F.sum(cents(c))


def int_div(num, den) -> Column:
    """Integer division truncating toward zero (SQL ``div``), exact on 64-bit values."""
    return F.call_function("div", _col(num).cast("long"), _col(den).cast("long"))


def half_up_div(num, den) -> Column:
    """``num / den`` for integers, rounded half away from zero to an integer; ``den > 0``."""
    num, den = _col(num).cast("long"), _col(den).cast("long")
    magnitude = int_div(F.lit(2) * F.abs(num) + den, F.lit(2) * den)
    return F.when(num < 0, -magnitude).otherwise(magnitude)


def avg_cents(total_cents, n) -> Column:
    """Mean in cents of ``n`` values summing to ``total_cents``, rounded half up."""
    return half_up_div(total_cents, n)
