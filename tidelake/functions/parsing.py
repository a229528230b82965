"""Strict, time-zone-explicit parsing of date and time text.

Each parser first checks the exact shape of the text with a regular expression and then
parses with a pattern that carries an explicit UTC offset, so the result never depends on the
session time zone and a malformed or impossible value (``2024-02-30``) becomes null instead of
failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# \z is the very end; $ also matches before a final line break
DATE_RE = r"^\d{4}-\d{2}-\d{2}\z"
SPACE_TS_RE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
T_TS_RE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\z"
T_TS_Z_RE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z?\z"

_UTC_PATTERN = "yyyy-MM-dd HH:mm:ssX"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_date(c) -> Column:
    """A DATE when the text is exactly ``yyyy-MM-dd`` and a real calendar day, else null."""
    c = _col(c)
    return F.when(c.rlike(DATE_RE), F.try_to_date(c, "yyyy-MM-dd"))


def _utc(text: Column) -> Column:
    return F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(_UTC_PATTERN))


def utc_timestamp(c, *, space: bool = True, t_sep: bool = True, date_only: bool = True,
                  z_suffix: bool = False) -> Column:
    """A UTC TIMESTAMP from text in one of the allowed exact shapes, else null.

    ``space``: ``yyyy-MM-dd HH:mm:ss``; ``t_sep``: ``yyyy-MM-ddTHH:mm:ss``; ``z_suffix``: the
    ``T`` form may end in ``Z``; ``date_only``: ``yyyy-MM-dd`` means midnight.
    """
    c = _col(c)
    day, clock = F.substring(c, 1, 10), F.substring(c, 12, 8)
    joined = F.concat(day, F.lit(" "), clock)
    out = F.lit(None).cast("timestamp")
    branches = []
    if space:
        branches.append((c.rlike(SPACE_TS_RE), _utc(c)))
    if t_sep:
        branches.append((c.rlike(T_TS_Z_RE if z_suffix else T_TS_RE), _utc(joined)))
    if date_only:
        branches.append((c.rlike(DATE_RE), _utc(F.concat(c, F.lit(" 00:00:00")))))
    if not branches:
        return out
    expr = F.when(*branches[0])
    for cond, val in branches[1:]:
        expr = expr.when(cond, val)
    return expr


def title_case(c) -> Column:
    """Upper-case the first letter of every word after white space and lower-case the rest.

    Hyphens and apostrophes start no new word and spacing is kept as it is.
    """
    # initcap alone starts words after plain spaces only
    pieces = F.regexp_extract_all(_col(c), F.lit(r"(\s+|\S+)"), F.lit(1))
    return F.array_join(F.transform(pieces, F.initcap), "")
