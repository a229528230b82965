"""Column expressions for text: decoding file bytes, tokens, stable chunk ids, hashed embeddings.

Everything here is a built-in Spark expression (higher-order functions over arrays included),
so text never leaves the JVM.

Token rule: maximal runs of Unicode letters and digits in the lower-cased text.  The offline
embedder maps each token to one of ``EMBED_DIM`` buckets by the first 8 hex digits of its MD5
(an unsigned 32-bit number) modulo ``EMBED_DIM``, counts tokens per bucket and scales the counts
to unit Euclidean length (feature hashing; Weinberger et al., ICML 2009).  It is lexical, not
semantic, and serves when no caller model is given.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

EMBED_DIM = 64
TOKEN_PATTERN = r"[\p{L}\p{N}]+"
# An e-mail address: local part, '@', domain with a dot and a top-level name of 2+ letters, in any
# script.  \x27 is the apostrophe and \x7B-\x7D the braces and bar, which SQL text would end or expand.
EMAIL_PATTERN = (r"[\p{L}\p{M}\p{N}.!#$%&\x27*+/=?^_`~\x7B-\x7D-]+"
                 r"@[\p{L}\p{M}\p{N}.-]+\.[\p{L}\p{M}]{2,}")
EMAIL_MASK = "[email]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def latin1_text(content) -> Column:
    """Bytes decoded one character per byte (ISO-8859-1); CRLF and lone CR become LF."""
    return F.regexp_replace(F.decode(_col(content), "ISO-8859-1"), "\r\n?", "\n")


def mask_emails(text) -> Column:
    """Every e-mail address in the text replaced by ``[email]``."""
    return F.regexp_replace(_col(text), EMAIL_PATTERN, EMAIL_MASK)


def last_path_segment(path) -> Column:
    return F.substring_index(_col(path), "/", -1)


def chunk_id(path, chunk_no) -> Column:
    """Stable chunk id: lower-case hex SHA-256 of ``path + '#' + chunk_no`` in UTF-8."""
    return F.sha2(F.concat(_col(path), F.lit("#"), _col(chunk_no).cast("string")), 256)


def tokens(text) -> Column:
    """Lower-cased maximal runs of letters and digits; null text gives no tokens."""
    return F.regexp_extract_all(F.lower(F.coalesce(_col(text), F.lit(""))), F.lit(TOKEN_PATTERN), 0)


def token_bucket(token: Column, dim: int = EMBED_DIM) -> Column:
    """First 8 hex digits of MD5(token) as an unsigned integer, modulo ``dim``."""
    return F.pmod(F.conv(F.substring(F.md5(token), 1, 8), 16, 10).cast("long"), F.lit(dim)).cast("int")


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _counted(values: Column, use: Callable[[Column, Column], Column]) -> Column:
    """``use(value, count)`` of each distinct value, in ascending order.

    The values are sorted, so that a count is the distance between the ends of two runs of equal ones.
    """
    def ends(ordered):
        return F.filter(F.transform(ordered, lambda value, at: at), lambda at: ~F.get(ordered, at).eqNullSafe(F.get(ordered, at + 1)))

    def runs(ordered):
        return _once(ends(ordered), lambda last: F.transform(
            last, lambda end, run: use(F.get(ordered, end), end - F.coalesce(F.get(last, run - 1), F.lit(-1)))))

    return _once(F.sort_array(values), runs)


def hashed_vector(toks, dim: int = EMBED_DIM) -> Column:
    """Unit-length vector of token counts per hash bucket; no token gives ``dim`` zeros.

    Each token is hashed once; the counts of all buckets are then divided by their Euclidean length.
    """
    every = F.sequence(F.lit(0), F.lit(dim - 1))  # each bucket once more, so that none is missing

    def unit(vector):
        length = F.sqrt(F.aggregate(vector, F.lit(0.0), lambda s, v: s + v * v))
        return _once(length, lambda n: F.transform(vector, lambda v: F.when(v == 0, F.lit(0.0)).otherwise(v / n).cast("float")))

    buckets = F.transform(_col(toks), lambda t: token_bucket(t, dim))
    return _once(_counted(F.concat(buckets, every), lambda bucket, n: n - 1), unit)


def term_counts(toks) -> Column:
    """``array<struct<term, tf>>``: each distinct token of the array with its count."""
    return _counted(_col(toks), lambda term, n: F.struct(term.alias("term"), n.alias("tf")))
