"""Case-insensitive decoding of JSON objects, entirely in Spark expressions.

The body is parsed to ``map<string, variant>``: a malformed body, an array or a bare value
gives null, entries keep their text order (so "the last matching key wins" can be honoured)
and each value keeps its JSON type (string, number, null, boolean, object) for validation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMERIC_TYPE_RE = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def json_entries(body: Column) -> Column:
    """The object's ``(key, value)`` entries in text order, or null when the body isn't one JSON object.

    The parser ignores what follows the first value.  As an array's only element, nothing can.
    """
    listed = F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<map<string,variant>>", {"allowSingleQuotes": "false"})
    braced = body.rlike(r"^\s*\{[\s\S]*\}\s*$")
    # bound as a lambda's variable, so that the body is parsed once for both uses
    return F.get(F.transform(F.array(listed), lambda found: F.when(braced & (F.size(found) == 1), F.map_entries(F.get(found, F.lit(0))))), F.lit(0))


def last_entry(entries: Column, name: str) -> Column:
    """The last entry whose key equals ``name`` ignoring case, or null."""
    matches = F.filter(entries, lambda e: F.lower(e["key"]) == F.lit(name.lower()))
    return F.when(F.size(matches) > 0, F.element_at(matches, -1))


def value_type(entry: Column) -> Column:
    return F.schema_of_variant(entry["value"])


def as_string(entry: Column) -> Column:
    """The entry's value when it is a JSON string, else null."""
    return F.when(value_type(entry) == "STRING", F.try_variant_get(entry["value"], "$", "string"))


def as_number(entry: Column) -> Column:
    """The entry's value as a double when it is a finite JSON number, else null."""
    num = F.try_variant_get(entry["value"], "$", "double")
    finite = ~F.isnan(num) & (F.abs(num) != F.lit(float("inf")))
    return F.when(value_type(entry).rlike(NUMERIC_TYPE_RE) & finite, num)


def typed_entries(body: Column) -> Column:
    """``array<struct<k, t, v>>``: lower-cased key, JSON type name and value of each entry.

    Computed once per message, so later lookups neither lower-case keys nor inspect value
    types again.
    """
    return F.transform(json_entries(body), lambda e: F.struct(
        F.lower(e["key"]).alias("k"), F.schema_of_variant(e["value"]).alias("t"), e["value"].alias("v")))


def pick(entries: Column, name: str) -> Column:
    """The last typed entry whose key equals ``name`` ignoring case, or null."""
    return F.try_element_at(F.filter(entries, lambda e: e["k"] == F.lit(name.lower())), F.lit(-1))


def picked_string(p: Column) -> Column:
    """A picked entry's value when it is a JSON string, else null."""
    return F.when(p["t"] == "STRING", F.try_variant_get(p["v"], "$", "string"))


def picked_number(p: Column) -> Column:
    """A picked entry's value as a double when it is a finite JSON number, else null."""
    num = F.try_variant_get(p["v"], "$", "double")
    finite = ~F.isnan(num) & (F.abs(num) != F.lit(float("inf")))
    return F.when(p["t"].rlike(NUMERIC_TYPE_RE) & finite, num)
