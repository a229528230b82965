"""Judging URLs against a list of host and path rules.

A URL can only match a rule that equals one of its own host suffixes joined with a prefix of
its path.  Those candidates are tested with a blocked Bloom filter of the listed rules; the few
that pass are joined exactly with the list, which removes the false positives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.llm.bloom import BlockedBloomFilter
from tidelake.llm.expressions import fold_ascii
from tidelake.sources.tables import read_table

#: Host, path and verdict; a rule covers the host, its subdomains and all paths it begins.
PAGE_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def judge_urls(urls: DataFrame, rules: DataFrame, id_column: str = "page_id", url_column: str = "url",
               otherwise: str = "allow") -> DataFrame:
    """The longest rule that fits each URL, with its verdict.

    ``rules`` has ``host``, ``path`` and ``verdict``.  A rule fits its host and all subdomains
    when the URL's path starts with the rule's; of several the longest wins.  URLs that no rule
    fits get ``otherwise`` and a null ``rule``.  The host is what follows the first ``://``, with
    A-Z lower-cased; a null URL or one without ``://`` has an empty host and path.  Repeated rows
    are judged each.
    """
    listed = (rules.select(fold_ascii(F.col("host")).alias("host"), F.coalesce("path", F.lit("")).alias("path"), "verdict")
              .groupBy("host", "path").agg(F.min("verdict").alias("verdict")))
    keyed = listed.select(F.concat("host", "path").alias("rule"), "verdict",
                          F.struct(F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("chars")).alias("shape"))
    listed_filter = BlockedBloomFilter(keyed.select(F.xxhash64("rule").alias("hash")), "hash")
    # rules differ in few shapes: as many as there are label counts times path lengths in use
    shapes = [row["shape"] for row in keyed.select("shape").distinct().collect()]

    rest = F.when(F.instr(url_column, "://") > 0, F.expr(f"substring(`{url_column}`, instr(`{url_column}`, '://') + 3)"))
    parsed = urls.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"),
                         F.coalesce(rest, F.lit("")).alias("rest"))
    parsed = parsed.select("row", "id", fold_ascii(F.regexp_extract("rest", "^[^/?#]*", 0)).alias("host"),
                           F.regexp_extract("rest", "^[^/?#]*([^?#]*)", 1).alias("path"))
    host, path = F.col("host"), F.col("path")
    labels = F.size(F.split(host, r"\."))
    candidates = [F.when((labels >= n) & (F.length(path) >= chars),
                         F.concat(F.substring_index(host, ".", -n), F.substring(path, 1, chars)))
                  for n, chars in shapes]
    # no host begins with a space: this entry keeps the row when no candidate passes
    itself = F.concat(F.lit(" "), F.col("row"))
    possible = (parsed.select("row", "id", "host", "path", F.explode(F.array(itself, *candidates)).alias("rule"))
                .filter(F.col("rule").startswith(" ") | listed_filter.might_contain(F.xxhash64("rule"))))
    exact = possible.join(keyed.select("rule", "verdict"), "rule", "left")
    best = F.max(F.when(F.col("verdict").isNotNull(), F.struct(F.length("rule").alias("chars"), "rule", "verdict")))
    return (exact.groupBy("row", "id", "host", "path").agg(best.alias("best"))
            .select(F.col("id").alias(id_column), "host", "path", "best.rule",
                    F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict")))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page's URL by ``PAGE_RULES``; URLs that no rule lists are allowed."""
    rules = spark.createDataFrame(PAGE_RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, tables_dir, "pages"), rules)
