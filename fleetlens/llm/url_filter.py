"""Allowing and blocking of URLs by a list of hosts and path prefixes.

A listed entry is a canonical URL: host and start of the path. It fits its host and all
subdomains. Every URL offers the entries that could fit it, one for each combination of
host depth and path length in the list. A blocked Bloom filter over the list, small enough to
travel with the tasks, drops nearly all of those that are not listed; an exact join
removes the rest. Of several entries that fit, the longest decides.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: host, path prefix and verdict of the rules for crawled pages.
PAGE_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
              ("com", "/fr/", "allow"), ("com", "/de/", "block")]

#: A key sets so many bits in one block of 64.
BITS = 4
#: Bytes that the filter may take on every executor. It needs two to four a rule, so this suits 4 to 8 million rules; more of
#: them let more unlisted keys pass to the join, which stays exact.
FILTER_BYTES = 16 << 20

URL_VERDICTS_SQL = r"""
WITH rules(rule_host, rule_path, verdict) AS (
  VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
         ('com', '/fr/', 'allow'), ('com', '/de/', 'block')),
split AS (
  SELECT page_id, CASE WHEN contains(url, '://') THEN substr(url, strpos(url, '://') + 3) ELSE '' END AS rest FROM pages),
parts AS (
  SELECT page_id, translate(regexp_extract(rest, '^[^/?#]*'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
         regexp_extract(rest, '^[^/?#]*([^?#]*)', 1) AS path FROM split)
SELECT page_id, host, path, max_by(rule_host || rule_path, length(rule_host || rule_path)) AS rule,
       coalesce(max_by(verdict, length(rule_host || rule_path)), 'allow') AS verdict
FROM parts LEFT JOIN rules ON (host = rule_host OR ends_with(host, '.' || rule_host)) AND starts_with(path, rule_path)
GROUP BY ALL
"""


def host_and_path(url: str) -> tuple[Column, Column]:
    """The host, A-Z lower-cased, and the path of a URL; both empty where it is null or has no ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(F.col(url), at + 3)).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    return (F.translate(host, string.ascii_uppercase, string.ascii_lowercase),
            F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def _place(blocks: int, host: str = "rule_host", path: str = "rule_path") -> tuple[Column, Column]:
    """The block of a key, and its bits there."""
    key = F.xxhash64(host, path)
    bits = F.lit(0).cast("long")
    for k in range(BITS):
        bits = bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"),
                                              F.shiftright(key, 6 * k).bitwiseAND(F.lit(63)).cast("int")))
    return F.shiftrightunsigned(key, 32) % blocks, bits


def bloom_filter(rules: DataFrame, filter_bytes: int = FILTER_BYTES) -> tuple[Column, int]:
    """The filter over (rule_host, rule_path) as an array of blocks, and their number."""
    blocks, listed = 64, rules.count()
    while blocks * 16 <= filter_bytes and blocks * 4 < listed:
        blocks *= 2
    block, bits = _place(blocks)
    words = dict(rules.groupBy(block.alias("block")).agg(F.bit_or(bits)).collect())
    return F.from_json(F.lit(str([words.get(i, 0) for i in range(blocks)])), "array<bigint>"), blocks


def url_verdicts(pages: DataFrame, rules: DataFrame, default: str = "allow", keep: Sequence[str] = ("page_id",),
                 url_col: str = "url", filter_bytes: int = FILTER_BYTES) -> DataFrame:
    """(``keep``, host, path, rule, verdict) for every row of ``pages``.

    ``rules`` has rule_host, rule_path and verdict. Rows with a null are left out; of rules
    that repeat host and path, ``block`` wins. Where no rule fits, ``rule`` is null and the verdict ``default``.
    Either table may be empty.
    """
    rules = (rules.dropna(subset=["rule_host", "rule_path", "verdict"])
             .groupBy("rule_host", "rule_path").agg(F.max("verdict").alias("verdict")))
    host, path = host_and_path(url_col)
    rows = pages.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("page"), host.alias("host"), path.alias("path"))
    # One per host depth and path length in use, whatever the number of rules.
    shapes = rules.select((F.size(F.split("rule_host", r"\.", -1))).alias("depth"),
                          F.length("rule_path").alias("length")).distinct()
    shapes = F.array(*[F.struct(F.lit(d).alias("depth"), F.lit(n).alias("length"))
                       for d, n in sorted(map(tuple, shapes.collect()))] or [F.lit(None).cast("struct<depth:int,length:int>")])
    words, blocks = bloom_filter(rules, filter_bytes)
    block, bits = _place(blocks)
    possible = (rows.select("host", "path").distinct().withColumn("shape", F.explode(shapes))
                .where(F.length("path") >= F.col("shape.length"))
                .withColumn("rule_host", F.call_function("substring_index", "host", F.lit("."), -F.col("shape.depth")))
                .withColumn("rule_path", F.left("path", F.col("shape.length")))
                .where(F.get(words, block.cast("int")).bitwiseAND(bits) == bits))
    longest = F.struct(F.length("rule_host") + F.length("rule_path"), F.length("rule_host"))
    found = (possible.join(rules, ["rule_host", "rule_path"]).groupBy("host", "path")
             .agg(F.max_by(F.struct(F.concat("rule_host", "rule_path").alias("rule"), "verdict"), longest).alias("hit")))
    return (rows.join(found, ["host", "path"], "left")
            .select("page.*", "host", "path", "hit.rule", F.coalesce("hit.verdict", F.lit(default)).alias("verdict")))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allows or blocks every crawled page by the longest rule that fits its URL."""
    rules = spark.createDataFrame(PAGE_RULES, "rule_host string, rule_path string, verdict string")
    return url_verdicts(spark.read.parquet(f"{folder}/pages.parquet"), rules)
