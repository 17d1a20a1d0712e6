"""URL rules and block lists by a cascade of Bloom filters: exact membership without a join.

A Bloom filter over the listed keys lets some unlisted keys through.  As all
keys that will ever be asked are known (the distinct keys of the corpus), those
false positives can be put in a second filter, its own false positives among
the listed keys in a third, and so on until none is left.  A key is listed if
the first filter that rejects it has an even number, counted from one.  The
filters are short arrays of numbers inside the query plan, so judging a table
of any size needs neither a join nor a shuffle.

A rule such as ``example.net/en/`` names a host, all its subdomains, and a path
that the URL's path must start with.  The longest fitting rule decides; URLs
without one are judged by whether a label of their host is a blocked site name.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlog.sources.state import materialize
from viewlog.sources.tables import read_table

#: Rules over the page table: host and path start, and the verdict.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
#: Site names that are blocked on any domain unless a rule allows the URL.
BLOCKED_SITES = ("ads-track", "adult-x", "casino-win", "cheap-pills", "free-bets", "spam-farm")

BITS_PER_KEY = 10
HASHES = 5


@dataclass(frozen=True)
class Cascade:
    """Bloom filters as arrays of 64-bit words, outermost first."""

    levels: tuple[tuple[int, ...], ...]

    def contains(self, key: Column) -> Column:
        """Whether ``key`` is listed; exact for every key of the universe the cascade was built with."""
        listed = F.lit(len(self.levels) % 2 == 1)
        for number, words in reversed(list(enumerate(self.levels))):
            listed = F.when(_passes(key, words, number), listed).otherwise(F.lit(number % 2 == 1))
        return F.coalesce(listed, F.lit(False))


def _bits(key: Column, words: int, level: int) -> list[Column]:
    """The places of ``key`` in a filter of ``words`` 64-bit words; every level hashes differently."""
    return [F.pmod(F.xxhash64(key, F.lit(level), F.lit(n)), F.lit(64 * words)) for n in range(HASHES)]


def _passes(key: Column, words: tuple[int, ...], level: int) -> Column:
    table = F.array(*map(F.lit, words))
    found = F.lit(True)
    for bit in _bits(key, len(words), level):
        found = found & (F.getbit(F.get(table, (bit / 64).cast("int")), (bit % 64).cast("int")) == 1)
    return found


def _filter(keys: DataFrame, level: int) -> tuple[int, ...]:
    """A Bloom filter over column ``key``; its size follows the number of keys."""
    size = 1 + keys.count() * BITS_PER_KEY // 64
    bits = keys.select(F.explode(F.array(*_bits(F.col("key"), size, level))).alias("bit"))
    words = bits.groupBy((F.col("bit") / 64).cast("int").alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("bit") % 64).cast("int"))).alias("value")
    )
    table = [0] * size
    for word, value in words.collect():  # one row per 64 bits of the filter
        table[word] = value
    return tuple(table)


def build_cascade(listed: DataFrame, universe: DataFrame) -> Cascade:
    """A cascade that tells the keys in ``listed`` from all others in ``universe`` (both: one column ``key``).

    Null keys and repeated keys are ignored.  The filters hold about
    ``BITS_PER_KEY`` bits per listed key, and each further one a few percent of
    the one before.  An empty list gives a cascade that contains nothing.
    """
    inside = listed.where(F.col("key").isNotNull()).distinct()
    outside = universe.where(F.col("key").isNotNull()).distinct().join(inside, "key", "left_anti")
    sides = [materialize(inside, "listed-keys"), materialize(outside, "unlisted-keys")]
    levels: list[tuple[int, ...]] = []
    while sides[0].limit(1).count():
        number = len(levels)
        levels.append(_filter(sides[0], number))
        sides = [sides[1].where(_passes(F.col("key"), levels[-1], number)), sides[0]]
    return Cascade(tuple(levels))


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; empty without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_keys(host: Column, path: Column, rules: Iterable[str]) -> Column:
    """All rules that could name this host and path, longest first, among the shapes that ``rules`` has.

    A shape is a number of host labels and a length of the path's start.
    """
    labels = F.split(host, r"\.")
    shapes = sorted({(rule.partition("/")[0].count(".") + 1, len(rule.partition("/")[1] + rule.partition("/")[2])) for rule in rules})
    keys = [
        F.when(
            (F.size(labels) >= count) & (F.length(path) >= length) & (host != ""),
            F.concat(F.substring_index(host, ".", -count), F.substring(path, 1, length)),
        )
        for count, length in shapes
    ]
    known = F.filter(F.array(*keys), lambda key: key.isNotNull()) if keys else F.array().cast("array<string>")
    return F.reverse(F.sort_array(F.transform(known, lambda key: F.struct(F.length(key).alias("n"), key.alias("key")))))


def judge(pages: DataFrame, rules: dict[str, str], blocked: Iterable[str], url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` (null if none fits) and ``verdict``; same-named columns are replaced.

    A null URL or one without ``://`` has an empty host, fits no rule and is allowed.
    """
    spark = pages.sparkSession
    host, path = host_of(F.col(url)), path_of(F.col(url))
    kept = [F.col(f"`{c}`") for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    parts = pages.select(*kept, host.alias("host"), path.alias("path"))
    keys = rule_keys(F.col("host"), F.col("path"), rules)
    names = F.split("host", r"\.")
    rule_list = build_cascade(
        spark.createDataFrame([(rule,) for rule in rules], "key string"), parts.select(F.explode(F.transform(keys, lambda k: k.key)).alias("key"))
    )
    site_list = build_cascade(spark.createDataFrame([(name,) for name in blocked], "key string"), parts.select(F.explode(names).alias("key")))
    allowed = [rule for rule, verdict in rules.items() if verdict == "allow"]
    by_site = F.when(F.exists(names, site_list.contains), "block").otherwise("allow")
    rule = F.get(F.filter(F.transform(keys, lambda k: k.key), rule_list.contains), F.lit(0))
    return parts.withColumn("rule", rule).withColumn(
        "verdict", F.when(F.col("rule").isNull(), by_site).when(F.col("rule").isin(allowed), "allow").otherwise("block")
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page's URL."""
    return judge(read_table(spark, data_dir, "pages").select("page_id", "url"), RULES, BLOCKED_SITES).drop("url")
