"""URL lists as cascades of Bloom filters: exact membership without a join.

The first filter holds the listed keys.  Keys of the corpus that pass it
without being listed go into a second filter, listed keys that pass the
second into a third, and so on until no key of the corpus is misjudged.
Over the corpus's complete set of keys the cascade is then exact.
"""

from __future__ import annotations

import math
import struct
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteflow.llm import tables

#: Words of a filter that travel in one row.
BLOCK = 1 << 12
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Bloom(NamedTuple):
    """One level: its bits, its number of hash functions, and what makes its hashes its own."""

    bits: bytes
    probes: int
    level: int

    def holds(self, key: Column) -> Column:
        passes = F.lit(True)
        for at in _positions(key, self.level, self.probes, 8 * len(self.bits)):
            byte = F.substring(F.lit(self.bits), (at / 8).cast("int") + 1, 1)
            passes = passes & (F.conv(F.hex(byte), 16, 10).cast("int").bitwiseAND(_bit(at)) != 0)
        return passes


def _positions(key: Column, level: int, probes: int, size: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(level), F.lit(i)), F.lit(size)) for i in range(probes)]


def _bit(at: Column) -> Column:
    return F.element_at(F.array(*[F.lit(1 << i) for i in range(8)]), (at % 8 + 1).cast("int"))


def _filled(keys: DataFrame, n: int, bits_per_key: float, level: int) -> Bloom:
    """A filter of ``n`` keys, set by a grouped OR; it reaches Spark's driver as packed blocks of 64-bit words."""
    size = 64 * max(1, math.ceil(n * bits_per_key / 64))
    probes = max(1, round(bits_per_key * math.log(2)))
    at = keys.select(F.explode(F.array(*_positions(F.col("key"), level, probes, size))).alias("at"))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("at") % 64).cast("int"))
    words = at.groupBy(F.floor(F.col("at") / 64).alias("word")).agg(F.bit_or(bit).alias("value"))
    packed = F.concat(F.lpad(F.hex(F.col("word") % BLOCK), 4, "0"), F.lpad(F.hex("value"), 16, "0"))
    blocks = words.groupBy(F.floor(F.col("word") / BLOCK).alias("block")).agg(
        F.unhex(F.array_join(F.collect_list(packed), "")).alias("words"))
    bits = bytearray(size // 8)
    for row in blocks.toLocalIterator():
        for word, value in struct.iter_unpack(">HQ", row["words"]):
            start = 8 * (row["block"] * BLOCK + word)
            bits[start:start + 8] = value.to_bytes(8, "little")
    return Bloom(bytes(bits), probes, level)


def cascade(listed: DataFrame, universe: DataFrame) -> list[Bloom]:
    """Filters that together tell listed keys from all other keys of ``universe``.

    Both have one column ``key``.  The first filter's error rate falls as the
    universe outgrows the list, so that about as many keys are misjudged as
    are listed: the filters' size follows the list, times the logarithm of
    the corpus.
    """
    inside = listed.select("key").distinct()
    n = inside.count()
    if not n:
        return []
    keys = universe.agg(F.approx_count_distinct("key")).first()[0]
    levels = [_filled(inside, n, 1.44 * max(1, math.log2(max(2, keys / n))) + 2, 1)]
    wrong = tables.saved(universe.where(levels[0].holds(F.col("key"))).distinct()
                         .join(inside, "key", "left_anti"), "url-cascade")
    while n := wrong.count():
        levels.append(_filled(wrong, n, 4, len(levels) + 1))
        inside, wrong = wrong, tables.saved(inside.where(levels[-1].holds(F.col("key"))), "url-cascade")
    return levels


def member(levels: list[Bloom], key: Column) -> Column:
    """Whether a key of the universe is listed: the first filter that it fails decides."""
    inside = F.lit(False)
    for bloom in reversed(levels):
        inside = bloom.holds(key) & ~inside
    return inside


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The parts after the first ``://``; both empty for a null url and one without ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def judge(pages: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """One row per page: ``page_id, host, path, rule, verdict``.

    ``rules`` are pairs of ``allow`` or ``block`` and a host with a path
    prefix, such as ``example.net/en/``.  A rule fits its host and all
    subdomains where the path starts with the rule's.  Of fitting rules the
    longest wins, and ``block`` if it is listed both ways.  A url that no
    rule fits is on no list and allowed.
    """
    spark = pages.sparkSession
    host, path = host_and_path(pages["url"])
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    lengths = sorted({len(rule) - rule.index("/") for _, rule in rules})
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    heads = F.filter(F.array(*[F.substring("path", 1, n) for n in lengths]), lambda p: p != "")
    keys = F.flatten(F.transform(suffixes, lambda s: F.transform(heads, lambda p: F.concat(s, p))))
    urls = urls.withColumn("keys", F.array_distinct(keys))
    universe = urls.select(F.explode("keys").alias("key"))
    listed = {way: spark.createDataFrame([(r,) for w, r in rules if w == way], "key string")
              for way in ("allow", "block")}
    levels = {way: cascade(keys, universe) for way, keys in listed.items()}
    hits = F.filter("keys", lambda k: member(levels["allow"], k) | member(levels["block"], k))
    best = F.array_max(F.transform(hits, lambda k: F.struct(F.length(k).alias("n"), k.alias("key"))))
    rule = best["key"]
    return urls.withColumn("rule", rule).select(
        "page_id", "host", "path", "rule",
        F.when(F.col("rule").isNotNull() & member(levels["block"], F.col("rule")), "block")
        .otherwise("allow").alias("verdict"))
