"""Exact URL lists as a cascade of Bloom filters.

The first filter encodes the listed keys. The second encodes those of the
corpus's other keys that pass the first by mistake, the third the listed keys
that pass the second, and so on until no key is mistaken. As the cascade was
built over every key that the corpus has, the depth at which a key first fails
tells exactly whether it is listed, without a join. Only built-in functions
run; the filters reach the rows as scalar subqueries.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orebody.session import materialize

HASHES = 4


def url_host(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; empty without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """After the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _positions(key: Column, level: int, bits: int) -> list[Column]:
    """The bits of ``key`` in the filter of this level."""
    one, two = F.xxhash64(key, F.lit(level)), F.xxhash64(F.lit(level), key)
    return [F.pmod(F.shiftright(one, 1) + i * F.shiftright(two, 3), F.lit(bits)) for i in range(HASHES)]


@dataclass
class Level:
    words: DataFrame  # one row: the filter's bits as an array of 64-bit words
    bits: int
    number: int

    def passes(self, key: Column) -> Column:
        words = self.words.scalar()
        held = F.lit(True)
        for p in _positions(key, self.number, self.bits):
            word = F.element_at(words, (F.shiftright(p, 6) + 1).cast("int"))
            held = held & (F.getbit(word, (p % 64).cast("int")) == 1)
        return held


def _bloom(keys: DataFrame, n: int, number: int, bits_per_key: int) -> Level:
    bits = 64 * max(16, math.ceil(n * bits_per_key / 64))
    words = keys.select(F.explode(F.array(*_positions(F.col("key"), number, bits))).alias("p")).groupBy(
        F.shiftright("p", 6).alias("word")
    )
    word_bits = F.expr("bit_or(shiftleft(1L, cast(p % 64 as int)))")
    held = words.agg(word_bits.alias("b")).agg(F.map_from_entries(F.collect_list(F.struct("word", "b"))).alias("held"))
    filled = F.transform(
        F.sequence(F.lit(0).cast("bigint"), F.lit(bits // 64 - 1).cast("bigint")),
        lambda w: F.coalesce(F.element_at("held", w), F.lit(0).cast("bigint")),
    )
    return Level(materialize(held.select(filled.alias("words"))), bits, number)


class BloomCascade:
    """Exact membership of every key in ``universe`` in the list ``listed``; both have one column, ``key``.

    The filters grow with the list and its false positives (``bits_per_key``
    bits each), not with the universe. Keys outside the universe may be
    answered wrongly; null keys are never members.
    """

    def __init__(self, listed: DataFrame, universe: DataFrame, bits_per_key: int = 10, max_levels: int = 40):
        listed = materialize(listed.where("key is not null").distinct())
        others = universe.where("key is not null").distinct().join(listed, "key", "left_anti")
        self.levels: list[Level] = []
        inside, outside = listed, others
        n = inside.count()
        while n:
            if len(self.levels) == max_levels:
                raise ValueError(f"the cascade didn't end after {max_levels} levels")
            self.levels.append(_bloom(inside, n, len(self.levels), bits_per_key))
            mistaken = materialize(outside.where(self.levels[-1].passes(F.col("key"))))
            inside, outside, n = mistaken, inside, mistaken.count()

    def contains(self, key: Column) -> Column:
        """True where the first filter that ``key`` fails is one of the mistaken keys, or none fails and the last is of listed ones."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for level in reversed(self.levels):
            answer = F.when(level.passes(key), answer).otherwise(F.lit(level.number % 2 == 1))
        return F.coalesce(F.when(key.isNotNull(), answer), F.lit(False))


def judge_urls(pages: DataFrame, rules: DataFrame, key: str = "page_id", url: str = "url") -> DataFrame:
    """Each page's ``host``, ``path``, deciding ``rule`` and ``verdict``.

    ``rules`` have ``host``, ``path`` (which starts with ``/``) and ``verdict``
    (allow or block). A rule fits its host and all subdomains where the page's
    path starts with the rule's; the longest wins, of equally long ones that
    with the longer host. A page that no rule fits has a null ``rule`` and is
    allowed. Rules that differ in verdict only count as blocking. An empty
    rule table allows every page.

    A page's possible rules follow from the rules' shapes: how many labels the
    host has and how long the path is. There are few shapes, even for long
    lists; each gives one key per page to look up in the cascade.
    """
    rows = pages.select(key, url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    rule = F.concat("host", "path")
    labels = F.size(F.split("host", r"\."))
    shapes = [tuple(r) for r in rules.select(labels, F.length("path")).distinct().collect()]

    def fitted(shape: tuple[int, int]) -> Column:
        n_labels, length = shape
        parts = F.split("host", r"\.")
        there = (F.size(parts) >= n_labels) & (F.length("path") >= length)
        return F.when(there, F.concat(F.substring_index("host", ".", -n_labels), F.substring("path", 1, length)))

    keys = [f"key_{i}" for i in range(len(shapes))]
    asked = rows.select("*", *[fitted(s).alias(k) for s, k in zip(shapes, keys, strict=True)])
    universe = asked.select(F.explode(F.array(F.lit(None).cast("string"), *keys)).alias("key")).distinct()
    listed = BloomCascade(rules.select(rule.alias("key")), universe)
    blocking = BloomCascade(rules.where("verdict = 'block'").select(rule.alias("key")), universe)

    def ranked(k: str) -> Column:
        """A listed key with what the longest one is told by: its length, then its host's."""
        found = F.struct(F.length(k).alias("n"), F.length(F.substring_index(k, "/", 1)).alias("host"), F.col(k).alias("key"))
        return F.when(listed.contains(F.col(k)), found)

    longest = F.array_max(F.array(*[ranked(k) for k in keys])).getField("key") if keys else F.lit(None).cast("string")
    return asked.withColumn("rule", longest).select(
        key, "host", "path", "rule", F.when(blocking.contains(F.col("rule")), "block").otherwise("allow").alias("verdict")
    )
