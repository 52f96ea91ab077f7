"""Groups of spelling variants: words one edit apart, led by the most frequent one.

Each word picks two of its rarest letter pairs that don't overlap, its pivots.
One edit can spoil only one of them, so the other stands in any word one edit away, at the same
place or moved by the edit. It also leaves one half of the word as it is. Words are therefore only compared where a pivot of
one meets a rare pair of the other at a fitting place beside an equal half.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from orebody.session import stage_table

LETTER = "[A-Za-zÀ-ÿ]"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Letter pairs are counted by hash, so that their counts stay small in any alphabet.
PAIR_CLASSES = 1 << 16
#: Of any three pairs in a word, two don't overlap.
RAREST = 3


def count_words(docs: DataFrame, text: str = "text", min_length: int = 6, min_count: int = 5) -> DataFrame:
    """Words (runs of Latin letters, A-Z in lower case) of all texts with their number ``n``; null texts have none."""
    runs = F.regexp_extract_all(F.col(text), F.lit(f"{LETTER}{{{min_length},}}"), F.lit(0))
    words = docs.select(F.explode(runs).alias("run")).select(F.translate("run", UPPER, LOWER).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)


def _pair_class(pair: str) -> int:
    return crc32(pair.encode()) % PAIR_CLASSES


def _pair_counts(words: DataFrame) -> np.ndarray:
    """How many letter pairs of all words fall into each class."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(PAIR_CLASSES, np.int64)
        for batch in batches:
            for word in batch["word"]:
                for i in range(len(word) - 1):
                    total[_pair_class(word[i : i + 2])] += 1
        held = np.flatnonzero(total)
        yield pd.DataFrame({"pair_class": held, "n": total[held]})

    counts = np.zeros(PAIR_CLASSES, np.int64)
    found = words.select("word").mapInPandas(count, "pair_class int, n bigint").groupBy("pair_class").agg(F.sum("n").alias("n"))
    for pair_class, n in found.collect():
        counts[pair_class] = n
    return counts


def choose_pivots(places: list[tuple[int, str, int]]) -> list[tuple[int, str, int]]:
    """The two pairs ``(count, pair, at)`` that don't overlap and are rarest together; ``places`` are sorted by ``at``.

    One pass keeps the best single pair that ends before the current one and the best two so far.
    """
    earlier, previous, best = None, None, None
    for place in places:
        if previous and previous[2] <= place[2] - 2:
            earlier, previous = min(earlier or previous, previous), None
        if earlier and (best is None or earlier[0] + place[0] < best[0][0] + best[1][0]):
            best = (earlier, place)
        if previous:
            earlier = min(earlier or previous, previous)
        previous = place
    return list(best)


def _half_keys(word: str, shorter: int) -> tuple[tuple[int, int], tuple[int, int]]:
    """What of a word stays as it is if the edit falls into its other half: (end, hash) on the left and (start, hash) on the right.

    ``shorter`` is the length of the shorter of the two words compared.
    """
    left, right = shorter // 2, len(word) - (shorter - shorter // 2)
    return (left, xxh3_64_intdigest(word[:left])), (right, xxh3_64_intdigest(word[right:]))


def _key(side: int, half: int, length: int, pair: str, at: int) -> int:
    """A signed 64-bit hash; words that share one by chance are told apart when they are compared."""
    return xxh3_64_intdigest(f"{side} {half} {length} {at} {pair}") - (1 << 63)


def held_keys(word: str, rare: list[tuple[int, str, int]]) -> set[int]:
    """Under which keys a word is found: one of its rare pairs, its place, and an unspoilt half."""
    return {
        _key(side, half, len(word), pair, at)
        for shorter in (len(word), len(word) - 1)
        for side, (_, half) in enumerate(_half_keys(word, shorter))
        for _, pair, at in rare
    }


def asked_keys(word: str, pivots: list[tuple[int, str, int]]) -> set[int]:
    """Where to look for the words one edit away: a pivot inside the unspoilt half stands for sure, else either may."""
    keys = set()
    for longer in (-1, 0, 1):
        (left, left_hash), (right, right_hash) = _half_keys(word, min(len(word), len(word) + longer))
        anywhere = [(pair, at + moved) for _, pair, at in pivots for moved in {0, longer}]
        on_left = [(pair, at) for _, pair, at in pivots if at + 2 <= left][:1] or anywhere
        on_right = [(pair, at + longer) for _, pair, at in pivots if at >= right][:1] or anywhere
        for side, half, places in ((0, left_hash, on_left), (1, right_hash, on_right)):
            keys |= {_key(side, half, len(word) + longer, pair, at) for pair, at in places}
    return keys


def _index_words(words: DataFrame) -> DataFrame:
    """Each word with the rarity of the last of its rare letter pairs, the keys it is found under and those it asks for."""
    counts = _pair_counts(words)

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for word, n in zip(batch["word"], batch["n"], strict=True):
                pairs = [word[i : i + 2] for i in range(len(word) - 1)]
                places = [(int(counts[_pair_class(pair)]), pair, at) for at, pair in enumerate(pairs)]
                # Repeats of the last rare pair belong to the rare ones too.
                last = sorted(places)[RAREST - 1][:2]
                rare = [place for place in places if place[:2] <= last]
                rows.append((word, n, *last, [*held_keys(word, rare)], [*asked_keys(word, choose_pivots(rare))]))
            yield pd.DataFrame(rows, columns=["word", "n", "last_count", "last_pair", "held", "asked"])

    schema = "word string, n bigint, last_count bigint, last_pair string, held array<bigint>, asked array<bigint>"
    return words.select("word", "n").mapInPandas(index, schema)


def near_words(words: DataFrame) -> DataFrame:
    """Every ordered pair (word, n, other, other_n) of ``words`` (word, n) that one inserted, deleted or replaced character tells apart.

    Words need at least four characters.
    """
    indexed = stage_table(_index_words(words), "word-pivots").withColumn("last", F.struct("last_count", "last_pair"))
    asked = indexed.select("word", "n", "last", F.explode("asked").alias("key"))
    held = indexed.select(F.col("word").alias("other"), F.col("n").alias("other_n"), F.col("last").alias("other_last"), F.explode("held").alias("key"))
    # The pivots of the word whose rare pairs end earlier are among the rare pairs of the other.
    met = asked.join(held, "key").where((F.col("last") <= F.col("other_last")) & (F.levenshtein("word", "other", 1) == 1))
    ways = F.array(F.struct("word", "n", "other", "other_n"), F.struct(F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"), F.col("n").alias("other_n")))
    return met.select(F.inline(ways)).distinct()


def spelling_variants(words: DataFrame, ratio: int = 5) -> DataFrame:
    """``words`` (word, n; distinct, of at least four characters) with the form that each is a variant of.

    Per word: ``form``, its most frequent near word (ties: the smallest in
    code-point order) if that is at least ``ratio`` times as frequent, else
    null; ``root``, where following forms ends (the word itself if it has
    none); ``n_near`` near words and ``form_n``, the form's number. Without words the
    result is empty.
    """
    if ratio < 2:
        raise ValueError("ratio must be at least 2, or forms could lead in a circle")
    words = stage_table(words.select("word", "n"), "words")
    leading = F.min(F.struct((-F.col("other_n")).alias("less"), F.col("other").alias("form")))
    near = near_words(words).groupBy("word", "n").agg(F.count(F.lit(1)).alias("n_near"), leading.alias("lead"))
    fits = -F.col("lead.less") >= ratio * F.col("n")
    forms = near.select("word", "n_near", F.when(fits, F.col("lead.form")).alias("form"), F.when(fits, -F.col("lead.less")).alias("form_n"))
    known = stage_table(words.join(forms, "word", "left").fillna(0, ["n_near"]), "word-forms")
    # Each step to a form multiplies the number by ``ratio`` or more, and each round doubles the steps.
    steps = math.log(max(2, known.agg(F.max("n")).first()[0] or 0), ratio)
    roots = known.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(steps + 1))):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = stage_table(roots.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "word-roots")
    return known.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
