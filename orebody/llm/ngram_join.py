"""Similarity join of texts by the Jaccard similarity of their word n-grams.

MinHash signatures are cut into bands; texts that agree on a whole band are
candidates, and candidates are verified on their full n-gram sets. To find the
classes, each bucket's members are compared with the most central one first, and
only those that it doesn't reach are compared with the others. The links of each
text are then counted within its class, where all its partners are. Both go
block by block, so a group of near copies never becomes a table of its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orebody.session import materialize, stage_table

#: Members of a bucket or class that one task compares with as many others.
BLOCK = 512
#: Classes of document ids that are marked for all tasks, some 20 MB.
MARKS = 1 << 20
#: N-grams that the members of a class have in one block, so that long texts fit in memory too.
BLOCK_GRAMS = 1 << 20


def choose_bands(threshold: float, recall: float, max_hashes: int = 128) -> tuple[int, int]:
    """Bands and rows per band: the most selective bands that find a pair at ``threshold`` with this probability."""
    best = (math.ceil(math.log(1 - recall) / math.log(1 - threshold)), 1)
    for rows in range(2, max_hashes + 1):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - threshold**rows))
        if bands * rows > max_hashes:
            break
        best = (bands, rows)
    return best


def normal_words(text: Column) -> Column:
    """Lower-case words between white space; null and blank texts have none."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), lambda w: w != "")


def ngrams(words: np.ndarray, n: int) -> np.ndarray:
    """Sorted distinct hashes of the n-grams of hashed words; a shorter text is one n-gram."""
    words = np.asarray(words, dtype=np.int64).view(np.uint64)
    if not len(words):
        return words
    n = min(n, len(words))
    out = np.zeros(len(words) - n + 1, dtype=np.uint64)
    for i in range(n):
        out = (out ^ words[i : len(words) - n + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return np.unique(out)


def similar_pairs(asked: list[np.ndarray], held: list[np.ndarray], threshold: float) -> Iterator[np.ndarray]:
    """For each n-gram set asked, the places of the sets held that are similar enough; sets have no repeats."""
    sizes = np.array([len(x) for x in held])
    grams, at = np.unique(np.concatenate(held), return_inverse=True)
    starts = np.r_[0, np.cumsum(sizes)[:-1]]
    for own in asked:
        mark = np.zeros(len(grams), dtype=np.int32)
        place = np.minimum(np.searchsorted(grams, own), len(grams) - 1)
        mark[place[grams[place] == own]] = 1
        common = np.add.reduceat(mark[at], starts)
        yield np.flatnonzero(common >= threshold * (sizes + len(own) - common) - 1e-9)


def connected_components(edges: DataFrame, max_rounds: int = 50) -> DataFrame:
    """Every node of ``edges`` (a, b) with the smallest node it is connected to: ``node, component``.

    Alternating star contraction: neighbours move to the smallest node of each
    neighbourhood until only stars are left. Only counts reach the driver.
    """
    links = materialize(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    done = None
    for _ in range(max_rounds):
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low"))
        low = F.least("a", "low")
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), low.alias("b")).distinct()
        down = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(down, "a").select("b", "low").where("b <> low").union(down.select("a", "low"))
        links = materialize(small.toDF("a", "b").distinct())
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == done:
            break
        done = state
    else:
        raise RuntimeError(f"components didn't settle in {max_rounds} rounds")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())


def _signatures(n: int, bands: int, rows: int):
    factors = np.random.default_rng(7).integers(1, 2**63, (2, bands * rows, 1), dtype=np.uint64)

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc_id, copy, words in zip(batch["doc_id"], batch["copy"], batch["words"], strict=True):
                grams = ngrams(words, n)
                if len(grams):
                    lows = np.full(bands * rows, np.iinfo(np.uint64).max)
                    for at in range(0, len(grams), 4096):
                        hashed = (factors[0] | np.uint64(1)) * grams[at : at + 4096] + factors[1]
                        lows = np.minimum(lows, hashed.min(axis=1))
                    keys = np.zeros(bands, dtype=np.uint64)
                    for row in lows.reshape(bands, rows).T:
                        keys = (keys ^ row) * np.uint64(0xD6E8FEB86659FD93)
                        keys ^= keys >> np.uint64(32)
                    out.append((doc_id, copy, len(grams), (keys + np.arange(bands, dtype=np.uint64)).view(np.int64)))
            yield pd.DataFrame(out, columns=["doc_id", "copy", "grams", "keys"])

    return sign


def _verify(threshold: float):
    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            near = [
                len(common := np.intersect1d(a, b, assume_unique=True)) >= threshold * (len(a) + len(b) - len(common)) - 1e-9
                for a, b in zip(batch["grams_a"], batch["grams_b"], strict=True)
            ]
            yield batch.loc[near, ["a", "b"]]

    return verify


def _compare(threshold: float):
    def compare(group: pd.DataFrame) -> pd.DataFrame:
        asked, held = group[group["asks"]], group[~group["asks"]]
        links = []
        if len(asked) and len(held):
            ids, components = held["doc_id"].to_numpy(), held["component"].to_numpy()
            found = similar_pairs(list(asked["set"]), list(held["set"]), threshold)
            for doc_id, own, near in zip(asked["doc_id"], asked["component"], found, strict=True):
                other = near[components[near] != own]
                links += [(doc_id, ids[i]) for i in other[np.unique(components[other], return_index=True)[1]]]
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return compare


def _count_partners(threshold: float):
    def count(group: pd.DataFrame) -> pd.DataFrame:
        i, j = group["i"].iloc[0], group["j"].iloc[0]
        asked, held = group[group["own"] == i], group[group["own"] == j]
        if not len(asked) or not len(held):
            return pd.DataFrame({"node": [], "n_links": []}, dtype="int64")
        given, taken = np.zeros(len(asked), dtype=np.int64), np.zeros(len(held), dtype=np.int64)
        for at, near in enumerate(similar_pairs(list(asked["set"]), list(held["set"]), threshold)):
            given[at] = len(near)
            taken[near] += 1
        if i == j:  # each text has met itself
            return pd.DataFrame({"node": asked["node"], "n_links": given - 1})
        return pd.DataFrame({"node": pd.concat([asked["node"], held["node"]]), "n_links": np.r_[given, taken]})

    return count


def _links_per_text(classes: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Each text of ``classes`` (node, component) with its number of similar texts: ``node, n_links``.

    Similar texts share a class, so every two blocks of a class meet once and
    send a sum for each text.
    """
    members = classes.join(sets.select(F.col("doc_id").alias("node"), "grams"), "node")
    sizes = members.groupBy("component").agg(F.count(F.lit(1)).alias("size"), F.sum("grams").alias("total"))
    sized = classes.join(sizes, "component")
    couples = sized.where("size = 2").select("node", F.lit(1).cast("bigint").alias("n_links"))
    split = F.ceil(F.greatest(F.col("size") / BLOCK, F.col("total") / BLOCK_GRAMS)).cast("int")
    blocks = (
        sized.where("size > 2")
        .select("component", "node", F.pmod(F.xxhash64("node"), split).cast("int").alias("own"), F.explode(F.sequence(F.lit(0), split - 1)).alias("other"))
        .select("component", "node", "own", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    )
    counted = (
        blocks.join(sets.select(F.col("doc_id").alias("node"), "set"), "node")
        .groupBy("component", "i", "j")
        .applyInPandas(_count_partners(threshold), "node bigint, n_links bigint")
    )
    return couples.union(counted.groupBy("node").agg(F.sum("n_links").alias("n_links")))


def similar_text_classes(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    n: int = 5,
    threshold: float = 0.8,
    recall: float = 0.999,
    count_links: bool = True,
) -> DataFrame:
    """Every document with its class of similar texts: ``doc_id, text_id, class_id, n_links``.

    Two texts are linked if their sets of word ``n``-grams have a Jaccard
    similarity of ``threshold`` or more; a class is what links connect.
    ``text_id`` is the smallest key of texts equal but for case, ``class_id`` that
    of the class. ``n_links`` is the number of other texts that a text is linked
    to; texts equal but for case are one. Without ``count_links`` it is left out.
    Texts shorter than ``n`` words are one n-gram; texts without words have
    no links. Rows with a null key are left out. Repeated rows stay.
    """
    bands, rows = choose_bands(threshold, recall)
    read = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    copy = F.unhex(F.md5(F.lower(F.coalesce("text", F.lit("")))))
    hashed = F.transform(normal_words(F.col("text")), lambda w: F.xxhash64(w))
    copies = materialize(read.select("doc_id", copy.alias("copy")))
    texts = copies.groupBy("copy").agg(F.min("doc_id").alias("text_id"))

    signed = read.select("doc_id", copy.alias("copy"), hashed.alias("words")).mapInPandas(
        _signatures(n, bands, rows), "doc_id bigint, copy binary, grams int, keys array<bigint>"
    )
    members = stage_table(
        signed.select(F.explode("keys").alias("bucket"), "copy", "doc_id", "grams")
        .groupBy("bucket", "copy")
        .agg(F.min("doc_id").alias("doc_id"), F.first("grams").alias("grams")),
        "buckets",
    )
    sizes = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    met = stage_table(members.join(sizes, "bucket").drop("copy"), "candidates")
    weights = met.groupBy("doc_id").agg(F.sum("size").alias("weight"))
    centres = materialize(
        met.join(weights, "doc_id")
        .groupBy("bucket")
        .agg(F.max(F.struct("weight", (-F.col("doc_id")).alias("low"), "grams")).alias("top"))
        .select("bucket", (-F.col("top.low")).alias("centre"), F.col("top.grams").alias("centre_grams"))
    )
    close = F.least("grams", "centre_grams") >= threshold * F.greatest("grams", "centre_grams") - 1e-9
    pairs = met.join(centres, "bucket").where(close & (F.col("doc_id") != F.col("centre")))
    pairs = pairs.select(F.col("doc_id").alias("a"), F.col("centre").alias("b")).distinct()

    def gram_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "set": [ngrams(w, n).view(np.int64) for w in batch["words"]]})

    # Most texts have no candidate. A mark per class of ids, MARKS at most, drops them before any text moves.
    # Only the texts move then, not their words; rows that repeat a key count once.
    asked = materialize(met.select("doc_id").distinct())
    mark = F.pmod(F.xxhash64("doc_id"), F.lit(MARKS)).cast("int")
    marked = read.withColumn("mark", mark).join(F.broadcast(asked.select(mark.alias("mark")).distinct()), "mark", "left_semi")
    candidates = marked.drop("mark").join(asked, "doc_id", "left_semi")
    sets = candidates.select("doc_id", hashed.alias("words")).mapInPandas(gram_sets, "doc_id bigint, set array<bigint>")
    sets = stage_table(sets.dropDuplicates(["doc_id"]).withColumn("grams", F.size("set")), "ngrams")

    def with_set(df: DataFrame, side: str) -> DataFrame:
        return df.join(sets.select(F.col("doc_id").alias(side), F.col("set").alias(f"grams_{side}")), side)

    links = materialize(with_set(with_set(pairs, "a"), "b").mapInPandas(_verify(threshold), "a bigint, b bigint"))
    reached = connected_components(links)
    labelled = met.where("size > 2").join(reached, F.col("doc_id") == F.col("node"), "left").select(
        "bucket", "size", "doc_id", F.coalesce("component", "doc_id").alias("component")
    )
    # What a centre doesn't reach is compared with its whole bucket, where that spans several components.
    homes = centres.join(reached, F.col("centre") == F.col("node"), "left").select("bucket", F.coalesce("component", "centre").alias("home"))
    away = labelled.join(homes, "bucket").withColumn("asks", F.col("component") != F.col("home"))
    mixed = away.where("asks").select("bucket").distinct()
    split = F.ceil(F.col("size") / BLOCK).cast("int")
    own, others = F.pmod(F.xxhash64("doc_id"), split).cast("int"), F.explode(F.sequence(F.lit(0), split - 1))
    columns = ["bucket", "doc_id", "component"]
    open_members = materialize(away.join(mixed, "bucket", "left_semi"))
    held = open_members.select(*columns, own.alias("i"), others.alias("j"), F.lit(False).alias("asks"))
    asked = open_members.where("asks").select(*columns, others.alias("i"), own.alias("j"), "asks")
    further = (
        held.unionByName(asked)
        .join(sets.select("doc_id", "set"), "doc_id")
        .groupBy("bucket", "i", "j")
        .applyInPandas(_compare(threshold), "a bigint, b bigint")
    )
    links = materialize(links.union(further).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    classes = connected_components(links)
    if count_links:
        classes = classes.join(_links_per_text(classes, sets, threshold), "node")
    found = copies.join(texts.join(classes, F.col("text_id") == F.col("node"), "left"), "copy")
    links_column = [F.coalesce("n_links", F.lit(0)).alias("n_links")] if count_links else []
    return found.select("doc_id", "text_id", F.coalesce("component", "text_id").alias("class_id"), *links_column)


def drop_similar_texts(docs: DataFrame, key: str = "doc_id", text: str = "text", **settings) -> DataFrame:
    """``docs`` with one document of each class: the one with the smallest key, whose rows all stay.

    Rows without a key stay too. ``settings`` are those of ``similar_text_classes``.
    """
    classes = similar_text_classes(docs, key, text, count_links=False, **settings)
    gone = classes.where("doc_id <> class_id").select("doc_id").distinct()
    return docs.select(F.struct("*").alias("record"), F.col(key).alias("doc_id")).join(gone, "doc_id", "left_anti").select("record.*")
