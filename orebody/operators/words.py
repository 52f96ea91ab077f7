"""Word statistics: counts, per-group top words, vocabulary pairs and co-occurrence."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orebody.session import materialize

#: Vocabulary entries that every task may hold; it then counts up to their square, 8 MB for each group.
MAX_SENT_WORDS = 1024

def word_counts(
    df: DataFrame,
    tokens_col: str,
    by: Sequence[str] = (),
    word: str = "word",
    count: str = "count",
) -> DataFrame:
    """Occurrences of each token, optionally per group; repeated rows count each time.

    ``explode`` plus a hash aggregate with map-side partial counts, so a hot
    word or group is pre-aggregated before the shuffle.
    """
    exploded = df.select(*by, F.explode(F.col(tokens_col)).alias(word))
    return exploded.groupBy(*by, word).agg(F.count(F.lit(1)).alias(count))


def top_words(
    counts: DataFrame,
    by: Sequence[str],
    k: int = 1,
    count: str = "count",
    rank: str | None = "rank",
) -> DataFrame:
    """Words ranked within each group by count, all ties kept (``rank`` <= k).

    The rank filter lets Spark insert a partial group limit before the shuffle.
    """
    w = Window.partitionBy(*by).orderBy(F.col(count).desc())
    ranked = counts.withColumn("_rank", F.rank().over(w)).where(F.col("_rank") <= k)
    if rank is None:
        return ranked.drop("_rank")
    return ranked.withColumnRenamed("_rank", rank)


def characteristic_terms(docs: DataFrame, id_col: str, tokens_col: str, k: int = 10) -> DataFrame:
    """The ``k`` words that weigh most in each document: (id, word, occurrences, weight, rank), ties kept.

    weight = occurrences x ln(documents / documents holding the word), rounded
    to 6 decimals before ranking. Ids must be distinct; documents without tokens count but have no words.
    """
    held = word_counts(docs, tokens_col, by=[id_col], count="occurrences")
    spread = held.groupBy("word").agg(F.count(F.lit(1)).alias("_d"))
    total = docs.agg(F.count(F.lit(1))).scalar()
    weight = F.round(F.col("occurrences") * F.log(total / F.col("_d")), 6)
    weighed = held.join(spread, "word").select(id_col, "word", "occurrences", weight.alias("weight"))
    return top_words(weighed, [id_col], k, "weight")


def contrasting_words(counts: DataFrame, group: str, k: int = 100, count: str = "count") -> DataFrame:
    """The ``k`` words that set each group apart from all others, by log-likelihood, ties kept.

    ``counts`` holds (group, word, count). Returns (group, word, own_count,
    other_count, keyness, rank) for words that are more frequent in the group than
    outside it; a lone group has none.
    """
    sizes = counts.groupBy(group).agg(F.sum(count).alias("_c"))
    words = counts.groupBy("word").agg(F.sum(count).alias("_all"))
    everything = counts.agg(F.sum(count)).scalar()
    a, b, c = F.col("own_count"), F.col("other_count"), F.col("_c")
    d = F.col("_everything") - c
    joined = counts.join(words, "word").join(sizes, group).select(
        group, "word", F.col(count).alias("own_count"), (F.col("_all") - F.col(count)).alias("other_count"), "_c", everything.alias("_everything")
    )
    more_frequent = a.cast("decimal(19,0)") * d > b.cast("decimal(19,0)") * c
    expected, elsewhere = c * ((a + b) / (c + d)), d * ((a + b) / (c + d))
    keyness = 2 * (a * F.log(a / expected) + F.when(b > 0, b * F.log(b / elsewhere)).otherwise(0.0))
    return top_words(joined.where(more_frequent).select(group, "word", "own_count", "other_count", keyness.alias("keyness")), [group], k, "keyness")


def vocabulary_pairs(vocab: DataFrame, by: Sequence[str], word: str = "word") -> DataFrame:
    """All unordered pairs (word1 >= word2) of each group's words, self-pairs included."""
    a = vocab.select(*by, F.col(word).alias("word1"))
    b = vocab.select(*by, F.col(word).alias("word2"))
    return a.join(b, list(by)).where(F.col("word1") >= F.col("word2"))


def _count_pairs(words: list[str]):
    """Counts, over the token lists of one task, how many lists of each ``place`` hold every two of ``words``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, n = pa.array(words, pa.string()), len(words)
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            tokens, places = batch.column(0), batch.column(1).to_numpy(zero_copy_only=False)
            found = pc.index_in(tokens.flatten(), value_set=known)
            held = pc.is_valid(found)
            rows = pc.filter(pc.list_parent_indices(tokens), held).to_numpy()
            hits = np.unique(rows.astype(np.int64) * n + pc.filter(found, held).to_numpy())
            rows, at = hits // n, hits % n
            # Every hit is paired with all hits of its row, which lie side by side.
            starts, sizes = np.searchsorted(rows, rows), np.bincount(rows)[rows] if len(rows) else rows
            first = np.repeat(np.arange(len(rows)), sizes)
            second = np.arange(len(first)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + starts[first]
            codes, at_place = at[first] * n + at[second], places[rows[first]]
            for place in np.unique(at_place):
                totals[place] = totals.get(place, 0) + np.bincount(codes[at_place == place], minlength=n * n)
        for place, total in totals.items():
            codes = np.flatnonzero(total)
            columns = [np.full(len(codes), place), codes // n, codes % n, total[codes]]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int32(), pa.int32(), pa.int64()))], ["place", "a", "b", "n"])

    return count


def _pairs_by_join(docs: DataFrame, tokens_col: str, vocab: DataFrame, group_col: str, word: str, within_group: bool) -> DataFrame:
    """Pair counts for vocabularies too large to be sent to every task: a row's words meet their groups in a join."""
    numbered = docs.select(F.monotonically_increasing_id().alias("_row"), F.col(group_col).alias("_own"), F.array_distinct(tokens_col).alias("_words"))
    rows = numbered.select("_row", "_own", F.explode("_words").alias("_word"))
    met = rows.join(vocab.select(F.col(group_col).alias("_g"), F.col(word).alias("_word")), "_word")
    met = met.where(F.col("_own") == F.col("_g")) if within_group else met
    hits = met.groupBy("_row", "_g").agg(F.collect_list("_word").alias("_hit"))
    pairs = hits.select("_g", "_hit", F.explode("_hit").alias("word1")).select("_g", "word1", F.explode("_hit").alias("word2"))
    return pairs.groupBy("_g", "word1", "word2").agg(F.count(F.lit(1)).alias("n_rows")).withColumnRenamed("_g", group_col)


def cooccurrence(
    docs: DataFrame,
    tokens_col: str,
    vocab: DataFrame,
    group_col: str,
    word: str = "word",
    within_group: bool = False,
    max_words: int = MAX_SENT_WORDS,
) -> DataFrame:
    """For each group's vocabulary, how many rows hold each ordered pair of its words.

    ``vocab`` holds (group_col, word). Rows of every group are counted unless
    ``within_group``, which counts only rows of the vocabulary's own group.
    Pairs that never meet get no row. A vocabulary of up to ``max_words``
    entries is sent to every task, which counts pairs where the rows are, so
    only sums are shuffled; a larger one is joined.
    """
    vocab = materialize(vocab.where(F.col(word).isNotNull() & F.col(group_col).isNotNull()).select(group_col, word).distinct())
    entries = vocab.limit(max_words + 1).collect()
    if len(entries) > max_words:
        return _pairs_by_join(docs, tokens_col, vocab, group_col, word, within_group)
    if not entries:
        return vocab.select(group_col, F.col(word).alias("word1"), F.col(word).alias("word2"), F.lit(0).cast("bigint").alias("n_rows"))
    words, groups = sorted({e[1] for e in entries}), sorted({e[0] for e in entries})
    own = F.array_position(F.array(*map(F.lit, groups)), F.col(group_col)).cast("int") if within_group else F.lit(0)
    rows = docs.select(F.coalesce(tokens_col, F.array().cast("array<string>")).alias("tokens"), F.coalesce(own, F.lit(0)).alias("place"))
    counted = rows.mapInArrow(_count_pairs(words), "place int, a int, b int, n bigint").groupBy("place", "a", "b").agg(F.sum("n").alias("n_rows"))
    listed = F.array(*map(F.lit, words))
    named = counted.select("place", F.get(listed, "a").alias("word1"), F.get(listed, "b").alias("word2"), "n_rows")
    first, second = (vocab.select(F.col(group_col), F.col(word).alias(side)) for side in ("word1", "word2"))
    # At most max_words entries, so both sides may be broadcast.
    paired = named.join(F.broadcast(first), "word1").join(F.broadcast(second), [group_col, "word2"])
    if within_group:
        paired = paired.where(F.get(F.array(*map(F.lit, groups)), F.col("place") - 1) == F.col(group_col))
    return paired.select(group_col, "word1", "word2", "n_rows")


def cooccurrence_matrix(
    pairs: DataFrame,
    vocab: DataFrame,
    group_col: str,
    word: str = "word",
    count: str = "n_rows",
) -> DataFrame:
    """Square, zero-filled word-by-word table per group, in code-point order.

    One row per group and vocabulary word: ``word1_word2`` (the row's word),
    ``row_no`` (its 1-based position), ``columns`` (the group's sorted words)
    and ``counts`` aligned with ``columns``. The row and column count are the
    group's vocabulary size, which the vocabulary bounds.
    """
    words = vocab.groupBy(group_col).agg(F.array_sort(F.collect_set(word)).alias("columns"))
    cells = pairs.groupBy(group_col, "word1").agg(
        F.map_from_entries(F.collect_list(F.struct("word2", count))).alias("_m")
    )
    rows = words.select(group_col, "columns", F.posexplode("columns").alias("_pos", "word1_word2"))
    joined = rows.join(
        cells.withColumnRenamed("word1", "word1_word2"), [group_col, "word1_word2"], "left"
    )
    counts = F.transform(
        F.col("columns"),
        lambda w: F.coalesce(F.element_at(F.coalesce(F.col("_m"), F.create_map().cast("map<string,bigint>")), w), F.lit(0).cast("bigint")),
    )
    return joined.select(
        group_col,
        "word1_word2",
        (F.col("_pos") + 1).alias("row_no"),
        "columns",
        counts.alias("counts"),
    )
