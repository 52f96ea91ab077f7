"""Shingling and document-by-feature incidence.

Two shingle families are supported:

* sorted shingles: each run of k consecutive tokens with its words sorted, so
  word order inside the run is ignored; a document *contains* such a shingle
  when all its words occur anywhere in it (``containment_incidence``) or, the
  scalable form, when some run of its tokens has those words
  (``adjacent_incidence``);
* ordered shingles: space-joined word k-grams (``word_shingles``).

Incidence rows are sparse ``(doc, feature)`` pairs; a global sorted
vocabulary gives each feature a 0-based id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orebody.functions.text import sorted_shingles
from orebody.operators.index import with_dense_index
from orebody.session import stage_table


def adjacent_incidence(docs: DataFrame, id_col: str, tokens_col: str, k: int = 3) -> DataFrame:
    """Distinct (doc, sorted shingle) for each run of k consecutive tokens.

    Runs are generated and de-duplicated inside each row, so no shuffle.
    """
    return docs.select(
        F.col(id_col),
        F.explode(F.array_distinct(sorted_shingles(F.col(tokens_col), k))).alias("shingle"),
    )


def shingle_universe(incidence: DataFrame) -> DataFrame:
    """The distinct shingles of an incidence table."""
    return incidence.select("shingle").distinct()


def ranked_words(docs: DataFrame, id_col: str, tokens_col: str, chunk: int = 4096) -> tuple[DataFrame, DataFrame]:
    """Words numbered from the rarest to the most common, and each document's set of them.

    The first table has ``_word``, ``_rank`` and ``_splits``, the number of
    groups of some ``chunk`` documents that the word's holders are dealt over;
    the second has ``id_col`` and ``_held``, the (rank, splits) of its words in
    ascending order. Documents without an id or without words have no row.
    """
    words = docs.where(F.col(id_col).isNotNull()).select(id_col, F.explode(F.array_distinct(F.col(tokens_col))).alias("_word"))
    counts = words.groupBy("_word").agg(F.count(F.lit(1)).alias("_df")).select("_word", F.struct("_df", "_word").alias("_order"))
    ranked = with_dense_index(counts, "_order", "_rank").select(
        "_word", F.col("_rank").cast("int").alias("_rank"), F.ceil(F.col("_order._df") / chunk).cast("int").alias("_splits")
    )
    vocab = stage_table(ranked, "ranked-words")
    held = words.join(vocab, "_word").groupBy(id_col).agg(F.sort_array(F.collect_set(F.struct("_rank", "_splits"))).alias("_held"))
    return vocab, stage_table(held, "held-words")


def contained_shingles(vocab: DataFrame, held: DataFrame, id_col: str, universe: DataFrame, k: int = 3) -> DataFrame:
    """(doc, universe columns) whenever every word of the shingle is among the doc's words, from ``ranked_words``.

    Each shingle meets the documents that hold its rarest word, which keeps the
    candidates close to the output size. A document brings its more common words
    along, so a candidate is judged where it arises and no candidate is ever
    shuffled. The holders of a common word are dealt over several joins.
    """
    asked = universe
    for i in range(k):
        named = vocab.select(F.col("_word").alias(f"_w{i}"), F.struct("_rank", "_splits").alias(f"_r{i}"))
        asked = asked.join(named, F.get("shingle", F.lit(i)) == F.col(f"_w{i}"))
    asked = asked.select(*universe.columns, F.array_sort(F.array(*[f"_r{i}" for i in range(k)])).alias("_ranks"))
    asked = asked.select(
        *universe.columns,
        F.col("_ranks")[0]["_rank"].alias("_rank"),
        *[F.col("_ranks")[i]["_rank"].alias(f"_o{i}") for i in range(1, k)],
        F.explode(F.sequence(F.lit(0), F.col("_ranks")[0]["_splits"] - 1)).alias("_salt"),
    )
    placed = held.select(F.col(id_col).alias("_doc"), F.col("_held._rank").alias("_all"), F.posexplode("_held").alias("_at", "_own"))
    holders = placed.select(
        "_doc",
        F.col("_own._rank").alias("_rank"),
        F.pmod(F.xxhash64("_doc"), F.col("_own._splits")).cast("int").alias("_salt"),
        F.slice("_all", F.col("_at") + 1, F.size("_all")).alias("_rest"),
    )
    # A sort-merge join: broadcasting either side would unpack it on the driver.
    hits = holders.hint("merge").join(asked, ["_rank", "_salt"])
    for i in range(1, k):
        hits = hits.where(F.array_contains("_rest", F.col(f"_o{i}")))
    return hits.select(F.col("_doc").alias(id_col), *universe.columns)


def containment_incidence(
    docs: DataFrame, id_col: str, tokens_col: str, universe: DataFrame, k: int = 3, chunk: int = 4096
) -> DataFrame:
    """(doc, universe columns) whenever every word of the shingle occurs somewhere in the doc, each pair once."""
    vocab, held = ranked_words(docs, id_col, tokens_col, chunk)
    return contained_shingles(vocab, held, id_col, universe, k)


def indexed_vocabulary(features: DataFrame, feature_col: str = "feature", index_col: str = "feature_id") -> DataFrame:
    """Distinct features with their 0-based position in code-point order."""
    return with_dense_index(features.select(feature_col).distinct(), feature_col, index_col)


def feature_incidence(
    doc_features: DataFrame,
    id_col: str,
    features_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Binary (doc, feature, feature_id) incidence and the indexed vocabulary.

    ``features_col`` holds each document's features as an array; duplicates
    count once.
    """
    pairs = doc_features.select(
        F.col(id_col), F.explode(F.array_distinct(F.col(features_col))).alias("feature")
    )
    vocab = indexed_vocabulary(pairs)
    return pairs.join(vocab, "feature").select(id_col, "feature", "feature_id"), vocab
