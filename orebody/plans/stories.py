"""Near-duplicate search over wire stories.

Two pipelines, as they compute different things:

* hashing: clean the text, take ordered word 3-shingles, use the distinct
  lower-cased *words* of stories with at least three words as features (with
  a global sorted vocabulary of size M), sign each story with 100 seeded
  universal hashes (M when it has no features), and pair stories whose
  signatures agree exactly on all five values of some band of 20;
* permutation: letters-only tokens, the corpus-wide set of sorted word
  3-shingles, containment incidence (all three words anywhere in the story),
  20 random orderings of the shingle universe, and pairs whose band value
  sets have Jaccard >= 0.5 in some band.

Stories are de-duplicated first (rows with the same content count once).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orebody.functions.hashing import universal_coefficients
from orebody.functions.text import clean_text, sorted_shingles, strip_non_letters, tokenize_whitespace, word_shingles
from orebody.operators.index import with_dense_index
from orebody.operators.lsh import band_jaccard_pairs, exact_band_pairs, pair_jaccard
from orebody.operators.minhash import permutation_signatures, universal_signatures
from orebody.operators.set_join import rarity_ordered_sets, similar_sets
from orebody.operators.shingles import (
    adjacent_incidence,
    contained_shingles,
    containment_incidence,
    feature_incidence,
    indexed_vocabulary,
    ranked_words,
    shingle_universe,
)
from orebody.session import materialize, scratch_path, stage_table, table
from orebody.sources.delimited import read_quoted
from orebody.sources.sinks import write_csv

SHINGLE_SIZE = 3
HASHES = 100
HASH_SEED = 42
BANDS = 20
PERMUTATIONS = 20
PERMUTATION_BANDS = 5
PERMUTATION_SEED = 7
JACCARD_THRESHOLD = 0.5
PROFILED_SIZES = (2, 3, 4, 5)
#: From here on two stories count as near copies.
SIMILAR_PERCENT = 80
EVALUATED_PERCENTS = (50, 60, 70, 80, 90)


def distinct_stories(raw: DataFrame) -> DataFrame:
    return raw.select("new_id", "old_id", "train_test", "title", "body").distinct()


# Hashing pipeline.

def clean_stories(stories: DataFrame) -> DataFrame:
    """new_id, title and body with nulls to ``""``, U+0003 removed and ends stripped."""
    return stories.select("new_id", clean_text("title").alias("title"), clean_text("body").alias("body"))


def story_shingles(cleaned: DataFrame, k: int = SHINGLE_SIZE) -> DataFrame:
    """new_id, words (split at Unicode white space) and ordered word k-shingles.

    The words are projected first so the shingle lambda reads a column
    instead of re-splitting the body for every position.
    """
    words = cleaned.select("new_id", tokenize_whitespace(F.col("body"), unicode=True).alias("words"))
    return words.select("new_id", "words", word_shingles("words", k).alias("shingles"))


def term_features(shingled: DataFrame, k: int = SHINGLE_SIZE) -> DataFrame:
    """Each story's lower-cased words, for stories with at least one shingle (k words).

    The filter tests the word count rather than the shingle array, so pushing
    it down never copies the shingle lambda.
    """
    return shingled.where(F.size("words") >= k).select(
        "new_id", F.transform("words", lambda w: F.lower(w)).alias("features")
    )


def shingle_features(shingled: DataFrame) -> DataFrame:
    return shingled.select("new_id", F.transform("shingles", lambda s: F.lower(s)).alias("features"))


@dataclass
class Hashing:
    """Intermediate tables of the hashing pipeline."""

    cleaned: DataFrame
    incidence: DataFrame
    vocabulary_size: int
    signatures: DataFrame
    pairs: DataFrame
    num_hashes: int = HASHES
    bands: int = BANDS


def hashing_pipeline(
    stories: DataFrame,
    k: int = SHINGLE_SIZE,
    num_hashes: int = HASHES,
    bands: int = BANDS,
    seed: int = HASH_SEED,
) -> Hashing:
    """Run the hashing pipeline over (new_id, title, body) stories.

    The cleaned stories are written once to the shared folder: the
    vocabulary, the incidence and the signatures all read them, so the
    de-duplication shuffle and the cleaning run a single time. So is the
    incidence, which signatures, pairs and exports read.
    """
    if bands <= 0 or num_hashes % bands != 0:
        raise ValueError(f"{bands} bands cannot split a signature of {num_hashes} values")
    cleaned = stage_table(clean_stories(stories), "stories-cleaned")
    incidence, vocab = feature_incidence(term_features(story_shingles(cleaned, k), k), "new_id", "features")
    incidence = stage_table(incidence, "story-features")
    m = vocab.count()
    a, b = universal_coefficients(num_hashes, seed)
    signatures = materialize(universal_signatures(incidence, cleaned, "new_id", a, b, m))
    pairs = exact_band_pairs(signatures, "new_id", num_hashes, bands)
    return Hashing(cleaned, incidence, m, signatures, pairs, num_hashes, bands)


# Permutation pipeline.

def letter_tokens(stories: DataFrame) -> DataFrame:
    """Tokens of stories with a non-empty body: non-letters to spaces, split at white space."""
    return stories.where(F.col("body").isNotNull() & (F.col("body") != "")).select(
        "new_id", tokenize_whitespace(strip_non_letters("body", " ")).alias("tokens")
    )


@dataclass
class Permutation:
    """Intermediate tables of the permutation pipeline."""

    tokens: DataFrame
    universe: DataFrame
    incidence: DataFrame
    signatures: DataFrame
    pairs: DataFrame


def permutation_pipeline(
    tokens: DataFrame,
    k: int = SHINGLE_SIZE,
    num_hashes: int = PERMUTATIONS,
    bands: int = PERMUTATION_BANDS,
    threshold: float = JACCARD_THRESHOLD,
    seed: int = PERMUTATION_SEED,
) -> Permutation:
    """Run the permutation pipeline over (new_id, tokens).

    The incidence has many times more rows than the stories have words, so it
    isn't stored: the signatures take their minima where its rows arise.
    """
    if bands <= 0 or num_hashes % bands != 0:
        raise ValueError(f"{bands} bands cannot split a signature of {num_hashes} values")
    tokens = stage_table(tokens, "story-tokens")
    universe = indexed_vocabulary(
        shingle_universe(adjacent_incidence(tokens, "new_id", "tokens", k)), "shingle", "shingle_id"
    )
    m = universe.count()
    incidence = containment_incidence(tokens, "new_id", "tokens", universe, k)
    signatures = materialize(
        permutation_signatures(incidence, tokens, "new_id", m, num_hashes, seed, index_col="shingle_id")
    )
    pairs = band_jaccard_pairs(signatures, "new_id", num_hashes, bands, threshold)
    return Permutation(tokens, universe, incidence, signatures, pairs)


# Queries over the wire_stories table.

def _stories(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_stories(table(spark, data_dir, "wire_stories"))


def clean_story_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned title and body of each distinct story."""
    return clean_stories(_stories(spark, data_dir))


def story_word_shingles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered word 3-shingles of each cleaned body, repeats kept."""
    return story_shingles(clean_story_text(spark, data_dir)).select("new_id", "shingles")


def story_term_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Story-by-word incidence with a global sorted vocabulary."""
    shingled = story_shingles(clean_story_text(spark, data_dir))
    incidence, _ = feature_incidence(term_features(shingled), "new_id", "features")
    return incidence


def story_shingle_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Story-by-3-gram incidence with a global sorted vocabulary."""
    incidence, _ = feature_incidence(shingle_features(story_word_shingles(spark, data_dir)), "new_id", "features")
    return incidence


def universal_minhash_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """100-value universal-hash MinHash signature of every story."""
    return hashing_pipeline(_stories(spark, data_dir)).signatures


def exact_band_candidate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Story pairs whose signatures agree on all five values of some band."""
    return hashing_pipeline(_stories(spark, data_dir)).pairs


def featured_pairs(run: Hashing) -> DataFrame:
    """Candidate pairs in which both stories have at least one feature."""
    featured = run.incidence.select("new_id").distinct()
    # Stories without features share one signature: they go before any pairs are made.
    signed = run.signatures.join(featured, "new_id", "left_semi")
    return exact_band_pairs(signed, "new_id", run.num_hashes, run.bands).select("doc1", "doc2")


def exact_band_pairs_with_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact-band pairs in which both stories have at least one feature."""
    return featured_pairs(hashing_pipeline(_stories(spark, data_dir)))


def candidate_pair_jaccard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact feature-set Jaccard of each exact-band candidate pair."""
    run = hashing_pipeline(_stories(spark, data_dir))
    return pair_jaccard(run.pairs, run.incidence, "new_id", "feature_id")


def similar_stories(cleaned: DataFrame, percent: int) -> DataFrame:
    """Every pair of cleaned stories (doc1 < doc2, jaccard) whose feature sets are similar by ``percent`` or more."""
    features = term_features(story_shingles(cleaned)).select("new_id", F.explode("features").alias("feature"))
    return similar_sets(rarity_ordered_sets(features, "new_id", "feature"), "new_id", percent)


def similar_story_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of stories whose words agree by 80 percent or more, none missed."""
    return similar_stories(clean_story_text(spark, data_dir), SIMILAR_PERCENT)


def evaluate_candidates(similar: DataFrame, candidates: DataFrame, levels: tuple[int, ...] = EVALUATED_PERCENTS) -> DataFrame:
    """Recall and precision of ``candidates`` (doc1, doc2) against all ``similar`` pairs (doc1, doc2, jaccard), per level.

    A level counts the pairs similar by that many percent or more; ``similar``
    must hold all pairs from the lowest level up. A ratio whose divisor is 0 is null.
    """
    found = similar.join(candidates.select("doc1", "doc2", F.lit(True).alias("_found")), ["doc1", "doc2"], "left")
    # A quotient of whole numbers is at least the quotient p / 100 exactly when the numbers are, rounded or not.
    reached = [F.col("jaccard") >= F.lit(level) / 100 for level in levels]
    counts = found.agg(
        *[F.count_if(hit).alias(f"s{level}") for level, hit in zip(levels, reached)],
        *[F.count_if(hit & F.col("_found")).alias(f"f{level}") for level, hit in zip(levels, reached)],
    )
    rows = F.array(*[F.struct(F.lit(p).alias("min_percent"), F.col(f"s{p}").alias("similar_pairs"), F.col(f"f{p}").alias("found_pairs")) for p in levels])
    total = candidates.agg(F.count(F.lit(1)).alias("candidate_pairs")).scalar()
    return counts.select(F.inline(rows)).withColumn("candidate_pairs", total).select(
        "*",
        F.expr("try_divide(found_pairs, similar_pairs)").alias("recall"),
        F.expr("try_divide(found_pairs, candidate_pairs)").alias("precision"),
    )


def near_dup_evaluation_job(spark: SparkSession, data_dir: str, missed_path: str | None = None) -> DataFrame:
    """How many truly similar stories the exact-band search finds, and how many of its candidates are similar.

    Writes the pairs similar by 80 percent that the search missed as CSV to
    ``missed_path`` (by default in the session's shared folder).
    """
    run = hashing_pipeline(_stories(spark, data_dir))
    candidates = stage_table(featured_pairs(run), "candidate-pairs")
    similar = stage_table(similar_stories(run.cleaned, min(EVALUATED_PERCENTS)), "similar-pairs")
    missed = similar.where(F.col("jaccard") >= F.lit(SIMILAR_PERCENT) / 100).join(candidates, ["doc1", "doc2"], "left_anti")
    write_csv(missed, missed_path or scratch_path(spark, "missed-pairs"))
    return evaluate_candidates(similar, candidates)


def characteristic_matrix(incidence: DataFrame, vocab: DataFrame, chosen: DataFrame, width: int = 256) -> DataFrame:
    """Dense 0/1 matrix of vocabulary features by chosen stories, in blocks of ``width`` stories.

    One row per block and feature: ``block``, ``stories`` (the block's new_ids
    in ascending order, the columns of its matrix), ``feature_id``, ``feature``
    and ``presence``, one 0 or 1 for each of the stories. Any number of stories
    can be chosen; a row never holds more than one block of them.
    """
    placed = with_dense_index(chosen.select("new_id").distinct(), "new_id", "place").select(
        "new_id", F.floor(F.col("place") / width).alias("block"), (F.col("place") % width).cast("int").alias("column")
    )
    headers = placed.groupBy("block").agg(F.sort_array(F.collect_list("new_id")).alias("stories"))
    held = incidence.join(placed, "new_id").groupBy("block", "feature_id").agg(F.collect_set("column").alias("ones"))
    n_blocks = headers.count()
    every = F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n_blocks - 1).cast("bigint"))) if n_blocks else F.explode(F.array().cast("array<bigint>"))
    cells = vocab.select("feature_id", "feature", every.alias("block")).join(held, ["block", "feature_id"], "left")
    ones = F.coalesce("ones", F.array().cast("array<int>"))
    presence = F.transform("stories", lambda _, i: F.array_contains(ones, i).cast("tinyint"))
    return cells.join(headers, "block").select("block", "stories", "feature_id", "feature", presence.alias("presence"))


def characteristic_matrix_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense feature-by-story matrix for the stories of feature-bearing candidate pairs."""
    run = hashing_pipeline(_stories(spark, data_dir))
    pairs = featured_pairs(run)
    chosen = pairs.select(F.col("doc1").alias("new_id")).union(pairs.select(F.col("doc2").alias("new_id")))
    vocab = run.incidence.select("feature_id", "feature").distinct()
    return characteristic_matrix(run.incidence, vocab, chosen)


def story_letter_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Letters-only tokens of each distinct story with a body."""
    return letter_tokens(_stories(spark, data_dir))


def sorted_shingle_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct sorted word 3-shingles over the corpus."""
    return shingle_universe(adjacent_incidence(story_letter_tokens(spark, data_dir), "new_id", "tokens"))


def adjacent_shingle_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted shingles each story holds as runs of consecutive tokens."""
    return adjacent_incidence(story_letter_tokens(spark, data_dir), "new_id", "tokens")


def shingle_containment_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Universe shingles whose three words all occur somewhere in the story."""
    tokens = story_letter_tokens(spark, data_dir)
    universe = shingle_universe(adjacent_incidence(tokens, "new_id", "tokens"))
    return containment_incidence(tokens, "new_id", "tokens", universe)


def shingle_sizes(tokens: DataFrame, sizes: Sequence[int] = PROFILED_SIZES) -> DataFrame:
    """How many shingles of each size a story (new_id, tokens) holds: k, new_id, adjacent_shingles, contained_shingles.

    Contained shingles are counted where they are found and never written out.
    """
    tokens = stage_table(tokens, "story-tokens")
    vocab, words = ranked_words(tokens, "new_id", "tokens")
    profiles = []
    for k in sizes:
        own = tokens.select("new_id", F.size(F.array_distinct(sorted_shingles("tokens", k))).cast("bigint").alias("adjacent_shingles"))
        universe = shingle_universe(adjacent_incidence(tokens, "new_id", "tokens", k))
        held = contained_shingles(vocab, words, "new_id", universe, k).groupBy("new_id").agg(F.count(F.lit(1)).alias("_n"))
        profiles.append(
            own.join(held, "new_id", "left").select(F.lit(k).alias("k"), "new_id", "adjacent_shingles", F.coalesce("_n", F.lit(0)).alias("contained_shingles"))
        )
    return reduce(DataFrame.unionByName, profiles)


def story_shingle_size_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shingles per story for sizes 2 to 5, by adjacency and by containment, to choose the size of the search."""
    return shingle_sizes(story_letter_tokens(spark, data_dir))


def permutation_minhash_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """20-value permutation MinHash signature of each story with a body."""
    return permutation_pipeline(story_letter_tokens(spark, data_dir)).signatures


def band_jaccard_candidate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs whose 5 bands of 4 values (first 20 universal-hash values) agree by Jaccard >= 0.5."""
    sigs = universal_minhash_signatures(spark, data_dir).select(
        "new_id", F.slice("signature", 1, PERMUTATIONS).alias("signature")
    )
    return band_jaccard_pairs(sigs, "new_id", PERMUTATIONS, PERMUTATION_BANDS, JACCARD_THRESHOLD)


def near_dup_hashing_job(
    spark: SparkSession,
    stories_csv: str,
    out_dir: str,
    k: int = SHINGLE_SIZE,
    num_hashes: int = HASHES,
    bands: int = BANDS,
    seed: int = HASH_SEED,
) -> DataFrame:
    """Hashing near-duplicate search over a quoted stories CSV with backslash escapes.

    Writes the cleaned stories, the story-feature incidence, the signatures
    (space-separated) and the candidate pairs (header Document1,Document2)
    under ``out_dir``; returns the pairs. A band count that does not divide
    the signature is rejected before any work.
    """
    if bands <= 0 or num_hashes % bands != 0:
        raise ValueError(f"{bands} bands cannot split a signature of {num_hashes} values")
    schema = "new_id bigint, old_id bigint, train_test string, title string, body string"
    raw = read_quoted(spark, stories_csv, escape="\\", schema=schema)
    run = hashing_pipeline(distinct_stories(raw), k, num_hashes, bands, seed)
    write_csv(run.cleaned, f"{out_dir}/cleaned_stories")
    write_csv(run.incidence, f"{out_dir}/incidence")
    write_csv(
        run.signatures.select(
            "new_id", F.array_join(F.transform("signature", lambda x: x.cast("string")), " ").alias("signature")
        ),
        f"{out_dir}/signatures",
    )
    write_csv(run.pairs.select(F.col("doc1").alias("Document1"), F.col("doc2").alias("Document2")), f"{out_dir}/pairs")
    return run.pairs


# DuckDB statements over the raw ``wire_stories`` table that state the same
# results by brute force; tests compare the queries with them.

# Python's white space as an RE2 class: ASCII controls, U+001C-U+001F, U+0085 and separators.
_WS = r"[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\p{Z}]"

_CLEAN_CTE = rf"""
WITH d AS (SELECT DISTINCT new_id, old_id, train_test, title, body FROM wire_stories),
c AS (
  SELECT new_id,
    regexp_replace(replace(coalesce(title, ''), chr(3), ''), '^{_WS}+|{_WS}+$', '', 'g') AS title,
    regexp_replace(replace(coalesce(body, ''), chr(3), ''), '^{_WS}+|{_WS}+$', '', 'g') AS body
  FROM d
),
w AS (SELECT new_id, list_filter(string_split_regex(body, '{_WS}+'), lambda x: x <> '') AS words FROM c),
s AS (
  SELECT new_id, words,
    CASE WHEN len(words) >= 3
         THEN list_transform(range(1, len(words) - 1), lambda i: array_to_string(words[i:i + 2], ' '))
         ELSE [] END AS shingles
  FROM w
),
terms AS (SELECT DISTINCT new_id, lower(unnest(words)) AS feature FROM s WHERE len(words) >= 3),
vocab AS (SELECT feature, row_number() OVER (ORDER BY feature) - 1 AS feature_id FROM (SELECT DISTINCT feature FROM terms)),
inc AS (SELECT t.new_id, t.feature, v.feature_id FROM terms t JOIN vocab v USING (feature))
"""

CLEAN_STORY_TEXT_SQL = _CLEAN_CTE + "SELECT new_id, title, body FROM c"
STORY_WORD_SHINGLES_SQL = _CLEAN_CTE + "SELECT new_id, shingles FROM s"
STORY_TERM_INCIDENCE_SQL = _CLEAN_CTE + "SELECT new_id, feature, feature_id FROM inc"
STORY_SHINGLE_INCIDENCE_SQL = _CLEAN_CTE + """
, g AS (SELECT DISTINCT new_id, lower(unnest(shingles)) AS feature FROM s),
gv AS (SELECT feature, row_number() OVER (ORDER BY feature) - 1 AS feature_id FROM (SELECT DISTINCT feature FROM g))
SELECT g.new_id, g.feature, gv.feature_id FROM g JOIN gv USING (feature)
"""


def _signatures_cte(num_hashes: int = HASHES, seed: int = HASH_SEED) -> str:
    a, b = universal_coefficients(num_hashes, seed)
    return _CLEAN_CTE + f"""
, m AS (SELECT count(*) AS m FROM vocab),
h AS (SELECT unnest(range({num_hashes})) AS i, unnest({a}) AS a, unnest({b}) AS b),
mins AS (
  SELECT inc.new_id, h.i, min(((h.a * inc.feature_id + h.b) % 2147483647) % m.m) AS v
  FROM inc, h, m GROUP BY inc.new_id, h.i
),
ms AS (SELECT new_id, list(v ORDER BY i) AS s FROM mins GROUP BY new_id),
sig AS (
  SELECT c.new_id, coalesce(ms.s, list_transform(range({num_hashes}), lambda i: m.m)) AS signature
  FROM c CROSS JOIN m LEFT JOIN ms ON ms.new_id = c.new_id
)
"""


_SIG_CTE = _signatures_cte()

UNIVERSAL_MINHASH_SIGNATURES_SQL = _SIG_CTE + "SELECT new_id, signature FROM sig"

_EXACT_PAIRS = """
, bands AS (SELECT new_id, unnest(range(20)) AS band, signature FROM sig),
keyed AS (SELECT new_id, band, signature[band * 5 + 1:band * 5 + 5] AS key FROM bands),
pairs AS (
  SELECT DISTINCT x.new_id AS doc1, y.new_id AS doc2
  FROM keyed x JOIN keyed y ON x.band = y.band AND x.key = y.key AND x.new_id < y.new_id
)
"""

EXACT_BAND_CANDIDATE_PAIRS_SQL = _SIG_CTE + _EXACT_PAIRS + "SELECT doc1, doc2 FROM pairs"

EXACT_BAND_PAIRS_WITH_FEATURES_SQL = _SIG_CTE + _EXACT_PAIRS + """
SELECT doc1, doc2 FROM pairs
WHERE doc1 IN (SELECT new_id FROM inc) AND doc2 IN (SELECT new_id FROM inc)
"""

CANDIDATE_PAIR_JACCARD_SQL = _SIG_CTE + _EXACT_PAIRS + """
, f AS (SELECT new_id, list(feature) AS fs FROM inc GROUP BY new_id)
SELECT p.doc1, p.doc2,
  CASE WHEN len(list_distinct(coalesce(a.fs, []) || coalesce(b.fs, []))) = 0 THEN NULL
       ELSE len(list_intersect(coalesce(a.fs, []), coalesce(b.fs, [])))
            / len(list_distinct(coalesce(a.fs, []) || coalesce(b.fs, []))) END AS jaccard
FROM pairs p LEFT JOIN f a ON a.new_id = p.doc1 LEFT JOIN f b ON b.new_id = p.doc2
"""

_SIMILAR_PAIRS = """
, f AS (SELECT new_id, list(feature) AS fs, len(fs) AS n FROM inc GROUP BY new_id),
o AS (
  SELECT a.new_id AS doc1, b.new_id AS doc2, count(*) AS i
  FROM inc a JOIN inc b ON a.feature = b.feature AND a.new_id < b.new_id GROUP BY ALL
),
alike AS (
  SELECT doc1, doc2, i, x.n + y.n - i AS u, i / (x.n + y.n - i) AS jaccard
  FROM o JOIN f x ON x.new_id = doc1 JOIN f y ON y.new_id = doc2
)
"""

SIMILAR_STORY_PAIRS_SQL = _CLEAN_CTE + _SIMILAR_PAIRS + "SELECT doc1, doc2, jaccard FROM alike WHERE 100 * i >= 80 * u"

NEAR_DUP_EVALUATION_JOB_SQL = _SIG_CTE + _EXACT_PAIRS + _SIMILAR_PAIRS + """
, candidates AS (
  SELECT doc1, doc2 FROM pairs WHERE doc1 IN (SELECT new_id FROM inc) AND doc2 IN (SELECT new_id FROM inc)
),
levels AS (
  SELECT p AS min_percent,
    (SELECT count(*) FROM alike WHERE 100 * i >= p * u) AS similar_pairs,
    (SELECT count(*) FROM alike JOIN candidates USING (doc1, doc2) WHERE 100 * i >= p * u) AS found_pairs,
    (SELECT count(*) FROM candidates) AS candidate_pairs
  FROM (SELECT unnest([50, 60, 70, 80, 90]) AS p)
)
SELECT *, found_pairs / nullif(similar_pairs, 0) AS recall, found_pairs / nullif(candidate_pairs, 0) AS "precision" FROM levels
"""

BAND_JACCARD_CANDIDATE_PAIRS_SQL = _SIG_CTE + """
, bands AS (SELECT new_id, unnest(range(5)) AS band, signature FROM sig),
sets AS (SELECT new_id, band, list_distinct(signature[band * 4 + 1:band * 4 + 4]) AS vals FROM bands)
SELECT DISTINCT x.new_id AS doc1, y.new_id AS doc2
FROM sets x JOIN sets y ON x.band = y.band AND x.new_id < y.new_id
WHERE len(list_intersect(x.vals, y.vals)) / len(list_distinct(x.vals || y.vals)) >= 0.5
"""

_LETTERS_CTE = r"""
WITH d AS (SELECT DISTINCT new_id, old_id, train_test, title, body FROM wire_stories),
t AS (
  SELECT new_id,
    list_filter(string_split_regex(regexp_replace(body, '[^A-Za-z +]', ' ', 'g'), ' +'), lambda x: x <> '')
      AS tokens
  FROM d WHERE body IS NOT NULL AND body <> ''
),
adj AS (
  SELECT DISTINCT new_id,
    unnest(list_transform(range(1, len(tokens) - 1), lambda i: list_sort(tokens[i:i + 2]))) AS shingle
  FROM t WHERE len(tokens) >= 3
),
uni AS (SELECT DISTINCT shingle FROM adj)
"""

STORY_LETTER_TOKENS_SQL = _LETTERS_CTE + "SELECT new_id, tokens FROM t"
SORTED_SHINGLE_UNIVERSE_SQL = _LETTERS_CTE + "SELECT shingle FROM uni"
ADJACENT_SHINGLE_INCIDENCE_SQL = _LETTERS_CTE + "SELECT new_id, shingle FROM adj"
SHINGLE_CONTAINMENT_INCIDENCE_SQL = _LETTERS_CTE + """
SELECT t.new_id, uni.shingle FROM t, uni WHERE list_has_all(t.tokens, uni.shingle)
"""

STORY_SHINGLE_SIZE_PROFILE_SQL = _LETTERS_CTE + """
, a AS (
  SELECT k, new_id, list_distinct(list_transform(range(1, greatest(len(tokens) - k + 2, 1)), lambda i: list_sort(tokens[i:i + k - 1]))) AS own
  FROM t, (SELECT unnest([2, 3, 4, 5]) AS k)
),
u AS (SELECT DISTINCT k, unnest(own) AS shingle FROM a),
c AS (SELECT k, new_id, count(*) AS n FROM t, u WHERE list_has_all(t.tokens, u.shingle) GROUP BY ALL)
SELECT a.k, a.new_id, len(own) AS adjacent_shingles, coalesce(c.n, 0) AS contained_shingles FROM a LEFT JOIN c USING (k, new_id)
"""
