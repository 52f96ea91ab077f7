"""News analytics: cleaned text, word counts, top words, vocabularies,
co-occurrence, token filter and sentiment totals.

Cleaning writes a missing title, headline or source as the text ``nan`` and
then deletes every character other than an ASCII letter, a space or ``+``, so
``Ada's`` becomes ``Adas``. Words are the space-separated pieces of the
cleaned text with case kept. Co-occurrence counts, for each topic's top-100
vocabulary, the rows of every topic that hold both words of a pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from orebody.functions.dates import day_key
from orebody.functions.text import UNICODE_SPACE_RUN, strip_non_letters, tokenize_whitespace
from orebody.operators.cleaning import filter_tokens
from orebody.operators.ranks import rank_correlation
from orebody.operators.shares import group_sum_avg, subgroup_share
from orebody.operators.words import (
    contrasting_words,
    cooccurrence,
    cooccurrence_matrix,
    top_words,
    vocabulary_pairs,
    word_counts,
)
from orebody.plans.popularity import read_slot_files, wide
from orebody.session import stage_table, table
from orebody.sources.delimited import read_quoted
from orebody.sources.sinks import observed_rows, write_csv, write_lines

TEXT_COLUMNS = ("title", "headline", "source")
SENTIMENTS = ("sentiment_title", "sentiment_headline")
PLATFORMS = ("facenet", "plusring", "linkhub")
VOCABULARY_SIZE = 100
FILTER_WORDS = ("The", "of")


def clean_news(raw: DataFrame) -> DataFrame:
    """Missing text to ``nan``, letters-only text, and the publication day."""
    return raw.select(
        F.col("id_link").cast("bigint").alias("id_link"),
        *[strip_non_letters(F.coalesce(F.col(c).cast("string"), F.lit("nan"))).alias(c) for c in TEXT_COLUMNS],
        F.col("topic").cast("string").alias("topic"),
        day_key(F.col("publish_date").cast("string")).alias("publish_day"),
        F.col("sentiment_title").cast("double").alias("sentiment_title"),
        F.col("sentiment_headline").cast("double").alias("sentiment_headline"),
    )


def tokens(cleaned: DataFrame, column: str, *keep: str) -> DataFrame:
    return cleaned.select(*keep, tokenize_whitespace(column).alias("tokens"))


def counts(cleaned: DataFrame, column: str, by: tuple[str, ...] = ()) -> DataFrame:
    return word_counts(tokens(cleaned, column, *by), "tokens", by=by, word="word", count="word_count")


def top_per_day(cleaned: DataFrame, column: str) -> DataFrame:
    return top_words(counts(cleaned, column, ("publish_day",)), ["publish_day"], 1, "word_count", "rank")


def top_per_topic(cleaned: DataFrame, column: str) -> DataFrame:
    return top_words(counts(cleaned, column, ("topic",)), ["topic"], 1, "word_count", None)


def vocabulary(cleaned: DataFrame, column: str, k: int = VOCABULARY_SIZE) -> DataFrame:
    return top_words(counts(cleaned, column, ("topic",)), ["topic"], k, "word_count", "rank")


def topic_cooccurrence(cleaned: DataFrame, column: str, within_topic: bool = False) -> DataFrame:
    vocab = vocabulary(cleaned, column).select("topic", "word")
    docs = tokens(cleaned, column, "topic")
    return cooccurrence(docs, "tokens", vocab, "topic", within_group=within_topic)


def totals(counted: DataFrame, *by: str) -> DataFrame:
    """Word counts per ``by``, summed from finer ones."""
    return counted.groupBy(*by, "word").agg(F.sum("word_count").alias("word_count"))


def topic_matrix(cleaned: DataFrame, column: str, vocab: DataFrame | None = None) -> DataFrame:
    """Each topic's co-occurrence table, over the (topic, word) rows of ``vocab`` or else the topic's own vocabulary."""
    vocab = vocabulary(cleaned, column).select("topic", "word") if vocab is None else vocab
    pairs = cooccurrence(tokens(cleaned, column, "topic"), "tokens", vocab, "topic")
    return cooccurrence_matrix(pairs, vocab, "topic")


def matrix_lines(matrix: DataFrame) -> DataFrame:
    """CSV lines of each topic's matrix: header (line 0) then one line per word."""
    header = matrix.where(F.col("row_no") == 1).select(
        "topic", F.lit(0).alias("line_no"), F.concat_ws(",", F.lit("word1_word2"), F.col("columns")).alias("line")
    )
    body = matrix.select(
        "topic",
        "row_no",
        F.concat_ws(",", F.col("word1_word2"), F.transform("counts", lambda x: x.cast("string"))).alias("line"),
    ).withColumnRenamed("row_no", "line_no")
    return header.unionByName(body)


def sentiment(cleaned: DataFrame) -> DataFrame:
    return group_sum_avg(cleaned, "topic", list(SENTIMENTS))


# Queries over the news_items table.

def _cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_news(table(spark, data_dir, "news_items"))


def news_items_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """News items with letters-only title, headline and source and a publication day."""
    return _cleaned(spark, data_dir)


def news_title_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each cleaned title word, case kept."""
    return counts(_cleaned(spark, data_dir), "title")


def news_headline_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each cleaned headline word, case kept."""
    return counts(_cleaned(spark, data_dir), "headline")


def news_title_word_counts_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title word occurrences per publication day."""
    return counts(_cleaned(spark, data_dir), "title", ("publish_day",)).select("publish_day", "word", "word_count")


def news_headline_word_counts_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline word occurrences per publication day."""
    return counts(_cleaned(spark, data_dir), "headline", ("publish_day",)).select(
        "publish_day", "word", "word_count"
    )


def news_title_word_counts_per_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title word occurrences per topic."""
    return counts(_cleaned(spark, data_dir), "title", ("topic",))


def news_headline_word_counts_per_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline word occurrences per topic."""
    return counts(_cleaned(spark, data_dir), "headline", ("topic",))


def news_title_top_word_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent title word(s) of each day, ties kept."""
    return top_per_day(_cleaned(spark, data_dir), "title")


def news_headline_top_word_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent headline word(s) of each day, ties kept."""
    return top_per_day(_cleaned(spark, data_dir), "headline")


def news_title_top_word_per_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent title word(s) of each topic, ties kept."""
    return top_per_topic(_cleaned(spark, data_dir), "title")


def news_headline_top_word_per_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent headline word(s) of each topic, ties kept."""
    return top_per_topic(_cleaned(spark, data_dir), "headline")


def news_title_topic_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each topic's 100 most frequent title words, ties kept."""
    return vocabulary(_cleaned(spark, data_dir), "title")


def news_headline_topic_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each topic's 100 most frequent headline words, ties kept."""
    return vocabulary(_cleaned(spark, data_dir), "headline")


def news_title_vocabulary_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unordered pairs of each topic's title vocabulary, self-pairs included."""
    return vocabulary_pairs(vocabulary(_cleaned(spark, data_dir), "title"), ["topic"])


def news_title_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of any topic holding each pair of a topic's title vocabulary."""
    return topic_cooccurrence(_cleaned(spark, data_dir), "title")


def news_headline_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of any topic holding each pair of a topic's headline vocabulary."""
    return topic_cooccurrence(_cleaned(spark, data_dir), "headline")


def news_title_cooccurrence_within_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """A topic's own rows holding each pair of its title vocabulary."""
    return topic_cooccurrence(_cleaned(spark, data_dir), "title", within_topic=True)


def news_cooccurrence_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each topic's title co-occurrence as a square zero-filled table, one row per word."""
    return topic_matrix(_cleaned(spark, data_dir), "title")


def source_key(c) -> F.Column:
    """An outlet name folded for grouping: lower case, white-space runs to one space, trimmed."""
    col = F.col(c) if isinstance(c, str) else c
    return F.trim(F.regexp_replace(F.lower(col), UNICODE_SPACE_RUN, " "))


def news_topic_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 title and headline words that set each topic apart from the others."""
    cleaned = _cleaned(spark, data_dir)
    both = cleaned.select("topic", F.concat(tokenize_whitespace("title"), tokenize_whitespace("headline")).alias("tokens"))
    counted = stage_table(word_counts(both, "tokens", by=["topic"]), "topic-words")
    found = contrasting_words(counted, "topic", VOCABULARY_SIZE)
    return found.withColumnRenamed("own_count", "topic_count")


def sentiment_popularity(items: DataFrame) -> DataFrame:
    """Whether sentiment and popularity rise together: Spearman's coefficient per topic, platform and text part.

    Items whose popularity on a platform is unknown (-1) don't count there; repeated rows count each time.
    """
    pairs = [
        F.struct(F.lit(p).alias("platform"), F.lit(part).alias("text_part"), F.col(p).alias("popularity"), F.col(f"sentiment_{part}").alias("sentiment"))
        for p in PLATFORMS
        for part in ("title", "headline")
    ]
    keys = ["topic", "platform", "text_part"]
    rows = items.select("topic", F.inline(F.array(*pairs)))
    known = rank_correlation(rows.where("popularity <> -1"), keys, "popularity", "sentiment")
    # A topic without any known popularity on a platform still has its row.
    groups = rows.select(*keys).distinct()
    return groups.join(known, keys, "left").select(*keys, F.coalesce("n_rows", F.lit(0)).alias("items"), "rank_correlation")


def news_sentiment_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sentiment of titles and headlines goes with final popularity."""
    return sentiment_popularity(table(spark, data_dir, "news_items"))


def news_source_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each outlet's share of a topic's news items, with spelling variants folded.

    Sources differing only in case or white space count as one; a missing
    source is a group of its own. Repeated rows count each time.
    """
    raw = table(spark, data_dir, "news_items").select("topic", source_key("source").alias("source"))
    return subgroup_share(raw, "topic", "source", count="items", group_count="topic_items")


def news_headline_source_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most frequent cleaned headline word(s) of each outlet, ties kept.

    Outlets are folded as in ``news_source_share`` (a missing source is a
    group of its own); words are those of the headline word counts, case
    kept. One row per outlet and top word.
    """
    raw = table(spark, data_dir, "news_items")
    docs = raw.select(
        source_key("source").alias("source"),
        tokenize_whitespace(strip_non_letters(F.coalesce(F.col("headline"), F.lit("nan")))).alias("tokens"),
    )
    per_source = word_counts(docs, "tokens", by=["source"], word="word", count="word_count")
    return top_words(per_source, ["source"], 1, "word_count", None)


def news_topic_daily_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """News items per topic and publication day, the volume behind the per-day word counts.

    Items without a day form one group per topic with a null publish_day;
    repeated rows count each time.
    """
    cleaned = _cleaned(spark, data_dir)
    return cleaned.groupBy("topic", "publish_day").agg(F.count(F.lit(1)).alias("items"))


def news_token_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items whose cleaned title holds both ``The`` and ``of`` as whole words."""
    t = tokens(_cleaned(spark, data_dir), "title", "id_link", "title")
    return filter_tokens(t, "tokens", FILTER_WORDS).select("id_link", "title")


def news_sentiment_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sums then means of the given title and headline sentiment per topic."""
    return sentiment(_cleaned(spark, data_dir))


def news_report_job(spark: SparkSession, news_csv: str, slots_dir: str, out_dir: str) -> DataFrame:
    """Run the news analytics over a quoted news CSV and write 21 CSV reports.

    News cells are all read as text, missing cells as ``nan``. ``slots_dir``
    is a folder of per-platform popularity slot files, read as their union.
    Writes word counts (most frequent first), top words per day (newest day
    first) and topic, hourly and daily popularity per platform, sentiment
    totals, and one co-occurrence matrix per topic and text column; returns
    one row per report with its number of data lines (header excluded).
    """
    cleaned = stage_table(clean_news(read_quoted(spark, news_csv, escape='"', null_as="nan")), "news-cleaned")
    counted: list[tuple[str, int]] = []

    def emit(name: str, df: DataFrame) -> None:
        obs = Observation(name)
        write_csv(df, f"{out_dir}/{name}", observation=obs)
        counted.append((name, observed_rows(obs)))

    matrices = []
    for column, label in (("title", "Title"), ("headline", "Headline")):
        # Every count of a column's words comes from this one table.
        counted_words = stage_table(counts(cleaned, column, ("topic", "publish_day")), f"{column}-words")
        per_day, per_topic = totals(counted_words, "publish_day"), totals(counted_words, "topic")
        emit(f"{label}_word_count_all", totals(counted_words).orderBy(F.col("word_count").desc(), "word"))
        emit(
            f"{label}_word_count_day",
            top_words(per_day, ["publish_day"], 1, "word_count", "rank").orderBy(F.col("publish_day").desc_nulls_last(), "word"),
        )
        emit(f"{label}_word_count_topic", top_words(per_topic, ["topic"], 1, "word_count", None).orderBy("topic", "word"))
        vocab = stage_table(top_words(per_topic, ["topic"], VOCABULARY_SIZE, "word_count", None).select("topic", "word"), f"{column}-vocabulary")
        name = F.concat(F.lit("co_occ_mat_"), F.col("topic"), F.lit(f"_{label}"))
        matrices.append(matrix_lines(topic_matrix(cleaned, column, vocab)).select(name.alias("report"), "line_no", "line"))
    emit("sentiment_avg_sum", sentiment(cleaned).orderBy("topic"))

    # Slots are parsed and averaged once, not for each report.
    averages = stage_table(wide(read_slot_files(spark, slots_dir)), "popularity")
    for row in averages.select("platform").distinct().collect():
        of_platform = averages.where(F.col("platform") == row["platform"])
        for unit in ("hour", "day"):
            buckets = [f"`{c}`" for c in averages.columns if c.startswith(f"{unit}(")]
            emit(f"{row['platform']}_avg_popularity_per_{unit}", of_platform.select("id_link", *buckets))

    lines = stage_table(matrices[0].unionByName(matrices[1]), "co-occurrence-lines")
    for row in lines.groupBy("report").agg(F.max("line_no").alias("rows")).collect():
        # At most one line for each word of a topic's vocabulary.
        report = lines.where(F.col("report") == row["report"]).coalesce(1).sortWithinPartitions("line_no")
        write_lines(report.select("line"), f"{out_dir}/{row['report']}")
        counted.append((row["report"], int(row["rows"])))
    return spark.createDataFrame(counted, "report string, rows bigint")


# DuckDB statements over the raw ``news_items`` table; tests compare the queries with them.

NEWS_ITEMS_CLEANED_SQL = r"""
SELECT id_link,
  regexp_replace(coalesce(title, 'nan'), '[^A-Za-z +]', '', 'g') AS title,
  regexp_replace(coalesce(headline, 'nan'), '[^A-Za-z +]', '', 'g') AS headline,
  regexp_replace(coalesce(source, 'nan'), '[^A-Za-z +]', '', 'g') AS source,
  topic,
  CASE WHEN try_strptime(publish_date, '%Y-%m-%d %H:%M:%S') IS NOT NULL THEN substr(publish_date, 1, 10) END
    AS publish_day,
  sentiment_title, sentiment_headline
FROM news_items
"""

_CLEANED_CTE = "WITH c AS (" + NEWS_ITEMS_CLEANED_SQL + ")\n"


def _tokens_cte(column: str) -> str:
    return _CLEANED_CTE + f""", t AS (
  SELECT id_link, topic, publish_day, {column} AS text,
    list_filter(string_split_regex({column}, '\\s+'), lambda x: x <> '') AS tokens
  FROM c
), w AS (SELECT topic, publish_day, unnest(tokens) AS word FROM t)
"""


def _counts_sql(column: str, by: str) -> str:
    sel = f"{by}, " if by else ""
    return _tokens_cte(column) + f"SELECT {sel}word, count(*) AS word_count FROM w GROUP BY ALL"


def _top_sql(column: str, by: str, k: int, with_rank: bool) -> str:
    ranked = f"""
, n AS (SELECT {by}, word, count(*) AS word_count FROM w GROUP BY ALL)
, r AS (SELECT *, rank() OVER (PARTITION BY {by} ORDER BY word_count DESC) AS rank FROM n)
"""
    cols = f"{by}, word, word_count" + (", CAST(rank AS INTEGER) AS rank" if with_rank else "")
    return _tokens_cte(column) + ranked + f"SELECT {cols} FROM r WHERE rank <= {k}"


def _cooccurrence_sql(column: str, within: bool) -> str:
    own = "AND t.topic = v.topic" if within else ""
    return _tokens_cte(column) + f"""
, n AS (SELECT topic, word, count(*) AS word_count FROM w GROUP BY ALL)
, v AS (SELECT topic, word FROM (
    SELECT *, rank() OVER (PARTITION BY topic ORDER BY word_count DESC) AS rk FROM n) WHERE rk <= 100)
, rows AS (SELECT row_number() OVER () AS rid, topic, list_distinct(tokens) AS ws FROM t)
, hit AS (SELECT r.rid, v.topic, v.word FROM (SELECT rid, topic, unnest(ws) AS word FROM rows) r
          JOIN v ON r.word = v.word {own.replace('t.topic', 'r.topic')})
SELECT a.topic, a.word AS word1, b.word AS word2, count(*) AS n_rows
FROM hit a JOIN hit b ON a.rid = b.rid AND a.topic = b.topic
GROUP BY ALL
"""


NEWS_TITLE_WORD_COUNTS_SQL = _counts_sql("title", "")
NEWS_HEADLINE_WORD_COUNTS_SQL = _counts_sql("headline", "")
NEWS_TITLE_WORD_COUNTS_PER_DAY_SQL = _counts_sql("title", "publish_day")
NEWS_HEADLINE_WORD_COUNTS_PER_DAY_SQL = _counts_sql("headline", "publish_day")
NEWS_TITLE_WORD_COUNTS_PER_TOPIC_SQL = _counts_sql("title", "topic")
NEWS_HEADLINE_WORD_COUNTS_PER_TOPIC_SQL = _counts_sql("headline", "topic")
NEWS_TITLE_TOP_WORD_PER_DAY_SQL = _top_sql("title", "publish_day", 1, True)
NEWS_HEADLINE_TOP_WORD_PER_DAY_SQL = _top_sql("headline", "publish_day", 1, True)
NEWS_TITLE_TOP_WORD_PER_TOPIC_SQL = _top_sql("title", "topic", 1, False)
NEWS_HEADLINE_TOP_WORD_PER_TOPIC_SQL = _top_sql("headline", "topic", 1, False)
NEWS_TITLE_TOPIC_VOCABULARY_SQL = _top_sql("title", "topic", 100, True)
NEWS_HEADLINE_TOPIC_VOCABULARY_SQL = _top_sql("headline", "topic", 100, True)
NEWS_TITLE_VOCABULARY_PAIRS_SQL = (
    "WITH v AS (" + NEWS_TITLE_TOPIC_VOCABULARY_SQL + ")\n"
    "SELECT a.topic, a.word AS word1, b.word AS word2 FROM v a JOIN v b "
    "ON a.topic = b.topic AND a.word >= b.word"
)
NEWS_TITLE_COOCCURRENCE_SQL = _cooccurrence_sql("title", False)
NEWS_HEADLINE_COOCCURRENCE_SQL = _cooccurrence_sql("headline", False)
NEWS_TITLE_COOCCURRENCE_WITHIN_TOPIC_SQL = _cooccurrence_sql("title", True)

NEWS_TOKEN_FILTER_SQL = _CLEANED_CTE + r"""
SELECT id_link, title FROM c
WHERE list_contains(string_split_regex(title, '\s+'), 'The')
  AND list_contains(string_split_regex(title, '\s+'), 'of')
"""

NEWS_SENTIMENT_BY_TOPIC_SQL = """
SELECT topic, sum(sentiment_title) AS sum_sentiment_title, sum(sentiment_headline) AS sum_sentiment_headline,
       avg(sentiment_title) AS avg_sentiment_title, avg(sentiment_headline) AS avg_sentiment_headline
FROM news_items GROUP BY topic
"""

NEWS_SOURCE_SHARE_SQL = r"""
WITH s AS (
  SELECT topic, trim(regexp_replace(lower(source), '[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\p{Z}]+', ' ', 'g')) AS source
  FROM news_items
), c AS (SELECT topic, source, count(*) AS items FROM s GROUP BY topic, source)
SELECT topic, source, items, CAST(sum(items) OVER (PARTITION BY topic) AS BIGINT) AS topic_items,
       items / sum(items) OVER (PARTITION BY topic) * 100 AS percentage
FROM c
"""

NEWS_HEADLINE_SOURCE_TOP_WORDS_SQL = r"""
WITH s AS (
  SELECT trim(regexp_replace(lower(source), '[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\p{Z}]+', ' ', 'g')) AS source,
    list_filter(string_split_regex(regexp_replace(coalesce(headline, 'nan'), '[^A-Za-z +]', '', 'g'), '\s+'),
                lambda x: x <> '') AS tokens
  FROM news_items
), w AS (SELECT source, unnest(tokens) AS word FROM s),
n AS (SELECT source, word, count(*) AS word_count FROM w GROUP BY ALL),
r AS (SELECT *, rank() OVER (PARTITION BY source ORDER BY word_count DESC) AS rk FROM n)
SELECT source, word, word_count FROM r WHERE rk = 1
"""

NEWS_TOPIC_DAILY_ITEMS_SQL = _CLEANED_CTE + "SELECT topic, publish_day, count(*) AS items FROM c GROUP BY ALL"

NEWS_SENTIMENT_POPULARITY_SQL = """
WITH long AS (
  SELECT topic, platform, text_part, CASE platform WHEN 'facenet' THEN facenet WHEN 'plusring' THEN plusring ELSE linkhub END AS p,
    CASE text_part WHEN 'title' THEN sentiment_title ELSE sentiment_headline END AS s
  FROM news_items, (SELECT unnest(['facenet', 'plusring', 'linkhub']) AS platform), (SELECT unnest(['title', 'headline']) AS text_part)
),
known AS (SELECT * FROM long WHERE p <> -1),
ranked AS (
  SELECT topic, platform, text_part,
    rank() OVER (PARTITION BY topic, platform, text_part ORDER BY p) + (count(*) OVER (PARTITION BY topic, platform, text_part, p) - 1) / 2 AS x,
    rank() OVER (PARTITION BY topic, platform, text_part ORDER BY s) + (count(*) OVER (PARTITION BY topic, platform, text_part, s) - 1) / 2 AS y
  FROM known
),
c AS (
  SELECT topic, platform, text_part, count(*) AS items,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS rank_correlation
  FROM ranked GROUP BY ALL
)
SELECT topic, platform, text_part, coalesce(items, 0) AS items, rank_correlation
FROM (SELECT DISTINCT topic, platform, text_part FROM long) LEFT JOIN c USING (topic, platform, text_part)
"""

NEWS_TOPIC_KEYWORDS_SQL = f"""
WITH w AS (
  SELECT topic, word, sum(word_count) AS a
  FROM (({NEWS_TITLE_WORD_COUNTS_PER_TOPIC_SQL}) UNION ALL ({NEWS_HEADLINE_WORD_COUNTS_PER_TOPIC_SQL})) GROUP BY ALL
),
x AS (
  SELECT topic, word, a, sum(a) OVER (PARTITION BY word) - a AS b, sum(a) OVER (PARTITION BY topic) AS c, sum(a) OVER () AS total FROM w
),
y AS (
  SELECT topic, word, a, b,
    2 * (a * ln(a / (c * ((a + b) / total))) + CASE WHEN b > 0 THEN b * ln(b / ((total - c) * ((a + b) / total))) ELSE 0 END) AS keyness
  FROM x WHERE a * (total - c) > b * c
)
SELECT topic, word, a::BIGINT AS topic_count, b::BIGINT AS other_count, keyness, rank() OVER (PARTITION BY topic ORDER BY keyness DESC) AS rank
FROM y QUALIFY rank <= 100
"""
