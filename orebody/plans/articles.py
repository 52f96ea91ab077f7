"""Article analytics: repaired dates, word counts, publishing shares, keyword records.

Dates are read as ``MMMM d, yyyy``; missing or malformed text falls back to
1970-01-01 and well-shaped but impossible dates become null (their own group).
Words are lower-cased and split at runs of non-word characters, keeping empty
pieces, so ``"Cafe"`` at the start of a title also counts an empty word.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from orebody.functions.dates import date_repair_reason, parse_date_or_default
from orebody.functions.numbers import format_percent
from orebody.functions.text import tokenize_nonword
from orebody.operators.cleaning import filter_keyword
from orebody.operators.shares import group_share, subgroup_share
from orebody.operators.words import characteristic_terms, word_counts
from orebody.session import scratch_path, stage_table, table
from orebody.sources.delimited import read_inferred
from orebody.sources.sinks import observed_rows, record_line, write_lines, write_reports

KEYWORD = "space"


def with_day(articles: DataFrame) -> DataFrame:
    return articles.withColumn("day", parse_date_or_default(F.col("date").cast("string")))


def dates_repaired(articles: DataFrame) -> DataFrame:
    return with_day(articles).select("url", F.col("date").cast("string").alias("date"), "day")


def unparsed_dates(articles: DataFrame) -> DataFrame:
    reason = date_repair_reason(F.col("date").cast("string"))
    return articles.select("url", F.col("date").cast("string").alias("date"), reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def text_word_counts(articles: DataFrame, column: str, per_day: bool = False) -> DataFrame:
    by = ["day"] if per_day else []
    src = with_day(articles) if per_day else articles
    tokens = src.select(*by, tokenize_nonword(column).alias("_tokens"))
    return word_counts(tokens, "_tokens", by=by, word="word", count="count")


def day_share(articles: DataFrame) -> DataFrame:
    return group_share(with_day(articles).select("day"), "day", count="articles")


def author_day_share(articles: DataFrame) -> DataFrame:
    return subgroup_share(
        with_day(articles).select("day", "author"), "day", "author", count="articles", group_count="day_articles"
    )


def keyword_records(articles: DataFrame, keyword: str = KEYWORD) -> DataFrame:
    hits = filter_keyword(with_day(articles), ["title", "postexcerpt"], keyword)
    return hits.select("title", "url", "content", "author", F.col("day").alias("date"), "postexcerpt")


def _text_or_none(c) -> F.Column:
    return F.coalesce(c.cast("string"), F.lit("None"))


def day_share_line() -> F.Column:
    """``<day> <pct>%`` with exact two-decimal rounding."""
    return F.concat_ws(" ", _text_or_none(F.col("day")), format_percent("percentage"))


def author_share_line() -> F.Column:
    """``<day> <author> <pct>%`` with exact two-decimal rounding."""
    return F.concat_ws(" ", _text_or_none(F.col("day")), _text_or_none(F.col("author")), format_percent("percentage"))


def share_lines(articles: DataFrame) -> DataFrame:
    """``<day> <pct>%`` and ``<day> <author> <pct>%`` lines with exact two-decimal rounding."""
    days = day_share(articles).select(F.lit("day").alias("report"), day_share_line().alias("line"))
    authors = author_day_share(articles).select(F.lit("author").alias("report"), author_share_line().alias("line"))
    return days.unionByName(authors)


# Queries over the articles table.

def _articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "articles")


def article_dates_repaired(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each article's raw date text and its repaired day."""
    return dates_repaired(_articles(spark, data_dir))


def article_unparsed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles whose date text was not read, with ``fallback`` or ``invalid``."""
    return unparsed_dates(_articles(spark, data_dir))


def article_title_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each lower-cased title word."""
    return text_word_counts(_articles(spark, data_dir), "title")


def article_content_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each lower-cased content word."""
    return text_word_counts(_articles(spark, data_dir), "content")


def article_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten words that best characterise each article, weighed against how many articles hold them."""
    articles = table(spark, data_dir, "articles").where("content is not null").select("url", "content").dropDuplicates(["url"])
    words = stage_table(articles.select("url", F.array_remove(tokenize_nonword("content"), "").alias("tokens")), "article-words")
    return characteristic_terms(words, "url", "tokens")


def article_title_word_counts_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title word occurrences per repaired day."""
    return text_word_counts(_articles(spark, data_dir), "title", per_day=True)


def article_content_word_counts_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Content word occurrences per repaired day."""
    return text_word_counts(_articles(spark, data_dir), "content", per_day=True)


def article_author_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title word occurrences per author (a null author is a group of its own).

    Words are split as in the overall title counts, empty words included;
    authors compare exactly. Repeated rows count each time.
    """
    src = _articles(spark, data_dir).select("author", tokenize_nonword("title").alias("_tokens"))
    return word_counts(src, "_tokens", by=["author"], word="word", count="count")


def article_day_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of all articles published on each day, in percent."""
    return day_share(_articles(spark, data_dir))


def article_author_day_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each author's share of each day's articles, in percent."""
    return author_day_share(_articles(spark, data_dir))


def article_keyword_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles whose title and excerpt both contain ``space``, ignoring case."""
    return keyword_records(_articles(spark, data_dir))


def article_share_report_lines(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Day and author shares as text lines, each report written under ``out_path`` (by default in the shared folder)."""
    lines = stage_table(share_lines(_articles(spark, data_dir)), "share-lines")
    return write_reports(lines, out_path or scratch_path(spark, "share-reports"))


def article_report_job(spark: SparkSession, articles_csv: str, out_dir: str) -> DataFrame:
    """Run the article analytics over a header CSV and write seven text reports.

    Word counts are written most frequent first (per day, days ascending),
    shares by day and author. Returns one row per report with its number of
    lines, counted while writing.
    """
    articles = stage_table(
        read_inferred(spark, articles_csv).select(
            *[F.col(c).cast("string").alias(c) for c in ("title", "url", "content", "author", "date", "postexcerpt")]
        ),
        "articles-read",
    )

    def counts_line(df: DataFrame, per_day: bool) -> DataFrame:
        """Most frequent first (per day when ``per_day``), words breaking ties."""
        keys = ([F.col("day").asc_nulls_last()] if per_day else []) + [F.col("count").desc(), F.col("word")]
        parts = ([_text_or_none(F.col("day"))] if per_day else []) + [F.col("word"), F.col("count").cast("string")]
        return df.orderBy(*keys).select(F.concat_ws(" ", *parts).alias("line"))

    keyword = keyword_records(articles)
    reports = {
        "title_word_counts": counts_line(text_word_counts(articles, "title"), False),
        "title_word_counts_per_day": counts_line(text_word_counts(articles, "title", True), True),
        "content_word_counts": counts_line(text_word_counts(articles, "content"), False),
        "content_word_counts_per_day": counts_line(text_word_counts(articles, "content", True), True),
        "day_share": day_share(articles).orderBy(F.col("day").asc_nulls_last()).select(day_share_line().alias("line")),
        "author_day_share": author_day_share(articles)
        .orderBy(F.col("day").asc_nulls_last(), F.col("author").asc_nulls_last())
        .select(author_share_line().alias("line")),
        "keyword_records": keyword.select(record_line(keyword).alias("line")),
    }
    counted = []
    for name, lines in reports.items():
        obs = Observation(name)
        write_lines(lines, f"{out_dir}/{name}", observation=obs)
        counted.append((name, observed_rows(obs)))
    return spark.createDataFrame(counted, "report string, lines bigint")


# DuckDB statements over the raw ``articles`` table; tests compare the queries with them.

_DAY_CTE = r"""
WITH a AS (
  SELECT *,
    CASE WHEN date IS NULL OR NOT regexp_full_match(date, '[A-Za-z]+ \d{1,2}, \d{4}')
         THEN DATE '1970-01-01'
         ELSE try_strptime(date, '%B %d, %Y')::DATE END AS day
  FROM articles
)
"""

ARTICLE_DATES_REPAIRED_SQL = _DAY_CTE + "SELECT url, date, day FROM a"

ARTICLE_UNPARSED_DATES_SQL = r"""
WITH a AS (
  SELECT url, date,
    coalesce(regexp_full_match(date, '[A-Za-z]+ \d{1,2}, \d{4}'), false) AS shaped
  FROM articles
)
SELECT url, date, CASE WHEN NOT shaped THEN 'fallback' ELSE 'invalid' END AS reason
FROM a WHERE NOT shaped OR try_strptime(date, '%B %d, %Y') IS NULL
"""


def _words_sql(column: str, per_day: bool) -> str:
    by = "day, " if per_day else ""
    return _DAY_CTE + f"""
, w AS (SELECT {by}unnest(string_split_regex(lower({column}), '\\W+')) AS word FROM a WHERE {column} IS NOT NULL)
SELECT {by}word, count(*) AS count FROM w GROUP BY ALL
"""


ARTICLE_TITLE_WORD_COUNTS_SQL = _words_sql("title", False)
ARTICLE_CONTENT_WORD_COUNTS_SQL = _words_sql("content", False)
ARTICLE_TITLE_WORD_COUNTS_PER_DAY_SQL = _words_sql("title", True)
ARTICLE_CONTENT_WORD_COUNTS_PER_DAY_SQL = _words_sql("content", True)

ARTICLE_AUTHOR_WORD_COUNTS_SQL = r"""
WITH w AS (
  SELECT author, unnest(string_split_regex(lower(title), '\W+')) AS word FROM articles WHERE title IS NOT NULL
)
SELECT author, word, count(*) AS count FROM w GROUP BY ALL
"""

ARTICLE_DAY_SHARE_SQL = _DAY_CTE + """
SELECT day, count(*) AS articles, count(*) / (SELECT count(*) FROM a) * 100 AS percentage
FROM a GROUP BY day
"""

ARTICLE_AUTHOR_DAY_SHARE_SQL = _DAY_CTE + """
, c AS (SELECT day, author, count(*) AS articles FROM a GROUP BY day, author)
SELECT day, author, articles, CAST(sum(articles) OVER (PARTITION BY day) AS BIGINT) AS day_articles,
       articles / sum(articles) OVER (PARTITION BY day) * 100 AS percentage
FROM c
"""

ARTICLE_KEYWORD_RECORDS_SQL = _DAY_CTE + """
SELECT title, url, content, author, day AS date, postexcerpt FROM a
WHERE contains(lower(title), 'space') AND contains(lower(postexcerpt), 'space')
"""

ARTICLE_SHARE_REPORT_LINES_SQL = _DAY_CTE + """
, d AS (SELECT day, count(*) / (SELECT count(*) FROM a) * 100 AS pct FROM a GROUP BY day),
  c AS (SELECT day, author, count(*) AS n FROM a GROUP BY day, author),
  s AS (SELECT day, author, n / sum(n) OVER (PARTITION BY day) * 100 AS pct FROM c)
SELECT 'day' AS report, coalesce(strftime(day, '%Y-%m-%d'), 'None') || ' ' || printf('%.2f', pct) || '%' AS line FROM d
UNION ALL
SELECT 'author', coalesce(strftime(day, '%Y-%m-%d'), 'None') || ' ' || coalesce(author, 'None') || ' '
       || printf('%.2f', pct) || '%' FROM s
"""

ARTICLE_KEYWORDS_SQL = r"""
WITH a AS (SELECT DISTINCT url, content FROM articles WHERE content IS NOT NULL),
w AS (SELECT url, unnest(string_split_regex(lower(content), '\W+')) AS word FROM a),
c AS (SELECT url, word, count(*) AS occurrences FROM w WHERE word <> '' GROUP BY ALL),
x AS (
  SELECT url, word, occurrences,
    round(occurrences * ln((SELECT count(*) FROM a) / count(*) OVER (PARTITION BY word)), 6) AS weight
  FROM c
)
SELECT url, word, occurrences, weight, rank() OVER (PARTITION BY url ORDER BY weight DESC) AS rank FROM x QUALIFY rank <= 10
"""
