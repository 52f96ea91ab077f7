"""Operators and column functions on small rows built here, odd rows included.

All rows in this module are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orebody.functions import (
    clean_text,
    format_percent,
    parse_date_or_default,
    tokenize_nonword,
    tokenize_whitespace,
    word_shingles,
)
from orebody.operators.joins import pairs_within_groups
from orebody.operators.index import with_dense_index
from orebody.operators.series import bucket_average, bucket_expressions
from orebody.operators.words import cooccurrence, top_words, word_counts
from orebody.plans import news


def test_article_dates_and_words(spark):
    df = spark.createDataFrame(
        [("March 3, 2020",), ("February 30, 2021",), ("Sep 5, 2021",), (" March 3, 2020",), (None,), ("",),
         ("March 3 2020",), ("2020-03-04",)],
        "d string",
    )
    got = [r.day for r in df.select(parse_date_or_default("d").alias("day")).collect()]
    epoch = dt.date(1970, 1, 1)
    assert got == [dt.date(2020, 3, 3), None, None, epoch, epoch, epoch, epoch, epoch]
    words = spark.createDataFrame([('"Café" X_1, go!',), ("",), (None,)], "t string")
    toks = [r.w for r in words.select(tokenize_nonword("t").alias("w")).collect()]
    assert toks == [["", "caf", "x_1", "go", ""], [""], None]


def test_percent_rounding_is_exact(spark):
    df = spark.createDataFrame([(2.675,), (12.5,), (0.125,), (100.0,), (1 / 3 * 100,)], "p double")
    got = [r.s for r in df.select(format_percent("p").alias("s")).collect()]
    assert got == ["2.67%", "12.50%", "0.12%", "100.00%", "33.33%"]


def test_news_cleaning_counts_and_cooccurrence(spark):
    raw = spark.createDataFrame(
        [
            (1, "Ada's plan: plan B", "x", "2016-01-01 10:00:00", 0.5),
            (2, "Ada plan 2016", "x", "2016-01-01 12:00:00", -0.25),
            (3, "C++ plan for Ada", "y", "2016-01-02 09:00:00", 0.0),
            (4, None, "y", None, 0.0),
        ],
        "id_link long, title string, topic string, publish_date string, sentiment_title double",
    ).withColumn("headline", F.lit("h")).withColumn("source", F.lit(None).cast("string")).withColumn(
        "sentiment_headline", F.lit(0.0)
    )
    cleaned = news.clean_news(raw)
    titles = {r.id_link: r.title for r in cleaned.collect()}
    assert titles == {1: "Adas plan plan B", 2: "Ada plan ", 3: "C++ plan for Ada", 4: "nan"}
    assert {r.source for r in cleaned.collect()} == {"nan"}
    counts = {r.word: r.word_count for r in news.counts(cleaned, "title").collect()}
    assert counts == {"plan": 4, "Ada": 2, "Adas": 1, "B": 1, "C++": 1, "for": 1, "nan": 1}
    top_day = {(r.publish_day, r.word) for r in news.top_per_day(cleaned, "title").collect()}
    assert ("2016-01-01", "plan") in top_day and len([d for d in top_day if d[0] == "2016-01-02"]) == 4
    assert (None, "nan") in top_day
    vocab = top_words(news.counts(cleaned, "title", ("topic",)), ["topic"], 2, "word_count")
    x_words = {r.word for r in vocab.where("topic = 'x'").collect()}
    assert x_words == {"plan", "Ada", "Adas", "B"}
    co = cooccurrence(news.tokens(cleaned, "title", "topic"), "tokens", vocab.select("topic", "word"), "topic")
    cells = {(r.word1, r.word2): r.n_rows for r in co.where("topic = 'x'").collect()}
    assert cells[("Ada", "Ada")] == 2 and cells[("Ada", "plan")] == 2 and cells[("plan", "Ada")] == 2
    assert cells[("plan", "plan")] == 3 and cells[("Adas", "B")] == 1
    assert ("Ada", "Adas") not in cells
    sent = {r.topic: (r.sum_sentiment_title, r.avg_sentiment_title) for r in news.sentiment(cleaned).collect()}
    assert sent["x"] == (0.25, 0.125)


def test_slot_buckets(spark):
    cols = ", ".join(f"ts{i} string" for i in range(1, 145))
    up = tuple(str(i) for i in range(1, 145))
    hole = tuple(None if i == 2 else str(i) for i in range(1, 145))
    untracked = tuple("-1" for _ in range(1, 145))
    df = spark.createDataFrame(
        [("P", 1, *up), ("P", 2, *hole), ("P", 3, *untracked), ("P", 3, *untracked)],
        f"platform string, id_link long, {cols}",
    )
    hours = {(r.id_link, r.hour): r.avg_popularity for r in bucket_average(df, ["platform", "id_link"], 3, "hour").collect()}
    assert hours[(1, 1)] == 2.0 and hours[(1, 48)] == 143.0 and hours[(2, 1)] is None and hours[(3, 7)] == -1.0
    days = [r for r in bucket_average(df, ["platform", "id_link"], 72, "day").collect()]
    assert len(days) == 8
    assert {(r.id_link, r.day): r.avg_popularity for r in days if r.id_link == 1} == {(1, 1): 36.5, (1, 2): 108.5}
    with pytest.raises(ValueError):
        bucket_expressions([f"ts{i}" for i in range(1, 145)], 7)


def test_word_shingles_guard_short_rows(spark):
    df = spark.createDataFrame([("a b c d",), ("a b",), ("",)], "t string")
    got = [r.s for r in df.select(word_shingles(tokenize_whitespace("t"), 3).alias("s")).collect()]
    assert got == [["a b c", "b c d"], [], []]


def test_clean_text_strips_python_whitespace(spark):
    # Made-up story text with control characters, as found in wire feeds.
    df = spark.createDataFrame([("  Wirefeed\u0003 \u0085\u001f",), (None,)], "t string")
    assert [r.c for r in df.select(clean_text("t").alias("c")).collect()] == ["Wirefeed", ""]


def test_dense_index_is_gapless_and_sorted(spark):
    words = spark.createDataFrame([(w,) for w in ["d", "b", "a", "c", "B", "e", "aa"]], "w string")
    got = sorted((r["index"], r.w) for r in with_dense_index(words, "w", num_partitions=3).collect())
    assert [w for _, w in got] == sorted(["d", "b", "a", "c", "B", "e", "aa"])
    assert [i for i, _ in got] == list(range(7))


def test_pairs_within_groups_salted_matches_all_pairs(spark):
    rows = [("g", i) for i in range(40)] + [("h", 1), ("h", 2), ("k", 9)]
    df = spark.createDataFrame(rows, "g string, id long")
    got = {(r.g, r.id1, r.id2) for r in pairs_within_groups(df, ["g"], "id", chunk=7).collect()}
    want = {("g", a, b) for a in range(40) for b in range(40) if a < b} | {("h", 1, 2)}
    assert got == want


def test_word_counts_keep_repeats(spark):
    df = spark.createDataFrame([(["a", "b", "a"],), (["a"],), ([],), (None,)], "t array<string>")
    assert {r["word"]: r["count"] for r in word_counts(df, "t").collect()} == {"a": 3, "b": 1}
