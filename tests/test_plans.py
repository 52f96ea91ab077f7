"""Physical plan checks: no Python UDFs, no cartesian products, pruned scans."""

from __future__ import annotations

import pytest
from conftest import sf_dir

from orebody.plans import articles, news, popularity, stories

QUERIES = [
    articles.article_author_day_share,
    articles.article_keyword_records,
    news.news_title_cooccurrence,
    news.news_title_vocabulary_pairs,
    news.news_title_top_word_per_day,
    popularity.popularity_daily_average,
    stories.exact_band_candidate_pairs,
    stories.band_jaccard_candidate_pairs,
    stories.shingle_containment_incidence,
    stories.candidate_pair_jaccard,
]

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_python_or_cartesian_operators(spark, query):
    plan = _plan(query(spark, sf_dir("sf0.01")))
    for node in FORBIDDEN:
        assert node not in plan, node


def test_scans_read_only_needed_columns(spark):
    plan = _plan(articles.article_author_day_share(spark, sf_dir("sf0.01")))
    assert "ReadSchema: struct<author:string,date:string>" in plan
    plan = _plan(news.news_title_word_counts(spark, sf_dir("sf0.01")))
    assert "ReadSchema: struct<title:string>" in plan


def test_top_words_use_a_partial_group_limit(spark):
    plan = _plan(news.news_title_top_word_per_day(spark, sf_dir("sf0.01")))
    assert "WindowGroupLimit" in plan
