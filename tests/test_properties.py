"""Properties that must hold whatever the data: shares, ranges, pairing laws, partitioning."""

from __future__ import annotations

import itertools
import math

import pytest
from conftest import sf_dir
from hypothesis import strategies as st

from orebody.operators.index import with_dense_index
from orebody.plans import articles, news, stories


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_shares_sum_to_one_hundred(spark, scale):
    days = articles.article_day_share(spark, sf_dir(scale)).collect()
    assert math.isclose(sum(r.percentage for r in days), 100.0, rel_tol=1e-9)
    per_day: dict = {}
    for r in articles.article_author_day_share(spark, sf_dir(scale)).collect():
        per_day[r.day] = per_day.get(r.day, 0.0) + r.percentage
    assert all(math.isclose(v, 100.0, rel_tol=1e-9) for v in per_day.values())


def test_identical_stories_always_pair(spark):
    # Made-up stories: 3 and 30 copy 1, 5 copies 4; 6 and 7 have no features.
    # (With so small a vocabulary unrelated stories may also collide.)
    body = "alpha beta gamma delta epsilon zeta eta"
    rows = [
        (1, body), (3, body), (30, body), (4, "one two three four"), (5, "one two three four"),
        (6, "short"), (7, None), (8, "theta iota kappa lambda mu nu xi"),
    ]
    df = spark.createDataFrame(rows, "new_id long, body string").selectExpr("new_id", "'' AS title", "body")
    pairs = {(r.doc1, r.doc2) for r in stories.hashing_pipeline(df).pairs.collect()}
    assert {(1, 3), (1, 30), (3, 30), (4, 5), (6, 7)} <= pairs


def _brute(sigs, bands, rule):
    rows = len(next(iter(sigs.values()))) // bands
    out = set()
    for a, b in itertools.combinations(sorted(sigs), 2):
        if any(rule(sigs[a][k * rows:(k + 1) * rows], sigs[b][k * rows:(k + 1) * rows]) for k in range(bands)):
            out.add((a, b))
    return out


signature_sets = st.dictionaries(
    st.integers(min_value=1, max_value=60),
    st.lists(st.integers(min_value=0, max_value=4), min_size=8, max_size=8),
    min_size=2,
    max_size=25,
)


def test_partitioning_changes_nothing(spark):
    words = spark.createDataFrame([(f"w{i:04d}",) for i in range(500)], "w string")
    one = sorted((r.w, r["index"]) for r in with_dense_index(words, "w", num_partitions=1).collect())
    many = sorted((r.w, r["index"]) for r in with_dense_index(words.repartition(13), "w", num_partitions=7).collect())
    assert one == many
    raw = news.news_title_cooccurrence(spark, sf_dir("sf0.01"))
    spread = news.topic_cooccurrence(
        news.clean_news(spark.read.parquet(f"{sf_dir('sf0.01')}/news_items.parquet").repartition(11)), "title"
    )
    assert sorted(raw.collect()) == sorted(spread.collect())
