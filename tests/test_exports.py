"""Export layouts checked against the long-form queries they are built from."""

from __future__ import annotations

from conftest import sf_dir

from orebody.plans import news, popularity, stories

SCALE = "sf0.01"


def test_wide_popularity_matches_long_form(spark):
    wide = popularity.popularity_wide_export(spark, sf_dir(SCALE))
    hours = [f"hour({float(h)})" for h in range(1, 49)]
    days = ["day(1.0)", "day(2.0)"]
    assert wide.columns == ["platform", "topic", "id_link", *hours, *days]
    rows = wide.collect()
    long_rows = popularity.popularity_hourly_average(spark, sf_dir(SCALE)).collect()
    assert len(long_rows) == 48 * len(rows)
    got = sorted(((r.platform, r.id_link, h + 1, r[c]) for r in rows for h, c in enumerate(hours)), key=repr)
    want = sorted(((r.platform, r.id_link, r.hour, r.avg_popularity) for r in long_rows), key=repr)
    assert got == want


def test_cooccurrence_matrix_is_square_symmetric_and_zero_filled(spark):
    matrix = news.news_cooccurrence_matrix(spark, sf_dir(SCALE)).collect()
    long = {
        (r.topic, r.word1, r.word2): r.n_rows for r in news.news_title_cooccurrence(spark, sf_dir(SCALE)).collect()
    }
    vocab = {}
    for r in news.news_title_topic_vocabulary(spark, sf_dir(SCALE)).collect():
        vocab.setdefault(r.topic, set()).add(r.word)
    by_topic = {}
    for r in matrix:
        by_topic.setdefault(r.topic, {})[r.word1_word2] = dict(zip(r.columns, r.counts))
        assert list(r.columns) == sorted(vocab[r.topic])
    for topic, rows in by_topic.items():
        words = sorted(vocab[topic])
        assert sorted(rows) == words
        for w1 in words:
            for w2 in words:
                assert rows[w1][w2] == rows[w2][w1] == long.get((topic, w1, w2), 0)
                assert rows[w1][w2] <= rows[w1][w1]


def test_characteristic_matrix_columns_hold_each_story_features(spark):
    matrix = stories.characteristic_matrix_export(spark, sf_dir(SCALE))
    rows = matrix.collect()
    incidence = stories.story_term_incidence(spark, sf_dir(SCALE)).collect()
    chosen = {s for r in rows for s in r.stories}
    assert len(rows) == len({r.feature for r in incidence}) * len({r.block for r in rows})
    assert all(len(r.presence) == len(r.stories) and set(r.presence) <= {0, 1} for r in rows)
    held = {(s, r.feature) for r in rows for s, one in zip(r.stories, r.presence) if one}
    assert held == {(r.new_id, r.feature) for r in incidence if r.new_id in chosen}


def test_characteristic_matrix_takes_more_stories_than_a_block(spark):
    held = [(s, s % 3, f"f{s % 3}") for s in range(10)]
    incidence = spark.createDataFrame(held, "new_id long, feature_id long, feature string")
    vocab = incidence.select("feature_id", "feature").distinct()
    rows = stories.characteristic_matrix(incidence, vocab, incidence, width=4).collect()
    assert len(rows) == 9 and {s for r in rows for s in r.stories} == set(range(10))
    got = {(s, r.feature_id, r.feature) for r in rows for s, one in zip(r.stories, r.presence) if one}
    assert got == set(held)
