"""Odd input and parameters beyond the defaults, on small made-up rows."""

from __future__ import annotations

from itertools import combinations

import pytest

from orebody.functions.dates import day_key
from orebody.operators.shares import subgroup_share
from orebody.operators.shingles import containment_incidence


@pytest.mark.parametrize("k", [2, 4, 5])
def test_containment_needs_every_word(spark, k):
    docs = {1: "a b c", 2: "a b c d e f", 3: "d e a b", 4: "f e d c b"}
    universe = [list(c) for c in combinations("abcdef", k)]
    tokens = spark.createDataFrame([(i, t.split()) for i, t in docs.items()], "new_id long, tokens array<string>")
    shingles = spark.createDataFrame([(u,) for u in universe], "shingle array<string>")
    got = {(r.new_id, *r.shingle) for r in containment_incidence(tokens, "new_id", "tokens", shingles, k).collect()}
    assert got == {(i, *u) for i, t in docs.items() for u in universe if set(u) <= set(t.split())}


def test_day_of_every_timestamp_form(spark):
    forms = {"2016-01-01 10:00:00": 1, "2016-01-01T10:00:00": 1, "2016-01-01 10:00:00.0": 1, "2016-01-01": 0, "2016-02-30 10:00:00": 0, "x": 0}
    rows = spark.createDataFrame([(f,) for f in forms], "t string")
    assert {r.t: r.day for r in rows.select("t", day_key("t").alias("day")).collect()} == {f: "2016-01-01" if ok else None for f, ok in forms.items()}


def test_null_keys_have_shares(spark):
    rows = spark.createDataFrame([(None, "a"), (None, None), ("d", "a"), ("d", "a")], "day string, author string")
    got = {(r.day, r.author, r.day_articles, r.percentage) for r in subgroup_share(rows, "day", "author").collect()}
    assert got == {(None, "a", 2, 50.0), (None, None, 2, 50.0), ("d", "a", 2, 100.0)}
