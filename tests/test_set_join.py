"""The exact similarity join of sets against a comparison of all pairs."""

from __future__ import annotations

import itertools
import random

import pytest

from orebody.operators.set_join import rarity_ordered_sets, similar_sets


@pytest.mark.parametrize("percent", [1, 50, 80, 100])
def test_similar_sets_equal_all_pairs(spark, percent):
    made = random.Random(percent)
    sets = {i: set(made.sample(range(14), made.randrange(1, 13))) for i in range(90)}
    sets |= {100 + n: set(range(n)) for n in (1, 4, 5, 8, 10, 16, 20, 32, 40)}  # neighbours lie exactly at 80 percent
    sets |= {200 + i: {1, 2, 3} for i in range(20)}
    rows = [(i, f) for i, features in sets.items() for f in features] * 2
    ordered = rarity_ordered_sets(spark.createDataFrame(rows, "id long, feature long"), "id", "feature")
    got = [tuple(r) for r in similar_sets(ordered, "id", percent).collect()]
    want = set()
    for (a, x), (b, y) in itertools.combinations(sorted(sets.items()), 2):
        if 100 * len(x & y) >= percent * len(x | y):
            want.add((a, b, len(x & y) / len(x | y)))
    assert len(got) == len(want) and set(got) == want
    assert similar_sets(ordered.limit(0), "id", percent).count() == 0
