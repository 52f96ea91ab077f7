"""Unbroken runs, averaged ranks and rank correlation on small rows."""

from __future__ import annotations

import random

from orebody.operators.ranks import average_ranks, rank_correlation
from orebody.operators.series import unbroken_runs


def test_runs_cross_blocks(spark):
    positions = {1: [*range(3, 40), 41, 42, 50], 2: [-5, -4, -3, 0, 10, 19, 20], 3: []}
    rows = [(m, p) for m, ps in positions.items() for p in ps] * 2
    random.Random(1).shuffle(rows)
    got = {tuple(r) for r in unbroken_runs(spark.createDataFrame(rows, "meter long, at long"), "meter", "at", block=10).collect()}
    assert got == {(1, 3, 39), (1, 41, 42), (1, 50, 50), (2, -5, -3), (2, 0, 0), (2, 10, 10), (2, 19, 20)}


def test_ranks_share_the_mean_of_ties(spark):
    made = random.Random(4)
    rows = [(g, made.randrange(1 + 9 * g)) for g in range(4) for _ in range(60)]
    got = {(r.g, r.v): r["rank"] for r in average_ranks(spark.createDataFrame(rows, "g int, v int"), ["g"], "v").collect()}
    for g, v in set(rows):
        own = [x for h, x in rows if h == g]
        assert got[g, v] == sum(x < v for x in own) + (own.count(v) + 1) / 2


def test_correlation_of_few_or_constant_values_is_null(spark):
    rows = [("one", 1, 2.0), ("flat", 1, 2.0), ("flat", 1, 3.0), ("up", 1, 2.0), ("up", 5, 2.5), ("up", 9, 90.0), ("down", 1, 2.0), ("down", 2, 1.0)]
    got = {r.g: r.rank_correlation and round(r.rank_correlation, 12) for r in rank_correlation(spark.createDataFrame(rows, "g string, x int, y double"), ["g"], "x", "y").collect()}
    assert got == {"one": None, "flat": None, "up": 1.0, "down": -1.0}
