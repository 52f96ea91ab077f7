"""Joins of the story searches hand on hardly more rows than their results have."""

from __future__ import annotations

import random
from orebody.operators.set_join import rarity_ordered_sets, similar_sets
from orebody.operators.shingles import adjacent_incidence, containment_incidence, shingle_universe
from orebody.plans.stories import permutation_pipeline, shingle_sizes


def _rows_out(df, kind: str) -> list[int]:
    """Run ``df``; the rows that each operator whose name contains ``kind`` handed on."""
    execution = df._jdf.queryExecution()
    execution.executedPlan().executeCollect()
    found, open_nodes = [], [execution.executedPlan()]
    while open_nodes:
        node = open_nodes.pop()
        name = node.getClass().getSimpleName()
        if name == "AdaptiveSparkPlanExec":
            open_nodes.append(node.executedPlan())
            continue
        if name.endswith("QueryStageExec"):
            open_nodes.append(node.plan())
            continue
        if kind in name and node.metrics().contains("numOutputRows"):
            found.append(node.metrics().apply("numOutputRows").value())
        children = node.children()
        open_nodes += [children.apply(i) for i in range(children.size())]
    return found


def _stories(spark, n: int = 200):
    """Made-up stories: common words in any order, and one pair of words that never stands beside a third of them."""
    made = random.Random(5)
    texts = [[*made.sample([f"w{i}" for i in range(60)], 20)] for _ in range(n)]
    return spark.createDataFrame(list(enumerate(texts)), "new_id long, tokens array<string>")


def test_containment_judges_candidates_where_they_arise(spark):
    tokens = _stories(spark)
    universe = shingle_universe(adjacent_incidence(tokens, "new_id", "tokens")).localCheckpoint()
    held = containment_incidence(tokens, "new_id", "tokens", universe)
    # Three joins number the words of the shingles; the fourth gives the result.
    assert sum(_rows_out(held, "Join")) <= held.count() + 3 * universe.count()


def test_shingle_sizes_broadcast_no_document_words(spark):
    assert max(_rows_out(shingle_sizes(_stories(spark), (2, 3)), "BroadcastExchange"), default=0) <= 200


def test_permutation_incidence_is_not_stored(spark):
    run = permutation_pipeline(_stories(spark, 30))
    assert not [f for f in run.incidence.inputFiles() if "held-shingles" in f]


def test_unlike_sets_are_told_apart_before_they_are_moved(spark):
    made = random.Random(3)
    sets = [(i, e) for i in range(100) for e in {i % 5, *made.sample(range(5, 400), 40)}]
    similar = similar_sets(rarity_ordered_sets(spark.createDataFrame(sets, "id long, e long"), "id", "e"), "id", 50)
    assert similar.count() == 0
    assert sum(_rows_out(similar, "Join")) < 100
