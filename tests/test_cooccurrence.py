"""Pair counts against plain Python, for vocabularies that are sent to tasks and for those that are joined."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import pytest

from orebody.operators.words import cooccurrence


@pytest.mark.parametrize("max_words", [1024, 3])
@pytest.mark.parametrize("within", [False, True])
def test_pairs_equal_plain_counts(spark, max_words, within):
    made = random.Random(8)
    rows = [(made.choice("xyz"), [made.choice("abcdefgh") for _ in range(made.randrange(6))]) for _ in range(200)] + [("x", None), (None, ["a", "b", None])]
    vocabulary = {"x": "abc", "y": "bcdh", "w": "a"}
    want = Counter()
    for own, tokens in rows:
        for group, words in vocabulary.items():
            if own == group or not within:
                held = sorted(set(tokens or []) & set(words))
                want.update((group, *pair) for pair in itertools.product(held, repeat=2))
    docs = spark.createDataFrame(rows, "topic string, tokens array<string>").repartition(3)
    vocab = spark.createDataFrame([(g, w) for g, words in vocabulary.items() for w in words], "topic string, word string")
    got = {tuple(r)[:3]: r.n_rows for r in cooccurrence(docs, "tokens", vocab, "topic", within_group=within, max_words=max_words).collect()}
    assert got == want
    assert cooccurrence(docs, "tokens", vocab.limit(0), "topic").count() == 0
