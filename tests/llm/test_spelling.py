"""Spelling variants against a comparison of all words."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter

from orebody.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def plain_variants(counts: dict[str, int], ratio: int) -> set[tuple]:
    near = {w: [o for o in counts if one_edit(w, o)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        form[word] = best if best and counts[best] >= ratio * counts[word] else None
    rows = set()
    for word, n in counts.items():
        root = word
        while form[root]:
            root = form[root]
        rows.add((word, form[word], root, n, len(near[word]), counts.get(form[word])))
    return rows


def test_variants_equal_comparing_all_words(spark):
    made, words = random.Random(7), {}
    for alphabet, longest in (("ab", 9), ("aabé", 7), ("abcdefg", 6)):
        for _ in range(250):
            words["".join(made.choice(alphabet) for _ in range(made.randrange(4, longest)))] = 5 ** made.randrange(6) * made.randrange(1, 4)
    for n in (40, 41):
        words["a" * n] = n
    table = spark.createDataFrame(list(words.items()), "word string, n long")
    got = [tuple(r) for r in spelling.spelling_variants(table).collect()]
    assert len(got) == len(words)
    assert set(got) == plain_variants(words, 5)
    assert spelling.spelling_variants(table.limit(0)).count() == 0


def test_pivots_are_the_rarest_two_apart():
    made = random.Random(2)
    for _ in range(300):
        places = [(made.randrange(5), "xy", at) for at in sorted(made.sample(range(8), made.randrange(3, 7)))]
        a, b = spelling.choose_pivots(places)
        apart = [x[0] + y[0] for x, y in itertools.combinations(places, 2) if abs(x[2] - y[2]) > 1]
        assert abs(a[2] - b[2]) > 1 and a[0] + b[0] == min(apart)


def test_words_are_counted_in_whole_texts(spark):
    texts = ["Neighbour neighbour×NEIGHBOUR don't Éclairs", None, "", "neighbour " * 5000 + "éclairs"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] * 2, "doc_id long, text string, word string")
    want = Counter(w.translate(str.maketrans(spelling.UPPER, spelling.LOWER)) for t in texts * 2 for w in re.findall("[A-Za-zÀ-ÿ]{6,}", t or ""))
    got = {r.word: r.n for r in spelling.count_words(docs, min_count=2).collect()}
    assert got == want and "neighbour×neighbour" in got
