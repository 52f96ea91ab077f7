"""Near-duplicate queries against plain-Python brute force over the same wire stories."""

from __future__ import annotations

import itertools
import re

import pyarrow.parquet as pq
import pytest
from conftest import sf_dir
from orebody.plans import stories

SCALES = ["sf0.01", "odd"]


def _rows(scale: str) -> list[tuple]:
    t = pq.read_table(f"{sf_dir(scale)}/wire_stories.parquet").to_pylist()
    return sorted({(r["new_id"], r["old_id"], r["train_test"], r["title"], r["body"]) for r in t}, key=repr)


def _clean(s):
    return "" if s is None else s.replace("\x03", "").strip()


def _band_pairs(sigs: dict, bands: int, rule) -> set:
    rows = len(next(iter(sigs.values()))) // bands
    out = set()
    for d1, d2 in itertools.combinations(sorted(sigs), 2):
        for band in range(bands):
            x = sigs[d1][band * rows : (band + 1) * rows]
            y = sigs[d2][band * rows : (band + 1) * rows]
            if rule(x, y):
                out.add((d1, d2))
                break
    return out


def _letter_tokens(scale: str) -> dict:
    return {
        r[0]: re.sub(r"[^A-Za-z +]", " ", r[4]).split()
        for r in _rows(scale)
        if r[4] is not None and r[4] != ""
    }


@pytest.mark.parametrize("scale", SCALES)
def test_universe_and_incidence(spark, scale):
    toks = _letter_tokens(scale)
    got_tokens = {r.new_id: list(r.tokens) for r in stories.story_letter_tokens(spark, sf_dir(scale)).collect()}
    assert got_tokens == toks
    adjacent = {(nid, tuple(sorted(t[i : i + 3]))) for nid, t in toks.items() for i in range(len(t) - 2)}
    universe = {s for _, s in adjacent}
    got_universe = {tuple(r.shingle) for r in stories.sorted_shingle_universe(spark, sf_dir(scale)).collect()}
    assert got_universe == universe
    got_adjacent = {(r.new_id, tuple(r.shingle)) for r in stories.adjacent_shingle_incidence(spark, sf_dir(scale)).collect()}
    assert got_adjacent == adjacent
    contained = {(nid, s) for nid, t in toks.items() for s in universe if set(s) <= set(t)}
    got_contained = [
        (r.new_id, tuple(r.shingle)) for r in stories.shingle_containment_incidence(spark, sf_dir(scale)).collect()
    ]
    assert len(got_contained) == len(set(got_contained))
    assert set(got_contained) == contained


def test_permutation_signature_laws(spark):
    scale = "sf0.01"
    toks = _letter_tokens(scale)
    universe = {tuple(sorted(t[i : i + 3])) for t in toks.values() for i in range(len(t) - 2)}
    m = len(universe)
    held = {nid: frozenset(s for s in universe if set(s) <= set(t)) for nid, t in toks.items()}
    sigs = {r.new_id: list(r.signature) for r in stories.permutation_minhash_signatures(spark, sf_dir(scale)).collect()}
    assert set(sigs) == set(toks)
    for nid, sig in sigs.items():
        assert len(sig) == 20
        assert all(1 <= v <= m + 1 for v in sig)
        if not held[nid]:
            assert sig == [m + 1] * 20
    for d1, d2 in itertools.combinations(sigs, 2):
        if held[d1] == held[d2]:
            assert sigs[d1] == sigs[d2]
        if held[d1] >= held[d2]:
            assert all(x <= y for x, y in zip(sigs[d1], sigs[d2]))
