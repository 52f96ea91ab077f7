"""A text-quality classifier: a generalised additive model with pairwise interactions.

Every feature has a lookup table of log-odds by bin, and so have some pairs of
features. Boosting visits the features in turn and adds a shallow tree of one
feature to its table each time; the pairs follow on what is left. A score is a
sum of table entries, so scoring is one vectorised lookup per table.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = (
    "log_chars",
    "word_length",
    "distinct_words",
    "distinct_triples",
    "repeated_neighbours",
    "distinct_lines",
    "words_per_line",
    "upper_case",
    "digits",
    "stops",
    "symbols",
    "bars",
    "short_words",
    "wide_bytes",
    "compressed",
)
UPPER = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", np.uint8)
DIGITS = np.frombuffer(b"0123456789", np.uint8)
STOPS = np.frombuffer(b".,;:?'\"-()", np.uint8)
SYMBOLS = np.frombuffer(b"!#$%&*+/<=>@[\\]^_`{}~", np.uint8)


def features(text: str | None) -> list[float]:
    """The numbers a text is judged by, in the order of FEATURES; null counts as empty."""
    text = text or ""
    data, words, lines = text.encode("utf-8", "replace"), text.split(), text.splitlines()
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    n, m = max(1, len(data)), max(1, len(words))
    triples = set(zip(words, words[1:], words[2:], strict=False))
    return [
        np.log1p(len(text)),
        sum(map(len, words)) / m,
        len(set(words)) / m**0.8,
        len(triples) / max(1, len(words) - 2),
        sum(a == b for a, b in zip(words, words[1:], strict=False)) / m,
        len(set(lines)) / max(1, len(lines)),
        np.log1p(m / max(1, len(lines))),
        counts[UPPER].sum() / n,
        counts[DIGITS].sum() / n,
        counts[STOPS].sum() / n,
        counts[SYMBOLS].sum() / n,
        counts[ord("|")] / n,
        sum(len(w) < 4 for w in words) / m,
        counts[128:].sum() / n,
        len(zlib.compress(data, 1)) / n,
    ]


@dataclass
class AdditiveModel:
    """Bin edges and log-odds tables; ``pairs`` has one coarse table for each pair of features."""

    base: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    coarse: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def score(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.base)
        for j, table in enumerate(self.tables):
            total += table[np.searchsorted(self.edges[j], x[:, j], side="right")]
        for (a, b), table in self.pairs.items():
            at_a = np.searchsorted(self.coarse[a], x[:, a], side="right")
            total += table[at_a, np.searchsorted(self.coarse[b], x[:, b], side="right")]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _best_cut(g: np.ndarray, h: np.ndarray, ridge: float) -> tuple[float, int]:
    """Gain and place of the best cut of ordered bins with gradient and curvature sums g and h."""
    gl, hl = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
    gain = gl**2 / (hl + ridge) + (g.sum() - gl) ** 2 / (h.sum() - hl + ridge) - g.sum() ** 2 / (h.sum() + ridge)
    return (float(gain.max()), int(gain.argmax()) + 1) if len(gain) else (0.0, 0)


def _tree(g: np.ndarray, h: np.ndarray, ridge: float, depth: int = 2) -> np.ndarray:
    """Leaf value of each bin for a tree of this depth over one feature."""
    gain, cut = _best_cut(g, h, ridge) if depth else (0.0, 0)
    if gain <= 1e-9:
        return np.full(len(g), g.sum() / (h.sum() + ridge))
    return np.r_[_tree(g[:cut], h[:cut], ridge, depth - 1), _tree(g[cut:], h[cut:], ridge, depth - 1)]


def _pair_tree(g: np.ndarray, h: np.ndarray, ridge: float) -> tuple[float, np.ndarray]:
    """A cut of the first feature with a cut of the second on each side: its gain and cell values."""
    best, out = 0.0, np.zeros(g.shape)
    for cut in range(1, g.shape[0]):
        sides = [(slice(0, cut), g[:cut].sum(0), h[:cut].sum(0)), (slice(cut, None), g[cut:].sum(0), h[cut:].sum(0))]
        leaves = [_tree(gs, hs, ridge, 1) for _, gs, hs in sides]
        gain = sum(float((leaf * gs).sum()) for leaf, (_, gs, _) in zip(leaves, sides, strict=True))
        if gain > best:
            best, out = gain, np.zeros(g.shape)
            for leaf, (rows, _, _) in zip(leaves, sides, strict=True):
                out[rows] = leaf
    return best, out


def fit(x: np.ndarray, y: np.ndarray, rounds: int = 150, rate: float = 0.15, n_pairs: int = 8, ridge: float = 5.0) -> AdditiveModel:
    """Fit the model to features ``x`` and labels 0 or 1; without rows every score is one half."""
    p = (y.sum() + 1) / (len(y) + 2)
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, 33)[1:-1])) if len(y) else np.zeros(0) for c in x.T]
    coarse = [np.unique(np.quantile(c, np.linspace(0, 1, 9)[1:-1])) if len(y) else np.zeros(0) for c in x.T]
    model = AdditiveModel(float(np.log(p / (1 - p))), edges, [np.zeros(len(e) + 1) for e in edges], coarse)
    if not len(y):
        return model
    bins = [np.searchsorted(e, c, side="right") for e, c in zip(edges, x.T, strict=True)]
    total = np.full(len(y), model.base)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        q = 1 / (1 + np.exp(-total))
        return y - q, q * (1 - q)

    for _ in range(rounds):
        for j, b in enumerate(bins):
            g, h = slopes()
            step = rate * _tree(np.bincount(b, g, len(edges[j]) + 1), np.bincount(b, h, len(edges[j]) + 1), ridge)
            model.tables[j] += step
            total += step[b]
    cells = [np.searchsorted(e, c, side="right") for e, c in zip(coarse, x.T, strict=True)]

    def grid(pair: tuple[int, int]) -> tuple[np.ndarray, tuple[np.ndarray, np.ndarray]]:
        shape = (len(coarse[pair[0]]) + 1, len(coarse[pair[1]]) + 1)
        at = cells[pair[0]] * shape[1] + cells[pair[1]]
        return at, tuple(np.bincount(at, s, shape[0] * shape[1]).reshape(shape) for s in slopes())

    gains = {pair: _pair_tree(*grid(pair)[1], ridge)[0] for pair in combinations(range(x.shape[1]), 2)}
    chosen = sorted(gains, key=gains.get, reverse=True)[:n_pairs]
    model.pairs = {pair: np.zeros((len(coarse[pair[0]]) + 1, len(coarse[pair[1]]) + 1)) for pair in chosen}
    for _ in range(rounds // 3):
        for pair in chosen:
            at, sums = grid(pair)
            step = rate * _pair_tree(*sums, ridge)[1]
            model.pairs[pair] += step
            total += step.ravel()[at]
    return model


def held_out(key: str) -> Column:
    """Rows never learnt from: CRC-32 of the key's digits leaves 1 when divided by 3."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def train_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> AdditiveModel:
    """Fit on at most ``max_rows`` labelled rows outside the held-out third, drawn by a hash of their key.

    Only ``doc_id`` and ``text`` of ``docs`` are read, whatever other columns it
    has. Rows without a key or label teach nothing; a null text counts as empty; repeated
    documents count up to twice on average.
    """
    known = labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~held_out("doc_id"))
    drawn = known.orderBy(F.xxhash64("doc_id"), "quality").limit(max_rows).select("doc_id", "quality")

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"x": [features(t) for t in batch["text"]], "y": batch["quality"].astype("float64")})

    pairs = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", "quality")
    rows = pairs.mapInPandas(measure, "x array<double>, y double").limit(2 * max_rows).toPandas()
    x = np.array(rows["x"].tolist(), dtype=float).reshape(-1, len(FEATURES))
    return fit(x, rows["y"].to_numpy())


def score_quality(docs: DataFrame, model: AdditiveModel, text: str = "text", score: str = "quality_score") -> DataFrame:
    """``docs`` with a column ``score`` from 0 to 1: how likely the text is a good one. Null texts count as empty."""

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.array([features(t) for t in texts]).reshape(-1, len(FEATURES))))

    return docs.withColumn(score, scored(F.col(text)))
