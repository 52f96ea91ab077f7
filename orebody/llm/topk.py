"""Exact top-k inner products with pivot-table elimination.

Every vector's distances to a set of pivots are computed once. For a query q
and a candidate v the triangle inequality gives |q - v| >= |d(q,p) - d(v,p)|
for each pivot p, and the largest of these bounds caps the inner product,
as 2 q.v = |q|^2 + |v|^2 - |q - v|^2. Candidates are evaluated in the order of
their caps until the k-th best score beats every cap left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = "block int, ids binary, vectors binary"
#: Caps carry rounding errors of square roots; this share of the squared lengths covers them.
SLACK = 1e-9


def quantised(vector: str, scale: int) -> F.Column:
    """Each component x as floor(scale * x), x as double."""
    return F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * scale).cast("double"))


def usable(vector: str) -> F.Column:
    """False for null vectors and those holding null, NaN or infinite components."""
    bad = F.exists(
        F.col(vector), lambda x: x.isNull() | F.isnan(x) | (F.abs(x.cast("double")) == F.lit(float("inf")))
    )
    return F.col(vector).isNotNull() & ~bad


def _pack(batches: Iterator[pd.DataFrame], rows: int) -> Iterator[pd.DataFrame]:
    """Rows of one task as blocks of up to ``rows`` vectors of one length."""
    for batch in batches:
        for _, same in batch.groupby(batch["v"].map(len)):
            for at in range(0, len(same), rows):
                part = same.iloc[at : at + rows]
                yield pd.DataFrame(
                    {
                        "block": [int(part["id"].iloc[0]) % (1 << 31)],
                        "ids": [part["id"].to_numpy("<i8").tobytes()],
                        "vectors": [np.vstack(part["v"].to_numpy()).astype("<f8").tobytes()],
                    }
                )


def blocks(vectors: DataFrame, rows: int) -> DataFrame:
    """Vectors (id, v) packed into one row per block of vectors."""
    return vectors.mapInPandas(lambda it: _pack(it, rows), BLOCK)


def _unpack(ids: bytes, vectors: bytes) -> tuple[np.ndarray, np.ndarray]:
    i = np.frombuffer(ids, "<i8")
    return i, np.frombuffer(vectors, "<f8").reshape(len(i), -1)


def distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = (vectors**2).sum(1)[:, None] + (pivots**2).sum(1) - 2 * vectors @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


def best_in_block(
    q_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, pivots: np.ndarray, k: int, step: int = 128
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each query's best k of one candidate block, as (query id, ids, scores)."""
    to_query, to_vector = distances(queries, pivots), distances(vectors, pivots)
    norms = (vectors**2).sum(1)
    for i, q in enumerate(queries):
        gap = np.abs(to_vector - to_query[i]).max(axis=1)
        cap = (q @ q + norms - gap**2) / 2 + SLACK * (q @ q + norms) + 0.5
        cap[ids == q_ids[i]] = -np.inf
        order = np.argsort(-cap)
        order = order[: np.count_nonzero(cap > -np.inf)]
        found, scores = order[:0], cap[:0]
        for at in range(0, len(order), step):
            if len(scores) == k and scores[-1] > cap[order[at]]:
                break
            found = np.r_[found, order[at : at + step]]
            scores = np.r_[scores, vectors[order[at : at + step]] @ q]
            top = np.lexsort((ids[found], -scores))[:k]
            found, scores = found[top], scores[top]
        yield q_ids[i], ids[found], scores


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    pivots: int = 32,
    k: int = 5,
    query_block: int = 512,
    block: int = 8192,
) -> DataFrame:
    """The ``k`` highest inner products of each query: ``query_id, rank, vec_id, score``.

    Both tables hold ``id`` and ``v``, an array of whole numbers as doubles
    (exact up to 2^53). A query's own id is no candidate; ties go to the
    smaller id. Vectors of another length than the query's are no candidates.
    Ids are taken as unique keys; a null id takes no part. Empty tables give
    an empty result. Queries meet the candidates block by block: each pair of
    blocks is one row, of bounded size, and sends at most ``k`` rows a query.
    """
    vectors, queries = vectors.where("id is not null"), queries.where("id is not null")
    chosen = [r.v for r in vectors.orderBy(F.xxhash64("id")).limit(pivots).collect()]

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                q_ids, q = _unpack(row.q_ids, row.q_vectors)
                ids, v = _unpack(row.ids, row.vectors)
                if q.shape[1] != v.shape[1]:
                    continue
                near = np.array([p for p in chosen if len(p) == v.shape[1]] or [np.zeros(v.shape[1])])
                for query, found, scores in best_in_block(q_ids, q, ids, v, near, k):
                    yield pd.DataFrame({"query_id": query, "vec_id": found, "score": scores.astype(np.int64)})

    gathered = queries.repartition(max(1, -(-queries.count() // query_block)))
    asked = blocks(gathered, query_block).select(F.col("ids").alias("q_ids"), F.col("vectors").alias("q_vectors"))
    found = blocks(vectors, block).join(asked).mapInPandas(search, "query_id bigint, vec_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
