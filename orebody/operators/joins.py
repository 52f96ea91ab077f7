"""Join helpers: size-checked broadcast and salted pair generation within groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orebody.session import materialize

# Largest row count a derived table may have to be broadcast to every executor
# (about 25 MB for short key rows such as (topic, word)).
DEFAULT_BROADCAST_ROWS = 500_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and broadcast it if it is small.

    The row count is measured on the materialised copy, so the broadcast has a
    proven size bound; above ``max_rows`` the plain DataFrame is returned and
    Spark plans a shuffle join.
    """
    stored = materialize(df)
    if stored.count() <= max_rows:
        return F.broadcast(stored)
    return stored


def pairs_within_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    id_col: str,
    chunk: int = 4096,
    unique: bool = False,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Every pair (id1 < id2) of distinct ids sharing a group, once per group.

    Each column ``c`` of ``carried`` comes along as ``c1`` and ``c2``, so that
    pairs can be judged where they arise.

    Hot groups are split into salted chunks by the hash of the id: a group of
    n > ``chunk`` members gets s = ceil(n / chunk) salts, each
    member is copied to s chunk pairs, and chunk pair (i, j) is joined on its
    own, so a hot group's quadratic work spreads over s*s tasks instead of
    one. Group sizes are counted with partial aggregation; the hot groups'
    salt counts (at most members / chunk rows) are joined back with a plain
    join, which adaptive execution turns into a broadcast once it has
    measured that table (and keeps as a shuffle join if it is large); other
    groups keep one salt and no copies. With
    ``unique=True`` the caller guarantees (group, id) rows are distinct,
    which saves a shuffle. The output (all pairs) is the result itself, so
    nothing is capped.
    """
    keys = list(group_cols)
    members = df.select(*keys, F.col(id_col).alias("_id"), *carried)
    if not unique:
        members = members.distinct()
    sizes = members.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    hot = sizes.where(F.col("_n") > chunk).select(
        *keys, F.ceil(F.col("_n") / F.lit(chunk)).cast("int").alias("_s")
    )
    salted = (
        members.join(hot, keys, "left")
        .withColumn("_s", F.coalesce(F.col("_s"), F.lit(1)))
        .withColumn("_my", F.pmod(F.xxhash64(F.col("_id")), F.col("_s")).cast("int"))
    )
    other = F.explode(F.sequence(F.lit(0), F.col("_s") - 1))
    left = salted.select(*keys, F.col("_id").alias("id1"), F.col("_my").alias("_a"), other.alias("_b"), *[F.col(c).alias(f"{c}1") for c in carried])
    right = salted.select(*keys, F.col("_id").alias("id2"), other.alias("_a"), F.col("_my").alias("_b"), *[F.col(c).alias(f"{c}2") for c in carried])
    pairs = left.join(right, [*keys, "_a", "_b"]).where(F.col("id1") < F.col("id2"))
    return pairs.select(*keys, "id1", "id2", *[f"{c}{side}" for c in carried for side in (1, 2)])
