"""Random shards of a corpus by a two-pass external shuffle.

The first pass scatters the rows into buckets small enough for one task's
memory, by seeded hashes of each row and its place, so that repeated rows
spread as well. The second gives every bucket a Fisher-Yates shuffle
(Spark's ``shuffle`` function) and writes it. Only built-in functions run.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orebody.session import stage_table

SEED = 17
#: Buckets whose offsets are sent to every task; more of them are joined by a shuffle.
SENT_BUCKETS = 1 << 20


def shard_of(key: Column, n_shards: int, seed: int) -> Column:
    """The shard whose seeded hash with ``key`` is highest.

    Each shard's hash depends on the key and that shard alone, so a further
    shard only takes rows to itself and moves none between the others.
    """
    scored = F.transform(
        F.sequence(F.lit(0), F.lit(n_shards - 1)),
        lambda s: F.struct(F.xxhash64(key, s, F.lit(seed)).alias("h"), s.alias("s")),
    )
    return F.array_max(scored).getField("s")


def shuffle_into_shards(
    df: DataFrame,
    key: str,
    text: str,
    n_shards: int,
    seed: int = SEED,
    bucket_bytes: int = 4 << 20,
) -> DataFrame:
    """Write ``df`` as shuffled shards and return them with the row's place.

    Returns one row per input row: ``record`` (a struct of all its columns, so
    no name can clash), ``shard`` and ``slot``, its gapless place in the shard
    from 0. Equal keys share a shard. A null key is a key of its own; a null
    or empty text only weighs its 16 bytes; an empty table gives an empty one.
    A bucket takes about ``bucket_bytes`` of text; equal keys and repeated rows
    spread over the buckets of their shard.
    """
    size = F.coalesce(F.octet_length(F.col(text)), F.lit(0)).cast("bigint") + 16
    total = df.agg(F.sum(size)).first()[0] or 0
    n_buckets = max(1, math.ceil(total / n_shards / bucket_bytes))
    # Sorted by content, a task that runs again gives every row the same place, whatever order its rows come in.
    hashable = [F.to_json(f"`{c}`") if "map<" in kind else F.col(f"`{c}`") for c, kind in df.dtypes]
    rows = df.select(
        F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("record"),
        shard_of(F.col(key), n_shards, seed).alias("shard"),
        F.xxhash64(F.lit(seed + 1), *hashable).alias("row"),
    ).sortWithinPartitions("row")
    bucket = F.pmod(F.xxhash64("row", F.monotonically_increasing_id()), F.lit(n_buckets)).cast("int")
    placed = rows.select("record", "shard", bucket.alias("bucket"))
    shuffled = stage_table(
        placed.repartition("shard", "bucket")
        .groupBy("shard", "bucket")
        .agg(F.shuffle(F.collect_list("record"), F.lit(seed)).alias("records"))
        .select("shard", "bucket", F.posexplode("records").alias("at", "record")),
        "shards",
    )
    earlier = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        shuffled.groupBy("shard", "bucket")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("shard", "bucket", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    )
    if n_shards * n_buckets <= SENT_BUCKETS:
        offsets = F.broadcast(offsets)
    return shuffled.join(offsets, ["shard", "bucket"]).select(
        "record", "shard", (F.col("offset") + F.col("at")).cast("bigint").alias("slot")
    )
