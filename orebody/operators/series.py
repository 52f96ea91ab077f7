"""Time-slot rollups over wide rows of consecutive slots (``ts1``..``tsN``), and unbroken runs of positions.

Buckets are computed inside each row with generated expressions, so there is
no shuffle, no self-join per bucket, and a repeated id never multiplies rows.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orebody.functions.numbers import try_long

_SLOT = re.compile(r"^ts(\d+)$", re.IGNORECASE)

# Slot widths of the two rollup units: 3 twenty-minute slots per hour, 72 per day.
HOUR_WIDTH = 3
DAY_WIDTH = 72


def slot_columns(df: DataFrame) -> list[str]:
    """The slot columns in slot order."""
    found = [(int(m.group(1)), c) for c in df.columns if (m := _SLOT.match(c))]
    return [c for _, c in sorted(found)]


def slot_values(df: DataFrame, keys: Sequence[str], value: str = "popularity") -> DataFrame:
    """One row per input row and slot: the slot text read as an integer."""
    slots = slot_columns(df)
    arr = F.array(*[try_long(c) for c in slots])
    return df.select(*keys, F.posexplode(arr).alias("_pos", value)).select(
        *keys, (F.col("_pos") + 1).cast("int").alias("slot"), value
    )


def bucket_expressions(slots: Sequence[str], width: int) -> list[Column]:
    """Average of each consecutive block of ``width`` slots, with a fixed divisor.

    A null or non-numeric slot makes its bucket null.
    """
    if width <= 0 or len(slots) % width != 0:
        raise ValueError(f"{len(slots)} slots cannot be cut into buckets of width {width}")
    values = [try_long(c) for c in slots]
    return [
        (reduce(lambda a, b: a + b, values[i : i + width]) / F.lit(float(width)))
        for i in range(0, len(values), width)
    ]


def bucket_average(
    df: DataFrame,
    keys: Sequence[str],
    width: int,
    bucket: str = "bucket",
    value: str = "avg_popularity",
) -> DataFrame:
    """One row per input row and bucket: the bucket's average slot value."""
    exprs = bucket_expressions(slot_columns(df), width)
    return df.select(*keys, F.posexplode(F.array(*exprs)).alias("_pos", value)).select(
        *keys, (F.col("_pos") + 1).cast("int").alias(bucket), value
    )


def wide_bucket_columns(df: DataFrame, width: int, unit: str) -> list[Column]:
    """Bucket averages as columns named like ``hour(1.0)``."""
    exprs = bucket_expressions(slot_columns(df), width)
    return [e.alias(f"{unit}({float(i + 1)})") for i, e in enumerate(exprs)]


def unbroken_runs(df: DataFrame, by: str, position: str, block: int = 1440) -> DataFrame:
    """Longest runs of consecutive whole numbers ``position`` per ``by``: (by, first, last).

    Repeated rows and row order don't matter. Runs are found within blocks of
    ``block`` positions; only those that touch the edge of a block, two per
    block at most, are then joined across blocks. A group's positions thus never meet in one task.
    """
    at = F.col(position)
    placed = df.select(by, at, F.floor(at / block).alias("_block"))
    # Within a run, a position and its rank rise together.
    run = at - F.dense_rank().over(Window.partitionBy(by, "_block").orderBy(at))
    within = placed.withColumn("_run", run).groupBy(by, "_block", "_run").agg(F.min(at).alias("first"), F.max(at).alias("last"))
    touches = (F.pmod("first", F.lit(block)) == 0) | (F.pmod("last", F.lit(block)) == block - 1)
    order = Window.partitionBy(by).orderBy("first")
    begins = F.when(F.col("first") == F.lag("last").over(order) + 1, 0).otherwise(1)
    joined = (
        within.where(touches).withColumn("_begins", begins).withColumn("_run", F.sum("_begins").over(order))
        .groupBy(by, "_run").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    )
    return within.where(~touches).select(by, "first", "last").unionByName(joined.select(by, "first", "last"))
