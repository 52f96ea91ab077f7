"""Ranks within groups of any size, equal values sharing the mean of their ranks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orebody.session import materialize


def average_ranks(df: DataFrame, by: Sequence[str], value: str, rank: str = "rank", count: str | None = None) -> DataFrame:
    """(by, value, rank) for each distinct value of each group; rows count ``count`` times (default once).

    Values are counted first and the counts are dealt out by range, so that a
    large group spreads over many tasks. Each task sums its own counts; what
    lies before it comes from one total per task and group. Groups and values must not be null.
    """
    keys = list(by)
    n = F.sum(count) if count else F.count(F.lit(1))
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counted = df.groupBy(*keys, value).agg(n.alias("_n")).repartitionByRange(parts, *keys, value)
    placed = materialize(counted.withColumn("_part", F.spark_partition_id()))
    totals = placed.groupBy(*keys, "_part").agg(F.sum("_n").alias("_total"))
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select(*keys, "_part", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy(*keys, "_part").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    summed = placed.withColumn("_within", F.coalesce(F.sum("_n").over(within), F.lit(0)))
    place = F.col("_before") + F.col("_within") + (F.col("_n") + 1) / 2
    return summed.join(before, [*keys, "_part"]).select(*keys, value, place.alias(rank))


def rank_correlation(df: DataFrame, by: Sequence[str], x: str, y: str) -> DataFrame:
    """Spearman's coefficient of ``x`` and ``y`` per group: (by, n_rows, rank_correlation).

    Null for fewer than two rows or a constant series. Groups, ``x`` and ``y`` must not be null.
    """
    keys = list(by)
    pairs = materialize(df.groupBy(*keys, x, y).agg(F.count(F.lit(1)).alias("_n")))
    ranked = pairs.join(average_ranks(pairs, keys, x, "_x", "_n"), [*keys, x]).join(average_ranks(pairs, keys, y, "_y", "_n"), [*keys, y])
    # Ranks are taken from their mean, (n + 1) / 2, so that the sums stay exact for longer.
    sizes = pairs.groupBy(*keys).agg(F.sum("_n").alias("n_rows"))
    middle = (F.col("n_rows") + 1) / 2
    dx, dy = F.col("_x") - middle, F.col("_y") - middle
    sums = ranked.join(sizes, keys).groupBy(*keys, "n_rows").agg(
        F.sum(F.col("_n") * dx * dy).alias("_xy"), F.sum(F.col("_n") * dx * dx).alias("_xx"), F.sum(F.col("_n") * dy * dy).alias("_yy")
    )
    spread = F.sqrt("_xx") * F.sqrt("_yy")
    bounded = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("_xy") / spread))
    return sums.select(*keys, "n_rows", F.when(spread > 0, bounded).alias("rank_correlation"))
