"""Group shares and per-group sums and means."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def group_share(df: DataFrame, key: str, count: str = "articles") -> DataFrame:
    """Rows per ``key`` and their percentage of all rows; null keys form a group.

    The total is a scalar subquery (one row), so no join or global window.
    """
    total = df.agg(F.count(F.lit(1))).scalar()
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(count))
    return counts.withColumn("percentage", F.col(count) / total * 100)


def subgroup_share(
    df: DataFrame,
    key: str,
    subkey: str,
    count: str = "articles",
    group_count: str = "day_articles",
) -> DataFrame:
    """Rows per (key, subkey) and their percentage of the key's rows.

    Both are counted before they are shuffled, and the totals are joined to
    the pairs, so a key with most of the rows needs no task of its own. Null
    keys and subkeys form groups.
    """
    counts = df.groupBy(key, subkey).agg(F.count(F.lit(1)).alias(count))
    totals = df.groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias(group_count))
    return counts.join(totals, F.col(key).eqNullSafe(F.col("_key"))).select(
        key, subkey, count, group_count, (F.col(count) / F.col(group_count) * 100).alias("percentage")
    )


def group_sum_avg(df: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """Sums, then means, of the given columns per ``key``."""
    sums = [F.sum(F.col(c).cast("double")).alias(f"sum_{c}") for c in cols]
    avgs = [F.avg(F.col(c).cast("double")).alias(f"avg_{c}") for c in cols]
    return df.groupBy(key).agg(*sums, *avgs)
