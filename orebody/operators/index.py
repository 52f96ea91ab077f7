"""A global, gap-free 0-based index in the order of a unique key, without a single partition."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orebody.session import materialize

_PARTITION_SHIFT = 33  # monotonically_increasing_id keeps the partition index above bit 33


def with_dense_index(
    df: DataFrame,
    order_col: str,
    index_col: str = "index",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``index_col``: the 0-based position of each row when sorted by ``order_col``.

    ``order_col`` must be unique. Rows are range-partitioned and sorted within
    partitions; each row's id then encodes (partition, local position). The
    tagged rows are checkpointed so that the per-partition counts and the rows
    read the same data; the counts (one row per partition, a fixed small
    table) give cumulative offsets, which are broadcast back. No step funnels
    the data through one task.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, F.col(order_col)).sortWithinPartitions(order_col)
    tagged = materialize(ranged.withColumn("_mid", F.monotonically_increasing_id()))
    tagged = tagged.withColumn("_part", F.shiftright("_mid", _PARTITION_SHIFT)).withColumn(
        "_local", F.col("_mid") - F.shiftleft(F.col("_part"), _PARTITION_SHIFT)
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(index_col, (F.col("_offset") + F.col("_local")).cast("bigint"))
        .drop("_mid", "_part", "_local", "_offset")
    )
