"""Exactly-once running aggregates from Structured Streaming.

The aggregation runs in ``update`` mode: each micro-batch emits only the keys
whose values changed. ``foreachBatch`` writes those rows to their own
``updates/epoch=<batch id>`` folder, overwriting it, so a batch replayed after
a failure or restart rewrites the same folder instead of adding rows. The
current result is, for each key, its row from the latest epoch. No lateness
bound is set: the aggregates cover all time, so late rows always count.

``compact`` writes the current result as ``snapshots/upto=<epoch>``; readers
then combine the newest snapshot with the epochs after it, so reads stay
proportional to the result rather than to the stream's whole history.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def _updates(out_dir: str) -> str:
    return f"{out_dir.rstrip('/')}/updates"


def _snapshots(out_dir: str) -> str:
    return f"{out_dir.rstrip('/')}/snapshots"


def epoch_writer(out_dir: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch to ``out_dir/updates/epoch=<id>``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{_updates(out_dir)}/epoch={batch_id}")

    return write


def start_update_aggregation(
    aggregated: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start writing a streaming aggregate's updates; progress lives in ``checkpoint_dir``.

    With ``available_now`` the query processes everything that has arrived and
    stops; run it again later to pick up new files from where it left off.
    """
    writer = (
        aggregated.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(epoch_writer(out_dir))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _latest_snapshot(spark: SparkSession, out_dir: str) -> tuple[DataFrame | None, int]:
    try:
        snaps = spark.read.parquet(_snapshots(out_dir))
    except AnalysisException:
        return None, -1
    upto = snaps.agg(F.max("upto")).first()[0]
    return snaps.where(F.col("upto") == upto).drop("upto"), int(upto)


def latest_rows(spark: SparkSession, out_dir: str, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """The current aggregate: each key's values from the latest epoch that wrote it."""
    snapshot, upto = _latest_snapshot(spark, out_dir)
    try:
        updates = spark.read.parquet(_updates(out_dir)).where(F.col("epoch") > upto)
    except AnalysisException:
        updates = None
    parts = []
    if snapshot is not None:
        parts.append(snapshot.select(*keys, *values, F.lit(upto).alias("epoch")))
    if updates is not None:
        parts.append(updates.select(*keys, *values, F.col("epoch").cast("int").alias("epoch")))
    if not parts:
        raise ValueError(f"no results written under {out_dir}")
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("epoch")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def compact(spark: SparkSession, out_dir: str, keys: Sequence[str], values: Sequence[str]) -> int:
    """Write the current result as a snapshot up to the latest epoch; returns that epoch.

    Run it between stream runs. Earlier epochs stay on disk but are no longer read.
    """
    upto = spark.read.parquet(_updates(out_dir)).agg(F.max("epoch")).first()[0]
    current = latest_rows(spark, out_dir, keys, values)
    current.write.mode("overwrite").parquet(f"{_snapshots(out_dir)}/upto={int(upto)}")
    return int(upto)
