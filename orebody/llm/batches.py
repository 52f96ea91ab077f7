"""How many rows Spark hands to Python at once."""

from __future__ import annotations

from pyspark.sql import SparkSession

ROWS = 1000


def small_batches(spark: SparkSession) -> None:
    """Hand long texts to Python in batches of ROWS rows for this session; the default of 10,000 needs ten times the memory."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS))
