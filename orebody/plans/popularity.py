"""Popularity rollups from 144 twenty-minute slots stored as text.

Slots are read as integers; an hour averages 3 slots and a day 72, always
with that fixed divisor. A null or non-numeric slot makes its bucket null and
``-1`` (untracked) counts as it is. Every input row yields its own buckets, so
repeated rows and repeated ids are never merged or multiplied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orebody.operators.series import (
    DAY_WIDTH,
    HOUR_WIDTH,
    bucket_average,
    slot_columns,
    slot_values,
    wide_bucket_columns,
)
from orebody.session import stage_table, table
from orebody.sources.delimited import read_delimited
from orebody.sources.sinks import write_csv

KEYS = ["platform", "id_link"]


def _slots(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "popularity_slots")


def hourly(rows: DataFrame) -> DataFrame:
    return bucket_average(rows, KEYS, HOUR_WIDTH, bucket="hour")


def daily(rows: DataFrame) -> DataFrame:
    return bucket_average(rows, KEYS, DAY_WIDTH, bucket="day")


def rollup(rows: DataFrame) -> DataFrame:
    """Hourly and daily averages together, tagged by unit."""
    h = bucket_average(rows, KEYS, HOUR_WIDTH).withColumn("unit", F.lit("hour"))
    d = bucket_average(rows, KEYS, DAY_WIDTH).withColumn("unit", F.lit("day"))
    cols = ["platform", "id_link", "unit", "bucket", "avg_popularity"]
    return h.select(*cols).unionByName(d.select(*cols))


def wide(rows: DataFrame) -> DataFrame:
    """One row per input row with ``hour(1.0)``..``hour(48.0)`` and ``day(1.0)``, ``day(2.0)``."""
    return rows.select(
        "platform",
        "topic",
        F.col("id_link").cast("bigint").alias("id_link"),
        *wide_bucket_columns(rows, HOUR_WIDTH, "hour"),
        *wide_bucket_columns(rows, DAY_WIDTH, "day"),
    )


def popularity_slot_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """One numeric value per item row and slot."""
    return slot_values(_slots(spark, data_dir), KEYS)


def popularity_hourly_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average popularity per item row and hour (3 slots)."""
    return hourly(_slots(spark, data_dir))


def popularity_daily_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average popularity per item row and day (72 slots)."""
    return daily(_slots(spark, data_dir))


def popularity_wide_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly and daily averages in the wide layout, one column per bucket."""
    return wide(_slots(spark, data_dir))


def read_slot_files(spark: SparkSession, slots_dir: str) -> DataFrame:
    """The union of all per-platform, per-topic slot files of a folder, every cell text.

    Files sit either in ``platform=<P>/topic=<T>/`` folders or are named
    ``<Platform>_<Topic>.csv``; either way platform and topic become columns.
    """
    raw = read_delimited(spark, slots_dir)
    if "platform" not in raw.columns:
        name = F.col("_metadata.file_name")
        raw = raw.withColumn("platform", F.regexp_extract(name, r"^([^_]+)_([^.]+)\.", 1)).withColumn(
            "topic", F.regexp_extract(name, r"^([^_]+)_([^.]+)\.", 2)
        )
    slots = slot_columns(raw)
    return raw.select(
        F.col("platform").cast("string").alias("platform"),
        F.col("topic").cast("string").alias("topic"),
        F.col("id_link").cast("bigint").alias("id_link"),
        *[F.col(c).cast("string").alias(c) for c in slots],
    )


def wide_unit(rows: DataFrame, unit: str) -> DataFrame:
    """Averages per ``hour`` or ``day``, one column per bucket."""
    width = {"hour": HOUR_WIDTH, "day": DAY_WIDTH}[unit]
    return rows.select("platform", "id_link", *wide_bucket_columns(rows, width, unit))


def write_rollup(rows: DataFrame, out_dir: str) -> None:
    """Hourly and daily wide files, one folder per platform and unit."""
    for unit in ("hour", "day"):
        write_csv(wide_unit(rows, unit), f"{out_dir}/avg_popularity_per_{unit}", partition_by=["platform"])


def popularity_rollup_job(spark: SparkSession, slots_dir: str, out_dir: str) -> DataFrame:
    """Average popularity per hour and day from a folder of per-platform slot files.

    Writes ``avg_popularity_per_hour`` and ``avg_popularity_per_day`` with one
    folder per platform and returns the long rollup (one row per input row,
    unit and bucket). A slot count not divisible by 3 and 72 is rejected.
    """
    rows = stage_table(read_slot_files(spark, slots_dir), "slots")
    write_rollup(rows, out_dir)
    return rollup(rows)


# DuckDB statements over the raw ``popularity_slots`` table; tests compare the queries with them.

_LONG_CTE = r"""
WITH numbered AS (SELECT row_number() OVER () AS rid, * FROM popularity_slots),
u AS (
  SELECT * FROM numbered UNPIVOT INCLUDE NULLS (v FOR slot_name IN (COLUMNS('^ts[0-9]+$')))
),
l AS (
  SELECT platform, id_link, rid, CAST(substr(slot_name, 3) AS INT) AS slot,
    CASE WHEN regexp_full_match(trim(v), '[+-]?\d+') THEN TRY_CAST(trim(v) AS BIGINT) END AS popularity
  FROM u
)
"""

POPULARITY_SLOT_VALUES_SQL = _LONG_CTE + "SELECT platform, id_link, slot::INT AS slot, popularity FROM l"


def _bucket_sql(width: int, name: str) -> str:
    return _LONG_CTE + f"""
SELECT platform, id_link, ((slot - 1) // {width} + 1)::INT AS {name},
  CASE WHEN count(popularity) = {width} THEN sum(popularity)::DOUBLE / {width} END AS avg_popularity
FROM l GROUP BY platform, id_link, rid, (slot - 1) // {width}
"""


POPULARITY_HOURLY_AVERAGE_SQL = _bucket_sql(3, "hour")
POPULARITY_DAILY_AVERAGE_SQL = _bucket_sql(72, "day")
