"""Forecast of an item's popularity after two days from its first day.

Popularity only grows and levels off, so what is learnt is how far it still
rises (as a logarithm), from how fast it rose through the first day. One linear
regression serves all platforms; it learns only from items published before a
given day.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orebody.functions.dates import day_key
from orebody.functions.numbers import try_long
from orebody.operators.series import DAY_WIDTH, slot_columns
from orebody.session import scratch_path, stage_table, table
from orebody.sources.sinks import write_csv

FIRST_FORECAST_DAY = "2016-05-01"
#: Slots of the first day at which the rise is measured.
MARKS = (12, 24, 36, 48, 60, 72)
PLATFORMS = ("Facenet", "Plusring", "Linkhub")
#: No item grows more than about 150-fold on its second day.
MOST_RISE = 5.0


def first_day_counts(rows: DataFrame) -> DataFrame:
    """platform, id_link, actual (the last slot) and ``counts``, the slots of the first day; text that is no number is null."""
    slots = slot_columns(rows)
    return rows.select("platform", "id_link", try_long(slots[-1]).alias("actual"), F.array(*map(try_long, slots[:DAY_WIDTH])).alias("counts"))


def rise_inputs(days: DataFrame) -> DataFrame:
    """``days`` (as ``first_day_counts``, and day) with ``level``, the logarithm of the last known count, and the model's ``inputs``.

    Rows without a count of 0 or more are left out.
    """

    def level_at(mark: Column) -> Column:
        known = F.filter(F.slice("counts", F.lit(1), mark), lambda count: count >= 0)
        return F.log1p(F.coalesce(F.try_element_at(known, F.lit(-1)), F.lit(0)).cast("double"))

    known = days.where(F.exists("counts", lambda count: count >= 0))
    levels = known.select("platform", "id_link", "day", "actual", F.transform(F.array(*map(F.lit, MARKS)), level_at).alias("logs"))
    rises = levels.withColumn("rises", F.transform(F.sequence(F.lit(1), F.lit(len(MARKS) - 1)), lambda i: F.get("logs", i) - F.get("logs", i - 1)))
    last, before = F.get("rises", F.lit(len(MARKS) - 2)), F.get("rises", F.lit(len(MARKS) - 3))
    # If each stretch rises by the same fraction of the one before, the second day adds this much.
    fraction = F.least(F.lit(0.95), F.greatest(F.lit(0.0), F.coalesce(F.try_divide(last, before), F.lit(0.0))))
    further = last * fraction * (1 - F.pow(fraction, F.lit(len(MARKS)))) / (1 - fraction)
    level = F.get("logs", F.lit(len(MARKS) - 1))
    inputs = [F.get("rises", F.lit(i)) for i in range(len(MARKS) - 1)]
    inputs += [further, last * last, last * fraction, F.exp(-level), last * F.exp(-level), *[(F.col("platform") == p).cast("double") for p in PLATFORMS]]
    return rises.select("platform", "id_link", "day", "actual", level.alias("level"), F.array(*inputs).alias("inputs"))


def forecast_popularity(slots: DataFrame, items: DataFrame, from_day: str = FIRST_FORECAST_DAY) -> DataFrame:
    """(platform, id_link, actual, forecast) of every row of ``slots`` whose item was published on ``from_day`` or later.

    Rows without any count on their first day give none, nor do items
    without a readable date. Without earlier items to learn from, the last known count is
    the forecast.
    """
    published = items.select("id_link", day_key("publish_date").alias("day")).where("day is not null").dropDuplicates(["id_link"])
    days = stage_table(first_day_counts(slots).join(published, "id_link"), "first-days")
    dated = stage_table(rise_inputs(days), "rises")
    earlier = dated.where((F.col("day") < from_day) & (F.col("actual") >= 0))
    later = dated.where(F.col("day") >= from_day)
    rise = F.lit(0.0)
    if not earlier.isEmpty():
        size = len(earlier.select("inputs").first()[0])
        columns = [F.get("inputs", F.lit(i)).alias(f"x{i}") for i in range(size)]
        learnt = earlier.select(*columns, (F.log1p(F.col("actual").cast("double")) - F.col("level")).alias("label"))
        assembled = VectorAssembler(inputCols=[f"x{i}" for i in range(size)], outputCol="features").transform(learnt)
        model = LinearRegression(regParam=1e-4, solver="normal").fit(assembled)
        terms = [F.get("inputs", F.lit(i)) * weight for i, weight in enumerate(model.coefficients.tolist())]
        rise = sum(terms, F.lit(model.intercept))
    bounded = F.least(F.lit(MOST_RISE), F.greatest(F.lit(0.0), rise))
    return later.select("platform", "id_link", "actual", F.expm1(F.col("level") + bounded).alias("forecast"))


def news_popularity_forecast_job(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Forecasts for the later items, learnt from the earlier ones, also written as CSV (by default in the shared folder)."""
    found = forecast_popularity(table(spark, data_dir, "popularity_slots"), table(spark, data_dir, "news_items"))
    forecasts = stage_table(found, "forecasts")
    write_csv(forecasts, out_path or scratch_path(spark, "forecasts-csv"))
    return forecasts
