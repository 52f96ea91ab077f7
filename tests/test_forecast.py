"""The popularity forecast against the last known count, and against leaks from later slots."""

from __future__ import annotations

import math

import pytest
from conftest import sf_dir
from pyspark.sql import functions as F

from orebody.plans.forecast import forecast_popularity, news_popularity_forecast_job
from orebody.session import table


def test_forecast_beats_the_last_count(spark):
    folder = sf_dir("sf0.1")
    rows = news_popularity_forecast_job(spark, folder).collect()
    slots = table(spark, folder, "popularity_slots")
    last = F.coalesce(*[F.when(F.expr(f"try_cast(ts{i} as bigint)") >= 0, F.expr(f"try_cast(ts{i} as bigint)")) for i in range(72, 0, -1)])
    days = table(spark, folder, "news_items").where("publish_date >= '2016-05-01'").select("id_link").distinct()
    naive = slots.join(days, "id_link").select(last.alias("last"), F.expr("try_cast(ts144 as bigint)").alias("actual")).where("last is not null").collect()
    assert len(rows) == len(naive) > 1000

    def error(pairs):
        logs = [(math.log1p(f) - math.log1p(a)) ** 2 for f, a in pairs if a is not None and a >= 0]
        return math.sqrt(sum(logs) / len(logs))

    assert all(math.isfinite(r.forecast) and r.forecast >= 0 for r in rows)
    assert error((r.forecast, r.actual) for r in rows) < 0.8 * error((r["last"], r.actual) for r in naive)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_later_slots_and_items_are_never_used(spark, scale):
    slots, items = (table(spark, sf_dir(scale), name) for name in ("popularity_slots", "news_items"))
    late = items.where("publish_date >= '2016-05-01'").select("id_link", F.lit(True).alias("late")).distinct()
    hidden = slots.join(late, "id_link", "left").select("platform", "topic", "id_link", *[f"ts{i}" for i in range(1, 73)], *[F.when(F.col("late"), "7").otherwise(F.col(f"ts{i}")).alias(f"ts{i}") for i in range(73, 145)])
    seen, blind = ([(r.platform, r.id_link, round(r.forecast, 6)) for r in forecast_popularity(s, items).collect()] for s in (slots, hidden))
    assert sorted(seen) == sorted(blind)
    assert forecast_popularity(slots, items, "1990-01-01").count() >= len(seen)
