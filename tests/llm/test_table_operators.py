"""Shards, URL lists and vector search on small made-up tables, against brute force."""

from __future__ import annotations

import numpy as np

from orebody.llm import sharding, topk, url_filter


def test_shards_hold_every_row_once(spark):
    made = [(i % 90, None if i % 7 == 0 else "x" * (i % 50), i) for i in range(300)] + [(None, "a", 1)]
    df = spark.createDataFrame(made, "doc_id long, text string, shard int")
    got = sharding.shuffle_into_shards(df, "doc_id", "text", 5, bucket_bytes=300).select("record.*", "shard", "slot").collect()
    assert sorted((tuple(r)[:3] for r in got), key=repr) == sorted(made, key=repr)
    places = {}
    for r in got:
        places.setdefault(r[3], []).append(r[4])
    assert all(sorted(slots) == list(range(len(slots))) for slots in places.values())
    grown = df.select("doc_id", sharding.shard_of(df.doc_id, 5, 1).alias("a"), sharding.shard_of(df.doc_id, 6, 1).alias("b")).collect()
    assert all(r.b in (r.a, 5) for r in grown) and any(r.b == 5 for r in grown)
    assert sharding.shuffle_into_shards(df.limit(0), "doc_id", "text", 5).count() == 0


def test_repeated_rows_spread_over_buckets(spark, monkeypatch):
    staged, stage = [], sharding.stage_table
    monkeypatch.setattr(sharding, "stage_table", lambda df, name: staged.append(stage(df, name)) or staged[-1])
    df = spark.range(1000).selectExpr("1L doc_id", "repeat('x', 84) text", "map('a', 1) more")
    got = sharding.shuffle_into_shards(df, "doc_id", "text", 1, bucket_bytes=10_000).collect()
    assert sorted(r.slot for r in got) == list(range(1000))
    sizes = [r["count"] for r in staged[0].groupBy("shard", "bucket").count().collect()]
    assert len(sizes) == 10 and max(sizes) < 200


def test_url_rules_equal_brute_force(spark):
    rules = [("org", "/", "allow"), ("a.org", "/x/", "block"), ("www.a.org", "/x/", "allow"), ("net", "/", "block")]
    hosts, paths = ["a.org", "WWW.a.org", "b.org", "c.net", "org.com", "xa.org"], ["", "/", "/x/1", "/y?q=/x/", "#/x/"]
    urls = [f"http://{h}{p}" for h in hosts for p in paths] + [None, "", "no scheme", "http://"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = url_filter.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert len(got) == len(urls)
    for r in got:
        fits = [x for x in rules if (r.host == x[0] or r.host.endswith("." + x[0])) and r.path.startswith(x[1])]
        best = max(fits, key=lambda x: len(x[0] + x[1]), default=(None, "", "allow"))
        assert (r.rule, r.verdict) == ((best[0] + best[1]) if best[0] else None, best[2]), r


def test_bloom_cascade_is_exact_with_crowded_filters(spark):
    keys = spark.range(3000).selectExpr("cast(id as string) key")
    cascade = url_filter.BloomCascade(keys.where("key % 3 = 0"), keys, bits_per_key=3)
    assert len(cascade.levels) > 2
    assert keys.where(cascade.contains(keys.key) != (keys.key % 3 == 0)).count() == 0


def test_top_products_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    v = rng.integers(-9, 9, (200, 8)).astype(float)
    v[50:90] = v[3]
    made = [(i, x.tolist()) for i, x in enumerate(v)]
    df = spark.createDataFrame([*made, (500, None), (501, [float("nan")] * 8), (502, [None] * 8)], "id long, v array<double>")
    usable = df.where(topk.usable("v"))
    got = topk.top_inner_products(usable, usable.where("id % 20 = 0"), pivots=6, block=64, query_block=4).collect()
    want = []
    for q in range(0, 200, 20):
        scores = v @ v[q]
        order = [i for i in np.lexsort((np.arange(200), -scores)) if i != q][:5]
        want += [(q, rank + 1, int(i), int(scores[i])) for rank, i in enumerate(order)]
    assert sorted(map(tuple, got)) == want
    assert topk.top_inner_products(usable.limit(0), usable.limit(0)).count() == 0
