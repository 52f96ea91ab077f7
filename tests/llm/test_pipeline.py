"""The corpus pipeline over small made-up documents, stage by stage."""

from __future__ import annotations

import datetime
import random

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")

EXTRA = "id long, quality string, _key string, _digest binary, _gone boolean, record int, at timestamp"
SCHEMA = f"doc_id long, text string, n_chars int, {EXTRA}"


def documents() -> dict[int, str]:
    made = random.Random(6)
    words = ["".join(made.choices("abcdefgh", k=made.randint(2, 8))) for _ in range(400)]
    texts = {i: " ".join(made.choices(words, k=60 + i)) + "." for i in range(1, 13)}
    texts[20] = texts[3].upper()  # an exact copy but for case
    texts[21] = texts[4] + " more"  # a near copy
    texts[22] = " ".join(made.choices(words, k=50)) + " " + texts[5] + " " + " ".join(made.choices(words, k=90))  # a shared passage
    return texts


def test_stages_keep_columns_and_do_their_work(spark, tmp_path):
    texts, at = documents(), datetime.datetime(2024, 5, 6, 7, 8, 9, 123456)
    rows = [(i, t, len(t), i * 7, "x", None, b"\x00\xff", i % 2 == 0, 3, at) for i, t in texts.items()]
    rows += [(30 + i, "||| 0 ||| 1 |||" * 9, 135, 0, None, "k", None, None, 1, None) for i in range(8)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i < 30)) for i, *_ in rows] * 40
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    docs, kept, given = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}, {r[0]: r[3:] for r in rows}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, str(tmp_path))
        assert left.columns == docs.columns
        docs = corpus_pipeline.stage_table(left, name)
        found = docs.collect()
        kept[name] = {r.doc_id: r.text for r in found}
        assert all(tuple(bytes(x) if isinstance(x, bytearray) else x for x in r[3:]) == given[r.doc_id] for r in found)
    assert set(kept["quality"]) == set(texts)
    assert set(kept["equal_texts"]) == set(texts) - {3}
    assert set(kept["similar_texts"]) == set(texts) - {3, 21}
    last = kept["repeated_passages"]
    assert len(last[22]) < len(texts[22]) - len(texts[5]) + 5 and last[5] == texts[5]
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == set(last)


def test_empty_documents_pass_through(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
