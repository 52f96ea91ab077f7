"""From raw documents to packed training sequences, in five stages.

``STAGES`` lists them in order. Each function takes the documents that the stage
before kept; all but the last return the columns of ``documents``. Documents
may hold nulls in any column, repeated rows and empty texts; an empty table
passes through every stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orebody.llm import exact_dedup, ngram_join, packing, quality, repeated_text
from orebody.llm.batches import small_batches
from orebody.session import stage_table, table


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    small_batches(spark)
    model = quality.train_quality(docs, table(spark, sf_dir, "labels"))
    records = docs.select(F.struct("*").alias("record"), "text")
    return quality.score_quality(records, model, score="score").where("score >= 0.5").select("record.*")


def drop_equal_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    small_batches(spark)
    return exact_dedup.drop_exact_duplicates(docs)


def drop_similar_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near copies: the one with the smallest id."""
    small_batches(spark)
    return ngram_join.drop_similar_texts(docs)


def cut_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the passages that an earlier document holds out of every text."""
    small_batches(spark)
    return repeated_text.cut_repeated_text(docs, length="n_chars")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and place them in sequences of at most 1024 ids."""
    small_batches(spark)
    return packing.pack_documents(docs, os.environ["TOKENIZER_DIR"], keep_ids=True)


STAGES = [
    ("quality", keep_good_texts),
    ("equal_texts", drop_equal_texts),
    ("similar_texts", drop_similar_texts),
    ("repeated_passages", cut_repeated_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, writing what each but the last keeps."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stage_table(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
