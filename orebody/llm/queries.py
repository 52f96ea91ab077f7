"""Corpus queries over the tables ``documents``, ``labels``, ``pages`` and ``embeddings``.

Each takes (spark, data_dir) and applies one operator to its whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orebody.llm import exact_dedup, html_text, ngram_join, packing, piece_encoding, quality, repeated_text, sharding, token_automaton, topk, url_filter
from orebody.llm.batches import small_batches
from orebody.session import table

#: Sites and sections whose pages are let in or kept out.
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
N_SHARDS = 40


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as SentencePiece ids, with the text that these give back."""
    small_batches(spark)
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = piece_encoding.encode_texts(table(spark, data_dir, "documents"), model)
    return encoded.withColumn("decoded", piece_encoding.decode_ids(F.col("ids"), model))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token pieces, each with its place in a training sequence."""
    small_batches(spark)
    return packing.pack_documents(table(spark, data_dir, "documents"), os.environ["TOKENIZER_DIR"])


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one that stays of its group of equal texts."""
    small_batches(spark)
    return exact_dedup.mark_exact_duplicates(table(spark, data_dir, "documents"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every web page."""
    small_batches(spark)
    found = html_text.main_text(table(spark, data_dir, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"), "n_shared")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents shuffled into 40 shards, with the shard each would have among 41."""
    placed = sharding.shuffle_into_shards(table(spark, data_dir, "documents"), "doc_id", "text", N_SHARDS)
    text = F.coalesce("record.text", F.lit(""))
    return placed.select(
        "record.doc_id",
        (F.octet_length(text) + 16).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        sharding.shard_of(F.col("record.doc_id"), N_SHARDS + 1, sharding.SEED).alias("grown_shard"),
    )


def similar_document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its class of near copies and the links that hold it there."""
    small_batches(spark)
    return ngram_join.similar_text_classes(table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learnt from the labels outside the held-out third."""
    small_batches(spark)
    docs = table(spark, data_dir, "documents")
    model = quality.train_quality(docs, table(spark, data_dir, "labels"))
    scored = quality.score_quality(docs.select("doc_id", "text"), model, score="score")
    return scored.select(
        "doc_id",
        quality.held_out("doc_id").alias("held_out"),
        "score",
        F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"),
    )


def unrepeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the strings that earlier documents hold."""
    small_batches(spark)
    cut = repeated_text.remove_repeated_text(table(spark, data_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is let in by the site rules."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(table(spark, data_dir, "pages"), rules)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector with all others, in whole numbers."""
    rows = table(spark, data_dir, "embeddings").where(topk.usable("embedding"))
    vectors = rows.select(F.col("vec_id").alias("id"), topk.quantised("embedding", 256).alias("v"))
    return topk.top_inner_products(vectors, vectors.where(F.col("id") % 50 == 0))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as byte-level BPE ids and back, each side with its digest."""
    small_batches(spark)
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoded = table(spark, data_dir, "documents").select("doc_id", token_automaton.encode_text(F.col("text"), vocabulary).alias("ids"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2(token_automaton.decode_ids(F.col("ids"), vocabulary), 256).alias("decoded_sha256"),
    )
