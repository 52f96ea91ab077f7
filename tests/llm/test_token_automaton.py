"""Byte-level BPE through the automaton against the public tokenizer."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from orebody.llm import queries, token_automaton
from pyspark.sql import functions as F


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_ids_equal_the_public_tokenizer(spark, vocabulary):
    made = random.Random(5)
    texts = ["", None, " " * 100_000, "a" * 50_000, "=-" * 9_000, "<|endoftext|>a <|endoftext|>", "don't\r\n\n\tstop  ", "é 日本語 \U0001f389 ՘ \U00010940x"]
    texts += ["".join(made.choice(letters) for _ in range(made.randrange(40))) for letters in ("ab -=.\n0é", "etaoinshr", "\x00\xa0  x'") for _ in range(400)]
    texts += texts[-3:]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("label", F.lit(1))
    encoded = docs.withColumn("ids", token_automaton.encode_text(F.col("text"), vocabulary))
    got = {r.doc_id: r for r in encoded.withColumn("back", token_automaton.decode_ids(F.col("ids"), vocabulary)).collect()}
    public = Tokenizer.from_file(vocabulary)
    for i, text in enumerate(texts):
        assert got[i].ids == public.encode(text or "", add_special_tokens=False).ids, repr(text)[:80]
        assert got[i].back == (text or "")


def test_latin_texts_split_alike():
    made = random.Random(6)
    texts = [f"a{chr(i)}a 1{chr(i)}1 .{chr(i)}. {chr(i)} {chr(i)}" for i in range(0x2B0)]
    texts += ["".join(made.choice(" \n'strevmld1²._é\x85\x1c") for _ in range(60)) for _ in range(500)]
    for text in texts:
        assert token_automaton.LATIN_WORDS.findall(text) == token_automaton.WORDS.findall(text), repr(text)


def test_repeated_letters_merge_from_the_left():
    labels = {0: b"a", 1: b"b", 2: b"aa", 3: b"aab", 4: b"ab"}
    automaton = token_automaton.TokenAutomaton(labels, [(0, 0, 2), (2, 1, 3), (0, 1, 4)])
    assert automaton.encode(b"aaaab") == (2, 3)
    assert automaton.encode(b"aaaaab") == (2, 2, 4)
    assert not automaton.reads(0, 2) and automaton.reads(2, 0)


def test_broken_characters_and_empty_tables(spark, vocabulary):
    ids = spark.createDataFrame([([0, 447],), ([],), (None,)], "ids array<int>")
    public = Tokenizer.from_file(vocabulary)
    got = [r[0] for r in ids.select(token_automaton.decode_ids(F.col("ids"), vocabulary)).collect()]
    assert got == [public.decode([0, 447], skip_special_tokens=False), "", ""]
    assert ids.limit(0).select(token_automaton.encode_text(F.lit("x"), vocabulary)).count() == 0


def test_whole_documents_come_back(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    want = {r.doc_id: r.digest for r in docs.select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest")).collect()}
    assert {r.doc_id: r.decoded_sha256 for r in queries.token_round_trip(spark, folder).collect()} == want


def test_lists_of_one_batch_are_kept_apart(spark, vocabulary):
    text = F.when(F.col("id") % 3 > 0, F.repeat(F.lit("ab "), F.col("id").cast("int")))
    rows = spark.range(0, 12, 1, 1).select("id", text.alias("text"))
    ids = F.when(F.col("id") % 4 > 0, token_automaton.encode_text(F.col("text"), vocabulary))
    got = rows.select("id", token_automaton.decode_ids(ids, vocabulary)).collect()
    assert [r[1] for r in got] == ["ab " * i if i % 3 and i % 4 else "" for i in range(12)]
