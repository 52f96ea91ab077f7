"""SentencePiece encoding and decoding as relational operations.

Texts are packed into blocks and cut into words wherever no piece holds both
neighbours. Every distinct word is encoded once, however many blocks hold it: its
substrings, up to the longest piece, join the piece table; the matches are the
edges of the word's lattice. One fold over a word's edges then picks the path,
and the ids go back to the blocks that asked for the word. Questions and answers
move as one row for each block and bucket of words, texts once and compressed. The vocabularies supported are byte-pair ones, whose path is
not that of the best total score but that of the merges in order of rank: an
edge is taken if both its ends are still cuts, and it removes the cuts inside.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = "▁"
#: Bytes of text that share one list of encoded words.
BLOCK_BYTES = 8 << 20


def _model(path: str):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=path)


def piece_table(spark: SparkSession, model_path: str) -> DataFrame:
    """The ordinary pieces of a model: ``piece, rank, id``; a lower rank merges earlier."""
    model = _model(model_path)
    ids = range(model.vocab_size())
    rows = [(model.id_to_piece(i), -model.get_score(i), i) for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    return spark.createDataFrame(rows, "piece string, rank double, id int")


def encode_words(words: DataFrame, pieces: DataFrame, first_byte_id: int) -> DataFrame:
    """``word, bucket, ids`` for distinct, non-empty words, each in one bucket; characters without a piece become their UTF-8 bytes."""
    longest = pieces.agg(F.max(F.length("piece"))).first()[0] or 1
    parts = (
        words.select("word", "bucket", F.posexplode(F.split("word", "")).alias("i", "_"))
        .where("_ <> ''")
        .select("word", "bucket", "i", F.explode(F.sequence(F.lit(1), F.least(F.lit(longest), F.length("word") - F.col("i")))).alias("n"))
        .select("word", "bucket", "i", (F.col("i") + F.col("n")).alias("j"), F.substring("word", F.col("i") + 1, F.col("n")).alias("piece"))
    )
    # The vocabulary has a fixed size, tens of thousands of short pieces.
    edges = parts.join(F.broadcast(pieces), "piece", "left").where("id is not null or j = i + 1")
    lattice = edges.groupBy("word", "bucket").agg(F.sort_array(F.collect_list(F.struct("rank", "i", "j", "id"))).alias("edges"))

    # Edges of one character have no cut inside.
    longer = F.filter("edges", lambda e: e["j"] > e["i"] + 1)

    def take(cuts: Column, edge: Column) -> Column:
        inside = F.filter(cuts, lambda c: (c <= edge["i"]) | (c >= edge["j"]))
        return F.when(F.array_contains(cuts, edge["i"]) & F.array_contains(cuts, edge["j"]), inside).otherwise(cuts)

    path = lattice.select("word", "bucket", "edges", F.aggregate(longer, F.sequence(F.lit(0), F.length("word")), take).alias("cuts"))

    def ids_of(k: Column) -> Column:
        begin, end = F.element_at("cuts", k), F.element_at("cuts", k + 1)
        known = F.filter("edges", lambda e: (e["i"] == begin) & (e["j"] == end))[0]["id"]
        raw = F.hex(F.encode(F.substring("word", begin + 1, end - begin), "utf-8"))
        as_bytes = F.transform(
            F.sequence(F.lit(1), F.length(raw), F.lit(2)),
            lambda b: F.conv(F.substring(raw, b, 2), 16, 10).cast("int") + first_byte_id,
        )
        return F.when(known.isNotNull(), F.array(known)).otherwise(as_bytes)

    return path.select("word", "bucket", F.flatten(F.transform(F.sequence(F.lit(1), F.size("cuts") - 1), ids_of)).alias("ids"))


def _pair_codes(pieces: DataFrame) -> np.ndarray:
    """All pairs of neighbours inside the pieces as sorted numbers, and a last one above them."""
    # Two characters each, so a few thousand at most.
    pairs = {piece[i : i + 2] for (piece,) in pieces.select("piece").collect() for i in range(len(piece) - 1)}
    return np.array([*sorted(ord(a) << 21 | ord(b) for a, b in pairs), 1 << 62])


def _ends(sizes: np.ndarray) -> np.ndarray:
    return np.r_[0, np.cumsum(sizes, dtype=np.int64)]


def _after(first: str, texts: pa.Array) -> pa.Array:
    return pc.binary_join_element_wise(pa.scalar(first, texts.type), texts, pa.scalar("", texts.type))


def _end_to_end(texts: pa.Array) -> pa.Buffer:
    return pc.binary_join(pa.ListArray.from_arrays([0, len(texts)], texts), pa.scalar("", texts.type))[0].as_buffer()


def _words(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Texts as numbers of words, with each text's first and last place there, and the distinct words.

    Each word begins with the space before it; further spaces stay with the word after them.
    """
    plain = pc.replace_substring(pc.fill_null(texts.cast(pa.large_string()), "").combine_chunks(), SPACE, " ")
    spaced = pc.if_else(pc.equal(plain, ""), plain, _after(" ", plain))
    # SPACE is free now to mark where words begin. The first item of each list is what precedes the first word: nothing.
    wide = pc.match_substring(spaced, "  ")
    marked = pc.replace_substring_regex(spaced.filter(wide), " ( *)", rf"{SPACE}\1")
    lists = pc.split_pattern(pc.replace_with_mask(pc.replace_substring(spaced, " ", SPACE), wide, marked), SPACE)
    coded = lists.flatten().dictionary_encode()
    words = _after(SPACE, pc.replace_substring(coded.dictionary, " ", SPACE))
    ends = lists.offsets.to_numpy()
    return np.c_[ends[:-1] + 1, ends[1:]], coded.indices.to_numpy(), words


def _parts(words: pa.Array, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Words cut where two neighbours aren't in ``pairs``: as numbers of parts, with the words' ends (from 0), and the distinct parts."""
    joined = _end_to_end(words).to_pybytes()
    codes = np.frombuffer(joined.decode().encode("utf-32-le"), np.uint32).astype(np.int64)
    ends = _ends(pc.utf8_length(words).to_numpy())
    both = codes[:-1] << 21 | codes[1:]
    cut = np.ones(len(codes), bool)
    cut[1:] = pairs[np.searchsorted(pairs, both)] != both
    cut[ends[:-1]] = True
    begins = np.r_[np.flatnonzero(cut), len(codes)]
    places = _ends(1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF))
    parts = pa.LargeStringArray.from_buffers(len(begins) - 1, pa.py_buffer(places[begins]), pa.py_buffer(joined))
    coded = parts.dictionary_encode()
    return coded.indices.to_numpy(), np.searchsorted(begins, ends), coded.dictionary


def _dealt(parts: pa.Array, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The order of distinct parts by bucket and then by text, and their buckets in that order."""
    joined = memoryview(_end_to_end(parts))
    ends = _ends(pc.binary_length(parts).to_numpy()).tolist()
    buckets = np.fromiter((crc32(joined[a:b]) for a, b in pairwise(ends)), np.int64, len(parts)) % n_buckets
    by_text = pc.sort_indices(parts).to_numpy()
    order = by_text[np.argsort(buckets[by_text], kind="stable")]
    return order, buckets[order]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.Table]]:
    """The rows of one task in numbered blocks of about BLOCK_BYTES."""
    held, size, number = [], 0, TaskContext.get().partitionId() << 32
    for batch in batches:
        if held and size + batch.nbytes > BLOCK_BYTES:
            yield number, pa.Table.from_batches(held)
            held, size, number = [], 0, number + 1
        held.append(batch)
        size += batch.nbytes
    if held:
        yield number, pa.Table.from_batches(held)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block, texts in _blocks(batches):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, texts.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
            out.write_table(texts.combine_chunks())
        yield pa.RecordBatch.from_pydict({"block": pa.array([block]), "texts": pa.array([sink.getvalue().to_pybytes()])})


def _ask(pairs: np.ndarray, n_buckets: int):
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, texts in _blocks(batches):
            parts = _parts(_words(texts["text"])[2], pairs)[2]
            order, dealt = _dealt(parts, n_buckets)
            buckets, begins = np.unique(dealt, return_index=True)
            lists = pa.ListArray.from_arrays(np.r_[begins, len(order)].astype(np.int32), parts.take(pa.array(order)))
            # No part holds a plain space.
            words = pc.binary_join(lists, pa.scalar(" ", parts.type)).cast(pa.string())
            yield pa.RecordBatch.from_pydict({"block": pa.repeat(block, len(buckets)), "bucket": pa.array(buckets, pa.int32()), "words": words})

    return ask


def _joined(values: np.ndarray, ends: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of the lists in ``values``, divided by ``ends`` (from 0), those chosen, end to end, with their sizes."""
    starts = ends[chosen]
    sizes = ends[chosen + 1] - starts
    return values[np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())], sizes


def _answer(dtype: np.dtype):
    def answer(asked: pa.Table, encoded: pa.Table) -> pa.Table:
        """The ids of the words that each block asked one bucket for, in the same order: doubled, and one more at a word's end."""
        words = pc.split_pattern(asked["words"].combine_chunks(), " ")
        known = encoded["ids"].combine_chunks()
        chosen = pc.index_in(words.flatten(), value_set=encoded["word"].combine_chunks()).to_numpy()
        ids, sizes = _joined(known.flatten().to_numpy(), _ends(known.value_lengths().to_numpy()), chosen)
        ends = _ends(sizes)
        marked = (2 * ids).astype(dtype)
        marked[ends[1:] - 1] += 1
        by_block = (ends[words.offsets.to_numpy()] * dtype.itemsize).astype(np.int32)
        packed = pa.BinaryArray.from_buffers(pa.binary(), len(words), [None, pa.py_buffer(by_block), pa.py_buffer(marked)])
        return pa.table({"block": asked["block"], "bucket": asked["bucket"], "ids": packed})

    return answer


def _spell(pairs: np.ndarray, n_buckets: int, dtype: np.dtype):
    def spell(block: pa.Table, answers: pa.Table) -> pa.Table:
        """Texts as numbers of words, words as numbers of parts, parts as ids."""
        texts = pa.ipc.open_stream(block["texts"][0].as_buffer()).read_all()
        spans, in_text, words = _words(texts["text"])
        in_word, ends, parts = _parts(words, pairs)
        order, _ = _dealt(parts, n_buckets)
        places = np.empty_like(order)
        places[order] = np.arange(len(order))
        marked = np.frombuffer(b"".join(answers.sort_by("bucket")["ids"].to_pylist()), dtype)
        part_ids, sizes = _joined((marked >> 1).astype(np.int32), np.r_[0, np.flatnonzero(marked & 1) + 1], places[in_word])
        word_ends = _ends(sizes)[ends]
        ids = [_joined(part_ids, word_ends, in_text[begin:end])[0] for begin, end in spans]
        offsets = _ends([len(x) for x in ids]).astype(np.int32)
        return pa.table({"doc_id": texts["doc_id"], "ids": pa.ListArray.from_arrays(offsets, np.concatenate(ids))})

    return spell


def encode_texts(docs: DataFrame, model_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, ids``: each text's ids, the same as the model's own encoder gives.

    Null and empty texts have no ids. Repeated rows, keys and null keys are
    kept as they are. An empty table gives an empty one. Blocks are numbered by
    the place of their rows in ``docs``, so that must be a table read from files.
    """
    model = _model(model_path)
    pieces = piece_table(docs.sparkSession, model_path)
    pairs = _pair_codes(pieces)
    dtype = np.min_scalar_type(2 * model.vocab_size())
    # One task for each. A word becomes some fifty substrings, so tasks take half the usual share.
    n_buckets = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(key).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    blocks = rows.mapInArrow(_pack, "block bigint, texts binary")
    asked = rows.mapInArrow(_ask(pairs, n_buckets), "block bigint, bucket int, words string").repartitionById(n_buckets, "bucket")
    # The largest block keeps all columns, so that both uses share one shuffle.
    words = asked.select("block", "bucket", F.explode(F.split("words", " ")).alias("word"))
    distinct = words.groupBy("word", "bucket").agg(F.max("block").alias("block")).where("block >= 0").drop("block")
    encoded = encode_words(distinct, pieces, model.piece_to_id("<0x00>")).withColumnRenamed("bucket", "same_bucket")
    answers = asked.groupBy("bucket").cogroup(encoded.groupBy("same_bucket")).applyInArrow(_answer(dtype), "block bigint, bucket int, ids binary")
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(_spell(pairs, n_buckets, dtype), "doc_id bigint, ids array<int>")


def decode_ids(ids: Column, model_path: str) -> Column:
    """The text of an array of ids; control ids give nothing. Null stays null."""
    model = _model(model_path)

    def data(i: int) -> str:
        if model.is_byte(i):
            return model.id_to_piece(i)[3:5]
        return "" if model.is_control(i) or model.is_unknown(i) else model.id_to_piece(i).replace(SPACE, " ").encode().hex()

    # A constant of the vocabulary's fixed size: each id's bytes as hexadecimal digits.
    table = F.from_json(F.lit(json.dumps([data(i) for i in range(model.vocab_size())])), "array<string>")
    joined = F.decode(F.unhex(F.array_join(F.transform(ids, lambda i: F.element_at(table, i + 1)), "")), "utf-8")
    return F.when(F.substring(joined, 1, 1) == " ", F.substring(joined, 2, 2**31 - 1)).otherwise(joined)
