"""Packing of tokenised documents into fixed-length sequences.

Only the histogram of piece lengths is packed (shortest-pack-first histogram
packing): lengths are placed from the longest down, each into the emptiest
open pack that has room, and whole groups of equal packs are updated at once.
The pieces then join their place by length and rank, so nothing but the
histogram, one number per length, reaches the driver.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orebody.llm.token_automaton import encoding
from orebody.session import stage_table

CAPACITY = 1024
END_ID = 0
#: How the byte-level vocabulary splits text into words before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = "<|endoftext|>"
#: White space that the fast encoder can't take in one piece.
LONG_SPACE = re.compile(r"\s{100000}")
PIECE = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, part int, nth bigint"


def byte_bpe(tokenizer_dir: str):
    """The byte-level BPE encoder of ``byte_bpe_50k.json``, from the same vocabulary's faster rank file."""
    import tiktoken

    with open(os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={SPECIAL: len(ranks)})


def token_pieces(
    docs: DataFrame, tokenizer_dir: str, key: str = "doc_id", text: str = "text", keep_ids: bool = False
) -> DataFrame:
    """Each document's ids, closed by id 0 and cut every 1024 ids.

    A null text counts as empty and gives the closing id alone; repeated rows
    are packed as often as they occur; texts may have any length. ``nth`` counts
    the pieces of one length within their task ``part``. ``keep_ids`` adds the
    ids themselves as little-endian 16-bit numbers, which this vocabulary fits.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, seen, part = byte_bpe(tokenizer_dir), Counter(), TaskContext.get().partitionId()
        for batch in batches:
            rows = []
            for doc_id, content in zip(batch["doc_id"], batch["text"], strict=True):
                content = content or ""
                if len(content) > 100_000 and LONG_SPACE.search(content):
                    ids = encoding(os.path.join(tokenizer_dir, "byte_bpe_50k.json")).encode(content)
                elif SPECIAL in content:
                    ids = encoder.encode(content, allowed_special="all")
                else:
                    ids = encoder.encode_ordinary(content)
                ids = np.array([*ids, END_ID], dtype="<u4")
                for start in range(0, len(ids), CAPACITY):
                    piece = ids[start : start + CAPACITY]
                    data = piece.tobytes()
                    rows.append((doc_id, start, len(piece), zlib.crc32(data), len(ids), part, seen[len(piece)], piece.astype("<u2").tobytes()))
                    seen[len(piece)] += 1
            made = pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "part", "nth", "ids"])
            made["doc_id"] = made["doc_id"].astype("Int64")
            yield made if keep_ids else made.drop(columns="ids")

    rows = docs.select(F.col(key).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInPandas(cut, PIECE + ", ids binary" * keep_ids)


def pack_histogram(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[tuple[int, ...], int]]:
    """Packs as (lengths, how often), from the number of pieces of each length."""
    by_room: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            room = max((r for r, packs in by_room.items() if packs and r >= length), default=capacity)
            pack, times = by_room[room].pop() if by_room[room] else ((), left)
            used = min(times, left)
            if times > used:
                by_room[room].append((pack, times - used))
            by_room[room - length].append(((*pack, length), used))
            left -= used
    return [pack for packs in by_room.values() for pack in packs]


def _places(packs: list[tuple[tuple[int, ...], int]]) -> list[tuple[int, int, int, int, int]]:
    """Which ranks of a length go to which run of sequences: (length, first rank, end, first sequence, offset)."""
    next_rank, sequence, places = Counter(), 0, []
    for lengths, times in packs:
        offset = 0
        for length in lengths:
            places.append((length, next_rank[length], next_rank[length] + times, sequence, offset))
            next_rank[length] += times
            offset += length
        sequence += times
    return places


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: each piece's place in a sequence of at most ``capacity`` ids.

    ``pieces`` are those of ``token_pieces``, written once, so that every use
    sees the same ranks. Offsets leave no gap; sequence ids start at 0.
    """
    spark = pieces.sparkSession
    per_part = pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n"))
    counts = {r["length"]: r["n"] for r in per_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranks = per_part.select("part", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    schema = "to_length bigint, from_rank bigint, to_rank bigint, first_sequence bigint, offset bigint"
    places = spark.createDataFrame(_places(pack_histogram(counts, capacity)), schema)
    rank = F.col("earlier") + F.col("nth")
    placed = pieces.join(ranks, ["part", "length"]).join(
        F.broadcast(places),
        (F.col("length") == F.col("to_length")) & (rank >= F.col("from_rank")) & (rank < F.col("to_rank")),
    )
    kept = [c for c in pieces.columns if c not in ("part", "nth")]
    return placed.select(*kept, (F.col("first_sequence") + rank - F.col("from_rank")).alias("sequence_id"), "offset")


def pack_documents(docs: DataFrame, tokenizer_dir: str, keep_ids: bool = False) -> DataFrame:
    """Documents as pieces placed in sequences of at most 1024 ids; an empty table gives none."""
    return pack_pieces(stage_table(token_pieces(docs, tokenizer_dir, keep_ids=keep_ids), "pieces"))
