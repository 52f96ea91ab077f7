"""Removal of byte strings that an earlier document already holds.

A full sort of all suffixes would move several times ten bytes for every byte of
text. This follows its plan on a sample instead. A difference cover guarantees
that two equal strings hold a sampled position at the same distance; here the
text itself chooses the positions (the smallest hash of each window), which
needs far fewer of them:

1. sample every document, sort the samples and name those that other documents
   share; a repeated string always holds a shared sample;
2. merge in the remaining suffixes, but only those that start a string with a
   shared sample, and sort them by their first ``WIDTH`` bytes;
3. compare neighbours: equal ones with a smaller document before them go.

Texts travel in blocks of bounded size, and so do the sorted keys. A block
sends each key once, however often its documents repeat it.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orebody.session import materialize, scratch_path

#: Length in bytes of the strings compared, and of the samples inside them.
WIDTH, SAMPLE = 50, 24
BLOCK_BYTES = 1 << 20
#: Bytes hashed at once; a hash takes eight times the room of its text.
SLICE = 1 << 16
LAST = np.iinfo(np.int64).max
#: Other columns travel as JSON; times keep their microseconds.
TIMES = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
TEXTS = "block bigint, ids binary, sizes binary, text binary, carry array<string>"
KEYS = "bucket int, block bigint, keys binary, docs binary, first_doc bigint"
SAMPLED, STARTS = 1, 2
ANSWERS = "block bigint, round int, bucket int, answers binary"
#: Bits of an answer: another block holds the key; one with a smaller document does.
ELSEWHERE, EARLIER = 1, 2


def _mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A hash of two neighbouring stretches from theirs."""
    out = a * np.uint64(0x9E3779B97F4A7C15)
    out ^= out >> np.uint64(32)
    out += b
    out *= np.uint64(0xD6E8FEB86659FD93)
    out ^= out >> np.uint64(29)
    return out


def window_hashes(data: np.ndarray, whole: bool) -> np.ndarray:
    """Hashes of the strings of SAMPLE bytes, or of WIDTH bytes if ``whole``, that start at each byte, as far as they fit."""
    one = data.astype(np.uint64) + np.uint64(1)
    two = _mixed(one[:-1], one[1:])
    four = _mixed(two[:-2], two[2:])
    eight = _mixed(four[:-4], four[4:])
    sixteen = _mixed(eight[:-8], eight[8:])
    sample = _mixed(sixteen[:-8], eight[16:])
    return _mixed(_mixed(sample[:-24], sample[24:])[:-2], two[48:]) if whole else sample


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbours."""
    done = 1
    while 2 * done <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    return np.minimum(values[: len(values) - (width - done)], values[width - done :]) if done < width else values


@lru_cache(maxsize=8)
def bucket_edges(n_buckets: int, least_of: int) -> np.ndarray:
    """Where to cut the range of 64-bit hashes into buckets of equal expected size.

    Hashes that are the least of ``least_of`` neighbours crowd at the lower end:
    one with a share ``r`` of the range above it is the least of some window with
    probability ``w r^(w-1) - (w-1) r^w``, which is summed up here.
    """
    place = np.linspace(0, 1, 1 << 16) ** 2
    above = 1 - place
    share = (1 - above**least_of - (least_of - 1) / (least_of + 1) * (1 - above ** (least_of + 1))) * (least_of + 1) / 2
    return (np.interp(np.arange(1, n_buckets) / n_buckets, share, place) * 2.0**64).astype(np.uint64)


def _planes(values: np.ndarray) -> bytes:
    """64-bit numbers byte by byte, compressed: the upper bytes of small numbers shrink to nothing."""
    return zstandard.compress(values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _unplanes(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1).T).view("<u8").ravel()


class Sorted:
    """Keys of one block in order: distinct ``keys``, the least and greatest document of each, and each input's place."""

    def __init__(self, keys: np.ndarray, docs: np.ndarray):
        order = np.argsort(keys)
        keys, docs = keys[order], docs[order]
        first = np.r_[True, keys[1:] != keys[:-1]][: len(keys)]
        starts = np.flatnonzero(first)
        self.keys = keys[starts]
        self.least = np.minimum.reduceat(docs, starts) if len(keys) else docs
        self.greatest = np.maximum.reduceat(docs, starts) if len(keys) else docs
        self.place = np.empty(len(keys), dtype=np.int64)
        self.place[order] = np.cumsum(first) - 1

    def rows(self, block: int, docs: np.ndarray, n_buckets: int, least_of: int = 1) -> pd.DataFrame:
        """The keys as one row for each bucket.

        Buckets are ranges of keys that hold about equally many; ``least_of`` is that of ``bucket_edges``.
        """
        inner = np.searchsorted(self.keys, bucket_edges(n_buckets, least_of))
        cuts = np.r_[0, inner, len(self.keys)]
        first = int(docs.min()) if len(docs) else 0  # a block's documents are mostly close to each other
        rows = [
            (b, block, _planes(np.diff(self.keys[i:j], prepend=np.uint64(0))), _planes(docs[i:j] - first), first)
            for b, (i, j) in enumerate(zip(cuts[:-1], cuts[1:], strict=True))
            if i < j
        ]
        return pd.DataFrame(rows, columns=["bucket", "block", "keys", "docs", "first_doc"])


class Block:
    """The texts of one block end to end, with what is known of every string of WIDTH bytes that starts in them."""

    def __init__(self, row, spare_bits: int) -> None:
        self.number = int(row.block)
        self.ids, self.sizes = np.frombuffer(row.ids, "<i8"), np.frombuffer(row.sizes, "<i8")
        raw = zstandard.decompress(row.text, max_output_size=int(self.sizes.sum()) + WIDTH)
        self.data = np.frombuffer(raw, np.uint8)  # ends with WIDTH bytes more, so that every start has a hash
        self.ends = np.cumsum(self.sizes)
        self.begins = self.ends - self.sizes
        self.carry = row.carry
        length = int(self.ends[-1])
        least = np.empty(length, dtype=np.uint64)
        for start in range(0, length, SLICE):
            samples = window_hashes(self.data[start : min(start + SLICE, length) + WIDTH], whole=False)
            least[start : start + SLICE] = sliding_least(samples, WIDTH - SAMPLE + 1)[: length - start][:SLICE]
        doc = np.repeat(np.arange(len(self.ids), dtype=np.int32), self.sizes)
        fits = np.arange(length) + WIDTH <= self.ends[doc]
        # Neighbouring starts mostly share their sample: runs of them are judged as one.
        changed = np.r_[True, (least[1:] != least[:-1]) | (doc[1:] != doc[:-1]) | (fits[1:] != fits[:-1])][:length]
        self.run_starts = np.flatnonzero(changed)
        self.run_ends = np.r_[self.run_starts[1:], length]
        kept = fits[self.run_starts]
        self.run_starts, self.run_ends = self.run_starts[kept], self.run_ends[kept]
        self.run_docs = doc[self.run_starts]
        # Two different samples may look alike: that only costs a needless comparison later.
        named = least[self.run_starts] >> np.uint64(spare_bits) << np.uint64(spare_bits)
        self.samples = Sorted(named, self.ids[self.run_docs])
        whole = [int.from_bytes(hashlib.blake2b(self.text(i), digest_size=8).digest(), "little") for i in range(len(self.ids))]
        self.whole = Sorted(np.array(whole, dtype=np.uint64), self.ids)

    def text(self, i: int) -> bytes:
        return self.data[self.begins[i] : self.ends[i]].tobytes()

    def ask_samples(self, n_buckets: int) -> Iterator[pd.DataFrame]:
        """Whole texts are asked for in buckets of their own, below zero."""
        yield self.samples.rows(self.number, np.zeros(len(self.samples.keys), dtype=np.int64), n_buckets, WIDTH - SAMPLE + 1)
        yield self.whole.rows(self.number, self.whole.least, n_buckets).assign(bucket=lambda d: -1 - d["bucket"])

    def learn_samples(self, answers: pd.DataFrame) -> None:
        """Find the copies of earlier documents, and the strings that some other document may hold."""
        self.copy = self._earlier(self.whole, self.ids, _answers(answers[answers["bucket"] < 0], descending=True))
        known = _answers(answers[answers["bucket"] >= 0])
        shared = (known > 0) | (self.samples.least != self.samples.greatest)
        runs = shared[self.samples.place] & ~self.copy[self.run_docs]
        sizes = (self.run_ends - self.run_starts)[runs]
        before = np.cumsum(sizes) - sizes
        self.starts = np.repeat(self.run_starts[runs] - before, sizes) + np.arange(sizes.sum())
        self.start_docs = self.ids[np.repeat(self.run_docs[runs], sizes)]
        self.shared = Sorted(self._strings_at(self.starts), self.start_docs)

    def _strings_at(self, starts: np.ndarray) -> np.ndarray:
        """Hashes of the strings of WIDTH bytes at these places, which are in order."""
        strings = np.empty(len(starts), dtype=np.uint64)
        slices = np.arange(0, self.ends[-1] + SLICE, SLICE)
        for start, i, j in zip(slices, np.searchsorted(starts, slices), np.searchsorted(starts, slices + SLICE), strict=True):
            if i < j:
                strings[i:j] = window_hashes(self.data[start : start + SLICE + WIDTH], whole=True)[starts[i:j] - start]
        return strings

    @staticmethod
    def _earlier(keys: Sorted, docs: np.ndarray, answers: np.ndarray) -> np.ndarray:
        return (keys.least[keys.place] < docs) | ((answers & EARLIER) > 0)[keys.place]

    def removed(self, answers: pd.DataFrame) -> np.ndarray:
        """Which bytes go."""
        gone = self.starts[self._earlier(self.shared, self.start_docs, _answers(answers))]
        steps = np.zeros(len(self.data) + 1, dtype=np.int32)
        steps[gone] += 1
        steps[gone + WIDTH] -= 1
        covered = np.cumsum(steps)[: self.ends[-1]] > 0
        return covered | np.repeat(self.copy & (self.sizes >= WIDTH), self.sizes)


def _answers(rows: pd.DataFrame, descending: bool = False) -> np.ndarray:
    """A block's answers in the order of its keys."""
    ordered = rows.sort_values("bucket", ascending=not descending)["answers"]
    return np.frombuffer(b"".join(map(zstandard.decompress, ordered)), np.uint8)


def _answer(round_: int):
    def answer(rows: pd.DataFrame) -> pd.DataFrame:
        """For each key that blocks sent to this bucket, who else holds it."""
        parts = [np.cumsum(_unplanes(k), dtype=np.uint64) for k in rows["keys"]]
        docs = np.concatenate([_unplanes(d).view(np.int64) + f for d, f in zip(rows["docs"], rows["first_doc"], strict=True)])
        held = Sorted(np.concatenate(parts), docs)
        several = np.bincount(held.place, minlength=len(held.keys)) > 1
        codes = several[held.place] * ELSEWHERE + (held.least[held.place] < docs) * EARLIER
        cuts = np.cumsum([len(p) for p in parts])[:-1]
        answers = [zstandard.compress(c.tobytes(), 1) for c in np.split(codes.astype(np.uint8), cuts)]
        return pd.DataFrame({"block": rows["block"], "round": round_, "bucket": rows["bucket"], "answers": answers})

    return answer


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Texts of one task, packed into blocks; a longer text is a block of its own."""
    task, made = TaskContext.get().partitionId(), 0
    held: list[tuple[int, bytes, str]] = []
    size = 0

    def packed() -> pd.DataFrame:
        ids, texts, carry = zip(*held, strict=True)
        return pd.DataFrame(
            {
                "block": [(task << 32) + made],
                "ids": [np.array(ids, "<i8").tobytes()],
                "sizes": [np.array([len(t) for t in texts], "<i8").tobytes()],
                "text": [zstandard.compress(b"".join(texts) + bytes(WIDTH))],
                "carry": [list(carry)],
            }
        )

    for batch in batches:
        for doc_id, text, carry in zip(batch["doc_id"], batch["text"], batch["carry"], strict=True):
            if held and size + len(text) > BLOCK_BYTES:
                yield packed()
                held, size, made = [], 0, made + 1
            held.append((doc_id, bytes(text), carry))
            size += len(text)
    if held:
        yield packed()


def remove_repeated_text(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document without the bytes of strings that a document with a smaller key holds too.

    A byte goes if any string of 50 bytes over it also starts in a document
    with a smaller key, judged on the texts as given. Returns ``record`` (a JSON
    object of all columns but the text), ``doc_id``, ``kept`` (the bytes left,
    end to end), ``n_bytes``, ``n_removed`` and ``n_spans``, the number of
    unbroken stretches removed. Null texts count as empty; null keys come after
    all others. Rows of equal keys don't remove each other's text. An empty
    table gives an empty one.
    """
    spark = docs.sparkSession
    others = [F.col(f"`{c}`") for c in docs.columns if c != text]
    rows = docs.select(
        F.coalesce(F.col(key).cast("bigint"), F.lit(int(LAST))).alias("doc_id"),
        F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"),
        F.to_json(F.struct(*others), TIMES).alias("carry"),
    )
    # Bucketed by block, the texts stay where they are while answers are brought to them.
    name = f"text_blocks_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    written = rows.mapInPandas(_blocks, TEXTS).write.bucketBy(buckets, "block").option("path", scratch_path(spark, "text-blocks"))
    written.option("compression", "none").saveAsTable(name)
    texts = spark.table(name)
    n_blocks = texts.count()
    n_buckets = max(1, n_blocks // 4)
    # Samples keep ten bits more than it takes to number every byte: one in many thousands looks like another.
    spare_bits = max(0, 64 - 10 - (n_blocks * BLOCK_BYTES).bit_length())

    def ask_samples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                yield from Block(row, spare_bits).ask_samples(n_buckets)

    def ask_strings(block: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        own = Block(next(block.itertuples()), spare_bits)
        own.learn_samples(answers)
        return own.shared.rows(own.number, own.shared.least, n_buckets)

    def cut(block: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        own = Block(next(block.itertuples()), spare_bits)
        own.learn_samples(answers[answers["round"] == SAMPLED])
        gone = own.removed(answers[answers["round"] == STARTS])
        out = []
        for i, (begin, end) in enumerate(zip(own.begins, own.ends, strict=True)):
            mask = gone[begin:end]
            spans = int(np.count_nonzero(mask[1:] & ~mask[:-1]) + (len(mask) > 0 and mask[0]))
            out.append((own.carry[i], own.ids[i], own.data[begin:end][~mask].tobytes(), len(mask), int(mask.sum()), spans))
        return pd.DataFrame(out, columns=["record", "doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    sampled = texts.select("block", "ids", "sizes", "text", F.array().cast("array<string>").alias("carry"))
    known = materialize(sampled.mapInPandas(ask_samples, KEYS).groupBy("bucket").applyInPandas(_answer(SAMPLED), ANSWERS))
    asked = sampled.groupBy("block").cogroup(known.groupBy("block")).applyInPandas(ask_strings, KEYS)
    found = materialize(asked.groupBy("bucket").applyInPandas(_answer(STARTS), ANSWERS))
    schema = "record string, doc_id bigint, kept binary, n_bytes bigint, n_removed bigint, n_spans bigint"
    done = texts.groupBy("block").cogroup(known.union(found).groupBy("block")).applyInPandas(cut, schema)
    return done.withColumn("doc_id", F.when(F.col("doc_id") != int(LAST), F.col("doc_id")))


def cut_repeated_text(docs: DataFrame, key: str = "doc_id", text: str = "text", length: str | None = None) -> DataFrame:
    """``docs`` with each text cut to what ``remove_repeated_text`` leaves of it.

    Bytes of characters that a cut goes through are dropped. ``length`` names a
    column of character counts to renew. Texts that nothing is left of stay, as
    empty ones; null texts become empty.
    """
    cut = remove_repeated_text(docs, key, text)

    @F.pandas_udf("string")
    def readable(kept: pd.Series) -> pd.Series:
        return kept.map(lambda data: data.decode("utf-8", "ignore"))

    others = StructType([field for field in docs.schema if field.name != text])
    record = F.from_json("record", others, TIMES)
    rows = cut.select(*[record[c].alias(c) for c in others.names], readable("kept").alias(text))
    if length in docs.columns:
        rows = rows.withColumn(length, F.length(text).cast(docs.schema[length].dataType))
    return rows.select(*docs.columns)
