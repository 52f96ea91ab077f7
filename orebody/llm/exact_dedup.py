"""Exact duplicates against a history, through a minimal perfect hash of its digests.

The history's distinct digests are cut into small blocks by their first bytes.
Each block stores a minimal perfect hash: a slot number for every digest, no
slot free. A slot holds the full digest, the winning row's locator and the
number of rows. An arriving digest is looked up by one slot read and a byte
comparison, so a digest outside the history is never mistaken for a member.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIGEST_BYTES = 32
#: Pilots tried at once.
PILOTS = 32
ENTRY = "digest binary, winner bigint, copies bigint"
#: Stands for a missing key; smaller than any other.
NO_KEY = -(2**63)
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def normalised(text: Column) -> Column:
    """The text compared: A-Z in lower case, every other character as it is, null as empty."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)


def text_digest(text: Column) -> Column:
    """SHA-256 of the normalised text, 32 bytes."""
    return F.unhex(F.sha2(normalised(text), 256))


def _matrix(digests: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(digests), dtype=np.uint8).reshape(-1, DIGEST_BYTES)


def _words(rows: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(rows).view("<u8")


def _slot(words: np.ndarray, pilot: np.ndarray, n: int) -> np.ndarray:
    """The slot of digests with these pilots; a negative pilot names its slot outright."""
    mixed = (words[..., 2] + pilot.astype(np.uint64) * (words[..., 3] | np.uint64(1))) >> np.uint64(11)
    return np.where(pilot < 0, -pilot - 1, (mixed % np.uint64(n)).astype(np.int64))


def build_slots(digests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pilots and slots of a minimal perfect hash over distinct digests.

    Digests fall into groups of about two. The largest groups come first and
    each tries pilots until all its digests hit free slots; a lone digest takes
    the next free slot, which its pilot then names.
    """
    n, words = len(digests), _words(digests)
    group = (words[:, 1] % np.uint64(max(1, n // 2))).astype(np.int64)
    order = np.argsort(group, kind="stable")
    starts = np.flatnonzero(np.r_[True, np.diff(group[order]) != 0])
    members = np.split(order, starts[1:])
    pilots, slots = np.zeros(max(1, n // 2), dtype=np.int64), np.zeros(n, dtype=np.int64)
    free = np.ones(n, dtype=bool)
    lone = [m for m in members if len(m) == 1]
    for m in sorted((m for m in members if len(m) > 1), key=len, reverse=True):
        first = 0
        while True:
            tried = np.arange(first, first + PILOTS)[:, None]
            at = np.sort(_slot(words[m][None], tried, n), axis=1)
            fits = free[at].all(axis=1) & (np.diff(at, axis=1) > 0).all(axis=1)
            if fits.any():
                break
            first += PILOTS
        pilots[group[m[0]]] = first + int(fits.argmax())
        slots[m] = _slot(words[m], pilots[group[m]], n)
        free[slots[m]] = False
    for m, at in zip(lone, np.flatnonzero(free), strict=True):
        pilots[group[m[0]]], slots[m] = -at - 1, at
    return pilots, slots


def _build_block(block: pd.DataFrame) -> pd.DataFrame:
    pilots, slots = build_slots(_matrix(block["digest"]))
    held = block.iloc[np.argsort(slots)]
    return pd.DataFrame(
        {
            "block": [block["block"].iloc[0]],
            "pilots": [pilots.astype("<i8").tobytes()],
            "digests": [b"".join(held["digest"])],
            "winners": [held["winner"].to_numpy("<i8").tobytes()],
            "copies": [held["copies"].to_numpy("<i8").tobytes()],
        }
    )


def _merge_block(arrivals: pd.DataFrame, index: pd.DataFrame) -> pd.DataFrame:
    """The entries of one block after its arrivals: members join their slot, others form groups of their own."""
    if index.empty:
        return arrivals[["digest", "winner", "copies"]]
    row = index.iloc[0]
    pilots, digests = np.frombuffer(row["pilots"], "<i8"), np.frombuffer(row["digests"], np.uint8)
    digests = digests.reshape(-1, DIGEST_BYTES)
    winners, copies = np.frombuffer(row["winners"], "<i8").copy(), np.frombuffer(row["copies"], "<i8").copy()
    strangers = arrivals
    if len(arrivals):
        asked = _matrix(arrivals["digest"])
        words = _words(asked)
        slot = _slot(words, pilots[(words[:, 1] % np.uint64(len(pilots))).astype(np.int64)], len(digests))
        member = (digests[slot] == asked).all(axis=1)
        at = slot[member]
        winners[at] = np.maximum(winners[at], arrivals["winner"].to_numpy()[member])
        copies[at] += arrivals["copies"].to_numpy()[member]
        strangers = arrivals[~member]
    held = pd.DataFrame({"digest": [d.tobytes() for d in digests], "winner": winners, "copies": copies})
    return pd.concat([held, strangers[["digest", "winner", "copies"]]])


def entries(df: DataFrame, digest: str, locator: str) -> DataFrame:
    """One entry per distinct digest: its largest locator (the winner) and number of rows."""
    return df.groupBy(F.col(digest).alias("digest")).agg(
        F.coalesce(F.max(locator), F.lit(NO_KEY)).alias("winner"), F.count(F.lit(1)).alias("copies")
    )


def _blocked(df: DataFrame, n_blocks: int) -> DataFrame:
    return df.withColumn("block", F.pmod(F.conv(F.hex(F.substring("digest", 1, 7)), 16, 10).cast("bigint"), F.lit(n_blocks)))


def merge_into_history(history: DataFrame, arrivals: DataFrame, block_rows: int = 1024) -> DataFrame:
    """Entries (digest, winner, copies) of ``history`` after ``arrivals``, both as ``entries`` returns them.

    The result is the next run's history. Blocks hold about ``block_rows``
    digests of the larger side. Rows were counted per digest before, so a text with any number
    of copies is one entry here. Either side may be empty.
    """
    n_blocks = max(1, -(-max(history.count(), arrivals.count()) // block_rows))
    index = (
        _blocked(history, n_blocks)
        .groupBy("block")
        .applyInPandas(_build_block, "block bigint, pilots binary, digests binary, winners binary, copies binary")
    )
    return _blocked(arrivals, n_blocks).groupBy("block").cogroup(index.groupBy("block")).applyInPandas(_merge_block, ENTRY)


def _merged(rows: DataFrame) -> DataFrame:
    """Entries of all rows (_digest, _key): those up to the mean key are the history, the others arrive."""
    cut = rows.agg(F.avg("_key")).first()[0] or 0.0
    early = F.coalesce(F.col("_key") <= F.lit(cut), F.lit(False))
    return merge_into_history(entries(rows.where(early), "_digest", "_key"), entries(rows.where(~early), "_digest", "_key"))


def mark_exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row's group of equal texts: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal if identical after lower-casing A-Z; null counts as empty.
    The row with the largest key stays. Rows up to the mean key form the
    history and later ones arrive; where this cut lies doesn't change the
    result. Rows without a key count in their group but only stay (with a
    null ``keep_id``) where no row of it has a key. Of rows that repeat the
    staying key, all are marked as kept, as nothing tells them apart.
    """
    rows = docs.select(F.col(key).cast("bigint").alias("doc_id"), text_digest(F.col(text)).alias("digest"))
    merged = _merged(rows.select(F.col("digest").alias("_digest"), F.col("doc_id").alias("_key")))
    keep = F.when(F.col("winner") > NO_KEY, F.col("winner"))
    return rows.join(merged, "digest").select(
        "doc_id",
        keep.alias("keep_id"),
        F.col("copies").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts: the one with the largest key.

    Identical rows that share the key are reduced to one. All columns stay as
    they are; rows of a group without any key are reduced to one as well.
    """
    number = F.col(key).cast("bigint")
    rows = docs.select(F.struct("*").alias("record"), text_digest(F.col(text)).alias("_digest"), F.coalesce(number, F.lit(NO_KEY)).alias("_key"))
    winners = _merged(docs.select(text_digest(F.col(text)).alias("_digest"), number.alias("_key"))).select(
        F.col("digest").alias("_digest"), F.col("winner").alias("_key")
    )
    return rows.join(winners, ["_digest", "_key"]).dropDuplicates(["_digest", "_key"]).select("record.*")
