"""The prefix tree of conversations: which openings they share, and what that saves.

Conversations are sorted by the digests of their turns, so those that share an
opening lie side by side. Within a block of sorted conversations, union-find
joins neighbours from the longest common opening down: each merge makes the
node where its components part. A block's forest then stands for itself, except for
the openings it shares with the blocks beside it. Those are few (the common opening
of two neighbours) and carry sums, which one grouping merges across all blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orebody.operators.joins import broadcast_if_small
from orebody.session import materialize, stage_table

DIGEST_BYTES = 32
NOTHING = hashlib.sha256().hexdigest()
NODE = "conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_chars bigint"
#: What a block knows of a node: ``opening`` and ``parent_opening`` only where other blocks share that node.
PART = NODE + ", ends_sha256 string, opening binary, parent_opening binary, ends string, place bigint"


def common_turns(a: bytes, b: bytes) -> int:
    """How many turns two conversations have in common from the start, by their joined digests."""
    low, high = 0, min(len(a), len(b)) // DIGEST_BYTES
    while low < high:
        middle = (low + high + 1) // 2
        # What lies before ``low`` is known to be equal.
        if a[low * DIGEST_BYTES : middle * DIGEST_BYTES] == b[low * DIGEST_BYTES : middle * DIGEST_BYTES]:
            low = middle
        else:
            high = middle - 1
    return low


def merge_neighbours(lengths: list[int], common: list[int], before: int) -> list[list]:
    """The nodes of sorted conversations as chains ``[first, last, top, bottom, children, parent]``.

    A chain holds the nodes from depth ``top`` to ``bottom`` that the same
    conversations ``first`` to ``last`` go through. ``children`` counts those of the
    bottom node and ``parent`` is the chain above (-1: none). ``common[i]``
    is what conversations i and i + 1 share, ``before`` what the first shares
    with the one before this block (-1: none); nodes begun there aren't counted as children again.
    """
    chains: list[list] = []
    group = list(range(len(lengths)))
    bottom, last, children = list(lengths), list(range(len(lengths))), [0] * len(lengths)
    waiting: list[list[int]] = [[] for _ in lengths]

    def find(i: int) -> int:
        while group[i] != i:
            group[i] = group[group[i]]
            i = group[i]
        return i

    def close(first: int, depth: int) -> None:
        """End the chain of a component below ``depth``, where it hangs from a new node."""
        for chain in waiting[first]:
            chains[chain][5] = len(chains)
        waiting[first] = [len(chains)]
        chains.append([first, last[first], depth + 1, bottom[first], children[first], -1])
        bottom[first], children[first] = depth, int(first > 0 or before <= depth)

    for i in sorted(range(len(common)), key=common.__getitem__, reverse=True):
        left, right = find(i), i + 1  # components are runs, named by their first row
        for side in (left, right):
            if bottom[side] > common[i]:
                close(side, common[i])
        group[right], last[left] = left, last[right]
        children[left] += children[right]
        if len(waiting[left]) < len(waiting[right]):
            waiting[left], waiting[right] = waiting[right], waiting[left]
        waiting[left] += waiting[right]
        waiting[right] = []
    close(0, -1)
    return chains


def _block_nodes(block: pd.DataFrame, before: int, after: int, place: int) -> pd.DataFrame:
    """All nodes of one block; ``before`` and ``after`` are the turns it shares with its neighbours (-1: none)."""
    ids, paths = block["conv_id"].to_numpy(np.int64), list(block["path"])
    lengths = [len(path) // DIGEST_BYTES for path in paths]
    common = [common_turns(a, b) for a, b in zip(paths, paths[1:])]
    #: Characters up to each depth, and those that each conversation shares with the one before it.
    chars = [np.concatenate(([0], np.cumsum(row, dtype=np.int64))) for row in block["chars"]]
    shared = np.concatenate(([0], np.cumsum([row[max(n, 0)] for row, n in zip(chars, [before, *common])], dtype=np.int64)))
    leaf = np.concatenate(([0], np.cumsum([n > c for n, c in zip(lengths, [*common, after])], dtype=np.int64)))
    chains = merge_neighbours(lengths, common, before)
    smallest = [int(ids[first : last + 1].min()) if last > first else int(ids[first]) for first, last, *_ in chains]

    def opening(row: int, depth: int, last: int) -> bytes | None:
        """Names a node that a neighbouring block shares."""
        if depth >= 0 and (row == 0 and depth <= before or last == len(ids) - 1 and depth <= after):
            return hashlib.sha256(paths[row][: depth * DIGEST_BYTES]).digest()
        return None

    rows = []
    for (first, last, top, bottom, children, parent), conv_id in zip(chains, smallest, strict=True):
        above = chains[parent] if parent >= 0 else (first, last)
        parent_id = smallest[parent] if parent >= 0 else None
        parent_name = opening(above[0], top - 1, above[1])
        for depth in range(top, bottom + 1):
            name, ends = opening(first, depth, last), ""
            begun = first > 0 or before < depth
            saved = shared[last + 1] - shared[first + begun] - (last - first + 1 - begun) * chars[first][max(depth - 1, 0)]
            if depth == bottom and lengths[first] == bottom:
                stop = first
                while stop <= last and lengths[stop] == bottom:
                    stop += 1
                ends = ",".join(map(str, ids[first:stop]))
            n_children = children if depth == bottom else int(first > 0 or before <= depth)
            digest = (hashlib.sha256(ends.encode()).hexdigest() if ends else NOTHING) if name is None else None
            known = None if parent_name else parent_id
            rows.append(
                (conv_id, depth, known, last - first + 1, n_children, leaf[last + 1] - leaf[first], saved)
                + (digest, name, parent_name, ends if name and ends else None, place)
            )
            parent_id, parent_name = conv_id, name
    made = pd.DataFrame(rows, columns=[field.split()[0] for field in PART.split(", ")])
    return made.astype({"parent_conv_id": "Int64"})


def _sorted_conversations(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row per conversation, sorted: conv_id, path (joined turn digests), chars per turn, part (its partition)."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    # The length keeps apart turns whose role and text only agree when joined.
    digest = F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256))
    turn = F.struct("turn", digest.alias("digest"), F.length(text).cast("bigint").alias("chars"))
    rows = turns.select(F.col("conv_id").cast("bigint").alias("conv_id"), turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("bigint").alias("conv_id")), allowMissingColumns=True)
    whole = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    path = F.unhex(F.array_join(F.transform("turns", lambda t: F.hex(t["digest"])), ""))
    listed = whole.select("conv_id", path.alias("path"), F.col("turns.chars").alias("chars"))
    n = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The id spreads copies of one conversation over partitions.
    ranged = listed.repartitionByRange(n, "path", "conv_id").sortWithinPartitions("path", "conv_id")
    return materialize(ranged.withColumn("part", F.spark_partition_id()))


def _shared_at_edges(rows: DataFrame) -> dict[int, tuple[int, int]]:
    """How many turns each partition shares with the one before and after it: two numbers per partition."""
    ends = rows.groupBy("part").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    following = ends.select("part", "last", F.lead("first").over(Window.orderBy("part")).alias("next"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            turns = [-1 if b is None else common_turns(a, b) for a, b in zip(batch["last"], batch["next"], strict=True)]
            yield pd.DataFrame({"part": batch["part"], "turns": turns})

    edges, before = {}, -1
    for part, after in sorted(map(tuple, following.mapInPandas(compare, "part int, turns bigint").collect())):
        edges[part], before = (before, after), after
    return edges


def _hash_in_order(parts: DataFrame) -> DataFrame:
    """SHA-256 of each opening's ``ends`` joined by commas in the order of ``place``; holds one piece at a time."""

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, running = None, None
        for batch in batches:
            done = []
            for opening, ends in zip(batch["opening"], batch["ends"], strict=True):
                if opening != current:
                    if running:
                        done.append((current, running.hexdigest()))
                    current, running = opening, hashlib.sha256(ends.encode())
                else:
                    running.update(b"," + ends.encode())
            yield pd.DataFrame(done, columns=["opening", "digest"])
        if running:
            yield pd.DataFrame([(current, running.hexdigest())], columns=["opening", "digest"])

    rows = parts.where("ends is not null").select("opening", "ends", "place")
    return rows.repartition("opening").sortWithinPartitions("opening", "place").mapInPandas(digest, "opening binary, digest string")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct opening of the conversations in ``turns`` (conv_id, turn, role, text), as a tree.

    A node at depth d is a sequence of d turns that some conversation begins
    with; the root has depth 0. Per node: ``conv_id`` (the smallest of its
    conversations), ``depth``, ``parent_conv_id`` (null for the root), ``n_convs``,
    ``n_children``, ``n_leaves`` (nodes without children in its subtree, itself
    included), ``saved_chars`` (characters that needn't be stored or read again
    if every node of its subtree is kept once) and ``ends_sha256`` (over the
    ids of the conversations that end there, ascending, joined by commas).

    Turns are ordered by ``turn``, nulls first; turns with equal numbers keep a
    fixed order of their content. Null roles and texts count as empty; rows without
    ``conv_id`` belong to no conversation; a repeated row is a repeated turn.
    Other columns are ignored. ``conversations`` may name further ids, which have no turns and end
    at the root. Without any conversation there are no nodes. One
    conversation's digests, 40 bytes a turn, are held in one row.
    """
    rows = _sorted_conversations(turns, conversations)
    edges = _shared_at_edges(rows)

    def nodes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block = None
        for following in batches:
            if not len(following):
                continue
            if block is None:
                part = int(following["part"].iloc[0])
                before, place = edges[part][0], part << 32
            else:
                after = common_turns(block["path"].iloc[-1], following["path"].iloc[0])
                yield _block_nodes(block, before, after, place)
                before, place = after, place + 1
            block = following
        if block is not None:
            yield _block_nodes(block, before, edges[part][1], place)

    found = stage_table(rows.mapInPandas(nodes, PART), "openings")
    own = [field.split()[0] for field in NODE.split(", ")]
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_chars")]
    parts = found.where("opening is not null")
    merged = parts.groupBy("opening", "depth").agg(F.min("conv_id").alias("conv_id"), F.first("parent_opening").alias("parent_opening"), *sums)
    merged = merged.join(_hash_in_order(parts), "opening", "left").withColumn("ends_sha256", F.coalesce("digest", F.lit(NOTHING)))
    whole = found.where("opening is null")
    parents = broadcast_if_small(merged.select(F.col("opening").alias("parent_opening"), F.col("conv_id").alias("above")))
    hanging = whole.where("parent_opening is not null").select(*own, "ends_sha256", "parent_opening").unionByName(
        merged.withColumn("parent_conv_id", F.lit(None).cast("bigint")).select(*own, "ends_sha256", "parent_opening")
    )
    placed = hanging.join(parents, "parent_opening", "left").withColumn("parent_conv_id", F.col("above"))
    return whole.where("parent_opening is null").select(*own, "ends_sha256").unionByName(placed.select(*own, "ends_sha256"))
