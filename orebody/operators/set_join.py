"""Exact similarity join of sets: every pair with a Jaccard similarity of at least p percent.

Elements are ordered from the rarest to the most common. Two similar sets must
then share an element among their first few, so only sets that meet in such a
rare element, have fitting sizes and can still reach the needed overlap are
compared in full. A short bitmap of each set tells most unlike pairs apart before
they are moved. Equal sets are compared once for all their copies.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orebody.functions.hashing import jaccard
from orebody.operators.index import with_dense_index
from orebody.operators.joins import pairs_within_groups
from orebody.session import stage_table


#: Longs in a set's bitmap. With half as many, sets of some 400 elements fill it and can't be told apart at 50 percent.
BITMAP_LONGS = 16


def _bitmap(elements: str) -> list[Column]:
    """The set's elements modulo the bitmap's length, as the bits of ``BITMAP_LONGS`` longs."""

    def part(i: int) -> Column:
        own = F.filter(elements, lambda e: F.pmod(F.floor(e / 64), F.lit(BITMAP_LONGS)) == i)
        return F.aggregate(own, F.lit(0).cast("bigint"), lambda bits, e: bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(e, F.lit(64)).cast("int"))))

    return [part(i).alias(f"_b{i}") for i in range(BITMAP_LONGS)]


def rarity_ordered_sets(incidence: DataFrame, id_col: str, feature_col: str) -> DataFrame:
    """(id, elements): each id's distinct features as numbers, rare features first."""
    held = incidence.select(id_col, feature_col).distinct()
    counts = held.groupBy(feature_col).agg(F.count(F.lit(1)).alias("_n"))
    ranked = with_dense_index(counts.select(feature_col, F.struct("_n", feature_col).alias("_order")), "_order", "_rank")
    numbered = held.join(ranked.select(feature_col, "_rank"), feature_col)
    return numbered.groupBy(id_col).agg(F.sort_array(F.collect_list("_rank")).alias("elements"))


def similar_sets(sets: DataFrame, id_col: str, percent: int) -> DataFrame:
    """All pairs (doc1 < doc2, jaccard) of ``sets`` (id, elements) that are similar by ``percent`` or more.

    ``elements`` are distinct numbers in ascending order of a rarity ranking;
    empty sets are similar to none. Exactly ``percent`` counts.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must lie in 1..100")
    sets = sets.where(F.size("elements") > 0)
    reps = stage_table(
        sets.groupBy("elements").agg(F.min(id_col).alias("_set")).select("*", F.size("elements").cast("bigint").alias("_size"), *_bitmap("elements")),
        "distinct-sets",
    )
    members = stage_table(sets.join(reps.select("elements", "_set"), "elements").select(id_col, "_set"), "set-members")

    # Sizes of similar sets differ by the factor 100 / percent at most, so they lie in one class or two neighbouring
    # ones; classes are a little wider than that, which keeps rounding harmless.
    size_class = F.floor(F.log(F.col("_size").cast("double")) / (math.log(100 / percent) * 1.000001)) if percent < 100 else F.col("_size")
    prefix = F.col("_size") - F.floor((F.col("_size") * percent + 99) / 100) + 1
    bits = [f"_b{i}" for i in range(BITMAP_LONGS)]
    starts = reps.select("_set", "_size", *bits, size_class.cast("bigint").alias("_class"), F.posexplode(F.slice("elements", F.lit(1), prefix.cast("int"))).alias("_at", "_element"))
    small = starts.select("_element", F.col("_set").alias("s1"), F.col("_size").alias("n1"), F.col("_at").alias("a1"), F.explode(F.array("_class", F.col("_class") + 1)).alias("_class"), *[F.col(b).alias(f"{b}x") for b in bits])
    large = starts.select("_element", F.col("_set").alias("s2"), F.col("_size").alias("n2"), F.col("_at").alias("a2"), "_class", *[F.col(b).alias(f"{b}y") for b in bits])
    # What both sets hold before the shared element and from it on must suffice for the overlap that their sizes ask for.
    reachable = F.least("a1", "a2") + F.least(F.col("n1") - F.col("a1"), F.col("n2") - F.col("a2"))
    # Each bit that differs stands for an element of its own that only one of the sets holds.
    apart = sum((F.bit_count(F.col(f"{b}x").bitwiseXOR(F.col(f"{b}y"))) for b in bits), F.lit(0))
    fits = (
        ((F.col("n1") < F.col("n2")) | ((F.col("n1") == F.col("n2")) & (F.col("s1") < F.col("s2"))))
        & (F.col("n1") * 100 >= F.col("n2") * percent)
        & (reachable * (100 + percent) >= (F.col("n1") + F.col("n2")) * percent)
        & (apart * (100 + percent) <= (F.col("n1") + F.col("n2")) * (100 - percent))
    )
    met = small.join(large, ["_element", "_class"]).where(fits).select("s1", "s2").distinct()

    first = reps.select(F.col("_set").alias("s1"), F.col("elements").alias("_x"))
    second = reps.select(F.col("_set").alias("s2"), F.col("elements").alias("_y"))
    shared = F.size(F.array_intersect("_x", "_y"))
    compared = met.join(first, "s1").join(second, "s2").where(shared * (100 + percent) >= (F.size("_x") + F.size("_y")) * percent)
    similar = compared.select("s1", "s2", jaccard("_x", "_y").alias("jaccard"))

    left = members.select(F.col("_set").alias("s1"), F.col(id_col).alias("_a"))
    right = members.select(F.col("_set").alias("s2"), F.col(id_col).alias("_b"))
    across = similar.join(left, "s1").join(right, "s2").select(F.least("_a", "_b").alias("doc1"), F.greatest("_a", "_b").alias("doc2"), "jaccard")
    copies = pairs_within_groups(members, ["_set"], id_col, unique=True)
    return across.unionByName(copies.select(F.col("id1").alias("doc1"), F.col("id2").alias("doc2"), F.lit(1.0).alias("jaccard")))
