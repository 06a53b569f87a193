"""Exact Jaccard set similarity join that avoids comparing all pairs.

Uses prefix, length and position filters (Xiao et al., "Efficient similarity joins for near
duplicate detection", 2008). With members ordered by ascending frequency, two sufficiently similar
sets must share a member in their prefixes, so frequent members are rarely used as join keys. The
remaining candidate pairs are then verified in full.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourlake.operators.pairing import num_blocks_for, block_join
from hourlake.operators.skew import HotKeys, lookup_join
from hourlake.session import checkpoint

_RANKS_PER_DEGREE = 64
_MEMBERS_PER_CHUNK = 1_024


def similar_sets(
    memberships: DataFrame, threshold: Fraction, min_size: int = 1
) -> DataFrame:
    """Find pairs of sets with at least `min_size` members each and a Jaccard similarity of at least `threshold`.

    Takes rows of `item` and `member`. Returns `item_a` < `item_b`, `shared` and `jaccard`.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The threshold must be above 0 and at most 1, not {threshold}"
        )
    numerator = threshold.numerator
    denominator = threshold.denominator
    members = _ordered_members(memberships, min_size)

    size = F.col("size")
    remaining = F.col("remaining")
    shared_members = members.filter(F.col("degree") > 1)
    probe_prefix = shared_members.filter(remaining * denominator >= size * numerator)
    index_prefix = shared_members.filter(
        remaining * (numerator + denominator) >= size * 2 * numerator
    )
    larger, smaller = F.col("one"), F.col("other")
    max_overlap = F.least(larger["remaining"], smaller["remaining"])
    candidates = checkpoint(
        block_join(
            probe_prefix,
            index_prefix,
            "member",
            num_blocks_for(F.col("degree")),
            ["size", "item", "remaining"],
        )
        .filter(
            F.struct(smaller["size"], smaller["item"])
            < F.struct(larger["size"], larger["item"])
        )
        .filter(
            max_overlap * (numerator + denominator)
            >= (larger["size"] + smaller["size"]) * numerator
        )
        .select(
            larger["item"].alias("larger"),
            larger["size"].alias("larger_size"),
            smaller["item"].alias("smaller"),
            smaller["size"].alias("smaller_size"),
        )
        .distinct()
    )

    union_size = F.col("larger_size") + F.col("smaller_size") - F.col("shared")
    matches = _with_overlap(candidates, shared_members).filter(
        F.col("shared") * denominator >= union_size * numerator
    )
    return matches.select(
        F.least("larger", "smaller").alias("item_a"),
        F.greatest("larger", "smaller").alias("item_b"),
        "shared",
        (F.col("shared") / union_size).alias("jaccard"),
    )


def _ordered_members(memberships: DataFrame, min_size: int) -> DataFrame:
    """Annotate each membership with the member's `degree`, the set's `size` and a `remaining` count.

    `remaining` counts the set's members at or after this one in the global order. It is computed from a
    histogram of coarse ranks to avoid sorting large sets; ties only make the filters slightly less selective.
    """
    deduplicated = checkpoint(memberships.select("item", "member").distinct())
    degrees = deduplicated.groupBy("member").agg(F.count("*").alias("degree"))
    rank = F.col("degree") * _RANKS_PER_DEGREE + F.pmod(
        F.hash("member"), F.lit(_RANKS_PER_DEGREE)
    )
    ranked = checkpoint(
        lookup_join(deduplicated, degrees, ["member"]).withColumn("rank", rank)
    )
    item_window = Window.partitionBy("item")
    histogram = (
        ranked.groupBy("item", "rank")
        .count()
        .select(
            "item",
            "rank",
            F.sum("count").over(item_window).alias("size"),
            F.sum("count").over(item_window.orderBy(F.desc("rank"))).alias("remaining"),
        )
    )
    return checkpoint(
        lookup_join(
            ranked, histogram.filter(F.col("size") >= min_size), ["item", "rank"]
        )
    )


def _chunk_count(size: str) -> Column:
    """Return the number of chunks as a power of two, so a larger set's chunks subdivide a smaller set's."""
    exponent = F.ceil(F.log2(F.greatest(F.col(size) / _MEMBERS_PER_CHUNK, F.lit(1.0))))
    return F.pow(2, exponent).cast("long")


def _with_overlap(candidates: DataFrame, members: DataFrame) -> DataFrame:
    """Add the intersection size as `shared`, computed in chunks of bounded size."""
    chunks = members.groupBy(
        "item", F.pmod(F.xxhash64("member"), _chunk_count("size")).alias("chunk")
    ).agg(F.collect_list("member").alias("members"))
    pairs = candidates.withColumn(
        "larger_chunk", F.explode(F.sequence(F.lit(0), _chunk_count("larger_size") - 1))
    )
    pairs = pairs.withColumn(
        "smaller_chunk", F.col("larger_chunk") % _chunk_count("smaller_size")
    )
    joined = pairs
    for side in ("larger", "smaller"):
        join_keys = [side, f"{side}_chunk"]
        joined = HotKeys.find(pairs, join_keys).join(
            joined, chunks.toDF(*join_keys, f"{side}_members")
        )
    overlap = F.size(F.array_intersect("larger_members", "smaller_members"))
    return joined.groupBy(*candidates.columns).agg(F.sum(overlap).alias("shared"))
