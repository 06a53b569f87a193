"""Exact top-k nearest neighbours of sets by Jaccard similarity.

Candidates come from a self-join on shared members, where a member of n sets would yield n^2 pairs. To bound
this, only light (low-degree) members are joined, regardless of the number of heavy (high-degree) ones. Those
pairs give each set a lower bound (`floor`) on the similarity of its k-th neighbour. Heavy members are stored
in the set's signature and only evaluated where they could raise a candidate to that bound.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourlake.operators.pairing import num_blocks_for, block_join
from hourlake.operators.ranking import rank_all, top_per_group
from hourlake.operators.skew import HotKeys, lookup_join
from hourlake.session import checkpoint

HEAVY_DEGREE = 256

_SET_COLUMNS = ("item", "size", "signature")
_PAIR_COLUMNS = ("item", "size", "partner", "partner_size")
# Prevents rounding errors from pruning a candidate that ties with the lower bound.
_EPSILON = 1e-9


def nearest_sets(
    memberships: DataFrame,
    top_k: int,
    min_shared: int,
    heavy_degree: int = HEAVY_DEGREE,
) -> DataFrame:
    """Find each item's `top_k` most similar items among those sharing at least `min_shared` members.

    Takes rows of `item` and `member`. Returns `item`, `size`, `partner`, `partner_size`, `shared`,
    `jaccard` and `place`. Ties are broken by ascending `partner`.
    """
    edges = checkpoint(memberships.select("item", "member").distinct())
    degrees = edges.groupBy("member").agg(F.count("*").alias("degree"))
    is_heavy = F.col("degree") > heavy_degree
    edge_count, has_heavy = degrees.select(F.sum("degree"), F.bool_or(is_heavy)).first()
    if not has_heavy:
        edges = edges.withColumn("rank", F.lit(None).cast("long"))
        pairs = _light_pairs(
            edges,
            edge_count,
            _build_set_signatures(edges, min_shared),
            min_shared,
            heavy_degree,
        )
        return _top_k_by_jaccard(pairs, top_k, min_shared)

    heavy_members = rank_all(
        degrees.filter(is_heavy), [F.desc("degree"), "member"]
    ).withColumnRenamed("place", "rank")
    edges = checkpoint(
        HotKeys.find(edges, ["member"], edge_count).join(edges, heavy_members, "left")
    )
    sets = checkpoint(_build_set_signatures(edges, min_shared))
    light_pairs = checkpoint(
        _light_pairs(edges, edge_count, sets, min_shared, heavy_degree)
    )
    lower_bounds = _top_k_by_jaccard(light_pairs, top_k, min_shared).filter(
        F.col("place") == top_k
    )
    lower_bounds = lower_bounds.select(
        "item", (F.col("jaccard") - _EPSILON).alias("floor")
    )
    sets = checkpoint(sets.join(lower_bounds, "item", "left").fillna(0, "floor"))
    candidates = _with_heavy_overlap(light_pairs, sets).unionByName(
        _partners_by_signature(sets, heavy_members, top_k, min_shared)
    )
    return _top_k_by_jaccard(
        candidates.groupBy(*_PAIR_COLUMNS).agg(F.max("shared").alias("shared")),
        top_k,
        min_shared,
    )


def _build_set_signatures(edges: DataFrame, min_shared: int) -> DataFrame:
    """Return the `size` and `signature` (sorted heavy member ranks) of items with at least `min_shared` members."""
    signature = F.sort_array(F.collect_list("rank")).alias("signature")
    return (
        edges.groupBy("item")
        .agg(F.count("*").alias("size"), signature)
        .filter(F.col("size") >= min_shared)
    )


def _jaccard(overlap: Column) -> Column:
    return overlap / (F.col("size") + F.col("partner_size") - overlap)


def _top_k_by_jaccard(candidates: DataFrame, top_k: int, min_shared: int) -> DataFrame:
    eligible = candidates.filter(F.col("shared") >= min_shared).select(
        *_PAIR_COLUMNS, "shared"
    )
    scored = eligible.withColumn("jaccard", _jaccard(F.col("shared")))
    return top_per_group(scored, ["item"], [F.desc("jaccard"), "partner"], top_k)


def _light_pairs(
    edges: DataFrame,
    edge_count: int,
    sets: DataFrame,
    min_shared: int,
    heavy_degree: int,
) -> DataFrame:
    """Return pairs in both directions with their light overlap (`shared`) and maximum heavy overlap (`headroom`)."""
    sizes = sets.select("item", "size", F.size("signature").alias("heavy"))
    light_edges = edges.filter(F.isnull("rank"))
    light_edges = HotKeys.find(light_edges, ["item"], edge_count).join(
        light_edges, sizes
    )
    pairs = (
        block_join(
            light_edges,
            light_edges,
            "member",
            num_blocks_for(F.lit(heavy_degree)),
            sizes.columns,
        )
        .filter(F.col("one.item") < F.col("other.item"))
        .select(
            "one.item",
            "one.size",
            "other.item",
            "other.size",
            F.least("one.heavy", "other.heavy"),
        )
        .toDF(*_PAIR_COLUMNS, "headroom")
        .groupBy(*_PAIR_COLUMNS, "headroom")
        .agg(F.count("*").alias("shared"))
        .filter(F.col("shared") + F.col("headroom") >= min_shared)
    )
    return pairs.select(
        F.stack(F.lit(2), *_PAIR_COLUMNS, *_PAIR_COLUMNS[2:], *_PAIR_COLUMNS[:2]).alias(
            *_PAIR_COLUMNS
        ),
        "shared",
        "headroom",
    )


def _with_heavy_overlap(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Prune pairs that cannot reach their item's lower bound, then join signatures to compute the full overlap."""
    hot_items = HotKeys.find(pairs, ["item"])
    with_bounds = hot_items.join(pairs, sets.select("item", "floor"))
    candidates = checkpoint(
        with_bounds.filter(
            _jaccard(F.col("shared") + F.col("headroom")) >= F.col("floor")
        )
    )
    unresolved = candidates.filter(F.col("headroom") > 0)
    with_signatures = HotKeys.find(unresolved, ["partner"]).join(
        hot_items.join(unresolved, sets.select("item", "signature")),
        sets.select(F.col("item").alias("partner"), F.col("signature").alias("theirs")),
    )
    overlap = F.col("shared") + F.size(F.array_intersect("signature", "theirs"))
    return with_signatures.select(*_PAIR_COLUMNS, overlap.alias("shared")).union(
        candidates.filter("headroom = 0").select(*_PAIR_COLUMNS, "shared")
    )


def _partners_by_signature(
    sets: DataFrame, heavy_members: DataFrame, top_k: int, min_shared: int
) -> DataFrame:
    """Return the candidates that could reach each item's top k on heavy member overlap alone.

    For equal overlap, a smaller set is more similar. It is therefore enough to keep the first `top_k + 1`
    items by size and name per signature, and again per overlap; the extra one allows for a self-match.
    A million items that share the same few bots thus reduce to one signature group with a few
    representatives.

    An item with lower bound f needs an overlap of at least f * size and a partner no larger than size / f.
    Pairs of groups are deduplicated by keeping only the match on their rarest shared member. If they must
    share n members, that is never one of the n - 1 most frequent, so the join skips those (prefix filtering).
    """
    size_order = ["size", "item"]
    signature_length = F.size("signature")
    min_overlap = F.greatest(
        F.ceil(F.col("floor") * F.col("size")), F.lit(min_shared)
    ).cast("int")
    query_sets = sets.withColumn("need", min_overlap).filter(
        F.col("need") <= signature_length
    )
    max_partner_size = F.when(
        F.col("floor") > 0, F.col("size") / F.col("floor")
    ).otherwise(float("inf"))
    signature_groups = query_sets.groupBy("signature").agg(
        F.min("need").alias("need"), F.max(max_partner_size).alias("size")
    )
    representatives = top_per_group(
        sets.filter(signature_length >= min_shared),
        ["signature"],
        size_order,
        top_k + 1,
    )

    def explode_signature(df: DataFrame, start: Column) -> DataFrame:
        ranks = checkpoint(
            df.withColumn(
                "rank", F.explode(F.slice("signature", start, signature_length))
            )
        )
        return lookup_join(ranks, heavy_members, ["rank"])

    shared_ranks = F.array_intersect("one.signature", "other.signature")
    query_ranks = explode_signature(
        signature_groups.withColumn(
            "item", F.lit(None).cast(sets.schema["item"].dataType)
        ),
        F.col("need"),
    )
    matches = (
        block_join(
            query_ranks,
            explode_signature(representatives, F.lit(min_shared)),
            "rank",
            num_blocks_for(F.col("degree")),
            _SET_COLUMNS,
        )
        .filter(F.col("other.size") <= F.col("one.size"))
        .filter(
            (F.size(shared_ranks) >= min_shared)
            & (F.array_max(shared_ranks) == F.col("rank"))
        )
        .select(
            "one.signature",
            F.size(shared_ranks).cast("long").alias("shared"),
            "other.item",
            "other.size",
        )
    )
    candidate_lists = (
        top_per_group(matches, ["signature", "shared"], size_order, top_k + 1)
        .groupBy("signature")
        .agg(F.collect_list(F.struct("item", "size", "shared")).alias("shortlist"))
    )
    candidates = lookup_join(query_sets, candidate_lists, ["signature"]).withColumn(
        "offer", F.explode("shortlist")
    )
    return (
        candidates.select("item", "size", "offer.*")
        .toDF(*_PAIR_COLUMNS, "shared")
        .filter(F.col("item") != F.col("partner"))
    )
