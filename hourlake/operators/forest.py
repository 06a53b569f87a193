"""Resolve parent links to their roots, handling arbitrary depth and cycles."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourlake.operators.skew import HotKeys
from hourlake.session import checkpoint, checkpoint_iteration


def find_roots(links: DataFrame) -> DataFrame:
    """Add `root` and `depth` to (`node`, `parent`) rows; both are null if the chain leads to a cycle.

    `links` must have one row per node. Uses pointer jumping: each iteration replaces a node's ancestor
    with that ancestor's ancestor, so a chain of depth d takes about log2(d) iterations. Each iteration
    resolves the next contiguous range of depths, so if one resolves no nodes, only cycles remain.
    """
    state = checkpoint(
        links.select(
            "node",
            "parent",
            F.col("parent").alias("ancestor"),
            F.lit(1).cast("long").alias("depth"),
            F.lit(False).alias("settled"),
        )
    )
    resolved: list[DataFrame] = []
    pending, pending_count = state, state.count()
    while pending_count:
        ancestor_lookup = reduce(DataFrame.unionByName, resolved, pending).select(
            F.col("node").alias("ancestor"),
            F.struct("ancestor", "depth", "settled").alias("next"),
        )
        joined = HotKeys.find(pending, ["ancestor"], pending_count).join(
            pending, ancestor_lookup, "left"
        )
        next_state = joined.select(
            "node",
            "parent",
            F.coalesce("next.ancestor", "ancestor").alias("ancestor"),
            (F.col("depth") + F.coalesce("next.depth", F.lit(0))).alias("depth"),
            F.coalesce("next.settled", F.lit(True)).alias("settled"),
        )
        state = checkpoint_iteration(next_state, len(resolved) + 1)
        resolved.append(state.filter("settled"))
        pending = state.filter(~F.col("settled"))
        previous_count = pending_count
        pending_count = pending.count()
        if pending_count == previous_count:
            break

    is_resolved = F.col("settled")
    return reduce(DataFrame.unionByName, resolved, pending).select(
        "node",
        "parent",
        F.when(is_resolved, F.col("ancestor")).alias("root"),
        F.when(is_resolved, F.col("depth")).alias("depth"),
    )
