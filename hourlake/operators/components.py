"""Connected components by iterative graph contraction.

Each task runs union-find on its own partition. Nodes that appear in several partitions link the local
components, and those links form the next, smaller graph. Representatives are chosen in a new random order
at each level, so a constant fraction of nodes is eliminated per level and even long chains need few levels.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourlake.operators.skew import lookup_join
from hourlake.session import checkpoint, register_pickle_by_value

register_pickle_by_value(__name__)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `node` and `component` for each endpoint of the undirected `bigint` edges (`a`, `b`).

    The component ID is the ID of one of its nodes; which one may vary between runs.
    """
    levels: list[DataFrame] = []
    while True:
        contracted = checkpoint(_contract_components(edges, seed=len(levels)))
        levels.append(
            contracted.filter(F.col("local") == F.col("component"))
            .select("node", "component")
            .distinct()
        )
        edges = (
            contracted.filter(F.col("local") != F.col("component"))
            .select("local", "component")
            .toDF("a", "b")
        )
        if edges.isEmpty():
            break

    labels = levels.pop()
    for level in reversed(levels):
        joined = lookup_join(
            checkpoint(level), labels.toDF("component", "final"), ["component"], "left"
        )
        labels = checkpoint(
            joined.select("node", F.coalesce("final", "component").alias("component"))
        )
    return labels


def _contract_components(edges: DataFrame, seed: int) -> DataFrame:
    """Return each `node` with its per-partition representatives (`local`) and their minimum by priority (`component`)."""
    both_directions = F.array(
        F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
    )
    # Rebalancing co-locates a node's edges, bounds partition size, and splits hubs across partitions.
    neighbourhoods = (
        edges.distinct().select(F.inline(both_directions)).hint("rebalance", "a")
    )
    local_components = neighbourhoods.mapInArrow(
        partial(_merge_locally, seed), "node bigint, local bigint, priority bigint"
    )
    # The window stays small: a node has at most one row per task.
    representative = F.min_by("local", "priority").over(Window.partitionBy("node"))
    return local_components.select("node", "local", representative.alias("component"))


def _merge_locally(
    seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    batches = [batch for batch in batches if batch.num_rows]
    if not batches:
        return
    endpoints = np.concatenate(
        [batch[column].to_numpy() for column in ("a", "b") for batch in batches]
    )
    priorities, first_indices, node_indices = np.unique(
        _splitmix64(endpoints, seed), return_index=True, return_inverse=True
    )
    nodes = endpoints[first_indices]
    a, b = np.split(node_indices, 2)

    parent = np.arange(len(nodes))
    while len(a):
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        roots_differ = parent[a] != parent[b]
        a = parent[a[roots_differ]]
        b = parent[b[roots_differ]]
    yield pa.record_batch(
        {"node": nodes, "local": nodes[parent], "priority": priorities[parent]}
    )


def _splitmix64(nodes: np.ndarray, seed: int) -> np.ndarray:
    """Hash 64-bit integers with the SplitMix64 finalizer, a bijection that randomises their order."""
    bits = nodes.view(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    bits = (bits ^ (bits >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return (bits ^ (bits >> np.uint64(31))).view(np.int64)
