"""Community detection in bipartite graphs, using label propagation with a modularity penalty.

The two sides update alternately. Each node adopts the label most overrepresented among its neighbours
given that label's volume, which stops one label from spreading across the graph through a hub (Barber
and Clark, 2009). Single-node moves can leave a community split in two, so whole communities may be
merged whenever propagation converges (Liu and Murata, 2010). Both steps repeat while modularity
improves. Sums use integers, so the result does not depend on partitioning.
"""

import logging
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourlake.operators.bipartite import LEFT, RIGHT, PartitionedEdges, sides_of
from hourlake.operators.forest import find_roots
from hourlake.operators.skew import HotKeys
from hourlake.session import checkpoint, checkpoint_iteration

log = logging.getLogger(__name__)

_VOTE_SCALE = 1_000_000


@dataclass(frozen=True)
class CommunityAssignment:
    """Detected communities. `labels` has columns `right`, `degree` and `label`, the community ID."""

    labels: DataFrame
    modularity: float
    sweeps: int


def detect_communities(
    edges: DataFrame, tolerance: float = 0.002
) -> CommunityAssignment:
    """Detect communities in the distinct (`left`, `right`) edges and return the best assignment found.

    Stops when neither propagation nor merging improves modularity by `tolerance`. Modularity is at
    most 1, so this terminates on any graph.
    """
    distinct_edges = checkpoint(edges.select(LEFT, RIGHT).distinct())
    edge_count, left_count, right_count = distinct_edges.agg(
        F.count("*"), F.count_distinct(LEFT), F.count_distinct(RIGHT)
    ).first()
    degrees = {
        side: distinct_edges.groupBy(side).agg(F.count("*").alias("degree"))
        for side in (LEFT, RIGHT)
    }
    edges = distinct_edges
    for side, side_degrees in degrees.items():
        edges = HotKeys.find(distinct_edges, [side], edge_count).join(
            edges, side_degrees.toDF(side, f"{side}_degree")
        )

    right_labels = degrees[RIGHT].withColumn("label", F.col(RIGHT))
    with sides_of(checkpoint(edges), edge_count) as sides:
        graph = _Graph(
            sides,
            {LEFT: max(left_count, 1), RIGHT: max(right_count, 1)},
            max(edge_count, 1),
        )
        best, just_merged = CommunityAssignment(right_labels, -1.0, 0), False
        for sweep in count(1):
            left_labels = checkpoint_iteration(
                graph.vote(RIGHT, right_labels), 2 * sweep - 1
            )
            right_labels = checkpoint_iteration(
                graph.vote(LEFT, left_labels), 2 * sweep
            )
            modularity = graph.modularity(right_labels)
            log.info("Communities after sweep %d: modularity %.4f", sweep, modularity)
            converged = modularity < best.modularity + tolerance
            if modularity > best.modularity:
                best = CommunityAssignment(
                    right_labels.select(RIGHT, "degree", "label"), modularity, sweep
                )
            if converged and just_merged:
                return best
            if just_merged := converged:
                right_labels = graph.merge(left_labels, right_labels)


def resolve_label_moves(moves: DataFrame) -> DataFrame:
    """Resolve merges transitively, mapping each `label` to its final `new_label`."""
    return (
        find_roots(moves.toDF("node", "parent"))
        .select("node", "root")
        .toDF("label", "new_label")
    )


@dataclass(frozen=True)
class _Graph:
    """Label propagation steps on a bipartite graph.

    Label DataFrames hold a node, its `degree` and its `label`. A label's volume is the sum of its nodes' degrees.
    """

    sides: dict[str, PartitionedEdges]
    node_counts: dict[str, int]
    edge_count: int

    def _join_on_label(
        self, side: str, labels: DataFrame, lookup: DataFrame, how: str = "inner"
    ) -> DataFrame:
        return HotKeys.find(labels, ["label"], self.node_counts[side]).join(
            labels, lookup, how
        )

    def vote(self, source: str, labels: DataFrame) -> DataFrame:
        """Compute new labels for the side opposite `source` by weighted vote.

        Votes are down-weighted for low-degree neighbours, which mostly reflect the node's own label,
        and for hubs connected to nearly every node.
        """
        side = self.sides[source]
        degree = F.col("degree")
        labels = labels.select(source, "degree", "label")
        volumes = labels.groupBy("label").agg(F.sum(degree).alias("volume"))
        weight = (1.001 - 1 / degree) * (1.001 - degree / self.node_counts[side.target])
        votes = self._join_on_label(source, labels, volumes).select(
            source, "label", "volume", F.ceil(weight * _VOTE_SCALE).alias("vote")
        )
        vote_totals = (
            side.send(votes)
            .groupBy(
                side.target,
                F.col(f"{side.target}_degree").alias("degree"),
                "label",
                "volume",
            )
            .agg(F.sum("vote").alias("votes"), F.count("*").alias("links"))
        )
        expected_links = degree * (F.col("volume") / self.edge_count)
        excess_votes = F.col("votes") * (1 - expected_links / F.col("links"))
        best_label = F.max_by(
            F.struct("label", "links", "volume"),
            F.struct(excess_votes, F.xxhash64("label")),
        )
        return (
            vote_totals.groupBy(side.target, "degree")
            .agg(best_label.alias("best"))
            .select(side.target, "degree", "best.*")
        )

    def modularity(self, vote_results: DataFrame) -> float:
        """Return the fraction of edges within communities minus the fraction expected at random."""
        degree_volume_sum = F.sum(F.col("degree").cast("decimal(19)") * F.col("volume"))
        observed, expected = vote_results.agg(F.sum("links"), degree_volume_sum).first()
        return (observed or 0) / self.edge_count - int(
            expected or 0
        ) / self.edge_count**2

    def merge(self, left_labels: DataFrame, right_labels: DataFrame) -> DataFrame:
        """Merge each community into the neighbour with the highest modularity gain, if that neighbour is larger."""
        volumes = (
            right_labels.select("label", F.col("degree").alias(RIGHT))
            .unionByName(
                left_labels.select("label", F.col("degree").alias(LEFT)),
                allowMissingColumns=True,
            )
            .fillna(0, [LEFT, RIGHT])
            .groupBy("label")
            .agg(
                F.struct(
                    F.sum(RIGHT).alias(RIGHT), F.sum(LEFT).alias(LEFT), "label"
                ).alias("community")
            )
        )
        left_communities = self._join_on_label(LEFT, left_labels, volumes).select(
            LEFT, F.col("community").alias("one")
        )
        right_communities = self._join_on_label(RIGHT, right_labels, volumes).select(
            RIGHT, F.col("community").alias("other")
        )
        source, target = F.col("one"), F.col("other")
        cross_edge_counts = (
            self.sides[RIGHT]
            .hubs.join(self.sides[LEFT].send(left_communities), right_communities)
            .filter(source != target)
            .select(
                F.stack(F.lit(2), source, target, target, source).alias("one", "other")
            )
            .groupBy("one", "other")
            .count()
        )
        gain = (
            F.col("count")
            - source[LEFT] / self.edge_count * target[RIGHT]
            - target[LEFT] / self.edge_count * source[RIGHT]
        )
        best_targets = (
            cross_edge_counts.filter(gain > 0)
            .groupBy("one")
            .agg(F.max_by(target, F.struct(gain, target)).alias("other"))
        )
        moves = resolve_label_moves(
            best_targets.filter(source < target).select(
                "one.label", target["label"].alias("new_label")
            )
        )
        relabelled = self._join_on_label(RIGHT, right_labels, moves, "left")
        return checkpoint(
            relabelled.select(
                RIGHT, "degree", F.coalesce("new_label", "label").alias("label")
            )
        )
