"""Message passing and PageRank on a bipartite graph, such as actors and repositories."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourlake.operators.skew import HotKeys
from hourlake.session import checkpoint, get_shuffle_partitions

LEFT, RIGHT = "left", "right"
_ITERATIONS_PER_CHECKPOINT = 5


class PartitionedEdges:
    """Edges partitioned once by one side of the graph, for reuse in every iteration's join.

    Regular edges are cached partitioned and sorted by source, so only node values are shuffled. Hub
    edges keep their existing partitioning and use a broadcast join with the few hub values. The cache
    can be rebuilt from the checkpointed edges if an executor is lost.
    """

    def __init__(self, edges: DataFrame, source: str, edge_count: int):
        self.source = source
        self.target = RIGHT if source == LEFT else LEFT
        self.hubs = HotKeys.find(edges, [source], edge_count)
        hub_edges, regular_edges = self.hubs.split(edges)
        regular_edges = regular_edges.repartition(
            get_shuffle_partitions(edges.sparkSession), source
        ).sortWithinPartitions(source)
        self._others = regular_edges.persist(StorageLevel.MEMORY_AND_DISK)
        self._hub_edges = checkpoint(hub_edges) if self.hubs else hub_edges

    def send(self, node_values: DataFrame) -> DataFrame:
        """Join each edge to its source node's row in `node_values`."""
        return self.hubs.join_split(
            self._hub_edges, self._others.hint("merge"), node_values
        )

    def release(self) -> None:
        self._others.unpersist()


@contextmanager
def sides_of(
    edges: DataFrame, edge_count: int
) -> Iterator[dict[str, PartitionedEdges]]:
    """Yield the already checkpointed `edges` partitioned by each side, and unpersist both on exit."""
    sides = {
        source: PartitionedEdges(edges, source, edge_count) for source in (LEFT, RIGHT)
    }
    try:
        yield sides
    finally:
        for side in sides.values():
            side.release()


def page_rank(edges: DataFrame, iterations: int, damping: float = 0.85) -> DataFrame:
    """Run synchronous PageRank on the distinct (`left`, `right`) edges and return `right`, `degree` and `score`.

    All nodes start at 1/N. Scores only propagate between the two sides, so the final right-side scores
    depend on just one side in each earlier iteration, and the other side's update is skipped.
    """
    edges = checkpoint(edges.select(LEFT, RIGHT).distinct())
    edge_count, node_count = edges.agg(
        F.count("*"), F.count_distinct(LEFT) + F.count_distinct(RIGHT)
    ).first()
    uniform_score = 1 / max(node_count, 1)
    degree = F.count("*").alias("degree")
    source = LEFT if iterations % 2 else RIGHT
    scores = edges.groupBy(source).agg(degree, F.lit(uniform_score).alias("score"))

    with sides_of(edges, edge_count) as sides:
        for iteration in range(1, iterations + 1):
            side = sides[source]
            contributions = side.send(
                scores.select(source, (F.col("score") / F.col("degree")).alias("share"))
            )
            score = (1 - damping) * uniform_score + damping * F.sum("share")
            scores, source = (
                contributions.groupBy(side.target).agg(degree, score.alias("score")),
                side.target,
            )
            # With hubs, scores are read twice, so the plan would double every iteration without a checkpoint.
            if (
                sides[source].hubs
                or iteration % _ITERATIONS_PER_CHECKPOINT == 0
                or iteration == iterations
            ):
                scores = checkpoint(scores)
    return scores
