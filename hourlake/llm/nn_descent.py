"""Find near-duplicate embeddings with NN-descent (Dong, Charikar and Li, 2011).

Identical vectors are deduplicated into one weighted node. Every node keeps a short list of its nearest neighbours,
seeded by random-hyperplane locality-sensitive hashing (LSH). Each iteration compares the neighbours of each node
pairwise, since a neighbour's neighbour is a likely neighbour. A node stores the lowest cosine similarity in its list as
`floor`, so only candidate edges that would enter a list are shuffled. If the search stalls below the target recall,
it is reseeded to escape local optima.

A link is an edge at or above the similarity threshold. A list full of links is saturated, and its capacity doubles.
Recall is audited by checking a bounded sample of the unsaturated lists against brute force. If links are too rare for
a reliable estimate, the audit also inserts synthetic probes exactly at the threshold from sampled vectors, and counts
how many of those worst-case links are found. Iteration stops once the target recall is reached and the link count has
converged. Only links are kept.

A list that is still saturated at maximum capacity may have dropped links. All links of its connected component, both
internal and to outside nodes, are therefore computed exactly in tiles, and the components they connect are merged.
The pairs in a large cluster of duplicates are never materialized.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from hourlake.llm.crowds import count_links_exactly
from hourlake.llm.frames import block_count, limit_arrow_batch_size, store
from hourlake.llm.groups import with_connected_components
from hourlake.llm.ragged import Ragged
from hourlake.llm.samples import hash_sample
from hourlake.llm.vectors import (
    is_finite,
    pack_vectors,
    to_unit_matrix,
    unpack_unit_vectors,
)
from hourlake.operators.ranking import top_per_group
from hourlake.operators.skew import lookup_join
from hourlake.session import checkpoint, create_local_df

log = logging.getLogger(__name__)

_EDGE_SCHEMA = "node bigint, neighbour bigint, cosine double"
_MEMBER_COLUMNS = ("group", "node", "fresh", "floor", "vector")
# Pairs compared in one matrix product.
_PAIRS_PER_STEP = 2**20
# Keeps rounding from putting a probe just under the threshold.
_PROBE_MARGIN = 1e-6
# Lower bound on the miss probability, since no number of hash tables guarantees a collision.
_MIN_MISS_PROBABILITY = 1e-4
# The neighbour lists have converged when an iteration adds at most this fraction of their links.
_CONVERGENCE_RATIO = 0.002
# The search has stalled when more than this fraction of the audited misses remains after an iteration.
_STALL_RATIO = 0.85


@dataclass(frozen=True)
class NNDescentConfig:
    """Configuration for building the neighbour graph.

    Unless `hash_tables` is set, seeding uses enough tables for a pair at the threshold to collide with probability
    `seed_chance`. The brute-force audit sample starts at `audit_rows` and grows until it contains `audit_linked`
    unsaturated nodes with links, or reaches `max_audit_rows`. If it contains fewer such nodes, `audit_linked`
    synthetic probes are inserted. A result with audited recall below `least_recall` is rejected.
    """

    threshold: float = 0.95
    neighbours: int = 20
    max_neighbours: int = 40
    hash_tables: int | None = None
    group_rows: int = 256
    audit_rows: int = 2_048
    target_recall: float = 0.99
    max_iterations: int = 30
    tile_rows: int = 2_048
    seed_chance: float = 0.8
    audit_linked: int = 300
    max_audit_rows: int = 8_192
    least_recall: float = 0.9


@dataclass(frozen=True)
class NearDuplicateResult:
    """Per-row results, the final audited recall, and the number of iterations run."""

    rows: DataFrame
    recall: float
    iterations: int


def find_near_duplicates(
    vectors: DataFrame,
    descent: NNDescentConfig = NNDescentConfig(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> NearDuplicateResult:
    """Return each row's id, `n_links`, `component_id` (the smallest id in its connected component) and `kept`.

    Rows are linked if their double-precision cosine similarity is at least the threshold; there are no false
    positives. A row has no links, and is kept, if its id or vector is null, or its vector is zero or has a null or
    non-finite element. Shorter vectors are zero-padded. Duplicate rows are preserved and link to one another.
    Other columns are not read, and empty input gives empty output. Raises RuntimeError if the final audited
    recall is below `descent.least_recall`.
    """
    input_df = (
        limit_arrow_batch_size(vectors)
        .select(F.col(id_column).cast("long"), vector_column)
        .toDF("id", "vector")
    )
    is_valid = (
        F.col("id").isNotNull()
        & is_finite(F.col("vector"))
        & F.exists("vector", lambda x: x != 0)
    )
    # Deduplicate on a pair of hashes so that only one copy of each vector is shuffled.
    dedup_key = F.when(
        is_valid, F.struct(F.xxhash64("vector").alias("a"), F.hash("vector").alias("b"))
    )
    keyed_df = input_df.select("id", "vector", dedup_key.alias("twin"))
    points = keyed_df.filter(F.col("twin").isNotNull()).groupBy("twin")
    points = points.agg(
        F.min("id").alias("id"),
        F.count("*").alias("weight"),
        F.first("vector").alias("vector"),
    )
    points = store(points.withColumn("node", F.monotonically_increasing_id()), "points")
    count, width = points.select(
        F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(1))
    ).first()

    graph, recall, iterations = neighbour_graph(points, count, width, descent)
    if recall < descent.least_recall:
        raise RuntimeError(
            f"The audited recall is only {recall:.3f}; allow more iterations or hash tables."
        )
    summary_df = _summarize(
        points, graph.filter(F.col("cosine") >= descent.threshold), width, descent
    )

    row_keys_df = checkpoint(keyed_df.select("id", "twin"))
    valid_df = lookup_join(
        row_keys_df.filter(F.col("twin").isNotNull()), summary_df, ["twin"]
    )
    invalid_df = row_keys_df.filter(F.col("twin").isNull()).select(
        "id", F.lit(0).cast("long"), "id"
    )
    result_df = valid_df.select("id", "n_links", "component_id").union(invalid_df)
    result_df = result_df.withColumn(
        "kept", F.col("id").eqNullSafe(F.col("component_id"))
    )
    return NearDuplicateResult(
        result_df.withColumnRenamed("id", id_column), recall, iterations
    )


def neighbour_graph(
    points: DataFrame, count: int, width: int, descent: NNDescentConfig
) -> tuple[DataFrame, float, int]:
    """The lists, as rows of `node`, `neighbour` and `cosine`, with the audited recall and the iterations run."""
    compare_groups = partial(_compare_groups, descent, width)
    dtype = (
        np.float32
        if points.schema["vector"].dataType.elementType == FloatType()
        else np.float64
    )

    def find_candidates(members: DataFrame) -> DataFrame:
        partitioned_df = members.repartition("group").sortWithinPartitions("group")
        return partitioned_df.mapInArrow(compare_groups, _EDGE_SCHEMA).withColumn(
            "fresh", F.lit(True)
        )

    expected = _compute_expected_link_counts(points, count, width, descent)
    planted = []
    if not _has_enough_audit_nodes(expected, descent):
        points, planted = _with_probes(points, count, width, descent)
    points = store(
        points.withColumn("vector", pack_vectors(F.col("vector"), width, dtype)),
        "packed",
    )
    seeds_df = _hash_groups(
        points.withColumn("floor", F.lit(-math.inf)),
        count,
        width,
        descent,
        descent.seed_chance,
        0,
    )
    graph = store(_select_top_neighbours(find_candidates(seeds_df), descent), "graph")
    (link_count, recall), is_stalled = (
        _measure(graph, expected, planted, descent),
        False,
    )
    log.info(
        "NN-descent seeds: %d listed links, audited recall %.4f", link_count, recall
    )
    for iteration in range(1, descent.max_iterations + 1):
        with_cutoff_df = _with_min_similarity(points, graph, descent)
        groups_df = _neighbourhoods(with_cutoff_df, graph, descent, iteration)
        if is_stalled:
            shortfall = (descent.target_recall - recall) / (1 - recall)
            log.info(
                "NN-descent has stalled; seeding again for %.2f of the missed links",
                shortfall,
            )
            groups_df = groups_df.union(
                _hash_groups(
                    with_cutoff_df, count, width, descent, shortfall, iteration
                )
            )
        graph = store(
            _select_top_neighbours(
                graph.withColumn("fresh", F.lit(False)).union(
                    find_candidates(groups_df)
                ),
                descent,
            ),
            "graph",
        )
        prev_link_count = link_count
        prev_miss_rate = 1 - recall
        link_count, recall = _measure(graph, expected, planted, descent)
        log.info(
            "NN-descent iteration %d: %d listed links, audited recall %.4f",
            iteration,
            link_count,
            recall,
        )
        if (
            recall >= descent.target_recall
            and link_count - prev_link_count <= _CONVERGENCE_RATIO * link_count
        ):
            break
        is_stalled = (
            recall < descent.target_recall
            and 1 - recall > _STALL_RATIO * prev_miss_rate
        )
    else:
        log.warning(
            "NN-descent stopped at an audited recall of %.4f; allow more iterations or tables",
            recall,
        )
    return graph, recall, iteration


def _with_min_similarity(
    points: DataFrame, graph: DataFrame, descent: NNDescentConfig
) -> DataFrame:
    """Add `floor`, the similarity a non-link candidate must exceed; -inf if the neighbour list is not full."""
    min_similarity = F.when(F.count("*") >= descent.neighbours, F.min("cosine")).alias(
        "floor"
    )
    return points.join(
        graph.groupBy("node").agg(min_similarity), "node", "left"
    ).fillna({"floor": -math.inf})


def _choose_lsh_params(
    count: int, descent: NNDescentConfig, chance: float
) -> tuple[int, int]:
    """Return the LSH table count and bits per table. More bits shrink buckets; more tables recover lost recall."""
    bits = math.ceil(math.log2(max(2 * count / descent.group_rows, 1)))
    miss_prob = 1 - (1 - math.acos(descent.threshold) / math.pi) ** bits
    required_tables = (
        math.ceil(math.log(max(1 - chance, _MIN_MISS_PROBABILITY), miss_prob))
        if miss_prob
        else 1
    )
    return descent.hash_tables or required_tables, bits


def _hash_groups(
    points: DataFrame,
    count: int,
    width: int,
    descent: NNDescentConfig,
    chance: float,
    seed: int,
) -> DataFrame:
    """Assign nodes to a `group` per random-hyperplane LSH bucket, salting oversized buckets to split them."""
    tables, bits = _choose_lsh_params(count, descent, chance)
    hyperplanes = np.random.default_rng(seed).normal(size=(width, tables * bits))

    @F.arrow_udf("array<bigint>")
    def compute_buckets(vectors: pa.Array) -> pa.Array:
        signs = (unpack_unit_vectors(vectors, width) @ hyperplanes > 0).reshape(
            len(vectors), tables, bits
        )
        bucket_ids = signs @ (1 << np.arange(bits)) * tables + np.arange(tables)
        return Ragged(
            bucket_ids.ravel(), np.arange(len(vectors) + 1) * tables
        ).to_lists()

    hashed_df = checkpoint(
        points.select(
            "node", "floor", "vector", compute_buckets("vector").alias("buckets")
        )
    )
    bucketed_df = hashed_df.select(
        "node", "floor", "vector", F.explode("buckets").alias("bucket")
    )
    oversized_df = store(
        bucketed_df.groupBy("bucket")
        .count()
        .filter(F.col("count") > descent.group_rows),
        "crowded",
    )
    salt = F.pmod(
        F.xxhash64("node", "bucket", F.lit(seed)),
        block_count(F.col("count"), descent.group_rows),
    )
    members_df = lookup_join(bucketed_df, oversized_df, ["bucket"], "left")
    return members_df.withColumns(
        {"group": F.xxhash64("bucket", salt), "fresh": F.lit(True)}
    ).select(*_MEMBER_COLUMNS)


def _neighbourhoods(
    points: DataFrame, graph: DataFrame, descent: NNDescentConfig, seed: int
) -> DataFrame:
    """Build a `group` for each node with a new edge: its neighbours and a random sample of its reverse neighbours."""
    reverse_df = graph.select(
        F.col("neighbour").alias("node"),
        F.col("node").alias("neighbour"),
        "cosine",
        "fresh",
    )
    sampled_df = top_per_group(
        reverse_df,
        ["node"],
        [F.xxhash64("node", "neighbour", F.lit(seed))],
        descent.neighbours,
    )
    edges_df = graph.unionByName(sampled_df.drop("place"))
    member = F.struct(F.col("neighbour").alias("node"), "fresh")
    groups_df = edges_df.groupBy(F.col("node").alias("group")).agg(
        F.collect_set(member).alias("members"),
        F.bool_or("fresh").alias("fresh"),
        F.count_if(F.col("cosine") >= descent.threshold).alias("links"),
    )
    # Skip nodes whose forward and reverse lists are fully saturated: their component is counted exactly later.
    active_df = groups_df.filter(
        F.col("fresh") & (F.col("links") < descent.max_neighbours + descent.neighbours)
    )
    return (
        active_df.select("group", F.inline("members"))
        .join(points, "node")
        .select(*_MEMBER_COLUMNS)
    )


def _select_top_neighbours(edges: DataFrame, descent: NNDescentConfig) -> DataFrame:
    """Select each node's top neighbours, doubling the list capacity for as long as links would fill it.

    All links rank equally and ties are broken by hash, so a full list is an unbiased sample of them and does not
    get confined to one dense region of a large cluster.
    """
    edges = edges.groupBy("node", "neighbour").agg(
        F.max("cosine").alias("cosine"), F.bool_and("fresh").alias("fresh")
    )
    node_window = Window.partitionBy("node")
    rank_window = node_window.orderBy(
        F.desc(F.least("cosine", F.lit(descent.threshold))),
        F.xxhash64("node", "neighbour"),
    )
    ranked_df = edges.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= descent.max_neighbours
    )
    link_count = F.count_if(F.col("cosine") >= descent.threshold).over(node_window)
    doublings = F.floor(
        F.log2(F.greatest(2 * link_count / descent.neighbours, F.lit(1)))
    )
    with_capacity_df = ranked_df.withColumn(
        "capacity", descent.neighbours * F.pow(2, doublings)
    )
    return with_capacity_df.filter(F.col("rank") <= F.col("capacity")).select(
        "node", "neighbour", "cosine", "fresh"
    )


def _compare_groups(
    descent: NNDescentConfig, width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield candidate edges for each group member: its nearest neighbours in the group, and links up to capacity."""
    for members in _rebatch_by_group(batches):
        nodes, is_new, cutoffs = (
            members[name].to_numpy(zero_copy_only=False)
            for name in ("node", "fresh", "floor")
        )
        _, starts, sizes = np.unique(
            members["group"].to_numpy(), return_index=True, return_counts=True
        )
        vectors = unpack_unit_vectors(members["vector"], width)
        for size in np.unique(sizes[sizes > 1]):
            # Stack groups of equal size for a batched matrix multiplication.
            groups = starts[sizes == size, None] + np.arange(size)
            for indices in np.array_split(
                groups,
                min(len(groups), -(-len(groups) * size * size // _PAIRS_PER_STEP)),
            ):
                stacked = vectors[indices]
                cosines = stacked @ stacked.swapaxes(1, 2)
                is_self_pair = nodes[indices][:, :, None] == nodes[indices][:, None, :]
                cosines[
                    is_self_pair
                    | ~(is_new[indices][:, :, None] | is_new[indices][:, None, :])
                ] = -np.inf
                yield _build_candidate_edges(
                    nodes[indices], cutoffs[indices], cosines, descent
                )


def _rebatch_by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows already sorted by `group` so that no group spans multiple batches."""
    pending = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        groups = rows["group"].to_numpy()
        if last_group_start := int(np.searchsorted(groups, groups[-1])):
            yield rows.slice(0, last_group_start)
        pending = [rows.slice(last_group_start)]
    yield from pending


def _build_candidate_edges(
    nodes: np.ndarray,
    cutoffs: np.ndarray,
    cosines: np.ndarray,
    descent: NNDescentConfig,
) -> pa.RecordBatch:
    is_candidate = (cosines >= descent.threshold) | (cosines > cutoffs[:, :, None])
    group, member = np.nonzero(is_candidate.any(axis=2))
    size, cosines, is_candidate = (
        nodes.shape[1],
        cosines[group, member],
        is_candidate[group, member],
    )
    # Rank links first, in cyclic order from each member, so that the candidate edges keep a dense cluster connected.
    cyclic_offsets = (np.arange(size) - member[:, None]) % size
    top_k = np.argsort(
        np.where(cosines >= descent.threshold, cyclic_offsets - size - 1, -cosines)
    )[:, : descent.max_neighbours]
    cosines, is_candidate = (
        np.take_along_axis(values, top_k, axis=1) for values in (cosines, is_candidate)
    )
    is_candidate &= (cosines >= descent.threshold) | (
        np.arange(top_k.shape[1]) < descent.neighbours
    )
    row, rank = np.nonzero(is_candidate)
    endpoints = {
        "node": nodes[group[row], member[row]],
        "neighbour": nodes[group[row], top_k[row, rank]],
    }
    return pa.record_batch(endpoints | {"cosine": cosines[is_candidate]})


def _find_saturated_nodes(graph: DataFrame, descent: NNDescentConfig) -> DataFrame:
    """Return the nodes whose neighbour lists are at maximum capacity and contain only links."""
    link_counts_df = (
        graph.filter(F.col("cosine") >= descent.threshold).groupBy("node").count()
    )
    return link_counts_df.filter(F.col("count") >= descent.max_neighbours).select(
        "node"
    )


def _has_enough_audit_nodes(expected: dict[int, int], descent: NNDescentConfig) -> bool:
    return (
        sum(link_count < descent.max_neighbours for link_count in expected.values())
        >= descent.audit_linked
    )


def _compute_expected_link_counts(
    points: DataFrame, count: int, width: int, descent: NNDescentConfig
) -> dict[int, int]:
    """Compute by brute force how many links each sampled node's list should contain, omitting nodes with none."""
    expected = {}
    sample_key = F.pmod(F.xxhash64("twin"), F.lit(count))
    lower = 0
    while lower < min(count, descent.max_audit_rows) and not _has_enough_audit_nodes(
        expected, descent
    ):
        upper = min(max(descent.audit_rows, 4 * lower), descent.max_audit_rows)
        sample = (
            points.filter(sample_key.between(lower, upper - 1))
            .select("node", "vector")
            .toArrow()
        )
        expected = expected | _true_links(sample, points, width, descent)
        lower = upper
    return expected


def _with_probes(
    points: DataFrame, count: int, width: int, descent: NNDescentConfig
) -> tuple[DataFrame, list[int]]:
    """Add a probe with id -1 - n at the threshold from each sampled node n; return all points and the sampled ids."""
    sample = hash_sample(
        points.select("node", "twin", "vector"), "twin", descent.audit_linked, count
    ).toArrow()
    if not sample.num_rows or width < 2:
        return points, []
    nodes = sample["node"].to_numpy()
    unit_vectors = to_unit_matrix(sample["vector"], width)
    orthogonal = np.random.default_rng(count).normal(size=unit_vectors.shape)
    orthogonal -= unit_vectors * (orthogonal * unit_vectors).sum(axis=1, keepdims=True)
    angle = math.acos(min(descent.threshold + _PROBE_MARGIN, 1))
    vectors = math.cos(angle) * unit_vectors + math.sin(
        angle
    ) * orthogonal / np.linalg.norm(orthogonal, axis=1, keepdims=True)
    rows = zip((-1 - nodes).tolist(), vectors.tolist(), strict=True)
    probes_df = create_local_df(
        points.sparkSession, rows, "node bigint, vector array<double>"
    ).coalesce(1)
    return points.unionByName(probes_df, allowMissingColumns=True), nodes.tolist()


def _true_links(
    sample: pa.Table, points: DataFrame, width: int, descent: NNDescentConfig
) -> dict[int, int]:
    if not sample.num_rows:
        return {}
    nodes = sample["node"].to_numpy()
    query_vectors = to_unit_matrix(sample["vector"], width)

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        link_counts = np.zeros(len(nodes), np.int64)
        step = _PAIRS_PER_STEP // len(nodes) + 1
        for chunk in (
            batch.slice(start, step)
            for batch in batches
            for start in range(0, len(batch), step)
        ):
            is_link = (
                query_vectors @ to_unit_matrix(chunk["vector"], width).T
                >= descent.threshold
            )
            link_counts += (is_link & (nodes[:, None] != chunk["node"].to_numpy())).sum(
                axis=1
            )
        yield pa.record_batch(
            {"node": nodes[link_counts > 0], "links": link_counts[link_counts > 0]}
        )

    counts_df = points.select("node", "vector").mapInArrow(
        count_links, "node bigint, links bigint"
    )
    return {
        node: min(total, descent.max_neighbours)
        for node, total in counts_df.groupBy("node").sum("links").collect()
    }


def _measure(
    graph: DataFrame,
    expected: dict[int, int],
    planted: list[int],
    descent: NNDescentConfig,
) -> tuple[int, float]:
    """Return the link count of unsaturated lists, and the lower of sample recall and probe recall for `planted` nodes.

    Saturated nodes, and nodes linked to one, are excluded from the recall: their links are computed exactly later,
    and including them would mask the misses of other nodes.
    """
    links_df = graph.filter(
        (F.col("cosine") >= descent.threshold) & (F.col("node") >= 0)
    )
    unsaturated_df = (
        links_df.groupBy("node").count().filter(F.col("count") < descent.max_neighbours)
    )
    link_count = unsaturated_df.select(F.sum("count")).first()[0] or 0

    audit_nodes_df = create_local_df(
        graph.sparkSession, zip({*expected, *planted}), "node bigint"
    )
    saturated_df = _find_saturated_nodes(links_df, descent).select(
        F.col("node").alias("neighbour"), F.lit(True).alias("crowded")
    )
    by_node = (
        links_df.join(F.broadcast(audit_nodes_df), "node")
        .join(saturated_df, "neighbour", "left")
        .groupBy("node")
    )
    rows = by_node.agg(
        ((F.count("*") >= descent.max_neighbours) | (F.count("crowded") > 0)).alias(
            "in_crowd"
        ),
        F.count_if(F.col("neighbour") >= 0).alias("real"),
        F.bool_or(F.col("neighbour") == -1 - F.col("node")).alias("has_probe"),
    ).collect()
    found_counts = {row.node: row.real for row in rows}
    probe_hits = {row.node for row in rows if row.has_probe}
    excluded = {row.node for row in rows if row.in_crowd}
    sample_recalls = [
        min(found_counts.get(node, 0) / total, 1)
        for node, total in expected.items()
        if node not in excluded
    ]
    probe_recalls = [node in probe_hits for node in planted if node not in excluded]
    return link_count, min(
        sum(recalls) / len(recalls) if recalls else 1.0
        for recalls in (sample_recalls, probe_recalls)
    )


def _summarize(
    points: DataFrame, links: DataFrame, width: int, descent: NNDescentConfig
) -> DataFrame:
    """Return `twin`, `n_links` and `component_id` for every node. Probes count towards saturation but not as links."""
    saturated_df = _find_saturated_nodes(links, descent)
    links = links.filter((F.col("node") >= 0) & (F.col("neighbour") >= 0))
    edges_df = links.select(
        F.least("node", "neighbour").alias("a"),
        F.greatest("node", "neighbour").alias("b"),
    )
    metadata_df = points.select("node", "id", "twin", "weight")
    nodes_df = checkpoint(with_connected_components(metadata_df, edges_df))

    symmetric_df = (
        links.select("node", "neighbour")
        .union(links.select("neighbour", "node"))
        .distinct()
    )
    weights_df = points.select(F.col("node").alias("neighbour"), "weight")
    degrees_df = (
        symmetric_df.join(weights_df, "neighbour")
        .groupBy("node")
        .agg(F.sum("weight").alias("listed"))
    )
    n_links = F.coalesce("listed", F.lit(0)) + F.col("weight") - 1
    summary_df = nodes_df.join(degrees_df, "node", "left")

    saturated_components_df = checkpoint(
        nodes_df.join(saturated_df, "node")
        .select("component", F.lit(True).alias("crowded"))
        .distinct()
    )
    if not saturated_components_df.isEmpty():
        flagged_df = lookup_join(
            nodes_df, saturated_components_df, ["component"], "left"
        ).fillna({"crowded": False})
        flagged_df = checkpoint(
            flagged_df.join(points.select("node", "vector"), "node")
        )
        counts_df, cross_edges_df = count_links_exactly(
            flagged_df, width, descent.threshold, descent.tile_rows
        )
        if not cross_edges_df.isEmpty():
            nodes_df = with_connected_components(
                metadata_df, edges_df.union(cross_edges_df)
            )
        exact_counts_df = flagged_df.select("node", "crowded").join(
            counts_df, "node", "left"
        )
        summary_df = nodes_df.join(degrees_df, "node", "left").join(
            exact_counts_df, "node"
        )
        # Nodes outside saturated components have no listed links into them, so nothing is double-counted.
        n_links = F.when(F.col("crowded"), 0).otherwise(n_links) + F.coalesce(
            "counted", F.lit(0)
        )
    return checkpoint(
        summary_df.select("twin", n_links.alias("n_links"), "component_id")
    )
