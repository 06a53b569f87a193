"""Exact top-k inner-product search on a pivot-distance index (based on iDistance, Jagadish et al., 2005).

Each vector is keyed by its nearest pivot and its distance to that pivot. The pivot count grows with the vector count.
A large pivot's vectors are range-partitioned by distance into rings, each ring is hash-partitioned into shards of
bounded size, and each shard is sorted by distance and split into annuli. The triangle inequality gives an upper bound
on a query's score in a ring or annulus, so the search scans annuli in descending order of that bound and stops when
none can beat the k-th result.

Each query first searches one shard of its nearest pivot to get a score threshold. It is then routed only to the
shards of rings whose upper bound meets that threshold. Queries are batched into blocks of bounded size, and a ring's
shards are replicated once per block of queries routed to them, so pruned data is never shuffled.
"""

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourlake.llm.frames import (
    limit_arrow_batch_size,
    explode_block_ids,
    store,
    with_struct_fields,
)
from hourlake.llm.ragged import Ragged, lengths_to_offsets
from hourlake.llm.samples import hash_sample
from hourlake.llm.vectors import is_finite, to_matrix
from hourlake.session import checkpoint

_LLOYD_STEPS = 8
_MIN_PIVOTS = 32
_SAMPLE_ROWS_PER_PIVOT = 128
_MAX_RINGS = 16
_MIN_SCORE = np.iinfo(np.int64).min
# Below this squared norm, all inner products and their partial sums fit in a 64-bit integer.
_MAX_SQUARED_NORM = 2.0**62
# Doubles represent integers up to 2 ** 53 exactly, so inner products are exact when the product of norms is below this.
_DOUBLE_EXACT_LIMIT = 2.0**52
_QUERY_COLUMNS = ("query", "id", "vector", "floor")
_HIT_SCHEMA = "query bigint, query_id bigint, vec_id bigint, score bigint"


@dataclass(frozen=True)
class PivotIndex:
    """A pivot-distance index over the vectors in `entries`, whose `pivot` column holds each vector's ring id.

    For each ring, `pivots` holds its pivot vector, `extents` its minimum distance, maximum distance and maximum
    norm, and `shards` its shard count.
    """

    entries: DataFrame
    pivots: np.ndarray
    extents: np.ndarray
    shards: tuple[int, ...]
    scale: float


def build_index(
    vectors: DataFrame,
    scale: float = 1_024,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    pivots: int | None = None,
    sample_rows: int = 65_536,
    shard_rows: int = 32_768,
) -> PivotIndex:
    """Build an index over `vectors`, quantizing each component x to the integer floor(scale * x).

    Pivots are the k-means centres of a hash sample of at most `sample_rows` vectors; they affect only performance.
    By default there is one pivot per shard, limited by the sample size. An empty input produces an index that
    returns no results.
    Rows are skipped if the id or vector is null, a component is null or non-finite, or a score could overflow
    64 bits. Shorter vectors are zero-padded. Other columns are not read.
    """
    points = _quantize_vectors(
        limit_arrow_batch_size(vectors), scale, id_column, vector_column
    )
    num_vectors, width = vectors.select(
        F.count("*"), F.greatest(F.max(F.array_size(vector_column)), F.lit(1))
    ).first()
    pivots = pivots or max(
        min(num_vectors // shard_rows, sample_rows // _SAMPLE_ROWS_PER_PIVOT),
        _MIN_PIVOTS,
    )
    sample = hash_sample(
        points, "id", min(sample_rows, _SAMPLE_ROWS_PER_PIVOT * pivots), num_vectors
    ).toArrow()
    centres = _k_means(to_matrix(sample["vector"], width), pivots)

    entries, centres = _partition_into_rings(
        store(_assign_pivots(points, centres), "pivot_index"), centres, shard_rows
    )
    ring_stats = (
        entries.groupBy("pivot")
        .agg(F.min("distance"), F.max("distance"), F.max("norm"), F.count("*"))
        .collect()
    )
    extents = np.zeros((len(centres), 3))
    shard_counts = [0] * len(centres)
    for pivot, *extent, num_rows in ring_stats:
        extents[pivot], shard_counts[pivot] = extent, -(-num_rows // shard_rows)
    return PivotIndex(entries, centres, extents, tuple(shard_counts), scale)


def search(
    index: PivotIndex,
    queries: DataFrame,
    k: int = 10,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    block_rows: int = 4_096,
    annulus_rows: int = 512,
) -> DataFrame:
    """Return `query_id`, `rank`, `vec_id` and `score` for up to `k` highest inner products per query.

    Ties are broken by the smaller id, and rows with the query's own id are excluded. Queries are quantized and
    filtered like indexed vectors. Queries are deduplicated, but a duplicate index entry can appear more than once.
    """
    unique_queries = _quantize_vectors(
        limit_arrow_batch_size(queries), index.scale, id_column, vector_column
    ).distinct()
    unique_queries = checkpoint(
        _assign_pivots(unique_queries, index.pivots).withColumn(
            "query", F.xxhash64("id", "vector")
        )
    )
    num_shards = _lookup_by_pivot(index.shards)
    shard_id = F.try_mod(F.xxhash64("id").bitwiseAND(2**62 - 1), num_shards).cast("int")
    group_keys = ["pivot", "shard", "block"]
    pivots = index.pivots

    def search_group(visits: pa.Table, entries: pa.Table) -> pa.Table:
        return _search_shard(pivots, k, annulus_rows, visits, entries)

    def probe_shards(visits: DataFrame) -> DataFrame:
        num_blocks = _lookup_by_pivot(blocks_per_pivot(visits, len(pivots), block_rows))
        visits = visits.select(
            "pivot",
            "shard",
            F.pmod("query", num_blocks).cast("int").alias("block"),
            *_QUERY_COLUMNS,
        )
        entries = (
            index.entries.filter(num_blocks > 0)
            .withColumn("shard", shard_id)
            .withColumn("block", explode_block_ids(num_blocks))
        )
        entries = entries.select(*group_keys, "id", "vector", "distance", "norm")
        return (
            visits.groupBy(*group_keys)
            .cogroup(entries.groupBy(*group_keys))
            .applyInArrow(search_group, _HIT_SCHEMA)
        )

    initial_probes = unique_queries.withColumns(
        {"shard": shard_id, "floor": F.lit(_MIN_SCORE)}
    )
    initial_hits = checkpoint(probe_shards(initial_probes))
    thresholds = initial_hits.groupBy("query", "query_id").agg(
        F.when(F.count("*") == k, F.min("score")).alias("floor")
    )
    thresholds = thresholds.withColumnRenamed("query_id", "id")
    with_thresholds = (
        initial_probes.drop("floor")
        .join(thresholds, ["query", "id"], "left")
        .fillna({"floor": _MIN_SCORE})
    )

    probes = with_thresholds.select(
        *_QUERY_COLUMNS, F.struct("pivot", "shard").alias("home")
    )
    probes = probes.withColumn(
        "pivot", F.explode(_find_candidate_pivots(index.pivots, index.extents))
    )
    probes = probes.filter(num_shards > 0).withColumn(
        "shard", explode_block_ids(num_shards)
    )
    hits = initial_hits.union(
        probe_shards(
            probes.filter(~F.col("home").eqNullSafe(F.struct("pivot", "shard")))
        )
    )

    rank = F.row_number().over(
        Window.partitionBy("query", "query_id").orderBy(F.desc("score"), "vec_id")
    )
    return (
        hits.withColumn("rank", rank)
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def blocks_per_pivot(visits: DataFrame, pivots: int, block_rows: int) -> list[int]:
    """Return the number of query blocks needed for each pivot's most queried `shard`, or zero if it has no queries."""
    max_query_counts = dict(
        visits.groupBy("pivot", "shard").count().groupBy("pivot").max("count").collect()
    )
    return [-(-max_query_counts.get(pivot, 0) // block_rows) for pivot in range(pivots)]


def _lookup_by_pivot(values: Sequence, kind: str = "int") -> Column:
    """Index `values` by each row's `pivot`. The list is encoded as a single literal regardless of its length."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{kind}>")[F.col("pivot")]


def _partition_into_rings(
    entries: DataFrame, centres: np.ndarray, shard_rows: int
) -> tuple[DataFrame, np.ndarray]:
    """Split each pivot that spans several shards into rings at distance quantiles, and assign ring ids.

    The outermost ring is numbered and searched first, since it is the most likely to give a high score threshold.
    """
    quantiles = F.percentile_approx(
        "distance", [step / _MAX_RINGS for step in range(_MAX_RINGS)], 1_000
    )
    boundaries = [[] for _ in centres]
    for pivot, num_rows, distances in (
        entries.groupBy("pivot").agg(F.count("*"), quantiles).collect()
    ):
        num_rings = min(-(-num_rows // shard_rows), _MAX_RINGS)
        boundaries[pivot] = [
            distances[ring * _MAX_RINGS // num_rings] for ring in range(1, num_rings)
        ]
    num_rings = np.array([len(pivot_boundaries) + 1 for pivot_boundaries in boundaries])
    ring = F.size(
        F.filter(
            _lookup_by_pivot(boundaries, "array<double>"),
            lambda boundary: boundary >= F.col("distance"),
        )
    )
    return entries.withColumn(
        "pivot", _lookup_by_pivot(lengths_to_offsets(num_rings).tolist()) + ring
    ), np.repeat(centres, num_rings, axis=0)


def _quantize_vectors(
    rows: DataFrame, scale: float, id_column: str, vector_column: str
) -> DataFrame:
    scaled = F.transform(F.col(vector_column), lambda x: x.cast("double") * scale)
    points = rows.select(
        F.col(id_column).cast("long").alias("id"), scaled.alias("vector")
    )
    squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x * x)
    valid_points = points.filter(
        F.col("id").isNotNull()
        & is_finite(F.col("vector"))
        & (squared_norm < _MAX_SQUARED_NORM)
    )
    return valid_points.withColumn(
        "vector", F.transform("vector", lambda x: F.floor(x))
    )


def _k_means(sample: np.ndarray, num_clusters: int) -> np.ndarray:
    centres = (
        sample[:num_clusters].copy() if len(sample) else np.zeros((1, sample.shape[1]))
    )
    for _ in range(_LLOYD_STEPS):
        assignments = _find_nearest_centres(sample, centres)
        for cluster in np.unique(assignments):
            centres[cluster] = sample[assignments == cluster].mean(axis=0)
    return centres


def _find_nearest_centres(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres * centres).sum(axis=1) - 2 * points @ centres.T, axis=1)


def _resize_vectors(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Pad or truncate vectors to `width`. Components beyond the index width would only be multiplied by zero."""
    return to_matrix(pc.list_slice(vectors, 0, width), width)


def _assign_pivots(points: DataFrame, pivots: np.ndarray) -> DataFrame:
    @F.arrow_udf("pivot int, distance double, norm double")
    def compute_index_key(vectors: pa.Array) -> pa.Array:
        matrix = _resize_vectors(vectors, pivots.shape[1])
        pivot_ids = _find_nearest_centres(matrix, pivots)
        distances = np.linalg.norm(matrix - pivots[pivot_ids], axis=1)
        norms = np.linalg.norm(matrix, axis=1)
        return pa.StructArray.from_arrays(
            [pivot_ids.astype(np.int32), distances, norms],
            ["pivot", "distance", "norm"],
        )

    return with_struct_fields(
        points, compute_index_key("vector"), ["pivot", "distance", "norm"]
    )


def score_bounds(
    queries: np.ndarray, pivot: np.ndarray, extents: np.ndarray
) -> np.ndarray:
    """Return an upper bound on each query's score in each annulus, given as (inner radius, outer radius, max norm).

    By the triangle inequality, |q - x| is at least the gap between the query's pivot distance and the annulus,
    and 2 q.x = |q|^2 + |x|^2 - |q - x|^2. The score q.x is also bounded by q.p + |q| |x - p| and by |q| |x|.
    """
    inner_radius, outer_radius, max_norm = extents.T
    query_norm = np.linalg.norm(queries, axis=1, keepdims=True)
    distance = np.linalg.norm(queries - pivot, axis=1, keepdims=True)
    gap = np.maximum(np.maximum(inner_radius - distance, distance - outer_radius), 0)
    triangle_bound = (query_norm**2 + max_norm**2 - gap**2) / 2
    ball_bound = np.minimum(
        (queries @ pivot)[:, None] + query_norm * outer_radius, query_norm * max_norm
    )
    rounding_margin = 1e-12 * (query_norm + max_norm + outer_radius) ** 2
    return np.minimum(triangle_bound, ball_bound) + rounding_margin


def _find_candidate_pivots(pivots: np.ndarray, extents: np.ndarray) -> Column:
    @F.arrow_udf("array<int>")
    def find_candidates(vectors: pa.Array, thresholds: pa.Array) -> pa.Array:
        queries = _resize_vectors(vectors, pivots.shape[1])
        bounds = np.hstack(
            [
                score_bounds(queries, pivot, extents[i : i + 1])
                for i, pivot in enumerate(pivots)
            ]
        )
        is_candidate = bounds >= thresholds.to_numpy()[:, None]
        return Ragged(
            np.nonzero(is_candidate)[1].astype(np.int32),
            lengths_to_offsets(is_candidate.sum(axis=1)),
        ).to_lists()

    return find_candidates("vector", "floor")


def _search_shard(
    pivots: np.ndarray, k: int, annulus_rows: int, visits: pa.Table, entries: pa.Table
) -> pa.Table:
    """For each query in a block, return the top `k` hits in one shard that meet its score threshold (`floor`)."""
    query_ids = visits["id"].to_numpy()
    initial_thresholds = visits["floor"].to_numpy()
    scores, ids = np.full((2, len(visits), k), _MIN_SCORE)
    if len(visits) and len(entries):
        queries = _resize_vectors(visits["vector"], pivots.shape[1])
        annuli = list(
            _iter_annuli(entries.sort_by("distance"), annulus_rows, pivots.shape[1])
        )
        bounds = score_bounds(
            queries,
            pivots[entries["pivot"][0].as_py()],
            np.array([extent for extent, *_ in annuli]),
        )
        # Best-first search: scan each query's annuli by descending bound until no bound meets its query's threshold.
        for annulus_ids in np.argsort(-bounds, axis=1).T:
            thresholds = np.maximum(initial_thresholds, scores[:, -1])
            is_active = bounds[np.arange(len(visits)), annulus_ids] >= thresholds
            if not is_active.any():
                break
            for annulus_id in np.unique(annulus_ids[is_active]):
                query_rows, (_, candidate_ids, vectors) = (
                    np.flatnonzero(is_active & (annulus_ids == annulus_id)),
                    annuli[annulus_id],
                )
                candidate_scores = _inner_products(queries[query_rows], vectors)
                candidate_scores[
                    (candidate_scores < thresholds[query_rows, None])
                    | (candidate_ids == query_ids[query_rows, None])
                ] = _MIN_SCORE
                scores[query_rows], ids[query_rows] = _merge_top_k(
                    scores[query_rows], ids[query_rows], candidate_scores, candidate_ids
                )
    rows, ranks = np.nonzero(scores > _MIN_SCORE)
    hits = {
        "query_id": query_ids[rows],
        "vec_id": ids[rows, ranks],
        "score": scores[rows, ranks],
    }
    return pa.table({"query": visits["query"].take(rows)} | hits)


def _iter_annuli(
    entries: pa.Table, rows: int, width: int
) -> Iterator[tuple[tuple, np.ndarray, np.ndarray]]:
    """Yield the extent, ids and vectors of each chunk of `rows` entries. `entries` must be sorted by distance."""
    for start in range(0, len(entries), rows):
        annulus = entries.slice(start, rows)
        distances = annulus["distance"].to_numpy()
        extent = distances[0], distances[-1], annulus["norm"].to_numpy().max()
        yield extent, annulus["id"].to_numpy(), to_matrix(annulus["vector"], width)


def _inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    if (
        np.linalg.norm(queries, axis=1).max() * np.linalg.norm(vectors, axis=1).max()
        < _DOUBLE_EXACT_LIMIT
    ):
        return (queries @ vectors.T).astype(np.int64)
    return queries.astype(np.int64) @ vectors.T.astype(np.int64)


def _merge_top_k(
    scores: np.ndarray,
    ids: np.ndarray,
    candidate_scores: np.ndarray,
    members: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Merge `candidate_scores` for the ids in `members` into each row's top k, by descending score and then by id."""
    valid_columns = np.flatnonzero((candidate_scores > _MIN_SCORE).any(axis=0))
    all_scores = np.hstack([scores, candidate_scores[:, valid_columns]])
    all_ids = np.hstack(
        [ids, np.broadcast_to(members[valid_columns], (len(ids), len(valid_columns)))]
    )
    top_indices = np.lexsort((all_ids, ~all_scores), axis=1)[:, : scores.shape[1]]
    return np.take_along_axis(all_scores, top_indices, axis=1), np.take_along_axis(
        all_ids, top_indices, axis=1
    )
