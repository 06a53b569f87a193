import math

import numpy as np
import pyarrow as pa
import pytest

from hourlake.llm import nn_descent, pivot_index, queries
from hourlake.llm.nn_descent import NNDescentConfig
from hourlake.session import create_local_df
from tests.llm.corpus import components, with_conflicting_columns
from tests.support import collect_tuples

INVALID_VECTORS = [
    None,
    [1.0, None],
    [math.nan, 1.0],
    [math.inf, 1.0],
    [1.0, -math.inf],
]


def embeddings(spark, rows):
    return with_conflicting_columns(
        create_local_df(
            spark, rows, "vec_id bigint, embedding array<double>"
        ).repartition(3)
    )


def reference_top_k_dot_products(rows, query_ids, k):
    points = [(i, [math.floor(1024 * x) for x in vector]) for i, vector in rows]
    for query_id, query in ((i, vector) for i, vector in points if i in query_ids):
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), i)
            for i, vector in points
            if i != query_id
        )
        yield from (
            (query_id, rank, i, -score) for rank, (score, i) in enumerate(scored[:k], 1)
        )


def generate_clusters(seed, num_clusters, cluster_size, cluster_std, width=16):
    rng = np.random.default_rng(seed)
    return (
        rng.normal(size=(num_clusters, 1, width))
        + cluster_std * rng.normal(size=(num_clusters, cluster_size, width))
    ).reshape(-1, width)


def test_search_matches_brute_force_across_shards_blocks_and_annuli(spark):
    vectors = (
        generate_clusters(1, 6, 50, 0.3) * np.linspace(0.5, 2, 300)[:, None]
    ).tolist()
    vectors += [vectors[0]] * 150 + [
        [0.0] * 16,
        [],
        [3.0],
        [9e5, 1e5 + 0.001, 1.0],
        [9e5, 1e5 + 0.002, -1.0],
    ]
    rows = [*enumerate(vectors, -20), (7, vectors[27])]
    df = embeddings(
        spark,
        [*rows, *enumerate(INVALID_VECTORS, 900), (999, [1e30]), (None, vectors[1])],
    )
    index = pivot_index.build_index(df, pivots=5, sample_rows=100, shard_rows=60)
    result_df = pivot_index.search(
        index,
        df.filter("vec_id % 5 = 0 OR vec_id > 428"),
        4,
        block_rows=40,
        annulus_rows=8,
    )
    query_ids = {i for i, _ in rows if i % 5 == 0 or i > 428}
    assert max(index.shards) > 2 and len(index.pivots) > 5
    assert collect_tuples(result_df) == sorted(
        reference_top_k_dot_products(rows, query_ids, 4), key=repr
    )


@pytest.mark.parametrize(
    "rows", [[], [(0, [1.0])], [(0, [1.0]), (1, [-1.0]), (2, [-1.0])]]
)
def test_search_returns_all_neighbours_when_index_is_smaller_than_k(spark, rows):
    df = embeddings(spark, rows)
    result_df = pivot_index.search(pivot_index.build_index(df), df)
    assert collect_tuples(result_df) == sorted(
        reference_top_k_dot_products(rows, {0, 1, 2}, 10), key=repr
    )


def test_blocks_per_pivot_is_based_on_most_visited_shard(spark):
    rows = [(0, 0)] * 9 + [(0, 1)] * 3 + [(2, shard) for shard in range(8)]
    visits_df = create_local_df(spark, rows, "pivot int, shard int")
    assert pivot_index.blocks_per_pivot(visits_df, pivots=4, block_rows=4) == [
        3,
        0,
        1,
        0,
    ]


def test_pivots_scale_with_row_count_and_search_prunes_shards_of_visited_pivots(
    spark, monkeypatch
):
    # Each cluster fills a ball, so the highest inner products come from vectors far from its centre.
    radial_scales = np.tile(np.linspace(0, 1, 400), 4)[:, None]
    vectors = (
        generate_clusters(13, 4, 400, 0, width=3)
        + radial_scales * generate_clusters(14, 1_600, 1, 0, width=3) / 4
    )
    rows = list(enumerate(vectors.tolist()))
    df = embeddings(spark, rows)
    block_counts = []
    original_blocks_per_pivot = pivot_index.blocks_per_pivot
    assert (
        len(np.unique(pivot_index.build_index(df, shard_rows=20).pivots, axis=0)) == 80
    )

    index = pivot_index.build_index(df, pivots=4, shard_rows=50)
    monkeypatch.setattr(
        pivot_index,
        "blocks_per_pivot",
        lambda *args: block_counts.append(original_blocks_per_pivot(*args))
        or block_counts[-1],
    )
    result_df = pivot_index.search(index, df.filter("vec_id = 0"), k=3)
    assert collect_tuples(result_df) == sorted(
        reference_top_k_dot_products(rows, {0}, 3), key=repr
    )
    is_visited = np.any(block_counts, axis=0)
    assert is_visited.mean() < 0.6
    assert {*map(tuple, index.pivots[is_visited])} & {
        *map(tuple, index.pivots[~is_visited])
    }


def test_search_on_empty_index_returns_no_rows(spark):
    index = pivot_index.build_index(embeddings(spark, []))
    assert (
        pivot_index.search(
            index, embeddings(spark, [(0, [1.0]), (1, [2.0, 3.0])])
        ).collect()
        == []
    )


def test_score_bounds_hold_and_prune_distant_annuli():
    query_cluster, distant_cluster = np.split(generate_clusters(2, 2, 100, 0.05), 2)
    pivot = distant_cluster.mean(axis=0)
    distances = np.linalg.norm(distant_cluster - pivot, axis=1)
    extent = np.array(
        [
            [
                distances.min(),
                distances.max(),
                np.linalg.norm(distant_cluster, axis=1).max(),
            ]
        ]
    )
    bounds = pivot_index.score_bounds(query_cluster, pivot, extent)
    assert (query_cluster @ distant_cluster.T <= bounds).all()
    assert (bounds < query_cluster @ query_cluster.T).all()


def test_top_inner_products_query_matches_brute_force(spark, sample_dir):
    rows = collect_tuples(
        queries.read_table(spark, sample_dir, "embeddings"), "vec_id", "embedding"
    )
    expected = reference_top_k_dot_products(
        rows, {i for i, _ in rows if i % 100 == 0}, 10
    )
    assert collect_tuples(queries.top_inner_products(spark, sample_dir)) == sorted(
        expected, key=repr
    )


def reference_cosine_groups(ids, vectors):
    unit_vectors = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    component_ids = components(ids, lambda i, j: adjacency[i, j])
    return [
        (i, int(link_count) - 1, component_id, i == component_id)
        for i, link_count, component_id in zip(
            ids, adjacency.sum(axis=1), component_ids
        )
    ]


def test_links_and_components_match_brute_force(spark, hot_keys):
    chain = [
        [math.cos(angle), math.sin(angle), *[0.0] * 14] for angle in np.arange(12) / 4
    ]
    clusters = [
        generate_clusters(3, 150, 1, 0),
        generate_clusters(4, 30, 2, 0.2),
        generate_clusters(5, 3, 12, 0.1),
        generate_clusters(6, 1, 120, 0.14),
    ]
    vectors = [*np.vstack(clusters).tolist(), *chain]
    vectors += [vectors[150]] * 40 + [vectors[300]] * 3 + [[2 * x for x in vectors[0]]]
    ids = [*range(len(vectors) - 1), 0]
    unlinked_rows = [
        *enumerate([*INVALID_VECTORS, [0.0] * 16, []], 900),
        (None, vectors[0]),
    ]
    result = nn_descent.find_near_duplicates(
        embeddings(spark, [*zip(ids, vectors), *unlinked_rows]),
        NNDescentConfig(tile_rows=25),
    )
    expected = reference_cosine_groups(ids, vectors) + [
        (i, 0, i, True) for i, _ in unlinked_rows
    ]
    assert collect_tuples(result.rows) == sorted(expected, key=repr)
    assert result.recall >= 0.99


def test_nn_descent_finds_links_missed_by_lsh_seeding(spark, monkeypatch):
    vectors = generate_clusters(7, 300, 2, 0.17).tolist()
    original_hash_groups = nn_descent._hash_groups
    measurements = []
    original_measure = nn_descent._measure
    monkeypatch.setattr(
        nn_descent,
        "_hash_groups",
        lambda *args: original_hash_groups(*args).limit(0 if args[-1] else 10_000),
    )
    monkeypatch.setattr(
        nn_descent,
        "_measure",
        lambda *args: measurements.append(original_measure(*args)) or measurements[-1],
    )
    config = NNDescentConfig(
        hash_tables=2, group_rows=16, neighbours=8, target_recall=0.951
    )
    result = nn_descent.find_near_duplicates(
        embeddings(spark, list(enumerate(vectors))), config
    )
    true_link_count = sum(
        link_count
        for _, link_count, _, _ in reference_cosine_groups(range(len(vectors)), vectors)
    )
    assert measurements[0][1] < 0.85 < 0.95 < result.recall
    found_link_count = sum(
        link_count for (link_count,) in collect_tuples(result.rows, "n_links")
    )
    assert found_link_count == pytest.approx(result.recall * true_link_count, rel=0.02)


def generate_pairs_near_threshold(num_pairs):
    """Generate independent vector pairs with cosine similarity 0.951, just above the threshold and hardest to detect."""
    orthonormal_bases = np.linalg.qr(
        np.random.default_rng(17).normal(size=(num_pairs, 64, 2))
    ).Q
    return np.vstack(
        [
            orthonormal_bases[:, :, 0],
            orthonormal_bases @ [0.951, math.sqrt(1 - 0.951**2)],
        ]
    ).tolist()


@pytest.mark.parametrize("descends", [True, False])
def test_default_nn_descent_reseeds_only_when_stalled(spark, monkeypatch, descends):
    seed_dfs = []
    measurements = []
    original_hash_groups = nn_descent._hash_groups
    original_measure = nn_descent._measure
    monkeypatch.setattr(
        nn_descent,
        "_hash_groups",
        lambda *args: seed_dfs.append(original_hash_groups(*args)) or seed_dfs[-1],
    )
    monkeypatch.setattr(
        nn_descent,
        "_measure",
        lambda *args: measurements.append(original_measure(*args)) or measurements[-1],
    )
    if not descends:
        monkeypatch.setattr(
            nn_descent, "_neighbourhoods", lambda *_: seed_dfs[0].limit(0)
        )
    result = nn_descent.find_near_duplicates(
        embeddings(spark, list(enumerate(generate_pairs_near_threshold(1_000))))
    )
    recall = (
        result.rows.filter("n_links = 1 AND component_id = vec_id % 1000").count()
        / 2_000
    )
    assert measurements[0][1] < 0.92 and recall >= 0.99
    assert (len(seed_dfs) == 1, recall == 1) == (descends, descends)


def test_rebatch_by_group_merges_groups_split_across_batches():
    batches = [
        pa.record_batch({"group": pa.array(groups, pa.int64())})
        for groups in ([1, 1], [], [1, 2, 3], [3], [4])
    ]
    rebatched = nn_descent._rebatch_by_group(iter(batches))
    assert [batch["group"].to_pylist() for batch in rebatched] == [
        [1, 1, 1, 2],
        [3, 3],
        [4],
    ]


def unit_vector_at_angle(degrees):
    return [
        math.cos(math.radians(degrees)),
        math.sin(math.radians(degrees)),
        *[0.0] * 14,
    ]


def test_single_link_merges_two_large_clusters(spark):
    noise = np.random.default_rng(8).normal(scale=0.002, size=(2, 999, 16))
    cluster_a, cluster_b = (
        noise + np.array([[unit_vector_at_angle(0)], [unit_vector_at_angle(42)]])
    ).tolist()
    # Only the vectors at 12 and 30 degrees bridge the clusters. Those at -18 and 60 degrees link to part of a cluster.
    vectors = [
        *cluster_a,
        unit_vector_at_angle(12),
        *cluster_b,
        unit_vector_at_angle(30),
        unit_vector_at_angle(30),
        unit_vector_at_angle(-18.4),
        unit_vector_at_angle(60.4),
    ]
    rows = collect_tuples(
        nn_descent.find_near_duplicates(
            embeddings(spark, list(enumerate(vectors))), NNDescentConfig(tile_rows=300)
        ).rows
    )
    assert {component_id for _, _, component_id, _ in rows} == {0}
    assert rows == sorted(
        reference_cosine_groups(range(len(vectors)), vectors), key=repr
    )


def test_large_cluster_links_are_exact_despite_incomplete_neighbour_lists(
    spark, monkeypatch
):
    noise = np.random.default_rng(9).normal(scale=0.002, size=(3, 30, 16))
    cluster_vectors = (
        (
            noise
            + np.array(
                [
                    [unit_vector_at_angle(0)],
                    [unit_vector_at_angle(18.2)],
                    [unit_vector_at_angle(120)],
                ]
            )
        )
        .reshape(-1, 16)
        .tolist()
    )
    vectors = [
        *cluster_vectors,
        unit_vector_at_angle(137),
        unit_vector_at_angle(137),
        unit_vector_at_angle(150),
        unit_vector_at_angle(200),
    ]
    ring_edges = [
        (i, i // 30 * 30 + (i + step) % 30) for i in range(90) for step in range(1, 21)
    ]

    def fake_neighbour_graph(points_df, *_):
        node_by_id = dict(points_df.select("id", "node").collect())
        edges = [
            (node_by_id[src], node_by_id[dst], 1.0)
            for src, dst in [*ring_edges, (90, 92)]
        ]
        return (
            create_local_df(
                spark, edges, "node bigint, neighbour bigint, cosine double"
            ),
            1.0,
            1,
        )

    monkeypatch.setattr(nn_descent, "neighbour_graph", fake_neighbour_graph)
    config = NNDescentConfig(max_neighbours=20, tile_rows=16)
    result = nn_descent.find_near_duplicates(
        embeddings(spark, list(enumerate(vectors))), config
    )
    assert collect_tuples(result.rows) == sorted(
        reference_cosine_groups(range(len(vectors)), vectors), key=repr
    )


@pytest.mark.parametrize("chance", [NNDescentConfig().seed_chance, 0.999])
@pytest.mark.parametrize("count", [100, 20_000, 10**7, 10**10])
def test_lsh_params_meet_target_collision_probability_at_threshold(count, chance):
    num_tables, num_bits = nn_descent._choose_lsh_params(
        count, NNDescentConfig(), chance
    )
    assert 1 - (1 - (1 - math.acos(0.95) / math.pi) ** num_bits) ** num_tables >= chance


@pytest.mark.parametrize("copies", [0, 1_500])
def test_recall_audit_detects_missed_rare_links(spark, monkeypatch, copies):
    pairs = generate_clusters(10, 3, 2, 0.05, width=64)
    cluster = generate_clusters(11, 1, copies, 0.01, width=64)
    vectors = np.vstack(
        [generate_clusters(12, 600, 1, 0, width=64), pairs, cluster]
    ).tolist()
    original_hash_groups = nn_descent._hash_groups
    exclude_pairs_filter = "id NOT BETWEEN 600 AND 605"
    monkeypatch.setattr(
        nn_descent,
        "_hash_groups",
        lambda points_df, *args: original_hash_groups(
            points_df.filter(exclude_pairs_filter), *args
        ),
    )
    config = NNDescentConfig(audit_rows=8, max_iterations=1, least_recall=0)
    result = nn_descent.find_near_duplicates(
        embeddings(spark, list(enumerate(vectors))), config
    )
    assert (
        collect_tuples(result.rows.filter("vec_id BETWEEN 600 AND 605"), "n_links")
        == [(0,)] * 6
    )
    assert result.recall == 0


def test_recall_audit_is_bounded_and_uses_synthetic_links_when_none_exist(
    spark, monkeypatch
):
    df = embeddings(
        spark, list(enumerate(generate_clusters(15, 3_000, 1, 0, width=64).tolist()))
    )
    sample_sizes = []
    original_true_links = nn_descent._true_links
    monkeypatch.setattr(
        nn_descent,
        "_true_links",
        lambda *args: sample_sizes.append(len(args[0])) or original_true_links(*args),
    )
    result = nn_descent.find_near_duplicates(
        df, NNDescentConfig(audit_rows=100, max_audit_rows=400)
    )
    assert sum(sample_sizes) < 500 and result.recall >= 0.99
    assert (
        set(collect_tuples(result.rows, "n_links", "kept")) == {(0, True)}
        and result.rows.count() == 3_000
    )
    with pytest.raises(RuntimeError, match="audited recall"):
        nn_descent.find_near_duplicates(
            df,
            NNDescentConfig(
                hash_tables=1, group_rows=8, max_iterations=1, max_audit_rows=400
            ),
        )


def test_find_near_duplicates_on_empty_input_returns_no_rows(spark):
    assert nn_descent.find_near_duplicates(embeddings(spark, [])).rows.collect() == []


def test_dedup_query_matches_brute_force_on_sample_with_added_near_duplicates(
    spark, sample_dir, tmp_path
):
    vectors = [
        vector
        for (vector,) in collect_tuples(
            queries.read_table(spark, sample_dir, "embeddings"), "embedding"
        )
    ]
    vectors += (
        np.array(vectors[:40] * 2)
        + np.random.default_rng(16).normal(0, 0.025, (80, 64))
    ).tolist()
    embeddings(spark, list(enumerate(vectors))).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    result_df = queries.embedding_groups(spark, str(tmp_path))
    expected = reference_cosine_groups(range(len(vectors)), vectors)
    assert collect_tuples(
        result_df.filter("audited_recall >= 0.99").drop("audited_recall")
    ) == sorted(expected, key=repr)
    assert sum(link_count for _, link_count, _, _ in expected) >= 160
