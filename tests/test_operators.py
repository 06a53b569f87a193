"""Tests comparing the generic operators with brute-force implementations on adversarial inputs."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from fractions import Fraction
from itertools import combinations, groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from hourlake.functions.time import MICROS_PER_MINUTE
from hourlake.operators import pairing, similarity
from hourlake.operators.bipartite import page_rank
from hourlake.operators.calendar import fill_missing_steps
from hourlake.operators.communities import detect_communities, resolve_label_moves
from hourlake.operators.components import connected_components
from hourlake.operators.forest import find_roots
from hourlake.operators.history import build_validity_intervals
from hourlake.operators.neighbours import nearest_sets
from hourlake.operators.ranking import rank_all, top_per_group
from hourlake.operators.sessions import sessionize
from hourlake.operators.similarity import similar_sets
from hourlake.operators.skew import HotKeys, lookup_join
from hourlake.session import session_settings, create_local_df
from tests.support import parse_utc_timestamp, plan_of, collect_tuples

START = parse_utc_timestamp("2026-03-01T00:00:00")


@pytest.fixture
def many_tasks(spark):
    """Disable AQE partition coalescing so that small shuffles span many tasks, as large ones would."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "13",
    }
    with session_settings(spark, settings):
        yield


def sort_rows(rows):
    return sorted(rows, key=repr)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(spark, hot_keys, how):
    keys = [1] * 9 + [2] * 5 + [None] * 5 + [3, 4]
    facts_df = create_local_df(
        spark, [(key, row_id) for row_id, key in enumerate(keys)], "key bigint, row int"
    )
    lookup_df = create_local_df(
        spark,
        [(1, "hot"), (3, "plain"), (5, "unused"), (None, "null")],
        "key int, value string",
    )
    assert len(HotKeys.find(facts_df, ["key"]).hashes) == 3
    assert collect_tuples(
        lookup_join(facts_df, lookup_df, ["key"], how)
    ) == collect_tuples(facts_df.join(lookup_df, "key", how))


def test_lookup_join_spreads_hot_keys_across_partitions(spark, many_tasks):
    skewed_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    facts_df = spark.range(180_000, numPartitions=6).select(skewed_key.alias("key"))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = lookup_join(facts_df, facts_df.groupBy("key").count(), ["key"])
        partition_sizes = [
            count
            for _, count in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 180_000
    assert max(partition_sizes) < 15_000


def test_top_per_group_applies_limit_before_shuffle(spark):
    df = spark.range(100, numPartitions=4).withColumn("group", F.col("id") % 2)
    top_df = top_per_group(df, ["group"], [F.desc("id")], 2)
    assert collect_tuples(top_df, "place", "id") == [(1, 98), (1, 99), (2, 96), (2, 97)]
    assert "row_number(), 2, Partial" in plan_of(top_df)


def test_rank_all_assigns_global_ranks_across_partitions(spark, many_tasks):
    assert (
        rank_all(spark.range(500), [F.desc("id")]).filter("place != 500 - id").isEmpty()
    )


def test_long_gaps_are_filled(spark):
    filled_df = fill_missing_steps(
        create_local_df(spark, [(-3, 7), (25_000, 9)], "step bigint, count bigint"),
        "step",
    )
    assert tuple(
        filled_df.agg(F.count("*"), F.count_distinct("step"), F.sum("count")).first()
    ) == (25_004, 25_004, 16)


def test_sessionize_splits_on_inactivity_gap(spark, either_path):
    rng = random.Random(1)
    gaps = [timedelta(minutes=minutes) for minutes in (0, 1, 29, 30, 30, 61)]
    gaps.append(timedelta(minutes=30, microseconds=1))
    rows, expected = [], []
    for key, count in {"busy": 400, "other": 40, "quiet": 2}.items():
        time, sessions = START, []
        for _ in range(count):
            time += (gap := rng.choice(gaps))
            if not sessions or gap > timedelta(minutes=30):
                sessions.append([])
            sessions[-1].append((key, time, rng.choice(["a", "b", "c", None])))
        rows += [row for session in sessions for row in session]
        expected += [
            (key, s[0][1], s[-1][1], len(s), len({item for *_, item in s} - {None}))
            for s in sessions
        ]
    rng.shuffle(rows)
    df = create_local_df(spark, rows, "key string, time timestamp, item string")
    assert sorted(
        collect_tuples(sessionize(df, "key", "time", "item", 30 * MICROS_PER_MINUTE))
    ) == sorted(expected)


def test_validity_intervals_collapse_consecutive_equal_values(spark, either_path):
    rng = random.Random(2)
    rows, expected = [], []
    for key, (count, repeat_probability) in enumerate(
        [(300, 0), (300, 0.9), (50, 1), (1, 0)]
    ):
        time, value, history = START, "a", []
        for _ in range(count):
            time += timedelta(minutes=rng.choice([1, 20, 200]))
            value = value if rng.random() < repeat_probability else rng.choice("aAb")
            history.append((key, time, value))
        starts = [next(run) for _, run in groupby(history, key=lambda row: row[2])]
        ends = [row[1] for row in starts[1:]] + [None]
        expected += [
            (key, n, row[2], row[1], end)
            for n, (row, end) in enumerate(zip(starts, ends, strict=True), 1)
        ]
        rows += history
    df = create_local_df(spark, rows, "key int, time timestamp, value string")
    assert set(
        collect_tuples(
            build_validity_intervals(
                df, "key", "time", "value", HotKeys.find(df, ["key"])
            )
        )
    ) == set(expected)


def test_find_roots_handles_deep_chains_stars_and_cycles(spark, either_path):
    parents = {node: node - 1 for node in range(1, 71)} | {
        node: 100 for node in range(101, 120)
    }
    parents |= {200: 201, 201: 202, 202: 200, 203: 200, 204: 203, 210: 211, 211: 210}
    root_and_depth = {node: (0, node) for node in range(1, 71)} | {
        node: (100, 1) for node in range(101, 120)
    }
    expected = [
        (node, parent, *root_and_depth.get(node, (None, None)))
        for node, parent in parents.items()
    ]
    edges_df = create_local_df(spark, parents.items(), "node bigint, parent bigint")
    assert collect_tuples(find_roots(edges_df)) == sort_rows(expected)


def test_plan_size_estimate_stays_bounded_as_depth_grows(spark):
    def estimate_size_in_bytes(depth):
        chain_df = spark.range(1, depth + 1).select(
            F.col("id").alias("node"), (F.col("id") - 1).alias("parent")
        )
        roots_df = find_roots(chain_df)
        assert roots_df.filter("root = 0 AND depth = node").count() == depth
        return roots_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()

    assert (
        estimate_size_in_bytes(4000).bit_length()
        < 1.5 * estimate_size_in_bytes(600).bit_length()
    )


def test_connected_components_across_partitions(spark, many_tasks, either_path):
    rng = random.Random(3)
    chain = [(node, node + 1) for node in range(1000, 1400)]
    star = [(-(2**63), leaf) for leaf in range(2000, 2200)]
    edges = (
        chain
        + star
        + [(rng.randrange(400), rng.randrange(400)) for _ in range(250)]
        + [(2**63 - 1, 2**63 - 1)]
    )
    expected = {node: frozenset([node]) for edge in edges for node in edge}
    for a, b in edges:
        merged = expected[a] | expected[b]
        expected.update(dict.fromkeys(merged, merged))

    assignments = collect_tuples(
        connected_components(create_local_df(spark, edges, "a bigint, b bigint"))
    )
    actual = defaultdict(set)
    for node, component in assignments:
        actual[component].add(node)
    assert len(assignments) == len(expected)
    assert set(map(frozenset, actual.values())) == set(expected.values())


@pytest.mark.parametrize("iterations", [0, 1, 6])
def test_page_rank_matches_power_iteration(spark, either_path, iterations):
    rng = random.Random(4)
    edges = [
        (rng.choice([0, rng.randrange(30)]), rng.choice([0, rng.randrange(20)]))
        for _ in range(120)
    ]
    adjacency = np.zeros((50, 50))
    for left, right in edges:
        adjacency[left, 30 + right] = adjacency[30 + right, left] = 1
    degrees = adjacency.sum(axis=0)
    scores = np.full(50, uniform := 1 / np.count_nonzero(degrees))
    for _ in range(iterations):
        scores = 0.15 * uniform + 0.85 * adjacency @ (scores / np.maximum(degrees, 1))

    actual = collect_tuples(
        page_rank(create_local_df(spark, edges, "left int, right int"), iterations)
    )
    expected = {
        right: (degrees[30 + right], pytest.approx(scores[30 + right]))
        for _, right in edges
    }
    assert {right: (degree, score) for right, degree, score in actual} == expected


def test_community_detection_is_robust_to_hubs_and_independent_of_partitioning(
    spark, request
):
    rng = random.Random(5)
    edges = [
        (left, left // 50 * 12 + right)
        for left in range(200)
        for right in rng.sample(range(12), 5)
    ]
    edges += [(left, 99) for left in range(200)] + [(999, right) for right in range(48)]
    edges_df = create_local_df(spark, edges, "left int, right int")
    labels = dict(collect_tuples(detect_communities(edges_df).labels, "right", "label"))

    dominant_labels = [
        Counter(labels[group * 12 + n] for n in range(12)).most_common(1)[0]
        for group in range(4)
    ]
    assert len({label for label, _ in dominant_labels}) == 4
    assert sum(count for _, count in dominant_labels) >= 40
    for fixture in ("many_tasks", "hot_keys"):
        request.getfixturevalue(fixture)
    assert (
        dict(
            collect_tuples(
                detect_communities(edges_df.repartition(5)).labels, "right", "label"
            )
        )
        == labels
    )


def test_community_detection_iterates_until_convergence(spark):
    ring = [(left, (left + step) % 120) for left in range(120) for step in range(4)]
    result = detect_communities(create_local_df(spark, ring, "left int, right int"))
    assert result.sweeps > 4
    assert result.modularity > 0.7


def test_chained_label_moves_resolve_to_final_community(spark):
    moves_df = create_local_df(
        spark, [("a", "b"), ("b", "c"), ("x", "y")], "label string, new_label string"
    )
    assert collect_tuples(resolve_label_moves(moves_df)) == [
        ("a", "c"),
        ("b", "c"),
        ("x", "y"),
    ]


def test_block_join_bounds_block_pair_size_for_hot_keys(spark, monkeypatch):
    monkeypatch.setattr(pairing, "_ROWS_PER_BLOCK", 5)
    df = spark.range(400).withColumn("key", F.col("id") % 1)
    pairs_df = pairing.block_join(
        df, df, "key", pairing.num_blocks_for(F.lit(400)), ["id"]
    )
    block_pair_counts_df = pairs_df.groupBy("one_block", "other_block").count()
    assert block_pair_counts_df.agg(
        F.sum("count") == 400**2, F.max("count") < 250
    ).first() == (True, True)
    assert (
        pairs_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 400**2 / 3
    )


def generate_random_sets(seed: int, heavy: int) -> dict[str, set[str]]:
    """Generate small sets drawn from rare members and `heavy` frequent ones, plus large near-duplicate sets."""
    rng = random.Random(seed)
    sets = {
        f"s{n}": {f"rare{rng.randrange(260)}" for _ in range(rng.randint(0, 4))}
        | {
            f"heavy{rng.randrange(heavy)}"
            for _ in range(rng.randint(1, 2 + heavy // 12))
        }
        for n in range(160)
    }
    return sets | {
        f"large{size}": {f"rare{member}" for member in range(size)}
        for size in (15, 30, 31, 60, 121)
    }


def create_membership_df(spark, sets):
    rows = [(item, member) for item, members in sets.items() for member in members]
    return create_local_df(spark, rows + rows[:20], "item string, member string")


@pytest.mark.parametrize(
    ("heavy", "heavy_degree", "min_shared"),
    [(4, 999, 2), (4, 20, 2), (4, 20, 1), (90, 3, 2), (90, 1, 3), (1_500, 4, 2)],
)
def test_nearest_sets_matches_brute_force(
    spark, monkeypatch, either_path, heavy, heavy_degree, min_shared
):
    monkeypatch.setattr(pairing, "_ROWS_PER_BLOCK", 10)
    sets = generate_random_sets(6, heavy)
    degrees = Counter(member for members in sets.values() for member in members)
    assert (
        heavy < 1_024
        or sum(degree > heavy_degree for degree in degrees.values()) > 1_024
    )
    expected = []
    for item, members in sets.items():
        candidates = [
            (-len(members & s) / len(members | s), name, len(members & s))
            for name, s in sets.items()
            if name != item
        ]
        top_k = sorted(
            candidate for candidate in candidates if candidate[2] >= min_shared
        )[:3]
        expected += [
            (item, rank, name, shared, -score)
            for rank, (score, name, shared) in enumerate(top_k, 1)
        ]
    nearest_df = nearest_sets(
        create_membership_df(spark, sets), 3, min_shared, heavy_degree
    )
    assert collect_tuples(
        nearest_df, "item", "place", "partner", "shared", "jaccard"
    ) == sort_rows(expected)


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(1, 3), Fraction(1)])
def test_similar_sets_matches_brute_force(spark, monkeypatch, threshold):
    monkeypatch.setattr(similarity, "_MEMBERS_PER_CHUNK", 4)
    monkeypatch.setattr(pairing, "_ROWS_PER_BLOCK", 10)
    sets = generate_random_sets(7, heavy=4)
    eligible = sorted(
        (item, members) for item, members in sets.items() if len(members) >= 2
    )
    expected = [
        (a, b, len(set_a & set_b), len(set_a & set_b) / len(set_a | set_b))
        for (a, set_a), (b, set_b) in combinations(eligible, 2)
        if len(set_a & set_b) >= threshold * len(set_a | set_b)
    ]
    assert collect_tuples(
        similar_sets(create_membership_df(spark, sets), threshold, min_size=2)
    ) == sort_rows(expected)


def test_members_in_every_set_do_not_cause_join_explosion(spark):
    """A self-join on either of the two bots would produce 1.8 billion pairs."""
    members = F.array(
        F.lit("bot1"),
        F.lit("bot2"),
        *(F.format_string(f"{n}-%d", "id") for n in range(2)),
    )
    memberships_df = spark.range(60_000).select(
        F.col("id").alias("item"), F.explode(members).alias("member")
    )
    nearest_df = nearest_sets(memberships_df, 2, min_shared=2)
    assert collect_tuples(nearest_df.groupBy("partner").count()) == [
        (0, 59_999),
        (1, 59_999),
        (2, 2),
    ]
    assert similar_sets(memberships_df, Fraction(1, 2)).isEmpty()
