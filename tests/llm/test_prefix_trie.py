"""Tests for the conversation prefix trie. All chat turns are synthetic."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from hourlake.llm import prefix_trie
from hourlake.llm.turns import with_positions
from hourlake.session import session_settings, create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_tuples

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def reference_trie(conversations: dict[int, list[tuple]]) -> list[tuple]:
    """Compute the expected trie nodes by enumerating every conversation prefix in a dictionary."""
    paths = {
        c: tuple((role or "", text or "") for role, text in turns)
        for c, turns in conversations.items()
    }
    members = defaultdict(list)
    children = defaultdict(list)
    for conv_id in sorted(paths):
        for depth in range(len(paths[conv_id]) + 1):
            members[paths[conv_id][:depth]].append(conv_id)
    nodes = []
    for prefix in sorted(members, key=len, reverse=True):
        conv_ids, child_stats = members[prefix], children[prefix]
        leaf_count = sum(child_leaves for child_leaves, _ in child_stats) or 1
        saved_words = sum(child_saved for _, child_saved in child_stats) + (
            len(conv_ids) - 1
        ) * len(split_words(prefix[-1][1] if prefix else ""))
        ending_digest = hashlib.sha256(
            ",".join(str(c) for c in conv_ids if paths[c] == prefix).encode()
        ).hexdigest()
        parent_id = members[prefix[:-1]][0] if prefix else None
        nodes.append(
            (
                conv_ids[0],
                len(prefix),
                parent_id,
                len(conv_ids),
                len(child_stats),
                leaf_count,
                saved_words,
                ending_digest,
            )
        )
        children[prefix[:-1]].append((leaf_count, saved_words))
    return sorted(nodes, key=repr)


def build_trie(
    spark, conversations: dict[int, list[tuple]], step: int = 1, **options
) -> prefix_trie.Trie:
    rows = [
        (c, step * n, *turn)
        for c, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    random.Random(0).shuffle(rows)
    conv_ids_df = create_local_df(
        spark, [(c,) for c in conversations], "conv_id bigint"
    )
    return prefix_trie.build(
        create_local_df(spark, rows, TURNS_SCHEMA), conv_ids_df, **options
    )


@pytest.mark.parametrize(
    ("width", "shard_rows"), [(32, 20_000), (32, 9), (3, 25), (1, 70)]
)
def test_trie_matches_reference_regardless_of_shard_and_segment_boundaries(
    spark, hot_keys, width, shard_rows
):
    rng = random.Random(width + shard_rows)
    choices = [("user", "a b"), ("user", "c"), ("assistant", "a b")]
    conversations = {
        c: rng.choices(choices, [6, 1, 1], k=rng.randrange(10))
        for c in rng.sample(range(-99, 999), 150)
    }
    trie = build_trie(
        spark, conversations, step=1_500, width=width, shard_rows=shard_rows
    )
    assert collect_tuples(prefix_trie.with_ending_digests(trie)) == reference_trie(
        conversations
    )


def test_splits_heavily_duplicated_and_very_long_conversations(spark):
    long_conv = [("user", f"turn number {n}") for n in range(640)]
    conversations = {c: long_conv[:2] for c in range(3, 400)} | {
        0: long_conv,
        1: long_conv[:320],
        2: [*long_conv[:321], ("user", "bye")],
    }
    trie = build_trie(spark, conversations, shard_rows=60)
    assert (
        max(len(members) for (members,) in collect_tuples(trie.endings, "members"))
        < 120
    )
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        assert collect_tuples(prefix_trie.with_ending_digests(trie)) == reference_trie(
            conversations
        )


def test_handles_edge_case_rows(spark):
    conversations = {
        n: [(None, text), ("user", generate_text(1, 20_000))]
        for n, text in enumerate(EDGE_CASE_TEXTS * 2)
    }
    conversations |= {
        20: [("a:b", "c")],
        21: [("a", "b:c")],
        22: [("user", "first"), *[("user", "twice")] * 2],
    }
    rows = [
        (c, n, *turn)
        for c, turns in conversations.items()
        for n, turn in enumerate(turns)
        if c != 22
    ]
    rows += [
        *[(22, -5, "user", "twice")] * 2,
        (22, None, "user", "first"),
        (None, 0, "user", "nobody's"),
    ]
    turns_df = with_conflicting_columns(
        create_local_df(spark, rows, TURNS_SCHEMA),
        "path",
        "position",
        "block",
        "depth",
        "shard",
    )
    assert collect_tuples(
        prefix_trie.with_ending_digests(prefix_trie.build(turns_df))
    ) == reference_trie(conversations)
    assert (
        prefix_trie.with_ending_digests(prefix_trie.build(turns_df.limit(0))).collect()
        == []
    )


def test_tied_turn_numbers_sort_consistently_across_conversations(spark):
    rows = [
        (c, 0, "user", text)
        for c, texts in enumerate(["abc", "cba", "bca"])
        for text in texts
    ]
    assert collect_tuples(
        prefix_trie.build(create_local_df(spark, rows, TURNS_SCHEMA)).endings
    ) == [(0, 3, [0, 1, 2])]


def test_positions_are_consecutive_across_turn_number_blocks(spark):
    turn_numbers = [None, -(2**63), -1, 0, 1, 4_095, 4_096, 2**63 - 1]
    turns_df = create_local_df(
        spark, [(c, n, "", "") for c in (1, 2) for n in turn_numbers], TURNS_SCHEMA
    )
    assert set(collect_tuples(with_positions(turns_df, []), "position", "turn")) == set(
        enumerate(turn_numbers)
    )


@pytest.mark.parametrize("turn", ["NULL", "id % 3"])
def test_sort_is_distributed_across_tasks_when_turn_numbers_are_skewed(
    spark, hot_keys, turn
):
    turns_df = spark.range(6_000).selectExpr(
        "7L AS conv_id", f"bigint({turn}) AS turn", "string(id % 10 = 0) AS text"
    )
    settings = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        positions_df = with_positions(turns_df, ["text"]).withColumn(
            "task", F.spark_partition_id()
        )
        actual = sorted(
            collect_tuples(positions_df, "position", "turn", "text", "task")
        )
    assert [row[:3] for row in actual] == [
        (n, *row)
        for n, row in enumerate(sorted(collect_tuples(turns_df, "turn", "text")))
    ]
    assert max(Counter(task for *_, task in actual).values()) < 2_000


def test_trie_matches_reference_when_turn_and_segment_blocks_are_split(
    spark, hot_keys, monkeypatch
):
    monkeypatch.setattr("hourlake.llm.turns._BLOCK_BITS", 2)
    long_conv = [("user", "word " * (n % 5)) for n in range(70)]
    conversations = {
        c: [*long_conv[: 9 * c], ("user", "aside"), *long_conv[9 * c + 1 :]]
        for c in range(8)
    }
    conversations |= {8: long_conv, 9: long_conv, 10: long_conv[:32]}
    trie = build_trie(spark, conversations, width=2, shard_rows=100)
    assert collect_tuples(prefix_trie.with_ending_digests(trie)) == reference_trie(
        conversations
    )
