import random
from collections import Counter, defaultdict

from hourlake.llm import packing, queries
from hourlake.session import create_local_df
from tests.llm.corpus import with_conflicting_columns
from tests.support import collect_dicts, collect_tuples

COSTS = {4: 6, 8: 9, 16: 20}


def assert_valid_packing(placements, doc_lengths, allowed_lengths):
    """Assert that token counts match, chunks are contiguous and capacities are minimal, then return the utilization."""
    packed_counts = Counter()
    sequences = defaultdict(list)
    for row in placements:
        packed_counts[row["doc_id"]] += row["n_tokens"]
        sequences[row["sequence_id"]].append(row)
    assert packed_counts == doc_lengths
    assert all(row["n_tokens"] == 0 for row in sequences.pop(None, []))
    for chunks in sequences.values():
        end = 0
        for chunk in sorted(chunks, key=lambda row: row["position"]):
            assert chunk["position"] == end
            end += chunk["n_tokens"]
        assert {chunk["capacity"] for chunk in chunks} == {
            min(length for length in allowed_lengths if length >= end)
        }
    return sum(packed_counts.values()) / sum(
        chunks[0]["capacity"] for chunks in sequences.values()
    )


def test_best_fit_selects_tightest_sequence_or_opens_cheapest():
    sequence_ids, capacities, positions = packing.best_fit(
        [10, 7, 5, 3, 1, 0], COSTS
    ).tolist()
    assert (
        sequence_ids[:4] == [0, 1, 0, 2]
        and sequence_ids[4] in (0, 1, 2)
        and sequence_ids[5] == -1
    )
    assert (capacities[:4], positions[:4]) == ([16, 8, 16, 4], [0, 0, 10, 0])


def reference_best_fit(sizes, costs):
    """Return each sequence's (token count, final capacity), scanning all open sequences for every chunk."""
    sequences = []
    for index, size in enumerate(sizes):
        # Break ties on remaining capacity in favor of the most recently used sequence.
        if candidates := [
            sequence for sequence in reversed(sequences) if sequence["room"] >= size
        ]:
            chosen = min(candidates, key=lambda sequence: sequence["room"])
        else:
            lengths, remaining_tokens = (
                length for length in sorted(costs) if length >= size
            ), sum(sizes[index:])
            chosen = {
                "used": 0,
                "room": min(
                    lengths,
                    key=lambda length: costs[length] / min(length, remaining_tokens),
                ),
            }
        chosen.update(used=chosen["used"] + size, room=chosen["room"] - size)
        sequences = [
            *(sequence for sequence in sequences if sequence is not chosen),
            chosen,
        ]
    token_counts = sorted(sequence["used"] for sequence in sequences)
    return [
        (used, min((length for length in costs if length >= used), key=costs.get))
        for used in token_counts
    ]


def test_best_fit_matches_reference():
    for seed in range(50):
        sizes = sorted(random.Random(seed).choices(range(1, 17), k=40), reverse=True)
        sequence_ids, capacities, positions = packing.best_fit(sizes, COSTS)
        usage = {
            sequence_id: (end, capacity)
            for sequence_id, end, capacity in zip(
                sequence_ids, positions + sizes, capacities
            )
        }
        assert sorted(usage.values()) == reference_best_fit(sizes, COSTS)


def test_sequence_capacity_shrinks_to_fit():
    assert packing.best_fit([5, 5, 5], {5: 9, 8: 10})[1].tolist() == [5, 5, 5]


def test_packs_edge_case_rows_losslessly_regardless_of_order(spark):
    rng = random.Random(7)
    rows = [(n, rng.randrange(40)) for n in range(300)]
    rows += [(1_000, 5_000), (1_001, None), (None, 3), *[(1_002, 7)] * 150]
    docs_df = with_conflicting_columns(
        create_local_df(spark, rows, "doc_id bigint, n_tokens int"),
        "copy",
        "start",
        "shard",
    )
    packed_df = packing.pack(docs_df, COSTS, shard_pieces=200)
    doc_lengths = Counter()
    for doc_id, length in rows:
        doc_lengths[doc_id] += length or 0
    assert assert_valid_packing(collect_dicts(packed_df), doc_lengths, COSTS) > 0.97
    assert (
        len(set(collect_tuples(packed_df, "doc_id", "copy", "start")))
        == packed_df.count()
    )
    assert collect_tuples(
        packing.pack(docs_df.repartition(5), COSTS, shard_pieces=200)
    ) == collect_tuples(packed_df)
    assert packing.pack(docs_df.limit(0)).collect() == []


def test_duplicates_exceeding_shard_size_are_each_packed_once(spark):
    docs_df = create_local_df(
        spark, [(1, 7)] * 1_001 + [(2, 20)] * 100, "doc_id bigint, n_tokens int"
    )
    packed_df = packing.pack(docs_df, COSTS, shard_pieces=100)
    assert_valid_packing(collect_dicts(packed_df), Counter({1: 7_007, 2: 2_000}), COSTS)
    assert sorted(collect_tuples(packed_df.filter("doc_id = 1"), "copy")) == [
        (copy_index,) for copy_index in range(1_001)
    ]


def test_build_sequences_concatenates_and_pads_token_ids(spark):
    rows = [(1, list(range(100, 119)), 19), (2, [7, 8, 9, 10], 4), (3, [], 0)]
    docs_df = create_local_df(
        spark, rows, "doc_id bigint, token_ids array<int>, n_tokens int"
    )
    sequences_df = packing.build_sequences(
        packing.pack(docs_df, COSTS), docs_df, padding=0
    )
    assert collect_tuples(sequences_df, "input_ids", "doc_ids", "positions") == [
        (list(range(100, 116)), [1], [0]),
        ([7, 8, 9, 10, 116, 117, 118, 0], [2, 1], [0, 4]),
    ]


def test_packed_sequences_query_packs_all_tokens_with_high_utilization(
    spark, sample_dir, tokenizer
):
    texts = dict(
        collect_tuples(
            queries.read_table(spark, sample_dir, "documents"), "doc_id", "text"
        )
    )
    doc_lengths = Counter(
        {
            i: len(tokenizer.encode(text, add_special_tokens=False))
            for i, text in texts.items()
        }
    )
    assert (
        assert_valid_packing(
            collect_dicts(queries.packed_sequences(spark, sample_dir)),
            doc_lengths,
            packing.DEFAULT_LENGTHS,
        )
        > 0.99
    )
