import random
import string
from itertools import combinations

import pytest
import xxhash

from hourlake.llm import queries, simhash
from hourlake.operators.components import connected_components
from hourlake.session import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    components,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_tuples

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def fingerprint(text: str | None) -> int:
    words = split_words((text or "").translate(LOWER))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def group_by_hamming_distance(ids, fingerprints):
    return components(
        ids, lambda i, j: (fingerprints[i] ^ fingerprints[j]).bit_count() <= 3
    )


@pytest.mark.parametrize("radius", [0, 1, 3])
@pytest.mark.parametrize("fixed", [0, 2**58 - 1])
def test_every_bit_combination_within_radius_is_excluded_by_some_mask(radius, fixed):
    masks = simhash.covering_masks(fixed, radius)
    assert all(mask & fixed == fixed != mask for mask in masks)
    for bits in combinations(
        [bit for bit in range(64) if not fixed >> bit & 1], radius
    ):
        assert any(not mask & sum(1 << bit for bit in bits) for mask in masks)


def test_splitting_oversized_buckets_preserves_connected_components(spark):
    rng = random.Random(4)
    fingerprints = list(
        {
            sum(1 << bit for bit in rng.sample(range(22), rng.randint(2, 9))) - 2**63
            for _ in range(400)
        }
    )
    edges_df = simhash.find_spanning_edges(
        create_local_df(spark, zip(fingerprints), "node bigint"),
        radius=3,
        bucket_rows=16,
    )
    labels = dict(collect_tuples(connected_components(edges_df)))
    expected = group_by_hamming_distance(fingerprints, fingerprints)
    assert 1 < len(set(expected)) < len(fingerprints)
    label_pairs = {
        (labels.get(node, node), expected_label)
        for node, expected_label in zip(fingerprints, expected)
    }
    assert (
        len(label_pairs)
        == len(set(expected))
        == len({label for label, _ in label_pairs})
    )


def test_edge_case_rows_match_brute_force(spark, hot_keys):
    long_text = generate_text(1, 70_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "ONE",
        long_text,
        long_text.upper() + " more",
        "ä b c",
        "Ä b c",
        "a b c d",
        *[generate_text(2)] * 9,
    ]
    rows = [*enumerate(texts, -3), (0, "one"), (0, "one")]
    ids = [doc_id for doc_id, _ in rows]
    fingerprint_by_text = {text: fingerprint(text) for _, text in rows}
    fingerprints = [fingerprint_by_text[text] for _, text in rows]
    result = collect_tuples(
        simhash.near_duplicates(
            with_conflicting_columns(documents(spark, rows), "fingerprint")
        )
    )
    unsigned = [(doc_id, bits % 2**64, group) for doc_id, bits, group in result]
    assert sorted(unsigned) == sorted(
        zip(ids, fingerprints, group_by_hamming_distance(ids, fingerprints))
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    rows = [
        (5, generate_text(1)),
        (2, generate_text(1).upper()),
        (2, generate_text(1).upper()),
        (7, generate_text(2)),
        (None, generate_text(2)),
        (9, None),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows), "component_id")
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert collect_tuples(deduplicated_df, "doc_id") == [(2,), (7,), (9,), (None,)]
    assert deduplicated_df.columns == docs_df.columns
    assert simhash.drop_near_duplicates(docs_df.limit(0)).collect() == []


def test_texts_with_same_id_are_deduplicated_independently(spark):
    rows = [
        (1, generate_text(1)),
        (4, generate_text(1)),
        (4, generate_text(2)),
        (6, generate_text(3)),
        (6, generate_text(3).upper()),
        (8, None),
        (8, ""),
    ]
    deduplicated = collect_tuples(
        simhash.drop_near_duplicates(documents(spark, rows)), "doc_id", "text"
    )
    assert [(doc_id, (text or "").lower()) for doc_id, text in deduplicated] == [
        (1, generate_text(1)),
        (4, generate_text(2)),
        (6, generate_text(3)),
        (8, ""),
    ]


def test_simhash_groups_query_matches_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    ids, texts = zip(
        *collect_tuples(
            queries.read_table(spark, data_dir, "documents"), "doc_id", "text"
        )
    )
    fingerprints = list(map(fingerprint, texts))
    expected = zip(
        ids,
        (f"{bits:016x}" for bits in fingerprints),
        group_by_hamming_distance(ids, fingerprints),
    )
    assert collect_tuples(queries.simhash_groups(spark, data_dir)) == sorted(
        expected, key=repr
    )


def test_keeps_null_id_duplicates_and_handles_empty_input(spark):
    docs_df = documents(spark, [(None, "same text"), (1, "same text")] * 2)
    assert collect_tuples(simhash.drop_near_duplicates(docs_df), "doc_id") == [
        (1,),
        (None,),
        (None,),
    ]
    assert simhash.near_duplicates(docs_df.limit(0)).collect() == []
