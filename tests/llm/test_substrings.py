import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest

from hourlake.llm import queries, substrings
from hourlake.llm.frames import ensure_deterministic_order, store
from hourlake.llm.substrings import (
    remove_duplicate_substrings,
    find_duplicate_intervals,
    rolling_hashes,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_dicts, collect_tuples


def reference_deduplicate_substrings(rows, window_size):
    """Remove words covered by an n-gram that also occurs under a smaller doc_id, comparing words rather than hashes."""
    tokenized = [(doc_id, split_words(text)) for doc_id, text in rows]
    ngrams_per_doc = [
        [tuple(words[i : i + window_size]) for i in range(len(words) - window_size + 1)]
        for _, words in tokenized
    ]
    min_doc_ids = {}
    for (doc_id, _), ngrams in zip(tokenized, ngrams_per_doc):
        min_doc_ids.update(
            {
                ngram: min(min_doc_ids.get(ngram, doc_id), doc_id)
                for ngram in ngrams
                if doc_id is not None
            }
        )
    for (doc_id, words), ngrams in zip(tokenized, ngrams_per_doc):
        duplicate_starts = [
            i
            for i, ngram in enumerate(ngrams)
            if doc_id is not None and min_doc_ids[ngram] < doc_id
        ]
        removed_indices = {
            start + offset
            for start in duplicate_starts
            for offset in range(window_size)
        }
        yield doc_id, len(words), len(removed_indices), [
            word for i, word in enumerate(words) if i not in removed_indices
        ]


def test_rolling_hashes_are_position_independent():
    hashes = rolling_hashes(
        np.array([5, 7, 9, 7, 5, 7, 9], np.uint64), 3, 0x9E3779B97F4A7C15
    ).tolist()
    assert hashes[0] == hashes[4] and len(set(hashes)) == 4


@pytest.mark.parametrize(
    ("window", "bucket_bytes"), [(4, 2**23), (1, 50_000), (5, 20_000)]
)
def test_substring_deduplication_matches_brute_force(spark, window, bucket_bytes):
    rng = random.Random(3)
    rows = [
        (rng.randrange(-30, 90), " ".join(rng.choices("abcdeÄ", k=rng.randrange(40))))
        for _ in range(150)
    ]
    rows += [
        *enumerate(EDGE_CASE_TEXTS, 100),
        (None, rows[0][1]),
        (None, None),
        *[rows[1]] * 60,
    ]
    rows += [
        (200, generate_text(1, 20_000)),
        (2**62, generate_text(1, 15_000) + " " + generate_text(2, 9)),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows), "n_words", "bucket")
    deduplicated = collect_dicts(
        remove_duplicate_substrings(docs_df, window, bucket_bytes=bucket_bytes)
    )
    actual = [
        (row["doc_id"], row["n_words"], row["n_removed"], split_words(row["text"]))
        for row in deduplicated
    ]
    assert sorted(actual, key=repr) == sorted(
        reference_deduplicate_substrings(rows, window), key=repr
    )
    assert {row["version"] for row in deduplicated} == {"clash"}


def test_texts_with_same_id_are_deduplicated_independently(spark):
    rng = random.Random(5)
    rows = [
        (9, f"{rng.getrandbits(60):x} " * (n % 7) + f"a b c {n}") for n in range(3_000)
    ]
    rows.append((1, "a b c"))
    deduplicated = collect_dicts(
        remove_duplicate_substrings(
            documents(spark, rows), window=3, bucket_bytes=30_000
        )
    )
    actual = [
        (row["doc_id"], row["n_words"], row["n_removed"], split_words(row["text"]))
        for row in deduplicated
    ]
    assert sorted(actual) == sorted(reference_deduplicate_substrings(rows, 3))


def test_plan_has_only_two_shuffles_and_both_use_partition_id_passthrough(
    spark, capsys
):
    texts_df = spark.range(9).selectExpr(
        "id AS doc_id", "0L AS version", "'a b c' AS text"
    )
    find_duplicate_intervals(texts_df, window=3, buckets=7).explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("Exchange")
        == plan.count("Exchange shufflepartitionidpassthrough")
        == 2
    )


def test_chunks_per_batch_are_bounded_regardless_of_bucket_count():
    batch = pa.record_batch(
        {"doc_id": [1], "version": [0], "text": [generate_text(1, 100_000)]}
    )
    assert len(substrings._build_window_chunks(batch, 13, buckets=10**7)) <= 4_096


def test_multi_stage_shuffle_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(substrings, "_FAN_OUT", 3)
    rng = random.Random(6)
    rows = [
        (rng.randrange(90), " ".join(rng.choices("abcdef", k=rng.randrange(40))))
        for _ in range(150)
    ]
    deduplicated = collect_dicts(
        remove_duplicate_substrings(documents(spark, rows), window=4, bucket_bytes=450)
    )
    actual = [
        (row["doc_id"], row["n_words"], row["n_removed"], split_words(row["text"]))
        for row in deduplicated
    ]
    assert sorted(actual) == sorted(reference_deduplicate_substrings(rows, 4))


def test_materializes_only_inputs_with_nondeterministic_order(spark):
    deterministic_df = (
        store(spark.range(9), "numbers").filter("id > 2").selectExpr("id + 1 AS id")
    )
    assert ensure_deterministic_order(deterministic_df, "again") is deterministic_df
    for nondeterministic_df in (
        deterministic_df.distinct(),
        deterministic_df.filter("rand() < 0.9"),
        deterministic_df.join(spark.range(5), "id"),
    ):
        assert all(
            "/again_" in path
            for path in ensure_deterministic_order(
                nondeterministic_df, "again"
            ).inputFiles()
        )


def test_merges_removed_intervals_and_preserves_remaining_whitespace(spark):
    rows = [
        (1, "a b c\nd e f a b c"),
        (2, " x\n\na b c  d e f\ty z\nd e f\n"),
        (3, "a b c"),
        (4, None),
        (5, " a b "),
    ]
    deduplicated_df = remove_duplicate_substrings(documents(spark, rows), window=3)
    assert collect_tuples(deduplicated_df, "doc_id", "text", "removed") == [
        (1, rows[0][1], []),
        (2, " x\n\ny z", [{"start": 1, "end": 7}, {"start": 9, "end": 12}]),
        (3, "", [{"start": 0, "end": 3}]),
        (4, None, []),
        (5, " a b ", []),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "a b c"), (2, "c b a")]])
def test_corpus_without_duplicates_is_unchanged(spark, rows):
    assert (
        collect_tuples(
            remove_duplicate_substrings(documents(spark, rows), window=3),
            "doc_id",
            "text",
        )
        == rows
    )


def test_repeated_passages_query_matches_brute_force(spark, sample_dir):
    rows = collect_tuples(
        queries.read_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    deduplicated = reference_deduplicate_substrings(rows, 13)
    expected = [
        (*id_and_counts, hashlib.sha256(" ".join(remaining_words).encode()).hexdigest())
        for *id_and_counts, remaining_words in deduplicated
    ]
    assert collect_tuples(queries.repeated_passages(spark, sample_dir)) == sorted(
        expected, key=repr
    )
