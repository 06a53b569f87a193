import os
import random
import struct
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hourlake.llm import bpe, differencing, queries, word_tokens
from hourlake.llm.id_bytes import deserialize_ids
from hourlake.session import session_settings, create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_dicts, collect_tuples

TOKENIZED_SCHEMA = "doc_id bigint, token_ids array<int>"


@pytest.fixture(scope="module")
def words(spark) -> word_tokens.WordTokenizer:
    return word_tokens.load_tokenizer(spark)


def reference_differencing(sizes: list[int], num_windows: int) -> list[int]:
    """Return the final window loads from the textbook Karmarkar-Karp algorithm, which tracks full load tuples."""
    partitions = [[0] * (num_windows - 1) + [size] for size in sizes]
    while len(partitions) > 1:
        partitions.sort(key=lambda loads: loads[-1] - loads[0])
        partitions.append(
            sorted(
                a + b
                for a, b in zip(
                    partitions.pop(), reversed(partitions.pop()), strict=True
                )
            )
        )
    return partitions[0]


def window_loads(chunks: list[dict]) -> list[int]:
    """Return each window's token count, asserting that its chunks are non-empty and contiguous from offset 0."""
    loads = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk["offset"]):
        assert chunk["offset"] == loads[chunk["sequence_id"]] and chunk["length"] > 0
        loads[chunk["sequence_id"]] += chunk["length"]
    return list(loads.values())


@pytest.mark.parametrize("windows", [1, 2, 3, 7, 40, 90])
def test_differencing_matches_reference(windows):
    for seed in range(20):
        sizes = random.Random(seed).sample(range(1, 10**12), 60)
        loads = np.bincount(differencing.difference(sizes, windows), sizes, windows)
        assert sorted(loads) == reference_differencing(sizes, windows)


def test_differencing_balances_better_than_greedy_assignment():
    sizes = [8, 7, 6, 5, 4]
    assert sorted(np.bincount(differencing.difference(sizes, 2), sizes)) == [14, 16]


def test_adds_windows_up_to_padding_limit_then_splits_chunks():
    sizes = np.full(300, 1_100)
    unsplit_sizes, window_ids = differencing.balance_windows(
        sizes, 2_048, max_padding=1
    )
    assert len(unsplit_sizes) == window_ids.max() + 1 == 300
    split_sizes, window_ids = differencing.balance_windows(
        sizes, 2_048, max_padding=0.02
    )
    assert (
        window_ids.max() + 1 == int(300 * 1_100 * 1.02 / 2_048)
        and np.bincount(window_ids, split_sizes).max() <= 2_048
    )


@pytest.mark.parametrize("capacity", [1, 2, 7, 64])
def test_zero_padding_limit_uses_minimum_window_count(capacity):
    for seed in range(30):
        rng = np.random.default_rng(seed)
        sizes = rng.integers(
            rng.integers(1, capacity + 1), capacity + 1, rng.integers(1, 80)
        )
        split_sizes, window_ids = differencing.balance_windows(
            sizes, capacity, max_padding=0
        )
        assert (
            set(sizes.cumsum()) <= set(split_sizes.cumsum())
            and split_sizes.sum() == sizes.sum()
        )
        assert (
            window_ids.max() + 1 == -(-sizes.sum() // capacity)
            and np.bincount(window_ids, split_sizes).max() <= capacity
        )


def test_packing_is_lossless_and_independent_of_row_order(spark):
    rng = random.Random(1)
    docs = {
        n: rng.choices(
            range(2, 50_000), k=rng.choice([1, 50, 51, 100, rng.randint(1, 400)])
        )
        for n in range(200)
    }
    docs_df = create_local_df(spark, docs.items(), TOKENIZED_SCHEMA)
    packed_df = differencing.pack(docs_df, capacity=100, shard_tokens=5_000)
    chunks = sorted(collect_dicts(packed_df), key=lambda chunk: chunk["start"])
    loads = window_loads(chunks)
    total_tokens = sum(map(len, docs.values()))
    assert (
        max(loads) <= 100
        and len(loads) <= 1.005 * total_tokens / 100 + total_tokens // 5_000 + 1
    )

    windows = dict(
        collect_tuples(
            differencing.build_windows(packed_df, 0, capacity=100),
            "sequence_id",
            "input_ids",
        )
    )
    restored = defaultdict(list)
    for chunk in chunks:
        assert (chunk["start"], chunk["doc_tokens"]) == (
            len(restored[chunk["doc_id"]]),
            len(docs[chunk["doc_id"]]),
        )
        restored[chunk["doc_id"]] += windows[chunk["sequence_id"]][chunk["offset"] :][
            : chunk["length"]
        ]
    assert restored == docs and {len(ids) for ids in windows.values()} == {100}
    reordered_df = differencing.pack(
        docs_df.orderBy(F.desc("doc_id")), capacity=100, shard_tokens=5_000
    )
    assert collect_tuples(reordered_df) == collect_tuples(packed_df)


@pytest.mark.parametrize(("tokens", "padded"), [(4, 4), (5, 10)])
def test_window_with_power_of_two_length_is_not_padded(spark, tokens, padded):
    packed_df = differencing.pack(
        create_local_df(spark, [(1, [7] * tokens)], TOKENIZED_SCHEMA), capacity=10
    )
    [(ids,)] = collect_tuples(
        differencing.build_windows(packed_df, 0, capacity=10), "input_ids"
    )
    assert ids == [7] * tokens + [0] * (padded - tokens)


def test_pack_handles_edge_cases_and_spreads_duplicates_across_shards(spark):
    rows = [(1, None), (2, []), (3, [None, 5]), (None, [6] * 25), *[(4, [7] * 5)] * 400]
    docs_df = with_conflicting_columns(
        create_local_df(spark, rows, TOKENIZED_SCHEMA),
        "start",
        "length",
        "shard",
        "ids",
        "offset",
    )
    packed_df = differencing.pack(docs_df, capacity=10, shard_tokens=520)
    assert collect_tuples(packed_df.groupBy("doc_id").sum("length")) == [
        (3, 1),
        (4, 2_000),
        (None, 25),
    ]
    assert max(window_loads(collect_dicts(packed_df))) <= 10
    assert (
        max(
            count
            for _, count in collect_tuples(
                packed_df.groupBy(F.col("sequence_id") % 4).count()
            )
        )
        < 160
    )
    assert differencing.pack(docs_df.limit(0)).collect() == []


def test_word_token_ids_match_tokenizers_library(spark, words):
    texts = [
        *EDGE_CASE_TEXTS,
        "It's ΟΔΟΣ İ é ́x\x1c\x85y",
        "a<|endoftext|>b <|ENDOFTEXT|>",
        " ",
        "12 's",
    ]
    texts += [
        generate_text(seed, 3_000, language)
        for seed in range(2)
        for language in ("aa", "bb", "cc")
    ]
    reference_tokenizer = Tokenizer.from_str(words.definition)
    expected = [
        [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]
    docs_df = with_conflicting_columns(
        documents(spark, list(enumerate(texts))), "id_bytes"
    ).coalesce(1)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        encoded_df = word_tokens.encode(docs_df, words, end_id=1).withColumn(
            "token_ids", deserialize_ids("id_bytes")
        )
        assert sorted(collect_tuples(encoded_df, "doc_id", "token_ids")) == list(
            enumerate(expected)
        )
    assert sorted(collect_tuples(encoded_df, "doc_id", "token_ids")) == list(
        enumerate(expected)
    )


def test_random_text_token_ids_match_tokenizers_library(words):
    rng = random.Random(2)
    library_encode = words.library()
    fragments = [
        *map(chr, range(0x500)),
        *"abAB .,'" * 90,
        *["'s", "'LL", "<|endoftext|>"] * 20,
    ]
    for texts in (
        ["".join(rng.choices(fragments, k=rng.randrange(7))) for _ in range(30_000)],
        ["", " "],
    ):
        assert words.encode(
            pa.array(texts), library_encode
        ).to_lists().to_pylist() == list(map(library_encode, texts))


def test_rejects_tokenizer_that_encodes_whitespace(spark):
    with pytest.raises(ValueError, match="white space"):
        word_tokens.load_tokenizer(
            spark, os.path.join(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_VOCABULARY)
        )


def test_balanced_windows_query_packs_each_token_once_with_low_padding(
    spark, sample_dir, words
):
    tokenizer = Tokenizer.from_str(words.definition)
    docs_df = queries.read_table(spark, sample_dir, "documents")
    token_ids = {
        n: [*tokenizer.encode(t, add_special_tokens=False).ids, 1]
        for n, t in collect_tuples(docs_df, "doc_id", "text")
    }
    chunks = sorted(
        collect_dicts(queries.balanced_windows(spark, sample_dir)),
        key=lambda chunk: chunk["start"],
    )
    packed_counts = dict.fromkeys(token_ids, 0)
    for doc_id, start, length, checksum, doc_tokens, *_ in (
        chunk.values() for chunk in chunks
    ):
        assert (start, doc_tokens) == (packed_counts[doc_id], len(token_ids[doc_id]))
        assert checksum == zlib.crc32(
            struct.pack(f"<{length}I", *token_ids[doc_id][start : start + length])
        )
        packed_counts[doc_id] += length
    assert packed_counts == {
        doc_id: len(tokens) for doc_id, tokens in token_ids.items()
    }
    loads = window_loads(chunks)
    assert max(loads) <= 2_048 and 2_048 * len(loads) <= 1.005 * sum(loads)
