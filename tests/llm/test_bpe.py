import hashlib
import json
import os
import random

import numpy as np
import pyarrow as pa
import pytest

from hourlake.llm import bpe, queries
from hourlake.llm.vocabulary import parse_vocabulary
from hourlake.session import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_tuples

TEXT_FRAGMENTS = [
    "'s",
    "'",
    "'ll",
    "'re",
    "l",
    "s",
    " ",
    "  ",
    "\n",
    "\t",
    "\u00a0",
    "\u3000",
    "\x85",
    "\x1c",
    "a",
    "aaaa",
]
TEXT_FRAGMENTS += [
    "é",
    "1",
    "23",
    "!",
    "..",
    "<|endoftext|>",
    "<|",
    "日本",
    "\U0001f600",
    "\u0558",
    "\0",
    "=" * 80,
    "ab" * 90,
]


def test_encoding_random_texts_matches_reference_tokenizer(vocabulary, tokenizer):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 9))) for _ in range(5_000)
    ]
    tokens, word_indices, text_offsets = bpe.encode_batch(vocabulary, pa.array(texts))
    expected = [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    assert (
        tokens.take(word_indices).joined(text_offsets).to_lists().to_pylist()
        == expected
    )


def test_token_pair_is_compatible_iff_reencoding_returns_same_pair(
    vocabulary, tokenizer
):
    left, right = np.random.default_rng(2).integers(0, 3_000, (2, 5_000))
    id_to_token = tokenizer.id_to_token
    expected = [
        [t.id for t in tokenizer.model.tokenize(id_to_token(a) + id_to_token(b))]
        == [a, b]
        for a, b in zip(left, right)
    ]
    assert vocabulary.compatible(left, right).tolist() == expected
    assert 0 < sum(expected) < len(expected)


def test_only_words_that_fail_verification_are_merged(vocabulary, monkeypatch):
    merged_words = []
    original_merge = vocabulary.merge_short

    def merge_spy(data, starts, lengths, output):
        merged_words.extend(
            data[start : start + length].tobytes()
            for start, length in zip(starts, lengths)
        )
        original_merge(data, starts, lengths, output)

    monkeypatch.setattr(vocabulary, "merge_short", merge_spy)
    bpe.encode_batch(vocabulary, pa.array(["the quick fox thwhouble"]))
    assert merged_words == [b" thwhouble"]


def test_long_words_are_merged_only_if_verification_fails(
    vocabulary, tokenizer, monkeypatch
):
    merged_words = []
    original_merge = vocabulary.merge_long
    monkeypatch.setattr(
        vocabulary,
        "merge_long",
        lambda *args: merged_words.append(args[0].tobytes()) or original_merge(*args),
    )
    passing_word = "x" * 4_000
    failing_word = "thwhouble" * 50
    tokens = (
        vocabulary.encode_words(pa.array([passing_word, failing_word], pa.binary()))
        .to_lists()
        .to_pylist()
    )
    assert tokens == [
        tokenizer.encode(word).ids for word in (passing_word, failing_word)
    ]
    assert merged_words == [failing_word.encode()]


def test_encode_decode_round_trips_edge_cases(spark, vocabulary, tokenizer):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 50_000), "a <|endoftext|> b"]),
        (3, "one"),
        (None, "no id"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "token_ids", "decoded", "n_tokens"
    )
    result_df = bpe.count_tokens(
        bpe.decode(bpe.encode(docs_df, vocabulary), vocabulary), vocabulary
    )
    expected_ids = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for _, text in rows
    ]
    expected = [
        (doc_id, token_ids, len(token_ids), text or "")
        for (doc_id, text), token_ids in zip(rows, expected_ids)
    ]
    assert collect_tuples(
        result_df, "doc_id", "token_ids", "n_tokens", "decoded"
    ) == sorted(expected, key=repr)
    assert result_df.columns == docs_df.columns
    assert (
        bpe.decode(bpe.encode(docs_df.limit(0), vocabulary), vocabulary).collect() == []
    )


def test_decoding_invalid_ids_matches_reference_tokenizer(spark, vocabulary, tokenizer):
    id_lists = [None, [], [64, None, -1, 99_999, 65], [8582, 64], [50256]]
    decoded_df = bpe.decode(
        create_local_df(spark, enumerate(id_lists), "n int, token_ids array<int>"),
        vocabulary,
    )
    expected = ["", "", "ab", tokenizer.decode([8582, 64]), "<|endoftext|>"]
    assert collect_tuples(decoded_df, "n", "decoded") == list(enumerate(expected))


def test_rejects_unsupported_tokenizer_config():
    with open(
        os.path.join(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_VOCABULARY),
        encoding="utf-8",
    ) as file:
        config = json.load(file)
    with pytest.raises(ValueError, match="normalizer"):
        parse_vocabulary(json.dumps(config | {"normalizer": {"type": "Lowercase"}}))


def test_round_trip_query_returns_token_count_and_hashes_per_document(
    spark, sample_dir, tokenizer
):
    expected = []
    for doc_id, text in collect_tuples(
        queries.read_table(spark, sample_dir, "documents"), "doc_id", "text"
    ):
        ids = np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4")
        expected.append(
            (
                doc_id,
                len(ids),
                hashlib.sha256(ids).hexdigest(),
                hashlib.sha256(text.encode()).hexdigest(),
            )
        )
    assert collect_tuples(queries.bpe_round_trip(spark, sample_dir)) == sorted(
        expected, key=repr
    )
