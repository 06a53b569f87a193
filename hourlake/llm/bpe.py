"""Speculative byte-level BPE tokenization that matches the output of the `tokenizers` library.

Greedy longest match generates candidate tokens for all distinct words in a batch at once. A token sequence
is the BPE encoding of its bytes if and only if every adjacent pair is, so the pairs are verified with vectorized
NumPy operations, and only words with an invalid pair fall back to iterative merging. No shuffle is required.
"""

import hashlib
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourlake.llm.frames import limit_arrow_batch_size, clean_text
from hourlake.llm.ragged import Ragged, distinct, lengths_to_offsets
from hourlake.llm.vocabulary import Vocabulary, parse_vocabulary

DEFAULT_VOCABULARY = "byte_bpe_50k.json"


def load_vocabulary(spark: SparkSession, path: str | None = None) -> Vocabulary:
    """Load a `tokenizers` JSON file from any filesystem Spark supports, by default from `$TOKENIZER_DIR`."""
    path = (
        path
        or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{DEFAULT_VOCABULARY}"
    )
    return parse_vocabulary(spark.read.text(path, wholetext=True).first()[0])


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_column: str = "text",
    output: str = "token_ids",
) -> DataFrame:
    """Tokenize each text without truncation and add the ids as `output`, replacing any column of that name.

    Null text is treated as empty and has no tokens. Special token strings in the text are encoded as those tokens.
    All rows are returned, including duplicates, and empty input gives an empty DataFrame.
    """

    @F.arrow_udf("array<int>")
    def encode_udf(texts: pa.Array) -> pa.Array:
        tokens, word_indices, text_offsets = encode_batch(vocabulary, texts)
        return (
            Ragged.of_lists(tokens.to_lists().take(word_indices))
            .joined(text_offsets)
            .to_lists()
        )

    return limit_arrow_batch_size(docs).withColumn(
        output, encode_udf(clean_text(text_column))
    )


def count_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_column: str = "text",
    output: str = "n_tokens",
) -> DataFrame:
    """Add the number of tokens that `encode` would produce, without transferring the ids back to the JVM."""

    @F.arrow_udf("bigint")
    def count_tokens_udf(texts: pa.Array) -> pa.Array:
        tokens, word_indices, text_offsets = encode_batch(vocabulary, texts)
        return pa.array(
            np.diff(lengths_to_offsets(tokens.lengths.take(word_indices))[text_offsets])
        )

    return limit_arrow_batch_size(docs).withColumn(
        output, count_tokens_udf(clean_text(text_column))
    )


def encode_batch(
    vocabulary: Vocabulary, texts: pa.Array
) -> tuple[Ragged, np.ndarray, np.ndarray]:
    """Return the tokens of the distinct words, each word's index into them, and each text's offset in words."""
    text_bytes = Ragged.of_bytes(texts)
    word_offsets = vocabulary.word_offsets(text_bytes)
    distinct_words, word_indices = distinct(Ragged(text_bytes.values, word_offsets))
    return (
        vocabulary.encode_words(distinct_words),
        word_indices,
        np.searchsorted(word_offsets, text_bytes.offsets),
    )


def decode(
    df: DataFrame,
    vocabulary: Vocabulary,
    ids_column: str = "token_ids",
    output: str = "decoded",
) -> DataFrame:
    """Decode each list of ids, including special tokens, into `output`, replacing any column of that name.

    A null list decodes to an empty string, null and unknown ids are skipped, and invalid UTF-8 bytes
    are replaced with U+FFFD.
    """

    @F.arrow_udf("string")
    def decode_udf(ids: pa.Array) -> pa.Array:
        byte_strings = vocabulary.decode(Ragged.of_lists(ids)).to_binary().to_pylist()
        return pa.array(
            [text.decode(errors="replace") for text in byte_strings], pa.string()
        )

    return limit_arrow_batch_size(df).withColumn(output, decode_udf(F.col(ids_column)))


def hash_token_ids(ids: Column) -> Column:
    """Return the SHA-256 hex digest of token ids serialized as little-endian unsigned 32-bit integers."""

    @F.arrow_udf("string")
    def digest(id_lists: pa.Array) -> pa.Array:
        values, offsets = Ragged.of_lists(id_lists)
        rows = np.split(values.astype("<u4"), offsets[1:-1])
        return pa.array([hashlib.sha256(row).hexdigest() for row in rows], pa.string())

    return digest(ids)
