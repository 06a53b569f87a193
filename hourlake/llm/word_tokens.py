"""Tokenize with a lowercasing byte-level BPE `tokenizers` file whose tokens never contain or span whitespace.

Such a tokenizer encodes words independently, so each distinct word is encoded only once per batch. Plain words use
vectorized NumPy merges, and the rest fall back to the `tokenizers` library. No shuffle is required.
"""

import json
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hourlake.llm.frames import limit_arrow_batch_size, clean_text
from hourlake.llm.id_bytes import to_id_bytes
from hourlake.llm.ragged import Ragged, Words, distinct
from hourlake.llm.vocabulary import BYTE_TO_CODE_POINT, Vocabulary

DEFAULT_TOKENIZER = "word_bpe_49k.json"

# A plain word has letters that normalization only lowercases, then optional punctuation that splits off as one piece.
_PUNCTUATION = "!#$%&()*+,./:;?@-"
_PLAIN_WORD_PATTERN = f"^[A-Za-zÀ-ÖØ-öø-ÿА-я]+[{_PUNCTUATION}]*$"
# This byte never occurs in valid UTF-8, so it is safe as an end-of-word marker.
_WORD_END = b"\xff"
_PROBE_TEXT = "One  word's ids,\t12\nNaïve\vÉTÉ?!\f<|endoftext|>\rСлово."


@dataclass(frozen=True)
class WordTokenizer:
    """A tokenizer's JSON definition and its BPE vocabulary, adapted to use an end-of-word marker byte."""

    definition: str
    vocabulary: Vocabulary

    def library(self) -> Callable[[str], list[int]]:
        """Return a function that encodes text with the `tokenizers` library."""
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda text: tokenizer.encode(text, add_special_tokens=False).ids

    def encode(
        self, texts: pa.Array, library_encode: Callable[[str], list[int]]
    ) -> Ragged:
        words = Words.find(Ragged.of_bytes(texts))
        unique_words, inverse_idx = distinct(words.spelling)
        unique_words = unique_words.cast(pa.string())
        is_plain = pc.match_substring_regex(unique_words, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        plain_ids = self._encode_plain(unique_words.filter(is_plain))
        fallback_ids = pa.array(
            map(library_encode, unique_words.filter(~is_plain).to_pylist()),
            plain_ids.type,
        )
        row_idx = (
            np.where(is_plain, is_plain.cumsum(), len(plain_ids) + (~is_plain).cumsum())
            - 1
        )
        return Ragged.of_lists(
            pa.concat_arrays([plain_ids, fallback_ids]).take(row_idx[inverse_idx])
        ).joined(words.offsets)

    def _encode_plain(self, words: pa.Array) -> pa.Array:
        # Lowercasing preserves the byte length of these letters, so punctuation offsets are unchanged.
        lowered = Ragged.of_bytes(pc.utf8_lower(words))
        letter_bytes = pc.binary_length(pc.ascii_rtrim(words, _PUNCTUATION))
        offsets = np.column_stack(
            [lowered.offsets[:-1], lowered.offsets[:-1] + letter_bytes.to_numpy()]
        ).ravel()
        offsets = np.append(
            offsets[np.diff(offsets, append=lowered.offsets[-1]) > 0],
            lowered.offsets[-1],
        )
        pieces, inverse_idx = distinct(Ragged(lowered.values, offsets))
        terminated = pc.binary_join_element_wise(pieces, _WORD_END, b"")
        ids = (
            self.vocabulary.encode_words(terminated, speculate=False)
            .to_lists()
            .take(inverse_idx)
        )
        return (
            Ragged.of_lists(ids)
            .joined(np.searchsorted(offsets, lowered.offsets))
            .to_lists()
        )


def load_tokenizer(spark: SparkSession, path: str | None = None) -> WordTokenizer:
    """Load a tokenizer file from any filesystem Spark supports, by default from `$TOKENIZER_DIR`.

    Rejects tokenizers that emit whitespace tokens or are case-sensitive; use `bpe` for those.
    """
    path = (
        path
        or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{DEFAULT_TOKENIZER}"
    )
    definition = spark.read.text(path, wholetext=True).first()[0]
    model = json.loads(definition)["model"]
    if model.get("end_of_word_suffix"):
        tokenizer = WordTokenizer(definition, _with_word_end_merges(model))
        library_encode = tokenizer.library()
        if tokenizer.encode(
            pa.array([_PROBE_TEXT]), library_encode
        ).values.tolist() == library_encode(_PROBE_TEXT):
            return tokenizer
    raise ValueError(
        f"The tokens of {path} depend on white space, case or punctuation."
    )


def encode(
    docs: DataFrame,
    tokenizer: WordTokenizer,
    end_id: int | None = None,
    text_column: str = "text",
    output: str = "id_bytes",
) -> DataFrame:
    """Add or replace the `output` column with each text's token ids, followed by `end_id` if given.

    The ids are packed in the `id_bytes` format and match the library's output without added special tokens,
    truncation or padding. Null text is treated as empty. Returns one row per input row, including duplicates.
    """

    @F.arrow_udf("binary")
    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        library_encode = tokenizer.library()
        for texts in batches:
            values, offsets = tokenizer.encode(texts, library_encode)
            if end_id is not None:
                values = np.insert(values, offsets[1:], end_id)
                offsets = offsets + np.arange(len(offsets))
            yield to_id_bytes(Ragged(values, offsets))
            pa.default_memory_pool().release_unused()

    # Mark the UDF nondeterministic so Catalyst does not copy it into a filter and tokenize every text twice.
    return limit_arrow_batch_size(docs).withColumn(
        output, encode_batches.asNondeterministic()(clean_text(text_column))
    )


def _with_word_end_merges(model: dict) -> Vocabulary:
    """Build the model's vocabulary, prepending merges that join each byte to the end-of-word marker."""
    ids = model["vocab"]
    suffix = model["end_of_word_suffix"]
    marker = _WORD_END.decode("latin-1")
    to_byte = {code_point: byte for byte, code_point in BYTE_TO_CODE_POINT.items()}
    tokens = [
        word.replace(suffix, marker).translate(to_byte).encode("latin-1")
        for word in sorted(ids, key=ids.get)
    ]
    merges = [
        (ids[word], ids[marker], ids[word + suffix]) for word in ids if len(word) == 1
    ]
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    )
    merges += [
        (ids[first], ids[second], ids[first + second]) for first, second in pairs
    ]
    return Vocabulary(tokens, merges, {}, np.zeros(0, np.uint8))
