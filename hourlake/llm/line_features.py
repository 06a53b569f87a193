"""Extract language-independent numeric features for each line in a batch of texts."""

import string
from typing import NamedTuple

import numpy as np

from hourlake.llm.ragged import Ragged, Words, distinct, lengths_to_offsets, run_offsets

# Each byte class gives one feature: the fraction of a line's bytes in that class.
_BYTE_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "punctuation": ".,;:'\"-()",
    "exclamations": "!?",
    "bars": "|",
    "symbols": "#$%&*+/<=>@[\\]^_`{}~",
}
_SENTENCE_TERMINATORS = b".!?\"'"
_SHORT_WORD_BYTES = 3
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

FEATURES = (
    *_BYTE_CLASSES,
    "short_words",
    "doubled_words",
    "words_repeated_in_line",
    "trigrams_repeated_in_text",
    "words_without_letters",
    "log_words",
    "log_word_bytes",
    "ends_sentence",
)


class LineFeatures(NamedTuple):
    """A `FEATURES` row and byte length for each line containing a word, plus the offset of each text's first line."""

    features: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray


def extract_line_features(texts: Ragged) -> LineFeatures:
    words = Words.find(texts)
    if not len(words.starts):
        return LineFeatures(
            np.empty((0, len(FEATURES))), np.empty(0, np.int64), words.offsets
        )
    words_after_newlines = np.searchsorted(
        words.starts, np.flatnonzero(texts.values == ord("\n"))
    )
    line_offsets = np.union1d(words_after_newlines, words.offsets)
    word_counts = np.diff(line_offsets)

    def sum_per_line(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, line_offsets[:-1], dtype=np.int64)

    vocabulary, token_ids = distinct(words.spelling)
    vocabulary = Ragged.of_bytes(vocabulary)

    def count_per_word(byte_mask: np.ndarray) -> np.ndarray:
        """Count the bytes of each distinct word that match the 256-entry `byte_mask`."""
        return np.add.reduceat(
            byte_mask.take(vocabulary.values), vocabulary.offsets[:-1], dtype=np.int32
        )

    all_bytes = np.arange(256)
    word_bytes = words.spelling.lengths
    line_bytes = sum_per_line(word_bytes)
    byte_counts = [
        count_per_word(np.isin(all_bytes, list(chars.encode())))
        for chars in _BYTE_CLASSES.values()
    ]
    has_letter = (
        count_per_word(
            (all_bytes >= 0x80)
            | np.isin(all_bytes, list(string.ascii_letters.encode()))
        )
        > 0
    )

    line_ids = np.repeat(np.arange(len(word_counts)), word_counts)
    line_token_keys = np.sort(line_ids << 32 | token_ids)
    repeats_previous = np.append(False, token_ids[1:] == token_ids[:-1])
    repeats_previous[line_offsets[:-1]] = False
    ratios = [
        sum_per_line(count.take(token_ids)) / line_bytes for count in byte_counts
    ] + [
        sum_per_line(word_bytes <= _SHORT_WORD_BYTES) / word_counts,
        sum_per_line(repeats_previous) / word_counts,
        sum_per_line(np.append(False, line_token_keys[1:] == line_token_keys[:-1]))
        / word_counts,
        sum_per_line(_ends_repeated_trigram(token_ids, words.offsets)) / word_counts,
        sum_per_line(~has_letter.take(token_ids)) / word_counts,
    ]
    ends_sentence = np.isin(
        texts.values[words.ends[line_offsets[1:] - 1] - 1], list(_SENTENCE_TERMINATORS)
    )
    features = np.stack(
        [*ratios, np.log(word_counts), np.log(line_bytes / word_counts), ends_sentence],
        axis=1,
    )
    return LineFeatures(
        features, line_bytes + word_counts, np.searchsorted(line_offsets, words.offsets)
    )


def _ends_repeated_trigram(token_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return whether the trigram ending at each word occurs more than once in its text."""
    keys = np.repeat(np.arange(len(offsets) - 1, dtype=np.uint64), np.diff(offsets))
    positions = np.arange(len(token_ids)) - offsets[keys]
    for lag in range(3):
        keys = (keys * _HASH_MULTIPLIER) ^ np.where(
            positions >= lag, np.roll(token_ids, lag) + 1, 0
        ).astype(np.uint64)
    # Pack each word's index into the low bits so it can be recovered after sorting.
    bits = np.uint64(len(token_ids).bit_length())
    sorted_keys = np.sort(
        (keys * _HASH_MULTIPLIER) >> bits << bits
        | np.arange(len(token_ids), dtype=np.uint64)
    )
    run_lengths = np.diff(run_offsets(sorted_keys >> bits))
    is_repeated = np.zeros(len(token_ids), bool)
    is_repeated[
        (sorted_keys - (sorted_keys >> bits << bits))[
            np.repeat(run_lengths > 1, run_lengths)
        ]
    ] = True
    return is_repeated


def add_neighbour_features(features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Append the previous and next lines' features to each line, reusing its own at text boundaries."""
    indices = np.arange(len(features))
    start, end = (
        np.repeat(bounds, np.diff(offsets)) for bounds in (offsets[:-1], offsets[1:])
    )
    return np.hstack(
        [
            features,
            features[np.maximum(indices - 1, start)],
            features[np.minimum(indices + 1, end - 1)],
        ]
    )


def weighted_means(values: np.ndarray, lines: LineFeatures) -> np.ndarray:
    """Return the length-weighted mean of per-line `values` for each text, or zero for a text without lines."""
    total_lengths = np.diff(lengths_to_offsets(lines.lengths)[lines.offsets])
    text_ids = Ragged(values, lines.offsets).owners()
    return np.bincount(
        text_ids, values * lines.lengths, len(total_lengths)
    ) / np.maximum(total_lengths, 1)
