"""Ragged NumPy representations of Arrow string and list arrays: a flat values array plus row offsets."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa


class Ragged(NamedTuple):
    """An array of variable-length rows. Row `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, strings: pa.Array) -> "Ragged":
        """Return a zero-copy view of the bytes of a string or binary array."""
        strings = strings.cast(pa.large_binary())
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            strings.offset : strings.offset + len(strings) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def of_lists(cls, lists: pa.Array) -> "Ragged":
        """Convert an Arrow list array, treating null lists as empty."""
        return cls(lists.flatten().to_numpy(zero_copy_only=False), list_offsets(lists))

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def take(self, indices: np.ndarray) -> "Ragged":
        lengths = self.lengths[indices]
        return Ragged(
            self.values[concat_ranges(self.offsets[indices], lengths)],
            lengths_to_offsets(lengths),
        )

    def joined(self, group_offsets: np.ndarray) -> "Ragged":
        """Concatenate groups of consecutive rows, delimited by the row indices in `group_offsets`."""
        return Ragged(self.values, self.offsets[group_offsets])

    def to_binary(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int32)),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self.offsets) - 1, buffers)

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)


class Words(NamedTuple):
    """The words in a batch of texts, split on ASCII whitespace."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    spelling: Ragged

    @classmethod
    def find(cls, texts: Ragged) -> "Words":
        data = texts.values
        in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~(in_word[1:] & in_word[:-1])
        is_boundary[texts.offsets] = True
        starts = np.flatnonzero(in_word & is_boundary[:-1])
        ends = np.flatnonzero(in_word & is_boundary[1:]) + 1
        word_bytes = Ragged(data[in_word], lengths_to_offsets(ends - starts))
        return cls(starts, ends, np.searchsorted(starts, texts.offsets), word_bytes)


def distinct(strings: Ragged) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode byte strings, returning the distinct values and each row's index into them."""
    encoded = strings.to_binary().dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


def list_offsets(lists: pa.Array) -> np.ndarray:
    """Return the start offset of each list in `lists.flatten()`, followed by the total length."""
    return lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy())


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of the runs in which all `keys` are constant."""
    is_boundary = np.zeros(len(keys[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for key in keys:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(is_boundary)
