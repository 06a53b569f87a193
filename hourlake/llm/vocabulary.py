"""An array-backed byte-level BPE vocabulary with vectorized encoding of word batches."""

import heapq
import json
import re
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Regex, pre_tokenizers

from hourlake.llm.ragged import Ragged, lengths_to_offsets, concat_ranges

# Bytes that map to their own code point in a vocabulary file; the rest map to code points from U+0100 upwards.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
BYTE_TO_CODE_POINT = {
    byte: 0x100 + n
    for n, byte in enumerate(sorted(set(range(256)).difference(_PRINTABLE_BYTES)))
}
# Contraction suffixes (after the apostrophe) that are pre-tokenized as separate words.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_VALUE_BITS = 22
_NO_MERGE = 2**_VALUE_BITS - 1
# Longer words are greedily tokenized in chunks of this size, falling back to a heap-based merge if validation fails.
_LONG_WORD_BYTES = 128


@cache
def character_kinds() -> np.ndarray:
    """Classify each code point as letter, number, whitespace or other, using the Unicode tables of `tokenizers`.

    Code points beyond the first four planes are all "other" and share the last entry.
    """
    code_points = np.r_[:0xD800, 0xE000:0x40000]
    all_chars = code_points.astype("<u4").tobytes().decode("utf-32-le")
    kinds = np.full(len(code_points) + 0x801, _OTHER, np.uint8)
    for kind, pattern in ((_LETTER, r"\P{L}+"), (_NUMBER, r"\P{N}+"), (_SPACE, r"\S+")):
        for _, (start, end) in pre_tokenizers.Split(
            Regex(pattern), "removed"
        ).pre_tokenize_str(all_chars):
            kinds[code_points[start:end]] = kind
    return kinds


class _IntHashTable:
    """A hash table of small integers with vectorized lookups."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, missing: int):
        self.bits = (4 * len(keys) + 1).bit_length()
        self.missing = missing
        self.entries = np.full(2**self.bits + len(keys) + 1, -1)
        # Linear probing: insert keys in home slot order, each into the first free slot.
        order = np.argsort(self._homes(keys))
        indices = np.arange(len(keys))
        slots = np.maximum.accumulate(self._homes(keys)[order] - indices) + indices
        self.entries[slots] = (keys << _VALUE_BITS | values)[order]

    def _homes(self, keys: np.ndarray) -> np.ndarray:
        return (
            keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            >> np.uint64(64 - self.bits)
        ).view(np.int64)

    def get(self, keys: np.ndarray) -> np.ndarray:
        slots = self._homes(keys)
        entries = self.entries.take(slots)
        collisions = np.flatnonzero((entries >> _VALUE_BITS != keys) & (entries >= 0))
        while len(collisions):
            slots[collisions] += 1
            entries[collisions] = probed = self.entries.take(slots[collisions])
            collisions = collisions[
                (probed >> _VALUE_BITS != keys[collisions]) & (probed >= 0)
            ]
        return np.where(entries >= 0, entries & _NO_MERGE, self.missing).astype(
            np.int32
        )


class Vocabulary:
    """The tokens and merges of a byte-level BPE tokenizer."""

    def __init__(
        self,
        tokens: list[bytes],
        merges: list[tuple[int, int, int]],
        specials: dict[bytes, int],
        kinds: np.ndarray,
    ):
        """Build the lookup tables from `tokens` indexed by id, `merges` as (left, right, merged) ids in rank
        order, the special token ids, and the character class of each code point."""
        self.size = len(tokens)
        self.specials = specials
        self.kinds = kinds
        self.spelling = Ragged.of_bytes(pa.array(tokens, pa.binary()))
        byte_to_id = {
            token[0]: token_id
            for token_id, token in enumerate(tokens)
            if len(token) == 1
        }
        self.byte_ids = np.array([byte_to_id[byte] for byte in range(256)], np.int32)

        left, right, self.merged = np.array(merges, np.int32).reshape(-1, 3).T.copy()
        ranks = np.arange(len(merges))
        self.rank, self.left, self.right = np.full((3, self.size), -1, np.int32)
        self.rank[self.merged], self.left[self.merged], self.right[self.merged] = (
            ranks,
            left,
            right,
        )
        if (
            len(np.unique(self.merged)) < len(merges)
            or (np.maximum(self.rank[left], self.rank[right]) >= ranks).any()
        ):
            raise ValueError(
                "Each token must come from one merge, of tokens that earlier merges made."
            )
        self.merge_ranks = _IntHashTable(
            left.astype(np.int64) * self.size + right, ranks, _NO_MERGE
        )

        # Restrict greedy matching to tokens that are reachable through BPE merges.
        reachable = set(self.byte_ids.tolist())
        for (first, second, token), is_compatible in zip(
            merges, self.compatible(left, right, ranks), strict=True
        ):
            if is_compatible and first in reachable and second in reachable:
                reachable.add(token)
        token_to_id = {tokens[token_id]: token_id for token_id in reachable}
        prefixes = sorted(
            {token[:end] for token in token_to_id for end in range(len(token) + 1)}
        )
        nodes = {prefix: node for node, prefix in enumerate(prefixes)}
        transitions = np.array(
            [nodes[prefix[:-1]] * 256 + prefix[-1] for prefix in prefixes[1:]]
        )
        self.trie_steps = _IntHashTable(transitions, np.arange(1, len(prefixes)), 0)
        self.trie_tokens = np.array(
            [token_to_id.get(prefix, -1) for prefix in prefixes], np.int32
        )

    def word_offsets(self, texts: Ragged) -> np.ndarray:
        """Pre-tokenize the texts and return the start offset of each word, followed by the final end offset.

        A word is a special token, a contraction, whitespace, or a run of letters, numbers or other characters
        with at most one leading space. A whitespace run followed by a word excludes its last character.
        """
        data = texts.values
        kinds = self.kinds.take(data)
        non_ascii = np.flatnonzero(data >= 0x80)
        code_points = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        kinds[non_ascii] = self.kinds.take(code_points, mode="clip")[
            np.cumsum(data[non_ascii] >= 0xC0) - 1
        ]

        specials = self._special_spans(texts)
        is_hard_boundary = np.zeros(len(data) + 1, bool)
        is_hard_boundary[texts.offsets] = is_hard_boundary[specials.ravel()] = True
        is_start = is_hard_boundary.copy()
        kind_changes = (kinds[1:] != kinds[:-1]) & ~is_hard_boundary[1:-1]
        is_start[1:-1] |= kind_changes & (data[:-1] != ord(" "))
        last_spaces = np.flatnonzero(kind_changes & (kinds[:-1] == _SPACE))
        for _ in range(2):
            last_spaces -= data[last_spaces] & 0xC0 == 0x80
        is_start[last_spaces] = True

        apostrophes = np.flatnonzero((data == ord("'")) & is_start[:-1])
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for shift, byte in enumerate(suffix, 1):
                matches = matches[~is_hard_boundary[matches + shift]]
                matches = matches[data[matches + shift] == byte]
            is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
        is_start[
            concat_ranges(specials[:, 0] + 1, specials[:, 1] - specials[:, 0] - 1)
        ] = False
        return np.flatnonzero(is_start)

    def _special_spans(self, texts: Ragged) -> np.ndarray:
        pattern = re.compile(
            b"|".join(map(re.escape, sorted(self.specials, key=len, reverse=True)))
            or b"(?!)"
        )
        bounds = (
            zip(texts.offsets[:-1], texts.offsets[1:], strict=True)
            if pattern.search(texts.values)
            else ()
        )
        spans = [
            match.span()
            for start, end in bounds
            for match in pattern.finditer(texts.values, start, end)
        ]
        return np.array(spans, np.int64).reshape(-1, 2)

    def encode_words(self, word_bytes: pa.Array, speculate: bool = True) -> Ragged:
        """Encode each word greedily, falling back to exact BPE if any adjacent token pair is incompatible.

        Disabling `speculate` skips the greedy pass, which is faster if most words fall back. The output is the same.
        """
        words = Ragged.of_bytes(word_bytes)
        starts = words.offsets[:-1]
        lengths = words.lengths
        special_idx = (
            pc.index_in(word_bytes, pa.array(self.specials, pa.binary()))
            .fill_null(-1)
            .to_numpy()
        )
        num_chunks = -(-lengths // _LONG_WORD_BYTES) * (special_idx < 0) * speculate
        chunk_starts = np.repeat(starts, num_chunks) + _LONG_WORD_BYTES * concat_ranges(
            np.zeros_like(starts), num_chunks
        )
        chunk_sizes = np.minimum(
            np.repeat(words.offsets[1:], num_chunks) - chunk_starts, _LONG_WORD_BYTES
        )

        # Token ids are stored in order within their word's byte range; unused positions hold -1.
        out = np.full(len(words.values), -1, np.int32)
        self.propose(words.values, chunk_starts, chunk_sizes, out)
        positions = np.flatnonzero(out >= 0)
        word_idx = words.owners()[positions]
        tokens = out[positions]
        pairs = np.flatnonzero(word_idx[1:] == word_idx[:-1])
        needs_merge = (special_idx < 0) & (num_chunks == 0)
        needs_merge[
            word_idx[pairs[~self.compatible(tokens[pairs], tokens[pairs + 1])]]
        ] = True
        out[positions[needs_merge[word_idx]]] = -1
        short_mask = needs_merge & (lengths <= _LONG_WORD_BYTES)
        self.merge_short(words.values, starts[short_mask], lengths[short_mask], out)

        out[starts[special_idx >= 0]] = np.array(
            list(self.specials.values()), np.int32
        )[special_idx[special_idx >= 0]]
        if len(long_idx := np.flatnonzero(needs_merge & ~short_mask)):
            pairs = zip(
                self.left[self.merged].tolist(),
                self.right[self.merged].tolist(),
                strict=True,
            )
            ranks = {pair: rank for rank, pair in enumerate(pairs)}
            for start, end in zip(
                starts[long_idx], words.offsets[long_idx + 1], strict=True
            ):
                out[start:end] = self.merge_long(words.values[start:end], ranks)
        return Ragged(out[out >= 0], lengths_to_offsets(out >= 0)[words.offsets])

    def propose(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, out: np.ndarray
    ) -> None:
        """Write the greedy longest-match tokens to `out`, advancing every word by one token per iteration."""
        ends = starts + lengths
        token_lengths = self.spelling.lengths
        while len(starts):
            offsets = starts
            remaining = ends - starts
            nodes = np.zeros(len(starts), np.int64)
            depth = 0
            while len(offsets):
                nodes = self.trie_steps.get(nodes << 8 | data.take(offsets + depth))
                tokens = self.trie_tokens.take(nodes)
                depth = depth + 1
                matches = np.flatnonzero(tokens >= 0)
                out[offsets.take(matches)] = tokens.take(matches)
                active = np.flatnonzero((nodes > 0) & (remaining > depth))
                offsets = offsets.take(active)
                remaining = remaining.take(active)
                nodes = nodes.take(active).astype(np.int64)
            starts = starts + token_lengths.take(out.take(starts))
            starts, ends = starts[starts < ends], ends[starts < ends]

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.merge_ranks.get(left.astype(np.int64) * self.size + right)

    def compatible(
        self,
        left: np.ndarray,
        right: np.ndarray,
        rank_limit: np.ndarray | int = _NO_MERGE,
    ) -> np.ndarray:
        """Return a mask of the token pairs whose boundary no merge with a rank below `rank_limit` would cross.

        Each iteration undoes the later of the two merges that produced the boundary tokens, and checks whether
        the newly adjacent tokens would have merged first. Ties in rank merge left to right.
        """
        is_compatible = np.ones(len(left), bool)
        pairs = np.arange(len(left))
        while len(pairs):
            crosses_boundary = self._pair_ranks(left, right) < rank_limit
            is_compatible[pairs[crosses_boundary]] = False
            left_rank = self.rank.take(left)
            right_rank = self.rank.take(right)
            undo_left = left_rank > right_rank
            active = np.flatnonzero(~crosses_boundary & (undo_left | (right_rank >= 0)))
            rank_limit = np.where(undo_left, left_rank, right_rank + 1).take(active)
            left = np.where(undo_left, self.right.take(left), left).take(active)
            right = np.where(undo_left, right, self.left.take(right)).take(active)
            pairs = pairs.take(active)
        return is_compatible

    def merge_short(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, out: np.ndarray
    ) -> None:
        """Write the exact BPE tokens of each word to `out`.

        Words with the same token count form the rows of a matrix; a second matrix holds the merge ranks of
        adjacent pairs. Each iteration merges every row's lowest-rank pair, then adds the words one byte shorter.
        """
        width = lengths.max(initial=0)
        offsets = starts[:0]
        tokens = np.empty((0, width), np.int32)
        ranks = np.empty((0, width), np.int32)
        for width in range(width, 1, -1):
            new_offsets = starts[lengths == width]
            new_ids = self.byte_ids.take(
                data.take(new_offsets[:, None] + np.arange(width))
            )
            new_ranks = np.full(new_ids.shape, _NO_MERGE, np.int32)
            new_ranks[:, :-1] = self._pair_ranks(
                new_ids[:, :-1].ravel(), new_ids[:, 1:].ravel()
            ).reshape(-1, width - 1)
            offsets, tokens, ranks = map(
                np.concatenate,
                ((offsets, new_offsets), (tokens, new_ids), (ranks, new_ranks)),
            )

            best = ranks.argmin(axis=1)
            flat_idx = np.arange(len(best)) * width + best
            rank = ranks.take(flat_idx)
            done = rank == _NO_MERGE
            out[offsets[done, None] + np.arange(width)] = tokens[done]
            keep_mask = np.repeat(~done, width)
            keep_mask[flat_idx + 1] = False
            offsets = offsets[~done]
            best = best[~done]
            tokens = tokens.ravel()[keep_mask]
            ranks = ranks.ravel()[keep_mask]

            flat_idx = np.arange(len(best)) * (width - 1) + best
            tokens[flat_idx], ranks[flat_idx] = self.merged.take(rank[~done]), _NO_MERGE
            changed = np.concatenate(
                [flat_idx[best > 0] - 1, flat_idx[best < width - 2]]
            )
            ranks[changed] = self._pair_ranks(
                tokens.take(changed), tokens.take(changed + 1)
            )
            tokens = tokens.reshape(-1, width - 1)
            ranks = ranks.reshape(-1, width - 1)
        out[offsets] = tokens.ravel()

    def merge_long(
        self, word: np.ndarray, ranks: dict[tuple[int, int], int]
    ) -> list[int]:
        """Run heap-based O(n log n) BPE on one word. Return each token id at its start offset, and -1 elsewhere."""
        end = len(word)
        tokens = [*self.byte_ids[word].tolist(), -1]
        next_idx = [*range(1, end + 1), end]
        prev_idx = list(range(-1, end))
        heap = [
            (ranks[pair], i)
            for i, pair in enumerate(zip(tokens, tokens[1:]))
            if pair in ranks
        ]
        heapq.heapify(heap)
        while heap:
            rank, i = heapq.heappop(heap)
            j = next_idx[i]
            if ranks.get((tokens[i], tokens[j])) != rank:
                continue
            tokens[i], tokens[j] = int(self.merged[rank]), -1
            next_idx[i], prev_idx[next_idx[j]] = next_idx[j], i
            for left_idx in (prev_idx[i], i):
                if (pair := (tokens[left_idx], tokens[next_idx[left_idx]])) in ranks:
                    heapq.heappush(heap, (ranks[pair], left_idx))
        return tokens[:end]

    def decode(self, ids: Ragged) -> Ragged:
        """Decode each row of token ids to bytes, skipping out-of-vocabulary ids."""
        in_vocab = (ids.values >= 0) & (ids.values < self.size)
        token_bytes = self.spelling.to_binary().take(
            ids.values[in_vocab].astype(np.int32)
        )
        return Ragged.of_bytes(token_bytes).joined(
            lengths_to_offsets(in_vocab)[ids.offsets]
        )


def parse_vocabulary(text: str) -> Vocabulary:
    """Parse a `tokenizers` JSON definition, rejecting unsupported settings that would change the encoding."""
    config = json.loads(text)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    if (
        model["type"] != "BPE"
        or config["normalizer"]
        or not is_byte_level
        or pre_tokenizer["add_prefix_space"]
    ):
        raise ValueError(
            "Only byte-level BPE without a normalizer or a prefix space is supported."
        )
    options = [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    options += [
        token[name]
        for token in added_tokens
        for name in ("lstrip", "rstrip", "single_word")
    ]
    if any(options) or model.get("ignore_merges"):
        raise ValueError(
            "Word affixes, dropout and special tokens that take white space are not supported."
        )

    to_byte = {code_point: byte for byte, code_point in BYTE_TO_CODE_POINT.items()}
    ids = model["vocab"]
    specials = {token["content"].encode(): token["id"] for token in added_tokens}
    id_to_token = {token_id: special for special, token_id in specials.items()}
    id_to_token |= {
        n: word.translate(to_byte).encode("latin-1")
        for word, n in ids.items()
        if n not in id_to_token
    }
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    )
    merges = [(ids[first], ids[second], ids[first + second]) for first, second in pairs]
    tokens = [
        id_to_token.get(token_id, b"") for token_id in range(max(id_to_token) + 1)
    ]
    return Vocabulary(tokens, merges, specials, character_kinds())
