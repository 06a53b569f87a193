"""Deduplicate substrings across documents using Rabin-Karp hashes of sliding word windows.

1. Hash every window of `window` words in each batch of documents. Duplicates of an earlier document in the
   same batch are resolved map-side, so even a hot passage is shuffled by hash only once per batch.
2. Shuffle the remaining windows to buckets, serialized as one chunk per batch and bucket. The bucket count
   scales with the corpus, and each bucket flags the windows whose hash also occurs in an earlier document.
   With very many buckets, chunks are first shuffled to a bucket group and then split by bucket.
3. Shuffle the duplicate windows, again in chunks, to their document's bucket and merge them into maximal
   intervals. The intervals are materialized, joined to the texts and removed from them.

Each window has two independent 64-bit hashes: one selects its bucket and the other is compared within it.
The false positive rate is therefore about 1e-13 per window, regardless of corpus size.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from hourlake.llm.frames import (
    limit_arrow_batch_size,
    ensure_deterministic_order,
    store,
    clean_text,
    text_version_hash,
    with_struct_fields,
)
from hourlake.llm.ragged import (
    Ragged,
    Words,
    distinct,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)
from hourlake.session import get_shuffle_partitions, make_unique_name

# Bases of the two polynomial hashes. Both are odd, so they are invertible modulo 2**64.
_HASH_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)

# Above this many buckets, each task processes several buckets sequentially.
_MAX_TASKS = 2**16
# Maximum number of shuffle destinations per batch, since each chunk adds call overhead.
_FAN_OUT = 2**12

_WINDOW_CHUNK_SCHEMA = (
    "bucket int, windows int, hashes binary, places binary, lanes binary"
)
_INTERVAL_SCHEMA = (
    "doc_id bigint, version bigint, removed array<struct<start: bigint, end: bigint>>"
)
_CLEANED_TEXT_SCHEMA = "text string, n_words bigint, n_removed bigint"


def remove_duplicate_substrings(
    docs: DataFrame,
    window: int = 13,
    id_column: str = "doc_id",
    text_column: str = "text",
    bucket_bytes: int = 2**23,
) -> DataFrame:
    """Remove the words covered by any window that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared exactly. Every input row is returned with its
    deduplicated text, `n_words` (before removal), `n_removed` and `removed`, the maximal intervals of
    word positions (`start`, exclusive `end`). These overwrite input columns with the same names.

    Whitespace outside the intervals is preserved, and texts without duplicates, including nulls, are unchanged.
    Repeats within a document, or across rows that share an id, are not removed. Rows with a null id are
    excluded from matching. `bucket_bytes` is the amount of text whose windows one task processes.

    Texts are never truncated, and empty input produces empty output. A window's shuffle destination depends on
    its batch, so join or shuffle output, whose row order may change on task retry, is materialized first.
    """
    if window < 1:
        raise ValueError("A window holds at least one word.")
    corpus_bytes, has_shared_ids = _measure(docs, id_column, text_column)
    # The version is shuffled with every window, but compresses away when it is constant.
    version = (
        text_version_hash(text_column) if has_shared_ids else F.lit(0).cast("long")
    )
    texts = limit_arrow_batch_size(docs).select(
        F.col(id_column).cast("long"), version, clean_text(text_column)
    )
    texts = texts.toDF("doc_id", "version", "text").filter(F.col("doc_id").isNotNull())
    texts = ensure_deterministic_order(texts, "texts")
    intervals = store(
        find_duplicate_intervals(texts, window, corpus_bytes // bucket_bytes + 1),
        "intervals",
    )

    id_key, version_key, removed_column, cleaned_column = (
        make_unique_name(name) for name in ("owner", "version", "removed", "text")
    )
    join_condition = (F.col(id_column) == F.col(id_key)) & (
        version == F.col(version_key)
    )
    joined = docs.join(
        intervals.toDF(id_key, version_key, removed_column).hint("shuffle_hash"),
        join_condition,
        "left",
    )
    joined = joined.withColumn("removed", F.coalesce(removed_column, F.array())).drop(
        id_key, version_key, removed_column
    )

    cleaned = F.arrow_udf(_remove_intervals, _CLEANED_TEXT_SCHEMA)(
        clean_text(text_column), F.col("removed.start"), F.col("removed.end")
    )
    result = with_struct_fields(
        joined.withColumn(cleaned_column, cleaned),
        F.col(cleaned_column),
        ["n_words", "n_removed"],
    )
    return result.withColumn(
        text_column, F.coalesce(F.col(cleaned_column)["text"], text_column)
    ).drop(cleaned_column)


def find_duplicate_intervals(texts: DataFrame, window: int, buckets: int) -> DataFrame:
    """Return `doc_id`, `version` and the `removed` intervals for each text that duplicates part of an earlier one."""
    num_partitions = max(
        min(buckets, _MAX_TASKS), get_shuffle_partitions(texts.sparkSession)
    )
    span = _buckets_per_group(buckets)

    def group_by_bucket(chunks: DataFrame) -> GroupedData:
        if span > 1:
            # Salt by source partition id to spread each bucket group across several tasks.
            num_salts = max(num_partitions * span // buckets, 1)
            salted_key = (
                F.col("bucket") * num_salts + F.spark_partition_id() % num_salts
            )
            chunks = (
                chunks.withColumn("relay", salted_key)
                .repartitionById(num_partitions, "relay")
                .drop("relay")
            )
            chunks = chunks.mapInArrow(
                partial(_split_chunks_by_bucket, span), _WINDOW_CHUNK_SCHEMA
            )
        # Hash partitioning would leave a third of the tasks idle and give others four or five buckets.
        return chunks.repartitionById(num_partitions, "bucket").groupBy("bucket")

    windows = texts.mapInArrow(
        partial(_partition_windows, window, buckets), _WINDOW_CHUNK_SCHEMA
    )
    duplicates = group_by_bucket(windows).applyInArrow(
        lambda chunks: _find_duplicate_windows(chunks, buckets), _WINDOW_CHUNK_SCHEMA
    )
    return group_by_bucket(duplicates).applyInArrow(
        lambda chunks: _merge_windows(chunks, window), _INTERVAL_SCHEMA
    )


def _measure(docs: DataFrame, id_column: str, text_column: str) -> tuple[int, bool]:
    """Return the total bytes of texts with a non-null id, and whether any id has multiple distinct texts."""
    text_stats = docs.select(
        id_column, F.octet_length(text_column), text_version_hash(text_column)
    ).toDF("id", "bytes", "version")
    by_id = text_stats.filter(F.col("id").isNotNull()).groupBy("id")
    by_id = by_id.agg(
        F.sum("bytes").alias("bytes"),
        (F.min("version") < F.max("version")).alias("is_shared"),
    )
    corpus_bytes, has_shared_ids = by_id.select(
        F.sum("bytes"), F.bool_or("is_shared")
    ).first()
    return corpus_bytes or 0, bool(has_shared_ids)


def rolling_hashes(tokens: np.ndarray, window: int, base: int) -> np.ndarray:
    """Compute the polynomial hash of every `window` consecutive tokens, in O(1) each using prefix sums."""
    prefix_sums = np.zeros(len(tokens) + 1, np.uint64)
    np.cumsum(
        tokens * np.full(len(tokens), pow(base, -1, 2**64), np.uint64).cumprod(),
        out=prefix_sums[1:],
    )
    window_sums = prefix_sums[window:] - prefix_sums[:-window]
    return window_sums * np.full(len(window_sums), base, np.uint64).cumprod()


def _partition_windows(
    window: int, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        batch = batch.sort_by([("doc_id", "ascending"), ("version", "ascending")])
        distinct_rows = run_offsets(
            batch["doc_id"].to_numpy(), batch["version"].to_numpy()
        )[:-1]
        yield _build_window_chunks(batch.take(distinct_rows), window, buckets)
        pa.default_memory_pool().release_unused()


def _hash_windows(
    texts: pa.Array, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the window count of each text and both hashes of every window, in order."""
    words = Words.find(Ragged.of_bytes(texts))
    counts = np.maximum(np.diff(words.offsets) - window + 1, 0)
    vocabulary, token_ids = distinct(words.spelling)
    digests = np.frombuffer(
        b"".join(map(xxhash.xxh3_128_digest, vocabulary.to_pylist())), np.uint64
    ).reshape(-1, 2)
    positions = concat_ranges(words.offsets[:-1], counts)
    return counts, *(
        rolling_hashes(digests[token_ids, i], window, base)[positions]
        for i, base in enumerate(_HASH_BASES)
    )


def _build_window_chunks(
    batch: pa.RecordBatch, window: int, buckets: int
) -> pa.RecordBatch:
    counts, hashes, bucket_keys = _hash_windows(batch["text"], window)
    locations = np.empty((3, len(hashes)), np.int64)
    locations[0], locations[1] = (
        np.repeat(batch[name].to_numpy(), counts) for name in ("doc_id", "version")
    )
    locations[2] = concat_ranges(np.zeros_like(counts), counts)
    is_duplicate = _is_duplicate(hashes, locations[0])
    # Known duplicates need no further comparison, so send them to their document's bucket without hashes.
    bucket_keys = np.where(
        is_duplicate,
        _document_bucket(locations, buckets),
        (bucket_keys >> np.uint64(32)) % np.uint64(buckets),
    )
    return _serialize_chunks(
        bucket_keys, is_duplicate, hashes, locations, _buckets_per_group(buckets)
    )


def _document_bucket(places: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket each window by document id and version. The version avoids skew when many texts share an id."""
    return (
        (places[0] ^ places[1]).view(np.uint64) * np.uint64(_HASH_BASES[0])
        >> np.uint64(32)
    ) % np.uint64(buckets)


def _buckets_per_group(buckets: int) -> int:
    """Return the number of consecutive buckets that share a shuffle destination."""
    return -(-buckets // _FAN_OUT)


def _serialize_chunks(
    buckets: np.ndarray,
    is_duplicate: np.ndarray,
    hashes: np.ndarray,
    places: np.ndarray,
    span: int,
) -> pa.RecordBatch:
    """Serialize each group of `span` buckets as one row of known duplicates and one row of unresolved windows.

    If a group has several buckets, `lanes` holds each window's bucket offset within the group.
    """
    chunk_keys = buckets // np.uint64(span) * np.uint64(2) + is_duplicate
    order = np.argsort(
        chunk_keys.astype(np.min_scalar_type(chunk_keys.max(initial=0))), kind="stable"
    )
    chunk_keys, hashes, places = (
        chunk_keys[order],
        hashes[order],
        places.take(order, axis=1),
    )
    offsets = run_offsets(chunk_keys)
    chunk_slices = [
        slice(*bounds) for bounds in zip(offsets[:-1], offsets[1:], strict=True)
    ]
    chunk_hashes = [
        None if chunk_keys[chunk.start] % 2 else hashes[chunk].tobytes()
        for chunk in chunk_slices
    ]
    bucket_offsets = (
        (buckets[order] % np.uint64(span)).astype(np.min_scalar_type(span))
        if span > 1
        else None
    )
    return pa.record_batch(
        {
            "bucket": (chunk_keys[offsets[:-1]] // 2).astype(np.int32),
            "windows": np.diff(offsets).astype(np.int32),
            "hashes": pa.array(chunk_hashes, "binary"),
            "places": pa.array(
                [_encode_locations(places[:, chunk]) for chunk in chunk_slices],
                "binary",
            ),
            "lanes": pa.array(
                [
                    None if bucket_offsets is None else bucket_offsets[chunk].tobytes()
                    for chunk in chunk_slices
                ],
                "binary",
            ),
        }
    )


def _split_chunks_by_bucket(
    span: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split bucket-group chunks into per-bucket chunks, preserving each window's bucket assignment."""
    for chunks in batches:
        counts = chunks["windows"].to_numpy()
        locations = _read_chunk_locations(chunks)
        is_duplicate = np.repeat(
            chunks["hashes"].is_null().to_numpy(zero_copy_only=False), counts
        )
        hashes = np.zeros(len(is_duplicate), np.uint64)
        hashes[~is_duplicate] = Ragged.of_bytes(
            chunks["hashes"].drop_null()
        ).values.view(np.uint64)
        bucket_offsets = Ragged.of_bytes(chunks["lanes"]).values.view(
            np.min_scalar_type(span)
        )
        buckets = (
            np.repeat(chunks["bucket"].to_numpy().astype(np.uint64), counts)
            * np.uint64(span)
            + bucket_offsets
        )
        yield _serialize_chunks(buckets, is_duplicate, hashes, locations, span=1)


def _encode_locations(places: np.ndarray) -> bytes:
    """Delta-encode, byte-shuffle and compress ids, versions and positions to about two bytes per window."""
    deltas = np.diff(places, prepend=0)
    byte_planes = deltas.view(np.uint8).reshape(3, -1, 8).transpose(0, 2, 1)
    return pa.compress(byte_planes.tobytes(), "zstd", asbytes=True)


def _decode_locations(encoded: bytes, windows: int) -> np.ndarray:
    byte_planes = np.frombuffer(
        pa.decompress(encoded, 24 * windows, "zstd"), np.uint8
    ).reshape(3, 8, windows)
    return (
        np.ascontiguousarray(byte_planes.transpose(0, 2, 1))
        .view(np.int64)
        .reshape(3, windows)
        .cumsum(axis=1)
    )


def _is_duplicate(hashes: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the windows whose hash also occurs in a document with a smaller id."""
    order = np.argsort(hashes)
    offsets = run_offsets(hashes[order])
    doc_ids = doc_ids[order]
    is_duplicate = np.empty(len(hashes), bool)
    is_duplicate[order] = doc_ids > np.repeat(
        np.minimum.reduceat(doc_ids, offsets[:-1]), np.diff(offsets)
    )
    return is_duplicate


def _read_chunk_locations(chunks: pa.Table | pa.RecordBatch) -> np.ndarray:
    offsets = lengths_to_offsets(chunks["windows"].to_numpy()).tolist()
    locations = np.empty((3, offsets[-1]), np.int64)
    for encoded, start, end in zip(
        chunks["places"].to_pylist(), offsets[:-1], offsets[1:], strict=True
    ):
        locations[:, start:end] = _decode_locations(encoded, end - start)
    return locations


def _find_duplicate_windows(chunks: pa.Table, buckets: int) -> pa.Table:
    """Return the duplicate windows of one bucket, as chunks keyed by document bucket."""
    pa.default_memory_pool().release_unused()
    locations = _read_chunk_locations(chunks)
    has_hash = np.repeat(
        chunks["hashes"].is_valid().to_numpy(), chunks["windows"].to_numpy()
    )
    is_duplicate = ~has_hash
    if has_hash.any():
        hashes = Ragged.of_bytes(
            chunks["hashes"].drop_null().combine_chunks()
        ).values.view(np.uint64)
        is_duplicate[has_hash] = _is_duplicate(hashes, locations[0][has_hash])
    locations = locations[:, is_duplicate]
    duplicate_flags = np.ones(locations.shape[1], bool)
    return pa.Table.from_batches(
        [
            _serialize_chunks(
                _document_bucket(locations, buckets),
                duplicate_flags,
                locations[0],
                locations,
                _buckets_per_group(buckets),
            )
        ]
    )


def _merge_windows(chunks: pa.Table, window: int) -> pa.Table:
    """Merge each document's overlapping or adjacent duplicate windows into maximal intervals."""
    locations = _read_chunk_locations(chunks)
    doc_ids, versions, starts = locations[:, np.lexsort(locations[::-1])]
    island_ids = np.cumsum(np.diff(starts, prepend=0) > window)
    interval_offsets = run_offsets(doc_ids, versions, island_ids)
    first = interval_offsets[:-1]
    last = interval_offsets[1:] - 1
    intervals = pa.record_batch(
        {"start": starts[first], "end": starts[last] + window}
    ).to_struct_array()
    doc_offsets = run_offsets(doc_ids[first], versions[first])
    doc_indices = first[doc_offsets[:-1]]
    removed = pa.ListArray.from_arrays(doc_offsets.astype(np.int32), intervals)
    return pa.table(
        {
            "doc_id": doc_ids[doc_indices],
            "version": versions[doc_indices],
            "removed": removed,
        }
    )


def _remove_intervals(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    """Remove word intervals from each text, returning `text` (null if unchanged), `n_words` and `n_removed`."""
    text_bytes, starts, ends = (
        Ragged.of_bytes(texts),
        Ragged.of_lists(starts),
        Ragged.of_lists(ends),
    )
    words = Words.find(text_bytes)
    row_indices = starts.owners()
    word_limits = words.offsets[row_indices + 1]
    start_word, end_word = (
        np.minimum(words.offsets[row_indices] + bound.values, word_limits)
        for bound in (starts, ends)
    )

    # Also remove each interval's trailing whitespace, or its leading whitespace if it ends the text.
    word_starts = np.append(words.starts, 0)
    word_ends = np.append(words.ends, 0)
    at_end = end_word == word_limits
    prev_word_end = np.where(
        start_word > words.offsets[row_indices],
        word_ends[start_word - 1],
        text_bytes.offsets[row_indices],
    )
    start_byte = np.where(at_end, prev_word_end, word_starts[start_word])
    end_byte = np.where(
        at_end, text_bytes.offsets[row_indices + 1], word_starts[end_word]
    )

    boundaries = np.concatenate(
        [
            [0],
            np.stack([start_byte, end_byte], axis=1).ravel(),
            [len(text_bytes.values)],
        ]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    is_changed = starts.lengths > 0
    keep_mask &= np.repeat(is_changed, text_bytes.lengths)
    lengths = (
        text_bytes.lengths
        - np.bincount(row_indices, end_byte - start_byte, len(texts)).astype(np.int64)
    ) * is_changed
    cleaned_texts = (
        Ragged(text_bytes.values[keep_mask], lengths_to_offsets(lengths))
        .to_binary()
        .cast(pa.string())
    )
    fields = {
        "text": cleaned_texts.take(pa.array(np.arange(len(texts)), mask=~is_changed)),
        "n_words": np.diff(words.offsets),
        "n_removed": np.bincount(row_indices, end_word - start_word, len(texts)).astype(
            np.int64
        ),
    }
    return pa.record_batch(fields).to_struct_array()
