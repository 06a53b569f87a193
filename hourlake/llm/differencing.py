"""Pack tokenized documents into balanced windows using multiway Karmarkar-Karp differencing.

Documents are split into chunks no longer than a window, and the chunks are hash-partitioned into shards of
bounded size. Each shard starts with the minimum number of windows that could hold its tokens:

1. Each chunk starts as its own partial partition, with the chunk in one window and all other windows empty.
2. The two partitions with the largest spread are merged, pairing the fullest window of one with the emptiest of
   the other so that their imbalances cancel. This repeats until one partition remains.
3. If any window exceeds the capacity, the window count is increased and differencing restarts.

Some length distributions cannot be packed tightly, e.g. when every chunk is slightly over half a window. If
adding windows would exceed the padding budget, some chunks are split further instead. Token ids are
materialized once and shuffled once.
"""

from collections.abc import Sequence
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourlake.llm.frames import (
    block_count,
    limit_arrow_batch_size,
    explode_block_ids,
    store,
)
from hourlake.llm.id_bytes import BYTES_PER_ID, serialize_ids, deserialize_ids
from hourlake.llm.ragged import Ragged, lengths_to_offsets, run_offsets
from hourlake.session import session_settings

# Above this shard count, each task processes multiple shards sequentially.
_MAX_TASKS = 2**16


def pack(
    docs_df: DataFrame,
    capacity: int = 2_048,
    max_padding: float = 0.005,
    id_column: str = "doc_id",
    ids_column: str = "token_ids",
    shard_tokens: int = 2**22,
) -> DataFrame:
    """Split documents into chunks and assign each to a window of at most `capacity` tokens.

    `ids_column` holds an array of token ids or their binary encoding (see `id_bytes`).
    Each output row has the document id, the chunk's `start` in the document, its `length`, the document's total
    `doc_tokens`, the chunk's `id_bytes`, and its `offset` in window `sequence_id`. Every token belongs to exactly
    one chunk, and a window's chunks are contiguous from offset 0. Padding is at most a `max_padding` fraction of
    the tokens, plus one window per `shard_tokens`. A larger padding budget splits fewer documents.

    Null or empty arrays produce no chunks, empty input gives empty output, and null token ids are skipped. Rows
    with null or duplicate document ids are all packed. Ties are broken by id, so the result is independent of
    row order when ids are unique. Other columns are not read.
    """
    if capacity < 1 or max_padding < 0:
        raise ValueError(
            "A window holds at least one token, and padding cannot be negative."
        )
    # Use zstd: half of each token id's bytes are zero, which the default codec compresses poorly.
    with session_settings(
        docs_df.sparkSession, {"spark.sql.parquet.compression.codec": "zstd"}
    ):
        chunks_df = store(
            _split_documents(
                limit_arrow_batch_size(docs_df), capacity, id_column, ids_column
            ),
            "pieces",
        )
    stats_df = chunks_df.groupBy("id", "start").agg(
        F.sum("length").alias("tokens"), F.count("*").alias("copies")
    )
    total_tokens, max_rows_per_key = stats_df.select(
        F.sum("tokens"), F.max("copies")
    ).first()
    n_shards = (total_tokens or 0) // shard_tokens + 1

    def pack_shard(shard: pa.Table) -> pa.Table:
        return _pack_shard(shard, capacity, max_padding, n_shards)

    # Salt duplicate ids with their position in the materialized table, which is stable across task retries.
    salt = (
        ["_metadata.file_name", "_metadata.row_index"]
        if (max_rows_per_key or 0) > 1
        else []
    )
    df = chunks_df.withColumn(
        "shard", F.pmod(F.xxhash64("id", "start", *salt), F.lit(n_shards)).cast("int")
    )
    schema = f"{chunks_df.schema.toDDL()}, sequence_id bigint, offset bigint"
    packed_df = (
        df.repartitionById(min(n_shards, _MAX_TASKS), "shard")
        .groupBy("shard")
        .applyInArrow(pack_shard, schema)
    )
    return packed_df.withColumnRenamed("id", id_column)


def build_windows(
    chunks_df: DataFrame,
    padding_id: int,
    capacity: int = 2_048,
    id_column: str = "doc_id",
) -> DataFrame:
    """Assemble chunks into windows with `input_ids`, unpadded `n_tokens`, and per-chunk `doc_ids` and `offsets`.

    Each window is padded to `capacity` unless its length is a power of two, which forms its own batch shape.
    """
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", F.col(id_column).alias("id"), "id_bytes"))
    )
    windows_df = chunks_df.groupBy("sequence_id").agg(
        sorted_chunks.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    pad_length = (
        F.when(F.bit_count("n_tokens") == 1, 0)
        .otherwise(capacity - F.col("n_tokens"))
        .cast("int")
    )
    window_bytes = F.aggregate(
        "pieces.id_bytes", F.lit(b""), lambda acc, x: F.concat(acc, x)
    )
    return windows_df.select(
        "sequence_id",
        F.concat(
            deserialize_ids(window_bytes), F.array_repeat(F.lit(padding_id), pad_length)
        ).alias("input_ids"),
        "n_tokens",
        F.col("pieces.id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def difference(sizes: Sequence[int], n_windows: int) -> np.ndarray:
    """Assign each size to one of at most `n_windows` windows using the largest differencing method.

    A partial partition is a heap of its non-empty windows, stored as (load, representative chunk). The smaller
    heap is merged into the larger, so the cost of a step does not grow with the window count.
    """
    parents = list(range(len(sizes)))
    # Entries are (negated spread, tie-breaker, max load, partition).
    queue = [(-size, chunk, size, [(size, chunk)]) for chunk, size in enumerate(sizes)]
    heapify(queue)
    while len(queue) > 1:
        (_, tie_breaker, max_load, larger), (_, _, other_max_load, smaller) = heappop(
            queue
        ), heappop(queue)
        if len(larger) < len(smaller):
            larger, smaller = smaller, larger
        max_load = max(max_load, other_max_load)
        # Pair each side's fullest windows with the other's empty ones, and the rest in opposite load order.
        least_loaded = [
            heappop(larger) for _ in range(len(larger) + len(smaller) - n_windows)
        ]
        for load, chunk in sorted(smaller):
            if least_loaded:
                other_load, parents[chunk] = least_loaded.pop()
                load, chunk = load + other_load, parents[chunk]
                max_load = max(max_load, load)
            heappush(larger, (load, chunk))
        spread = max_load - (larger[0][0] if len(larger) == n_windows else 0)
        heappush(queue, (-spread, tie_breaker, max_load, larger))

    roots = np.array(parents, np.int64)
    while not np.array_equal(roots[roots], roots):
        roots = roots[roots]
    return np.unique(roots, return_inverse=True)[1]


def balance_windows(
    sizes: np.ndarray, capacity: int, max_padding: float
) -> tuple[np.ndarray, np.ndarray]:
    """Pack contiguous chunks, splitting them as needed, and return their final sizes and window ids."""
    total_tokens = int(sizes.sum())
    count = min_count = -(-total_tokens // capacity)
    max_count = max(min_count, int(total_tokens * (1 + max_padding) / capacity))
    while True:
        window_ids = difference(sizes.tolist(), count)
        overflow = np.bincount(window_ids, sizes).astype(np.int64) - capacity
        if overflow.max() <= 0:
            return sizes, window_ids
        if count < max_count:
            # Add enough windows to hold the overflow, taking larger steps after repeated failures.
            count = min(
                max_count,
                count
                + 1
                + max(
                    int(overflow.clip(0).sum()) // capacity, (count - min_count) // 8
                ),
            )
        else:
            sizes = _split_longest_pieces(sizes, window_ids, overflow)


def _split_longest_pieces(
    sizes: np.ndarray, window_ids: np.ndarray, overflow: np.ndarray
) -> np.ndarray:
    """Split the tail off each multi-chunk window's longest chunk, aiming for headroom equal to the max overflow.

    The tails are small and vary in size, which differencing needs in order to balance the windows.
    """
    order = np.lexsort((sizes, window_ids))
    window_offsets = run_offsets(window_ids[order])
    longest = order[window_offsets[1:] - 1]
    boundaries = lengths_to_offsets(sizes)
    tail_sizes = (overflow + overflow.max()).clip(0, sizes[longest] // 2) * (
        np.diff(window_offsets) > 1
    )
    return np.diff(np.union1d(boundaries, boundaries[longest + 1] - tail_sizes))


def _split_documents(
    docs_df: DataFrame, capacity: int, id_column: str, ids_column: str
) -> DataFrame:
    id_bytes = (
        F.col(ids_column)
        if docs_df.select(ids_column).dtypes[0][1] == "binary"
        else serialize_ids(ids_column)
    )
    serialized_df = docs_df.select(F.col(id_column).alias("id"), id_bytes.alias("ids"))
    n_tokens = F.floor(F.octet_length("ids") / BYTES_PER_ID)
    chunks_df = serialized_df.filter(n_tokens > 0).withColumn(
        "piece", explode_block_ids(block_count(n_tokens, capacity))
    )
    start = F.col("piece") * capacity
    return chunks_df.select(
        "id",
        start.cast("long").alias("start"),
        F.least(n_tokens - start, F.lit(capacity)).alias("length"),
        n_tokens.alias("doc_tokens"),
        F.substring("ids", start * BYTES_PER_ID + 1, capacity * BYTES_PER_ID).alias(
            "id_bytes"
        ),
    )


def _pack_shard(
    shard: pa.Table, capacity: int, max_padding: float, n_shards: int
) -> pa.Table:
    pa.default_memory_pool().release_unused()
    shard = shard.sort_by([("id", "ascending"), ("start", "ascending")])
    sizes, window_ids = balance_windows(
        shard["length"].to_numpy(), capacity, max_padding
    )
    source_boundaries = lengths_to_offsets(shard["length"].to_numpy())
    boundaries = lengths_to_offsets(sizes)
    source_rows = np.searchsorted(source_boundaries, boundaries[:-1], side="right") - 1
    id_bytes = Ragged.of_bytes(shard["id_bytes"].combine_chunks()).values

    order = np.argsort(window_ids, kind="stable")
    prefix_sums = lengths_to_offsets(sizes[order])
    offsets = np.empty_like(sizes)
    offsets[order] = (
        prefix_sums[:-1]
        - prefix_sums[run_offsets(window_ids[order])][window_ids[order]]
    )
    return pa.table(
        {
            "id": shard["id"].take(source_rows),
            "start": shard["start"].to_numpy()[source_rows]
            + boundaries[:-1]
            - source_boundaries[source_rows],
            "length": sizes,
            "doc_tokens": shard["doc_tokens"].take(source_rows),
            "id_bytes": Ragged(id_bytes, boundaries * BYTES_PER_ID).to_binary(),
            "sequence_id": window_ids * n_shards + shard["shard"][0].as_py(),
            "offset": offsets,
        }
    )
