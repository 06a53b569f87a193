"""Near-duplicate text detection using SimHash fingerprints and covering locality-sensitive hashing (LSH).

A covering family (Pagh, 2016) assigns each bit position a nonzero label of `radius + 1` bits. There is one
mask per nonzero vector of that length, selecting the positions whose label has an odd dot product with it.
Any `radius` labels are all orthogonal to some vector, so two fingerprints within the Hamming radius agree
on that vector's mask and there are no false negatives.

Identical fingerprints are deduplicated first. Oversized buckets are split recursively over their unmasked
bits, which preserves the guarantee. Each bucket emits a spanning forest instead of all matching pairs.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourlake.llm.frames import (
    limit_arrow_batch_size,
    store,
    clean_text,
    text_version_hash,
)
from hourlake.llm.groups import with_connected_components
from hourlake.llm.ragged import Ragged
from hourlake.operators.skew import lookup_join
from hourlake.session import checkpoint, make_unique_name

SHINGLE_SEED = 42
_FINGERPRINT_BITS = 64
_BUCKET_ROWS = 1_024
# Number of shingle hashes unpacked at a time, to limit memory use on very long texts.
_SHINGLES_PER_STEP = 2**16


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
    bucket_rows: int = _BUCKET_ROWS,
) -> DataFrame:
    """Return each row's id, 64-bit `fingerprint` and `component_id`, the smallest id in its connected component.

    Fingerprints match if their Hamming distance is at most `radius`. Null or blank texts have fingerprint zero
    and are matched like any other. Duplicate rows are preserved. Null ids are ignored when choosing
    `component_id`, so it is null only if every id in the component is null. Other columns are not read.
    Texts are never truncated, and empty input produces empty output.
    `bucket_rows` limits how many fingerprints are compared at once and does not affect the result.
    """
    texts = docs.select(id_column, clean_text(text_column)).toDF("id", "text")
    components = _with_components(texts, shingle_words, radius, bucket_rows)
    return components.select(
        F.col("id").alias(id_column), F.col("node").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each connected component, preserving all columns.

    Different texts that share an id are evaluated separately, with ties broken by text hash. Rows with the same
    id and text are deduplicated. Rows with a null id cannot be identified as duplicates and are always kept.
    Texts are never truncated, and empty input produces empty output.
    """
    version = text_version_hash(text_column)
    texts = docs.select(id_column, version, clean_text(text_column)).toDF(
        "id", "version", "text"
    )
    components = _with_components(texts, shingle_words, radius, _BUCKET_ROWS)
    distinct_rows = checkpoint(components.groupBy("component", "id", "version").count())
    rows_with_id = distinct_rows.filter(F.col("id").isNotNull())
    canonical = (
        rows_with_id.groupBy("component")
        .agg(F.min(F.struct("id", "version")).alias("first"))
        .select("first.*")
    )

    id_key = make_unique_name("copy")
    version_key = make_unique_name("version")
    duplicates = (
        rows_with_id.select("id", "version")
        .join(canonical, ["id", "version"], "left_anti")
        .toDF(id_key, version_key)
    )
    is_duplicate = (F.col(id_column) == F.col(id_key)) & (version == F.col(version_key))
    retained_docs = docs.join(
        store(duplicates, "copies").hint("shuffle_hash"), is_duplicate, "left_anti"
    )
    if rows_with_id.filter("count > 1").isEmpty():
        return retained_docs
    # dropDuplicates sorts the texts, so only run it when the table has exact duplicates.
    deduplicated = (
        retained_docs.dropna(subset=id_column)
        .withColumn(version_key, version)
        .dropDuplicates([id_column, version_key])
    )
    return deduplicated.drop(version_key).union(docs.filter(F.col(id_column).isNull()))


def _with_components(
    texts: DataFrame, shingle_words: int, radius: int, bucket_rows: int
) -> DataFrame:
    """Given `id` and `text` columns, replace `text` with `node` (its fingerprint), `component` and `component_id`."""
    if shingle_words < 1 or radius < 0 or bucket_rows < 2 ** (radius + 1):
        raise ValueError(
            "Shingles need a word, and buckets room for 2 ** (radius + 1) fingerprints."
        )

    @F.arrow_udf("bigint")
    def fingerprint(texts: pa.Array) -> pa.Array:
        fingerprints = [
            compute_fingerprint(text, shingle_words)
            for text in texts.cast(pa.binary()).to_pylist()
        ]
        return pa.array(np.frombuffer(b"".join(fingerprints), "<i8"))

    fingerprints = store(
        limit_arrow_batch_size(texts)
        .withColumn("node", fingerprint("text"))
        .drop("text"),
        "fingerprints",
    )
    nodes = checkpoint(fingerprints.groupBy("node").agg(F.min("id").alias("id")))
    components = with_connected_components(
        nodes, find_spanning_edges(nodes.select("node"), radius, bucket_rows)
    )
    return lookup_join(
        fingerprints, components.select("node", "component", "component_id"), ["node"]
    )


def covering_masks(base_mask: int, radius: int) -> list[int]:
    """Return masks extending `base_mask` such that any `radius` other bits are all excluded by at least one mask."""
    vectors = range(1, 2 ** (radius + 1))
    # Put the unit vectors first so that every mask gains a bit even when few bits are free.
    labels = sorted(vectors, key=int.bit_count)
    free_bits = [bit for bit in range(_FINGERPRINT_BITS) if not base_mask >> bit & 1]
    return [
        base_mask
        | sum(
            1 << bit
            for i, bit in enumerate(free_bits)
            if (labels[i % len(labels)] & vector).bit_count() % 2
        )
        for vector in vectors
    ]


def find_spanning_edges(
    fingerprints: DataFrame, radius: int, bucket_rows: int
) -> DataFrame:
    """Return edges (`a`, `b`) over distinct `node` fingerprints that give the same components as all matching pairs."""
    pending = fingerprints.withColumn("mask", F.lit(0).cast("long"))
    pending_masks = [0]
    edges = []
    while pending_masks:
        bucketed = pending.select(
            "node", F.explode(_refine_masks(pending_masks, radius)).alias("mask")
        )
        bucketed = bucketed.withColumn("key", F.col("node").bitwiseAND(F.col("mask")))
        bucketed = bucketed.distinct() if edges else bucketed
        bucket_sizes = store(
            bucketed.groupBy("mask", "key").count().filter("count > 1"), "buckets"
        )
        members = lookup_join(bucketed, bucket_sizes, ["mask", "key"])
        within_limit = F.col("count") <= bucket_rows
        buckets = (
            members.filter(within_limit)
            .groupBy("mask", "key")
            .agg(F.collect_list("node").alias("nodes"))
        )
        edges.append(
            buckets.select("nodes").mapInArrow(
                partial(_link_buckets, radius), "a bigint, b bigint"
            )
        )

        # The collect is bounded: masks are data-independent and multiply by at most 2 ** (radius + 1) per level.
        pending_masks = [
            row.mask
            for row in bucket_sizes.filter(~within_limit)
            .select("mask")
            .distinct()
            .collect()
        ]
        if pending_masks:
            pending = checkpoint(members.filter(~within_limit).select("node", "mask"))
    return reduce(DataFrame.union, edges)


def _refine_masks(masks: list[int], radius: int) -> Column:
    """Look up the covering masks for each row's `mask`, as signed integers."""
    entries = (
        f"{mask}L, array({', '.join(f'{refined}L' for refined in _to_signed(covering_masks(mask % 2**_FINGERPRINT_BITS, radius)))})"
        for mask in masks
    )
    return F.expr(f"map({', '.join(entries)})[mask]")


def _to_signed(masks: list[int]) -> list[int]:
    return np.array(masks, np.uint64).view(np.int64).tolist()


def compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    """Return the little-endian SimHash of `text`: the bits set in more than half of its XXH64 shingle hashes."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[shift:] for shift in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), "<u8"
    )
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_STEP):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_STEP].view(np.uint8))
        bit_counts += bits.reshape(-1, _FINGERPRINT_BITS).sum(axis=0, dtype=np.int32)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def _link_buckets(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes, offsets = Ragged.of_lists(batch["nodes"])
        edges = np.concatenate(
            [
                _find_component_roots(np.sort(bucket), radius)
                for bucket in np.split(nodes, offsets[1:-1])
            ],
            axis=1,
        )
        a, b = np.unique(edges[:, edges[0] != edges[1]], axis=1)
        yield pa.record_batch({"a": a, "b": b})


def _find_component_roots(nodes: np.ndarray, radius: int) -> np.ndarray:
    """Return a (2, n) array pairing each fingerprint with the first node of its component within the bucket."""
    bits = nodes.view(np.uint64)
    adjacency = np.bitwise_count(bits[:, None] ^ bits) <= radius
    labels = adjacency.argmax(axis=1)
    while not np.array_equal(
        min_labels := np.where(adjacency, labels, len(nodes)).min(axis=1), labels
    ):
        labels = min_labels[min_labels]
    return np.stack([nodes, nodes[labels]])
