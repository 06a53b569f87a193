"""Split conversations of any length into bounded-size rows of turn digests.

Each segment holds at most `width` turns. Its `path` concatenates a prefix digest of all earlier turns, one digest
per turn in the segment and, in the last segment, an end marker that sorts after every turn digest. Paths that
share a prefix therefore sort next to each other, with longer paths first.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourlake.llm.frames import store
from hourlake.operators.skew import HotKeys
from hourlake.session import get_shuffle_partitions

DIGEST_BYTES = 16
END_MARKER = b"\xff" * DIGEST_BYTES

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Sort each conversation in parallel, in blocks of 2**12 consecutive turn numbers or segments.
_BLOCK_BITS = 12


def with_positions(turns: DataFrame, tiebreakers: Sequence[str]) -> DataFrame:
    """Add a zero-based `position` within each `conv_id`, ordered by `turn` (nulls first) and then `tiebreakers`.

    Long conversations are split into blocks by turn number. Skewed blocks, where many rows share a few turn numbers
    or have a null one, are further range-partitioned so that no single task sorts them.
    """
    block = F.coalesce(
        F.shiftright(F.col("turn").cast("long"), _BLOCK_BITS), F.lit(-(2**63))
    )
    partitioned = turns.withColumns({"block": block, "part": F.lit(0)})
    if hot_keys := HotKeys.find(partitioned, ["conv_id", "block"]):
        skewed, non_skewed = hot_keys.split(partitioned)
        partitioned = non_skewed.unionByName(
            _with_range_partition_id(skewed, ["conv_id", "turn", *tiebreakers])
        )

    partition_keys = ["conv_id", "block", "part"]
    row_offset = F.sum("count").over(
        Window.partitionBy("conv_id").orderBy("block", "part")
    ) - F.col("count")
    offsets = (
        partitioned.groupBy(*partition_keys)
        .count()
        .select(*partition_keys, row_offset.alias("earlier"))
        .filter(F.col("earlier") > 0)
    )
    numbered = partitioned.withColumn(
        "position",
        F.row_number().over(
            Window.partitionBy(*partition_keys).orderBy("turn", *tiebreakers)
        ),
    )
    position = F.col("position") - 1 + F.coalesce("earlier", F.lit(0))
    return numbered.join(offsets, partition_keys, "left").select(
        *turns.columns, position.alias("position")
    )


def with_cumulative_aggregates(
    df: DataFrame,
    columns: Sequence[str],
    agg_fn: Callable[[str], Column],
    backwards: bool = False,
) -> DataFrame:
    """Replace `columns` with running aggregates over each conversation's segments, in reverse order if `backwards`.

    `agg_fn` must be associative, such as a sum. Segments are processed in blocks, and each block starts with an
    extra row holding the aggregate of the preceding blocks. `df` is read twice.
    """
    sort_order = F.desc_nulls_first if backwards else F.asc_nulls_first
    partitioned = df.withColumn("block", F.shiftright("segment", _BLOCK_BITS))
    block_totals = partitioned.groupBy("conv_id", "block").agg(
        *(agg_fn(name).alias(name) for name in columns)
    )
    preceding_window = (
        Window.partitionBy("conv_id")
        .orderBy(sort_order("block"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_totals = block_totals.withColumns(
        {name: agg_fn(name).over(preceding_window) for name in columns}
    ).dropna()

    running_window = Window.partitionBy("conv_id", "block").orderBy(
        sort_order("segment")
    )
    combined = partitioned.unionByName(prefix_totals, allowMissingColumns=True)
    cumulative = combined.withColumns(
        {name: agg_fn(name).over(running_window) for name in columns}
    )
    return cumulative.dropna(subset="segment").drop("block")


def segments(turns: DataFrame, conv_ids: DataFrame | None, width: int) -> DataFrame:
    """Group turns (`conv_id`, `turn`, `role`, `text`) into segments (`conv_id`, `segment`, `path`, `words`).

    `words` holds the word count of each turn. `conv_ids` may list additional conversations that have no turns.
    The texts are read once and never shuffled.
    """
    role, text = (F.coalesce(F.col(name), F.lit("")) for name in ("role", "text"))
    digest = _digest(F.concat_ws(":", F.octet_length(role), role, text))
    word_count = F.regexp_count(text, F.lit(_WORD_PATTERN))
    summaries = turns.select(
        "conv_id", "turn", digest.alias("digest"), word_count.alias("words")
    )
    summaries = store(summaries.filter(F.col("conv_id").isNotNull()), "turns")

    turn_counts = summaries.select("conv_id", F.lit(1).alias("turns"))
    if conv_ids is not None:
        turn_counts = turn_counts.union(conv_ids.dropna().withColumn("turns", F.lit(0)))
    end_markers = turn_counts.groupBy("conv_id").agg(
        F.sum("turns").alias("position"), F.lit(END_MARKER).alias("digest")
    )
    steps = with_positions(summaries, ["digest"]).unionByName(
        end_markers, allowMissingColumns=True
    )

    segment = F.call_function("div", F.col("position"), F.lit(width)).alias("segment")
    sorted_steps = F.sort_array(F.collect_list(F.struct("position", "digest", "words")))
    segment_rows = steps.groupBy("conv_id", segment).agg(sorted_steps.alias("steps"))
    digests = F.aggregate("steps.digest", F.lit(b""), lambda acc, x: F.concat(acc, x))
    segment_rows = segment_rows.select(
        "conv_id",
        "segment",
        digests.alias("digests"),
        F.array_compact("steps.words").alias("words"),
    )
    return _prepend_prefix_digest(store(segment_rows, "segments"), width)


def _with_range_partition_id(df: DataFrame, sort_columns: Sequence[str]) -> DataFrame:
    """Range-partition `df` by `sort_columns` and add the partition id as `part`."""
    # Salt duplicate rows by file name and row index in the materialized table, which are stable across task retries.
    salted = store(df, "crowded").withColumn(
        "copy", F.xxhash64("_metadata.file_name", "_metadata.row_index")
    )
    partitioned = salted.repartitionByRange(
        get_shuffle_partitions(df.sparkSession), *sort_columns, "copy"
    )
    return store(
        partitioned.withColumn("part", F.spark_partition_id()).drop("copy"), "parts"
    )


def _prepend_prefix_digest(df: DataFrame, width: int) -> DataFrame:
    """Prepend a digest of all earlier segments to each segment's digests. Only full segments have a successor."""
    hashes = (
        F.xxhash64(F.lit(seed), "segment", "digests").alias(seed)
        for seed in ("high", "low")
    )
    full_segments = df.filter(F.size("words") == width).select(
        "conv_id", "segment", *hashes
    )
    cumulative = with_cumulative_aggregates(full_segments, ["high", "low"], F.bit_xor)
    prefix_digest = _digest(F.concat_ws(":", "high", "low"))
    prefixes = cumulative.select(
        "conv_id",
        (F.col("segment") + 1).alias("segment"),
        prefix_digest.alias("anchor"),
    )
    first_segments = df.filter(F.col("segment") == 0).withColumn(
        "anchor", F.lit(bytes(DIGEST_BYTES))
    )
    later_segments = df.filter(F.col("segment") > 0).join(
        prefixes, ["conv_id", "segment"]
    )
    return first_segments.unionByName(later_segments).select(
        "conv_id", "segment", F.concat("anchor", "digests").alias("path"), "words"
    )


def _digest(text: Column) -> Column:
    return F.unhex(F.substring(F.sha2(text, 256), 1, 2 * DIGEST_BYTES))
