"""Pack documents into training sequences of several allowed lengths, using best-fit decreasing bin packing.

Documents longer than the maximum sequence length are split into chunks. The chunks are hash-partitioned into shards
of bounded size, and each shard is packed independently, longest chunk first:

1. Assign each chunk to the open sequence with the least remaining capacity that still fits it.
2. If none fits, open a sequence of the length with the lowest cost per expected token.
3. Finally, shrink each sequence to the cheapest length that fits its contents.

Only ids and lengths are shuffled. Sharding wastes about one sequence per shard.
"""

from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hourlake.llm.frames import block_count, explode_block_ids, store

DEFAULT_LENGTHS = (512, 1_024, 2_048, 4_096, 8_192)

_PLACEMENT_SCHEMA = "sequence_id bigint, capacity int, position int"


def training_costs(
    lengths: Sequence[int], overhead: float = 256, attention_breakeven: float = 49_152
) -> dict[int, float]:
    """Return the cost in tokens of each sequence length: fixed overhead, a linear term, and quadratic attention.

    Attention costs as much as everything else at `attention_breakeven` tokens, 12 times the model's hidden size.
    """
    return {
        length: overhead + length + length * length / attention_breakeven
        for length in lengths
    }


def pack(
    docs: DataFrame,
    costs: Mapping[int, float] | None = None,
    id_column: str = "doc_id",
    length_column: str = "n_tokens",
    shard_pieces: int = 50_000,
) -> DataFrame:
    """Assign each document chunk to a sequence; `costs` maps every allowed sequence length to its cost.

    Each output row has the id, `copy`, the chunk's `start` offset in its document, its `n_tokens`, and its `position`
    in the sequence `sequence_id` of length `capacity`. Every token is placed exactly once. A document with null or
    zero length gives one row with no tokens and no sequence. Rows with the same id (including null) and length
    are all packed, and distinguished by `copy`. Ties are broken by id, so the result does not depend on row
    order. Other columns are not read, and empty input gives empty output.
    """
    costs = dict(costs or training_costs(DEFAULT_LENGTHS))
    if min(costs) < 1:
        raise ValueError("A sequence holds at least one token.")
    max_length = max(costs)
    length = F.greatest(F.col(length_column).cast("long"), F.lit(0))
    lengths_df = store(
        docs.groupBy(F.col(id_column).alias("id"), length.alias("length")).count(),
        "lengths",
    )
    chunk_count = block_count(F.col("length"), max_length)
    num_shards = (
        lengths_df.select(F.sum(chunk_count * F.col("count"))).first()[0] or 0
    ) // shard_pieces + 1

    starts_df = _explode_copies(lengths_df, shard_pieces, num_shards).withColumn(
        "piece", explode_block_ids(chunk_count)
    )
    starts_df = starts_df.withColumn("start", F.col("piece").cast("long") * max_length)
    chunk_size = F.least(F.col("length") - F.col("start"), F.lit(max_length)).cast(
        "int"
    )
    chunks_df = starts_df.select("id", "copy", "start", chunk_size.alias("n_tokens"))
    schema = StructType(
        chunks_df.schema.fields + StructType.fromDDL(_PLACEMENT_SCHEMA).fields
    ).toNullable()

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(
            [
                ("n_tokens", "descending"),
                *((name, "ascending") for name in ("id", "copy", "start")),
            ]
        )
        sequence_ids, capacities, positions = best_fit(
            shard["n_tokens"].to_pylist(), costs
        )
        is_unassigned = sequence_ids < 0
        placement = {
            "sequence_id": pa.array(
                sequence_ids * num_shards + shard["shard"][0].as_py(),
                mask=is_unassigned,
            ),
            "capacity": pa.array(capacities, pa.int32(), mask=is_unassigned),
            "position": pa.array(positions, pa.int32(), mask=is_unassigned),
        }
        return pa.table(
            {name: shard[name] for name in schema.names if name not in placement}
            | placement
        )

    sharded_df = chunks_df.withColumn(
        "shard", F.pmod(F.xxhash64("id", "copy", "start"), F.lit(num_shards))
    )
    packed_df = (
        sharded_df.repartition(num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(pack_shard, schema)
    )
    return packed_df.withColumnRenamed("id", id_column)


def _explode_copies(
    lengths: DataFrame, block_size: int, num_partitions: int
) -> DataFrame:
    """Explode each row into `count` rows numbered by `copy`. Large counts are first repartitioned in blocks."""
    blocks_df = lengths.withColumn(
        "run", explode_block_ids(block_count(F.col("count"), block_size))
    )
    is_large = F.col("count") > block_size
    blocks_df = blocks_df.filter(~is_large).union(
        blocks_df.filter(is_large).repartition(num_partitions, "id", "length", "run")
    )
    start = F.col("run").cast("long") * block_size
    return blocks_df.withColumn(
        "copy", F.explode(F.sequence(start, F.least(start + block_size, "count") - 1))
    )


def best_fit(sizes: Sequence[int], costs: Mapping[int, float]) -> np.ndarray:
    """Pack `sizes`, sorted descending; return each one's sequence id, final capacity and position, or -1 for size 0."""
    placements = np.full((3, len(sizes)), -1)
    used_tokens: list[int] = []
    # The distinct remaining capacities of open sequences, ascending, and the sequence ids for each.
    free_spaces: list[int] = []
    sequences_by_space: dict[int, list[int]] = {}
    remaining_tokens = sum(sizes)
    for chunk_index, size in enumerate(sizes):
        if not size:
            break
        if (best_index := bisect_left(free_spaces, size)) < len(free_spaces):
            free_space = free_spaces[best_index]
            sequence_id = sequences_by_space[free_space].pop()
            if not sequences_by_space[free_space]:
                del sequences_by_space[free_space], free_spaces[best_index]
        else:
            candidates = (length for length in sorted(costs) if length >= size)
            free_space = min(
                candidates,
                key=lambda length: costs[length] / min(length, remaining_tokens),
            )
            sequence_id = len(used_tokens)
            used_tokens.append(0)
        placements[0, chunk_index], placements[2, chunk_index] = (
            sequence_id,
            used_tokens[sequence_id],
        )
        used_tokens[sequence_id] += size
        remaining_tokens -= size
        if free_space - size not in sequences_by_space:
            insort(free_spaces, free_space - size)
        sequences_by_space.setdefault(free_space - size, []).append(sequence_id)

    lengths_by_cost = sorted(costs, key=lambda length: (costs[length], length))
    capacities = [
        next(length for length in lengths_by_cost if length >= token_count)
        for token_count in used_tokens
    ]
    placements[1] = np.array([*capacities, -1])[placements[0]]
    return placements


def build_sequences(
    placements: DataFrame,
    docs: DataFrame,
    padding: int,
    id_column: str = "doc_id",
    token_ids_column: str = "token_ids",
) -> DataFrame:
    """Build the packed sequences: `input_ids` padded to `capacity`, and the `doc_ids` and `positions` of the chunks.

    `docs` must contain the token ids that were counted for `pack`, with one row per non-null id.
    """
    tokens_df = docs.select(id_column, F.col(token_ids_column).alias("tokens"))
    plan = F.collect_list(
        F.struct("sequence_id", "capacity", "position", "start", "n_tokens")
    ).alias("plan")
    plans_df = (
        placements.filter(F.col("sequence_id").isNotNull())
        .groupBy(id_column, "copy")
        .agg(plan)
    )
    # Slice before exploding to avoid copying a long document once per chunk.
    sliced_chunks = F.transform(
        "plan",
        lambda chunk: chunk.withField(
            "tokens", F.slice("tokens", chunk.start.cast("int") + 1, chunk.n_tokens)
        ),
    )
    chunks_df = plans_df.join(tokens_df, id_column).select(
        F.col(id_column).alias("id"), F.inline(sliced_chunks)
    )
    sorted_chunks = F.sort_array(F.collect_list(F.struct("position", "id", "tokens")))
    sequences_df = chunks_df.groupBy("sequence_id", "capacity").agg(
        sorted_chunks.alias("pieces"), F.sum("n_tokens").alias("used")
    )
    pad_tokens = F.array_repeat(
        F.lit(padding), (F.col("capacity") - F.col("used")).cast("int")
    )
    return sequences_df.select(
        "sequence_id",
        "capacity",
        F.concat(F.flatten("pieces.tokens"), pad_tokens).alias("input_ids"),
        F.col("pieces.id").alias("doc_ids"),
        F.col("pieces.position").alias("positions"),
    )
