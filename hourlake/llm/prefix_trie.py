"""Build a prefix trie of conversations and count the tokens that prefix sharing would save.

1. Conversations are encoded as paths of turn digests (see `turns`) and range-partitioned into shards of bounded size.
2. Each shard becomes a padded matrix of turn ids with one row per path. After a `lexsort`, a node starts wherever a row
   differs from the previous row in that column or an earlier one, and `reduceat` aggregates the nodes at every depth.
3. The previous shard's last path is prepended to each shard. This makes every metric a sum over rows, so the few nodes
   that span shards, such as the root or a heavily duplicated conversation, are merged by adding their partial sums.

Conversations longer than the matrix width are split into segments, one per row. The subtree contributions of later
segments are aggregated first and then joined to the conversation's earlier segments.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from hourlake.llm.frames import limit_arrow_batch_size, store
from hourlake.llm.ragged import Ragged, lengths_to_offsets
from hourlake.llm.turns import (
    DIGEST_BYTES,
    END_MARKER,
    with_cumulative_aggregates,
    segments,
)
from hourlake.operators.skew import lookup_join

_SUM_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_TAIL_COLUMNS = ("children", "leaves", "saved")
_CONTRIBUTION_SCHEMA = "conv_id bigint, segment bigint, " + ", ".join(
    f"{name} bigint" for name in _TAIL_COLUMNS
)
_PARTIAL_NODE_SCHEMA = (
    ", ".join(
        f"{name} bigint"
        for name in ("conv_id", "depth", "parent_conv_id", *_SUM_COLUMNS)
    )
    + ", is_anchor boolean, node binary, parent binary, members array<bigint>"
)


@dataclass(frozen=True)
class Trie:
    """A conversation prefix trie whose nodes are keyed by `conv_id` and `depth`.

    A node represents the first `depth` turns of `conv_id`, the smallest id among conversations with that prefix.
    `nodes` also has `parent_conv_id` (null for the root), `n_convs`, `n_children`, and the subtree totals `n_leaves`
    and `saved_tokens`. Each node saves the word count of its last turn for every conversation after the first.
    `endings` lists the conversations that end at a node in `members`, as sorted chunks of bounded length, so a
    large group of duplicates spans several rows.
    """

    nodes: DataFrame
    endings: DataFrame


def build(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    id_column: str = "conv_id",
    order_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
    width: int = 32,
    shard_rows: int = 20_000,
) -> Trie:
    """Build the trie of all conversations in `turns`, plus any additional ids in `conversations`.

    Turns are compared by a 128-bit truncated SHA-256 of their role and full text, with nulls treated as empty.
    Words are split on ASCII whitespace. Turns are ordered by their integer turn number, nulls first, with ties broken
    by digest. Duplicate rows count as separate turns. Rows with a null id are dropped, and other columns are not read.
    A conversation with no turns ends at the root. If there are no conversations, the trie has no nodes.

    Each task holds a matrix of about `shard_rows` rows of at most `width` turns. Neither setting affects the result.
    """
    if width < 1 or shard_rows < 1:
        raise ValueError("A matrix has at least one row and one column.")
    conv_id = F.col(id_column).cast("long").alias("conv_id")
    turns = limit_arrow_batch_size(turns).select(
        conv_id, order_column, role_column, text_column
    )
    conv_ids = None if conversations is None else conversations.select(conv_id)
    paths = segments(turns.toDF("conv_id", "turn", "role", "text"), conv_ids, width)
    num_paths, max_segment = paths.select(F.count("*"), F.max("segment")).first()
    num_shards = num_paths // shard_rows + 1
    # Use the id as a secondary partition key to spread duplicate conversations across shards.
    sharded_paths = paths.repartitionByRange(num_shards, "path", "conv_id").withColumn(
        "shard", F.spark_partition_id()
    )
    sharded_paths = store(sharded_paths, "ranges")

    rows = sharded_paths.withColumns(
        dict.fromkeys(_TAIL_COLUMNS, F.lit(0).cast("long"))
    )
    if max_segment:
        contributions = _group_by_shard(
            rows.filter(F.col("segment") > 0), sharded_paths, num_shards
        ).applyInArrow(_compute_subtree_contributions, _CONTRIBUTION_SCHEMA)
        rows = sharded_paths.join(
            _aggregate_later_segments(contributions), ["conv_id", "segment"], "left"
        )
    return _merge_partial_nodes(
        store(
            _group_by_shard(rows, sharded_paths, num_shards).applyInArrow(
                lambda shard: _build_partial_nodes(shard, width), _PARTIAL_NODE_SCHEMA
            ),
            "nodes",
        )
    )


def with_ending_digests(trie: Trie) -> DataFrame:
    """Return the nodes with `ends_sha256`, the SHA-256 of the sorted, comma-separated ids that end at each node.

    The hash cannot be merged from partial results, so a node's id chunks stream through one task, a batch at a time.
    """
    node_keys = ["conv_id", "depth"]
    serialized_ids = F.array_join(F.col("members").cast("array<string>"), ",").cast(
        "binary"
    )
    chunks = trie.endings.select(
        *node_keys,
        F.array_min("members").alias("first"),
        serialized_ids.alias("listed"),
    )
    sorted_chunks = chunks.repartition(*node_keys).sortWithinPartitions(
        *node_keys, "first"
    )
    digests = sorted_chunks.mapInArrow(
        _digest_runs, "conv_id bigint, depth bigint, ends_sha256 string"
    )
    return trie.nodes.join(digests, node_keys, "left").fillna(
        hashlib.sha256().hexdigest(), "ends_sha256"
    )


class _PathMatrix:
    """A shard's sorted paths as a matrix. Column 0 is the anchor, and each later column is one turn deeper."""

    def __init__(self, shard: pa.Table):
        paths = Ragged.of_bytes(shard["path"].combine_chunks())
        digests = np.concatenate(
            [paths.values, np.frombuffer(END_MARKER, np.uint8)]
        ).view(f"S{DIGEST_BYTES}")
        # Turn ids preserve digest order, so rows sort as they do in Spark and the end marker can serve as padding.
        turn_ids = np.unique(digests, return_inverse=True)[1]
        lengths = paths.lengths // DIGEST_BYTES
        padding_id = turn_ids[-1]
        id_matrix = np.full((len(shard), max(lengths.max(), 2)), padding_id, np.int32)
        id_matrix[np.arange(id_matrix.shape[1]) < lengths[:, None]] = turn_ids[:-1]

        conv_ids = shard["conv_id"].fill_null(0).to_numpy()
        is_data_row = shard["conv_id"].is_valid().to_numpy()
        order = np.lexsort((conv_ids, *id_matrix.T[::-1], is_data_row))
        id_matrix = id_matrix[order]
        self.rows = shard.take(order[1:])
        self.present = id_matrix[1:] != padding_id
        self.starts = (
            np.logical_or.accumulate(id_matrix[1:] != id_matrix[:-1], axis=1)
            & self.present
        )
        self.last = self.present.sum(axis=1) - 1
        self.ends = lengths[order[1:]] > self.last + 1

    def column(self, name: str) -> np.ndarray:
        return self.rows[name].fill_null(0).to_numpy()

    def children(self) -> np.ndarray:
        """Return whether each row starts a new child of its node in each column."""
        return np.column_stack([self.starts[:, 1:], self.column("children")])

    def leaves(self) -> np.ndarray:
        """Return whether each row starts a leaf. Longer paths sort first, so a node is a leaf if its first row ends there."""
        return (
            self.ends & self.starts[np.arange(len(self.rows)), self.last]
        ) + self.column("leaves")

    def saved(self) -> np.ndarray:
        """Return the number of words each row shares with the previous row, from each column onward."""
        word_counts = np.zeros(self.starts.shape, np.int64)
        has_turn = self.present[:, 1:]
        word_counts[:, 1:][has_turn] = pc.list_flatten(self.rows["words"]).to_numpy()
        return (word_counts * ~self.starts)[:, ::-1].cumsum(axis=1)[
            :, ::-1
        ] + self.column("saved")[:, None]


def _group_by_shard(
    df: DataFrame, sharded_paths: DataFrame, num_shards: int
) -> GroupedData:
    """Group `df` by shard, adding to each group a null-id sentinel row with the previous shard's last path."""
    last_paths = sharded_paths.groupBy("shard").agg(F.max("path").alias("path"))
    # The unpartitioned window only processes one row per shard.
    sentinel_rows = last_paths.withColumn(
        "path", F.coalesce(F.lag("path").over(Window.orderBy("shard")), F.lit(b""))
    )
    return (
        df.unionByName(sentinel_rows, allowMissingColumns=True)
        .repartitionById(num_shards, "shard")
        .groupBy("shard")
    )


def _compute_subtree_contributions(shard: pa.Table) -> pa.Table:
    """Compute each row's contribution to the subtree below its anchor."""
    matrix = _PathMatrix(shard)
    contributions = {
        "children": matrix.children()[:, 0],
        "leaves": matrix.leaves(),
        "saved": matrix.saved()[:, 0],
    }
    return pa.table(
        {name: matrix.rows[name] for name in ("conv_id", "segment")} | contributions
    )


def _aggregate_later_segments(contributions: DataFrame) -> DataFrame:
    """For each non-final segment, return the next one's child flag and the leaf and saved-word totals of all later ones."""
    suffix_sums = with_cumulative_aggregates(
        store(contributions, "shares"), ["leaves", "saved"], F.sum, backwards=True
    )
    return suffix_sums.withColumn("segment", F.col("segment") - 1)


def _build_partial_nodes(shard: pa.Table, width: int) -> pa.Table:
    """Compute partial aggregates for each node in a shard. Nodes that may span shards get a merge key in `node`."""
    matrix = _PathMatrix(shard)
    num_rows = len(matrix.rows)
    is_node_start = matrix.starts.copy()
    is_node_start[0] = matrix.present[0]
    # Flatten in column-major order, excluding padding, so that one call aggregates all depths.
    present = matrix.present.T
    node_offsets = np.flatnonzero(is_node_start.T[present])
    columns, first_rows = np.nonzero(is_node_start.T)
    node_indices = is_node_start.T.cumsum().reshape(present.shape) - 1

    def reduce_by_node(ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        return ufunc.reduceat(
            np.broadcast_to(values.T, present.shape)[present], node_offsets
        )

    conv_ids = matrix.column("conv_id")
    segment = matrix.column("segment")[first_rows]
    min_conv_ids = reduce_by_node(np.minimum, conv_ids)
    metrics = (
        np.ones(num_rows, np.int64),
        matrix.children(),
        matrix.leaves(),
        matrix.saved(),
    )
    sums = {
        name: reduce_by_node(np.add, values)
        for name, values in zip(_SUM_COLUMNS, metrics, strict=True)
    }

    merge_keys = np.full(len(node_offsets), None, object)
    for node in np.flatnonzero(
        ~matrix.starts[first_rows, columns] | (first_rows + sums["n_convs"] == num_rows)
    ):
        prefix = matrix.rows["path"][first_rows[node]].as_py()[
            : (columns[node] + 1) * DIGEST_BYTES
        ]
        merge_keys[node] = hashlib.sha256(prefix).digest()[:DIGEST_BYTES]
    merge_keys = pa.array(merge_keys, pa.binary())
    parent_indices = pa.array(node_indices[columns - 1, first_rows], mask=columns == 0)

    terminal_rows = np.flatnonzero(matrix.ends)
    terminal_nodes = node_indices[matrix.last[terminal_rows], terminal_rows]
    member_ids = conv_ids[terminal_rows[np.argsort(terminal_nodes, kind="stable")]]
    return pa.table(
        {
            "conv_id": min_conv_ids,
            "depth": segment * width + columns,
            "parent_conv_id": pa.array(min_conv_ids).take(parent_indices),
        }
        | sums
        | {
            "is_anchor": (columns == 0) & (segment > 0),
            "node": merge_keys,
            "parent": merge_keys.take(parent_indices),
        }
        | {
            "members": Ragged(
                member_ids,
                lengths_to_offsets(
                    np.bincount(terminal_nodes, minlength=len(node_offsets))
                ),
            ).to_lists()
        }
    )


def _merge_partial_nodes(partial_nodes: DataFrame) -> Trie:
    """Merge partial nodes at shard boundaries and propagate their minimum `conv_id` to children and endings."""
    is_boundary = F.col("node").isNotNull()
    min_exprs = (
        F.min(name).alias(name)
        for name in ("conv_id", "depth", "parent_conv_id", "is_anchor", "parent")
    )
    merged_nodes = store(
        partial_nodes.filter(is_boundary)
        .groupBy("node")
        .agg(*min_exprs, *(F.sum(name).alias(name) for name in _SUM_COLUMNS)),
        "boundaries",
    )

    def resolve_conv_ids(df: DataFrame, join_key: str, target_column: str) -> DataFrame:
        """Set `target_column` to the minimum `conv_id` of the boundary node that `join_key` references, if any."""
        min_conv_ids = merged_nodes.select(
            F.col("node").alias(join_key), F.col("conv_id").alias(target_column)
        )
        resolved = lookup_join(
            df.filter(F.col(join_key).isNotNull()).drop(target_column),
            min_conv_ids,
            [join_key],
        )
        return df.filter(F.col(join_key).isNull()).unionByName(resolved)

    # Drop anchors: each duplicates the previous segment's last node and is only needed to link children and endings.
    nodes = (
        partial_nodes.filter(~is_boundary)
        .drop("members")
        .unionByName(merged_nodes)
        .filter(~F.col("is_anchor"))
    )
    endings = partial_nodes.filter(F.size("members") > 0).select(
        "node", "conv_id", "depth", "members"
    )
    return Trie(
        resolve_conv_ids(nodes, "parent", "parent_conv_id").select(
            "conv_id", "depth", "parent_conv_id", *_SUM_COLUMNS
        ),
        resolve_conv_ids(endings, "node", "conv_id").drop("node"),
    )


def _digest_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def to_record_batch(digests: dict) -> pa.RecordBatch:
        conv_ids, depths = np.array(list(digests), np.int64).reshape(-1, 2).T
        hex_digests = pa.array(
            [digest.hexdigest() for digest in digests.values()], pa.string()
        )
        return pa.record_batch(
            {"conv_id": conv_ids, "depth": depths, "ends_sha256": hex_digests}
        )

    digests = {}
    for batch in filter(len, batches):
        for conv_id, depth, serialized_ids in zip(
            *batch.drop_columns("first").to_pydict().values(), strict=True
        ):
            if (conv_id, depth) in digests:
                digests[conv_id, depth].update(b"," + serialized_ids)
            else:
                digests[conv_id, depth] = hashlib.sha256(serialized_ids)
        # Carry over the last node, which may have more chunks in the next batch.
        pending = dict([digests.popitem()])
        yield to_record_batch(digests)
        digests = pending
    yield to_record_batch(digests)
