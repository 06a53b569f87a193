"""Stateful stream deduplication that tolerates hot keys."""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hourlake.session import register_pickle_by_value

register_pickle_by_value(__name__)


def deduplicate_stream(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit one row per key, in the micro-batch where the key first appears.

    Unlike a batch `distinct`, the streaming operator shuffles every duplicate to the task that owns the
    key. Deduplicating within each Arrow batch first makes up for the missing partial aggregation.
    """
    return stream_df.mapInArrow(
        partial(_deduplicate_arrow_batches, list(keys)), stream_df.schema
    ).dropDuplicates(list(keys))


def _deduplicate_arrow_batches(
    keys: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        indexed_keys = pa.table(batch.select(keys)).append_column(
            "row", pa.array(np.arange(batch.num_rows))
        )
        first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
            [("row", "min")]
        )["row_min"]
        yield batch.take(first_indices.combine_chunks())
