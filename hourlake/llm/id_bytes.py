"""Serialize token ids as a single binary value of little-endian uint32s, the format used in training files.

Spark can store, slice and shuffle a binary value with a memory copy, whereas arrays need per-element processing.
"""

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from hourlake.llm.ragged import Ragged

BYTES_PER_ID = 4


def to_id_bytes(token_ids: Ragged) -> pa.Array:
    return Ragged(
        token_ids.values.astype("<u4").view("u1"), token_ids.offsets * BYTES_PER_ID
    ).to_binary()


def serialize_ids(token_ids: Column | str) -> Column:
    """Serialize an array of token ids to binary. Null arrays are treated as empty, and null ids are skipped."""

    @F.arrow_udf("binary")
    def serialize(batch: pa.Array) -> pa.Array:
        return to_id_bytes(Ragged.of_lists(batch))

    return serialize(F.array_compact(token_ids))


def deserialize_ids(id_bytes: Column | str) -> Column:
    """Deserialize a binary value into an array of token ids."""

    @F.arrow_udf("array<int>")
    def deserialize(batch: pa.Array) -> pa.Array:
        values, offsets = Ragged.of_bytes(batch)
        return Ragged(values.view("<i4"), offsets // BYTES_PER_ID).to_lists()

    return deserialize(id_bytes)
