"""Utilities for validating embeddings in Spark and converting them to NumPy matrices."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from hourlake.llm.ragged import Ragged


def is_finite(vector: Column) -> Column:
    """Return whether a vector is non-null and all its components are finite."""
    return F.coalesce(F.forall(vector, lambda x: F.abs(x) < float("inf")), F.lit(False))


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert vectors to the rows of a float64 matrix, zero-padding those shorter than `dim`."""
    values, offsets = Ragged.of_lists(
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    matrix = np.zeros((len(vectors), dim))
    matrix[np.arange(dim) < np.diff(offsets)[:, None]] = values
    return matrix


def to_unit_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert nonzero vectors to a zero-padded float64 matrix with L2-normalized rows."""
    return _l2_normalize(to_matrix(vectors, dim))


def pack_vectors(vectors: Column, dim: int, dtype: type[np.floating]) -> Column:
    """Pack each vector as `dim` floats in binary, which Spark shuffles and passes to Python far faster than arrays."""

    @F.arrow_udf("binary")
    def pack(batch: pa.Array) -> pa.Array:
        row_bytes = to_matrix(batch, dim).astype(dtype).view(np.uint8)
        return Ragged(
            row_bytes.ravel(), np.arange(len(row_bytes) + 1) * row_bytes.shape[1]
        ).to_binary()

    return pack(vectors)


def unpack_unit_vectors(vectors: pa.Array, dim: int) -> np.ndarray:
    """Unpack binary vectors into an L2-normalized matrix, like `to_unit_matrix`. Requires at least one vector."""
    dtype = np.dtype(f"f{len(vectors[0].as_py()) // dim}")
    return _l2_normalize(
        Ragged.of_bytes(vectors).values.view(dtype).reshape(-1, dim).astype(np.float64)
    )


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    matrix /= np.abs(matrix).max(axis=1, keepdims=True, initial=0)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
