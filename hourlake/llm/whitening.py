"""Whiten embeddings using shifted CholeskyQR (Fukaya, Kannan, Nakatsukasa, Yamamoto and Yanagisawa, 2020).

Eigendecomposition of the covariance matrix squares the condition number and loses twice as many digits. This
module computes a QR factorization of the centred rows instead:

1. Each pass solves the rows against the triangular factors found so far and accumulates their Gram matrix.
2. The Cholesky factor of that matrix becomes the next factor. A small diagonal shift prevents breakdown while
   the columns are still nearly linearly dependent.
3. Once the columns are orthonormal, the product of the factors is R. It has the same singular values and right
   singular vectors as the centred rows, so its SVD gives the principal components.

Well-conditioned data takes three passes. Input rows are never shuffled: each task emits one upper triangle of
partial sums per pass, and the driver holds only a few d x d matrices for vectors of dimension d.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from hourlake.llm.frames import limit_arrow_batch_size
from hourlake.llm.ragged import Ragged
from hourlake.llm.vectors import to_matrix
from hourlake.sources.storage import Folder

_ROUNDOFF = 2.0**-53
# Larger entries could overflow a sum of squares.
_LARGEST_ENTRY = 1e140
_MIN_PASSES = 3
# Each shifted pass gains at least four digits, so columns still dependent at this limit are numerically dependent.
_MAX_PASSES = 6
# Convergence tolerance: with a Gram matrix this close to the identity, one more factor reaches machine precision.
_ORTHONORMAL = 1e-3
_MODEL_FILE = "whitening.json"


@dataclass(frozen=True)
class CentreStats:
    """The vector `count` and per-dimension `sums`. The sums are exact for integer vectors."""

    count: int
    sums: tuple[int | float, ...]

    def mean(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the mean as rounded doubles and their residuals, to preserve precision when the offset is large."""
        exact = [Fraction(total) / self.count for total in self.sums]
        return np.array(exact, float), np.array(
            [mean - Fraction(float(mean)) for mean in exact], float
        )


@dataclass(frozen=True)
class WhiteningModel:
    """Unit-norm `components`, one per row, and their population `variances`, in descending order of variance."""

    centre: CentreStats
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    passes: int

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def projector(self) -> Callable[[pa.Array], np.ndarray]:
        """Return a function that whitens a batch of vectors."""
        mean = self.centre.mean()
        basis = self.components.T / np.sqrt(self.variances)
        return lambda vectors: _subtract_mean(vectors, mean) @ basis


def fit(
    rows: DataFrame, vector_column: str = "embedding", components: int | None = None
) -> WhiteningModel:
    """Fit a whitening model with the top `components` principal components, or all of them by default.

    Null vectors and vectors with a null, non-finite or too large (1e140) entry are ignored. Shorter vectors are
    zero-padded, and duplicates are counted. Zero-variance directions cannot be whitened, so the number of components
    is capped at the rank of the centred rows, which is zero if the input is empty or all vectors are identical.
    Tied variances yield an arbitrary orthonormal basis of their subspace. Each component's largest-magnitude entry
    is positive. Each pass scans `rows` once and reads only the vector column.
    """
    vectors = _filter_valid_vectors(rows, vector_column).select(
        F.col(vector_column).alias("vector")
    )
    centre = _compute_centre(vectors)
    dim = len(centre.sums)
    factors = _compute_triangular_factors(vectors, centre) if dim else []
    if not factors:
        return WhiteningModel(centre, np.zeros((0, dim)), np.zeros(0), 0.0, 0)

    _, singular_values, directions = np.linalg.svd(
        reduce(lambda product, factor: factor @ product, factors)
    )
    directions *= np.sign(
        np.take_along_axis(
            directions, np.abs(directions).argmax(axis=1)[:, None], axis=1
        )
    )
    selected = np.flatnonzero(
        singular_values > _noise_floor(centre, singular_values[0])
    )[:components]
    variances = singular_values**2 / centre.count
    return WhiteningModel(
        centre, directions[selected], variances[selected], variances.sum(), len(factors)
    )


def whiten(
    rows: DataFrame,
    model: WhiteningModel,
    vector_column: str = "embedding",
    output: str = "whitened",
) -> DataFrame:
    """Add or replace the `output` column with each vector centred, projected and scaled to unit variance.

    Drops rows whose vector would be ignored by `fit` or has more dimensions than the model.
    Requires no shuffle.
    """
    project = model.projector()

    @F.arrow_udf("array<double>")
    def whiten_batch(vectors: pa.Array) -> pa.Array:
        return _to_list_array(project(vectors))

    valid_rows = _filter_valid_vectors(rows, vector_column).filter(
        F.size(vector_column) <= len(model.centre.sums)
    )
    return valid_rows.withColumn(output, whiten_batch(F.col(vector_column)))


def unwhiten(
    rows: DataFrame,
    model: WhiteningModel,
    vector_column: str = "whitened",
    output: str = "restored",
) -> DataFrame:
    """Add or replace the `output` column with each whitened vector mapped back to the original space.

    This recovers the original vector if the model has all components, and its projection onto their span otherwise.
    Rows are filtered as in `whiten`, and shorter vectors are zero-padded.
    """
    (rounded_mean, residual), basis = (
        model.centre.mean(),
        np.sqrt(model.variances)[:, None] * model.components,
    )

    @F.arrow_udf("array<double>")
    def unwhiten_batch(vectors: pa.Array) -> pa.Array:
        return _to_list_array(
            to_matrix(vectors, len(basis)) @ basis + residual + rounded_mean
        )

    valid_rows = _filter_valid_vectors(rows, vector_column).filter(
        F.size(vector_column) <= len(basis)
    )
    return valid_rows.withColumn(output, unwhiten_batch(F.col(vector_column)))


def save(spark: SparkSession, model: WhiteningModel, folder: str) -> None:
    """Save a model losslessly so that whitening is reproducible. Never overwrites an existing model."""
    target = Folder(spark, folder)
    if target.has(_MODEL_FILE):
        raise FileExistsError(f"{target.uri} already holds a model")
    arrays = {
        "components": model.components.tolist(),
        "variances": model.variances.tolist(),
    }
    target.write_json(
        _MODEL_FILE, vars(model) | arrays | {"centre": vars(model.centre)}
    )


def load(spark: SparkSession, folder: str) -> WhiteningModel:
    """Load a model written by `save`."""
    if not (saved := Folder(spark, folder).read_json(_MODEL_FILE)):
        raise FileNotFoundError(f"{folder} holds no model")
    centre = CentreStats(saved["centre"]["count"], tuple(saved["centre"]["sums"]))
    variances = np.array(saved["variances"])
    components = np.reshape(saved["components"], (len(variances), len(centre.sums)))
    return WhiteningModel(
        centre, components, variances, saved["total_variance"], saved["passes"]
    )


def identity_error(rows: DataFrame, dim: int, vector_column: str = "whitened") -> float:
    """Return the maximum absolute difference between the whitened covariance and the identity, or 0 for empty input."""
    vectors = limit_arrow_batch_size(rows).select(F.col(vector_column).alias("vector"))
    # A column of ones yields the count and sums in the same pass. The near-zero mean rules out catastrophic cancellation.
    gram = _compute_gram_matrix(
        vectors,
        dim + 1,
        lambda batch: np.column_stack([to_matrix(batch, dim), np.ones(len(batch))]),
    )
    if not (count := gram[-1, -1]):
        return 0.0
    mean = gram[-1, :-1] / count
    return float(
        np.abs(gram[:-1, :-1] / count - np.outer(mean, mean) - np.eye(dim)).max(
            initial=0
        )
    )


def divide_by_triangle(rows: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Solve the triangular system `X @ upper == rows` by substitution, which is more stable than inverting `upper`."""
    columns = np.array(rows.T, order="C")
    for j in range(len(upper)):
        columns[j] -= upper[:j, j] @ columns[:j]
        columns[j] /= upper[j, j]
    return columns.T


def _to_list_array(values: np.ndarray) -> pa.Array:
    return Ragged(
        values.ravel(), np.arange(len(values) + 1) * values.shape[1]
    ).to_lists()


def _filter_valid_vectors(rows: DataFrame, vector_column: str) -> DataFrame:
    return limit_arrow_batch_size(rows).filter(
        F.forall(vector_column, lambda x: F.abs(x.cast("double")) < _LARGEST_ENTRY)
    )


def _compute_centre(vectors: DataFrame) -> CentreStats:
    is_integral = isinstance(
        vectors.schema["vector"].dataType.elementType, IntegralType
    )
    entries = vectors.select(F.posexplode_outer("vector").alias("dimension", "entry"))
    total = F.sum(F.col("entry").cast("decimal(28, 0)" if is_integral else "double"))
    totals = (
        entries.groupBy("dimension")
        .agg(F.count("*").alias("vectors"), total.alias("total"))
        .collect()
    )
    # Each vector is counted once: under dimension 0, or under a null dimension if it is empty.
    count = sum(row.vectors for row in totals if not row.dimension)
    sums = sorted(
        (row.dimension, row.total) for row in totals if row.dimension is not None
    )
    return CentreStats(
        count, tuple(int(total) if is_integral else total for _, total in sums)
    )


def _subtract_mean(
    vectors: pa.Array, mean: tuple[np.ndarray, np.ndarray]
) -> np.ndarray:
    rounded_mean, residual = mean
    return to_matrix(vectors, len(rounded_mean)) - rounded_mean - residual


def _orthogonalise(
    mean: tuple[np.ndarray, np.ndarray], factors: Sequence[np.ndarray], batch: pa.Array
) -> np.ndarray:
    return reduce(divide_by_triangle, factors, _subtract_mean(batch, mean))


def _compute_triangular_factors(
    vectors: DataFrame, centre: CentreStats
) -> list[np.ndarray]:
    """Return the upper triangular factor from each pass, or an empty list if all vectors are identical."""
    dim = len(centre.sums)
    mean = centre.mean()
    factors = []
    # Rounding error in a sum grows with the square root of the number of terms.
    relative_shift = 11 * (np.sqrt(centre.count) * dim + dim * (dim + 1)) * _ROUNDOFF
    while True:
        gram = _compute_gram_matrix(
            vectors, dim, partial(_orthogonalise, mean, tuple(factors))
        )
        if not gram.any():
            return []
        eigenvalues, eigenvectors = np.linalg.eigh(gram)
        if len(factors) + 1 == _MAX_PASSES:
            # Use QR: a singular Gram matrix has no Cholesky factor, and a shift in the final pass would bias the result.
            return [
                *factors,
                np.linalg.qr(
                    np.sqrt(eigenvalues.clip(0))[:, None] * eigenvectors.T, mode="r"
                ),
            ]
        shift = relative_shift * eigenvalues[-1] - min(eigenvalues[0], 0)
        if not factors or eigenvalues[0] < shift:
            gram += shift * np.eye(dim)
        factors.append(np.linalg.cholesky(gram).T)
        if len(factors) >= _MIN_PASSES and np.abs(eigenvalues - 1).max() < _ORTHONORMAL:
            return factors


def _noise_floor(centre: CentreStats, max_singular_value: float) -> float:
    """Return the singular value threshold for rounding noise, including error in the mean from floating-point sums."""
    is_exact = isinstance(centre.sums[0], int)
    offset = 0 if is_exact else np.linalg.norm(centre.sums) / np.sqrt(centre.count)
    return 16 * len(centre.sums) * _ROUNDOFF * (max_singular_value + offset)


def _compute_gram_matrix(
    vectors: DataFrame, dim: int, to_rows: Callable[[pa.Array], np.ndarray]
) -> np.ndarray:
    """Compute the Gram matrix of the vectors transformed by `to_rows`, aggregating per-partition sums in Spark."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((dim, dim))
        for batch in batches:
            rows = to_rows(batch["vector"])
            sums += rows.T @ rows
        cells = np.flatnonzero(np.triu(sums))
        yield pa.record_batch({"cell": cells, "value": sums.take(cells)})

    partial_sums = vectors.mapInArrow(compute_partial_sums, "cell bigint, value double")
    totals = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    upper = np.zeros((dim, dim))
    upper.put(totals["cell"].to_numpy(), totals["value"].to_numpy())
    return upper + np.triu(upper, 1).T
