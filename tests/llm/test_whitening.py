import numpy as np
import pytest

from hourlake.llm import whitening
from hourlake.session import create_local_df
from tests.llm.corpus import with_conflicting_columns
from tests.support import collect_tuples

INVALID_VECTORS = [
    None,
    [1.0, None],
    [float("nan"), 1.0],
    [1.0, float("-inf")],
    [1e200],
]


def embeddings(spark, vectors, element_type="double"):
    rows = enumerate(vectors.tolist() if isinstance(vectors, np.ndarray) else vectors)
    return create_local_df(
        spark, rows, f"vec_id bigint, embedding array<{element_type}>"
    ).coalesce(3)


def collect_whitened_vectors(df, model) -> np.ndarray:
    return np.array(
        [
            vector
            for _, vector in sorted(
                collect_tuples(whitening.whiten(df, model), "vec_id", "whitened")
            )
        ]
    )


def make_matrix_with_singular_values(values, num_rows=300) -> np.ndarray:
    rng = np.random.default_rng(1)
    noise = rng.normal(size=(num_rows, len(values)))
    u = np.linalg.qr(noise - noise.mean(axis=0))[0]
    vt = np.linalg.qr(rng.normal(size=(len(values),) * 2))[0]
    return u * values @ vt


def test_fit_matches_svd_of_centred_data(spark):
    vectors = make_matrix_with_singular_values(np.arange(12.0, 0, -1)) + 5
    u, singular_values, vt = np.linalg.svd(
        vectors - vectors.mean(axis=0), full_matrices=False
    )
    df = embeddings(spark, vectors)
    model = whitening.fit(df, components=5)
    signs = np.sign((model.components * vt[:5]).sum(axis=1))
    assert model.passes == 3
    np.testing.assert_allclose(model.components, signs[:, None] * vt[:5], atol=1e-12)
    np.testing.assert_allclose(
        model.explained,
        singular_values[:5] ** 2 / (singular_values**2).sum(),
        rtol=1e-12,
    )
    np.testing.assert_allclose(
        collect_whitened_vectors(df, model), signs * u[:, :5] * np.sqrt(300), atol=1e-10
    )


def test_whitens_data_with_ill_conditioned_covariance(spark):
    singular_values = np.logspace(0, -11, 8)
    vectors = make_matrix_with_singular_values(singular_values)
    assert (
        abs(np.linalg.eigvalsh(vectors.T @ vectors)[0] / singular_values[-1] ** 2 - 1)
        > 0.5
    )
    df = embeddings(spark, vectors)
    model = whitening.fit(df)
    np.testing.assert_allclose(model.variances, singular_values**2 / 300, rtol=1e-4)
    assert whitening.identity_error(whitening.whiten(df, model), 8) < 1e-4


def test_large_integer_offset_does_not_lose_precision(spark):
    vectors = np.random.default_rng(2).integers(-9, 9, (101, 4))
    base_df, shifted_df = (
        embeddings(spark, vectors + offset, "bigint") for offset in (0, 10**15)
    )
    expected = collect_whitened_vectors(base_df, whitening.fit(base_df))
    np.testing.assert_allclose(
        collect_whitened_vectors(shifted_df, whitening.fit(shifted_df)),
        expected,
        atol=1e-12,
    )


@pytest.mark.parametrize("kind", ["double", "bigint"])
def test_component_count_is_limited_to_matrix_rank(spark, kind):
    independent_cols = np.random.default_rng(3).integers(0, 50, (70, 2))
    vectors = np.column_stack(
        [
            independent_cols,
            independent_cols.sum(axis=1),
            np.full(70, 7),
            independent_cols[:, 0],
        ]
    )
    vectors = vectors / 10 if kind == "double" else vectors
    df = embeddings(spark, vectors, kind)
    model = whitening.fit(df)
    np.testing.assert_allclose(
        model.variances,
        np.linalg.eigvalsh(np.cov(vectors.T, bias=True))[:-3:-1],
        rtol=1e-12,
    )
    assert whitening.identity_error(whitening.whiten(df, model), 2) < 1e-12


def test_identity_error_is_max_deviation_of_covariance_from_identity(spark):
    vectors = np.random.default_rng(4).normal(0.5, 1.2, (50, 3))
    expected = np.abs(np.cov(vectors.T, bias=True) - np.eye(3)).max()
    assert whitening.identity_error(
        embeddings(spark, vectors), 3, "embedding"
    ) == pytest.approx(expected)


def test_handles_ragged_vectors_invalid_vectors_and_equal_variances(spark):
    valid_vectors = [[1.0, 0.0], [-1.0], [0.0, 1.0], [0.0, -1.0], [], []]
    df = with_conflicting_columns(
        embeddings(spark, valid_vectors + INVALID_VECTORS, "float"),
        "whitened",
        "cell",
        "entry",
    )
    model = whitening.fit(df.union(df))
    assert model.centre.count == 12
    np.testing.assert_allclose(model.variances, [1 / 3, 1 / 3])
    np.testing.assert_allclose(
        np.linalg.norm(collect_whitened_vectors(df, model), axis=1),
        [3**0.5] * 4 + [0, 0],
    )
    assert whitening.whiten(df, model).columns == df.columns


@pytest.mark.parametrize(
    "vectors",
    [[], INVALID_VECTORS, [[]], [[0.1, 0.7]] * 3],
    ids=["none", "unusable", "empty", "copies"],
)
def test_zero_variance_input_has_no_components(spark, vectors):
    df = embeddings(spark, vectors)
    model = whitening.fit(df)
    assert len(model.variances) == collect_whitened_vectors(df, model).size == 0


@pytest.mark.parametrize("components", [2, 4])
def test_reconstruction_error_matches_variance_of_dropped_components(spark, components):
    singular_values = np.array([9.0, 5, 2, 1])
    vectors = make_matrix_with_singular_values(singular_values) + 100
    df = embeddings(spark, vectors)
    model = whitening.fit(df, components=components)
    restored = sorted(
        collect_tuples(
            whitening.unwhiten(whitening.whiten(df, model), model), "vec_id", "restored"
        )
    )
    squared_error = (
        (np.array([vector for _, vector in restored]) - vectors) ** 2
    ).sum()
    assert squared_error == pytest.approx(
        (singular_values[components:] ** 2).sum(), abs=1e-9
    )
    assert whitening.unwhiten(
        embeddings(spark, [*INVALID_VECTORS, [0.0] * 5]), model, "embedding"
    ).isEmpty()


@pytest.mark.parametrize(
    "vectors",
    [[[2**50 + 1, 3], [2**50, -4], [2**50 + 7, 9]] * 9, []],
    ids=["large", "none"],
)
def test_save_load_round_trip_produces_identical_output(spark, tmp_path, vectors):
    df = embeddings(spark, vectors, "bigint")
    model = whitening.fit(df)
    with pytest.raises(FileNotFoundError):
        whitening.load(spark, str(tmp_path))
    whitening.save(spark, model, str(tmp_path))
    loaded = whitening.load(spark, str(tmp_path))
    assert (
        loaded.centre == model.centre
        and loaded.explained.tolist() == model.explained.tolist()
    )
    assert (
        collect_whitened_vectors(df, loaded).tolist()
        == collect_whitened_vectors(df, model).tolist()
    )
    with pytest.raises(FileExistsError):
        whitening.save(spark, model, str(tmp_path))
