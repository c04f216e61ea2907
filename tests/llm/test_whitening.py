"""Test whitening against exact arithmetic, and against LAPACK where double precision is sufficient."""

from fractions import Fraction
from math import isqrt

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql import functions as F

from rinkbook.llm import queries, spectrum
from rinkbook.llm.spectrum import (
    characteristic_polynomial,
    hessenberg_modulo,
    isolate_root,
    null_vector,
    polynomial_modulo,
    prime_limit,
)
from rinkbook.llm.whitening import (
    Whitening,
    exact_product,
    fit_whitening,
    quantise_vector,
    whiten,
)
from tests.llm.support import make_corpus
from tests.support import assert_same_rows, stored_rows

VECTORS = "vec_id long, vector array<long>"


def reference_characteristic_polynomial(matrix: np.ndarray) -> list[int]:
    """Compute the characteristic polynomial with the Faddeev-LeVerrier algorithm."""
    coefficients, power = [1], np.zeros_like(matrix)
    for step in range(1, len(matrix) + 1):
        power = matrix @ (power + coefficients[-1] * np.eye(len(matrix), dtype=object))
        coefficients.append(-power.trace() // step)
    return coefficients[::-1]


def matrix_with_eigenvalues(*eigenvalues: int) -> tuple[np.ndarray, np.ndarray]:
    """Return an integer matrix with the given eigenvalues scaled by 4, and its unit eigenvectors as rows."""
    hadamard = np.kron([[1, 1], [1, -1]], [[1, 1], [1, -1]]).astype(object)
    return (
        hadamard @ np.diag(np.array(eigenvalues, object)) @ hadamard,
        hadamard.astype(float) / 2,
    )


@given(
    st.integers(1, 6).flatmap(
        lambda size: arrays(np.int64, (size, size), elements=st.integers(-3, 3))
    )
)
def test_polynomial_modulo_matches_reference(matrix):
    exact = reference_characteristic_polynomial(matrix.astype(object))
    for prime in (2, 3, 1_000_003):
        assert polynomial_modulo(matrix.astype(object), prime).tolist() == [
            coeff % prime for coeff in exact
        ]


def test_polynomial_modulo_is_exact_for_large_matrix_and_largest_prime():
    size, rng = 384, np.random.default_rng(4)
    prime = next(
        n
        for n in range(prime_limit(size), 1, -1)
        if (n % np.arange(2, isqrt(n) + 1)).all()
    )
    roots = rng.integers(0, prime, size)
    # Similarity transforms (add a row, subtract the matching column) make the matrix dense but preserve eigenvalues.
    matrix = np.diag(roots) + np.triu(rng.integers(0, prime, (size, size)), 1)
    for i, j in (rng.choice(size, 2, replace=False) for _ in range(10 * size)):
        matrix[i] = (matrix[i] + matrix[j]) % prime
        matrix[:, j] = (matrix[:, j] - matrix[:, i]) % prime
    expected = np.ones(1, np.int64)
    for root in roots:
        expected = np.convolve(expected, [-root, 1]) % prime
    assert not np.tril(hessenberg_modulo(matrix, prime), -2).any()
    assert (polynomial_modulo(matrix, prime) == expected).all()


def test_characteristic_polynomial_matches_reference(spark):
    rows = np.random.default_rng(1).integers(-(2**60), 2**60, (20, 12)).astype(object)
    for scatter in (
        rows.T @ rows,
        7 * np.eye(5, dtype=object),
        np.zeros((3, 3), object),
    ):
        assert characteristic_polynomial(
            spark, scatter
        ) == reference_characteristic_polynomial(scatter)


@settings(deadline=None)
@given(arrays(np.int64, (7, 3), elements=st.integers(1 - 2**63, 2**63 - 1)))
def test_exact_product_matches_arbitrary_precision_product(block):
    assert (
        exact_product("ri,rj->ij", block, block)
        == block.astype(object).T @ block.astype(object)
    ).all()


@pytest.mark.parametrize(
    "values",
    [
        (10**40, 3, 2, 1),
        (10**30 + 1, 10**30, 2**64, 0),
        (8, 4, 2, 1),
        (10**10 + 1, 10**10, 5, 4),
    ],
)
def test_resolves_eigenpairs_beyond_double_precision(values):
    matrix, eigenvectors = matrix_with_eigenvalues(*values)
    for component, eigenvalue in enumerate(filter(None, values), 1):
        root = isolate_root(reference_characteristic_polynomial(matrix), component)
        assert (
            root.low < 4 * eigenvalue <= root.high < root.low * (1 + Fraction(1, 2**63))
        )
        assert abs(
            null_vector(matrix, root, component) @ eigenvectors[component - 1]
        ) == pytest.approx(1, abs=1e-15)


def test_well_separated_roots_give_same_eigenvectors_without_decimal_fallback(
    monkeypatch,
):
    rows = (
        np.random.default_rng(5).integers(-(2**30), 2**30, (60, 20)) * np.arange(1, 21)
    ).astype(object)
    scatter = rows.T @ rows
    roots = {
        n: isolate_root(reference_characteristic_polynomial(scatter), n)
        for n in (1, 7, 20)
    }
    with monkeypatch.context() as decimal_patch:
        decimal_patch.setattr(spectrum, "DOUBLE_BITS", 0)
        expected = [null_vector(scatter, root, n) for n, root in roots.items()]
    monkeypatch.delattr(spectrum, "_iterated_in_decimals")
    actual = [null_vector(scatter, root, n) for n, root in roots.items()]
    np.testing.assert_allclose(actual, expected, rtol=3e-16)


def test_repeated_eigenvalue_gives_orthogonal_eigenvectors():
    matrix, _ = matrix_with_eigenvalues(9, 5, 5, 5)
    actual = np.array(
        [
            null_vector(
                matrix, isolate_root(reference_characteristic_polynomial(matrix), n), n
            )
            for n in (1, 2, 3, 4)
        ]
    )
    np.testing.assert_allclose(actual @ actual.T, np.eye(4), atol=1e-15)
    np.testing.assert_allclose(
        actual @ matrix.astype(float) @ actual.T, np.diag([36, 20, 20, 20]), atol=1e-13
    )


def test_whitened_embeddings_match_numpy_eigendecomposition(spark, sample_tables):
    rows = sorted(
        stored_rows(sample_tables, "embeddings"), key=lambda row: row["vec_id"]
    )
    vectors = np.floor(64 * np.array([row["embedding"] for row in rows])).astype(
        np.int64
    )
    distinct = np.unique(vectors, axis=0)
    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(distinct.T, bias=True))
    expected = (
        (vectors - distinct.mean(axis=0)) @ eigenvectors / np.sqrt(eigenvalues)
    )[:, :-17:-1]

    actual = (
        queries.whitened_embeddings(spark, sample_tables)
        .orderBy("vec_id", "component")
        .toArrow()
    )
    columns = {
        name: actual[name].to_numpy().reshape(-1, 16) for name in actual.column_names
    }
    signs = np.sign((columns["whitened"] * expected).sum(axis=0))
    np.testing.assert_allclose(columns["whitened"] * signs, expected, atol=1e-10)
    np.testing.assert_allclose(
        columns["explained"][0], eigenvalues[:-17:-1] / eigenvalues.sum(), rtol=1e-12
    )
    assert (
        columns["deviation"].T
        == ((len(distinct) * vectors - distinct.sum(axis=0)) ** 2).sum(axis=1)
    ).all()
    assert (columns["n"] == len(distinct)).all() and (
        columns["component"] == np.arange(1, 17)
    ).all()
    assert 0 < columns["identity_error"].max() < 1e-13


def test_whitening_handles_large_offsets_ill_conditioning_and_duplicates(spark):
    unscaled = np.random.default_rng(2).integers(-50, 50, (200, 4))
    vectors = (unscaled * [2**54, 1, 1, 1] + 2**61).tolist()
    df = make_corpus(spark, list(enumerate(vectors + [vectors[0]] * 100)), VECTORS)
    model = fit_whitening(df)
    assert model.centre.n == 200 and model.identity_error < 1e-9
    # The minor components match the residual covariance after regressing out the dominant dimension.
    cov = np.cov(unscaled.T, bias=True)
    residual_cov = cov[1:, 1:] - np.outer(cov[0, 1:], cov[0, 1:]) / cov[0, 0]
    np.testing.assert_allclose(
        model.variances[1:], np.linalg.eigvalsh(residual_cov)[::-1], rtol=1e-10
    )
    assert (
        fit_whitening(df.select("vector").repartition(7)).components == model.components
    ).all()

    sums = np.array(vectors, object).sum(axis=0)
    exact = [sum((200 * np.array(vector, object) - sums) ** 2) for vector in vectors]
    actual_df = whiten(df, model).filter("vec_id < 200").select("vec_id", "deviation")
    assert_same_rows(
        actual_df,
        [
            (vec_id, value if value < 10**38 else None)
            for vec_id, value in enumerate(exact)
        ],
    )


@pytest.mark.parametrize("fitted", [0, 1, 40])
def test_reloaded_model_whitens_unseen_vectors_identically(spark, tmp_path, fitted):
    vectors = list(
        enumerate(
            (np.random.default_rng(3).integers(-50, 50, (60, 5)) + 2**60).tolist()
        )
    )
    model = fit_whitening(make_corpus(spark, vectors[:fitted], VECTORS), components=3)
    model.to_table(spark).write.parquet(path := f"{tmp_path}/model")
    loaded = Whitening.from_table(spark.read.parquet(path))
    holdout_df = make_corpus(spark, vectors[40:], VECTORS)
    expected = sorted(whiten(holdout_df, model).collect())
    assert sorted(whiten(holdout_df, loaded).collect()) == expected and len(
        expected
    ) == (20 if fitted else 0)
    assert (
        loaded.explained == model.explained
    ).all() and loaded.identity_error == model.identity_error


def test_excludes_invalid_vectors_and_zero_variance_components(spark):
    collinear = [(1, [0.0, 0.0]), (1, [0.0, 0.0]), (None, [3 / 64, 4 / 64])]
    invalid = enumerate(
        [
            None,
            [],
            [1.0, None],
            [float("nan"), 1.0],
            [float("-inf"), 1.0],
            [3e38, 1.0],
            [1.0],
        ],
        2,
    )
    df = make_corpus(
        spark, [*collinear, *invalid], "vec_id long, embedding array<float>"
    )
    actual_df = queries.whitened_components(
        df.withColumn("vector", quantise_vector(F.col("embedding"), 64))
    )
    expected = [
        (vec_id, 1, 2, 25, whitened, 1.0, 0.0)
        for vec_id, whitened in [(1, -1.0), (1, -1.0), (None, 1.0)]
    ]
    assert_same_rows(actual_df, expected)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [5, 6]), (2, [5, 6])]])
def test_fewer_than_two_distinct_vectors_give_no_components(spark, rows):
    assert queries.whitened_components(make_corpus(spark, rows, VECTORS)).count() == 0
