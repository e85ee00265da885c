"""Tests for whitening and its SVD solver, using NumPy decompositions as the reference."""

import math
from fractions import Fraction
from functools import reduce

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from furrowcast.llm.bidiagonal import Bidiagonal
from furrowcast.llm.whitening import (
    Scatter,
    fit_whitening,
    identity_error,
    compute_scatter,
    whiten,
    whitening_from_scatter,
)
from furrowcast.sources.tables import create_local_df

INVALID_VECTORS = [
    None,
    [],
    [1.0, None, 2.0],
    [math.nan, 0.0, 0.0],
    [0.0, -math.inf, 0.0],
    [1.0],
]


def make_vectors_df(spark, vectors, n_partitions=5):
    df = create_local_df(
        spark, enumerate(vectors), "vec_id long, embedding array<double>"
    )
    extra_cols = {
        name: lit("mine") for name in ["row", "width", "pos", "col", "Whitened"]
    }
    return df.repartition(n_partitions).withColumns(extra_cols)


def make_matrix_with_singular_values(values, seed=0) -> np.ndarray:
    left, right = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(2, *[len(values)] * 2))
    )[0]
    return left * values @ right


def assert_decomposes(matrix: np.ndarray) -> None:
    bidiagonal = Bidiagonal.of(matrix)
    values = bidiagonal.singular_values()
    expected = np.linalg.svd(matrix, compute_uv=False)
    scale = expected[0] or 1
    np.testing.assert_allclose(values / scale, expected / scale, rtol=0, atol=1e-13)
    significant_values = values[values > 1e-12 * scale]
    vectors = bidiagonal.right_vectors(significant_values)
    np.testing.assert_allclose(
        vectors.T @ vectors, np.eye(len(significant_values)), atol=1e-12
    )
    projected = matrix / scale @ vectors
    residuals = (matrix / scale).T @ projected - vectors * (
        significant_values / scale
    ) ** 2
    assert np.abs(residuals).max(initial=0) < 1e-11


@pytest.mark.parametrize(
    "matrix",
    [
        np.random.default_rng(1).normal(size=(100, 100)),
        np.zeros((4, 4)),
        np.eye(6),
        np.ones((5, 5)),
        np.array([[-3.0]]),
        np.diag([1.0, 2, 2, 0, 1]),
        np.eye(9, k=1),
        make_matrix_with_singular_values(np.ones(40)),
        make_matrix_with_singular_values(
            [3, 3, 3, 1, 1 + 1e-15, 1 + 1e-12, 1 + 1e-9, 1 + 2e-6, 0, 0]
        ),
        make_matrix_with_singular_values(0.1 ** np.arange(20)),
        make_matrix_with_singular_values(np.arange(1, 9)) * 1e200,
        make_matrix_with_singular_values(np.arange(1, 9)) * 1e-200,
        np.diag(np.tile(np.abs(np.arange(-10.0, 11)) + 1, 3))
        + np.diag(np.tile([1] * 20 + [1e-9], 3)[:-1], 1),
    ],
)
def test_svd_handles_edge_case_matrices(matrix):
    assert_decomposes(matrix)


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from([0.0, 0.0, 1.0, -1.0, 2.0, 1e-9]), min_size=25, max_size=25
    )
)
def test_svd_handles_matrices_with_repeated_values(entries):
    assert_decomposes(np.reshape(entries, (5, 5)))


def test_tiny_singular_values_retain_relative_accuracy():
    diagonal = 1e-7 ** np.arange(12)[::-1]
    upper = np.full(11, 1e-3) ** np.arange(11)[::-1]
    diagonal = np.maximum(diagonal, 1e-3 * np.append(upper, 1))
    values = Bidiagonal(diagonal, upper, np.eye(12), 1.0).singular_values()
    assert values[-1] < 1e-30
    determinant = math.prod(map(Fraction, diagonal))
    assert float(math.prod(map(Fraction, values)) / determinant) == pytest.approx(
        1, abs=1e-13
    )


def test_whitening_matches_numpy_svd_with_large_mean_offset(spark):
    samples = np.random.default_rng(2).normal(
        size=(5000, 12)
    ) @ make_matrix_with_singular_values(0.4 ** np.arange(12))
    matrix = np.vstack([samples, samples[:500]]) + 1e6
    df = make_vectors_df(spark, matrix.tolist())
    whitening = fit_whitening(df, 10)

    unshifted = matrix - 1e6
    centred = unshifted - unshifted.mean(axis=0)
    left, values, _ = np.linalg.svd(centred, full_matrices=False)
    np.testing.assert_allclose(
        whitening.explained, (values**2 / (values**2).sum())[:10], 1e-9
    )
    result = whiten(df, whitening)
    actual = np.array([row.whitened for row in result.orderBy("vec_id").collect()])
    expected = left[:, :10] * math.sqrt(len(matrix))
    np.testing.assert_allclose(
        actual, expected * np.sign((actual * expected).sum(axis=0)), 0, 1e-5
    )
    assert whitening.n_rows == 5500 and identity_error(result) < 1e-9
    assert identity_error(df, "embedding") > 0.5


def test_tree_aggregation_preserves_mean_and_covariance(spark):
    matrix = np.random.default_rng(3).normal(size=(300, 4))
    scatter = compute_scatter(
        make_vectors_df(spark, matrix.tolist(), 9), factors_per_merge=2
    )
    np.testing.assert_allclose(scatter.mean, matrix.mean(axis=0), atol=1e-14)
    np.testing.assert_allclose(
        scatter.covariance(), np.cov(matrix.T, bias=True), atol=1e-13
    )


def test_merges_partitions_with_different_means_in_single_scan(spark):
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    # Sorted values give each partition, and each block within it, a different mean.
    df = spark.range(0, 15_000, 1, 3).selectExpr(
        "array(1e12 + id, id % 7 - 1e9, 0.1D) embedding"
    )
    scatter = compute_scatter(df.mapInArrow(count_rows, df.schema))
    unshifted = np.array([[i, i % 7, 0] for i in range(15_000)])
    assert (
        rows_scanned.value == scatter.n_rows == len(unshifted)
        and not scatter.factor[:, 2].any()
    )
    np.testing.assert_allclose(
        scatter.mean, unshifted.mean(axis=0) + [1e12, -1e9, 0.1], 1e-15
    )
    np.testing.assert_allclose(
        scatter.covariance(), np.cov(unshifted.T, bias=True), 1e-12, 1e-10
    )


def test_merged_batch_scatters_match_full_dataset_fit(spark):
    unshifted = (
        np.random.default_rng(4).integers(0, [900, 30, 5, 1], (400, 4)).astype(float)
    )
    unshifted[300:, 0] += 5000
    batches = [unshifted[:300], unshifted[:0], unshifted[300:301], unshifted[301:]]
    scatters = [
        compute_scatter(make_vectors_df(spark, (batch + 1e9).tolist(), 1))
        for batch in batches
    ]
    merged = reduce(Scatter.merged, scatters)
    assert merged.n_rows == 400 and scatters[1].merged(merged) is merged
    np.testing.assert_allclose(merged.mean, unshifted.mean(axis=0) + 1e9, 1e-15)
    variances = np.linalg.eigvalsh(np.cov(unshifted.T, bias=True))[:0:-1]
    np.testing.assert_allclose(
        whitening_from_scatter(merged).deviations ** 2, variances, 1e-7
    )
    with pytest.raises(ValueError, match="lengths 4 and 1"):
        merged.merged(Scatter(1, np.zeros(1), np.zeros((1, 1))))


@pytest.mark.parametrize(
    "factor",
    [np.triu(make_matrix_with_singular_values([3, 2, 1])), np.zeros((2, 2)), np.eye(0)],
)
def test_save_and_load_round_trip_exactly(spark, tmp_path, factor):
    scatter = Scatter(7 * len(factor), 1e6 + np.arange(len(factor)) / 3, factor)
    for name, saved in [
        ("scatter", scatter),
        ("whitening", whitening_from_scatter(scatter, 2)),
    ]:
        saved.save(spark, str(tmp_path / name))
        loaded = type(saved).load(spark, str(tmp_path / name))
        for field, value in vars(saved).items():
            np.testing.assert_array_equal(getattr(loaded, field), value, strict=True)


def test_fits_largest_of_equally_common_dimensions(spark):
    scatter = compute_scatter(
        make_vectors_df(spark, [[1.0], [2.0], [1.0, 5.0], [3.0, 7.0], [1.0] * 9], 1)
    )
    np.testing.assert_allclose(scatter.mean, [2, 6])


def test_invalid_vectors_return_null_and_zero_variance_components_are_dropped(spark):
    collinear_vectors = [
        [0.1, 0.0, 0.0],
        [0.1, 2.0, 2.0],
        [0.1, 0.0, 0.0],
        [0.1, 2.0, 2.0],
    ]
    df = make_vectors_df(spark, collinear_vectors + INVALID_VECTORS)
    result = whiten(df, fit_whitening(df))
    assert result.columns == [
        "vec_id",
        "embedding",
        "row",
        "width",
        "pos",
        "col",
        "whitened",
    ]
    actual = [row.whitened for row in result.orderBy("vec_id").collect()]
    np.testing.assert_allclose(actual[:4], [[-1], [1], [-1], [1]])
    assert actual[4:] == [None] * len(INVALID_VECTORS)


def test_whitens_components_with_equal_variance(spark):
    df = make_vectors_df(spark, np.vstack([np.eye(6), -np.eye(6)]).tolist())
    whitening = fit_whitening(df)
    np.testing.assert_allclose(whitening.explained, np.full(6, 1 / 6))
    assert identity_error(whiten(df, whitening)) < 1e-12


@pytest.mark.parametrize(
    ("vectors", "expected"),
    [([], []), ([None], [None]), ([[0.1, 0.7]] * 30, [[]] * 30)],
)
def test_zero_variance_input_has_no_components(spark, vectors, expected):
    df = make_vectors_df(spark, vectors)
    result = whiten(df, fit_whitening(df))
    assert [row.whitened for row in result.collect()] == expected
    assert identity_error(result) == 0
