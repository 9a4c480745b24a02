"""Test whitening against NumPy's dense eigensolver and exact integer arithmetic."""

from __future__ import annotations

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from metrolens.llm.queries import whiten_embeddings
from metrolens.llm.support.eigen import leading_eigenpairs, sturm_counts, tridiagonalize
from metrolens.llm.whitening import (
    MAX_DIMENSIONS,
    fit_whitening,
    identity_error,
    whiten,
)
from tests.llm.corpora import VECTOR_SCHEMA, create_df, get_executed_plan

RNG = np.random.default_rng(3)
INVALID_VECTORS = [
    None,
    [],
    [1.0, None, 2.0],
    [1.0, math.nan, 2.0],
    [math.inf, 0.0, 0.0],
    [1.0, 2.0],
]


def make_matrix_with_eigenvalues(eigenvalues):
    rotation, _ = np.linalg.qr(
        RNG.standard_normal((len(eigenvalues), len(eigenvalues)))
    )
    matrix = (rotation * eigenvalues) @ rotation.T
    return (matrix + matrix.T) / 2


def make_tridiagonal_matrix(diagonal, off_diagonal):
    return np.diag(diagonal) + np.diag(off_diagonal, 1) + np.diag(off_diagonal, -1)


MATRICES = {
    "one entry": np.array([[3.0]]),
    "zero": np.zeros((5, 5)),
    "identity": np.eye(40),
    "diagonal": np.diag([1.0, 5, 5, 0, 2]),
    "two by two": np.array([[2.0, 1], [1, 2]]),
    "distinct": make_matrix_with_eigenvalues(RNG.uniform(0, 1e12, 200)),
    "repeated": make_matrix_with_eigenvalues([7.0] * 20 + [3.0] * 20 + [0.0] * 24),
    "nearly equal": make_matrix_with_eigenvalues(1 + 1e-13 * np.arange(64)),
    "graded": make_matrix_with_eigenvalues(10.0 ** -np.arange(30)),
    "close pairs": make_tridiagonal_matrix(np.abs(np.arange(-10.0, 11)), np.ones(20)),
    "weakly coupled": make_tridiagonal_matrix(
        np.tile([2.0, 1, 0, 1, 2], 8), np.tile([1, 1, 1, 1, 1e-12], 8)[:-1]
    ),
}


@pytest.mark.parametrize("name", MATRICES)
def test_eigenpairs_are_accurate_to_double_precision(name):
    matrix = MATRICES[name]
    eigenvalues, eigenvectors = leading_eigenpairs(matrix, 32)
    tolerance = 1e-12 * (np.linalg.norm(matrix, 2) or 1)
    assert np.abs(eigenvalues - np.linalg.eigvalsh(matrix)[::-1][:32]).max() < tolerance
    assert np.abs(matrix @ eigenvectors - eigenvectors * eigenvalues).max() < tolerance
    assert (
        np.abs(eigenvectors.T @ eigenvectors - np.eye(len(eigenvalues))).max() < 1e-12
    )


def test_sturm_counts_on_tridiagonalized_matrix():
    diagonal, off_diagonal, _ = tridiagonalize(
        make_matrix_with_eigenvalues([1.0, 2, 2, 5, 9])
    )
    assert sturm_counts(
        diagonal, off_diagonal, np.array([0, 1.5, 3, 8, 10])
    ).tolist() == [0, 1, 3, 4, 5]


def assert_principal_components(spark, data_dir, n_components):
    rows = pq.read_table(f"{data_dir}/embeddings.parquet").sort_by("vec_id").to_pylist()
    valid_rows = [row for row in rows if row["vec_id"] >= 0]
    x = np.array(
        [
            [math.floor(64 * value) + 1_000_000 for value in row["embedding"]]
            for row in valid_rows
        ]
    )
    scaled = len(x) * x - x.sum(axis=0)
    centred = scaled / len(x)
    eigenvalues, eigenvectors = np.linalg.eigh(centred.T @ centred / len(x))
    expected = (
        centred
        @ eigenvectors[:, ::-1][:, :n_components]
        / np.sqrt(eigenvalues[::-1][:n_components])
    )

    result_df = whiten_embeddings(spark, data_dir)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
        "double",
        "double",
        "double",
    ]
    table = result_df.toArrow().sort_by(
        [("vec_id", "ascending"), ("component", "ascending")]
    )
    actual = {
        name: table[name].to_numpy().reshape(len(x), n_components)
        for name in table.column_names
    }
    assert actual["vec_id"][:, 0].tolist() == [row["vec_id"] for row in valid_rows]
    assert (actual["component"] == np.arange(1, n_components + 1)).all() and (
        actual["n"] == len(x)
    ).all()
    assert (actual["deviation"].T == (scaled**2).sum(axis=1)).all()
    assert (
        np.abs(
            actual["whitened"]
            - expected * np.sign((actual["whitened"] * expected).sum(axis=0))
        ).max()
        < 1e-10
    )
    assert np.allclose(
        actual["explained"],
        eigenvalues[::-1][:n_components] / eigenvalues.sum(),
        rtol=1e-12,
        atol=0,
    )
    assert (
        len(np.unique(actual["identity_error"])) == 1
        and actual["identity_error"].max() < 1e-12
    )


def test_full_table_principal_components_match_numpy(spark, sample_dir):
    assert_principal_components(spark, sample_dir, 32)


def test_ignores_invalid_vectors_and_limits_components_to_rank(spark, tmp_path):
    valid_vectors = [
        [0.5, -0.25, 3.0],
        [0.5, -0.25, 3.0],
        [-1.0, 0.01, 0.0],
        [2.0, 2.0, -0.01],
    ]
    rows = [
        *enumerate([*INVALID_VECTORS, [1e300, 0.0, 0.0]], -10),
        *enumerate(valid_vectors),
    ]
    create_df(spark, rows, VECTOR_SCHEMA).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    assert_principal_components(spark, str(tmp_path), 2)


@pytest.mark.parametrize(
    "vectors", [[], INVALID_VECTORS[:5], [[0.1, 0.7]], [[0.1, 0.7, 1e9 / 3]] * 37]
)
def test_zero_variance_yields_no_components(spark, tmp_path, vectors):
    vectors_df = create_df(spark, enumerate(vectors), VECTOR_SCHEMA)
    vectors_df.write.parquet(str(tmp_path / "embeddings.parquet"))
    assert (
        not len(fit_whitening(vectors_df).variances)
        and whiten_embeddings(spark, str(tmp_path)).collect() == []
    )


def test_handles_equal_variances_large_mean_and_column_collisions(spark):
    shifted_vectors = (np.vstack([np.eye(3), -np.eye(3)]) + 1e12).tolist()
    rows = [
        (None, vector, "mine", "mine")
        for vector in [*shifted_vectors, *shifted_vectors, *INVALID_VECTORS]
    ]
    vectors_df = create_df(
        spark,
        rows,
        "vec_id long, `my.vector` array<double>, Whitened string, vector string",
    )
    model = fit_whitening(vectors_df.repartition(5), vector_col="my.vector")
    whitened_df = whiten(vectors_df, model, vector_col="my.vector")
    assert whitened_df.columns == [
        "vec_id",
        "my.vector",
        "vector",
        "whitened",
    ] and "Exchange" not in get_executed_plan(whitened_df)
    results = [row.whitened for row in whitened_df.collect()]
    assert results[12:] == [None] * len(INVALID_VECTORS)
    assert (
        np.abs(np.cov(results[:12], rowvar=False, bias=True) - np.eye(3)).max() < 1e-12
    )


def test_identity_error_detects_drift(spark):
    sample = RNG.standard_normal((200, 4))
    train_df, drifted_df = (
        create_df(spark, enumerate((sample * factor).tolist()), VECTOR_SCHEMA)
        for factor in (1, 2)
    )
    assert identity_error(drifted_df, fit_whitening(train_df)) == pytest.approx(3)


def test_rejects_vectors_exceeding_max_dimensions(spark):
    with pytest.raises(ValueError, match="dimensions"):
        fit_whitening(
            create_df(spark, [(1, [0.0] * (MAX_DIMENSIONS + 1))], VECTOR_SCHEMA)
        )
