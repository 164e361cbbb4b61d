"""Truncated SVD of a sparse word matrix: values, orthonormality, residuals, signs."""

from __future__ import annotations

import numpy as np
import pytest

from remarklens.operators import vectors as V


def _random_symmetric(n: int, density: float, seed: int):
    rng = np.random.default_rng(seed)
    a = rng.normal(size=(n, n)) * (rng.random((n, n)) < density)
    return (a + a.T) / 2


def _cells(spark, a, words):
    rows = [(words[i], words[j], float(a[i, j])) for i in range(len(words)) for j in range(len(words)) if a[i, j] != 0]
    return spark.createDataFrame(rows, "word1 string, word2 string, pmi double")


def test_singular_values_and_vectors_match_numpy(spark):
    n, k = 140, 6
    words = [f"w{i:03d}" for i in range(n)]
    a = _random_symmetric(n, 0.08, seed=7)
    values, vectors = V.decompose(_cells(spark, a, words), k)
    s = np.array([r["singular_value"] for r in values.orderBy("component").collect()])
    expected = np.linalg.svd(a, compute_uv=False)[:k]
    assert s == pytest.approx(expected, rel=1e-6)
    got = {r["word"]: r["vector"] for r in vectors.collect()}
    u = np.array([got[w] for w in words])
    assert u.shape == (n, k)
    assert u.T @ u == pytest.approx(np.eye(k), abs=1e-6)
    # A A^T u_j = s_j^2 u_j for each left singular vector.
    residual = a @ a.T @ u - u * s**2
    assert np.abs(residual).max() < 1e-6 * s[0] ** 2
    for j in range(k):
        col = u[:, j]
        top = np.flatnonzero(np.isclose(np.abs(col), np.abs(col).max()))[0]
        assert col[top] > 0


def test_rank_is_capped_by_matrix_size(spark):
    a = np.array([[2.0, 1.0, 0.0], [1.0, 0.0, 0.0], [0.0, 0.0, 3.0]])
    values = V.singular_values(_cells(spark, a, ["a", "b", "c"]), k=16)
    s = [r["singular_value"] for r in values.orderBy("component").collect()]
    assert s == pytest.approx(np.linalg.svd(a, compute_uv=False), rel=1e-6)


def test_empty_matrix(spark):
    empty = spark.createDataFrame([], "word1 string, word2 string, pmi double")
    values, vectors = V.decompose(empty, 4)
    assert values.count() == 0 and vectors.count() == 0


def test_index_keys_is_dense(spark):
    keys = spark.createDataFrame([("b",), ("a",), ("b",), ("c",)], "word string")
    idx = {r["word"]: r["idx"] for r in V.index_keys(keys, "word").collect()}
    assert idx == {"a": 0, "b": 1, "c": 2}


def test_index_keys_is_dense_across_many_partitions(spark):
    # Made-up keys: repeats, an empty string, mixed case and a spread over
    # more partitions than there are keys in some of them.
    words = [f"w{i:04d}" for i in range(0, 3000, 7)] + ["", "B", "a", "b"]
    keys = spark.createDataFrame([(w,) for w in words * 3], "word string").repartition(13)
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    saved = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")
    try:
        got = {r["word"]: r["idx"] for r in V.index_keys(keys, "word").collect()}
    finally:
        spark.conf.set(coalesce, saved)
    ordered = sorted(set(words), key=lambda w: w.encode())
    assert got == {w: i for i, w in enumerate(ordered)}


def test_index_keys_of_nothing(spark):
    keys = spark.createDataFrame([], "word string")
    assert V.index_keys(keys, "word").count() == 0
