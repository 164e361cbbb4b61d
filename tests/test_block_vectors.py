"""Singular vectors found in blocks, against NumPy on small matrices made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from remarklens.operators import block_vectors
from remarklens.operators.block_vectors import decompose_in_blocks


def _decomposed(spark, a, k):
    rows = [(f"r{i:04d}", f"r{j:04d}", float(a[i, j])) for i, j in zip(*np.nonzero(a))]
    values, vectors = decompose_in_blocks(spark.createDataFrame(rows, "word1 string, word2 string, pmi double"), k)
    found = {r["word"]: r["vector"] for r in vectors.collect()}
    assert set(found) == {r[0] for r in rows}
    u = np.array([found.get(f"r{i:04d}", np.zeros(len(next(iter(found.values()))))) for i in range(len(a))])
    return np.array([r["singular_value"] for r in values.orderBy("component").collect()]), u


def _check(a, s, u, k):
    expected = np.linalg.svd(a, compute_uv=False)[:k]
    assert s == pytest.approx(expected, rel=1e-3)
    assert u.T @ u == pytest.approx(np.eye(k), abs=1e-6)
    assert np.linalg.norm(a.T @ u, axis=0) == pytest.approx(expected, rel=1e-3)
    assert (u.max(axis=0) >= -u.min(axis=0) - 1e-6).all()


def test_a_matrix_larger_than_the_block_and_a_panel(spark, monkeypatch):
    """Rows and columns differ, ids reach into a second panel, and some words have no cell as a row."""
    monkeypatch.setattr(block_vectors, "PANEL_BITS", 11)
    rng = np.random.default_rng(3)
    a = rng.normal(size=(2300, 2300)) * (rng.random((2300, 2300)) < 0.002)
    a[5] = 0
    s, u = _decomposed(spark, a, 12)
    _check(a, s, u, 12)


def test_the_rank_bounds_the_components(spark):
    rng = np.random.default_rng(4)
    a = rng.normal(size=(60, 5)) @ rng.normal(size=(5, 60))
    s, u = _decomposed(spark, a, 16)
    _check(a, s, u, 5)


def test_a_vocabulary_smaller_than_the_components(spark):
    a = np.array([[2.0, 1.0, 0.0], [1.0, 0.0, 0.0], [0.0, 0.0, 3.0]])
    s, u = _decomposed(spark, a, 256)
    _check(a, s, u, 3)


def test_matrices_without_cells_or_with_zeros_only(spark):
    schema = "word1 string, word2 string, pmi double"
    values, vectors = decompose_in_blocks(spark.createDataFrame([], schema), 4)
    assert values.count() == vectors.count() == 0
    values, vectors = decompose_in_blocks(spark.createDataFrame([("a", "b", 0.0)], schema), 4)
    assert values.count() == 0 and [tuple(r) for r in vectors.collect()] == [("a", [])]


def test_products_are_dealt_over_several_tiles(spark):
    """Also for few words, and the same for rows with many cells as for rows with few."""
    rng = np.random.default_rng(5)
    matrix = rng.normal(size=(300, 300)) * (rng.random((300, 300)) < np.where(np.arange(300) % 3 == 0, 0.5, 0.01)[:, None])
    i, j = matrix.nonzero()
    cells = spark.createDataFrame([(int(a), int(b), float(matrix[a, b])) for a, b in zip(i, j)], "i long, j long, v double")
    x = rng.normal(size=(300, 7))
    block = spark.createDataFrame([(n, row.tobytes()) for n, row in enumerate(x)], "i long, x binary")
    for sides, expected in (("ij", matrix @ x), ("ji", matrix.T @ x)):
        tiles = block_vectors._tiles(cells, *sides)
        assert tiles.count() > 1
        found = np.zeros_like(x)
        for row in block_vectors._product(tiles, block, 2.0).collect():
            found[row["i"]] += np.frombuffer(row["x"])
        assert np.allclose(found, 2 * expected)
