"""Truncated SVD with hundreds of components, for vocabularies of any size.

A block of vectors is improved together. It is a table with one row per word, so
no machine holds a whole vector. Multiplying the matrix by the block sums, per
word, what panels of the matrix contribute. Each round applies a Chebyshev
polynomial of the matrix that damps all components below the block's smallest,
then turns the block onto the singular vectors within its span. The session's
driver sees only matrices as wide and as high as the block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remarklens.operators.vectors import index_keys, largest_entries_positive
from remarklens.session import let_workers_import
from remarklens.sources.tables import discard, staged

PANEL_BITS, STRIPS = 12, 4  # a panel of the matrix has 4,096 columns; its rows are dealt over so many strips
CELLS_AT_ONCE = 1 << 9
DENSE_SHARE, DENSE_ROWS = 32, 1 << 10  # rows with a cell in every 32nd column or more are multiplied as dense ones, so many at once
TOLERANCE = 2e-3  # of the last round's change; each round leaves a tenth of the error or less
NEGLIGIBLE = 1e-9  # singular values below this share of the largest count as 0
MAX_ROUNDS = 30
ROWS = "i long, x binary"


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of packed doubles as a matrix with one row per value."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    ends = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(column.buffers()[2], np.float64, (ends[-1] - ends[0]) // 8, ends[0]).reshape(len(column), -1)


def _packed(ids: np.ndarray, x: np.ndarray) -> list[pa.Array]:
    ends = np.arange(len(x) + 1, dtype=np.int32) * np.int32(8 * x.shape[1])
    data = pa.py_buffer(np.ascontiguousarray(x, np.float64))
    return [pa.array(ids, pa.int64()), pa.Array.from_buffers(pa.binary(), len(x), [None, pa.py_buffer(ends), data])]


def _batch(ids: np.ndarray, x: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(_packed(ids, x), names=["i", "x"])


def _tiles(cells: DataFrame, i: str, j: str) -> DataFrame:
    """The matrix with rows ``i`` and columns ``j``, stored with one row per tile, so that no product sorts single cells.

    A tile has a panel of neighbouring columns and every STRIPS-th row.
    """

    def pack(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("i")
        values = {c: pa.array([tile[c].to_numpy().tobytes()], pa.binary()) for c in ("i", "j", "v")}
        return pa.table({"panel": tile["panel"][:1], "strip": tile["strip"][:1], **values})

    placed = cells.select(F.col(i).alias("i"), F.col(j).alias("j"), "v", F.shiftright(j, PANEL_BITS).alias("panel"), F.pmod(i, F.lit(STRIPS)).alias("strip"))
    packed = placed.groupBy("panel", "strip").applyInArrow(pack, "panel long, strip long, i binary, j binary, v binary")
    return staged(packed, "matrix-tiles")


def _tile_product(i: np.ndarray, j: np.ndarray, v: np.ndarray, x: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The rows of a tile's product with ``x``; cells are in order of ``i``, and ``j`` are rows of ``x``.

    Rows with many cells are multiplied as a dense matrix, which is faster than cell by cell.
    """
    first = np.flatnonzero(np.diff(i, prepend=-1))
    count = np.diff(first, append=len(i))
    full = count * DENSE_SHARE >= len(x)
    dense, row = np.flatnonzero(full), np.repeat(np.arange(len(first)), count)
    for start in range(0, len(dense), DENSE_ROWS):
        rows = dense[start : start + DENSE_ROWS]
        cut = slice(first[rows[0]], first[rows[-1]] + count[rows[-1]])
        held = np.flatnonzero(full[row[cut]]) + cut.start
        matrix = np.zeros((len(rows), len(x)))
        matrix[np.searchsorted(rows, row[held]), j[held]] = v[held]
        yield _batch(i[first[rows]], matrix @ x)
    held = np.flatnonzero(~full[row])
    i, j, v = i[held], j[held], v[held]
    first = np.flatnonzero(np.diff(i, prepend=-1))
    sums, begin = np.empty((len(first), x.shape[1])), 0
    while begin < len(first):
        end = max(begin + 1, np.searchsorted(first, first[begin] + CELLS_AT_ONCE))
        cut = slice(first[begin], first[end] if end < len(first) else len(i))
        np.add.reduceat(x[j[cut]] * v[cut, None], first[begin:end] - first[begin], out=sums[begin:end])
        begin = end
    yield _batch(i[first], sums)


def _product(tiles: DataFrame, block: DataFrame, scale: float = 1.0) -> DataFrame:
    """``scale`` times the matrix times ``block``, in parts that are still to be added."""

    def product(tile: pa.Table, block: pa.Table) -> pa.Table:
        parts = []
        if len(tile) and len(block):
            i, j, v = (np.frombuffer(tile[c][0].as_py(), t) for c, t in (("i", np.int64), ("j", np.int64), ("v", np.float64)))
            ids = block["i"].to_numpy()
            order = np.argsort(ids)
            at = np.minimum(np.searchsorted(ids, j, sorter=order), len(ids) - 1)
            held = ids[order[at]] == j  # a word without a row has zeros only
            parts = list(_tile_product(i[held], order[at[held]], v[held] * scale, _matrix(block["x"])))
        return pa.Table.from_batches(parts, pa.schema([("i", pa.int64()), ("x", pa.binary())]))

    strips = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(STRIPS - 1).cast("long")))
    copies = block.select("*", F.shiftright("i", PANEL_BITS).alias("panel"), strips.alias("strip"))
    return tiles.groupBy("panel", "strip").cogroup(copies.groupBy("panel", "strip")).applyInArrow(product, ROWS)


def _add_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    last: tuple[np.ndarray, np.ndarray] | None = None
    for batch in batches:
        if not len(batch):
            continue
        ids, x = batch.column(0).to_numpy(), _matrix(batch.column(1))
        first = np.flatnonzero(np.diff(ids, prepend=-1))
        ids, x = ids[first], np.add.reduceat(x, first)
        if last is not None:
            if last[0][0] == ids[0]:
                x[0] += last[1][0]
            else:
                yield _batch(*last)
        if len(ids) > 1:
            yield _batch(ids[:-1], x[:-1])
        last = ids[-1:], x[-1:]
    if last is not None:
        yield _batch(*last)


def _added(*parts: DataFrame) -> DataFrame:
    """The sum of all rows of each word."""
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionAll(part)
    return rows.repartition("i").sortWithinPartitions("i").mapInArrow(_add_sorted, ROWS)


def _times(block: DataFrame, factor: np.ndarray | float) -> DataFrame:
    """Each row times a number or a small matrix."""
    sent = block.sparkSession.sparkContext.broadcast(factor)

    def run(batches):
        for batch in batches:
            if len(batch):
                x = _matrix(batch.column(1))
                yield _batch(batch.column(0).to_numpy(), x @ sent.value if np.ndim(sent.value) else x * sent.value)

    return block.mapInArrow(run, ROWS)


def _fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The triangular factor of all rows, taken in batch by batch."""
    triangle = None
    for batch in batches:
        if len(batch):
            x = _matrix(batch.column(1))
            triangle = np.linalg.qr(x if triangle is None else np.vstack([triangle, x]), mode="r")
    if triangle is not None:
        yield _batch(np.arange(len(triangle)), triangle)


def _triangle(block: DataFrame) -> np.ndarray:
    """R of the block's QR decomposition: it has the singular values and right singular vectors of the block."""
    rows = block.mapInArrow(_fold, ROWS).repartition(1).mapInArrow(_fold, ROWS).collect()
    return np.array([np.frombuffer(r["x"], np.float64) for r in sorted(rows, key=lambda r: r["i"])])


def _orthonormal(block: DataFrame) -> DataFrame | None:
    """An orthonormal basis of the block's span; None if all is zero."""
    triangle = _triangle(block)
    if not triangle.any():
        return None
    _, s, turn = np.linalg.svd(triangle, full_matrices=False)
    kept = s > 1e-12 * s[0]
    return staged(_times(block, turn[kept].T / s[kept]), "basis")


def _random_block(ids: DataFrame, width: int) -> DataFrame:
    def run(batches):
        for batch in batches:
            found = batch.column(0).to_numpy()
            if len(found):
                yield _batch(found, np.array([np.random.default_rng([7, i]).standard_normal(width) for i in found]))

    return ids.select("i").mapInArrow(run, ROWS)


def _leading(direct: DataFrame, turned: DataFrame, ids: DataFrame, n: int, k: int) -> tuple[np.ndarray, DataFrame | None]:
    """The ``k`` largest singular values and the block of their left singular vectors, from the tiles of a matrix and its transpose."""
    width = min(n, 2 * k)
    start = staged(_added(_product(direct, _random_block(ids, width))), "block")
    basis = _orthonormal(start)
    discard(start)
    if basis is None:
        return np.empty(0), None
    before = None
    for _ in range(MAX_ROUNDS):
        across = staged(_added(_product(turned, basis)), "block")
        _, s, turn = np.linalg.svd(_triangle(across), full_matrices=False)
        values = s[:k][s[:k] > NEGLIGIBLE * s[0]]
        whole = len(s) < width or width == n  # the block spans all that the matrix reaches
        if whole or before is not None and len(before) == len(values) and np.abs(values / before - 1).max() < TOLERANCE:
            break
        before, low = values, s[-1]
        degree = max(1, min(12, int(23 / np.arccosh(max(2 * (s[0] / low) ** 2 - 1, 1.1)))))
        used = [basis, across]
        older, across = _times(basis, turn.T), _times(across, turn.T)
        newer = staged(_added(_product(direct, across, 2 / low**2), _times(older, -1.0)), "block")
        used.append(newer)
        for _ in range(degree - 1):
            half = _added(_product(turned, newer))
            newest = staged(_added(_product(direct, half, 4 / low**2), _times(newer, -2.0), _times(older, -1.0)), "block")
            used.append(newest)
            older, newer = newer, newest
        basis = _orthonormal(newer)
        discard(*used)
    else:
        raise RuntimeError(f"no {k} stable singular values after {MAX_ROUNDS} rounds")
    found = staged(_times(basis, turn[: len(values)].T), "block")
    # Rounding is taken out once more, so that the vectors are orthonormal to the last digits.
    exact = staged(_times(found, np.linalg.inv(_triangle(found))), "basis")
    discard(basis, across, found)
    return values, exact


def decompose_in_blocks(cells: DataFrame, k: int, row_col: str = "word1", col_col: str = "word2", value_col: str = "pmi") -> tuple[DataFrame, DataFrame]:
    """Singular values and word vectors of a sparse matrix, for many components.

    ``cells`` holds each cell once and is read several times: pass a stored table.
    Returns ``(component, singular_value)`` and ``(word, vector)`` like
    :func:`remarklens.operators.vectors.decompose`: one row per word that is a
    row of the matrix, whose vector has ``k`` entries, or as many as the rank if
    that is lower. Singular values are right to 0.1%. Values below a billionth
    of the largest count as 0. Words whose cells are all 0 have zeros; an empty
    matrix gives no rows.
    """
    spark = cells.sparkSession
    let_workers_import(spark)
    named = cells.select(F.col(row_col).alias("r"), F.col(col_col).alias("c"), F.col(value_col).cast("double").alias("v"))
    index = staged(index_keys(named.select("r").union(named.select("c")), "r", "i"), "word-ids")
    n = index.count()
    columns = index.select(F.col("r").alias("c"), F.col("i").alias("j"))
    numbered = staged(named.filter("v <> 0").join(index, "r").join(columns, "c").select("i", "j", "v"), "matrix-cells")
    tiles = [_tiles(numbered, *sides) for sides in ("ij", "ji")]
    values, block = _leading(*tiles, index, n, k) if n else (np.empty(0), None)
    found = spark.createDataFrame([(i + 1, float(s)) for i, s in enumerate(values)], "component int, singular_value double")
    words = named.select("r").distinct().join(index, "r")
    if block is None:
        return found, words.select(F.col("r").alias("word"), F.array().cast("array<double>").alias("vector"))

    def unpacked(batches):
        for batch in batches:
            if len(batch):
                x = _matrix(batch.column(1))
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * x.shape[1], pa.int32()), pa.array(x.ravel()))
                yield pa.RecordBatch.from_arrays([batch.column(0), lists], names=["i", "x"])

    zeros = F.array_repeat(F.lit(0.0), len(values))
    rows = words.join(block.mapInArrow(unpacked, "i long, x array<double>"), "i", "left")
    vectors = staged(rows.select(F.col("r").alias("word"), F.coalesce("x", zeros).alias("vector")), "left-vectors")
    discard(numbered, *tiles, index, block)
    return found, largest_entries_positive(vectors, len(values))
