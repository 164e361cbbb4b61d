"""Sparse matrices in coordinate form and the cosine similarity of their rows.

A matrix is a DataFrame ``(row_key, col_key, value)`` holding only its
non-zero cells; it is never pivoted.
"""

from __future__ import annotations

from pyspark.mllib.linalg.distributed import CoordinateMatrix, MatrixEntry
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remarklens.operators.prepare import keep_authors
from remarklens.operators.ranking import top_k
from remarklens.operators.vectors import index_keys
from remarklens.sources.lexicons import BROADCAST_MAX_ROWS, bounded_broadcast
from remarklens.sources.tables import staged


def document_term_matrix(weights: DataFrame, authors: DataFrame) -> DataFrame:
    """Non-zero tf-idf cells of the given authors over all their words."""
    narrowed = keep_authors(weights.select("author", "word", "tf_idf"), authors)
    return narrowed.where(F.col("tf_idf") != 0).select(
        F.col("author").alias("row_key"), F.col("word").alias("col_key"), F.col("tf_idf").alias("value")
    )


def matrix_shape(cells: DataFrame, row_col: str, col_col: str, value_col: str) -> DataFrame:
    """``(n_rows, n_cols, n_nonzero, sparsity)`` of a coordinate matrix.

    ``cells`` may contain explicit zeros: they count towards the shape but
    not towards ``n_nonzero``. Sparsity is NULL for an empty shape.
    """
    agg = cells.agg(
        F.count_distinct(row_col).alias("n_rows"),
        F.count_distinct(col_col).alias("n_cols"),
        F.count_if(F.col(value_col) != 0).alias("n_nonzero"),
    )
    size = F.col("n_rows") * F.col("n_cols")
    return agg.select(
        "n_rows", "n_cols", "n_nonzero",
        (F.lit(1.0) - F.try_divide(F.col("n_nonzero"), size)).alias("sparsity"),
    )


def _bounded_pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    """Every ``(row_key, col_key)`` combination of two small, already limited key lists.

    The keys are gathered into one row of two arrays (each bounded by its
    limit) and expanded there, which needs no join.
    """
    tagged = left.select(F.lit(1).alias("side"), F.col("key")).unionByName(
        right.select(F.lit(2).alias("side"), F.col("key"))
    )
    arrays = tagged.agg(
        F.collect_list(F.when(F.col("side") == 1, F.col("key"))).alias("rows"),
        F.collect_list(F.when(F.col("side") == 2, F.col("key"))).alias("cols"),
    )
    r = arrays.select(F.explode("rows").alias("row_key"), "cols")
    return r.select("row_key", F.explode("cols").alias("col_key"))


def matrix_slice(cells: DataFrame, n_rows: int = 10, n_cols: int = 5, row_keys=None, col_keys=None) -> DataFrame:
    """A dense block of the matrix; absent cells are 0.

    Rows and columns are either given by label (``row_keys``, ``col_keys``) or
    chosen by leading position: rows ordered by their largest value
    descending, then key, and columns likewise over all rows. Each side is
    cut to its size before the block is formed, so the block never exceeds
    ``n_rows * n_cols`` cells (or the number of labels given).
    """
    spark = cells.sparkSession
    if row_keys is not None:
        rows = spark.createDataFrame([(k,) for k in row_keys], "key string")
    else:
        row_max = cells.groupBy("row_key").agg(F.max("value").alias("m"))
        rows = top_k(row_max, "m", ["row_key"], n_rows).select(F.col("row_key").alias("key"))
    if col_keys is not None:
        cols = spark.createDataFrame([(k,) for k in col_keys], "key string")
    else:
        col_max = cells.groupBy("col_key").agg(F.max("value").alias("m"))
        cols = top_k(col_max, "m", ["col_key"], n_cols).select(F.col("col_key").alias("key"))
    block = _bounded_pairs(rows, cols)
    filled = block.join(cells, ["row_key", "col_key"], "left")
    return filled.select("row_key", "col_key", F.coalesce(F.col("value"), F.lit(0.0)).alias("value"))


def row_norms(cells: DataFrame) -> DataFrame:
    """``(row_key, norm)``: Euclidean norm of each row."""
    return cells.groupBy("row_key").agg(F.sqrt(F.sum(F.col("value") * F.col("value"))).alias("norm"))


def cosine_similarity_of_keys(cells: DataFrame, keys: DataFrame) -> DataFrame:
    """Cosine similarity of every unordered pair of a small, bounded key list.

    ``keys`` is ``(author)``, for example the top authors. Output
    ``(author1, author2, cosine)`` with ``author1 < author2``: NULL when either
    row is all zero or absent, 0 when the rows share no non-zero column.
    Dot products come from a self join on the column key; each column holds
    at most one cell per listed key, so a column yields at most
    ``len(keys)^2 / 2`` products.
    """
    listed = cells.join(F.broadcast(keys.select(F.col("author").alias("row_key"))), "row_key", "left_semi")
    a = listed.select(F.col("row_key").alias("author1"), "col_key", F.col("value").alias("v1"))
    b = listed.select(F.col("row_key").alias("author2"), "col_key", F.col("value").alias("v2"))
    dots = (
        a.join(b, "col_key", "inner")
        .where(F.col("author1") < F.col("author2"))
        .groupBy("author1", "author2")
        .agg(F.sum(F.col("v1") * F.col("v2")).alias("dot"))
    )
    names = keys.agg(F.array_sort(F.collect_set("author")).alias("names"))
    first = names.select(F.posexplode("names").alias("i", "author1"), "names")
    pairs = first.select(
        "author1", F.explode(F.slice("names", F.col("i") + 2, F.size("names"))).alias("author2")
    )
    norms = row_norms(listed)
    n1 = norms.select(F.col("row_key").alias("author1"), F.col("norm").alias("norm1"))
    n2 = norms.select(F.col("row_key").alias("author2"), F.col("norm").alias("norm2"))
    joined = pairs.join(dots, ["author1", "author2"], "left").join(n1, "author1", "left").join(n2, "author2", "left")
    return joined.select("author1", "author2", _cosine("dot", "norm1", "norm2").alias("cosine"))


def cosine_with_author(weights: DataFrame, name: str | Column) -> DataFrame:
    """``(author, cosine)``: how alike each other author's words are to those of the author ``name``.

    ``weights (author, word, tf_idf)`` is read twice; pass a stored table. The
    named author's words are joined to all others' and summed per author, so the
    work grows with the table and not with the number of pairs. The cosine is NULL
    when either author has no word of nonzero weight, and 0 when they share none.
    """
    own = weights.where(F.col("author") == name).select("word", F.col("tf_idf").alias("own"))
    norm = own.select(F.sqrt(F.sum(F.col("own") * F.col("own")))).scalar()
    others = weights.where(F.col("author") != name).join(own, "word", "left")
    sums = others.groupBy("author").agg(
        F.sum(F.col("tf_idf") * F.col("own")).alias("dot"), F.sqrt(F.sum(F.col("tf_idf") * F.col("tf_idf"))).alias("norm1")
    )
    return sums.withColumn("norm2", norm).select("author", _cosine("dot", "norm1", "norm2").alias("cosine"))


def _cosine(dot: str, norm1: str, norm2: str):
    """``dot / (norm1 * norm2)``; NULL when either norm is 0 or absent, 0 when there is no dot."""
    denom = F.coalesce(F.col(norm1), F.lit(0.0)) * F.coalesce(F.col(norm2), F.lit(0.0))
    return F.when(denom == 0, F.lit(None).cast("double")).otherwise(F.coalesce(F.col(dot), F.lit(0.0)) / denom)


def gram_entries(entries: DataFrame, n_rows: int, n_cols: int, row_block: int, col_block: int) -> DataFrame:
    """``(i, j, dot)`` for ``i < j``: the non-zero upper part of the row Gram matrix.

    ``entries`` holds the non-zero cells ``(i, j, value)`` of a matrix ``D``
    with ``n_rows`` rows and ``n_cols`` columns, addressed by dense ids.
    ``D`` becomes an MLlib ``BlockMatrix`` and ``D * D^T`` is computed block
    by block: each task multiplies a sparse block of ``D`` by a dense block of
    ``D^T`` and partial blocks are summed by block key. No step lists the row
    pairs that share a column, so a column used by almost every row (a
    common word) costs one block product instead of a quadratic fan-out.
    """
    spark = entries.sparkSession
    if n_rows == 0 or n_cols == 0:
        return spark.createDataFrame([], "i long, j long, dot double")
    coords = CoordinateMatrix(entries.rdd.map(lambda r: MatrixEntry(r[0], r[1], r[2])), n_rows, n_cols)
    d = coords.toBlockMatrix(row_block, col_block)
    gram = d.multiply(d.transpose()).toCoordinateMatrix()
    upper = gram.entries.filter(lambda e: e.i < e.j and e.value != 0.0).map(lambda e: (e.i, e.j, float(e.value)))
    return spark.createDataFrame(upper, "i long, j long, dot double")


def cosine_similarity_all(
    cells: DataFrame, keys: DataFrame, row_block: int = 256, col_block: int = 4096
) -> DataFrame:
    """Cosine similarity of every unordered pair of row keys, zero pairs included.

    ``cells`` is a coordinate matrix ``(row_key, col_key, value)``; ``keys``
    is ``(author)``, every row key to report, including keys whose row is
    all zero or absent. Output ``(author1, author2, cosine)`` with
    ``author1 < author2`` in byte order; the cosine is NULL when either row
    has norm 0 and 0 when the rows share no non-zero column.

    The output has ``n * (n - 1) / 2`` rows by definition. Keys get dense ids
    in byte order, and every key row expands its own later partners with
    ``sequence``, so the pair list is built in parallel and no task holds the
    whole key list. Dot products come from a blocked Gram matrix
    (:func:`gram_entries`) and are joined onto the pairs by id.
    """
    nonzero = cells.where(F.col("value") != 0)
    ids = staged(index_keys(keys.select(F.col("author").cast("string")), "author", "i"), "cosine-keys")
    col_ids = staged(index_keys(nonzero.select("col_key"), "col_key", "j"), "cosine-columns")
    n, n_cols = ids.count(), col_ids.count()
    row_ids = bounded_broadcast(ids.select(F.col("author").alias("row_key"), "i"))
    entries = staged(
        nonzero.join(row_ids, "row_key").join(bounded_broadcast(col_ids), "col_key").select("i", "j", "value"),
        "cosine-cells",
    )
    dots = gram_entries(entries, n, n_cols, row_block, col_block)
    norms = entries.groupBy("i").agg(F.sqrt(F.sum(F.col("value") * F.col("value"))).alias("norm"))
    firsts = ids.where(F.col("i") < n - 1).select(
        F.col("author").alias("author1"), "i", F.explode(F.sequence(F.col("i") + 1, F.lit(n - 1))).alias("j")
    )
    seconds = bounded_broadcast(ids.select(F.col("i").alias("j"), F.col("author").alias("author2")))
    n1 = norms.select("i", F.col("norm").alias("norm1"))
    n2 = norms.select(F.col("i").alias("j"), F.col("norm").alias("norm2"))
    if n <= BROADCAST_MAX_ROWS:
        n1, n2 = F.broadcast(n1), F.broadcast(n2)
    pairs = firsts.join(seconds, "j").join(n1, "i", "left").join(n2, "j", "left")
    joined = pairs.join(dots, ["i", "j"], "left")
    return joined.select("author1", "author2", _cosine("dot", "norm1", "norm2").alias("cosine"))
